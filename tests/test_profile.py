"""Exact quantiles, summaries and chart tables."""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit

from statframe.operators.charts import bubble_table, heatmap, histogram
from statframe.operators.profile import (
    compare_samples,
    contents,
    describe,
    level_counts,
)
from statframe.operators.ranks import compare_distributions, exact_summary
from statframe.sources.local import from_local
from tests.comparing import assert_rows_equal, to_sorted_rows

_RNG = np.random.default_rng(3)
DISTRIBUTIONS = {
    **{f"first {size}": np.arange(1.0, size + 1) for size in range(1, 10)},
    "normal": _RNG.normal(size=4000),
    "a third tied": np.append(np.full(1000, 0.25), _RNG.random(2000)),
    "narrow cluster": 1.7e9 + _RNG.random(3000) * 1e-3,
    "cluster and outlier": np.append(1 + np.arange(500) * 2.0**-52, 1.001),
    "all magnitudes": _RNG.choice([-1, 1], 2000) * 10 ** _RNG.uniform(-320, 307, 2000),
    "signed zeros": np.array([-0.0, 0.0, -5e-324, 5e-324] * 10),
}


@pytest.mark.parametrize(
    ("rule", "method"),
    [("averaged", "averaged_inverted_cdf"), ("interpolated", "linear")],
)
def test_quantiles_are_exact_for_any_distribution(spark, any_limits, rule, method):
    rows = [(name, value) for name, values in DISTRIBUTIONS.items() for value in values]
    df = from_local(
        spark, [*rows, ("no values", None)], "shape string, x double"
    ).repartition(5)
    probabilities = [0, 0.125, 0.25, 0.5, 0.75, 1]
    summary_df = exact_summary(df, "x", ["shape"], probabilities, rule)
    actual = {row.shape: row for row in summary_df.collect()}
    assert actual.pop("no values").quantiles == [None] * len(probabilities)
    assert {name: row.n for name, row in actual.items()} == {
        k: len(x) for k, x in DISTRIBUTIONS.items()
    }
    for row in actual.values():
        expected = np.quantile(DISTRIBUTIONS[row.shape], probabilities, method=method)
        np.testing.assert_allclose(
            row.quantiles, expected, 1e-15, 5e-324, err_msg=row.shape
        )


def test_ks_statistic_is_exact_for_any_distribution(spark, any_limits):
    rows, expected = [], []
    for name, values in DISTRIBUTIONS.items():
        in_first = np.random.default_rng(len(values)).random(len(values)) < 0.7
        rows += [
            (name, value, bool(flag))
            for value, flag in zip(values, in_first, strict=True)
        ]
        ks_statistic = None
        if 0 < in_first.sum() < len(values):
            first, second = (np.sort(values[mask]) for mask in (in_first, ~in_first))
            ecdfs = [
                sample.searchsorted(values, "right") / len(sample)
                for sample in (first, second)
            ]
            ks_statistic = np.abs(ecdfs[0] - ecdfs[1]).max()
        expected.append((name, ks_statistic))
    df = from_local(spark, rows, "shape string, x double, marked boolean")
    result_df = compare_distributions(df, "x", ["shape"], col("marked"))
    assert_rows_equal(result_df.select("shape", "max_gap"), expected, absolute=1e-15)


def test_describe_averages_adjacent_order_statistics(spark):
    heights = [52, 55.5, 60, 63.5, 66, 57, 60, 64.5, 68, 72]
    rows = [(Decimal(str(height)), "text") for height in heights]
    df = from_local(spark, rows, "`in.ches` decimal(4, 1), note string")
    expected = [("in.ches", 10, 0, 61.85, 6.105781, 52.0, 57.0, 61.75, 66.0, 72.0)]
    assert_rows_equal(describe(df), expected, rel=1e-6)


def test_profiles_constant_and_single_value_columns(spark):
    df = from_local(spark, [(0.1, None)] * 6 + [(0.1, 3.0)], "value double, n double")
    expected = [
        ("value", 7, 0, 0.1, 0.0, *[0.1] * 5),
        ("n", 1, 6, 3.0, None, *[3.0] * 5),
    ]
    assert_rows_equal(describe(df), expected, rel=0, absolute=0)
    assert_rows_equal(histogram(df, ["value"]), [("value", 0, 0.1, 0.1, 7, 100.0)])


@pytest.mark.parametrize("rank_error", [None, 0.01])
def test_empty_table_profile_lists_columns(spark, rank_error):
    df = from_local(spark, [], "x double, t string")
    assert_rows_equal(describe(df, rank_error=rank_error), [("x", 0, 0, *[None] * 7)])
    assert_rows_equal(
        contents(df), [(1, "x", "double", 0, 0, None), (2, "t", "string", 0, 0, None)]
    )
    assert_rows_equal(level_counts(df), [("x", 0, 0), ("t", 0, 0)])
    assert_rows_equal(
        compare_samples(df, ["x"], lit(True)), [("x", 0, 0, None, None, None)]
    )
    assert to_sorted_rows(histogram(df, ["x"])) == []
    assert to_sorted_rows(heatmap(df.withColumn("y", df.x), "x", "y")) == []


def test_sketches_merged_across_partitions_stay_within_error_bounds(spark):
    size = 400_000
    df = spark.range(0, size, 1, 37).withColumn("absent", lit(None).cast("double"))
    null_stats, id_stats = sorted(describe(df, rank_error=0.001).collect())
    assert (null_stats.n, null_stats.n_missing, null_stats.median) == (0, size, None)
    assert id_stats.stddev == pytest.approx(np.arange(size).std(ddof=1), rel=1e-12)
    assert [id_stats.p25, id_stats.median, id_stats.p75] == pytest.approx(
        [1e5, 2e5, 3e5], abs=0.001 * size
    )
    distinct_counts = {
        row.column_name: row.n_distinct for row in level_counts(df).collect()
    }
    assert distinct_counts == {"absent": 0, "id": pytest.approx(size, rel=0.05)}


def test_level_counts_merges_signed_zeros_and_counts_empty_string(spark):
    df = from_local(spark, [(0.0, ""), (-0.0, " "), (None, None)], "x double, t string")
    assert_rows_equal(level_counts(df), [("x", 2, 1), ("t", 2, 2)])


def test_histogram_keeps_empty_bins_and_includes_maximum_in_last_bin(spark):
    df = from_local(spark, [(0,), (1,), (8,), (None,)], "x int")
    bins_df = histogram(df, ["x"], bins=4).select("bin_no", "lo", "hi", "n")
    assert_rows_equal(
        bins_df,
        [(0, 0.0, 2.0, 2), (1, 2.0, 4.0, 0), (2, 4.0, 6.0, 0), (3, 6.0, 8.0, 1)],
    )


def test_default_bin_count_at_powers_of_two(spark):
    assert [histogram(spark.range(size), ["id"]).count() for size in (1, 2, 8, 9)] == [
        1,
        2,
        4,
        5,
    ]


def test_heatmap_with_a_constant_axis(spark):
    df = from_local(
        spark, [(1.0, 4.0), (3.0, 4.0), (3.0, 4.0), (9.0, None)], "x double, y double"
    )
    expected = [(0, 0, 1.0, 2.0, 4.0, 4.0, 1), (1, 0, 2.0, 3.0, 4.0, 4.0, 2)]
    assert_rows_equal(heatmap(df, "x", "y", bins=2), expected)


def test_bubble_area_is_linear_in_size(spark):
    rows = [(1, 1, 0.0, None), (2, 1, 0.5, "b"), (2, 1, 1.5, "a"), (3, 1, 2.0, "c")]
    df = from_local(spark, rows, "x int, y int, w double, name string")
    mid_radius = 76.5**0.5
    expected = [
        (1, 1, 1, 0.0, None, 3.0),
        (2, 1, 2, 1.0, "a", mid_radius),
        (3, 1, 1, 2.0, "c", 12.0),
    ]
    assert_rows_equal(bubble_table(df, "x", "y", avg("w"), "name"), expected)
    assert {row.radius for row in bubble_table(df, "x", "y", F.max("y")).collect()} == {
        12.0
    }
