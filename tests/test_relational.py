"""First/last row per key, range expansion, lookups, sampling, dummy encoding and grouped maps."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql.functions import (
    avg,
    col,
    count,
    format_string,
    lit,
    nullif,
    spark_partition_id,
    upper,
    when,
)

from statframe.operators import joins
from statframe.operators.factors import dummy_encode_long, encode_factors
from statframe.operators.groups import (
    GroupTable,
    GroupTooLargeError,
    apply_by_group,
    apply_in_pandas,
)
from statframe.operators.joins import (
    fits_broadcast,
    join_lookup,
    lookup_first,
    split_by_keys,
)
from statframe.operators.relational import (
    expand_range,
    first_per_key,
    keep,
    last_per_key,
    row_count,
    where_equal,
)
from statframe.sources.local import from_local
from tests.brute_force import is_train
from tests.comparing import assert_rows_equal, to_sorted_rows


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_column_names_with_special_characters_are_escaped(spark):
    df = from_local(spark, [(1, 2), (None, 3)], "`a.b` int, `c ``d` int")
    assert_rows_equal(keep(where_equal(df, **{"a.b": 1}), "c `d"), [(2,)])
    assert_rows_equal(row_count(where_equal(df, **{"a.b": None})), [(0,)])


def test_split_by_keys_preserves_rows_and_has_no_false_negatives(spark, any_limits):
    matched = [
        (None, None),
        ("a", None),
        ("", 0.0),
        *(("b", float(n)) for n in range(40)),
    ]
    unmatched = [("c", float(n)) for n in range(400)]
    rows = [
        (row_id, *key) for row_id, key in enumerate([*matched, *matched, *unmatched])
    ]
    df = from_local(spark, rows, "id long, `the.key` string, x double")
    keys_df = from_local(
        spark, [*matched, ("absent", 1.0)], "`the.key` string, x double"
    )
    candidate_ids, unmatched_ids = map(
        ids, split_by_keys(df, keys_df, ["the.key", "x"])
    )
    assert sorted(candidate_ids + unmatched_ids) == list(range(len(rows)))
    assert min(unmatched_ids) >= 2 * len(matched)
    assert len(unmatched_ids) > 0.95 * len(unmatched)


def test_first_and_last_per_key_return_entire_rows(spark):
    rows = [
        ("a", 2, "late"),
        ("a", 1, None),
        (None, None, "undated"),
        (None, 5, "dated"),
    ]
    df = from_local(spark, rows, "`the.key` string, at int, note string")
    first_df = first_per_key(df, ["the.key"], ["at"], n=count("*"))
    assert_rows_equal(first_df, [("a", 1, None, 2), (None, None, "undated", 2)])
    assert_rows_equal(last_per_key(df, ["the.key"], ["at"]), [rows[0], rows[3]])


def test_expand_range_handles_int64_bounds(spark, any_limits):
    max_long = 2**63 - 1
    bounds = [
        (max_long - 40, max_long),
        (-max_long - 1, -max_long + 1),
        (-300, 300),
        (4, 4),
        (5, 4),
        (None, 3),
    ]
    expanded_df = expand_range(
        from_local(spark, bounds, "a long, b long"), "a", "b", "i"
    )
    assert_rows_equal(
        expanded_df, [(a, b, i) for a, b in bounds[:-1] for i in range(a, b + 1)]
    )


def test_expand_range_is_empty_for_reversed_literal_bounds(spark):
    assert to_sorted_rows(expand_range(spark.range(3), lit(2), lit(1), "i")) == []


def test_large_range_is_distributed_across_partitions(spark):
    expanded_df = expand_range(spark.range(1), lit(1), lit(2_000_000), "i")
    sizes = [
        row["count"]
        for row in expanded_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == 2_000_000
    assert max(sizes) < 700_000


def test_lookup_default_applies_only_to_unmatched_rows(spark, any_limits):
    lookup_rows = [
        ("a", 2, "second"),
        ("a", 1, "first"),
        ("b", 3, None),
        (None, 0, "null key"),
    ]
    lookup_df = from_local(spark, lookup_rows, "k string, place int, v string")
    df = from_local(spark, [("a",), ("b",), ("c",), (None,)], "k string")
    result_df = lookup_first(df, lookup_df, ["k"], ["place"], "v", upper("k"))
    assert_rows_equal(
        result_df,
        [("a", 1, "first"), ("b", 3, None), ("c", None, "C"), (None, None, None)],
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_large_lookup_join_does_not_shuffle_hot_key_rows(spark, tiny_limits, how):
    df = spark.range(0, 900, 1, 6).withColumn("k", when(col("id") % 3 > 0, col("id")))
    lookup_df = spark.range(800).select(
        nullif("id", lit(0)).alias("k"), (-col("id")).alias("v")
    )
    assert not fits_broadcast(lookup_df)

    joined_df = join_lookup(df, lookup_df, ["k"], how)
    expected = [
        (i, i, -i if i < 800 else None) if i % 3 else (i, None, 0) for i in range(900)
    ]
    assert_rows_equal(
        joined_df, [row for row in expected if how == "left" or row[2] is not None]
    )
    rows_with_partition_id = joined_df.withColumn(
        "task", spark_partition_id()
    ).collect()
    assert len({row.task for row in rows_with_partition_id if row.k is None}) == 6


@pytest.mark.parametrize("size", [0, 6, 600])
def test_large_lookup_is_prefiltered_for_low_cardinality_join_keys(
    spark, tiny_limits, size
):
    df = spark.range(size).withColumn("k", col("id") % 3 * 500)
    lookup_df = spark.range(800).select(col("id").alias("k"), (-col("id")).alias("v"))
    expected = [(i, i % 3 * 500, [0, -500, None][i % 3]) for i in range(size)]
    joined_df = join_lookup(df, lookup_df, ["k"])
    assert_rows_equal(joined_df, expected)
    assert spark.read.parquet(*joined_df.inputFiles()).count() == min(size, 2)


def test_dummy_encoding_drops_reference_level(spark):
    df = from_local(spark, [("M",), ("F",), ("f",), (None,)], "sex string")
    encoded_df = encode_factors(df, ["sex"])
    assert encoded_df.columns == ["sex", "sex_M", "sex_f"]
    assert_rows_equal(
        encoded_df,
        [("M", 1.0, 0.0), ("F", 0.0, 0.0), ("f", 0.0, 1.0), (None, None, None)],
    )
    fixed_levels_df = encode_factors(df, ["sex"], {"sex": ["F", "M"]})
    assert_rows_equal(
        fixed_levels_df, [("M", 1.0), ("F", 0.0), ("f", None), (None, None)]
    )


def test_dummy_encoding_supports_any_number_of_levels(spark, any_limits):
    df = spark.range(120).select(format_string("%03d", "id").alias("code"))
    expected_wide = [
        (f"{row:03d}", *(float(row == level) for level in range(1, 120)))
        for row in range(120)
    ]
    assert_rows_equal(encode_factors(df, ["code"]), expected_wide)
    expected_long = [
        (f"{row:03d}", f"code_{level:03d}", float(row == level))
        for row in range(120)
        for level in range(1, 120)
    ]
    assert_rows_equal(dummy_encode_long(df, "code"), expected_long)
    assert to_sorted_rows(dummy_encode_long(df.where("code = '007'"), "code")) == []


def test_apply_in_pandas_calls_function_once_per_complete_group(spark):
    key = when(col("id") % 5 > 0, 2**62 + col("id") % 5)
    df = spark.range(0, 30_000, 1, 7).withColumn("k", key)

    def summarise(group: pd.DataFrame) -> pd.DataFrame:
        return group[["k"]].head(1).assign(n=len(group), total=group["id"].sum())

    expected = [
        (2**62 + k if k else None, 6000, sum(range(k, 30_000, 5))) for k in range(5)
    ]
    assert_rows_equal(
        apply_in_pandas(df, ["k"], summarise, "k long, n long, total long"), expected
    )


def test_batched_groups_are_processed_independently(spark):
    value = when(col("id") > 0, 2**62 + col("id"))
    df = spark.range(900).select((col("id") % 300).alias("the key"), value.alias("v"))

    def get_max_if_odd_key(group: pd.DataFrame) -> pd.DataFrame:
        return group.nlargest(1, "v") if group["the key"][0] % 2 else pd.DataFrame()

    result_df = apply_in_pandas(df, ["the key"], get_max_if_odd_key, "v long")
    assert_rows_equal(result_df, [(2**62 + max_id,) for max_id in range(601, 900, 2)])
    assert_rows_equal(
        apply_in_pandas(df.limit(0), ["the key"], get_max_if_odd_key, "v long"), []
    )


def test_apply_in_pandas_rejects_oversized_group(spark, tiny_limits):
    with pytest.raises(GroupTooLargeError, match="100 rows"):
        apply_in_pandas(
            spark.range(100).withColumn("k", lit(1)), ["k"], lambda g: g, "id long"
        )


def test_apply_by_group_handles_any_group_size(spark, any_limits):
    df = spark.range(600).withColumn("k", when(col("id") >= 400, col("id") % 100))

    def filter_above_parity_mean(group: GroupTable) -> GroupTable:
        with_parity = group.with_columns({"k": col("id") % 2})
        means = with_parity.agg(avg("id").alias("mean"), by=["k"])
        above_mean = with_parity.join(means, on=["k"]).where("id > mean").select("id")
        return above_mean.join(group.agg(count("*").alias("size")))

    result_df = apply_by_group(df, ["k"], filter_above_parity_mean, "id int, size long")
    assert_rows_equal(
        result_df,
        [*((i, 400) for i in range(200, 400)), *((i, 2) for i in range(500, 600))],
    )


def test_partition_count_scales_with_range_size(spark):
    def count_partitions(end: int) -> int:
        return expand_range(
            spark.range(1), lit(1), lit(end), "i"
        ).rdd.getNumPartitions()

    assert count_partitions(10) == spark.sparkContext.defaultParallelism
    assert 20 < count_partitions(10**8) < count_partitions(10**9)


@pytest.mark.parametrize("entry_width, hot_keys", [(1000, 1000), (1, 1)])
def test_hot_keys_that_cannot_be_broadcast_are_salted(
    spark, tiny_limits, monkeypatch, entry_width, hot_keys
):
    monkeypatch.setattr(joins, "_HOT_KEYS", hot_keys)
    df = spark.range(900).withColumn("k", nullif(col("id") % 3, lit(0)))
    lookup_rows = [(key or None, "v" * entry_width) for key in range(50) if key != 2]
    joined_df = join_lookup(
        df, from_local(spark, lookup_rows, "k int, v string"), ["k"]
    )
    expected = [
        (i, i % 3 or None, None if i % 3 == 2 else "v" * entry_width)
        for i in range(900)
    ]
    assert_rows_equal(joined_df, expected)
    assert "_salt" in joined_df._jdf.queryExecution().optimizedPlan().toString()
