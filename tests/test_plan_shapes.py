"""Check that each job's physical plans, including intermediate steps, scale to a large cluster."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from statframe.operators import lines
from statframe.operators.glyphs import SECTION_MARKERS
from statframe.operators.ranks import exact_summary
from statframe.plans.registry import jobs
from statframe.sources.tables import load_table
from statframe.streaming.landing import split_by_time
from tests.running import count_operator_output_rows

FORBIDDEN_OPERATORS = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
)
PYTHON_OPERATORS = re.compile("EvalPython|InPandas|InArrow")
JOBS_WITH_PYTHON = {
    "score_code_listing",
    "text_file_lines",
    "trend_band_bootstrap",
    "stream_csv_ingest",
    "stream_daily_error",
    "stream_feed_profile",
    "stream_model_refit",
    "stream_score_feed",
    # These jobs compute greatest common divisors in NumPy.
    "fraction_bubble_chart",
    "fraction_study_run",
    "fraction_table_report",
    "glyph_map_gaps",
    "pair_bubble_table",
    "pair_reduce",
    "requested_fraction_tables",
}


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("limits", [{}, {"tiny_limits": True}], ids=["small", "huge"])
@pytest.mark.parametrize("name", jobs())
def test_plans_avoid_cross_joins_and_unnecessary_python_udfs(
    runs, awkward_dir, name, limits
):
    plans = runs(awkward_dir, **limits).plans(name)
    assert "Scan parquet" in plans
    assert not FORBIDDEN_OPERATORS.search(plans)
    assert bool(PYTHON_OPERATORS.search(plans)) == (name in JOBS_WITH_PYTHON)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, awkward_dir):
    plan = get_executed_plan(jobs()["car_filter_derive"](spark, awkward_dir))
    assert "EqualTo(cyl,4.0)" in plan
    assert "qsec" not in plan


def test_filter_on_reduced_pairs_is_pushed_down(spark, awkward_dir):
    reduced_df = jobs()["pair_reduce"](spark, awkward_dir)
    assert "EqualTo(pair_id,7)" in get_executed_plan(reduced_df.where("pair_id = 7"))


def test_time_slices_push_down_filters_and_preserve_row_count(spark, awkward_dir):
    feed_df = load_table(spark, awkward_dir, "car_feed")
    slices = split_by_time(feed_df, "received_at", 3)
    for slice_df in slices:
        assert re.search(
            r"PushedFilters: .*Than\w*\(received_at", get_executed_plan(slice_df)
        )
    assert sum(slice_df.count() for slice_df in slices) == feed_df.count()


def test_file_lines_are_not_shuffled_after_distributed_read(spark, awkward_dir):
    plan = get_executed_plan(jobs()["text_file_lines"](spark, awkward_dir))
    downstream_plan, _ = plan.split("MapInArrow")
    assert "Exchange" not in downstream_plan


def test_quantile_candidates_scale_with_probability_count_not_table_size(spark):
    probabilities = [i / 200 for i in range(200, -1, -1)]
    for size in (20_001, 200_001):
        summary_df = exact_summary(
            spark.range(size), "id", [], probabilities, "interpolated"
        )
        assert 201 <= count_operator_output_rows(summary_df, "Generate") <= 6 * 201
        assert summary_df.first().quantiles == pytest.approx(
            [p * (size - 1) for p in probabilities]
        )


def test_resampling_uses_explicit_partition_count(spark, awkward_dir):
    band_df = jobs()["trend_band_bootstrap"](spark, awkward_dir)
    band_df.collect()
    _, upstream_plan = get_executed_plan(band_df).split("FlatMapGroupsInArrow", 1)
    assert (
        "REPARTITION_BY_NUM"
        in re.search("(Exchange|Join|AQEShuffleRead).*", upstream_plan)[0]
    )


def test_resampling_keeps_partition_count_after_shuffle_join(spark, awkward_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    band_df = jobs()["trend_band_bootstrap"](session, awkward_dir)
    band_df.collect()
    _, upstream_plan = get_executed_plan(band_df).split("FlatMapGroupsInArrow", 1)
    assert (
        "REPARTITION_BY_NUM"
        in re.search("(Exchange|Join|AQEShuffleRead).*", upstream_plan)[0]
    )


def test_top_n_applies_partial_limit_before_shuffle(spark, awkward_dir):
    plan = get_executed_plan(jobs()["largest_residuals"](spark, awkward_dir))
    assert re.search(r"(?s)Exchange.*WindowGroupLimit.*Partial", plan)


def test_long_document_is_distributed_across_partitions(spark):
    size = 400_000
    text = when(col("id") == 7, "ssh_subscript").otherwise("plain")
    document_df = (
        spark.range(size).select(lit(1), "id", text).toDF("doc", "line_no", "line_text")
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        tagged_df = lines.tag_sections(document_df, "doc", SECTION_MARKERS).where(
            "tag = 'B'"
        )
        for df in (tagged_df, lines.between_markers(document_df, "doc", "^ssh_", "}")):
            partition_sizes = [
                row[1] for row in df.groupBy(spark_partition_id()).count().collect()
            ]
            assert sum(partition_sizes) == size - 7
            assert max(partition_sizes) < size / 2
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
