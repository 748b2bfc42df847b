"""Number of input scans per operator, which determines its cost on a large table."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, sin

from statframe.models.additive import fit_additive
from statframe.models.holdout import cross_validate
from statframe.operators.joins import join_large_lookup
from statframe.operators.lines import between_markers
from statframe.operators.profile import describe
from statframe.sources.jdbc import Database, write_jdbc


class ReadCountingTable:
    """DataFrame wrapper that tracks the number of rows read with an accumulator."""

    def __init__(self, df: DataFrame) -> None:
        self.size = df.count()
        self.rows_read = rows_read = df.sparkSession.sparkContext.accumulator(0)

        def count_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows_read.add(batch.num_rows)
                yield batch

        self.df = df.mapInArrow(count_rows, df.schema)

    @property
    def passes(self) -> float:
        return self.rows_read.value / self.size


@pytest.fixture
def table(spark) -> ReadCountingTable:
    """Tightly clustered ``x`` values that need several rounds of bucket refinement to separate."""
    x = expr("id div 100 + id % 100 * 1e-9D")
    return ReadCountingTable(spark.range(100_051).withColumns({"x": x, "y": sin("id")}))


def test_exact_quartiles_take_two_passes_regardless_of_bucket_refinement(
    table, any_limits
):
    assert describe(table.df, ["x"]).first()["median"] == 500 + 25 * 1e-9
    assert table.passes == 2


def test_approximate_quartiles_take_one_pass(table):
    describe(table.df, ["x", "y"], rank_error=0.01).collect()
    assert table.passes == 1


def test_cross_validation_folds_share_one_pass(table):
    cross_validate(table.df, "y", ["x"], "id").collect()
    assert table.passes == 1


def test_additive_model_slopes_and_effects_share_one_pass(table):
    df = table.df.selectExpr("id % 3 AS kind", "x", "sinh(x / 1000 + id % 3) AS y")
    model = fit_additive(df, "y", ["x"], ["kind"])
    assert table.passes == 2
    assert (
        model.predict(df, "p").agg(expr("max(abs(asinh(p) - asinh(y)))")).first()[0]
        < 0.01
    )


def test_large_lookup_is_scanned_once_for_few_hot_keys(spark, table, tiny_limits):
    df = spark.range(300).select((col("id") % 3).alias("id"))
    assert join_large_lookup(df, table.df, ["id"], "inner").count() == 300
    assert table.passes == 1


def test_between_markers_takes_two_passes_regardless_of_document_length(
    table, any_limits
):
    text_expr = "CASE id % 1000 WHEN 0 THEN 'open' WHEN 49 THEN 'shut' END AS line_text"
    document_df = table.df.selectExpr("1 AS doc", "id AS line_no", text_expr)
    assert between_markers(document_df, "doc", "open", "shut").count() == 101 * 50
    assert table.passes == 2


def test_jdbc_write_evaluates_input_once(spark, table):
    assert (
        write_jdbc(table.df.where("id % 1000 = 0"), Database.embedded(spark), "numbers")
        == 101
    )
    assert table.passes == 1
