"""Streaming jobs for scoring, profiling, model refitting and monitoring.

Each job deduplicates records by ``key``, however often or late they arrive. Aggregations keep
fixed-size state per group, and each micro-batch writes only the groups it updated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import to_date
from pyspark.sql.streaming import DataStreamWriter

from statframe.functions.names import col, cols, quoted
from statframe.functions.numeric import finite
from statframe.models.evaluation import accuracy
from statframe.models.formula import INTERCEPT, Formula
from statframe.models.inference import ESTIMATE_SCHEMA
from statframe.models.linear import FitError, LinearModel
from statframe.models.moments import Moments, group_moments
from statframe.models.score_code import score_table
from statframe.operators.missing import missing_as_null
from statframe.operators.summary import summary_aggregates
from statframe.sources.local import from_local
from statframe.sources.revisions import FULL, RevisionStore
from statframe.streaming.job import (
    RevisionedJob,
    StreamJob,
    UpsertJob,
    deduplicate_stream,
)


class FeedScoring(StreamJob):
    """Score each record and append its ``key``, ``keep`` columns and prediction to a table.

    The prediction is stored in the column given by ``name``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: str,
        code_path: str,
        name: str,
        keep: Sequence[str],
    ) -> None:
        super().__init__(spark, folder)
        self.key = key
        self.code_path = code_path
        self.name = name
        self.keep = keep

    def result(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/scores")

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        scored_df = score_table(
            stream_df, self.code_path, self.name, [self.key, *self.keep]
        )
        deduplicated_df = deduplicate_stream(missing_as_null(scored_df), [self.key])
        return deduplicated_df.writeStream.format("parquet").option(
            "path", f"{self.folder}/scores"
        )


class FeedProfile(UpsertJob):
    """Track summary statistics of ``measure`` and the latest ``time`` for each group.

    Records are grouped on the string column ``by``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: str,
        by: str,
        measure: str,
        time: str,
    ) -> None:
        schema = (
            f"{quoted(by)} string, n bigint, n_missing bigint, mean double, stddev double, "
            f"min_value double, max_value double, {quoted('last_' + time)} timestamp_ntz"
        )
        super().__init__(spark, folder, schema, [by])
        self.key = key
        self.by = by
        self.measure = measure
        self.time = time

    def _changes(self, stream_df: DataFrame) -> DataFrame:
        deduplicated_df = _select_and_deduplicate(
            stream_df, self.key, [self.by, self.measure, self.time]
        )
        latest_time = F.max(col(self.time)).alias(f"last_{self.time}")
        return deduplicated_df.groupBy(col(self.by)).agg(
            *summary_aggregates(self.measure), latest_time
        )


class DailyError(UpsertJob):
    """Track a fixed formula's ``n``, ``bias``, ``rmse`` and ``r2`` per calendar day of ``time``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: str,
        formula: Formula,
        target: str,
        time: str,
    ) -> None:
        schema = "day date, n bigint, bias double, rmse double, r2 double"
        super().__init__(spark, folder, schema, ["day"])
        self.key = key
        self.formula = formula
        self.target = target
        self.time = time

    def _changes(self, stream_df: DataFrame) -> DataFrame:
        scored_df = stream_df.select(
            col(self.key),
            to_date(col(self.time)).alias("day"),
            finite(self.target).alias("act"),
            self.formula.prediction().alias("prd"),
        )
        return accuracy(
            deduplicate_stream(scored_df.dropna(), [self.key]), "act", "prd", ["day"]
        )


class ModelRefit(RevisionedJob):
    """Maintain a least-squares fit on all records so far as ``(term, estimate, std_error, n, r2)``.

    While the data is insufficient to fit a model, the fit statistics are null and the stream
    keeps running.
    """

    _SCHEMA = f"{ESTIMATE_SCHEMA}, n bigint, r2 double"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: str,
        target: str,
        predictors: Sequence[str],
    ) -> None:
        super().__init__(spark, folder, RevisionStore(spark, f"{folder}/estimates"))
        self.key = key
        self.target = target
        self.predictors = predictors

    def result(self) -> DataFrame:
        latest_revision = self.revisions.latest()
        if latest_revision is None:
            return self._estimates(Moments.empty(len(self.predictors) + 1))
        return self.spark.read.schema(self._SCHEMA).parquet(latest_revision.path)

    def _changes(self, stream_df: DataFrame) -> DataFrame:
        columns = [*self.predictors, self.target]
        return group_moments(
            _select_and_deduplicate(stream_df, self.key, columns), columns
        )

    def _commit(self, batch_df: DataFrame, batch_id: int) -> None:
        for moments_row in batch_df.collect():
            with self.revisions.writing(FULL, batch_id) as path:
                self._estimates(Moments.from_row(moments_row)).coalesce(
                    1
                ).write.parquet(path)

    def _estimates(self, moments: Moments) -> DataFrame:
        try:
            model = LinearModel.from_moments(moments, self.target, self.predictors)
        except FitError:
            term_names = (INTERCEPT.name, *self.predictors)
            rows = [(name, None, None, moments.n, None) for name in term_names]
        else:
            terms = zip(model.names, model.estimates, model.std_errors, strict=True)
            rows = [(*term, moments.n, model.solution.r2) for term in terms]
        return from_local(self.spark, rows, self._SCHEMA)


def _select_and_deduplicate(
    stream_df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    return deduplicate_stream(stream_df.select(*cols([key, *columns])), [key])
