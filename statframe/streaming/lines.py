"""Streaming jobs over ``(doc, line_no, line_text)`` rows, where ``doc`` names an integer ID column.

Lines may arrive out of order and may be duplicated.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, when

from statframe.functions.names import col, quoted
from statframe.operators.lines import (
    is_marker_or_entry,
    marker_tag,
    tag_sections,
    tagged_pairs,
)
from statframe.operators.relational import keep
from statframe.operators.uploads import STATUSES, UploadFormat
from statframe.sources.local import from_local
from statframe.sources.revisions import (
    PARTIAL,
    FULL,
    AppendLog,
    Revision,
    RunningTotals,
    read_folders,
)
from statframe.sources.workspace import cached
from statframe.streaming.job import UpsertJob, deduplicate_stream


class UploadIngest(UpsertJob):
    """Validate delimited lines, store accepted and quarantined rows, and track counts per file."""

    table_type = RunningTotals

    def __init__(
        self, spark: SparkSession, folder: str, upload_format: UploadFormat
    ) -> None:
        count_fields = ", ".join(f"n_{status} bigint" for status in STATUSES)
        doc = upload_format.doc
        super().__init__(spark, folder, f"{quoted(doc)} bigint, {count_fields}", [doc])
        self.format = upload_format
        self.loads = AppendLog(spark, f"{folder}/loads")
        self._parts = {
            "accepted": upload_format.accepted,
            "quarantine": upload_format.quarantined,
        }

    def accepted(self) -> DataFrame:
        """Return the typed records accepted so far."""
        return self._loaded("accepted", self.loads.current())

    def quarantined(self) -> DataFrame:
        """Return the lines rejected so far, with their raw text and rejection reason."""
        return self._loaded("quarantine", self.loads.current())

    def _changes(self, stream_df: DataFrame) -> DataFrame:
        return self.format.validate(
            deduplicate_stream(stream_df, [self.format.doc, "line_no"])
        )

    def _commit(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as validated_df:
            # A previous run may have stopped between committing the rows and committing the counts.
            if batch_id >= self.loads.next_number():
                with self.loads.writing(PARTIAL, batch_id) as path:
                    for dataset, select_rows in self._parts.items():
                        select_rows(validated_df).write.parquet(f"{path}/{dataset}")
            self.table.upsert(self.format.status_counts(validated_df), batch_id)
        if len(pending_revisions := self.loads.pending()) > self.table.compact_every:
            with self.loads.writing(FULL, batch_id) as path:
                for dataset in self._parts:
                    self._loaded(dataset, pending_revisions).hint(
                        "rebalance"
                    ).write.parquet(f"{path}/{dataset}")

    def _loaded(self, dataset: str, revisions: Sequence[Revision]) -> DataFrame:
        empty_df = from_local(self.spark, [], _line_schema(self.format.doc))
        schema = self._parts[dataset](self.format.validate(empty_df)).schema
        return read_folders(
            self.spark, [f"{revision.path}/{dataset}" for revision in revisions], schema
        )


class PairExtraction(UpsertJob):
    """Incrementally maintain the ``extract_pairs`` result, retagging entries after late markers.

    Marker and entry lines are stored with their tags. Each micro-batch reprocesses only the
    affected documents, and within those only the markers and the entries after the batch's first
    marker. No per-document state is kept, as that would force a huge document into a single task.
    """

    def __init__(
        self, spark: SparkSession, folder: str, doc: str, markers: Mapping[str, str]
    ) -> None:
        super().__init__(
            spark, folder, f"{_line_schema(doc)}, tag string", [doc, "line_no"]
        )
        self.doc, self.markers = doc, markers

    def result(self) -> DataFrame:
        return tagged_pairs(self.table.read(), self.doc)

    def _changes(self, stream_df: DataFrame) -> DataFrame:
        lines_df = keep(stream_df, self.doc, "line_no", "line_text")
        return lines_df.where(is_marker_or_entry(self.markers))

    def _commit(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df), cached(self._with_stored_context(batch_df)) as lines_df:
            tagged_df = tag_sections(lines_df, self.doc, self.markers)
            self.table.upsert(
                tagged_df.where(~F.col("stored").eqNullSafe(struct("tag"))), batch_id
            )

    def _with_stored_context(self, batch_df: DataFrame) -> DataFrame:
        """Combine new lines with the stored lines that may determine their tags or need retagging."""
        doc, line_no = col(self.doc), F.col("line_no")
        is_marker = marker_tag("line_text", self.markers).isNotNull()
        affected_docs_df = batch_df.groupBy(doc).agg(
            F.min(when(is_marker, line_no)).alias("first_marker")
        )
        stored_df = (
            self.table.read_matching(affected_docs_df, [self.doc])
            .where(is_marker | (line_no > F.col("first_marker")))
            .select(doc, line_no, "line_text", struct("tag").alias("stored"))
        )
        return (
            batch_df.unionByName(stored_df, allowMissingColumns=True)
            .groupBy(doc, line_no)
            .agg(F.max("line_text").alias("line_text"), F.max("stored").alias("stored"))
        )


def _line_schema(doc: str) -> str:
    return f"{quoted(doc)} bigint, line_no bigint, line_text string"
