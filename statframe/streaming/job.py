"""Base classes for streaming jobs, providing a job folder, checkpointing and idempotent sinks."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from statframe.session import is_local_mode
from statframe.sources.revisions import KeyedTable, RevisionStore

# Duplicates can arrive arbitrarily late, so a watermark must not expire the deduplication state.
# That state outgrows the heap, so it is kept on disk in RocksDB.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# On a local disk the default checkpoint manager spawns several shell commands for every file.
_LOCAL_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}


def deduplicate_stream(stream_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate a stream by ``key`` over its entire history.

    Streaming ``dropDuplicates`` sends all duplicates of a record to one task. Deduplicating each
    Arrow batch first keeps heavily duplicated keys from skewing the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(key)).append_column(
                "_at", [np.arange(batch.num_rows)]
            )
            first_indices = indexed_keys.group_by(key, use_threads=False).aggregate(
                [("_at", "min")]
            )
            yield batch.take(first_indices["_at_min"].to_numpy())

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        list(key)
    )


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and output in ``folder``.

    The folder must be shared by all executors. Restarting with the same folder resumes from the
    checkpoint.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed micro-batch."""

    @abstractmethod
    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Transform the stream and configure its sink."""

    def start(self, stream_df: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start the query in the background, passing ``trigger`` to ``DataStreamWriter.trigger``."""
        writer = self._writer(stream_df).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        settings = dict(_STATE_SETTINGS)
        if is_local_mode(self.spark):
            num_cores = self.spark.sparkContext.defaultParallelism
            settings |= {
                **_LOCAL_SETTINGS,
                "spark.sql.shuffle.partitions": str(num_cores),
            }
        with _apply_default_settings(self.spark, settings):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all available data, then stop."""
        self.start(stream_df, availableNow=True).awaitTermination()


class RevisionedJob(StreamJob):
    """A job that commits each micro-batch as a revision numbered by its batch ID.

    Spark may replay the last batch after a restart. If it is already committed, it is skipped.
    """

    def __init__(
        self, spark: SparkSession, folder: str, revisions: RevisionStore
    ) -> None:
        super().__init__(spark, folder)
        self.revisions = revisions

    @abstractmethod
    def _changes(self, stream_df: DataFrame) -> DataFrame:
        """Return the stream of new and updated rows."""

    @abstractmethod
    def _commit(self, batch_df: DataFrame, batch_id: int) -> None:
        """Commit one micro-batch of :meth:`_changes`."""

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return (
            self._changes(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(self._take_batch)
        )

    def _take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        next_batch_id = self.revisions.next_number()
        if batch_id >= next_batch_id:
            self._commit(batch_df, batch_id)
        elif batch_id == next_batch_id - 1:
            # Stateful operators only commit their state if the replayed batch is evaluated.
            batch_df.write.format("noop").mode("append").save()
        else:
            raise RuntimeError(
                f"the output in {self.folder} is ahead of the job's checkpoint"
            )


class UpsertJob(RevisionedJob):
    """A job that upserts each micro-batch into a table with one row per ``key``."""

    table_type: type[KeyedTable] = KeyedTable

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, key: Sequence[str]
    ) -> None:
        self.table = self.table_type(spark, f"{folder}/table", schema, key)
        super().__init__(spark, folder, self.table.revisions)

    def result(self) -> DataFrame:
        return self.table.read()

    def _commit(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_df, batch_id)


@contextmanager
def _apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply settings that are unset in the session. A query copies them at startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
