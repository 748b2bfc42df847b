"""Versioned outputs, stored as numbered Parquet folders.

Nothing is overwritten or deleted. Each attempt writes to its own folder, and a commit marker makes
it visible, so an interrupted write always leaves the previous state readable. Revisions are grouped
into archive folders by number range, so finding the latest ones does not list the whole history.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import dropwhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, expr, lit, pmod
from pyspark.sql.types import StructType

from statframe.functions.names import col, cols
from statframe.operators.joins import (
    fits_broadcast,
    join_lookup,
    split_by_keys,
    table_bytes,
)
from statframe.operators.relational import keep, last_per_key
from statframe.sources import filesystem
from statframe.sources.local import as_struct, from_local
from statframe.sources.workspace import unique_name

# These values sort in this order, so a full revision supersedes a partial one with the same number.
PARTIAL = "partial"
FULL = "whole"

_COMMIT_MARKER = "_COMMITTED"
_ARCHIVE = "_shelf"
_REVISIONS_PER_ARCHIVE = 128
_REVISION = "_revision"
_BUCKET = "_bucket"
_NUM_BUCKETS = 4096
# Ratio of delta rows to base rows at which compaction becomes worthwhile.
_COMPACTION_THRESHOLD = 0.5


@dataclass(frozen=True)
class Revision:
    """A committed folder. A full revision is a snapshot; a partial revision is a delta."""

    number: int
    kind: str
    path: str


@dataclass(frozen=True)
class RevisionStore:
    """A folder of committed revisions. Supports only one writer at a time."""

    spark: SparkSession
    folder: str

    def newest_first(self) -> Iterator[Revision]:
        """Iterate over committed revisions from newest to oldest."""
        return self._committed_in(self.folder)

    def latest(self) -> Revision | None:
        """Return the latest committed revision, or ``None`` if there is none."""
        return next(self.newest_first(), None)

    def next_number(self) -> int:
        """Return the next revision number."""
        latest = self.latest()
        return 0 if latest is None else latest.number + 1

    def current(self) -> list[Revision]:
        """Return the latest full revision, if any, and all later partial ones, oldest first."""
        active = []
        for revision in self.newest_first():
            active.append(revision)
            if revision.kind == FULL:
                break
        return active[::-1]

    def superseded(self) -> list[Revision]:
        """Return the revisions that new reads no longer need and that can be cleaned up."""
        older = dropwhile(lambda revision: revision.kind != FULL, self.newest_first())
        return list(older)[1:]

    @contextmanager
    def writing(self, kind: str = FULL, number: int | None = None) -> Iterator[str]:
        """Yield a new path to write to, and commit it if the block exits without an error."""
        number = self.next_number() if number is None else number
        archive_end = (
            number // _REVISIONS_PER_ARCHIVE + 1
        ) * _REVISIONS_PER_ARCHIVE - 1
        path = f"{self.folder}/{archive_end:012d}{_ARCHIVE}/{number:012d}_{unique_name(kind)}"
        yield path
        filesystem.write_file_atomically(self.spark, f"{path}/{_COMMIT_MARKER}")

    def _committed_in(self, folder: str) -> Iterator[Revision]:
        for name in reversed(filesystem.list_names(self.spark, folder)):
            path = f"{folder}/{name}"
            if name.endswith(_ARCHIVE):
                yield from self._committed_in(path)
            elif name[0].isdigit() and filesystem.exists(
                self.spark, f"{path}/{_COMMIT_MARKER}"
            ):
                number, kind, _ = name.split("_")
                yield Revision(int(number), kind, path)


class AppendLog(RevisionStore):
    """An append-only revision store.

    A full revision compacts only the partial ones since the previous full revision, so each row is
    copied once regardless of the length of the log.
    """

    def pending(self) -> list[Revision]:
        """Return the partial revisions that have not been compacted yet."""
        return [revision for revision in super().current() if revision.kind == PARTIAL]

    def current(self) -> list[Revision]:
        """Return all full revisions and the pending partial ones, oldest first."""
        return [rev for rev in self.newest_first() if rev.kind == FULL][
            ::-1
        ] + self.pending()

    def superseded(self) -> list[Revision]:
        """Return the partial revisions that have already been compacted."""
        return [
            revision for revision in super().superseded() if revision.kind == PARTIAL
        ]


def read_folders(
    spark: SparkSession, paths: Sequence[str], schema: StructType | str
) -> DataFrame:
    """Read the given Parquet folders, or return an empty DataFrame if ``paths`` is empty."""
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else from_local(spark, [], schema)
    )


class KeyedTable:
    """A merge-on-read table that has one row per key and supports upserts.

    For each key, the row with the highest ``precedence`` values is kept. Nulls sort lowest, and
    ties go to the latest write. Because deduplication happens on read, an upsert writes only its
    own rows, and replayed or out-of-order upserts are safe. The table is compacted after
    ``compact_every`` upserts to keep reads cheap.

    Rows are sorted by a hash bucket of the first key column, so lookups of a few keys can use
    Parquet statistics to skip most pages.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        key: Sequence[str],
        precedence: Sequence[str] = (),
        compact_every: int = 32,
    ) -> None:
        self.spark = spark
        self.revisions = RevisionStore(spark, folder)
        self.schema = as_struct(schema)
        self.key = list(key)
        self.precedence = list(precedence)
        self.compact_every = compact_every

    def read(self) -> DataFrame:
        """Read the table as of the latest committed write."""
        return self._merged(self.revisions.current()).drop(_REVISION)

    def read_matching(self, lookup_df: DataFrame, on: Sequence[str]) -> DataFrame:
        """Inner join the table with ``lookup_df``, which must be unique on the leading keys ``on``.

        Only the buckets of the lookup keys are read. Unmatched rows in those buckets are dropped
        before revisions are merged, so the merge never shuffles them.
        """
        buckets, size = lookup_df.agg(
            collect_set(self._bucket()), table_bytes(lookup_df)
        ).first()
        bucket_filter = expr(f"{_BUCKET} IN ({', '.join(map(str, buckets or [-1]))})")
        pruned_df = self._stored(
            self.revisions.current(), FULL, PARTIAL, only=bucket_filter
        )
        return self._combined(
            join_lookup(pruned_df, lookup_df, on, "inner", size)
        ).drop(_REVISION)

    def replace(self, df: DataFrame) -> None:
        """Replace the contents of the table with ``df``, which must have unique keys."""
        number = self.revisions.next_number()
        self._commit(self._stamped(df, number), FULL, number)

    def upsert(self, df: DataFrame, number: int | None = None) -> None:
        """Update existing keys and insert new ones. A stream passes its batch ID as ``number``."""
        number = self.revisions.next_number() if number is None else number
        self._commit(self._stamped(df, number), PARTIAL, number)
        if len(self.revisions.current()) > self.compact_every:
            self.compact()

    def compact(self) -> None:
        """Rewrite the table as a full revision, so that later reads have nothing to merge."""
        current = self.revisions.current()
        if current and current[-1].kind == PARTIAL:
            bucketed_df = self._merged(current).withColumn(_BUCKET, self._bucket())
            self._commit(
                bucketed_df.hint("rebalance", _BUCKET), FULL, current[-1].number
            )

    def keep_reads_local(self) -> None:
        """Compact if the deltas are big enough that a read would shuffle much of a large table.

        The threshold scales with the table size, so the total compaction cost is proportional to
        the number of rows upserted, regardless of how they are batched.
        """
        current = self.revisions.current()
        base_df = self._stored(current, FULL)
        delta_df = self._stored(current, PARTIAL)
        exceeds_broadcast_limit = not fits_broadcast(keep(delta_df, *self.key))
        if (
            exceeds_broadcast_limit
            and delta_df.count() >= _COMPACTION_THRESHOLD * base_df.count()
        ):
            self.compact()

    def _bucket(self) -> Column:
        leading_key = self.schema[self.key[0]]
        return pmod(
            F.hash(col(leading_key.name).cast(leading_key.dataType)), _NUM_BUCKETS
        )

    def _commit(self, df: DataFrame, kind: str, number: int) -> None:
        with self.revisions.writing(kind, number) as path:
            bucketed_df = df.withColumn(_BUCKET, self._bucket())
            bucketed_df.sortWithinPartitions(_BUCKET).write.parquet(path)

    def _stamped(self, df: DataFrame, number: int) -> DataFrame:
        return df.to(self.schema).withColumn(_REVISION, lit(number).cast("long"))

    def _stored(
        self, revisions: Sequence[Revision], *kinds: str, only: Column | str = "true"
    ) -> DataFrame:
        schema = StructType(
            [*self.schema, *as_struct(f"{_REVISION} bigint, {_BUCKET} int")]
        )
        paths = [revision.path for revision in revisions if revision.kind in kinds]
        return read_folders(self.spark, paths, schema).where(only).drop(_BUCKET)

    def _merged(self, revisions: Sequence[Revision]) -> DataFrame:
        kinds = {revision.kind for revision in revisions}
        base_df = self._stored(revisions, FULL)
        delta_df = self._stored(revisions, PARTIAL)
        if PARTIAL not in kinds:
            return base_df
        if FULL not in kinds:
            return self._combined(delta_df)

        # Most base rows are unmatched and pass through without a shuffle. A false-positive match
        # is the only row for its key, so merging leaves it unchanged.
        matched_df, unmatched_df = split_by_keys(base_df, delta_df, self.key)
        return unmatched_df.unionByName(
            self._combined(matched_df.unionByName(delta_df))
        )

    def _combined(self, df: DataFrame) -> DataFrame:
        return last_per_key(df, self.key, [*self.precedence, _REVISION])


class RunningTotals(KeyedTable):
    """A keyed table of counts that upserts increment. Writing a batch reads no existing rows.

    Increments are not idempotent, so the writer must commit each batch exactly once.
    """

    def _combined(self, df: DataFrame) -> DataFrame:
        count_columns = [name for name in self.schema.names if name not in self.key]
        group_columns = [
            name for name in df.columns if name not in (*count_columns, _REVISION)
        ]
        sums = [F.sum(col(name)).alias(name) for name in count_columns]
        return df.groupBy(*cols(group_columns)).agg(
            *sums, F.max(_REVISION).alias(_REVISION)
        )
