"""Training corpus loading and row-handling helpers shared by all operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    concat_ws,
    count,
    lit,
    make_valid_utf8,
    sha2,
    struct,
    to_json,
    unhex,
)

from statframe.functions.names import col
from statframe.operators.joins import fits_broadcast
from statframe.operators.relational import first_per_key
from statframe.sources.filesystem import resolve_hadoop_path
from statframe.sources.workspace import checkpoint_to_parquet

_SMALL_FILE_BYTES = 128 << 20
_MIN_TASK_BYTES = 2 << 20


def load_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of ``<data_dir>/<name>.parquet``.

    A single small file is repartitioned, since a Parquet row group cannot be split across tasks.
    """
    path = f"{data_dir}/{name}.parquet"
    df = spark.read.parquet(path)
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    status = file_system.getFileStatus(hadoop_path)
    if status.isFile() and status.getLen() <= _SMALL_FILE_BYTES:
        num_partitions = min(
            status.getLen() // _MIN_TASK_BYTES, spark.sparkContext.defaultParallelism
        )
        return df.repartition(num_partitions) if num_partitions > 1 else df
    return df


def text_or_empty(column: Column | str = "text") -> Column:
    """Cast to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``(doc_id, text)``, with null text as empty. Drop other columns to avoid name clashes."""
    return docs.select("doc_id", text_or_empty().alias("text"))


def nulls_last_sort_key(key: str, *tiebreakers: str) -> Column:
    """Build a sort key that orders rows by ``key``, nulls last, and then by ``tiebreakers``."""
    return struct(col(key).isNull().alias("missing"), key, *tiebreakers)


def apply_dedup_decisions(
    docs: DataFrame, digest: Column, decisions: DataFrame
) -> DataFrame:
    """Filter ``docs`` to the rows kept by deduplication, preserving all columns.

    ``decisions`` has ``(doc_id, text_sha256, kept)`` for every row, and ``digest`` computes that
    ``text_sha256`` from ``docs``. Ids may be null or non-unique, so the join key combines id and
    digest, and at most one row is kept per key. Only dropped or duplicated keys are joined, and
    texts are shuffled only if there are too many of those keys to broadcast.
    """

    def row_key(text_digest: Column) -> Column:
        composite_key = concat_ws(":", text_digest, F.col("doc_id").cast("string"))
        return unhex(sha2(composite_key, 256)).alias("identity")

    key_stats = decisions.groupBy(row_key(F.col("text_sha256"))).agg(
        count("*").alias("rows"), bool_or("kept").alias("kept")
    )
    flagged_keys = checkpoint_to_parquet(
        key_stats.where("rows > 1 OR NOT kept").drop("rows"), "exceptions"
    )
    maybe_broadcast = broadcast if fits_broadcast(flagged_keys) else lambda df: df
    rows = docs.select(struct("*").alias("row"), row_key(digest))
    unique_rows = rows.join(maybe_broadcast(flagged_keys), "identity", "anti")
    duplicate_rows = rows.join(
        maybe_broadcast(flagged_keys.where("kept")), "identity", "semi"
    )
    deduplicated = first_per_key(duplicate_rows, ["identity"], [to_json("row")])
    return unique_rows.unionByName(deduplicated).select("row.*")
