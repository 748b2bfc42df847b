"""Landing zones and helpers for backfilling a streaming job from a stored table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, timestamp_add, timestamp_diff, xxhash64
from pyspark.sql.types import StructType

from statframe.functions.names import col, cols
from statframe.streaming.job import StreamJob


@dataclass(frozen=True)
class LandingZone:
    """A folder for incoming Parquet files with a declared schema."""

    spark: SparkSession
    folder: str
    schema: StructType | str

    def deliver(self, df: DataFrame) -> None:
        """Append ``df`` to the landing folder."""
        df.write.mode("append").parquet(self.folder)

    def stream(self, **options: str | int) -> DataFrame:
        """Read the folder as a stream. Options such as ``maxBytesPerTrigger`` control batch size."""
        return (
            self.spark.readStream.schema(self.schema)
            .options(**options)
            .parquet(self.folder)
        )


def backfill(job: StreamJob, batches: Sequence[DataFrame]) -> DataFrame:
    """Write each batch to a landing zone, run the job after each one, and return its result."""
    landing_zone = LandingZone(job.spark, f"{job.folder}/landing", batches[0].schema)
    for batch_df in batches:
        landing_zone.deliver(batch_df)
        job.catch_up(landing_zone.stream())
    return job.result()


def split_by_time(df: DataFrame, time_col: str, num_splits: int) -> list[DataFrame]:
    """Split ``df`` into consecutive, equal-length time ranges. Null times go in the first split."""
    timestamp = col(time_col)
    epoch = lit("1970-01-01").cast(df.schema[time_col].dataType)
    seconds = timestamp_diff("SECOND", epoch, timestamp)
    min_seconds, max_seconds = (
        bound or 0 for bound in df.agg(F.min(seconds), F.max(seconds)).first()
    )
    cutoffs = (
        min_seconds + (max_seconds - min_seconds + 1) * i // num_splits
        for i in range(1, num_splits)
    )
    # Literal bounds allow predicate pushdown, so the scan skips files outside the time range.
    before_cutoff = [
        timestamp < timestamp_add("SECOND", lit(cutoff), epoch) for cutoff in cutoffs
    ]
    before_cutoff.append(lit(True))
    predicates = [
        timestamp.isNull() | before_cutoff[0],
        *(
            ~before_start & before_end
            for before_start, before_end in pairwise(before_cutoff)
        ),
    ]
    return [df.where(predicate) for predicate in predicates]


def split_by_hash(
    df: DataFrame, key_cols: Sequence[str], num_splits: int
) -> list[DataFrame]:
    """Split ``df`` into roughly equal hash buckets. Use this for tables with no arrival time."""
    bucket = pmod(xxhash64(*cols(key_cols)), lit(num_splits))
    return [df.where(bucket == i) for i in range(num_splits)]
