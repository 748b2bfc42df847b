"""SparkSession configuration and helpers for partition sizing and concurrent execution."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

_MAX_CONCURRENT_STEPS = 4
_MAX_TASKS = 200_000

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Recording the Python call site of every Column call makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_LOCAL_DEFAULTS = {
    # Opening a local file is cheap, so even a table of a few megabytes is worth splitting.
    "spark.sql.files.openCostInBytes": str(256 * 1024),
    # A single session needs no artifact isolation; without it, generated code is compiled only once.
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session on ``local_cores`` threads, or on the ``spark-submit`` master."""
    builder = SparkSession.builder.appName("statframe").config(map=_DEFAULTS)
    if local_cores is not None:
        builder = builder.master(f"local[{local_cores}]").config(map=_LOCAL_DEFAULTS)
        builder = builder.config("spark.sql.shuffle.partitions", local_cores)
    return builder.config(map=dict(settings or {})).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where tasks run in the driver JVM."""
    master = spark.conf.get("spark.master")
    return master == "local" or master.startswith("local[")


def estimate_task_count(
    spark: SparkSession, total_work: float, work_per_task: int
) -> int:
    """Estimate the partition count for a compute-intensive stage with a relatively small input.

    Adaptive query execution coalesces partitions by byte size, so it would run such a stage as a
    single task.
    """
    return min(
        max(
            math.ceil(total_work / work_per_task), spark.sparkContext.defaultParallelism
        ),
        _MAX_TASKS,
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession, steps: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent steps concurrently so that straggler tasks do not leave executors idle.

    If a step fails, its exception is raised after all other steps have finished.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
