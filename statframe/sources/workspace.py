"""Working storage that outlives any executor: the folder named by ``spark.checkpoint.dir``."""

from __future__ import annotations

import logging
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from statframe.session import is_local_mode
from statframe.sources.filesystem import resolve_hadoop_path

log = logging.getLogger(__name__)

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_working_folders: ContextVar[list[str]] = ContextVar("working_folders")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors.

    The folder must be configured except in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="statframe-")
        log.info(
            "%s is not set, so working data goes to %s", CHECKPOINT_SETTING, folder
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def unique_name(prefix: str) -> str:
    """Generate a folder, view or database name that is unique across runs."""
    return f"{prefix}_{uuid4().hex[:12]}"


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path inside the shared folder."""
    return f"{get_shared_folder(spark)}/statframe/{unique_name(prefix)}"


def working_folder(spark: SparkSession, prefix: str) -> str:
    """Return a :func:`new_folder_path` for intermediate data.

    Inside a :func:`tidied_up` block, the folder is registered for deletion on exit.
    """
    folder = new_folder_path(spark, prefix)
    _working_folders.get([]).append(folder)
    return folder


@contextmanager
def tidied_up(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the working folders that this thread created inside the block.

    DataFrames that read from those folders must be written or collected before the block exits.
    """
    created_folders: list[str] = []
    token = _working_folders.set(created_folders)
    try:
        yield
    finally:
        _working_folders.reset(token)
        for folder in created_folders:
            file_system, hadoop_path = resolve_hadoop_path(spark, folder)
            file_system.delete(hadoop_path, True)


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared folder and truncate its lineage. Intended for aggregates."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_to_parquet(
    df: DataFrame, prefix: str = "copy", compression: str | None = None
) -> DataFrame:
    """Like :func:`checkpoint`, but write Parquet so later scans benefit from column pruning."""
    folder = working_folder(df.sparkSession, prefix)
    df.write.parquet(folder, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def snapshot(df: DataFrame, name: str) -> DataFrame:
    """Materialize ``df`` as a temporary view that is unaffected by later changes to its source."""
    checkpoint_to_parquet(df, "snapshot").createOrReplaceTempView(name)
    return df.sparkSession.table(name)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of the block. Lost partitions are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()
