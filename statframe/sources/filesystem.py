"""Helpers for folder listings and small files on any file system that Spark can read."""

from __future__ import annotations

import logging
import re
from urllib.parse import quote
from uuid import uuid4

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, so that equivalent paths compare equal."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def arrow_uri(qualified_path: str) -> str:
    """Convert a path from :func:`qualify_path` to a URI that tasks can pass to ``pyarrow.fs``."""
    return quote(re.sub("^s3a:", "s3:", qualified_path), safe="/:@")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def has_data_files(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder has any entry that Spark's readers would not skip as hidden."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return False
    entries = file_system.listStatusIterator(hadoop_path)
    while entries.hasNext():
        if not entries.next().getPath().getName().startswith(("_", ".")):
            return True
    return False


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create the folder and its parents if they do not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)


def hidden_sibling_path(spark: SparkSession, path: str, label: str) -> str:
    """Return a unique sibling of ``path`` that is hidden from Spark's readers."""
    parent, _, name = qualify_path(spark, path).rpartition("/")
    return f"{parent}/_{label}-{uuid4().hex[:12]}-{name}"


def move_to_backup(spark: SparkSession, path: str) -> str | None:
    """Move ``path``, if it exists, to a hidden sibling and return the backup path."""
    if not exists(spark, path):
        return None
    backup_path = hidden_sibling_path(spark, path, "earlier")
    rename(spark, path, backup_path)
    log.info("What lay at %s is kept as %s", path, backup_path)
    return backup_path


def commit_path(
    spark: SparkSession, draft: str, path: str, replace: bool = False
) -> None:
    """Commit the staged file or folder ``draft`` by renaming it to ``path``.

    With ``replace``, existing data is backed up with :func:`move_to_backup` and restored if the
    rename fails.
    """
    backup_path = move_to_backup(spark, path) if replace else None
    try:
        rename(spark, draft, path)
    finally:
        if backup_path is not None and not exists(spark, path):
            rename(spark, backup_path, path)


def rename(spark: SparkSession, source: str, path: str) -> None:
    """Move a file or folder to ``path``, which must not already exist."""
    file_system, target = resolve_hadoop_path(spark, path)
    if file_system.exists(target):
        raise FileExistsError(path)
    if not file_system.rename(resolve_hadoop_path(spark, source)[1], target):
        raise OSError(f"could not move {source} to {path}")


def write_file_atomically(
    spark: SparkSession, path: str, content: str | bytes = "", replace: bool = False
) -> None:
    """Write a small file atomically through a staging path. See :func:`commit_path`."""
    if not replace and exists(spark, path):
        raise FileExistsError(path)
    staging_path = hidden_sibling_path(spark, path, "draft")
    file_system, hadoop_path = resolve_hadoop_path(spark, staging_path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(content.encode() if isinstance(content, str) else content)
    finally:
        stream.close()
    commit_path(spark, staging_path, path, replace)
