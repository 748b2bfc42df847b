"""Managed and external tables in the Spark catalog."""

from __future__ import annotations

import json
import logging
import secrets
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from statframe.functions.names import quoted
from statframe.sources import filesystem
from statframe.sources.local import from_local
from statframe.sources.workspace import new_folder_path, unique_name

log = logging.getLogger(__name__)

MANAGED = "MANAGED"
EXTERNAL = "EXTERNAL"

# Validation callback that runs on staged data before it is published. Raises to reject the data.
Check = Callable[[DataFrame], None]


@dataclass(frozen=True)
class TableInfo:
    """Catalog metadata for a table."""

    name: str
    table_type: str
    provider: str | None
    location: str | None
    n_columns: int


@dataclass(frozen=True)
class Namespace:
    """A database together with the folder that holds its external tables and other files."""

    database: str
    folder: str

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> Namespace:
        """Create an empty scratch database that stores all its files in the shared folder."""
        root = new_folder_path(spark, label)
        namespace = cls(unique_name(label), f"{root}/external")
        create_database(spark, namespace.database, location=f"{root}/managed")
        log.info("Created the scratch database %s in %s", namespace.database, root)
        return namespace

    def table(self, name: str) -> str:
        """Return the qualified name of a table in this database."""
        return f"{self.database}.{name}"

    def path(self, name: str) -> str:
        """Return the path for an external table or file in this namespace."""
        return f"{self.folder}/{name}"


def create_database(
    spark: SparkSession, database: str, location: str | None = None
) -> None:
    """Create the database if it does not exist. Managed tables are stored under ``location``."""
    statement = f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)}"
    if location is not None:
        escaped = location.replace("\\", "\\\\").replace("'", "\\'")
        statement += f" LOCATION '{escaped}'"
    spark.sql(statement)


def reset_namespace(
    spark: SparkSession, database: str, tables: Iterable[str] = (), drop: bool = False
) -> None:
    """Drop the given tables if they exist, then drop the database if ``drop`` is set.

    External tables keep their files. A database that still contains tables is not dropped: Spark
    raises ``SCHEMA_NOT_EMPTY``.
    """
    create_database(spark, database)
    for table in tables:
        spark.sql(f"DROP TABLE IF EXISTS {_quote_identifier(database)}.{quoted(table)}")
    if drop:
        spark.sql(f"DROP DATABASE {_quote_identifier(database)} RESTRICT")


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a table by name."""
    return spark.table(name)


def list_tables(spark: SparkSession, database: str) -> list[str]:
    """Return the sorted table names in the database, excluding temporary views."""
    tables = spark.sql(f"SHOW TABLES FROM {_quote_identifier(database)}").collect()
    return sorted(row.tableName for row in tables if not row.isTemporary)


def describe_table(spark: SparkSession, name: str) -> TableInfo:
    """Return the table's type, storage format, location and column count."""
    metadata = json.loads(
        spark.sql(f"DESCRIBE EXTENDED {_quote_identifier(name)} AS JSON").collect()[0][
            0
        ]
    )
    location = metadata.get("location")
    return TableInfo(
        name=name,
        table_type=metadata["type"],
        provider=metadata.get("provider"),
        location=location and filesystem.qualify_path(spark, unquote(location)),
        n_columns=len(metadata["columns"]),
    )


def save_managed(
    df: DataFrame, name: str, format: str = "parquet", check: Check | None = None
) -> DataFrame:
    """Save ``df`` as a managed table, replacing any table of that name, and read it back.

    Rows are written to a staging table that is then swapped in, so a failed or interrupted write
    leaves the old table readable and does not block a retry. Only an interruption between the
    swap's DROP and RENAME statements leaves the table missing, until the call is retried.
    """
    spark = df.sparkSession
    staging = unique_name(f"{name}_staging")
    _ensure_parent_database(spark, name)
    df.write.format(format).saveAsTable(staging)
    if check is not None:
        try:
            check(scan_table(spark, staging))
        except Exception:
            spark.sql(f"DROP TABLE {_quote_identifier(staging)}")
            raise
    if spark.catalog.tableExists(name):
        spark.sql(f"DROP TABLE {_quote_identifier(name)}")

    database_folder = describe_table(spark, staging).location.rpartition("/")[0]
    folder = f"{database_folder}/{name.rpartition('.')[2].lower()}"
    if filesystem.has_data_files(spark, folder):
        raise FileExistsError(
            f"{folder} holds data that no table owns; the new rows are {staging}"
        )
    filesystem.move_to_backup(spark, folder)
    spark.sql(
        f"ALTER TABLE {_quote_identifier(staging)} RENAME TO {_quote_identifier(name)}"
    )
    _check_table_type(spark, name, MANAGED)
    return scan_table(spark, name)


def save_external(
    df: DataFrame,
    name: str,
    folder: str,
    format: str = "parquet",
    check: Check | None = None,
) -> bool:
    """Write ``df`` to ``folder`` and register it as an external table, unless the table exists.

    Returns whether this call published the table. Raises if the folder contains unrelated data.

    The folder is first registered as a pending table, which is renamed once the write completes.
    Readers therefore never see a partially written table, and the next call can distinguish an
    interrupted run from unrelated data and complete it.
    """
    spark = df.sparkSession
    if spark.catalog.tableExists(name):
        return False

    # Qualify the path, since the catalog resolves relative paths against the database location.
    pending = f"{name}_pending"
    folder = filesystem.qualify_path(spark, folder)
    pending_exists = spark.catalog.tableExists(pending)
    if pending_exists and describe_table(spark, pending).location != folder:
        raise FileExistsError(
            f"{pending} exists and points to another folder than {folder}"
        )
    if not (pending_exists and filesystem.exists(spark, f"{folder}/_SUCCESS")):
        if filesystem.has_data_files(spark, folder):
            raise FileExistsError(
                f"{folder} holds data, but the catalog has no table {name}"
            )
        if not pending_exists:
            _ensure_parent_database(spark, name)
            filesystem.make_folder(spark, folder)
            spark.catalog.createTable(
                pending, path=folder, source=format, schema=df.schema
            )
        _write_isolated_attempt(df, folder, format)
    if check is not None:
        spark.catalog.refreshTable(pending)
        check(scan_table(spark, pending))

    spark.sql(
        f"ALTER TABLE {_quote_identifier(pending)} RENAME TO {_quote_identifier(name)}"
    )
    _check_table_type(spark, name, EXTERNAL)
    return True


def audit_tables(
    spark: SparkSession, database: str, table_names: Sequence[str], folder: str
) -> DataFrame:
    """Report whether each expected table exists, along with its type, dimensions and format.

    ``in_chosen_folder`` indicates whether the table's catalog location is ``folder``.
    """
    catalog_tables = list_tables(spark, database)
    location = filesystem.qualify_path(spark, folder)
    rows = []
    for name in table_names:
        if name.lower() not in catalog_tables:
            rows.append((name, False, None, None, None, None, None))
            continue
        info = describe_table(spark, f"{database}.{name}")
        size = info.n_columns, scan_table(spark, info.name).count()
        rows.append(
            (
                name,
                True,
                info.table_type,
                info.location == location,
                *size,
                info.provider,
            )
        )
    return from_local(
        spark,
        rows,
        "table_name string, is_listed boolean, table_type string, in_chosen_folder boolean, "
        "n_columns int, n_rows bigint, provider string",
    )


def tear_down_database(
    spark: SparkSession, database: str, table_names: Sequence[str]
) -> DataFrame:
    """Drop the given tables and the database, and report on each table that existed.

    Returns ``(table_name, table_type, rows_before, listed_after, rows_left)``, where ``rows_left``
    counts the rows still readable at the table's location.
    """
    catalog_tables = list_tables(spark, database)
    existing_tables = [name for name in table_names if name.lower() in catalog_tables]
    table_infos = [
        describe_table(spark, f"{database}.{name}") for name in existing_tables
    ]
    row_counts = [scan_table(spark, info.name).count() for info in table_infos]
    reset_namespace(spark, database, table_names, drop=True)
    rows = [
        (
            name,
            info.table_type,
            count,
            spark.catalog.tableExists(info.name),
            _count_rows_at_location(spark, info),
        )
        for name, info, count in zip(
            existing_tables, table_infos, row_counts, strict=True
        )
    ]
    return from_local(
        spark,
        rows,
        "table_name string, table_type string, rows_before bigint, listed_after boolean, "
        "rows_left bigint",
    )


def _count_rows_at_location(spark: SparkSession, info: TableInfo) -> int:
    if not filesystem.has_data_files(spark, info.location):
        return 0
    return spark.read.format(info.provider).load(info.location).count()


def _write_isolated_attempt(df: DataFrame, folder: str, format: str) -> None:
    # With the default attempt ID, the job commit would pick up task output left by a failed run.
    options = {
        "mapreduce.job.application.attempt.id": secrets.randbelow(2**31),
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": True,
    }
    df.write.format(format).mode("append").options(**options).save(folder)


def _quote_identifier(name: str) -> str:
    return ".".join(quoted(part) for part in name.split("."))


def _ensure_parent_database(spark: SparkSession, table: str) -> None:
    database, _, _ = table.rpartition(".")
    if database:
        create_database(spark, database)


def _check_table_type(spark: SparkSession, name: str, expected: str) -> None:
    actual = describe_table(spark, name).table_type
    if actual != expected:
        raise RuntimeError(f"the catalog calls {name} {actual}, not {expected}")
