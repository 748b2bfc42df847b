"""Resumable, verified copying of all tables from one database to another in a chosen format."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    count_if,
    inline,
    isnan,
    lit,
    lower,
    octet_length,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import AtomicType, DoubleType, FloatType, StringType, StructField

from statframe.functions.names import col
from statframe.session import run_concurrently
from statframe.sources import catalog
from statframe.sources.catalog import EXTERNAL, MANAGED, Namespace, TableInfo
from statframe.sources.local import from_local

_CENSUS = (
    "table_name string, column_name string, table_type string, provider string, "
    "n_rows bigint, n_null bigint, n_nan bigint, text_bytes bigint"
)


class CopyMismatchError(RuntimeError):
    """Raised when a target table is not a valid copy of its source."""


def transfer_database(
    spark: SparkSession,
    source: str,
    target: str,
    folder: str,
    format: str = "parquet",
    at_most: int | None = None,
) -> list[str]:
    """Copy the ``source`` tables that are missing from ``target`` and return their names.

    Table names, table types, columns and rows are preserved, and views are skipped. Each external
    table is written to its own subfolder of ``folder``. ``at_most`` limits the tables copied per run.

    A copy gets its final name only after it is complete and has passed :func:`confirm_copy`, so an
    interrupted run is safe to retry. Tables already in ``target`` are verified but never
    overwritten: a different table type, format or content raises :class:`CopyMismatchError`.
    """
    source_tables = _list_persistent_tables(spark, source)
    target_namespace = Namespace(target, folder)
    catalog.create_database(spark, target)
    existing_tables = catalog.list_tables(spark, target)

    def copy_table(name: str) -> None:
        source_df = catalog.scan_table(spark, source_tables[name].name)
        verify = partial(confirm_copy, source_df, name=target_namespace.table(name))
        if source_tables[name].table_type == MANAGED:
            catalog.save_managed(
                source_df, target_namespace.table(name), format, verify
            )
        else:
            catalog.save_external(
                source_df,
                target_namespace.table(name),
                target_namespace.path(name),
                format,
                verify,
            )

    def verify_existing_table(name: str) -> None:
        actual = catalog.describe_table(spark, target_namespace.table(name))
        expected = source_tables[name]
        if (actual.table_type, str(actual.provider).lower()) != (
            expected.table_type,
            format.lower(),
        ):
            raise CopyMismatchError(
                f"{actual.name} is no {expected.table_type} table in {format}"
            )
        source_df, target_df = (
            catalog.scan_table(spark, info.name) for info in (expected, actual)
        )
        confirm_copy(source_df, target_df, actual.name)

    run_concurrently(
        spark,
        [
            partial(verify_existing_table, name)
            for name in source_tables
            if name in existing_tables
        ],
    )
    tables_to_copy = [name for name in source_tables if name not in existing_tables][
        :at_most
    ]
    run_concurrently(spark, [partial(copy_table, name) for name in tables_to_copy])
    return tables_to_copy


def confirm_copy(rows: DataFrame, copied: DataFrame, name: str) -> None:
    """Raise :class:`CopyMismatchError` if the columns or rows differ, ignoring row order.

    Compares row counts and two checksums (sums of 64-bit row hashes) to avoid shuffling rows.
    """
    if rows.dtypes != copied.dtypes:
        raise CopyMismatchError(
            f"{name} has the columns {copied.dtypes}, not {rows.dtypes}"
        )
    checksum_jobs = [partial(_compute_checksums, df) for df in (rows, copied)]
    expected, actual = run_concurrently(rows.sparkSession, checksum_jobs)
    if actual != expected:
        raise CopyMismatchError(
            f"the {actual.n} rows of {name} are not the {expected.n} of its source"
        )


def profile_database_columns(spark: SparkSession, database: str) -> DataFrame:
    """Return the table type, format and column statistics for every column of every table.

    ``n_null`` excludes NaN and empty strings, and ``text_bytes`` is the total UTF-8 byte length.
    """
    profile_dfs = [from_local(spark, [], _CENSUS)]
    for name, info in _list_persistent_tables(spark, database).items():
        table_df = catalog.scan_table(spark, info.name)
        column_profiles = array(
            *(_column_profile_struct(name, info, field) for field in table_df.schema)
        )
        profile_dfs.append(
            table_df.agg(column_profiles.alias("entries")).select(inline("entries"))
        )
    return reduce(DataFrame.union, profile_dfs)


def _list_persistent_tables(spark: SparkSession, database: str) -> dict[str, TableInfo]:
    names = catalog.list_tables(spark, database)
    info_by_name = {
        name: catalog.describe_table(spark, f"{database}.{name}") for name in names
    }
    return {
        name: info
        for name, info in info_by_name.items()
        if info.table_type in (MANAGED, EXTERNAL)
    }


def _compute_checksums(df: DataFrame) -> Row:
    # xxhash64 skips nulls, so encode them explicitly: with a null flag, or as JSON when nested.
    hash_inputs = []
    for field in df.schema:
        column = col(field.name)
        is_atomic = isinstance(field.dataType, AtomicType)
        hash_inputs += [
            column.isNull(),
            column if is_atomic else to_json(struct(column)),
        ]
    checksums = [
        F.sum(xxhash64(lit(seed), *hash_inputs).cast("decimal(38,0)"))
        for seed in (1, 2)
    ]
    return df.agg(count("*").alias("n"), array(*checksums).alias("sums")).first()


def _column_profile_struct(
    table_name: str, info: TableInfo, field: StructField
) -> Column:
    column = col(field.name)
    zero = lit(0).cast("long")
    is_float = isinstance(field.dataType, DoubleType | FloatType)
    is_string = isinstance(field.dataType, StringType)
    return struct(
        lit(table_name).alias("table_name"),
        lit(field.name).alias("column_name"),
        lit(info.table_type).alias("table_type"),
        lower(lit(info.provider)).alias("provider"),
        count("*").alias("n_rows"),
        count_if(column.isNull()).alias("n_null"),
        (count_if(isnan(column)) if is_float else zero).alias("n_nan"),
        (coalesce(F.sum(octet_length(column)), zero) if is_string else zero).alias(
            "text_bytes"
        ),
    )
