"""Read and write relational database tables over JDBC."""

from __future__ import annotations

import logging
import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import array_distinct, percentile_approx
from pyspark.sql.types import NumericType

from statframe.functions.names import col
from statframe.operators.missing import missing_as_null
from statframe.session import is_local_mode
from statframe.sources import filesystem
from statframe.sources.workspace import (
    new_folder_path,
    unique_name,
    checkpoint_to_parquet,
)

log = logging.getLogger(__name__)

SETTING_PREFIX = "spark.statframe.jdbc."
BUFFER_ROWS = 10_000

_LOAD_ATTEMPTS = 3
_CREDENTIALS_IN_URL = re.compile(
    r"\b(user(name)?|uid|password|pwd|\w*token|\w*secret)\s*=|//[^/;?]*@|:\w+/[^/@]+@",
    re.IGNORECASE,
)
# Rename statements, by JDBC subprotocol, for databases that cannot rename with ALTER TABLE.
_RENAME = {
    "db2": "RENAME TABLE {} TO {}",
    "derby": "RENAME TABLE {} TO {}",
    "sqlserver": "EXEC sp_rename '{}', '{}'",
}
_TABLE_NAME = re.compile(r"([A-Za-z]\w*\.)?[A-Za-z]\w*")


@dataclass(frozen=True)
class Database:
    """A database's JDBC URL, connection properties and maximum number of concurrent connections.

    URLs show up in query plans and logs, so credentials are accepted only as ``properties``.
    """

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def __post_init__(self) -> None:
        if _CREDENTIALS_IN_URL.search(self.url):
            raise ValueError(
                "pass credentials as connection properties, not in the JDBC URL"
            )

    @classmethod
    def for_session(cls, spark: SparkSession) -> Database:
        """Return the database configured by ``spark.statframe.jdbc.*``, or an embedded fallback.

        ``url`` and ``connections`` set those fields. Any other setting under the prefix, such as
        ``user`` or ``password``, becomes a connection property.
        """
        if spark.conf.get(SETTING_PREFIX + "url", None) is None:
            return cls.embedded(spark)
        settings = {
            key.removeprefix(SETTING_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTING_PREFIX)
        }
        url = settings.pop("url")
        connections = int(settings.pop("connections", cls.connections))
        return cls(url, settings, connections)

    @classmethod
    def embedded(cls, spark: SparkSession) -> Database:
        """Return a new Derby database embedded in the driver JVM, with no server or port."""
        if not is_local_mode(spark):
            raise RuntimeError(
                f"executors cannot see an embedded database; set {SETTING_PREFIX}url"
            )
        folder = filesystem.qualify_path(spark, new_folder_path(spark, "derby"))
        if not folder.startswith("file:"):
            return cls(f"jdbc:derby:memory:{unique_name('db')};create=true")
        filesystem.make_folder(spark, folder)
        home = folder.removeprefix("file:")
        spark._jvm.java.lang.System.setProperty(
            "derby.stream.error.file", f"{home}/derby.log"
        )
        return cls(f"jdbc:derby:{home}/db;create=true")


def read_jdbc(
    spark: SparkSession,
    database: Database,
    table: str,
    split_on: str | None = None,
    fetch_rows: int = BUFFER_ROWS,
) -> DataFrame:
    """Read a table in batched fetches, optionally range-partitioned on ``split_on``.

    The partition column must be numeric, date or timestamp, and should be indexed. It is scanned
    first and its quantiles are used as partition bounds, so partitions are balanced even when its
    values are unevenly distributed. Rows where it is null are included.
    """
    _check_table_name(table)
    reader = _reader(spark, database).options(dbtable=table, fetchsize=fetch_rows)
    if split_on is None or not (
        bounds := _compute_partition_bounds(spark, database, table, split_on)
    ):
        return reader.load()
    column = _dialect(spark, database).quoteIdentifier(split_on)
    ranges = [
        f"{column} >= {low} AND {column} < {high}" for low, high in pairwise(bounds)
    ]
    predicates = [
        f"{column} < {bounds[0]}",
        *ranges,
        f"{column} >= {bounds[-1]}",
        f"{column} IS NULL",
    ]
    return reader.jdbc(database.url, table, predicates=predicates).coalesce(
        database.connections
    )


def write_jdbc(
    df: DataFrame, database: Database, table: str, index_on: str | None = None
) -> int:
    """Create or replace a table, and return its row count. NaN and infinities become null.

    A task that commits and then loses its executor is retried, which would duplicate its rows.
    Rows are therefore loaded into a staging table, which replaces the target only if its row count
    matches. ``df`` is checkpointed once and reused for the count and every load attempt.
    """
    _check_table_name(table)
    spark = df.sparkSession
    checkpoint_df = checkpoint_to_parquet(missing_as_null(df), "jdbc_rows")
    expected_count = checkpoint_df.count()
    staging = unique_name(table)
    try:
        for _ in range(_LOAD_ATTEMPTS):
            loaded_count = _load(checkpoint_df, database, staging)
            if loaded_count == expected_count:
                _promote_staging_table(spark, database, staging, table, index_on)
                return loaded_count
            log.warning(
                "%s holds %d rows instead of %d", staging, loaded_count, expected_count
            )
        raise RuntimeError(f"could not load exactly {expected_count} rows for {table}")
    except Exception:
        with _transaction(spark, database) as connection:
            _drop_table_if_exists(connection, staging)
        raise


def _compute_partition_bounds(
    spark: SparkSession, database: Database, table: str, key: str
) -> list[str]:
    """Return partition bounds, as SQL literals, that split the keys evenly across connections."""
    column = _dialect(spark, database).quoteIdentifier(key)
    min_max_query = f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}"
    min_key, max_key = _reader(spark, database).load(query=min_max_query).collect()[0]
    if min_key == max_key or database.connections == 1:
        return []
    if not isinstance(min_key, date):
        min_key, max_key = int(min_key), int(max_key)
    options = {
        "lowerBound": min_key,
        "upperBound": max_key,
        "numPartitions": database.connections,
    }
    reader = _reader(spark, database).options(
        fetchsize=BUFFER_ROWS, partitionColumn=key, **options
    )
    keys_df = reader.load(dbtable=table).select(col(key).alias("key"))
    quantiles = [i / database.connections for i in range(1, database.connections)]
    bounds_df = keys_df.agg(
        array_distinct(percentile_approx("key", quantiles)).cast("array<string>")
    )
    is_numeric = isinstance(keys_df.schema["key"].dataType, NumericType)
    return [bound if is_numeric else f"'{bound}'" for bound in bounds_df.first()[0]]


def _load(rows: DataFrame, database: Database, table: str) -> int:
    writer = rows.write.options(
        batchsize=BUFFER_ROWS, numPartitions=database.connections
    )
    writer.jdbc(
        database.url, table, mode="overwrite", properties=dict(database.properties)
    )
    count_query = f"SELECT COUNT(*) AS n FROM {table}"
    return int(
        _reader(rows.sparkSession, database).load(query=count_query).collect()[0][0]
    )


def _promote_staging_table(
    spark: SparkSession,
    database: Database,
    staging: str,
    table: str,
    index_on: str | None,
) -> None:
    rename_template = _RENAME.get(
        database.url.split(":")[1], "ALTER TABLE {} RENAME TO {}"
    )
    rename_sql = rename_template.format(staging, table.rpartition(".")[2])
    with _transaction(spark, database) as connection:
        if index_on is not None:
            column = _dialect(spark, database).quoteIdentifier(index_on)
            create_index_sql = (
                f"CREATE INDEX {unique_name('by_key')} ON {staging} ({column})"
            )
            connection.createStatement().execute(create_index_sql)
        _drop_table_if_exists(connection, table)
        connection.createStatement().execute(rename_sql)


def _drop_table_if_exists(connection, table: str) -> None:
    metadata = connection.getMetaData()
    identifier = table.upper() if metadata.storesUpperCaseIdentifiers() else table
    identifier = (
        identifier.lower() if metadata.storesLowerCaseIdentifiers() else identifier
    )
    schema, _, name = identifier.rpartition(".")
    candidates = metadata.getTables(
        connection.getCatalog(), schema or connection.getSchema(), name, None
    )
    table_exists = False
    while not table_exists and candidates.next():
        table_exists = candidates.getString("TABLE_NAME") == name
    candidates.close()
    if table_exists:
        connection.createStatement().execute(f"DROP TABLE {table}")


@contextmanager
def _transaction(spark: SparkSession, database: Database) -> Iterator:
    """Yield a raw JDBC connection in a transaction, for SQL that Spark's data source cannot run."""
    properties = spark._jvm.java.util.Properties()
    for key, value in database.properties.items():
        properties.setProperty(key, value)
    connection = spark._jvm.java.sql.DriverManager.getConnection(
        database.url, properties
    )
    try:
        connection.setAutoCommit(False)
        yield connection
        connection.commit()
    finally:
        connection.rollback()
        connection.close()


def _reader(spark: SparkSession, database: Database) -> DataFrameReader:
    return spark.read.format("jdbc").options(url=database.url, **database.properties)


def _dialect(spark: SparkSession, database: Database):
    return spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(database.url)


def _check_table_name(table: str) -> None:
    if not _TABLE_NAME.fullmatch(table):
        raise ValueError(f"not a plain table name: {table!r}")
