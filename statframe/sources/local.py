"""Create DataFrames from small driver-side datasets using Arrow."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def as_struct(schema: StructType | str) -> StructType:
    """Return ``schema`` as a ``StructType``, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def from_local(
    spark: SparkSession,
    data: pd.DataFrame | Iterable[Sequence],
    schema: StructType | str | None = None,
) -> DataFrame:
    """Create a Spark DataFrame from a pandas DataFrame or an iterable of rows. NaN becomes null.

    pandas columns are matched to ``schema`` by name, and their types are inferred if no schema is
    given. Row values are matched by position. The result is a local relation, so using it does not
    start a Python worker.
    """
    spark_schema = None if schema is None else as_struct(schema)
    arrow_schema = None if spark_schema is None else to_arrow_schema(spark_schema)
    if isinstance(data, pd.DataFrame):
        table = pa.Table.from_pandas(data, schema=arrow_schema, preserve_index=False)
    elif arrow_schema is None:
        raise ValueError("plain rows need a schema")
    else:
        columns = list(zip(*data, strict=True)) or [()] * len(arrow_schema)
        arrays = [
            pa.array(values, field.type, from_pandas=True)
            for values, field in zip(columns, arrow_schema, strict=True)
        ]
        table = pa.table(arrays, schema=arrow_schema)
    return spark.createDataFrame(table, spark_schema)
