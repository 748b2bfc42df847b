"""Helpers for running NumPy and Arrow code in Spark tasks on size-limited batch slices."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterator, Sequence
from importlib import resources
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from statframe.functions.names import col
from statframe.sources.filesystem import qualify_path, write_file_atomically
from statframe.sources.workspace import new_folder_path

Columns = Sequence[pa.Array | np.ndarray | list]

SLICE_BYTES = 1 << 20

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_shipping_lock = threading.Lock()


def derive_columns(
    df: DataFrame,
    input_cols: Sequence[str],
    func: Callable[..., Columns],
    output_ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Replace ``input_cols`` with the columns that ``func`` computes from them.

    ``func`` takes one Arrow array per input column and returns one sequence of the same length per
    field in ``output_ddl``. Other columns pass through unless an output column has the same name.
    """
    derived_schema = StructType.fromDDL(output_ddl)
    passthrough_schema = df.drop(*input_cols, *derived_schema.names).schema
    num_passthrough = len(passthrough_schema)

    def append_derived(*columns: pa.Array) -> Columns:
        return [*columns[:num_passthrough], *func(*columns[num_passthrough:])]

    names = [*passthrough_schema.names, *input_cols]
    source_df = df.select(
        *(col(name).alias(f"column_{i}") for i, name in enumerate(names))
    )
    return map_slices(
        source_df,
        append_derived,
        StructType([*passthrough_schema, *derived_schema]),
        slice_bytes,
    )


def map_slices(
    df: DataFrame,
    func: Callable[..., Columns],
    schema: StructType | str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to the columns of each slice of ``df`` and return its output as a DataFrame.

    Each slice is at most ``slice_bytes``, unless it consists of a single oversized row.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    names = schema.names
    types = [to_arrow_type(field.dataType) for field in schema]

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sub_batch in _split_batch(batch, slice_bytes):
                yield pa.record_batch(
                    list(map(_as_arrow, func(*sub_batch.columns), types)), names
                )

    return map_batches(df, process_partition, schema)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Call ``mapInArrow`` after making this library importable on the executors."""
    _ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def _split_batch(batch: pa.RecordBatch, max_bytes: int) -> Iterator[pa.RecordBatch]:
    if batch.num_rows > 1 and batch.nbytes > max_bytes:
        mid = batch.num_rows // 2
        yield from _split_batch(batch.slice(0, mid), max_bytes)
        yield from _split_batch(batch.slice(mid), max_bytes)
    elif batch.num_rows:
        yield batch


def _as_arrow(values: pa.Array | np.ndarray | list, kind: pa.DataType) -> pa.Array:
    return values if isinstance(values, pa.Array) else pa.array(values, kind)


def _ship_library(spark: SparkSession) -> None:
    """Distribute the library source to current and future executors, once per application."""
    sc = spark.sparkContext
    with _shipping_lock:
        if sc in _shipped_contexts:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for name, source in _iter_source_files(
                resources.files("statframe"), "statframe"
            ):
                archive.writestr(name, source)
        path = qualify_path(spark, f"{new_folder_path(spark, 'library')}.zip")
        write_file_atomically(spark, path, buffer.getvalue())
        sc.addPyFile(path)
        _shipped_contexts.add(sc)


def _iter_source_files(folder, name: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{name}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{name}/{entry.name}", entry.read_bytes()
