"""Read and write UTF-8 delimited files with a header.

The default is plain CSV, compatible with other tools: null is an empty field, the empty string is
``""``, and backslashes are literal. Quoted line breaks then require either one task per file or the
shuffle in :func:`read_records`. ``escaped`` files instead use backslash escapes for backslash, CR,
LF and NUL, so every record is a single line and files of any size are splittable.
"""

from __future__ import annotations

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    collect_list,
    format_string,
    lit,
    octet_length,
    raise_error,
    regexp_replace,
    sort_array,
    when,
)
from pyspark.sql.types import StringType, StructType

from statframe.functions.delimited import parse_fields_strict
from statframe.functions.names import col
from statframe.operators.ordered import SUM_AGGREGATE, Ordering, aggregate_preceding
from statframe.sources import filesystem
from statframe.sources.local import as_struct
from statframe.sources.text import read_lines
from statframe.sources.workspace import checkpoint_to_parquet

NULL_MARKER = r"\N"

# The backslash is escaped first and unescaped last. Its octal form avoids a doubled backslash,
# which could be mistaken for the start of another escape sequence.
_ESCAPES = {"\\": r"\134", "\r": r"\r", "\n": r"\n", "\0": r"\000"}
_DIALECT = {"header": True, "encoding": "UTF-8", "quote": '"', "escape": '"'}
_TIMESTAMP_MICROS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def write_csv(
    df: DataFrame,
    folder: str,
    sep: str = ";",
    escaped: bool = False,
    replace: bool = False,
) -> None:
    """Write ``df`` as CSV. With ``replace``, an existing folder is moved to a sibling backup.

    Plain files store null as an empty field. ``escaped`` files round-trip losslessly through
    :func:`read_csv`.
    """
    spark = df.sparkSession
    output_path = (
        filesystem.hidden_sibling_path(spark, folder, "draft") if replace else folder
    )
    (_transform_string_columns(df, _escape) if escaped else df).write.format(
        "csv"
    ).options(**_DIALECT).save(
        output_path,
        sep=sep,
        nullValue=NULL_MARKER if escaped else "",
        timestampFormat=f"{_TIMESTAMP_MICROS_FORMAT}XXX",
        timestampNTZFormat=_TIMESTAMP_MICROS_FORMAT,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        # In a single-column file, an unquoted blank field becomes a blank line, which readers skip.
        quoteAll=len(df.columns) == 1,
    )
    if replace:
        filesystem.commit_path(spark, output_path, folder, replace=True)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    sep: str = ";",
    escaped: bool = False,
    multi_line: bool = False,
    line_end: str | None = None,
    empty_text: bool = False,
) -> DataFrame:
    """Read delimited files, failing on a record or header that does not match ``schema``.

    Without a schema, types are inferred in an extra pass. Unless the files were written
    ``escaped``, backslashes are literal and an empty field is null. If quoted fields contain line
    breaks, set ``multi_line``, which reads each file in a single task, and pass the record
    separator as ``line_end``, or Spark may convert a quoted CRLF to LF. With ``empty_text``, a
    quoted empty field is read as an empty string.
    """
    # Spark reads any field equal to nullValue as null, so use a sentinel that no file contains.
    plain_null_value = uuid4().hex if empty_text else ""
    # charToEscapeQuoteEscaping defaults to NUL, which the parser would drop from quoted fields.
    df = spark.read.options(**_DIALECT, charToEscapeQuoteEscaping='"').csv(
        path,
        schema=schema,
        sep=sep,
        inferSchema=schema is None,
        enforceSchema=False,
        nullValue=NULL_MARKER if escaped else plain_null_value,
        multiLine=multi_line,
        lineSep=line_end,
        mode="FAILFAST",
    )
    return _transform_string_columns(df, _unescape) if escaped else df


def read_records(
    spark: SparkSession, path: str, schema: StructType | str, sep: str = ";"
) -> DataFrame:
    """Read plain CSV for auditing, as ``(path, line_no, record_text)`` plus the parsed fields.

    ``record_text`` is the raw record without its trailing LF or CRLF, and ``line_no`` is its first
    line. A header or record that does not strictly match ``schema`` fails the job with its line
    number. Files of any size are read in splits, even if they contain quoted line breaks.
    """
    struct = as_struct(schema)
    fields = F.col("_fields")
    is_header = F.col("line_no") == 1
    records_df = _merge_multiline_records(
        checkpoint_to_parquet(read_lines(spark, path), "lines")
    )
    df = records_df.withColumn(
        "record_text", regexp_replace("record_text", r"\r\z", "")
    )
    parsed_fields = parse_fields_strict(
        "record_text", len(struct), sep, bare_empty_is_null=True
    )
    is_valid = when(is_header, fields == lit(struct.names)).otherwise(
        fields.isNotNull()
    )
    error_message = format_string(
        "%s, line %d does not fit the schema", "path", "line_no"
    )
    is_data = when(is_valid, ~is_header).otherwise(raise_error(error_message))
    values = [
        fields[i].cast(field.dataType).alias(field.name)
        for i, field in enumerate(struct)
    ]
    return (
        df.withColumn("_fields", parsed_fields)
        .where(is_data)
        .select(*df.columns, *values)
    )


def _merge_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Merge lines into ``(path, line_no, record_text)`` records.

    A line with an odd number of quotes opens or closes a multiline record.
    """
    text = F.col("line_text")
    odd_lines_before = coalesce("_before", lit(0))
    is_odd = (octet_length(text) - octet_length(F.replace(text, lit('"')))) % 2 == 1
    ordering = Ordering.measure(lines_df, ["path"], "line_no")
    counted_df = aggregate_preceding(
        lines_df, ordering, when(is_odd, 1), SUM_AGGREGATE, "_before"
    )
    span_id = when(odd_lines_before % 2 == 1, odd_lines_before).when(
        is_odd, odd_lines_before + 1
    )
    sorted_lines = sort_array(collect_list(F.struct("line_no", text)))["line_text"]
    return (
        counted_df.groupBy("path", coalesce(-span_id, "line_no").alias("_record"))
        .agg(
            F.min("line_no").alias("line_no"),
            array_join(sorted_lines, "\n").alias("record_text"),
        )
        .drop("_record")
    )


def _transform_string_columns(
    df: DataFrame, transform: Callable[[Column], Column]
) -> DataFrame:
    string_columns = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    return df.withColumns({name: transform(col(name)) for name in string_columns})


def _escape(text: Column) -> Column:
    for character, escape in _ESCAPES.items():
        text = F.replace(text, lit(character), lit(escape))
    return text


def _unescape(text: Column) -> Column:
    for character, escape in reversed(_ESCAPES.items()):
        text = F.replace(text, lit(escape), lit(character))
    return text
