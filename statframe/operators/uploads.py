"""Validation, casting and type inference for delimited files loaded as a table of lines.

Line 1 of each file is its header. One trailing CR is stripped from every line, and fields are
parsed by :func:`statframe.functions.delimited.parse_fields_strict`.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count_if,
    get,
    inline_outer,
    lit,
    nullif,
    struct,
    when,
)
from pyspark.sql.types import (
    IntegralType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from statframe.functions.delimited import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    parse_fields_strict,
)
from statframe.functions.names import col
from statframe.functions.text import BYTE_ORDER_MARK, remove_prefix, remove_suffix
from statframe.sources.local import as_struct

OK = "ok"
BAD_SHAPE = "bad_shape"
BAD_NUMBER = "bad_number"
SKIPPED = "skipped"
STATUSES = (OK, BAD_SHAPE, BAD_NUMBER, SKIPPED)

_TYPES_BY_WIDTH = ("empty", "integer", "double", "string")


@dataclass(frozen=True)
class UploadFormat:
    """An upload's file ID column (``doc``) and schema of string and numeric fields (``record``)."""

    doc: str
    record: StructType | str
    sep: str = ";"

    @property
    def fields(self) -> list[StructField]:
        """The fields of the record schema, in order."""
        fields = as_struct(self.record).fields
        if not all(
            isinstance(field.dataType, StringType | NumericType) for field in fields
        ):
            raise TypeError("upload fields must be text or numbers")
        return fields

    def validate(self, lines: DataFrame) -> DataFrame:
        """Validate each line against the schema: ``(doc, line_no, status, raw_text, *fields)``.

        Headers, null lines and empty lines are skipped. Accepted lines have typed values, with
        null for an empty field. Rejected lines keep their ``raw_text`` instead.
        """
        fields, status = self.fields, F.col("status")
        tokens = [nullif(F.col("_fields")[i], lit("")) for i in range(len(fields))]
        errors = [
            _is_invalid_number(raw, field)
            for raw, field in zip(tokens, fields, strict=True)
        ]
        is_blank = coalesce("line_text", lit("")).isin("", "\r")
        status_expr = (
            when((F.col("line_no") == 1) | is_blank, SKIPPED)
            .when(F.col("_fields").isNull(), BAD_SHAPE)
            .when(reduce(or_, errors), BAD_NUMBER)
            .otherwise(OK)
        )
        values = [
            when(status == OK, raw.try_cast(field.dataType)).alias(field.name)
            for raw, field in zip(tokens, fields, strict=True)
        ]
        raw_text = when(status.isin(BAD_SHAPE, BAD_NUMBER), F.col("line_text"))
        parsed = self._with_fields(lines).withColumn("status", status_expr)
        return parsed.select(
            col(self.doc), "line_no", status, raw_text.alias("raw_text"), *values
        )

    def accepted(self, validated: DataFrame) -> DataFrame:
        """Return the valid, typed records: ``(doc, line_no, *fields)``."""
        return validated.where(F.col("status") == OK).drop("status", "raw_text")

    def quarantined(self, validated: DataFrame) -> DataFrame:
        """Return the rejected lines: ``(doc, line_no, reason, raw_text)``."""
        rejected = validated.where(F.col("status").isin(BAD_SHAPE, BAD_NUMBER))
        reason = F.col("status").alias("reason")
        return rejected.select(col(self.doc), "line_no", reason, "raw_text")

    def status_counts(self, validated: DataFrame) -> DataFrame:
        """Count each file's lines by status, with one ``n_<status>`` column per status."""
        counts = [
            count_if(F.col("status") == status).alias(f"n_{status}")
            for status in STATUSES
        ]
        return validated.groupBy(col(self.doc)).agg(*counts)

    def infer_types(self, lines: DataFrame) -> DataFrame:
        """Infer each file's schema: header names and the narrowest types for its well-formed lines.

        Returns ``(doc, field_no, column_name, inferred_type, n_values, n_empty)``.
        """
        fields = F.col("_fields")
        is_header = F.col("line_no") == 1
        indices = range(len(self.fields))
        type_ids = [
            when(~is_header, _narrowest_type_index(fields[i])).alias(f"_w{i}")
            for i in indices
        ]
        header = when(is_header, fields).alias("_header")
        column_stats = [
            struct(
                lit(i + 1).alias("field_no"),
                F.max("_header")[i].alias("column_name"),
                get(lit(list(_TYPES_BY_WIDTH)), F.max(f"_w{i}")).alias("inferred_type"),
                count_if(F.col(f"_w{i}") > 0).alias("n_values"),
                count_if(F.col(f"_w{i}") == 0).alias("n_empty"),
            )
            for i in indices
        ]
        return (
            self._with_fields(lines)
            .select(col(self.doc), header, *type_ids)
            .groupBy(col(self.doc))
            .agg(array(*column_stats).alias("_columns"))
            .select(col(self.doc), inline_outer("_columns"))
            .where(F.col("inferred_type").isNotNull())
        )

    def _with_fields(self, lines: DataFrame) -> DataFrame:
        line = F.col("line_text")
        without_bom = when(F.col("line_no") == 1, remove_prefix(line, BYTE_ORDER_MARK))
        cleaned = lines.withColumn("_line", without_bom.otherwise(line))
        cleaned = cleaned.withColumn("_line", remove_suffix("_line", "\r"))
        return cleaned.withColumn(
            "_fields", parse_fields_strict("_line", len(self.fields), self.sep)
        )


def _narrowest_type_index(text: Column) -> Column:
    """Return the ``_TYPES_BY_WIDTH`` index of the narrowest type that can represent ``text``."""
    return (
        when(text == "", 0)
        .when(text.rlike(INTEGER_PATTERN), 1)
        .when(text.rlike(DECIMAL_PATTERN), 2)
        .when(text.isNotNull(), 3)
    )


def _is_invalid_number(text: Column, field: StructField) -> Column:
    if not isinstance(field.dataType, NumericType):
        return lit(False)
    pattern = (
        INTEGER_PATTERN if isinstance(field.dataType, IntegralType) else DECIMAL_PATTERN
    )
    return text.isNotNull() & (
        ~text.rlike(pattern) | text.try_cast(field.dataType).isNull()
    )
