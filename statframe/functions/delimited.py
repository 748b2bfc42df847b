"""Delimited line parsing: simple splitting on a separator, or strict quote-aware parsing."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    char_length,
    concat,
    get,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    split,
    substr,
    substring_index,
    transform,
    when,
)

from statframe.functions.names import col

INTEGER_PATTERN = r"\A-?[0-9]++\z"
DECIMAL_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?\z"

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_FIELD = r'"[^"]*+(?:""[^"]*+)*+"'


@dataclass(frozen=True)
class DelimitedFields:
    """The fields of ``line`` split on the regular expression ``sep``, including empty fields.

    If ``sep`` is a single literal character, fields are extracted without a regex or an array.
    """

    line: Column
    sep: str

    def count(self) -> Column:
        """Return the number of fields."""
        if not self._is_plain:
            return array_size(split(self.line, self.sep))
        without_sep = replace(self.line, lit(self.sep), lit(""))
        return octet_length(self.line) - octet_length(without_sep) + 1

    def reach(self, min_fields: int) -> Column:
        """Return whether the line has at least ``min_fields`` fields."""
        if not self._is_plain or min_fields < 2:
            return self.count() >= min_fields
        return substring_index(self.line, self.sep, min_fields - 1) != self.line

    def pick(self, position: int) -> Column:
        """Return the field at the 1-based ``position``, or null if the line has fewer fields."""
        if not self._is_plain:
            return get(split(self.line, self.sep), position - 1)
        prefix = substring_index(self.line, self.sep, position)
        return when(self.reach(position), substring_index(prefix, self.sep, -1))

    @property
    def _is_plain(self) -> bool:
        return len(self.sep.encode()) == 1 and re.escape(self.sep) == self.sep


def escape_regex(text: str) -> str:
    """Escape ``text`` so that it matches literally in a regular expression."""
    return "".join(char if char.isalnum() else "\\" + char for char in text)


def parse_fields_strict(
    line: Column | str,
    num_fields: int,
    sep: str = ";",
    bare_empty_is_null: bool = False,
) -> Column:
    """Split and unquote a line. Return null unless it has exactly ``num_fields`` valid fields.

    A field enclosed in double quotes may contain the separator and escaped (doubled) quotes. Any
    other double quote makes the line malformed. Fields are not trimmed. Spark's CSV parser is not
    used because it repairs stray quotes and pads short lines, and validation must detect both.
    With ``bare_empty_is_null``, unquoted empty fields become null and quoted ones stay empty.
    """
    if len(sep) != 1 or sep == '"':
        raise ValueError(
            f"the separator must be one character other than a quote, not {sep!r}"
        )
    line, sep_regex = col(line), escape_regex(sep)
    field = rf'(?:{_QUOTED_FIELD}|[^{sep_regex}"]*+)'
    is_well_formed = line.rlike(
        rf"\A{field}(?:{sep_regex}{field}){{{num_fields - 1}}}\z"
    )
    raw = regexp_extract_all(concat(line, lit(sep)), lit(f"({field}){sep_regex}"), 1)
    parts = split(line, sep_regex)
    if bare_empty_is_null:
        raw = transform(raw, _null_if_empty)
        parts = transform(parts, _null_if_empty)
    unquoted = when(is_well_formed, transform(raw, _unquote))
    return when(line.contains('"'), unquoted).when(
        array_size(parts) == num_fields, parts
    )


def _null_if_empty(field: Column) -> Column:
    return when(field != "", field)


def _unquote(field: Column) -> Column:
    inner = substr(field, lit(2), char_length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )
