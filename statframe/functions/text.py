"""Column expressions that measure and transform Unicode text without trimming or normalising it."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    from_json,
    instr,
    left,
    lit,
    octet_length,
    split,
    substr,
    transform,
    translate,
    when,
)

from statframe.functions.names import col

FRACTION_SLASH = "\N{FRACTION SLASH}"
BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

_PLAIN_PATTERN = re.compile(r"\^?[^\\^$.|?*+()\[{]+")


def byte_length(text: Column | str) -> Column:
    """Return the length in UTF-8 bytes."""
    return octet_length(col(text))


def char_length(text: Column | str) -> Column:
    """Return the length in code points."""
    return F.char_length(col(text))


def char_index(text: Column | str, substring: str) -> Column:
    """Return the 1-based code point position of the first ``substring``, or 0 if not found."""
    return instr(col(text), substring)


def label_metrics(text: Column | str) -> list[Column]:
    """Return byte length ``bl``, code point length ``ul`` and fraction slash position ``xs``."""
    return [
        byte_length(text).alias("bl"),
        char_length(text).alias("ul"),
        char_index(text, FRACTION_SLASH).alias("xs"),
    ]


def characters(text: Column | str) -> Column:
    """Split the text into an array of code points. An empty string yields an empty array."""
    return array_remove(split(col(text), ""), "")


def matches(text: Column | str, pattern: str) -> Column:
    """Return whether the regular expression matches anywhere in the text.

    An alternation of literals, each optionally anchored with ``^``, bypasses the regex engine.
    """
    text, branches = col(text), pattern.split("|")
    if not all(map(_PLAIN_PATTERN.fullmatch, branches)):
        return text.rlike(pattern)
    conditions = (
        text.startswith(b[1:]) if b[0] == "^" else text.contains(b) for b in branches
    )
    return reduce(or_, conditions)


def remove_prefix(text: Column | str, prefix: str) -> Column:
    """Remove one leading ``prefix`` from the text, if present."""
    text = col(text)
    return when(text.startswith(prefix), substr(text, lit(len(prefix) + 1))).otherwise(
        text
    )


def remove_suffix(text: Column | str, suffix: str) -> Column:
    """Remove one trailing ``suffix`` from the text, if present."""
    text = col(text)
    without_suffix = left(text, F.char_length(text) - len(suffix))
    return when(text.endswith(suffix), without_suffix).otherwise(text)


def remove_characters(text: Column | str, chars: Iterable[str]) -> Column:
    """Remove all occurrences of the code points in ``chars`` from the text."""
    return translate(col(text), "".join(chars), "")


def map_characters(text: Column | str, mapping: Mapping[str, str]) -> Column:
    """Replace code points according to ``mapping``, leaving unmapped ones unchanged.

    Replacements can be any length and are not mapped recursively.
    """
    text = col(text)
    # ``translate`` handles single characters and deletions, but treats NUL as a deletion.
    complex_keys = [
        key for key, glyph in mapping.items() if len(glyph) > 1 or glyph == "\0"
    ]
    simple_keys = sorted(
        mapping.keys() - set(complex_keys), key=lambda k: (mapping[k] == "", k)
    )
    translated = translate(
        text, "".join(simple_keys), "".join(mapping[k] for k in simple_keys)
    )
    if not complex_keys:
        return translated

    lookup = from_json(lit(json.dumps(mapping)), "map<string, string>")
    mapped_chars = transform(
        characters(text), lambda char: coalesce(lookup[char], char)
    )
    needs_lookup = remove_characters(text, complex_keys) != text
    return when(needs_lookup, array_join(mapped_chars, "")).otherwise(translated)


def map_characters_strict(text: Column | str, mapping: Mapping[str, str]) -> Column:
    """Apply :func:`map_characters`, returning null if any code point is unmapped."""
    return when(remove_characters(text, mapping) == "", map_characters(text, mapping))
