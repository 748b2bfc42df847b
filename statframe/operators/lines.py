"""Operators for line-oriented text.

A lines DataFrame has ``line_no`` and ``line_text`` columns, plus a document identifier.
Row order is not significant, and ``line_no`` may have gaps.

``markers`` maps regular expressions to tags. A matching line starts a section with that tag.
If several patterns match, the last one listed takes precedence.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    collect_list,
    count_if,
    expr,
    get,
    inline,
    last,
    lit,
    posexplode,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from statframe import limits
from statframe.functions.delimited import DelimitedFields
from statframe.functions.names import col, cols, quoted
from statframe.functions.numeric import exact_quotient
from statframe.functions.text import matches
from statframe.operators.ordered import (
    MAX_AGGREGATE,
    SUM_AGGREGATE,
    Ordering,
    aggregate_preceding,
)
from statframe.sources.workspace import checkpoint

# Splitting a line like 'key': 'value' on quotes gives five fields; the key is 2 and the value is 4.
_PAIR_FIELDS = {"key": 2, "value": 4}
_PAIR_MIN_FIELDS = 5


def number_lines(df: DataFrame, body_col: str) -> DataFrame:
    """Replace ``body_col`` with one row per line, numbered from 1. Only LF ends a line."""
    other_cols = cols(name for name in df.columns if name != body_col)
    explode_expr = posexplode(split(col(body_col), "\n")).alias("_index", "line_text")
    line_no = (F.col("_index").cast("long") + 1).alias("line_no")
    return df.select(*other_cols, explode_expr).select(
        *other_cols, line_no, "line_text"
    )


def grep_lines(lines: DataFrame, pattern: str) -> DataFrame:
    """Return the lines that contain a match for the regular expression."""
    return lines.where(matches("line_text", pattern))


def split_fields(
    lines: DataFrame, sep: str, fields: Mapping[str, int], min_fields: int = 1
) -> DataFrame:
    """Split on the regular expression ``sep`` and keep lines with at least ``min_fields`` fields.

    Adds ``n_fields`` and one column per entry in ``fields``, which maps names to 1-based positions.
    """
    line_fields = DelimitedFields(F.col("line_text"), sep)
    field_cols = {name: line_fields.pick(position) for name, position in fields.items()}
    return lines.where(line_fields.reach(min_fields)).withColumns(
        {"n_fields": line_fields.count(), **field_cols}
    )


def marker_tag(line: Column | str, markers: Mapping[str, str]) -> Column:
    """Return the tag of the last marker that matches the line, or null if none does."""
    tags = [when(matches(line, pattern), tag) for pattern, tag in markers.items()]
    return coalesce(*reversed(tags))


def tag_sections(
    lines: DataFrame, doc_col: str, markers: Mapping[str, str]
) -> DataFrame:
    """Add each line's section ``tag`` and the ``marker_line`` that starts the section."""
    marked_df = lines.withColumn("_tag", marker_tag("line_text", markers))
    return _forward_fill_tags(marked_df, Ordering.measure(lines, [doc_col], "line_no"))


def number_and_tag_lines(
    df: DataFrame, body_col: str, markers: Mapping[str, str]
) -> DataFrame:
    """Like :func:`number_lines`, but also add each line's section ``tag``.

    No shuffle is needed because each document is a single row: it is split into sections at its
    marker lines, and each section is exploded into lines.
    """
    other_cols = cols(name for name in df.columns if name != body_col)
    lines, starts = F.col("_lines"), F.col("_starts")

    def tag_line(line: Column, index: Column) -> Column:
        return struct(index.alias("offset"), marker_tag(line, markers).alias("tag"))

    def build_section(start: Column, index: Column) -> Column:
        end = coalesce(get(starts, index + 1)["offset"], array_size(lines))
        content = F.slice(lines, start["offset"] + 1, end - start["offset"])
        return struct(start["offset"], start["tag"], content)

    line_tags = transform(lines, tag_line)
    section_starts = F.filter(
        line_tags, lambda x: (x["offset"] == 0) | x["tag"].isNotNull()
    )
    sections = inline(transform(starts, build_section)).alias(
        "_offset", "tag", "_content"
    )
    line_no = F.col("_offset").cast("long") + F.col("_index") + 1
    return (
        df.withColumn("_lines", split(col(body_col), "\n"))
        .withColumn("_starts", section_starts)
        .select(*other_cols, sections)
        .select("*", posexplode("_content").alias("_index", "line_text"))
        .select(*other_cols, line_no.alias("line_no"), "line_text", "tag")
    )


def between_markers(lines: DataFrame, doc_col: str, start: str, end: str) -> DataFrame:
    """Return the lines of each block from a ``start`` match to the next ``end`` match, inclusive.

    A block may open and close on the same line, ignores nested start markers, and runs to the end
    of the document if unclosed. ``block_no`` numbers each document's blocks from 1.

    The text is scanned twice regardless of document length: once to compute the initial state of
    each page of consecutive lines, and once to read the lines of pages that overlap a block.
    """
    is_start = F.col("_starts")
    is_end = F.col("_ends")
    flagged_df = lines.withColumns(
        {
            "_page": exact_quotient(
                "line_no", lit(limits.BLOCK_ROWS.of(lines.sparkSession))
            ),
            "_starts": coalesce(matches("line_text", start), lit(False)),
            "_ends": coalesce(matches("line_text", end), lit(False)),
        }
    )
    page_window = Window.partitionBy(col(doc_col), "_page").orderBy("line_no")
    # Regardless of prior state, a block is closed after an end line and open after a start-only line.
    is_open_after = last(when(is_start | is_end, ~is_end), ignorenulls=True)
    preceding_window = page_window.rowsBetween(Window.unboundedPreceding, -1)
    n_opened_in_page = count_if(~F.col("_was_open")).over(page_window)
    return (
        flagged_df.join(_count_blocks_by_page(flagged_df, doc_col), [doc_col, "_page"])
        .withColumn(
            "_was_open", coalesce(is_open_after.over(preceding_window), "_begins_open")
        )
        .where(F.col("_was_open") | is_start)
        .select(
            *cols(lines.columns),
            (F.col("_opened") + n_opened_in_page).alias("block_no"),
        )
    )


def extract_pairs(
    lines: DataFrame, doc_col: str, markers: Mapping[str, str], quote: str = "'"
) -> DataFrame:
    """Extract the first two quoted strings of each line as ``(doc_col, line_no, key, value, tag)``.

    Lines with fewer than two are dropped. ``quote`` is a regular expression. Only the key-value
    pairs and marker tags are shuffled.
    """
    line_fields = DelimitedFields(F.col("line_text"), quote)
    pair = when(
        line_fields.reach(_PAIR_MIN_FIELDS), struct(*_pair_columns(line_fields))
    )
    filtered_df = lines.where(is_marker_or_entry(markers, quote)).select(
        col(doc_col),
        "line_no",
        pair.alias("_pair"),
        marker_tag("line_text", markers).alias("_tag"),
    )
    tagged_df = _forward_fill_tags(
        filtered_df, Ordering.measure(lines, [doc_col], "line_no")
    )
    return tagged_df.where(F.col("_pair").isNotNull()).select(
        col(doc_col), "line_no", "_pair.*", "tag"
    )


def extract_pairs_from_texts(
    df: DataFrame,
    doc_col: str,
    body_col: str,
    markers: Mapping[str, str],
    quote: str = "'",
) -> DataFrame:
    """Like :func:`extract_pairs`, for input with one complete document per row."""
    tagged_df = number_and_tag_lines(
        df.select(*cols([doc_col, body_col])), body_col, markers
    )
    return tagged_pairs(tagged_df, doc_col, quote)


def is_marker_or_entry(markers: Mapping[str, str], quote: str = "'") -> Column:
    """Return a predicate for the lines that can affect the result of :func:`extract_pairs`."""
    is_entry = DelimitedFields(F.col("line_text"), quote).reach(_PAIR_MIN_FIELDS)
    return is_entry | marker_tag("line_text", markers).isNotNull()


def tagged_pairs(tagged_df: DataFrame, doc_col: str, quote: str = "'") -> DataFrame:
    """Like :func:`extract_pairs`, for lines that already have a ``tag`` column."""
    line_fields = DelimitedFields(F.col("line_text"), quote)
    entries = tagged_df.where(line_fields.reach(_PAIR_MIN_FIELDS))
    return entries.select(col(doc_col), "line_no", *_pair_columns(line_fields), "tag")


def _count_blocks_by_page(flagged_df: DataFrame, doc_col: str) -> DataFrame:
    """Return ``(doc_col, _page, _begins_open, _opened)`` for each page that overlaps a block.

    ``_opened`` is the number of blocks opened on preceding pages.
    """
    marker = when(expr("_starts OR _ends"), struct("line_no", "_starts", "_ends"))
    markers = sort_array(collect_list(marker)).alias("_all")
    block_starts_sql = (
        "filter(_all, (each, i) -> each._starts AND nvl(get(_all, i - 1)._ends, true))"
    )
    pages_df = flagged_df.groupBy(col(doc_col), "_page").agg(markers)
    summary_df = checkpoint(
        pages_df.selectExpr(
            quoted(doc_col),
            "_page",
            "NOT try_element_at(_all, -1)._ends AS _leaves_open",
            "get(_all, 0)._starts <=> true AS _starts_first",
            f"size({block_starts_sql}) AS _opens",
        )
    )
    ordering = Ordering.measure(summary_df, [doc_col], "_page")
    end_state = when(F.col("_leaves_open").isNotNull(), struct("_page", "_leaves_open"))
    initial_state_df = aggregate_preceding(
        summary_df, ordering, end_state, MAX_AGGREGATE, "_state"
    ).withColumn("_begins_open", expr("_state._leaves_open <=> true"))
    n_new_blocks = expr("_opens - int(_begins_open AND _starts_first)")
    counts_df = aggregate_preceding(
        initial_state_df, ordering, n_new_blocks, SUM_AGGREGATE, "_opened"
    ).fillna(0, "_opened")
    overlapping_df = counts_df.where("_begins_open OR _opens > 0")
    return overlapping_df.select(col(doc_col), "_page", "_begins_open", "_opened")


def _pair_columns(line_fields: DelimitedFields) -> list[Column]:
    return [
        line_fields.pick(position).alias(name)
        for name, position in _PAIR_FIELDS.items()
    ]


def _forward_fill_tags(marked_df: DataFrame, ordering: Ordering) -> DataFrame:
    """Replace ``_tag`` with the forward-filled ``tag`` and the ``marker_line`` that set it."""
    marker = struct(F.col("line_no").alias("marker_line"), F.col("_tag").alias("tag"))
    row_marker = when(F.col("_tag").isNotNull(), marker)
    active_marker = coalesce(row_marker, "_earlier")
    return (
        aggregate_preceding(marked_df, ordering, row_marker, MAX_AGGREGATE, "_earlier")
        .withColumns(
            {"tag": active_marker["tag"], "marker_line": active_marker["marker_line"]}
        )
        .drop("_tag", "_earlier")
    )
