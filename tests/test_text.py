"""Tests for line operators and glyph labels, using synthetic documents."""

from __future__ import annotations

import random
import unicodedata

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from statframe.functions.text import label_metrics
from statframe.operators import lines
from statframe.operators.fractions import (
    fraction_label,
    find_missing_digits,
    read_fractions,
    reduced_fractions,
)
from statframe.operators.glyphs import SECTION_MARKERS, standard_glyphs, transliterate
from statframe.operators.ordered import (
    SUM_AGGREGATE,
    Ordering,
    concat_ordered,
    aggregate_preceding,
)
from statframe.operators.uploads import UploadFormat
from statframe.sources.local import from_local
from tests.awkward_tables import EDGE_CASE_STRINGS
from tests.comparing import assert_rows_equal

LINE_SCHEMA = "doc long, line_no long, line_text string"

# Each entry is (line text, section tag, key-value pair, block number). Blocks run from ^su to }.
DOCUMENT = [
    ("'x': 'y',", None, ("x", "y"), None),
    ("superscript = {", "P", None, 1),
    ("'1': '¹',", "P", ("1", "¹"), 1),
    ("'2': '²', '3': '³',", "P", ("2", "²"), 1),
    ("}", "P", None, 1),
    ("subscript = { '1': '₁' }", "B", ("1", "₁"), 2),
    ("'lonely'", "B", None, None),
    ("fractions after subscript = {", "F", None, None),
    ("'1/2': '½',", "F", ("1/2", "½"), None),
    ("surely never closed", "F", None, 3),
    ("such a start opens nothing", "F", None, 3),
]
NUMBERED_LINES = [
    (doc, 9 * i, *line) for doc in (1, 2) for i, line in enumerate(DOCUMENT, start=1)
]


@pytest.fixture
def two_documents(spark):
    return from_local(spark, [row[:3] for row in reversed(NUMBERED_LINES)], LINE_SCHEMA)


def test_tags_pairs_and_blocks_do_not_leak_between_documents(two_documents, any_limits):
    tagged_df = lines.tag_sections(two_documents, "doc", SECTION_MARKERS).drop(
        "marker_line"
    )
    assert_rows_equal(tagged_df, [row[:4] for row in NUMBERED_LINES])

    pairs = [
        (doc, line_no, *pair, tag)
        for doc, line_no, _, tag, pair, _ in NUMBERED_LINES
        if pair
    ]
    assert_rows_equal(lines.extract_pairs(two_documents, "doc", SECTION_MARKERS), pairs)

    blocks = [(*row[:3], row[-1]) for row in NUMBERED_LINES if row[-1]]
    assert_rows_equal(lines.between_markers(two_documents, "doc", "^su", "[}]"), blocks)


def test_blocks_are_tracked_across_page_boundaries(spark, tiny_limits):
    texts = random.Random(6).choices(
        ["plain", None, "su", "}", "su }"], [40, 2, 2, 1, 1], k=3000
    )
    expected, block_no, is_open = [], 0, False
    for line_no, text in enumerate(texts, start=-500):
        if not is_open and text in ("su", "su }"):
            block_no, is_open = block_no + 1, True
        if is_open:
            expected.append((1, line_no, text, block_no))
            is_open = text not in ("}", "su }")
    lines_df = from_local(
        spark, [(1, *line) for line in enumerate(texts, start=-500)], LINE_SCHEMA
    )
    assert_rows_equal(lines.between_markers(lines_df, "doc", "^su", "[}]"), expected)


def test_number_and_tag_lines_matches_tag_sections(two_documents):
    texts_df = concat_ordered(two_documents, ["doc"], "line_no", "line_text").select(
        "doc", "body"
    )
    expected_df = lines.tag_sections(
        lines.number_lines(texts_df, "body"), "doc", SECTION_MARKERS
    )
    actual_df = lines.number_and_tag_lines(texts_df, "body", SECTION_MARKERS)
    assert_rows_equal(actual_df, expected_df.drop("marker_line"))


def test_number_lines_and_concat_ordered_round_trip(spark, any_limits):
    bodies = list(
        enumerate(
            [
                *filter(None, EDGE_CASE_STRINGS),
                "",
                "\n".join(map(str, range(700))) + "\n",
            ]
        )
    )
    numbered_df = lines.number_lines(
        from_local(spark, bodies, "doc long, body string"), "body"
    )
    concatenated_df = concat_ordered(
        numbered_df.repartition(5), ["doc"], "line_no", "line_text"
    )
    assert_rows_equal(concatenated_df.select("doc", "body"), bodies)


def test_running_total_handles_positions_across_full_int64_range(spark):
    rng = random.Random(4)
    sparse_positions = {
        rng.randrange(-(2**bits), 2**bits) for bits in range(1, 63) for _ in range(4)
    }
    positions = sorted(sparse_positions | {-(2**63), 2**63 - 1})
    df = from_local(spark, [(1, pos) for pos in positions], "doc int, at long")
    totals_df = aggregate_preceding(
        df, Ordering.measure(df, ["doc"], "at"), lit(1), SUM_AGGREGATE, "before"
    )
    assert_rows_equal(
        totals_df, [(1, pos, rank or None) for rank, pos in enumerate(positions)]
    )


def test_standard_labels_decompose_to_their_fractions(spark):
    fractions_df = reduced_fractions(spark).select("*", *label_metrics("f"))
    for row in fractions_df.collect():
        assert unicodedata.normalize("NFKD", row.f) == f"{row.n}⁄{row.d}"
    sums_df = fractions_df.agg(
        count("*"), *map(F.sum, ["r", "n", "d", "bl", "ul", "xs"])
    )
    assert_rows_equal(sums_df, [(45, 22.5, 187, 374, 340, 118, 56)])


def test_only_required_digits_are_reported_missing(spark):
    glyphs_df = standard_glyphs(spark).where(~col("utf8_text").isin("₃", "₇", "⁰"))
    assert_rows_equal(
        find_missing_digits(reduced_fractions(spark, 12, glyphs_df), glyphs_df),
        [("B7",), ("P0",)],
    )


def test_transliterate_keeps_nulls_or_raises_on_unmapped_characters(spark):
    df = from_local(spark, [("12",), ("1𝟟2",), (None,)], "t string")
    superscripts = {"1": "¹", "2": "²"}
    actual_df = df.select(
        transliterate("t", superscripts, "keep"),
        transliterate("t", superscripts, "null"),
    )
    assert_rows_equal(
        actual_df.toDF("kept", "strict"), [("¹²", "¹²"), ("¹𝟟²", None), (None, None)]
    )
    with pytest.raises(SparkRuntimeException, match=r"no glyph for '𝟟' \(U\+1D7DF\)"):
        df.select(transliterate("t", superscripts)).collect()


def test_upload_fields_must_match_declared_type(spark):
    texts = ["count|note", "7|a;b", "7.0|x", "99999999999|x", "|"]
    df = from_local(
        spark,
        [(1, line_no, text) for line_no, text in enumerate(texts, start=1)],
        LINE_SCHEMA,
    )
    upload_format = UploadFormat("doc", "count int, note string", sep="|")
    validated_df = upload_format.validate(df)
    assert_rows_equal(
        upload_format.accepted(validated_df), [(1, 2, 7, "a;b"), (1, 5, None, None)]
    )
    invalid_rows = [
        (1, line_no, "bad_number", texts[line_no - 1]) for line_no in (3, 4)
    ]
    assert_rows_equal(upload_format.quarantined(validated_df), invalid_rows)


@pytest.mark.parametrize("sep", ["'", "[']"])
def test_literal_and_regex_separators_split_identically(spark, sep):
    texts = ["", "'", "a", "''", "é'½'", "'𝟟'b'c'd", "a'b"]
    df = from_local(spark, [(text,) for text in (None, *texts)], "line_text string")
    for min_fields in (1, 3):
        expected = [
            (text, len(parts), parts[0], [*parts, None, None][2])
            for text in texts
            if len(parts := text.split("'")) >= min_fields
        ]
        assert_rows_equal(
            lines.split_fields(df, sep, {"first": 1, "third": 3}, min_fields), expected
        )


def test_fraction_labels_round_trip(spark):
    labelled_df = reduced_fractions(spark, 40).toDF("r", "f", "was_n", "was_d")
    parsed_df = read_fractions(labelled_df, "f").select("was_n", "was_d", "n", "d")
    assert_rows_equal(
        parsed_df, labelled_df.selectExpr("was_n", "was_d", "was_n AS n", "was_d AS d")
    )


def test_negative_fraction_labels_round_trip(spark):
    terms = range(-13, 14)
    pairs_df = from_local(
        spark, [(n, d) for n in terms for d in terms], "n long, d long"
    )
    labelled_df = fraction_label(pairs_df, standard_glyphs(spark)).toDF(
        "was_n", "was_d", "f"
    )
    parsed_df = read_fractions(labelled_df, "f").select("was_n", "was_d", "n", "d")
    assert_rows_equal(parsed_df, [(n, d, n, d) for n in terms for d in terms])


def test_read_fractions_parses_signs_and_mixed_numbers_but_ignores_decimals(spark):
    expected_by_text = {
        "-1/2": [(-1, None, -1, 2)],
        "⁻¹⁄₂": [(-1, None, -1, 2)],
        "2½": [(1, 2, 1, 2)],
        "(−12 3/4)": [(-1, -12, -3, 4)],
        "+3¹⁄₁₆": [(1, 3, 1, 16)],
        "↉": [(1, None, 0, 3)],
        "1/2-3/4.": [(1, None, 1, 2), (1, None, 3, 4)],
        "1.5 1/-2": [(-1, None, 1, -2)],
        **dict.fromkeys(["1.5/2", "3/4.5", "1,000/3", ".5/2", "1/2,000", "1/-2/3"], []),
    }
    texts_df = from_local(
        spark, [(text, text) for text in expected_by_text], "key string, text string"
    )
    parsed_df = read_fractions(texts_df, "text").select(
        "key", "sign", "whole", "n", "d"
    )
    assert_rows_equal(
        parsed_df,
        [(text, *row) for text, rows in expected_by_text.items() for row in rows],
    )


def test_read_fractions_parses_only_well_formed_fractions(spark):
    text = f"1½ on 1/22/2024, 007∕0 ²⁄ ⁄₃ ²/₁₀ {'9' * 20}⁄3 {'1' * 200_000}"
    parsed_df = read_fractions(
        from_local(spark, [(text,), (None,), ("",)], "text string"), "text"
    )
    expected = [(1, "glyph", 1, 2), (2, "plain", 7, 0), (3, "constructed", 2, 10)]
    assert_rows_equal(
        parsed_df.select("fraction_no", "form", "n", "d"),
        [*expected, (4, "plain", None, 3)],
    )


@pytest.mark.parametrize(
    "pattern", ["a}", "^a|é ", "a|", "^", r"a\|b", "(a|x)b", "a.", "[a|]"]
)
def test_grep_lines_matches_rlike_for_literal_and_regex_patterns(spark, pattern):
    texts = [None, "", "a}", "ba", "x\na", "é ", "a|b", "xb", "|"]
    df = from_local(spark, [(text,) for text in texts], "line_text string")
    assert_rows_equal(
        lines.grep_lines(df, pattern), df.where(df.line_text.rlike(pattern))
    )
