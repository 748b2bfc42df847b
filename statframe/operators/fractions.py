"""Reduce, generate and label fractions with numerator ``n`` and denominator ``d``.

A fraction's label ``f`` is the glyph mapped to ``n/d``, regardless of glyph type. If there is no
such entry, it is constructed from superscript digits, the fraction slash and subscript digits.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    array_union,
    coalesce,
    collect_list,
    concat,
    explode,
    flatten,
    from_json,
    get,
    inline,
    least,
    left,
    lit,
    map_filter,
    map_from_entries,
    map_keys,
    posexplode,
    position,
    regexp_extract,
    regexp_extract_all,
    struct,
    substring_index,
    transform,
    translate,
    when,
)

from statframe.functions.names import col, cols
from statframe.functions.numeric import exact_quotient, finite, gcd
from statframe.functions.text import FRACTION_SLASH, characters, map_characters_strict
from statframe.operators.glyphs import (
    DIGITS,
    FRACTION_GLYPHS,
    SUBSCRIPT,
    SUBSCRIPT_DIGITS,
    SUBSCRIPT_MINUS,
    SUPERSCRIPT,
    SUPERSCRIPT_DIGITS,
    SUPERSCRIPT_MINUS,
    character_maps,
    to_ascii_form,
    standard_glyphs,
)
from statframe.operators.joins import join_lookup, lookup_first
from statframe.operators.relational import expand_range, first_per_key
from statframe.sources.workspace import checkpoint

_FRACTION_KEY_PATTERN = r"\A-?[0-9]+/-?[0-9]+\z"
_SLASHES = f"/{FRACTION_SLASH}\N{DIVISION SLASH}"
_MINUS = "-\N{MINUS SIGN}"
_READABLE_GLYPHS = FRACTION_GLYPHS + "\N{VULGAR FRACTION ZERO THIRDS}"
# A match cannot start inside a decimal, a comma-grouped number or a date. Matching only from the
# start of a digit sequence keeps the search linear.
_NUMBER_PATTERN = f"(?<![0-9.])(?<![0-9][,{_SLASHES}])(?<![0-9][{_SLASHES}]-)[0-9]++"
_SIGN_PATTERN = f"(?:(?<![\\p{{L}}\\p{{N}}])[{_MINUS}+])?"
_PLAIN_FRACTION_PATTERN = (
    f"{_NUMBER_PATTERN}[{_SLASHES}]-?[0-9]++(?![.,][0-9]|[{_SLASHES}]-?[0-9])"
)
_CONSTRUCTED_FRACTION_PATTERN = (
    f"(?<![{SUPERSCRIPT_DIGITS}])[{SUPERSCRIPT_DIGITS}]++"
    f"[{_SLASHES}]{SUBSCRIPT_MINUS}?[{SUBSCRIPT_DIGITS}]++"
)
_WRITTEN_FRACTION_PATTERN = (
    f"{SUPERSCRIPT_MINUS}{_CONSTRUCTED_FRACTION_PATTERN}"
    f"|{_SIGN_PATTERN}(?:(?:{_NUMBER_PATTERN} ?)?(?:[{_READABLE_GLYPHS}]|{_CONSTRUCTED_FRACTION_PATTERN})|(?:{_NUMBER_PATTERN} )?{_PLAIN_FRACTION_PATTERN})"
)
# Captures the sign, the whole part and the fractional part of a match.
_FRACTION_PARTS_PATTERN = f"([{_MINUS}]?)[+]?(?:([0-9]++)(?![{_SLASHES}]) ?)?(.+)"


def fraction_key() -> Column:
    """Return the lookup key ``n/d`` as a base-10 string."""
    return concat(F.col("n").cast("string"), lit("/"), F.col("d").cast("string"))


def reduce_to_lowest_terms(df: DataFrame) -> DataFrame:
    """Add ``divisor``, ``is_coprime``, and the lowest terms ``reduced_n`` and ``reduced_d``.

    ``reduced_d`` is positive. Both reduced columns are null if ``d`` is 0.
    """
    divisor, d = F.col("divisor"), F.col("d")
    signed_divisor = when(d > 0, divisor).when(d < 0, -divisor)
    return df.withColumn("divisor", gcd("n", "d")).withColumns(
        {
            "is_coprime": divisor == 1,
            "reduced_n": exact_quotient("n", signed_divisor),
            "reduced_d": exact_quotient("d", signed_divisor),
        }
    )


def expand_fractions(
    df: DataFrame, min_d: Column | str, max_d: Column | str
) -> DataFrame:
    """Explode each row into the reduced proper fractions ``r = n/d`` with ``d`` in its bounds."""
    clamped_min_d = when(col(min_d) < 2, 2).otherwise(col(min_d))
    denominators_df = expand_range(df, clamped_min_d, max_d, "d", spread=False)
    fractions_df = expand_range(denominators_df, lit(1), F.col("d") - 1, "n")
    return fractions_df.where(gcd("n", "d") == 1).withColumn(
        "r", F.col("n") / F.col("d")
    )


def fraction_label(df: DataFrame, glyphs: DataFrame) -> DataFrame:
    """Add the label ``f`` from a glyph table. It is null if a character has no glyph.

    Fractions are not reduced before labelling, and a minus sign is looked up like a digit.
    """
    superscript_map, subscript_map = _digit_maps(glyphs)
    constructed_label = concat(
        map_characters_strict(F.col("n").cast("string"), superscript_map),
        lit(FRACTION_SLASH),
        map_characters_strict(F.col("d").cast("string"), subscript_map),
    )
    lookup_df = glyphs.where(F.col("ascii_text").rlike(_FRACTION_KEY_PATTERN)).select(
        F.col("ascii_text").alias("_key"),
        F.col("glyph_no").alias("_place"),
        F.col("utf8_text").alias("f"),
    )
    keyed_df = df.withColumn("_key", fraction_key())
    return lookup_first(
        keyed_df, lookup_df, ["_key"], ["_place"], "f", constructed_label
    ).drop("_key", "_place")


def nearest_fraction(df: DataFrame, value_col: str, max_d: int = 12) -> DataFrame:
    """Add the mixed number ``whole + n/d`` nearest to ``value_col``, with ``d`` up to ``max_d``.

    The fraction is reduced and less than 1, and ties round down. All three columns are null for
    values outside [0, 2^53); above that range, doubles cannot represent every integer.
    """
    if max_d < 1:
        raise ValueError(f"max_d must be at least 1, not {max_d}")
    value = finite(value_col)
    remainder = F.col("_rest")
    best = F.col("_best")
    floor = F.floor(when((value >= 0) & (value < 2.0**53), value))

    def build_candidate(d: int, offset: int) -> Column:
        n = F.floor(remainder * d) + offset
        # Equivalent fractions tie on the first two fields, so the smallest d (lowest terms) wins.
        sort_keys = [F.abs(remainder - n / d).alias("gap"), (n / d).alias("r")]
        return struct(*sort_keys, lit(d).cast("long").alias("d"), n.alias("n"))

    nearest = least(
        *(build_candidate(d, offset) for d in range(1, max_d + 1) for offset in (0, 1))
    )
    carry = exact_quotient(best["n"], best["d"])
    return (
        df.withColumns({"_floor": floor, "_rest": value - floor})
        .withColumn("_best", when(remainder.isNotNull(), nearest))
        .withColumns(
            {
                "whole": F.col("_floor") + carry,
                "n": best["n"] % best["d"],
                "d": best["d"],
            }
        )
        .drop("_floor", "_rest", "_best")
    )


def with_mixed_number_label(df: DataFrame, glyphs: DataFrame) -> DataFrame:
    """Add ``label``: ``whole``, followed by the fraction's label unless ``n`` is 0."""
    fraction = when(F.col("n") == 0, "").otherwise(F.col("f"))
    label = concat(F.col("whole").cast("string"), fraction)
    return fraction_label(df, glyphs).withColumn("label", label).drop("f")


def reduced_fractions(
    spark: SparkSession, max_d: int = 12, glyphs: DataFrame | None = None
) -> DataFrame:
    """Return ``(r, f, n, d)`` for every reduced fraction between 0 and 1 with ``d <= max_d``."""
    glyphs = standard_glyphs(spark) if glyphs is None else glyphs
    return fraction_label(_all_fractions(spark, max_d), glyphs).select(
        "r", "f", "n", "d"
    )


def read_fractions(df: DataFrame, text_col: str) -> DataFrame:
    """Parse ``text_col`` into one row per fraction and drop it. This is the inverse of labelling.

    Adds a 1-based ``fraction_no``, the matched ``spelling``, its ``form`` (``glyph``,
    ``constructed`` or ``plain``), its ``sign`` (1 or -1), and ``whole``, ``n`` and ``d``. The last
    three are null on 64-bit overflow and are signed, so the value is ``whole + n/d``. ``whole`` is
    the integer directly or one space before the fraction, or null if there is none.

    A hyphen after a letter or digit is not treated as a sign. Digits that are part of ``1.5``,
    ``1,000`` or ``1/2/2024`` are not parsed as fractions.
    """
    other_cols = cols(name for name in df.columns if name != text_col)
    fraction_text = F.col("_bare")
    matches = regexp_extract_all(col(text_col), lit(_WRITTEN_FRACTION_PATTERN), 0)
    minus, whole, fraction = (
        regexp_extract("spelling", _FRACTION_PARTS_PATTERN, group)
        for group in (1, 2, 3)
    )
    glyph_no = position(fraction_text, lit(_READABLE_GLYPHS))
    script_chars = (
        SUPERSCRIPT_DIGITS + SUBSCRIPT_DIGITS + SUPERSCRIPT_MINUS + SUBSCRIPT_MINUS
    )
    ascii_fraction = coalesce(
        get(lit([to_ascii_form(glyph) for glyph in _READABLE_GLYPHS]), glyph_no - 1),
        translate(fraction_text, script_chars + _SLASHES, 2 * DIGITS + "--///"),
    )
    is_plain = left(fraction_text, lit(1)).between("0", "9")
    form = when(glyph_no > 0, "glyph").when(is_plain, "plain").otherwise("constructed")
    n, d = (substring_index("_ascii", "/", side) for side in (1, -1))
    return (
        df.select(*other_cols, posexplode(matches).alias("fraction_no", "spelling"))
        .withColumns(
            {
                "_minus": translate(minus, _MINUS, "--"),
                "_whole": whole,
                "_bare": fraction,
            }
        )
        .withColumn("_ascii", concat("_minus", ascii_fraction))
        .select(
            *other_cols,
            (F.col("fraction_no") + 1).alias("fraction_no"),
            "spelling",
            form.alias("form"),
            when(n.startswith("-") == d.startswith("-"), 1).otherwise(-1).alias("sign"),
            concat("_minus", "_whole").try_cast("long").alias("whole"),
            n.try_cast("long").alias("n"),
            d.try_cast("long").alias("d"),
        )
    )


def find_missing_digits(labelled_df: DataFrame, glyphs: DataFrame) -> DataFrame:
    """Return the distinct ``digit`` keys (e.g. ``P7``) of unlabelled fractions with no glyph."""
    superscript_map, subscript_map = _digit_maps(glyphs)
    known_keys = [SUPERSCRIPT + char for char in superscript_map] + [
        SUBSCRIPT + char for char in subscript_map
    ]
    required_df = labelled_df.where(F.col("f").isNull()).select(
        explode(_required_slots()).alias("digit")
    )
    return required_df.where(~F.col("digit").isin(known_keys)).distinct()


def build_document_glyph_lookups(
    docs: DataFrame, entries: DataFrame, doc_col: str, max_d: int
) -> DataFrame:
    """Build each document's glyph lookup for fractions with ``d`` up to ``max_d``.

    Returns ``(doc_col, own, lacking)``. ``own`` maps slots (lookup keys such as ``P7`` or ``1/2``)
    to the document's first glyph for each. Only slots that a fraction can use are collected, so the
    map size is bounded regardless of document length. ``lacking`` lists the missing digit slots
    required by fractions that have no glyph of their own.
    """
    key = F.col("ascii_text")
    glyph_type = F.col("glyph_type")
    slot = F.col("slot")
    n, d = (substring_index(key, "/", side).try_cast("long") for side in (1, -1))
    is_in_range = (n < d) & (d <= max_d)
    is_fraction = (
        key.contains("/") & key.rlike(r"\A[1-9][0-9]*/[1-9][0-9]*\z") & is_in_range
    )
    is_digit = key.isin(*DIGITS) & glyph_type.isin(SUPERSCRIPT, SUBSCRIPT)
    slot_expr = when(is_digit, concat(glyph_type, key)).otherwise(key).alias("slot")
    filtered_df = entries.where(is_digit | is_fraction).where(
        is_digit | (gcd(n, d) == 1)
    )
    slots_df = filtered_df.select(col(doc_col), slot_expr, "line_no", "utf8_text")

    deduplicated_df = first_per_key(slots_df, [doc_col, "slot"], ["line_no"])
    fraction_cols = {
        "n": substring_index(slot, "/", 1),
        "d": substring_index(slot, "/", -1),
    }
    lookups = (
        deduplicated_df.withColumns(fraction_cols)
        .groupBy(col(doc_col))
        .agg(
            map_from_entries(collect_list(struct(slot, "utf8_text"))).alias("own"),
            flatten(collect_list(when(slot.contains("/"), _required_slots()))).alias(
                "spared"
            ),
        )
    )

    def is_missing(digit: Column, usage_count: Column) -> Column:
        covered_count = array_size(F.filter("spared", lambda x: x == digit))
        return F.col("own")[digit].isNull() & (
            coalesce(covered_count, lit(0)) < usage_count
        )

    missing_slots = map_keys(
        map_filter(_digit_usage_counts(docs.sparkSession, max_d), is_missing)
    )
    all_docs_df = docs.select(col(doc_col)).join(lookups, doc_col, "left")
    return all_docs_df.select(col(doc_col), "own", missing_slots.alias("lacking"))


def label_with_document_glyphs(lookups: DataFrame, max_d: int) -> DataFrame:
    """Label the fractions up to ``max_d`` for each row of :func:`build_document_glyph_lookups`.

    Returns the document column and ``(n, d, r, f)``. Fractions are computed once, grouped into
    arrays by denominator and exploded locally after the join.
    """
    glyph_map = F.col("own")

    def concat_glyphs(slots_col: str) -> Column:
        return aggregate(
            slots_col, lit(""), lambda acc, slot: concat(acc, glyph_map[slot])
        )

    slot_cols = {
        "key": fraction_key(),
        "up": _slots("n", SUPERSCRIPT),
        "down": _slots("d", SUBSCRIPT),
    }
    fractions_df = _all_fractions(lookups.sparkSession, max_d).withColumns(slot_cols)
    grouped_df = fractions_df.groupBy("d").agg(
        collect_list(struct("n", "r", *slot_cols)).alias("pack")
    )
    denominators_df = expand_range(lookups, lit(2), lit(max_d), "d", spread=False)
    exploded_df = join_lookup(denominators_df, checkpoint(grouped_df), ["d"]).select(
        "*", inline("pack")
    )
    constructed_label = concat(
        concat_glyphs("up"), lit(FRACTION_SLASH), concat_glyphs("down")
    )
    label = coalesce(glyph_map[F.col("key")], constructed_label).alias("f")
    return exploded_df.select(col(lookups.columns[0]), "n", "d", "r", label)


def _all_fractions(spark: SparkSession, max_d: int) -> DataFrame:
    return expand_fractions(spark.range(1), lit(2), lit(max_d)).drop("id")


def _digit_usage_counts(spark: SparkSession, max_d: int) -> Column:
    """Return a literal map from each of the 20 digit slots to the number of fractions using it."""
    slots_df = _all_fractions(spark, max_d).select(
        explode(_required_slots()).alias("slot")
    )
    counts = dict(sorted(slots_df.groupBy("slot").count().collect()))
    return from_json(lit(json.dumps(counts)), "map<string, bigint>")


def _digit_maps(glyphs: DataFrame) -> list[dict[str, str]]:
    digits_df = glyphs.where(F.col("ascii_text").isin(*DIGITS, "-"))
    return character_maps(digits_df, SUPERSCRIPT, SUBSCRIPT)


def _slots(number_col: str, glyph_type: str) -> Column:
    digits = characters(F.col(number_col).cast("string"))
    return transform(digits, lambda digit: concat(lit(glyph_type), digit))


def _required_slots() -> Column:
    return array_union(_slots("n", SUPERSCRIPT), _slots("d", SUBSCRIPT))
