"""Document fingerprints using improved consistent weighted sampling (Ioffe, 2010).

Texts are lowercased and split on whitespace, and each term is weighted by its frequency. Two
fingerprints match in each sample with a probability equal to the generalised Jaccard similarity,
``sum(min(x, y)) / sum(max(x, y))``, of the term frequencies. Terms are counted within each row, so
only one row per document is shuffled. Only built-in Spark expressions are used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    array_size,
    count_if,
    exp,
    explode,
    explode_outer,
    floor,
    inline_outer,
    length,
    lit,
    log,
    lower,
    nvl,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from statframe.functions.names import col, cols
from statframe.llm.corpus import text_or_empty
from statframe.operators.relational import expand_range

_SAMPLE_BITS = 16
_SAMPLE_MASK = (1 << _SAMPLE_BITS) - 1
# The minimum arrival time, scaled by the total weight, follows Exp(1). Terms beyond this cutoff are
# pruned, which leaves a sample empty with probability exp(-12).
_MAX_ARRIVAL_TIME = 12.0
_ARRIVAL_STEPS = float(1 << 46)


def fingerprint(
    docs: DataFrame, keys: Sequence[str] = ("doc_id",), samples: int = 64
) -> DataFrame:
    """Return ``(*keys, fingerprint)`` for every row, with four hex digits per sample of ``text``.

    Equal texts have equal fingerprints, and null, empty and blank texts give all zeros. Keys may be
    null or non-unique, and duplicate rows are preserved. Other columns are ignored, and empty input
    gives empty output. For more than about 90 samples, increase ``spark.sql.codegen.maxFields``.
    """
    if samples < 1:
        raise ValueError(f"samples must be positive, not {samples}")
    key_aliases = [f"key_{i}" for i in range(len(keys))]
    texts = docs.select(*cols(keys), text_or_empty()).toDF(*key_aliases, "text")
    draws = _draw_samples(_count_terms(texts, key_aliases), samples)
    min_draws = (F.expr(f"min(if(sample = {i}, draw, NULL))") for i in range(samples))
    signatures = draws.groupBy(*key_aliases, "content").agg(
        count_if("opens").alias("rows"), array(*min_draws).alias("draws")
    )
    hex_sql = (
        f"transform(draws, draw -> lpad(hex(nvl(draw, 0) & {_SAMPLE_MASK}), 4, '0'))"
    )
    fingerprints = signatures.withColumn(
        "fingerprint", lower(array_join(F.expr(hex_sql), ""))
    )
    expanded = expand_range(fingerprints, lit(1), "rows", "row", spread=False)
    return expanded.select(*key_aliases, "fingerprint").toDF(*keys, "fingerprint")


def likeness(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching samples in equal-length fingerprints; null if either is null."""
    left_samples, right_samples = (
        regexp_extract_all(col(c), lit("...."), 0) for c in (left, right)
    )
    matches = array_remove(
        zip_with(left_samples, right_samples, lambda a, b: a == b), False
    )
    return array_size(matches) / (length(col(left)) / 4)


def _count_terms(texts: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Count each text's terms, one row per distinct term. A text with none gets a null-term row."""
    words = array_remove(split(lower("text"), r"\s+"), "")
    hashed = texts.select(
        *key_cols, _evaluate_once(transform(words, lambda word: xxhash64(word)))
    )
    run_ends_sql = "filter(transform(words, (w, i) -> if(w <=> get(words, i + 1), 0, i + 1)), e -> e > 0)"
    runs = hashed.select(
        *key_cols, _evaluate_once(sort_array("col")).alias("words")
    ).withColumns(
        {
            "content": xxhash64("words"),
            "total": size("words"),
            "ends": F.expr(run_ends_sql),
        }
    )
    terms_sql = "transform(ends, (e, i) -> struct(words[e - 1], e - nvl(get(ends, i - 1), 0), i = 0))"
    exploded_terms = inline_outer(F.expr(terms_sql)).alias("term", "weight", "leading")
    return runs.select(*key_cols, "content", "total", exploded_terms)


def _draw_samples(terms: DataFrame, samples: int) -> DataFrame:
    """Return one row per sample and candidate term. Each sample selects its minimum ``draw``.

    A draw packs the arrival time into its high bits and a hash of the term and level into its low
    bits. One row per text, flagged by ``opens``, bypasses pruning so that no text is dropped.
    """
    term_samples = terms.withColumns(
        {
            "leading": nvl("leading", lit(True)),
            "log_weight": log("weight"),
            "latest": try_divide(lit(_MAX_ARRIVAL_TIME), "total"),
        }
    ).withColumn("sample", explode(sequence(lit(0).cast("bigint"), lit(samples - 1))))

    def to_uniform(bits: Column, shift: int, width: int) -> Column:
        bit_field = shiftrightunsigned(bits, shift).bitwiseAND((1 << width) - 1)
        return (bit_field + 0.5) * 0.5**width

    first_hash = xxhash64(F.col("term").bitwiseXOR(F.col("sample")))
    second_hash = xxhash64(first_hash)
    # The negative log of a product of two uniform variates is a Gamma(2, 1) variate.
    step_product = to_uniform(first_hash, 0, 32) * to_uniform(first_hash, 32, 32)
    rate_product = to_uniform(second_hash, 0, 24) * to_uniform(second_hash, 24, 24)
    phase = to_uniform(second_hash, 48, 16)
    is_first_row = F.col("leading") & (F.col("sample") == 0)
    step, level, arrival, cutoff = cols(["step", "level", "arrival", "latest"])
    # Prefilter on a lower bound of the arrival time to avoid computing logarithms.
    is_candidate = step_product * (1 - rate_product) <= cutoff * F.col("weight")

    rank = shiftleft(floor(arrival / cutoff * _ARRIVAL_STEPS), _SAMPLE_BITS)
    draw = when(
        arrival <= cutoff, rank + xxhash64(first_hash, level).bitwiseAND(_SAMPLE_MASK)
    )
    return (
        term_samples.where(is_first_row | is_candidate)
        .withColumns({"opens": is_first_row, "step": -log(step_product)})
        .withColumn("level", floor(F.col("log_weight") / step + phase))
        .withColumn("arrival", -log(rate_product) * exp(step * (phase - level - 1)))
        .withColumn(
            "draw", explode(when(is_first_row | (arrival <= cutoff), array(draw)))
        )
    )


def _evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` in a generator so that the optimiser does not inline it at every use."""
    return explode_outer(array(expr))
