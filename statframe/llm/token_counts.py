"""Exact token counts from a histogram of document lengths.

The corpus is tokenised once. ``T`` tokens give at most about ``sqrt(2 T)`` distinct lengths, so the
histogram is small. All further statistics come from its suffix sums, without rereading the texts.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    floor,
    inline,
    lit,
    struct,
    when,
)

from statframe.llm.tokenizing import Lexicon, count_tokens
from statframe.sources.workspace import checkpoint_to_parquet

# A text has under 2**31 tokens, so there are at most 2**15 blocks of lengths.
_BLOCK_LENGTHS = 1 << 16


def length_histogram(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Build a histogram of ``text`` lengths, with one row per distinct ``n_tokens``.

    ``documents`` and ``tokens`` cover documents of exactly that length; ``documents_at_least`` and
    ``tokens_at_least`` cover those of that length or longer. ``quantile`` is the fraction of
    documents of that length or shorter. ``truncated_tokens`` is the corpus size after truncating
    every document to that length. ``total_documents`` and ``total_tokens`` repeat in every row.

    Null text has length 0, duplicate rows are counted separately, and other columns are ignored.
    Empty input returns no rows.
    """
    lengths = count_tokens(docs.select("text"), lexicon)
    counts = lengths.groupBy("n_tokens").agg(count("*").alias("documents"))
    return with_suffix_sums(checkpoint_to_parquet(counts, "lengths"))


def with_suffix_sums(counts: DataFrame) -> DataFrame:
    """Build the full histogram from ``(n_tokens, documents)`` rows, e.g. a union of histograms."""
    length = col("n_tokens")
    bins = counts.groupBy(length).agg(F.sum("documents").alias("documents"))
    bins = bins.withColumns(
        {"tokens": length * col("documents"), "block": floor(length / _BLOCK_LENGTHS)}
    )
    measures = ("documents", "tokens")
    block_totals = bins.groupBy("block").agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    desc_window = Window.orderBy(desc("block"))
    full_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    block_offsets = block_totals.select(
        "block",
        *(
            (F.sum(name).over(desc_window) - col(name)).alias(f"{name}_above")
            for name in measures
        ),
        *(F.sum(name).over(full_window).alias(f"total_{name}") for name in measures),
    )
    block_window = Window.partitionBy("block").orderBy(length.desc())
    docs_at_least, tokens_at_least = (
        col(f"{name}_above") + F.sum(name).over(block_window) for name in measures
    )
    cumulative_docs = col("total_documents") - docs_at_least + col("documents")
    return bins.join(broadcast(block_offsets), "block").select(
        "n_tokens",
        *measures,
        docs_at_least.alias("documents_at_least"),
        tokens_at_least.alias("tokens_at_least"),
        (cumulative_docs / col("total_documents")).alias("quantile"),
        (col("total_tokens") - tokens_at_least + length * docs_at_least).alias(
            "truncated_tokens"
        ),
        "total_documents",
        "total_tokens",
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Return exact document length quantiles as ``(probability, n_tokens)`` rows.

    ``n_tokens`` is the smallest length whose cumulative fraction of documents reaches
    ``probability``, or null if there are no documents.
    """
    if not probabilities or not all(
        0 <= probability <= 1 for probability in probabilities
    ):
        raise ValueError("give probabilities from 0 to 1")
    total_docs = col("total_documents").cast("decimal(19)")
    cumulative_docs = total_docs - col("documents_at_least") + col("documents")

    def build_quantile(probability: float) -> Column:
        fraction = Fraction(probability).limit_denominator(10**12)
        reaches_quantile = (
            cumulative_docs * fraction.denominator >= total_docs * fraction.numerator
        )
        quantile = F.min(when(reaches_quantile, col("n_tokens")))
        return struct(
            lit(float(probability)).alias("probability"), quantile.alias("n_tokens")
        )

    return _aggregate_to_rows(histogram, [build_quantile(p) for p in probabilities])


def truncated_totals(histogram: DataFrame, context_limits: Sequence[int]) -> DataFrame:
    """Return ``(context_limit, documents_cut, tokens_lost, tokens_kept)`` for each limit."""
    if not context_limits or min(context_limits) < 0:
        raise ValueError("give context limits of 0 or more")

    def build_totals(limit: int) -> Column:
        exceeds_limit = col("n_tokens") > limit
        long_doc_count, long_doc_tokens, total_tokens = (
            coalesce(F.max(value), lit(0))
            for value in (
                when(exceeds_limit, col("documents_at_least")),
                when(exceeds_limit, col("tokens_at_least")),
                col("total_tokens"),
            )
        )
        tokens_lost = long_doc_tokens - limit * long_doc_count
        return struct(
            lit(limit).cast("bigint").alias("context_limit"),
            long_doc_count.alias("documents_cut"),
            tokens_lost.alias("tokens_lost"),
            (total_tokens - tokens_lost).alias("tokens_kept"),
        )

    return _aggregate_to_rows(
        histogram, [build_totals(limit) for limit in context_limits]
    )


def _aggregate_to_rows(histogram: DataFrame, agg_exprs: Sequence[Column]) -> DataFrame:
    return histogram.agg(array(*agg_exprs).alias("answers")).select(inline("answers"))
