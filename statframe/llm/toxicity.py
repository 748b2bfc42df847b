"""Toxic passage detection using maximal-scoring segments of word log-odds.

Each word is scored by its log-odds of toxic versus clean text, estimated under a Dirichlet prior
centred on the pooled frequencies (Monroe, Colaresi and Quinn, 2008). Word prefixes are also scored
to cover unseen inflections and compounds. In ``n`` clean words, about ``K n exp(-S)`` segments
reach the score ``S`` (Karlin and Altschul, 1990). This extreme-value distribution, with ``K``
fitted to the labels, determines which passages are significant and combines them into one
probability. Short passages are therefore detected in long texts, and length alone does not make a
text toxic.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise
from math import exp, log

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count_if,
    explode,
    greatest,
    lit,
    min_by,
    nvl,
    size,
    when,
    xxhash64,
)

from statframe.llm.corpus import select_id_and_text, text_or_empty
from statframe.llm.segments import maximal_segments
from statframe.llm.tasks import Columns, derive_columns, map_slices
from statframe.llm.words import Words, shingle_counts
from statframe.sources.workspace import checkpoint_to_parquet

_STEM_LENGTHS = range(3, 9)
_SKETCH_SHINGLES = 9
_SLICE_BYTES = 3 << 20
# Log of the default Karlin-Altschul constant, used until the model is calibrated on labels.
_DEFAULT_LOG_K = log(0.2)
_SCORES_SCHEMA = (
    "score double, "
    "passages array<struct<start: bigint, end: bigint, log_odds: double, expected: double>>"
)


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """Toxicity scorer holding the ``log_odds`` of the selected words and stems, indexed by hash.

    All other words score ``neutral``. ``base_rate`` is the toxicity probability of a text that
    contains no selected features.
    """

    log_odds: pd.Series
    neutral: float
    log_k: float = _DEFAULT_LOG_K
    base_rate: float = 0.0

    def segments(
        self, texts: pa.Array
    ) -> Iterator[tuple[int, list[tuple[int, int, float]]]]:
        """Yield each text's word count and maximal segments, with offsets in code points."""
        words = Words(texts, str.isalnum)
        word_ids, features = _extract_features(words)
        # Unknown features get index -1, which selects the appended neutral score.
        score_lookup = np.append(self.log_odds.to_numpy(), self.neutral)
        word_scores = np.full(len(features[0][0]), self.neutral)
        for feature_word_ids, hashes in features:
            matches = score_lookup[self.log_odds.index.get_indexer(hashes)]
            word_scores[feature_word_ids] = np.maximum(
                word_scores[feature_word_ids], matches
            )
        for text_start, (lo, hi) in zip(
            words.text_starts, pairwise(words.offsets.tolist())
        ):
            starts, ends = words.starts[lo:hi], words.ends[lo:hi]
            matches = maximal_segments(word_scores[word_ids[lo:hi]])
            yield hi - lo, [
                (starts[a] - text_start, ends[b - 1] - text_start, s)
                for a, b, s in matches
            ]

    def judge(self, texts: pa.Array) -> tuple[list[float], list[list[tuple]]]:
        """Return the toxicity probability and significant passages of each text."""
        scores, passages = [], []
        for word_count, segments in self.segments(texts):
            baseline = self.log_k + log(max(word_count, 1))
            margins = [score - baseline for _, _, score in segments]
            passages.append(
                [(*segment, exp(-x)) for segment, x in zip(segments, margins) if x > 0]
            )
            evidence = sum(x for x in margins if x > 0) or max(margins, default=None)
            gumbel_cdf = 0.0 if evidence is None else exp(-exp(-evidence))
            scores.append(self.base_rate + (1 - self.base_rate) * gumbel_cdf)
        return scores, passages


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 200_000,
    max_features: int = 100_000,
    prior_weight: float = 0.002,
    min_log_odds: float = 2.5,
    neutral: float = -0.02,
) -> ToxicityModel:
    """Fit a model on the ``text`` of documents with a ``toxic`` value of 0 or 1 in ``labels``.

    At most ``max_examples`` labelled ids are sampled by hash, and near-duplicates among them are
    dropped. The prior has one pseudo-count per feature plus ``prior_weight`` times its pooled
    count. A feature qualifies if its log-odds reach ``min_log_odds`` and it is significant after
    multiple-testing correction. The ``max_features`` most significant features are selected.

    Labels with a null id or value are ignored, and an id with conflicting labels is treated as
    toxic. Unless both classes are present, no features are selected and the model rejects nothing.
    """
    labels_by_doc = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy(
        "doc_id"
    )
    doc_labels = labels_by_doc.agg(
        bool_or(col("toxic").cast("int") == 1).alias("toxic")
    )
    sample_key = xxhash64("doc_id") / 2.0**64 + 0.5
    candidates = doc_labels.where(sample_key * doc_labels.count() <= 2 * max_examples)
    sample = candidates.orderBy(sample_key, "doc_id").limit(max_examples)
    labelled = (
        select_id_and_text(docs)
        .join(broadcast(sample), "doc_id")
        .select("text", "toxic")
    )
    examples = checkpoint_to_parquet(labelled.distinct(), "examples", "zstd")
    examples = _drop_near_duplicates(examples, max_examples)

    log_odds = _select_features(examples, max_features, prior_weight, min_log_odds)
    return _calibrate(ToxicityModel(log_odds, neutral), examples)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Replace ``text`` with a ``score`` between 0 and 1 and the significant ``passages``.

    A passage spans the zero-based code point range ``[start, end)``. ``expected`` is its E-value,
    the expected number of such passages in a clean text of the same length, and is below 1. Scoring
    uses the full text and no other column. Null and empty texts get the model's base rate, which is
    below 0.5. Each input row produces one output row. Other columns pass through unless an output
    column has the same name.
    """
    filled_df = docs.withColumn("text", text_or_empty())
    return derive_columns(
        filled_df, ["text"], model.judge, _SCORES_SCHEMA, _SLICE_BYTES
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, with all columns unchanged."""
    temp_cols = [f"column_{i}" for i in range(len(docs.columns))]
    renamed_df = docs.select("*", "text").toDF(*temp_cols, "text")
    clean_df = score_toxicity(renamed_df, model).where(col("score") < threshold)
    return clean_df.select(*temp_cols).toDF(*docs.columns)


def _extract_features(
    words: Words,
) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Return each word's vocabulary id, and a ``(word_ids, hashes)`` pair per feature type.

    The first feature type is the whole word, with its hash inverted to avoid colliding with a stem.
    """
    word_ids, unique_hashes = pd.factorize(words.hashes())
    occurrence_indices = np.empty(len(unique_hashes), np.int64)
    occurrence_indices[word_ids] = np.arange(len(word_ids))
    starts = words.starts[occurrence_indices]
    ends = words.ends[occurrence_indices]
    features = [(np.arange(len(unique_hashes)), ~unique_hashes.view(np.int64))]
    for length in _STEM_LENGTHS:
        stem_word_ids = np.flatnonzero(ends - starts >= length)
        stem_hashes = words.hashes_between(
            starts[stem_word_ids], starts[stem_word_ids] + length
        )
        features.append((stem_word_ids, stem_hashes.view(np.int64)))
    return word_ids, features


def _drop_near_duplicates(examples: DataFrame, max_examples: int) -> DataFrame:
    """Keep an example only if it is the first in its class with most of its bottom-k shingles.

    Without deduplication, every rare word in a heavily duplicated toxic text would score as toxic.
    """

    def compute_sketches(texts: pa.Array) -> Columns:
        offsets, shingles, _ = shingle_counts(texts, 5)
        sorted_hashes = np.split(shingles.view(np.int64), offsets[1:-1])
        return [[hashes[:_SKETCH_SHINGLES] for hashes in sorted_hashes]]

    keyed_df = examples.withColumn("example", xxhash64("text", "toxic"))
    sketches = derive_columns(
        keyed_df, ["text"], compute_sketches, "sketch array<bigint>"
    )
    exploded_df = sketches.withColumns(
        {"size": size("sketch"), "shingle": explode("sketch")}
    )
    first_per_shingle = exploded_df.groupBy("shingle", "toxic").agg(
        F.min("example").alias("example"), min_by("size", "example").alias("size")
    )
    deduped_df = (
        first_per_shingle.groupBy("example", "size").count().where("2 * count > size")
    )
    retained_ids = checkpoint_to_parquet(
        deduped_df.select("example").orderBy("example").limit(max_examples)
    )
    return keyed_df.join(broadcast(retained_ids), "example", "semi").select(
        "text", "toxic"
    )


def _count_features(texts: pa.Array, toxic: pa.Array) -> Columns:
    """Count feature occurrences in toxic and clean texts.

    Each word counts once per text, so a single repetitive text cannot make it significant.
    """
    words = Words(texts, str.isalnum)
    word_ids, features = _extract_features(words)
    vocab_size = len(features[0][0])
    doc_word_keys = pd.unique(
        np.repeat(np.arange(len(texts)), np.diff(words.offsets)) << 32 | word_ids
    )
    is_toxic, word_ids = (
        toxic.to_numpy(zero_copy_only=False)[doc_word_keys >> 32],
        doc_word_keys & 0xFFFFFFFF,
    )
    feature_word_ids, hashes = map(np.concatenate, zip(*features))
    feature_ids, hashes = pd.factorize(hashes)
    doc_freqs = [
        np.bincount(word_ids[mask], minlength=vocab_size)
        for mask in (is_toxic, ~is_toxic)
    ]
    return hashes, *(
        np.bincount(feature_ids, counts[feature_word_ids]).astype(np.int64)
        for counts in doc_freqs
    )


def _select_features(
    examples: DataFrame, max_features: int, prior_weight: float, min_log_odds: float
) -> pd.Series:
    schema = "feature bigint, toxic bigint, clean bigint"
    partial_counts = map_slices(examples, _count_features, schema, _SLICE_BYTES)
    sum_exprs = [F.sum(label).alias(label) for label in ("toxic", "clean")]
    counts = checkpoint_to_parquet(
        partial_counts.groupBy("feature").agg(*sum_exprs), "features"
    )
    total_toxic, total_clean, num_features = counts.agg(
        *sum_exprs, F.count("*")
    ).first()
    if not (total_toxic and total_clean):
        return pd.Series([], pd.Index([], np.int64), np.float64)

    toxic_rate = total_toxic / (total_toxic + total_clean)
    toxic, clean = col("toxic"), col("clean")
    prior = 1 + prior_weight * (toxic + clean)
    log_odds = F.log(toxic / toxic_rate + prior) - F.log(
        clean / (1 - toxic_rate) + prior
    )

    def log_ratio_term(count: Column, expected_rate: float) -> Column:
        return count * F.log(
            greatest(count, lit(1)) / (expected_rate * (toxic + clean))
        )

    log_likelihood_ratio = log_ratio_term(toxic, toxic_rate) + log_ratio_term(
        clean, 1 - toxic_rate
    )
    significant_df = counts.where(
        (log_odds >= min_log_odds) & (log_likelihood_ratio >= log(num_features))
    )
    top_features = significant_df.orderBy(log_likelihood_ratio.desc(), "feature").limit(
        max_features
    )
    table = top_features.select("feature", log_odds.alias("log_odds")).toArrow()
    return pd.Series(table["log_odds"].to_numpy(), table["feature"].to_numpy())


def _calibrate(model: ToxicityModel, examples: DataFrame) -> ToxicityModel:
    """Fit ``K`` and the base rate to a fixed-bin histogram of each example's maximum score."""

    def compute_max_margins(texts: pa.Array) -> Columns:
        segmented = model.segments(texts)
        return [
            [
                max(s for *_, s in segments) - log(n) if segments else None
                for n, segments in segmented
            ]
        ]

    scored_df = derive_columns(
        examples, ["text"], compute_max_margins, "surplus double", _SLICE_BYTES
    )
    margin = col("surplus")
    margin_bin = when(margin > 30, 30.0).otherwise(
        nvl(F.round(margin, 1), lit(-np.inf))
    )
    bins = (
        scored_df.groupBy(margin_bin)
        .agg(count_if("toxic"), count_if(~col("toxic")))
        .collect()
    )
    max_margins, toxic, clean = np.array(sorted(bins), np.float64).reshape(-1, 3).T

    no_segments = np.isinf(max_margins)
    base_rate = min(
        (toxic[no_segments].sum() + 0.5) / ((toxic + clean)[no_segments].sum() + 2),
        0.25,
    )
    log_k = _DEFAULT_LOG_K + np.linspace(-12, 12, 481)
    gumbel_cdf = np.exp(-np.exp(log_k[:, None] - max_margins))
    # Cap the probability to allow for label noise, so one wrong label cannot dominate the fit.
    probability = base_rate + (0.999 - base_rate) * gumbel_cdf
    log_likelihood = np.log(probability) @ toxic + np.log1p(-probability) @ clean
    log_posterior = log_likelihood - (log_k - _DEFAULT_LOG_K) ** 2 / 2
    return replace(
        model, log_k=float(log_k[log_posterior.argmax()]), base_rate=float(base_rate)
    )
