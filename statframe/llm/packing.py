"""Order-preserving sequence packing of documents into fixed-length token windows.

Documents are concatenated into one stream in ``doc_id`` order. Dynamic programming selects the cut
points that minimise padding plus the penalties for splitting documents. The stream is partitioned
into long runs of whole documents, which are planned independently. Planning uses only lengths and
sentence boundaries; token ids are written once and shuffled once.
"""

from __future__ import annotations

import struct
from collections import deque
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    lit,
    rpad,
    sort_array,
    substring,
    xxhash64,
)

from statframe.llm.corpus import select_id_and_text
from statframe.llm.ordering import running_total, materialize_with_row_ids
from statframe.llm.ragged import enumerate_lists, lengths_to_offsets
from statframe.llm.tasks import Columns, derive_columns
from statframe.llm.tokenizing import TOKENIZING_SLICE_BYTES, Lexicon
from statframe.sources.workspace import checkpoint_to_parquet

_ID_BYTES = 4
_PLAN_SCHEMA = "serial bigint, start bigint, length bigint, run bigint, window bigint, offset bigint"


@dataclass(frozen=True)
class PackingRules:
    """Window size and cut penalties for sequence packing.

    Penalties are in tokens: a cut is avoided if doing so adds less padding than its penalty.
    Sentences longer than ``grain`` tokens may be cut every ``grain`` tokens. Each run spans about
    ``run_windows`` windows, and its last window is half empty on average.
    """

    window: int = 4096
    sentence_penalty: int = 24
    inside_sentence_penalty: int = 96
    grain: int = 64
    run_windows: int = 1024

    def __post_init__(self) -> None:
        if min(self.window, self.grain, self.run_windows) < 1:
            raise ValueError("window, grain and run_windows must be positive")


def pack(
    docs: DataFrame, lexicon: Lexicon, eos_id: int, rules: PackingRules = PackingRules()
) -> DataFrame:
    """Tokenize and pack documents, returning one row per document chunk.

    The output columns are ``(doc_id, start, length, ids, doc_tokens, sequence_id, offset)``. Each
    document is its tokenized ``text`` followed by ``eos_id``, and every token belongs to exactly
    one chunk. ``ids`` stores token ids as little-endian unsigned 32-bit integers. Sequence ids are
    contiguous from 0, and the result does not depend on how ``docs`` is partitioned.

    Null or empty text is encoded as just ``eos_id``, and long text spans as many windows as needed.
    Null document ids sort first. Rows sharing an id, including duplicate rows, are all packed in
    an order determined by their content. Other columns are ignored, and empty input gives empty
    output.
    """

    def tokenize(texts: pa.Array) -> Columns:
        token_ids, sentence_ends = lexicon.codec().encode_sentences(texts)
        offsets = token_ids.offsets.to_numpy()
        stream = np.insert(
            token_ids.values.to_numpy().astype("<u4"), offsets[1:], eos_id
        )
        lengths = np.diff(offsets) + 1
        documents = np.split(stream, lengths_to_offsets(lengths)[1:-1])
        return [document.tobytes() for document in documents], lengths, sentence_ends

    schema = "ids binary, doc_tokens bigint, sentence_ends array<int>"
    encoded = derive_columns(
        select_id_and_text(docs), ["text"], tokenize, schema, TOKENIZING_SLICE_BYTES
    )
    content_hash = xxhash64("ids", "sentence_ends")
    tokens = materialize_with_row_ids(
        encoded.withColumn("content", content_hash), "tokens", "zstd"
    )

    order_by = ["doc_id", "content", "serial"]
    stream, _ = running_total(tokens.drop("ids"), order_by, col("doc_tokens"))
    run_id = expr(f"before div {rules.window * rules.run_windows}").alias("run")
    runs = stream.select(
        run_id, "serial", "before", "doc_tokens", "sentence_ends"
    ).groupBy("run")
    plan = checkpoint_to_parquet(
        runs.applyInArrow(lambda table: _plan_run(table, rules), _PLAN_SCHEMA), "pieces"
    )
    window_counts = plan.groupBy("run").agg((F.max("window") + 1).alias("windows"))
    window_offsets, _ = running_total(window_counts, ["run"], col("windows"))

    first_byte = col("start") * _ID_BYTES + 1
    num_bytes = col("length") * _ID_BYTES
    return tokens.join(plan.join(window_offsets, "run"), "serial").select(
        "doc_id",
        "start",
        "length",
        substring("ids", first_byte.cast("int"), num_bytes.cast("int")).alias("ids"),
        "doc_tokens",
        (col("before") + col("window")).alias("sequence_id"),
        "offset",
    )


def assemble_sequences(chunks: DataFrame, window_size: int, pad_id: int) -> DataFrame:
    """Concatenate chunks into sequences padded to ``window_size`` tokens.

    The output columns are ``(sequence_id, n_tokens, piece_offsets, ids)``.
    """
    concatenated_ids = expr("listagg(ids) WITHIN GROUP (ORDER BY `offset`)")
    return chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list("offset")).alias("piece_offsets"),
        rpad(
            concatenated_ids, window_size * _ID_BYTES, lit(struct.pack("<I", pad_id))
        ).alias("ids"),
    )


def find_min_cost_cuts(
    positions: list[int], penalties: list[int], window_size: int
) -> list[int]:
    """Return the minimum-cost cut points from ``positions``, including the first and last.

    The recurrence
    ``cost[j] = penalties[j] + min(cost[i] + window_size - (positions[j] - positions[i]))``
    reduces to a sliding-window minimum of ``cost[i] + positions[i]``, which a monotonic queue
    provides in amortised constant time. Ties are broken in favour of the later cut.
    """
    queue = deque([(positions[0], positions[0], 0)])
    predecessors = [0] * len(positions)
    for index in range(1, len(positions)):
        position = positions[index]
        while queue[0][1] < position - window_size:
            queue.popleft()
        value, _, predecessors[index] = queue[0]
        value += window_size + penalties[index]
        while queue[-1][0] >= value:
            queue.pop()
        queue.append((value, position, index))

    cut_indices = [len(positions) - 1]
    while cut_indices[-1]:
        cut_indices.append(predecessors[cut_indices[-1]])
    return [positions[index] for index in reversed(cut_indices)]


def _plan_run(documents: pa.Table, rules: PackingRules) -> pa.Table:
    documents = documents.sort_by("before")
    doc_offsets = lengths_to_offsets(documents["doc_tokens"].to_numpy())
    sentences = documents["sentence_ends"].combine_chunks()
    sentence_ends = (
        doc_offsets[sentences.value_parent_indices()] + sentences.flatten().to_numpy()
    )
    positions, penalties = _candidate_cuts(doc_offsets, sentence_ends, rules)
    cuts = np.array(
        find_min_cost_cuts(positions.tolist(), penalties.tolist(), rules.window)
    )

    chunk_bounds = np.union1d(doc_offsets, cuts)
    chunk_starts = chunk_bounds[:-1]
    doc_indices, window_indices = (
        np.searchsorted(edges, chunk_starts, "right") - 1
        for edges in (doc_offsets, cuts)
    )
    return pa.table(
        {
            "serial": documents["serial"].take(doc_indices),
            "start": chunk_starts - doc_offsets[doc_indices],
            "length": np.diff(chunk_bounds),
            "run": documents["run"].take(doc_indices),
            "window": window_indices,
            "offset": chunk_starts - cuts[window_indices],
        }
    )


def _candidate_cuts(
    doc_offsets: np.ndarray, sentence_ends: np.ndarray, rules: PackingRules
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted candidate cut positions, at most one window apart, and their penalties."""
    penalties = np.full(doc_offsets[-1] + 1, -1, np.int32)
    penalties[sentence_ends] = rules.sentence_penalty
    penalties[doc_offsets] = 0
    boundaries = np.flatnonzero(penalties >= 0)
    stride = min(rules.grain, rules.window)
    sentence_indices, steps = enumerate_lists((np.diff(boundaries) - 1) // stride)
    penalties[boundaries[sentence_indices] + (steps + 1) * stride] = (
        rules.inside_sentence_penalty
    )
    positions = np.flatnonzero(penalties >= 0)
    return positions, penalties[positions]
