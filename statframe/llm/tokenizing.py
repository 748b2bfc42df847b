"""BPE encoding and decoding of a corpus using a memory-mapped lexicon of its frequent words.

Frequent words are looked up in a minimal transducer; all others fall back to BPE merges. Regardless
of the lexicon's contents, the ids match those of the ``tokenizers`` library with
``add_special_tokens=False``. No truncation or padding is applied.

A null text or id list is treated as empty. Each input row produces one output row, so duplicates
are preserved and empty input returns no rows. Other columns pass through unless an output column
has the same name.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, floor, length, log2

from statframe.llm.bpe import SHORT_WORD_BYTES, Codec, parse_tokenizer_definition
from statframe.llm.corpus import text_or_empty
from statframe.llm.tasks import derive_columns, map_slices
from statframe.llm.transducer import Transducer
from statframe.sources.filesystem import qualify_path, write_file_atomically
from statframe.sources.workspace import (
    new_folder_path,
    unique_name,
    checkpoint_to_parquet,
)

DEFAULT_TOKENIZER = "word_bpe_49k.json"
# Each distinct word is processed once per slice, so larger slices are more efficient.
TOKENIZING_SLICE_BYTES = 6 << 20


@dataclass(frozen=True)
class Lexicon:
    """Handle to a file containing a tokenizer definition and its compiled transducer."""

    path: str

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Lexicon:
        """Distribute one copy of a stored lexicon per executor for its workers to memory-map."""
        spark.sparkContext.addFile(qualify_path(spark, path))
        return cls(path)

    def codec(self) -> Codec:
        """Return the codec for use inside a Spark task."""
        return _load_mmap_codec(SparkFiles.get(self.path.rpartition("/")[2]))


def compile_lexicon(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    words: int = 50_000,
    folder: str | None = None,
) -> Lexicon:
    """Build and store a lexicon of the ``words`` most frequent words in ``text`` and their ids.

    Only those words, at most 64 bytes each, are collected to the driver; ties are broken
    lexicographically. The file is written under a unique name in ``folder``, or in the shared
    workspace by default. ``tokenizer_file`` defaults to ``$TOKENIZER_DIR/word_bpe_49k.json``.
    """
    spark = docs.sparkSession
    base_lexicon = empty_lexicon(spark, tokenizer_file)
    partial_counts = map_slices(
        docs.select(text_or_empty()),
        lambda texts: base_lexicon.codec().count_words(texts),
        "word binary, n bigint",
        TOKENIZING_SLICE_BYTES,
    )
    short_words = partial_counts.where(length("word").between(1, SHORT_WORD_BYTES))
    repeated_words = (
        short_words.groupBy("word").agg(F.sum("n").alias("n")).where("n > 1")
    )
    ranked_df = _top_words(checkpoint_to_parquet(repeated_words, "words"), words)
    frequent_words = (
        ranked_df.select("word").toArrow()["word"].combine_chunks().cast(pa.binary())
    )

    definition = _read_definition(tokenizer_file)
    ids = Codec(definition).merge(frequent_words)
    transducer = Transducer.compile(
        dict(zip(frequent_words.to_pylist(), ids.to_pylist()))
    )
    return _write_lexicon(spark, definition, transducer, folder)


def empty_lexicon(spark: SparkSession, tokenizer_file: str | None = None) -> Lexicon:
    """Create a lexicon that uses BPE merges for every word, avoiding the word-count pass."""
    return _write_lexicon(
        spark, _read_definition(tokenizer_file), Transducer.compile({}), None
    )


def encode(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Replace ``text`` with its token ``ids``."""
    return _derive_from_text(
        docs, lambda texts: [lexicon.codec().encode(texts)], "ids array<int>"
    )


def decode(tokens: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Replace ``ids`` with ``text``. Special tokens are kept; null and unknown ids are skipped."""
    return derive_columns(
        tokens, ["ids"], lambda ids: [lexicon.codec().decode(ids)], "text string"
    )


def encode_and_decode(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Replace ``text`` with ``ids`` and ``decoded``, the round-tripped text as a model sees it."""

    def round_trip(texts: pa.Array) -> list[pa.Array]:
        ids = lexicon.codec().encode(texts)
        return [ids, lexicon.codec().decode(ids)]

    return _derive_from_text(docs, round_trip, "ids array<int>, decoded string")


def count_tokens(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Replace ``text`` with ``n_tokens``, without returning the token ids from the task."""

    def compute_lengths(texts: pa.Array) -> list[pa.Array]:
        return [lexicon.codec().encode(texts).value_lengths().cast(pa.int64())]

    return _derive_from_text(docs, compute_lengths, "n_tokens bigint")


def _top_words(counts: DataFrame, words: int) -> DataFrame:
    """Return the ``words`` most frequent words.

    Prefilter on a cutoff from a histogram of the counts, so that not every partition has to send
    its own top rows.
    """
    log_bucket = floor(8 * log2("n"))
    running_total = 0
    for bucket, size in sorted(
        counts.groupBy(log_bucket).count().collect(), reverse=True
    ):
        if (running_total := running_total + size) >= words:
            counts = counts.where(log_bucket >= bucket)
            break
    return counts.orderBy(desc("n"), "word").limit(words)


def _derive_from_text(docs: DataFrame, func, output_ddl: str) -> DataFrame:
    filled_df = docs.withColumn("text", text_or_empty())
    return derive_columns(filled_df, ["text"], func, output_ddl, TOKENIZING_SLICE_BYTES)


def _read_definition(tokenizer_file: str | None) -> str:
    if tokenizer_file is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError("name a tokenizer file, or set TOKENIZER_DIR")
        tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    parse_tokenizer_definition(definition)
    return definition


def _write_lexicon(
    spark: SparkSession, definition: str, transducer: Transducer, folder: str | None
) -> Lexicon:
    arcs = transducer.arcs.replace_schema_metadata({"tokenizer": definition})
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, arcs.schema) as writer:
        writer.write_batch(arcs)
    path = (
        f"{folder or new_folder_path(spark, 'lexicon')}/{unique_name('lexicon')}.arrow"
    )
    write_file_atomically(spark, path, sink.getvalue().to_pybytes())
    return Lexicon.open(spark, path)


@lru_cache(maxsize=1)
def _load_mmap_codec(local_path: str) -> Codec:
    reader = pa.ipc.open_file(pa.memory_map(local_path))
    return Codec(
        reader.schema.metadata[b"tokenizer"].decode(), Transducer(reader.get_batch(0))
    )
