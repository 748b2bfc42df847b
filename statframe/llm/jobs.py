"""Predefined jobs over the ``documents``, ``labels`` and ``pages`` tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    char_length,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
)

from statframe.llm.corpus import select_id_and_text, load_corpus_table
from statframe.llm.exact_dedup import exact_duplicates
from statframe.llm.extraction import extract_main_text
from statframe.llm.fingerprints import fingerprint
from statframe.llm.near_dedup import near_duplicates
from statframe.llm.packing import PackingRules, pack
from statframe.llm.sharding import assign_shards
from statframe.llm.token_counts import length_histogram
from statframe.llm.tokenizing import compile_lexicon, empty_lexicon, encode_and_decode
from statframe.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from statframe.llm.warc import page_chunks, read_archives, record_index, write_archives
from statframe.sources.workspace import new_folder_path

SHARDS = 40
ROW_OVERHEAD_BYTES = 16
CONTEXT_TOKENS = 4096
END_OF_DOCUMENT_ID = 2
FOLDS = 5


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and return digests for comparing runs."""
    docs = _load_documents(spark, data_dir)
    return encode_and_decode(docs, compile_lexicon(docs)).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document and locate its toxic passages. One fifth is held out from training."""
    docs = _load_documents(spark, data_dir)
    return score_toxicity(docs, train_toxicity_model(docs, data_dir)).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        "passages",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle the documents into 40 shards whose row counts differ by at most one."""
    text_bytes = col("text").cast("binary")
    doc_metadata = _load_documents(spark, data_dir).select(
        "doc_id",
        (length(text_bytes).cast("bigint") + ROW_OVERHEAD_BYTES).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
    )
    return assign_shards(doc_metadata, SHARDS).withColumn(
        "grown_shard", lit(None).cast("int")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page, along with its container path."""
    texts = extract_main_text(load_corpus_table(spark, data_dir, "pages"))
    n_chars = char_length("text").cast("bigint").alias("n_chars")
    return texts.select("page_id", "url", "text", n_chars, "path", "by_consensus")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document, so that any two can later be compared without their texts."""
    return fingerprint(_load_documents(spark, data_dir))


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC with deduplicated payloads, then read back and index the records."""
    pages = load_corpus_table(spark, data_dir, "pages")
    archive_dir = new_folder_path(spark, "archives")
    write_archives(page_chunks(pages), archive_dir, in_order=True)
    return record_index(read_archives(spark, archive_dir)).select(
        col("page_id").cast("bigint"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        col("refers_to_page").cast("bigint").alias("refers_to"),
        "chunks",
    )


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into 4096-token sequences and return the position of each piece."""
    return build_training_pieces(_load_documents(spark, data_dir)).drop("ids")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates after normalising whitespace, and flag the document to keep."""
    return exact_duplicates(_load_documents(spark, data_dir))


def document_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of document token counts, with retention at each candidate context limit."""
    return length_histogram(_load_documents(spark, data_dir), empty_lexicon(spark))


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster (five-word shingles, similarity >= 0.8)."""
    return near_duplicates(_load_documents(spark, data_dir)).drop("text_sha256")


def held_out() -> Column:
    """Return whether a document is in the holdout set. False for null ids, which have no label."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % FOLDS).eqNullSafe(0)


def train_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled ``docs``, excluding the holdout set."""
    labels = load_corpus_table(docs.sparkSession, data_dir, "labels")
    return fit_toxicity(docs, labels.where(~held_out()))


def build_training_pieces(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` into sequences and return each piece with its token ids and their checksum."""
    lexicon = empty_lexicon(docs.sparkSession)
    return pack(docs, lexicon, END_OF_DOCUMENT_ID, PackingRules(CONTEXT_TOKENS)).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_id_and_text(load_corpus_table(spark, data_dir, "documents"))
