"""Pipeline that turns raw documents into packed training sequences.

Each stage reads the full output of the previous stage and writes its result as Parquet under
``spark.checkpoint.dir``, so losing an executor only recomputes work in the current stage.

Stages accept null ids and texts, duplicate rows, arbitrary extra columns and empty tables. Null
text is treated as empty. The three filter stages preserve the input schema and row values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from statframe.llm import drop_exact_duplicates, drop_near_duplicates, drop_toxic
from statframe.llm.corpus import load_corpus_table
from statframe.llm.jobs import train_toxicity_model, build_training_pieces
from statframe.sources.workspace import new_folder_path, tidied_up


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a model trained on ``labels``. Empty texts are kept."""
    return drop_toxic(docs, train_toxicity_model(docs, sf_dir))


def without_exact_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the row with the smallest id."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the row with the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split the documents' token ids into pieces that pack into 4096-token sequences."""
    return build_training_pieces(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_exact_copies),
    ("near_dedup", without_near_copies),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in the ``sf_dir`` directory."""
    docs = load_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        output_path = new_folder_path(spark, name)
        with tidied_up(spark):
            stage(spark, docs, sf_dir).write.parquet(output_path)
        docs = spark.read.parquet(output_path)
    return docs
