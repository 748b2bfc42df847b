"""Small test corpora and helpers. All text, including the toxic words, is synthetic."""

from __future__ import annotations

import os
import random
from collections import Counter
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from statframe.sources.local import from_local

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "before bucket content count digest host ids keep_id kept key n_tokens node passages path "
    "payload position root row rows score serial size start weight words column_0 _range a.b"
).split()
TOXIC_WORDS = ["grubwit", "snarkle", "dolthead", "mudbrain"]


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of synthetic words with a long-tailed frequency distribution."""
    rng = random.Random(seed)
    syllables = "an el is or ta ne li po ra ve ün sé".split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def with_toxic_words(text: str, seed: int, count: int = 4) -> str:
    rng, words = random.Random(seed), text.split()
    for _ in range(count):
        words.insert(rng.randrange(len(words)), rng.choice(TOXIC_WORDS))
    return " ".join(words)


EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n"),
    (None, "No id at all."),
    (None, None),
    (4, "Twice the same row."),
    (4, "Twice the same row."),
    (4, "The same id with another text."),
    (-(2**63), "Twice  the\nsame row."),
    (2**63 - 1, "ΟΔΟΣ İx é don't 12.5% \x00\x1c   😀 漢字<|endoftext|>!"),
    (5, "z" * 70_000),
    (6, generate_text(0, 60_000)),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition ``(doc_id, text)`` DataFrame with extra columns to test name conflicts."""
    return with_conflicting_columns(
        from_local(spark, rows, "doc_id bigint, text string")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMN_NAMES})


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def run_sql(query: str, **tables: pa.Table) -> pa.Table:
    with duckdb.connect() as connection:
        for name, table in tables.items():
            connection.register(name, table)
        return pa.table(connection.sql(query))


def get_tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(
    texts: Iterable[str | None], tokenizer_path: str | None = None
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_path or get_tokenizer_path())
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def count_shingles(text: str | None, width: int = 5) -> Counter:
    words = (text or "").lower().split()
    return Counter(
        tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    )


def generalised_jaccard(left: Counter, right: Counter) -> float:
    overlap = (left & right).total()
    return overlap / (left.total() + right.total() - overlap)
