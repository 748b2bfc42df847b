"""Text preprocessing for language models: extract, archive, filter, deduplicate, tokenise and pack.

Operators take documents as ``(doc_id, text)`` and pages as ``(page_id, url, html)``. This is the
only package that depends on ``tokenizers``, and nothing else in the library imports it.
"""

from statframe.llm.exact_dedup import HashIndex, drop_exact_duplicates, exact_duplicates
from statframe.llm.extraction import extract_main_text, host_paths
from statframe.llm.fingerprints import fingerprint, likeness
from statframe.llm.near_dedup import NearRules, drop_near_duplicates, near_duplicates
from statframe.llm.packing import PackingRules, assemble_sequences, pack
from statframe.llm.sharding import Permutation, assign_shards, write_shards
from statframe.llm.token_counts import (
    length_histogram,
    length_quantiles,
    truncated_totals,
)
from statframe.llm.tokenizing import (
    Lexicon,
    compile_lexicon,
    count_tokens,
    decode,
    empty_lexicon,
    encode,
    encode_and_decode,
)
from statframe.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from statframe.llm.warc import page_chunks, read_archives, record_index, write_archives

__all__ = [
    "HashIndex",
    "Lexicon",
    "NearRules",
    "PackingRules",
    "Permutation",
    "ToxicityModel",
    "assemble_sequences",
    "assign_shards",
    "compile_lexicon",
    "count_tokens",
    "decode",
    "drop_exact_duplicates",
    "drop_near_duplicates",
    "drop_toxic",
    "empty_lexicon",
    "encode",
    "encode_and_decode",
    "exact_duplicates",
    "extract_main_text",
    "fingerprint",
    "fit_toxicity",
    "host_paths",
    "length_histogram",
    "length_quantiles",
    "likeness",
    "near_duplicates",
    "pack",
    "page_chunks",
    "read_archives",
    "record_index",
    "score_toxicity",
    "truncated_totals",
    "write_archives",
    "write_shards",
]
