"""Tests that the transducer and codec match the output of the ``tokenizers`` library."""

from __future__ import annotations

import json
import string
from functools import cache
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from statframe.llm import Lexicon, compile_lexicon, decode, empty_lexicon, encode, jobs
from statframe.llm.bpe import Codec
from statframe.llm.transducer import Transducer
from statframe.sources.local import from_local
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    reference_token_ids,
    read_table_rows,
    get_tokenizer_path,
)

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "'s",
    "'LL",
    "<|endoftext|>",
    "the",
    "ing",
    "aaa",
    "É",
    "!",
    "1",
    "Σ",
]
examples = settings(max_examples=150, deadline=None, derandomize=True, database=None)
text_strategy = st.lists(
    st.sampled_from(FRAGMENTS) | st.text(max_size=5), max_size=30
).map("".join)


@cache
def codec_and_library(name: str) -> tuple[Codec, Tokenizer]:
    definition = Path(get_tokenizer_path(name)).read_text(encoding="utf-8")
    words = pa.array([b"the", b" the", b"thing", b"ing", b"!", b"'s"])
    ids = Codec(definition).merge(words).to_pylist()
    lexicon = Transducer.compile(dict(zip(words.to_pylist(), ids)))
    return Codec(definition, lexicon), Tokenizer.from_str(definition)


@examples
@given(
    st.dictionaries(
        st.text("ab\0é", max_size=5), st.lists(st.integers(0, 2), max_size=3)
    ),
    st.lists(st.text("ab\0é", max_size=6)),
)
def test_transducer_matches_source_mapping(mapping, extra_words):
    words = [*mapping, *extra_words]
    transducer = Transducer.compile(
        {word.encode(): ids for word, ids in mapping.items()}
    )
    accepted, ids = transducer.translate(pa.array(words, pa.string()))
    assert accepted.tolist() == [word in mapping for word in words]
    assert ids.to_pylist() == [mapping[word] for word in words if word in mapping]


def test_words_with_different_ids_share_suffix_states():
    stems = {b"walk": 1, b"talk": 2, b"balk": 3}
    suffixes = {b"ed": 4, b"ing": 5}
    words = {
        stem + suffix: [a, b]
        for stem, a in stems.items()
        for suffix, b in suffixes.items()
    }
    # One start state, four stem states (one per letter), three suffix states and two final states.
    assert Transducer.compile(words).state_count == 10


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@examples
@given(st.lists(text_strategy, min_size=1, max_size=4))
def test_encode_and_decode_match_reference_tokenizer(name, batch):
    codec, tokenizer = codec_and_library(name)
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in batch]
    ids = codec.encode(pa.array(["skipped", *batch])[1:])
    assert ids.to_pylist() == expected
    decoded = tokenizer.decode_batch(expected, skip_special_tokens=False)
    assert codec.decode(ids).to_pylist() == decoded


def test_fast_path_characters_match_reference_tokenizer():
    batch = [f"{chr(code)} a{chr(code)}B{chr(code)}?" for code in range(0x500)]
    batch += [
        f"x{first}{second}"
        for first in string.punctuation
        for second in string.punctuation
    ]
    assert codec_and_library(TOKENIZER_FILES[0])[0].encode(
        pa.array(batch)
    ).to_pylist() == reference_token_ids(batch)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_encodes_edge_case_rows_with_persisted_lexicon(spark, odd, tmp_path, name):
    compiled = compile_lexicon(
        odd, get_tokenizer_path(name), words=500, folder=str(tmp_path)
    )
    arcs = pa.ipc.open_file(compiled.path).get_batch(0)
    assert 10 < Transducer(arcs).state_count < 500

    tokens_df = encode(odd, Lexicon.open(spark, compiled.path))
    doc_ids, texts = zip(*EDGE_CASE_DOCUMENTS)
    expected = reference_token_ids(texts, get_tokenizer_path(name))
    assert_rows_equal(
        tokens_df.select("doc_id", "ids", "score"),
        zip(doc_ids, expected, ["score"] * len(doc_ids)),
    )
    decoded = codec_and_library(name)[1].decode_batch(
        expected, skip_special_tokens=False
    )
    assert_rows_equal(
        decode(tokens_df, compiled).select("doc_id", "text"), zip(doc_ids, decoded)
    )


def test_decode_skips_null_and_unknown_ids(spark, lexicon):
    tokens_df = from_local(
        spark, [(None,), ([],), ([0, None, -1, 10**6, 1],)], "ids array<int>"
    )
    assert_rows_equal(decode(tokens_df, lexicon), [("",), ("",), ('! "',)])


def test_compile_lexicon_and_encode_handle_empty_input(no_documents):
    assert encode(no_documents, compile_lexicon(no_documents)).isEmpty()


def test_rejects_unsupported_tokenizer(spark, tmp_path):
    spec = json.loads(Path(get_tokenizer_path()).read_text(encoding="utf-8"))
    (tmp_path / "other.json").write_text(
        json.dumps(spec | {"normalizer": {"type": "NFKC"}})
    )
    with pytest.raises(ValueError, match="supported"):
        empty_lexicon(spark, f"{tmp_path}/other.json")


def test_job_digests_match_reference_tokenizer(spark, sample_dir):
    doc_ids, texts = zip(*read_table_rows(sample_dir, "documents", "doc_id", "text"))
    tokenizer = codec_and_library(TOKENIZER_FILES[0])[1]

    def compute_digests(ids: list[int]) -> list[str]:
        payloads = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        return [sha256(payload.encode()).hexdigest() for payload in payloads]

    expected = [
        (doc_id, len(ids), *compute_digests(ids))
        for doc_id, ids in zip(doc_ids, reference_token_ids(texts))
    ]
    assert_rows_equal(jobs.document_tokens(spark, sample_dir), expected)


def test_invalid_utf8_is_read_as_replacement_character(spark, lexicon):
    # The malformed text is synthetic test data.
    malformed_df = spark.sql("SELECT string(X'61FF62') AS text")
    assert_rows_equal(
        encode(malformed_df, lexicon),
        [reference_token_ids(["a\N{REPLACEMENT CHARACTER}b"])],
    )
