"""Byte-level BPE over a batch of texts, producing the same ids as the ``tokenizers`` library.

Text is split on whitespace into *chunks*; no token crosses a chunk boundary. Each chunk is
pre-tokenised into *words*, and BPE merges turn each word into token ids. Each step runs once per
distinct value.
"""

from __future__ import annotations

import json
import re
from string import punctuation

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from statframe.llm.ragged import (
    to_list_array,
    string_buffers,
    interleave,
    concat_lists,
    map_distinct,
)
from statframe.llm.transducer import Transducer

# Preprocessing configs for the two supported tokenizer families: (normalizer, pre_tokenizer).
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_SPACE_PRESERVING_CONFIG = (None, _BYTE_LEVEL | {"use_regex": True})
_SPACE_DROPPING_CONFIG = (
    {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {"Regex": _WORD_PATTERN},
                "behavior": "Removed",
                "invert": True,
            },
            _BYTE_LEVEL | {"use_regex": False},
        ],
    },
)

# Vocabularies map printable bytes to themselves and other bytes to code points starting at 256.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = [byte for byte in range(256) if byte not in _PRINTABLE]
_BYTE_TO_UNICODE = {byte: 256 + index for index, byte in enumerate(_UNPRINTABLE)}
_UNICODE_TO_BYTE = {code_point: byte for byte, code_point in _BYTE_TO_UNICODE.items()}

# Latin and Cyrillic letters (case mapping stable across Unicode versions), then ASCII punctuation.
_PLAIN_CHUNK = r"^[A-Za-zÀ-ÖØ-öø-įĲ-žЀ-џ]*[!-/:-@\[-`{-~]*$"
_SENTENCE_END = r"""[.!?…。！？]["')\]”’»]*$"""
_BEFORE_SINGLE_SPACE = re.compile(r"(?<=\S)(?= \S)")
# This byte never occurs in valid UTF-8, so it can mark a word as a special token.
_SPECIAL_TOKEN_MARKER = b"\xff"

SHORT_WORD_BYTES = 64
_WORD_LIST_TYPE = pa.list_(pa.binary())


class Codec:
    """BPE tokenizer built from ``definition``, the contents of a ``tokenizers`` JSON file."""

    def __init__(self, definition: str, lexicon: Transducer | None = None) -> None:
        spec = parse_tokenizer_definition(definition)
        self._library = Tokenizer.from_str(definition)
        self._lexicon = lexicon or Transducer.compile({})
        self._drops_spaces = spec["normalizer"] is not None
        self._special = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._around_special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        vocabulary = spec["model"]["vocab"]
        suffix = spec["model"].get("end_of_word_suffix") or ""
        alphabet = _bytes_to_unicode(bytes(range(256)))
        self._inner_ids = np.array([vocabulary[char] for char in alphabet], np.int32)
        self._final_ids = np.array(
            [vocabulary[char + suffix] for char in alphabet], np.int32
        )
        raw_merges = spec["model"]["merges"]
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair for pair in raw_merges
        ]
        self._pairs = pd.Index([vocabulary[a] << 32 | vocabulary[b] for a, b in merges])
        self._merged_ids = np.array([vocabulary[a + b] for a, b in merges], np.int32)

        id_to_token = {
            token_id: token for token, token_id in (vocabulary | self._special).items()
        }
        tokens = [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)]
        self._decodes_bytes = spec["decoder"] is not None
        if self._decodes_bytes:
            tokens = [token and _read(token) for token in tokens]
        self._tokens = pa.array(tokens)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        chunks = self._chunks(texts)
        return concat_lists(
            map_distinct(chunks.values, self._chunk_ids), chunks.offsets
        )

    def encode_sentences(self, texts: pa.Array) -> tuple[pa.ListArray, pa.ListArray]:
        """Return each text's token ids and the exclusive end offsets of its sentences, in tokens."""
        chunks = self._chunks(texts)
        distinct = chunks.values.dictionary_encode()
        chunk_ids = self._chunk_ids(distinct.dictionary).take(distinct.indices)
        ids = concat_lists(chunk_ids, chunks.offsets)
        end_idx = np.flatnonzero(
            _matches(distinct.dictionary, _SENTENCE_END)[distinct.indices]
        )
        offsets = np.searchsorted(end_idx, chunks.offsets)
        text_starts = np.repeat(ids.offsets.to_numpy()[:-1], np.diff(offsets))
        return ids, to_list_array(
            offsets, chunk_ids.offsets.to_numpy()[end_idx + 1] - text_starts
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text, skipping nulls and out-of-vocabulary ids."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        is_unknown = (flat_ids < 0) | (flat_ids >= len(self._tokens))
        tokens = self._tokens.take(pa.array(flat_ids, mask=is_unknown))
        ends = np.cumsum(ids.value_lengths().fill_null(0).to_numpy())
        ends -= np.searchsorted(np.flatnonzero(tokens.is_null()), ends)
        token_lists = to_list_array(np.concatenate([[0], ends]), tokens.drop_null())
        if not self._decodes_bytes:
            return pc.binary_join(token_lists, " ")
        joined = pc.binary_join(token_lists, b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())

    def count_words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the distinct words in the texts and their occurrence counts."""
        chunks = self._chunks(texts).values.value_counts()
        words = self._words(chunks.field("values"))
        weights = np.repeat(
            chunks.field("counts").to_numpy(), words.value_lengths().to_numpy()
        )
        distinct = words.flatten().dictionary_encode()
        return distinct.dictionary, np.bincount(distinct.indices, weights).astype(
            np.int64
        )

    def merge(self, words: pa.Array) -> pa.ListArray:
        """Encode each word by merging its leftmost lowest-rank pair until no merge applies."""
        offsets, data = string_buffers(words)
        non_empty = np.flatnonzero(np.diff(offsets))
        starts = offsets[non_empty]
        ends = offsets[non_empty + 1]
        symbols = self._inner_ids[data]
        symbols[ends - 1] = self._final_ids[data[ends - 1]]
        is_short = (ends - starts <= SHORT_WORD_BYTES) & (
            data[starts] != _SPECIAL_TOKEN_MARKER[0]
        )
        output_ids = self._merge_in_step(
            symbols, starts[is_short], (ends - starts)[is_short]
        )
        for start, word in zip(
            starts[~is_short], words.take(non_empty[~is_short]).to_pylist()
        ):
            ids = self._merge_alone(word)
            output_ids[start : start + len(ids)] = ids
        token_positions = np.flatnonzero(output_ids >= 0)
        return to_list_array(
            np.searchsorted(token_positions, offsets), output_ids[token_positions]
        )

    def _chunks(self, texts: pa.Array) -> pa.ListArray:
        if self._drops_spaces:
            return pc.ascii_split_whitespace(texts.cast(pa.string()))
        chunks = [_BEFORE_SINGLE_SPACE.split(text) for text in texts.to_pylist()]
        return pa.array(chunks, pa.list_(pa.string()))

    def _chunk_ids(self, chunks: pa.Array) -> pa.ListArray:
        words = self._words(chunks)
        return concat_lists(map_distinct(words.values, self._word_ids), words.offsets)

    def _word_ids(self, words: pa.Array) -> pa.ListArray:
        in_lexicon, ids = self._lexicon.translate(words)
        return interleave(in_lexicon, ids, self.merge(words.filter(~in_lexicon)))

    def _words(self, chunks: pa.Array) -> pa.ListArray:
        is_plain = _matches(chunks, _PLAIN_CHUNK) & self._drops_spaces
        fallback = [
            self._library_words(chunk) for chunk in chunks.filter(~is_plain).to_pylist()
        ]
        return interleave(
            is_plain,
            _split_letters_and_punctuation(chunks.filter(is_plain)),
            pa.array(fallback, _WORD_LIST_TYPE),
        )

    def _library_words(self, chunk: str) -> list[bytes]:
        words = []
        for part in self._around_special.split(chunk):
            if part in self._special:
                words.append(_SPECIAL_TOKEN_MARKER + part.encode())
                continue
            text = (
                self._library.normalizer.normalize_str(part)
                if self._drops_spaces
                else part
            )
            pre_tokens = self._library.pre_tokenizer.pre_tokenize_str(text)
            words += [_read(word) for word, _ in pre_tokens]
        return words

    def _merge_alone(self, word: bytes) -> list[int]:
        """Encode one special token or long word. The library's heap keeps the cost near linear."""
        if word.startswith(_SPECIAL_TOKEN_MARKER):
            return [self._special[word[1:].decode()]]
        return [
            token.id for token in self._library.model.tokenize(_bytes_to_unicode(word))
        ]

    def _merge_in_step(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Apply vectorised BPE merges, returning each word's ids at its offset and -1 elsewhere.

        Words with the same symbol count are batched into a matrix. After each merge, they move
        to the batch that is one symbol narrower.
        """
        output_ids = np.full(len(symbols), -1, np.int32)
        max_width = int(lengths.max(initial=0))
        no_merge_rank = len(self._pairs)
        offsets = np.empty(0, np.int64)
        ids = ranks = np.empty((0, max_width), np.int32)
        for width in range(max_width, 0, -1):
            columns = np.arange(width)
            new_offsets = starts[lengths == width]
            new_ids = symbols[new_offsets[:, None] + columns]
            offsets, ids = np.concatenate([offsets, new_offsets]), np.vstack(
                [ids, new_ids]
            )
            ranks = np.vstack(
                [ranks, self._ranks(new_ids, np.roll(new_ids, -1, axis=1))]
            )
            ranks[:, -1] = no_merge_rank
            pos = ranks.argmin(axis=1)
            min_rank = ranks[np.arange(len(pos)), pos]
            done = min_rank == no_merge_rank
            output_ids[offsets[done, None] + columns] = ids[done]

            keep_mask = ~done[:, None] & (columns != pos[:, None] + 1)
            offsets, pos, merged = (
                offsets[~done],
                pos[~done],
                self._merged_ids[min_rank[~done]],
            )
            ids, ranks = (
                matrix[keep_mask].reshape(len(pos), width - 1)
                for matrix in (ids, ranks)
            )
            rows = np.arange(len(pos))
            ids[rows, pos] = merged
            ranks[rows, pos - 1] = self._ranks(ids[rows, pos - 1], merged)
            ranks[rows, pos] = self._ranks(
                merged, ids[rows, np.minimum(pos + 1, width - 2)]
            )
        return output_ids

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer((left.astype(np.int64) << 32 | right).ravel())
        return (
            np.where(ranks < 0, len(self._pairs), ranks)
            .astype(np.int32)
            .reshape(left.shape)
        )


def parse_tokenizer_definition(definition: str) -> dict:
    """Parse tokenizer JSON. Raise ``ValueError`` if its behaviour cannot be reproduced exactly."""
    spec = json.loads(definition)
    model = spec["model"]
    options = ("single_word", "lstrip", "rstrip", "normalized")
    special_tokens = [token["content"] for token in spec["added_tokens"]]
    if (
        model["type"] != "BPE"
        or any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        )
        or (spec["normalizer"], spec["pre_tokenizer"])
        not in (_SPACE_PRESERVING_CONFIG, _SPACE_DROPPING_CONFIG)
        or (spec["decoder"] or _BYTE_LEVEL)["type"] != "ByteLevel"
        or any(token[option] for token in spec["added_tokens"] for option in options)
        or any(re.search(f"[^!-~]|{_PLAIN_CHUNK}", token) for token in special_tokens)
    ):
        raise ValueError(
            "only byte-level BPE in the style of GPT-2 or CLIP is supported"
        )
    return spec


def _split_letters_and_punctuation(chunks: pa.Array) -> pa.ListArray:
    """Lowercase each plain chunk and split it into letters and trailing punctuation.

    Either word may be empty. The split is zero-copy.
    """
    lowered = pc.utf8_lower(chunks)
    offsets, data = string_buffers(lowered)
    word_offsets = np.repeat(offsets, 2)[:-1].astype(np.int32)
    word_offsets[1::2] += pc.binary_length(
        pc.ascii_rtrim(lowered, punctuation)
    ).to_numpy()
    buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
    words = pa.Array.from_buffers(pa.binary(), 2 * len(chunks), buffers)
    return to_list_array(2 * np.arange(len(chunks) + 1), words)


def _matches(strings: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(strings, pattern).to_numpy(zero_copy_only=False)


def _bytes_to_unicode(word: bytes) -> str:
    return word.decode("latin-1").translate(_BYTE_TO_UNICODE)


def _read(token: str) -> bytes:
    return token.translate(_UNICODE_TO_BYTE).encode("latin-1")
