"""Encode text as token ids using a ``tokenizers`` vocabulary file."""

from __future__ import annotations

import json
import re
import struct
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strongroom.llm.frames import to_utf8_bytes
from strongroom.llm.tasks import flatten_binary, split_words

ID_TYPE = np.dtype("<u4")

# Config of a tokenizer that lowercases, drops whitespace and splits letters from punctuation.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# Lower code points cover Latin, Greek and Cyrillic, whose letters never compose with each other.
_SIMPLE_SCRIPTS_END = 0x530

_MEMORY_BYTES = 160 * 2**20
_BYTES_PER_ENTRY = 130


def to_valid_utf8(text: str) -> Column:
    """Convert a text column to the valid UTF-8 bytes ``Encoder`` expects. Nulls become empty."""
    return to_utf8_bytes(F.make_valid_utf8(text))


class BroadcastTokenizer:
    """A vocabulary file that is read on the driver and broadcast to the executors."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._settings = spark.sparkContext.broadcast(
            Path(path).read_text(encoding="utf-8")
        )

    def encoder(self) -> Encoder:
        """Create a new encoder. A cached one would take memory from the worker's next task."""
        return Encoder(self._settings.value)


class Encoder:
    """Encodes text exactly as ``tokenizers`` does without special tokens, padding or truncation.

    The library processes about 1 MB/s. If the tokenizer config makes a word's token ids
    independent of its context, they are cached per word in a size-bounded cache.
    """

    def __init__(self, config_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(config_json)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        use_word_cache = _supports_per_word_encoding(json.loads(config_json))
        self._words = _WordCache(self._tokenizer) if use_word_cache else None

    @property
    def largest_id(self) -> int:
        return max(self._tokenizer.get_vocab().values())

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids, with ``end_id`` after each text, and the text offsets."""
        if self._words:
            indices, words, offsets = split_words(_prenormalize(texts))
            encoded = pa.array(self._words.look_up(words), pa.large_binary()).take(
                indices
            )
        else:
            encoded = [
                _encode_text(self._tokenizer, text.decode())
                for text in texts.to_pylist()
            ]
            encoded = pa.array(encoded, pa.large_binary())
            offsets = np.arange(len(texts) + 1)
        data, byte_offsets = flatten_binary(encoded)
        offsets = byte_offsets[offsets] // ID_TYPE.itemsize
        return np.insert(data.view(ID_TYPE), offsets[1:], end_id), offsets + np.arange(
            len(offsets)
        )


class _WordCache:
    """A size-bounded cache of token ids by word."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        self._known: dict[bytes, bytes] = {}
        self._size = 0
        letters = filter(str.isalpha, map(chr, range(_SIMPLE_SCRIPTS_END)))
        letters = [
            char for char in letters if tokenizer.normalizer.normalize_str(char) == char
        ]
        self._is_simple = re.compile(f"[{''.join(letters)}]+").fullmatch
        pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        self._spelling = {ord(letter): pre_tokenize(letter)[0][0] for letter in letters}

    def look_up(self, words: list[bytes]) -> list[bytes]:
        cached_ids = list(map(self._known.get, words))
        return [
            self._learn(word) if ids is None else ids
            for word, ids in zip(words, cached_ids)
        ]

    def _learn(self, word: bytes) -> bytes:
        text = word.decode()
        if self._is_simple(text):
            # Fast path: normalisation and splitting dominate the runtime and are no-ops here.
            tokens = self._model.tokenize(text.translate(self._spelling))
            ids = struct.pack(f"<{len(tokens)}I", *[token.id for token in tokens])
        else:
            ids = _encode_text(self._tokenizer, text)

        if self._size > _MEMORY_BYTES:
            # Evict the newest entries first, since frequent words tend to be cached early.
            while self._size > _MEMORY_BYTES * 3 // 4:
                self._size -= sum(map(len, self._known.popitem())) + _BYTES_PER_ENTRY
        self._known[word] = ids
        self._size += len(word) + len(ids) + _BYTES_PER_ENTRY
        return ids


def _supports_per_word_encoding(config: dict) -> bool:
    return (
        config["normalizer"] == {"type": "Sequence", "normalizers": _WORD_NORMALIZERS}
        and config["pre_tokenizer"]
        == {"type": "Sequence", "pretokenizers": _WORD_PRE_TOKENIZERS}
        and not config["model"].get("dropout")
        and all(
            re.fullmatch(r"<[^\s.,]+", token["content"])
            for token in config["added_tokens"]
        )
    )


def _encode_text(tokenizer: Tokenizer, text: str) -> bytes:
    return np.array(
        tokenizer.encode(text, add_special_tokens=False).ids, ID_TYPE
    ).tobytes()


def _prenormalize(texts: pa.Array) -> pa.Array:
    """Normalise the most common word variants up front, as the tokenizer would anyway.

    Lowercases an ASCII capital that starts a word and is not followed by an accent, and inserts a
    space between an ASCII letter and a following comma or full stop.
    """
    data, offsets = flatten_binary(texts)
    data, is_lower = data.copy(), data - np.uint8(ord("a")) < 26
    capitals = np.flatnonzero((data[1:-1] - np.uint8(ord("A")) < 26) & is_lower[2:]) + 1
    data[capitals[np.isin(data[capitals - 1], list(b" \n"))]] += ord("a") - ord("A")
    splits = (
        np.flatnonzero(
            is_lower[:-1] & ((data[1:] == ord(".")) | (data[1:] == ord(",")))
        )
        + 1
    )
    buffers = offsets + np.searchsorted(splits, offsets), np.insert(
        data, splits, ord(" ")
    )
    return pa.Array.from_buffers(
        pa.large_binary(), len(texts), [None, *map(pa.py_buffer, buffers)]
    )
