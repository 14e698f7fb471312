from __future__ import annotations

import os
import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from strongroom.llm import outputs, tokens
from strongroom.llm.queries import END_ID, token_file_round_trip, tokenizer_path
from strongroom.llm.token_files import read_token_files, write_token_files
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    make_edge_case_documents,
    make_text,
    stored,
)

# Text fragments whose token ids depend on the surrounding context.
EDGE_CASE_FRAGMENTS = [
    *"aJIs.,!' \n\t7éßİΣσ字😀",
    "The",
    "́",
    "̌",
    " ",
    "\x1c",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def encoder():
    return tokens.Encoder(Path(tokenizer_path()).read_text())


def encode_texts(encoder: tokens.Encoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array([text.encode() for text in texts]), END_ID)
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=2)).map(
            "".join
        ),
        min_size=1,
    )
)
def test_cached_word_encoding_matches_full_text_encoding(encoder, encode, texts):
    assert encode_texts(encoder, texts) == [encode(text) for text in texts]


def test_cache_eviction_does_not_change_token_ids(encoder, encode, monkeypatch):
    monkeypatch.setattr(tokens, "_MEMORY_BYTES", 5000)
    assert (
        encode_texts(encoder, [make_text(0, 500)] * 2)
        == [encode(make_text(0, 500))] * 2
    )
    assert len(encoder._words._known) < 50


def test_whitespace_preserving_tokenizer_encodes_full_texts():
    path = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    text = "Two  spaces.\n\nA Capital, too."
    expected = Tokenizer.from_file(str(path)).encode(text, add_special_tokens=False).ids
    encoder = tokens.Encoder(path.read_text())
    assert encode_texts(encoder, [text, ""]) == [[*expected, END_ID], [END_ID]]


def test_edge_case_documents_round_trip_through_token_files(
    cluster, odd_frame, encode, tmp_path
):
    output_dir = tmp_path / "with space"
    manifest = write_token_files(
        odd_frame, str(output_dir), tokenizer_path(), END_ID, shards=4
    )
    shards = manifest.orderBy("file").collect()
    rows = sorted(
        read_token_files(cluster, str(output_dir)).collect(), key=lambda row: row.start
    )

    actual = [(row.doc_id, tuple(np.frombuffer(row.ids, "<u4"))) for row in rows]
    assert Counter(actual) == Counter(
        (i, tuple(encode(text))) for i, text in make_edge_case_documents()
    )
    assert [row.doc_id for row in rows] == [
        None,
        None,
        *sorted(row.doc_id for row in rows[2:]),
    ]
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows[:-1]),
    ]

    shard_tokens = [
        np.memmap(output_dir / f"{shard.file}.tokens", "<u2", "r") for shard in shards
    ]
    assert np.concatenate(shard_tokens).tolist() == [
        token for _, ids in actual for token in ids
    ]
    assert [shard.first_token for shard in shards] == [
        0,
        *accumulate(map(len, shard_tokens[:3])),
    ]
    assert not list(output_dir.glob("*.tmp"))


def test_large_ids_use_uint32_and_corruption_is_detected(spark, tmp_path):
    documents = spark.createDataFrame([(1, None)], DOCUMENT_SCHEMA).coalesce(1)
    write_token_files(documents, str(tmp_path), tokenizer_path(), 70_000)
    assert read_token_files(spark, str(tmp_path)).first().ids == (70_000).to_bytes(
        4, "little"
    )
    with pytest.raises(FileExistsError):
        write_token_files(documents, str(tmp_path), tokenizer_path(), END_ID)

    # Truncate the file to simulate corruption.
    next(tmp_path.glob("*.tokens")).write_bytes(b"\0")
    with pytest.raises(PythonException, match="does not hold"):
        read_token_files(spark, str(tmp_path)).collect()


def test_failed_write_leaves_no_partial_files(spark, tmp_path):
    with pytest.raises(RuntimeError), outputs.new_file(f"{tmp_path}/part") as stream:
        stream.write(b"half")
        raise RuntimeError
    assert not list(tmp_path.iterdir())
    with pytest.raises(FileNotFoundError):
        read_token_files(spark, str(tmp_path))


def test_empty_input_writes_no_shards(cluster, odd_frame, tmp_path):
    assert write_token_files(
        odd_frame.limit(0), str(tmp_path), tokenizer_path(), END_ID
    ).isEmpty()
    assert read_token_files(cluster, str(tmp_path)).isEmpty()


def test_query_matches_reference_tokenizer(spark, data_dir, encode):
    expected, start = [], 0
    for doc_id, text in sorted(stored(data_dir, "documents", "doc_id", "text")):
        ids = np.array(encode(text), "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(token_file_round_trip(spark, data_dir).collect()) == expected
