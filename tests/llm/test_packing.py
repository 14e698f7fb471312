from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np

from strongroom.llm.packing import SequenceLimits, pack_sequences
from strongroom.llm.queries import END_ID, packed_sequences, tokenizer_path
from tests.llm.samples import make_edge_case_documents, stored, values


def group_contiguous_segments(
    segments: list, group_col: str, offset_col: str
) -> list[list]:
    """Group segments by example or sequence, asserting that each group is contiguous from offset 0."""
    groups = defaultdict(list)
    for segment in sorted(segments, key=lambda segment: segment[offset_col]):
        groups[segment[group_col]].append(segment)
    for group in groups.values():
        ends = accumulate(segment.length for segment in group[:-1])
        assert [segment[offset_col] for segment in group] == [0, *ends]
    return list(groups.values())


def assert_within_limits(sequences: list[list], limits: SequenceLimits) -> None:
    for segments in sequences:
        assert (
            len(segments) <= limits.segments
            and min(segment.length for segment in segments) > 0
        )
        assert sum(segment.length for segment in segments) <= limits.tokens
        assert sum(segment.loss_tokens for segment in segments) <= limits.loss_tokens


def test_every_token_of_edge_case_documents_is_packed_exactly_once(odd_frame, encode):
    limits = SequenceLimits(tokens=512, segments=4, loss_tokens=512)
    segments = pack_sequences(
        odd_frame, tokenizer_path(), END_ID, limits, max_padding=0
    ).collect()
    assert_within_limits(
        group_contiguous_segments(segments, "sequence_id", "offset"), limits
    )
    reconstructed = Counter(
        (
            group[0].doc_id,
            group[0].doc_tokens,
            b"".join(segment.ids for segment in group),
        )
        for group in group_contiguous_segments(segments, "example_id", "start")
    )
    encoded = [
        (doc_id, np.array(encode(text), "<u4"))
        for doc_id, text in make_edge_case_documents()
    ]
    assert reconstructed == Counter(
        (doc_id, len(ids), ids.tobytes()) for doc_id, ids in encoded
    )


def test_long_prompts_are_packed_with_long_responses(spark):
    # Synthetic instruction examples of 50 tokens each, of which either 10 or 40 count towards the loss.
    rows = [
        (n, "a " * (40 if n % 2 else 10), "b " * (9 if n % 2 else 39))
        for n in range(200)
    ]
    examples = spark.createDataFrame(
        rows, "doc_id long, question string, text string"
    ).coalesce(1)
    limits = SequenceLimits(tokens=100, segments=8, loss_tokens=50)

    def pack(df):
        return pack_sequences(
            df, tokenizer_path(), END_ID, limits, prompt="question"
        ).collect()

    segments = pack(examples)
    sequences = group_contiguous_segments(segments, "sequence_id", "offset")
    assert [
        [segment.loss_tokens for segment in sequence] for sequence in sequences
    ] == [[40, 10]] * 100
    assert pack(examples.sortWithinPartitions(-examples.doc_id)) == segments


def test_response_exceeding_loss_token_limit_is_split(spark):
    examples = spark.sql(
        "select 1 as doc_id, repeat('a ', 12) as ask, repeat('b ', 8) as text"
    )
    segments = pack_sequences(
        examples, tokenizer_path(), END_ID, SequenceLimits(10, 1, 4), "ask"
    ).collect()
    splits = sorted(values(segments, "start", "length", "loss_tokens", "padded_length"))
    assert splits == [(0, 10, 0, 10), (10, 6, 4, 10), (16, 4, 4, 4), (20, 1, 1, 1)]


def test_empty_input_returns_no_segments(odd_frame):
    assert pack_sequences(odd_frame.limit(0), tokenizer_path(), END_ID).isEmpty()


def test_query_packing_efficiency_exceeds_99_percent(spark, data_dir, encode):
    ids = {
        i: encode(text) for i, text in stored(data_dir, "documents", "doc_id", "text")
    }
    segments = packed_sequences(spark, data_dir).collect()
    for segment in segments:
        expected_ids = np.array(
            ids[segment.doc_id][segment.start : segment.start + segment.length], "<u4"
        )
        assert (segment.ids_crc32, segment.doc_tokens) == (
            zlib.crc32(expected_ids),
            len(ids[segment.doc_id]),
        )
    last_segments = {
        group[0].doc_id: group[-1]
        for group in group_contiguous_segments(segments, "doc_id", "start")
    }
    assert last_segments.keys() == ids.keys()
    assert all(
        last.start + last.length == len(ids[i]) for i, last in last_segments.items()
    )

    lengths = [
        last.offset + last.length
        for *_, last in group_contiguous_segments(segments, "sequence_id", "offset")
    ]
    assert max(lengths) == 2048 and sum(lengths) > 0.99 * 2048 * len(lengths)
