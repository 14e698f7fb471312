"""Pack examples into training sequences using vector bin packing.

Each sequence has a fixed capacity of tokens, segments and loss tokens, and each piece consumes some
of each. A sequence is filled greedily by picking the pooled piece whose demand has the largest dot
product with the remaining capacity, both normalized by the limits (Panigrahy, Talwar, Uyeda and
Wieder, "Heuristics for Vector Bin Packing", 2011).

Each task packs its own input split from a bounded pool, so no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import astuple, dataclass
from functools import partial
from itertools import accumulate, chain, islice
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.llm.tasks import Batches, Columns, rebatch_by_bytes, map_batches
from strongroom.llm.tokens import Encoder, BroadcastTokenizer, to_valid_utf8

_PIECE_SCHEMA = (
    "doc_id long, example_id long, doc_tokens long, start long, length long, loss_tokens long, "
    "ids binary, sequence_id long, offset long, padded_length long"
)

_PIECE_POOL_SIZE = 1024
_SEQUENCES_PER_BATCH = 256


@dataclass(frozen=True)
class SequenceLimits:
    """Maximum number of tokens, segments and loss tokens per sequence."""

    tokens: int = 2048
    segments: int = 256
    loss_tokens: int = 2048

    def __post_init__(self) -> None:
        if min(astuple(self)) < 1:
            raise ValueError("Every limit must be at least 1.")


class _Piece(NamedTuple):
    """A span of an example's token ids, of which the last ``loss_tokens`` count towards loss."""

    example: tuple
    start: int
    ids: np.ndarray
    loss_tokens: int

    @property
    def demand(self) -> tuple[int, int, int]:
        return len(self.ids), 1, self.loss_tokens

    def cut_to_fit(
        self, max_tokens: int, max_loss_tokens: int
    ) -> tuple[_Piece, _Piece]:
        """Split into the longest prefix that fits both limits and the remainder."""
        prompt_tokens = len(self.ids) - self.loss_tokens
        length = min(len(self.ids), max_tokens, prompt_tokens + max_loss_tokens)
        prefix_loss_tokens = max(length - prompt_tokens, 0)
        remainder_fields = (
            self.start + length,
            self.ids[length:],
            self.loss_tokens - prefix_loss_tokens,
        )
        remainder = _Piece(self.example, *remainder_fields)
        return (
            _Piece(self.example, self.start, self.ids[:length], prefix_loss_tokens),
            remainder,
        )


def pack_sequences(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    limits: SequenceLimits = SequenceLimits(),
    prompt: str | None = None,
    max_padding: int | None = None,
) -> DataFrame:
    """Tokenize and pack examples, assigning each token to exactly one piece of one sequence.

    An example consists of the prompt tokens, which are masked from the loss, followed by the text
    tokens and ``end_id``, which are not. Null text is treated as empty. Each row is a separate
    example regardless of its id. Output is deterministic for the same input splits, regardless of
    row order within them.

    Args:
        prompt: Name of the prompt text column, for instruction data.
        max_padding: If a gap is longer than this and no piece fits, a piece is split to fill it.
            By default, only examples that exceed the limits on their own are split.

    Returns:
        One row per piece, with its example's ``doc_id``, unique ``example_id`` and ``doc_tokens``;
        its ``start`` in the example, ``length``, number of trailing ``loss_tokens`` and ``ids`` as
        little-endian uint32 values; and its ``sequence_id``, ``offset`` in the sequence and the
        sequence's ``padded_length``. Sequences are padded to the token limit unless their length
        is exactly a power of two.
    """
    examples = documents.select(
        F.col("doc_id").cast("long"),
        (to_valid_utf8(prompt) if prompt else F.lit(b"")).alias("prompt"),
        to_valid_utf8("text").alias("text"),
    )
    # Sorting by hash is deterministic and mixes long and short examples in every pool.
    examples = examples.withColumn("draw", F.xxhash64(*examples.columns))
    numbered = examples.sortWithinPartitions("draw", "doc_id").select(
        *examples.columns, F.monotonically_increasing_id().alias("example_id")
    )
    tokenizer = BroadcastTokenizer(documents.sparkSession, tokenizer_path)
    max_padding = limits.tokens if max_padding is None else max_padding
    pack = partial(
        _pack,
        tokenizer=tokenizer,
        end_id=end_id,
        limits=limits,
        max_padding=max_padding,
    )
    return map_batches(numbered, pack, _PIECE_SCHEMA)


def _pack(
    batches: Batches,
    tokenizer: BroadcastTokenizer,
    end_id: int,
    limits: SequenceLimits,
    max_padding: int,
) -> Columns:
    batches = rebatch_by_bytes(batches, "text")
    if (first_batch := next(batches, None)) is None:
        return
    pieces = _split_examples(
        chain([first_batch], batches), tokenizer.encoder(), end_id, limits
    )
    # Example id ranges are disjoint across tasks, so reuse this task's range for sequence ids.
    sequences = enumerate(
        _fill_sequences(pieces, limits, max_padding),
        first_batch["example_id"][0].as_py(),
    )
    while sequence_batch := list(islice(sequences, _SEQUENCES_PER_BATCH)):
        rows = chain.from_iterable(
            _sequence_to_rows(*entry, limits.tokens) for entry in sequence_batch
        )
        yield list(zip(*rows))


def _sequence_to_rows(
    sequence_id: int, sequence: list[_Piece], max_length: int
) -> Iterator[tuple]:
    *offsets, num_tokens = accumulate((len(piece.ids) for piece in sequence), initial=0)
    padded_length = num_tokens if num_tokens.bit_count() == 1 else max_length
    for (example, start, ids, loss_tokens), offset in zip(sequence, offsets):
        yield *example, start, len(
            ids
        ), loss_tokens, ids.tobytes(), sequence_id, offset, padded_length


def _split_examples(
    batches: Batches, encoder: Encoder, end_id: int, limits: SequenceLimits
) -> Iterator[_Piece]:
    """Tokenize examples, splitting only those that do not fit in an empty sequence."""
    for batch in batches:
        prompt_ids, prompt_offsets = encoder.encode(batch["prompt"], end_id)
        text_ids, text_offsets = encoder.encode(batch["text"], end_id)
        example_keys = zip(batch["doc_id"].to_pylist(), batch["example_id"].to_pylist())
        for row, example_key in enumerate(example_keys):
            target_ids = text_ids[text_offsets[row] : text_offsets[row + 1]]
            ids = np.concatenate(
                [
                    prompt_ids[prompt_offsets[row] : prompt_offsets[row + 1] - 1],
                    target_ids,
                ]
            )
            remainder = _Piece((*example_key, len(ids)), 0, ids, len(target_ids))
            while len(remainder.ids):
                piece, remainder = remainder.cut_to_fit(
                    limits.tokens, limits.loss_tokens
                )
                yield piece


def _fill_sequences(
    pieces: Iterator[_Piece], limits: SequenceLimits, max_padding: int
) -> Iterator[list[_Piece]]:
    """Greedily fill sequences from a bounded pool, refilling it as pieces are consumed."""
    capacity = np.array(astuple(limits), float)
    pool: list[_Piece | None] = list(islice(pieces, _PIECE_POOL_SIZE))
    demands = np.array([piece.demand for piece in pool], float).T.copy()

    def refill_slot(slot: int, piece: _Piece | None) -> None:
        pool[slot] = piece
        demands[:, slot] = piece.demand if piece else 0

    while demands.any():
        sequence, remaining = [], capacity.copy()
        while remaining[0] and remaining[1]:
            scores = (remaining / capacity**2) @ demands
            feasible_scores = scores * (
                (demands[0] <= remaining[0]) & (demands[2] <= remaining[2])
            )
            if feasible_scores[slot := feasible_scores.argmax()]:
                piece, replacement = pool[slot], next(pieces, None)
            elif (
                remaining[0] > max_padding
                and remaining[2]
                and scores[slot := scores.argmax()]
            ):
                piece, replacement = pool[slot].cut_to_fit(
                    int(remaining[0]), int(remaining[2])
                )
            else:
                break
            sequence.append(piece)
            remaining -= piece.demand
            refill_slot(slot, replacement)
        yield sequence
