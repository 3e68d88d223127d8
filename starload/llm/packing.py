"""Pack examples into training sequences under multiple capacity limits.

Each example has a demand vector: its token count, one segment, and its loss token count. Sequences
are filled greedily by adding the example that fits and has the largest dot product with the
remaining capacity (Panigrahy, Talwar, Uyeda and Wieder, "Heuristics for Vector Bin Packing", 2011).

Each task packs its own partition in pools of a few hundred sequences. This provides enough
candidates to fill the sequences without shuffling any text or tokens.
"""

from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.llm.arrays import (
    binary_array,
    list_offsets,
    counts_to_offsets,
    rebatch_by_bytes,
)
from starload.llm.rows import ROW_KEY, wrap_rows, empty_if_null
from starload.llm.tokens import Encoder

POOL_BYTES = 4 << 20
PIECE_SCHEMA = (
    "doc_id long, start long, length long, loss_tokens long, doc_tokens long, "
    "sequence_id long, offset long, ids binary"
)


class SequenceLimits(NamedTuple):
    """Capacity limits for a single sequence."""

    tokens: int = 2048
    segments: int = 128
    loss_tokens: int = 2048


class Piece(NamedTuple):
    """A token span of an example. Positions from ``loss_from`` onward contribute to the loss."""

    example: int
    start: int
    end: int
    loss_from: int

    def demand(self) -> tuple[int, int, int]:
        return (
            self.end - self.start,
            1,
            max(0, self.end - max(self.start, self.loss_from)),
        )

    def cut(self, max_tokens: int, max_loss_tokens: int) -> tuple["Piece", "Piece"]:
        """Split into the longest prefix within both limits and the remainder."""
        split_at = min(
            self.end,
            self.start + max_tokens,
            max(self.start, self.loss_from) + max_loss_tokens,
        )
        return self._replace(end=split_at), self._replace(start=split_at)


def pack_examples(
    examples: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    limits: SequenceLimits = SequenceLimits(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    prompt_column: str | None = None,
    max_padding: int | None = None,
) -> DataFrame:
    """Tokenize ``examples`` and pack them into sequences, returning one row per piece.

    An example consists of its optional prompt tokens, its text tokens and ``eos_id``. Prompt tokens
    are excluded from the loss. An example is split only if it exceeds the sequence limits, or to
    fill a gap of more than ``max_padding`` tokens. A null or empty example yields only ``eos_id``,
    and duplicate rows are packed once per occurrence.

    Each piece has a ``doc_id``, its ``start`` within the example's ``doc_tokens``, its ``length``,
    the number of trailing ``loss_tokens``, its ``sequence_id`` and ``offset`` in that sequence, and
    its token ``ids`` as little-endian 32-bit integers. Sequence ids are not consecutive. Packing is
    deterministic across task retries.
    """
    if min(limits) < 1:
        raise ValueError(f"every limit must be at least 1: {limits}")
    sc = examples.sparkSession.sparkContext
    tokenizer_json = sc.broadcast(Path(tokenizer_path).read_text(encoding="utf-8"))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        next_sequence_id = TaskContext.get().partitionId() << 32
        for pool in rebatch_by_bytes(batches, POOL_BYTES):
            encoder = encoder or Encoder(tokenizer_json.value)
            token_ids, unsplit_pieces = _tokenize_pool(pool, encoder, eos_id)
            sequences = list(fill_sequences(unsplit_pieces, limits, max_padding))
            yield _build_piece_batch(
                pool["doc_id"], token_ids, unsplit_pieces, sequences, next_sequence_id
            )
            next_sequence_id += len(sequences)
            pa.default_memory_pool().release_unused()

    rows = wrap_rows(
        examples,
        id_column,
        text_column,
        prompt=empty_if_null(prompt_column or F.lit("")),
    )
    sorted_rows = rows.select(
        "doc_id", *ROW_KEY, "prompt", "text"
    ).sortWithinPartitions(*ROW_KEY, "prompt")
    return sorted_rows.drop(*ROW_KEY).mapInArrow(pack_partition, PIECE_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, sequence_length: int, padding_id: int = 0
) -> DataFrame:
    """Return one row per sequence: ``ids`` padded to ``sequence_length``, and ordered segments."""
    segment = F.struct("offset", "length", "loss_tokens", "doc_id", "ids")
    sequences = pieces.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(segment)).alias("all")
    )
    concatenated_ids = F.aggregate(
        "all.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return sequences.select(
        "sequence_id",
        F.rpad(
            concatenated_ids,
            4 * sequence_length,
            F.lit(padding_id.to_bytes(4, "little")),
        ).alias("ids"),
        F.transform("all", lambda piece: piece.dropFields("ids")).alias("segments"),
    )


def fill_sequences(
    examples: list[Piece], limits: SequenceLimits, max_padding: int | None = None
) -> Iterator[list[Piece]]:
    """Pack a pool of unsplit examples into sequences using the dot-product heuristic."""
    pieces = []
    for remainder in examples:
        while remainder.start < remainder.end:
            piece, remainder = remainder.cut(limits.tokens, limits.loss_tokens)
            pieces.append(piece)
    capacity = np.array(limits)
    demands = np.array([piece.demand() for piece in pieces]).reshape(-1, 3).T.copy()
    # Weight each dimension by the pool's total demand so that the tightest limit dominates.
    weights = demands.sum(axis=1) / capacity.astype(float) ** 3
    pending = np.ones(len(pieces), bool)

    while pending.any():
        sequence, available = [], capacity
        while available[0] and available[1] and pending.any():
            scores = (demands * (weights * available)[:, None]).sum(axis=0)
            fits = pending & (demands <= available[:, None]).all(axis=0)
            if fits.any():
                best = (scores * fits).argmax()
                piece, pending[best] = pieces[best], False
            elif (
                max_padding is not None and available[0] > max_padding and available[2]
            ):
                best = (scores * pending).argmax()
                piece, pieces[best] = pieces[best].cut(
                    int(available[0]), int(available[2])
                )
                demands[:, best] = pieces[best].demand()
            else:
                break
            sequence.append(piece)
            available = available - piece.demand()
        yield sequence


def _tokenize_pool(
    pool: pa.RecordBatch, encoder: Encoder, eos_id: int
) -> tuple[np.ndarray, list[Piece]]:
    """Return the concatenated token ids of all examples and one unsplit piece per example."""
    interleaved_indices = np.arange(2 * pool.num_rows).reshape(2, -1).T.ravel()
    encoded = encoder.encode(
        pa.concat_arrays([pool["prompt"], pool["text"]]).take(interleaved_indices)
    )
    offsets = list_offsets(encoded)
    token_ids = np.insert(encoded.flatten().to_numpy(), offsets[2::2], eos_id).astype(
        "<u4"
    )
    lengths = enumerate(np.diff(offsets).reshape(-1, 2).tolist())
    return token_ids, [
        Piece(i, 0, prompt_len + text_len + 1, prompt_len)
        for i, (prompt_len, text_len) in lengths
    ]


def _build_piece_batch(
    doc_ids: pa.Array,
    token_ids: np.ndarray,
    examples: list[Piece],
    sequences: list[list[Piece]],
    first_sequence_id: int,
) -> pa.RecordBatch:
    records = []
    for sequence_id, sequence in enumerate(sequences, first_sequence_id):
        offset = 0
        for piece in sequence:
            length, _, loss_tokens = piece.demand()
            doc_tokens = examples[piece.example].end
            records.append(
                (
                    piece.example,
                    piece.start,
                    length,
                    loss_tokens,
                    doc_tokens,
                    sequence_id,
                    offset,
                )
            )
            offset += length
    example_index, start, length, *other_columns = np.array(sorted(records), np.int64).T
    columns = [
        doc_ids.take(example_index),
        start,
        length,
        *other_columns,
        binary_array(token_ids, counts_to_offsets(length)),
    ]
    return pa.record_batch(
        columns, [field.split()[0] for field in PIECE_SCHEMA.split(",")]
    )
