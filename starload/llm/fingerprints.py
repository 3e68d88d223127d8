"""Text fingerprinting using locally consistent parsing.

A text is split into phrases of a few characters, each phrase is hashed, and the hashes are parsed
recursively until one remains. Boundaries come from deterministic coin tossing (Cole and Vishkin,
1986; Mehlhorn, Sundar and Uhrig, 1997), which depends only on a few neighbours. A passage therefore
has the same inner phrases at any offset in any text, and an edit changes only a few hashes per level.

A fingerprint is the root hash of the text, followed by a sample of its phrase hashes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.functions.columns import ColumnOrName
from starload.llm.arrays import (
    GOLDEN_GAMMA,
    SpanHashes,
    binary_array,
    batched_udf,
    code_points,
    mix64,
    counts_to_offsets,
)
from starload.llm.rows import wrap_rows, empty_if_null, unwrap_rows

BINS = 128
# Phrases at this level span about 30 characters. Lower-level phrases are common across a language,
# so they are sampled only when a text is too short to have enough higher-level ones.
PREFERRED_LEVEL = 3
# Enough rounds to reduce 64-bit hashes to six labels, limiting phrases to about ten symbols.
COIN_TOSS_ROUNDS = 4

_FINGERPRINT_DTYPE = np.dtype([("root", ">u8"), ("sample", ">u2", BINS)])


def with_fingerprints(
    documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Add the ``fingerprint`` of each row's text."""
    return unwrap_rows(
        wrap_rows(documents, id_column, text_column), fingerprint=fingerprint("text")
    )


def fingerprint(text: ColumnOrName) -> Column:
    """Return a deterministic 264-byte fingerprint, which is all zeros for null or empty text."""
    return batched_udf(_compute_fingerprints, "binary")(empty_if_null(text))


def fingerprint_similarity(left_col: ColumnOrName, right_col: ColumnOrName) -> Column:
    """Estimate the fraction of phrases that two texts share from their fingerprints.

    Returns 1 for equal texts, including empty ones, and null if either fingerprint is null.
    """

    def estimate_similarity(left_array: pa.Array, right_array: pa.Array) -> pa.Array:
        left = _extract_samples(left_array)
        right = _extract_samples(right_array)
        occupied_bins = ((left | right) != 0).sum(axis=1)
        mismatched_bins = (left != right).sum(axis=1)
        similarities = 1 - mismatched_bins / np.maximum(occupied_bins, 1)
        return pc.if_else(
            pc.and_(left_array.is_valid(), right_array.is_valid()), similarities, None
        )

    return F.arrow_udf(estimate_similarity, "double")(left_col, right_col)


def parse_phrases(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the ordered phrase hashes and their text indices for each parse level.

    A text's last level has a single hash. An empty text has no levels.
    """
    points, offsets = code_points(texts)
    hashes = points + 1
    text_indices = np.flatnonzero(np.diff(offsets))
    offsets = np.unique(offsets)
    while len(hashes):
        hashes, offsets = _collapse_runs(hashes, offsets)
        boundaries = _cuts(hashes, offsets)
        hashes = SpanHashes(hashes).of(boundaries[:-1], boundaries[1:])
        counts = np.diff(np.searchsorted(boundaries, offsets))
        yield hashes, np.repeat(text_indices, counts)
        hashes = hashes[np.repeat(counts > 1, counts)]
        text_indices = text_indices[counts > 1]
        offsets = counts_to_offsets(counts[counts > 1])


def _collapse_runs(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Replace each run of repeats with a hash of its value and length, so adjacent values differ."""
    is_boundary = np.ones(len(hashes) + 1, bool)
    is_boundary[1:-1] = hashes[1:] != hashes[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    hashes = hashes[boundaries[:-1]].astype(np.uint64, copy=False)
    lengths = np.diff(boundaries)
    runs = np.flatnonzero(lengths > 1)
    hashes[runs] = mix64(
        mix64(hashes[runs]) + lengths[runs].view(np.uint64) * GOLDEN_GAMMA
    )
    return hashes, np.searchsorted(boundaries, offsets)


def _cuts(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return phrase offsets, splitting at each text start and each local maximum of the labels.

    Each coin-tossing round relabels a symbol with the position and value of the lowest bit in which
    it differs from its predecessor. Adjacent labels remain distinct.
    """
    labels = hashes
    for _ in range(COIN_TOSS_ROUNDS):
        diff_bits = labels ^ np.roll(labels, 1)
        diff_bits[offsets[:-1]] = 1
        lowest_bit = diff_bits & -diff_bits
        labels = 2 * np.bitwise_count(lowest_bit - 1) + (labels & lowest_bit != 0)
    is_boundary = np.zeros(len(hashes) + 1, bool)
    is_boundary[1:-2] = (labels[1:-1] > labels[:-2]) & (labels[1:-1] > labels[2:])
    is_boundary[offsets[1:] - 1] = False
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _compute_fingerprints(texts: pa.Array) -> pa.Array:
    """Bin the phrase hashes and keep each bin's minimum, preferring more distinctive levels."""
    sentinel = np.iinfo(np.uint64).max
    fingerprints = np.zeros(len(texts), _FINGERPRINT_DTYPE)
    minima = np.full(len(texts) * BINS, sentinel, np.uint64)
    for level, (hashes, text_indices) in enumerate(parse_phrases(texts.to_pylist()), 1):
        last_idx = np.flatnonzero(
            np.append(text_indices[1:] != text_indices[:-1], True)
        )
        fingerprints["root"][text_indices[last_idx]] = hashes[last_idx]
        ranks = hashes >> 8 | np.uint64(max(0, PREFERRED_LEVEL - level) << 56)
        np.minimum.at(
            minima, text_indices * BINS + (hashes & (BINS - 1)).view(np.int64), ranks
        )
    fingerprints["sample"] = np.where(
        minima == sentinel, 0, minima % 0xFFFF + 1
    ).reshape(-1, BINS)
    return binary_array(fingerprints, np.arange(len(texts) + 1))


def _extract_samples(fingerprints: pa.Array) -> np.ndarray:
    buffer = b"".join(
        fingerprints.fill_null(bytes(_FINGERPRINT_DTYPE.itemsize)).to_pylist()
    )
    return np.frombuffer(buffer, _FINGERPRINT_DTYPE)["sample"]
