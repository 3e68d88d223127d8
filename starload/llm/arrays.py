"""Working on many texts at once inside a task.

A list of lists is one flat array and its ``offsets``: list ``i`` is
``flat[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

# Arrays made from a portion of text are some tens of times its size, and should stay in cache.
PORTION_BYTES = 256 << 10
# What a row counts for besides its text, so that a portion of empty texts is bounded too.
ROW_BYTES = 256

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values, one to one."""
    mixed = values ^ (values >> 30)
    mixed *= MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """For each element of a flat array, the number of its list."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """``counts[i]`` consecutive numbers from each ``starts[i]``, in one array."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """The offsets of the runs in which none of the columns changes."""
    changes = np.ones(len(columns[0]) + 1, bool)
    changes[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(changes)


def list_offsets(lists: pa.Array) -> np.ndarray:
    """The offsets that go with ``lists.flatten()``. A null is an empty list."""
    return counts_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The bytes of each list."""
    buffers = [
        None,
        pa.py_buffer(offsets * data.itemsize),
        pa.py_buffer(data.tobytes()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The characters of all texts, and their offsets."""
    points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
    return points, counts_to_offsets([len(text) for text in texts])


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that end as soon as they hold ``size`` bytes of text."""
    held, room = [], size
    for batch in batches:
        weights = np.full(batch.num_rows, ROW_BYTES)
        for column in batch.columns:
            if column.type in (pa.string(), pa.large_string()):
                weights += pc.binary_length(column).fill_null(0).to_numpy()
        totals, start = counts_to_offsets(weights), 0
        while (end := np.searchsorted(totals, totals[start] + room)) <= batch.num_rows:
            yield pa.concat_batches([*held, batch[start:end]])
            held, room, start = [], size, end
        if start < batch.num_rows:
            held.append(batch[start:])
            room -= totals[-1] - totals[start]
    if held:
        yield pa.concat_batches(held)


def batched_udf(
    compute: Callable[..., pa.Array], result_type: str
) -> Callable[..., Column]:
    """A column function that applies ``compute`` to its arguments, a portion of rows at a time."""

    def apply(*columns: pa.Array) -> pa.Array:
        batch = pa.record_batch(
            list(columns), [str(number) for number in range(len(columns))]
        )
        parts = [
            compute(*portion.columns)
            for portion in rebatch_by_bytes([batch], PORTION_BYTES)
        ]
        return pa.concat_arrays(parts)

    return F.arrow_udf(apply, result_type)


class WordSpans:
    """Where the words of non-null texts lie in their bytes. Only ASCII white space parts words."""

    def __init__(self, texts: pa.Array):
        texts = texts.cast(pa.large_binary())
        _, bounds, data = texts.buffers()
        bounds = np.frombuffer(bounds, np.int64, len(texts) + 1, 8 * texts.offset)
        self.data = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]]
        self.text_offsets = bounds - bounds[0]

        blank = (self.data == 0x20) | (self.data - np.uint8(0x09) <= 0x0D - 0x09)
        parted = np.ones(len(blank) + 1, bool)
        parted[1:-1] = blank[1:] | blank[:-1]
        parted[self.text_offsets] = True
        self.starts = np.flatnonzero(parted[:-1] & ~blank)
        self.ends = np.flatnonzero(parted[1:] & ~blank) + 1
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """64 bits for each word, made from all its bytes, eight at a time."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        eight_from = np.ndarray(len(self.data) + 1, "<u8", padded, strides=1)

        def limbs(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            left = ends - starts
            own = eight_from[starts] & _LOW_BYTE_MASKS[np.minimum(left, 8)]
            return mix64(own + left.view(np.uint64) * GOLDEN_GAMMA)

        hashes = limbs(self.starts, self.ends)
        long = np.flatnonzero(self.ends - self.starts > 8)
        further = (self.ends[long] - self.starts[long] - 1) // 8
        word = np.repeat(long, further)
        np.add.at(
            hashes,
            word,
            limbs(self.starts[word] + 8 * concat_ranges(1, further), self.ends[word]),
        )
        return hashes


class SpanHashes:
    """Hashes of any spans of an array, in constant time each. Equal spans hash alike anywhere."""

    def __init__(self, values: np.ndarray, base: np.uint64 = GOLDEN_GAMMA):
        inverse = pow(int(base), -1, 2**64)
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * np.full(len(values), base).cumprod(), out=self._sums[1:])
        self._unshift = np.full(len(values) + 1, inverse, np.uint64).cumprod()

    def of(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        return mix64(
            (self._sums[ends] - self._sums[starts]) * self._unshift[starts]
            + GOLDEN_GAMMA
        )

    def of_windows(self, length: int) -> np.ndarray:
        """The hash of the ``length`` values from each position that has so many left."""
        return self.of(slice(None, -length), slice(length, None))
