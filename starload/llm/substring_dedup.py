"""Cross-document substring deduplication by level-wise window doubling.

A window of words can be a duplicate only if all of its sub-windows are. Short windows are therefore
compared first, and only those found in multiple documents are doubled in length, until no
candidates remain or the target length is reached. Comparisons use 96-bit hashes of the words.

Below the target length, only minimizers are compared. Each window selects its half-length
sub-window with the smallest hash, recursively. Identical windows have identical minimizers, so no
match is missed, and adjacent windows usually share one, which leaves about one in fifteen.

Windows are shuffled in serialized blocks, one per text batch and hash bucket. A batch emits probes
only for its first document with a given window, so very common passages do not cause task skew.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.llm.arrays import (
    MIX_MULTIPLIERS,
    SpanHashes,
    WordSpans,
    binary_array,
    batched_udf,
    list_offsets,
    mix64,
    counts_to_offsets,
    parent_indices,
    rebatch_by_bytes,
    concat_ranges,
    run_offsets,
)
from starload.llm.parcels import (
    shuffle_by_bucket,
    serialize_buckets,
    deserialize_records,
)
from starload.llm.rows import (
    ROW_KEY,
    broadcast_if_small,
    bucket_count,
    wrap_rows,
    unwrap_rows,
)
from starload.operators.joins import attach, lookup
from starload.sources.scratch import materialize

PORTION_BYTES = 2 << 20
PROBES_PER_TASK = 400_000
# Only used to size the first level. Few languages average fewer bytes per word, space included.
BYTES_PER_WORD = 4

# The windows of one document whose first word index is in [start, end).
_SPAN_DTYPE = np.dtype(
    [("id", "<i8"), ("version", "<i8"), ("start", "<i4"), ("end", "<i4")]
)
# A span whose windows all have identical minimizers.
_PROBE_DTYPE = np.dtype([("span", _SPAN_DTYPE), ("check", "<u4"), ("hash", "<u8")])
_SHUFFLE_SCHEMA = "bucket int, probes binary, hits binary"
_REMOVAL_SCHEMA = "text string, n_words long, n_removed long, removed array<struct<start int, `end` int>>"


def remove_repeated_passages(
    documents: DataFrame,
    *,
    window: int = 50,
    first_length: int = 12,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization, always against the
    original input. Duplicates within a document, or between rows with the same id, are kept. The
    remaining text keeps its whitespace, and null text becomes an empty string. ``first_length`` is
    the minimum starting length for the doubling; it affects performance but never the result.

    Returns every row with ``n_words`` (the original word count), ``n_removed``, and the ``removed``
    passages as ``start`` and ``end`` word offsets.
    """
    rows = wrap_rows(documents, id_column, text_column)
    repeats = _find_repeated_spans(rows, window, first_length, only_later=True)
    removal = batched_udf(
        lambda *columns: _remove_spans(*columns, window), _REMOVAL_SCHEMA
    )("text", "starts", "ends")
    results = lookup(rows, repeats.spans, ROW_KEY).select("row", removal.alias("cut"))
    fields = {text_column: "text"} | {
        name: name for name in ("n_words", "n_removed", "removed")
    }
    return unwrap_rows(
        results, **{name: F.col("cut")[field] for name, field in fields.items()}
    )


def longest_repeats(
    documents: DataFrame,
    *,
    window: int = 50,
    first_length: int = 12,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add ``repeat_words``, the approximate length of the longest passage shared with another id.

    Doubling continues past ``window`` until no candidates remain. The result is the last length the
    row matched at, which is over half the true length, or 0 if it shares no ``window``-word passage.
    """
    rows = wrap_rows(documents, id_column, text_column)
    repeats = _find_repeated_spans(rows, window, first_length, only_later=False)
    matches = repeats.stored.select(*ROW_KEY, F.lit(window).alias("length"))
    while repeats.windows:
        # A doubled window can only match if all windows starting up to one length later match too.
        ends = F.zip_with(
            "starts", "ends", lambda start, end: F.greatest(start, end - window)
        )
        texts = attach(rows, repeats.spans, ROW_KEY).withColumn("ends", ends)
        window *= 2
        repeats = _CandidateSpans(
            _refine_spans(texts, [window], repeats.windows, only_later=False)
        )
        matches = matches.union(repeats.stored.select(*ROW_KEY, F.lit(window)))
    longest = lookup(
        rows, matches.groupBy(ROW_KEY).agg(F.max("length").alias("length")), ROW_KEY
    )
    return unwrap_rows(longest, repeat_words=F.coalesce("length", F.lit(0)))


class _CandidateSpans:
    """One level's remaining span ``starts`` and ``ends`` per document, and their window count."""

    def __init__(self, spans: DataFrame):
        self.stored = materialize(spans)
        widths = F.zip_with("starts", "ends", lambda start, end: end - start)
        exploded = self.stored.select(F.explode(widths).alias("width"))
        num_spans, num_windows = exploded.agg(F.count("*"), F.sum("width")).first()
        self.spans = broadcast_if_small(self.stored, num_spans)
        self.windows = num_windows or 0


def _find_repeated_spans(
    rows: DataFrame, window: int, first_length: int, only_later: bool
) -> _CandidateSpans:
    if min(window, first_length) < 1:
        raise ValueError("a window has at least one word")
    lengths = [window]
    while first_length <= (lengths[-1] + 1) // 2 < lengths[-1]:
        lengths.append((lengths[-1] + 1) // 2)

    texts = rows.withColumns({"starts": F.lit([0]), "ends": F.lit([2**31 - 1])})
    num_windows = (
        rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // BYTES_PER_WORD
    while True:
        is_last = len(lengths) == 1
        candidates = _CandidateSpans(
            _refine_spans(texts, lengths, num_windows, only_later and is_last)
        )
        if is_last or not candidates.windows:
            return candidates
        texts = attach(rows, candidates.spans, ROW_KEY)
        num_windows = candidates.windows
        lengths = lengths[:-1]


def _refine_spans(
    texts: DataFrame, lengths: Sequence[int], num_windows: int, only_later: bool
) -> DataFrame:
    """Filter spans to the ``lengths[0]``-word windows whose ``lengths[-1]``-word minimizer repeats."""
    num_probes = (
        2 * num_windows // (lengths[0] // 2 + 2) if len(lengths) > 1 else num_windows
    )
    num_buckets = bucket_count(texts.sparkSession, num_probes, PROBES_PER_TASK)

    def serialize(probes: np.ndarray, hits: np.ndarray) -> pa.RecordBatch:
        return serialize_buckets(
            num_buckets, probes=(probes, "hash"), hits=(hits, "version")
        )

    def emit_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, PORTION_BYTES):
            yield serialize(*_match_probes(_build_probes(batch, lengths), only_later))

    def match_bucket(blocks: pa.Table) -> pa.Table:
        probes, hits = _match_probes(
            deserialize_records(blocks["probes"], _PROBE_DTYPE), only_later
        )
        hits = np.concatenate([hits, deserialize_records(blocks["hits"], _SPAN_DTYPE)])
        return pa.table(serialize(probes[:0], hits))

    def aggregate_hits(blocks: pa.Table) -> pa.Table:
        spans = _merge_spans(deserialize_records(blocks["hits"], _SPAN_DTYPE))
        offsets = run_offsets(spans["id"], spans["version"])
        starts, ends = (
            pa.ListArray.from_arrays(offsets, spans[field])
            for field in ("start", "end")
        )
        key = {name: spans[name][offsets[:-1]] for name in ROW_KEY}
        return pa.table(key | {"starts": starts, "ends": ends})

    serialized = texts.select(*ROW_KEY, "text", "starts", "ends").mapInArrow(
        emit_probes, _SHUFFLE_SCHEMA
    )
    by_document = shuffle_by_bucket(
        shuffle_by_bucket(serialized, num_buckets).applyInArrow(
            match_bucket, _SHUFFLE_SCHEMA
        ),
        num_buckets,
    )
    return by_document.applyInArrow(
        aggregate_hits, "id long, version long, starts array<int>, ends array<int>"
    )


def _build_probes(batch: pa.RecordBatch, lengths: Sequence[int]) -> np.ndarray:
    keys = np.column_stack([batch[name] for name in ROW_KEY])
    batch = batch.take(np.unique(keys, axis=0, return_index=True)[1])
    words = WordSpans(batch["text"])
    rows, starts, ends = _flatten_spans(batch["starts"], batch["ends"])
    counts = np.maximum(
        np.minimum(ends, words.counts[rows] - lengths[0] + 1) - starts, 0
    )
    window_starts = minimizer_starts = concat_ranges(
        words.offsets[rows] + starts, counts
    )

    word_hashes = words.hashes()
    hashes = SpanHashes(word_hashes)
    for length, half_length in pairwise(lengths):
        minimizer_starts = _sliding_argmin(
            hashes.of_windows(half_length), length - half_length + 1
        )[minimizer_starts]
    minimizer_hashes = hashes.of(minimizer_starts, minimizer_starts + lengths[-1])
    # A hash collision at an earlier level only costs time, so only the last needs the wider hash.
    check_hashes = np.zeros(len(minimizer_starts), np.uint32)
    if len(lengths) == 1:
        check_hashes[:] = (
            SpanHashes(mix64(word_hashes), MIX_MULTIPLIERS[1]).of(
                minimizer_starts, minimizer_starts + lengths[0]
            )
            >> 32
        )

    span_indices = parent_indices(counts_to_offsets(counts))
    runs = run_offsets(minimizer_hashes, check_hashes, span_indices)
    run_starts = runs[:-1]
    probes = np.empty(len(run_starts), _PROBE_DTYPE)
    probe_rows = rows[span_indices[run_starts]]
    probes["hash"], probes["check"] = (
        minimizer_hashes[run_starts],
        check_hashes[run_starts],
    )
    for name in ROW_KEY:
        probes["span"][name] = batch[name].to_numpy()[probe_rows]
    probes["span"]["start"] = window_starts[run_starts] - words.offsets[probe_rows]
    probes["span"]["end"] = probes["span"]["start"] + np.diff(runs)
    return probes


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the first minimum in each sliding window of ``width`` hashes."""
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return (minima & (2**32 - 1)).view(np.int64)


def _match_probes(
    probes: np.ndarray, only_later: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the probes with the smallest id per hash, and the spans known to be duplicates."""
    order = np.lexsort((probes["check"], probes["hash"]))
    runs = run_offsets(probes["hash"][order], probes["check"][order])
    ids = probes["span"]["id"]

    def reduce_ids_by_hash(reducer: np.ufunc) -> np.ndarray:
        result = np.empty_like(ids)
        result[order] = np.repeat(
            reducer.reduceat(ids[order], runs[:-1]), np.diff(runs)
        )
        return result

    min_ids = reduce_ids_by_hash(np.minimum)
    is_hit = min_ids < (ids if only_later else reduce_ids_by_hash(np.maximum))
    return probes.compress(ids == min_ids), _merge_spans(
        probes["span"].compress(is_hit)
    )


def _merge_spans(spans: np.ndarray) -> np.ndarray:
    """Sort spans and merge overlapping or adjacent ones within each document."""
    spans = spans.take(np.lexsort((spans["start"], spans["version"], spans["id"])))
    rows = parent_indices(run_offsets(spans["id"], spans["version"]))
    first_indices, ends = _merge_intervals(rows, spans["start"], spans["end"])
    merged = spans.take(first_indices)
    merged["end"] = ends
    return merged


def _merge_intervals(
    rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Group sorted intervals that overlap or touch, and return each group's first index and end."""
    max_ends = np.maximum.accumulate(rows << 32 | ends)
    first_indices = np.flatnonzero((rows << 32 | starts) > np.append(-1, max_ends)[:-1])
    return first_indices, np.maximum.reduceat(ends, first_indices)


def _flatten_spans(starts: pa.Array, ends: pa.Array) -> tuple[np.ndarray, ...]:
    """Flatten two list columns into the row index, start and end of every span."""
    return (
        parent_indices(list_offsets(starts)),
        starts.flatten().to_numpy(),
        ends.flatten().to_numpy(),
    )


def _remove_spans(
    texts: pa.Array, starts: pa.Array, ends: pa.Array, window: int
) -> pa.Array:
    words = WordSpans(texts)
    rows, starts, ends = _flatten_spans(starts, ends)
    first_indices, ends = _merge_intervals(rows, starts, ends + (window - 1))
    rows = rows[first_indices]
    starts = starts[first_indices]

    # Remove each passage's trailing whitespace too, without crossing into the next document.
    word_starts = np.append(words.starts, len(words.data))
    byte_starts = word_starts[words.offsets[rows] + starts]
    byte_ends = np.minimum(
        word_starts[words.offsets[rows] + ends], words.text_offsets[rows + 1]
    )
    boundaries = np.column_stack([byte_starts, byte_ends]).ravel()
    segment_lengths = np.diff(boundaries, prepend=0, append=len(words.data))
    keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)

    offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
    output_offsets = (
        words.text_offsets - counts_to_offsets(byte_ends - byte_starts)[offsets]
    )
    passages = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return pa.StructArray.from_arrays(
        [
            binary_array(words.data[keep_mask], output_offsets).view(pa.string()),
            words.counts,
            np.diff(counts_to_offsets(ends - starts)[offsets]),
            pa.ListArray.from_arrays(offsets, passages),
        ],
        ["text", "n_words", "n_removed", "removed"],
    )
