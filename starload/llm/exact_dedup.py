"""Exact document deduplication, ignoring whitespace.

Each partition counts its fingerprints in quotient filters, one per fingerprint shard, and the
filters are then merged by shard. A fingerprint that occurs once guarantees a unique text. Only the
remaining texts are compared byte by byte, so hash collisions never merge different texts. A text
with a million copies takes one slot per partition and is pre-aggregated before the shuffle.

Among duplicates, the text with the most code points is kept. Ties are broken by smallest ID, then
arbitrarily. Null, empty and whitespace-only texts are all treated as equal.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.llm.arrays import ROW_BYTES, rebatch_by_bytes, run_offsets
from starload.llm.quotient_filter import FILTER_SCHEMA, FINGERPRINT_BITS, QuotientFilter
from starload.llm.rows import (
    WHITESPACE_CHARS,
    ROW_KEY,
    bucket_count,
    materialize_for_join,
    wrap_rows,
    unwrap_rows,
)
from starload.operators.joins import attach, having, lacking
from starload.sources.scratch import materialize

FINGERPRINTS_PER_TASK = 2_000_000


def exact_duplicate_groups(
    documents: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    fingerprint_bits: int = FINGERPRINT_BITS,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row.

    ``keep_id`` is the ID of the group's retained row. The digest is computed with whitespace removed.
    """
    rows_df = wrap_rows(documents, id_column, text_column)
    digests_df = _compute_digests(rows_df)
    candidates_df = _candidate_duplicate_keys(digests_df, fingerprint_bits)
    unique_df = lacking(digests_df, candidates_df, ROW_KEY).selectExpr(
        "doc_id", "doc_id AS keep_id", "1L AS group_size", "true AS kept", "text_sha256"
    )

    rank = F.struct(_dedup_order(), F.monotonically_increasing_id(), "doc_id").alias(
        "claim"
    )
    ranked_df = materialize(
        having(rows_df, candidates_df, ROW_KEY).select(
            rank, _normalised_content().alias("content")
        )
    )
    groups_df = ranked_df.groupBy("content").agg(
        F.min("claim").alias("best"), F.count("*").alias("size")
    )
    verified_df = attach(ranked_df, groups_df, "content", skewed=True).selectExpr(
        "claim.doc_id", "best.doc_id", "size", "claim = best", "sha2(content, 256)"
    )
    return unique_df.union(verified_df)


def drop_exact_duplicates(
    documents: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    fingerprint_bits: int = FINGERPRINT_BITS,
) -> DataFrame:
    """Keep one row per distinct text, ignoring whitespace and preserving all columns."""
    rows_df = wrap_rows(documents, id_column, text_column)
    candidates_df = _candidate_duplicate_keys(
        _compute_digests(rows_df), fingerprint_bits
    )
    retained_row = F.min_by("row", _dedup_order()).alias("row")
    deduped_df = (
        having(rows_df, candidates_df, ROW_KEY)
        .groupBy(_normalised_content())
        .agg(retained_row)
    )
    return unwrap_rows(lacking(rows_df, candidates_df, ROW_KEY)).union(
        unwrap_rows(deduped_df)
    )


def _normalised_content() -> Column:
    return F.regexp_replace("text", f"[{WHITESPACE_CHARS}]+", "").cast("binary")


def _dedup_order() -> Column:
    return F.struct(-F.length("text"), *ROW_KEY)


def _compute_digests(rows_df: DataFrame) -> DataFrame:
    return materialize(
        rows_df.select(
            "doc_id", *ROW_KEY, F.sha2(_normalised_content(), 256).alias("text_sha256")
        )
    )


def _candidate_duplicate_keys(digests_df: DataFrame, num_bits: int) -> DataFrame:
    """Return the keys of rows whose fingerprint (the digest's first ``num_bits``) is not unique."""
    if not 0 < num_bits <= FINGERPRINT_BITS:
        raise ValueError(
            f"a fingerprint has 1 to {FINGERPRINT_BITS} bits, not {num_bits}"
        )
    prefix = F.conv(F.substring("text_sha256", 1, FINGERPRINT_BITS // 4), 16, 10).cast(
        "long"
    )
    hashed_df = digests_df.withColumn(
        "fingerprint", F.shiftright(prefix, FINGERPRINT_BITS - num_bits)
    )
    duplicates_df = _duplicate_fingerprints(hashed_df.select("fingerprint"))
    return materialize_for_join(
        having(hashed_df, duplicates_df, "fingerprint", skewed=True)
        .select(ROW_KEY)
        .distinct()
    )


def _duplicate_fingerprints(fingerprints_df: DataFrame) -> DataFrame:
    num_shards = bucket_count(
        fingerprints_df.sparkSession, fingerprints_df.count(), FINGERPRINTS_PER_TASK
    )

    def build_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, FINGERPRINTS_PER_TASK * ROW_BYTES):
            values, counts = np.unique(batch[0].to_numpy(), return_counts=True)
            order = np.argsort(values % num_shards, kind="stable")
            values, counts = values[order], counts[order]
            yield pa.RecordBatch.from_pylist(
                [
                    {"shard": np.int32(values[start] % num_shards)}
                    | QuotientFilter.of(values[start:end], counts[start:end])._asdict()
                    for start, end in pairwise(run_offsets(values % num_shards))
                ]
            )

    def merge_filters(shard: pa.Table) -> pa.Table:
        filters = [
            QuotientFilter(**fields)
            for fields in shard.drop_columns("shard").to_pylist()
        ]
        values, counts = QuotientFilter.merge(filters).entries()
        return pa.table({"fingerprint": values[counts > 1]})

    filters_df = fingerprints_df.mapInArrow(
        build_filters, f"shard int, {FILTER_SCHEMA}"
    )
    by_shard = filters_df.repartitionById(num_shards, F.col("shard")).groupBy("shard")
    return by_shard.applyInArrow(merge_filters, "fingerprint long")
