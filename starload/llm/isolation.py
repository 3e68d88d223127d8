"""Prune texts that have too much unique content to be near-duplicates.

A widely quoted passage can put many dissimilar documents in the same bucket. Comparing them
pairwise is quadratic in the number of documents. Counting shingle occurrences is linear in their
total length and rules out most of them as candidates.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starload.llm.arrays import mix64, rebatch_by_bytes, run_offsets
from starload.llm.bag_minhash import Bags
from starload.llm.parcels import (
    shuffle_by_bucket,
    serialize_buckets,
    deserialize_records,
)
from starload.llm.rows import bucket_count

PORTION_BYTES = 2 << 20
TEXT_BYTES_PER_TASK = 4 << 20

# A shingle, its only label (or _MULTIPLE_LABELS), one node containing it, and its weight share there.
_OCCURRENCE_DTYPE = np.dtype(
    [("shingle", "<u8"), ("label", "<i8"), ("node", "<i8"), ("share", "<f8")]
)
_EXCLUSIVE_SHARE_DTYPE = np.dtype([("node", "<i8"), ("share", "<f8"), ("place", "<u8")])
_MULTIPLE_LABELS = -1
_ROUNDING_TOLERANCE = 1e-9


def find_isolated_nodes(
    texts_df: DataFrame, text_bytes: int, shingle_words: int, threshold: float
) -> DataFrame:
    """Return each ``node`` that cannot reach ``threshold`` with any ``text`` of another ``label``.

    A node is isolated if the fraction of its shingles that occur under other labels is below the
    similarity threshold. Labels must be non-negative. ``text_bytes`` is the total size of all texts.
    """
    num_buckets = bucket_count(texts_df.sparkSession, text_bytes, TEXT_BYTES_PER_TASK)

    def emit_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, PORTION_BYTES):
            bags = Bags(batch["text"], shingle_words)
            records = np.empty(len(bags.elements), _OCCURRENCE_DTYPE)
            records["shingle"], records["share"] = (
                bags.elements,
                bags.weights / bags.totals[bags.owners],
            )
            for name in ("label", "node"):
                records[name] = batch[name].to_numpy()[bags.owners]
            yield serialize_buckets(
                num_buckets, uses=(_reduce_by_shingle(records), "shingle")
            )

    def sum_exclusive_shares(bucket: pa.Table) -> pa.Table:
        records = _reduce_by_shingle(
            deserialize_records(bucket["uses"], _OCCURRENCE_DTYPE)
        )
        return pa.table(
            serialize_buckets(
                num_buckets,
                own=(
                    _aggregate_by_node(records[records["label"] != _MULTIPLE_LABELS]),
                    "place",
                ),
            )
        )

    def select_isolated(bucket: pa.Table) -> pa.Table:
        totals = _aggregate_by_node(
            deserialize_records(bucket["own"], _EXCLUSIVE_SHARE_DTYPE)
        )
        return pa.table(
            {
                "node": totals["node"][
                    1 - totals["share"] < threshold - _ROUNDING_TOLERANCE
                ]
            }
        )

    shingles_df = texts_df.select("node", "label", "text").mapInArrow(
        emit_shingles, "bucket int, uses binary"
    )
    shares_df = shuffle_by_bucket(shingles_df, num_buckets).applyInArrow(
        sum_exclusive_shares, "bucket int, own binary"
    )
    return shuffle_by_bucket(shares_df, num_buckets).applyInArrow(
        select_isolated, "node long"
    )


def _reduce_by_shingle(records: np.ndarray) -> np.ndarray:
    """Keep one record per shingle, flagging shingles that occur under multiple labels.

    Within a label, each shingle is attributed to only one node, which keeps pruning conservative.
    """
    order = np.argsort(records["shingle"], kind="stable")
    group_starts = run_offsets(records["shingle"][order])[:-1]
    labels = records["label"][order]
    deduped = records.take(order[group_starts])
    is_shared = np.minimum.reduceat(labels, group_starts) != np.maximum.reduceat(
        labels, group_starts
    )
    deduped["label"][is_shared] = _MULTIPLE_LABELS
    return deduped


def _aggregate_by_node(records: np.ndarray) -> np.ndarray:
    nodes, node_indices = np.unique(records["node"], return_inverse=True)
    totals = np.empty(len(nodes), _EXCLUSIVE_SHARE_DTYPE)
    totals["node"], totals["place"] = nodes, mix64(nodes.view(np.uint64))
    totals["share"] = np.bincount(node_indices, records["share"], len(nodes))
    return totals
