"""Shuffle large numbers of small records by batching them into a few rows.

Each map task serializes its records into one binary payload per bucket. The bucket's reduce task
deserializes all of its payloads into a single array.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from starload.llm.arrays import binary_array


def serialize_buckets(
    num_buckets: int, **record_sets: tuple[np.ndarray, str]
) -> pa.RecordBatch:
    """Return one row per non-empty ``bucket``, with a binary column for each record set.

    Each record set is a tuple of a record array and the name of the field to bucket by.
    """
    assignments = [
        (records[field] % num_buckets).astype(np.int32)
        for records, field in record_sets.values()
    ]
    used_buckets = np.unique(np.concatenate(assignments))
    columns = [used_buckets]
    for (records, _), bucket_ids in zip(record_sets.values(), assignments):
        order = np.argsort(
            bucket_ids.astype(np.min_scalar_type(num_buckets)), kind="stable"
        )
        offsets = np.searchsorted(
            bucket_ids[order], np.append(used_buckets, num_buckets)
        )
        columns.append(binary_array(records.take(order), offsets))
    return pa.record_batch(columns, ["bucket", *record_sets])


def shuffle_by_bucket(df: DataFrame, num_buckets: int) -> GroupedData:
    """Group serialized rows by bucket, with one partition per bucket."""
    return df.repartitionById(num_buckets, F.col("bucket")).groupBy("bucket")


def deserialize_records(payloads: pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(payloads.to_pylist()), dtype)
