"""Deterministic corpus shuffling and assignment to evenly sized shards.

Rows are numbered in id order, and a keyed Feistel network maps each row number to a position in
the shuffled corpus. The mapping is stateless and invertible, so a training run that resumes at a
given slot can compute the next row without a lookup table.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.llm.arrays import GOLDEN_GAMMA, mix64
from starload.llm.rows import ROW_KEY, wrap_rows, unwrap_rows
from starload.operators.running import add_running_aggregates, running_count
from starload.sources.scratch import materialize

FEISTEL_ROUNDS = 6
# Document rows are large, so it takes far fewer of them than of narrow rows to justify a task.
MIN_ROWS_PER_TASK = 100


@dataclass(frozen=True)
class Permutation:
    """A pseudo-random permutation of ``range(size)``, determined by ``seed``.

    The Feistel network permutes a domain of up to four times ``size``. It is reapplied to any
    out-of-range value until that value is in range (cycle walking; Black and Rogaway, 2002).
    """

    size: int
    seed: int = 0

    def positions(self, row_numbers: np.ndarray) -> np.ndarray:
        """Map row numbers to shuffled positions."""
        return self._walk(row_numbers, self._keys())

    def numbers(self, positions: np.ndarray) -> np.ndarray:
        """Map shuffled positions (``slot * num_shards + shard``) back to row numbers."""
        return self._walk(positions, self._keys()[::-1])

    def _keys(self) -> np.ndarray:
        seed = mix64(np.array([self.seed % 2**64], np.uint64))
        return mix64(
            seed + np.arange(1, FEISTEL_ROUNDS + 1, dtype=np.uint64) * GOLDEN_GAMMA
        )

    def _walk(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        values = np.asarray(values).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(
                f"a permutation of {self.size} rows got a number outside of them"
            )
        half_bits = max(1, ((self.size - 1).bit_length() + 1) // 2)
        pending = np.arange(len(values))
        mask = 2**half_bits - 1
        while len(pending):
            left = values[pending] >> half_bits
            right = values[pending] & mask
            for key in round_keys:
                left, right = right, left ^ (mix64(right + key) & mask)
            values[pending] = right << half_bits | left
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)


def assign_shards(
    documents: DataFrame,
    num_shards: int,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    seed: int = 0,
) -> DataFrame:
    """Add ``row_number``, ``shard`` and ``slot`` (index within the shard), all contiguous from 0.

    Shard sizes differ by at most one row, and the result is independent of input partitioning and
    order. Rows that share an id are ordered by text hash; duplicate rows each get their own slot.
    """
    if num_shards < 1:
        raise ValueError(f"there must be at least one shard, not {num_shards}")
    rows = wrap_rows(documents, id_column, text_column).select("row", *ROW_KEY)
    keys = materialize(rows.select(ROW_KEY))
    permutation = Permutation(keys.count(), seed)

    def permute(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.positions(row_numbers.to_numpy()))

    with_counts = add_running_aggregates(
        rows,
        {"rows_so_far": running_count()},
        ROW_KEY,
        outline=keys,
        row_count=permutation.size,
        min_rows_per_task=MIN_ROWS_PER_TASK,
    )
    numbered = with_counts.withColumn("row_number", F.col("rows_so_far") - 1)
    with_positions = numbered.withColumn(
        "position", F.arrow_udf(permute, "long")("row_number")
    )
    shard = F.expr(f"int(position % {num_shards})")
    slot = F.expr(f"position DIV {num_shards}")
    return unwrap_rows(with_positions, "row_number", shard=shard, slot=slot)


def write_shards(
    sharded: DataFrame, path: str, *, slots_per_block: int = 10_000
) -> None:
    """Write rows to a new directory as Parquet, partitioned by shard with files sorted by slot.

    Rows are repartitioned into blocks of slots so that multiple tasks can write a large shard.
    """
    blocks = sharded.repartition("shard", F.expr(f"slot DIV {slots_per_block}"))
    blocks.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
