"""Sets of integer ids, packed into 64-bit bitmap words.

Ids are mostly consecutive, and adjacent ids are stored in the same file. Packing them before a
shuffle or broadcast therefore moves up to 64 times fewer rows, and duplicates add no overhead.
Sparse ids do not compress, but the sets are exact for any distribution of ids.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.operators.joins import attach, having, lookup
from starload.operators.ranges import collect_cells, overlaps, cells_to_ranges
from starload.sources.scratch import cached, materialize

# Broadcasts are capped at 2**20 rows of two longs (16 MiB).
BROADCAST_BITS = 20
# A gap of fewer words than this is too short for a scan to skip.
SKIPPABLE_WORDS = 16

# A DataFrame, its id column, and an optional DataFrame of ids to exclude.
Difference = tuple[DataFrame, str, DataFrame | None]


class IdSet:
    """A bitmap of ids with precomputed statistics, for filtering much larger tables.

    ``size`` is the number of distinct non-null ids. ``is_regular`` means that each id came from
    exactly one row and no id was null. ``is_near`` is a range predicate for file skipping that
    matches every id in the set and few others. ``is_broadcast`` means that the set is small enough
    to broadcast.
    """

    def __init__(self, words: DataFrame, key: str, cells: Sequence[dict]):
        self._words = words.select("_word", "_bits")
        self._key = key
        self.is_broadcast = sum(cell["words"] for cell in cells) <= 2**BROADCAST_BITS
        self._ranges = cells_to_ranges(cells, SKIPPABLE_WORDS)
        self.size = sum(cell["size"] for cell in cells)
        self.is_regular = not any(cell["irregular"] for cell in cells)
        self.has_null = any(cell["low"] is None for cell in cells)
        self.is_near = overlaps(
            [(low * 64, high * 64 + 63) for low, high in self._ranges], key
        )

    @classmethod
    def of(cls, df: DataFrame, key: str) -> Self:
        """Build an uncached set of the ids in ``df``, which should be cheap to recompute."""
        return cls._measured(pack_ids([(df, key, None)]), [key])[0]

    @classmethod
    def stored(cls, df: DataFrame, key: str, without: DataFrame | None = None) -> Self:
        """Materialize the ids in ``df`` but not in ``without`` for the application's lifetime."""
        return cls._measured(materialize(pack_ids([(df, key, without)])), [key])[0]

    @classmethod
    @contextmanager
    def kept(
        cls, df: DataFrame, key: str, without: DataFrame | None = None
    ) -> Iterator[Self]:
        """Yield the ids in ``df`` but not in ``without``, cached until the context exits."""
        with cls.kept_together([(df, key, without)]) as (ids,):
            yield ids

    @classmethod
    @contextmanager
    def kept_together(cls, differences: Sequence[Difference]) -> Iterator[list[Self]]:
        """Like :meth:`kept`, but build any number of sets in a single shuffle."""
        if not differences:
            yield []
            return
        with cached(pack_ids(differences)) as words:
            yield cls._measured(words, [key for _, key, _ in differences])

    @classmethod
    def _measured(cls, words: DataFrame, keys: Sequence[str]) -> list[Self]:
        word_stats = words.selectExpr(
            "_set",
            "_word AS low",
            "_word AS high",
            "1 AS words",
            "coalesce(bit_count(_bits), 0) AS size",
            "int(_irregular) AS irregular",
        )
        cells = collect_cells(word_stats, "_set")
        return [
            cls(
                words.filter(f"_set = {i}"),
                key,
                [cell for cell in cells if cell["_set"] == i],
            )
            for i, key in enumerate(keys)
        ]

    def ids(self) -> DataFrame:
        """Unpack the bitmap into one row per id."""
        positions = self._words.selectExpr("*", "explode(sequence(0, 63)) AS position")
        set_bits = positions.filter("bit_get(_bits, position) = 1")
        return set_bits.select(F.expr("_word * 64 + position").alias(self._key))

    def pick(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose id is in the set, without shuffling the other rows.

        The id ranges are pushed down to the scan for file skipping. A set that is too large to
        broadcast is split into a bounded number of blocks, and only rows in a non-empty block
        reach the join.
        """
        key, words = self._key, self._words
        candidates = df.filter(self.is_near)
        if self.is_broadcast:
            words = F.broadcast(words)
        else:
            span = self._ranges[-1][1] - self._ranges[0][0]
            shift = max(0, span.bit_length() - BROADCAST_BITS + 1)
            blocks = words.select(
                F.shiftright("_word", shift).alias("block")
            ).distinct()
            candidates = having(
                candidates,
                F.broadcast(blocks),
                "block",
                by=F.shiftright(_word(key), shift),
            )
        joined_df = attach(candidates, words, "_word", by=_word(key), skewed=True)
        return joined_df.filter(_is_bit_set(key)).drop("_bits")

    def omit(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose id is null or not in the set."""
        words = F.broadcast(self._words) if self.is_broadcast else self._words
        joined_df = lookup(df, words, "_word", by=_word(self._key), skewed=True)
        return joined_df.filter(~_is_bit_set(self._key).eqNullSafe(True)).drop("_bits")


def pack_ids(differences: Sequence[Difference]) -> DataFrame:
    """Pack ids into ``_bits`` per ``_word`` and ``_set``, the set's index in ``differences``.

    ``_irregular`` flags words with duplicate ids, and the null word that represents null ids.
    """
    mask_dfs = []
    for set_index, (df, key, without) in enumerate(differences):
        group_keys = [F.lit(set_index), _word(key)]
        null_mask = F.lit(None).cast("long")
        mask_dfs.append(df.select(*group_keys, _bit_mask(key), null_mask))
        if without is not None:
            mask_dfs.append(
                without.filter(F.isnotnull(key)).select(
                    *group_keys, null_mask, _bit_mask(key)
                )
            )
    return (
        reduce(DataFrame.union, mask_dfs)
        .toDF("_set", "_word", "held", "taken")
        .groupBy("_set", "_word")
        .agg(
            F.expr("bit_or(held) & ~coalesce(bit_or(taken), 0) AS _bits"),
            F.expr("NOT count(held) <=> bit_count(bit_or(held)) AS _irregular"),
        )
        .filter("_bits != 0 OR _word IS NULL")
    )


def _word(key: str) -> Column:
    return F.expr(f"bigint(`{key}`) >> 6")


def _bit_mask(key: str) -> Column:
    return F.expr(f"shiftleft(1L, int(`{key}` & 63))")


def _is_bit_set(key: str) -> Column:
    return F.expr(f"bit_get(_bits, int(`{key}` & 63)) = 1")
