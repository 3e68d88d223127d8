"""Range-sharded Bloom filters, stored as a table so they can scale beyond a single machine.

Ids are range-partitioned into shards of bounded size, each with its own filter. A batch of recent
ids then only needs the few filters that cover its ranges.
"""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.operators.joins import lookup
from starload.operators.ranges import floor_bound
from starload.operators.running import add_running_aggregates, running_count
from starload.sources.scratch import materialize

# Each id sets a few bits in one 64-bit word: 2.7 bytes per id, with about 0.2% false positives.
IDS_PER_WORD = 3
BITS_PER_ID = 6
# Each filter is at most 512 KiB, which caps a broadcast at 32 MiB.
WORDS_PER_SHARD = 2**16
BROADCAST_SHARDS = 64


def build_bloom_filter(df: DataFrame, column: str) -> DataFrame:
    """Build a filter on ``column`` with one row per shard: its lower bound ``low`` and ``words``."""
    ids = materialize(
        df.select(F.col(column).cast("long").alias("id")).dropna().distinct()
    )
    id_count = ids.count()
    total_words = ceil(id_count / IDS_PER_WORD)
    ranked_df = add_running_aggregates(
        ids, {"rank": running_count()}, ["id"], row_count=id_count
    )
    shard_offset = F.expr(
        f"(rank - 1) DIV {IDS_PER_WORD * WORDS_PER_SHARD} * {WORDS_PER_SHARD}"
    )
    shard_word_count = F.least(total_words - shard_offset, F.lit(WORDS_PER_SHARD))
    word_index = shard_offset + _word(F.col("id"), shard_word_count)
    bit_masks = ranked_df.select(
        word_index.alias("word"), _bits(F.col("id")).alias("bits"), "id"
    )
    zero_words = df.sparkSession.range(total_words).selectExpr("id", "0L", "NULL")
    grouped_by_word = bit_masks.union(zero_words).groupBy("word")
    return (
        grouped_by_word.agg(F.bit_or("bits").alias("bits"), F.min("id").alias("low"))
        .groupBy(F.expr(f"word DIV {WORDS_PER_SHARD}"))
        .agg(
            F.min("low").alias("low"),
            F.sort_array(F.collect_list(F.struct("word", "bits")))["bits"].alias(
                "words"
            ),
        )
        .select("low", "words")
        .sort("low")
    )


def might_contain(
    df: DataFrame, bloom_filter: DataFrame, column: str, name: str
) -> DataFrame:
    """Add a boolean column ``name`` that is false only for ids definitely not in the filter.

    The required shards are broadcast if there are few enough. Otherwise the rows are shuffled.
    """
    id_ = F.col(column).cast("long")
    shard_key = floor_bound(
        sorted(row.low for row in bloom_filter.select("low").collect()), id_
    )
    required_shards = df.agg(F.collect_set(shard_key)).first()[0]
    shards_df = bloom_filter.filter(
        f"low IN ({', '.join(map(str, required_shards)) or 'NULL'})"
    )
    if len(required_shards) <= BROADCAST_SHARDS:
        shards_df = F.broadcast(shards_df)
    stored_word = F.get("_words", _word(id_, F.size("_words")).cast("int"))
    missing_bits = _bits(id_).bitwiseAND(F.bitwise_not(stored_word))
    joined_df = lookup(df, shards_df.toDF("low", "_words"), "low", by=shard_key)
    return joined_df.withColumn(name, missing_bits.eqNullSafe(0)).drop("_words")


def _word(id_: Column, word_count: Column) -> Column:
    return F.pmod(F.xxhash64(id_), word_count)


def _bits(id_: Column) -> Column:
    """Build an id's bit mask, using each 6-bit slice of a second hash as a bit position."""
    one = F.lit(1).cast("long")
    mask = F.lit(0).cast("long")
    for i in range(BITS_PER_ID):
        bit_position = (
            F.shiftright(F.xxhash64(id_, one), 6 * i).bitwiseAND(63).cast("int")
        )
        mask = mask.bitwiseOR(F.call_function("shiftleft", one, bit_position))
    return mask
