"""Merge incoming rows into a result table exactly once, despite late or duplicate delivery."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.operators.append import append_new
from starload.sources.table import Table

_MERGED_VERSION_KEY = "folded_version"

# Takes the unmerged rows and the high-water marks to commit atomically with them.
MergeFunction = Callable[[DataFrame, Mapping[str, int]], None]


def merge_exactly_once(
    batch_df: DataFrame, seen: Table, result: Table, merge_fn: MergeFunction
) -> None:
    """Pass rows of ``batch_df`` with an unseen ``id`` to ``merge_fn``, which writes to ``result``.

    New rows are first appended to ``seen``, tagged with that table's ``version``. ``result``
    records the last merged version, so a failure at any point neither duplicates nor loses rows.
    """
    versioned_df = batch_df.distinct().withColumn("version", F.lit(seen.version + 1))
    append_new(seen, versioned_df, "id", small_batch=True)
    merged_version = result.marks.get(_MERGED_VERSION_KEY, 0)
    if seen.version > merged_version:
        merge_fn(
            seen.read().filter(F.col("version") > merged_version),
            {_MERGED_VERSION_KEY: seen.version},
        )
