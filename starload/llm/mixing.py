"""Sample a corpus to match target mixture weights, using only DataFrame operations.

A token budget is allocated down a hierarchy, such as domain, language and source. Each node splits
its quota among its children by weight. A child's shortfall is redistributed to its siblings, also
by weight, and moves up to the parent's siblings only when all of them are exhausted.

A leaf fills its quota from epochs, each a differently seeded permutation of its documents: zero or
more full epochs, then the shortest prefix of the next one that covers the remaining tokens.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.functions.columns import ColumnOrName, all_of, as_column
from starload.llm.rows import (
    WHITESPACE_CHARS,
    materialize_for_join,
    wrap_rows,
    empty_if_null,
    unwrap_rows,
)
from starload.operators.joins import attach, lookup
from starload.operators.running import add_running_aggregates, running_sum
from starload.sources.scratch import materialize

# One leaf may hold much of a corpus, so sort in balanced partitions even when the corpus is small.
MIN_ROWS_PER_TASK = 100


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the hierarchy: a grouping key and the relative weights of its branches.

    Unlisted and null keys get the ``default`` weight. A weight of 0 excludes a branch, even if the
    budget cannot be met without it.
    """

    key: ColumnOrName
    weights: Mapping[str, float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self):
        if not all(
            0 <= weight < float("inf")
            for weight in (self.default, *self.weights.values())
        ):
            raise ValueError("weights must be finite and not negative")

    def weight_of(self, branch: Column) -> Column:
        pairs = chain.from_iterable(
            (key, float(weight)) for key, weight in self.weights.items()
        )
        weight_map = F.create_map(*map(F.lit, pairs)).cast("map<string, double>")
        return F.coalesce(
            F.try_element_at(weight_map, branch), F.lit(float(self.default))
        )


def word_count(text: ColumnOrName) -> Column:
    """Count whitespace-separated words to approximate the token count without a tokenizer."""
    return F.regexp_count(empty_if_null(text), F.lit(f"[^{WHITESPACE_CHARS}]+"))


def mix_sources(
    documents: DataFrame,
    levels: Sequence[MixtureLevel],
    *,
    budget: int | None = None,
    share: float = 1.0,
    max_epochs: float = 1.0,
    tokens: ColumnOrName | None = None,
    columns: Sequence[str] | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    seed: int = 0,
) -> DataFrame:
    """Return one row per sampled document and ``epoch``, with ``tokens`` and ``draw`` columns.

    The mixture has ``budget`` tokens, or ``share`` of the corpus's tokens if no budget is given,
    capped at ``max_epochs`` of every leaf. Each leaf exceeds its quota by less than one document.
    ``tokens`` defaults to the word count, and ``draw`` is the sort key within an epoch.

    Rows with null or zero tokens use no budget and are sampled normally, but a leaf with no tokens
    yields no rows. Rows with the same ID and text are sampled together. Only IDs and counts are
    sorted; texts are then filtered in their existing partitions. For a manifest, pass the few
    ``columns`` to return: they are materialized with the counts, so the texts are read only once.
    """
    token_count = (
        word_count(text_column) if tokens is None else F.greatest(tokens, F.lit(0))
    )
    path = F.array(*[as_column(level.key).cast("string") for level in levels])
    rows_df = wrap_rows(
        documents, id_column, text_column, path=path, tokens=token_count.cast("long")
    )
    if columns is None:
        metadata_df = materialize(rows_df.select("path", "version", "tokens"))
    else:
        projected_row = F.struct(
            *[F.col("row")[name].alias(name) for name in columns]
        ).alias("row")
        metadata_df = rows_df = materialize(
            rows_df.select("path", "version", "tokens", projected_row)
        )
    leaf_totals_df = materialize(
        metadata_df.groupBy("path").agg(F.sum("tokens").alias("supply"))
    )
    quotas_df = allocate_leaf_quotas(
        leaf_totals_df, levels, budget=budget, share=share, max_epochs=max_epochs
    )
    epoch_plan_df = materialize_for_join(
        quotas_df.filter("quota > 0").selectExpr(
            "path", "int(quota DIV supply) AS whole_epochs", "quota % supply AS due"
        )
    )

    def build_sort_key(epoch_column: str) -> Column:
        return F.xxhash64(F.lit(seed), epoch_column, "version")

    last_epoch_df = attach(metadata_df, epoch_plan_df, "path", skewed=True).filter(
        "due > 0"
    )
    last_epoch_df = last_epoch_df.select(
        "path", "due", "tokens", build_sort_key("whole_epochs").alias("draw")
    )
    running_aggs = {"so_far": running_sum("tokens")}
    cutoffs_df = (
        add_running_aggregates(
            last_epoch_df,
            running_aggs,
            ["draw"],
            ["path"],
            min_rows_per_task=MIN_ROWS_PER_TASK,
        )
        .filter("so_far - tokens < due")
        .groupBy("path")
        .agg(F.max("draw").alias("last_draw"))
    )
    joined_df = attach(rows_df, epoch_plan_df, "path", skewed=True)
    joined_df = lookup(joined_df, materialize_for_join(cutoffs_df), "path", skewed=True)
    in_last_epoch = F.when(
        build_sort_key("whole_epochs") <= F.col("last_draw"), 1
    ).otherwise(0)
    epochs = F.posexplode(
        F.array_repeat(F.lit(True), F.col("whole_epochs") + in_last_epoch)
    )
    sampled_df = joined_df.select(
        "row", "version", "tokens", epochs.alias("epoch", "is_drawn")
    )
    return unwrap_rows(sampled_df, "tokens", "epoch", draw=build_sort_key("epoch"))


def allocate_leaf_quotas(
    leaf_totals_df: DataFrame,
    levels: Sequence[MixtureLevel],
    *,
    budget: int | None = None,
    share: float = 1.0,
    max_epochs: float = 1.0,
) -> DataFrame:
    """Add a token ``quota`` to each leaf, given its ``path`` and available tokens (``supply``)."""
    if not levels or min(share, max_epochs, budget or 0) < 0:
        raise ValueError(
            "a mixture needs a level, and no negative budget, share or epochs"
        )

    def truncate_path(depth: int, path_column: str = "path") -> Column:
        return F.slice(path_column, 1, depth)

    is_included = all_of(
        level.weight_of(F.col("path")[i]) > 0 for i, level in enumerate(levels)
    )
    capacity = (F.sum("supply") * float(max_epochs)).alias("capacity")
    total_budget = F.coalesce(
        F.lit(budget).cast("double"), F.sum("supply") * float(share)
    )
    budgets_df = leaf_totals_df.groupBy(truncate_path(0).alias("parent")).agg(
        total_budget.alias("budget")
    )
    for depth, level in enumerate(levels):
        children_df = (
            leaf_totals_df.filter(is_included)
            .groupBy(truncate_path(depth + 1).alias("node"))
            .agg(capacity)
        )
        children_df = children_df.withColumns(
            {
                "parent": truncate_path(depth, "node"),
                "weight": level.weight_of(F.col("node")[depth]),
            }
        )
        budgets_df = _allocate_sibling_quotas(
            attach(children_df, budgets_df, "parent")
        ).toDF("parent", "budget")
    quota = F.coalesce(F.round("budget").cast("long"), F.lit(0)).alias("quota")
    return lookup(leaf_totals_df, budgets_df, "parent", by="path").select(
        "path", "supply", quota
    )


def _allocate_sibling_quotas(children_df: DataFrame) -> DataFrame:
    """Allocate tokens to siblings in proportion to weight, capped at capacity (water-filling).

    Siblings saturate in order of capacity per unit of weight. Assuming that the first k saturate
    gives a candidate allocation rate for the rest, and the highest candidate is the correct rate.
    """
    sibling_window = Window.partitionBy("parent")
    sort_keys = [F.col("capacity") / F.col("weight"), F.col("node")]
    preceding_window = sibling_window.orderBy(*sort_keys).rowsBetween(
        Window.unboundedPreceding, -1
    )
    remaining_window = sibling_window.orderBy(*[column.desc() for column in sort_keys])
    remaining_budget = F.col("budget") - F.coalesce(
        F.sum("capacity").over(preceding_window), F.lit(0.0)
    )
    rates_df = children_df.withColumn(
        "rate", remaining_budget / F.sum("weight").over(remaining_window)
    )
    return rates_df.select(
        "node",
        F.least("capacity", F.col("weight") * F.max("rate").over(sibling_window)),
    )
