"""Near-duplicate document detection and clustering.

Two texts share an edge if the weighted Jaccard similarity of their shingle counts meets a
threshold, and each connected component is a duplicate class. Every edge is verified on the full
texts. Candidates come from LSH banding of BagMinHash signatures, with a false negative rate of a
few per million for pairs at the threshold.

Pairs are never enumerated, so the cost of a large duplicate class is roughly linear in its size:

1. Collapse identical shingle multisets into one node.
2. Verify each node against one pivot from its buckets. This already connects most duplicates.
3. Compare signatures in buckets that still contain several classes to find candidate edges.
   Oversized buckets are first pruned of nodes with too many unique shingles to match any other.
4. Group the candidate classes into neighbourhoods and compare their texts exactly.

The last two steps run on bounded-size tiles, skip nodes that are already connected, and emit only
the spanning edges needed to connect the rest.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.llm.arrays import binary_array, batched_udf
from starload.llm.bag_minhash import SIGNATURE_LENGTH, BagIndex, Bags
from starload.llm.isolation import find_isolated_nodes
from starload.llm.rows import (
    ROW_KEY,
    get_shuffle_partitions,
    broadcast_if_small,
    materialize_for_join,
    wrap_rows,
    unwrap_rows,
)
from starload.operators.graph import connected_components
from starload.operators.joins import attach, flag_matches, having, lacking, lookup
from starload.sources.scratch import materialize, release

# Maximum miss rate for a pair at the threshold; applies separately to banding and signature checks.
FALSE_NEGATIVE_RATE = 4e-6
SIGNATURES_PER_BLOCK = 512
TEXT_PER_BLOCK = 1 << 20
# Maximum edges for single-task connected components; larger graphs need several distributed passes.
LINKS_PER_TASK = 1_000_000

# Takes a tile's payloads and returns a function from a member's index to a mask of its matches.
Comparison = Callable[[pa.Array], Callable[[int], np.ndarray]]


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size and similarity threshold, with the LSH parameters derived from them."""

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        if self.shingle_words < 1 or not 0.1 <= self.threshold <= 1:
            raise ValueError(
                "a shingle needs a word, and the threshold must be from 0.1 to 1"
            )

    @property
    def band_slots(self) -> int:
        """The largest band width that meets ``FALSE_NEGATIVE_RATE`` at the threshold."""
        widths = range(1, SIGNATURE_LENGTH + 1)
        return max(
            w
            for w in widths
            if (1 - self.threshold**w) ** (SIGNATURE_LENGTH // w) <= FALSE_NEGATIVE_RATE
        )

    @property
    def agreeing_slots(self) -> int:
        """The minimum number of matching signature slots required of a candidate pair."""
        p = self.threshold
        pmf = (
            comb(SIGNATURE_LENGTH, k) * p**k * (1 - p) ** (SIGNATURE_LENGTH - k)
            for k in range(SIGNATURE_LENGTH + 1)
        )
        return sum(cdf <= FALSE_NEGATIVE_RATE for cdf in accumulate(pmf))


def near_duplicate_classes(
    documents: DataFrame,
    nearness: SimilarityConfig = SimilarityConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size`` and ``kept`` for every row.

    ``class_id`` is the smallest id in the class, and exactly one row with that id is kept. Matching
    ignores case and whitespace differences. Texts shorter than a shingle match only if their words
    are identical, so all null, empty and blank texts form one class.
    """
    classes = _assign_classes(wrap_rows(documents, id_column, text_column), nearness)
    return classes.select("doc_id", "class_id", "class_size", "kept")


def drop_near_duplicates(
    documents: DataFrame,
    nearness: SimilarityConfig = SimilarityConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the canonical row of each near-duplicate class, with all input columns."""
    rows = wrap_rows(documents, id_column, text_column)
    duplicates = (
        _assign_classes(rows, nearness).filter("class_size > 1").groupBy(ROW_KEY)
    )
    keep_flags = duplicates.agg(
        F.bool_or("kept").alias("one_stays"), F.bool_and("kept").alias("is_sole")
    )
    duplicate_keys = materialize_for_join(keep_flags.filter("NOT is_sole"))
    deduplicated_rows = having(
        rows, duplicate_keys.filter("one_stays"), ROW_KEY
    ).dropDuplicates(ROW_KEY)
    return unwrap_rows(lacking(rows, duplicate_keys, ROW_KEY)).union(
        unwrap_rows(deduplicated_rows)
    )


def _assign_classes(rows: DataFrame, nearness: SimilarityConfig) -> DataFrame:
    row_signatures = _compute_signatures(rows, nearness)
    first_row = F.min(F.struct(*ROW_KEY, "node", "doc_id", "signature")).alias("first")
    nodes = row_signatures.groupBy("bag").agg(first_row, F.count("*").alias("copies"))
    nodes = materialize(nodes.select("bag", "copies", "first.*"))

    members = _bucket_members(nodes, nearness)
    candidates = having(
        nodes.select(*ROW_KEY, "node"), members.select("node").distinct(), "node"
    )
    texts = (
        attach(rows, materialize_for_join(candidates), ROW_KEY)
        .select("node", "text")
        .dropDuplicates(["node"])
    )
    texts = materialize(texts.withColumn("size", F.octet_length("text") + 1))

    pivot_components = _find_components(_pivot_links(members, texts, nearness))
    buckets = _relabel_by_component(
        members, pivot_components, "node", "label"
    ).withColumn("size", F.lit(1))
    buckets = _prune_isolated_nodes(buckets, texts, nearness)
    signatures = nodes.select("node", "signature")
    candidate_edges = _find_links_within_groups(
        buckets, signatures, SIGNATURES_PER_BLOCK, _signature_comparison(nearness)
    )

    labelled = _relabel_by_component(
        texts.select("node", "size"), pivot_components, "node", "label"
    )
    neighbourhoods = _relabel_by_component(
        labelled, _find_components(candidate_edges), "label", "group"
    )
    verified_edges = _find_links_within_groups(
        neighbourhoods, texts.drop("size"), TEXT_PER_BLOCK, _text_comparison(nearness)
    )

    nodes = _relabel_by_component(
        nodes.drop("signature"), pivot_components, "node", "label"
    )
    nodes = _relabel_by_component(
        nodes, _find_components(verified_edges), "label", "label"
    )
    release(members)
    release(texts)
    classes = nodes.groupBy("label").agg(
        F.min(F.struct(*ROW_KEY, "node", "doc_id")).alias("keeper"),
        F.sum("copies").alias("class_size"),
    )
    bag_classes = attach(nodes.select("bag", "label"), classes, "label", skewed=True)
    return attach(
        row_signatures.drop("signature"), bag_classes, "bag", skewed=True
    ).withColumns(
        {
            "class_id": F.col("keeper.doc_id"),
            "kept": F.col("node") == F.col("keeper.node"),
        }
    )


def _compute_signatures(rows: DataFrame, nearness: SimilarityConfig) -> DataFrame:
    """Return each row's key, unique ``node`` id, ``bag`` digest and ``signature``."""

    def hash_texts(texts: pa.Array) -> pa.Array:
        bags = Bags(texts, nearness.shingle_words)
        offsets = np.arange(len(texts) + 1)
        digests = binary_array(bags.digests(), 2 * offsets)
        signatures = binary_array(bags.signatures(), SIGNATURE_LENGTH * offsets)
        return pa.StructArray.from_arrays([digests, signatures], ["bag", "signature"])

    hashes = batched_udf(hash_texts, "bag binary, signature binary")("text").alias(
        "signs"
    )
    row_signatures = rows.select("doc_id", *ROW_KEY, hashes).select(
        "doc_id", *ROW_KEY, "signs.*"
    )
    return materialize(
        row_signatures.withColumn("node", F.monotonically_increasing_id())
    )


def _bucket_members(nodes: DataFrame, nearness: SimilarityConfig) -> DataFrame:
    """Return each ``node`` of every multi-node bucket (``group``); the smallest is ``pivot``."""
    band_bytes = 2 * nearness.band_slots
    band_hashes = [
        F.xxhash64(
            F.lit(band), F.substring("signature", band * band_bytes + 1, band_bytes)
        )
        for band in range(SIGNATURE_LENGTH // nearness.band_slots)
    ]
    members = nodes.select("node", F.explode(F.array(*band_hashes)).alias("group"))
    buckets = members.groupBy("group").agg(
        F.min("node").alias("pivot"), F.count("*").alias("n")
    )
    shared_buckets = materialize_for_join(buckets.filter("n > 1").drop("n"))
    return materialize(attach(members, shared_buckets, "group", skewed=True))


def _pivot_links(
    members: DataFrame, texts: DataFrame, nearness: SimilarityConfig
) -> DataFrame:
    """Verify each node against the pivot that it shares the most buckets with."""

    def compute_similarity(left: pa.Array, right: pa.Array) -> pa.Array:
        shingle_words = nearness.shingle_words
        return pa.array(
            Bags(left, shingle_words).similarities(Bags(right, shingle_words))
        )

    best_pivot = F.mode("pivot", deterministic=True).alias("pivot")
    pairs = (
        members.filter(F.col("node") != F.col("pivot")).groupBy("node").agg(best_pivot)
    )
    texts = texts.select("node", "text")
    node_texts = attach(texts, materialize_for_join(pairs), "node")
    text_pairs = attach(node_texts, texts.toDF("pivot", "other"), "pivot", skewed=True)
    is_similar = (
        batched_udf(compute_similarity, "double")("text", "other") >= nearness.threshold
    )
    return text_pairs.filter(is_similar).select("node", "pivot")


def _prune_isolated_nodes(
    buckets: DataFrame, texts: DataFrame, nearness: SimilarityConfig
) -> DataFrame:
    """Remove isolated nodes from oversized buckets to avoid a quadratic number of tiles."""
    oversized = _group_sizes(buckets).filter(
        f"total - main.size > {SIGNATURES_PER_BLOCK}"
    )
    oversized = materialize_for_join(oversized.select("group"))
    if oversized.isEmpty():
        return buckets
    buckets = flag_matches(buckets, oversized, "group", name="is_crowded", skewed=True)
    nodes_to_check = materialize_for_join(
        buckets.filter("is_crowded").select("node", "label").distinct()
    )
    texts = attach(texts, nodes_to_check, "node")
    text_bytes = texts.agg(F.sum("size")).first()[0]
    isolated = find_isolated_nodes(
        texts, text_bytes, nearness.shingle_words, nearness.threshold
    )
    buckets = flag_matches(
        buckets, materialize_for_join(isolated), "node", name="is_isolated"
    )
    return buckets.filter("NOT (is_crowded AND is_isolated)")


def _signature_comparison(nearness: SimilarityConfig) -> Comparison:
    min_matching_slots = nearness.agreeing_slots

    def build_matcher(payloads: pa.Array) -> Callable[[int], np.ndarray]:
        slots = (
            np.frombuffer(b"".join(payloads.to_pylist()), "<u2")
            .reshape(-1, SIGNATURE_LENGTH)
            .T.copy()
        )
        return (
            lambda i: (slots == slots[:, [i]]).sum(axis=0, dtype=np.uint8)
            >= min_matching_slots
        )

    return build_matcher


def _text_comparison(nearness: SimilarityConfig) -> Comparison:
    def build_matcher(payloads: pa.Array) -> Callable[[int], np.ndarray]:
        index = BagIndex(Bags(payloads, nearness.shingle_words))
        return lambda i: index.similarities(i) >= nearness.threshold

    return build_matcher


def _find_links_within_groups(
    members: DataFrame, payloads: DataFrame, block_size: int, comparison: Comparison
) -> DataFrame:
    """Return edges between labels that span all ``comparison`` matches within each group."""

    def find_tile_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = [
                edge
                for labels, tile_payloads in zip(batch["label"], batch["payload"])
                for edge in _spanning_links(
                    labels.values.to_numpy(), comparison(tile_payloads.values)
                )
            ]
            src, dst = np.array(edges, np.int64).reshape(-1, 2).T
            yield pa.record_batch({"one": src, "other": dst})

    # Tiles are CPU-heavy for their size, so Spark must not coalesce them into a few partitions.
    tile_key = ["group", "low", "high"]
    num_partitions = get_shuffle_partitions(members.sparkSession)
    with_payloads = attach(
        _assign_tiles(members, block_size), payloads.toDF("node", "payload"), "node"
    )
    member_list = F.collect_list(F.struct("label", "payload")).alias("members")
    tiles = (
        with_payloads.repartition(num_partitions, *tile_key)
        .groupBy(tile_key)
        .agg(member_list)
    )
    tile_arrays = tiles.select("members.label", "members.payload")
    return tile_arrays.mapInArrow(find_tile_edges, "one long, other long")


def _assign_tiles(members: DataFrame, block_size: int) -> DataFrame:
    """Split each ``group`` into tiles so any two nodes with a different ``label`` share a tile.

    A small group is a single tile. A large group is split into blocks by ``size``, and each tile is
    a pair of blocks. The largest label gets dedicated blocks, which are not paired with each other.
    """
    mixed_groups = _group_sizes(members).filter("total > main.size")
    layouts = mixed_groups.selectExpr(
        "`group`",
        "main.label AS main_label",
        f"ceil((total - main.size) / {block_size}) AS open_blocks",
        f"if(total > {block_size}, ceil(main.size / {block_size}), 0) AS main_blocks",
    )
    block = F.expr(
        "if(label = main_label AND main_blocks > 0,"
        " open_blocks + pmod(xxhash64(node), main_blocks), pmod(xxhash64(node), open_blocks))"
    )
    paired_blocks = F.expr(
        "sequence(0, open_blocks + if(block < open_blocks, main_blocks, 0) - 1)"
    )
    return (
        attach(members, materialize_for_join(layouts), "group", skewed=True)
        .withColumn("block", block)
        .withColumn("partner", F.explode(paired_blocks))
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        .select("group", "low", "high", "node", "label")
    )


def _group_sizes(members: DataFrame) -> DataFrame:
    """Return each group's ``total`` size and the size and label of its largest class (``main``)."""
    sizes = members.groupBy("group", "label").agg(F.sum("size").alias("size"))
    largest_class = F.max(F.struct("size", "label")).alias("main")
    return sizes.groupBy("group").agg(largest_class, F.sum("size").alias("total"))


def _spanning_links(
    labels: np.ndarray, matcher: Callable[[int], np.ndarray]
) -> Iterator[tuple[int, int]]:
    """Merge the labels of matching members, yielding one edge per merge.

    Members of a majority component are skipped, since their edges are found from the other end.
    """
    unique_labels, components, sizes = np.unique(
        labels, return_inverse=True, return_counts=True
    )
    for member in range(len(labels)):
        component = components[member]
        if 2 * sizes[component] > len(labels):
            continue
        matched = np.unique(components[matcher(member) & (components != component)])
        if len(matched):
            yield from (
                (unique_labels[component], label) for label in unique_labels[matched]
            )
            sizes[component] += sizes[matched].sum()
            components[np.isin(components, matched)] = component


def _find_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the smallest node in its ``component``, omitting self-mappings."""

    def union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = [
            np.zeros((2, 0), np.int64),
            *(np.stack(batch.columns) for batch in batches),
        ]
        nodes, endpoints = np.unique(np.concatenate(pairs, axis=1), return_inverse=True)
        roots = np.arange(len(nodes))
        endpoints = endpoints.reshape(2, -1)
        while (endpoints[0] != endpoints[1]).any():
            np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
            while (roots[roots] != roots).any():
                roots = roots[roots]
            endpoints = roots[endpoints]
        is_non_root = nodes[roots] != nodes
        yield pa.record_batch(
            {"node": nodes[is_non_root], "component": nodes[roots][is_non_root]}
        )

    edges = materialize(edges)
    num_edges = edges.count()
    if num_edges > LINKS_PER_TASK:
        return connected_components(edges)
    components = edges.coalesce(1).mapInArrow(union_find, "node long, component long")
    return broadcast_if_small(materialize(components), num_edges)


def _relabel_by_component(
    df: DataFrame, components: DataFrame, join_key: str, output_column: str
) -> DataFrame:
    joined = lookup(
        df, components.toDF("linked", "component"), "linked", by=join_key, skewed=True
    )
    return joined.withColumn(output_column, F.coalesce("component", join_key)).drop(
        "component"
    )
