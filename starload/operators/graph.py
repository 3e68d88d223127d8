"""Connected components and nearest-source search for graphs with long chains and high-degree nodes.

Both use pointer jumping to shorten chains by a factor per iteration, rather than one hop at a time.
No iteration adds edges or collects a node's adjacency list. Each is materialized to shared
storage, so losing an executor recomputes at most one iteration.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.operators.joins import having, lacking, lookup
from starload.sources.scratch import materialize, release

# Number of parent pointers followed per edge in each iteration.
POINTER_JUMPS = 3
# Longer than any shortest path; only routes that keep looping around a cycle reach this limit.
MAX_HOPS = 2**31


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component``, given undirected ``edges``.

    ``edges`` must have two columns of the same type. A component is identified by its smallest
    node, which has no row of its own in the result.
    """
    edges = materialize(_orient_edges(edges, *edges.columns, moved=F.lit(True)))
    while not edges.filter("moved").isEmpty():
        previous_edges = edges
        edges = materialize(_move_edges_towards_roots(edges))
        release(previous_edges)
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))


def _orient_edges(
    edges: DataFrame, one: Column | str, other: Column | str, moved: Column
) -> DataFrame:
    endpoints = [F.greatest(one, other).alias("high"), F.least(one, other).alias("low")]
    return (
        edges.groupBy(*endpoints)
        .agg(F.bool_or(moved).alias("moved"))
        .filter("high > low")
    )


def _move_edges_towards_roots(edges: DataFrame) -> DataFrame:
    """Move edges up the forest in which a node's parent is its smallest lower-valued neighbour.

    An edge to a parent keeps its child endpoint, while other edges move both endpoints, which
    preserves connectivity. At convergence, every component is a star rooted at its smallest node.
    """
    parents = edges.groupBy(F.col("high").alias("child")).agg(
        F.min("low").alias("parent")
    )
    ancestors = edges.withColumn("ancestor", F.col("low"))
    for _ in range(POINTER_JUMPS):
        ancestors = lookup(ancestors, parents, "child", by="ancestor", skewed=True)
        ancestors = ancestors.withColumn(
            "ancestor", F.coalesce("parent", "ancestor")
        ).drop("parent")
    ancestors = lookup(ancestors, parents, "child", by="high", skewed=True)
    is_parent_edge = F.col("low") == F.col("parent")
    src = F.when(is_parent_edge, F.col("high")).otherwise(F.col("parent"))
    return _orient_edges(
        ancestors,
        src,
        "ancestor",
        ~is_parent_edge | (F.col("ancestor") != F.col("low")),
    )


def nearest_source(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each reachable ``node`` with its nearest source's ``label`` and distance in ``hops``.

    ``edges`` holds undirected node pairs, and ``sources`` holds a node and its label. Ties are
    broken by the smallest label. A component is excluded from later iterations once an iteration
    finds no new routes in it.
    """
    src, dst = edges.columns
    directed_edges = (
        edges.select(src, dst).union(edges.select(dst, src)).toDF("node", "target")
    )
    directed_edges = directed_edges.filter("node != target").withColumn(
        "hops", F.lit(1).cast("long")
    )
    # A route either points to a target node, or has a null target and ends at a labelled source.
    source_routes = sources.toDF("node", "label").withColumn("hops", F.lit(0))
    routes = lacking(
        directed_edges, source_routes.select("node").distinct(), "node", skewed=True
    )
    routes = routes.unionByName(source_routes, allowMissingColumns=True)
    routes = lookup(routes, connected_components(edges), "node").withColumns(
        {"component": F.coalesce("component", "node"), "is_new": F.isnull("target")}
    )
    routes = materialize(_keep_shortest_routes(routes))
    frontiers = [routes.filter("is_new")]
    while not frontiers[-1].isEmpty():
        active_routes = having(
            routes,
            frontiers[-1].select("component").distinct(),
            "component",
            skewed=True,
        )
        routes = materialize(_keep_shortest_routes(_extend_routes(active_routes)))
        frontiers.append(routes.filter("is_new"))
    return _keep_shortest_routes(reduce(DataFrame.union, frontiers)).select(
        "node", "hops", "label"
    )


def _keep_shortest_routes(routes: DataFrame) -> DataFrame:
    group_keys = ["component", "node", "target"]
    shortest = F.min(F.struct("hops", "label", "is_new"))
    return (
        routes.groupBy(group_keys)
        .agg(shortest.alias("best"))
        .select(*group_keys, "best.*")
    )


def _extend_routes(routes: DataFrame) -> DataFrame:
    """Extend each route with its target's shortest known route to a source.

    Targets with at most one onward edge are bypassed, which doubles the distance routes cover
    along a chain and prunes dead ends.
    """
    node_summaries = routes.groupBy("node").agg(
        F.count("target").alias("ways"),
        F.expr("min(struct(target, hops)) FILTER (WHERE target IS NOT NULL) AS way_a"),
        F.expr("max(struct(target, hops)) FILTER (WHERE target IS NOT NULL) AS way_b"),
        F.expr("min(struct(hops, label)) FILTER (WHERE target IS NULL) AS arrival"),
    )
    node = F.col("node")
    target = F.col("target")
    hops = F.col("hops")
    out_edges = F.array_distinct(F.array("way_a", "way_b"))
    onward_edges = F.filter(out_edges, lambda edge: edge["target"] != node)
    can_bypass = target.isNotNull() & (F.col("ways") <= 2) & (F.size("onward") <= 1)
    next_edge = F.get("onward", 0)
    source_route = F.col("arrival")

    def build_route(
        target: Column | None, hops: Column, label: Column | None, is_new: bool
    ) -> Column:
        fields = {"target": target, "hops": hops, "label": label, "is_new": is_new}
        return F.struct(*[F.lit(value).alias(name) for name, value in fields.items()])

    current_route = build_route(target, hops, F.col("label"), False)
    shortcut_route = build_route(
        next_edge["target"], hops + next_edge["hops"], None, False
    )
    extended_route = build_route(
        None, hops + source_route["hops"], source_route["label"], True
    )
    candidates = F.array(
        F.when(can_bypass, shortcut_route).otherwise(current_route), extended_route
    )
    return (
        lookup(routes, node_summaries, "node", by="target", skewed=True)
        .withColumn("onward", onward_edges)
        .select("component", "node", F.inline(candidates))
        .filter(hops < MAX_HOPS)
    )
