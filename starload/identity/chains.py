"""Graph analysis of shops linked by a shared shop code or owner national id."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.operators.graph import connected_components, nearest_source
from starload.operators.joins import attach, having, lookup
from starload.plans.rules import DEFAULT_RULES, Rules
from starload.sources.operational import SourceLike, open_source


def shop_identity_groups(
    spark: SparkSession, source: SourceLike, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Label each shop with the smallest shop id and the size of its connected component."""
    shops = _shop_identifiers(open_source(spark, source)["shops"], rules)
    identifiers = _explode_identifiers(shops)
    # Link each shop to the smallest shop id sharing its identifier to avoid all-pairs edges.
    min_shop_ids = identifiers.groupBy("tie").agg(
        F.min("shop_id").alias("first_holder")
    )
    edges = attach(identifiers, min_shop_ids, "tie", skewed=True).select(
        "shop_id", "first_holder"
    )
    components = connected_components(edges)
    sizes = components.groupBy("component").agg((F.count("*") + 1).alias("group_size"))
    grouped = lookup(shops, components, "node", by="shop_id").select(
        "shop_id", F.coalesce("component", "shop_id").alias("group_id")
    )
    return lookup(grouped, sizes, "component", by="group_id", skewed=True).fillna(
        {"group_size": 1}
    )


def signup_link_distance(
    spark: SparkSession, source: SourceLike, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """For each shop, find the nearest linked shop whose owner has an account, and the hop count.

    Shared identifiers are the graph's nodes and each shop is an edge from its code to its owner,
    so an identifier shared by many shops is still a single node.
    """
    source = open_source(spark, source)
    shops = _shop_identifiers(source["shops"], rules)
    accounts = source["app_users"].groupBy(_owner_key(rules).alias("owner"))
    signed_up = attach(
        shops, accounts.agg(F.min("id").alias("user_id")), "owner", skewed=True
    )

    shared_ids = _explode_identifiers(shops).groupBy("tie").count().filter("count > 1")
    edges = having(shops, shared_ids, "tie", by="code", skewed=True)
    edges = having(edges, shared_ids, "tie", by="owner", skewed=True)
    seeds = having(
        _explode_identifiers(signed_up), shared_ids, "tie", skewed=True
    ).select("tie", "shop_id")
    distances = nearest_source(edges.select("code", "owner"), seeds)

    reachable_shops = attach(_explode_identifiers(shops), distances, "node", by="tie")
    paths = reachable_shops.selectExpr(
        "shop_id", "int(hops + 1) AS hops", "label AS via_shop_id"
    )
    nearest = (
        paths.union(signed_up.selectExpr("shop_id", "0", "shop_id"))
        .groupBy("shop_id")
        .agg(F.min(F.struct("hops", "via_shop_id")).alias("route"))
        .select("shop_id", "route.*")
    )
    nearest = attach(
        nearest, signed_up.select("shop_id", "user_id"), "shop_id", by="via_shop_id"
    )
    return shops.select("shop_id").join(nearest, "shop_id", "left")


def _owner_key(rules: Rules) -> Column:
    return F.when(
        rules.is_real_national_id(), F.concat(F.lit("owner "), rules.key("national_id"))
    )


def _shop_identifiers(shops: DataFrame, rules: Rules) -> DataFrame:
    """Return each shop's valid ``code`` and ``owner`` keys, prefixed so they cannot collide."""
    code = F.when(
        F.rtrim("shop_code") != "", F.concat(F.lit("code "), rules.key("shop_code"))
    )
    return shops.select(
        F.col("id").alias("shop_id"),
        code.alias("code"),
        _owner_key(rules).alias("owner"),
    )


def _explode_identifiers(shops: DataFrame) -> DataFrame:
    return shops.select(
        "shop_id", F.explode(F.array("code", "owner")).alias("tie")
    ).dropna()
