"""Cluster shops into compact delivery zones by their coordinates."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.geo import is_position
from starload.sources.operational import SourceLike, open_source
from starload.sources.scratch import cached

# Zones have converged once at most this fraction of shops is closer to another zone's centroid.
MAX_MISPLACED_FRACTION = 0.01

Centroids = Mapping[int, tuple[float, float]]


class Zoning(NamedTuple):
    """A zone assignment expression, the zone centroids, and the sum of squared distances."""

    zone: Column
    means: Centroids
    cost: float


def shop_delivery_zones(
    spark: SparkSession, source: SourceLike, grid: int = 6
) -> DataFrame:
    """Cluster shops with valid coordinates into at most ``grid`` squared zones using k-means.

    Latitude and longitude are treated as planar coordinates. The result is never worse than a
    uniform grid, which is used as the initial assignment if k-means does not improve on it.
    """
    shops = open_source(spark, source)["shops"].filter(is_position())
    with cached(shops.select("lat", "lon")) as positions:
        zoning = _find_best_zoning(positions, grid)
    centroid = _centroid_map_literal(zoning.means)[F.col("zone_id")]
    zoned_df = shops.select(
        F.col("id").alias("shop_id"), "lat", "lon", zoning.zone.alias("zone_id")
    )
    return zoned_df.withColumns(
        {"zone_lat": centroid["lat"], "zone_lon": centroid["lon"]}
    )


def _find_best_zoning(positions: DataFrame, grid: int) -> Zoning:
    count, south, north, west, east = positions.agg(
        F.count("*"), F.min("lat"), F.max("lat"), F.min("lon"), F.max("lon")
    ).first()
    if count == 0 or grid == 1:
        return _evaluate_zoning(positions, F.lit(0))
    grid_zone = _grid_index("lat", south, north, grid) * grid + _grid_index(
        "lon", west, east, grid
    )
    k_means_zone = _nearest_zone(_fit_k_means(positions, grid**2))
    initial_zonings = [
        _evaluate_zoning(positions, grid_zone),
        _evaluate_zoning(positions, k_means_zone),
    ]
    zoning = min(initial_zonings, key=lambda candidate: candidate.cost)
    while (
        positions.filter(_nearest_zone(zoning.means) != zoning.zone).count()
        > MAX_MISPLACED_FRACTION * count
    ):
        next_zoning = _evaluate_zoning(positions, _nearest_zone(zoning.means))
        if next_zoning.cost >= zoning.cost:
            break
        zoning = next_zoning
    return zoning


def _grid_index(axis: str, low: float, high: float, grid: int) -> Column:
    normalized = (F.col(axis) - low) / ((high - low) or 1.0)
    return F.least(F.floor(normalized * grid), F.lit(grid - 1)).cast("int")


def _fit_k_means(positions: DataFrame, zone_count: int) -> Centroids:
    features_df = positions.select(
        array_to_vector(F.array("lat", "lon")).alias("features")
    )
    model = KMeans(k=zone_count, maxIter=20, seed=0).fit(features_df)
    return dict(
        enumerate(tuple(centroid.tolist()) for centroid in model.clusterCenters())
    )


def _evaluate_zoning(positions: DataFrame, zone: Column) -> Zoning:
    """Compute the centroids and cost of a ``zone`` assignment, collecting only one row per zone."""
    squared_error = F.count("*") * (F.var_pop("lat") + F.var_pop("lon"))
    zoned_df = positions.withColumn("zone", zone)
    zone_stats = (
        zoned_df.groupBy("zone")
        .agg(F.avg("lat"), F.avg("lon"), squared_error)
        .collect()
    )
    centroids = {zone_id: (lat, lon) for zone_id, lat, lon, _ in zone_stats}
    return Zoning(zone, centroids, sum(cost for *_, cost in zone_stats))


def _nearest_zone(centroids: Centroids) -> Column:
    distances = ", ".join(
        f"(pow(lat - {lat!r}D, 2) + pow(lon - {lon!r}D, 2) AS distance, {zone} AS zone)"
        for zone, (lat, lon) in centroids.items()
    )
    return F.expr(f"array_min(array({distances})).zone")


def _centroid_map_literal(centroids: Centroids) -> Column:
    entries = ", ".join(
        f"{zone}, ({lat!r}D, {lon!r}D)" for zone, (lat, lon) in centroids.items()
    )
    return F.expr(f"map({entries})").cast("map<int, struct<lat: double, lon: double>>")
