"""Detect likely duplicate shop registrations by proximity and fuzzy name matching."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.geo import cartesian_m, distance_m, is_position
from starload.functions.text import normalise_or_null, normalise
from starload.operators.joins import attach
from starload.operators.similarity import similar_texts
from starload.sources.operational import SourceLike, open_source
from starload.sources.scratch import materialize

AXES = ("x", "y", "z")


def nearby_duplicate_shops(
    spark: SparkSession, source: SourceLike, radius_m: float = 100.0
) -> DataFrame:
    """Find all shop pairs within ``radius_m`` whose names have an edit distance of at most two.

    A 3D grid is used for blocking. Each shop is indexed in its own cell and probes every cell
    within its radius, and distinct names are matched per cell. Shops are joined only after their
    names match, which avoids an all-pairs join in dense markets or at default coordinates.
    """
    shops = open_source(spark, source)["shops"].filter(is_position())
    shop_struct = F.struct("id", "lat", "lon", normalise("shop_code").alias("code"))
    points = shops.select(
        normalise_or_null("shop_name").alias("text"),
        shop_struct.alias("shop"),
        *[coord.alias(axis) for axis, coord in zip(AXES, cartesian_m(), strict=True)],
    )
    cells = materialize(
        _explode_grid_cells(points.filter(F.isnotnull("text")), radius_m)
    )
    own_cells = cells.filter("is_home")

    matches = similar_texts(
        *(df.select("group", "text").distinct() for df in (own_cells, cells))
    )
    index_side = attach(
        own_cells.selectExpr("group", "text", "shop AS a"),
        matches,
        ["group", "text"],
        skewed=True,
    )
    probe_side = cells.selectExpr("group", "text AS probe", "shop AS b")
    return (
        attach(index_side, probe_side, ["group", "probe"], skewed=True)
        # Equal-length names match in both directions, so keep only one ordering of each pair.
        .filter("length(text) < length(probe) OR a.id < b.id")
        .select(
            F.least("a.id", "b.id").alias("shop_a"),
            F.greatest("a.id", "b.id").alias("shop_b"),
            distance_m("a.lat", "a.lon", "b.lat", "b.lon").alias("distance_m"),
            F.col("edits").alias("name_edits"),
            (F.col("a.code") == F.col("b.code")).eqNullSafe(True).alias("same_code"),
        )
        .filter(F.col("distance_m") <= radius_m)
    )


def _explode_grid_cells(points: DataFrame, radius_m: float) -> DataFrame:
    """Explode each point into one row per grid cell within its radius, at most two per axis."""
    buffer_m = radius_m + 0.001
    cell_size = 4 * buffer_m
    for axis in AXES:
        cell_range = f"sequence(floor(({axis} - {buffer_m}) / {cell_size}), floor(({axis} + {buffer_m}) / {cell_size}))"
        points = points.selectExpr("*", f"explode({cell_range}) AS cube_{axis}")
    is_own_cell = " AND ".join(
        f"cube_{axis} = floor({axis} / {cell_size})" for axis in AXES
    )
    return points.selectExpr(
        "struct(cube_x, cube_y, cube_z) AS group",
        "text",
        "shop",
        f"{is_own_cell} AS is_home",
    )
