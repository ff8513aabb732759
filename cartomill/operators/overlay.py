"""Overlay queries implemented as spatial joins and self-joins on usable geometries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, least, lit, size, try_divide, zeroifnull

from cartomill import settings
from cartomill.execution import parallel_map, materialize, evaluate_once
from cartomill.functions import cells
from cartomill.functions import geometry as geo
from cartomill.layer import common_srid, keeps_srid, srid_of
from cartomill.operators.measures import with_centroids
from cartomill.operators.nearest import ROUNDING_TOLERANCE, find_nearest_lines
from cartomill.operators.parts import POSITION_COLUMNS, explode_parts, with_position
from cartomill.operators.spatial_join import spatial_join

# Tiles extend this many metres beyond their cells, so no point falls between adjacent tiles.
_TILE_MARGIN = 1 / 64


def _pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return intersecting pairs ``left_fid, left, right_fid, right`` with right-side columns."""
    return spatial_join(
        left.select(col("fid").alias("left_fid"), col("geom").alias("left")),
        right.withColumnsRenamed({"fid": "right_fid", "geom": "right"}),
        ("left", "right"),
    )


def find_intersecting_areas(areas: DataFrame) -> DataFrame:
    """Return each pair ``fid_a < fid_b`` of intersecting areas and its ``contact`` type."""
    return (
        _pairs(areas, areas.select("fid", "geom"))
        .filter(col("left_fid") < col("right_fid"))
        .select("left_fid", "right_fid", geo.contact("left", "right"))
        .toDF("fid_a", "fid_b", "contact")
    )


@keeps_srid
def overlaps(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the intersection ``geom`` and ``area`` per intersecting pair ``left_fid, right_fid``.

    ``right_share`` is the covered fraction of the right area. ``geom`` is null if they only touch.
    """
    return (
        _pairs(left, right.select("fid", "geom"))
        .withColumn(
            "geom",
            evaluate_once(geo.extract_polygons(geo.intersection("left", "right"))),
        )
        .withColumn("area", zeroifnull(geo.area("geom")))
        .withColumn(
            "right_share", least(try_divide("area", geo.area("right")), lit(1.0))
        )
        .drop("left", "right")
    )


def find_crossings(
    lines: DataFrame, roads: DataFrame, max_distance: float
) -> DataFrame:
    """Return intersecting lines (``left_fid``) and roads (``right_fid``, with their columns).

    ``n_near_vertices`` counts the line's vertices within ``max_distance`` of the road. If it is 0,
    a displacement that checks only vertices misses the pair.
    """

    def is_near(vertex: Column) -> Column:
        return geo.is_within(geo.point(vertex["x"], vertex["y"]), "right", max_distance)

    count = size(F.filter(geo.vertices("left"), is_near))
    return (
        _pairs(lines, roads).withColumn("n_near_vertices", count).drop("left", "right")
    )


def shortest_ways_out(features: DataFrame, areas: DataFrame) -> DataFrame:
    """For each feature centroid inside an area, find the nearest point on that polygon's shell.

    Returns ``left_fid, right_fid, distance, x, y``. Ties go to the earliest polygon and segment.

    Centroids are joined to tiles and then to shell segments, so no joined row carries a full area.
    """
    common_srid(srid_of(features), srid_of(areas))
    centroids = with_centroids(features).select(
        col("fid").alias("left_fid"), *POSITION_COLUMNS
    )
    polygons = explode_parts(areas.select(col("fid").alias("right_fid"), "geom"))
    centroids, polygons = parallel_map(
        features.sparkSession, materialize, [centroids, polygons]
    )

    polygon_key = ["right_fid", "part"]
    tiles = cells.clip_to_tiles(
        "geom", settings.JOIN_CELL_SIZE.of(areas), _TILE_MARGIN
    )["piece"]
    pieces = materialize(polygons.select(*polygon_key, explode(tiles).alias("piece")))
    points = centroids.withColumn("centre", geo.point(*POSITION_COLUMNS))
    matched_points = materialize(
        spatial_join(points, pieces, ("centre", "piece"))
        .groupBy("left_fid", "right_fid", *POSITION_COLUMNS)
        .agg(F.min("part").alias("part"))
    )
    shells = polygons.join(matched_points, polygon_key, "left_semi").select(
        *polygon_key, col("right_fid").alias("fid"), geo.rings("geom")[0].alias("geom")
    )
    nearest = find_nearest_lines(
        matched_points, materialize(shells), within=polygon_key
    )
    return matched_points.join(nearest, [*polygon_key, *POSITION_COLUMNS]).select(
        "left_fid", "right_fid", "distance", col("qx").alias("x"), col("qy").alias("y")
    )


def with_nearest_line(
    points: DataFrame, lines: DataFrame, tie: float = ROUNDING_TOLERANCE
) -> DataFrame:
    """Add the nearest line's ``line_fid``, ``distance`` and point ``qx, qy`` to each ``x, y``.

    The search distance is unbounded, so these columns are null only if there are no lines. Among
    lines within ``tie`` of the minimum distance, the one with the smallest fid is selected.
    """
    common_srid(srid_of(points), srid_of(lines))
    points_xy = with_position(points)
    nearest = find_nearest_lines(
        points_xy, explode_parts(lines.select("fid", "geom")), tie
    )
    return points_xy.join(
        materialize(nearest.withColumnRenamed("fid", "line_fid")),
        POSITION_COLUMNS,
        "left",
    )


def with_covering_areas(points: DataFrame, areas: DataFrame, key: str) -> DataFrame:
    """Add the count ``n_areas`` and the minimum ``key`` of the areas covering each point.

    Boundary points count as covered. Points and areas are deduplicated before the spatial join.
    """
    common_srid(srid_of(points), srid_of(areas))
    points_xy = with_position(points)
    unique_areas = areas.groupBy("geom").agg(
        F.count("*").alias("n_areas"), F.min(key).alias(key)
    )
    positions = (
        points_xy.select(POSITION_COLUMNS)
        .distinct()
        .withColumn("point", geo.point("x", "y"))
    )
    coverage = (
        spatial_join(positions, unique_areas, ("point", "geom"))
        .groupBy(POSITION_COLUMNS)
        .agg(F.sum("n_areas").alias("n_areas"), F.min(key).alias(key))
    )
    return points_xy.join(materialize(coverage), POSITION_COLUMNS, "left").fillna(
        0, ["n_areas"]
    )
