"""Queries that measure, decompose and simplify feature geometries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, when, zeroifnull

from cartomill.execution import evaluate_once
from cartomill.functions import geometry as geo
from cartomill.operators import measures, parts, simplify
from cartomill.operators.buildings import DEFAULT_BUILDING_PARAMS
from cartomill.operators.land_cover import LAND_COVER_PARAMS
from cartomill.operators.measures import measure_columns
from cartomill.operators.numbering import number_rows
from cartomill.operators.validation import filter_valid
from cartomill.sources.tables import (
    AREA_LAYERS,
    DISPLACEMENT_LAYERS,
    LAND_COVER_LAYERS,
    read_features,
    read_layers,
    read_valid_features,
)

_BBOX_COLUMNS = ("xmin", "ymin", "xmax", "ymax")


def layer_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the area, length, vertex count and bounding box of every feature, valid or not."""
    area_measures, other_measures = (
        measures.with_measures(read_layers(spark, data_dir, layer_names)).select(
            "layer", "fid", "area", "length", "n_points", *_BBOX_COLUMNS
        )
        for layer_names in (AREA_LAYERS, DISPLACEMENT_LAYERS)
    )
    return area_measures.union(other_measures)


def area_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each area's centroid, for use as a symbol anchor."""
    centroids = measures.with_centroids(_read_valid_areas(spark, data_dir))
    return centroids.select("layer", "fid", "x", "y", *measure_columns("area"))


def convex_hulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each area's convex hull and solidity (the fraction of the hull it fills)."""
    return measures.hulls(_read_valid_areas(spark, data_dir)).select(
        "layer",
        "fid",
        "n_corners",
        geo.area("geom").alias("hull_area"),
        geo.perimeter("geom").alias("hull_perimeter"),
        "solidity",
        "geom",
    )


def oriented_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each area's minimum rotated rectangle."""
    envelopes = measures.oriented_envelopes(_read_valid_areas(spark, data_dir))
    return envelopes.select(
        "layer", "fid", "area", "long_side", "short_side", "x", "y", "geom"
    )


def building_orientations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each building's orientation from its minimum rotated rectangle."""
    envelopes = measures.oriented_envelopes(
        filter_valid(read_features(spark, data_dir, "building"))
    )
    return envelopes.select("fid", "orientation", col("area").alias("rectangle_area"))


def building_local_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centre and axis-align each building so footprints can be compared or used as symbols."""
    aligned = measures.to_local_frames(
        filter_valid(read_features(spark, data_dir, "building"))
    )
    return measures.with_measures(aligned).select("fid", *_BBOX_COLUMNS, "area", "geom")


def road_direction_lines(
    spark: SparkSession, data_dir: str, overshoot: float = 30.0
) -> DataFrame:
    """Compute each road's overall bearing and the tip of a direction line extended past its end."""
    roads = measures.line_bearings(
        filter_valid(read_features(spark, data_dir, "highway"))
    )
    return measures.build_direction_lines(
        roads, col("chord") + overshoot, col("azimuth")
    ).select("fid", "x0", "y0", "x1", "y1", "chord", "azimuth", "tip_x", "tip_y")


def power_line_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each power line into its stored vertices, numbered from 1."""
    vertices = parts.explode_vertices(read_features(spark, data_dir, "power_line"))
    return vertices.withColumnRenamed("fid", "lid")


def single_polygons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return polygon parts that meet the minimum area, numbered per layer by fid and part."""
    min_area = _by_layer(
        building=DEFAULT_BUILDING_PARAMS.square_area,
        land_cover=LAND_COVER_PARAMS.min_area,
    )
    polygons = parts.filter_area(
        parts.explode_parts(_read_valid_areas(spark, data_dir)), min_area
    )
    measured = polygons.select(
        "layer", "fid", "part", *measure_columns("n_holes", "area")
    )
    numbered = number_rows(
        measured, "new_fid", order_by=["fid", "part"], series="layer"
    )
    return numbered.select("layer", "fid", "part", "new_fid", "n_holes", "area")


def landcover_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode all land cover features, valid or not, into one filled polygon per shell or hole."""
    return parts.explode_rings(read_layers(spark, data_dir, LAND_COVER_LAYERS)).select(
        "layer",
        "fid",
        "part",
        "ring",
        *measure_columns("n_points", "area"),
        geo.is_clockwise("geom").alias("clockwise"),
        "geom",
    )


def landcover_sieve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove small polygons and fill small holes in the land cover layers."""
    n_rings = zeroifnull(geo.n_parts("geom") + geo.n_holes("geom"))
    return (
        filter_valid(read_layers(spark, data_dir, LAND_COVER_LAYERS))
        .withColumn("rings_before", n_rings)
        .withColumn(
            "geom", evaluate_once(geo.sieve("geom", LAND_COVER_PARAMS.min_ring_area))
        )
        .withColumn("n_removed", col("rings_before") - n_rings)
        .select(
            "layer",
            "fid",
            "n_removed",
            *measure_columns("n_parts", "n_holes", "area"),
            "geom",
        )
    )


def areas_simplify_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify each area with Douglas-Peucker and flag whether the result is valid."""
    simplified = geo.simplify_by_distance(
        "geom", _by_layer(building=3.0, land_cover=5.0)
    )
    is_valid = when(isnotnull("geom"), geo.defect("geom").isNull()).alias("is_valid")
    return simplify.thin(_read_valid_areas(spark, data_dir), simplified).select(
        "layer",
        "fid",
        "points_before",
        "points_after",
        *measure_columns("area"),
        is_valid,
        "geom",
    )


def areas_simplify_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify each area with Visvalingam-Whyatt."""
    simplified = geo.simplify_by_area("geom", _by_layer(building=9.0, land_cover=25.0))
    return simplify.thin(_read_valid_areas(spark, data_dir), simplified).select(
        "layer",
        "fid",
        "points_before",
        "points_after",
        *measure_columns("area"),
        "geom",
    )


def road_vertex_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify roads with the smallest tolerance that halves the layer's interior vertex count."""
    (roads,) = read_valid_features(spark, data_dir, "highway")
    tolerance = simplify.find_tolerance_for_budget(roads)
    return (
        simplify.thin(roads, geo.simplify_by_distance("geom", tolerance))
        .withColumn("tolerance_m", lit(tolerance))
        .select(
            "fid",
            "tolerance_m",
            "points_before",
            "points_after",
            *measure_columns("length"),
            "geom",
        )
    )


def forest_vanishing_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the radius and centre of each forest's maximum inscribed circle."""
    forests = filter_valid(read_features(spark, data_dir, "forest"))
    return measures.with_inscribed_circle(forests).select("fid", "radius", "x", "y")


def _read_valid_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid(read_layers(spark, data_dir, AREA_LAYERS))


def _by_layer(building: float, land_cover: float) -> Column:
    return when(col("layer") == "building", building).otherwise(land_cover)
