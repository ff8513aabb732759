"""Built-in classifiers and their geometric features, all independent of ID and location."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_max,
    array_min,
    atan2,
    col,
    degrees,
    element_at,
    hypot,
    least,
    lit,
    pmod,
    rint,
    size,
    struct,
    transform,
    try_divide,
    zeroifnull,
    zip_with,
)

from cartomill.execution import evaluate_once
from cartomill.functions import geometry as geo
from cartomill.models.classifier import ShapeClassifier

ROAD_CLASSES = (
    "primary",
    "secondary",
    "tertiary",
    "unclassified",
    "residential",
    "service",
    "track",
    "path",
    "footway",
)


def _mean(values: Column) -> Column:
    total = aggregate(values, lit(0.0), lambda acc, x: acc + x)
    return try_divide(total, size(values))


def _outline_features() -> list[Column]:
    return [
        size("edges"),
        array_min("edges.length"),
        array_max("edges.length"),
        _mean(col("edges.length")),
        array_max("turns"),
        _mean(col("turns")),
        _mean(transform("turns", lambda angle: (F.abs(angle - 90) < 5).cast("int"))),
    ]


def _area_features() -> list[Column]:
    area = geo.area("geom")
    perimeter = geo.perimeter("geom")
    return [
        area,
        perimeter,
        try_divide(area, perimeter**2),
        try_divide(area, geo.area(geo.hull("geom"))),
        try_divide(area, col("frame.along") * col("frame.across")),
        least("frame.along", "frame.across"),
    ]


def _line_features() -> list[Column]:
    length = geo.length("geom")
    chord = geo.line(array(element_at("points", 1), element_at("points", -1)))
    return [
        length,
        try_divide(geo.length(chord), length),
        try_divide(least("frame.along", "frame.across"), length),
    ]


def _with_shape_features(
    layer: DataFrame, outline: Column, features: list[Column]
) -> DataFrame:
    """Add the ``measures`` array: the common outline features followed by ``features``.

    Feature expressions may reference the outline's ``points``, ``edges`` and ``turns``.
    """

    def make_edge(start: Column, end: Column) -> Column:
        dx = end["x"] - start["x"]
        dy = end["y"] - start["y"]
        return struct(
            hypot(dx, dy).alias("length"), degrees(atan2(dx, dy)).alias("heading")
        )

    def turn_angle(prev_edge: Column, next_edge: Column) -> Column:
        return F.abs(pmod(next_edge["heading"] - prev_edge["heading"] + 180, 360) - 180)

    edges = zip_with("points", F.slice("points", 2, size("points")), make_edge)
    turns = zip_with("edges", F.slice("edges", 2, size("edges")), turn_angle)
    # Round away floating-point noise that would make features depend on the geometry's location.
    values = [
        rint(zeroifnull(value) * 1e4) / 1e4 for value in _outline_features() + features
    ]
    return (
        layer.withColumn("frame", evaluate_once(geo.smallest_rectangle("geom")))
        .withColumn("points", evaluate_once(geo.vertices(outline)))
        .withColumn("edges", F.filter(edges, lambda edge: edge["length"] > 0))
        .withColumn("turns", array_compact(turns))
        .select(*layer.columns, array(*values).alias("measures"))
    )


def describe_areas(layer: DataFrame) -> DataFrame:
    """Add size, compactness and angularity features for valid polygons."""
    return _with_shape_features(layer, geo.rings("geom")[0], _area_features())


def describe_lines(layer: DataFrame) -> DataFrame:
    """Add length, straightness and vertex spacing features for valid lines."""
    return _with_shape_features(layer, col("geom"), _line_features())


# Predicts whether an input geometry should be generalized as a building or as land cover.
SHAPE_KIND = ShapeClassifier(
    "shape_kind",
    "shape_id",
    "kind",
    ("building", "forest"),
    describe_areas,
    max_depth=5,
)

# Predicts the class of a road whose class is missing or invalid.
ROAD_CLASS = ShapeClassifier(
    "road_class", "fid", "highway", ROAD_CLASSES, describe_lines
)
