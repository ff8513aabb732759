"""Per-feature measurements, bounding geometries and bearings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    get,
    greatest,
    hypot,
    inline,
    least,
    lit,
    percentile_approx,
    try_divide,
    try_element_at,
    zeroifnull,
)

from cartomill.execution import evaluate_once
from cartomill.functions import bearings
from cartomill.functions import geometry as geo
from cartomill.layer import keeps_srid


def measure_columns(*measures: str) -> list[Column]:
    """Return a column per named ``geometry`` function, such as ``area``; 0 if ``geom`` is null."""
    return [zeroifnull(getattr(geo, name)("geom")).alias(name) for name in measures]


def with_measures(layer: DataFrame) -> DataFrame:
    """Add ``area``, ``length``, ``n_points`` and the bounding box ``xmin, ymin, xmax, ymax``."""
    return layer.select(
        "*",
        geo.area("geom").alias("area"),
        geo.length("geom").alias("length"),
        geo.n_points("geom").alias("n_points"),
        inline(array(geo.bbox("geom"))),
    )


def with_centroids(layer: DataFrame) -> DataFrame:
    """Add ``x, y``: the centroid of all of a feature's parts, excluding holes."""
    return layer.select("*", inline(array(geo.centroid("geom"))))


@keeps_srid
def hulls(areas: DataFrame) -> DataFrame:
    """Replace areas with their convex hulls; add ``n_corners`` and ``solidity`` (area / hull area)."""
    return (
        areas.withColumn(
            "_hull", evaluate_once(geo.parts(geo.canonical(geo.hull("geom")))[0])
        )
        .withColumns(
            {
                "n_corners": geo.n_points("_hull") - 1,
                "solidity": least(
                    try_divide(geo.area("geom"), geo.area("_hull")), lit(1.0)
                ),
                "geom": col("_hull"),
            }
        )
        .drop("_hull")
    )


@keeps_srid
def oriented_envelopes(layer: DataFrame) -> DataFrame:
    """Replace each geometry with its minimum bounding rectangle.

    Adds the rectangle's ``orientation``, ``area``, ``long_side``, ``short_side`` and centre ``x, y``.
    The orientation follows a convex hull edge, which is not necessarily the long axis.
    """
    rect = col("_frame")
    return (
        layer.withColumn("_frame", evaluate_once(geo.smallest_rectangle("geom")))
        .withColumn("geom", geo.rectangle(rect, rect.along, rect.across, rect.azimuth))
        .select(
            *layer.columns,
            col("_frame.azimuth").alias("orientation"),
            (col("_frame.along") * col("_frame.across")).alias("area"),
            greatest("_frame.along", "_frame.across").alias("long_side"),
            least("_frame.along", "_frame.across").alias("short_side"),
            "_frame.x",
            "_frame.y",
        )
    )


def to_local_frames(layer: DataFrame) -> DataFrame:
    """Translate each geometry's centroid to the origin and rotate its orientation to north."""
    centroid = col("_centre")
    centred = geo.translate("geom", -centroid.x, -centroid.y)
    return (
        layer.withColumn("_centre", geo.centroid("geom"))
        .withColumn(
            "geom",
            evaluate_once(geo.rotate(centred, geo.smallest_rectangle("geom").azimuth)),
        )
        .drop("_centre")
    )


def line_bearings(lines: DataFrame) -> DataFrame:
    """Add the endpoints ``x0, y0, x1, y1`` and the ``chord`` length and ``azimuth`` between them."""
    dx = col("x1") - col("x0")
    dy = col("y1") - col("y0")
    return (
        lines.withColumn("_points", geo.vertices("geom"))
        .select(
            *lines.columns,
            *(get("_points", 0)[axis].alias(f"{axis}0") for axis in "xy"),
            *(
                try_element_at("_points", lit(-1))[axis].alias(f"{axis}1")
                for axis in "xy"
            ),
        )
        .withColumns({"chord": hypot(dx, dy), "azimuth": bearings.azimuth(dx, dy)})
    )


def build_direction_lines(
    origins: DataFrame, length: Column, azimuth: Column
) -> DataFrame:
    """Set ``geom`` to the line from ``x0, y0`` along an azimuth; add its endpoint ``tip_x, tip_y``."""
    tip_x, tip_y = bearings.destination_point(col("x0"), col("y0"), length, azimuth)
    line = geo.segment("x0", "y0", "tip_x", "tip_y")
    return origins.withColumns({"tip_x": tip_x, "tip_y": tip_y}).withColumn(
        "geom", line
    )


def with_inscribed_circle(areas: DataFrame, relative_error: float = 0.005) -> DataFrame:
    """Add the ``radius`` and centre ``x, y`` of each area's maximum inscribed circle."""
    return areas.select("*", inline(array(geo.largest_circle("geom", relative_error))))


def compute_area_percentiles(
    areas: DataFrame, by: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return the approximate ``area`` for each group and ``percentile``.

    The rank error is at most 0.01% of ``n_features``.
    """
    estimates = percentile_approx(
        geo.area("geom"), [p / 100 for p in percentiles], 10_000
    )
    return (
        areas.groupBy(by)
        .agg(count("*").alias("n_features"), estimates.alias("area"))
        .withColumn("percentile", lit(list(percentiles)))
        .select(by, "n_features", inline(arrays_zip("percentile", "area")))
    )
