"""Explode layers into polygons, rings and vertices, and reassemble them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    inline,
    posexplode,
    sort_array,
    struct,
    when,
)

from cartomill.execution import evaluate_once
from cartomill.functions import geometry as geo
from cartomill.layer import keeps_srid, with_srid

POSITION_COLUMNS = ["x", "y"]


def with_position(points: DataFrame) -> DataFrame:
    """Replace a point layer's ``geom`` with ``x`` and ``y`` columns."""
    return points.select("*", inline(array(geo.first_vertex("geom")))).drop("geom")


def as_point_layer(positions: DataFrame, srid: int | None) -> DataFrame:
    """Add a point ``geom`` built from the ``x`` and ``y`` columns."""
    return with_srid(positions.withColumn("geom", geo.point("x", "y")), srid)


@keeps_srid
def explode_parts(layer: DataFrame) -> DataFrame:
    """Return one row per single point, line or polygon; ``part`` is its 1-based stored index."""
    return (
        _explode_geometry(layer, geo.parts("geom"), "part")
        .filter(col("geom").isNotNull())
        .withColumn("part", col("part") + 1)
    )


@keeps_srid
def explode_rings(layer: DataFrame) -> DataFrame:
    """Return one filled polygon per ring of each ``part``: the shell (``ring`` 0), then holes."""
    return _explode_geometry(explode_parts(layer), geo.rings("geom"), "ring")


def explode_vertices(layer: DataFrame) -> DataFrame:
    """Replace ``geom`` with one ``pid, x, y`` row per stored vertex; ``pid`` is 1-based."""
    return (
        _explode_geometry(layer, geo.vertices("geom"), "pid")
        .withColumns({"pid": col("pid") + 1, "x": col("geom.x"), "y": col("geom.y")})
        .drop("geom")
    )


def _explode_geometry(
    layer: DataFrame, components: Column, index_column: str
) -> DataFrame:
    other_columns = [column for column in layer.columns if column != "geom"]
    return layer.select(
        *other_columns, posexplode(components).alias(index_column, "geom")
    )


def collect_ordered_points(order_by: Column | str) -> Column:
    """Aggregate the ``x, y`` of one line's rows into an ordered array, skipping nulls."""
    has_coordinates = col("x").isNotNull() & col("y").isNotNull()
    point = when(has_coordinates, struct(order_by, struct("x", "y").alias("position")))
    return sort_array(collect_list(point))["position"]


def assemble_lines(
    vertices: DataFrame,
    by: Sequence[str],
    order_by: Column | str = "pid",
    **totals: Column,
) -> DataFrame:
    """Build one line per group from its sorted ``x, y`` rows; ``totals`` adds extra aggregates."""
    aggregates = (expr.alias(name) for name, expr in totals.items())
    return vertices.groupBy(*by).agg(
        *aggregates, geo.line(collect_ordered_points(order_by)).alias("geom")
    )


@keeps_srid
def assemble_areas(
    outlines: DataFrame, by: Sequence[str], **totals: Column
) -> DataFrame:
    """Polygonize each feature's lines using the even-odd rule, or report a failure ``reason``."""
    aggregates = (expr.alias(name) for name, expr in totals.items())
    return (
        outlines.groupBy(*by)
        .agg(*aggregates, collect_list("geom").alias("lines"))
        .withColumn("area", evaluate_once(geo.enclose(sort_array("lines"))))
        .select(*by, *totals, "area.geom", "area.reason")
    )


def filter_area(
    layer: DataFrame,
    min_area: Column | float,
    max_area: float | None = None,
    inclusive: bool = False,
) -> DataFrame:
    """Keep features whose area, excluding holes, is between ``min_area`` and ``max_area``."""
    area = geo.area("geom")
    max_area = float("inf") if max_area is None else max_area
    return layer.filter(
        area.between(min_area, max_area)
        if inclusive
        else (area > min_area) & (area < max_area)
    )
