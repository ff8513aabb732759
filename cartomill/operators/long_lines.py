"""Distributed Douglas-Peucker for lines that are stored in pieces and may not fit in one task."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    flatten,
    lit,
    max_by,
    min_by,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from cartomill import settings
from cartomill.execution import materialize, evaluate_once, materialize_sparse_keys
from cartomill.functions import geometry as geo

# A span is the part of a line between two vertices that are known to be retained.
_SPAN_KEY = ["line", "section", "cut"]


def simplify_pieces(pieces: DataFrame, tolerance: float) -> DataFrame:
    """Simplify each line's ``line, section, place, points`` rows into one ``line, geom`` row.

    ``place`` is the index of a piece's first point within the line. Consecutive sections share one
    point, which is always retained; pieces within a section share none.

    The first levels of the recursion run as Spark aggregations that find each span's farthest
    point, until every span fits in one task. The result does not depend on the span size limit.
    """
    max_points = settings.SPAN_POINTS.of(pieces)
    pieces = materialize(pieces.withColumn("cut", lit(-1).cast("long")))
    short_spans = []
    while True:
        long_spans, n_long = materialize_sparse_keys(
            pieces.groupBy(_SPAN_KEY)
            .agg(F.min("place").alias("first"), F.sum(size("points")).alias("n_points"))
            .filter(col("n_points") > max_points)
        )
        if n_long == 0:
            break
        short_spans.append(pieces.join(long_spans, _SPAN_KEY, "left_anti"))
        pieces = materialize(
            _split_spans(pieces.join(long_spans, _SPAN_KEY), tolerance)
        )

    def drop_shared_start(points: Column, index: Column) -> Column:
        return when(index == 0, points).otherwise(F.slice(points, 2, size(points)))

    sorted_points = sort_array(collect_list(struct("place", "points")))["points"]
    simplified = geo.vertices(
        geo.simplify_by_distance(geo.line(flatten(sorted_points)), tolerance)
    )
    return (
        reduce(DataFrame.unionByName, short_spans, pieces)
        .groupBy(_SPAN_KEY)
        .agg(F.min("place").alias("place"), simplified.alias("points"))
        .groupBy("line")
        .agg(
            geo.line(flatten(transform(sorted_points, drop_shared_start))).alias("geom")
        )
    )


def _split_spans(pieces: DataFrame, tolerance: float) -> DataFrame:
    """Split each span at the point farthest from its chord.

    If all points are within ``tolerance`` of the chord, keep only the span's endpoints.
    """
    index = col("place")
    vertices = pieces.select("*", posexplode("points").alias("step", "point")).drop(
        "points"
    )
    vertices = vertices.withColumn("place", index + col("step"))
    is_endpoint = (index == col("first")) | (
        index == col("first") + col("n_points") - 1
    )
    endpoints = min_by("point", "place").alias("start"), max_by("point", "place").alias(
        "end"
    )
    chords, _ = materialize_sparse_keys(
        vertices.filter(is_endpoint).groupBy(_SPAN_KEY).agg(*endpoints)
    )

    distance = geo.vanishing_tolerances(geo.line(array("start", "point", "end")))[0]
    farthest, _ = materialize_sparse_keys(
        vertices.join(chords, _SPAN_KEY)
        .withColumn("nearness", evaluate_once(-distance))
        .groupBy(_SPAN_KEY)
        .agg(F.min(struct("nearness", "place")).alias("farthest"))
    )
    should_split = -col("farthest.nearness") > tolerance
    split_index = col("farthest.place")
    previous_cut = "cut"
    cuts = (
        when(should_split & (index > split_index), array(split_index))
        .when(should_split & (index == split_index), array(previous_cut, split_index))
        .when(should_split | is_endpoint, array(previous_cut))
    )
    return vertices.join(farthest, _SPAN_KEY).select(
        "line",
        "section",
        "place",
        array("point").alias("points"),
        explode(cuts).alias("cut"),
    )
