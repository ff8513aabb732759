"""Stitch polygons that were unioned per tile into complete geometries, without another overlay.

Every boundary is oriented with its interior on the left. Where polygons of adjacent tiles meet,
their edges on the seam have opposite directions and cancel out. The remaining edges are linked end
to start and ordered into rings by list ranking.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    element_at,
    explode,
    greatest,
    inline,
    last,
    lead,
    lit,
    monotonically_increasing_id,
    reverse,
    row_number,
    sort_array,
    struct,
    when,
)

from cartomill.execution import materialize, evaluate_once
from cartomill.functions import cells
from cartomill.functions import geometry as geo
from cartomill.operators.chains import rank_lists
from cartomill.operators.components import connected_components

_NO_PATCH = -1


def stitch_tiles(tiles: DataFrame, cell_size: int) -> DataFrame:
    """Merge ``group, cell, geom`` rows into one ``group, geom`` row per group.

    Each group must have at most one row per cell. Every geometry is clipped to its cell, whose
    side length is ``cell_size``.
    """
    clipped = geo.extract_polygons(
        geo.intersection("geom", cells.cell_envelope(col("cell")))
    )
    patches = materialize(
        tiles.select("group", "cell", explode(geo.parts(clipped)).alias("geom"))
        .withColumn("opened", evaluate_once(cells.split_at_cell_border("geom", "cell")))
        .select(
            "group", "cell", monotonically_increasing_id().alias("patch"), "opened.*"
        )
    )
    intervals = materialize(_find_seam_intervals(patches, cell_size))
    is_shared = (col("forward") != _NO_PATCH) & (col("backward") != _NO_PATCH)
    links = intervals.filter(is_shared).select("forward", "backward").toDF("src", "dst")

    endpoints = when(col("forward") == _NO_PATCH, reverse("ends")).otherwise(
        col("ends")
    )
    patch_id = greatest("forward", "backward")
    arcs = materialize(
        patches.select("group", "patch", explode("strands").alias("geom"))
        .union(
            intervals.filter(~is_shared).select("group", patch_id, geo.line(endpoints))
        )
        .join(connected_components(links).toDF("patch", "polygon"), "patch", "left")
        .select(
            monotonically_increasing_id().alias("node"),
            "group",
            coalesce("polygon", "patch").alias("polygon"),
            geo.first_vertex("geom").alias("start"),
            element_at(geo.vertices("geom"), -1).alias("end"),
            "geom",
        )
    )
    return (
        _assemble_rings(arcs, cell_size)
        .groupBy("group", "polygon")
        .agg(cells.polygon_from_rings(collect_list("geom")).alias("geom"))
        .groupBy("group")
        .agg(geo.collect(sort_array(collect_list("geom"))).alias("geom"))
    )


def _find_seam_intervals(patches: DataFrame, cell_size: int) -> DataFrame:
    """Return the seam intervals along which a patch boundary runs ``forward`` or ``backward``."""
    side, position = col("side"), col("at")
    seam = struct(
        (side % 2 == 1).alias("is_upright"),
        (col("cell.x") + (side == 1).cast("long")).alias("x"),
        (col("cell.y") + (side == 2).cast("long")).alias("y"),
    )
    seam_window = Window.partitionBy("group", "seam").orderBy(
        "at", "change", "patch", "side"
    )

    def get_active_patch(on_side: Column) -> Column:
        patch_id = when(col("change") > 0, col("patch")).when(
            col("change") < 0, _NO_PATCH
        )
        latest = last(when(on_side, patch_id), ignorenulls=True).over(seam_window)
        return coalesce(latest, lit(_NO_PATCH))

    def make_point(coord: Column) -> Column:
        x = when(col("seam.is_upright"), col("seam.x") * float(cell_size)).otherwise(
            coord
        )
        y = when(col("seam.is_upright"), coord).otherwise(
            col("seam.y") * float(cell_size)
        )
        return struct(x.alias("x"), y.alias("y"))

    endpoints = array(make_point(position), make_point(col("until")))
    return (
        patches.select("group", "cell", "patch", inline("events"))
        .withColumn("seam", seam)
        .withColumns(
            {
                "forward": get_active_patch(side < 2),
                "backward": get_active_patch(side >= 2),
            }
        )
        .withColumn("until", lead(position).over(seam_window))
        .filter(
            (col("until") > position) & (greatest("forward", "backward") != _NO_PATCH)
        )
        .select("group", "forward", "backward", endpoints.alias("ends"))
    )


def _assemble_rings(arcs: DataFrame, cell_size: int) -> DataFrame:
    """Link each polygon's boundary arcs into rings.

    Arcs that share an endpoint are paired arbitrarily. The rings of a polygon never jointly
    enclose an area, so any closed walk decomposes into the same simple rings.
    """

    def number_arcs_at(endpoint: str, alias: str) -> DataFrame:
        row_num = row_number().over(
            Window.partitionBy("polygon", endpoint).orderBy("node")
        )
        return arcs.select("polygon", endpoint, row_num, "node").toDF(
            "polygon", "point", "turn", alias
        )

    outgoing = number_arcs_at("start", "node")
    incoming = number_arcs_at("end", "before")
    links = outgoing.join(incoming, ["polygon", "point", "turn"])
    ordered_arcs = sort_array(collect_list(struct("rank", "geom")))["geom"]
    return (
        arcs.join(rank_lists(links), "node")
        .groupBy("group", "polygon", "head")
        .agg(ordered_arcs.alias("walk"))
        .select(
            "group",
            "polygon",
            explode(cells.close_rings("walk", cell_size)).alias("geom"),
        )
    )
