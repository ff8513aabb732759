"""Resolve overlaps between areas by priority, producing non-overlapping geometries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    isnotnull,
    lit,
    monotonically_increasing_id,
    struct,
    zeroifnull,
)

from cartomill import settings
from cartomill.execution import materialize, evaluate_once
from cartomill.functions import cells
from cartomill.functions import geometry as geo
from cartomill.layer import keeps_srid
from cartomill.operators.dissolve import dissolve
from cartomill.operators.parts import explode_parts
from cartomill.operators.spatial_join import spatial_join

# A polygon's tiles overlap by twice this many metres, so their union has no gaps.
_TILE_OVERLAP = 1 / 64


@keeps_srid
def share_out(claims: DataFrame, rank: Sequence[str]) -> DataFrame:
    """Assign each overlap to the group with the smallest values in the ``rank`` columns.

    Rows with equal ``rank`` values are dissolved into one group. Each geometry covers everything
    inside its shells and outside its holes, even if it is invalid. Returns one row per connected
    part of a group, with the ``rank`` columns, ``ceded_area``, and the remaining valid ``geom``
    (null if nothing remains).

    Polygons are clipped to tiles before the join, so a small polygon is matched only with the
    nearby tiles of a very large neighbour.
    """
    repaired = claims.select(
        *rank, evaluate_once(geo.claimed_ground("geom")).alias("geom")
    )
    dissolved = dissolve(materialize(repaired.filter(isnotnull("geom"))), rank)
    part_id = monotonically_increasing_id()
    polygons = materialize(explode_parts(dissolved).withColumn("part", part_id))

    tiles = cells.clip_to_tiles(
        "geom", settings.JOIN_CELL_SIZE.of(claims), _TILE_OVERLAP
    )["piece"]
    pieces = materialize(
        polygons.select("part", struct(*rank).alias("rank"), explode(tiles))
    )
    left = pieces.toDF("part", "rank", "own")
    right = pieces.drop("part").toDF("rival_rank", "geom")
    higher_priority = spatial_join(left, right, ("own", "geom")).filter(
        col("rival_rank") < col("rank")
    )
    erase_masks = dissolve(
        materialize(higher_priority.select("part", "geom")), ["part"]
    )

    remainder = geo.extract_polygons(geo.difference("geom", "taken"))
    ceded_area = greatest(geo.area("geom") - zeroifnull(geo.area("rest")), lit(0.0))
    return (
        polygons.join(erase_masks.withColumnRenamed("geom", "taken"), "part", "left")
        .withColumn("rest", evaluate_once(remainder))
        .select(*rank, ceded_area.alias("ceded_area"), col("rest").alias("geom"))
    )
