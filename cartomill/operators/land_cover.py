"""Area generalization: close gaps, remove narrow parts and small holes, and simplify outlines."""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, inline, length

from cartomill import settings
from cartomill.execution import (
    broadcast_if_small,
    materialize,
    materialize_with_metrics,
    evaluate_once,
)
from cartomill.functions import cells
from cartomill.functions import geometry as geo
from cartomill.layer import srid_of, with_srid
from cartomill.operators.cluster import cluster
from cartomill.operators.dissolve import dissolve, dissolve_small, merge_adjacent
from cartomill.operators.numbering import number_rows
from cartomill.operators.parts import explode_parts, filter_area

# Adjacent tiles overlap by twice this many metres, so that their pieces union without a seam.
_TILE_OVERLAP = 1 / 64


@dataclass(frozen=True)
class AreaGeneralizationParams:
    """Parameters for one map scale, with distances in metres and areas in square metres.

    Geometries are buffered by ``grow``, overlapping results are unioned, and the union is buffered
    by each of ``steps`` in turn. The defaults close gaps and remove strips narrower than 20 m.
    Polygons of at most ``min_area`` and rings of at most ``min_ring_area`` are dropped. Outlines
    are simplified with Douglas-Peucker unless ``tolerance`` is 0.
    """

    grow: float = 10.0
    steps: tuple[float, ...] = (-20.0, 10.0)
    corners: geo.JoinStyle = "round"
    min_area: float = 306.0
    min_ring_area: float = 156.0
    tolerance: float = 5.0

    def scaled(self, factor: float) -> AreaGeneralizationParams:
        """Return the parameters for a map scale that is ``factor`` times smaller."""
        return replace(
            self,
            grow=self.grow * factor,
            steps=tuple(step * factor for step in self.steps),
            min_area=self.min_area * factor**2,
            min_ring_area=self.min_ring_area * factor**2,
            tolerance=self.tolerance * factor,
        )


LAND_COVER_PARAMS = AreaGeneralizationParams()
BUILT_UP_PARAMS = AreaGeneralizationParams(corners="mitre", tolerance=0.0)


class GeneralizedAreas(NamedTuple):
    """Result of ``generalize_areas``.

    ``clusters`` has columns ``cluster_id, n_members, source_area``.
    ``polygons`` has columns ``cluster_id, geom``.
    """

    clusters: DataFrame
    polygons: DataFrame


def generalize_areas(
    layer: DataFrame, params: AreaGeneralizationParams = LAND_COVER_PARAMS
) -> GeneralizedAreas:
    """Generalize usable areas. A cluster's id is its smallest ``fid``; it may yield no polygons."""
    members = cluster(layer.select("fid", "geom"), 2 * params.grow)
    exceeds_byte_limit = col("n_bytes") > settings.UNTILED_CLUSTER_BYTES.of(layer)
    is_large = exceeds_byte_limit | (col("n_members") > settings.UNION_FAN_IN.of(layer))
    clusters, metrics = materialize_with_metrics(
        members.groupBy("cluster_id").agg(
            count("*").alias("n_members"),
            F.sum(geo.area("geom")).alias("source_area"),
            F.sum(length("geom")).alias("n_bytes"),
        ),
        large=count_if(is_large),
    )

    buffered = members.select(
        "cluster_id", geo.offset("geom", [params.grow], params.corners).alias("geom")
    )
    if metrics["large"] == 0:
        smoothed = _smooth_untiled(buffered, params)
    else:
        large_clusters = broadcast_if_small(
            clusters.filter(is_large).select("cluster_id"), metrics["large"]
        )
        smoothed = _smooth_untiled(
            buffered.join(large_clusters, "cluster_id", "left_anti"), params
        ).unionByName(
            _smooth_by_tile(
                buffered.join(large_clusters, "cluster_id", "left_semi"), params
            )
        )

    outline = geo.sieve("geom", params.min_ring_area)
    if params.tolerance > 0:
        outline = geo.simplify_by_distance(geo.steady(outline), params.tolerance)
    polygons = (
        filter_area(explode_parts(smoothed), params.min_area)
        .select("cluster_id", evaluate_once(outline).alias("geom"))
        .filter(col("geom").isNotNull())
    )
    return GeneralizedAreas(
        clusters.drop("n_bytes"), with_srid(polygons, srid_of(layer))
    )


def _smooth_untiled(buffered: DataFrame, params: AreaGeneralizationParams) -> DataFrame:
    return dissolve_small(buffered, ["cluster_id"]).withColumn(
        "geom", geo.offset("geom", params.steps, params.corners)
    )


def _smooth_by_tile(buffered: DataFrame, params: AreaGeneralizationParams) -> DataFrame:
    """Smooth clusters per tile and merge the results.

    Buffering is local, so a tile with a wide enough halo matches the untiled result. Only the
    smoothed pieces are stitched, and each union combines only pieces of the same polygon.
    """
    corner_factor = geo.MITRE_LIMIT if params.corners == "mitre" else 1.0
    halo = 1.1 * corner_factor * sum(map(abs, params.steps)) + 1
    tiles = cells.clip_to_tiles("geom", settings.TILE_SIZE.of(buffered), halo)
    padded_tiles = materialize(
        buffered.select("cluster_id", inline(tiles).alias("tile", "geom"))
    )
    smoothed = geo.offset("geom", params.steps, params.corners)
    clipped = geo.intersection(
        smoothed, cells.cell_envelope(col("tile"), _TILE_OVERLAP)
    )
    pieces = dissolve(padded_tiles, ["cluster_id", "tile"]).select(
        "cluster_id", geo.extract_polygons(clipped).alias("geom")
    )
    numbered = number_rows(explode_parts(pieces).drop("part"))
    return merge_adjacent(numbered, label="polygon", within=["cluster_id"]).drop(
        "polygon"
    )
