"""Combine several generalized land-cover layers into a single layer without overlaps."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from cartomill.execution import parallel_map, materialize
from cartomill.layer import common_srid, srid_of, with_srid
from cartomill.operators.land_cover import (
    BUILT_UP_PARAMS,
    LAND_COVER_PARAMS,
    AreaGeneralizationParams,
    GeneralizedAreas,
    generalize_areas,
)
from cartomill.operators.numbering import number_rows
from cartomill.operators.parts import explode_parts, filter_area
from cartomill.operators.precedence import share_out
from cartomill.sources.store import FID, Store

MAP_LAND_COVER = "map/land_cover"

# Source table and generalization parameters for each land-cover class, highest priority first.
COVERS = {
    "water": ("water", LAND_COVER_PARAMS),
    "built_up": ("building", BUILT_UP_PARAMS),
    "forest": ("forest", LAND_COVER_PARAMS),
}


class Cover(NamedTuple):
    """A land-cover class with its valid source areas and generalization parameters."""

    name: str
    areas: DataFrame
    recipe: AreaGeneralizationParams


def build_land_cover_map(
    covers: Sequence[Cover], store: Store, min_area: float = LAND_COVER_PARAMS.min_area
) -> GeneralizedAreas:
    """Generalize each cover and overwrite the combined table of ``fid, layer, group_id, geom``.

    Overlaps are assigned to the first cover in ``covers``, then to the lowest ``group_id``.
    Resulting polygons no larger than ``min_area`` are dropped. Also returns the groups as
    ``layer, group_id, n_members, source_area, ceded_area``, including those with no polygon left.
    """
    srid = common_srid(*(srid_of(cover.areas) for cover in covers))

    def generalize_cover(priority: int) -> list[DataFrame]:
        name, areas, params = covers[priority]
        cover_columns = {"order": lit(priority), "layer": lit(name)}
        dfs = (df.withColumns(cover_columns) for df in generalize_areas(areas, params))
        return [df.withColumnRenamed("cluster_id", "group_id") for df in dfs]

    results = parallel_map(store.spark, generalize_cover, range(len(covers)))
    groups, generalized = (
        reduce(DataFrame.unionByName, dfs) for dfs in zip(*results, strict=True)
    )
    group_key = ["layer", "group_id"]
    disjoint_areas = materialize(
        share_out(with_srid(generalized, srid), ["order", *group_key])
    )

    polygons = filter_area(explode_parts(disjoint_areas), min_area).select(
        *group_key, "geom"
    )
    ceded_totals = disjoint_areas.groupBy(group_key).agg(
        F.sum("ceded_area").alias("ceded_area")
    )
    return GeneralizedAreas(
        groups.drop("order")
        .join(ceded_totals, group_key, "left")
        .fillna(0.0, ["ceded_area"]),
        store.replace(MAP_LAND_COVER, number_rows(polygons), FID),
    )
