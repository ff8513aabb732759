"""Jobs that build generalized map tables from area layers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, lit, md5, row_number

from cartomill.execution import parallel_map, materialize, run_parallel
from cartomill.functions import geometry as geo
from cartomill.layer import srid_of
from cartomill.operators.buildings import (
    DEFAULT_BUILDING_PARAMS,
    BuildingGeneralizationParams,
    merge_blocks,
    simplify_blocks,
)
from cartomill.operators.dissolve import merge_adjacent
from cartomill.operators.land_cover import (
    BUILT_UP_PARAMS,
    LAND_COVER_PARAMS,
    AreaGeneralizationParams,
    GeneralizedAreas,
    generalize_areas,
)
from cartomill.operators.numbering import number_rows
from cartomill.operators.parts import explode_parts
from cartomill.sources.ewkt import as_ewkt
from cartomill.sources.store import FID, Store

MAP_FOREST = "map/forest"
MAP_BLOCKS = "map/building"
MAP_BUILDINGS = "map/building_simple"
MAP_BUILT_UP = "map/built_up"


def build_land_cover(
    areas: DataFrame,
    store: Store,
    name: str = MAP_FOREST,
    recipe: AreaGeneralizationParams = LAND_COVER_PARAMS,
    labels: Mapping | None = None,
) -> GeneralizedAreas:
    """Generalize valid areas and overwrite a table of single polygons: ``fid, cluster_id, geom``.

    The ``<name>/clusters`` table lists all clusters, including those that produce no polygons.
    """
    clusters, polygons = generalize_areas(areas, recipe)
    clusters, numbered_polygons = run_parallel(
        store.spark,
        lambda: store.replace(f"{name}/clusters", clusters),
        lambda: number_rows(polygons),
    )
    return GeneralizedAreas(
        clusters, store.replace(name, numbered_polygons, FID, labels=labels)
    )


def read_land_cover(store: Store, name: str) -> GeneralizedAreas:
    """Read the cluster and polygon tables written by ``build_land_cover``."""
    return GeneralizedAreas(store.read(f"{name}/clusters"), store.read(name))


def build_built_up_areas(
    buildings: DataFrame,
    store: Store,
    recipe: AreaGeneralizationParams = BUILT_UP_PARAMS,
) -> tuple[DataFrame, DataFrame]:
    """Overwrite the table of built-up polygons: ``fid, settlement_id, geom``.

    Returns all settlements, as ``settlement_id, n_buildings, building_area``, and the polygons.
    """
    column_mapping = {
        "cluster_id": "settlement_id",
        "n_members": "n_buildings",
        "source_area": "building_area",
    }
    settlements, polygons = (
        df.withColumnsRenamed(column_mapping)
        for df in generalize_areas(buildings, recipe)
    )
    return settlements, store.replace(MAP_BUILT_UP, number_rows(polygons), FID)


def build_land_cover_series(
    areas: DataFrame,
    store: Store,
    scale_factors: Sequence[int],
    name: str = MAP_FOREST,
    recipe: AreaGeneralizationParams = LAND_COVER_PARAMS,
) -> dict[int, GeneralizedAreas]:
    """Overwrite one ``<name>_x<factor>`` table per map scale, each built from the original areas."""

    def build_at_scale(factor: int) -> tuple[int, GeneralizedAreas]:
        return factor, build_land_cover(
            areas, store, f"{name}_x{factor}", recipe.scaled(factor)
        )

    return dict(parallel_map(store.spark, build_at_scale, scale_factors))


def build_blocks(
    buildings: DataFrame, store: Store, labels: Mapping | None = None
) -> DataFrame:
    """Merge valid buildings into blocks and overwrite the block table.

    The table has the columns ``fid, block_id, n_buildings, source_area, geom``.
    """
    blocks = merge_blocks(
        buildings.withColumn("source_area", geo.area("geom")), {"source_area": F.sum}
    )
    return store.replace(MAP_BLOCKS, number_rows(blocks), FID, labels=labels)


def build_buildings(
    blocks: DataFrame,
    store: Store,
    name: str = MAP_BUILDINGS,
    recipe: BuildingGeneralizationParams = DEFAULT_BUILDING_PARAMS,
    labels: Mapping | None = None,
) -> DataFrame:
    """Simplify blocks and overwrite the table with those not dropped, preserving their fids."""
    retained = materialize(
        simplify_blocks(blocks, recipe).filter(col("outcome") != "dropped")
    )
    return store.replace(name, retained, FID, labels=labels)


def build_building_series(
    blocks: DataFrame,
    store: Store,
    scale_factors: Sequence[int],
    recipe: BuildingGeneralizationParams = DEFAULT_BUILDING_PARAMS,
) -> dict[int, DataFrame]:
    """Overwrite one building table per map scale, each built from the original blocks."""

    def build_at_scale(factor: int) -> tuple[int, DataFrame]:
        name = f"{MAP_BUILDINGS}_x{factor}"
        return factor, build_buildings(blocks, store, name, recipe.scaled(factor))

    return dict(parallel_map(store.spark, build_at_scale, scale_factors))


def build_named_areas(areas: DataFrame, store: Store, name: str) -> DataFrame:
    """Dissolve valid areas by name and overwrite a table of polygons: ``name, geom``.

    Only areas that touch are merged, so a common name does not produce an oversized row.
    """
    named_areas = areas.filter(col("name").isNotNull()).select("fid", "name", "geom")
    polygons = explode_parts(merge_adjacent(named_areas, within=["name"])).select(
        "name", "geom"
    )
    return store.replace(name, materialize(polygons))


def sample_for_review(
    blocks: DataFrame,
    store: Store,
    sample_size: int,
    seed: int,
    recipe: BuildingGeneralizationParams = DEFAULT_BUILDING_PARAMS,
) -> DataFrame:
    """Export a stratified sample of blocks as text: ``outcome, n_blocks, block_id, before, after``.

    Takes the ``sample_size`` blocks with the smallest seeded hash per outcome, so the sample is
    unbiased and reproducible. Each task shuffles only its local top rows, which prevents a common
    outcome from causing skew.
    """
    outcomes = materialize(
        simplify_blocks(blocks.withColumn("before", col("geom")), recipe)
    )
    seeded_hash = md5(concat_ws(":", lit(seed), "block_id"))
    rank = row_number().over(
        Window.partitionBy("outcome").orderBy(seeded_hash, "block_id")
    )
    sample = (
        outcomes.withColumn("draw", rank)
        .filter(col("draw") <= sample_size)
        .join(outcomes.groupBy("outcome").agg(count("*").alias("n_blocks")), "outcome")
        .select(
            "outcome",
            "n_blocks",
            "block_id",
            as_ewkt("before", srid_of(blocks)).alias("before"),
            as_ewkt("geom", srid_of(blocks)).alias("after"),
        )
    )
    return store.export("review/building", sample)
