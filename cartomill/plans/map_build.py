"""End-to-end map pipeline: import, then build forests, blocks and simplified buildings.

Each table's commit records a fingerprint of its input and parameters. Tables with an up-to-date
fingerprint are skipped, so an interrupted build can be resumed by rerunning it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, count, xxhash64

from cartomill.operators.buildings import (
    DEFAULT_BUILDING_PARAMS,
    BuildingGeneralizationParams,
)
from cartomill.operators.clearing import DEFAULT_CLEARING_RULE, ClearingRule
from cartomill.operators.land_cover import LAND_COVER_PARAMS, AreaGeneralizationParams
from cartomill.plans.displace import MAIN_ROADS, displace_buildings
from cartomill.plans.generalize import (
    MAP_BLOCKS,
    MAP_BUILDINGS,
    MAP_FOREST,
    build_blocks,
    build_buildings,
    build_land_cover,
)
from cartomill.plans.layer_rules import ALL_RULES, RULES
from cartomill.plans.osm_import import (
    REJECTED_ELEMENTS,
    import_extracts,
    import_layers,
    keyed_by_osm_id,
)
from cartomill.sources.extracts import list_files
from cartomill.sources.store import Store
from cartomill.sources.tables import (
    ELEMENT_TABLES,
    MAP_SRID,
    read_elements,
    table_fingerprint,
)

# The source table of each map table.
SOURCES = {MAP_FOREST: "forest", MAP_BLOCKS: "building", MAP_BUILDINGS: MAP_BLOCKS}


def build_map(
    element_dir: str,
    store: Store,
    srid: int = MAP_SRID,
    forests: AreaGeneralizationParams = LAND_COVER_PARAMS,
    buildings: BuildingGeneralizationParams = DEFAULT_BUILDING_PARAMS,
) -> None:
    """Bring the eight layers and the three map tables up to date with the element tables."""
    _import(element_dir, store, srid)
    _generalize(store, forests, buildings)


def build_map_from_extracts(
    extract_dir: str,
    store: Store,
    srid: int = MAP_SRID,
    forests: AreaGeneralizationParams = LAND_COVER_PARAMS,
    buildings: BuildingGeneralizationParams = DEFAULT_BUILDING_PARAMS,
) -> None:
    """Like ``build_map``, but from PBF and XML files. The import is skipped if it is up to date."""
    files = list_files(store.spark, extract_dir)
    fingerprint = files.agg(count("*"), bit_xor(xxhash64(*files.columns))).first()
    labels = _fingerprint_labels(*fingerprint, srid, ALL_RULES)
    if not all(store.is_current(name, labels) for name in (*RULES, REJECTED_ELEMENTS)):
        import_extracts(extract_dir, store, srid, labels)
    _generalize(store, forests, buildings)


def build_displaced_buildings(
    element_dir: str,
    store: Store,
    srid: int = MAP_SRID,
    rule: ClearingRule = DEFAULT_CLEARING_RULE,
    road_classes: Sequence[str] = MAIN_ROADS,
    buildings: BuildingGeneralizationParams = DEFAULT_BUILDING_PARAMS,
) -> DataFrame:
    """Bring the map's buildings up to date and displace those that overlap road symbols.

    Reuses tables that ``build_map`` has already built from the same elements.
    """
    _import(element_dir, store, srid)
    _generalize_buildings(store, buildings)
    map_buildings = store.read(MAP_BUILDINGS)
    roads = store.read("traffic")
    return displace_buildings(map_buildings, roads, store, rule, road_classes)


def _import(element_dir: str, store: Store, srid: int) -> None:
    fingerprint = table_fingerprint(store.spark, element_dir, ELEMENT_TABLES)
    labels = _fingerprint_labels(fingerprint, srid, ALL_RULES)
    if not all(store.is_current(name, labels) for name in (*RULES, REJECTED_ELEMENTS)):
        import_layers(
            read_elements(store.spark, element_dir), store, srid, labels=labels
        )


def _generalize(
    store: Store,
    forests: AreaGeneralizationParams,
    buildings: BuildingGeneralizationParams,
) -> None:
    _rebuild_if_stale(store, MAP_FOREST, build_land_cover, recipe=forests)
    _generalize_buildings(store, buildings)


def _generalize_buildings(
    store: Store, buildings: BuildingGeneralizationParams
) -> None:
    _rebuild_if_stale(store, MAP_BLOCKS, build_blocks)
    _rebuild_if_stale(store, MAP_BUILDINGS, build_buildings, recipe=buildings)


def _rebuild_if_stale(
    store: Store, table_name: str, build_fn: Callable[..., object], **params
) -> None:
    source_commit = store.commit_of(SOURCES[table_name])
    labels = _fingerprint_labels(source_commit.rows, source_commit.changes, params)
    if not store.is_current(table_name, labels):
        source_df = store.read(SOURCES[table_name])
        source_df = (
            keyed_by_osm_id(source_df) if SOURCES[table_name] in RULES else source_df
        )
        build_fn(source_df, store, labels=labels, **params)


def _fingerprint_labels(*inputs) -> dict:
    return {"made_from": hashlib.sha256(repr(inputs).encode()).hexdigest()}
