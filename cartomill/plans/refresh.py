"""Incrementally refresh the imported layers and their blocks from a change feed.

A refresh performs no full table scans. It looks up elements by id, their parents in reference
tables (node to way and way to relation), and their features in a registry that records the import
result for each element.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    coalesce,
    col,
    create_map,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
)

from cartomill.execution import materialize, run_parallel
from cartomill.layer import srid_of
from cartomill.operators.elements import Elements, member_way_ids, select_element_type
from cartomill.operators.numbering import number_rows
from cartomill.plans import element_tables, osm_import
from cartomill.plans.blocks import members_table_name, update_blocks
from cartomill.plans.element_tables import ELEMENT_KEY, lookup_elements, select_ids
from cartomill.plans.layer_rules import ALL_RULES, LayerRule
from cartomill.plans.osm_import import REJECT_KEY, REJECTED_ELEMENTS
from cartomill.sources.store import FID, Store
from cartomill.sources.tables import MAP_SRID

TRACKED_BLOCKS = "map/tracked_block"

_MEMBERS_TABLE = members_table_name(TRACKED_BLOCKS)

# One row per element and matching layer, with its fid in that layer, or null if it was rejected.
_REGISTRY_TABLE = "elements/features"
_REGISTRY_KEY = ["id", "element_type", "layer"]

# Maps each parent element type to the child type that it references.
_CHILD_TYPES = {"way": "node", "relation": "way"}
_REFERENCE_KEY = ["id", "user_id"]


class RefreshResult(NamedTuple):
    """The features and blocks changed by a refresh.

    ``features``: ``layer, osm_id, status``, where status is ``added``, ``updated`` or ``removed``.
    ``blocks``: ``block_id, n_before, n_after``; None if the store does not track blocks.
    """

    features: DataFrame
    blocks: DataFrame | None


def start_tracking(
    elements: Elements,
    store: Store,
    srid: int = MAP_SRID,
    rules: Sequence[LayerRule] = ALL_RULES,
    with_blocks: bool = False,
) -> None:
    """Run the initial load for ``refresh_layers``: elements, layers and, optionally, blocks."""

    def store_references(user_type: str, parents: DataFrame) -> None:
        store.replace(
            _references_table_name(user_type),
            _extract_references(user_type, parents),
            _REFERENCE_KEY,
            sharded=True,
        )

    def store_blocks() -> None:
        existing_fids = (
            store.read(_MEMBERS_TABLE).select("fid")
            if store.commit_of(_MEMBERS_TABLE)
            else None
        )
        buildings = osm_import.keyed_by_osm_id(store.read("building"))
        update_blocks(store, TRACKED_BLOCKS, buildings, existing_fids)

    run_parallel(
        store.spark,
        partial(element_tables.store_elements, elements, store),
        partial(osm_import.import_layers, elements, store, srid, rules),
        partial(store_references, "way", elements.ways),
        partial(store_references, "relation", elements.relations),
    )
    run_parallel(
        store.spark,
        partial(_store_registry, store, rules),
        *[store_blocks] * with_blocks,
    )


def refresh_layers(
    changes: DataFrame, store: Store, rules: Sequence[LayerRule] = ALL_RULES
) -> RefreshResult:
    """Merge changes and rebuild only the features whose element, member ways or nodes changed.

    Features keep their fid, and fids of removed features are never reused. The registry is
    committed after the layers and the element tables last, so an interrupted refresh can be
    completed by rerunning it with the same changes.
    """
    srid = srid_of(store.read(rules[0].name))
    newer_changes, n_changes = element_tables.get_newer_changes(changes, store)
    affected_keys = _include_dependents(newer_changes.select(ELEMENT_KEY), store)
    derived = materialize(
        osm_import.derive_features(
            _load_with_dependencies(affected_keys, newer_changes, store),
            srid,
            rules,
            only=affected_keys,
        )
    )
    is_refreshed = col("layer").isin([rule.name for rule in rules])
    existing_entries = materialize(
        store.lookup(_REGISTRY_TABLE, affected_keys).filter(is_refreshed)
    )
    last_fids = store.label(_REGISTRY_TABLE, "last_fids")
    features = _with_status_and_fid(derived, existing_entries, last_fids)

    def merge_layer(rule: LayerRule) -> None:
        upserts = osm_import.as_layer(
            features.filter(col("status") != "removed"), rule, srid
        )
        deletes = features.filter(
            (col("layer") == rule.name) & (col("status") == "removed")
        )
        store.merge(rule.name, upserts, FID, deletes)

    blocks, *_ = run_parallel(
        store.spark,
        partial(_merge_blocks, derived, affected_keys, store),
        partial(_merge_rejects, derived, existing_entries, store),
        *(
            partial(_merge_references, user_type, newer_changes, store)
            for user_type in _CHILD_TYPES
        ),
        *(partial(merge_layer, rule) for rule in rules if n_changes > 0),
    )
    _merge_registry(features, derived, existing_entries, store)
    element_tables.upsert_elements(newer_changes, store)
    return RefreshResult(features.select("layer", "osm_id", "status"), blocks)


def _references_table_name(user_type: str) -> str:
    return f"elements/{user_type}_parts"


def _extract_references(user_type: str, parents: DataFrame) -> DataFrame:
    """Return one row per distinct child ``id`` referenced by each parent ``user_id``."""
    child_ids = col("refs") if user_type == "way" else member_way_ids()
    distinct_ids = array_distinct(array_compact(child_ids))
    return parents.select(explode(distinct_ids).alias("part"), "id").toDF(
        *_REFERENCE_KEY
    )


def _merge_references(user_type: str, winners: DataFrame, store: Store) -> None:
    old_refs = _extract_references(
        user_type, lookup_elements(store, user_type, select_ids(winners, user_type))
    )
    new_refs = _extract_references(
        user_type, select_element_type(winners.filter(~col("deleted")), user_type)
    )
    store.merge(
        _references_table_name(user_type),
        new_refs,
        _REFERENCE_KEY,
        old_refs.join(new_refs, _REFERENCE_KEY, "left_anti"),
    )


def _include_dependents(keys: DataFrame, store: Store) -> DataFrame:
    """Extend ``keys`` with the ways and relations that reference them, directly or transitively."""
    for user_type, child_type in _CHILD_TYPES.items():
        references = store.lookup(
            _references_table_name(user_type), select_ids(keys, child_type)
        )
        keys = materialize(
            keys.union(references.select(lit(user_type), "user_id")).distinct()
        )
    return keys


def _load_with_dependencies(
    keys: DataFrame, winners: DataFrame, store: Store
) -> Elements:
    """Load the given elements and the ways and nodes they reference, with the changes applied."""

    def load_with_changes(
        element_type: str, references: DataFrame | None = None
    ) -> DataFrame:
        ids = select_ids(keys, element_type)
        ids = ids if references is None else ids.union(references.select("id"))
        unchanged_ids = ids.join(select_ids(winners, element_type), "id", "left_anti")
        stored_df = lookup_elements(store, element_type, unchanged_ids).drop("source")
        upserts = select_element_type(winners.filter(~col("deleted")), element_type)
        return materialize(stored_df.unionByName(upserts))

    relations = load_with_changes("relation")
    ways = load_with_changes("way", _extract_references("relation", relations))
    return Elements(
        load_with_changes("node", _extract_references("way", ways)), ways, relations
    )


def _osm_id() -> Column:
    return when(col("element_type") == "relation", -col("id")).otherwise(col("id"))


def _store_registry(store: Store, rules: Sequence[LayerRule]) -> None:
    is_node = col("layer").isin([rule.name for rule in rules if rule.kind == "point"])
    element_type = (
        when(is_node, "node").when(col("osm_id") < 0, "relation").otherwise("way")
    )
    features = osm_import.read_stored_features(store, rules).select(
        F.abs("osm_id").alias("id"), element_type.alias("element_type"), "layer", "fid"
    )
    max_fids = dict(features.groupBy("layer").max("fid").collect())
    labels = {"last_fids": {rule.name: max_fids.get(rule.name, 0) for rule in rules}}
    rejects = store.read(REJECTED_ELEMENTS).select(_REGISTRY_KEY)
    entries = features.unionByName(rejects, allowMissingColumns=True)
    store.replace(_REGISTRY_TABLE, entries, _REGISTRY_KEY, labels=labels, sharded=True)


def _with_status_and_fid(
    derived: DataFrame, before: DataFrame, last_fids: dict[str, int]
) -> DataFrame:
    """Add ``status`` and ``fid``. New fids follow OSM id order, so reruns are deterministic."""
    after = derived.filter(isnull("reason"))
    is_added = isnull("fid")
    is_removed = isnull("osm_id")
    diff_df = before.filter(isnotnull("fid")).join(after, _REGISTRY_KEY, "full")
    diff_df = diff_df.withColumns(
        {
            "status": when(is_added, "added")
            .when(is_removed, "removed")
            .otherwise("updated"),
            "added_to": when(is_added, col("layer")).otherwise(""),
            "osm_id": _osm_id(),
        }
    )
    numbered_df = number_rows(diff_df, "serial", order_by=["osm_id"], series="added_to")
    last_fid_map = create_map(
        *(lit(value) for item in last_fids.items() for value in item)
    )
    return numbered_df.withColumn(
        "fid", coalesce("fid", last_fid_map[col("layer")] + col("serial"))
    )


def _merge_registry(
    features: DataFrame, derived: DataFrame, before: DataFrame, store: Store
) -> None:
    active_entries = features.filter(col("status") != "removed").select(
        *_REGISTRY_KEY, "fid"
    )
    rejects = osm_import.select_rejects(derived).select(_REGISTRY_KEY)
    upserts = active_entries.unionByName(rejects, allowMissingColumns=True)
    max_new_fids = features.filter(col("status") == "added").groupBy("layer").max("fid")
    labels = {
        "last_fids": store.label(_REGISTRY_TABLE, "last_fids")
        | dict(max_new_fids.collect())
    }
    deletes = before.join(upserts, _REGISTRY_KEY, "left_anti")
    store.merge(_REGISTRY_TABLE, upserts, _REGISTRY_KEY, deletes, labels=labels)


def _merge_blocks(
    derived: DataFrame, touched: DataFrame, store: Store
) -> DataFrame | None:
    if store.commit_of(_MEMBERS_TABLE) is None:
        return None
    valid_buildings = derived.filter(
        (col("layer") == "building") & col("reason").isNull()
    )
    buildings = valid_buildings.select(col("osm_id").alias("fid"), "geom")
    replaced_fids = touched.filter(col("element_type") != "node").select(
        _osm_id().alias("fid")
    )
    return update_blocks(store, TRACKED_BLOCKS, buildings, replaced_fids)


def _merge_rejects(derived: DataFrame, before: DataFrame, store: Store) -> None:
    rejects = osm_import.select_rejects(derived)
    stale_rejects = before.filter(isnull("fid")).join(rejects, REJECT_KEY, "left_anti")
    store.merge(REJECTED_ELEMENTS, rejects, REJECT_KEY, stale_rejects)
