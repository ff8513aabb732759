"""Stored node, way and relation tables, updated from a change feed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from cartomill.execution import parallel_map, materialize, materialize_with_count
from cartomill.operators.elements import (
    ELEMENT_TYPES,
    Elements,
    get_latest_versions,
    select_element_type,
)
from cartomill.sources.store import Store

ELEMENT_KEY = ["element_type", "id"]

_TABLES = {element_type: f"elements/{element_type}" for element_type in ELEMENT_TYPES}


def store_elements(elements: Elements, store: Store) -> None:
    """Overwrite the three element tables."""
    elements_by_table = dict(zip(_TABLES.values(), elements, strict=True))

    def write_table(name: str) -> None:
        with_metadata = elements_by_table[name].select(
            "*", lit("stored").alias("source"), lit(False).alias("deleted")
        )
        store.replace(name, with_metadata, ["id"], sharded=True)

    parallel_map(store.spark, write_table, elements_by_table)


def read_stored_elements(store: Store) -> Elements:
    """Read all non-deleted elements. ``source`` indicates whether a row came from the feed."""
    return Elements(*(_drop_deleted(store.read(name)) for name in _TABLES.values()))


def lookup_elements(store: Store, element_type: str, ids: DataFrame) -> DataFrame:
    """Look up non-deleted elements of one type by id."""
    return _drop_deleted(store.lookup(_TABLES[element_type], ids))


def select_ids(keys: DataFrame, element_type: str) -> DataFrame:
    """Select the ids of one element type from a DataFrame of mixed types."""
    return keys.filter(col("element_type") == element_type).select("id")


def merge_changes(changes: DataFrame, store: Store) -> None:
    """Merge changes into the element tables, keeping the highest version (the stored one on ties).

    Deleted elements are kept as versioned tombstones, so a late-arriving older change cannot
    restore them. The merge is idempotent.
    """
    newer_changes, _ = get_newer_changes(changes, store)
    upsert_elements(newer_changes, store)


def get_newer_changes(changes: DataFrame, store: Store) -> tuple[DataFrame, int]:
    """Return each element's latest change if newer than its stored version, and the row count."""
    latest = materialize(get_latest_versions(changes, ELEMENT_KEY))

    def lookup_versions(element_type: str) -> DataFrame:
        stored = store.lookup(_TABLES[element_type], select_ids(latest, element_type))
        return stored.select(lit(element_type), "id", "version").toDF(
            *ELEMENT_KEY, "known"
        )

    stored_versions = reduce(
        DataFrame.union, parallel_map(store.spark, lookup_versions, ELEMENT_TYPES)
    )
    return materialize_with_count(
        latest.join(stored_versions, ELEMENT_KEY, "left")
        .filter(col("known").isNull() | (col("version") > col("known")))
        .select(
            "*",
            lit("feed").alias("source"),
            (col("action") == "delete").alias("deleted"),
        )
    )


def upsert_elements(newer_changes: DataFrame, store: Store) -> None:
    """Upsert the changes returned by ``get_newer_changes`` into the element tables."""

    def upsert_table(element_type: str) -> None:
        updates = select_element_type(newer_changes, element_type, "source", "deleted")
        store.merge(_TABLES[element_type], updates, ["id"])

    parallel_map(store.spark, upsert_table, ELEMENT_TYPES)


def _drop_deleted(elements: DataFrame) -> DataFrame:
    return elements.filter(~col("deleted")).drop("deleted")
