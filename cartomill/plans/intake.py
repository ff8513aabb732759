"""Ingestion jobs that validate input data and route invalid rows to a quarantine table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cartomill.execution import materialize, run_parallel
from cartomill.operators.validation import split_by_validity
from cartomill.sources import ewkt
from cartomill.sources.store import FID, Store
from cartomill.sources.tables import MAP_SRID

SHAPES = "shapes"
UNCHECKED_SHAPES = "unchecked_shapes"
SHAPE_KEY = ("shape_id",)


def quarantine_table_name(table_name: str) -> str:
    """Return the name of the quarantine table for rows rejected from ``table_name``."""
    return f"quarantine/{table_name}"


def quarantine_invalid(layer: DataFrame, store: Store, table_name: str) -> DataFrame:
    """Overwrite the quarantine table with invalid features and reasons; return the valid ones."""
    valid_df, invalid_df = split_by_validity(layer)
    store.replace(quarantine_table_name(table_name), invalid_df)
    return valid_df


def validate_layer(layer: DataFrame, store: Store, table_name: str) -> DataFrame:
    """Write a layer's valid features unchanged and return its quarantine table."""
    store.replace(table_name, quarantine_invalid(layer, store, table_name), FID)
    return store.read(quarantine_table_name(table_name))


def load_texts(ewkt_df: DataFrame, store: Store) -> list[DataFrame]:
    """Parse EWKT and write the geometries with their SRID. Return them and the quarantine table."""
    parsed_df = materialize(ewkt.load_ewkt(ewkt_df))
    accepted_df = parsed_df.filter(col("status") == "ok").drop("ewkt", "status")
    rejected_df = parsed_df.filter(col("status") != "ok").drop("geom", "srid")
    return _store_with_quarantine(store, UNCHECKED_SHAPES, accepted_df, rejected_df)


def check_texts(
    ewkt_df: DataFrame,
    store: Store,
    types: Sequence[str] = ewkt.AREA_TYPES,
    srid: int = MAP_SRID,
) -> list[DataFrame]:
    """Write valid geometries of the given types and SRID. Return them and the quarantine table."""
    validated_df = materialize(ewkt.check_ewkt(ewkt_df, types, srid))
    accepted_df = ewkt.filter_accepted_shapes(validated_df, types, srid)
    return _store_with_quarantine(
        store, SHAPES, accepted_df, ewkt.filter_rejected_shapes(validated_df)
    )


def _store_with_quarantine(
    store: Store, table_name: str, accepted_df: DataFrame, rejected_df: DataFrame
) -> list[DataFrame]:
    return run_parallel(
        store.spark,
        partial(store.replace, table_name, accepted_df, SHAPE_KEY),
        partial(
            store.replace, quarantine_table_name(table_name), rejected_df, SHAPE_KEY
        ),
    )
