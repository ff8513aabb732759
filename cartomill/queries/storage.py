"""Queries that validate, write, overwrite, read and export layers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from cartomill.execution import parallel_map
from cartomill.operators.layout import MapWindow, with_chunk
from cartomill.operators.measures import measure_columns
from cartomill.operators.validation import (
    find_duplicate_areas,
    key_violations,
    filter_valid,
)
from cartomill.plans.intake import validate_layer
from cartomill.plans.sheets import export_sheets
from cartomill.sources import tables
from cartomill.sources.ewkt import load_ewkt
from cartomill.sources.store import FID, KeyViolationError, Store
from cartomill.sources.tables import ALL_LAYERS, AREA_LAYERS, ELEMENT_TABLES, TABLES
from cartomill.sources.windows import index_chunks, read_window

DEFAULT_WINDOW = MapWindow(400_250.0, 5_600_250.0, 405_250.0, 5_605_250.0)

# Minimum number of spatial chunks, even for a small building layer.
MIN_BUILDING_CHUNKS = 32


def layer_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null or duplicate ids, fids and source ids in each raw table."""
    table_keys = [(name, TABLES[name].key) for name in (*ELEMENT_TABLES, *ALL_LAYERS)]
    table_keys += [(name, "area_id") for name in AREA_LAYERS]
    key_values = reduce(
        DataFrame.unionByName,
        (
            tables.read_table(spark, data_dir, name).select(
                lit(name).alias("table_name"),
                lit(key_column).alias("key_column"),
                col(key_column).alias("key_value"),
            )
            for name, key_column in table_keys
        ),
    )
    return key_violations(key_values, key_values.columns)


def layer_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each layer into valid and quarantine tables, and return the quarantined rows."""
    store = Store.scratch(spark)

    def validate(name: str) -> DataFrame:
        quarantined = validate_layer(
            tables.read_features(spark, data_dir, name), store, name
        )
        return quarantined.select(lit(name).alias("layer"), "fid", "reason")

    return reduce(DataFrame.unionByName, parallel_map(spark, validate, ALL_LAYERS))


def layer_guarded_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each cleaned layer, try to overwrite it with raw data, and report its final state."""
    store = Store.scratch(spark)

    def try_replace(name: str) -> DataFrame:
        raw = tables.read_table(spark, data_dir, name)
        n_bad_keys = 0
        store.replace(
            name, tables.read_features(spark, data_dir, name).dropna(subset="geom"), FID
        )
        try:
            store.replace(name, raw, FID)
        except KeyViolationError as error:
            n_bad_keys = error.n_bad_keys
        return store.read(name).select(
            lit(name).alias("layer"),
            lit(n_bad_keys == 0).alias("accepted"),
            lit(n_bad_keys).cast("long").alias("n_bad_keys"),
            count("*").alias("n_rows"),
            count_if(col("geom").isNull()).alias("n_null_geom"),
        )

    reports = parallel_map(spark, try_replace, ALL_LAYERS)
    store.remove_superseded()
    return reduce(DataFrame.unionByName, reports)


def building_spatial_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store buildings in balanced spatial chunks and return each one's bounding box and chunk."""
    store = Store.scratch(spark)
    buildings = tables.read_table(spark, data_dir, "building")
    n_chunks = max(
        MIN_BUILDING_CHUNKS, tables.count_table_splits(spark, data_dir, "building")
    )
    stored = store.replace("building", buildings, FID, n_chunks=n_chunks)
    index_chunks(store, "building")
    return with_chunk(stored).select("fid", "bbox.*", "chunk")


def layer_window_read(
    spark: SparkSession, data_dir: str, window: MapWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Store the area layers, then read only the features that intersect the map window."""
    store = Store.scratch(spark)

    def store_and_read(name: str) -> DataFrame:
        store.replace(name, *tables.read_valid_features(spark, data_dir, name), FID)
        index_chunks(store, name)
        return read_window(store, name, window).select(
            lit(name).alias("layer"),
            "fid",
            "name",
            window.covers().alias("inside"),
            *measure_columns("area"),
        )

    return reduce(
        DataFrame.unionByName, parallel_map(spark, store_and_read, AREA_LAYERS)
    )


def duplicate_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate areas (reloaded or redigitized) and the canonical feature for each."""
    areas = filter_valid(tables.read_layers(spark, data_dir, AREA_LAYERS))
    return find_duplicate_areas(areas, within=["layer"])


def map_sheet_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export area layers as EWKT in 10 km map sheets, then reload and measure the clipped parts."""
    areas = filter_valid(tables.read_layers(spark, data_dir, AREA_LAYERS))
    exported = export_sheets(
        areas.select("layer", "fid", "name", "geom"), Store.scratch(spark)
    )
    return load_ewkt(exported).select(
        "layer", "fid", "sheet_x", "sheet_y", "name", *measure_columns("area")
    )
