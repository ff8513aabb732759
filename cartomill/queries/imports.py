"""Queries that import raw OSM elements and extract files into feature layers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    explode,
    map_entries,
    regexp_extract,
    sort_array,
    transform,
)

from cartomill.execution import materialize, evaluate_once, create_scratch_dir
from cartomill.functions import geometry as geo
from cartomill.functions.projection import project_to_utm
from cartomill.operators import elements as assembly
from cartomill.operators.measures import line_bearings, measure_columns
from cartomill.operators.parts import with_position
from cartomill.plans import osm_import
from cartomill.plans.intake import quarantine_table_name
from cartomill.plans.layer_rules import RULES
from cartomill.sources.extracts import read_extracts, save_extracts
from cartomill.sources.osm_source import read_osm
from cartomill.sources.store import Store
from cartomill.sources.tables import MAP_SRID, read_elements, read_features


def osm_import_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the element tables into the eight layers, and measure every stored feature."""
    store = Store.scratch(spark)
    osm_import.import_layers(read_elements(spark, data_dir), store)
    features = osm_import.read_stored_features(store)
    return features.select("layer", "osm_id", "fid", *measure_columns("length", "area"))


def osm_file_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import all readable PBF and XML extracts into the eight layers as a single dataset."""
    store = Store.scratch(spark)
    osm_import.import_extracts(
        save_as_files(read_features(spark, data_dir, "osm_files")), store
    )
    features = osm_import.read_stored_features(store)
    return features.select(
        "layer", "osm_id", "version", *measure_columns("length", "area")
    )


def osm_file_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the address layer directly from readable extracts, decoding only nodes."""
    store = Store.scratch(spark)
    rule = RULES["address"]
    extract_dir = save_as_files(read_features(spark, data_dir, "osm_files"))
    osm_import.import_layers(read_osm(spark, extract_dir), store, rules=[rule])
    return with_position(store.read(rule.name)).select(
        "node_id", *rule.attributes, "x", "y"
    )


def osm_pbf_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all elements from the PBF extracts, skipping corrupt files."""
    return _scan(spark, data_dir, "pbf")


def osm_xml_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all elements from the XML extracts, skipping malformed files."""
    return _scan(spark, data_dir, "xml")


def osm_damaged_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the corrupt extracts an import would skip and why, so they can be downloaded again."""
    files = read_features(spark, data_dir, "osm_files")
    corrupt_files = read_extracts(spark, save_as_files(files)).damaged.select(
        _file_id(), "reason"
    )
    return files.join(corrupt_files, "file_id").select(
        "file_id", "file_name", "file_format", "reason"
    )


def osm_node_projection(
    spark: SparkSession, data_dir: str, srid: int = MAP_SRID
) -> DataFrame:
    """Project all nodes to the given UTM zone, with coordinates in metres."""
    return project_to_utm(read_elements(spark, data_dir).nodes, srid).select(
        "id", "x", "y"
    )


def osm_way_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a projected line for each way with at least two distinct consecutive positions."""
    nodes, ways, _ = read_elements(spark, data_dir)
    return (
        assembly.build_way_lines(ways.select("id", "refs"), nodes, MAP_SRID)
        .filter(col("geom").isNotNull())
        .transform(line_bearings)
        .withColumnRenamed("id", "way_id")
        .select(
            "way_id",
            *measure_columns("n_points"),
            "n_missing",
            *measure_columns("length"),
            "x0",
            "y0",
            "x1",
            "y1",
            "geom",
        )
    )


def osm_way_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a projected polygon for each complete, closed way without self-intersections."""
    nodes, ways, _ = read_elements(spark, data_dir)
    return (
        assembly.build_way_lines(
            ways.select("id", "refs").filter(assembly.is_closed()), nodes, MAP_SRID
        )
        .withColumn("shape", evaluate_once(assembly.way_area()))
        .filter(col("shape.reason").isNull())
        .select(
            col("id").alias("way_id"),
            (geo.n_points("geom") - 1).alias("n_segments"),
            geo.area("shape.geom").alias("area"),
            geo.length("geom").alias("perimeter"),
            "shape.geom",
        )
    )


def osm_relation_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble multipolygon relations into areas, quarantining failures with a reason."""
    nodes, ways, relations = read_elements(spark, data_dir)
    relations = assembly.filter_multipolygons(relations).select("id", "members")
    member_ids = relations.select(explode(assembly.member_way_ids()).alias("id"))
    member_lines = assembly.build_way_lines(
        ways.select("id", "refs").join(member_ids, "id", "left_semi"), nodes, MAP_SRID
    )
    areas = materialize(assembly.build_relation_areas(relations, member_lines))
    Store.scratch(spark).replace(
        quarantine_table_name("relations"),
        areas.filter(col("reason").isNotNull()).select("id", "reason"),
    )
    return areas.filter(col("reason").isNull()).select(
        col("id").alias("relation_id"),
        "n_ways",
        *measure_columns("n_parts", "n_holes", "area"),
        "geom",
    )


def osm_import_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return elements that match a layer rule but fail geometry assembly, with the reason."""
    features = osm_import.derive_features(read_elements(spark, data_dir))
    return osm_import.store_rejects(features, Store.scratch(spark))


def import_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import areas tagged ``landuse=forest`` or ``natural=wood``."""
    return _import_layer(spark, data_dir, "forest")


def import_water(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import areas tagged ``natural=water`` or ``waterway=riverbank``."""
    return _import_layer(spark, data_dir, "water")


def import_building(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import areas with any ``building`` tag, including their names and house numbers."""
    return _import_layer(spark, data_dir, "building")


def import_waterway(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import streams, rivers, canals, drains and ditches."""
    return _import_layer(spark, data_dir, "waterway")


def import_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import roads and railways with eleven string attributes."""
    return _import_layer(spark, data_dir, "traffic")


def import_power_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import ways with any ``power`` tag as lines, even if they are closed."""
    return _import_layer(spark, data_dir, "power_lines")


def import_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import nodes that have a house number or a street."""
    return _import_layer(spark, data_dir, "address")


def import_power_towers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import nodes with any ``power`` tag."""
    return _import_layer(spark, data_dir, "power_towers")


def _import_layer(spark: SparkSession, data_dir: str, layer_name: str) -> DataFrame:
    store = Store.scratch(spark)
    rule = RULES[layer_name]
    osm_import.import_layers(read_elements(spark, data_dir), store, rules=[rule])
    layer = store.read(layer_name)
    columns = (rule.id_column, *rule.attributes)
    if rule.kind == "point":
        return with_position(layer).select(*columns, "x", "y")
    measures = (
        ("n_points", "length")
        if rule.kind == "line"
        else ("n_parts", "n_holes", "area")
    )
    return layer.select(*columns, *measure_columns(*measures))


def save_as_files(files: DataFrame) -> str:
    """Write each extract as ``<file_id>.<file_format>`` and return the output directory."""
    extract_dir = create_scratch_dir(files.sparkSession, "extracts")
    save_extracts(
        files.withColumn("name", concat_ws(".", "file_id", "file_format")), extract_dir
    )
    return extract_dir


def _file_id() -> Column:
    return regexp_extract("path", r"([^/]+)\.\w+$", 1).cast("long").alias("file_id")


def _scan(spark: SparkSession, data_dir: str, file_format: str) -> DataFrame:
    files = read_features(spark, data_dir, "osm_files").filter(
        col("file_format") == file_format
    )
    tags = transform(
        map_entries("tags"), lambda tag: concat_ws("=", tag.key, tag.value)
    )
    return osm_import.scan_extracts(save_as_files(files), Store.scratch(spark)).select(
        _file_id(),
        "element_type",
        "id",
        "version",
        "lon",
        "lat",
        "refs",
        transform("members", lambda m: concat_ws("/", m.type, m.ref, m.role)).alias(
            "members"
        ),
        sort_array(tags).alias("tags"),
    )
