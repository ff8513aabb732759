"""Import raw OSM elements into projected feature layers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    arrays_overlap,
    col,
    explode,
    isnotnull,
    lit,
    size,
    struct,
    when,
)

from cartomill.execution import parallel_map, materialize, evaluate_once, run_parallel
from cartomill.functions import geometry as geo
from cartomill.functions.projection import project_to_utm
from cartomill.operators.elements import (
    Elements,
    member_way_ids,
    filter_multipolygons,
    build_relation_areas,
    way_area,
    build_way_lines,
)
from cartomill.operators.numbering import number_rows
from cartomill.operators.validation import require_geometry
from cartomill.plans.layer_rules import ALL_RULES, LayerRule
from cartomill.sources.extracts import read_extracts
from cartomill.sources.store import FID, Store
from cartomill.sources.tables import MAP_SRID

REJECTED_ELEMENTS = "quarantine/elements"
REJECT_KEY = ["layer", "element_type", "id"]
DAMAGED_FILES = "quarantine/files"


def import_layers(
    elements: Elements,
    store: Store,
    srid: int = MAP_SRID,
    rules: Sequence[LayerRule] = ALL_RULES,
    labels: Mapping | None = None,
) -> None:
    """Overwrite one table per rule and the quarantine table of elements that fail to assemble."""
    features = number_rows(
        derive_features(elements, srid, rules).withColumn(
            "destination", when(col("reason").isNull(), col("layer")).otherwise("")
        ),
        series="destination",
    )
    write_tasks = (
        partial(
            store.replace, rule.name, as_layer(features, rule, srid), FID, labels=labels
        )
        for rule in rules
        if not store.is_current(rule.name, labels)
    )
    run_parallel(
        store.spark, partial(store_rejects, features, store, labels), *write_tasks
    )


def import_extracts(
    extract_dir: str, store: Store, srid: int = MAP_SRID, labels: Mapping | None = None
) -> None:
    """Import a directory of PBF and XML files as one dataset."""
    import_layers(
        Elements.from_rows(scan_extracts(extract_dir, store)),
        store,
        srid,
        labels=labels,
    )


def scan_extracts(extract_dir: str, store: Store) -> DataFrame:
    """Read elements from a directory of extracts, recording corrupt files in a quarantine table."""
    extracts = read_extracts(store.spark, extract_dir)
    store.replace(DAMAGED_FILES, extracts.damaged)
    return extracts.elements


def store_rejects(
    features: DataFrame, store: Store, labels: Mapping | None = None
) -> DataFrame:
    """Overwrite the quarantine table with the ``derive_features`` rows that have no geometry."""
    return store.replace(
        REJECTED_ELEMENTS, select_rejects(features), REJECT_KEY, labels=labels
    )


def select_rejects(features: DataFrame) -> DataFrame:
    """Select the key and ``reason`` of the ``derive_features`` rows that have no geometry."""
    return features.filter(col("reason").isNotNull()).select(*REJECT_KEY, "reason")


def as_layer(features: DataFrame, rule: LayerRule, srid: int) -> DataFrame:
    """Select one layer's rows and columns from ``derive_features`` output with fids assigned."""
    layer = features.filter(
        (col("layer") == rule.name) & col("reason").isNull()
    ).select(
        "fid", col("osm_id").alias(rule.id_column), "version", *rule.columns, "geom"
    )
    return require_geometry(layer, [rule.geometry_type], srid)


def keyed_by_osm_id(areas: DataFrame) -> DataFrame:
    """Use an imported area layer's OSM id as ``fid``, so group ids are stable across runs."""
    return areas.select(col("area_id").alias("fid"), "geom")


def read_stored_features(
    store: Store, rules: Sequence[LayerRule] = ALL_RULES
) -> DataFrame:
    """Return the union of the stored layers as ``layer, osm_id, fid, version, geom``."""

    def read_layer(rule: LayerRule) -> DataFrame:
        key_columns = lit(rule.name).alias("layer"), col(rule.id_column).alias("osm_id")
        return store.read(rule.name).select(*key_columns, "fid", "version", "geom")

    return reduce(DataFrame.unionByName, map(read_layer, rules))


def derive_features(
    elements: Elements,
    srid: int = MAP_SRID,
    rules: Sequence[LayerRule] = ALL_RULES,
    only: DataFrame | None = None,
) -> DataFrame:
    """Return one row per element and matching layer, with a geometry or a rejection reason.

    The columns are ``layer, element_type, id, osm_id, version, tags, geom, reason``. ``only``
    limits the result to the given ``element_type, id`` keys; other elements are still used to
    build geometries.

    Tag filters are applied first, and all layers share a single join of ways to nodes.
    """
    kinds = {rule.kind for rule in rules}
    nodes = elements.nodes
    ways = _with_layers(elements.ways, "way", rules, only)
    relations = _with_layers(
        filter_multipolygons(elements.relations), "relation", rules, only
    )
    relations = relations.filter(size("layers") > 0)
    if {"point", "area"} <= kinds:
        # Both are read twice below; materialize them so deduplication runs only once.
        nodes, relations = parallel_map(
            nodes.sparkSession, materialize, [nodes, relations]
        )

    feature_dfs = []
    if "point" in kinds:
        points = _with_layers(nodes, "node", rules, only).filter(size("layers") > 0)
        points = project_to_utm(points, srid).withColumn("geom", geo.point("x", "y"))
        feature_dfs.append(
            _explode_layers(points, "node", _geometry_or_reason("no_position"))
        )
    if "area" in kinds:
        member_ids = relations.select(explode(member_way_ids()).alias("id")).distinct()
        required_ways = ways.join(
            member_ids.withColumn("is_member", lit(True)), "id", "left"
        )
        required_ways = required_ways.filter(col("is_member") | (size("layers") > 0))
        lines = materialize(build_way_lines(required_ways, nodes, srid))
        areas = build_relation_areas(relations, lines)
        feature_dfs += [
            _derive_way_features(lines, rules),
            _explode_layers(areas, "relation", struct("geom", "reason")),
        ]
    elif "line" in kinds:
        lines = build_way_lines(ways.filter(size("layers") > 0), nodes, srid)
        feature_dfs.append(_derive_way_features(lines, rules))
    return reduce(DataFrame.unionByName, feature_dfs)


def _with_layers(
    df: DataFrame, element_type: str, rules: Sequence[LayerRule], only: DataFrame | None
) -> DataFrame:
    """Add a ``layers`` column with the names of the layers that each element matches."""
    layer_names = (
        when(r.condition, r.name) for r in rules if element_type in r.element_types
    )
    layers = array_compact(array(*layer_names, lit(None).cast("string")))
    if only is None:
        return df.withColumn("layers", layers)
    joined_df = df.join(only.filter(col("element_type") == element_type), "id", "left")
    return joined_df.select(
        *df.columns, when(isnotnull("element_type"), layers).alias("layers")
    )


def _derive_way_features(lines: DataFrame, rules: Sequence[LayerRule]) -> DataFrame:
    area_layers = lit([rule.name for rule in rules if rule.kind == "area"]).cast(
        "array<string>"
    )
    line = _geometry_or_reason("too_few_points")
    area = evaluate_once(when(arrays_overlap("layers", area_layers), way_area()))
    shape = when(array_contains(area_layers, col("layer")), col("area")).otherwise(line)
    return _explode_layers(lines.withColumn("area", area), "way", shape)


def _geometry_or_reason(reason: str) -> Column:
    return struct("geom", when(col("geom").isNull(), reason).alias("reason"))


def _explode_layers(df: DataFrame, element_type: str, shape: Column) -> DataFrame:
    osm_id = -col("id") if element_type == "relation" else col("id")
    return (
        df.withColumn("layer", explode("layers"))
        .withColumn("shape", shape)
        .select(
            "layer",
            lit(element_type).alias("element_type"),
            "id",
            osm_id.alias("osm_id"),
            "version",
            "tags",
            "shape.geom",
            "shape.reason",
        )
    )
