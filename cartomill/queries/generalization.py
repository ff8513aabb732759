"""Generalized forests, water and buildings, for one map scale or several."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import suppress
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    lit,
    replace,
    sort_array,
    when,
)

from cartomill.execution import materialize
from cartomill.functions import geometry as geo
from cartomill.operators.buildings import merge_blocks, simplify_blocks
from cartomill.operators.land_cover import GeneralizedAreas
from cartomill.operators.measures import measure_columns
from cartomill.operators.spatial_join import spatial_join
from cartomill.operators.validation import key_violations
from cartomill.plans import generalize
from cartomill.plans.drill import Stopped, FaultInjectingStore
from cartomill.plans.generalize import MAP_BLOCKS, MAP_BUILDINGS, MAP_FOREST
from cartomill.plans.intake import quarantine_invalid
from cartomill.plans.land_cover_map import COVERS, Cover, build_land_cover_map
from cartomill.plans.layer_rules import RULES
from cartomill.plans.map_build import SOURCES, build_map, build_map_from_extracts
from cartomill.plans.osm_import import import_layers
from cartomill.plans.traffic import build_traffic, chain_ways
from cartomill.queries.imports import save_as_files
from cartomill.sources.store import FID, Store
from cartomill.sources.tables import read_elements, read_features, read_valid_features

SCALE_FACTORS = (1, 2, 4)


def forest_generalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generalize the forests and store their polygons; one row per cluster, vanished or not."""
    return _summarize_clusters(
        generalize.build_land_cover(*_read_and_validate(spark, data_dir, "forest"))
    )


def water_generalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generalize lakes, ponds and rivers like forests; one row per cluster, vanished or not."""
    water, store = _read_and_validate(spark, data_dir, "water")
    return _summarize_clusters(generalize.build_land_cover(water, store, "map/water"))


def forest_scale_series(
    spark: SparkSession, data_dir: str, factors: Sequence[int] = SCALE_FACTORS
) -> DataFrame:
    """Generalize the forests for several map scales; one row per factor and cluster."""
    series = generalize.build_land_cover_series(
        *_read_and_validate(spark, data_dir, "forest"), factors
    )
    return reduce(
        DataFrame.unionByName,
        (
            _summarize_clusters(areas).select(lit(factor).alias("factor"), "*")
            for factor, areas in series.items()
        ),
    )


def built_up_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Angular built-up areas for scales too small to show houses; one row per settlement."""
    buildings, store = _read_and_validate(spark, data_dir, "building")
    settlements, polygons = generalize.build_built_up_areas(buildings, store)
    written = polygons.groupBy("settlement_id").agg(
        count("*").cast("int").alias("n_polygons"),
        F.sum(geo.area("geom")).alias("area"),
    )
    return settlements.join(written, "settlement_id", "left").fillna(0)


def landcover_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Water, built-up areas and forests as one layer without overlaps, the former winning ground.

    One row per group, vanished or not, with the area that it ceded and the polygons that it keeps.
    """
    tables, recipes = zip(*COVERS.values(), strict=True)
    covers = list(
        map(Cover, COVERS, read_valid_features(spark, data_dir, *tables), recipes)
    )
    land_cover = build_land_cover_map(covers, Store.scratch(spark))
    return _summarize_clusters(land_cover, ["layer", "group_id"]).drop("n_holes")


def forest_dissolve_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unite the forests of each name, for labelling, and count their members and polygons."""
    (forests,) = read_valid_features(spark, data_dir, "forest")
    polygons = generalize.build_named_areas(
        forests, Store.scratch(spark), "map/named_forest"
    )
    members = forests.groupBy("name").agg(
        F.min("fid").alias("first_fid"), count("*").alias("n_members")
    )
    united = polygons.groupBy("name").agg(
        count("*").alias("n_parts"), F.sum(geo.area("geom")).alias("area")
    )
    return members.join(united, "name")


def building_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge buildings that share any point into blocks, and store them."""
    return generalize.build_blocks(
        *_read_and_validate(spark, data_dir, "building")
    ).select(
        "block_id",
        "fid",
        "n_buildings",
        *measure_columns("n_parts", "n_holes", "area"),
        "geom",
    )


def building_generalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """The blocks that stay on the map: simplified, restored if long and narrow, or as a square."""
    buildings, store = _read_and_validate(spark, data_dir, "building")
    kept = generalize.build_buildings(generalize.build_blocks(buildings, store), store)
    return kept.select(
        "block_id", "block_area", "outcome", *measure_columns("n_parts", "area"), "geom"
    )


def building_scale_series(
    spark: SparkSession, data_dir: str, factors: Sequence[int] = SCALE_FACTORS
) -> DataFrame:
    """What becomes of each block at several map scales."""
    buildings, store = _read_and_validate(spark, data_dir, "building")
    blocks = generalize.build_blocks(buildings, store)
    sizes = blocks.select("block_id", geo.area("geom").alias("block_area"))
    return reduce(
        DataFrame.unionByName,
        (
            _with_outcome(sizes, kept).select(lit(factor).alias("factor"), "*")
            for factor, kept in generalize.build_building_series(
                blocks, store, factors
            ).items()
        ),
    )


def building_narrow_gaps(
    spark: SparkSession, data_dir: str, narrow: float = 6.0
) -> DataFrame:
    """Pairs of generalized blocks that are too close to be told apart on the map, and their gap."""
    blocks = simplify_blocks(
        merge_blocks(*read_valid_features(spark, data_dir, "building"))
    )
    symbols = materialize(blocks.select("block_id", "geom"))
    pairs = spatial_join(
        symbols.toDF("block_a", "a"), symbols.toDF("block_b", "b"), ("a", "b"), narrow
    )
    return pairs.filter(col("block_a") < col("block_b")).select(
        "block_a", "block_b", geo.distance("a", "b").alias("gap")
    )


def building_review_sample(
    spark: SparkSession, data_dir: str, seed: int = 0, size: int = 25
) -> DataFrame:
    """A fair, repeatable sample of the blocks of each outcome, exported as text for checking."""
    blocks = merge_blocks(*read_valid_features(spark, data_dir, "building"))
    sample = generalize.sample_for_review(blocks, Store.scratch(spark), size, seed)
    return sample.groupBy("outcome", "n_blocks").agg(
        count("*").cast("int").alias("n_sampled"),
        sort_array(collect_list("block_id")).alias("block_ids"),
    )


def map_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the map from raw elements; one row per forest cluster and per building block."""
    store = Store.scratch(spark)
    build_map(data_dir, store)
    return _summarize_map_groups(store)


def osm_file_map_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the map straight from PBF and XML extracts; the rows are those of ``map_build``."""
    store = Store.scratch(spark)
    build_map_from_extracts(
        save_as_files(read_features(spark, data_dir, "osm_files")), store
    )
    return _summarize_map_groups(store)


def traffic_generalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import roads and railways, join ways of one class into chains, and simplify those."""
    store = Store.scratch(spark)
    import_layers(read_elements(spark, data_dir), store, rules=[RULES["traffic"]])
    return build_traffic(store.read("traffic"), store).select(
        "chain_id",
        "highway",
        "railway",
        "n_ways",
        "source_length",
        *measure_columns("n_points", "length"),
        "geom",
    )


def traffic_chainage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each imported way lies along its chain, to carry its tags over to the joined line."""
    store = Store.scratch(spark)
    import_layers(read_elements(spark, data_dir), store, rules=[RULES["traffic"]])
    return chain_ways(store.read("traffic")).select(
        "way_id",
        "chain_id",
        "rank",
        "reversed",
        col("metres_before").alias("from_metre"),
        (col("metres_before") + geo.length("geom")).alias("to_metre"),
    )


def _summarize_map_groups(store: Store) -> DataFrame:
    forests = _summarize_clusters(generalize.read_land_cover(store, MAP_FOREST)).select(
        lit("forest").alias("layer"),
        col("cluster_id").alias("group_id"),
        "n_members",
        "source_area",
        lit(None).cast("string").alias("outcome"),
        "area",
        "geom",
    )
    blocks = store.read(MAP_BLOCKS).select("block_id", "n_buildings", "source_area")
    return forests.union(
        _with_outcome(blocks, store.read(MAP_BUILDINGS)).select(lit("building"), "*")
    )


def map_build_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a map build while it writes the blocks, start it again, and report on every table."""
    store = Store.scratch(spark)
    with suppress(Stopped):
        build_map(data_dir, FaultInjectingStore(spark, store.folder, MAP_BLOCKS))
    at_stop = {name: store.commit_of(name) for name in (*RULES, *SOURCES)}
    build_map(data_dir, store)

    reused = [store.commit_of(name) == commit for name, commit in at_stop.items()]
    tables = spark.createDataFrame(pa.table({"name": list(at_stop), "reused": reused}))
    keys = reduce(
        DataFrame.unionByName,
        (store.read(name).select(lit(name).alias("name"), *FID) for name in at_stop),
    )
    inputs = reduce(
        DataFrame.unionByName,
        (
            store.read(source).select(lit(name).alias("name"))
            for name, source in SOURCES.items()
        ),
    )
    bad_keys = key_violations(keys, keys.columns)
    return (
        tables.join(
            inputs.groupBy("name").agg(count("*").alias("n_inputs")), "name", "left"
        )
        .join(keys.groupBy("name").agg(count("*").alias("n_rows")), "name", "left")
        .join(
            bad_keys.groupBy("name").agg(F.sum("n_rows").alias("n_bad_keys")),
            "name",
            "left",
        )
        .fillna(0)
        .withColumn("n_inputs", when(col("name").isin(*SOURCES), col("n_inputs")))
        .select(
            replace("name", lit("/"), lit("_")).alias("table_name"),
            "reused",
            "n_inputs",
            "n_rows",
            "n_bad_keys",
        )
    )


def _read_and_validate(
    spark: SparkSession, data_dir: str, name: str
) -> tuple[DataFrame, Store]:
    store = Store.scratch(spark)
    return quarantine_invalid(read_features(spark, data_dir, name), store, name), store


def _summarize_clusters(
    areas: GeneralizedAreas, key: Sequence[str] = ("cluster_id",)
) -> DataFrame:
    shapes = areas.polygons.groupBy(*key).agg(
        geo.collect(sort_array(collect_list("geom"))).alias("geom")
    )
    return (
        areas.clusters.join(shapes, list(key), "left")
        .select(
            *areas.clusters.columns,
            *measure_columns("n_parts", "n_holes", "area"),
            "geom",
        )
        .withColumnRenamed("n_parts", "n_polygons")
    )


def _with_outcome(blocks: DataFrame, kept: DataFrame) -> DataFrame:
    outcome = coalesce("outcome", lit("dropped")).alias("outcome")
    return blocks.join(
        kept.select("block_id", "outcome", "geom"), "block_id", "left"
    ).select(*blocks.columns, outcome, *measure_columns("area"), "geom")
