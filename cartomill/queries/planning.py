"""Statistics and models for choosing rules and thresholds before building a map."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cartomill.models.shapes import ROAD_CLASS, SHAPE_KIND
from cartomill.operators import profiles
from cartomill.operators.elements import ELEMENT_TYPES, get_latest_versions
from cartomill.operators.measures import compute_area_percentiles
from cartomill.operators.validation import filter_valid
from cartomill.sources import tables
from cartomill.sources.ewkt import filter_accepted_shapes, check_ewkt
from cartomill.sources.store import Store
from cartomill.sources.tables import AREA_LAYERS, ELEMENT_TABLES


def area_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute area percentiles per layer, for choosing minimum areas at a map scale."""
    areas = filter_valid(tables.read_layers(spark, data_dir, AREA_LAYERS))
    percentiles = compute_area_percentiles(areas, "layer", (1, 5, 25, 50, 75, 95, 99))
    return percentiles.select("layer", "percentile", "n_features", "area")


def osm_tag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the usage of each tag key, for choosing import rules and columns."""
    elements = reduce(
        DataFrame.unionByName,
        (
            get_latest_versions(tables.read_table(spark, data_dir, table_name)).select(
                lit(element_type).alias("element_type"), "uid", "tags"
            )
            for element_type, table_name in zip(
                ELEMENT_TYPES, ELEMENT_TABLES, strict=True
            )
        ),
    )
    return profiles.tag_profile(elements)


def conflict_rate_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fraction of guideposts colliding with roads for nine pairs of symbol sizes."""
    layers = (
        filter_valid(tables.read_features(spark, data_dir, name))
        for name in ("guidepost", "highway")
    )
    rates = profiles.compute_conflict_rates(
        *layers, symbol_halves=(10, 25, 50), road_halves=(5, 10, 20)
    )
    return rates.withColumnRenamed("n_points", "n_guideposts")


def generalization_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the buildings, vertices and area retained by generalization per 1 km grid cell."""
    return profiles.compute_building_losses(
        *tables.read_valid_features(spark, data_dir, "building")
    )


def shape_recipe_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on labelled EWKT geometries and classify each geometry as a building or a forest."""
    shapes = filter_accepted_shapes(
        check_ewkt(tables.read_features(spark, data_dir, "shape_texts"))
    )
    return SHAPE_KIND.train(shapes, Store.scratch(spark)).select(
        "shape_id",
        "kind",
        "split",
        "predicted",
        col("probabilities")["building"].alias("p_building"),
    )


def road_class_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the geometry of labelled roads and predict each road's most likely class."""
    roads = filter_valid(tables.read_features(spark, data_dir, "highway"))
    return ROAD_CLASS.train(roads, Store.scratch(spark)).drop("probabilities")
