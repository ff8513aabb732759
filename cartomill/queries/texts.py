"""Queries that parse and validate EWKT geometries and compare generalization variants."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cartomill.functions import geometry as geo
from cartomill.operators import simplify
from cartomill.operators.measures import measure_columns
from cartomill.plans import intake
from cartomill.sources.ewkt import filter_accepted_shapes, check_ewkt
from cartomill.sources.store import Store
from cartomill.sources.tables import read_features


def ewkt_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse EWKT records into SRID, type and geometry. Unparseable records get only a status."""
    ewkt_records = read_features(spark, data_dir, "shape_texts")
    parsed, unparseable = intake.load_texts(ewkt_records, Store.scratch(spark))
    return parsed.select(
        "shape_id",
        lit("ok").alias("status"),
        "srid",
        geo.type_name("geom").alias("geometry_type"),
        geo.n_points("geom").alias("n_points"),
        "geom",
    ).unionByName(unparseable.select("shape_id", "status"), allowMissingColumns=True)


def geometry_type_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each EWKT record for an area layer, returning ``ok`` or the first failure reason."""
    ewkt_records = read_features(spark, data_dir, "shape_texts")
    accepted, rejected = intake.check_texts(ewkt_records, Store.scratch(spark))
    accepted_results = accepted.select("shape_id", lit("ok").alias("verdict"))
    return accepted_results.union(rejected.select("shape_id", "verdict"))


def forest_text_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generalize each EWKT forest in nine ways, with area and vertex count before and after."""
    return _compute_variants(spark, data_dir, "forest", simplify.land_cover_variants())


def building_text_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generalize each EWKT building in nine ways, with area and vertex count before and after."""
    return _compute_variants(spark, data_dir, "building", simplify.building_variants())


def _compute_variants(
    spark: SparkSession, data_dir: str, kind: str, variant_exprs: Mapping[str, Column]
) -> DataFrame:
    ewkt_records = read_features(spark, data_dir, "shape_texts").filter(
        col("kind") == kind
    )
    return simplify.variants(
        filter_accepted_shapes(check_ewkt(ewkt_records)), variant_exprs
    ).select(
        "shape_id",
        "variant",
        "source_area",
        "source_points",
        *measure_columns("area", "n_points"),
        "geom",
    )
