"""Queries that detect and resolve conflicts of guideposts and power lines with roads."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, hypot, lit

from cartomill.execution import run_parallel
from cartomill.functions import geometry as geo
from cartomill.operators import displacement as steps
from cartomill.operators.displacement import (
    GUIDEPOST_RULE,
    LINE_VERTEX_RULE,
    DisplacementRule,
)
from cartomill.operators.measures import measure_columns
from cartomill.operators.parts import POSITION_COLUMNS
from cartomill.operators.validation import filter_valid
from cartomill.plans import displace
from cartomill.plans.displace import OUTWARD, GuidepostDisplacement
from cartomill.plans.layer_rules import RULES
from cartomill.plans.map_build import build_displaced_buildings
from cartomill.plans.osm_import import import_layers
from cartomill.sources.store import Store
from cartomill.sources.tables import read_elements, read_features, read_valid_features


def move_report(moved: DataFrame) -> DataFrame:
    """Return each point's new position, number of conflicting roads and displacement distance."""
    shift = hypot(col("x") - col("x0"), col("y") - col("y0"))
    return moved.select(
        "fid",
        "n_roads",
        (col("n_roads") > 0).alias("moved"),
        "x",
        "y",
        shift.alias("shift"),
    )


def symbol_footprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the map symbol footprint of each guidepost and road."""
    layer_names = ("guidepost", "highway")
    footprint_dfs = displace.store_footprints(
        *_read_valid_layers(spark, data_dir, *layer_names), Store.scratch(spark)
    )
    guideposts, roads = (
        footprints.select(
            lit(name).alias("layer"), "fid", *measure_columns("area"), "geom"
        )
        for name, footprints in zip(layer_names, footprint_dfs, strict=True)
    )
    return guideposts.union(roads)


def guidepost_road_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conflicting guidepost-road pair with the surrounding part of the road symbol."""
    pairs = steps.pairwise_conflicts(
        *read_valid_features(spark, data_dir, "guidepost", "highway")
    )
    g_fid = col("fid").alias("g_fid")
    return pairs.select(g_fid, "road_fid", "covered", *measure_columns("area"), "geom")


def guidepost_conflict_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the road symbols around each conflicting guidepost, merged per connected component."""
    areas = _create_guidepost_job(spark, data_dir).store_linked_conflict_areas()
    return areas.select(
        "g_fid", "first_road", "fid", "n_roads", *measure_columns("area"), "geom"
    )


def guidepost_displacement_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all displacement vectors for each conflicting guidepost, ranked shortest first."""
    vectors = _create_guidepost_job(spark, data_dir).store_vectors()
    return vectors.select(
        "g_fid", "choice", "x0", "y0", "qx", "qy", "distance", "azimuth", "x1", "y1"
    )


def guidepost_displace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Displace conflicting guideposts across the nearest road symbol edge, storing each step."""
    return _create_guidepost_job(spark, data_dir).store_all().transform(move_report)


def guidepost_displace_outward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Displace conflicting guideposts away from the road, from inside or outside its symbol."""
    return (
        _create_guidepost_job(spark, data_dir, OUTWARD)
        .store_displaced()
        .transform(move_report)
    )


def guidepost_displace_until_clear(
    spark: SparkSession, data_dir: str, max_moves: int = 10
) -> DataFrame:
    """Displace guideposts outward up to ``max_moves`` times and flag unresolved road conflicts."""
    displaced = _create_guidepost_job(spark, data_dir, OUTWARD).store_cleared(max_moves)
    return displaced.select(
        "fid", "roads_before", col("n_moves").alias("rounds"), "resolved", "x", "y"
    )


def guidepost_residual_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each guidepost's conflicts with roads and guideposts, before and after displacement."""
    job = _create_guidepost_job(spark, data_dir)

    def get_conflict_counts(points: DataFrame, suffix: str) -> DataFrame:
        counts = steps.count_conflicts(
            points.select("fid", *POSITION_COLUMNS), job.index, job.rule
        )
        return counts.withColumnsRenamed(
            {"n_roads": f"roads_{suffix}", "n_others": f"posts_{suffix}"}
        )

    before, after = run_parallel(
        spark,
        lambda: get_conflict_counts(job.points, "before"),
        lambda: get_conflict_counts(job.store_displaced(), "after"),
    )
    return (
        before.drop(*POSITION_COLUMNS)
        .join(after, "fid")
        .select(
            "fid",
            "roads_before",
            "posts_before",
            "x",
            "y",
            "roads_after",
            "posts_after",
        )
    )


def joint_symbol_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place all guideposts clear of roads, power lines and each other, keeping displacement small.

    Returns one row per guidepost with its old and new position and its ``status``: ``clear``, or
    ``over_line`` if a conflict-free position would be more than 225 m farther away.
    """
    guideposts, roads, lines = _read_valid_layers(
        spark, data_dir, "guidepost", "highway", "power_line"
    )
    obstacles = [
        (roads, GUIDEPOST_RULE.road_half),
        (lines, LINE_VERTEX_RULE.symbol_radius),
    ]
    placements = displace.place_guideposts(guideposts, obstacles, Store.scratch(spark))
    return placements.drop("geom", "bbox")


def power_line_displace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Displace the power-line vertices that conflict with roads, and rebuild the lines."""
    lines, roads = _read_valid_layers(spark, data_dir, "power_line", "highway")
    displaced = displace.displace_power_lines(lines, roads, Store.scratch(spark)).lines
    return displaced.select(
        "fid",
        *measure_columns("n_points"),
        "n_moved",
        *measure_columns("length"),
        "geom",
    )


def power_vertices_displace_outward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Displace conflicting power-line vertices away from the road, not across; return each move."""
    lines, roads = _read_valid_layers(spark, data_dir, "power_line", "highway")
    rule = replace(LINE_VERTEX_RULE, direction="outward")
    vertices = displace.displace_power_lines(
        lines, roads, Store.scratch(spark), rule
    ).vertices
    return vertices.drop("multi", "part").withColumnRenamed("fid", "lid")


def power_line_stretch_displace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Displace whole power-line sections to more than 20 m from roads, preserving true crossings.

    Returns one row per line with its maximum shift and, before and after, the length in metres near
    roads (``crowded_*``) and the part of that length not due to a true crossing (``conflict_*``).
    A line with no such conflict is ``resolved``.
    """
    lines, roads = read_valid_features(spark, data_dir, "power_line", "highway")
    return displace.displace_power_line_stretches(
        lines, roads, Store.scratch(spark)
    ).select(
        "fid",
        "moved",
        "resolved",
        "max_shift",
        "crowded_before",
        "crowded_after",
        "conflict_before",
        "conflict_after",
        *measure_columns("n_points", "length"),
        "geom",
    )


def osm_power_line_displace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import roads and power lines from raw elements, and displace the lines."""
    store = Store.scratch(spark)
    lines, roads = _import_layers(store, data_dir, "power_lines", "traffic")
    source_df = lines.select(
        "fid", "way_id", "power", geo.length("geom").alias("source_length")
    )
    return (
        displace.displace_power_lines(lines, roads, store)
        .lines.join(source_df, "fid")
        .select(
            "way_id",
            "power",
            *measure_columns("n_points"),
            "n_moved",
            "source_length",
            *measure_columns("length"),
            "geom",
        )
    )


def osm_power_tower_displace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Displace the imported power lines and move each tower with its coincident vertex."""
    store = Store.scratch(spark)
    lines, roads, towers = _import_layers(
        store, data_dir, "power_lines", "traffic", "power_towers"
    )
    vertices = displace.displace_power_lines(lines, roads, store).vertices
    shift = hypot(col("x") - col("x0"), col("y") - col("y0")).alias("shift")
    return displace.move_towers(towers, vertices, store).select(
        "node_id", "power", "x", "y", shift
    )


def building_road_displace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Displace map buildings by up to 30 m to clear road symbols without overlapping each other.

    Returns one row per block on the map: ``kept`` if it had no conflict, otherwise ``moved`` or
    ``stuck``.
    """
    return build_displaced_buildings(data_dir, Store.scratch(spark)).select(
        "block_id",
        col("n_buildings").alias("n_members"),
        "outcome",
        "status",
        "dx",
        "dy",
        "shift",
        "geom",
    )


def _import_layers(store: Store, data_dir: str, *layer_names: str) -> list[DataFrame]:
    import_layers(
        read_elements(store.spark, data_dir),
        store,
        rules=[RULES[name] for name in layer_names],
    )
    return [store.read(name) for name in layer_names]


def _read_valid_layers(
    spark: SparkSession, data_dir: str, *layer_names: str
) -> list[DataFrame]:
    return [filter_valid(read_features(spark, data_dir, name)) for name in layer_names]


def _create_guidepost_job(
    spark: SparkSession, data_dir: str, rule: DisplacementRule = GUIDEPOST_RULE
) -> GuidepostDisplacement:
    guideposts, roads = _read_valid_layers(spark, data_dir, "guidepost", "highway")
    return GuidepostDisplacement(guideposts, roads, Store.scratch(spark), rule)
