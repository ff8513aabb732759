"""Spatial join and clustering queries based on intersection, containment and proximity."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    explode,
    isnotnull,
    lit,
    sort_array,
    struct,
)

from cartomill.execution import parallel_map, materialize
from cartomill.functions import geometry as geo
from cartomill.operators import overlay
from cartomill.operators.cluster import cluster, density_clusters, with_group_totals
from cartomill.operators.displacement import LINE_VERTEX_RULE
from cartomill.operators.parts import with_position
from cartomill.operators.range_counts import box_around, count_in_boxes
from cartomill.operators.validation import filter_valid
from cartomill.plans.layer_rules import RULES
from cartomill.plans.osm_import import import_layers
from cartomill.sources.store import Store
from cartomill.sources.tables import read_elements, read_features, read_valid_features


def building_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pairs of buildings that overlap, share a wall or touch at a point."""
    return overlay.find_intersecting_areas(
        *read_valid_features(spark, data_dir, "building")
    )


def forest_water_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intersections of forest and water features that touch or overlap."""
    return overlay.overlaps(
        *read_valid_features(spark, data_dir, "forest", "water")
    ).select(
        col("left_fid").alias("forest_fid"),
        col("right_fid").alias("water_fid"),
        "area",
        col("right_share").alias("water_share"),
        "geom",
    )


def power_line_road_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the roads each power line intersects, and count its vertices near each road."""
    lines, roads = read_valid_features(spark, data_dir, "power_line", "highway")
    return (
        overlay.find_crossings(lines, roads, LINE_VERTEX_RULE.conflict_distance)
        .withColumnsRenamed({"left_fid": "line_fid", "right_fid": "road_fid"})
        .select("line_fid", "road_fid", "highway", "n_near_vertices")
    )


def building_forest_edge(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each building inside a forest, find the nearest point on the forest's exterior ring."""
    buildings, forests = (
        filter_valid(read_features(spark, data_dir, name))
        for name in ("building", "forest")
    )
    return overlay.shortest_ways_out(buildings, forests).withColumnsRenamed(
        {"left_fid": "building_fid", "right_fid": "forest_fid"}
    )


def address_building_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each imported address to the buildings that cover it and compare house numbers."""
    store = Store.scratch(spark)
    import_layers(
        read_elements(spark, data_dir),
        store,
        rules=[RULES["address"], RULES["building"]],
    )
    buildings = store.read("building").select(
        struct("area_id", "house_number").alias("building"), "geom"
    )
    return overlay.with_covering_areas(
        store.read("address"), buildings, "building"
    ).select(
        "node_id",
        col("n_areas").alias("n_buildings"),
        "building.area_id",
        (col("house_number") == col("building.house_number")).alias("same_number"),
    )


def address_nearest_road(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each imported address's nearest road and the closest point on it, at any distance.

    Distances within 1 mm of the minimum count as ties, which are broken by the smallest way id.
    """
    store = Store.scratch(spark)
    import_layers(
        read_elements(spark, data_dir),
        store,
        rules=[RULES["address"], RULES["traffic"]],
    )
    roads = (
        store.read("traffic")
        .filter(isnotnull("highway"))
        .withColumn("fid", col("way_id"))
    )
    return (
        overlay.with_nearest_line(store.read("address"), roads, tie=0.001)
        .select("node_id", "line_fid", "distance", "qx", "qy")
        .toDF("node_id", "way_id", "distance", "x", "y")
    )


def guidepost_crowding(
    spark: SparkSession, data_dir: str, symbol_sizes: Sequence[int] = (50, 200, 1000)
) -> DataFrame:
    """Count collisions per guidepost at several symbol sizes, for scale-dependent thinning."""
    points = materialize(
        with_position(filter_valid(read_features(spark, data_dir, "guidepost")))
    )
    symbols = points.withColumn("symbol_size", explode(lit(list(symbol_sizes))))
    boxes = symbols.withColumns(box_around(col("x"), col("y"), col("symbol_size")))
    weighted_points = points.withColumn("weight", lit(1).cast("long"))
    counts = count_in_boxes(weighted_points, boxes, ["fid", "symbol_size"])
    return counts.select("fid", "symbol_size", (col("weight") - 1).alias("n_others"))


def block_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the sorted fids, names and house numbers of the buildings in each block."""
    members = cluster(
        *read_valid_features(spark, data_dir, "building"), label="block_id"
    )
    return members.groupBy("block_id").agg(
        sort_array(collect_list("fid")).alias("member_fids"),
        sort_array(collect_set("name")).alias("names"),
        sort_array(collect_set("house_number")).alias("house_numbers"),
    )


def forest_clusters(
    spark: SparkSession, data_dir: str, gaps: Sequence[int] = (0, 20, 50)
) -> DataFrame:
    """Return each forest's cluster id and cluster size for each distance threshold in ``gaps``."""
    (forests,) = read_valid_features(spark, data_dir, "forest")

    def assign_clusters(gap: int) -> DataFrame:
        members = cluster(forests.select("fid", "geom"), gap)
        return members.select(
            "fid", struct(lit(gap).alias("gap"), "cluster_id").alias("cluster")
        )

    assignments = materialize(
        reduce(DataFrame.unionByName, parallel_map(spark, assign_clusters, gaps))
    )
    return with_group_totals(assignments, "cluster", cluster_size=count("*")).select(
        "cluster.gap", "fid", "cluster.cluster_id", "cluster_size"
    )


def building_density_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster buildings by density (five within 15 m), treating scattered houses as noise."""
    buildings = filter_valid(read_features(spark, data_dir, "building"))
    return density_clusters(buildings, gap=15.0, min_members=5)


def road_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each road's connected component, with the component's road count and total length."""
    (roads,) = read_valid_features(spark, data_dir, "highway")
    members = cluster(roads.select("fid", "geom"), label="component_id")
    lengths = materialize(
        members.select("fid", "component_id", geo.length("geom").alias("length"))
    )
    aggregations = {"n_roads": count("*"), "total_length": F.sum("length")}
    components = with_group_totals(lengths, "component_id", **aggregations)
    return components.select("fid", "component_id", *aggregations)
