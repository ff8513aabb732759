"""Tests for physical plan properties that results on small datasets cannot reveal."""

import pytest
from pyspark.sql.functions import col, count, lit, when

from cartomill import settings
from cartomill.execution import materialize
from cartomill.operators.buildings import simplify_blocks
from cartomill.operators.cluster import with_group_totals
from cartomill.operators.displacement import apply_vectors
from cartomill.operators.elements import (
    get_latest_nodes,
    get_latest_versions,
    build_way_lines,
)
from cartomill.operators.layout import MapWindow, filter_by_window
from cartomill.queries import imports, neighbours, shapes
from cartomill.sources.tables import read_elements
from tests.planar import rectangle


@pytest.fixture
def plan_of(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": 1000})

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def test_spatial_join_is_planned_as_equi_join(spark, data, plan_of):
    plan = plan_of(neighbours.building_contacts(spark, data.folder))
    assert "SortMergeJoin [_cell" in plan
    assert not any(
        keyword in plan
        for keyword in ("Cartesian", "NestedLoop", "Python", "SinglePartition")
    )


def test_expensive_functions_run_once_per_row(spark, data, layer, store, plan_of):
    blocks = store.replace("blocks", layer({1: rectangle(0, 0, 9, 9)}))
    assert (
        plan_of(simplify_blocks(blocks).filter("outcome != 'dropped'")).count(
            "geo_offset"
        )
        == 1
    )
    assert (
        plan_of(shapes.building_orientations(spark, data.folder)).count("geo_defect")
        == 1
    )


def test_window_filter_is_pushed_down_to_scan(layer, store, plan_of):
    houses = store.replace("houses", layer({1: rectangle(0, 0, 9, 9)}))
    assert "LessThanOrEqual(bbox.xmin,7.0)" in plan_of(
        filter_by_window(houses, MapWindow(0, 0, 7, 7))
    )


def test_node_projection_prunes_tags_column(spark, data, plan_of):
    plan = plan_of(imports.osm_node_projection(spark, data.folder))
    assert "ReadSchema: struct<id:bigint,lon:double,lat:double,version:int>" in plan


def test_tags_are_shuffled_only_for_tagged_nodes(spark, data, plan_of):
    plan_lines = plan_of(read_elements(spark, data.folder).nodes).splitlines()
    scans = [line for line in plan_lines if "FileScan" in line]
    assert ["tags:map" in line for line in scans] == [False, True]
    assert "size(tags" in scans[1]


def test_latest_node_version_does_not_inherit_removed_tags(table):
    versions = [
        (1, 1, 15.0, 51.0, {"addr:street": "Made-up Lane"}),
        (1, 2, 15.0, 52.0, {}),
    ]
    nodes = table(
        "id bigint, version int, lon double, lat double, tags map<string,string>",
        versions,
    )
    assert get_latest_nodes(nodes).collect() == versions[1:]


@pytest.fixture
def tiny_skew_limits(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )


def test_apply_vectors_splits_partition_skewed_by_shared_position(
    spark, tiny_skew_limits, plan_of
):
    x = when(col("id") % 3 == 0, col("id")).otherwise(0).cast("double")
    points = spark.range(0, 9000, 1, 8).select("id", x.alias("x"), x.alias("y"))
    ones = dict.fromkeys(["n_roads", "choice", "x1", "y1"], lit(1))
    displaced = apply_vectors(
        points, materialize(points.drop("id").distinct().withColumns(ones))
    )
    assert len(displaced.collect()) == 9000
    assert "skew=true" in plan_of(displaced)


def test_group_totals_split_skewed_partition(
    spark, tiny_skew_limits, configure, plan_of
):
    configure({settings.BROADCAST_ROWS: 0})
    df = spark.range(0, 9000, 1, 8).withColumn(
        "group", when(col("id") % 3 == 0, col("id")).otherwise(0)
    )
    totals_df = with_group_totals(df, "group", n=count("*"))
    assert len(totals_df.collect()) == 9000
    assert "skew=true" in plan_of(totals_df)


def test_build_way_lines_splits_partition_skewed_by_shared_node(
    spark, tiny_skew_limits, plan_of
):
    nodes = spark.range(9000).selectExpr(
        "id", "1 AS version", "15D AS lon", "id / 1e3 AS lat"
    )
    ways = spark.range(1, 9000, 1, 8).selectExpr("id", "array(id, 0L, 0L) AS refs")
    lines = build_way_lines(ways, get_latest_versions(nodes), 32633)
    assert len(lines.collect()) == 8999
    assert "skew=true" in plan_of(lines)
