import random
from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from pytest import approx

from cartomill import settings, srid_of
from cartomill.operators.cluster import cluster, density_clusters
from cartomill.operators.components import connected_components
from cartomill.operators.dissolve import dissolve, merge_adjacent
from cartomill.operators.numbering import number_rows
from tests import planar
from tests.planar import Shape, corners, polygon, rectangle
from tests.samples import LOW_LIMIT_SETTINGS, make_edge_case_shapes


def to_cluster_labels(clusters):
    return sorted(
        (member, label) for label, members in clusters.items() for member in members
    )


@pytest.mark.parametrize("local_edges", [40, 10_000])
def test_connected_components_of_long_chain_star_and_pairs(
    table, configure, local_edges
):
    configure({settings.LOCAL_GRAPH_EDGES: local_edges})
    nodes = random.Random(1).sample(range(-(10**12), 10**12), 900)
    edges = [*pairwise(nodes[:500]), *((nodes[500], leaf) for leaf in nodes[500:800])]
    edges += list(zip(nodes[800::2], nodes[801::2], strict=True)) * 2
    actual = connected_components(table("src bigint, dst bigint", edges)).collect()
    assert sorted(map(tuple, actual)) == to_cluster_labels(
        planar.components(nodes, edges)
    )


@pytest.mark.parametrize(
    ("gap", "limits"),
    [(0, {}), (9, {settings.CLUSTER_CELL_SIZE: 50}), (3, LOW_LIMIT_SETTINGS)],
)
def test_clusters_match_brute_force(layer, configure, gap, limits):
    configure(limits)
    shapes = make_edge_case_shapes(3)
    clustered_df = cluster(layer(shapes), gap)
    actual = sorted((row.fid, row.cluster_id) for row in clustered_df.collect())
    assert actual == to_cluster_labels(planar.clusters(shapes, gap))
    assert srid_of(clustered_df) == 32633


def test_clusters_respect_grouping_key(table):
    rows = [
        (fid, name, rectangle(fid, 0, 2, 2))
        for fid, name in enumerate(["a", None, "a", None, "b"])
    ]
    clustered_df = cluster(
        table("fid bigint, name string, geom binary", rows), within=["name"]
    )
    assert [row.cluster_id for row in sorted(clustered_df.collect())] == [0, 1, 0, 1, 4]


def test_merge_adjacent_handles_empty_layer(layer):
    assert merge_adjacent(layer({})).collect() == []


def test_merges_touching_shapes_but_not_across_gaps_or_holes(layer):
    shapes = {
        1: rectangle(0, 0, 5, 5),
        2: rectangle(5, 0, 5, 5),
        3: rectangle(10, 5, 5, 5),
    }
    shapes |= {4: rectangle(15 + 1e-9, 5, 5, 5), 6: rectangle(110, 10, 2, 2)}
    shapes |= {5: polygon(corners(100, 0, 30, 30), corners(105, 5, 20, 20))}
    blocks = merge_adjacent(layer(shapes)).collect()
    assert {row.cluster_id: len(Shape.read(row.geom).parts) for row in blocks} == {
        1: 2,
        4: 1,
        5: 1,
        6: 1,
    }


@pytest.mark.parametrize("limits", [{settings.UNION_FAN_IN: 8}, LOW_LIMIT_SETTINGS])
def test_dissolve_unions_large_group_hierarchically(table, configure, limits):
    configure(limits)
    groups = {
        "terrace": [rectangle(8 * i, i % 3, 10, 10) for i in range(90)],
        None: [rectangle(0, 0, 3, 3)] * 20,
        "lone": [rectangle(0, 0, 2, 2)],
    }
    rows = [(name, 1, shape) for name, shapes in groups.items() for shape in shapes]
    dissolved = dissolve(
        table("name string, n bigint, geom binary", rows), ["name"], {"n": F.sum}
    ).collect()
    assert len(dissolved) == 3
    assert {row.name: (row.n, Shape.read(row.geom).area) for row in dissolved} == {
        name: (len(shapes), approx(planar.covered_area(shapes)))
        for name, shapes in groups.items()
    }


def test_border_shape_does_not_merge_density_clusters(layer):
    x_coords = [0] * 3 + [10, 20, 30] + [40] * 3 + [99]
    shapes_df = layer({fid: rectangle(x, 0, 1, 1) for fid, x in enumerate(x_coords)})
    assert [row[1:] for row in sorted(density_clusters(shapes_df, 9, 5).collect())] == [
        *[(4, "border", 3)] * 3,
        (5, "core", 3),
        (3, "border", 3),
        (5, "core", 5),
        *[(4, "border", 5)] * 3,
        (1, "noise", None),
    ]


def test_row_numbers_are_consecutive(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    df = spark.range(0, 1000, 1, 7).selectExpr("id", "string(id % 3) AS lane")
    assert sorted(row.fid for row in number_rows(df.filter("id >= 300")).collect()) == [
        *range(1, 701)
    ]
    ordered = number_rows(df.repartition(5), order_by=["id"], series="lane").collect()
    assert len(ordered) == 1000 and all(row.fid == row.id // 3 + 1 for row in ordered)
    assert number_rows(df.limit(0)).collect() == []
