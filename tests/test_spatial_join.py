import pytest
from pyspark.sql import functions as F

from cartomill import settings
from cartomill.layer import SridMismatchError
from cartomill.operators import overlay
from cartomill.operators.spatial_join import SpatialIndex, spatial_join
from tests import planar
from tests.planar import corners, point, polygon, rectangle
from tests.samples import LOW_LIMIT_SETTINGS, make_edge_case_shapes


@pytest.mark.parametrize(
    ("distance", "limits"),
    [
        (0, {}),
        (16, {settings.JOIN_CELL_SIZE: 100}),
        (4, {settings.CELL_CAPACITY: 12}),
        (0, LOW_LIMIT_SETTINGS),
        (16, LOW_LIMIT_SETTINGS),
    ],
)
def test_returns_each_pair_within_distance_exactly_once(
    layer, configure, distance, limits
):
    configure(limits)
    left = make_edge_case_shapes(1)
    right = make_edge_case_shapes(2)
    pairs = spatial_join(
        layer(left), layer(right).toDF("other", "shape"), ("geom", "shape"), distance
    )
    actual = sorted(map(tuple, pairs.select("fid", "other").collect()))
    assert actual == sorted(planar.pairs_within(left, right, distance))


def test_rows_per_join_key_are_bounded(layer, configure):
    configure(LOW_LIMIT_SETTINGS)
    entries = SpatialIndex.build(layer(make_edge_case_shapes(1)), "geom").entries
    max_rows_per_key = (
        entries.groupBy("_cell", "_slice").count().agg(F.max("count")).first()[0]
    )
    assert max_rows_per_key <= 2 * LOW_LIMIT_SETTINGS[settings.CELL_CAPACITY]


def test_null_and_empty_geometries_never_match(layer):
    shapes = layer({1: None, 2: polygon(), 3: point(1, 1)})
    tagged_shapes = shapes.selectExpr("map('fid', fid) AS tags", "geom AS shape")
    pairs = spatial_join(shapes, tagged_shapes, ("geom", "shape"), 5)
    assert [(row.fid, row.tags) for row in pairs.collect()] == [(3, {"fid": 3})]


@pytest.mark.parametrize("operator", [overlay.overlaps, overlay.shortest_ways_out])
def test_rejects_layers_with_mismatched_srids(layer, operator):
    with pytest.raises(SridMismatchError):
        operator(layer({}, srid=32633), layer({}, srid=32638))


def test_area_covers_boundary_points_but_not_points_in_holes(layer):
    house = polygon(corners(0, 0, 30, 30), corners(10, 10, 10, 10))
    houses = layer({7: house, 5: house, 9: rectangle(30, 0, 9, 9)}).toDF(
        "house", "geom"
    )
    points = layer(
        {1: point(30, 5), 2: point(15, 15), 3: point(10, 15), 4: point(30, 5)}
    )
    rows = overlay.with_covering_areas(points, houses, "house").collect()
    assert {r.fid: (r.n_areas, r.house) for r in rows} == {
        1: (3, 5),
        2: (0, None),
        3: (2, 5),
        4: (3, 5),
    }
