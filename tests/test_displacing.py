import math
import time
from dataclasses import replace

import numpy as np
import pytest
from pytest import approx

from cartomill import settings
from cartomill.layer import SridMismatchError
from cartomill.operators import displacement as steps
from cartomill.operators import relaxation
from cartomill.operators.clearing import clear_roads
from cartomill.operators.displacement import GUIDEPOST_RULE, LINE_VERTEX_RULE
from cartomill.operators.stretches import StretchRule, displace_stretches
from tests import planar
from tests.planar import Shape, line, rectangle
from tests.samples import EAST, NORTH, LOW_LIMIT_SETTINGS

ROAD = line((-2000, 0), (2000, 0))


@pytest.fixture
def points(table):
    return lambda coords: table(
        "fid bigint, x double, y double", [(i, *p) for i, p in enumerate(coords)]
    )


@pytest.mark.parametrize(
    ("rule", "moves"),
    [
        (
            GUIDEPOST_RULE,
            {0: -50, 5: 50, -5: -50, 20: 50, 30: -10, 45: -10, 45.001: 45.001},
        ),
        (LINE_VERTEX_RULE, {0: -40, 4: -32, 10: 40, 14: 48, 20: 60, 21: 21}),
        (
            replace(LINE_VERTEX_RULE, direction="outward"),
            {4: 40, -10: -40, 14: 48, 21: 21},
        ),
    ],
)
def test_displaces_points_near_straight_road(layer, points, rule, moves):
    roads = steps.index_roads(
        layer({1: ROAD.moved(EAST, NORTH)}), rule.conflict_distance
    )
    displaced_df = steps.displace(
        points((EAST, NORTH + offset) for offset in moves), roads, rule
    )
    assert [(r.x, r.y) for r in sorted(displaced_df.collect())] == [
        (EAST, NORTH + y) for y in moves.values()
    ]


def test_conflict_counts_include_coincident_roads_and_guideposts(
    layer, points, configure
):
    configure(LOW_LIMIT_SETTINGS)
    dense_roads = [ROAD.moved(0, -i / 10) for i in range(40)] + [ROAD] * 25
    roads = steps.index_roads(layer(dict(enumerate(dense_roads))), 20)
    points_df = points([(0, 5)] * 30 + [(50, 5), (101, 5)])
    assert {
        (row.n_roads, row.y) for row in steps.displace(points_df, roads).collect()
    } == {(65, 50)}
    counts = sorted(steps.count_conflicts(points_df, roads, GUIDEPOST_RULE).collect())
    assert [(row.n_roads, row.n_others) for row in counts] == [(65, 30)] * 31 + [
        (65, 0)
    ]


def test_conflict_areas_connect_through_neighboring_guidepost(layer, points):
    parallel_roads = {1: line((-500, 40), (500, 40)), 2: line((-500, -40), (500, -40))}
    roads = steps.index_roads(
        layer(parallel_roads | {3: line((100, -40), (100, 40))}), 20
    )

    def get_conflict_areas_at_origin(*neighbors):
        positions_df = points([(0, 0), *neighbors]).drop("fid")
        areas = steps.compute_connected_conflict_areas(
            positions_df, roads, GUIDEPOST_RULE
        ).collect()
        return sorted((row.first_road, row.n_roads) for row in areas if row.x == 0)

    assert get_conflict_areas_at_origin() == [(1, 1), (2, 1)]
    assert get_conflict_areas_at_origin((100, 0)) == [(1, 2)]


def test_line_is_displaced_to_clearance_or_flagged_unresolved(layer):
    lines = layer({0: line((0, 12), (600, 12)), 1: line((0, -15), (600, -15))})
    roads = layer({1: ROAD, 2: ROAD.moved(0, -30)})
    movable, blocked = sorted(
        displace_stretches(lines, roads, StretchRule(clearance=100)).collect()
    )
    assert movable.resolved and movable.max_shift > 88 and movable.crowded_after == 0
    assert (
        not blocked.resolved
        and not blocked.moved
        and blocked.crowded_after == approx(600)
    )


def test_displaces_stretches_and_preserves_true_crossings(layer):
    lines = {
        "beside": line((0, 12), (600, 12)),
        "weaving": line(*((50 * i, 4 * math.cos(i)) for i in range(13))),
        "past the end": line((2008, -300), (2008, 300)),
        "over the end": line((1997, -300), (1997, 300)),
        "crossing": line((0, -200), (50, 200)),
        "closed": line((0, 300), (0, 15), (300, 15), (0, 300)),
        "far": line((0, 90), (9, 90), (9, 90)),
    }
    rows = sorted(
        displace_stretches(
            layer(dict(enumerate(lines.values()))), layer({1: ROAD})
        ).collect()
    )
    displaced = dict(zip(lines, (Shape.read(row.geom) for row in rows), strict=True))
    for name in ("beside", "weaving", "past the end", "closed"):
        assert not planar.within(displaced[name], ROAD, 20), name
    assert displaced["beside"].box == approx((0, 21.5, 600, 21.5), abs=0.1)
    assert len(displaced["beside"].points) < 8
    assert [row.resolved for row in rows] == [True] * len(lines)
    assert displaced["far"].points == lines["far"].points
    assert displaced["closed"].points[0] == displaced["closed"].points[-1]
    assert planar.intersects(displaced["crossing"], ROAD) and planar.intersects(
        displaced["over the end"], ROAD
    )


def test_parallel_lines_keep_separation_and_order_across_tiles(layer, configure):
    configure({settings.TILE_SIZE: 512})
    lines = {y: line((-700, y), (700, y)) for y in (4, 16)} | {
        99: line((-700, 4), (700, 4))
    }
    inner, outer, duplicate = sorted(
        displace_stretches(layer(lines), layer({1: ROAD})).collect()
    )
    assert inner.resolved and outer.resolved and duplicate[1:] == inner[1:]
    y_coords = [[y for _, y in Shape.read(row.geom).points] for row in (inner, outer)]
    assert min(y_coords[1]) - max(y_coords[0]) > 8


def test_steepens_shallow_crossing_and_displaces_line_from_junction(layer):
    lines = layer({0: line((-400, -40), (400, 40)), 1: line((1005, 300), (1005, -300))})
    roads = {1: ROAD, 2: line((1000, 0), (1000, 400))}
    shallow, near_junction = sorted(displace_stretches(lines, layer(roads)).collect())
    assert (
        shallow.conflict_before == approx(402, abs=0.1) and shallow.crowded_after < 80
    )
    assert (near_junction.conflict_before, near_junction.crowded_after) == approx(
        (319.4, 40), abs=1
    )
    for row in (shallow, near_junction):
        assert row.resolved and planar.find_neighbors(
            {0: Shape.read(row.geom)}, roads
        ) == {0: [1]}
    assert displace_stretches(layer({}), layer({})).collect() == []


def assert_minimal_displacement(result, before, roads):
    """Assert that no sampled shorter move clears roads by 11 m and other final shapes by 1 m."""
    after = {fid: Shape.read(row.geom) for fid, row in result.items()}
    conflicts, nearby_road_ids = (
        planar.find_neighbors(before, roads, radius) for radius in (10, 41)
    )
    rng = np.random.default_rng(0)
    assert result.keys() == before.keys()
    for fid, row in result.items():
        assert (row.status == "kept") == (not conflicts[fid])
        assert row.shift == approx(math.hypot(row.dx, row.dy)) and row.shift <= 30
        assert (row.shift > 0) == (row.status == "moved")
        translated = before[fid].moved(row.dx, row.dy)
        assert planar.outline_distances(translated.points, after[fid]).max() < 1e-6
        assert after[fid].area == approx(translated.area)
        if row.status == "kept":
            continue
        nearby_roads = [roads[road_id] for road_id in nearby_road_ids[fid]]
        neighbors = [
            after[k]
            for k in planar.find_neighbors({fid: before[fid]}, after, 31)[fid]
            if k != fid
        ]

        def has_clearance(
            shape, margin, nearby_roads=nearby_roads, neighbors=neighbors
        ):
            hits = (planar.within(shape, road, 10 + margin) for road in nearby_roads)
            return not any(hits) and not any(
                planar.within(shape, other, margin) for other in neighbors
            )

        assert row.status == "stuck" or has_clearance(after[fid], 0)
        radius = max(row.shift - 1, 0) if row.status == "moved" else 29
        offsets = (
            radius * rng.random(60) ** 0.25 * np.exp(2j * math.pi * rng.random(60))
        )
        assert not any(
            has_clearance(before[fid].moved(offset.real, offset.imag), 1)
            for offset in offsets
        )


def test_displaces_buildings_from_road_without_collisions(layer):
    zigzag_ring = [(900 + i, 8 + i % 2) for i in range(600)] + [(1500, 30), (900, 30)]
    houses = {
        1: rectangle(0, 4, 10, 10),
        2: rectangle(100, 10.001, 10, 10),
        3: rectangle(200, 1, 10, 3),
        4: rectangle(200, 6, 10, 3),
        5: rectangle(400, -5, 10, 10),
        6: rectangle(350, 11, 110, 60),
        7: rectangle(350, -71, 110, 60),
        8: planar.polygon(zigzag_ring),
        9: rectangle(1200, 1, 10, 5),
    }
    result = {
        row.fid: row for row in clear_roads(layer(houses), layer({1: ROAD})).collect()
    }
    assert_minimal_displacement(result, houses, {1: ROAD})
    assert [fid for fid in houses if result[fid].status == "stuck"] == [5]
    assert [result[fid].shift for fid in (1, 4, 8, 9)] == approx(
        [6.5, 4.5, 2.5, 16.5], abs=0.3
    )
    with pytest.raises(SridMismatchError):
        clear_roads(layer(houses), layer({1: ROAD}, 32638))


def test_recomputes_crossings_only_for_moved_samples(monkeypatch):
    positions = 10.0 * np.arange(200) + 4j * (-1) ** np.arange(200)
    indices = np.arange(200)
    samples = relaxation.Samples(
        0 * indices, positions, indices, indices >= 0, indices[:-1]
    )
    road = relaxation.RoadSegments(
        np.array([0]), np.array([-10 + 0j]), np.array([2000 + 0j])
    )
    cached, reference = (
        relaxation._NearbyRoads(samples, positions, road, 20.0) for _ in range(2)
    )
    displaced = positions - 8j * (indices == 100)
    expected = reference._crossings(displaced)
    assert len(cached._crossings(positions)[0]) == len(expected[0]) + 2 == 199

    input_sizes = []
    original_cross = relaxation._cross
    monkeypatch.setattr(
        relaxation,
        "_cross",
        lambda a, b: input_sizes.append(len(a)) or original_cross(a, b),
    )
    assert all(map(np.array_equal, cached._crossings(displaced), expected))
    assert min(input_sizes) <= 2
    input_sizes.clear()
    cached._crossings(displaced.copy())
    assert input_sizes == []
