import math
from collections import defaultdict

import numpy as np
import pytest
from pytest import approx

from cartomill.queries import displacement, generalization, planning
from tests import planar
from tests.planar import Shape
from tests.test_displacing import assert_minimal_displacement

DISPLACEABLE_ROAD_CLASSES = ("secondary", "tertiary", "unclassified", "residential")


def make_squares(positions, half_width=25):
    return {key: planar.square(x, y, half_width) for key, (x, y) in positions.items()}


def final_positions(result):
    return {key: (row.x, row.y) for key, row in result.items()}


@pytest.fixture(scope="module")
def posts(data):
    return {fid: shape.points[0] for fid, shape in data.shapes("guidepost").items()}


@pytest.fixture(scope="module")
def conflicts(data, posts):
    return planar.find_neighbors(make_squares(posts), data.shapes("highway"), 20)


@pytest.fixture(scope="module")
def main_roads(data):
    fids = {
        row.fid
        for row in data.rows("highway")
        if row.highway in DISPLACEABLE_ROAD_CLASSES
    }
    return {fid: road for fid, road in data.shapes("highway").items() if fid in fids}


def assert_single_displacement(start, end, roads, road_half_width, signs):
    """Assert that the displacement, minus clearance, ends on a road symbol's edge in an allowed direction."""
    if not roads:
        assert start == end
        return
    combined_roads = planar.combine_shapes(*roads)
    tolerance = 0.03 * road_half_width
    length = math.dist(start, end)
    offset = (np.array(end) - start) * (length - 30) / length
    distances = planar.outline_distances(
        [start + sign * offset for sign in signs], combined_roads
    )
    assert np.abs(distances - road_half_width).min() <= tolerance
    edge_distance = planar.outline_distances(start, combined_roads)[0] - road_half_width
    assert length - 30 >= abs(edge_distance) - tolerance
    if len(combined_roads.segments) == 1:
        assert length - 30 == approx(abs(edge_distance), abs=tolerance)


def test_footprints(data, posts):
    result = data.result(displacement.symbol_footprints, "layer", "fid")
    assert result.keys() == data.stacked("guidepost", "highway").keys()
    for fid, symbol in make_squares(posts).items():
        assert set(Shape.read(result["guidepost", fid].geom).points) == set(
            symbol.points
        )
    for fid, road in data.shapes("highway").items():
        footprint = Shape.read(result["highway", fid].geom)
        assert len(footprint.parts) == 1 and planar.inside(road.points, footprint).all()
        assert (
            np.abs(planar.outline_distances(footprint.points, road) - 20).max() <= 0.6
        )


def test_conflicts_are_clipped_to_road_symbol_and_search_distance(
    data, posts, conflicts
):
    result = data.result(displacement.guidepost_road_conflicts, "g_fid", "road_fid")
    assert result.keys() == {
        (post, road) for post, roads in conflicts.items() for road in roads
    }
    for (post, fid), row in result.items():
        road, conflict = data.shapes("highway")[fid], Shape.read(row.geom)
        assert row.covered == planar.within(planar.point(*posts[post]), road, 20)
        road_distance_ratio = planar.distances(conflict.points, road) / 20
        symbol_distance_ratio = (
            planar.distances(conflict.points, planar.square(*posts[post], 25)) / 100
        )
        assert (
            np.abs(np.maximum(road_distance_ratio, symbol_distance_ratio) - 1).max()
            <= 0.03
        )


def test_conflict_areas_union_all_conflicts_per_guidepost(data, conflicts):
    conflict_rows = data.result(
        displacement.guidepost_road_conflicts, "g_fid", "road_fid"
    )
    result = data.result(displacement.guidepost_conflict_areas, "g_fid", "first_road")
    assert sorted(row.fid for row in result.values()) == list(range(1, len(result) + 1))
    rows_by_post = defaultdict(list)
    for row in result.values():
        rows_by_post[row.g_fid].append(row)
    for post, roads in conflicts.items():
        assert sum(row.n_roads for row in rows_by_post[post]) == len(roads)
        if 0 < len(roads) < 4:
            union_area = planar.covered_area(
                [Shape.read(conflict_rows[post, road].geom) for road in roads]
            )
            assert sum(row.area for row in rows_by_post[post]) == approx(union_area)
            assert (post, min(roads)) in result


def test_displacement_vectors_are_consistent_and_ranked(data, posts, conflicts):
    result = data.result(displacement.guidepost_displacement_vectors, "g_fid", "choice")
    assert {post for post, _ in result} == {
        post for post, roads in conflicts.items() if roads
    }
    for (post, choice), row in result.items():
        heading = np.array(
            [math.sin(math.radians(row.azimuth)), math.cos(math.radians(row.azimuth))]
        )
        assert (row.x0, row.y0) == posts[post] and 0 <= row.azimuth < 360
        assert (row.qx, row.qy) == approx(
            posts[post] + row.distance * heading, abs=1e-4
        )
        assert (row.x1, row.y1) == approx(
            posts[post] + (row.distance + 30) * heading, abs=1e-4
        )
        if choice > 1:
            previous = result[post, choice - 1]
            assert (previous.distance, previous.x1, previous.y1) <= (
                row.distance,
                row.x1,
                row.y1,
            )


@pytest.mark.parametrize(
    ("query", "signs"),
    [
        (displacement.guidepost_displace, [1]),
        (displacement.guidepost_displace_outward, [1, -1]),
    ],
)
def test_conflicting_guideposts_are_displaced_once(
    data, posts, conflicts, query, signs
):
    result = data.result(query, "fid")
    assert result.keys() == posts.keys()
    for fid, row in result.items():
        roads = [data.shapes("highway")[road] for road in conflicts[fid]]
        assert (row.n_roads, row.moved) == (len(roads), bool(roads))
        assert row.shift == approx(math.dist(posts[fid], (row.x, row.y)))
        assert_single_displacement(posts[fid], (row.x, row.y), roads, 20, signs)


def test_residual_conflicts(data, posts):
    result = data.result(displacement.guidepost_residual_conflicts, "fid")
    assert final_positions(result) == final_positions(
        data.result(displacement.guidepost_displace, "fid")
    )
    for stage, positions in (("before", posts), ("after", final_positions(result))):
        roads = planar.find_neighbors(
            make_squares(positions), data.shapes("highway"), 20
        )
        centres = np.array(list(positions.values()))
        for fid, row in result.items():
            n_conflicting_posts = (
                np.abs(centres - positions[fid]).max(1) <= 50
            ).sum() - 1
            assert (vars(row)[f"roads_{stage}"], vars(row)[f"posts_{stage}"]) == (
                len(roads[fid]),
                n_conflicting_posts,
            )


def test_iterative_displacement_stops_when_resolved(data, posts, conflicts):
    result = data.result(displacement.guidepost_displace_until_clear, "fid")
    first_round_positions = final_positions(
        data.result(displacement.guidepost_displace_outward, "fid")
    )
    remaining = planar.find_neighbors(
        make_squares(final_positions(result)), data.shapes("highway"), 20
    )
    assert result.keys() == posts.keys()
    for fid, row in result.items():
        assert (row.roads_before, row.resolved) == (
            len(conflicts[fid]),
            not remaining[fid],
        )
        assert (row.rounds == 0) == (not conflicts[fid])
        assert row.resolved or row.rounds == 10
        assert row.rounds > 1 or (row.x, row.y) == first_round_positions[fid]


def test_conflict_rates_are_exact(data, posts):
    result = data.result(planning.conflict_rate_estimate, "symbol_half", "road_half")
    assert len(result) == 9
    for (symbol_half, road_half), row in result.items():
        nearby_roads = planar.find_neighbors(
            make_squares(posts, symbol_half), data.shapes("highway"), road_half
        )
        assert (row.n_guideposts, row.share) == (
            len(posts),
            sum(map(bool, nearby_roads.values())) / len(posts),
        )


def test_joint_symbol_placement_avoids_conflicts(data, posts):
    result = data.result(displacement.joint_symbol_placement, "fid")
    assert {fid: (row.x0, row.y0) for fid, row in result.items()} == posts
    placed_symbols = make_squares(final_positions(result))
    clear_symbols = {
        fid: symbol
        for fid, symbol in placed_symbols.items()
        if result[fid].status == "clear"
    }
    assert all(a == b for a, b in planar.pairs_within(placed_symbols, placed_symbols))
    assert not any(planar.pairs_within(clear_symbols, data.shapes("highway"), 20))
    assert not any(planar.pairs_within(clear_symbols, data.shapes("power_line"), 10))
    assert len(clear_symbols) > 0.8 * len(posts)
    obstacles = (
        (make_squares(posts), 0),
        (data.shapes("highway"), 20),
        (data.shapes("power_line"), 10),
    )
    neighbors_by_layer = [
        planar.find_neighbors(make_squares(posts), *obstacle) for obstacle in obstacles
    ]
    isolated_fids = [
        fid
        for fid in posts
        if sum(len(neighbors[fid]) for neighbors in neighbors_by_layer) == 1
    ]
    assert isolated_fids and all(result[fid].shift == 0 for fid in isolated_fids)
    assert np.median([row.shift for row in result.values()]) <= 60


def assert_displaced_lines(result, lines, roads):
    assert result.keys() == lines.keys()
    vertices = {
        vertex: planar.point(*vertex)
        for line in lines.values()
        for vertex in line.points
    }
    nearby_roads = planar.find_neighbors(vertices, roads, 20)
    for key, line in lines.items():
        row = result[key]
        displaced = Shape.read(result[key].geom)
        assert (row.n_points, row.length) == (
            len(line.points),
            approx(displaced.outline_length),
        )
        assert row.n_moved == sum(bool(nearby_roads[vertex]) for vertex in line.points)
        for start, end in zip(line.points, displaced.points, strict=True):
            if nearby_roads[start]:
                assert_single_displacement(
                    start, end, [roads[road] for road in nearby_roads[start]], 10, [-1]
                )
            else:
                assert math.dist(start, end) < 1e-6


def test_power_line_displacement_preserves_vertex_count_and_order(data, main_roads):
    result = data.result(displacement.power_line_displace, "fid")
    assert_displaced_lines(result, data.shapes("power_line"), main_roads)


def test_osm_power_lines_follow_the_same_displacement_rules(data):
    result = data.result(displacement.osm_power_line_displace, "way_id")
    traffic = data.world.layer("traffic").items()
    roads = {
        way_id: road.shape
        for way_id, road in traffic
        if road.tags.get("highway") in DISPLACEABLE_ROAD_CLASSES
    }
    assert_displaced_lines(result, data.world.shapes("power_lines"), roads)
    for way_id, line in data.world.layer("power_lines").items():
        assert (result[way_id].power, result[way_id].source_length) == (
            line.tags["power"],
            approx(line.length),
        )


def test_towers_are_displaced_with_their_lines(data):
    result = data.result(displacement.osm_power_tower_displace, "node_id")
    displaced_positions = {}
    lines = data.world.shapes("power_lines")
    towers = data.world.shapes("power_towers")
    for row in data.run(displacement.osm_power_line_displace):
        displaced_positions.update(
            zip(lines[row.way_id].points, Shape.read(row.geom).points, strict=True)
        )
    assert result.keys() == towers.keys()
    for node_id, row in result.items():
        (start,) = towers[node_id].points
        end = displaced_positions.get(start, start)
        assert (row.x, row.y, row.shift) == approx(
            (*end, math.dist(start, end)), abs=1e-5
        )


def test_outward_displacement_moves_vertices_away_from_straight_roads(data, main_roads):
    result = data.result(displacement.power_vertices_displace_outward, "lid", "pid")
    vertices = {
        (fid, pid): planar.point(*vertex)
        for fid, line in data.shapes("power_line").items()
        for pid, vertex in enumerate(line.points, 1)
    }
    assert result.keys() == vertices.keys()
    for key, road_fids in planar.find_neighbors(vertices, main_roads, 20).items():
        row, roads = result[key], [main_roads[road] for road in road_fids]
        assert ([(row.x0, row.y0)], row.n_roads) == (
            vertices[key].points,
            len(road_fids),
        )
        assert_single_displacement((row.x0, row.y0), (row.x, row.y), roads, 10, [1, -1])
        if [len(road.segments) for road in roads] == [1]:
            assert planar.outline_distances((row.x, row.y), roads[0])[0] > 39.5


def sample_along_line(line):
    """Return points sampled about every two metres along the line, and their spacing."""
    vertices = np.array(line.points)
    cumulative_length = np.concatenate(
        [[0], np.hypot(*np.diff(vertices, axis=0).T).cumsum()]
    )
    offsets, step = np.linspace(
        0, cumulative_length[-1], int(cumulative_length[-1] / 2) + 2, retstep=True
    )
    return (
        np.stack(
            [np.interp(offsets, cumulative_length, axis) for axis in vertices.T], 1
        ),
        step,
    )


def crosses_steeply(line, road, min_sine=0.51):
    for ax, ay, bx, by in line.segments:
        for cx, cy, dx, dy in road.segments:
            area = abs((bx - ax) * (dy - cy) - (by - ay) * (dx - cx))
            if area > min_sine * math.hypot(bx - ax, by - ay) * math.hypot(
                dx - cx, dy - cy
            ):
                if planar.segments_cross((ax, ay), (bx, by), (cx, cy), (dx, dy)):
                    return True
    return False


def test_stretch_displacement_reduces_road_overlap_and_preserves_shape(data):
    result = data.result(displacement.power_line_stretch_displace, "fid")
    lines = data.shapes("power_line")
    roads = data.shapes("highway")
    displaced = {fid: Shape.read(row.geom) for fid, row in result.items()}
    assert displaced.keys() == lines.keys()

    def measure_length_near_roads(shapes):
        lengths = {}
        for fid, road_fids in planar.find_neighbors(shapes, roads, 20).items():
            samples, step = sample_along_line(shapes[fid])
            near_road_masks = [
                planar.outline_distances(samples, roads[road]) <= 20
                for road in road_fids
            ]
            lengths[fid] = step * np.any(near_road_masks, 0).sum()
        return lengths

    before = measure_length_near_roads(lines)
    after = measure_length_near_roads(displaced)
    assert sum(after.values()) < 0.6 * sum(before.values())
    assert sum(row.crowded_before for row in result.values()) == approx(
        sum(before.values()), rel=0.1
    )
    assert sum(row.crowded_after for row in result.values()) == approx(
        sum(after.values()), rel=0.1
    )
    intersecting_before = planar.find_neighbors(lines, roads)
    intersecting_after = planar.find_neighbors(displaced, roads)
    for fid, row in result.items():
        steeply_crossed = {
            road
            for road in intersecting_before[fid]
            if crosses_steeply(lines[fid], roads[road])
        }
        assert (
            steeply_crossed
            <= set(intersecting_after[fid])
            <= set(intersecting_before[fid])
        )
        assert (row.crowded_after < row.crowded_before) == row.moved
        assert after[fid] <= before[fid] + 4
    for fid, line in lines.items():
        assert result[fid].moved or displaced[fid].points == line.points
        max_distance = planar.outline_distances(displaced[fid].points, line).max()
        assert max_distance <= result[fid].max_shift + 1e-6
        assert (displaced[fid].points[0] == displaced[fid].points[-1]) == (
            line.points[0] == line.points[-1]
        )
    assert sum(row.length for row in result.values()) == approx(
        sum(line.outline_length for line in lines.values()), rel=0.03
    )


def test_most_conflicting_lines_clear_roads_except_at_crossings(data):
    result = data.result(displacement.power_line_stretch_displace, "fid")
    roads = data.shapes("highway")
    conflicting = [row for row in result.values() if row.conflict_before > 0]
    assert sum(row.resolved for row in conflicting) > len(conflicting) / 2
    resolved = {
        row.fid: Shape.read(row.geom) for row in result.values() if row.resolved
    }
    for fid, road in planar.pairs_within(resolved, roads, 19.99):
        samples, step = sample_along_line(resolved[fid])
        distances = planar.outline_distances(samples, roads[road])
        near_indices = np.flatnonzero(distances < 19.99)
        crossing_indices = np.flatnonzero(distances <= step / 2)
        assert crosses_steeply(resolved[fid], roads[road], 0.499)
        assert (
            np.abs(near_indices[:, None] - crossing_indices).min(axis=1) * step
            <= 40 + step
        ).all()


def test_generalized_buildings_are_minimally_displaced_from_roads(data):
    result = data.result(displacement.building_road_displace, "block_id")
    groups = data.run(generalization.map_build)
    blocks = {
        row.group_id: row for row in groups if row.layer == "building" and row.geom
    }
    traffic = data.world.layer("traffic").items()
    roads = {
        way_id: road.shape
        for way_id, road in traffic
        if road.tags.get("highway") in DISPLACEABLE_ROAD_CLASSES
    }
    shapes = {block_id: Shape.read(row.geom) for block_id, row in blocks.items()}
    assert_minimal_displacement(result, shapes, roads)
    assert any(row.status == "moved" for row in result.values())
    for block_id, row in blocks.items():
        assert (result[block_id].n_members, result[block_id].outcome) == (
            row.n_members,
            row.outcome,
        )
