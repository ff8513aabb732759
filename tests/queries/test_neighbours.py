import math

import numpy as np
from pytest import approx

from cartomill.queries import neighbours
from tests import planar
from tests.planar import Shape


def test_building_contacts(data):
    result = data.result(neighbours.building_contacts, "fid_a", "fid_b")
    buildings = data.shapes("building")
    assert result.keys() == {
        (a, b) for a, b in planar.pairs_within(buildings, buildings) if a < b
    }
    for (fid_a, fid_b), row in result.items():
        pair = [buildings[fid_a], buildings[fid_b]]
        edge_pairs = [
            ends
            for _, _, *ends in planar.find_intersecting_segments(
                *(s.segments for s in pair)
            )
        ]
        shared_points = (
            {
                p
                for p in (a, b, c, d)
                if planar.on_segment(p, a, b) and planar.on_segment(p, c, d)
            }
            for a, b, c, d in edge_pairs
        )
        if planar.covered_area(pair, 2) > 1e-9 or any(
            planar.segments_cross(*e) for e in edge_pairs
        ):
            assert row.contact == "overlap"
        else:
            assert row.contact == (
                "wall" if any(len(pts) > 1 for pts in shared_points) else "point"
            )


def test_forest_water_overlaps(data):
    result = data.result(neighbours.forest_water_overlaps, "forest_fid", "water_fid")
    forests = data.shapes("forest")
    waters = data.shapes("water")
    assert result.keys() == set(planar.pairs_within(forests, waters))
    for (forest_fid, water_fid), row in result.items():
        overlap = planar.covered_area([forests[forest_fid], waters[water_fid]], 2)
        assert (row.area, Shape.read(row.geom).area) == approx(
            (overlap, overlap), abs=1e-5
        )
        assert row.water_share == approx(overlap / waters[water_fid].area, abs=1e-8)
        assert (row.geom is None) == (row.area == 0)


def test_power_line_road_crossings(data):
    result = data.result(neighbours.power_line_road_crossings, "line_fid", "road_fid")
    lines = data.shapes("power_line")
    roads = data.shapes("highway")
    classes = {row.fid: row.highway for row in data.rows("highway")}
    assert result.keys() == set(planar.pairs_within(lines, roads))
    for (line_fid, road_fid), row in result.items():
        distances = planar.outline_distances(lines[line_fid].points, roads[road_fid])
        assert (row.highway, row.n_near_vertices) == (
            classes[road_fid],
            sum(distances <= 20 + 1e-11),
        )


def test_building_distance_to_forest_exterior_ring(data):
    result = data.result(neighbours.building_forest_edge, "building_fid", "forest_fid")
    centroids = {
        fid: planar.point(*shape.centroid)
        for fid, shape in data.shapes("building").items()
    }
    forests = data.shapes("forest")
    assert result.keys() == set(planar.pairs_within(centroids, forests))
    for (building_fid, forest_fid), row in result.items():
        centroid = centroids[building_fid]
        polygons = (
            Shape(planar.POLYGON, [rings]) for rings in forests[forest_fid].parts
        )
        shell = planar.line(
            *next(p for p in polygons if planar.intersects(centroid, p)).paths[0]
        )
        distances = planar.outline_distances([*centroid.points, (row.x, row.y)], shell)
        assert list(distances) == approx([row.distance, 0], abs=1e-6)
        assert math.dist(centroid.points[0], (row.x, row.y)) == approx(
            row.distance, abs=1e-6
        )


def test_addresses_match_containing_buildings(data):
    result = data.result(neighbours.address_building_match, "node_id")
    reference = data.world
    matches = planar.find_neighbors(
        reference.shapes("address"), reference.shapes("building")
    )
    assert result.keys() == matches.keys()
    for node_id, buildings in matches.items():
        row, area_id = result[node_id], min(buildings, default=None)
        features = (
            reference.features.get(key)
            for key in (("address", node_id), ("building", area_id))
        )
        house_numbers = [
            feature and feature.tags.get("addr:housenumber") for feature in features
        ]
        same_number = (
            None if None in house_numbers else house_numbers[0] == house_numbers[1]
        )
        assert (row.n_buildings, row.area_id, row.same_number) == (
            len(buildings),
            area_id,
            same_number,
        )


def test_blocks_aggregate_member_attributes(data):
    result = data.result(neighbours.block_attributes, "block_id")
    assert {block: row.member_fids for block, row in result.items()} == data.clusters(
        "building"
    )
    buildings = {row.fid: row for row in data.rows("building")}
    for row in result.values():
        members = [buildings[fid] for fid in row.member_fids]
        assert row.names == sorted({member.name for member in members} - {None})
        assert row.house_numbers == sorted(
            {member.house_number for member in members} - {None}
        )


def test_forest_clusters(data):
    result = data.result(neighbours.forest_clusters, "gap", "fid")
    assert {key: (row.cluster_id, row.cluster_size) for key, row in result.items()} == {
        (gap, fid): (cluster_id, len(members))
        for gap in (0, 20, 50)
        for cluster_id, members in data.clusters("forest", gap).items()
        for fid in members
    }


def test_density_clusters(data):
    result = data.result(neighbours.building_density_clusters, "fid")
    buildings = data.shapes("building")
    adjacency = planar.find_neighbors(buildings, buildings, 15)
    cores = {
        fid for fid, neighbour_fids in adjacency.items() if len(neighbour_fids) >= 5
    }
    clusters = planar.components(
        cores, ((a, b) for a in cores for b in adjacency[a] if b in cores)
    )
    labels = {
        fid: cluster_id for cluster_id, members in clusters.items() for fid in members
    }
    assert result.keys() == adjacency.keys()
    for fid, row in result.items():
        label = min(
            (labels[other] for other in adjacency[fid] if other in cores), default=None
        )
        role = "core" if fid in cores else "noise" if label is None else "border"
        assert (row.n_neighbours, row.role, row.cluster_id) == (
            len(adjacency[fid]),
            role,
            label,
        )


def test_road_network_components(data):
    result = data.result(neighbours.road_network_components, "fid")
    roads = data.shapes("highway")
    assert result.keys() == roads.keys()
    for label, members in data.clusters("highway").items():
        expected = (
            label,
            len(members),
            approx(sum(roads[fid].outline_length for fid in members)),
        )
        for row in map(result.get, members):
            assert (row.component_id, row.n_roads, row.total_length) == expected


def test_every_address_matches_nearest_road(data):
    result = data.result(neighbours.address_nearest_road, "node_id")
    addresses = data.world.shapes("address")
    traffic = sorted(data.world.layer("traffic").items())
    roads = {way_id: road.shape for way_id, road in traffic if "highway" in road.tags}
    points = [address.points[0] for address in addresses.values()]
    distances = np.array(
        [planar.outline_distances(points, road) for road in roads.values()]
    ).T
    assert result.keys() == addresses.keys()
    for node_id, point, road_distances in zip(
        addresses, points, distances, strict=True
    ):
        row = result[node_id]
        nearest_idx = np.argmax(road_distances <= road_distances.min() + 0.001)
        assert row.way_id == list(roads)[nearest_idx]
        assert row.distance == approx(road_distances[nearest_idx], abs=1e-4)
        assert math.dist(point, (row.x, row.y)) == approx(row.distance, abs=1e-3)
        assert planar.outline_distances((row.x, row.y), roads[row.way_id])[0] < 1e-3


def test_guidepost_crowding_matches_brute_force(data):
    result = data.result(neighbours.guidepost_crowding, "fid", "symbol_size")
    guideposts = data.shapes("guidepost")
    coords = np.array([guidepost.points[0] for guidepost in guideposts.values()])
    chebyshev_distances = np.abs(coords[:, None] - coords).max(axis=2)
    assert {key: row.n_others for key, row in result.items()} == {
        (fid, size): (distances <= size).sum() - 1
        for fid, distances in zip(guideposts, chebyshev_distances, strict=True)
        for size in (50, 200, 1000)
    }
