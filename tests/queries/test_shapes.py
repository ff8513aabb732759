import math
from collections import Counter

import numpy as np
from pytest import approx

from cartomill.queries import shapes
from cartomill.sources.tables import ALL_LAYERS, AREA_LAYERS, LAND_COVER_LAYERS
from tests import planar
from tests.planar import Shape


def pair_areas_with_results(data, query, layers=AREA_LAYERS):
    """Return (layer, shape, result row) for each valid shape."""
    result = data.result(query, "layer", "fid")
    areas = data.stacked(*layers)
    assert result.keys() == areas.keys()
    return [(key[0], shape, result[key]) for key, shape in areas.items()]


def pair_features_with_results(data, query, layer):
    result = data.result(query, "fid")
    assert result.keys() == data.shapes(layer).keys()
    return [(shape, result[fid]) for fid, shape in data.shapes(layer).items()]


def test_measures_include_null_empty_and_invalid_shapes(data):
    result = data.result(shapes.layer_measures, "layer", "fid")
    geometries = {
        (layer, row.fid): row.geom for layer in ALL_LAYERS for row in data.rows(layer)
    }
    assert result.keys() == geometries.keys()
    for key, geom in geometries.items():
        row, shape = result[key], Shape.read(geom)
        length = shape.outline_length if shape.kind == planar.LINE else 0
        expected = (
            (None,) * 3 if geom is None else (shape.area, length, len(shape.points))
        )
        assert (row.area, row.length, row.n_points) == approx(expected, abs=1e-6)
        assert (row.xmin, row.ymin, row.xmax, row.ymax) == shape.box


def test_centroids(data):
    for _, shape, row in pair_areas_with_results(data, shapes.area_centroids):
        assert (row.x, row.y, row.area) == approx(
            (*shape.centroid, shape.area), abs=1e-6
        )


def test_convex_hulls_exclude_collinear_vertices(data):
    for _, shape, row in pair_areas_with_results(data, shapes.convex_hulls):
        hull = planar.clockwise_hull(shape)
        assert set(Shape.read(row.geom).points) == set(hull.points)
        assert (
            row.n_corners,
            row.hull_area,
            row.hull_perimeter,
            row.solidity,
        ) == approx(
            (len(hull.segments), hull.area, hull.outline_length, shape.area / hull.area)
        )


def test_oriented_envelopes_are_minimum_bounding_rectangles(data):
    for _, shape, row in pair_areas_with_results(data, shapes.oriented_envelopes):
        envelope = Shape.read(row.geom)
        assert [row.short_side, row.long_side] == approx(
            sorted(planar.min_bounding_rectangle(shape)[1:])
        )
        assert (row.area, row.x, row.y) == approx(
            (envelope.area, *envelope.centroid), abs=1e-4
        )
        assert planar.distances(shape.points, envelope).max() < 1e-6


def test_building_orientations(data):
    for shape, row in pair_features_with_results(
        data, shapes.building_orientations, "building"
    ):
        azimuth, width, height = planar.min_bounding_rectangle(shape)
        assert (row.orientation, row.rectangle_area) == approx(
            (azimuth, width * height)
        )


def test_local_frames_preserve_vertex_order(data):
    for shape, row in pair_features_with_results(
        data, shapes.building_local_frames, "building"
    ):
        x, y = shape.centroid
        axis_aligned = shape.moved(-x, -y).moved(
            0, 0, planar.min_bounding_rectangle(shape)[0]
        )
        assert np.allclose(Shape.read(row.geom).points, axis_aligned.points, atol=1e-6)
        assert (row.xmin, row.ymin, row.xmax, row.ymax) == approx(
            axis_aligned.box, abs=1e-6
        )


def test_direction_lines_extend_past_endpoint(data):
    for road, row in pair_features_with_results(
        data, shapes.road_direction_lines, "highway"
    ):
        (x0, y0), (x1, y1) = road.points[0], road.points[-1]
        assert (row.x0, row.y0, row.x1, row.y1) == (x0, y0, x1, y1)
        assert row.chord == approx(math.hypot(x1 - x0, y1 - y0))
        if row.chord == 0:
            assert (row.azimuth, row.tip_x, row.tip_y) == (None, None, None)
        else:
            tip = (x1 + 30 * (x1 - x0) / row.chord, y1 + 30 * (y1 - y0) / row.chord)
            assert (row.tip_x, row.tip_y) == approx(tip, abs=1e-6)
            assert row.azimuth == approx(
                math.degrees(math.atan2(x1 - x0, y1 - y0)) % 360
            )


def test_vertices_are_numbered_from_one(data):
    result = data.result(shapes.power_line_vertices, "lid", "pid")
    assert {key: (row.x, row.y) for key, row in result.items()} == {
        (row.fid, pid): vertex
        for row in data.rows("power_line")
        for pid, vertex in enumerate(Shape.read(row.geom).points, 1)
    }


def test_single_polygons_have_sequential_fids(data):
    expected, counts = {}, Counter()
    for (layer, fid), shape in sorted(data.stacked(*AREA_LAYERS).items()):
        for part, rings in enumerate(shape.parts, 1):
            if Shape(planar.POLYGON, [rings]).area > (
                50 if layer == "building" else 306
            ):
                counts[layer] += 1
                expected[layer, fid, part] = (counts[layer], len(rings) - 1)
    result = data.result(shapes.single_polygons, "layer", "fid", "part")
    assert {key: (row.new_fid, row.n_holes) for key, row in result.items()} == expected


def test_rings_preserve_vertices_and_winding_order(data):
    result = data.result(shapes.landcover_rings, "layer", "fid", "part", "ring")
    assert {
        key: (Shape.read(row.geom).points, row.clockwise) for key, row in result.items()
    } == {
        (layer, row.fid, part, index): (ring, planar.signed_area(ring) < 0)
        for layer in LAND_COVER_LAYERS
        for row in data.rows(layer)
        for part, rings in enumerate(Shape.read(row.geom).parts, 1)
        for index, ring in enumerate(rings)
    }


def test_sieve_removes_small_rings(data):
    for _, shape, row in pair_areas_with_results(
        data, shapes.landcover_sieve, LAND_COVER_LAYERS
    ):
        expected = planar.transform_rings(
            shape, lambda r, _: r if abs(planar.signed_area(r)) > 156 else []
        )
        assert Shape.read(row.geom).parts == expected.parts
        assert (row.geom is None) == (not expected.parts)
        assert (row.n_removed, row.n_parts, row.n_holes, row.area) == approx(
            (
                len(shape.paths) - len(expected.paths),
                len(expected.parts),
                expected.n_holes,
                expected.area,
            )
        )


def test_simplify_by_distance_matches_douglas_peucker(data):
    def simplify(shape, tolerance):
        return planar.transform_rings(
            shape, lambda ring, _: planar.douglas_peucker(ring, tolerance)
        )

    for layer, shape, row in pair_areas_with_results(
        data, shapes.areas_simplify_by_distance
    ):
        expected = simplify(shape, 3 if layer == "building" else 5)
        assert Shape.read(row.geom).parts == expected.parts
        assert (row.points_before, row.points_after) == (
            len(shape.points),
            len(expected.points),
        )
        assert (row.geom is None) == (not expected.parts)
        assert row.is_valid == (
            planar.is_valid_polygon(expected) if expected.parts else None
        )


def test_simplify_by_area_matches_visvalingam(data):
    def simplify(shape, area_tolerance):
        return planar.transform_rings(
            shape,
            lambda r, is_shell: planar.visvalingam(
                r, area_tolerance, 4 if is_shell else 2
            ),
        )

    for layer, shape, row in pair_areas_with_results(
        data, shapes.areas_simplify_by_area
    ):
        expected = simplify(shape, 9 if layer == "building" else 25)
        assert Shape.read(row.geom).parts == expected.parts
        assert (row.points_after, row.area) == approx(
            (len(expected.points), expected.area)
        )


def test_vertex_budget_selects_smallest_tolerance(data):
    roads = pair_features_with_results(data, shapes.road_vertex_budget, "highway")
    (tolerance,) = {row.tolerance_m for _, row in roads}
    budget = sum(len(road.points) - 2 for road, _ in roads) / 2
    for road, row in roads:
        assert Shape.read(row.geom).points == planar.douglas_peucker(
            road.points, tolerance
        )
    assert sum(row.points_after - 2 for _, row in roads) <= budget
    finer_paths = (
        planar.douglas_peucker(road.points, tolerance - 0.5) for road, _ in roads
    )
    assert tolerance == 0.5 or sum(len(path) - 2 for path in finer_paths) > budget


def test_forest_vanishing_width_finds_maximum_inscribed_circle(data):
    rng = np.random.default_rng(1)
    for shape, row in pair_features_with_results(
        data, shapes.forest_vanishing_width, "forest"
    ):
        assert planar.inside((row.x, row.y), shape).all()
        assert planar.outline_distances((row.x, row.y), shape)[0] == approx(row.radius)
        samples = rng.uniform(shape.box[:2], shape.box[2:], (1000, 2))
        inscribed_radii = planar.outline_distances(samples, shape) * planar.inside(
            samples, shape
        )
        assert inscribed_radii.max() <= row.radius * 1.01
