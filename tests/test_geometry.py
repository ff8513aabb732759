import math

import pytest
from hypothesis import given, settings, strategies
from pyspark.sql.functions import array, col, lit, struct
from pytest import approx

from cartomill import srid_of, with_geometry
from cartomill.functions import bearings, cells
from cartomill.functions import geometry as geo
from cartomill.functions.projection import project_to_utm
from tests import planar
from tests.plain_import import utm
from tests.planar import Shape, corners, line, point, polygon, rectangle, combine_shapes
from tests.samples import EAST, NORTH

BOW_TIE = polygon([(0, 0), (10, 10), (10, 0), (0, 10)])
TILTED = polygon([(0, 0), (8, 6), (5, 10), (-3, 4)])


@pytest.fixture(scope="module")
def apply(table):
    def evaluate(column, *shapes):
        return [
            value
            for (value,) in table("geom binary", zip(shapes)).select(column).collect()
        ]

    return evaluate


def circle(radius, n_points):
    angles = (2 * math.pi * i / n_points for i in range(n_points))
    return [(radius * math.cos(angle), radius * math.sin(angle)) for angle in angles]


def test_detects_invalid_null_and_empty_geometries(apply):
    hole_outside_shell = polygon(corners(0, 0, 5, 5), corners(9, 9, 1, 1))
    overlapping = combine_shapes(rectangle(0, 0, 5, 5), rectangle(2, 2, 5, 5))
    invalid = (
        BOW_TIE,
        hole_outside_shell,
        overlapping,
        line((1, 1), (1, 1)),
        b"made-up, not WKB",
    )
    assert apply(geo.defect("geom"), *invalid) == ["invalid"] * 5
    touching_hole = polygon(corners(0, 0, 9, 9), [(0, 4), (3, 3), (3, 5)])
    assert apply(geo.defect("geom"), touching_hole, line(*BOW_TIE.points)) == [
        None,
        None,
    ]
    null_or_empty = (None, polygon(), line(), Shape(planar.POINT, []))
    assert apply(geo.defect("geom"), *null_or_empty) == [
        "null",
        "empty",
        "empty",
        "empty",
    ]


def test_null_and_empty_geometries_return_null(apply):
    results = struct(
        geo.bbox("geom"),
        geo.centroid("geom"),
        geo.first_vertex("geom"),
        geo.smallest_rectangle("geom"),
        geo.largest_circle("geom", 0.01),
        geo.simplify_by_distance("geom", 1),
        geo.simplify_by_area("geom", 1),
        geo.sieve("geom", 1),
        geo.offset("geom", [1]),
        geo.extract_polygons("geom"),
        geo.intersection("geom", "geom"),
        geo.distance("geom", "geom"),
        geo.contact("geom", "geom"),
        cells.hilbert_index("geom"),
    )
    assert {
        value for row in apply(results, None, polygon(), line()) for value in row
    } == {None}


def test_wkt_round_trip_is_lossless(apply):
    shape = line((0.1 + 0.2, 1e-7 / 3), (EAST + 1 / 3, NORTH + 1 / 7))
    assert apply(geo.from_text(geo.as_text("geom")), shape) == [shape.wkb()]


def test_offset_styles(apply):
    areas = [
        geo.area(geo.offset("geom", [10], ends=cap_style))
        for cap_style in ("round", "square", "flat")
    ]
    assert apply(array(areas), point(EAST, NORTH)) == [approx([312.1445, 400, None])]
    with pytest.raises(ValueError, match="offset style"):
        geo.offset("geom", [1], "bevel")


def test_buffer_of_small_ring_has_no_hole(apply):
    rings = [
        line(*polygon(circle(r, n)).points)
        for r in (9, 15.3, 19, 30)
        for n in (8, 12, 16, 24)
    ]
    rings = [ring.moved(EAST, NORTH, 17) for ring in rings]
    assert apply(geo.n_holes(geo.offset("geom", [20])), *rings) == [0] * 12 + [1] * 4


def test_non_simple_closed_lines_are_fully_buffered(apply):
    retraced = line((0, 0), (200, 0), (0, 0))
    figure_eight = line((0, 0), (300, 300), (300, 0), (0, 300), (0, 0))
    with_spur = line((0, 0), (200, 0), (200, 200), (400, 200), (200, 200), (0, 0))
    for road in (retraced, figure_eight, with_spur):
        buffered = Shape.read(*apply(geo.offset("geom", [20]), road))
        sample_points = [(x, y) for x in range(-40, 440, 7) for y in range(-40, 340, 7)]
        distances = planar.outline_distances(sample_points, road)
        assert (
            (planar.inside(sample_points, buffered) == (distances < 20))
            | (abs(distances - 20) < 0.6)
        ).all()


@pytest.mark.parametrize("style", ["round", "mitre"])
def test_negative_offset_returns_null_for_narrow_polygons(apply, style):
    circles = [polygon(circle(r, n)) for r in (2.2, 2.6, 2.95) for n in range(5, 30)]
    rectangles = [
        rectangle(0, 0, side, 5.95).moved(0, 0, a)
        for side in (5, 5.95)
        for a in range(0, 90, 5)
    ]
    narrow_shapes = [shape.moved(EAST, NORTH) for shape in circles + rectangles]
    assert set(apply(geo.offset("geom", [-3], style), *narrow_shapes)) == {None}


def test_smallest_rectangle_breaks_ties_by_smallest_azimuth(apply):
    reversed_ring = polygon(TILTED.points[:0:-1])
    rectangles = apply(
        geo.smallest_rectangle("geom"),
        TILTED,
        reversed_ring,
        rectangle(EAST, NORTH, 9, 4),
    )
    assert [(rect.azimuth, rect.along * rect.across) for rect in rectangles] == [
        approx((53.130102, 50))
    ] * 2 + [(0, 36)]


def test_largest_inscribed_circle_in_narrow_polygons(apply):
    strips = [
        rectangle(0, 0, length, 15).moved(EAST, NORTH, 33) for length in (200, 5000)
    ]
    with_hole = polygon(corners(0, 0, 100, 100), corners(10, 10, 80, 80))
    radii = apply(geo.largest_circle("geom", 0.005).radius, *strips, with_hole)
    assert radii == approx([7.5, 7.5, 10 * (2 - math.sqrt(2))], rel=0.005)


def test_simplify_and_sieve_thresholds_are_strict(apply):
    bent_line = line((0, 0), (4, 1), (8, 0))
    counts = [
        geo.n_points(geo.simplify_by_distance("geom", tolerance))
        for tolerance in (0.99, 1)
    ]
    counts += [
        geo.n_points(geo.simplify_by_area("geom", min_area)) for min_area in (4, 4.01)
    ]
    assert apply(array(counts), bent_line.moved(EAST, NORTH)) == [[3, 2, 3, 2]]
    with_holes = polygon(
        corners(0, 0, 99, 99), corners(1, 1, 12, 13), corners(50, 50, 12, 13.1)
    )
    assert apply(
        geo.n_holes(geo.sieve("geom", 156)), with_holes, rectangle(0, 0, 12, 13)
    ) == [1, None]


# A small integer grid produces many ties, duplicate points and collinear vertices.
LATTICE_PATHS = strategies.lists(
    strategies.lists(
        strategies.tuples(*[strategies.integers(0, 6)] * 2), min_size=2, max_size=14
    ),
    min_size=20,
    max_size=20,
)


@given(LATTICE_PATHS)
@settings(max_examples=15, deadline=None, derandomize=True, database=None)
def test_simplifier_tie_breaking_matches_reference_implementations(apply, paths):
    simplified = array(
        geo.simplify_by_distance("geom", 1), geo.simplify_by_area("geom", 3)
    )
    for path, results in zip(
        paths, apply(simplified, *(line(*path) for path in paths)), strict=True
    ):
        expected = [planar.douglas_peucker(path, 1), planar.visvalingam(path, 3, 2)]
        assert [Shape.read(wkb).points for wkb in results] == expected


def test_topologically_equal_polygons_share_canonical_form(apply):
    equivalent = polygon([(9, 9), (9, 4), (9, 0), (9, 0), (-0.0, 0), (0, 9)])
    first, second, different = apply(
        geo.canonical("geom"), rectangle(0, 0, 9, 9), equivalent, rectangle(0, 0, 9, 8)
    )
    assert first == second != different


def test_classifies_contact_types(apply):
    others = [
        rectangle(x, y, 4, 4) for x, y in ((3, 3), (10, 8), (10, 10), (10.001, 0))
    ]
    contact = geo.contact("geom", lit(rectangle(0, 0, 10, 10).wkb()))
    assert apply(contact, *others) == ["overlap", "wall", "point", None]


def test_long_diagonal_covers_only_cells_along_line(apply):
    (cell_ids,) = apply(
        cells.covering_cells("geom", 512), line((1, 9), (512_001, 512_009))
    )
    assert 1000 < len(cell_ids) <= 3003


def test_consecutive_points_in_hilbert_order_are_adjacent(apply):
    coords = [(x + 0.5, y + 0.5) for x in range(16) for y in range(16)]
    indices = apply(cells.hilbert_index("geom"), *(point(*coord) for coord in coords))
    assert (
        line(
            *(coord for _, coord in sorted(zip(indices, coords, strict=True)))
        ).outline_length
        == 255
    )


def test_rotates_features_about_centroid_and_preserves_srid(layer):
    house_df = layer({1: rectangle(EAST, NORTH, 8, 2)})
    rotated_df = with_geometry(
        house_df, geo.rotate("geom", 90, about=geo.centroid("geom"))
    )
    assert Shape.read(rotated_df.first().geom).box == (
        EAST + 3,
        NORTH - 3,
        EAST + 5,
        NORTH + 5,
    )
    assert srid_of(rotated_df) == 32633


def test_azimuth_and_destination_point(table):
    vectors_df = table(
        "dx double, dy double", [(0, 2), (2, 0), (0, -2), (-2, 0), (-1e-20, 2), (0, 0)]
    )
    azimuth = bearings.azimuth(col("dx"), col("dy"))
    rows = vectors_df.select(
        azimuth, *bearings.destination_point(lit(1), lit(1), lit(10), azimuth)
    ).collect()
    assert [row[0] for row in rows] == [0, 90, 180, 270, 0, None]
    assert rows[1][1:] == approx((11, 1))


def test_projects_to_any_utm_zone(table):
    coords_df = table("lon double, lat double", [(15, 51), (44.8, 41.7), (18.4, -33.9)])
    zone_33n, zone_38n, zone_34s = (
        project_to_utm(coords_df, srid).select("x", "y").collect()
        for srid in (32633, 32638, 32734)
    )
    assert tuple(zone_33n[0]) == approx((500_000, 5_649_824.888), abs=1e-3)
    assert tuple(zone_38n[1]) == approx(utm(44.8, 41.7, 45), abs=1e-6)
    assert (zone_34s[2].x, zone_34s[2].y - 1e7) == approx(
        utm(18.4, -33.9, 21), abs=1e-6
    )
    with pytest.raises(ValueError, match="UTM"):
        project_to_utm(coords_df, 4326)
