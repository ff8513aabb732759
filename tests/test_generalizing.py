import math
from dataclasses import replace

import pytest
from pytest import approx

from cartomill import settings
from cartomill.operators import parts
from cartomill.operators.buildings import simplify_blocks
from cartomill.operators.land_cover import (
    BUILT_UP_PARAMS,
    LAND_COVER_PARAMS,
    generalize_areas,
)
from cartomill.operators.simplify import (
    building_variants,
    land_cover_variants,
    find_tolerance_for_budget,
    variants,
)
from cartomill.operators.validation import drop_empty
from cartomill.plans.generalize import sample_for_review
from cartomill.sources.tables import read_valid_features
from tests import planar
from tests.planar import Shape, corners, line, polygon, rectangle
from tests.samples import EAST, NORTH


def run_generalization(areas_df, params):
    clusters, polygons = (df.collect() for df in generalize_areas(areas_df, params))
    return {
        row.cluster_id: planar.combine_shapes(
            polygon(),
            *(Shape.read(p.geom) for p in polygons if p.cluster_id == row.cluster_id)
        )
        for row in clusters
    }


def test_closes_gaps_and_removes_narrow_strips_and_small_holes(layer):
    shapes = {
        1: rectangle(0, 0, 100, 100),
        2: rectangle(115, 0, 100, 100),
        3: rectangle(240, 0, 100, 100),
    }
    shapes[4] = rectangle(0, 200, 200, 15)
    shapes[5] = polygon(
        corners(0, 300, 200, 200), corners(30, 330, 18, 18), corners(100, 400, 50, 50)
    )
    shapes |= {6: rectangle(0, 600, 99, 99), 7: rectangle(119, 600, 99, 99)}
    result = run_generalization(
        layer({fid: s.moved(EAST, NORTH) for fid, s in shapes.items()}),
        LAND_COVER_PARAMS,
    )
    assert result.pop(6).area > 2 * 90 * 90
    assert {
        cluster_id: (len(s.parts), s.n_holes) for cluster_id, s in result.items()
    } == {
        1: (1, 0),
        3: (1, 0),
        4: (0, 0),
        5: (1, 1),
    }


def test_built_up_areas_fill_gaps_between_houses_and_drop_narrow_protrusions(layer):
    houses = [rectangle(25 * x, 22 * y, 10, 12) for x in range(3) for y in range(2)]
    houses += [
        rectangle(0, 44, 10, 12),
        rectangle(25, 44, 10, 12),
        rectangle(75, 0, 10, 12),
    ]
    result = run_generalization(
        layer({i: h.moved(EAST, NORTH, 25) for i, h in enumerate(houses)}),
        BUILT_UP_PARAMS,
    )
    assert {cluster_id: shape.area for cluster_id, shape in result.items()} == approx(
        {0: 60 * 34 + 35 * 22}
    )


def test_min_area_is_checked_before_holes_are_filled(layer):
    polygons_with_holes = {
        fid: polygon(corners(x, 0, side, side), corners(x + 30, 30, 40, 40))
        for fid, x, side in ((1, 0, 100), (2, 500, 110))
    }
    result = run_generalization(
        layer(polygons_with_holes),
        replace(BUILT_UP_PARAMS, min_area=9000, min_ring_area=1600),
    )
    assert {cluster_id: shape.area for cluster_id, shape in result.items()} == {
        1: 0,
        2: 110 * 110,
    }


@pytest.mark.parametrize(
    "recipe", [replace(LAND_COVER_PARAMS, tolerance=0), BUILT_UP_PARAMS]
)
def test_tiled_and_untiled_boundaries_match(layer, configure, recipe):
    forests = [
        rectangle(70 * x, 70 * y, 60, 60)
        for x in range(6)
        for y in range(6)
        if (x * y) % 5 != 1
    ]
    forests += [
        rectangle(410, 0, 300, 12),
        rectangle(710, 0, 900, 40),
        rectangle(0, 900, 50, 50),
    ]
    areas_df = layer(
        {fid: shape.moved(EAST, NORTH, 20) for fid, shape in enumerate(forests)}
    )
    untiled = run_generalization(areas_df, recipe)
    configure({settings.UNTILED_CLUSTER_BYTES: 500, settings.TILE_SIZE: 128})
    tiled = run_generalization(areas_df, recipe)
    assert tiled.keys() == untiled.keys() and len(untiled[0].parts) == 2
    for cluster_id, shape in untiled.items():
        assert (len(tiled[cluster_id].parts), tiled[cluster_id].n_holes) == (
            len(shape.parts),
            shape.n_holes,
        )
        assert planar.outline_distances(tiled[cluster_id].points, shape).max() < 0.2
        assert tiled[cluster_id].area == approx(shape.area, rel=1e-3)


def test_tiling_does_not_change_simplified_forests(spark, data, configure):
    (forests_df,) = read_valid_features(spark, data.folder, "forest")
    untiled = run_generalization(forests_df, LAND_COVER_PARAMS)
    configure({settings.UNTILED_CLUSTER_BYTES: 1, settings.TILE_SIZE: 512})
    tiled = run_generalization(forests_df, LAND_COVER_PARAMS)
    assert {cluster_id: sorted(shape.paths) for cluster_id, shape in tiled.items()} == {
        cluster_id: sorted(shape.paths) for cluster_id, shape in untiled.items()
    }


NOTCHED = polygon(
    [(0, 0), (30, 0), (30, 20), (17, 20), (17, 12), (13, 12), (13, 20), (0, 20)]
)
WITH_CORRIDOR = polygon(
    [
        (0, 0),
        (10, 0),
        (10, 4),
        (20, 4),
        (20, 0),
        (30, 0),
        (30, 10),
        (20, 10),
        (20, 6),
        (10, 6),
        (10, 10),
        (0, 10),
    ]
)


def test_offset_variants_match_hand_computed_areas(layer):
    # A 60 x 40 m block with a 4 x 8 m notch and a 2 x 10 m spur on the opposite side.
    spur = [(29, 0), (29, -10), (31, -10), (31, 0)]
    notch = [(32, 40), (32, 32), (28, 32), (28, 40)]
    block_df = layer({1: polygon([(0, 0), *spur, (60, 0), (60, 40), *notch, (0, 40)])})

    def compute_areas(variant_specs):
        return {
            row.variant: Shape.read(row.geom).area
            for row in variants(block_df, variant_specs).collect()
        }

    expected_mitred = {"shrink": 54 * 34 - 10 * 8, "open": 2368, "open_grow": 66 * 46}
    expected_mitred |= {"original": 2388, "open_close": 2400, "recipe": 2400}
    mitred_areas = compute_areas(building_variants())
    assert {name: mitred_areas[name] for name in expected_mitred} == approx(
        expected_mitred
    )

    # Round joins remove the tip of each corner. A disc of radius 5 m extends slightly into the
    # spur, and into the gap between the notch's rounded corners, whose centres are 14 m apart.
    corner_area = 25 - 25 * math.pi / 4
    spur_residual = 25 * math.asin(1 / 5) - math.sqrt(24)
    notch_residual = 14 * 5 - 7 * math.sqrt(51)
    rounded_areas = compute_areas(land_cover_variants())
    assert rounded_areas["open"] == approx(
        2368 - 6 * corner_area + spur_residual, abs=1.5
    )
    assert rounded_areas["open_close"] == approx(
        2400 - 4 * corner_area - notch_residual, abs=2
    )
    first_row = variants(block_df, land_cover_variants()).first()
    assert (first_row.source_area, first_row.source_points) == (2388, 13)


@pytest.mark.parametrize("angle", [0, 37])
def test_simplify_blocks_outcomes(layer, angle):
    cases = [
        (NOTCHED, "simplified", 600),
        (WITH_CORRIDOR, "simplified", 200),
        (rectangle(0, 0, 7, 7), "simplified", 49),
        (rectangle(0, 0, 21, 5), "restored", 105),
        (rectangle(0, 0, 15, 5), "square", 64),
        (rectangle(0, 0, 9, 5), "dropped", 0),
    ]
    if angle == 0:
        cases += [
            (rectangle(0, 0, 20, 5), "restored", 100),
            (rectangle(0, 0, 10, 5), "dropped", 0),
        ]
        cases += [(rectangle(0, 0, 10, 6), "square", 64)]
    blocks_df = layer(
        {fid: case[0].moved(EAST, NORTH, angle) for fid, case in enumerate(cases)}
    )
    actual = [
        (row.outcome, Shape.read(row.geom).area)
        for row in sorted(simplify_blocks(blocks_df).collect())
    ]
    assert actual == [(outcome, approx(area)) for _, outcome, area in cases]


def test_review_sample_depends_on_seed_not_partitioning(layer, store):
    blocks_df = layer({fid: rectangle(0, 0, 9, 9) for fid in range(60)}).toDF(
        "block_id", "geom"
    )

    def sample_ids(df, seed):
        return {row.block_id for row in sample_for_review(df, store, 5, seed).collect()}

    assert (
        sample_ids(blocks_df, 1)
        == sample_ids(blocks_df.repartition(3), 1)
        != sample_ids(blocks_df, 2)
    )


def test_vertex_budget_counts_only_interior_vertices(layer):
    lines = {
        fid: line((0, 0), (50, height), (100, 0))
        for fid, height in enumerate((0.2, 1.0, 1.1, 9))
    }
    assert find_tolerance_for_budget(layer(lines)) == 1.0
    assert find_tolerance_for_budget(layer(lines | {9: lines[3]})) == 1.5
    assert find_tolerance_for_budget(layer({1: line((0, 0), (9, 9))})) == 0.5


def test_explode_and_assemble_round_trip(layer):
    closed_line = line((0, 0), (5, 5), (5, 5), (9, 0), (0, 0))
    vertices_df = parts.explode_vertices(
        layer({1: closed_line, 2: line(), 3: None})
    ).repartition(3)
    assert [
        tuple(row) for row in parts.assemble_lines(vertices_df, ["fid"]).collect()
    ] == [(1, closed_line.wkb())]

    nested_polygons = planar.combine_shapes(
        polygon(corners(0, 0, 9, 9), corners(2, 2, 5, 5)), rectangle(4, 4, 1, 1)
    )
    rings_df = parts.explode_rings(
        drop_empty(layer({1: nested_polygons, 2: polygon(), 3: None}))
    )
    (assembled,) = parts.assemble_areas(rings_df, ["fid"]).collect()
    assert Shape.read(assembled.geom).area == nested_polygons.area


def test_area_bounds_are_strict_unless_inclusive(layer):
    areas_df = layer({size: rectangle(0, 0, size, 1) for size in (50, 75, 100)})
    assert [
        parts.filter_area(areas_df, 50, 100, inclusive).count()
        for inclusive in (False, True)
    ] == [1, 3]
