import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from cartomill import settings
from cartomill.operators import nearest
from cartomill.operators.nearest import find_nearest_lines
from cartomill.operators.overlay import shortest_ways_out, with_nearest_line
from tests import planar
from tests.planar import corners, line, point, polygon, rectangle
from tests.samples import EAST, NORTH


@pytest.mark.parametrize("broadcast_rows", [0, settings.BROADCAST_ROWS.default])
def test_nearest_line_matches_brute_force_at_any_distance(
    layer, configure, broadcast_rows
):
    configure({settings.BROADCAST_ROWS: broadcast_rows})
    uniform = random.Random(1).uniform
    lines = {
        fid: line(*((uniform(0, 300), uniform(0, 300)) for _ in range(4))).moved(
            uniform(-3000, 3000), uniform(-3000, 3000)
        )
        for fid in range(60)
    }
    lines |= {
        -1: lines[7],
        70: line((9e3, 0), (9e3, 0), (0, 9e3)),
        71: line((128, 0), (128, 64)),
    }
    coords = [
        (uniform(-extent, extent), uniform(-extent, extent))
        for extent in (4e3, 4e4)
        for _ in range(150)
    ]
    coords += [(128.0, 0.0), (0.0, 0.0), (0.0, 0.0), *lines[7].points]
    points = {i: point(*coord) for i, coord in enumerate(coords)}
    result_df = with_nearest_line(layer(points), layer(lines))

    fids = sorted(lines)
    distances = np.array([planar.outline_distances(coords, lines[fid]) for fid in fids])
    rows = sorted(result_df.collect(), key=lambda row: row.fid)
    assert [row.line_fid for row in rows] == [fids[i] for i in distances.argmin(axis=0)]
    assert [row.distance for row in rows] == approx(distances.min(axis=0), abs=1e-8)
    for row in rows:
        assert math.dist((row.x, row.y), (row.qx, row.qy)) == approx(
            row.distance, abs=1e-8
        )
        assert planar.outline_distances((row.qx, row.qy), lines[row.line_fid])[0] < 1e-8


def test_nearest_line_breaks_near_ties_by_smallest_fid_and_is_null_without_lines(layer):
    roads = {
        3: line((-9, 5), (9, 5)),
        2: line((-9, -5.0009), (0, -5.0009), (9, -5.0005)),
    }
    roads[1] = line((5.0011, -9), (5.0011, 9))
    (row,) = with_nearest_line(
        layer({1: point(0, 0)}), layer(roads), tie=0.001
    ).collect()
    assert (row.line_fid, row.distance) == (2, approx(5.0009))
    (row,) = with_nearest_line(layer({1: point(0, 0)}), layer({})).collect()
    assert (row.fid, row.line_fid, row.distance) == (1, None, None)


def test_prunes_candidate_segments_for_distant_points(layer, table, monkeypatch):
    streets = {y: line(*((10.0 * x, 20.0 * y) for x in range(200))) for y in range(100)}
    coords = [(20_000.0 + 50 * i, 9_000.0) for i in range(20)]
    pair_counts = []
    original_with_foot = nearest._with_foot
    monkeypatch.setattr(
        nearest,
        "_with_foot",
        lambda pairs_df: pair_counts.append(pairs_df.count())
        or original_with_foot(pairs_df),
    )
    rows = find_nearest_lines(
        table("x double, y double", coords), layer(streets)
    ).collect()
    assert [(row.fid, row.qx, row.qy) for row in rows] == [(99, 1990, 1980)] * len(
        coords
    )
    assert sum(pair_counts) < 0.02 * len(coords) * 199 * len(streets)


def test_shortest_exit_paths_from_large_polygon_ignore_holes(layer):
    angles = np.linspace(0, 2 * math.pi, 20_000, endpoint=False)
    shell = [
        (EAST + 3e3 * math.cos(angle), NORTH + 3e3 * math.sin(angle))
        for angle in angles
    ]
    forest = polygon(shell, corners(EAST + 100, NORTH - 50, 100, 100))
    houses = {
        x: rectangle(EAST + x - 1, NORTH - 1, 2, 2)
        for x in (95, 100, 150, 2048, 2999, 3001)
    }
    exit_paths_df = shortest_ways_out(layer(houses), layer({1: forest}))
    distances = dict(exit_paths_df.select("left_fid", F.round("distance", 3)).collect())
    assert distances == {x: 3000 - x for x in (95, 100, 2048, 2999)}
