import math
import random
from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from cartomill import settings
from cartomill.plans.traffic import build_traffic
from tests import planar
from tests.planar import Shape, line

WAYS_SCHEMA = "way_id bigint, highway string, railway string, geom binary"


def reference_chains(lines, classes, tolerance):
    """Build chains one way at a time and return each chain's way IDs and simplified points."""
    degree = Counter(
        end for points in lines.values() for pair in pairwise(points) for end in pair
    )
    ways_by_endpoint = defaultdict(set)
    for way, points in lines.items():
        for end in (points[0], points[-1]):
            ways_by_endpoint[end, classes[way]].add(way)

    chains, visited = {}, set()
    for start_way in sorted(lines):
        if start_way in visited:
            continue
        ways, points = {start_way}, list(lines[start_way])
        for _ in ("forwards", "backwards"):
            while degree[points[-1]] == 2 and (
                adjacent_ways := ways_by_endpoint[points[-1], classes[start_way]] - ways
            ):
                next_line = lines[min(adjacent_ways)]
                points += (
                    next_line if next_line[0] == points[-1] else next_line[::-1]
                )[1:]
                ways |= adjacent_ways
            points.reverse()
        splits = {0, len(points) - 1} | {
            i for i, point in enumerate(points) if degree[point] > 2
        }
        simplified = points[:1]
        for start, end in pairwise(sorted(splits)):
            simplified += planar.douglas_peucker(points[start : end + 1], tolerance)[1:]
        chains[start_way], visited = (ways, simplified), visited | ways
    return chains


@pytest.mark.parametrize("span_points", [280, settings.SPAN_POINTS.default])
def test_long_chains_rings_junctions_and_class_changes(
    table, store, configure, span_points
):
    configure({settings.SPAN_POINTS: span_points})
    rng = random.Random(0)
    road = [(10.0 * i, rng.uniform(0, 14)) for i in range(601)]
    circle = [
        (90 * math.cos(i / 2), 900 + 90 * math.sin(i / 2)) for i in (*range(12), 0)
    ]
    segments = [
        path[i : i + 3] for path in (road, circle) for i in range(0, len(path) - 1, 2)
    ]
    segments += [
        [road[101], (0.0, -99.0)],
        [road[200], (9.0, -99.0)],
        [(55.0, -9.0), (55.0, 99.0)],
    ]
    segments += [[(0.0, 500.0), (2.0, 500.0), (2.0, 502.0), (0.0, 500.0)]]
    ids = rng.sample(range(2**33, 2**34), len(segments))
    lines = {
        way: points[:: rng.choice((1, -1))]
        for way, points in zip(ids, segments, strict=True)
    }
    classes = dict.fromkeys(ids, ("track", None)) | {ids[250]: ("track", "")}

    rows = [(way, *classes[way], line(*points)) for way, points in lines.items()]
    result = build_traffic(table(WAYS_SCHEMA, rows), store).collect()
    assert {
        row.chain_id: (row.n_ways, Shape.read(row.geom).points) for row in result
    } == {
        chain_id: (len(ways), points)
        for chain_id, (ways, points) in reference_chains(lines, classes, 5).items()
    }


def test_empty_input_produces_no_chains(table, store):
    assert build_traffic(table(WAYS_SCHEMA, []), store).collect() == []
