"""Synthetic shapes for testing operators against brute-force implementations."""

from __future__ import annotations

import random

from cartomill import settings
from tests.planar import corners, line, point, polygon, rectangle, combine_shapes

# Use realistically large coordinates to expose floating-point precision loss.
EAST, NORTH = 400_000, 5_600_000

# Thresholds low enough for a few hundred rows to exercise every code path for skewed or large data.
LOW_LIMIT_SETTINGS = {
    settings.CELL_CAPACITY: 12,
    settings.UNION_FAN_IN: 8,
    settings.LOCAL_GRAPH_EDGES: 10,
    settings.BROADCAST_ROWS: 0,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


def make_edge_case_shapes(seed):
    """Generate a dense cluster, overlaps, duplicates, cell-edge contacts and multi-cell shapes."""
    uniform = random.Random(seed).uniform
    shapes = [
        rectangle(
            uniform(-3000, 3000), uniform(-3000, 3000), uniform(1, 400), uniform(1, 400)
        )
        for _ in range(40)
    ]
    shapes += [
        rectangle(
            uniform(1100, 1300), uniform(1100, 1300), uniform(2, 14), uniform(2, 14)
        )
        for _ in range(150)
    ]
    shapes += [
        rectangle(uniform(-2100, -2000), uniform(2000, 2100), 90, 90) for _ in range(30)
    ]
    shapes += [rectangle(-700, -700, 30, 30)] * 60
    shapes += [rectangle(x, y, 16, 16) for x in (4080, 4096) for y in (-16, 0)]
    shapes += [
        line(*((uniform(-9000, 9000), uniform(-9000, 9000)) for _ in range(3)))
        for _ in range(4)
    ]
    shapes += [
        line(*((-3000 + 90 * i, 5120 + uniform(-99, 99)) for i in range(70)))
        for _ in range(2)
    ]
    shapes += [point(uniform(1100, 1300), uniform(1100, 1300)) for _ in range(10)] + [
        point(4096, 0)
    ]
    shapes += [
        polygon(corners(-9000, -9000, 5000, 5000), corners(-8000, -8000, 3000, 3000))
    ]
    shapes += [
        rectangle(-7000, -7000, 9, 9),
        combine_shapes(rectangle(0, 0, 5, 5), rectangle(9e5, 9e5, 5, 5)),
    ]
    random.Random(seed).shuffle(shapes)
    return dict(enumerate(shapes, -20))
