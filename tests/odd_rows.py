"""Synthetic edge cases for every raw table: nulls, duplicates, invalid geometries, ties and boundary values."""

from __future__ import annotations

from itertools import cycle

from tests import village
from tests.planar import (
    POINT,
    Shape,
    corners,
    line,
    point,
    polygon,
    rectangle,
    combine_shapes,
)
from tests.village import HOUSE_TAGS, START_TIME, make_change_row, ring

# Large enough to avoid collisions with the IDs in the sample tables.
ID_OFFSET = 2**50

NAMES = (None, "", " ", "Mühle", "Mühle", 'two\nlines, "quoted"', "Ａ", "\U0001f332")

AREAS = [
    polygon(),
    # Invalid: a self-intersecting ring, a hole outside its shell, overlapping polygons.
    polygon([(0, 900), (20, 920), (20, 900), (0, 930)]),
    polygon(corners(100, 900, 20, 20), corners(150, 900, 5, 5)),
    combine_shapes(rectangle(200, 900, 20, 20), rectangle(210, 910, 20, 20)),
    # Duplicates in the corner of a map sheet; the last has reversed winding and redundant vertices.
    *[rectangle(0, 0, 40, 30)] * 5,
    polygon([(40, 30), (40, 15), (40, 0), (40, 0), (0, 0), (0, 30)]),
    # Touching at a corner, touching along an edge between vertices, and gaps of exactly 15, 20 and 50 m.
    rectangle(40, 30, 30, 30),
    rectangle(70, 35, 30, 20),
    *(rectangle(x, 30, 30, 30) for x in (115, 165, 245)),
    # Areas at the thresholds.
    rectangle(0, 200, 10, 5),
    rectangle(100, 200, 20, 5),
    rectangle(200, 200, 12, 13),
    rectangle(300, 200, 17, 18),
    # Across a sheet boundary: a hole with an island, and a separate, disjoint feature in that hole.
    combine_shapes(
        polygon(corners(-100, 400, 300, 300), corners(-50, 450, 200, 200)),
        rectangle(80, 580, 30, 30),
    ),
    rectangle(-10, 490, 9, 9),
    # A hole that touches its shell, and one that falls outside its shell after simplification.
    polygon(corners(400, 400, 60, 60), [(400, 430), (420, 420), (420, 440)]),
    polygon(
        [(600, 400), (650, 398), (700, 400), (700, 460), (600, 460)],
        [(650, 399), (670, 440), (630, 440)],
    ),
]

ROADS = [
    line(),
    line((0, 900), (0, 900)),
    line((0, 0), (1000, 0)),
    line((0, 0), (1000, 0)),
    line((500, 0), (500, -200), (500, -200), (600, -300)),
    line((0, 85), (300, 85)),
    line((800, 400), (820, 400), (820, 420), (800, 420), (800, 400)),
    line((-9000, -9000), (9000, 12000)),
    line((1000, 0), (1300, 0)),
]
ROAD_CLASSES = (
    "track",
    "secondary",
    "residential",
    "tertiary",
    "Residential",
    None,
    "unclassified",
)

GUIDEPOSTS = [
    Shape(POINT, []),
    *[point(700, 5)] * 3,
    *(
        point(x, y)
        for x, y in ((750, 0), (850, 20), (950, -45), (400, 45.5), (100, 42.5))
    ),
    point(812, 410),
]

POWER_LINES = [
    line(),
    line((0, 900), (0, 900)),
    line((600, 0), (700, 10), (700, 10), (800, 20), (900, 21)),
    line((50, -200), (60, 300)),
    line((350, -14), (450, -14), (400, -150), (350, -14)),
]

TRIANGLE = "POLYGON((0 0,40 0,0 40,0 0))"
TEXTS = [
    (None, None),
    ("forest", " \t"),
    ("forest", TRIANGLE),
    ("building", f"SRID=32633;{TRIANGLE[:-4]}"),
    ("building", "SRID=32633;POLYGON((0 0,9 9,9 0,0 9,0 0))"),
    ("Forest", f"\n srid=32633; {TRIANGLE.lower()} "),
    ("building", "SRID=32633;POLYGON((0 0,2 0,2 2,0 2,0 0))"),
    ("forest", "SRID=32633;POLYGON((0 0,2 0,2 2,0 2,0 0))"),
    ("", "SRID=32633;POINT EMPTY"),
]


def features(shapes, x_offset, y_offset, *attributes):
    """Build rows with negative fids for a null geometry and each translated shape."""
    indexed_shapes = enumerate(
        [None, *(shape.moved(x_offset, y_offset) for shape in shapes)], -100
    )
    attribute_cycles = [cycle(choices) for choices in attributes]
    return [(fid, *map(next, attribute_cycles), shape) for fid, shape in indexed_shapes]


def add_duplicates(rows):
    return rows + rows[::2]


def elements(fields_by_id):
    return [
        (ID_OFFSET + key, *fields, 2, START_TIME, None)
        for key, fields in fields_by_id.items()
    ]


def offset_ids(ids):
    return [ID_OFFSET + key for key in ids]


NODE_TAGS = {
    144: {"addr:housenumber": "", "power": "pole"},
    145: {"addr:city": "Nowhere"},
}
NODES = {
    key: (*village.node_position(key), NODE_TAGS.get(key, {}))
    for key in range(100, 200)
}
WAYS = {
    key: (offset_ids(refs), tags)
    for key, (refs, tags) in village.EDGE_CASE_WAYS.items()
}
RELATIONS = {
    key: (
        [(member_type, ID_OFFSET + ref, role) for member_type, ref, role in members],
        tags,
    )
    for key, (members, tags) in village.EDGE_CASE_RELATIONS.items()
}
OUTDATED_ADDRESS = (
    ID_OFFSET + 100,
    15.5,
    51.5,
    {"addr:street": "Gone Lane"},
    1,
    START_TIME,
    7,
)

EDITS = [
    make_change_row("node", ID_OFFSET + 144, 2),
    make_change_row("node", ID_OFFSET + 998, 1, uid=None),
    make_change_row("node", ID_OFFSET + 999, 1, {}, at=(15.001, 51.001), minute=30),
    make_change_row(
        "node",
        ID_OFFSET + 122,
        3,
        {"addr:street": "Lost Lane"},
        at=(None, None),
        minute=61,
    ),
    make_change_row("way", ID_OFFSET + 13, 4, HOUSE_TAGS, refs=offset_ids(ring(170))),
    make_change_row("way", ID_OFFSET + 13, 3),
    make_change_row("way", ID_OFFSET + 5, 3, HOUSE_TAGS, refs=None),
]

EDGE_CASE_ROWS = {
    "forest": features(AREAS, 500_000, 5_700_000, [1], NAMES),
    "water": features(AREAS, 500_040, 5_700_000, [1], NAMES),
    "building": features(AREAS, 500_000, 5_700_000, [1], NAMES, NAMES[::-1]),
    "highway": add_duplicates(features(ROADS, 500_000, 4_700_000, ROAD_CLASSES)),
    "guidepost": add_duplicates(features(GUIDEPOSTS, 500_000, 4_700_000)),
    "power_line": add_duplicates(features(POWER_LINES, 500_000, 4_700_000)),
    "shape_texts": add_duplicates(
        [(ID_OFFSET + 5 * index, *text) for index, text in enumerate(TEXTS)]
    ),
    "osm_nodes": [*add_duplicates(elements(NODES)), OUTDATED_ADDRESS],
    "osm_ways": add_duplicates(elements(WAYS)),
    "osm_relations": add_duplicates(elements(RELATIONS)),
    "osm_changes": add_duplicates(EDITS),
    "osm_files": [
        (-1, "../same name", "xml", b""),
        (-2, "../same name", "pbf", b"made-up junk"),
    ],
}
