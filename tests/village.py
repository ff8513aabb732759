"""Synthetic OSM elements and change feed rows for a test village."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from cartomill.sources.tables import TABLES

START_TIME = datetime(2025, 3, 1, tzinfo=UTC)
HOUSE_TAGS = {"building": "yes"}
WOOD_TAGS = {"type": "multipolygon", "natural": "wood"}


def node_position(node_id):
    """Return (lon, lat) on a grid of roughly 70 x 110 m cells; node 123 is in column 2, row 3."""
    return 15 + node_id // 10 % 10 / 1000, 51 + node_id % 10 / 1000


def ring(corner, size=1):
    return [corner, corner + 10 * size, corner + 11 * size, corner + size, corner]


def members(*way_ids):
    return [("way", way_id, "") for way_id in way_ids]


# Rings that are split, reversed, nested, touching, unclosed, self-intersecting or incomplete.
EDGE_CASE_WAYS = {
    1: (ring(100, 9), {}),
    2: (ring(122, 5)[:3], {}),
    3: (ring(122, 5)[:1:-1], {}),
    4: (ring(144), {"building": "no", "landuse": "forest", "power": "substation"}),
    5: (ring(155), {"landuse": "Forest"}),
    6: (ring(154), {}),
    10: ([100, 110, 111], HOUSE_TAGS),
    11: ([100, 110, 999, 101, 100], HOUSE_TAGS | {"highway": ""}),
    12: ([100, 100, 100, 100], HOUSE_TAGS | {"railway": "rail"}),
    13: ([100, 111, 110, 101, 100], HOUSE_TAGS),
    14: ([100, 110, 111, 110, 100], HOUSE_TAGS),
    15: ([111, 110, 100, 101, 111, 121, 122, 112, 111], HOUSE_TAGS),
    16: ([], {"waterway": "ditch"}),
}
EDGE_CASE_RELATIONS = {
    1: (members(3, 4, 1, 2, 1) + [("node", 999, "label")], WOOD_TAGS),
    2: (members(4, 5), WOOD_TAGS),
    3: (members(4, 6), WOOD_TAGS),
    4: (members(1, 2), WOOD_TAGS),
    5: (members(11, 999), WOOD_TAGS),
    6: (members(11), WOOD_TAGS),
    7: ([], WOOD_TAGS),
    8: (members(1), {"type": "boundary", "natural": "wood"}),
}


def write_elements(table, folder, ways, relations=None, node_tags=None):
    """Write grid nodes and the given ways and relations (``id: (content, tags)``) at version 2."""
    nodes = {
        node_id: (*node_position(node_id), (node_tags or {}).get(node_id, {}))
        for node_id in range(100, 200)
    }
    for table_name, elements in (
        ("osm_nodes", nodes),
        ("osm_ways", ways),
        ("osm_relations", relations or {}),
    ):
        rows = [
            (osm_id, *fields, 2, START_TIME, None)
            for osm_id, fields in elements.items()
        ]
        table(TABLES[table_name].schema, rows).coalesce(1).write.parquet(
            f"{folder}/{table_name}.parquet", "append"
        )
    return str(folder)


def make_change_row(
    element_type, osm_id, version, tags=None, *, minute=0, delay=0, uid=1, **fields
):
    """Build a change feed row: a delete if ``tags`` is None, otherwise a modify."""
    event_time = START_TIME + timedelta(minutes=minute)
    has_position = element_type == "node" and tags is not None
    lon, lat = fields.get("at", node_position(osm_id)) if has_position else (None, None)
    action = "delete" if tags is None else "modify"
    return (
        osm_id,
        element_type,
        action,
        event_time + timedelta(minutes=delay),
        version,
        event_time,
        uid,
        lon,
        lat,
        fields.get("refs"),
        fields.get("members"),
        tags,
    )
