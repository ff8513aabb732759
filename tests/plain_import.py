"""Row-by-row Python reference implementation of the OSM import, used to verify the Spark jobs."""

from __future__ import annotations

import cmath
import math
from collections import Counter
from itertools import groupby, pairwise
from types import SimpleNamespace

from tests import planar

ELEMENT_TYPES = ("node", "way", "relation")


def utm(lon, lat, central_meridian=15):
    """Project WGS 84 coordinates to Transverse Mercator using a four-term complex series."""
    n = 1 / (2 * 298.257223563 - 1)
    e = 2 * math.sqrt(n) / (1 + n)
    sin_lat = math.sin(math.radians(lat))
    mercator = complex(
        math.atanh(sin_lat) - e * math.atanh(e * sin_lat),
        math.radians(lon - central_meridian),
    )
    zeta = cmath.atan(cmath.sinh(mercator))
    alphas = (
        8.377318206244698e-4,
        7.608527773572307e-7,
        1.197645503329453e-9,
        2.42917060720e-12,
    )
    zeta += sum(alpha * cmath.sin(2 * j * zeta) for j, alpha in enumerate(alphas, 1))
    zeta *= 0.9996 * 6367449.145823415
    return 500_000 + zeta.imag, zeta.real


def current(rows):
    return {row.id: row for row in sorted(rows, key=lambda row: row.version)}


def match_layers(element_type, tags):
    """Return the point or line layers and the area layers that match an element's tags."""
    tags = dict(tags or ())
    non_area_layers = {
        "node": {
            "address": "addr:housenumber" in tags or "addr:street" in tags,
            "power_towers": "power" in tags,
        },
        "way": {
            "waterway": tags.get("waterway")
            in ("stream", "river", "canal", "drain", "ditch"),
            "traffic": "highway" in tags or "railway" in tags,
            "power_lines": "power" in tags,
        },
        "relation": {},
    }[element_type]
    area_layers = {
        "forest": tags.get("landuse") == "forest" or tags.get("natural") == "wood",
        "water": tags.get("natural") == "water" or tags.get("waterway") == "riverbank",
        "building": "building" in tags,
    }
    if (
        element_type == "node"
        or element_type == "relation"
        and tags.get("type") != "multipolygon"
    ):
        area_layers = {}
    return [
        [name for name, matches in layers.items() if matches]
        for layers in (non_area_layers, area_layers)
    ]


class ReferenceImport:
    """The latest version of each element, with the expected ``features`` and ``rejects``."""

    def __init__(self, nodes, ways, relations):
        self.elements = dict(
            zip(ELEMENT_TYPES, map(current, (nodes, ways, relations)), strict=True)
        )
        self.positions = {
            node.id: utm(node.lon, node.lat)
            for node in self.elements["node"].values()
            if node.lon is not None and node.lat is not None
        }
        self.features, self.rejects = {}, {}
        for element_type, elements in self.elements.items():
            for element in elements.values():
                self._import(element_type, element)

    def _import(self, element_type, element):
        non_area_layers, area_layers = match_layers(element_type, element.tags)
        for layer in non_area_layers + area_layers:
            if layer in area_layers:
                shape = self.area(element_type, element)
            elif element_type == "way":
                shape = self.line(element)
            else:
                position = self.positions.get(element.id)
                shape = planar.point(*position) if position else "no_position"
            if isinstance(shape, str):
                self.rejects[layer, element_type, element.id] = shape
                continue
            osm_id = -element.id if element_type == "relation" else element.id
            self.features[layer, osm_id] = SimpleNamespace(
                element_type=element_type,
                element=element,
                tags=dict(element.tags),
                shape=shape,
                area=planar.covered_area([shape]) if layer in area_layers else 0.0,
                length=0.0 if layer in area_layers else shape.outline_length,
            )

    def layer(self, name):
        return {
            key: feature
            for (layer, key), feature in self.features.items()
            if layer == name
        }

    def shapes(self, name):
        return {key: feature.shape for key, feature in self.layer(name).items()}

    def path(self, way):
        positions = (
            self.positions[ref] for ref in way.refs or () if ref in self.positions
        )
        return [position for position, _ in groupby(positions)]

    def line(self, way):
        return (
            planar.line(*self.path(way))
            if len(self.path(way)) > 1
            else "too_few_points"
        )

    def area(self, element_type, element):
        """Return the boundary segments as one shape, or a rejection reason if the area is invalid."""
        if element_type == "way":
            refs = element.refs or ()
            if len(refs) < 4 or refs[0] != refs[-1]:
                return "not_closed"
        ways = [
            self.elements["way"].get(way_id)
            for way_id in way_ids(element_type, element)
        ]
        if None in ways:
            return "missing_way"
        if any(ref not in self.positions for way in ways for ref in way.refs or ()):
            return "missing_node"
        segments = [segment for way in ways for segment in pairwise(self.path(way))]
        if not segments:
            return "too_few_points"
        if any(
            degree % 2
            for degree in Counter(
                end for segment in segments for end in segment
            ).values()
        ):
            return "open_ring"
        shape = planar.Shape(planar.POLYGON, [segments])
        for i, j, a, b, c, d in planar.find_intersecting_segments(
            shape.segments, shape.segments
        ):
            touches_interior = any(
                planar.on_segment(end, a, b) for end in {c, d} - {a, b}
            )
            if i != j and (len({a, b} & {c, d}) != 1 or touches_interior):
                return "invalid_ring"
        return shape

    def edited(self, changes):
        """Return a new import with the change feed applied, and the keys of the applied changes."""
        elements = {name: dict(rows) for name, rows in self.elements.items()}
        applied_keys = set()
        for change in changes:
            existing = elements[change.element_type].get(change.id)
            if existing is None or change.version > existing.version:
                elements[change.element_type][change.id] = change
                applied_keys.add((change.element_type, change.id))
        active_rows = (
            [
                row
                for row in elements[name].values()
                if getattr(row, "action", None) != "delete"
            ]
            for name in ELEMENT_TYPES
        )
        return ReferenceImport(*active_rows), applied_keys

    def ingredients(self, feature):
        """Return the keys of a feature's dependencies: its element, member ways and their nodes."""
        ways = way_ids(feature.element_type, feature.element)
        nodes = {
            ("node", ref)
            for way in ways
            for ref in self.elements["way"][way].refs or ()
        }
        return {
            (feature.element_type, feature.element.id),
            *(("way", way) for way in ways),
            *nodes,
        }


def way_ids(element_type, element):
    if element_type == "relation":
        return {
            member["ref"] for member in element.members or () if member["type"] == "way"
        }
    return {element.id} if element_type == "way" else set()
