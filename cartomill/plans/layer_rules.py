"""Rules that assign OSM elements to layers and map their tags to columns."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit

ANY_VALUE = ()

_SOURCES = {"point": ("node",), "line": ("way",), "area": ("way", "relation")}
_ID_COLUMNS = {"point": "node_id", "line": "way_id", "area": "area_id"}
_GEOMETRY_TYPES = {"point": "POINT", "line": "LINESTRING", "area": "MULTIPOLYGON"}


@dataclass(frozen=True)
class LayerRule:
    """A layer definition that selects elements with an exact match on any tag in ``any_of``.

    ``attributes`` maps each string column to its source tag. Rules are independent, so an element
    can belong to several layers.
    """

    name: str
    kind: Literal["point", "line", "area"]
    any_of: Mapping[str, tuple[str, ...]]
    attributes: Mapping[str, str]

    @property
    def element_types(self) -> tuple[str, ...]:
        """The OSM element types that the layer accepts."""
        return _SOURCES[self.kind]

    @property
    def id_column(self) -> str:
        """The name of the element id column. Relation ids are negated."""
        return _ID_COLUMNS[self.kind]

    @property
    def geometry_type(self) -> str:
        """The geometry type of every feature in the layer."""
        return _GEOMETRY_TYPES[self.kind]

    @property
    def condition(self) -> Column:
        """A predicate that is true when the ``tags`` column matches this rule."""
        predicates = (
            col("tags")[key].isin(*values) if values else col("tags")[key].isNotNull()
            for key, values in self.any_of.items()
        )
        return coalesce(reduce(or_, predicates), lit(False))

    @property
    def columns(self) -> list[Column]:
        """The attribute columns, extracted from ``tags``."""
        return [
            col("tags")[key].alias(column) for column, key in self.attributes.items()
        ]


def _identity_mapping(*keys: str) -> dict[str, str]:
    return {key: key for key in keys}


# OSM tag rules for the eight layers of a topographic map.
RULES = {
    rule.name: rule
    for rule in (
        LayerRule(
            "forest",
            "area",
            {"landuse": ("forest",), "natural": ("wood",)},
            _identity_mapping("name"),
        ),
        LayerRule(
            "water",
            "area",
            {"natural": ("water",), "waterway": ("riverbank",)},
            _identity_mapping("name"),
        ),
        LayerRule(
            "waterway",
            "line",
            {"waterway": ("stream", "river", "canal", "drain", "ditch")},
            {"name": "name", "type": "waterway"}
            | _identity_mapping("tunnel", "layer", "intermittent"),
        ),
        LayerRule(
            "building",
            "area",
            {"building": ANY_VALUE},
            {"name": "name", "house_number": "addr:housenumber"},
        ),
        LayerRule(
            "address",
            "point",
            {"addr:housenumber": ANY_VALUE, "addr:street": ANY_VALUE},
            {
                "street": "addr:street",
                "house_number": "addr:housenumber",
                "postcode": "addr:postcode",
                "city": "addr:city",
            },
        ),
        LayerRule(
            "traffic",
            "line",
            {"highway": ANY_VALUE, "railway": ANY_VALUE},
            _identity_mapping(
                "name",
                "highway",
                "railway",
                "service",
                "usage",
                "tracktype",
                "oneway",
                "bridge",
                "tunnel",
                "layer",
                "ref",
            ),
        ),
        LayerRule(
            "power_lines", "line", {"power": ANY_VALUE}, _identity_mapping("power")
        ),
        LayerRule(
            "power_towers", "point", {"power": ANY_VALUE}, _identity_mapping("power")
        ),
    )
}
ALL_RULES = tuple(RULES.values())
