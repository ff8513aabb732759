"""Convert OSM nodes, ways and relations to projected points, lines and areas."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    create_map,
    first,
    get,
    lit,
    max_by,
    posexplode_outer,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
)

from cartomill.execution import evaluate_once
from cartomill.functions import geometry as geo
from cartomill.functions.projection import project_to_utm
from cartomill.layer import with_srid
from cartomill.operators.parts import collect_ordered_points

ELEMENT_TYPES = ("node", "way", "relation")

# Columns specific to each element type, in addition to id, version and tags.
CONTENT_COLUMNS = {"node": ("lon", "lat"), "way": ("refs",), "relation": ("members",)}


class Elements(NamedTuple):
    """One deduplicated DataFrame per element type, in the order of ``ELEMENT_TYPES``."""

    nodes: DataFrame
    ways: DataFrame
    relations: DataFrame

    @classmethod
    def from_rows(cls, df: DataFrame) -> Elements:
        """Split a DataFrame by element type, keeping the latest version of each element."""
        nodes, ways, relations = (
            select_element_type(df, element_type) for element_type in ELEMENT_TYPES
        )
        return cls(
            get_latest_nodes(nodes),
            get_latest_versions(ways),
            get_latest_versions(relations),
        )


def select_element_type(
    df: DataFrame, element_type: str, *extra_columns: str
) -> DataFrame:
    """Select one element type's rows and columns from a DataFrame of mixed types."""
    return df.filter(col("element_type") == element_type).select(
        "id", "version", *CONTENT_COLUMNS[element_type], "tags", *extra_columns
    )


def get_latest_versions(df: DataFrame, key: Sequence[str] = ("id",)) -> DataFrame:
    """Return the latest version of each element. Partial aggregation handles skewed keys."""
    value_columns = (column for column in df.columns if column not in key)
    return df.groupBy(*key).agg(
        *(max_by(name, "version").alias(name) for name in value_columns)
    )


def get_latest_nodes(df: DataFrame) -> DataFrame:
    """Like ``get_latest_versions``, but optimized for nodes, most of which have no tags.

    Versions and positions are resolved by a narrow hash aggregate, and only tagged rows shuffle
    their tags. Spark prunes that side of the join entirely when the tags are not read.
    """
    positions = get_latest_versions(df.select("id", "version", "lon", "lat"))
    tagged = get_latest_versions(
        df.filter(size("tags") > 0).select("id", "version", "tags")
    )
    tags = when(col("tagged_version") == col("version"), col("tags"))
    return positions.join(
        tagged.toDF("id", "tagged_version", "tags"), "id", "left"
    ).select(*positions.columns, tags.otherwise(create_map()).alias("tags"))


def is_closed() -> Column:
    """Return whether a way has at least four node references and ends at its first node."""
    endpoints_match = get("refs", 0) == try_element_at("refs", lit(-1))
    return coalesce((size("refs") >= 4) & endpoints_match, lit(False))


def build_way_lines(ways: DataFrame, nodes: DataFrame, srid: int) -> DataFrame:
    """Replace each way's ``refs`` with ``is_closed``, ``n_missing`` and its projected line ``geom``.

    Missing nodes are skipped, then consecutive duplicate points are removed. The line is null if
    fewer than two points remain.
    """
    passthrough_columns = [
        column for column in ways.columns if column not in ("id", "refs")
    ]
    deduped_points = F.filter(
        "points", lambda point, i: ~point.eqNullSafe(get("points", i - 1))
    )
    lines = (
        ways.select(
            "id",
            struct(*passthrough_columns, is_closed().alias("is_closed")).alias("way"),
            posexplode_outer("refs").alias("place", "node"),
        )
        # Only a way's first row carries its other columns through the join.
        .withColumn("way", when(col("place") > 0, None).otherwise(col("way")))
        .join(nodes.select(_join_key("node"), "lon", "lat"), "node", "left")
        .transform(project_to_utm, srid)
        .groupBy("id")
        .agg(
            first("way", ignorenulls=True).alias("way"),
            (count("node") - count("x")).cast("int").alias("n_missing"),
            collect_ordered_points("place").alias("points"),
        )
        .select(
            "id",
            "way.*",
            "n_missing",
            evaluate_once(geo.line(deduped_points)).alias("geom"),
        )
    )
    return with_srid(lines, srid)


def way_area() -> Column:
    """Return a ``geom, reason`` struct: a ``build_way_lines`` row's area, or why it has none."""
    return (
        when(~col("is_closed"), _null_geometry_with_reason("not_closed"))
        .when(col("n_missing") > 0, _null_geometry_with_reason("missing_node"))
        .otherwise(geo.enclose(array("geom")))
    )


def _null_geometry_with_reason(reason: str) -> Column:
    """Return the ``geom, reason`` struct for an element whose geometry cannot be built."""
    return struct(lit(None).cast("binary").alias("geom"), lit(reason).alias("reason"))


def filter_multipolygons(relations: DataFrame) -> DataFrame:
    """Return the relations tagged ``type=multipolygon``."""
    return relations.filter(col("tags")["type"] == "multipolygon")


def member_way_ids() -> Column:
    """Return the distinct ids of a relation's member ways."""
    return array_distinct(
        F.filter("members", lambda member: member["type"] == "way")["ref"]
    )


def build_relation_areas(relations: DataFrame, lines: DataFrame) -> DataFrame:
    """Replace each relation's ``members`` with ``n_ways`` and its area ``geom`` or failure ``reason``.

    ``lines`` is the output of ``build_way_lines`` for at least the member ways. Member roles, order
    and direction are ignored: the area is the region enclosed by their segments.
    """
    passthrough_columns = [
        column for column in relations.columns if column != "members"
    ]
    area = (
        when(col("n_found") < col("n_ways"), _null_geometry_with_reason("missing_way"))
        .when(col("n_missing") > 0, _null_geometry_with_reason("missing_node"))
        .otherwise(geo.enclose(sort_array("outlines")))
    )
    return (
        relations.select(
            "id",
            struct(*passthrough_columns).alias("relation"),
            posexplode_outer(member_way_ids()).alias("place", "way"),
        )
        .withColumn("relation", when(col("place") > 0, None).otherwise(col("relation")))
        .join(lines.select(_join_key("way"), "n_missing", "geom"), "way", "left")
        .groupBy("id")
        .agg(
            first("relation", ignorenulls=True).alias("relation"),
            count("way").cast("int").alias("n_ways"),
            count("n_missing").alias("n_found"),
            F.sum("n_missing").alias("n_missing"),
            collect_list("geom").alias("outlines"),
        )
        .withColumn("area", evaluate_once(area))
        .select("relation.*", "n_ways", "area.*")
    )


def _join_key(name: str) -> Column:
    """Return the id as a generated column, forcing a separate shuffle for a join on it.

    Adaptive query execution needs this to split the skewed partition of a heavily referenced element.
    """
    return evaluate_once(col("id")).alias(name)
