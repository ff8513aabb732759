"""Generalize roads and railways by merging ways into continuous lines and simplifying them.

OSM splits a road wherever one of its tags changes. Simplifying each way separately would keep
redundant endpoints, and simplifying without preserving junctions would break network connectivity.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    posexplode,
    reverse,
    size,
    sort_array,
    transform,
    when,
)

from cartomill.execution import parallel_map, materialize
from cartomill.functions import geometry as geo
from cartomill.layer import srid_of, with_srid
from cartomill.operators.chains import order_chains
from cartomill.operators.long_lines import simplify_pieces
from cartomill.operators.numbering import number_rows
from cartomill.operators.parts import POSITION_COLUMNS, explode_vertices
from cartomill.sources.store import FID, Store

MAP_TRAFFIC = "map/traffic"
TOLERANCE = 5.0
CLASS_COLUMNS = ("highway", "railway")


def build_traffic(
    lines: DataFrame, store: Store, tolerance: float = TOLERANCE
) -> DataFrame:
    """Overwrite the map's traffic table with simplified chains of the imported ``lines``.

    Chain endpoints and junctions are preserved, and the sections between them are simplified with
    Douglas-Peucker. A whole chain is gathered in a single task only after simplification.
    """
    ways = materialize(chain_ways(lines))
    simplified_df = simplify_pieces(_split_at_junctions(ways), tolerance).toDF(
        "chain_id", "geom"
    )
    chains = (
        ways.groupBy("chain_id", *CLASS_COLUMNS)
        .agg(
            count("*").alias("n_ways"), F.sum(geo.length("geom")).alias("source_length")
        )
        .join(simplified_df, "chain_id")
    )
    return store.replace(
        MAP_TRAFFIC, number_rows(with_srid(chains, srid_of(lines))), FID
    )


def chain_ways(
    lines: DataFrame, class_columns: Sequence[str] = CLASS_COLUMNS
) -> DataFrame:
    """Assign each way a ``chain_id``, a zero-based ``rank`` in the chain and a ``reversed`` flag.

    A junction is a position where more than two segments end. Two ways are linked at a shared
    endpoint if it is not a junction and they match on ``class_columns``. A chain takes its id and
    direction from the way with the lowest ``way_id``.

    ``stops`` holds the indexes of a way's interior vertices that are junctions. ``metres_before``,
    ``segments_before`` and ``stops_before`` are cumulative sums over the chain's preceding ways.
    """
    lines = lines.select(
        "way_id", *class_columns, "geom", geo.n_points("geom").alias("n_points")
    )
    vertices = explode_vertices(lines)
    is_last = col("pid") == col("n_points")
    is_endpoint = (col("pid") == 1) | is_last
    junctions = materialize(
        vertices.groupBy(POSITION_COLUMNS)
        .agg(F.sum(when(is_endpoint, 1).otherwise(2)).alias("n_segments"))
        .filter(col("n_segments") > 2)
    )
    interior_junctions = (
        vertices.filter(~is_endpoint)
        .join(junctions, POSITION_COLUMNS, "left_semi")
        .groupBy("way_id")
        .agg(sort_array(collect_list(col("pid") - 1)).alias("stops"))
    )
    endpoint_id = 2 * col("way_id") + is_last.cast("long")
    links = (
        vertices.filter(is_endpoint)
        .groupBy(*POSITION_COLUMNS, *class_columns)
        .agg(F.min(endpoint_id).alias("one_end"), F.max(endpoint_id).alias("other_end"))
        .filter(col("one_end") != col("other_end"))
        .join(junctions, POSITION_COLUMNS, "left_anti")
    )
    ways = lines.join(interior_junctions, "way_id", "left").withColumn(
        "stops", coalesce("stops", array())
    )
    ways, links = parallel_map(lines.sparkSession, materialize, [ways, links])

    sum_columns = {
        "metres_before": geo.length("geom"),
        "segments_before": (col("n_points") - 1).cast("long"),
        "stops_before": size("stops").cast("long"),
    }
    parts = ways.withColumns(sum_columns).select(
        col("way_id").alias("part"), *sum_columns
    )
    ranked_parts = order_chains(parts, links, list(sum_columns))
    return ways.join(
        ranked_parts.withColumnsRenamed({"part": "way_id", "chain": "chain_id"}),
        "way_id",
    )


def _split_at_junctions(ways: DataFrame) -> DataFrame:
    """Orient each way along its chain and split it at interior junctions for simplification."""
    last_index = col("n_points") - 1
    is_reversed = col("reversed")
    points = geo.vertices("geom")
    reversed_indexes = reverse(transform("stops", lambda index: last_index - index))
    split_indexes = when(is_reversed, reversed_indexes).otherwise(col("stops"))
    # Every way after the first skips its first vertex, which the previous way already includes.
    starts = array_prepend(split_indexes, (col("rank") > 0).cast("int"))
    spans = arrays_zip(
        starts.alias("start"), array_append(split_indexes, last_index).alias("end")
    )
    start = col("span.start")
    end = col("span.end")
    return (
        ways.withColumn("points", when(is_reversed, reverse(points)).otherwise(points))
        .select("*", posexplode(spans).alias("piece", "span"))
        .select(
            col("chain_id").alias("line"),
            (col("stops_before") + col("piece")).alias("section"),
            (col("segments_before") + start).alias("place"),
            F.slice("points", start + 1, end - start + 1).alias("points"),
        )
    )
