"""The geometric union as a grouped aggregate."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    floor,
    greatest,
    inline,
    least,
    length,
    lit,
    struct,
)

from cartomill import settings
from cartomill.execution import (
    materialize,
    evaluate_once,
    materialize_sparse_keys,
    row_hash,
)
from cartomill.functions import cells
from cartomill.functions import geometry as geo
from cartomill.layer import keeps_srid
from cartomill.operators.cluster import cluster
from cartomill.operators.numbering import number_rows
from cartomill.operators.seams import stitch_tiles

Aggregations = Mapping[str, Callable[[str], Column]]


@keeps_srid
def dissolve(
    layer: DataFrame, by: Sequence[str], totals: Aggregations | None = None
) -> DataFrame:
    """One row per group, with the union of its shapes. The layer is read more than once.

    ``totals`` maps further columns to an aggregate that can be applied to its own results, such as
    ``F.sum`` or ``F.min``.

    A giant group is united tile by tile, and the tiles are sewn together by cancelling the edges
    that they share, so no task overlays more than a tile's worth of it. The shapes must be areas.
    """
    grouped = layer.withColumn("_group", struct(*by))
    is_giant = F.sum(length("geom")) > settings.UNSTITCHED_BYTES.of(layer)
    unusual, n_unusual = materialize_sparse_keys(
        grouped.groupBy("_group")
        .agg(
            is_giant.alias("_giant"),
            (count("*") > _union_batch_size(layer)).alias("_large"),
        )
        .filter(col("_giant") | col("_large"))
    )
    if n_unusual == 0:
        return dissolve_small(layer, by, totals)
    giants = unusual.filter(col("_giant"))
    if giants.isEmpty():
        return _dissolve_in_batches(layer, by, totals)
    others = _dissolve_in_batches(
        grouped.join(giants, "_group", "left_anti"), by, totals
    )
    sewn = _dissolve_in_tiles(grouped.join(giants, "_group", "left_semi"), totals)
    return others.unionByName(sewn)


def _union_batch_size(layer: DataFrame) -> Column:
    """How many of a group's shapes one task may unite."""
    fitting = floor(settings.UNION_BYTES.of(layer) / avg(length("geom")))
    return greatest(least(fitting, lit(settings.UNION_FAN_IN.of(layer))), lit(2))


def _dissolve_in_tiles(grouped: DataFrame, totals: Aggregations | None) -> DataFrame:
    """Tiles are cut with a margin and trimmed after their union, so cuts cannot open a crack."""
    size, totals = settings.STITCH_TILE_SIZE.of(grouped), totals or {}
    pieces = inline(cells.clip_to_tiles("geom", size, size / 16)).alias("cell", "geom")
    tiles = materialize(grouped.select(col("_group").alias("group"), pieces))
    shapes = stitch_tiles(_dissolve_in_batches(tiles, ["group", "cell"], None), size)
    aggregates = (total(column).alias(column) for column, total in totals.items())
    sums = grouped.groupBy(col("_group").alias("group")).agg(count("*"), *aggregates)
    # A sewn shape can be far larger than estimates of its rows suggest, so none is broadcast.
    return sums.join(shapes.hint("merge"), "group", "left").select(
        "group.*", *totals, "geom"
    )


def _dissolve_in_batches(
    layer: DataFrame, by: Sequence[str], totals: Aggregations | None
) -> DataFrame:
    """Unite large groups in runs along a space-filling curve, until few enough pieces are left."""
    finished = []
    while True:
        layer = layer.withColumn("_group", struct(*by))
        large, n_large = materialize_sparse_keys(
            layer.groupBy("_group")
            .agg(
                count("*").alias("n_shapes"),
                _union_batch_size(layer).alias("_run_length"),
            )
            .filter(col("n_shapes") > col("_run_length"))
            .drop("n_shapes")
        )
        if n_large == 0:
            return reduce(
                DataFrame.unionByName, [*finished, dissolve_small(layer, by, totals)]
            )
        finished.append(
            dissolve_small(layer.join(large, "_group", "left_anti"), by, totals)
        )
        runs = number_rows(
            layer.join(large, "_group"),
            "_rank",
            order_by=[*by, cells.hilbert_index("geom"), row_hash(layer)],
        ).withColumn("_run", floor(col("_rank") / col("_run_length")))
        layer = materialize(dissolve_small(runs, [*by, "_run"], totals))


@keeps_srid
def dissolve_small(
    layer: DataFrame, by: Sequence[str], totals: Aggregations | None = None
) -> DataFrame:
    """Like ``dissolve``, in a single shuffle, for groups that are known to be small."""
    aggregates = [
        total(column).alias(column) for column, total in (totals or {}).items()
    ]
    return (
        layer.groupBy(*by)
        .agg(*aggregates, collect_set("geom").alias("geom"))
        .withColumn("geom", evaluate_once(geo.union("geom")))
    )


def merge_adjacent(
    layer: DataFrame,
    *,
    key: str = "fid",
    label: str = "cluster_id",
    within: Sequence[str] = (),
    totals: Aggregations | None = None,
) -> DataFrame:
    """Unite shapes that share a point, transitively. ``label`` is a group's smallest ``key``."""
    return dissolve(
        cluster(layer, key=key, label=label, within=within), [*within, label], totals
    )
