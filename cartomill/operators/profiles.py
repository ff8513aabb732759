"""Data profiling for choosing import rules, symbol sizes and generalization parameters."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    floor,
    grouping,
    inline,
    lit,
    min_by,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from cartomill.execution import materialize_with_metrics
from cartomill.functions import geometry as geo
from cartomill.layer import srid_of
from cartomill.operators.buildings import (
    DEFAULT_BUILDING_PARAMS,
    OUTCOMES,
    BuildingGeneralizationParams,
    merge_blocks,
    simplify_blocks,
)
from cartomill.operators.displacement import (
    DisplacementRule,
    find_collisions,
    index_roads,
)
from cartomill.operators.parts import POSITION_COLUMNS, with_position


def tag_profile(elements: DataFrame) -> DataFrame:
    """Compute ``n_elements, n_values, n_accounts, top_value`` per ``element_type`` and ``tag_key``.

    Pre-aggregating by value and by account spreads skewed keys across all tasks while keeping
    every metric exact.
    """
    key = ["element_type", "tag_key"]
    frequency_order = when(col("per_value"), struct(-col("n"), "value"))
    return (
        elements.select(
            "element_type", "uid", explode("tags").alias("tag_key", "value")
        )
        .groupingSets([[*key, "value"], [*key, "uid"]], *key, "value", "uid")
        .agg(count("*").alias("n"), (grouping("uid") == 1).alias("per_value"))
        .groupBy(key)
        .agg(
            F.sum(when(col("per_value"), col("n"))).alias("n_elements"),
            count("value").alias("n_values"),
            count("uid").alias("n_accounts"),
            min_by("value", frequency_order).alias("top_value"),
        )
    )


def compute_conflict_rates(
    points: DataFrame,
    roads: DataFrame,
    symbol_halves: Sequence[int],
    road_halves: Sequence[int],
) -> DataFrame:
    """Compute the colliding ``share`` of ``n_points`` for each ``symbol_half`` and ``road_half``.

    A single join at the largest sizes covers every combination, so the rates are exact.
    """
    widest_rule = DisplacementRule(
        symbol_half=max(symbol_halves), road_half=max(road_halves)
    )
    road_index = index_roads(roads, widest_rule.conflict_distance, srid_of(points))
    positions, metrics = materialize_with_metrics(
        with_position(points).groupBy(POSITION_COLUMNS).agg(count("*").alias("weight")),
        points=zeroifnull(F.sum("weight")),
    )
    sizes = list(product(symbol_halves, road_halves))
    squares = {half: geo.square(col("x"), col("y"), half) for half in symbol_halves}
    hit_flags = (
        F.max(geo.is_within(squares[s], "road", r)).alias(f"hit_{s}_{r}")
        for s, r in sizes
    )

    def build_rate_struct(symbol_half: int, road_half: int) -> Column:
        n_hits = F.sum(when(col(f"hit_{symbol_half}_{road_half}"), col("weight")))
        n_points = lit(metrics["points"]).cast("long")
        return struct(
            lit(symbol_half).alias("symbol_half"),
            lit(road_half).alias("road_half"),
            n_points.alias("n_points"),
            try_divide(zeroifnull(n_hits), n_points).alias("share"),
        )

    return (
        find_collisions(positions, road_index, widest_rule)
        .groupBy(*POSITION_COLUMNS, "weight")
        .agg(*hit_flags)
        .agg(array(*(build_rate_struct(*size) for size in sizes)).alias("rates"))
        .select(inline("rates"))
    )


def compute_building_losses(
    buildings: DataFrame,
    tile_size: int = 1000,
    params: BuildingGeneralizationParams = DEFAULT_BUILDING_PARAMS,
) -> DataFrame:
    """Summarize block outcomes per tile, with point count and area before and after generalization.

    Each block is assigned entirely to the tile containing its bounding box's lower-left corner.
    """
    with_counts = buildings.withColumn("points_before", geo.n_points("geom"))
    blocks = merge_blocks(with_counts, {"points_before": F.sum}).withColumn(
        "box", geo.bbox("geom")
    )
    return (
        simplify_blocks(blocks, params)
        .groupBy(
            floor(col("box.xmin") / tile_size).cast("int").alias("tile_x"),
            floor(col("box.ymin") / tile_size).cast("int").alias("tile_y"),
        )
        .agg(
            F.sum("n_buildings").alias("n_buildings"),
            *(count_if(col("outcome") == name).alias(f"n_{name}") for name in OUTCOMES),
            F.sum("points_before").alias("points_before"),
            F.sum("block_area").alias("area_before"),
            F.sum(zeroifnull(geo.n_points("geom"))).alias("points_after"),
            F.sum(zeroifnull(geo.area("geom"))).alias("area_after"),
        )
    )
