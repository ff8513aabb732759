"""Compare simplification methods across layers and find the tolerance for a vertex budget."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    expr,
    lit,
    map_from_arrays,
    zeroifnull,
)

from cartomill.execution import evaluate_once
from cartomill.functions import geometry as geo
from cartomill.layer import keeps_srid


@keeps_srid
def thin(layer: DataFrame, simplified: Column) -> DataFrame:
    """Replace ``geom`` with ``simplified`` and add ``points_before`` and ``points_after``."""
    return (
        layer.withColumn("points_before", geo.n_points("geom"))
        .withColumn("geom", evaluate_once(simplified))
        .withColumn("points_after", zeroifnull(geo.n_points("geom")))
    )


@keeps_srid
def variants(layer: DataFrame, recipes: Mapping[str, Column]) -> DataFrame:
    """Return one row per feature and ``variant``, with ``source_area`` and ``source_points``."""
    geoms_by_variant = map_from_arrays(lit(list(recipes)), array(*recipes.values()))
    return layer.select(
        *(column for column in layer.columns if column != "geom"),
        geo.area("geom").alias("source_area"),
        geo.n_points("geom").alias("source_points"),
        explode(geoms_by_variant).alias("variant", "geom"),
    )


def land_cover_variants(distance: float = 5.0, area: float = 25.0) -> dict[str, Column]:
    """Return nine generalization variants for natural shapes, using round ``distance`` offsets."""
    offset_factors = {
        "shrink": (-1,),
        "open": (-1, 1),
        "grow": (1,),
        "close": (1, -1),
        "open_close": (-1, 2, -1),
    }
    return _build_variants(offset_factors, "round", distance, area)


def building_variants(distance: float = 3.0, area: float = 9.0) -> dict[str, Column]:
    """Return nine generalization variants for rectilinear shapes, using mitred ``distance`` offsets."""
    offset_factors = {
        "recipe": (-1, 1 / 3, 5 / 3, -1),
        "shrink": (-1,),
        "open": (-1, 1),
        "open_grow": (-1, 1, 1),
        "open_close": (-1, 1, 1, -1),
    }
    return _build_variants(offset_factors, "mitre", distance, area)


def _build_variants(
    offset_factors: Mapping[str, tuple[float, ...]],
    join_style: geo.JoinStyle,
    distance: float,
    area: float,
) -> dict[str, Column]:
    offsets = {
        name: geo.offset("geom", [factor * distance for factor in factors], join_style)
        for name, factors in offset_factors.items()
    }
    return {
        "original": col("geom"),
        "dp": geo.simplify_by_distance("geom", distance),
        "vw": geo.simplify_by_area("geom", area),
        **offsets,
        "open_close_vw": geo.simplify_by_area(offsets["open_close"], area),
    }


def find_tolerance_for_budget(
    lines: DataFrame, max_fraction: float = 0.5, step: float = 0.5
) -> float:
    """Return the smallest tolerance that keeps at most ``max_fraction`` of the interior vertices.

    The result is a positive multiple of ``step``. It is computed in one pass, as a percentile of
    the tolerances at which Douglas-Peucker removes each vertex. The aggregation buffer holds one
    count per multiple, not per vertex.
    """
    multiples = lines.select(
        explode(geo.vanishing_tolerances("geom")).alias("tolerance")
    ).select(ceil(col("tolerance") / step).alias("multiple"))
    # The DataFrame API has no function for the discrete percentile.
    percentile = expr(
        f"percentile_disc({1 - max_fraction}D) WITHIN GROUP (ORDER BY multiple)"
    )
    return step * max(1, multiples.agg(percentile).first()[0] or 0)
