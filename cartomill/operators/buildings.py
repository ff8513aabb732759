"""Building generalization: merge buildings into blocks and simplify, preserving right angles."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from cartomill.execution import evaluate_once
from cartomill.functions import geometry as geo
from cartomill.layer import keeps_srid
from cartomill.operators.dissolve import Aggregations, merge_adjacent

OUTCOMES = ("simplified", "restored", "square", "dropped")


@dataclass(frozen=True)
class BuildingGeneralizationParams:
    """Generalization parameters for one map scale, in metres and square metres.

    The mitred offsets ``steps`` remove narrow wings and fill notches; Visvalingam-Whyatt then drops
    vertices with an effective area below ``corner_area``. A block that collapses under the offsets
    is restored if its area is at least ``restore_area``, or else replaced by a square with side
    ``square_side`` if its area exceeds ``square_area``.
    """

    steps: tuple[float, ...] = (-3.0, 1.0, 5.0, -3.0)
    corner_area: float = 3.0
    restore_area: float = 100.0
    square_area: float = 50.0
    square_side: float = 8.0

    def scaled(self, factor: float) -> BuildingGeneralizationParams:
        """Return the parameters for a map scale that is ``factor`` times smaller."""
        return BuildingGeneralizationParams(
            steps=tuple(step * factor for step in self.steps),
            corner_area=self.corner_area * factor**2,
            restore_area=self.restore_area * factor**2,
            square_area=self.square_area * factor**2,
            square_side=self.square_side * factor,
        )


DEFAULT_BUILDING_PARAMS = BuildingGeneralizationParams()


def merge_blocks(buildings: DataFrame, aggs: Aggregations | None = None) -> DataFrame:
    """Merge valid buildings that intersect or touch, returning ``block_id, n_buildings, geom``.

    ``block_id`` is the smallest member ``fid``. ``aggs`` specifies additional aggregations, as in
    ``dissolve``.
    """
    aggs = aggs or {}
    members = buildings.select(
        "fid", "geom", lit(1).cast("long").alias("n_buildings"), *aggs
    )
    return merge_adjacent(
        members, label="block_id", totals={"n_buildings": F.sum, **aggs}
    )


@keeps_srid
def simplify_blocks(
    blocks: DataFrame, recipe: BuildingGeneralizationParams = DEFAULT_BUILDING_PARAMS
) -> DataFrame:
    """Simplify each block's geometry, adding its original ``block_area`` and its ``outcome``.

    The outcome is one of ``OUTCOMES``; a dropped block keeps its row, with a null geometry.
    """
    outcome = (
        when(col("_smooth").isNotNull(), "simplified")
        .when(col("block_area") >= recipe.restore_area, "restored")
        .when(col("block_area") > recipe.square_area, "square")
        .otherwise("dropped")
    )
    side = lit(float(recipe.square_side))
    square = geo.rectangle(
        geo.centroid("geom"), side, side, geo.smallest_rectangle("geom").azimuth
    )
    generalized_geom = when(col("outcome") == "square", square).when(
        col("outcome") != "dropped",
        geo.simplify_by_area(coalesce("_smooth", "geom"), recipe.corner_area),
    )
    return (
        blocks.select(
            "*",
            geo.area("geom").alias("block_area"),
            evaluate_once(geo.offset("geom", recipe.steps, "mitre", "flat")).alias(
                "_smooth"
            ),
        )
        .withColumn("outcome", outcome)
        .withColumn("geom", generalized_geom)
        .drop("_smooth")
    )
