"""Rigid displacement of polygons away from road symbols, avoiding collisions between polygons."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    hypot,
    isnotnull,
    length,
    lit,
    struct,
    when,
    xxhash64,
)

from cartomill.execution import (
    materialize,
    materialize_with_count,
    evaluate_once,
    run_parallel,
)
from cartomill.functions import cells
from cartomill.functions import geometry as geo
from cartomill.functions.moves import Fan
from cartomill.layer import keeps_srid, srid_of
from cartomill.operators.displacement import index_roads
from cartomill.operators.spatial_join import SpatialIndex

# Geometries larger than _PIECE_BYTES are split into tiles of _PIECE_SIZE metres before joining.
_PIECE_BYTES = 4096
_PIECE_SIZE = 128


@dataclass(frozen=True)
class ClearingRule:
    """Road symbol half-width (``road_half``) and maximum displacement (``max_shift``), in metres.

    Candidate moves are sampled so that every reachable position is less than ``max_shift / 40``
    from a candidate.
    """

    road_half: float = 10.0
    max_shift: float = 30.0

    @property
    def fan(self) -> Fan:
        """Candidate moves. The longest is just under ``max_shift`` to allow for rounding error."""
        return Fan(
            144, tuple(self.max_shift * (1 - 1e-9) * step / 63 for step in range(64))
        )

    @property
    def gap(self) -> float:
        """Clearance between a displaced geometry and road symbols or other geometries."""
        return self.max_shift / 120


DEFAULT_CLEARING_RULE = ClearingRule()


@keeps_srid
def clear_roads(
    areas: DataFrame, roads: DataFrame, rule: ClearingRule = DEFAULT_CLEARING_RULE
) -> DataFrame:
    """Displace each area's ``geom`` away from roads, adding ``status, dx, dy, shift``.

    An area farther than ``road_half`` from every road is ``kept``. Any other is ``moved`` by the
    shortest translation that clears all roads and all other final geometries, or left in place as
    ``stuck`` if there is none. ``areas`` must have a unique ``fid``, and is read more than once.

    Roads and kept areas are static, so the moves they block are computed once. In each iteration,
    all active areas propose their shortest unblocked move in parallel. If two proposals collide,
    the shorter is accepted. Areas that were rejected or whose neighbour moved propose again, until
    no move improves. An area's move only ever gets shorter, which guarantees termination.
    """
    fan = rule.fan
    pieces, road_index = run_parallel(
        areas.sparkSession,
        lambda: materialize(
            areas.select("fid", explode(_split_large_geometry()).alias("piece"))
        ),
        lambda: index_roads(
            roads, rule.road_half + rule.max_shift + rule.gap, srid_of(areas)
        ),
    )
    blocked_by_road = fan.blocked("piece", "road", rule.road_half + rule.gap)
    road_conflicts = materialize(
        road_index.join(pieces, "piece")
        .groupBy("fid")
        .agg(
            F.max(geo.is_within("piece", "road", rule.road_half)).alias("is_covered"),
            fan.blocked_by_any(blocked_by_road).alias("blocked"),
        )
        .filter(col("is_covered"))
    )
    neighbours = materialize(
        _find_neighbour_pieces(pieces, road_conflicts.select("fid", "is_covered"), rule)
    )
    blocked_by_areas = neighbours.filter(~col("may_move")).select(
        "fid", fan.blocked("piece", "other_piece", rule.gap).alias("blocked")
    )
    blocked = road_conflicts.select("fid", "blocked").union(blocked_by_areas)
    blocked = materialize(
        blocked.groupBy("fid").agg(fan.blocked_by_any("blocked").alias("blocked"))
    )
    chosen_moves = _choose_moves(blocked, neighbours.filter(col("may_move")), rule)

    is_moved = col("move") < len(fan)
    status = when(is_moved, "moved").when(~is_moved, "stuck").otherwise("kept")
    move = fan.move(col("move"))
    final_geom = when(is_moved, geo.translate("geom", "dx", "dy")).otherwise(
        col("geom")
    )
    return (
        areas.join(chosen_moves, "fid", "left")
        .withColumn("status", status)
        .withColumns(
            {name: when(is_moved, move[name]).otherwise(0.0) for name in ("dx", "dy")}
        )
        .withColumn("shift", hypot("dx", "dy"))
        .withColumn("geom", final_geom)
        .drop("move")
    )


def _split_large_geometry() -> Column:
    tiles = cells.clip_to_tiles(geo.claimed_ground("geom"), _PIECE_SIZE)["piece"]
    return when(length("geom") > _PIECE_BYTES, tiles).otherwise(array("geom"))


def _find_neighbour_pieces(
    pieces: DataFrame, movable: DataFrame, rule: ClearingRule
) -> DataFrame:
    """Pair each movable area's pieces with the pieces of other areas they could collide with."""
    flagged = materialize(pieces.join(movable, "fid", "left").fillna(False))
    candidates = flagged.toDF("other", "other_piece", "may_move")
    index = SpatialIndex.build(candidates, "other_piece", 2 * rule.max_shift + rule.gap)
    pairs = index.join(flagged.filter(col("is_covered")).drop("is_covered"), "piece")
    in_range = col("may_move") | geo.is_within(
        "piece", "other_piece", rule.max_shift + rule.gap
    )
    return pairs.filter(col("fid") != col("other")).filter(in_range)


def _choose_moves(
    static_blocked: DataFrame, neighbours: DataFrame, rule: ClearingRule
) -> DataFrame:
    """Choose a ``move`` index for each movable area; ``len(fan)`` means it stays in place."""
    fan = rule.fan

    def translate(piece_col: str, move_col: str) -> Column:
        move = fan.move(col(move_col))
        return geo.translate(piece_col, move["dx"], move["dy"])

    state = static_blocked.select("fid", lit(len(fan)).alias("move"))
    active = static_blocked.filter(fan.first_free("blocked") < len(fan)).select("fid")
    while True:
        blocked_by_neighbours = (
            neighbours.join(active, "fid", "left_semi")
            .join(state.toDF("other", "other_move"), "other")
            .select(
                "fid",
                fan.blocked("piece", translate("other_piece", "other_move"), rule.gap),
            )
        )
        proposals, n_proposals = materialize_with_count(
            static_blocked.join(active, "fid", "left_semi")
            .union(blocked_by_neighbours)
            .groupBy("fid")
            .agg(fan.first_free(fan.blocked_by_any("blocked")).alias("proposal"))
            .join(state, "fid")
            .filter(col("proposal") < col("move"))
            .drop("move")
        )
        if n_proposals == 0:
            return state

        # Break ties by hash rather than fid order, or a row of houses would move one per iteration.
        priority, other_priority = (
            struct(col(move_col).alias("move"), xxhash64(id_col).alias("lot"))
            for id_col, move_col in (("fid", "proposal"), ("other", "other_proposal"))
        )
        proposed_geoms = translate("piece", "proposal"), translate(
            "other_piece", "other_proposal"
        )
        rejected = (
            neighbours.join(proposals, "fid")
            .join(proposals.toDF("other", "other_proposal"), "other")
            .filter(other_priority < priority)
            .withColumn(
                "collides", evaluate_once(geo.is_within(*proposed_geoms, rule.gap / 2))
            )
            .filter(col("collides"))
        )
        accepted = proposals.join(rejected.select("fid"), "fid", "left_anti")
        updated = materialize(state.join(accepted, "fid", "left"))
        state = updated.select("fid", coalesce("proposal", "move").alias("move"))
        changed = updated.filter(isnotnull("proposal")).select(
            col("fid").alias("other")
        )
        affected = neighbours.join(changed, "other", "left_semi")
        active = affected.select("fid").union(proposals.select("fid"))
