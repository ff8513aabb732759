"""Streaming feature ingestion. Jobs upsert by key, so replays and retries are idempotent."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cartomill.execution import materialize, run_parallel
from cartomill.layer import srid_of
from cartomill.operators.displacement import (
    GUIDEPOST_RULE,
    DisplacementRule,
    displace,
    index_roads,
)
from cartomill.operators.parts import as_point_layer, with_position
from cartomill.operators.validation import filter_valid
from cartomill.plans.blocks import update_blocks
from cartomill.plans.intake import SHAPE_KEY, SHAPES, quarantine_table_name
from cartomill.sources import ewkt
from cartomill.sources.store import FID, Store
from cartomill.streaming.runner import CATCH_UP, Trigger, follow

BLOCKS_TABLE = "live/block"
DISPLACED_GUIDEPOSTS_TABLE = "live/guidepost"


def start_building_stream(
    buildings: DataFrame, store: Store, trigger: Trigger = CATCH_UP
) -> StreamingQuery:
    """Incrementally update the stored blocks. A new building can merge several existing blocks."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        update_blocks(store, BLOCKS_TABLE, batch_df.distinct())

    return follow(
        filter_valid(buildings.select("fid", "geom")),
        store,
        BLOCKS_TABLE,
        process_batch,
        trigger,
    )


def start_guidepost_stream(
    guideposts: DataFrame,
    roads: DataFrame,
    store: Store,
    rule: DisplacementRule = GUIDEPOST_RULE,
    trigger: Trigger = CATCH_UP,
) -> StreamingQuery:
    """Displace incoming guideposts from ``roads``, which must be valid and are indexed once."""
    srid = srid_of(guideposts)
    road_index = index_roads(roads, rule.conflict_distance, srid).stored()

    def process_batch(batch_df: DataFrame, _: int) -> None:
        displaced_df = displace(batch_df.distinct(), road_index, rule)
        store.merge(DISPLACED_GUIDEPOSTS_TABLE, as_point_layer(displaced_df, srid), FID)

    points = with_position(filter_valid(guideposts.select("fid", "geom")))
    return follow(points, store, DISPLACED_GUIDEPOSTS_TABLE, process_batch, trigger)


def start_shape_text_stream(
    ewkt_df: DataFrame, store: Store, trigger: Trigger = CATCH_UP
) -> StreamingQuery:
    """Upsert valid EWKT shapes into the area layer and quarantine the rest with the reason."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        validated_df = materialize(ewkt.check_ewkt(batch_df.distinct()))
        run_parallel(
            store.spark,
            partial(
                store.merge,
                SHAPES,
                ewkt.filter_accepted_shapes(validated_df),
                SHAPE_KEY,
            ),
            partial(
                store.merge,
                quarantine_table_name(SHAPES),
                ewkt.filter_rejected_shapes(validated_df),
                SHAPE_KEY,
            ),
        )

    return follow(ewkt_df, store, SHAPES, process_batch, trigger)
