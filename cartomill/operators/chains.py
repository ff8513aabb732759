"""List ranking for chains of linked rows of any length, using pointer jumping (Wyllie 1979)."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    inline,
    least,
    lit,
    max_by,
    min_by,
    shiftright,
    struct,
    when,
)

from cartomill.execution import broadcast_if_small, materialize_with_metrics

# One interval row counts as this many narrow keys towards the broadcast threshold.
_KEYS_PER_INTERVAL = 8


def rank_lists(links: DataFrame, weight_cols: Sequence[str] = ()) -> DataFrame:
    """Return each ``node`` with its list's ``head``, its zero-based ``rank`` and ``is_ring``.

    ``links`` has one row per bigint ``node``, with its predecessor in ``before`` (null for the head
    of a list). A ring starts at its smallest node. Each column in ``weight_cols`` is replaced by
    its exclusive prefix sum, and ``smallest`` is the minimum node up to and including this one.

    Each node aggregates an interval ending at itself and points to that interval's predecessor.
    A self-join on the pointer doubles the intervals, so n nodes take about log2(n) iterations. A
    ring is detected when two adjacent intervals have the same smallest node. Join keys are unique
    on both sides of every join, and finished nodes drop out of later iterations.
    """
    sum_cols = ["rank", *weight_cols]
    node_weights = struct(lit(1).cast("long").alias("rank"), *weight_cols)
    intervals = links.select(
        "node",
        col("before").alias("to"),
        col("node").alias("first"),
        col("node").alias("smallest"),
        *(node_weights.alias(name) for name in ("own", "from_first", "from_smallest")),
        lit(False).alias("is_ring"),
        lit(False).alias("is_copy"),
    )
    finished = []
    while True:
        intervals, metrics = materialize_with_metrics(
            intervals, pending=count_if(~_is_done())
        )
        finished.append(intervals.filter(_is_done() & ~col("is_copy")))
        if metrics["pending"] == 0:
            break
        intervals = _jump(intervals, metrics["pending"], sum_cols)

    in_ring = col("is_ring")
    totals = when(in_ring, col("from_smallest")).otherwise(col("from_first"))
    return reduce(DataFrame.unionByName, finished).select(
        "node",
        when(in_ring, col("smallest")).otherwise(col("first")).alias("head"),
        *((totals[name] - col("own")[name]).alias(name) for name in sum_cols),
        "is_ring",
        "smallest",
    )


def order_chains(
    parts: DataFrame, joints: DataFrame, weight_cols: Sequence[str] = ()
) -> DataFrame:
    """Return each ``part`` with its ``chain``, its ``rank`` in that chain and a ``reversed`` flag.

    Part p runs from endpoint 2p to endpoint 2p + 1. ``joints`` pairs ``one_end`` with
    ``other_end``; each endpoint appears at most once. A chain takes its ID and direction from its
    smallest part, which is also where a ring starts. ``weight_cols`` are summed as in
    ``rank_lists``.

    Each chain is ranked in both directions, as lists of its parts' entry endpoints. A part's two
    rankings together cover the whole chain, so its direction can be determined independently.
    """
    ends = parts.withColumn(
        "node", explode(array(2 * col("part"), 2 * col("part") + 1))
    )
    end_pairs = joints.select("one_end", "other_end").union(
        joints.select("other_end", "one_end")
    )
    links = ends.join(end_pairs.toDF("node", "partner"), "node", "left")
    ranked = rank_lists(
        links.withColumn("before", col("partner").bitwiseXOR(1)), weight_cols
    )

    def is_odd(name: str) -> Column:
        return col(name).bitwiseAND(1) == 1

    is_reversed = min_by(is_odd("node") != is_odd("smallest"), "smallest")

    def get_entry_value(name: str) -> Column:
        return when(is_reversed, max_by(name, "node")).otherwise(min_by(name, "node"))

    return ranked.groupBy(shiftright("node", 1).alias("part")).agg(
        shiftright(F.min("smallest"), 1).alias("chain"),
        is_reversed.alias("reversed"),
        *(get_entry_value(name).alias(name) for name in ("rank", *weight_cols)),
    )


def _is_done(prefix: str = "") -> Column:
    return col(f"{prefix}to").isNull() | col(f"{prefix}is_ring")


def _jump(intervals: DataFrame, n_pending: int, sums: Sequence[str]) -> DataFrame:
    """Double the pending intervals, and keep a copy of the finished ones that they point to.

    A finished node with no incoming pointer is too close to the end of its list to be needed later.
    """
    current, target = col("near"), col("far")

    def merge_sums(field: str) -> Column:
        current_sums = current["from_first"]
        target_sums = target[field]
        return struct(
            *((current_sums[name] + target_sums[name]).alias(name) for name in sums)
        )

    has_new_min = target["smallest"] < current["smallest"]
    from_min = when(has_new_min, merge_sums("from_smallest")).otherwise(
        current["from_smallest"]
    )
    updates = {
        "to": target["to"],
        "first": target["first"],
        "smallest": least(current["smallest"], target["smallest"]),
        "from_first": merge_sums("from_first"),
        "from_smallest": from_min,
        "is_ring": target["is_ring"] | (target["smallest"] == current["smallest"]),
    }
    merged = struct(
        *(updates.get(name, current[name]).alias(name) for name in intervals.columns)
    )
    target_copy = when(_is_done("far."), target.withField("is_copy", lit(True)))
    pending = intervals.filter(~_is_done()).select("to", struct("*").alias("near"))
    targets = intervals.select(col("node").alias("to"), struct("*").alias("far"))
    pairs = broadcast_if_small(pending, _KEYS_PER_INTERVAL * n_pending).join(
        targets, "to"
    )
    return pairs.select(inline(array(merged, target_copy))).filter(
        col("node").isNotNull()
    )
