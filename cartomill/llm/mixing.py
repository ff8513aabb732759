"""Mix data sources to target weights according to a curriculum schedule.

Each source has a weight that varies over training time, normalized to the range 0 to 1. The
integral of that schedule determines how many words the source contributes, and its cumulative
integral (the demand) determines when they are needed. A document's position is the time at which
its source's demand reaches the document's word offset. A range sort by position gives the
training order.

A schedules DataFrame has one row per ``source`` and a ``weights`` column: two or more
non-negative weights at evenly spaced times, with linear interpolation between them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_size,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    shiftright,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from cartomill.execution import broadcast_if_small, materialize, materialize_with_count
from cartomill.llm.corpus import WORD_PATTERN, document_key, to_keyed_rows
from cartomill.operators.numbering import number_rows

# Schedules with mean weights 5, 2 and 1: decreasing, peaking midway and increasing, respectively.
DEFAULT_SCHEDULES = ((7.0, 5.0, 3.0), (1.5, 2.5, 1.5), (0.25, 0.75, 2.25))

# Cumulative sums are computed over 2**16 hash ranges (the ``stretch`` column) of each source's
# shuffled order, so no single task processes an entire source.
STRETCH_BITS = 16

ORDER_COLUMN = "training_order"


def mix_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's source size and target, sampled words, and first position and order."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    plan = materialize(plan_mix(docs, assign_round_robin_schedules(docs)))
    return plan.join(assign_training_order(plan), "key", "left").select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (col("size") * zeroifnull(array_size("orders"))).alias("taken"),
        "source",
        array_min("positions").alias("first_position"),
        array_min("orders").alias("first_order"),
    )


def assign_round_robin_schedules(
    docs: DataFrame, schedules: Sequence[Sequence[float]] = DEFAULT_SCHEDULES
) -> DataFrame:
    """Assign schedules round-robin to the sources, sorted by code point with nulls last."""
    sources = number_rows(
        docs.select("source").distinct(), "turn", order_by=[asc_nulls_last("source")]
    )
    choices = array(
        *(lit([float(weight) for weight in weights]) for weights in schedules)
    )
    return sources.select(
        "source", choices[(col("turn") - 1) % len(schedules)].alias("weights")
    )


def mix_documents(
    docs: DataFrame,
    schedules: DataFrame,
    fraction: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return the rows of ``docs`` in training order, once for each time ``plan_mix`` samples them.

    The order is also stored in a ``training_order`` column, so it survives later shuffles. An
    existing column of that name is replaced; all others pass through unchanged, regardless of name.
    """
    plan = plan_mix(docs, schedules, fraction, max_epochs, seed).select(
        "key", "positions"
    )
    orders = materialize(assign_training_order(materialize(plan)))
    return (
        to_keyed_rows(docs.drop(ORDER_COLUMN))
        .join(orders, "key")
        .dropDuplicates(["key"])
        .select("row.*", explode("orders").alias(ORDER_COLUMN))
        .orderBy(ORDER_COLUMN)
    )


def assign_training_order(plan: DataFrame) -> DataFrame:
    """Range-sort samples by position and return each sampled ``key`` with its 1-based ``orders``.

    Ties are broken by ``doc_id``, then by text hash.
    """
    samples = plan.select("key", explode("positions").alias("position"))
    ordered = number_rows(samples, "order", order_by=["position", "key"])
    return ordered.groupBy("key").agg(collect_list("order").alias("orders"))


def plan_mix(
    docs: DataFrame,
    schedules: DataFrame,
    fraction: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute each document's training ``positions``, one for each time it is sampled.

    Also returns ``key``, ``doc_id``, ``source``, ``size`` in words, ``source_size`` and ``target``.
    The mix contains ``fraction`` times the corpus word count, with each source capped at
    ``max_epochs`` epochs. Documents are sampled whole, so a source deviates from its target by at
    most half a document. The plan is deterministic for a given ``seed``, regardless of input
    partitioning.

    A null source is treated as a regular source, and a source without a schedule has zero weight.
    Null and blank texts have size 0 and are never sampled. Rows are deduplicated on ``doc_id``
    (null-safe) and ``text``, and attributed to their first source in sort order. Texts are never
    truncated. Other columns are ignored regardless of name, and empty input yields empty output.
    """
    size = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("long")
    doc_sizes = materialize(
        docs.select(document_key().alias("key"), "source", size.alias("size"))
        .groupBy("key")
        # Wrap the source in a struct to get a null-safe join key.
        .agg(
            struct(F.min("source").alias("source")).alias("origin"),
            F.max("size").alias("size"),
        )
        .withColumn("draw", xxhash64("key", lit(seed)))
        .withColumn("stretch", shiftright("draw", 64 - STRETCH_BITS))
    )

    segments = schedules.select(
        struct("source").alias("origin"), _integrate_schedule().alias("segments")
    )
    sources, n_sources = materialize_with_count(
        doc_sizes.groupBy("origin")
        .agg(F.sum("size").alias("source_size"))
        .join(segments, "origin", "left")
        .withColumn("weight", coalesce(array_max("segments.demand_after"), lit(0.0)))
    )
    sources = sources.withColumn(
        "target", _capped_target(sources, fraction, max_epochs)
    )

    source_window = Window.partitionBy("origin").orderBy("stretch")
    range_offsets = (
        doc_sizes.groupBy("origin", "stretch")
        .agg(F.sum("size").alias("words"))
        .withColumn("words_before", F.sum("words").over(source_window) - col("words"))
    )
    hash_range_window = Window.partitionBy("origin", "stretch").orderBy("draw", "key")
    midpoint = (
        col("words_before") + F.sum("size").over(hash_range_window) - col("size") / 2
    )
    offsets = transform(
        sequence(lit(0), lit(max_epochs - 1)),
        lambda epoch: epoch * col("source_size") + col("middle"),
    )
    sampled = F.filter(
        offsets, lambda offset: (offset < col("target")) & (col("size") > 0)
    )
    demands = transform(sampled, lambda offset: offset / col("target") * col("weight"))
    return (
        doc_sizes.join(range_offsets, ["origin", "stretch"])
        .withColumn("middle", midpoint)
        .join(broadcast_if_small(sources, n_sources), "origin")
        .select(
            "key",
            "key.doc_id",
            "origin.source",
            "size",
            "source_size",
            "target",
            transform(demands, _invert_schedule_integral).alias("positions"),
        )
    )


def _integrate_schedule() -> Column:
    """Split ``weights`` into linear segments, each with the cumulative integral at both ends."""
    weights = col("weights").cast("array<double>")
    n_segments = F.size(weights) - 1

    def integrate_to(knot: Column) -> Column:
        total = aggregate(
            F.slice(weights, 1, knot + 1), lit(0.0), lambda acc, x: acc + x
        )
        return (total - (weights[0] + weights[knot]) / 2) / n_segments

    return transform(
        F.slice(weights, 1, n_segments),
        lambda weight, knot: struct(
            (knot / n_segments).alias("time"),
            weight.alias("weight"),
            ((weights[knot + 1] - weight) * n_segments).alias("slope"),
            integrate_to(knot).alias("demand_before"),
            integrate_to(knot + 1).alias("demand_after"),
        ),
    )


def _invert_schedule_integral(demand: Column) -> Column:
    """Return the time at which the schedule's piecewise quadratic integral reaches ``demand``."""
    segment = get(F.filter("segments", lambda seg: seg["demand_after"] >= demand), 0)
    residual = demand - segment["demand_before"]
    weight = segment["weight"]
    weight_at_t = sqrt(
        greatest(weight * weight + 2 * segment["slope"] * residual, lit(0.0))
    )
    return segment["time"] + coalesce(
        try_divide(2 * residual, weight + weight_at_t), lit(0.0)
    )


def _capped_target(sources: DataFrame, fraction: float, max_epochs: int) -> Column:
    """Allocate the word budget by weight, redistributing excess until no source exceeds its cap."""
    cap = (col("source_size") * max_epochs).cast("double")
    words_per_weight = 0.0
    while True:
        is_capped = col("weight") * words_per_weight > cap
        remaining = F.sum("source_size") * fraction - F.sum(
            when(is_capped, cap).otherwise(0.0)
        )
        next_words_per_weight = sources.agg(
            try_divide(remaining, F.sum(when(~is_capped, col("weight"))))
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return least(cap, col("weight") * words_per_weight)
        words_per_weight = next_words_per_weight
