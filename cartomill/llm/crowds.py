"""Partitioning of skewed buckets: many sets that share signatures but mostly do not match.

Texts generated from one template are a typical case. The template dominates their signatures, which
would force an all-pairs comparison. Only their rarer shingles distinguish them.

Shingles that occur in exactly the same sets form one *feature* (column ``trait``), and each set
lists its features rarest first. A *prefix* (column ``path``) is a subsequence of that list. Two
similar sets share the prefix made of their first common features, and neither skips more shingles
in it than the similarity threshold allows. Members are therefore grouped by all such prefixes of
length one. Groups too large for one cell are split by extending the prefix one feature at a time,
as long as that reduces the number of cell assignments. Groups that remain oversized are compared
cell by cell, so no match is missed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    col,
    collect_list,
    concat,
    count,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from cartomill.execution import materialize
from cartomill.llm.corpus import salted_join

# Split a group only if at most this fraction of its assignments remains. This bounds the depth.
MAX_SPLIT_COST_RATIO = 0.75

MEMBER_COLUMNS = ("member", "component", "weight", "n_shingles")
ASSIGNMENT_COLUMNS = ("cell", "member", "component", "weight")


def partition_skewed_members(
    members: DataFrame, threshold_pct: int, cell_weight: int
) -> tuple[DataFrame, DataFrame]:
    """Assign members to new cells so that every similar pair across components shares a cell.

    ``members`` has one row per ``member``, with its ``component``, ``weight``, ``n_shingles`` and
    non-empty ``shingles``. Returns the primary and replica assignments. A member may be assigned
    to several cells, or to none.
    """
    features = materialize(_build_features(members))
    empty_prefix = dict.fromkeys(["path", "matched", "passed"], lit(0).cast("long"))
    groups = _extend_prefixes(
        members.select(*MEMBER_COLUMNS).withColumns(empty_prefix),
        features,
        threshold_pct,
        cell_weight,
    )

    finalized = []
    while not (oversized := groups.filter(col("n_cells") > 1)).isEmpty():
        subgroups = _extend_prefixes(oversized, features, threshold_pct, cell_weight)
        accepted_splits, rejected_splits = _evaluate_splits(oversized, subgroups)
        finalized.append(groups.filter(col("n_cells") == 1))
        finalized.append(
            salted_join(oversized, rejected_splits, ["path"], spread_by="member")
        )
        groups = materialize(
            salted_join(subgroups, accepted_splits.toDF("parent"), ["parent"], "member")
        )
    groups = materialize(reduce(DataFrame.unionByName, finalized, groups))

    primary_slice = pmod(xxhash64("member"), col("n_cells"))
    primaries = groups.withColumn("cell", xxhash64("path", primary_slice))
    replicas = (
        groups.filter(col("outside"))
        .withColumn("slice", explode(sequence(lit(0), col("n_cells") - 1)))
        .filter(col("slice") != primary_slice)
        .withColumn("cell", xxhash64("path", "slice"))
    )
    return primaries.select(*ASSIGNMENT_COLUMNS), replicas.select(*ASSIGNMENT_COLUMNS)


def _build_features(members: DataFrame) -> DataFrame:
    """Collect each member's features in ``traits``, counting shingles ``before`` and ``within``.

    Every list ends with an empty sentinel feature, which keeps sets with no further common
    features in the same group.
    """
    member_shingles = members.select("member", explode("shingles").alias("shingle"))
    shingle_stats = member_shingles.groupBy("shingle").agg(
        count("*").alias("n_holders"), bit_xor(xxhash64("member")).alias("trait")
    )
    rarest_first = Window.partitionBy("member").orderBy("n_holders", "trait")
    zero = lit(0).cast("long")
    sentinel = struct(
        zero.alias("trait"), F.sum("within").alias("before"), zero.alias("within")
    )
    feature_list = collect_list(struct("trait", "before", "within"))
    return (
        salted_join(member_shingles, shingle_stats, ["shingle"], spread_by="member")
        .groupBy("member", "n_holders", "trait")
        .agg(count("*").alias("within"))
        .withColumn("before", F.sum("within").over(rarest_first) - col("within"))
        .groupBy("member")
        .agg(concat(feature_list, array(sentinel)).alias("traits"))
    )


def _extend_prefixes(
    groups: DataFrame, features: DataFrame, threshold_pct: int, cell_weight: int
) -> DataFrame:
    """Extend prefixes by one feature and return the members of those spanning multiple components.

    ``matched`` counts the shingles in the prefix; ``passed`` also includes the skipped shingles.
    """
    size = col("n_shingles")
    matched = col("matched")
    eligible_features = F.filter(
        "traits",
        lambda feature: (feature["before"] >= col("passed"))
        & (100 * (matched + size - feature["before"]) >= threshold_pct * size),
    )
    candidates = materialize(
        groups.join(features, "member")
        .select(*MEMBER_COLUMNS, "path", "matched", inline(eligible_features))
        .select(
            *MEMBER_COLUMNS,
            col("path").alias("parent"),
            xxhash64("path", "trait").alias("path"),
            (matched + col("within")).alias("matched"),
            (col("before") + col("within")).alias("passed"),
            (matched + size - col("before")).alias("most_common"),
        )
    )

    # The smallest set in the group gives a lower bound on the overlap required for a match.
    min_sizes = candidates.groupBy("path").agg(F.min(size).alias("smallest"))
    can_match = (100 + threshold_pct) * col("most_common") >= threshold_pct * (
        size + col("smallest")
    )
    candidates = materialize(
        salted_join(candidates, min_sizes, ["path"], "member").filter(can_match)
    )

    shared_prefixes = (
        candidates.groupBy("path", "component")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("path")
        .agg(
            F.max(struct("weight", "component")).alias("largest"),
            F.sum("weight").alias("all"),
        )
        .filter(col("largest.weight") < col("all"))
    )
    return materialize(
        salted_join(candidates, shared_prefixes, ["path"], spread_by="member").select(
            *MEMBER_COLUMNS,
            "parent",
            "path",
            "matched",
            "passed",
            ceil(col("all") / cell_weight).alias("n_cells"),
            (col("component") != col("largest.component")).alias("outside"),
        )
    )


def _evaluate_splits(
    groups: DataFrame, subgroups: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the prefixes whose split meets ``MAX_SPLIT_COST_RATIO``, and the remaining ones."""
    n_assignments = when(col("outside"), col("n_cells")).otherwise(1)
    savings = materialize(
        groups.select("path", (MAX_SPLIT_COST_RATIO * n_assignments).alias("saved"))
        .union(subgroups.select("parent", -n_assignments))
        .groupBy("path")
        .agg(F.sum("saved").alias("saved"))
    )
    should_split = col("saved") >= 0
    return savings.filter(should_split).select("path"), savings.filter(
        ~should_split
    ).select("path")
