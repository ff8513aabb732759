"""Connected components of an edge table, by randomised contraction (Bögeholz et al. 2020)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    greatest,
    inline,
    least,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from cartomill import settings
from cartomill.execution import (
    broadcast_if_small,
    materialize_keys,
    materialize,
    materialize_with_count,
)
from cartomill.functions import cells


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` that has a neighbour with the smallest node of its ``component``.

    ``edges`` has the bigint columns ``src`` and ``dst``. Each contraction shrinks the graph by a
    constant factor, so even a long chain takes O(log n) iterations. Once the edge count is small
    enough, the remaining graph is solved in a single task.
    """
    max_local_edges = settings.LOCAL_GRAPH_EDGES.of(edges)
    edges, n_edges = materialize_with_count(
        edges.filter(col("src") != col("dst")).select("src", "dst")
    )
    contractions = []
    while n_edges > max_local_edges:
        contractions.append(materialize(_choose_leaders(edges, seed=len(contractions))))
        edges, n_edges = materialize_with_count(_contract(edges, contractions[-1]))

    labels = edges.agg(collect_list(struct("src", "dst")).alias("edges")).select(
        inline(cells.local_connected_components("edges.src", "edges.dst"))
    )
    if not contractions:
        return broadcast_if_small(labels, 2 * n_edges)
    for leaders in reversed(contractions):
        labels = leaders.join(
            labels.withColumnRenamed("node", "leader"), "leader", "left"
        ).select("node", coalesce("component", "leader").alias("component"))
    return _relabel_by_min_node(materialize(labels))


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Choose each node's leader by the lowest seeded hash among the node and its neighbours."""

    def hash_node(node_col: str) -> Column:
        return xxhash64(node_col, lit(seed))

    return (
        edges.union(edges.select("dst", "src"))
        .groupBy(col("src").alias("node"))
        .agg(min_by("dst", hash_node("dst")).alias("first"))
        .select(
            "node",
            when(hash_node("first") < hash_node("node"), col("first"))
            .otherwise(col("node"))
            .alias("leader"),
        )
    )


def _contract(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    return (
        edges.join(leaders.toDF("src", "a"), "src")
        .join(leaders.toDF("dst", "b"), "dst")
        .filter(col("a") != col("b"))
        .select(least("a", "b").alias("src"), greatest("a", "b").alias("dst"))
        .distinct()
    )


def _relabel_by_min_node(labels: DataFrame) -> DataFrame:
    min_nodes = materialize_keys(
        labels.groupBy("component").agg(F.min("node").alias("name"))
    )
    return labels.join(min_nodes, "component").select(
        "node", col("name").alias("component")
    )
