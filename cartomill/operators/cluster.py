"""Spatial clustering of geometries that are transitively connected within a distance threshold."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    inline,
    isnotnull,
    least,
    max_by,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
)

from cartomill import settings
from cartomill.execution import materialize_keys, materialize, row_hash
from cartomill.functions import cells
from cartomill.functions import geometry as geo
from cartomill.layer import keeps_srid
from cartomill.operators.components import connected_components
from cartomill.operators.grid import Grid, explode_slices, assign_slice
from cartomill.operators.range_counts import box_around, count_in_boxes
from cartomill.operators.spatial_join import SpatialIndex


@keeps_srid
def cluster(
    layer: DataFrame,
    gap: float = 0.0,
    *,
    key: str = "fid",
    label: str = "cluster_id",
    within: Sequence[str] = (),
) -> DataFrame:
    """Add ``label``: the smallest ``key`` among geometries transitively connected within ``gap``.

    Only rows with equal values in the ``within`` columns are connected. The layer must have valid
    geometries and a unique bigint key, and is read more than once.

    No pairs are materialized. Each grid cell is clustered locally, and only geometries that span
    multiple cells add edges to the graph used to merge the local clusters.
    """
    size = settings.CLUSTER_CELL_SIZE.of(layer)
    grid = Grid.fit(layer, size, gap / 2)
    if not grid.has_piles:
        return _cluster_on_grid(grid, layer, gap, key, label, within)

    # Skewed cells mostly hold duplicates of one geometry, so deduplicate before clustering.
    hashed = layer.withColumn(
        "_copy", struct(*within, geo.digest("geom").alias("digest"))
    )
    deduped = materialize(
        hashed.groupBy("_copy", *within).agg(
            F.min(key).alias(key), first("geom").alias("geom")
        )
    )
    labels = _cluster_on_grid(
        Grid.fit(deduped, size, gap / 2), deduped, gap, key, label, within
    )
    return hashed.join(labels.select("_copy", label), "_copy").select(
        *layer.columns, label
    )


def _cluster_on_grid(
    grid: Grid,
    layer: DataFrame,
    gap: float,
    key: str,
    label: str,
    within: Sequence[str],
) -> DataFrame:
    # A row's primary cell contains its first vertex. In a skewed cell, each slice is compared
    # with the next.
    in_primary_cell = cells.cell_contains(
        col("_cell"), col("_start.x"), col("_start.y")
    )
    group_ids = sequence("_own", least(col("_own") + 1, col("_slices") - 1))
    nodes = cells.cluster_geometries(f"member.{key}", "member.geom", gap).alias("node")
    local_clusters = materialize(
        grid.place_parts(layer.withColumn("_start", geo.first_vertex("geom")), gap / 2)
        .withColumn("_own", assign_slice(layer))
        .withColumn("_meeting", explode(group_ids))
        .withColumn("_home", in_primary_cell & (col("_own") == col("_meeting")))
        .groupBy("_cell", "_meeting", *within)
        .agg(collect_list(struct(*layer.columns, "_home")).alias("member"))
        .select(inline(arrays_zip("member", nodes)))
        .select(
            "node",
            col("member")[key].alias("key"),
            when(col("member._home"), col("member")).alias("resident"),
        )
    )
    primary_rows = local_clusters.filter(col("resident._home"))
    replica_rows = local_clusters.filter(col("resident._home").isNull())
    edges = replica_rows.select("key", col("node").alias("src")).join(
        primary_rows.select("key", col("node").alias("dst")), "key"
    )
    labelled = primary_rows.join(connected_components(edges), "node", "left").select(
        *(col("resident")[column].alias(column) for column in layer.columns),
        coalesce("component", "node").alias(label),
    )
    if not grid.has_piles:
        return labelled

    labelled = materialize(labelled)
    geoms = labelled.select(col(label).alias("_label"), "geom", *within)
    nodes = cells.cluster_geometries("member._label", "member.geom", gap).alias("dst")
    missing_edges = (
        _assign_comparison_groups(grid, geoms, gap)
        .groupBy("_cell", "_meeting", *within)
        .agg(collect_list(struct("_label", "geom")).alias("member"))
        .select(inline(arrays_zip(col("member._label").alias("src"), nodes)))
    )
    label_mapping = connected_components(missing_edges.distinct()).toDF(
        label, "_merged"
    )
    merged = labelled.join(label_mapping, label, "left")
    return merged.select(*layer.columns, coalesce("_merged", label).alias(label))


def _assign_comparison_groups(grid: Grid, geoms: DataFrame, gap: float) -> DataFrame:
    """Group each skewed cell's geometries so that any two with different labels share a group.

    Nearly all rows in a skewed cell already share one label. Only the minority with other labels
    must be compared with every slice, so the cost is linear in the size of a well-connected cell.
    """
    skewed_rows = materialize(
        grid.place_parts(geoms, gap / 2).filter(col("_slices") > 1)
    )
    n_minority = F.sum("count") - F.max("count")
    multi_label_cells = materialize_keys(
        skewed_rows.groupBy("_cell", "_label")
        .count()
        .groupBy("_cell")
        .agg(
            max_by("_label", "count").alias("_main"),
            ceil(n_minority / settings.CELL_CAPACITY.of(geoms)).alias("_stray_slices"),
        )
        .filter(col("_stray_slices") > 0)
    )

    # Majority-label slices are numbered up from 0, and minority-label slices down from -1.
    is_minority = col("_label") != col("_main")
    min_id = -col("_stray_slices")
    slice_id = when(is_minority, min_id + pmod(row_hash(geoms), -min_id)).otherwise(
        assign_slice(geoms)
    )
    other_slice_ids = sequence(
        min_id, when(is_minority, col("_slices")).otherwise(0) - 1
    )
    return (
        skewed_rows.join(multi_label_cells, "_cell")
        .select("*", slice_id.alias("_own"), explode(other_slice_ids).alias("_other"))
        .withColumn("_meeting", sort_array(array("_own", "_other")))
    )


def with_group_totals(df: DataFrame, group_col: str, **totals: Column) -> DataFrame:
    """Add per-group aggregates to each row. Unlike a window, this scales to very large groups."""
    per_group = df.groupBy(group_col).agg(
        *(total.alias(name) for name, total in totals.items())
    )
    return df.join(materialize_keys(per_group), group_col)


def count_neighbours(geoms: DataFrame, key: Sequence[str], gap: float) -> DataFrame:
    """Return ``n_neighbours`` per ``key``: the total ``weight`` within ``gap``, including its own.

    No pairs are materialized. Each cell uses a tree that sums densely stacked geometries in bulk.
    """
    box = geo.bbox("geom")
    boxed = geoms.withColumn(
        "_box", geo.box(box["xmin"], box["ymin"], box["xmax"], box["ymax"])
    )
    grid = Grid.fit(boxed, settings.CLUSTER_CELL_SIZE.of(geoms), gap / 2, "_box")
    return _count_in_cells(grid, boxed, key, gap)


def count_square_neighbours(sites: DataFrame, half_side: float) -> DataFrame:
    """Like ``count_neighbours``, for squares extending ``half_side`` around distinct ``x, y``.

    Grid partitioning cannot separate densely overlapping squares. If any cell is skewed, this falls
    back to rank-based range counting, whose cost is linear in the number of overlapping squares.
    """
    x, y = col("x"), col("y")
    squares = sites.withColumns(
        dict.fromkeys(["geom", "_box"], geo.square(x, y, half_side))
    )
    grid = Grid.fit(squares, settings.CLUSTER_CELL_SIZE.of(sites))
    if not grid.has_piles:
        return _count_in_cells(grid, squares, ["x", "y"], 0.0)
    counts = count_in_boxes(
        sites, sites.withColumns(box_around(x, y, 2 * half_side)), ["x", "y"]
    )
    return counts.withColumnRenamed("weight", "n_neighbours")


def _count_in_cells(
    grid: Grid, geoms: DataFrame, key: Sequence[str], gap: float
) -> DataFrame:
    slices = (
        grid.place(geoms, gap / 2, "_box")
        .groupBy("_cell", "_slices", assign_slice(geoms).alias("_own"))
        .agg(collect_list(struct(*key, "geom", "weight")).alias("members"))
        .select("_cell", "_own", explode_slices(), "members")
    )
    slice_pairs = slices.toDF("_cell", "first", "second", "probe")
    if grid.has_piles:
        targets = slices.toDF("_cell", "second", "first", "target").hint("merge")
        slice_pairs = slice_pairs.join(targets, ["_cell", "first", "second"])
    else:
        slice_pairs = slice_pairs.withColumn("target", col("probe"))
    counts = cells.count_within_distance(
        "_cell", "probe.geom", "target.geom", "target.weight", gap
    )
    return (
        slice_pairs.select(inline(arrays_zip("probe", counts.alias("near"))))
        .groupBy(*(col("probe")[name].alias(name) for name in key))
        .agg(F.sum("near").alias("n_neighbours"))
    )


def density_clusters(layer: DataFrame, gap: float, min_members: int) -> DataFrame:
    """Cluster geometries with DBSCAN, returning ``fid, n_neighbours, role, cluster_id``.

    A geometry's neighbours are all geometries within ``gap``, including itself. It is ``core`` with
    at least ``min_members`` of them, otherwise ``border`` if one of them is core, else ``noise``.
    A cluster's ID is its smallest core fid; a border geometry takes the smallest ID within ``gap``.
    """
    hashed = materialize(
        layer.select("fid", "geom", geo.digest("geom").alias("digest"))
    )
    deduped = materialize(
        hashed.groupBy("digest").agg(
            F.min("fid").alias("shape"),
            count("*").alias("weight"),
            first("geom").alias("geom"),
        )
    )
    counted = materialize(
        deduped.join(count_neighbours(deduped, ["shape"], gap), "shape")
    )
    is_core = col("n_neighbours") >= min_members

    cores = cluster(
        counted.filter(is_core).select("shape", "geom"), gap, key="shape"
    ).drop("geom")
    # Only non-core geometries probe the index. They have few neighbours, so the join stays small.
    index = SpatialIndex.build(
        deduped.select("shape", "geom").toDF("neighbour", "nearby"), "nearby", gap
    )
    borders = (
        index.join(counted.filter(~is_core).select("shape", "geom"), "geom")
        .join(cores.withColumnRenamed("shape", "neighbour"), "neighbour")
        .groupBy("shape")
        .agg(F.min("cluster_id").alias("cluster_id"))
    )
    role = (
        when(is_core, "core").when(isnotnull("cluster_id"), "border").otherwise("noise")
    )
    labelled = counted.join(cores.unionByName(borders), "shape", "left")
    return hashed.join(labelled, "digest").select(
        "fid", "n_neighbours", role.alias("role"), "cluster_id"
    )
