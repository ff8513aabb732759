"""Incremental maintenance of a stored table of building blocks.

Two sharded auxiliary tables limit an update to reading nearby data: one holds the buildings by
grid cell, and the other indexes every cell that each building or block has ever occupied.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit

from cartomill.execution import materialize, run_parallel
from cartomill.functions import cells
from cartomill.operators.cluster import cluster
from cartomill.operators.dissolve import dissolve
from cartomill.operators.spatial_join import spatial_join
from cartomill.sources.store import Store

_BLOCK_KEY = ["block_id"]
_MEMBER_KEY = ["cell", "fid"]

# Stored keys depend on this size, so it is not a session setting.
_CELL_SIZE = 256


def members_table_name(name: str) -> str:
    """Return the name of a block table's members table, which has a row per building and cell."""
    return f"{name}/members"


def update_blocks(
    store: Store, name: str, buildings: DataFrame, deleted_fids: DataFrame | None = None
) -> DataFrame:
    """Update a block table by upserting valid ``buildings`` and removing ``deleted_fids``.

    Only blocks that lose a member or intersect an upserted building are recomputed; they may grow,
    merge, split or be deleted. Returns them as ``block_id, n_before, n_after``.

    The members table is committed last and the cell index is append-only, so retrying an
    interrupted update produces the same tables.
    """
    buildings = buildings.select("fid", "geom")
    changed_fids = (
        buildings.select("fid")
        if deleted_fids is None
        else buildings.select("fid").union(deleted_fids)
    )
    if store.commit_of(members_table_name(name)) is None:
        old_members = buildings.withColumn("block_id", col("fid")).filter(lit(False))
    else:
        old_members = materialize(
            _lookup_affected_members(store, name, buildings, changed_fids)
        )

    to_cluster = (
        old_members.join(changed_fids, "fid", "left_anti")
        .drop("block_id")
        .unionByName(buildings)
    )
    members = materialize(cluster(to_cluster, label="block_id"))
    with_counts = members.withColumn("n_buildings", lit(1).cast("long"))
    blocks = materialize(dissolve(with_counts, _BLOCK_KEY, {"n_buildings": F.sum}))

    old_counts = old_members.groupBy("block_id").agg(count("*").alias("n_before"))
    members_by_cell = _explode_cells(members)
    ids = explode(array("fid", "block_id")).alias("id")
    cell_index = members_by_cell.select(ids, "cell").distinct()
    run_parallel(
        store.spark,
        partial(
            store.merge,
            name,
            blocks,
            _BLOCK_KEY,
            old_counts.join(blocks, "block_id", "left_anti"),
        ),
        partial(
            store.merge,
            _cells_table_name(name),
            cell_index,
            cell_index.columns,
            sharded=True,
        ),
    )
    stale_members = _explode_cells(old_members).join(
        members_by_cell, _MEMBER_KEY, "left_anti"
    )
    store.merge(
        members_table_name(name),
        members_by_cell,
        _MEMBER_KEY,
        stale_members,
        sharded=True,
    )
    new_counts = blocks.select("block_id", col("n_buildings").alias("n_after"))
    return old_counts.join(new_counts, "block_id", "full").fillna(0)


def _cells_table_name(name: str) -> str:
    """Return the name of a block table's cell index.

    A block's id is the fid of one of its buildings, so a single id column covers both.
    """
    return f"{name}/cells"


def _explode_cells(layer: DataFrame) -> DataFrame:
    """Return one row per feature and intersecting ``cell``, Hilbert-indexed for spatial locality."""
    exploded = layer.withColumn(
        "cell", explode(cells.covering_cells("geom", _CELL_SIZE))
    )
    return exploded.withColumn(
        "cell", cells.hilbert_index(cells.cell_envelope(col("cell")))
    )


def _lookup_affected_members(
    store: Store, name: str, upserts: DataFrame, changed_fids: DataFrame
) -> DataFrame:
    old_cells = store.lookup(_cells_table_name(name), changed_fids.toDF("id")).select(
        "cell"
    )
    lookup_cells = _explode_cells(upserts).select("cell").union(old_cells)
    candidates = materialize(
        store.lookup(members_table_name(name), lookup_cells).drop("cell")
    )

    # Test intersection against the members, whose coordinates are exact, rather than their union.
    new_geoms = upserts.select(col("geom").alias("newcomer")).distinct()
    intersecting = spatial_join(
        new_geoms,
        candidates.select("geom", "block_id").distinct(),
        ("newcomer", "geom"),
    )
    changed_members = candidates.join(changed_fids, "fid", "left_semi")
    affected_blocks = intersecting.select("block_id").union(
        changed_members.select("block_id")
    )
    block_cells = store.lookup(
        _cells_table_name(name), affected_blocks.toDF("id")
    ).withColumnRenamed("id", "block_id")
    return (
        store.lookup(members_table_name(name), block_cells)
        .select("fid", "geom", "block_id")
        .distinct()
    )
