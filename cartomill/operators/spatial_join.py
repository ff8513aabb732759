"""Spatial joins as equi-joins on grid cells (Patel and DeWitt 1996)."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    isnull,
    length,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from cartomill import settings
from cartomill.execution import (
    broadcast_if_small,
    materialize_keys,
    materialize,
    materialize_with_metrics,
    evaluate_once,
    row_hash,
)
from cartomill.functions import cells
from cartomill.functions import geometry as geo
from cartomill.layer import common_srid, srid_of
from cartomill.operators.grid import Grid, explode_slices, is_oversized, assign_slice

# Tolerance of the bounding box prefilter, in metres; the exact predicate removes false positives.
_BBOX_TOLERANCE = 1e-6

# A layer's oversized geometries are broadcast if their total size is within this limit.
_BROADCAST_BYTES = 64 << 20


@dataclass(frozen=True)
class SpatialIndex:
    """A grid-partitioned layer that can be reused across spatial joins.

    The cell capacity bounds the rows per join key on both sides: the grid splits or slices cells
    with too many indexed geometries, and cells with too many probe rows are salted. Oversized
    geometries are replaced by a bounding box and a digest, then joined back to the candidate pairs.
    """

    entries: DataFrame
    grid: Grid
    distance: float
    geom: str
    columns: tuple[str, ...]
    bulky: DataFrame | None

    @classmethod
    def build(cls, layer: DataFrame, geom: str, distance: float = 0.0) -> SpatialIndex:
        """Index the ``geom`` column for finding geometries within ``distance``."""
        grid = Grid.fit(layer, settings.JOIN_CELL_SIZE.of(layer), distance, geom)
        cell_rows, oversized = _assign_to_cells(
            grid, layer, geom, "entry", distance, grid.has_bulky
        )
        entries = cell_rows.withColumn("_slice", assign_slice(layer)).drop("_slices")
        return cls(entries, grid, distance, geom, tuple(layer.columns), oversized)

    def stored(self) -> SpatialIndex:
        """Return a copy of the index with its entries materialized, for repeated joins."""
        return replace(self, entries=materialize(self.entries))

    def join(
        self, probes: DataFrame, geom: str, n_probes: int | None = None
    ) -> DataFrame:
        """Return each pair of a probe and an indexed geometry within the distance, exactly once.

        The probes are scanned twice, unless ``n_probes`` shows that they fit the cell capacity.
        """
        # Apply the exact predicate after the join, so the join condition reads only bounding boxes.
        return (
            self._join_boxes(probes, geom, n_probes)
            .withColumn(
                "_meet",
                evaluate_once(
                    cells.is_reference_cell("_cell", geom, self.geom, self.distance)
                ),
            )
            .filter(col("_meet"))
            .select(*probes.columns, *self.columns)
        )

    def _join_boxes(
        self, probes: DataFrame, geom: str, n_probes: int | None
    ) -> DataFrame:
        common_srid(srid_of(probes, geom), srid_of(self.entries, self.geom))
        if shared_columns := set(probes.columns) & set(self.columns):
            raise ValueError(
                f"Both sides of the join have the columns {sorted(shared_columns)}"
            )
        probe_rows, oversized = _assign_to_cells(self.grid, probes, geom, "probe")
        entries = self.entries
        join_keys = ["_cell", "_slice"]

        if n_probes is None or n_probes > settings.CELL_CAPACITY.of(probes):
            flagged = probes.select(
                geom, is_oversized(probes, geom, self.grid.size).alias("_bulky")
            )
            probe_cells, metrics = materialize_with_metrics(
                _compute_salt_counts(
                    self.grid.place(flagged, geom=geom),
                    "_cell",
                    F.max("_bulky").alias("_bulky"),
                ),
                cells=count("*"),
                crowded=count_if(col("_lanes") > 1),
                bulky=F.max("_bulky"),
            )
            probe_cells = probe_cells.drop("_bulky")
            if metrics["bulky"]:
                probe_rows, oversized = _assign_to_cells(
                    self.grid, probes, geom, "probe", has_bulky=True
                )
            if metrics["cells"] <= settings.BROADCAST_ROWS.of(probes):
                entries = entries.join(broadcast(probe_cells), "_cell", "left_semi")
            if metrics["crowded"] > 0:
                skewed_cells = broadcast_if_small(
                    probe_cells.filter(col("_lanes") > 1), metrics["crowded"]
                )
                probe_rows, entries = _salt_skewed_keys(
                    probe_rows, entries, "_cell", skewed_cells
                )
                join_keys.append("_lane")

        max_gap = self.distance + _BBOX_TOLERANCE
        predicates = [col(column) == col(f"_entry{column}") for column in join_keys] + [
            col(f"_{side}_{axis}min") - col(f"_{other_side}_{axis}max") <= max_gap
            for axis in "xy"
            for side, other_side in (("probe", "entry"), ("entry", "probe"))
        ]
        join_condition = reduce(and_, predicates)
        probe_rows = probe_rows.withColumn("_slice", explode_slices())
        # Size estimates ignore the rows added by explode, so neither side is safe to broadcast.
        entries = entries.withColumnsRenamed({c: f"_entry{c}" for c in join_keys}).hint(
            "merge"
        )
        pairs = _restore_oversized_geometries(
            probe_rows.join(entries, join_condition), geom, "probe", oversized
        )
        return _restore_oversized_geometries(pairs, self.geom, "entry", self.bulky)


def _assign_to_cells(
    grid: Grid,
    layer: DataFrame,
    geom: str,
    side: str,
    distance: float = 0.0,
    has_bulky: bool = False,
) -> tuple[DataFrame, DataFrame | None]:
    """Assign rows to cells with their bounding boxes, returning oversized geometries separately."""
    bbox_columns = (f"_{side}_{bound}" for bound in ("xmin", "ymin", "xmax", "ymax"))
    with_bbox = layer.select("*", inline(array(geo.bbox(geom))).alias(*bbox_columns))
    if not has_bulky:
        return grid.place(with_bbox, distance, geom), None

    exceeds_limit = is_oversized(layer, geom, grid.size)
    digest_column = f"_{side}_digest"
    oversized, metrics = materialize_with_metrics(
        layer.filter(exceeds_limit)
        .select(geo.digest(geom).alias(digest_column), col(geom).alias("_whole"))
        .dropDuplicates([digest_column]),
        n_bytes=F.sum(length("_whole")),
    )
    cell_rows = grid.place(
        with_bbox.withColumn(
            digest_column, evaluate_once(when(exceeds_limit, geo.digest(geom)))
        ),
        distance,
        geom,
    )
    inline_geom = when(isnull(digest_column), col(geom))
    cell_rows = cell_rows.withColumn(geom, inline_geom).withMetadata(
        geom, layer.schema[geom].metadata
    )
    return cell_rows, (
        broadcast(oversized) if metrics["n_bytes"] <= _BROADCAST_BYTES else oversized
    )


def _restore_oversized_geometries(
    pairs: DataFrame, geom: str, side: str, oversized: DataFrame | None
) -> DataFrame:
    """Join oversized geometries back by digest. Other rows get a synthetic key to avoid skew."""
    if oversized is None:
        return pairs
    digest_column = f"_{side}_digest"
    synthetic_key = xxhash64("_cell", geom).cast("string").cast("binary")
    return (
        pairs.withColumn(digest_column, coalesce(digest_column, synthetic_key))
        .join(oversized, digest_column, "left")
        .withColumn(geom, coalesce(geom, "_whole"))
        .withMetadata(geom, pairs.schema[geom].metadata)
        .drop("_whole")
    )


def _compute_salt_counts(df: DataFrame, key: str, *extra_aggs: Column) -> DataFrame:
    """Compute the number of salt buckets (``_lanes``) each key needs to fit the cell capacity."""
    capacity = settings.CELL_CAPACITY.of(df)
    return df.groupBy(key).agg(ceil(count("*") / capacity).alias("_lanes"), *extra_aggs)


def _salt_skewed_keys(
    salted: DataFrame, replicated: DataFrame, key: str, skewed_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Salt skewed keys with ``_lane`` on one side, and replicate the other side for each salt."""
    salt = pmod(row_hash(salted), coalesce("_lanes", lit(1)))
    all_salts = explode(sequence(lit(0), coalesce("_lanes", lit(1)) - 1))
    return (
        salted.join(skewed_keys, key, "left").withColumn("_lane", salt).drop("_lanes"),
        replicated.join(skewed_keys, key, "left")
        .withColumn("_lane", all_salts)
        .drop("_lanes"),
    )


def spatial_join(
    left: DataFrame, right: DataFrame, on: tuple[str, str], distance: float = 0.0
) -> DataFrame:
    """Inner join rows whose geometries are within ``distance``, including those that only touch.

    ``on`` names the left and right geometry columns; the two sides must not share column names.
    Both sides are scanned more than once. Layers with different SRIDs raise an error.
    """
    left_geom, right_geom = on
    common_srid(srid_of(left, left_geom), srid_of(right, right_geom))
    index = SpatialIndex.build(right, right_geom, distance)
    if not index.grid.has_piles:
        return index.join(left, left_geom)

    # Hotspots are mostly duplicates: join distinct geometries, then expand matches to all copies.
    distinct_geoms = materialize(right.select(right_geom).distinct())
    digest = geo.digest(right_geom).alias("_shape")
    matches = SpatialIndex.build(distinct_geoms, right_geom, distance).join(
        left, left_geom
    )
    matches = materialize(matches.select(*left.columns, digest))
    skewed_keys = materialize_keys(
        _compute_salt_counts(matches, "_shape").filter(col("_lanes") > 1)
    )
    matches, right_rows = _salt_skewed_keys(
        matches, right.select("*", digest), "_shape", skewed_keys
    )
    return matches.join(right_rows.hint("merge"), ["_shape", "_lane"]).drop(
        "_shape", "_lane"
    )
