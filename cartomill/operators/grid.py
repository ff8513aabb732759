"""Adaptive spatial grid that limits the geometries compared per task to one cell's capacity."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    isnotnull,
    least,
    length,
    lit,
    pmod,
    sequence,
    when,
)

from cartomill import settings
from cartomill.execution import (
    materialize,
    observe_metrics,
    materialize_sparse_keys,
    row_hash,
    force_evaluation,
)
from cartomill.functions import cells
from cartomill.functions import geometry as geo

# An overloaded cell is split into this many parts along each axis.
SPLIT_FACTOR = 4

# A geometry adds one unit to a cell's load for every this many bytes it has in the cell.
BYTES_PER_SHAPE = 16 << 10


@dataclass(frozen=True)
class Grid:
    """A grid of square cells, subdivided where the data is dense.

    Subdividing does not help when geometries are as large as the child cells and would be
    replicated to all of them. Such a cell (marked by ``_pile``) is salted instead: its rows are
    hashed into ``_slices`` buckets. Only overloaded cells are stored, in one DataFrame per level,
    so the grid stays small. ``has_bulky`` is true if any geometry satisfies ``is_oversized``.
    """

    size: int
    crowded: tuple[DataFrame, ...] = ()
    has_piles: bool = False
    has_bulky: bool = False

    @classmethod
    def fit(
        cls, layer: DataFrame, size: int, distance: float = 0.0, geom: str = "geom"
    ) -> Grid:
        """Fit a grid to a layer, assigning each geometry to all cells within ``distance``.

        Scans the geometry once, or twice if a cell is split; deeper levels read only split cells.
        """
        geometries = layer.select(geom, _extent(geom, distance).alias("extent"))
        cell_rows = cls(size).place(
            geometries.withColumn("bulky", is_oversized(layer, geom, size)),
            distance,
            geom,
        )
        levels = []
        has_salted_cells = False
        has_oversized = False
        while True:
            level_size = size // SPLIT_FACTOR ** len(levels)
            skewed_cells, n_skewed = materialize_sparse_keys(
                _find_skewed_cells(cell_rows, geom, level_size)
            )
            if n_skewed == 0:
                break
            overloaded_cells = skewed_cells.filter(
                col("_split") | isnotnull("_pile")
            ).drop("bulky")
            skewed_cells, metrics = observe_metrics(
                skewed_cells,
                split=count_if("_split"),
                piles=count("_pile"),
                bulky=F.max("bulky"),
            )
            force_evaluation(skewed_cells)
            has_salted_cells |= metrics.get["piles"] > 0
            has_oversized |= metrics.get["bulky"]
            if metrics.get["split"] + metrics.get["piles"] == 0:
                break
            levels.append(overloaded_cells)
            if metrics.get["split"] == 0:
                break
            child_cells = cells.covering_cells(
                geom, level_size // SPLIT_FACTOR, distance, inside=col("_cell")
            )
            to_split = cell_rows.join(
                overloaded_cells.filter(col("_split")), "_cell", "left_semi"
            )
            cell_rows = materialize(to_split.withColumn("_cell", explode(child_cells)))
        return cls(size, tuple(levels), has_salted_cells, has_oversized)

    def place(
        self, layer: DataFrame, distance: float = 0.0, geom: str = "geom"
    ) -> DataFrame:
        """Return one row per geometry and ``_cell`` within ``distance``, with the cell's ``_slices``."""
        cell = explode(cells.covering_cells(geom, self.size, distance)).alias("_cell")
        return self._refine(layer.select("*", cell), distance, geom)

    def place_parts(self, layer: DataFrame, distance: float = 0.0) -> DataFrame:
        """Like ``place``, but keep an oversized geometry whole only in its first vertex's cell."""
        parts = cells.covering_cell_parts(
            "geom", self.size, distance, settings.MAX_REPLICATED_BYTES.of(layer)
        )
        cell_rows = layer.select("*", inline(parts).alias("_cell", "_part"))
        cell_rows = cell_rows.withColumn("geom", coalesce("_part", "geom")).drop(
            "_part"
        )
        return self._refine(cell_rows, distance, "geom")

    def _refine(self, cell_rows: DataFrame, distance: float, geom: str) -> DataFrame:
        size = self.size
        cell_rows = cell_rows.withColumn("_slices", lit(1).cast("long"))
        for overloaded_cells in self.crowded:
            size //= SPLIT_FACTOR
            child_cells = cells.covering_cells(
                geom, size, distance, inside=col("_cell")
            )
            cell_rows = (
                cell_rows.join(overloaded_cells, "_cell", "left")
                .withColumn("_slices", coalesce("_pile", "_slices"))
                .withColumn(
                    "_cell",
                    explode(when(col("_split"), child_cells).otherwise(array("_cell"))),
                )
                .drop("_split", "_pile")
            )
        return cell_rows


def is_oversized(layer: DataFrame, geom: str, size: int) -> Column:
    """Return whether a geometry has too many bytes to replicate to every cell in its bounding box."""
    max_bytes = settings.MAX_REPLICATED_BYTES.of(layer)
    n_bytes = length(geom)
    # The first condition avoids decoding geometries barely larger than a reference to them.
    return (n_bytes > max_bytes // 1024) & (
        n_bytes * (_extent(geom, 0.0) / size + 1) ** 2 > max_bytes
    )


def _extent(geom: str, distance: float) -> Column:
    bbox = geo.bbox(geom)
    return (
        greatest(bbox["xmax"] - bbox["xmin"], bbox["ymax"] - bbox["ymin"])
        + 2 * distance
    )


def _find_skewed_cells(cell_rows: DataFrame, geom: str, size: int) -> DataFrame:
    """Find cells to split (``_split``), to salt (``_pile``) or with oversized geometry (``bulky``)."""
    capacity = settings.CELL_CAPACITY.of(cell_rows)
    load = col("load")
    bytes_in_cell = length(geom) / (col("extent") / size + 1)
    should_split = (
        (load > capacity)
        & (col("extent") <= size // SPLIT_FACTOR)
        & lit(size % SPLIT_FACTOR == 0)
    )
    return (
        cell_rows.groupBy("_cell")
        .agg(
            F.sum(ceil(bytes_in_cell / BYTES_PER_SHAPE)).alias("load"),
            avg(least("extent", lit(size))).alias("extent"),
            F.max("bulky").alias("bulky"),
        )
        .filter((load > capacity) | col("bulky"))
        .select(
            "_cell",
            should_split.alias("_split"),
            when((load > capacity) & ~should_split, ceil(load / capacity)).alias(
                "_pile"
            ),
            "bulky",
        )
    )


def assign_slice(layer: DataFrame) -> Column:
    """Compute a row's salt by hashing it to one of its cell's slices."""
    return pmod(row_hash(layer), "_slices")


def explode_slices() -> Column:
    """Replicate a row to every slice of its cell."""
    return explode(sequence(lit(0), col("_slices") - 1))
