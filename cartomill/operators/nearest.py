"""Nearest-line search with no distance limit, using a hierarchical grid index.

Lines are split into segments, so no joined row carries a full geometry. Each point is first joined
to the segments in its 3x3 cell neighbourhood. If none is close enough to rule out segments outside
it, the search moves to the next coarser level, where one sample segment represents each non-empty
child cell. Samples give an upper bound on the distance, so the descent back to the finest level
visits only the few cells that could contain a closer segment, regardless of segment density.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    explode,
    floor,
    greatest,
    hypot,
    least,
    lit,
    posexplode,
    sequence,
    struct,
    try_divide,
)

from cartomill import settings
from cartomill.execution import materialize, materialize_with_count, run_parallel
from cartomill.functions import cells
from cartomill.functions import geometry as geo
from cartomill.operators.parts import POSITION_COLUMNS

# Number of child cells per parent cell along each axis.
CELL_GROWTH_FACTOR = 8

# Distance differences below this many metres are treated as rounding error.
ROUNDING_TOLERANCE = 1e-9

_ENDPOINT_COLUMNS = ["x0", "y0", "x1", "y1"]
_CELL_KEY = ["cell_x", "cell_y"]
_INNER_CELL_KEY = ["inner_x", "inner_y"]


def find_nearest_lines(
    points: DataFrame,
    lines: DataFrame,
    tie: float = ROUNDING_TOLERANCE,
    within: Sequence[str] = (),
) -> DataFrame:
    """Return the nearest line's ``fid``, ``distance`` and point ``qx, qy`` per distinct ``x, y``.

    ``lines`` has ``fid`` and ``geom``, a single line or a polygon without holes. ``within`` lists
    extra join keys; points with no matching line are dropped. Lines within ``tie`` of the minimum
    distance count as tied. Ties are broken by smallest fid, then by earliest segment.
    """
    key = [*within, *POSITION_COLUMNS]
    cell_size = settings.NEAREST_CELL_SIZE.of(points)
    is_finite = (F.abs("x") < float("inf")) & (F.abs("y") < float("inf"))
    positions = points.select(key).filter(is_finite).distinct()
    if within:
        positions = positions.join(lines.select(*within), list(within), "left_semi")
    level, pending = run_parallel(
        points.sparkSession,
        lambda: _GridLevel.of(
            _index_segments(lines, within, cell_size), cell_size, within
        ),
        lambda: materialize(positions),
    )

    levels = []
    while True:
        candidates = level.candidates(level.rings(pending), tie)
        resolved = materialize(candidates.filter(col("bound") + tie <= level.size))
        levels.append((level, resolved))
        pending, n_pending = materialize_with_count(
            pending.join(resolved, key, "left_anti")
        )
        if n_pending == 0 or level.n_entries == 0:
            break
        level = level.coarser()

    def refine_candidates(
        coarse: DataFrame, finer: tuple[_GridLevel, DataFrame]
    ) -> DataFrame:
        level, resolved = finer
        probes = coarse.select(*key, *_INNER_CELL_KEY).toDF(*key, *_CELL_KEY)
        return resolved.unionByName(level.candidates(probes, tie))

    (_, coarsest_candidates), *finer_levels = reversed(levels)
    excess_distance = floor((col("distance") - col("bound")) / ROUNDING_TOLERANCE)
    ranked_match = struct("fid", excess_distance, "segment", "distance", "qx", "qy")
    return (
        reduce(refine_candidates, finer_levels, coarsest_candidates)
        .groupBy(key)
        .agg(F.min(ranked_match).alias("nearest"))
        .select(*key, *(f"nearest.{name}" for name in ("fid", "distance", "qx", "qy")))
    )


@dataclass(frozen=True)
class _GridLevel:
    """Segments indexed by cell: all at the finest level, otherwise one per non-empty child cell."""

    entries: DataFrame
    n_entries: int
    size: int
    within: tuple[str, ...]

    @classmethod
    def of(cls, entries: DataFrame, size: int, within: Sequence[str]) -> _GridLevel:
        return cls(*materialize_with_count(entries), size, tuple(within))

    def coarser(self) -> _GridLevel:
        """Build the parent level, sampling each cell's most central segment for a tight bound."""
        offsets = (
            col(f"{a}0") - (col(f"cell_{a}") + 0.5) * self.size
            for a in POSITION_COLUMNS
        )
        central_segment = F.min(struct(hypot(*offsets), *_ENDPOINT_COLUMNS)).alias(
            "sample"
        )
        samples = self.entries.groupBy(*self.within, *_CELL_KEY).agg(central_segment)
        entries = samples.select(
            *self.within,
            *(floor(col(axis) / CELL_GROWTH_FACTOR).alias(axis) for axis in _CELL_KEY),
            *(
                col(axis).alias(inner)
                for axis, inner in zip(_CELL_KEY, _INNER_CELL_KEY, strict=True)
            ),
            *(f"sample.{column}" for column in _ENDPOINT_COLUMNS),
        )
        return _GridLevel.of(entries, self.size * CELL_GROWTH_FACTOR, self.within)

    def rings(self, points: DataFrame) -> DataFrame:
        """Explode each point into one row per cell of its 3x3 neighbourhood."""
        for axis, cell in zip(POSITION_COLUMNS, _CELL_KEY, strict=True):
            cell_index = floor(col(axis) / self.size)
            points = points.withColumn(
                cell, explode(sequence(cell_index - 1, cell_index + 1))
            )
        return points

    def candidates(self, probes: DataFrame, tie: float) -> DataFrame:
        """Join probes to entries by cell and prune by ``bound``, each point's minimum distance."""
        # Size estimates ignore the rows added by explode, so the probes must not be broadcast.
        can_broadcast = self.n_entries <= settings.BROADCAST_ROWS.of(probes)
        entries = self.entries.hint("broadcast" if can_broadcast else "merge")
        has_samples = _INNER_CELL_KEY[0] in entries.columns
        lower_bound = self._distance_to_inner_cell() if has_samples else col("distance")
        point_window = Window.partitionBy(*self.within, *POSITION_COLUMNS)
        return (
            _with_foot(probes.join(entries, [*self.within, *_CELL_KEY]))
            .withColumn("bound", F.min("distance").over(point_window))
            .filter(lower_bound <= col("bound") + tie)
        )

    def _distance_to_inner_cell(self) -> Column:
        size = self.size // CELL_GROWTH_FACTOR
        axis_distances = (
            greatest(F.abs(col(axis) - (col(inner) + 0.5) * size) - size / 2, lit(0.0))
            for axis, inner in zip(POSITION_COLUMNS, _INNER_CELL_KEY, strict=True)
        )
        return hypot(*axis_distances) * (1 - ROUNDING_TOLERANCE) - ROUNDING_TOLERANCE


def _index_segments(lines: DataFrame, within: Sequence[str], size: int) -> DataFrame:
    """Deduplicate segments, keeping the lowest ``fid, segment``, and index by covering cell."""
    points = col("points")
    starts, ends = (F.slice(points, start, F.size(points) - 1) for start in (1, 2))
    segments = arrays_zip(starts.alias("a"), ends.alias("b"))
    return (
        lines.select(*within, "fid", geo.vertices("geom").alias("points"))
        .filter(F.size(points) > 1)
        .select(*within, "fid", posexplode(segments).alias("segment", "ends"))
        .select(*within, "fid", "segment", "ends.a.*", "ends.b.*")
        .toDF(*within, "fid", "segment", *_ENDPOINT_COLUMNS)
        .groupBy(*within, *_ENDPOINT_COLUMNS)
        .agg(F.min(struct("fid", "segment")).alias("first"))
        .withColumn(
            "cell", explode(cells.covering_cells(geo.segment(*_ENDPOINT_COLUMNS), size))
        )
        .withColumns({f"cell_{axis}": col("cell")[axis] for axis in POSITION_COLUMNS})
        .select(*within, *_CELL_KEY, *_ENDPOINT_COLUMNS, "first.*")
    )


def _with_foot(pairs: DataFrame) -> DataFrame:
    """Project ``x, y`` onto each segment, replacing its endpoints with ``qx, qy, distance``."""
    x, y, x0, y0, x1, y1 = map(col, [*POSITION_COLUMNS, *_ENDPOINT_COLUMNS])
    dx, dy = x1 - x0, y1 - y0
    projected = try_divide((x - x0) * dx + (y - y0) * dy, dx * dx + dy * dy)
    fraction = col("share")
    return (
        pairs.withColumn("share", least(greatest(projected, lit(0.0)), lit(1.0)))
        .withColumns({"qx": x0 + fraction * dx, "qy": y0 + fraction * dy})
        .withColumn("distance", hypot(x - x0 - fraction * dx, y - y0 - fraction * dy))
        .drop("share", *_ENDPOINT_COLUMNS)
    )
