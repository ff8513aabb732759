"""Displace line sections away from roads while preserving their shape and true crossings."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_prepend,
    ceil,
    col,
    count,
    create_map,
    explode,
    first,
    flatten,
    greatest,
    hypot,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from cartomill import settings
from cartomill.execution import (
    parallel_map,
    materialize,
    evaluate_once,
    materialize_sparse_keys,
    repartition_by_key,
)
from cartomill.functions import cells, moves
from cartomill.functions import geometry as geo
from cartomill.layer import keeps_srid, srid_of
from cartomill.operators.displacement import index_roads
from cartomill.operators.parts import POSITION_COLUMNS, assemble_lines, explode_vertices
from cartomill.operators.relaxation import (
    STEEP_CROSSING_THRESHOLD,
    RoadSegments,
    Samples,
    StretchRule,
    relax,
)
from cartomill.operators.spatial_join import SpatialIndex
from cartomill.session import ship_package

POWER_LINE_RULE = StretchRule()

# Each sweep shifts the grid by a third of a tile, so every point is in a tile interior at least once.
_N_SWEEPS = 3

# A tile's lines are hashed into slices of about this many samples per unit of cell capacity.
_SAMPLES_PER_SHAPE = 16

# Lengths below this threshold, in metres, are treated as rounding error.
_EPSILON = 1e-6


@keeps_srid
def displace_stretches(
    lines: DataFrame, roads: DataFrame, rule: StretchRule = POWER_LINE_RULE
) -> DataFrame:
    """Displace valid single-part lines. Returns ``fid``, ``geom``, ``moved`` and ``max_shift``.

    ``crowded_before`` and ``crowded_after`` are the line length, in metres, within the clearance of
    a road. ``conflict_before`` and ``conflict_after`` exclude twice the clearance on either side of
    each true crossing with that road. A line without conflicts is ``resolved``. All vertices are
    preserved, closed lines stay closed, and lines that were already resolved are unchanged.

    Lines are densely sampled and relaxed per tile, together with their neighbours. A spatial join
    then measures the result exactly. A line keeps its original geometry if the displaced one
    intersects a new road, no longer intersects a road that it truly crossed, or does not reduce
    both lengths.
    """
    ship_package(lines.sparkSession)
    hashed_lines = lines.select("fid", "geom", geo.digest("geom").alias("digest"))
    distinct_lines = materialize(
        hashed_lines.groupBy("digest").agg(
            F.min("fid").alias("fid"), first("geom").alias("geom")
        )
    )
    road_index = index_roads(roads, rule.clearance, srid_of(lines))
    interactions_before = materialize(
        _find_line_road_interactions(distinct_lines, road_index, rule)
    )
    distinct_lines = materialize(
        distinct_lines.join(
            _measure_conflict_lengths(interactions_before, "before"), "fid", "left"
        ).fillna(0.0)
    )

    samples = _sample_lines(distinct_lines, rule)
    segments = _extract_road_segments(roads)
    samples, segments = parallel_map(
        lines.sparkSession, materialize, [samples, segments]
    )
    for sweep in range(_N_SWEEPS):
        samples = materialize(_sweep(samples, segments, sweep / _N_SWEEPS, rule))

    proposals = materialize(_rebuild_moved_lines(samples.filter(col("in_conflict"))))
    interactions_after = materialize(
        _find_line_road_interactions(proposals, road_index, rule)
    )
    evaluated = (
        distinct_lines.join(
            proposals.withColumnRenamed("geom", "proposal"), "fid", "left"
        )
        .join(_measure_conflict_lengths(interactions_after, "after"), "fid", "left")
        .join(
            _find_topology_violations(interactions_before, interactions_after),
            "fid",
            "left",
        )
        .fillna(0.0)
    )
    return (
        hashed_lines.select("fid", "digest")
        .join(_apply_accepted_proposals(evaluated), "digest")
        .drop("digest")
    )


def _sample_lines(lines: DataFrame, rule: StretchRule) -> DataFrame:
    """Densify lines into samples indexed by ``n``, flagging original vertices as ``is_needed``."""
    line_window = Window.partitionBy("fid").orderBy("pid")
    is_closed = geo.first_vertex("geom") == try_element_at(
        geo.vertices("geom"), lit(-1)
    )
    in_conflict = (col("conflict_before") > _EPSILON).alias("in_conflict")
    deltas = {
        f"run_{axis}": lead(axis).over(line_window) - col(axis)
        for axis in POSITION_COLUMNS
    }
    n_pieces = greatest(lit(1), ceil(hypot(*deltas) / rule.spacing))
    step, pieces = col("step"), col("pieces")
    sample_index = (col("earlier") + step).cast("int")
    return (
        explode_vertices(
            lines.select("fid", is_closed.alias("closed"), in_conflict, "geom")
        )
        .withColumns(deltas)
        .withColumn("pieces", n_pieces)
        .withColumn("earlier", F.sum(pieces).over(line_window) - pieces)
        .withColumn("step", explode(sequence(lit(0), pieces - 1)))
        .select(
            "fid",
            sample_index.alias("n"),
            when(col("closed") & isnull("run_x"), 0)
            .otherwise(sample_index)
            .alias("node"),
            *(
                (col(a) + zeroifnull(f"run_{a}") * step / pieces).alias(a)
                for a in POSITION_COLUMNS
            ),
            *(lit(0.0).alias(name) for name in ("dx", "dy")),
            (step == 0).alias("is_needed"),
            "in_conflict",
        )
    )


def _extract_road_segments(roads: DataFrame) -> DataFrame:
    """Return the segments ``x, y, x1, y1`` of each distinct road geometry."""
    distinct_roads = roads.groupBy("geom").agg(F.min("fid").alias("fid"))
    road_window = Window.partitionBy("fid").orderBy("pid")
    end_coords = {f"{axis}1": lead(axis).over(road_window) for axis in POSITION_COLUMNS}
    return (
        explode_vertices(distinct_roads).withColumns(end_coords).filter(isnotnull("x1"))
    )


def _sweep(
    samples: DataFrame, segments: DataFrame, grid_shift: float, rule: StretchRule
) -> DataFrame:
    """Relax the interior of each tile of a shifted grid, with a halo of fixed samples around it."""
    tile_size = settings.TILE_SIZE.of(samples)
    offset = grid_shift * tile_size
    halo = rule.max_shift + rule.wanted + 2 * rule.spacing
    x, y, x1, y1 = (col(name) - offset for name in ("x", "y", "x1", "y1"))
    tiled_samples = samples.withColumn(
        "tile", explode(cells.covering_cells(geo.point(x, y), tile_size, halo))
    )
    segment = geo.segment(x, y, x1, y1)
    tiled_roads = segments.withColumn(
        "tile", explode(cells.covering_cells(segment, tile_size, halo))
    )

    capacity = _SAMPLES_PER_SHAPE * settings.CELL_CAPACITY.of(samples)
    slice_counts, _ = materialize_sparse_keys(
        tiled_samples.groupBy("tile").agg(ceil(count("*") / capacity))
    )
    tiled_samples = tiled_samples.join(
        slice_counts.toDF("tile", "n_slices"), "tile"
    ).select(
        *samples.columns,
        "tile",
        pmod(xxhash64("fid", lit(grid_shift)), "n_slices").alias("slice"),
        cells.cell_contains(col("tile"), x, y).alias("is_own"),
        geo.is_within(
            geo.point(x, y), cells.cell_envelope(col("tile"), -tile_size / 32)
        ).alias("is_inner"),
    )
    all_slices = explode(sequence(lit(0).cast("long"), col("n_slices") - 1))
    tiled_roads = tiled_roads.join(
        slice_counts.toDF("tile", "n_slices"), "tile"
    ).select(*segments.columns, "tile", all_slices.alias("slice"))

    def relax_tile(sample_table: pa.Table, segment_table: pa.Table) -> pa.Table:
        return _relax_tile(sample_table, segment_table, rule)

    group_keys = ["tile", "slice"]
    sample_groups, road_groups = (
        repartition_by_key(df, *group_keys).groupBy(group_keys)
        for df in (tiled_samples, tiled_roads)
    )
    return sample_groups.cogroup(road_groups).applyInArrow(relax_tile, samples.schema)


def _relax_tile(
    sample_table: pa.Table, segments: pa.Table, rule: StretchRule
) -> pa.Table:
    """Relax one tile and return the samples it owns.

    A sample is free to move if its line is in conflict, it lies in the tile interior, and it has
    no neighbour outside the tile.
    """
    sample_table = sample_table.drop_columns(["tile", "slice"]).sort_by(
        [("fid", "ascending"), ("n", "ascending")]
    )
    segments = segments.sort_by([("fid", "ascending"), ("pid", "ascending")])
    columns = {
        name: sample_table[name].to_numpy() for name in sample_table.column_names
    }
    in_tile = columns.pop("is_own")
    is_interior = columns.pop("is_inner")
    origin = np.round(columns["x"][:1] + 1j * columns["y"][:1]).sum()

    def to_local_coords(table: pa.Table, x: str, y: str) -> np.ndarray:
        return table[x].to_numpy() + 1j * table[y].to_numpy() - origin

    edge_starts = np.flatnonzero(
        (np.diff(columns["fid"]) == 0) & (np.diff(columns["n"]) == 1)
    )
    line_start = np.searchsorted(columns["fid"], columns["fid"])
    node = np.where(
        columns["node"] == columns["n"], np.arange(len(in_tile)), line_start
    )
    is_free = is_interior & columns["in_conflict"]
    boundary_edges = edge_starts[in_tile[edge_starts] != in_tile[edge_starts + 1]]
    is_free[node[boundary_edges]] = is_free[node[boundary_edges + 1]] = False
    if is_free.any() and segments.num_rows:
        samples = Samples(
            line_start,
            to_local_coords(sample_table, "x", "y"),
            node,
            is_free,
            edge_starts,
        )
        _, road_indices = np.unique(segments["fid"].to_numpy(), return_inverse=True)
        roads = RoadSegments(
            road_indices,
            to_local_coords(segments, "x", "y"),
            to_local_coords(segments, "x1", "y1"),
        )
        displacement, is_near_road = relax(
            samples, columns["dx"] + 1j * columns["dy"], roads, rule
        )
        is_needed = columns["is_needed"] | (is_near_road & (displacement != 0))
        columns |= {
            "dx": displacement.real,
            "dy": displacement.imag,
            "is_needed": is_needed,
        }
    return pa.table({name: values[in_tile] for name, values in columns.items()})


def _rebuild_moved_lines(samples: DataFrame) -> DataFrame:
    """Rebuild lines from required samples and those with significant displacement curvature."""
    line_window = Window.partitionBy("fid").orderBy("n")
    second_diffs = (
        lag(d).over(line_window) + lead(d).over(line_window) - 2 * col(d)
        for d in ("dx", "dy")
    )
    displaced = samples.withColumn(
        "kept", col("is_needed") | (hypot(*second_diffs) > 0.01)
    ).withColumns(
        {
            axis: when(col("kept"), col(axis) + col(f"d{axis}"))
            for axis in POSITION_COLUMNS
        }
    )
    return assemble_lines(displaced, ["fid"], "n", max_shift=F.max(hypot("dx", "dy")))


def _find_line_road_interactions(
    lines: DataFrame, roads: SpatialIndex, rule: StretchRule
) -> DataFrame:
    """Return ``touches, spans, crossings, conflicts`` for each pair of a line and a nearby road."""
    margin = rule.clearance / STEEP_CROSSING_THRESHOLD
    starts = array_prepend(
        transform("crossings", lambda pos: pos + margin), float("-inf")
    )
    ends = array_append(transform("crossings", lambda pos: pos - margin), float("inf"))

    def exclude_crossings(span: Column) -> Column:
        def intersect_span(start: Column, end: Column) -> Column:
            start = greatest(start, span["start"])
            end = least(end, span["end"])
            return when(start < end, struct(start.alias("start"), end.alias("end")))

        return array_compact(zip_with(starts, ends, intersect_span))

    return (
        roads.join(lines.select("fid", "geom"), "geom")
        .withColumn(
            "met",
            evaluate_once(
                moves.encounter(
                    "geom", "road", rule.clearance, STEEP_CROSSING_THRESHOLD
                )
            ),
        )
        .select("fid", "first_road", "met.touches", "met.spans", "met.crossings")
        .withColumn("crossings", sort_array("crossings"))
        .withColumn("conflicts", flatten(transform("spans", exclude_crossings)))
    )


def _measure_conflict_lengths(interactions: DataFrame, suffix: str) -> DataFrame:
    """Sum the lengths of each line's spans and of its conflicts, counting overlaps once."""
    spans_by_kind = create_map(lit("crowded"), "spans", lit("conflict"), "conflicts")
    span_window = Window.partitionBy("fid", "kind").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        interactions.select("fid", explode(spans_by_kind).alias("kind", "spans"))
        .repartition("fid")
        .select("fid", "kind", inline("spans"))
        .withColumn(
            "metres", greatest(col("end") - greatest("start", prev_max_end), lit(0.0))
        )
        .groupBy("fid")
        .agg(
            *(
                F.sum(when(col("kind") == kind, col("metres"))).alias(
                    f"{kind}_{suffix}"
                )
                for kind in ("crowded", "conflict")
            )
        )
    )


def _find_topology_violations(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return lines that intersect a new road or no longer intersect one they truly crossed."""
    join_keys = ["fid", "first_road"]
    touching_before, touching_after = (
        df.filter(col("touches")) for df in (before, after)
    )
    lost = touching_before.filter(size("crossings") > 0).join(
        touching_after, join_keys, "left_anti"
    )
    gained = touching_after.join(touching_before, join_keys, "left_anti")
    return lost.union(gained).select("fid", lit(True).alias("harmed")).distinct()


def _apply_accepted_proposals(evaluated: DataFrame) -> DataFrame:
    """Return each line's proposed geometry if accepted, otherwise its original geometry."""
    is_improved = (col("crowded_after") < col("crowded_before") - _EPSILON) & (
        col("conflict_after") < col("conflict_before")
    )
    is_accepted = (col("max_shift") > 0) & isnull("harmed") & is_improved

    def choose_value(new: str, old: Column | str) -> Column:
        return when(is_accepted, col(new)).otherwise(
            col(old) if isinstance(old, str) else old
        )

    return evaluated.select(
        "digest",
        choose_value("proposal", "geom").alias("geom"),
        is_accepted.alias("moved"),
        (choose_value("conflict_after", "conflict_before") <= _EPSILON).alias(
            "resolved"
        ),
        choose_value("max_shift", lit(0.0)).alias("max_shift"),
        "crowded_before",
        choose_value("crowded_after", "crowded_before").alias("crowded_after"),
        "conflict_before",
        choose_value("conflict_after", "conflict_before").alias("conflict_after"),
    )
