"""Displace points and line vertices whose map symbols collide with road symbols.

The steps are ``find_collisions``, ``compute_conflict_pieces``, ``compute_conflict_areas`` and
``compute_displacement_vectors``. They operate on deduplicated positions and road geometries, so
coincident features are processed only once.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    least,
    lit,
    max_by,
    min_by,
    posexplode,
    rint,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from cartomill.execution import materialize, materialize_with_count, evaluate_once
from cartomill.functions import geometry as geo
from cartomill.layer import common_srid, keeps_srid, srid_of, with_srid
from cartomill.operators.cluster import (
    cluster,
    count_neighbours,
    count_square_neighbours,
)
from cartomill.operators.dissolve import dissolve
from cartomill.operators.numbering import number_rows
from cartomill.operators.parts import (
    POSITION_COLUMNS,
    assemble_lines,
    explode_parts,
    explode_vertices,
    with_position,
)
from cartomill.operators.spatial_join import SpatialIndex, spatial_join

# Distances and coordinates within a micrometre are treated as equal to absorb rounding errors.
_DISTANCE_EPSILON = 1e-6

_DIRECTIONS = ("towards", "away", "outward")


@dataclass(frozen=True)
class DisplacementRule:
    """Symbol sizes and displacement distances, in ground metres.

    A feature's symbol is an axis-aligned square with half-width ``symbol_half``, buffered by
    ``symbol_radius``. A road's symbol is its line buffered by ``road_half``. Road symbols that
    intersect the feature's symbol are clipped to within ``search`` of the square and unioned.

    The feature moves by its distance to that area's exterior ring plus ``clearance``. The direction
    is always ``towards`` the ring's nearest point, always ``away`` from it, or ``outward``: towards
    it from inside the ring and away from it from outside.
    """

    symbol_half: float = 25.0
    symbol_radius: float = 0.0
    road_half: float = 20.0
    search: float = 100.0
    clearance: float = 30.0
    direction: Literal["towards", "away", "outward"] = "towards"

    def __post_init__(self) -> None:
        if self.direction not in _DIRECTIONS:
            raise ValueError(
                f"direction must be one of {_DIRECTIONS}, not {self.direction!r}"
            )
        if self.road_half <= 0 or self.search <= self.symbol_radius:
            raise ValueError(
                "road_half must be positive, and search larger than symbol_radius"
            )

    @property
    def conflict_distance(self) -> float:
        """Maximum distance between a road's centreline and the square that counts as a collision."""
        return self.symbol_radius + self.road_half

    def square(self) -> Column:
        """Return the symbol square centred on the ``x`` and ``y`` columns."""
        return geo.square(col("x"), col("y"), self.symbol_half)

    def road_symbols_around(self, roads: Column) -> Column:
        """Buffer an array of roads and clip the result to the search area around the square."""
        return geo.footprint_within(
            roads, self.road_half, geo.offset(self.square(), [self.search])
        )


GUIDEPOST_RULE = DisplacementRule()
LINE_VERTEX_RULE = DisplacementRule(
    0.0, 10.0, road_half=10.0, search=50.0, direction="away"
)


def index_roads(
    roads: DataFrame, distance: float, srid: int | None = None
) -> SpatialIndex:
    """Deduplicate usable roads by geometry and index them as ``road, first_road, n_roads``.

    ``srid`` is the SRID of the features to be tested; roads with a different SRID are rejected.
    """
    common_srid(srid_of(roads), srid)
    distinct_roads = roads.groupBy(col("geom").alias("road")).agg(
        F.min("fid").alias("first_road"), count("*").alias("n_roads")
    )
    return SpatialIndex.build(materialize(distinct_roads), "road", distance)


def find_collisions(
    positions: DataFrame,
    roads: SpatialIndex,
    rule: DisplacementRule,
    n_rows: int | None = None,
) -> DataFrame:
    """Return one row per pair of position and road geometry whose symbols collide."""
    return roads.join(positions.withColumn("square", rule.square()), "square", n_rows)


def compute_conflict_pieces(collisions: DataFrame, rule: DisplacementRule) -> DataFrame:
    """Replace each collision's ``road`` and ``square`` with the clipped road symbol ``geom``."""
    piece = rule.road_symbols_around(array("road"))
    return collisions.withColumn("geom", evaluate_once(piece)).drop("road", "square")


@keeps_srid
def pairwise_conflicts(
    points: DataFrame, roads: DataFrame, rule: DisplacementRule = GUIDEPOST_RULE
) -> DataFrame:
    """Return the conflict piece for each colliding point and ``road_fid``.

    ``covered`` is true if the point lies within the piece.
    """
    squares = with_position(points).withColumn("square", rule.square())
    collisions = spatial_join(
        with_srid(squares, srid_of(points), "square"),
        roads.select(col("fid").alias("road_fid"), col("geom").alias("road")),
        ("square", "road"),
        rule.conflict_distance,
    )
    is_covered = geo.is_within(geo.point(*POSITION_COLUMNS), "road", rule.road_half)
    return compute_conflict_pieces(collisions.withColumn("covered", is_covered), rule)


def compute_conflict_areas(
    positions: DataFrame,
    roads: SpatialIndex,
    rule: DisplacementRule,
    n_rows: int | None = None,
) -> DataFrame:
    """Return ``n_roads`` and the unioned pieces ``geom`` for each distinct colliding position."""
    collisions = find_collisions(positions, roads, rule, n_rows)
    if roads.grid.has_piles:
        pieces = materialize(compute_conflict_pieces(collisions, rule))
        return dissolve(pieces, positions.columns, {"n_roads": F.sum})
    # The grid bounds the number of roads around a symbol, so they can all be buffered in one call.
    return (
        collisions.groupBy(positions.columns)
        .agg(F.sum("n_roads").alias("n_roads"), collect_list("road").alias("geom"))
        .withColumn("geom", evaluate_once(rule.road_symbols_around(sort_array("geom"))))
    )


def compute_connected_conflict_areas(
    positions: DataFrame, roads: SpatialIndex, rule: DisplacementRule
) -> DataFrame:
    """Like ``compute_conflict_areas``, but with one row per position and connected component.

    Components of touching pieces are computed across all positions.
    """
    pieces = number_rows(
        compute_conflict_pieces(find_collisions(positions, roads, rule), rule), "piece"
    )
    components = cluster(pieces, key="piece", label="group")
    totals = {"first_road": F.min, "n_roads": F.sum}
    return dissolve(components, [*positions.columns, "group"], totals).drop("group")


def compute_displacement_vectors(areas: DataFrame, rule: DisplacementRule) -> DataFrame:
    """Replace ``geom`` with one candidate move per polygon of each conflict area.

    ``qx, qy`` is the nearest point on the polygon's exterior ring, ``distance`` is the distance to
    it, and ``x1, y1`` is the destination. A position on the ring moves along the outward normal.
    Ties are broken by the smallest destination coordinates. ``choice`` ranks each position's moves,
    shortest first.
    """

    def build_move(ring_point: Column) -> Column:
        on_ring = ring_point["distance"] < _DISTANCE_EPSILON
        is_towards = lit(rule.direction == "towards")
        crosses_ring = (
            ring_point["inside"] if rule.direction == "outward" else is_towards
        )
        scale = when(crosses_ring, 1).otherwise(-1) * (
            1 + rule.clearance / ring_point["distance"]
        )
        destination, nearest = [], []
        for axis in POSITION_COLUMNS:
            coord = col(axis)
            shift = when(on_ring, rule.clearance * ring_point[f"normal_{axis}"])
            shift = shift.otherwise((ring_point[axis] - coord) * scale)
            destination.append((rint((coord + shift) * 1e6) / 1e6).alias(f"{axis}1"))
            nearest.append(
                when(on_ring, coord).otherwise(ring_point[axis]).alias(f"q{axis}")
            )
        distance = when(on_ring, 0.0).otherwise(
            rint(ring_point["distance"] * 1e9) / 1e9
        )
        return struct(*destination, distance.alias("distance"), *nearest)

    def select_best_move(polygon: Column) -> Column:
        return array_min(
            transform(
                geo.nearest_on_outline(polygon, "x", "y", _DISTANCE_EPSILON), build_move
            )
        )

    # Structs compare field by field: a polygon's moves sort by destination, polygons by distance.
    best_moves = transform(geo.parts("geom"), select_best_move)
    ranked_moves = sort_array(
        transform(best_moves, lambda move: struct(move["distance"], move.alias("move")))
    )
    other_columns = [column for column in areas.columns if column != "geom"]
    return areas.select(
        *other_columns, posexplode(ranked_moves).alias("choice", "ranked")
    ).select(*other_columns, (col("choice") + 1).alias("choice"), "ranked.move.*")


def apply_vectors(points: DataFrame, vectors: DataFrame) -> DataFrame:
    """Apply each point's shortest move. Add ``n_roads`` and keep the old position as ``x0, y0``."""
    shortest = vectors.filter(col("choice") == 1).select(
        *POSITION_COLUMNS, "n_roads", "x1", "y1"
    )
    return points.join(shortest, POSITION_COLUMNS, "left").select(
        *(column for column in points.columns if column not in POSITION_COLUMNS),
        zeroifnull("n_roads").alias("n_roads"),
        col("x").alias("x0"),
        col("y").alias("y0"),
        coalesce("x1", "x").alias("x"),
        coalesce("y1", "y").alias("y"),
    )


def displace(
    points: DataFrame, roads: SpatialIndex, rule: DisplacementRule = GUIDEPOST_RULE
) -> DataFrame:
    """Run one displacement pass on rows with ``x, y``. See ``apply_vectors`` for the output."""
    areas = compute_conflict_areas(
        points.select(POSITION_COLUMNS).distinct(), roads, rule
    )
    return apply_vectors(points, materialize(compute_displacement_vectors(areas, rule)))


def explode_line_vertices(lines: DataFrame) -> DataFrame:
    """Explode lines into vertex rows ``part, pid, x, y``; ``multi`` flags multi-part lines."""
    flagged_lines = lines.withColumn(
        "multi", geo.type_name("geom") == "MULTILINESTRING"
    )
    return explode_vertices(explode_parts(flagged_lines))


def rebuild_lines(vertices: DataFrame, srid: int | None) -> DataFrame:
    """Rebuild lines ``fid, n_moved, geom`` from displaced ``explode_line_vertices`` rows."""
    n_moved = count_if(col("n_roads") > 0)
    parts = assemble_lines(
        vertices.repartition("fid"), ["fid", "multi", "part"], n_moved=n_moved
    )
    sorted_parts = sort_array(collect_list(struct("part", "geom")))["geom"]
    lines = parts.groupBy("fid").agg(
        F.sum("n_moved").cast("int").alias("n_moved"),
        when(F.max("multi"), geo.multi_line(sorted_parts))
        .otherwise(sorted_parts[0])
        .alias("geom"),
    )
    return with_srid(lines, srid)


def displace_until_clear(
    points: DataFrame, roads: SpatialIndex, rule: DisplacementRule, max_moves: int
) -> DataFrame:
    """Iteratively displace each point until it clears all roads or reaches ``max_moves``.

    Replaces ``x, y`` and adds ``roads_before``, ``n_moves`` and ``resolved``. Each iteration
    processes only the positions moved by the previous one.
    """
    origin_columns = ["x0", "y0"]
    pending = points.select(
        col("x").alias("x0"), col("y").alias("y0"), "x", "y"
    ).distinct()
    n_pending, move_history = None, []
    while n_pending != 0 and len(move_history) <= max_moves:
        vectors = compute_displacement_vectors(
            compute_conflict_areas(pending, roads, rule, n_pending), rule
        )
        moves, n_pending = materialize_with_count(vectors.filter(col("choice") == 1))
        move_history.append(moves.withColumn("move", lit(len(move_history) + 1)))
        pending = moves.select(
            *origin_columns, col("x1").alias("x"), col("y1").alias("y")
        )

    # A move beyond max_moves is not applied; it only indicates that the conflict is unresolved.
    def coord_after_move(axis: str) -> Column:
        return when(col("move") > max_moves, col(axis)).otherwise(col(f"{axis}1"))

    outcomes = (
        reduce(DataFrame.unionByName, move_history)
        .groupBy(*origin_columns)
        .agg(
            min_by("n_roads", "move").alias("roads_before"),
            F.max("move").alias("needed"),
            *(
                max_by(coord_after_move(axis), "move").alias(f"{axis}1")
                for axis in POSITION_COLUMNS
            ),
        )
        .withColumnsRenamed(dict(zip(origin_columns, POSITION_COLUMNS, strict=True)))
    )
    return points.join(materialize(outcomes), POSITION_COLUMNS, "left").select(
        *(column for column in points.columns if column not in POSITION_COLUMNS),
        zeroifnull("roads_before").alias("roads_before"),
        least(zeroifnull("needed"), lit(max_moves)).alias("n_moves"),
        (zeroifnull("needed") <= max_moves).alias("resolved"),
        coalesce("x1", "x").alias("x"),
        coalesce("y1", "y").alias("y"),
    )


def count_conflicts(
    points: DataFrame, roads: SpatialIndex, rule: DisplacementRule
) -> DataFrame:
    """Add each point's collision counts: ``n_roads`` for roads, ``n_others`` for other points."""
    positions = materialize(
        points.groupBy(POSITION_COLUMNS).agg(count("*").alias("weight"))
    )
    road_counts = find_collisions(positions, roads, rule).select(
        *POSITION_COLUMNS, "n_roads"
    )
    if rule.symbol_radius == 0:
        neighbour_counts = count_square_neighbours(positions, rule.symbol_half)
    else:
        symbols = positions.withColumn("geom", rule.square())
        neighbour_counts = count_neighbours(
            symbols, POSITION_COLUMNS, 2 * rule.symbol_radius
        )
    counts = (
        neighbour_counts.unionByName(road_counts, allowMissingColumns=True)
        .groupBy(POSITION_COLUMNS)
        .agg(
            zeroifnull(F.sum("n_roads")).alias("n_roads"),
            (F.sum("n_neighbours") - 1).alias("n_others"),
        )
    )
    return points.join(materialize(counts), POSITION_COLUMNS)


@keeps_srid
def point_footprints(
    points: DataFrame, rule: DisplacementRule = GUIDEPOST_RULE
) -> DataFrame:
    """Return the footprint of each point's symbol as ``fid, geom``."""
    square = rule.square()
    symbol = geo.offset(square, [rule.symbol_radius]) if rule.symbol_radius else square
    return with_position(points).select("fid", symbol.alias("geom"))


@keeps_srid
def road_footprints(
    roads: DataFrame, rule: DisplacementRule = GUIDEPOST_RULE
) -> DataFrame:
    """Return the footprint of each road's symbol as ``fid, geom``."""
    return roads.select(
        "fid", evaluate_once(geo.offset("geom", [rule.road_half])).alias("geom")
    )
