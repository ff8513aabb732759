"""Column functions for square grid cells, used to run spatial operations as equi-joins and group-bys.

A cell is a struct ``size, x, y``: the square with sides of ``size`` metres whose lower left corner
is at ``size * x, size * y``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import floor, lit

from cartomill.functions import geometry as geo
from cartomill.functions.geometry import Number, GeometryLike
from cartomill.functions.jvm import CELL_TYPE, call


def covering_cells(
    shape: GeometryLike,
    cell_size: int,
    distance: float = 0.0,
    inside: Column | None = None,
) -> Column:
    """Return the cells within ``distance`` of a geometry, optionally only ``inside`` a parent cell.

    This tests the geometry rather than its bounding box, so a long diagonal road yields few cells.
    """
    parent_cell = lit(None).cast(CELL_TYPE) if inside is None else inside
    return call(
        "covering_cells", shape, distance, lit(cell_size).cast("bigint"), parent_cell
    )


def clip_to_tiles(polygon: GeometryLike, cell_size: int, margin: float = 0.0) -> Column:
    """Clip a polygonal geometry to each cell expanded by ``margin``, as ``cell, piece`` structs."""
    return call("tiles", polygon, margin, lit(cell_size).cast("bigint"))


def covering_cell_parts(
    shape: GeometryLike, cell_size: int, distance: float, max_replicated_bytes: int
) -> Column:
    """Return ``covering_cells`` as ``cell, part`` structs; a null part means the full geometry.

    If replicating the geometry to every cell would exceed ``max_replicated_bytes``, only the cell
    of the first vertex gets it in full. The others get the original segments within ``distance``,
    which keeps contact tests exact, plus the interior more than 0.01 mm inside them.
    """
    return call(
        "local_parts",
        shape,
        distance,
        lit(cell_size).cast("bigint"),
        max_replicated_bytes,
    )


def count_within_distance(
    cell: Column | str, probes: str, targets: str, weights: str, distance: float
) -> Column:
    """For each probe, sum the weights of targets within ``distance``, for pairs owned by this cell.

    Each pair is counted in exactly one cell, provided every geometry is assigned to all cells
    within half of ``distance`` of its bounding box.
    """
    return call("count_near", cell, probes, targets, weights, distance)


def dominance_sums(keys: Column | str, weights: Column | str) -> Column:
    """For each array element, sum the weights of the preceding elements with a smaller key."""
    return call("dominance_sums", keys, weights)


def split_at_cell_border(polygon: GeometryLike, cell: Column | str) -> Column:
    """Split a polygon contained in a cell into a struct of ``strands`` and ``events``.

    Strands are the boundary lines that do not run along the cell border, oriented with the interior
    on their left. An event gives the position (``at``) on a cell ``side``, numbered
    counter-clockwise from the bottom, where an edge starts (``change`` 1) or ends (-1), or where
    the boundary only touches the border (0).
    """
    return call("open_at_border", polygon, cell)


def close_rings(strands: Column | str, cell_size: int) -> Column:
    """Build simple rings from a closed sequence of strands, dropping vertices added by clipping."""
    return call("close_rings", strands, cell_size)


def polygon_from_rings(rings: Column | str) -> Column:
    """Build a polygon with the largest ring as its shell and the other rings as holes."""
    return call("polygon_of", rings)


def cell_envelope(cell: Column, margin: float = 0.0) -> Column:
    """Return a cell's envelope, expanded by ``margin``."""
    cell_size = cell["size"].cast("double")
    return geo.square(
        (cell["x"] + 0.5) * cell_size,
        (cell["y"] + 0.5) * cell_size,
        cell_size / 2 + margin,
    )


def cell_contains(cell: Column, x: Column, y: Column) -> Column:
    """Return whether a cell contains a point. Only the left and bottom edges are inclusive."""
    return (floor(x / cell["size"]) == cell["x"]) & (
        floor(y / cell["size"]) == cell["y"]
    )


def is_reference_cell(
    cell: Column | str, probe: GeometryLike, target: GeometryLike, distance: Number
) -> Column:
    """Return whether two geometries are within ``distance`` and are closest in this cell.

    Large geometries share many cells. This is true in exactly one of them, so the join result
    needs no deduplication.
    """
    return call("meet_in_cell", cell, probe, target, distance)


def hilbert_index(shape: GeometryLike) -> Column:
    """Return the Hilbert index of the bounding box centre; nearby indexes are spatially close."""
    return call("curve_position", shape)


def cluster_geometries(
    keys: Column | str, shapes: Column | str, distance: float
) -> Column:
    """Label each geometry in a cell with the smallest key in its cluster.

    Geometries within ``distance`` of each other are clustered transitively.
    """
    return call("link_shapes", keys, shapes, distance)


def local_connected_components(sources: Column | str, targets: Column | str) -> Column:
    """Return a small graph's connected components as ``node, component`` structs.

    Each component is identified by its smallest node ID.
    """
    return call("link_edges", sources, targets)
