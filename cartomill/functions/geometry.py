"""Column functions for planar geometries encoded as well-known binary (WKB).

Most are also available as SQL functions of the same name with the prefix ``geo_``. They return null
if the input geometry is null or the resulting geometry is empty. Angles are in degrees.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import array, arrays_zip, lit, sha2, unhex

from cartomill.functions.jvm import call

GeometryLike = Column | str
Number = Column | str | float
JoinStyle = Literal["round", "mitre"]
CapStyle = Literal["round", "flat", "square"]

# A mitre join is bevelled where it would extend beyond this multiple of the buffer distance.
MITRE_LIMIT = 5.0


def from_text(text: Column | str) -> Column:
    """Parse well-known text (WKT), returning null for malformed input or non-finite coordinates."""
    return call("from_text", text)


def as_text(shape: GeometryLike) -> Column:
    """Serialize a geometry to WKT that round-trips to exactly the same coordinates."""
    return call("as_text", shape)


def point(x: Number, y: Number) -> Column:
    """Build a point from its coordinates."""
    return call("point", x, y)


def box(xmin: Number, ymin: Number, xmax: Number, ymax: Number) -> Column:
    """Build an axis-aligned rectangle, or a point or line if the bounds are degenerate."""
    return call("box", xmin, ymin, xmax, ymax)


def square(x: Column, y: Column, half_side: Column | float) -> Column:
    """Build an axis-aligned square centred on ``x, y``."""
    return box(x - half_side, y - half_side, x + half_side, y + half_side)


def rectangle(centre: Column, along: Column, across: Column, azimuth: Column) -> Column:
    """Build a rectangle centred on ``centre.x, centre.y`` with side ``along`` aligned to ``azimuth``."""
    axis_aligned = box(-across / 2, -along / 2, across / 2, along / 2)
    return translate(rotate(axis_aligned, -azimuth), centre["x"], centre["y"])


def line(points: Column | str) -> Column:
    """Build a line from an array of ``x, y`` structs; null if there are under two or any is null."""
    return call("line", points)


def segment(
    x0: Column | str, y0: Column | str, x1: Column | str, y1: Column | str
) -> Column:
    """Build the line segment between two points."""
    return line(arrays_zip(array(x0, x1), array(y0, y1)))


def multi_line(lines: Column | str) -> Column:
    """Collect an array of LineStrings into a MultiLineString, in order and without merging them."""
    return call("multi_line", lines)


def collect(shapes: Column | str) -> Column:
    """Collect all polygons in an array of geometries into a MultiPolygon, without unioning them."""
    return call("collect", shapes)


def extract_polygons(shape: GeometryLike) -> Column:
    """Extract a geometry's polygons as a MultiPolygon, dropping points and lines."""
    return collect(array(shape))


def enclose(boundary_lines: Column | str) -> Column:
    """Polygonize an array of lines using the even-odd rule, returning a ``geom, reason`` struct.

    On success, ``geom`` is a valid MultiPolygon. Otherwise ``reason`` is the first that applies:
    ``too_few_points`` (no segment of non-zero length), ``open_ring`` (a vertex has odd degree) or
    ``invalid_ring`` (segments are duplicated, or intersect other than at their endpoints).
    """
    return call("enclose", boundary_lines)


def parts(shape: GeometryLike) -> Column:
    """Return the individual points, lines or polygons in stored order, with null for empty parts."""
    return call("parts", shape)


def rings(shape: GeometryLike) -> Column:
    """Return every ring as a filled polygon, with each shell followed by its holes."""
    return call("rings", shape)


def vertices(shape: GeometryLike) -> Column:
    """Return all vertices as ``x, y`` structs, including closing and duplicate vertices."""
    return call("vertices", shape)


def first_vertex(shape: GeometryLike) -> Column:
    """Return the first vertex as an ``x, y`` struct."""
    return call("first_vertex", shape)


def defect(shape: GeometryLike) -> Column:
    """Return the error code ``null``, ``empty`` or ``invalid`` (OGC rules), or null if valid."""
    return call("defect", shape)


def type_name(shape: GeometryLike) -> Column:
    """Return the geometry type in upper case, such as ``MULTIPOLYGON``."""
    return call("type_name", shape)


def bbox(shape: GeometryLike) -> Column:
    """Return the bounding box as an ``xmin, ymin, xmax, ymax`` struct; null for an empty geometry."""
    return call("bbox", shape)


def area(shape: GeometryLike) -> Column:
    """Return the area excluding holes, or 0 for points and lines."""
    return call("area", shape)


def length(shape: GeometryLike) -> Column:
    """Return the length of a line, or 0 for points and polygons."""
    return call("length", shape)


def perimeter(shape: GeometryLike) -> Column:
    """Return the total length of all polygon rings, or 0 for points and lines."""
    return call("perimeter", shape)


def n_points(shape: GeometryLike) -> Column:
    """Count the vertices, including closing and duplicate vertices."""
    return call("n_points", shape)


def n_parts(shape: GeometryLike) -> Column:
    """Count the individual points, lines or polygons."""
    return call("n_parts", shape)


def n_holes(shape: GeometryLike) -> Column:
    """Count the holes across all polygons."""
    return call("n_holes", shape)


def is_clockwise(ring: GeometryLike) -> Column:
    """Return whether a closed line, or a polygon without holes, has a negative signed area."""
    return call("is_clockwise", ring)


def centroid(shape: GeometryLike) -> Column:
    """Return the centroid as an ``x, y`` struct."""
    return call("centroid", shape)


def smallest_rectangle(shape: GeometryLike) -> Column:
    """Return the minimum bounding rectangle as an ``azimuth, along, across, x, y`` struct.

    It is parallel to an edge of the clockwise convex hull, whose direction is ``azimuth``; ties are
    broken by the smallest azimuth. ``along`` and ``across`` are the side lengths and ``x, y`` is
    the centre. The result is null for a single point.
    """
    return call("smallest_rectangle", shape)


def largest_circle(shape: GeometryLike, relative_error: float) -> Column:
    """Return a polygonal geometry's maximum inscribed circle as a ``radius, x, y`` struct."""
    return call("largest_circle", shape, relative_error)


def simplify_by_distance(shape: GeometryLike, tolerance: Number) -> Column:
    """Simplify each ring or line with Douglas-Peucker.

    Collapsed rings are dropped, and invalid results are not repaired.
    """
    return call("simplify_by_distance", shape, tolerance)


def vanishing_tolerances(shape: GeometryLike) -> Column:
    """Return the minimum tolerance at which Douglas-Peucker drops each interior vertex of a line."""
    return call("vanishing_tolerances", shape)


def simplify_by_area(shape: GeometryLike, min_area: Number) -> Column:
    """Simplify each ring or line with Visvalingam-Whyatt.

    Shells keep at least three vertices, and collapsed holes are dropped.
    """
    return call("simplify_by_area", shape, min_area)


def sieve(shape: GeometryLike, min_area: Number) -> Column:
    """Keep the shells and holes whose area is strictly greater than ``min_area``."""
    return call("sieve", shape, min_area)


def canonical(shape: GeometryLike) -> Column:
    """Canonicalize a valid polygonal geometry so that topologically equal ones have identical WKB."""
    return call("canonical", shape)


def steady(shape: GeometryLike) -> Column:
    """Normalize a polygonal geometry so it simplifies identically regardless of how it was computed.

    Each ring gets a fixed start vertex and orientation, has its collinear vertices removed, and is
    rounded to a quarter of a millimetre.
    """
    return call("steady", shape)


def digest(shape: GeometryLike) -> Column:
    """Return the SHA-256 hash of the WKB, as a compact key for grouping and joining duplicates."""
    return unhex(sha2(shape, 256))


def offset(
    shape: GeometryLike,
    steps: Sequence[Column | float],
    corners: JoinStyle = "round",
    ends: CapStyle = "round",
) -> Column:
    """Buffer a geometry by each distance in ``steps`` in turn: positive dilates, negative erodes.

    Eroding and then dilating removes narrow parts; the reverse closes narrow gaps.
    """
    if corners not in ("round", "mitre") or ends not in ("round", "flat", "square"):
        raise ValueError(f"Unknown offset style: corners {corners!r}, ends {ends!r}")
    distances = array(*(lit(step) for step in steps)).cast("array<double>")
    return call("offset", shape, distances, lit(corners), lit(ends))


def footprint_within(
    lines: Column | str, half_width: Number, mask: GeometryLike
) -> Column:
    """Buffer an array of lines by ``half_width`` and clip the result to ``mask``.

    Only the sections near the mask are buffered, so line length has little effect on cost.
    """
    return call("footprint_within", lines, half_width, mask)


def union(shapes: Column | str) -> Column:
    """Return the union of an array of valid geometries; polygonal input yields a MultiPolygon."""
    return call("union", shapes)


def intersection(shape: GeometryLike, mask: GeometryLike) -> Column:
    """Return the intersection of two valid geometries, including any points and lines."""
    return call("intersection", shape, mask)


def difference(shape: GeometryLike, other: GeometryLike) -> Column:
    """Subtract ``other`` from a valid geometry. A null ``other`` subtracts nothing."""
    return call("difference", shape, other)


def claimed_ground(area: GeometryLike) -> Column:
    """Return the shells minus their holes as a valid geometry, even if the input is invalid."""
    return call("claimed_ground", area)


def hull(shape: GeometryLike) -> Column:
    """Return the convex hull."""
    return call("hull", shape)


def translate(shape: GeometryLike, dx: Number, dy: Number) -> Column:
    """Translate a geometry by ``dx, dy``."""
    return call("translate", shape, dx, dy)


def rotate(shape: GeometryLike, degrees: Number, about: Column | None = None) -> Column:
    """Rotate a geometry counter-clockwise about the origin, or about an ``x, y`` struct."""
    if about is None:
        return call("rotate", shape, degrees)
    return translate(
        rotate(translate(shape, -about.x, -about.y), degrees), about.x, about.y
    )


def is_within(
    first: GeometryLike, second: GeometryLike, max_distance: Number = 0.0
) -> Column:
    """Return whether two geometries are at most ``max_distance`` apart; 0 tests for intersection."""
    return call("is_within", first, second, max_distance)


def distance(first: GeometryLike, second: GeometryLike) -> Column:
    """Return the minimum distance between two geometries, or 0 if they intersect."""
    return call("distance", first, second)


def contact(first: GeometryLike, second: GeometryLike) -> Column:
    """Classify how two polygons intersect: ``overlap``, ``wall`` (shared edge), ``point`` or null."""
    return call("contact", first, second)


def nearest_on_outline(
    shape: GeometryLike, x: Number, y: Number, tie: float = 0.0
) -> Column:
    """Find the points nearest to ``x, y`` on a line, or on a single polygon's exterior ring.

    Returns one ``x, y, distance, normal_x, normal_y, inside`` struct for each segment whose distance
    is within ``tie`` of the minimum, in stored order. The unit normal points out of a polygon and
    to the left of a line; ``inside`` indicates whether the exterior ring contains ``x, y``.
    """
    return call("nearest_on_outline", shape, x, y, tie)
