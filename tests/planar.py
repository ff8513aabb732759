"""Naive planar geometry routines, independent of the library and used to verify its results."""

from __future__ import annotations

import io
import math
import struct
from collections import defaultdict
from fractions import Fraction
from functools import cached_property
from itertools import pairwise

import numpy as np

POINT, LINE, POLYGON = 1, 2, 3


class Shape:
    """A geometry whose ``parts`` each hold coordinate lists: a polygon's rings, or one line or point."""

    def __init__(self, kind, parts):
        self.kind = kind
        self.parts = [
            [[(float(x), float(y)) for x, y in path] for path in part] for part in parts
        ]

    @classmethod
    def read(cls, wkb):
        if wkb is None:
            return cls(POLYGON, [])
        return cls(*_parse_wkb(io.BytesIO(wkb)))

    def wkb(self):
        def encode_path(path):
            return struct.pack("<I", len(path)) + np.array(path, "<f8").tobytes()

        if self.kind == POINT:
            return struct.pack(
                "<BIdd", 1, POINT, *(self.points or [(math.nan, math.nan)])[0]
            )
        if self.kind == LINE:
            return struct.pack("<BI", 1, LINE) + encode_path(self.points)
        return struct.pack("<BII", 1, POLYGON + 3, len(self.parts)) + b"".join(
            struct.pack("<BII", 1, POLYGON, len(rings))
            + b"".join(map(encode_path, rings))
            for rings in self.parts
        )

    @cached_property
    def paths(self):
        return [path for part in self.parts for path in part]

    @cached_property
    def points(self):
        return [vertex for path in self.paths for vertex in path]

    @cached_property
    def segments(self):
        """An array of ``x0, y0, x1, y1`` rows; a point is a zero-length segment."""
        paths = (path * 2 if len(path) == 1 else path for path in self.paths)
        return np.array(
            [(*a, *b) for path in paths for a, b in pairwise(path)]
        ).reshape(-1, 4)

    @cached_property
    def box(self):
        return (
            (*np.min(self.points, 0), *np.max(self.points, 0))
            if self.points
            else (None,) * 4
        )

    @property
    def area(self):
        if self.kind != POLYGON:
            return 0.0
        ring_areas = [
            [abs(signed_area(ring)) for ring in rings] for rings in self.parts
        ]
        return sum(shell - sum(holes) for shell, *holes in ring_areas)

    @property
    def outline_length(self):
        return sum(math.dist(a, b) for path in self.paths for a, b in pairwise(path))

    @property
    def n_holes(self):
        return len(self.paths) - len(self.parts)

    @property
    def centroid(self):
        origin = np.array(self.points[0])
        moment = np.zeros(2)
        for rings in self.parts:
            for index, ring in enumerate(rings):
                a = np.array(ring[:-1]) - origin
                b = np.array(ring[1:]) - origin
                cross_products = a[:, 0] * b[:, 1] - a[:, 1] * b[:, 0]
                moment += (
                    (-1 if index else 1)
                    * np.sign(cross_products.sum())
                    * (cross_products @ (a + b))
                    / 6
                )
        return tuple(origin + moment / self.area)

    def moved(self, dx, dy, degrees=0.0):
        """Return a copy rotated counter-clockwise about the origin, then translated."""
        c = math.cos(math.radians(degrees))
        s = math.sin(math.radians(degrees))
        parts = [
            [
                [(x * c - y * s + dx, x * s + y * c + dy) for x, y in path]
                for path in part
            ]
            for part in self.parts
        ]
        return Shape(self.kind, parts)


def _parse_wkb(stream):
    byte_order = "<" if stream.read(1) == b"\x01" else ">"

    def read_uint32():
        return struct.unpack(byte_order + "I", stream.read(4))[0]

    def read_path(n_points):
        return np.frombuffer(stream.read(16 * n_points), byte_order + "f8").reshape(
            -1, 2
        )

    kind = read_uint32()
    if kind > POLYGON:
        return kind - 3, [
            part for _ in range(read_uint32()) for part in _parse_wkb(stream)[1]
        ]
    paths = [
        read_path(1 if kind == POINT else read_uint32())
        for _ in range(read_uint32() if kind == POLYGON else 1)
    ]
    paths = [points for points in paths if len(points) and not np.isnan(points).any()]
    return kind, [paths] if paths else []


def point(x, y):
    return Shape(POINT, [[[(x, y)]]])


def line(*points):
    return Shape(LINE, [[points]] if points else [])


def polygon(*rings):
    return Shape(POLYGON, [[[*ring, ring[0]] for ring in rings]] if rings else [])


def corners(x, y, width, height):
    return [(x, y), (x + width, y), (x + width, y + height), (x, y + height)]


def rectangle(x, y, width, height):
    return polygon(corners(x, y, width, height))


def square(x, y, half):
    return polygon(
        [
            (x - half, y - half),
            (x + half, y - half),
            (x + half, y + half),
            (x - half, y + half),
        ]
    )


def combine_shapes(*shapes):
    return Shape(shapes[0].kind, [part for shape in shapes for part in shape.parts])


def signed_area(ring):
    return sum(cross(ring[0], a, b) for a, b in pairwise(ring)) / 2


def cross(a, b, c):
    return (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])


def to_fractions(*points):
    return [(Fraction(x), Fraction(y)) for x, y in points]


def orientation(a, b, c):
    """Return 1 if ``c`` is left of the line from ``a`` to ``b``, -1 if right, 0 if exactly collinear."""
    det = cross(a, b, c)
    det = det if abs(det) > 1e-6 else cross(*to_fractions(a, b, c))
    return int(det > 0) - int(det < 0)


def on_segment(p, a, b):
    return min(a, b) <= p <= max(a, b) and orientation(a, b, p) == 0


def segments_cross(a, b, c, d):
    return (
        orientation(a, b, c) * orientation(a, b, d) < 0
        and orientation(c, d, a) * orientation(c, d, b) < 0
    )


def find_intersecting_segments(first, second):
    """Yield the indices and endpoints of each intersecting segment pair as ``i, j, a, b, c, d``."""
    low1 = np.minimum(first[:, :2], first[:, 2:])
    high1 = np.maximum(first[:, :2], first[:, 2:])
    low2 = np.minimum(second[:, :2], second[:, 2:])
    high2 = np.maximum(second[:, :2], second[:, 2:])
    for i, j in np.argwhere(
        ((low1[:, None] <= high2) & (low2 <= high1[:, None])).all(2)
    ):
        a, b, c, d = map(
            tuple, np.concatenate([first[i], second[j]]).reshape(4, 2).tolist()
        )
        endpoint_checks = ((c, a, b), (d, a, b), (a, c, d), (b, c, d))
        if (
            {a, b} & {c, d}
            or segments_cross(a, b, c, d)
            or any(on_segment(*args) for args in endpoint_checks)
        ):
            yield i, j, a, b, c, d


def outline_distances(points, shape):
    """Return the distance from each point to the nearest segment of a shape."""
    start = shape.segments[:, :2]
    direction = shape.segments[:, 2:] - shape.segments[:, :2]
    offsets = np.array(points, float).reshape(-1, 1, 2) - start
    t = np.clip(
        (offsets * direction).sum(2) / np.maximum((direction**2).sum(1), 1e-300), 0, 1
    )
    return np.sqrt(((offsets - t[..., None] * direction) ** 2).sum(2).min(1))


def inside(points, shape):
    """Return a point-in-polygon mask using the even-odd rule."""
    x, y = np.array(points, float).reshape(-1, 2).T[..., None]
    x0, y0, x1, y1 = shape.segments.T
    is_left = ((x1 - x0) * (y - y0) - (y1 - y0) * (x - x0)) * np.sign(y1 - y0) > 0
    return ((((y0 > y) != (y1 > y)) & is_left).sum(1) % 2 == 1) & (
        shape.kind == POLYGON
    )


def distances(points, shape):
    return np.where(inside(points, shape), 0, outline_distances(points, shape))


def intersects(first, second):
    return (
        any(find_intersecting_segments(first.segments, second.segments))
        or inside([path[0] for path in first.paths], second).any()
        or inside([path[0] for path in second.paths], first).any()
    )


def within(first, second, max_distance):
    if max_distance > 0:
        min_distances = (
            outline_distances(a.points, b).min()
            for a, b in ((first, second), (second, first))
        )
        if min(min_distances) <= max_distance + 1e-11:
            return True
    return bool(intersects(first, second))


def pairs_within(left, right, max_distance=0.0):
    """Yield all pairs of keys whose shapes are at most ``max_distance`` apart."""
    keys = list(right)
    boxes = np.array([shape.box for shape in right.values()]).reshape(-1, 4)
    for key, shape in left.items():
        gaps = np.maximum(
            boxes[:, :2] - shape.box[2:], np.array(shape.box[:2]) - boxes[:, 2:]
        )
        for index in np.flatnonzero(gaps.max(1) <= max_distance + 1e-6):
            if shape is right[keys[index]] or within(
                shape, right[keys[index]], max_distance
            ):
                yield key, keys[index]


def find_neighbors(left, right, max_distance=0.0):
    """Map each left key to the right keys whose shapes are within ``max_distance``."""
    neighbors = {key: [] for key in left}
    for left_key, right_key in pairs_within(left, right, max_distance):
        neighbors[left_key].append(right_key)
    return neighbors


def components(nodes, edges):
    """Return the connected components, each keyed by its smallest node."""
    neighbors = defaultdict(set)
    components_by_root = {}
    visited = set()
    for a, b in edges:
        neighbors[a].add(b)
        neighbors[b].add(a)
    for root in sorted(nodes):
        if root not in visited:
            component = [root]
            visited.add(root)
            for node in component:
                component.extend(neighbors[node] - visited)
                visited.update(neighbors[node])
            components_by_root[root] = sorted(component)
    return components_by_root


def clusters(shapes, max_distance=0.0):
    return components(shapes, pairs_within(shapes, shapes, max_distance))


def covered_area(shapes, min_count=1):
    """Return the area covered by at least ``min_count`` polygons, using vertical slab decomposition."""
    edges = (
        np.concatenate([shape.segments for shape in shapes]) - shapes[0].points[0] * 2
    )
    shape_ids = np.repeat(range(len(shapes)), [len(shape.segments) for shape in shapes])
    slab_bounds = set(edges[:, ::2].ravel())
    for _, _, a, b, c, d in (
        find_intersecting_segments(edges, edges) if len(shapes) > 1 else ()
    ):
        if not {a, b} & {c, d} and cross(c, d, a) * cross(c, d, b) < 0:
            slab_bounds.add(
                a[0]
                + (b[0] - a[0]) * cross(c, d, a) / (cross(c, d, a) - cross(c, d, b))
            )
    total = 0.0
    for left, right in pairwise(sorted(slab_bounds)):
        mid_x = (left + right) / 2
        spans_slab = (edges[:, 0] > mid_x) != (edges[:, 2] > mid_x)
        x0, y0, x1, y1 = edges[spans_slab].T
        heights = y0 + (y1 - y0) * (mid_x - x0) / (x1 - x0)
        active_ids = set()
        for (low, shape_id), (high, _) in pairwise(
            sorted(zip(heights, shape_ids[spans_slab], strict=True))
        ):
            active_ids ^= {shape_id}
            total += (high - low) * (right - left) * (len(active_ids) >= min_count)
    return total


def is_valid_polygon(shape):
    """Check that no rings cross and that the area is positive and matches the even-odd area."""
    intersections = find_intersecting_segments(shape.segments, shape.segments)
    if any(
        not {a, b} & {c, d} and segments_cross(a, b, c, d)
        for _, _, a, b, c, d in intersections
    ):
        return False
    return shape.area > 0 and math.isclose(
        shape.area, covered_area([shape]), rel_tol=1e-6
    )


def clockwise_hull(shape):
    def build_half_hull(points):
        chain = []
        for vertex in points:
            while len(chain) > 1 and orientation(chain[-2], chain[-1], vertex) >= 0:
                chain.pop()
            chain.append(vertex)
        return chain[:-1]

    sorted_points = sorted(set(shape.points))
    return polygon(
        build_half_hull(sorted_points) + build_half_hull(sorted_points[::-1])
    )


def min_bounding_rectangle(shape):
    """Return the hull edge azimuth and the two side lengths of the minimum-area bounding rectangle."""
    hull, candidates = clockwise_hull(shape), []
    for (x0, y0), (x1, y1) in pairwise(hull.points):
        angle = math.atan2(x1 - x0, y1 - y0)
        rotation = np.array(
            [[math.cos(angle), math.sin(angle)], [-math.sin(angle), math.cos(angle)]]
        )
        candidates.append(
            (
                math.degrees(angle) % 360,
                *np.ptp((hull.segments[:, :2] - (x0, y0)) @ rotation, 0),
            )
        )
    min_area = min(width * height for _, width, height in candidates)
    return min(c for c in candidates if c[1] * c[2] <= min_area * (1 + 1e-9))


def douglas_peucker(path, tolerance):
    def squared_distance(vertex):
        a, b, p = to_fractions(path[0], path[-1], vertex)
        chord = (b[0] - a[0], b[1] - a[1])
        t = ((p[0] - a[0]) * chord[0] + (p[1] - a[1]) * chord[1]) / (
            chord[0] ** 2 + chord[1] ** 2 or 1
        )
        t = min(1, max(0, t))
        return (p[0] - a[0] - t * chord[0]) ** 2 + (p[1] - a[1] - t * chord[1]) ** 2

    squared_distances = [squared_distance(vertex) for vertex in path[1:-1]]
    if not squared_distances or max(squared_distances) <= tolerance**2:
        return [path[0], path[-1]]
    split = squared_distances.index(max(squared_distances)) + 1
    return douglas_peucker(path[: split + 1], tolerance)[:-1] + douglas_peucker(
        path[split:], tolerance
    )


def visvalingam(path, min_area, min_points):
    path = list(path)
    while len(path) > min_points:
        points = np.array(path).T
        areas = np.abs(cross(points[:, :-2], points[:, 1:-1], points[:, 2:])) / 2
        if areas.min() >= min_area:
            break
        tied_indices = np.flatnonzero(areas <= areas.min() + 1e-9)
        del path[
            min(tied_indices, key=lambda i: abs(cross(*to_fractions(*path[i : i + 3]))))
            + 1
        ]
    return path


def transform_rings(shape, transform):
    """Apply ``transform(ring, is_shell)``, dropping rings under four points and holes of dropped shells."""
    transformed = (
        [transform(ring, index == 0) for index, ring in enumerate(rings)]
        for rings in shape.parts
    )
    return Shape(
        POLYGON,
        [
            [r for r in rings if len(r) > 3]
            for rings in transformed
            if len(rings[0]) > 3
        ],
    )


def buffer_on_raster(shapes, offsets, pixel_size):
    """Apply successive round buffers on a raster; return the pixel centres and the coverage mask."""
    xmin, ymin, xmax, ymax = combine_shapes(*shapes).box
    pad = sum(map(abs, offsets))
    grid = np.stack(
        np.meshgrid(
            *(
                np.arange(a - pad, b + pad, pixel_size)
                for a, b in ((xmin, xmax), (ymin, ymax))
            )
        ),
        -1,
    )
    covered = np.array(
        [np.any([inside(row, shape) for shape in shapes], 0) for row in grid]
    )
    dy, dx = (np.fft.fftfreq(n, 1 / n) * pixel_size for n in covered.shape)
    for offset in offsets:
        kernel_fft = np.fft.rfft2(np.hypot(dy[:, None], dx) <= abs(offset))
        dilated = (
            np.fft.irfft2(
                np.fft.rfft2(covered == (offset > 0)) * kernel_fft, covered.shape
            )
            > 0.5
        )
        covered = dilated == (offset > 0)
    return grid.reshape(-1, 2), covered.ravel()
