"""Least-squares relaxation of the line samples of one tile (after Burghardt and Meier 1997).

Every sample moves freely in the plane. The objective penalizes each displacement, each difference
between the displacements of consecutive samples, and each violation of the minimum distance to a
road or a neighbouring line. The solver alternates between linearising the distances and running
gradient descent with momentum. Positions and displacements are represented as complex numbers.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np

# Minimum sine of the angle of a true crossing; shallower crossings are treated as tangential.
STEEP_CROSSING_THRESHOLD = 0.5

# Target increase in road clearance per metre along a line from a crossing.
_CLIMB = 0.75

# Weights of the squared terms, relative to a weight of 1 for road clearance violations.
_MOVE_WEIGHT = 0.0015
_BEND_WEIGHT = 0.02
_NEIGHBOUR_WEIGHT = 0.05

_N_LINEARISATIONS = 18
_N_DESCENT_STEPS = 12
_MOMENTUM = 0.85

# Perturb samples so none lies exactly on a road. Displacements below the epsilon are set to zero.
_PERTURBATION = 1e-7 * np.exp(1j)
_MOVE_EPSILON = 1e-5


@dataclass(frozen=True)
class StretchRule:
    """Line displacement parameters, in metres.

    A line should stay more than ``clearance`` from roads, and targets an extra ``margin``. Samples
    are at most ``spacing`` apart. Parallel lines stay separated by ``line_gap``, or their original
    distance if smaller. A section that overshoots a road by less than ``road_half`` is moved back.
    """

    clearance: float = 20.0
    margin: float = 1.5
    road_half: float = 10.0
    spacing: float = 10.0
    line_gap: float = 10.0

    @property
    def wanted(self) -> float:
        """The target distance from roads."""
        return self.clearance + self.margin

    @property
    def max_shift(self) -> float:
        """The maximum displacement, which limits the loss of positional accuracy."""
        return 4 * self.clearance


class Samples(NamedTuple):
    """Ordered sample points of each ``line``. ``first`` holds the start index of each segment.

    ``node`` maps both ends of a closed line to the same sample, and every other sample to itself.
    """

    line: np.ndarray
    origin: np.ndarray
    node: np.ndarray
    is_free: np.ndarray
    first: np.ndarray


class RoadSegments(NamedTuple):
    """Road segments, with a 0-based ``road`` index."""

    road: np.ndarray
    start: np.ndarray
    end: np.ndarray


class _Constraints(NamedTuple):
    """Soft linear constraints of the form ``dot(sum(shares * moves[nodes]), normal) >= least``."""

    nodes: np.ndarray
    shares: np.ndarray
    normal: np.ndarray
    least: np.ndarray
    weight: float


def relax(
    samples: Samples, moves: np.ndarray, roads: RoadSegments, rule: StretchRule
) -> tuple[np.ndarray, np.ndarray]:
    """Optimize the free samples' ``moves`` and return them with a mask of samples next to a road.

    No step may add a line-road crossing or remove a true crossing.
    """
    roads = _subdivide_segments(roads, rule.wanted)
    max_step = rule.clearance / 4
    neighbour_constraints = _build_neighbour_constraints(samples, rule)
    samples = samples._replace(origin=samples.origin + _PERTURBATION)
    crossed_keys = _NearbyRoads(
        samples, samples.origin, roads, rule.margin
    ).truly_crossed()
    for iteration in range(_N_LINEARISATIONS):
        if iteration % 3 == 0:
            nearby = _NearbyRoads(
                samples, samples.origin + moves, roads, rule.wanted + max_step
            )
            nearby.protect(crossed_keys)
        constraints = [
            *nearby.limits(moves, rule, untangle=3 * iteration < _N_LINEARISATIONS),
            neighbour_constraints,
        ]
        step = _clip_magnitude(
            _run_gradient_descent(samples, moves, constraints, rule) - moves, max_step
        )
        previous = moves
        moves = nearby.allowed(moves, _clip_magnitude(moves + step, rule.max_shift))
        if np.abs(moves - previous).max() < 0.01 and 3 * iteration >= _N_LINEARISATIONS:
            break
    return np.where(np.abs(moves) < _MOVE_EPSILON, 0, moves), nearby.beside_road(
        moves, rule.spacing
    )


def _run_gradient_descent(
    samples: Samples,
    moves: np.ndarray,
    constraints: list[_Constraints],
    rule: StretchRule,
) -> np.ndarray:
    """Reduce the linearised objective. A node's step size is the inverse of its curvature bound."""
    n, first = len(moves), samples.first
    start_node = samples.node[first]
    end_node = samples.node[first + 1]
    lengths = np.abs(samples.origin[first + 1] - samples.origin[first])
    stiffness = _BEND_WEIGHT * rule.spacing / np.maximum(lengths, rule.spacing / 10)
    curvature = _MOVE_WEIGHT + 2 * _sum_by_index(
        np.r_[start_node, end_node], np.r_[stiffness, stiffness], n
    )
    for constraint in constraints:
        coeffs = np.abs(constraint.shares)
        curvature += constraint.weight * _sum_by_index(
            constraint.nodes, coeffs * coeffs.sum(axis=0), n
        )

    # Cast the real factors to complex once; NumPy would otherwise repeat the cast in every step.
    step_size = (samples.is_free / curvature).astype(complex)
    stiffness = stiffness.astype(complex)
    constraints = [
        c._replace(shares=c.shares.astype(complex)) for c in constraints if len(c.least)
    ]
    previous = moves
    for _ in range(_N_DESCENT_STEPS):
        trial = moves + _MOMENTUM * (moves - previous)
        tension = stiffness * (trial[end_node] - trial[start_node])
        force = (
            _sum_by_index(start_node, tension, n)
            - _sum_by_index(end_node, tension, n)
            - _MOVE_WEIGHT * trial
        )
        for nodes, coeffs, normal, lower_bound, weight in constraints:
            violation = np.maximum(
                lower_bound - _dot(reduce(np.add, coeffs * trial[nodes]), normal), 0
            )
            if violation.any():
                force += _sum_by_index(nodes, coeffs * (weight * violation * normal), n)
        previous, moves = moves, trial + step_size * force
    return moves[samples.node]


class _NearbyRoads:
    """The road segments near each sample and its outgoing segment, sorted by road and sample.

    Candidate pairs have two group IDs: ``visit`` by (sample, road) and ``meeting`` by (line, road).
    """

    def __init__(
        self, samples: Samples, at: np.ndarray, roads: RoadSegments, max_distance: float
    ):
        next_sample = np.arange(len(at))
        next_sample[samples.first] += 1
        sample, segment = _find_candidate_pairs(
            at, at[next_sample], roads.start, roads.end, max_distance
        )
        order = np.lexsort([sample, roads.road[segment]])
        self.samples = samples
        self.sample = sample[order]
        segment = segment[order]
        self.after = next_sample[self.sample]
        self.start = roads.start[segment]
        self.end = roads.end[segment]

        is_new_road = _changes(roads.road[segment])
        is_new_group = is_new_road | _changes(self.sample)
        self.visit = np.cumsum(is_new_group) - 1
        self.visit_starts = np.flatnonzero(is_new_group)
        keys = roads.road[segment] * len(at) + samples.line[self.sample]
        self.meeting = np.cumsum(_changes(keys)) - 1
        self.meeting_names = keys[_changes(keys)]
        self.is_protected = np.ones(len(self.meeting_names), bool)
        self.run = self.end - self.start
        self._at = None
        self._pairs = None
        self._details = None

    def truly_crossed(self) -> np.ndarray:
        """Return the (line, road) keys that have a true crossing before displacement."""
        crossing, _, is_true_crossing = self._crossings(self.samples.origin)
        return self.meeting_names[self.meeting[crossing[is_true_crossing]]]

    def protect(self, crossed_keys: np.ndarray) -> None:
        """Restrict true crossings to these keys, excluding shallow crossings that later steepen."""
        self.is_protected, self._details = (
            np.isin(self.meeting_names, crossed_keys),
            None,
        )

    def limits(
        self, moves: np.ndarray, rule: StretchRule, untangle: bool
    ) -> list[_Constraints]:
        """Build clearance constraints from samples to roads and from segments to road vertices."""
        if len(self.sample) == 0:
            return []
        node = self.samples.node
        positions = self.samples.origin + moves
        seg_start = positions[self.sample]
        seg_end = positions[self.after]
        offset = seg_start - _project_onto_segments(seg_start, self.start, self.end)[0]
        offset = offset[self._smallest(np.abs(offset))]
        sample = self.sample[self.visit_starts]
        gap = np.abs(offset)
        arc_length = np.cumsum(np.abs(np.diff(positions, prepend=positions[0])))

        crossing, fraction, is_true_crossing = self._crossings(positions)
        should_flip = np.zeros(len(sample), bool)
        if untangle:
            should_flip, is_removed = self._stray_lobes(
                gap, crossing, is_true_crossing, rule
            )
            crossing = crossing[~is_removed]
            fraction = fraction[~is_removed]
        crossing_arc = arc_length[self.sample[crossing]] + fraction * np.abs(
            seg_end[crossing] - seg_start[crossing]
        )
        group_stride = arc_length[-1] + 2 * rule.wanted / _CLIMB
        crossing_measures = np.sort(
            np.append(
                [-np.inf, np.inf], crossing_arc + group_stride * self.meeting[crossing]
            )
        )

        def get_target_clearance(
            pair: np.ndarray, arc_offset: np.ndarray | float
        ) -> np.ndarray:
            measure = (
                arc_length[self.sample[pair]]
                + arc_offset
                + group_stride * self.meeting[pair]
            )
            index = np.searchsorted(crossing_measures, measure)
            crossing_distance = np.minimum(
                crossing_measures[index] - measure,
                measure - crossing_measures[index - 1],
            )
            return np.minimum(rule.wanted, _CLIMB * crossing_distance)

        side = np.where(should_flip, -1, 1)
        normal = side * _normalize(offset)
        lower_bound = (
            get_target_clearance(self.visit_starts, 0.0)
            - side * gap
            + _dot(moves[sample], normal)
        )
        sample_constraints = _Constraints(
            node[sample][None], np.ones((1, len(sample))), normal, lower_bound, 1.0
        )

        (start_vec, start_frac), (end_vec, end_frac) = _project_point_sets(
            seg_start, seg_end, self.start, self.end
        )
        start_vec = start_vec - self.start
        end_vec = end_vec - self.end
        start_distance = np.abs(start_vec)
        end_distance = np.abs(end_vec)
        distance = np.minimum(start_distance, end_distance)
        pair = self._smallest(distance)
        is_start = start_distance[pair] < end_distance[pair]
        fraction = np.where(is_start, start_frac[pair], end_frac[pair])
        passes_vertex = (fraction > 0.1) & (fraction < 0.9) & ~should_flip
        passes_vertex &= distance[pair] < np.minimum(gap, np.roll(gap, -1))
        pair, is_start, fraction = (
            pair[passes_vertex],
            is_start[passes_vertex],
            fraction[passes_vertex],
        )
        projection = seg_start[pair] + fraction * (seg_end[pair] - seg_start[pair])
        offset = np.where(is_start, start_vec[pair], end_vec[pair])
        coeffs = np.array([1 - fraction, fraction])
        endpoints = node[[self.sample[pair], self.after[pair]]]
        normal = _normalize(offset)
        violation = get_target_clearance(
            pair, np.abs(projection - seg_start[pair])
        ) - np.abs(offset)
        lower_bound = violation + _dot((coeffs * moves[endpoints]).sum(axis=0), normal)
        return [
            sample_constraints,
            _Constraints(endpoints, coeffs, normal, lower_bound, 1.0),
        ]

    def allowed(self, moves: np.ndarray, proposed: np.ndarray) -> np.ndarray:
        """Return the proposed moves, reverting any that add crossings or remove protected ones."""
        origin = self.samples.origin
        node = self.samples.node
        n = len(self.meeting_names)
        old_pairs, _, is_true_crossing = self._crossings(origin + moves)
        max_count = np.bincount(self.meeting[old_pairs], minlength=n)
        min_count = np.bincount(self.meeting[old_pairs[is_true_crossing]], minlength=n)
        min_count = np.maximum(min_count, (max_count > 0) & self.is_protected)
        is_reverted = np.zeros(len(moves), bool)
        while True:
            trial = np.where(is_reverted[node], moves, proposed)
            new_pairs = self._crossing_pairs(origin + trial)
            count = np.bincount(self.meeting[new_pairs], minlength=n)
            changed = np.setxor1d(old_pairs, new_pairs, assume_unique=True)
            invalid = changed[
                ((count > max_count) | (count < min_count))[self.meeting[changed]]
            ]
            if len(invalid) == 0:
                return trial
            is_reverted[node[self.sample[invalid]]] = is_reverted[
                node[self.after[invalid]]
            ] = True

    def beside_road(self, moves: np.ndarray, distance: float) -> np.ndarray:
        """Flag the endpoints of segments that cross a road or start within ``distance`` of one."""
        positions = self.samples.origin + moves
        projection, _ = _project_onto_segments(
            positions[self.sample], self.start, self.end
        )
        is_near = np.abs(positions[self.sample] - projection) < distance
        is_near[self._crossing_pairs(positions)] = True
        return np.isin(
            np.arange(len(positions)), [self.sample[is_near], self.after[is_near]]
        )

    def _crossing_pairs(self, at: np.ndarray) -> np.ndarray:
        """Return crossing pairs, retesting only those whose samples moved since the last call."""
        if self._at is None:
            pair, cached_pairs = np.arange(len(self.sample)), np.empty(0, np.int64)
        else:
            has_moved = at != self._at
            is_stale = has_moved[self.sample] | has_moved[self.after]
            pair, cached_pairs = (
                is_stale.nonzero()[0],
                self._pairs[~is_stale[self._pairs]],
            )
        self._at, self._details = at, None
        start_side, end_side = self._sides(at, pair)
        pair = pair[(start_side > 0) != (end_side > 0)]
        seg_start = at[self.sample[pair]]
        seg_vec = at[self.after[pair]] - seg_start
        is_start_left, is_end_left = (
            _cross(seg_vec, end[pair] - seg_start) > 0 for end in (self.start, self.end)
        )
        self._pairs = np.sort(
            np.append(cached_pairs, pair[is_start_left != is_end_left])
        )
        return self._pairs

    def _sides(self, at: np.ndarray, pair: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each endpoint's signed distance left of the road, times road segment length."""
        road_conj = self.run[pair].conj()
        start = self.start[pair]
        return tuple(
            (road_conj * (at[end[pair]] - start)).imag
            for end in (self.sample, self.after)
        )

    def _crossings(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return crossing pairs, fractions along the line segments, and a true-crossing mask."""
        is_cached = self._details is not None and np.array_equal(at, self._at)
        if not is_cached:
            self._details = self._describe(at, self._crossing_pairs(at))
        return self._details

    def _describe(self, at: np.ndarray, pair: np.ndarray) -> tuple[np.ndarray, ...]:
        start_side, end_side = self._sides(at, pair)
        road_vec = self.run[pair]
        seg_vec = at[self.after[pair]] - at[self.sample[pair]]
        origin = self.samples.origin
        heading = _normalize(road_vec)
        original_vec = origin[self.after[pair]] - origin[self.sample[pair]]
        sine = np.maximum(
            *(
                np.abs(_cross(heading, _normalize(vec)))
                for vec in (seg_vec, original_vec)
            )
        )
        depth = np.minimum(np.abs(start_side), np.abs(end_side)) / np.abs(road_vec)
        fraction = start_side / (start_side - end_side)
        is_proper = depth > 2 * abs(_PERTURBATION)
        if not is_proper.all():
            is_proper |= self._passes_through(at, pair)
        return (
            pair,
            fraction,
            (sine >= STEEP_CROSSING_THRESHOLD)
            & is_proper
            & self.is_protected[self.meeting[pair]],
        )

    def _passes_through(self, at: np.ndarray, pair: np.ndarray) -> np.ndarray:
        """Check if the samples before and after a segment are also on opposite road sides."""
        line = self.samples.line
        road_vec = self.end[pair] - self.start[pair]
        adjacent = np.clip(
            [self.sample[pair] - 1, self.after[pair] + 1], 0, len(at) - 1
        )
        prev_side, next_side = _cross(
            _normalize(road_vec), at[adjacent] - self.start[pair]
        )
        return (prev_side * next_side < -_MOVE_EPSILON) & (
            line[adjacent[0]] == line[adjacent[1]]
        )

    def _stray_lobes(
        self,
        gap: np.ndarray,
        crossing: np.ndarray,
        is_true_crossing: np.ndarray,
        rule: StretchRule,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Flag (sample, road) groups to move back across the road, and the crossings this removes.

        Crossings split a line's run along a road into sections. A section is an overshoot if it is
        shallow and not bounded by a true crossing. If the line repeatedly switches sides, the side
        with the smaller total offset is moved.
        """
        sample = self.sample[self.visit_starts]
        next_sample = self.after[self.visit_starts]
        is_start = _changes(self.meeting[self.visit_starts]) | (
            sample != np.roll(next_sample, 1)
        )
        before = self.visit[crossing]
        after = np.minimum(before + 1, len(gap) - 1)
        run_id = np.cumsum(is_start) - 1
        is_start[after] = True
        section = np.cumsum(is_start) - 1
        depth = np.maximum.reduceat(gap, np.flatnonzero(is_start))
        incoming = section[before]
        outgoing = section[after]
        is_overshoot = np.isin(np.arange(len(depth)), [incoming, outgoing]) & (
            depth < rule.road_half
        )
        is_overshoot[incoming[is_true_crossing]] = is_overshoot[
            outgoing[is_true_crossing]
        ] = False
        side = 1 - 2 * (section % 2)
        is_dominant = (np.bincount(run_id, side * gap)[run_id[before]] >= 0) == (
            side[before] > 0
        )
        keep_incoming = np.where(
            is_overshoot[incoming] & is_overshoot[outgoing],
            is_dominant,
            depth[incoming] >= depth[outgoing],
        )
        is_overshoot[np.where(keep_incoming, incoming, outgoing)] = False
        return is_overshoot[section], is_overshoot[incoming] | is_overshoot[outgoing]

    def _smallest(self, values: np.ndarray) -> np.ndarray:
        """Return the index of the pair with the minimum value in each (sample, road) group."""
        pairs = np.flatnonzero(
            values == np.minimum.reduceat(values, self.visit_starts)[self.visit]
        )
        return pairs[_changes(self.visit[pairs])]


def _build_neighbour_constraints(samples: Samples, rule: StretchRule) -> _Constraints:
    """Build constraints separating samples from the nearest parallel line on each side."""
    origin, first = samples.origin, samples.first
    heading = _normalize(origin[first + 1] - origin[first])
    # Keep one representative segment per grid cell to limit the pair count where lines overlap.
    _, representatives = np.unique(
        np.round(origin[first] / (rule.spacing / 4)), return_index=True
    )
    start = origin[first[representatives]]
    end = origin[first[representatives] + 1]
    query, other = _find_candidate_pairs(
        origin[first], origin[first], start, end, rule.wanted + rule.line_gap
    )
    projection, fraction = _project_onto_segments(
        origin[first[query]], start[other], end[other]
    )
    offset = origin[first[query]] - projection
    other = representatives[other]

    is_neighbour = (
        np.abs(_cross(heading[query], heading[other])) < STEEP_CROSSING_THRESHOLD
    ) & (offset != 0)
    is_neighbour &= np.abs(_dot(offset, heading[other])) < rule.spacing / 2
    pair = np.flatnonzero(
        is_neighbour & (samples.line[first[query]] != samples.line[first[other]])
    )
    side_key = 2 * query + (_cross(heading[query], offset) > 0)
    pair = pair[np.lexsort([np.abs(offset[pair]), side_key[pair]])]
    pair = pair[_changes(side_key[pair])]
    nodes = samples.node[
        [first[query[pair]], first[other[pair]], first[other[pair]] + 1]
    ]
    coeffs = np.array([np.ones(len(pair)), fraction[pair] - 1, -fraction[pair]])
    lower_bound = np.minimum(rule.line_gap - np.abs(offset[pair]), 0)
    return _Constraints(
        nodes, coeffs, _normalize(offset[pair]), lower_bound, _NEIGHBOUR_WEIGHT
    )


def _find_candidate_pairs(
    start: np.ndarray,
    end: np.ndarray,
    other_start: np.ndarray,
    other_end: np.ndarray,
    max_distance: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return indexes into two short-segment arrays, including all pairs within ``max_distance``."""
    midpoint = (start + end) / 2
    other_midpoint = (other_start + other_end) / 2
    radius = np.abs(end - midpoint) + max_distance
    other_radius = np.abs(other_end - other_midpoint)
    cell_size = radius.max(initial=max_distance) + other_radius.max(initial=0)

    def get_cell_key(at: np.ndarray) -> np.ndarray:
        return (
            np.floor(at.real / cell_size) * 2**24 + np.floor(at.imag / cell_size)
        ).astype(np.int64)

    cell_keys = get_cell_key(other_midpoint)
    order = np.argsort(cell_keys, kind="stable")
    cell_keys = cell_keys[order]
    probe_keys = get_cell_key(midpoint[:, None] + [-cell_size, 0, cell_size]).ravel()
    low = np.searchsorted(cell_keys, probe_keys - 1)
    high = np.searchsorted(cell_keys, probe_keys + 2)
    probe, offset = _expand_counts(high - low)
    query = probe // 3
    other = order[low[probe] + offset]
    is_candidate = np.abs(midpoint[query] - other_midpoint[other]) <= 1.001 * cell_size
    query = query[is_candidate]
    other = other[is_candidate]
    projection, _ = _project_onto_segments(
        midpoint[query], other_start[other], other_end[other]
    )
    is_near = np.abs(midpoint[query] - projection) <= radius[query]
    return query[is_near], other[is_near]


def _subdivide_segments(roads: RoadSegments, max_length: float) -> RoadSegments:
    n_pieces = np.ceil(np.abs(roads.end - roads.start) / max_length).astype(np.int64)
    segment, piece = _expand_counts(n_pieces)
    start = roads.start[segment]
    end = roads.end[segment]
    n = n_pieces[segment]
    endpoints = (
        start * (1 - fraction) + end * fraction
        for fraction in (piece / n, (piece + 1) / n)
    )
    return RoadSegments(roads.road[segment], *endpoints)


def _expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each index ``i`` repeated ``counts[i]`` times, and each repeat's 0-based offset."""
    index = np.repeat(np.arange(len(counts)), counts)
    return index, np.arange(len(index)) - (np.cumsum(counts) - counts)[index]


def _project_onto_segments(
    at: np.ndarray, start: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nearest point on each segment and its fractional position from the start."""
    return _project_point_sets(start, end, at)[0]


def _project_point_sets(
    start: np.ndarray, end: np.ndarray, *point_sets: np.ndarray
) -> list[tuple[np.ndarray, ...]]:
    """Project several point arrays onto the same segments; see ``_project_onto_segments``."""
    seg_vec = end - start
    squared_length = np.maximum(_dot(seg_vec, seg_vec), 1e-300)
    fractions = (
        (_dot(points - start, seg_vec) / squared_length).clip(0, 1)
        for points in point_sets
    )
    return [(start + fraction * seg_vec, fraction) for fraction in fractions]


def _sum_by_index(index: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    totals = np.zeros(n, values.dtype)
    np.add.at(totals, index.ravel(), values.ravel())
    return totals


def _changes(values: np.ndarray) -> np.ndarray:
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def _clip_magnitude(vectors: np.ndarray, length: float) -> np.ndarray:
    return vectors * (length / np.maximum(np.abs(vectors), length))


def _normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.abs(vectors), 1e-300)


def _dot(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    return (one.conj() * other).real


def _cross(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    return (one.conj() * other).imag
