from collections import Counter, defaultdict
from itertools import groupby, product

import numpy as np
from pytest import approx

from cartomill.queries import storage
from cartomill.sources.tables import ALL_LAYERS, AREA_LAYERS
from tests import planar
from tests.planar import Shape


def test_validation_flags_null_empty_and_invalid_shapes(data):
    result = data.result(storage.layer_validation, "layer", "fid")
    for layer in ALL_LAYERS:
        for row in data.rows(layer):
            shape = Shape.read(row.geom)
            reason = (
                result[layer, row.fid].reason if (layer, row.fid) in result else None
            )
            if not shape.points:
                assert reason == ("null" if row.geom is None else "empty")
            elif shape.kind == planar.POLYGON:
                assert reason == (None if planar.is_valid_polygon(shape) else "invalid")
            else:
                is_valid = shape.kind == planar.POINT or len(set(shape.points)) > 1
                assert reason == (None if is_valid else "invalid")


def test_chunks_are_balanced_and_spatially_compact(data):
    result = data.result(storage.building_spatial_layout, "fid")
    chunks = defaultdict(list)
    bboxes = {row.fid: Shape.read(row.geom).box for row in data.rows("building")}
    assert {
        fid: (r.xmin, r.ymin, r.xmax, r.ymax) for fid, r in result.items()
    } == bboxes
    for row in result.values():
        if row.xmin is not None:
            chunks[row.chunk].append(
                ((row.xmin + row.xmax) / 2, (row.ymin + row.ymax) / 2)
            )
    sizes = Counter(row.chunk for row in result.values())
    assert len(sizes) >= 16 and max(sizes.values()) <= 3 * len(result) / len(sizes)
    extent_area = np.ptp(np.concatenate(list(chunks.values())), 0).prod()
    assert (
        np.mean([np.ptp(centres, 0).prod() for centres in chunks.values()])
        <= extent_area / 8
    )


def test_window_read_filters_by_geometry_not_bounding_box(data):
    result = data.result(storage.layer_window_read, "layer", "fid")
    window = planar.rectangle(400_250, 5_600_250, 5000, 5000)
    areas = data.stacked(*AREA_LAYERS)
    assert {key: (row.inside, row.area) for key, row in result.items()} == {
        key: (
            planar.distances(areas[key].points, window).max() == 0,
            approx(areas[key].area),
        )
        for _, key in planar.pairs_within({"window": window}, areas)
    }


def test_duplicates_have_same_corners_and_area(data):
    groups = defaultdict(list)
    for (layer, fid), shape in data.stacked(*AREA_LAYERS).items():
        rings = ([vertex for vertex, _ in groupby(ring)][1:] for ring in shape.paths)
        corners = {
            r[i - 1]
            for r in rings
            for i in range(len(r))
            if planar.orientation(r[i - 2], r[i - 1], r[i])
        }
        groups[layer, frozenset(corners), f"{shape.area:.3f}"].append(fid)
    result = data.result(storage.duplicate_shapes, "layer", "fid")
    assert {key: (row.kept_fid, row.n_copies) for key, row in result.items()} == {
        (layer, fid): (min(fids), len(fids))
        for (layer, *_), fids in groups.items()
        for fid in sorted(fids)[1:]
    }


def test_export_clips_features_to_map_sheets(data):
    result = data.result(storage.map_sheet_export, "layer", "fid", "sheet_x", "sheet_y")
    names = {
        (layer, row.fid): row.name for layer in AREA_LAYERS for row in data.rows(layer)
    }
    expected = {}
    for key, shape in data.stacked(*AREA_LAYERS).items():
        left, bottom, right, top = (int(bound // 10_000) for bound in shape.box)
        for x, y in product(range(left, right + 1), range(bottom, top + 1)):
            sheet = planar.rectangle(x * 10_000, y * 10_000, 10_000, 10_000)
            if (area := planar.covered_area([shape, sheet], 2)) > 0:
                expected[*key, x, y] = (names[key], approx(area))
    assert {key: (row.name, row.area) for key, row in result.items()} == expected
