import re
from collections import defaultdict

import numpy as np
import pytest
from pytest import approx

from cartomill.queries import texts
from tests import planar
from tests.planar import Shape


@pytest.fixture(scope="module")
def delivered(data):
    return {row.shape_id: row for row in data.rows("shape_texts")}


@pytest.fixture(scope="module")
def accepted(data):
    validation = data.result(texts.geometry_type_check, "shape_id")
    loaded = data.result(texts.ewkt_load, "shape_id")
    return {
        key: Shape.read(row.geom)
        for key, row in loaded.items()
        if validation[key].verdict == "ok"
    }


def test_ewkt_load_preserves_coordinates_and_reports_parse_errors(data, delivered):
    result = data.result(texts.ewkt_load, "shape_id")
    assert result.keys() == delivered.keys()
    for key, row in result.items():
        ewkt = (delivered[key].ewkt or "").strip().upper()
        paths = [
            [tuple(map(float, pair.split())) for pair in path.split(",")]
            for path in re.findall(r"\(([^()]*)\)", ewkt)
        ]
        is_complete = ewkt.count("(") == ewkt.count(")") and ewkt.endswith(
            (")", "EMPTY")
        )
        is_2d = all(len(vertex) == 2 for path in paths for vertex in path)
        is_closed = "POLYGON" not in ewkt or all(
            p[0] == p[-1] and len(p) > 3 for p in paths
        )
        if not ewkt.startswith("SRID="):
            assert row.status == ("no_srid" if ewkt else "missing")
        elif is_complete and is_2d and is_closed:
            assert (row.status, Shape.read(row.geom).paths) == ("ok", paths)
            assert re.match(rf"SRID={row.srid};\s*{row.geometry_type}", ewkt)
        else:
            assert (row.status, row.srid, row.geom) == ("bad_text", None, None)


def test_geometry_type_check_reports_first_violation(data):
    result = data.result(texts.geometry_type_check, "shape_id")
    for key, row in data.result(texts.ewkt_load, "shape_id").items():
        shape = Shape.read(row.geom)
        violations = {
            "unreadable": row.status != "ok",
            "wrong_srid": row.srid != 32633,
            "wrong_type": shape.kind != planar.POLYGON,
            "empty": not shape.points,
            "invalid": shape.points and not planar.is_valid_polygon(shape),
        }
        assert result[key].verdict == next(
            (name for name in violations if violations[name]), "ok"
        )


def collect_variants(data, query):
    variants = defaultdict(dict)
    for (key, name), row in data.result(query, "shape_id", "variant").items():
        variants[key][name] = shape = Shape.read(row.geom)
        assert (row.area, row.n_points) == approx((shape.area, len(shape.points)))
    for (key, _), row in data.result(query, "shape_id", "variant").items():
        source = variants[key]["original"]
        assert (row.source_area, row.source_points) == approx(
            (source.area, len(source.points))
        )
    assert {len(shapes) for shapes in variants.values()} == {9}
    return variants


def assert_exact_variants(variants, shape, tolerance, area_tolerance):
    by_distance = planar.transform_rings(
        shape, lambda ring, _: planar.douglas_peucker(ring, tolerance)
    )
    by_area = planar.transform_rings(
        shape,
        lambda r, is_shell: planar.visvalingam(r, area_tolerance, 4 if is_shell else 2),
    )
    expected = [shape.parts, by_distance.parts, by_area.parts]
    assert [variants[name].parts for name in ("original", "dp", "vw")] == expected


def test_forest_variants(data, delivered, accepted):
    result = collect_variants(data, texts.forest_text_variants)
    assert result.keys() == {key for key in accepted if delivered[key].kind == "forest"}
    for key, variants in result.items():
        shape = accepted[key]
        assert_exact_variants(variants, shape, 5, 25)
        areas = [
            variants[name].area
            for name in ("shrink", "open", "original", "close", "grow")
        ]
        assert np.diff(areas).min() > -0.05 * shape.outline_length
        offsets = planar.outline_distances(
            variants["shrink"].points + variants["grow"].points, shape
        )
        assert np.abs(offsets - 5).max() <= 0.15


def is_right_angled(shape):
    edge_vectors = shape.segments[:, 2:] - shape.segments[:, :2]
    angles = np.degrees(np.arctan2(*edge_vectors[np.hypot(*edge_vectors.T) > 0.05].T))
    return bool((np.abs((angles - angles[:1] + 45) % 90 - 45) < 1.5).all())


def test_building_variants(data, delivered, accepted):
    result = collect_variants(data, texts.building_text_variants)
    assert result.keys() == {
        key for key in accepted if delivered[key].kind == "building"
    }
    for key, variants in result.items():
        assert_exact_variants(variants, accepted[key], 3, 9)
        if is_right_angled(accepted[key]):
            names = ("recipe", "shrink", "open", "open_grow", "open_close")
            assert all(is_right_angled(variants[name]) for name in names)
