from collections import defaultdict
from types import SimpleNamespace
from xml.etree import ElementTree

import numpy as np
import pytest
from pytest import approx

from cartomill.queries import generalization, imports
from tests import planar
from tests.plain_import import ELEMENT_TYPES, ReferenceImport, way_ids
from tests.planar import Shape, covered_area

COLUMN_TO_TAG = {
    "type": "waterway",
    "house_number": "addr:housenumber",
    "street": "addr:street",
    "postcode": "addr:postcode",
    "city": "addr:city",
}


def assert_same_features(result, reference):
    assert result.keys() == reference.features.keys()
    for key, feature in reference.features.items():
        assert (result[key].length, result[key].area) == approx(
            (feature.length, feature.area)
        )


def test_all_layers_match_reference_import(data):
    result = data.result(imports.osm_import_layers, "layer", "osm_id")
    assert_same_features(result, data.world)
    fids_by_layer = defaultdict(list)
    for row in result.values():
        fids_by_layer[row.layer].append(row.fid)
    assert len(fids_by_layer) == 8
    assert all(
        sorted(fids) == list(range(1, len(fids) + 1)) for fids in fids_by_layer.values()
    )


def test_rejects_report_first_applicable_reason(data):
    result = data.result(imports.osm_import_rejects, "layer", "element_type", "id")
    assert {key: row.reason for key, row in result.items()} == data.world.rejects


@pytest.mark.parametrize(
    ("query", "key"),
    [
        (imports.import_forest, "area_id"),
        (imports.import_water, "area_id"),
        (imports.import_building, "area_id"),
        (imports.import_waterway, "way_id"),
        (imports.import_traffic, "way_id"),
        (imports.import_power_lines, "way_id"),
        (imports.import_address, "node_id"),
        (imports.import_power_towers, "node_id"),
    ],
)
def test_single_layer_imports_preserve_tags(data, query, key):
    result = data.result(query, key)
    features = data.world.layer(query.__name__.split("_", 1)[1])
    assert result.keys() == features.keys()
    for osm_id, feature in features.items():
        points = feature.shape.points
        measures = {
            "area": feature.area,
            "length": feature.length,
            "n_points": len(points),
        }
        measures |= {"x": points[0][0], "y": points[0][1]}
        measures |= count_shells_and_holes(feature.shape) if key == "area_id" else {}
        for column, value in vars(result[osm_id]).items():
            if column in measures:
                assert value == approx(measures[column], abs=1e-3)
            elif column not in (key, "n_parts", "n_holes"):
                assert value == feature.tags.get(COLUMN_TO_TAG.get(column, column))


def count_shells_and_holes(boundary):
    """Count shells and holes by nesting depth. Return {} for touching rings, which are ambiguous."""
    components = planar.components(set(boundary.points), boundary.paths).values()
    if sum(map(len, components)) != len(boundary.paths):
        return {}
    rings = [
        planar.Shape(
            planar.POLYGON, [[edge for edge in boundary.paths if edge[0] in vertices]]
        )
        for vertices in map(set, components)
    ]
    depths = [
        sum(
            planar.inside(ring.points[:1], other)[0]
            for other in rings
            if other is not ring
        )
        for ring in rings
    ]
    n_holes = sum(depth % 2 for depth in depths)
    return {"n_parts": len(rings) - n_holes, "n_holes": n_holes}


def test_node_projection_has_micrometre_accuracy(data):
    result = data.result(imports.osm_node_projection, "id")
    positions = data.world.positions
    assert result.keys() == positions.keys()
    assert (
        max(
            np.hypot(result[n].x - x, result[n].y - y)
            for n, (x, y) in positions.items()
        )
        < 1e-6
    )


def test_way_lines_skip_missing_nodes_and_repeated_points(data):
    result = data.result(imports.osm_way_lines, "way_id")
    reference = data.world
    ways = [
        way
        for way in reference.elements["way"].values()
        if len(reference.path(way)) > 1
    ]
    assert result.keys() == {way.id for way in ways}
    for way in ways:
        row, path = result[way.id], reference.path(way)
        assert np.allclose(Shape.read(row.geom).points, path, rtol=0, atol=1e-6)
        assert (row.x0, row.y0, row.x1, row.y1) == approx(
            (*path[0], *path[-1]), abs=1e-6
        )
        assert row.n_missing == sum(ref not in reference.positions for ref in way.refs)
        assert row.n_points == len(path)


def test_way_areas(data):
    result = data.result(imports.osm_way_areas, "way_id")
    reference = data.world
    areas = {
        way.id: reference.area("way", way) for way in reference.elements["way"].values()
    }
    assert result.keys() == {
        way_id for way_id, shape in areas.items() if isinstance(shape, Shape)
    }
    for way_id, row in result.items():
        shape = areas[way_id]
        expected = (len(shape.segments), covered_area([shape]), shape.outline_length)
        assert (row.n_segments, row.area, row.perimeter) == approx(expected)


def test_relation_areas(data):
    result = data.result(imports.osm_relation_areas, "relation_id")
    reference = data.world
    relations = reference.elements["relation"]
    multipolygons = (
        r for r in relations.values() if dict(r.tags).get("type") == "multipolygon"
    )
    areas = {
        relation.id: reference.area("relation", relation) for relation in multipolygons
    }
    assert result.keys() == {
        key for key, shape in areas.items() if isinstance(shape, Shape)
    }
    for key, row in result.items():
        shape = Shape.read(row.geom)
        assert row.area == approx(covered_area([areas[key]]))
        assert (row.n_parts, row.n_holes) == (len(shape.parts), shape.n_holes)
        assert row.n_ways == len(way_ids("relation", relations[key]))


def test_xml_scan_matches_elementtree(data):
    expected = {}
    for file in data.rows("osm_files"):
        if file.file_format == "xml" and file.content.rstrip().endswith(b"</osm>"):
            for element in ElementTree.fromstring(file.content):
                tags = sorted(
                    f"{tag.get('k')}={tag.get('v')}" for tag in element.iter("tag")
                )
                refs = [int(node.get("ref")) for node in element.iter("nd")]
                expected[file.file_id, element.tag, int(element.get("id"))] = (
                    tags,
                    refs,
                )
    result = data.result(imports.osm_xml_scan, "file_id", "element_type", "id")
    assert {key: (row.tags, row.refs or []) for key, row in result.items()} == expected


def test_every_file_is_either_scanned_or_damaged(data):
    rows = data.run(imports.osm_pbf_scan) + data.run(imports.osm_xml_scan)
    files = {file.file_id: file for file in data.rows("osm_files")}
    damaged = data.result(imports.osm_damaged_files, "file_id")
    assert damaged.keys() == files.keys() - {row.file_id for row in rows}
    for key, row in damaged.items():
        assert (row.reason == "empty file") == (not files[key].content)


def test_pbf_and_xml_files_import_as_one_dataset(data):
    elements = {name: {} for name in ELEMENT_TYPES}
    for row in data.run(imports.osm_pbf_scan) + data.run(imports.osm_xml_scan):
        members = (member.split("/") for member in row.members or ())
        element = vars(row) | {
            "file_id": None,
            "tags": [tag.split("=", 1) for tag in row.tags],
            "members": [
                {"type": member_type, "ref": int(ref)}
                for member_type, ref, *_ in members
            ],
        }
        assert (
            elements[row.element_type].setdefault((row.id, row.version), element)
            == element
        )
    reference = ReferenceImport(
        *([SimpleNamespace(**e) for e in rows.values()] for rows in elements.values())
    )

    result = data.result(imports.osm_file_import, "layer", "osm_id")
    assert_same_features(result, reference)
    assert all(
        row.version == reference.features[key].element.version
        for key, row in result.items()
    )

    groups = data.result(generalization.osm_file_map_build, "layer", "group_id")
    assert {key: row.n_members for key, row in groups.items()} == {
        (name, group_id): len(members)
        for name, gap in (("forest", 20), ("building", 0))
        for group_id, members in planar.clusters(reference.shapes(name), gap).items()
    }


def test_node_scan_addresses_match_full_import(data):
    result = data.result(imports.osm_file_addresses, "node_id")
    imported = data.run(imports.osm_file_import)
    versions = {row.osm_id: row.version for row in imported if row.layer == "address"}
    assert result and result.keys() == versions.keys()
    for node in data.run(imports.osm_pbf_scan):
        if node.element_type == "node" and versions.get(node.id) == node.version:
            tags = dict(tag.split("=", 1) for tag in node.tags)
            assert result[node.id].street == tags.get("addr:street")
