import pytest

from cartomill import srid_of
from cartomill.operators.buildings import DEFAULT_BUILDING_PARAMS
from cartomill.plans.generalize import MAP_BUILDINGS
from cartomill.plans.layer_rules import RULES
from cartomill.plans.map_build import SOURCES, build_map
from cartomill.plans.osm_import import derive_features
from cartomill.sources.tables import read_elements
from tests.planar import Shape
from tests.village import (
    HOUSE_TAGS,
    EDGE_CASE_RELATIONS,
    EDGE_CASE_WAYS,
    ring,
    write_elements,
)


@pytest.fixture(scope="module")
def features(spark, table, tmp_path_factory):
    input_dir = write_elements(
        table, tmp_path_factory.mktemp("village"), EDGE_CASE_WAYS, EDGE_CASE_RELATIONS
    )
    return derive_features(read_elements(spark, input_dir)).collect()


def test_assembles_polygons_from_rings_using_even_odd_rule(features):
    shapes = {
        (row.layer, row.osm_id): Shape.read(row.geom)
        for row in features
        if not row.reason
    }
    assert {
        key: (len(shape.parts), shape.n_holes) for key, shape in shapes.items()
    } == {
        ("forest", -1): (2, 1),
        ("forest", -2): (2, 0),
        ("forest", 4): (1, 0),
        ("building", 4): (1, 0),
        ("power_lines", 4): (1, 0),
        ("traffic", 11): (1, 0),
        ("building", 15): (2, 0),
    }


def test_invalid_elements_have_rejection_reason(features):
    assert {(row.layer, row.osm_id): row.reason for row in features if row.reason} == {
        ("building", 10): "not_closed",
        ("building", 11): "missing_node",
        ("building", 12): "too_few_points",
        ("traffic", 12): "too_few_points",
        ("building", 13): "invalid_ring",
        ("building", 14): "invalid_ring",
        ("waterway", 16): "too_few_points",
        ("forest", -3): "invalid_ring",
        ("forest", -4): "open_ring",
        ("forest", -5): "missing_way",
        ("forest", -6): "missing_node",
        ("forest", -7): "too_few_points",
    }


def test_build_map_rewrites_only_tables_with_changed_inputs_or_params(
    table, store, tmp_path
):
    input_dir = write_elements(table, tmp_path, {1: (ring(100), HOUSE_TAGS)})

    def build_and_get_rewritten_tables(**params):
        previous_commits = {name: store.commit_of(name) for name in (*RULES, *SOURCES)}
        build_map(input_dir, store, srid=32632, **params)
        return {
            name
            for name, commit in previous_commits.items()
            if store.commit_of(name) != commit
        }

    assert len(build_and_get_rewritten_tables()) == 11
    assert build_and_get_rewritten_tables() == set()
    assert build_and_get_rewritten_tables(
        buildings=DEFAULT_BUILDING_PARAMS.scaled(2)
    ) == {MAP_BUILDINGS}
    write_elements(table, tmp_path, {2: (ring(155), HOUSE_TAGS)})
    assert len(build_and_get_rewritten_tables()) == 11
    assert (store.read(MAP_BUILDINGS).count(), srid_of(store.read(MAP_BUILDINGS))) == (
        2,
        32632,
    )
