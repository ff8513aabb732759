from collections import Counter
from datetime import datetime

import duckdb
import pytest

from cartomill.queries import neighbours, planning, load_sql, storage
from cartomill.sources.tables import TABLES, table_path


def without_zone(value):
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


@pytest.fixture
def database(data):
    connection = duckdb.connect()
    for table in TABLES:
        connection.read_parquet(table_path(data.folder, table)).create_view(table)
    return connection


@pytest.mark.parametrize(
    ("query", "name"),
    [
        (storage.layer_key_violations, "key_violations"),
        (storage.layer_guarded_replace, "guarded_replace"),
        (planning.osm_tag_profile, "tag_profile"),
        (neighbours.guidepost_crowding, "symbol_crowding"),
    ],
)
def test_query_matches_reference_sql(data, database, query, name):
    expected = database.sql(load_sql(name))
    rows = data.run(query)
    assert list(vars(rows[0])) == expected.columns
    actual = Counter(tuple(map(without_zone, vars(row).values())) for row in rows)
    assert actual == Counter(expected.fetchall())


def test_nearest_roads_match_reference_sql_within_one_millimetre(data, database):
    expected = sorted(database.sql(load_sql("nearest_roads")).fetchall())
    actual = sorted(
        tuple(vars(row).values()) for row in data.run(neighbours.address_nearest_road)
    )
    assert actual == [pytest.approx(row, rel=0, abs=1e-3) for row in expected]
