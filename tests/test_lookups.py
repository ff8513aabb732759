"""Tests that the cost of a localized batch is independent of the size of the stored history."""

import random
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, floor

from cartomill import Store, settings, with_srid
from cartomill.functions import geometry as geo
from cartomill.plans import refresh
from cartomill.plans.blocks import update_blocks
from cartomill.plans.layer_rules import RULES
from cartomill.sources.store import KeyViolationError
from cartomill.sources.tables import TABLES, read_elements
from tests.planar import rectangle
from tests.village import HOUSE_TAGS, make_change_row, ring, write_elements


class SpyStore(Store):
    """Store that records the files lookups may open and the tables that are read in full."""

    def __init__(self, spark, folder):
        super().__init__(spark, folder)
        self.opened, self.read_whole = set(), set()

    def lookup(self, name, keys):
        df = super().lookup(name, keys)
        self.opened.update(df.inputFiles())
        return df

    def read_since(self, name, start):
        df = super().read_since(name, start)
        self.opened.update(df.inputFiles())
        return df

    def read(self, name):
        self.read_whole.add(name)
        return super().read(name)


def test_lookups_reflect_merges_and_compaction(store, table, configure):
    configure({settings.SHARD_ROWS: 60, settings.MAX_CHANGE_SETS: 2})
    rng = random.Random(0)
    schema = "id long, note string"
    ids = [*range(-100, 100), *rng.sample(range(2**50), 100)]
    expected = {key: "first" for key in ids[::2]}
    store.replace("notes", table(schema, expected.items()), ["id"], sharded=True)
    for step in range(3):
        changed_ids = rng.sample(ids, 80)
        upserts, deletes = dict.fromkeys(changed_ids[:50], str(step)), changed_ids[50:]
        store.merge(
            "notes",
            table(schema, upserts.items()),
            ["id"],
            table("id long", zip(deletes)),
        )
        expected = {
            key: note
            for key, note in (expected | upserts).items()
            if key not in deletes
        }
        lookup_ids = [
            *rng.sample(ids, 4),
            *changed_ids[48:52],
            changed_ids[0],
            changed_ids[0],
            None,
        ]
        actual = store.lookup("notes", table("id long", zip(lookup_ids))).collect()
        assert sorted(actual) == sorted(
            item for item in expected.items() if item[0] in lookup_ids
        )
    assert sorted(store.read("notes").collect()) == sorted(expected.items())
    assert store.lookup("notes", table("id long", [])).collect() == []


def test_date_keys_empty_tables_duplicate_keys_and_unsharded_tables(
    store, table, configure
):
    configure({settings.SHARD_ROWS: 10})
    schema = "day date, tile int"
    key_cols = ["day", "tile"]
    rows = [
        (date(2025, 3, 1) + timedelta(day), tile)
        for day in range(20)
        for tile in range(2)
    ]
    store.replace("tiles", table(schema, []), key_cols, sharded=True)
    assert store.lookup("tiles", table(schema, rows)).collect() == []
    store.merge("tiles", table(schema, rows), key_cols)
    assert store.lookup("tiles", table(schema, rows[31:32])).collect() == rows[31:32]
    with pytest.raises(KeyViolationError):
        store.merge("tiles", table(schema, rows[:1] * 2), key_cols)
    store.replace("plain", table(schema, rows))
    with pytest.raises(ValueError, match="not sharded"):
        store.lookup("plain", table(schema, rows))


def test_bulk_lookup_file_count_is_independent_of_table_size(spark, store, configure):
    configure({settings.SHARD_ROWS: 4_000})
    file_counts = []
    for n_rows in (20_000, 200_000):
        stored_df = store.replace("seen", spark.range(n_rows), ["id"], sharded=True)
        matched_df = store.lookup("seen", spark.range(5_000, 9_000))
        assert matched_df.count() == 4_000
        file_counts.append(len(matched_df.inputFiles()))
    assert file_counts[0] == file_counts[1] < len(stored_df.inputFiles()) / 10


def test_block_update_file_count_is_independent_of_map_size(
    spark, layer, configure, tmp_path
):
    configure({settings.SHARD_ROWS: 100})
    file_counts = []
    for n_towns in (1, 10):
        # Each town is a row of 300 houses in adjoining pairs. Towns are 16 km apart.
        fid = col("id")
        x = floor(fid / 300) * 16_384.0
        y = (fid % 300) * 10.0 + floor(fid % 300 / 2) * 5
        houses_df = spark.range(300 * n_towns).select(
            fid, geo.box(x, y, x + 10, y + 10)
        )
        store = SpyStore(spark, str(tmp_path / str(n_towns)))
        update_blocks(store, "blocks", with_srid(houses_df.toDF("fid", "geom"), 32633))
        upserts_df = layer({-1: rectangle(2, 1270, 5, 5)})
        deletes_df = spark.range(104, 105).toDF("fid")
        changes = update_blocks(store, "blocks", upserts_df, deletes_df).collect()
        assert sorted(changes) == [
            (-1, 0, 5),
            (100, 2, 0),
            (102, 2, 0),
            (104, 2, 0),
            (105, 0, 1),
        ]
        assert store.read_whole == set()
        file_counts.append(len(store.opened))
    assert 0 < file_counts[0] == file_counts[1] <= 5


def test_refresh_prunes_shards_and_avoids_full_table_scans(
    spark, table, configure, tmp_path
):
    configure({settings.SHARD_ROWS: 12})
    ways = {
        way_id: (ring(100 + 20 * (way_id // 4) + 2 * (way_id % 4)), HOUSE_TAGS)
        for way_id in range(1, 16)
    }
    store = SpyStore(spark, str(tmp_path / "store"))
    rules = [RULES["building"]]
    elements = read_elements(spark, write_elements(table, tmp_path, ways))
    refresh.start_tracking(elements, Store(spark, store.folder), rules=rules)

    def refresh_and_get_statuses(*change_rows):
        result = refresh.refresh_layers(
            table(TABLES["osm_changes"].schema, change_rows), store, rules
        )
        return {row.osm_id: row.status for row in result.features.collect()}

    assert refresh_and_get_statuses(
        make_change_row("way", 1, 9, HOUSE_TAGS, refs=ring(108))
    ) == {1: "updated"}
    n_node_files = len(Store(spark, store.folder).read("elements/node").inputFiles())
    assert (
        0 < sum("/elements/node/" in path for path in store.opened) <= n_node_files / 2
    )
    # The way no longer references its old nodes. The layer is read only to get its SRID.
    assert refresh_and_get_statuses(
        make_change_row("node", 102, 9), make_change_row("node", 104, 9)
    ) == {2: "removed"}
    assert store.read_whole == {"building"}
