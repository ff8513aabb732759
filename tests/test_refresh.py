import pytest

from cartomill.plans import refresh
from cartomill.plans.drill import Stopped, FaultInjectingStore
from cartomill.plans.element_tables import (
    merge_changes,
    store_elements,
    read_stored_elements,
)
from cartomill.plans.layer_rules import RULES
from cartomill.plans.osm_import import REJECTED_ELEMENTS
from cartomill.sources.tables import TABLES, read_elements
from tests.village import HOUSE_TAGS, make_change_row, members, ring, write_elements

CHANGE_FEED_SCHEMA = TABLES["osm_changes"].schema
BLOCKS = refresh.TRACKED_BLOCKS
BUILDING_RULES = [RULES["building"]]


def test_late_stale_edit_does_not_restore_deleted_element(
    spark, table, store, tmp_path
):
    store_elements(read_elements(spark, write_elements(table, tmp_path, {})), store)
    first_batch = [
        make_change_row("node", 100, 4),
        make_change_row("node", 999, 1),
        make_change_row("node", 101, 2, {"tie": "lost"}),
    ]
    merge_changes(table(CHANGE_FEED_SCHEMA, first_batch), store)
    merge_changes(
        table(
            CHANGE_FEED_SCHEMA,
            [make_change_row("node", 100, 3, {}), make_change_row("node", 999, 2, {})],
        ),
        store,
    )
    sources = {
        row.id: row.source for row in read_stored_elements(store).nodes.collect()
    }
    assert (sources.get(100), sources[101], sources[999]) == (None, "stored", "feed")


def test_interrupted_refresh_completes_on_retry(spark, table, store, tmp_path):
    corners = {1: 100, 2: 110, 3: 120, 4: 105, 5: 125, 6: 188, 7: 150}
    ways = {way_id: (ring(corner), HOUSE_TAGS) for way_id, corner in corners.items()}
    ways |= {8: (ring(174), {}), 20: ([108, 118, 919, 108], HOUSE_TAGS)}
    relations = {8: (members(8), HOUSE_TAGS | {"type": "multipolygon"})}
    elements = read_elements(spark, write_elements(table, tmp_path, ways, relations))
    refresh.start_tracking(elements, store, rules=BUILDING_RULES, with_blocks=True)
    fids = {row.area_id: row.fid for row in store.read("building").collect()}

    split_block = make_change_row("way", 2, 3)
    merge_blocks = make_change_row("way", 9, 1, HOUSE_TAGS, refs=ring(115))
    delete_house_node = make_change_row("node", 150, 3)
    add_missing_node = make_change_row("node", 919, 1, {})
    move_member_node = make_change_row("node", 174, 3, {}, at=(15.0069, 51.004))
    feed = table(
        CHANGE_FEED_SCHEMA,
        [
            split_block,
            merge_blocks,
            delete_house_node,
            add_missing_node,
            move_member_node,
        ],
    )
    with pytest.raises(Stopped):
        refresh.refresh_layers(
            feed,
            FaultInjectingStore(spark, store.folder, "building", 2),
            BUILDING_RULES,
        )
    changed_features = refresh.refresh_layers(
        feed, store, BUILDING_RULES
    ).features.collect()

    assert {r.osm_id: r.status for r in changed_features} == {
        2: "removed",
        7: "removed",
        9: "added",
        20: "added",
        -8: "updated",
    }
    for row in store.read("building").collect():
        assert (
            row.fid == fids[row.area_id] if row.area_id in fids else row.fid > len(fids)
        )
    block_sizes = {
        row.block_id: row.n_buildings for row in store.read(BLOCKS).collect()
    }
    assert block_sizes == {-8: 1, 1: 1, 3: 1, 4: 3, 6: 1, 20: 1}
    assert [(r.id, r.reason) for r in store.read(REJECTED_ELEMENTS).collect()] == [
        (7, "missing_node")
    ]

    commits = [store.commit_of(name) for name in ("building", BLOCKS, "elements/node")]
    assert refresh.refresh_layers(feed, store, BUILDING_RULES).features.collect() == []
    assert [
        store.commit_of(name) for name in ("building", BLOCKS, "elements/node")
    ] == commits
