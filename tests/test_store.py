from pathlib import Path

import pytest

from cartomill import Store, settings, srid_of
from cartomill.execution import (
    get_application_dir,
    materialize,
    run_parallel,
    temporary_steps,
)
from cartomill.files import FileSystemClient
from cartomill.layer import SridMismatchError
from cartomill.operators.layout import MapWindow
from cartomill.operators.validation import require_geometry
from cartomill.plans.drill import Stopped, FaultInjectingStore
from cartomill.plans.sheets import export_sheets
from cartomill.sources.store import FID, KeyViolationError
from cartomill.sources.windows import index_chunks, read_window
from tests.planar import line, point, rectangle

SCHEMA = "fid bigint, note string"


def content(store, name="notes"):
    return sorted(map(tuple, store.read(name).collect()))


def list_data_folders(store, name="notes"):
    return list(Path(store.folder.removeprefix("file:"), name).glob("*-*"))


def test_replace_rejects_duplicate_and_null_keys(store, table):
    store.replace("notes", table(SCHEMA, [(1, "old")]), FID)
    with pytest.raises(KeyViolationError) as exc_info:
        store.replace(
            "notes", table(SCHEMA, [(2, "a"), (2, "a"), (None, "b"), (3, "c")]), FID
        )
    assert exc_info.value.n_bad_keys == 2
    assert content(store) == [(1, "old")] and len(list_data_folders(store)) == 1


def test_interrupted_write_is_not_visible_to_readers(spark, store, table):
    with pytest.raises(Stopped):
        FaultInjectingStore(spark, store.folder, "notes").replace(
            "notes", table(SCHEMA, [(1, "a")])
        )
    with pytest.raises(FileNotFoundError):
        store.read("notes")
    store.replace("notes", table(SCHEMA, [(1, "b")]))
    with pytest.raises(Stopped):
        FaultInjectingStore(spark, store.folder, "notes", 2).replace(
            "notes", table(SCHEMA, [(1, "c")])
        )
    assert content(store) == [(1, "b")]


def test_store_removes_only_its_own_superseded_folders(spark, store, table):
    Store(spark, store.folder).replace(
        "notes", table(SCHEMA, [(1, "of an earlier run")])
    )
    (previous_run_folder,) = list_data_folders(store)
    for note in ("superseded", "current"):
        store.replace("notes", table(SCHEMA, [(2, note)]))
    store.remove_superseded()
    assert previous_run_folder.exists() and len(list_data_folders(store)) == 2
    assert content(store) == [(2, "current")]


def test_merges_insert_update_delete_and_compact(store, table, configure):
    configure({settings.MAX_CHANGE_SETS: 4})
    batches = [
        ({1: "a", 2: "b"}, []),
        ({2: "c", 3: "d"}, [1]),
        ({1: "e"}, [3, 9]),
        ({}, [2]),
        ({}, []),
        ({4: None}, []),
        ({2: "f"}, [4]),
    ]
    expected = {}
    for upserts, deletes in batches:
        store.merge(
            "notes",
            table(SCHEMA, upserts.items()),
            FID,
            table("fid bigint", zip(deletes)),
        )
        expected = {
            fid: note
            for fid, note in (expected | upserts).items()
            if fid not in deletes
        }
        assert content(store) == sorted(expected.items())
    # The empty merge creates no commit, and the fourth change set triggers a table rewrite.
    commit = store.commit_of("notes")
    assert (commit.version, len(commit.changes)) == (6, 1)


def test_small_change_sets_are_compacted_without_rewriting_large_table(
    store, table, configure
):
    configure({settings.MAX_CHANGE_SETS: 2})
    expected = {fid: str(fid**3) for fid in range(9000)}
    store.replace("notes", table(SCHEMA, expected.items()), FID)
    base_data = store.commit_of("notes").rows
    for fid in (1, 2, 3):
        store.merge(
            "notes", table(SCHEMA, [(0, str(fid))]), FID, table("fid bigint", [(fid,)])
        )
        del expected[fid]
    commit = store.commit_of("notes")
    assert (commit.rows, len(commit.changes)) == (base_data, 1)
    assert content(store) == sorted((expected | {0: "3"}).items())


def test_merge_preserves_srid_and_rejects_mismatch(store, layer):
    store.replace("posts", layer({1: point(0, 0)}, srid=32638), FID)
    store.merge("posts", layer({2: point(1, 1)}, srid=32638), FID)
    assert srid_of(store.read("posts")) == 32638
    with pytest.raises(ValueError, match="32633"):
        store.merge("posts", layer({3: point(2, 2)}, srid=32633), FID)


def test_require_geometry_enforces_srid_and_type(layer):
    mixed_layer = layer({1: point(0, 0), 2: line((0, 0), (1, 1))})
    with pytest.raises(SridMismatchError):
        require_geometry(mixed_layer, ["POINT"], 32638)
    with pytest.raises(Exception, match="Expected POINT but found LINESTRING"):
        require_geometry(mixed_layer, ["POINT"], 32633).collect()


def test_read_window_scans_only_nearby_chunks(store, layer):
    houses = {
        40 * x + y: rectangle(100 * x, 100 * y, 10, 10)
        for x in range(40)
        for y in range(40)
    }
    store.replace(
        "houses", layer(houses | {-1: line((-99, 30), (30, -99))}), FID, n_chunks=16
    )
    window = MapWindow(0, 0, 100, 99)

    def read_fids():
        return sorted(row.fid for row in read_window(store, "houses", window).collect())

    index_chunks(store, "houses")
    assert (
        read_fids() == [0, 40]
        and len(read_window(store, "houses", window).inputFiles()) <= 3
    )
    assert read_window(store, "houses", MapWindow(9e5, 0, 9e5, 0)).collect() == []
    store.merge("houses", layer({-2: point(5, 5)}), FID)
    assert read_fids() == [-2, 0, 40]
    index_chunks(store, "houses")
    assert read_fids() == [-2, 0, 40]


def test_export_replaces_previous_export(store, layer):
    for shape in (rectangle(500, 500, 9, 9), rectangle(-5, 90, 10, 10)):
        areas = layer({1: shape}).selectExpr("*", "'forest' AS layer", "'' AS name")
        exported = export_sheets(areas, Store(store.spark, store.folder), size=100)
    reader = store.spark.read.option("recursiveFileLookup", True)
    assert reader.text(f"{store.folder}/sheets").count() == 2
    assert reader.text(f"{store.folder}/_earlier/sheets").count() == 1
    assert sorted(
        (row.sheet_x, row.sheet_y, row.name) for row in exported.collect()
    ) == [
        (-1, 0, ""),
        (0, 0, ""),
    ]
    assert all("/layer=forest/sheet_x=" in path for path in exported.inputFiles())
    assert exported.first().ewkt.startswith("SRID=32633;MULTIPOLYGON")


def test_temporary_steps_are_written_to_application_dir_and_cleaned_up(spark):
    with temporary_steps(spark):
        (materialized_df,) = run_parallel(spark, lambda: materialize(spark.range(3)))
        path = materialized_df.inputFiles()[0]
        assert get_application_dir(spark).removeprefix("file:") in path
    assert not FileSystemClient(spark).exists(path)
