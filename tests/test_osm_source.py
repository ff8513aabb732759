"""Tests for the OSM data source, using the synthetic files from the extract reader tests."""

import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartomill import settings
from cartomill.sources import osm_pbf, osm_xml
from cartomill.sources.osm_source import (
    OsmDataSource,
    OsmReader,
    read_osm,
    register_osm_source,
    build_inventory,
)
from tests.test_extracts import CORRUPT_FILES, ELEMENTS, VALID_FILES

NODES = [element for element in ELEMENTS if element[0] == "node"]


@pytest.fixture
def folder(spark, tmp_path):
    register_osm_source(spark)
    (tmp_path / "files" / "more").mkdir(parents=True)
    for name, content in (VALID_FILES | CORRUPT_FILES).items():
        (
            tmp_path / "files" / ("more" if name.startswith("c") else "") / name
        ).write_bytes(content)
    return str(tmp_path / "files")


def make_reader(**options):
    return OsmReader(
        options, to_arrow_schema(StructType.fromDDL(OsmDataSource({}).schema()))
    )


def assert_rows_per_file(rows, expected):
    assert len(rows) == len(VALID_FILES) * len(expected)
    for path in {row.path for row in rows}:
        assert sorted(row[1:] for row in rows if row.path == path) == expected


@pytest.mark.parametrize("split_bytes", [60, 1 << 20])
def test_scans_skip_corrupt_files_and_do_not_leak_filters(spark, folder, split_bytes):
    elements_df = (
        spark.read.format("osm").option("splitBytes", split_bytes).load(folder)
    )
    assert_rows_per_file(elements_df.where("element_type = 'node'").collect(), NODES)
    assert_rows_per_file(elements_df.collect(), ELEMENTS)


def test_inventory_splits_files_and_prunes_ranges(spark, folder, configure, tmp_path):
    configure({settings.EXTRACT_SPLIT_BYTES: 60})
    options = {"path": folder, "inventory": str(tmp_path / "inventory")}
    build_inventory(spark, folder).write.parquet(options["inventory"])
    reader = spark.read.format("osm").options(**options)
    assert_rows_per_file(reader.load().collect(), ELEMENTS)
    assert_rows_per_file(reader.option("types", "node").load().collect(), NODES)

    def count_file_ranges(types):
        partitions = make_reader(**options, types=types, splitBytes=1).partitions()
        return sum(
            part.value[0]["path"].endswith("misnamed.xml") for part in partitions
        )

    assert count_file_ranges("way") == 1 < count_file_ranges("node,way,relation")


def test_node_scan_decodes_only_nodes(folder, monkeypatch):
    decoded, decode = set(), osm_xml._element
    monkeypatch.setattr(
        osm_xml, "_element", lambda tag, arg: decoded.add(tag) or decode(tag, arg)
    )
    for name in ("_ways", "_relations"):
        monkeypatch.setattr(
            osm_pbf._Block, name, lambda *_: pytest.fail("decoded another type")
        )
    reader = make_reader(path=folder, types="node")
    batches = [
        batch for partition in reader.partitions() for batch in reader.read(partition)
    ]
    assert decoded == {"node"} and sum(map(len, batches)) >= len(VALID_FILES) * len(
        NODES
    )


def test_empty_folder_returns_no_rows_and_unknown_type_raises(spark, tmp_path):
    assert read_osm(spark, str(tmp_path)).ways.collect() == []
    with pytest.raises(ValueError, match="area"):
        make_reader(path=str(tmp_path), types="node,area")
