"""Schemas and readers for the raw input tables, stored as ``<name>.parquet`` in one directory."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, count, lit, xxhash64

from cartomill.execution import parallel_map, materialize
from cartomill.files import FileSystemClient
from cartomill.layer import common_srid, srid_of, with_srid
from cartomill.operators.elements import Elements, get_latest_nodes, get_latest_versions
from cartomill.operators.validation import filter_valid
from cartomill.session import prepare

# UTM zones 33N and 38N.
MAP_SRID = 32633
DISPLACEMENT_SRID = 32638

_SPLIT_BYTES = 128 << 20

TAGS_DDL = "tags map<string,string>"
POSITION_DDL = "lon double, lat double"
REFS_DDL = "refs array<bigint>"
MEMBERS_DDL = "members array<struct<type:string,ref:bigint,role:string>>"
_EDIT_METADATA_DDL = "version int, edited_at timestamp, uid bigint"
_AREA_DDL = "fid bigint, area_id bigint, name string"


@dataclass(frozen=True)
class RawTableSpec:
    """A raw table's schema, geometry SRID, and whether it may contain duplicate rows."""

    schema: str
    srid: int | None = None
    has_copies: bool = False

    @property
    def key(self) -> str:
        """The feature or element ID column, which is always first in the schema."""
        return self.schema.split()[0]


TABLES = {
    "osm_nodes": RawTableSpec(
        f"id bigint, {POSITION_DDL}, {TAGS_DDL}, {_EDIT_METADATA_DDL}"
    ),
    "osm_ways": RawTableSpec(
        f"id bigint, {REFS_DDL}, {TAGS_DDL}, {_EDIT_METADATA_DDL}"
    ),
    "osm_relations": RawTableSpec(
        f"id bigint, {MEMBERS_DDL}, {TAGS_DDL}, {_EDIT_METADATA_DDL}"
    ),
    "osm_changes": RawTableSpec(
        f"id bigint, element_type string, action string, published_at timestamp, {_EDIT_METADATA_DDL}, "
        f"{POSITION_DDL}, {REFS_DDL}, {MEMBERS_DDL}, {TAGS_DDL}"
    ),
    "osm_files": RawTableSpec(
        "file_id bigint, file_name string, file_format string, content binary"
    ),
    "forest": RawTableSpec(f"{_AREA_DDL}, geom binary", MAP_SRID),
    "water": RawTableSpec(f"{_AREA_DDL}, geom binary", MAP_SRID),
    "building": RawTableSpec(
        f"{_AREA_DDL}, house_number string, geom binary", MAP_SRID
    ),
    "highway": RawTableSpec(
        "fid bigint, highway string, geom binary", DISPLACEMENT_SRID, True
    ),
    "guidepost": RawTableSpec("fid bigint, geom binary", DISPLACEMENT_SRID, True),
    "power_line": RawTableSpec("fid bigint, geom binary", DISPLACEMENT_SRID, True),
    "shape_texts": RawTableSpec(
        "shape_id bigint, kind string, ewkt string", has_copies=True
    ),
}

ELEMENT_TABLES = ("osm_nodes", "osm_ways", "osm_relations")
LAND_COVER_LAYERS = ("forest", "water")
AREA_LAYERS = (*LAND_COVER_LAYERS, "building")
DISPLACEMENT_LAYERS = ("highway", "guidepost", "power_line")
ALL_LAYERS = (*AREA_LAYERS, *DISPLACEMENT_LAYERS)


def table_path(input_dir: str, name: str) -> str:
    """Return the path of a raw table, which may be a single file or a directory."""
    return f"{input_dir}/{name}.parquet"


def count_table_splits(spark: SparkSession, input_dir: str, name: str) -> int:
    """Estimate the number of input splits from a raw table's size on disk."""
    return 1 + FileSystemClient(spark).size(table_path(input_dir, name)) // _SPLIT_BYTES


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read a raw table as is, including duplicate rows and invalid geometries."""
    spec = TABLES[name]
    df = prepare(spark).read.schema(spec.schema).parquet(table_path(input_dir, name))
    return with_srid(df, spec.srid)


def read_features(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read deduplicated features, repartitioning small tables to use all cores."""
    spec = TABLES[name]
    df = read_table(spark, input_dir, name)
    if spec.has_copies:
        return with_srid(df.distinct(), spec.srid)
    if (
        count_table_splits(spark, input_dir, name)
        < spark.sparkContext.defaultParallelism
    ):
        return df.repartition(spec.key)
    return df


def read_valid_features(
    spark: SparkSession, input_dir: str, *names: str
) -> list[DataFrame]:
    """Read each layer's valid features, materialized so that validation runs only once."""
    return parallel_map(
        prepare(spark),
        lambda name: materialize(filter_valid(read_features(spark, input_dir, name))),
        names,
    )


def read_layers(
    spark: SparkSession, input_dir: str, names: tuple[str, ...]
) -> DataFrame:
    """Union layers that share an SRID on their common columns, with the table name as ``layer``."""
    layers = {name: read_features(spark, input_dir, name) for name in names}
    common_srid(*map(srid_of, layers.values()))
    common_cols = [
        c
        for c in layers[names[0]].columns
        if all(c in df.columns for df in layers.values())
    ]
    return reduce(
        DataFrame.unionByName,
        (
            layer.select(lit(name).alias("layer"), *common_cols)
            for name, layer in layers.items()
        ),
    )


def read_elements(spark: SparkSession, input_dir: str) -> Elements:
    """Read the latest version of every node, way and relation."""
    nodes, ways, relations = (
        read_table(spark, input_dir, name).drop("edited_at", "uid")
        for name in ELEMENT_TABLES
    )
    return Elements(
        get_latest_nodes(nodes),
        get_latest_versions(ways),
        get_latest_versions(relations),
    )


def table_fingerprint(
    spark: SparkSession, input_dir: str, names: tuple[str, ...]
) -> str:
    """Fingerprint the tables' file metadata to detect changes without reading file contents."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load([table_path(input_dir, name) for name in names])
    )
    digest = bit_xor(xxhash64("path", "length", "modificationTime"))
    return ":".join(map(str, files.agg(count("*"), digest).first()))
