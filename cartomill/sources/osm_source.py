"""Spark data source for OSM extracts: ``spark.read.format("osm").load(folder)``.

A scan decodes only the requested element types, and corrupt files produce no rows. Tasks cannot
notify each other of corruption, so by default each file is read by a single task.

An *inventory*, built once and reused across scans, lists the splits of the valid files and the
element types in each. With it, large files are read in parallel, and splits without a requested
type are pruned.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartomill import settings
from cartomill.execution import materialize, create_scratch_dir
from cartomill.files import FileSystemClient
from cartomill.operators.elements import (
    ELEMENT_TYPES,
    Elements,
    get_latest_versions,
    select_element_type,
)
from cartomill.session import prepare, ship_package
from cartomill.sources import extracts

# Opening a file takes about as long as decoding this many bytes.
_SNIFF_BYTES = 64 << 10

_INSPECTION_SCHEMA = (
    "path string, start bigint, reached bigint, reason string, types array<string>"
)


def register_osm_source(spark: SparkSession) -> None:
    """Register the ``osm`` data source with a Spark session."""
    ship_package(prepare(spark))
    spark.dataSource.register(OsmDataSource)


def read_osm(spark: SparkSession, folder: str) -> Elements:
    """Read the latest element versions from a folder's valid files. Each type is decoded lazily."""
    register_osm_source(spark)
    inventory_path = f"{create_scratch_dir(spark, 'inventory')}/ranges"
    build_inventory(spark, folder).write.parquet(inventory_path)
    options = {
        "path": FileSystemClient(spark).uri(folder),
        "inventory": FileSystemClient(spark).uri(inventory_path),
    }

    def read_latest(element_type: str) -> DataFrame:
        df = spark.read.format("osm").options(**options, types=element_type).load()
        return get_latest_versions(select_element_type(df, element_type))

    return Elements(*map(read_latest, ELEMENT_TYPES))


def build_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Return a folder's splits and their element ``types``, excluding files found to be corrupt.

    Only files with multiple splits are decoded; ``types`` is null for single-split files.
    """
    splits, n_tasks = extracts.plan_ranges(spark, folder)
    split_bytes = settings.EXTRACT_SPLIT_BYTES.of(splits)
    is_partial = col("end") - col("start") < col("size")
    partial_splits = splits.where(is_partial).repartition(n_tasks, "path", "start")
    decoded_schema = to_arrow_schema(StructType.fromDDL(extracts.DECODED_SCHEMA))
    inspect = partial(_inspect_split, split_bytes, decoded_schema)
    split_metadata = materialize(
        extracts.flat_map_arrow(partial_splits, inspect, _INSPECTION_SCHEMA)
    )
    aligned_splits = splits.join(
        extracts.find_misaligned_splits(splits, split_metadata),
        ["path", "start"],
        "left_anti",
    )
    aligned_splits = aligned_splits.join(split_metadata, ["path", "start"], "left")
    corrupt_paths = aligned_splits.where(
        isnotnull("damage") | isnotnull("reason")
    ).select("path")
    valid_splits = aligned_splits.join(corrupt_paths, "path", "left_anti").drop(
        "reached", "reason"
    )
    return valid_splits.withColumn("split_bytes", lit(split_bytes))


class OsmDataSource(DataSource):
    """Reads the PBF and XML files under a folder as one row per element, with the file's ``path``.

    Options: ``types``, a comma-separated list such as ``node,way``; ``inventory``, the path to
    saved ``build_inventory`` output; and ``splitBytes``, the target input size per task.

    Types are pushed down through an option rather than a filter because Spark 4.1 reuses filters
    pushed to a Python source in all later scans of the same DataFrame, which then lose rows.
    """

    @classmethod
    def name(cls) -> str:
        """Return the format name."""
        return "osm"

    def schema(self) -> str:
        """Return the output schema as a DDL string."""
        return f"path string, {extracts.ELEMENT_SCHEMA}"

    def reader(self, schema: StructType) -> OsmReader:
        """Create the reader for a scan."""
        return OsmReader(self.options, to_arrow_schema(schema))


class OsmReader(DataSourceReader):
    """Packs splits into input partitions and decodes each partition into Arrow batches."""

    def __init__(self, options: dict, schema: pa.Schema):
        self._folder = options["path"]
        self._schema = schema
        self._inventory = options.get("inventory")
        self._split_bytes = int(
            options.get("splitBytes", settings.EXTRACT_SPLIT_BYTES.default)
        )
        self._types = set(options.get("types", ",".join(ELEMENT_TYPES)).split(","))
        if unknown := self._types - set(ELEMENT_TYPES):
            raise ValueError(f"Unknown element types {sorted(unknown)}")

    def partitions(self) -> list[InputPartition]:
        """Pack splits into partitions of about ``splitBytes``, including the file open cost."""
        split_groups, group_bytes = [[]], 0
        for split in self._listed_ranges() if self._inventory else self._whole_files():
            if group_bytes >= self._split_bytes:
                split_groups.append([])
                group_bytes = 0
            split_groups[-1].append(split)
            group_bytes += split["end"] - split["start"] + _SNIFF_BYTES
        return list(map(InputPartition, split_groups))

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        """Yield the elements of the partition's valid splits."""
        metadata_fields = {
            "start": pa.int64(),
            "reached": pa.int64(),
            "reason": pa.string(),
        }
        decoded_schema = pa.unify_schemas([self._schema, pa.schema(metadata_fields)])
        for split in partition.value:
            split_bytes = split["split_bytes"]
            decode = partial(
                extracts.decode_range, split_bytes, split, decoded_schema, self._types
            )
            if split["types"] is not None:
                batches = decode()
            elif split["size"] > split_bytes:
                # The file is too large to buffer, so validate it in a separate decoding pass.
                batches = decode() if _has_no_errors(decode()) else []
            else:
                batches = buffered if _has_no_errors(buffered := list(decode())) else []
            for batch in batches:
                if not _has_no_errors([batch]):
                    raise OSError(f"{split['path']} has changed since it was checked")
                yield batch.filter(pc.is_null(batch["reached"])).select(
                    self._schema.names
                )

    def _listed_ranges(self) -> list[dict]:
        fs, path = extracts.resolve_filesystem(self._inventory)
        splits = pq.read_table(path, filesystem=fs).to_pylist()
        selected = (
            split
            for split in splits
            if split["types"] is None or self._types & set(split["types"])
        )
        return sorted(selected, key=lambda split: (split["path"], split["start"]))

    def _whole_files(self) -> Iterator[dict]:
        fs, root = extracts.resolve_filesystem(self._folder)
        entries = fs.get_file_info(FileSelector(root, recursive=True))
        defaults = {"split_bytes": self._split_bytes, "types": None, "damage": None}
        for path, size in sorted(
            (entry.path, entry.size) for entry in entries if entry.is_file
        ):
            name = path.removeprefix(root).lstrip("/")
            name = name if self._folder.startswith("/") else quote(name)
            split = {
                "path": f"{self._folder.rstrip('/')}/{name}",
                "start": 0,
                "end": size,
            }
            yield split | defaults | {"size": size}


def _has_no_errors(batches: Iterable[pa.RecordBatch]) -> bool:
    return all(batch["reason"].null_count == len(batch) for batch in batches)


def _inspect_split(
    split_bytes: int, decoded: pa.Schema, split: dict, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    metadata, types = {}, set()
    for batch in extracts.decode_range(split_bytes, split, decoded):
        types.update(batch["element_type"].drop_null().unique().to_pylist())
        for column in ("reached", "reason"):
            metadata |= {
                column: value for value in batch[column].drop_null().to_pylist()
            }
    yield pa.RecordBatch.from_pylist(
        [split | metadata | {"types": sorted(types)}], schema
    )
