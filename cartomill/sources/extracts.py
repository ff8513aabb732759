"""Read a folder of OSM extracts, PBF or XML, into a single DataFrame of elements.

Files are read in splits (byte ranges), so many tasks can read a planet-sized file in parallel.
A corrupt file is excluded entirely, including any rows decoded before the error.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator
from functools import partial, reduce
from itertools import pairwise
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    col,
    collect_list,
    count,
    count_if,
    exists,
    lit,
    sort_array,
    struct,
    try_element_at,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartomill import settings
from cartomill.execution import (
    broadcast_if_small,
    materialize_keys,
    materialize_with_metrics,
    force_evaluation,
)
from cartomill.files import FileSystemClient
from cartomill.operators.elements import ELEMENT_TYPES
from cartomill.session import prepare, ship_package
from cartomill.sources import osm_pbf, osm_xml
from cartomill.sources.tables import MEMBERS_DDL, POSITION_DDL, REFS_DDL, TAGS_DDL

ELEMENT_SCHEMA = f"element_type string, id bigint, version int, {POSITION_DDL}, {REFS_DDL}, {MEMBERS_DDL}, {TAGS_DDL}"
DECODED_SCHEMA = (
    f"path string, start bigint, reached bigint, reason string, {ELEMENT_SCHEMA}"
)

_SPLIT_SCHEMA = "path string, size bigint, damage string, start bigint, end bigint"


class Extracts(NamedTuple):
    """Decoded elements (``path``, ``ELEMENT_SCHEMA``) and corrupt files (``path``, ``reason``)."""

    elements: DataFrame
    damaged: DataFrame


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``path``, ``size`` and ``modified`` time of all files in a folder.

    The listing runs breadth-first on the executors and does not filter by file name.
    """
    ship_package(prepare(spark))
    folders = spark.range(1, numPartitions=1).select(
        lit(FileSystemClient(spark).uri(folder)).alias("path")
    )
    is_folder = col("size").isNull()
    files_by_level = []
    while True:
        entries, metrics = materialize_with_metrics(
            flat_map_arrow(
                folders, _entries, "path string, size bigint, modified bigint"
            ),
            n_folders=count_if(is_folder),
        )
        files_by_level.append(entries.where(~is_folder))
        if metrics["n_folders"] == 0:
            return reduce(DataFrame.union, files_by_level)
        folders = entries.where(is_folder).repartition(
            spark.sparkContext.defaultParallelism, "path"
        )


def plan_ranges(spark: SparkSession, folder: str) -> tuple[DataFrame, int]:
    """Return the splits of all files under a folder and the number of tasks to read them with."""
    files = list_files(spark, folder)
    n_cores = spark.sparkContext.defaultParallelism
    split_bytes = settings.EXTRACT_SPLIT_BYTES.of(files)
    splits, metrics = materialize_with_metrics(
        flat_map_arrow(
            files.repartition(n_cores, "path"),
            partial(_plan_file_splits, split_bytes),
            _SPLIT_SCHEMA,
        ),
        size=F.sum(col("end") - col("start")),
    )
    return splits, max(n_cores, (metrics["size"] or 0) // split_bytes)


def read_extracts(spark: SparkSession, folder: str) -> Extracts:
    """Read every file under a folder, detecting PBF or XML from its leading bytes."""
    splits, n_tasks = plan_ranges(spark, folder)
    decode = partial(decode_range, settings.EXTRACT_SPLIT_BYTES.of(splits))
    decoded_df, metrics = materialize_with_metrics(
        flat_map_arrow(
            splits.repartition(n_tasks, "path", "start"), decode, DECODED_SCHEMA
        ),
        failed=count("reason"),
        overran=count("reached"),
    )
    if metrics["overran"] > 0:
        decoded_df = decoded_df.join(
            materialize_keys(find_misaligned_splits(splits, decoded_df)),
            ["path", "start"],
            "left_anti",
        )

    failures = decoded_df.where(col("reason").isNotNull()).select("path", "reason")
    elements = decoded_df.join(
        broadcast_if_small(failures, metrics["failed"]), "path", "left_anti"
    )
    return Extracts(
        elements.where(col("reached").isNull()).drop("start", "reached", "reason"),
        failures.groupBy("path").agg(F.min("reason").alias("reason")),
    )


def find_misaligned_splits(splits: DataFrame, decoded_df: DataFrame) -> DataFrame:
    """Return splits whose start was overrun by an earlier split. Their output must be discarded."""

    def append_if_aligned(acc: Column, overrun: Column) -> Column:
        is_misaligned = overrun["start"] < try_element_at(acc, lit(-1))["reached"]
        return when(is_misaligned, acc).otherwise(array_append(acc, overrun))

    overruns = (
        decoded_df.where(col("reached").isNotNull())
        .groupBy("path")
        .agg(sort_array(collect_list(struct("start", "reached"))).alias("claimed"))
        .select(
            "path",
            aggregate("claimed", F.slice("claimed", 1, 0), append_if_aligned).alias(
                "real"
            ),
        )
    )
    start = col("start")
    return (
        splits.join(overruns, "path")
        .where(
            exists(
                "real", lambda span: (span["start"] < start) & (start < span["reached"])
            )
        )
        .select("path", "start")
    )


def save_extracts(files: DataFrame, folder: str) -> None:
    """Write each row's ``content`` to the file ``name`` in a folder. Runs on the executors."""
    spark = files.sparkSession
    ship_package(spark)
    FileSystemClient(spark).make_folder(folder)
    save = partial(_save_file, FileSystemClient(spark).uri(folder))
    force_evaluation(
        flat_map_arrow(files.select("name", "content"), save, "name string")
    )


def flat_map_arrow(df: DataFrame, func: Callable, schema: str) -> DataFrame:
    """Flat-map each row to the Arrow batches yielded by ``func(row, schema)``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield from func(row, arrow_schema)

    return df.mapInArrow(map_partition, schema)


def _entries(folder: dict, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """List a folder's immediate children. Subfolders have a null ``size``."""
    fs, path = resolve_filesystem(folder["path"])
    entries = [
        {
            "path": f"{folder['path'].rstrip('/')}/{quote(entry.base_name)}",
            "size": entry.size if entry.is_file else None,
            "modified": entry.mtime_ns,
        }
        for entry in fs.get_file_info(FileSelector(path))
    ]
    yield pa.RecordBatch.from_pylist(entries, schema)


def _plan_file_splits(
    split_bytes: int, file: dict, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Yield a file's splits, or a single split with ``damage`` set if planning finds corruption."""
    fs, path = resolve_filesystem(file["path"])
    with fs.open_input_file(path) as stream:
        size, offsets, error_message = stream.size(), [0], None
        decoder = osm_pbf if _is_pbf(stream) else osm_xml
        try:
            offsets = decoder.split_offsets(stream, size, split_bytes)
        except ValueError as error:
            error_message = str(error)
    file |= {"size": size, "damage": error_message if size else "empty file"}
    splits = [
        file | {"start": start, "end": end} for start, end in pairwise([*offsets, size])
    ]
    yield pa.RecordBatch.from_pylist(splits, schema)


def _is_pbf(stream: BinaryIO) -> bool:
    """Detect PBF by its leading four-byte header length, which is always under 64 KiB."""
    return stream.read(2) == bytes(2)


def decode_range(
    split_bytes: int,
    split: dict,
    schema: pa.Schema,
    types: Collection[str] = ELEMENT_TYPES,
) -> Iterator[pa.RecordBatch]:
    """Yield a split's elements of the given types, then a row with a ``reason`` if it is corrupt.

    Storage I/O errors are not treated as corruption: they fail the task so that Spark retries it.
    """
    fs, path = resolve_filesystem(split["path"])
    bounds = split["size"], split["start"], split["end"]
    try:
        if split["damage"]:
            raise ValueError(split["damage"])
        with fs.open_input_file(path) as stream:
            if _is_pbf(stream):
                batches = osm_pbf.read_split(stream, *bounds, types)
            else:
                batches = osm_xml.read_split(
                    stream, *bounds, split_bytes, schema, types
                )
            for batch in batches:
                columns = {
                    field.name: pa.nulls(len(batch), field.type) for field in schema
                }
                columns |= zip(batch.column_names, batch.columns, strict=True)
                columns |= {
                    name: pa.repeat(split[name], len(batch))
                    for name in ("path", "start")
                }
                yield pa.record_batch(columns).cast(schema)
    except (ValueError, OverflowError) as error:
        yield pa.RecordBatch.from_pylist([{"reason": str(error), **split}], schema)


def _save_file(folder: str, file: dict, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    if "/" in file["name"]:
        raise ValueError(f"Not a plain file name: {file['name']!r}")
    fs, path = resolve_filesystem(folder)
    with fs.open_output_stream(f"{path}/{file['name']}", compression=None) as output:
        output.write(file["content"])
    yield pa.RecordBatch.from_pylist([file], schema)


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
