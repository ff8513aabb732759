"""Range-partition tables by key so that lookups read only the partitions they need.

A *shard* is a partition folder holding one range of a table's first key column. Range bounds are
sampled by hashing the keys, so shards have similar row counts regardless of the key distribution.
As a table grows it gets more shards rather than larger ones, so the cost of a lookup scales with
the number of lookup keys.
"""

from __future__ import annotations

import json
from bisect import bisect_right
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    from_json,
    get,
    lit,
    pmod,
    unix_date,
    when,
    xxhash64,
)
from pyspark.sql.types import DateType

from cartomill import settings
from cartomill.execution import SUCCESS_MARKER
from cartomill.files import FileSystemClient

_SHARD_COLUMN = "_shard"
_BOUNDS_FILE = "_bounds.json"
_MAX_IN_FILTER_KEYS = 2_000


def write_shards(df: DataFrame, key_columns: Sequence[str], folder: str) -> None:
    """Write shards to a new folder. The first key column must be an integer, date or timestamp."""
    value = _cast_to_long(df, key_columns[0])
    is_bound = pmod(xxhash64(*key_columns), lit(settings.SHARD_ROWS.of(df))) == 0
    bounds = sorted(
        {row[0] for row in df.filter(is_bound).select(value).dropna().collect()}
    )
    (
        df.withColumn(_SHARD_COLUMN, _range_index(value, bounds))
        # Unlike a plain repartition, rebalancing splits a shard that is skewed by a hot key.
        .hint("rebalance", _SHARD_COLUMN)
        .sortWithinPartitions(_SHARD_COLUMN, *key_columns)
        .write.option(SUCCESS_MARKER, False)
        .parquet(folder, partitionBy=_SHARD_COLUMN)
    )
    FileSystemClient(df.sparkSession).publish(
        f"{folder}/{_BOUNDS_FILE}", json.dumps(bounds).encode()
    )


def find_shards_for_keys(
    keys: DataFrame, column: str, folders: Sequence[str]
) -> dict[str, list[str]]:
    """Return, per folder, the paths of the shards that may contain a value of ``keys[column]``."""
    fs = FileSystemClient(keys.sparkSession)
    bounds = _read_bounds(fs, folders)
    # Each folder has its own bounds. Merge them so that one pass over the keys covers all folders.
    merged_bounds = sorted(set().union(*bounds.values()))
    range_starts = [float("-inf")]
    if merged_bounds:
        range_indices = (
            keys.select(_range_index(_cast_to_long(keys, column), merged_bounds))
            .distinct()
            .collect()
        )
        range_starts = [
            merged_bounds[index - 1] if index else float("-inf")
            for (index,) in range_indices
        ]
    return _resolve_shard_paths(fs, bounds, range_starts)


def find_shards_from(
    fs: FileSystemClient, start: int, folders: Sequence[str]
) -> dict[str, list[str]]:
    """Return, per folder, the paths of the shards that may contain values >= ``start``."""
    bounds = _read_bounds(fs, folders)
    higher_bounds = (
        bound
        for folder_bounds in bounds.values()
        for bound in folder_bounds
        if bound > start
    )
    return _resolve_shard_paths(fs, bounds, [start, *higher_bounds])


def build_pushdown_filter(keys: DataFrame, n_keys: int, column: str) -> Column:
    """Build an IN predicate for Parquet page skipping, or a no-op if there are too many keys."""
    if n_keys > _MAX_IN_FILTER_KEYS:
        return lit(True)
    return col(column).isin(
        sorted({row[0] for row in keys.select(column).dropna().collect()})
    )


def _read_bounds(fs: FileSystemClient, folders: Sequence[str]) -> dict[str, list[int]]:
    return {
        folder: json.loads(fs.read(f"{folder}/{_BOUNDS_FILE}")) for folder in folders
    }


def _resolve_shard_paths(
    fs: FileSystemClient, bounds: dict[str, list[int]], values: Sequence
) -> dict[str, list[str]]:
    def find_paths(folder: str) -> list[str]:
        shards = sorted({bisect_right(bounds[folder], value) for value in values})
        return list(
            filter(fs.exists, (f"{folder}/{_SHARD_COLUMN}={shard}" for shard in shards))
        )

    return {folder: find_paths(folder) for folder in bounds}


def _cast_to_long(df: DataFrame, column: str) -> Column:
    is_date = df.schema[column].dataType == DateType()
    return (unix_date(column) if is_date else col(column)).cast("long")


def _range_index(value: Column, bounds: Sequence[int]) -> Column:
    """Count the sorted bounds that are <= ``value``, using binary search."""
    bounds_array = from_json(lit(json.dumps(bounds)), "array<bigint>")
    strides = [1 << power for power in range(len(bounds).bit_length(), -1, -1)]

    def advance(index: Column, stride: Column) -> Column:
        next_index = index + stride
        return when(get(bounds_array, next_index - 1) <= value, next_index).otherwise(
            index
        )

    return aggregate(lit(strides), lit(0), advance)
