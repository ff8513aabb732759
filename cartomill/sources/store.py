"""A directory of Parquet tables with atomic overwrites and upserts.

Every write goes to a new directory. It becomes visible only after its key is validated and a
small commit record references it, so an interrupted job leaves the previous version readable::

    forest/_commits/0000000002.json    the table's data directories, schema, key and SRID
    forest/rows-<id>/                  base rows from the last overwrite
    forest/changes-<id>/               rows inserted, updated or deleted since then

Each table supports only one writer at a time.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StructType

from cartomill import settings
from cartomill.execution import (
    SUCCESS_MARKER,
    count_rows,
    materialize,
    observe_metrics,
    materialize_sparse_keys,
    create_scratch_dir,
)
from cartomill.files import FileSystemClient, ManagedDirectory
from cartomill.operators.layout import is_layer, partition_spatially
from cartomill.operators.validation import key_violations
from cartomill.session import prepare
from cartomill.sources.shards import (
    build_pushdown_filter,
    find_shards_from,
    find_shards_for_keys,
    write_shards,
)

FID = ("fid",)


class KeyViolationError(ValueError):
    """Raised when a write contains null or duplicate keys."""

    def __init__(self, table: str, key: Sequence[str], n_bad_keys: int):
        super().__init__(
            f"{table}: {n_bad_keys} values of {', '.join(key)} are null or repeated"
        )
        self.n_bad_keys = n_bad_keys


@dataclass(frozen=True)
class Commit:
    """Metadata for a committed table version. ``labels`` hold the state jobs need to resume."""

    version: int
    schema: dict
    key: list[str]
    rows: str
    file_format: str = "parquet"
    changes: list[str] = field(default_factory=list)
    labels: dict = field(default_factory=dict)
    sharded: bool = False


class Store:
    """Versioned tables under one root directory. Names can be namespaced, as in ``map/forest``.

    Layers (tables with an SRID) get a ``bbox`` column and are spatially partitioned for window
    queries. A table created as ``sharded`` is instead partitioned by key to support ``lookup``.
    """

    def __init__(self, spark: SparkSession, root_dir: str):
        self.spark = prepare(spark)
        self._files = FileSystemClient(spark)
        self.folder = self._files.qualified(root_dir)
        self._written: list[tuple[str, ManagedDirectory]] = []

    @classmethod
    def scratch(cls, spark: SparkSession) -> Store:
        """Create an empty store in the application's shared scratch directory."""
        return cls(spark, create_scratch_dir(spark, "store"))

    def commit_of(self, name: str) -> Commit | None:
        """Return the table's latest commit, or None if nothing has been committed."""

        def is_missing(version: int) -> bool:
            return not self._files.exists(self._commit_path(name, version))

        upper = 1
        while not is_missing(upper):
            upper *= 2
        version = bisect_left(range(upper), True, lo=upper // 2 + 1, key=is_missing) - 1
        if version == 0:
            return None
        return Commit(**json.loads(self._files.read(self._commit_path(name, version))))

    def label(self, name: str, label: str, default: Any = None) -> Any:
        """Return a label from the table's latest commit, or ``default`` if it is missing."""
        commit = self.commit_of(name)
        return commit.labels.get(label, default) if commit else default

    def is_current(self, name: str, labels: Mapping | None) -> bool:
        """Return whether the latest commit has all the given labels; False if none are given."""
        commit = self.commit_of(name) if labels else None
        return commit is not None and labels.items() <= commit.labels.items()

    def read(self, name: str) -> DataFrame:
        """Read the table's current snapshot. Later writes do not affect the returned DataFrame."""
        return self._rows_of(name, self._finished(name))

    def lookup(self, name: str, keys: DataFrame) -> DataFrame:
        """Return the rows of a sharded table that match ``keys``, pruning all other shards.

        ``keys`` must contain the table's first key column and may contain other table columns.
        """
        commit, data_dirs = self._sharded(name)
        keys, n_keys = materialize_sparse_keys(keys.distinct())
        df = self._rows_of(
            name, commit, find_shards_for_keys(keys, commit.key[0], data_dirs)
        )
        df = df.filter(build_pushdown_filter(keys, n_keys, commit.key[0]))
        return df.join(keys, keys.columns, "left_semi").select(df.columns)

    def read_since(self, name: str, start: int) -> DataFrame:
        """Read sharded rows whose first key column is >= ``start`` (a number or Unix seconds)."""
        commit, data_dirs = self._sharded(name)
        df = self._rows_of(
            name, commit, find_shards_from(self._files, start, data_dirs)
        )
        key_field = df.schema[commit.key[0]]
        return df.filter(col(key_field.name) >= lit(start).cast(key_field.dataType))

    def replace(
        self,
        name: str,
        df: DataFrame,
        key: Sequence[str] = (),
        *,
        labels: Mapping | None = None,
        n_chunks: int | None = None,
        sharded: bool = False,
    ) -> DataFrame:
        """Overwrite a table and read it back. Raises ``KeyViolationError`` for invalid keys."""
        df = partition_spatially(df, n_chunks) if is_layer(df) and not sharded else df
        data_dir = self._write(name, "rows", df, key, sharded)
        labels = dict(labels or {})
        version = self._next_version(name)
        schema = df.schema.jsonValue()
        commit = Commit(
            version, schema, list(key), data_dir, labels=labels, sharded=sharded
        )
        return self._rows_of(name, self._commit(name, commit))

    def export(
        self, name: str, df: DataFrame, partition_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a table in JSON Lines format, partitioned by ``partition_cols``.

        External tools ignore the commit log, so the previous export is archived intact under
        ``_earlier/<name>`` to avoid duplicate rows in the table directory.
        """
        previous = self.commit_of(name)
        data_dir = self._write(
            name, "rows", df, format="json", partitionBy=list(partition_cols)
        )
        commit = Commit(
            self._next_version(name), df.schema.jsonValue(), [], data_dir, "json"
        )
        self._commit(name, commit)
        if previous is not None:
            self._files.move(
                f"{self.folder}/{name}/{previous.rows}",
                f"{self.folder}/_earlier/{name}",
            )
        return self._rows_of(name, commit)

    def merge(
        self,
        name: str,
        upserts: DataFrame,
        key: Sequence[str],
        deletes: DataFrame | None = None,
        *,
        labels: Mapping | None = None,
        sharded: bool = False,
    ) -> None:
        """Apply ``upserts`` and ``deletes`` by key. Their keys must not overlap.

        Only the changes are written; compaction does not rewrite the base rows until the changes
        reach a quarter of their size. Creates the table if it does not exist.
        """
        current = self.commit_of(name)
        if current is None:
            self.replace(name, upserts, key, labels=labels, sharded=sharded)
            return
        upserts = (
            partition_spatially(upserts)
            if is_layer(upserts) and not current.sharded
            else upserts
        )
        _validate_schema_and_key(name, current, upserts, key)
        version = current.version + 1
        changes, metrics = observe_metrics(
            _build_change_set(upserts, deletes, key, version), n=count("*")
        )
        # A sharded write scans its input twice, so materialize it to avoid double counting.
        changes = materialize(changes) if current.sharded else changes
        change_dirs = [
            *current.changes,
            self._write(name, "changes", changes, key, current.sharded),
        ]
        labels = {**current.labels, **(labels or {})}
        if metrics.get["n"] == 0 and labels == current.labels:
            return
        commit = replace(current, version=version, changes=change_dirs, labels=labels)
        if len(commit.changes) < settings.MAX_CHANGE_SETS.of(upserts):
            self._commit(name, commit)
        else:
            self._compact(name, commit)

    def remove_superseded(self) -> None:
        """Delete directories written by this instance that no current commit references.

        Call only when no reader depends on an older snapshot and no write is in progress.
        Directories from previous runs are never deleted.
        """
        commits = {
            name: self.commit_of(name) for name in {name for name, _ in self._written}
        }
        for name, data_dir in list(self._written):
            commit = commits[name]
            if commit is None or data_dir.name not in (commit.rows, *commit.changes):
                data_dir.remove()
                self._written.remove((name, data_dir))

    def _compact(self, name: str, commit: Commit) -> None:
        base_size, *change_sizes = (
            self._files.size(f"{self.folder}/{name}/{data_dir}")
            for data_dir in (commit.rows, *commit.changes)
        )
        if 4 * sum(change_sizes) < base_size:
            latest_df = _get_latest_records(
                self._changes(name, commit), commit.key
            ).orderBy(commit.key)
            data_dir = self._write(
                name, "changes", latest_df, commit.key, commit.sharded
            )
            self._commit(name, replace(commit, changes=[data_dir]))
        else:
            df = self._rows_of(name, commit)
            df = df if is_layer(df) or commit.sharded else df.orderBy(commit.key)
            self.replace(
                name, df, commit.key, labels=commit.labels, sharded=commit.sharded
            )

    def _write(
        self,
        name: str,
        prefix: str,
        df: DataFrame,
        key: Sequence[str] = (),
        sharded: bool = False,
        **options,
    ) -> str:
        data_dir = ManagedDirectory(self._files, f"{self.folder}/{name}", prefix)
        self._written.append((name, data_dir))
        if sharded:
            write_shards(df, key, data_dir.path)
        else:
            df.write.save(
                data_dir.path, **{"format": "parquet", SUCCESS_MARKER: False, **options}
            )
        if key:
            written_df = self.spark.read.schema(df.schema).parquet(data_dir.path)
            if n_bad_keys := count_rows(key_violations(written_df, key)):
                data_dir.remove()
                raise KeyViolationError(name, key, n_bad_keys)
        return data_dir.name

    def _rows_of(
        self, name: str, commit: Commit, shards: Mapping | None = None
    ) -> DataFrame:
        schema = StructType.fromJson(commit.schema)
        base_df = self._scan(name, commit, [commit.rows], schema, shards)
        if not commit.changes:
            return base_df
        changes = self._changes(name, commit, shards)
        unchanged_df = base_df.join(changes, commit.key, "left_anti")
        latest_df = _get_latest_records(changes, commit.key).filter(col("_present"))
        return unchanged_df.select(*schema.names).union(latest_df.select(*schema.names))

    def _changes(
        self, name: str, commit: Commit, shards: Mapping | None = None
    ) -> DataFrame:
        schema = StructType.fromJson(commit.schema)
        change_schema = schema.add("_present", "boolean").add("_version", "integer")
        return self._scan(name, commit, commit.changes, change_schema, shards)

    def _scan(
        self,
        name: str,
        commit: Commit,
        data_dirs: list,
        schema: StructType,
        shards: Mapping | None,
    ) -> DataFrame:
        paths = [f"{self.folder}/{name}/{data_dir}" for data_dir in data_dirs]
        if shards is not None:
            paths = [shard for path in paths for shard in shards[path]]
        reader = self.spark.read.option("recursiveFileLookup", commit.sharded)
        return reader.load(paths, commit.file_format, schema)

    def _finished(self, name: str) -> Commit:
        commit = self.commit_of(name)
        if commit is None:
            raise FileNotFoundError(f"{self.folder} has no finished table {name!r}")
        return commit

    def _sharded(self, name: str) -> tuple[Commit, list[str]]:
        commit = self._finished(name)
        if not commit.sharded:
            raise ValueError(f"{name} is not sharded")
        return commit, [
            f"{self.folder}/{name}/{data_dir}"
            for data_dir in (commit.rows, *commit.changes)
        ]

    def _next_version(self, name: str) -> int:
        current = self.commit_of(name)
        return current.version + 1 if current else 1

    def _commit(self, name: str, commit: Commit) -> Commit:
        record = json.dumps(asdict(commit), indent=1).encode()
        if not self._files.publish(self._commit_path(name, commit.version), record):
            raise FileExistsError(f"Another job has written {name!r} in the meantime")
        return commit

    def _commit_path(self, name: str, version: int) -> str:
        return f"{self.folder}/{name}/_commits/{version:010d}.json"


def _get_latest_records(changes: DataFrame, key: Sequence[str]) -> DataFrame:
    changes = changes.withColumn(
        "_newest", F.max("_version").over(Window.partitionBy(*key))
    )
    return changes.filter(col("_version") == col("_newest")).drop("_newest")


def _build_change_set(
    upserts: DataFrame, deletes: DataFrame | None, key: Sequence[str], version: int
) -> DataFrame:
    """Combine upserted rows, flagged ``_present``, with key-only tombstones for deleted rows."""
    changes = upserts.withColumn("_present", lit(True))
    if deletes is not None:
        changes = changes.unionByName(deletes.select(*key), allowMissingColumns=True)
    return changes.withColumn("_version", lit(version))


def _validate_schema_and_key(
    name: str, commit: Commit, df: DataFrame, key: Sequence[str]
) -> None:
    def get_column_types(schema: StructType) -> dict:
        return {
            c.name: (c.dataType.simpleString(), c.metadata.get("srid")) for c in schema
        }

    expected = get_column_types(StructType.fromJson(commit.schema))
    actual = get_column_types(df.schema)
    if expected != actual or commit.key != list(key):
        raise ValueError(
            f"{name} has {expected} with key {commit.key}, not {actual} with key {key}"
        )
