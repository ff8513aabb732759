"""Spatial window queries that use a chunk index for file pruning."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cartomill.operators.layout import (
    MapWindow,
    compute_chunk_extents,
    filter_by_window,
)
from cartomill.sources.store import Store

# Above this many intersecting chunks, fall back to a regular scan with statistics-based skipping.
MAX_IN_FILTER_CHUNKS = 10_000


def index_chunks(store: Store, name: str) -> DataFrame:
    """Write the extent of each chunk of a stored layer to the index table ``<name>/chunks``."""
    commit = store.commit_of(name)
    if commit is not None and commit.changes:
        store.replace(name, store.read(name), commit.key, labels=commit.labels)
    extents = compute_chunk_extents(store.read(name))
    return store.replace(
        f"{name}/chunks", extents, labels={"of": store.commit_of(name).version}
    )


def read_window(store: Store, name: str, window: MapWindow) -> DataFrame:
    """Read the features of a stored layer that intersect ``window``.

    Prunes files with the chunk index if it is up to date; otherwise relies on per-file statistics.
    """
    layer = store.read(name)
    commit = store.commit_of(name)
    if store.label(f"{name}/chunks", "of") == commit.version:
        chunks = (
            store.read(f"{name}/chunks")
            .filter(window.meets())
            .take(MAX_IN_FILTER_CHUNKS + 1)
        )
        if len(chunks) <= MAX_IN_FILTER_CHUNKS:
            paths = (
                f"{store.folder}/{name}/{commit.rows}/{row.chunk}" for row in chunks
            )
            layer = store.spark.read.schema(layer.schema).parquet(*paths)
    return filter_by_window(layer, window)
