"""Shared helpers for corpus operators: document keys, skew-resistant joins and batch slicing."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    lit,
    pmod,
    struct,
    xxhash64,
)

from cartomill import settings
from cartomill.execution import count_rows, materialize_with_metrics

# Whitespace is the six ASCII characters matched by Java's \s; a word is a run of non-whitespace.
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
WORD_PATTERN = r"\S+"

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def document_key() -> Column:
    """Build a composite key that identifies a document even if ``doc_id`` is null or not unique.

    Rows with the same ``doc_id`` and ``text`` share a key. The key is never null, so joins do not
    need null-safe equality.
    """
    return struct(col("doc_id"), xxhash64("text").alias("text_hash"))


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return each document's ``key`` and a ``row`` struct holding all input columns.

    The key is cast to the exact type it has when read from Parquet. Otherwise a join would add an
    implicit cast, and a subsequent grouping by key would shuffle all texts a second time.
    """
    key = document_key()
    stored_type = docs.select(key).schema[0].dataType.toNullable()
    return docs.select(key.cast(stored_type).alias("key"), struct("*").alias("row"))


def filter_documents(
    docs: DataFrame, decisions: DataFrame, condition: Column
) -> DataFrame:
    """Return one full row per document whose row in ``decisions`` satisfies ``condition``.

    ``decisions`` must have one row for every ``key``. Texts are shuffled at most once, and not at
    all if the dropped keys can be broadcast and there are no duplicate rows.
    """
    decisions, metrics = materialize_with_metrics(
        decisions.select("key", condition.alias("stays")),
        n_keys=count("*"),
        n_dropped=count_if(~col("stays")),
    )
    keyed = to_keyed_rows(docs)
    can_broadcast = metrics["n_dropped"] <= settings.BROADCAST_ROWS.of(docs)
    if can_broadcast and count_rows(docs) == metrics["n_keys"]:
        filtered = keyed.join(
            broadcast(decisions.filter(~col("stays"))), "key", "left_anti"
        )
    else:
        filtered = keyed.join(
            decisions.filter("stays"), "key", "left_semi"
        ).dropDuplicates(["key"])
    return filtered.select("row.*")


def salted_join(
    df: DataFrame, lookup: DataFrame, on: list[str], spread_by: str
) -> DataFrame:
    """Inner join ``df`` with ``lookup``, salting the join keys to handle skew in ``df``.

    The salt is a hash of the ``spread_by`` column modulo the number of shuffle partitions. Each
    ``lookup`` row is replicated only for the salts that occur with its key, so rare keys add no
    overhead.
    """
    n_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = df.withColumn("salt", pmod(xxhash64(spread_by), lit(n_salts)))
    salted_lookup = salted.select(*on, "salt").distinct().join(lookup, on)
    return salted.join(salted_lookup, [*on, "salt"]).drop("salt")


def broadcast_or_salted_join(
    df: DataFrame, lookup: DataFrame, n_lookup_rows: int, on: list[str], spread_by: str
) -> DataFrame:
    """Inner join by broadcasting ``lookup`` if its row count allows, otherwise by salting."""
    if n_lookup_rows <= settings.BROADCAST_ROWS.of(lookup):
        return df.join(broadcast(lookup), on)
    return salted_join(df, lookup, on, spread_by)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark clean up shuffle files as soon as each table write in the block completes.

    Downstream steps and their retries read the written table, so the files would only waste disk
    space until the driver's next garbage collection.
    """
    previous_value = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, previous_value)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split a batch into contiguous slices whose size exceeds ``limit`` by at most one row."""
    slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)
