"""Corpus-wide counts of hashed features, returned to the shards that contain them.

A corpus has about as many signatures or anchors as words, and nearly all are unique. One row per
feature would take several times the space of the text. Instead, each shard pre-aggregates its
features and packs them into one row per bucket. Each bucket sums the partial counts and responds
only for features that occur more than once. Even a hot feature costs just one entry per shard.

Shard and bucket counts both grow with the corpus, so packed rows would eventually shrink to single
entries. Above ``FAN_OUT`` buckets, entries therefore pass through relays, an intermediate
aggregation stage. With n buckets, each shard writes to the relays of sqrt(n) bucket ranges, and
each relay aggregates sqrt(n) shards and writes to the sqrt(n) buckets in its range. Responses
follow the reverse path, and relays do not change the results.

A feature is identified by its bucket plus 32 more hash bits. Colliding features are counted as one,
so callers may use the counts to find candidates but never to decide a final result.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor

from cartomill.llm.corpus import run_starts
from cartomill.llm.workers import evict_cached_tables

# Keys are relative to the row's bucket, so keys for a range of buckets need more than 32 bits.
PACKED_SCHEMA = (
    "shard long, bucket long, keys array<int>, counts array<int>, firsts array<int>"
)
RANGES_SCHEMA = (
    "shard long, bucket long, keys array<long>, counts array<int>, firsts array<int>"
)

FAN_OUT = 8192


def count_shared_features(
    shards: DataFrame,
    extract_features: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]],
    n_buckets: int,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Return packed counts to cogroup with ``shards`` by ``shard`` and read with ``FeatureCounts``.

    ``extract_features`` receives the rows of one shard. It returns the unsigned 64-bit hash of each
    feature occurrence and a label identifying its source. Labels are truncated to 32 bits, so the
    size of an entry is independent of the corpus size.
    """
    span = relay_span(n_buckets, fan_out)

    def pre_aggregate(rows: pa.Table) -> pa.Table:
        evict_cached_tables()
        hashes, labels = extract_features(rows)
        keys = _keys(hashes, n_buckets)
        counts = np.ones(len(hashes), np.int32)
        return _pack_counts(
            rows["shard"][0].as_py(), keys, counts, labels.astype(np.int32), span
        )

    def aggregate_by_bucket(packed: DataFrame) -> DataFrame:
        return packed.groupBy("bucket").applyInArrow(_aggregate_counts, PACKED_SCHEMA)

    if span == 1:
        return aggregate_by_bucket(
            shards.groupBy("shard").applyInArrow(pre_aggregate, PACKED_SCHEMA)
        )

    # Buckets treat each relay as an ordinary shard.
    relays = (
        shards.groupBy("shard")
        .applyInArrow(pre_aggregate, RANGES_SCHEMA)
        .withColumn("relay", floor(col("shard") / span) * n_buckets + col("bucket"))
        .repartition("relay")
        .groupBy("relay")
    )
    responses = aggregate_by_bucket(relays.applyInArrow(_relay_requests, PACKED_SCHEMA))
    return relays.cogroup(responses.groupBy("shard")).applyInArrow(
        _relay_responses, RANGES_SCHEMA
    )


def relay_span(n_buckets: int, fan_out: int = FAN_OUT) -> int:
    """Return the number of shards, and of buckets, per relay, or 1 if no relays are needed."""
    return 1 if n_buckets <= fan_out else math.isqrt(n_buckets - 1) + 1


class FeatureCounts:
    """Corpus-wide counts for the features of one shard."""

    def __init__(self, packed: pa.Table, n_buckets: int):
        self._n_buckets = n_buckets
        self._entries = _CountLookup(packed)

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each feature's count and, if it occurs more than once, its minimum label."""
        return self._entries.look_up(_keys(hashes, self._n_buckets))


class _CountLookup:
    """Lookup table of responses, sorted by key. Missing keys default to a count of 1."""

    def __init__(self, packed: pa.Table):
        keys = _unpack_keys(packed)
        order = np.argsort(keys)
        self._keys = np.append(keys[order], np.iinfo(np.int64).max)
        self._counts = np.append(_flatten(packed["counts"])[order], 1)
        self._firsts = np.append(_flatten(packed["firsts"])[order], 0)

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        indices = np.searchsorted(self._keys, keys)
        indices[self._keys[indices] != keys] = -1
        return self._counts[indices], self._firsts[indices]


def _pack_counts(
    shard: int, keys: np.ndarray, counts: np.ndarray, labels: np.ndarray, span: int
) -> pa.Table:
    """Sum counts by key and pack them into one row per non-empty range of ``span`` buckets."""
    order = np.argsort(keys)
    starts = run_starts(keys[order])
    keys = keys[order[starts]]
    counts = np.add.reduceat(counts[order], starts, dtype=np.int64)
    buckets = (keys >> 32) // span * span
    offsets = np.append(run_starts(buckets), len(keys))
    return _build_packed_table(
        np.full(len(offsets) - 1, shard),
        buckets[offsets[:-1]],
        offsets,
        keys=(keys - (buckets << 32)).astype(np.int32 if span == 1 else np.int64),
        counts=counts.clip(max=np.iinfo(np.int32).max).astype(np.int32),
        firsts=np.minimum.reduceat(labels[order], starts),
    )


def _relay_requests(asked: pa.Table) -> pa.Table:
    counts = _flatten(asked["counts"])
    min_labels = _flatten(asked["firsts"])
    return _pack_counts(
        asked["relay"][0].as_py(), _unpack_keys(asked), counts, min_labels, span=1
    )


def _relay_responses(asked: pa.Table, answers: pa.Table) -> pa.Table:
    return _build_response(asked, *_CountLookup(answers).look_up(_unpack_keys(asked)))


def _aggregate_counts(asked: pa.Table) -> pa.Table:
    _, feature_idx = np.unique(_flatten(asked["keys"]), return_inverse=True)
    counts = np.bincount(feature_idx, _flatten(asked["counts"])).clip(
        max=np.iinfo(np.int32).max
    )
    min_labels = np.full(len(counts), np.iinfo(np.int32).max, np.int32)
    np.minimum.at(min_labels, feature_idx, _flatten(asked["firsts"]))
    return _build_response(asked, counts[feature_idx], min_labels[feature_idx])


def _build_response(
    asked: pa.Table, counts: np.ndarray, min_labels: np.ndarray
) -> pa.Table:
    """Return the request rows with global counts, keeping only entries with a count above 1."""
    shared_idx = np.flatnonzero(counts > 1)
    request_rows = np.searchsorted(
        np.cumsum(pc.list_value_length(asked["keys"])), shared_idx, "right"
    )
    starts = run_starts(request_rows)
    return _build_packed_table(
        asked["shard"].to_numpy()[request_rows[starts]],
        asked["bucket"].to_numpy()[request_rows[starts]],
        np.append(starts, len(shared_idx)),
        keys=_flatten(asked["keys"])[shared_idx],
        counts=counts[shared_idx].astype(np.int32),
        firsts=min_labels[shared_idx].astype(np.int32),
    )


def _unpack_keys(packed: pa.Table) -> np.ndarray:
    buckets = np.repeat(
        packed["bucket"].to_numpy(), pc.list_value_length(packed["keys"])
    )
    keys = _flatten(packed["keys"])
    return (buckets << 32) + (keys.view(np.uint32) if keys.dtype == np.int32 else keys)


def _keys(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    return (hashes % np.uint64(n_buckets << 32)).view(np.int64)


def _flatten(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy()


def _build_packed_table(
    shards: np.ndarray, buckets: np.ndarray, offsets: np.ndarray, **entries: np.ndarray
) -> pa.Table:
    lists = {
        name: pa.ListArray.from_arrays(offsets, values)
        for name, values in entries.items()
    }
    return pa.table({"shard": shards, "bucket": buckets, **lists})
