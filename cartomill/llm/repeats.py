"""Exact substring deduplication using run-length compressed suffix indexes.

A single task cannot index the whole corpus, so it is first partitioned to co-locate equal windows:

1. A window's anchor is its minimizer: the 32-byte substring with the smallest hash. Equal windows
   have equal anchors, so text with unique anchors cannot repeat and is not routed any further.
2. All other text is routed to its anchor's bucket (the ``home`` column), whose id is derived from
   one occurrence of the anchor. Adjacent anchors in duplicated text share a bucket, so duplicates
   are shuffled as long passages.
3. Windows with a hot (very frequent) anchor are rerouted using the whole window as the anchor, and
   identical passages among them are indexed once. This bounds the size of every bucket.

The passages of a few buckets form a small, highly repetitive collection. Its Burrows-Wheeler
transform (BWT) is run-length encoded, with a suffix array sample at both ends of each run (Gagie et
al. 2018). Streaming the passages backwards through it yields matching statistics, in which long
matches are marked. Hashes are only used for routing; removal is decided by comparing bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    lit,
    octet_length,
    pmod,
    row_number,
    sha2,
    sort_array,
    struct,
    when,
    xxhash64,
)

from cartomill.execution import materialize, materialize_with_metrics
from cartomill.llm.corpus import (
    slice_by_size,
    document_key,
    run_starts,
    splitmix64,
    short_lived_shuffles,
)
from cartomill.llm.tallies import FeatureCounts, count_shared_features
from cartomill.session import ship_package

ANCHOR_BYTES = 32

# Approximate windows per bucket and per passage, when routing by short anchor or by whole window.
WINDOWS_PER_BUCKET = 1024
WINDOWS_PER_HOT_BUCKET = 128

# Bytes of text per routing shard, per index and per hashing batch.
SHARD_BYTES = 4 << 20
INDEX_BYTES = 512 << 10
HASH_BATCH_BYTES = 32 << 10

# Columns that identify a passage's position in the corpus, in sort order.
POSITION_COLUMNS = ["doc_id", "text_hash", "start"]
SPANS_SCHEMA = "doc_id long, text_hash long, start long, end long"


class RoutingConfig(NamedTuple):
    """Bucket routing settings. Anchors occurring more than ``max_copies`` times get no bucket."""

    window_bytes: int
    anchor_bytes: int
    home_windows: int
    max_copies: float


class Segments(NamedTuple):
    """Runs of windows in the range [``start``, ``end``) of a ``row`` that share an ``anchor``."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    anchor: np.ndarray


class RunLengthIndex(NamedTuple):
    """A run-length encoded Burrows-Wheeler transform.

    Each run starts at ``first_row``. The LF mapping sends it to the rows starting at
    ``target_row``, immediately after those of ``run_above``. The samples are the suffix array
    values (text positions) at the run's first and last rows.
    """

    first_row: np.ndarray
    target_row: np.ndarray
    run_above: np.ndarray
    first_sample: np.ndarray
    last_sample: np.ndarray


def repeat_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how much of each document repeats earlier text, with a hash of the remaining bytes."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return remove_repeats(docs).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def remove_repeats(
    docs: DataFrame, window_bytes: int = 100, max_copies: int = 256
) -> DataFrame:
    """Remove every byte covered by a substring of length ``window_bytes`` that also starts earlier.

    Earlier means in a document with a smaller ``doc_id`` (nulls last), or at a smaller offset in
    the same document. Returns ``doc_id``, ``n_bytes``, the maximal ``removed`` byte ranges and the
    ``kept`` bytes, which may start or end inside a multi-byte character. ``max_copies`` only sets
    the hot anchor threshold; it does not affect the result.

    Null text is treated as empty, and texts are never truncated. Rows with the same ``doc_id`` and
    ``text`` are deduplicated; different texts with the same ``doc_id`` are ordered by hash.
    Extra columns are ignored regardless of name. Empty input gives empty output.
    """
    if window_bytes < 8:
        raise ValueError("Repeats must be at least 8 bytes long.")
    ship_package(docs.sparkSession)
    texts = docs.select(col("doc_id").cast("long"), "text").select(
        document_key().alias("key"),
        coalesce("text", lit("")).cast("binary").alias("content"),
    )
    with short_lived_shuffles(docs.sparkSession):
        spans = materialize(
            _find_repeated_spans(texts, window_bytes, max_copies)
            .groupBy(struct("doc_id", "text_hash").alias("key"))
            .agg(sort_array(collect_list(array("start", "end"))).alias("spans"))
        )
    return (
        texts.join(spans, "key", "left")
        .dropDuplicates(["key"])
        .select("key.doc_id", "content", "spans")
        .mapInArrow(
            _remove_spans,
            "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary",
        )
    )


def _find_repeated_spans(
    texts: DataFrame, window_bytes: int, max_copies: int
) -> DataFrame:
    """Return possibly overlapping byte ranges that cover all windows with an earlier occurrence."""
    size = octet_length("content")
    has_bucket = col("home").isNotNull()
    full_texts = texts.select("key.*", lit(0).cast("long").alias("start"), "content")
    full_texts = full_texts.filter(size >= window_bytes)
    anchor_routing = RoutingConfig(
        window_bytes, min(ANCHOR_BYTES, window_bytes), WINDOWS_PER_BUCKET, max_copies
    )
    routed, totals = materialize_with_metrics(
        _route_passages(
            full_texts, full_texts.agg(F.sum(size)).first()[0] or 0, anchor_routing
        ),
        n_bytes=F.sum(size),
        n_crowded=F.sum(when(~has_bucket, size)),
    )

    window_routing = RoutingConfig(
        window_bytes, window_bytes, WINDOWS_PER_HOT_BUCKET, np.inf
    )
    hot_passages = _route_passages(
        routed.filter(~has_bucket), 8 * (totals["n_crowded"] or 0), window_routing
    )
    is_duplicate = col("copy")
    flagged_per_shard = _flag_duplicates(
        hot_passages, _shard_id(hot_passages, POSITION_COLUMNS, 0)
    )
    flagged_globally = _flag_duplicates(flagged_per_shard.filter(~is_duplicate))
    originals = flagged_globally.filter(~is_duplicate).drop("copy")
    duplicates = flagged_per_shard.union(flagged_globally).filter(is_duplicate)
    duplicates = duplicates.select(
        *POSITION_COLUMNS, (col("start") + size).alias("end")
    )

    def mark_shard_repeats(passages: pa.Table) -> pa.Table:
        return _mark_repeats(passages, window_bytes)

    return (
        routed.filter(has_bucket)
        .unionByName(originals)
        .withColumn(
            "shard",
            _shard_id(routed, ["home"], (totals["n_bytes"] or 0) // INDEX_BYTES),
        )
        .groupBy("shard")
        .applyInArrow(mark_shard_repeats, SPANS_SCHEMA)
        .unionByName(duplicates)
    )


def _flag_duplicates(passages: DataFrame, *partition_cols: Column) -> DataFrame:
    """Add a ``copy`` flag for duplicates of an earlier passage with the same ``partition_cols``."""
    content_window = Window.partitionBy("content", *partition_cols).orderBy(
        *map(asc_nulls_last, POSITION_COLUMNS)
    )
    return materialize(
        passages.withColumn("copy", row_number().over(content_window) > 1)
    )


def _shard_id(df: DataFrame, columns: list[str], min_shards: int) -> Column:
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return pmod(xxhash64(*columns), lit(max(2 * n_partitions, min_shards)))


def _route_passages(
    passages: DataFrame, n_bytes: int, routing: RoutingConfig
) -> DataFrame:
    """Return the sub-passages whose anchors occur more than once, with their bucket in ``home``."""
    n_partitions = int(passages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = max(n_partitions, n_bytes // SHARD_BYTES // 2)
    shards = (
        passages.select(*POSITION_COLUMNS, "content")
        .withColumn(
            "shard", _shard_id(passages, POSITION_COLUMNS, n_bytes // SHARD_BYTES)
        )
        .repartition("shard")
        .dropDuplicates(["shard", *POSITION_COLUMNS])
    )

    def extract_anchors_and_locations(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        rows = _sort_by_position(rows)
        segments = _segments(rows["content"], routing)
        start = rows["start"].to_numpy()[segments.row] + segments.start
        doc_hash = rows["text_hash"].to_numpy()[segments.row] >> 16
        return segments.anchor, doc_hash + start // routing.home_windows

    def extract_shared_passages(rows: pa.Table, packed: pa.Table) -> pa.Table:
        return _merge_shared_segments(
            _sort_by_position(rows), FeatureCounts(packed, n_buckets), routing
        )

    return (
        shards.groupBy("shard")
        .cogroup(
            count_shared_features(
                shards, extract_anchors_and_locations, n_buckets
            ).groupBy("shard")
        )
        .applyInArrow(
            extract_shared_passages,
            "doc_id long, text_hash long, start long, content binary, home long",
        )
    )


def _sort_by_position(passages: pa.Table) -> pa.Table:
    return passages.sort_by([(name, "ascending") for name in POSITION_COLUMNS])


def _segments(contents: pa.ChunkedArray, routing: RoutingConfig) -> Segments:
    """Split the windows of each row into runs that share the same anchor occurrence."""
    sizes = pc.binary_length(contents).to_numpy().astype(np.int64)
    row_ends = np.cumsum(sizes)
    row_starts = row_ends - sizes
    window_ends = np.maximum(row_starts, row_ends - routing.window_bytes + 1)

    data = b"".join([*contents.to_pylist(), bytes(routing.window_bytes)])
    changes, anchors = map(
        np.concatenate, zip(*_anchor_changes(data, routing), strict=True)
    )
    bounds = np.sort(np.concatenate([changes, row_starts, window_ends]))
    bounds = bounds[run_starts(bounds)]

    start, end = bounds[:-1], bounds[1:]
    row = np.searchsorted(row_starts, start, "right") - 1
    in_bounds = start < window_ends[row]
    row = row[in_bounds]
    start = start[in_bounds]
    end = end[in_bounds]
    anchor = splitmix64(anchors[np.searchsorted(changes, start, "right") - 1])
    return Segments(row, start - row_starts[row], end - row_starts[row], anchor)


def _anchor_changes(
    data: bytes, routing: RoutingConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the window offsets where the anchor occurrence changes, and the new anchor hashes."""
    n_candidates = routing.window_bytes - routing.anchor_bytes + 1
    for offset in range(0, len(data) - routing.window_bytes + 1, HASH_BATCH_BYTES):
        chunk = data[offset : offset + HASH_BATCH_BYTES + routing.window_bytes - 1]
        hashes = np.ndarray(len(chunk) - 7, "<u8", chunk, strides=1).copy()
        for step in _doubling_steps(8, routing.anchor_bytes):
            hashes = splitmix64(hashes[:-step]) + hashes[step:]
        min_hashes = hashes = splitmix64(hashes)
        for step in _doubling_steps(1, n_candidates):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])

        # An equal substring entering the window is a new occurrence, since repeats can overlap.
        changed = hashes[n_candidates - 1 :] == min_hashes
        changed[run_starts(min_hashes)] = True
        yield offset + np.flatnonzero(changed), min_hashes[changed]


def _doubling_steps(width: int, target_width: int) -> Iterator[int]:
    while width < target_width:
        yield min(width, target_width - width)
        width *= 2


def _merge_shared_segments(
    rows: pa.Table, anchor_counts: FeatureCounts, routing: RoutingConfig
) -> pa.Table:
    """Merge adjacent segments with repeated anchors and the same bucket into passages."""
    segments = _segments(rows["content"], routing)
    counts, buckets = anchor_counts.look_up(segments.anchor)
    is_shared = counts > 1
    row, start, end, _ = (column[is_shared] for column in segments)
    is_hot = counts[is_shared] > routing.max_copies
    bucket = np.where(is_hot, 0, buckets[is_shared])

    is_start = np.ones(len(row), bool)
    is_start[1:] = start[1:] != end[:-1]
    for column in (row, bucket, is_hot, start // routing.home_windows):
        is_start[run_starts(column)] = True
    row, start, end = (
        row[is_start],
        start[is_start],
        end[np.roll(is_start, -1)] + routing.window_bytes - 1,
    )

    contents = rows["content"].to_pylist()
    passages = [contents[r][a:b] for r, a, b in zip(row, start, end, strict=True)]
    return pa.table(
        {
            "doc_id": rows["doc_id"].take(row),
            "text_hash": rows["text_hash"].take(row),
            "start": rows["start"].to_numpy()[row] + start,
            "content": pa.array(passages, pa.binary()),
            "home": pa.array(bucket[is_start], mask=is_hot[is_start]),
        }
    )


def _mark_repeats(passages: pa.Table, window_bytes: int) -> pa.Table:
    """Index the passages and return the byte ranges of windows that also occur earlier in them."""
    passages = _sort_by_position(passages)
    sizes = pc.binary_length(passages["content"]).to_numpy()
    data = np.frombuffer(b"".join(passages["content"].to_pylist()), np.uint8)
    # Terminate passage p with the unique sentinel p, which sorts before all byte values.
    passage_ids = np.arange(len(sizes))
    symbols = np.insert(
        data.astype(np.int32) + len(sizes), np.cumsum(sizes), passage_ids
    )
    ends = np.cumsum(sizes) + passage_ids

    suffix_array = np.empty(len(symbols), np.int32)
    suffix_array[passage_ids] = ends
    is_long_match = np.zeros(len(symbols), bool)
    index = build_index(symbols)
    for rows, positions, lengths in matching_statistics(
        index, symbols, sizes, window_bytes
    ):
        suffix_array[rows], is_long_match[rows] = positions, lengths >= window_bytes

    # Suffixes linked by long matches start with the same window. All but the earliest are repeats.
    is_repeat = np.ones(len(symbols), bool)
    is_repeat[np.minimum.reduceat(suffix_array, np.flatnonzero(~is_long_match))] = False
    span_starts, span_ends = (
        np.flatnonzero(np.diff(is_repeat, prepend=False)).reshape(-1, 2).T
    )
    passage_idx = np.searchsorted(ends, span_starts)
    offsets = (passages["start"].to_numpy() - (ends - sizes))[passage_idx]
    return pa.table(
        {
            "doc_id": passages["doc_id"].take(passage_idx),
            "text_hash": passages["text_hash"].take(passage_idx),
            "start": span_starts + offsets,
            "end": span_ends + offsets + window_bytes - 1,
        }
    )


def build_index(symbols: np.ndarray) -> RunLengthIndex:
    """Build the suffix array by prefix doubling and compress it into a run-length BWT index."""
    ranks, width = symbols.astype(np.int32), 1
    while True:
        # Pack as many ranks as fit in 63 bits into the sort key for the next, longer prefix.
        bits = int(ranks.max()).bit_length()
        keys = ranks.astype(np.int64)
        for shift in range(width, 63 // bits * width, width):
            keys <<= bits
            keys[:-shift] |= ranks[shift:]
        suffixes = np.argsort(keys)
        starts = run_starts(keys[suffixes])
        if len(starts) == len(symbols):
            break
        group_sizes = np.diff(starts, append=len(symbols))
        ranks[suffixes] = np.repeat(np.arange(len(starts), dtype=np.int32), group_sizes)
        width *= 63 // bits

    bwt = symbols[suffixes - 1]
    first_row = run_starts(bwt)
    lengths = np.diff(first_row, append=len(symbols))
    run_order = np.argsort(bwt[first_row], kind="stable")
    target_row, run_above = np.empty((2, len(first_row)), np.int64)
    target_row[run_order] = np.cumsum(lengths[run_order]) - lengths[run_order]
    run_above[run_order] = np.roll(run_order, 1)
    return RunLengthIndex(
        first_row,
        target_row,
        run_above,
        suffixes[first_row],
        suffixes[first_row + lengths - 1],
    )


def matching_statistics(
    index: RunLengthIndex, symbols: np.ndarray, sizes: np.ndarray, max_depth: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Stream all passages backwards through the index, one symbol per passage per step.

    Yields the current BWT rows, their text positions, and the longest common prefix (LCP) length
    of each suffix with the one in the previous row. Lengths below ``max_depth`` are exact; others
    are lower bounds. Within a run, the LCP grows by one per step. The preceding suffix only changes
    at the start of a run, where the suffix array samples give its position.
    """
    suffix_pos = index.first_sample - 1
    prev_pos = index.last_sample[index.run_above] - 1
    run_start_lcp = np.zeros(len(suffix_pos), np.int64)
    matching = np.arange(len(suffix_pos))
    for depth in range(max_depth):
        matching = matching[
            symbols[suffix_pos[matching] + depth] == symbols[prev_pos[matching] + depth]
        ]
        run_start_lcp[matching] = depth + 1

    rows = np.argsort(-sizes)
    positions = np.cumsum(sizes + 1)[rows] - 1
    lengths = np.zeros(len(rows), np.int64)
    for n_active in np.searchsorted(-sizes[rows], -np.arange(sizes.max())):
        rows = rows[:n_active]
        positions = positions[:n_active] - 1
        runs = np.searchsorted(index.first_row, rows, "right") - 1
        offset_in_run = rows - index.first_row[runs]
        lengths = np.where(offset_in_run, lengths[:n_active] + 1, run_start_lcp[runs])
        rows = index.target_row[runs] + offset_in_run
        yield rows, positions, lengths


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each document's sorted spans and remove them from its content."""
    spans_type = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
    for batch in batches:
        sizes = pc.binary_length(batch["content"]).cast(pa.int64())
        for row_slice in slice_by_size(sizes.to_numpy(), SHARD_BYTES):
            all_removed, all_kept = [], []
            for row in batch[row_slice].to_pylist():
                removed_spans, kept_chunks, cursor = [], [], 0
                for start, end in row["spans"] or ():
                    if start > cursor or not removed_spans:
                        kept_chunks.append(row["content"][cursor:start])
                        removed_spans.append({"start": start})
                    removed_spans[-1]["end"] = cursor = max(cursor, end)
                all_removed.append(removed_spans)
                all_kept.append(b"".join([*kept_chunks, row["content"][cursor:]]))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][row_slice],
                    "n_bytes": sizes[row_slice],
                    "removed": pa.array(all_removed, spans_type),
                    "kept": pa.array(all_kept, pa.binary()),
                }
            )
