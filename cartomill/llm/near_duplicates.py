"""Exact Jaccard self-join on word shingles using PartEnum signatures (Arasu et al. 2006).

Two similar sets differ in at most k shingles, where k depends on the smaller set's size. For each
size band, the shingle domain is hashed into more than k/2 groups of three parts. At least one group
then contains at most one difference, so the sets agree on two of its parts. Enumerating those
two-part subsets yields signatures such that every similar pair shares at least one.

1. Count signature frequencies across the corpus. Each document keeps only its rarest signatures,
   just enough that k differences cannot change them all. Most documents share none of these and
   are pruned.
2. Partition the remaining candidates into cells of bounded size, co-locating likely matches. Each
   cell compares its sets exactly and emits only edges that merge two components, never all pairs.
3. For each signature, a representative member also probes the other members' cells, which connects
   even very large clusters with linear work.
4. Members still outside their signature's largest component probe all of its cells, so no edge is
   missed. Where that would take many probes per member, as with texts from one template, the
   members form a skewed group and are first partitioned by their rarer shingles (see ``crowds``).

Within a cell, ``hosts`` are the members assigned to it (the build side) and ``guests`` are the
members compared against them (the probe side). Shingles are compared by their 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    flatten,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from cartomill.execution import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)
from cartomill.llm.corpus import (
    document_key,
    filter_documents,
    run_starts,
    salted_join,
    splitmix64,
    short_lived_shuffles,
)
from cartomill.llm.crowds import partition_skewed_members
from cartomill.llm.tallies import FeatureCounts, count_shared_features
from cartomill.operators.components import connected_components
from cartomill.session import prepare, ship_package

PARTS_PER_GROUP = 3
MIN_BAND_SIZE = 4
BAND_RATIO = 1.6

# Using 10% more groups than required lets every document drop its most frequent signatures, such
# as those from empty parts or boilerplate.
GROUP_SLACK_FACTOR = 1.1

SHARD_BYTES = 4 << 20

# A document's weight is its shingle count plus this overhead, which also bounds the size of cells
# made up of tiny documents.
ASSIGNMENT_WEIGHT = 128

# The cells that a member must probe are collected into chunks of roughly this size.
MAX_PROBE_CELLS = 256

# Skew handling assigns a set to roughly one cell per this much weight. Buckets that need fewer
# probes than that are probed directly.
SKEWED_ASSIGNMENT_WEIGHT = 64
SKEWED_GROUP = "crowd"

PROFILE_SCHEMA = (
    "key struct<doc_id: long, text_hash: long>, n_shingles long, anchor long, "
    "buckets array<long>, shingles array<long>"
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching shingle sets with a Jaccard similarity of at least ``percent``.

    ``cell_weight`` is the approximate number of shingles per cell. It does not affect the result.
    """

    shingle_words: int = 5
    percent: int = 80
    cell_weight: int = 1 << 17

    def most_differences(self, smaller_size: int) -> int:
        """Return the maximum number of shingles in which two matching sets can differ."""
        return (100 - self.percent) * smaller_size // self.percent


def near_copy_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's distinct shingle count and near-duplicate group."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return find_near_duplicate_groups(docs).select(
        "doc_id", "n_shingles", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` in each near-duplicate group."""
    groups = find_near_duplicate_groups(docs, similarity)
    return filter_documents(docs, groups, col("doc_id").eqNullSafe(col("component_id")))


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``key``, ``doc_id``, ``n_shingles`` and ``component_id`` for every document.

    ``component_id`` is the smallest ``doc_id`` in the document's connected component. Texts are
    split on whitespace with A-Z lowercased, and a text shorter than the shingle width yields a
    single shingle. Null and blank texts have no shingles and no matches. Texts are never truncated.
    Rows are deduplicated on ``doc_id`` and ``text``, different texts with the same ``doc_id`` share
    a component, and a null ``doc_id`` has no matches and a null component.
    Other columns are ignored regardless of name, and empty input yields empty output.
    """
    spark = prepare(docs.sparkSession)
    ship_package(spark)
    with short_lived_shuffles(spark):
        profiles = materialize(_build_profiles(docs, similarity))
        sets = profiles.filter(
            col("anchor").isNotNull() & col("key.doc_id").isNotNull()
        )
        members = materialize(_assign_cells(sets, similarity))

        probe_side = materialize(_representative_probes(members))
        edges = materialize(_link_cells(members, probe_side, sets, similarity))
        components = connected_components(edges).toDF("id", "joined")
        members = members.join(components, col("component") == col("id"), "left")
        members = materialize(
            members.withColumn("component", coalesce("joined", "component"))
        )

        comparisons = list(_remaining_comparisons(members, sets, similarity))
        for build_side, probe_side in comparisons:
            edges = edges.union(_link_cells(build_side, probe_side, sets, similarity))
        if comparisons:
            components = connected_components(edges).toDF("id", "joined")

    return profiles.join(components, col("key.doc_id") == col("id"), "left").select(
        "key",
        "key.doc_id",
        "n_shingles",
        coalesce("joined", "key.doc_id").alias("component_id"),
    )


def _build_profiles(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each document's shingle count, plus shingles and rarest signatures for candidates."""
    texts = docs.select(document_key().alias("key"), "text")
    n_bytes = texts.agg(F.sum(octet_length("text") + ASSIGNMENT_WEIGHT)).first()[0] or 0
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_shards = max(n_partitions, n_bytes // SHARD_BYTES)
    shards = (
        texts.withColumn("shard", pmod(xxhash64("key"), lit(n_shards)))
        .repartition("shard")
        .dropDuplicates(["shard", "key"])
    )

    def extract_signatures(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        labels = pc.struct_field(rows["key"], "text_hash").to_pylist()
        hashes = [np.empty(0, np.uint64)]
        doc_labels = [np.empty(0, np.int64)]
        for label, shingles in zip(
            labels, _shingle_sets(rows["text"], similarity), strict=True
        ):
            for signatures, _ in _signatures(shingles, similarity):
                hashes.append(signatures.ravel())
                doc_labels.append(np.full(signatures.size, label))
        return np.concatenate(hashes), np.concatenate(doc_labels)

    def profile(rows: pa.Table, packed_counts: pa.Table) -> pa.Table:
        return _profile_shard(rows, FeatureCounts(packed_counts, n_shards), similarity)

    return (
        shards.groupBy("shard")
        .cogroup(
            count_shared_features(shards, extract_signatures, n_shards).groupBy("shard")
        )
        .applyInArrow(profile, PROFILE_SCHEMA)
        .withColumn("member", monotonically_increasing_id())
    )


def _shingle_sets(
    texts: pa.ChunkedArray, similarity: SimilarityConfig
) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct shingle hashes of each text."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts.combine_chunks()))
    tokens = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    n_words = tokens.value_lengths().fill_null(0).to_numpy()
    words = tokens.flatten().cast(pa.binary()).dictionary_encode()
    vocabulary = words.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )

    # Zero-pad each text so shingles never span two texts and a short text still fills one shingle.
    width = similarity.shingle_words
    padded = np.insert(
        hashes[words.indices.to_numpy()], np.repeat(np.cumsum(n_words), width), 0
    )
    rolling = splitmix64(padded)
    for shift in range(1, width):
        rolling = splitmix64(rolling[:-1] + padded[shift:])

    start = 0
    for count in n_words.tolist():
        shingles = np.sort(
            rolling[start : start + max(count - width + 1, min(count, 1))]
        )
        yield shingles[run_starts(shingles)]
        start += count + width


def _signatures(
    shingles: np.ndarray, similarity: SimilarityConfig
) -> Iterator[tuple[np.ndarray, int]]:
    """Yield a set's signatures (one row per group) and maximum differences for each of its bands.

    A pair is matched in the size band of its smaller set, so a set also belongs to the bands of
    any smaller sets it could match.
    """
    size = len(shingles)
    lower = 0
    upper = MIN_BAND_SIZE
    while lower < size:
        if 100 * upper >= similarity.percent * size:
            n_groups = (
                int(GROUP_SLACK_FACTOR * similarity.most_differences(upper) / 2) + 1
            )
            parts = np.zeros(n_groups * PARTS_PER_GROUP, np.uint64)
            np.add.at(parts, (shingles % len(parts)).view(np.int64), shingles)
            parts += splitmix64(np.arange(len(parts), dtype=np.uint64) + (upper << 32))
            groups = parts.reshape(n_groups, PARTS_PER_GROUP)
            leave_one_out = groups.sum(axis=1, keepdims=True) - groups
            yield splitmix64(leave_one_out), similarity.most_differences(
                min(size, upper)
            )
        lower = upper
        upper = math.ceil(upper * BAND_RATIO)


def _profile_shard(
    rows: pa.Table, frequencies: FeatureCounts, similarity: SimilarityConfig
) -> pa.Table:
    """Select each document's rarest signatures, always including the rarest one a match shares.

    Signatures with the same first document and count usually occur in the same documents, so they
    are merged into one bucket. The smallest first-document label becomes the document's ``anchor``,
    which determines its cell.
    """
    sizes, anchors, buckets, sets = [], [], [], []
    for shingles in _shingle_sets(rows["text"], similarity):
        bucket_keys = set()
        for signatures, max_diffs in _signatures(shingles, similarity):
            counts, first_docs = frequencies.look_up(signatures)
            # One difference can change a group's rarest signature, but changing them all takes two.
            costs = np.concatenate([counts.min(axis=1), counts.max(axis=1)])
            mask = (counts > 1) & (counts <= np.partition(costs, max_diffs)[max_diffs])
            bucket_keys.update(
                zip(first_docs[mask].tolist(), counts[mask].tolist(), strict=True)
            )
        sizes.append(len(shingles))
        anchors.append(min(bucket_keys)[0] if bucket_keys else None)
        buckets.append(
            [xxhash.xxh3_64_intdigest(b"%d %d" % key) >> 1 for key in bucket_keys]
        )
        sets.append(shingles.view(np.int64) if bucket_keys else None)
    return pa.table(
        {
            "key": rows["key"].cast(
                pa.struct({"doc_id": pa.int64(), "text_hash": pa.int64()})
            ),
            "n_shingles": pa.array(sizes, pa.int64()),
            "anchor": pa.array(anchors, pa.int64()),
            "buckets": pa.array(buckets, pa.list_(pa.int64())),
            "shingles": pa.array(sets, pa.list_(pa.int64())),
        }
    )


def _assign_cells(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Assign each candidate a ``cell``, ``weight`` and ``oddity`` (fraction of unique shingles).

    A shingle is unique if no other candidate contains it. Sets with too many unique shingles cannot
    reach the similarity threshold and are pruned.
    """
    unique_counts = (
        sets.select("member", explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.count("*").alias("n_holders"), F.min("member").alias("member"))
        .filter(col("n_holders") == 1)
        .groupBy("member")
        .agg(F.count("*").alias("n_own"))
    )
    size = col("n_shingles")
    n_unique = coalesce("n_own", lit(0))
    members = materialize(
        sets.join(unique_counts, "member", "left")
        .filter(100 * (size - n_unique) >= similarity.percent * size)
        .select(
            "member",
            "anchor",
            "buckets",
            col("key.doc_id").cast("long").alias("component"),
            (size + ASSIGNMENT_WEIGHT).alias("weight"),
            (n_unique / size).alias("oddity"),
        )
    )
    cells_per_anchor = members.groupBy("anchor").agg(
        ceil(F.sum("weight") / similarity.cell_weight).alias("n_cells")
    )
    return (
        salted_join(members, cells_per_anchor, ["anchor"], spread_by="member")
        .withColumn(
            "cell", xxhash64("anchor", pmod(xxhash64("member"), col("n_cells")))
        )
        .drop("anchor", "n_cells")
    )


def _representative_probes(members: DataFrame) -> DataFrame:
    """Generate probes from each bucket's lowest-``oddity`` member to the bucket's other cells."""
    memberships = _holders(members)
    representatives = memberships.groupBy("bucket").agg(
        F.min(struct("oddity", "member", "component", "weight", "cell")).alias("guest")
    )
    return (
        salted_join(
            memberships.select("bucket", "cell").distinct(),
            representatives,
            ["bucket"],
            "cell",
        )
        .filter(col("guest.cell") != col("cell"))
        .select("cell", "guest.member", "guest.component", "guest.weight")
        .distinct()
    )


def _remaining_comparisons(
    members: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield (build, probe) DataFrame pairs that cover every remaining edge between components.

    Members of the same group (the ``party`` column) need not probe each other. Initially each
    component is a group. Members of skewed buckets are compared in dedicated cells, so they are
    merged into one group. Only their buckets are recounted for that merge.
    """
    members = members.withColumn("party", col("component").cast("string"))
    group_stats = materialize(_aggregate_groups(members))
    unresolved, n_skewed = _find_unresolved_buckets(group_stats)
    if n_skewed:
        skewed_buckets = unresolved.filter(col("crowded")).select("bucket")
        skewed_members = materialize(
            salted_join(
                _holders(members), skewed_buckets, ["bucket"], spread_by="member"
            )
            .select("member", "component", "weight")
            .distinct()
        )
        skewed_sets = skewed_members.join(
            sets.select("member", "n_shingles", "shingles"), "member"
        )
        yield partition_skewed_members(
            materialize(skewed_sets), similarity.percent, similarity.cell_weight
        )

        skewed_stats = materialize(
            _aggregate_groups(members.join(skewed_members, "member", "left_semi"))
        )
        group_stats = materialize(_merge_into_skewed_group(group_stats, skewed_stats))
        unresolved, _ = _find_unresolved_buckets(group_stats)
        group_overrides = skewed_members.select(
            "member", lit(SKEWED_GROUP).alias("joint_party")
        )
        members = members.join(group_overrides, "member", "left")
        members = members.withColumn("party", coalesce("joint_party", "party"))

    probes, n_probes = materialize_with_count(
        _cross_cell_probes(members, group_stats, unresolved)
    )
    if n_probes:
        yield members.join(probes.select("cell").distinct(), "cell"), probes


def _holders(members: DataFrame) -> DataFrame:
    return members.withColumn("bucket", explode("buckets")).drop("buckets")


def _aggregate_groups(members: DataFrame) -> DataFrame:
    """Compute member count (``size``) and total weight (``load``) per bucket, cell and group."""
    return (
        _holders(members)
        .groupBy("bucket", "cell", "party")
        .agg(F.count("*").alias("size"), F.sum("weight").alias("load"))
    )


def _merge_into_skewed_group(
    group_stats: DataFrame, skewed_stats: DataFrame
) -> DataFrame:
    """Return ``group_stats`` with the totals in ``skewed_stats`` moved to the skewed group."""
    decrements = skewed_stats.withColumns(
        {name: -col(name) for name in ("size", "load")}
    )
    return (
        group_stats.unionByName(decrements)
        .unionByName(skewed_stats.withColumn("party", lit(SKEWED_GROUP)))
        .groupBy("bucket", "cell", "party")
        .agg(F.sum("size").alias("size"), F.sum("load").alias("load"))
        .filter(col("size") > 0)
    )


def _find_unresolved_buckets(group_stats: DataFrame) -> tuple[DataFrame, int]:
    """Return the buckets spanning multiple groups and multiple cells, and how many are skewed."""
    cell_sets = (
        group_stats.select("bucket", "cell")
        .distinct()
        .groupBy("bucket")
        .agg(bit_xor("cell").alias("circle"), F.count("*").alias("n_cells"))
        .filter(col("n_cells") > 1)
    )
    sums = F.sum("size").alias("size"), F.sum("load").alias("load")
    n_probes = (col("size") - col("largest.size")).cast("double") * (col("n_cells") - 1)
    unresolved, metrics = materialize_with_metrics(
        group_stats.groupBy("bucket", "party")
        .agg(*sums)
        .groupBy("bucket")
        .agg(F.max(struct("size", "party")).alias("largest"), *sums)
        .filter(col("largest.size") < col("size"))
        .join(cell_sets, "bucket")
        .withColumn("crowded", n_probes > col("load") / SKEWED_ASSIGNMENT_WEIGHT)
        .drop("size", "load"),
        n_crowded=count_if("crowded"),
    )
    return unresolved, metrics["n_crowded"]


def _cross_cell_probes(
    members: DataFrame, group_stats: DataFrame, unresolved: DataFrame
) -> DataFrame:
    """Generate probes from members outside a bucket's largest group to the bucket's other cells.

    A cluster's many buckets span nearly the same cells. Buckets are therefore deduplicated by their
    cell set fingerprint (``circle``), and each member's cell sets are unioned before being exploded
    into one row per probe.
    """
    bucket_cells = group_stats.select("bucket", "cell").distinct()
    probe_members = materialize(
        salted_join(group_stats, unresolved, ["bucket"], spread_by="cell")
        .filter(col("party") != col("largest.party"))
        .join(_holders(members), ["bucket", "cell", "party"])
        .select(
            "circle", "member", "component", "weight", col("cell").alias("own_cell")
        )
        .distinct()
    )
    cell_chunks = (
        unresolved.groupBy("circle", "n_cells")
        .agg(F.min("bucket").alias("bucket"))
        .join(bucket_cells, "bucket")
        .groupBy(
            "circle", pmod("cell", ceil(col("n_cells") / MAX_PROBE_CELLS)).alias("tour")
        )
        .agg(collect_list("cell").alias("cells"))
    )
    return (
        salted_join(probe_members, cell_chunks, ["circle"], spread_by="member")
        .groupBy("member", "component", "weight", "own_cell", "tour")
        .agg(array_distinct(flatten(collect_list("cells"))).alias("cells"))
        .withColumn("cell", explode("cells"))
        .filter(col("cell") != col("own_cell"))
        .select("cell", "member", "component", "weight")
        .distinct()
    )


def _link_cells(
    hosts: DataFrame, guests: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find edges between components, processing each cell's probes in batches (``sitting``)."""
    batch_counts = guests.groupBy("cell").agg(
        ceil(F.sum("weight") / similarity.cell_weight).alias("n_sittings")
    )
    all_batch_ids = sequence(lit(0), coalesce("n_sittings", lit(1)) - 1)
    build_rows = hosts.join(batch_counts, "cell", "left").select(
        "cell", explode(all_batch_ids).alias("sitting"), "member", "component"
    )
    batch_id = pmod(xxhash64("member"), col("n_sittings"))
    probe_rows = materialize(
        salted_join(guests, batch_counts, ["cell"], spread_by="member").select(
            "cell", batch_id.alias("sitting"), "member", "component"
        )
    )

    def find_edges(batch: pa.Table) -> pa.Table:
        return _find_spanning_edges(batch, similarity.percent)

    # Only probe members can be replicated to very many cells, so only their join needs salting.
    sets = sets.select("member", "shingles")
    return (
        build_rows.join(sets, "member")
        .withColumn("guest", lit(0))
        .unionByName(
            salted_join(probe_rows, sets, ["member"], "cell").withColumn(
                "guest", lit(1)
            )
        )
        .groupBy("cell", "sitting")
        .applyInArrow(find_edges, "src long, dst long")
    )


def _find_spanning_edges(batch: pa.Table, percent: int) -> pa.Table:
    """Compare each set exactly with earlier build-side sets; return edges that merge components."""
    batch = batch.sort_by("guest")
    n_build_rows = len(batch) - pc.sum(batch["guest"]).as_py()
    components = batch["component"].to_numpy().copy()
    sizes = pc.list_value_length(batch["shingles"]).to_numpy().astype(np.int64)
    starts = np.append(0, np.cumsum(sizes))
    distinct, codes = np.unique(
        pc.list_flatten(batch["shingles"]).to_numpy(), return_inverse=True
    )

    edges = []
    for i in range(1, len(batch)):
        n_others = min(i, n_build_rows)
        if (components[:n_others] == components[i]).all():
            continue
        mask = np.zeros(len(distinct), np.int8)
        mask[codes[starts[i] : starts[i + 1]]] = 1
        overlap = np.add.reduceat(
            mask[codes[: starts[n_others]]], starts[:n_others], dtype=np.int64
        )
        is_similar = 100 * overlap >= percent * (sizes[:n_others] + sizes[i] - overlap)
        to_merge = np.unique(
            np.append(components[:n_others][is_similar], components[i])
        )
        for component in to_merge[1:]:
            edges.append((to_merge[0], component))
            components[components == component] = to_merge[0]
    sources, targets = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.table({"src": sources, "dst": targets})
