"""A Merkle manifest of a corpus, stored in van Emde Boas layout (Prokop 1999).

Each document is a leaf. Each group of documents has its own tree, and the *top tree* combines the
roots of those trees. A node is the SHA-256 of its children's digests, encoded as lowercase hex.

Trees are partitioned into *blocks*: aligned subtrees of a few levels, stored one per row. The roots
of one tier of blocks are the leaves of the next, so a group of any size can be built in parallel.
Within a block, the upper half of the levels is stored first, followed by each subtree of the lower
half, recursively. There are no pointers: tree construction and proof generation both compute node
addresses. The layout is cache-oblivious, so a leaf-to-root path touches few memory regions
regardless of cache size.
"""

from __future__ import annotations

import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    crc32,
    lit,
    lower,
    octet_length,
    sha2,
    struct,
    substring,
    transform,
    translate,
    when,
)
from pyspark.sql.types import StructType

from cartomill.execution import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)
from cartomill.llm.corpus import broadcast_or_salted_join
from cartomill.operators.numbering import number_rows
from cartomill.session import ship_package

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
DIGEST_BYTES = 32

# Group trees are numbered from 0 in group order, so this id cannot collide with them.
TOP_TREE_ID = -1

_BLOCK_KEY_COLUMNS = ["tree", "tier", "block"]
_PROOF_TYPE = "array<struct<before:string,after:string>>"

# DuckDB query that computes the report's leaves and roots level by level, without blocks.
ROOTS_SQL = """
WITH RECURSIVE leaves AS (
    SELECT doc_id, lang, sha256(array_to_string([
        coalesce(strlen(field) || ':' || field, '-')
        FOR field IN [doc_id::TEXT, source, lang, n_chars::TEXT, text]
    ], '')) AS leaf
    FROM documents
), trees AS (
    SELECT lang, list(leaf ORDER BY doc_id) AS nodes FROM leaves GROUP BY lang
    UNION ALL
    SELECT lang, [sha256(array_to_string(nodes[i:i + 7], '')) FOR i IN range(1, len(nodes) + 1, 8)]
    FROM trees WHERE len(nodes) > 1
), crown AS (
    SELECT list(nodes[1] ORDER BY lang NULLS FIRST) AS nodes FROM trees WHERE len(nodes) = 1
    UNION ALL
    SELECT [sha256(array_to_string(nodes[i:i + 7], '')) FOR i IN range(1, len(nodes) + 1, 8)]
    FROM crown WHERE len(nodes) > 1
)
SELECT doc_id, leaf, trees.nodes[1] AS subroot, crown.nodes[1] AS root
FROM leaves JOIN trees ON leaves.lang IS NOT DISTINCT FROM trees.lang, crown
WHERE len(trees.nodes) = 1 AND len(crown.nodes) = 1
"""


def manifest_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verify each document against the corpus root, after tampering with a third of them.

    If the CRC-32 of the id is divisible by 3, the text's ASCII letters are lowercased before
    verification. The document is then ``verified`` only if its text is unchanged.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    is_tampered = crc32(col("doc_id").cast("string")) % 3 == 0
    lowercase_text = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    tampered_leaf = when(is_tampered, leaf_digest([*FIELDS[:-1], lowercase_text]))
    proofs = build_proofs(build_manifest(docs, notes={"tampered": tampered_leaf}))

    siblings = transform("proof", lambda step: concat(step["before"], step["after"]))
    return proofs.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        sha2(concat_ws("", siblings), 256).alias("proof_sha256"),
        compute_root_from_proof(coalesce("notes.tampered", "leaf"), "proof").alias(
            "folded_root"
        ),
    ).withColumn("verified", col("folded_root") == col("root"))


@dataclass(frozen=True)
class TreeShape:
    """Tree dimensions: up to ``fan_out`` children per node, ``block_height`` levels per block.

    The block height excludes the leaf level. It only affects partitioning, never the digests.
    """

    fan_out: int = 8
    block_height: int = 4

    def __post_init__(self) -> None:
        if self.fan_out < 2 or self.block_height < 1:
            raise ValueError("fan_out must be at least 2, and block_height at least 1")

    @property
    def block_leaves(self) -> int:
        """The number of leaves in a full block."""
        return self.fan_out**self.block_height

    def layout(self, block_index: int, n_tier_leaves: int) -> SubtreeLayout:
        """Return a block's layout. A tier's only block is just tall enough for its leaves."""
        height = sum(
            self.fan_out**level < n_tier_leaves for level in range(self.block_height)
        )
        n_leaves = min(
            self.block_leaves, n_tier_leaves - block_index * self.block_leaves
        )
        return SubtreeLayout(self.fan_out, height + 1, n_leaves)


@dataclass(frozen=True)
class SubtreeLayout:
    """The memory layout of a subtree. Level 0 holds the leaves, and the root has address 0.

    No space is allocated for missing leaves on the right of a partial subtree.
    """

    fan_out: int
    n_levels: int
    n_leaves: int | np.ndarray

    def width(self, level: int) -> int | np.ndarray:
        """Return the number of nodes on a level."""
        return -(-self.n_leaves // self.fan_out**level)

    @property
    def size(self) -> int | np.ndarray:
        """The total number of nodes across all levels."""
        return sum(map(self.width, range(self.n_levels)))

    def address(self, level: int, index: np.ndarray) -> np.ndarray:
        """Return the addresses of nodes on a level, given their left-to-right indices."""
        if self.n_levels == 1:
            return np.zeros_like(index)
        split_level = self.n_levels // 2
        top_layout = SubtreeLayout(
            self.fan_out, self.n_levels - split_level, self.width(split_level)
        )
        if level >= split_level:
            return top_layout.address(level - split_level, index)
        full_layout = SubtreeLayout(
            self.fan_out, split_level, self.fan_out ** (split_level - 1)
        )
        subtree, offset = np.divmod(index, full_layout.width(level))
        n_leaves = np.minimum(
            full_layout.n_leaves, self.n_leaves - subtree * full_layout.n_leaves
        )
        subtree_layout = SubtreeLayout(self.fan_out, split_level, n_leaves)
        return (
            top_layout.size
            + subtree * full_layout.size
            + subtree_layout.address(level, offset)
        )


@dataclass(frozen=True)
class Manifest:
    """The Merkle ``root`` of a corpus (None if empty) and the data needed to build proofs.

    ``entries`` has one row per document: ``doc_id``, ``leaf``, ``tree`` and ``rank`` in that tree.
    ``blocks`` stores the ``nodes`` of each block, keyed by ``tree, tier, block``.
    """

    root: str | None
    entries: DataFrame
    blocks: DataFrame
    shape: TreeShape

    def save(self, path: str) -> None:
        """Write the manifest to a new directory. ``head`` is written last as a commit marker."""
        self.entries.write.parquet(f"{path}/entries")
        self.blocks.write.parquet(f"{path}/blocks")
        metadata = [(self.root, self.shape.fan_out, self.shape.block_height)]
        schema = "root string, fan_out int, block_height int"
        self.blocks.sparkSession.createDataFrame(metadata, schema).write.parquet(
            f"{path}/head"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Manifest:
        """Load a manifest written by ``save``."""
        root, *shape = spark.read.parquet(f"{path}/head").first()
        entries, blocks = (
            spark.read.parquet(f"{path}/{name}") for name in ("entries", "blocks")
        )
        return cls(root, entries, blocks, TreeShape(*shape))


def leaf_digest(fields: Sequence[Column | str] = FIELDS) -> Column:
    """Hash a row, encoding each field as ``<UTF-8 byte length>:<value>``, or ``-`` if null."""
    columns = (col(field) if isinstance(field, str) else field for field in fields)
    values = (column.cast("string") for column in columns)
    encoded = (
        concat(octet_length(value).cast("string"), lit(":"), value) for value in values
    )
    return sha2(concat(*(coalesce(value, lit("-")) for value in encoded)), 256)


def compute_root_from_proof(leaf: Column, proof: Column | str) -> Column:
    """Recompute the root from a leaf and its proof. Verification does not need the manifest."""
    return aggregate(
        proof,
        leaf,
        lambda node, step: sha2(concat(step["before"], node, step["after"]), 256),
    )


def build_manifest(
    docs: DataFrame,
    fields: Sequence[str] = FIELDS,
    group_by: str = "lang",
    shape: TreeShape = TreeShape(),
    notes: Mapping[str, Column] | None = None,
) -> Manifest:
    """Hash each row's ``fields`` in full and build one Merkle tree per ``group_by`` value.

    Rows are sorted by group and ``doc_id``, ascending with nulls first. Ties are broken by leaf
    digest, so the result is independent of input order. Duplicate rows each get a leaf. Null and
    empty texts hash differently, and a single-leaf group has that leaf as its root. Other columns
    are ignored regardless of name. ``notes`` expressions are evaluated per row and stored in the
    entries' ``notes`` struct. Empty input produces no entries and no root.
    """
    ship_package(docs.sparkSession)
    note_cols = (
        [struct(*(c.alias(name) for name, c in notes.items())).alias("notes")]
        if notes
        else []
    )
    # Wrap the group in a struct to make the join key null-safe.
    group = struct(group_by).alias("group")
    leaves = materialize(
        docs.select(group, "doc_id", leaf_digest(fields).alias("leaf"), *note_cols)
    )
    numbered = number_rows(leaves, "number", order_by=["group", "doc_id", "leaf"])
    groups, n_groups = materialize_with_count(
        numbered.groupBy("group").agg(
            F.min("number").alias("first"), count("*").alias("width")
        )
    )
    trees = number_rows(groups, "tree", order_by=["first"]).withColumn(
        "tree", col("tree") - 1
    )
    entries = broadcast_or_salted_join(
        numbered, trees, n_groups, ["group"], "number"
    ).withColumn("rank", col("number") - col("first"))

    blocks = _build_trees(entries, shape)
    subroots = blocks.filter(_is_root_block(shape)).select(
        lit(TOP_TREE_ID).cast("long").alias("tree"),
        lit(n_groups).cast("long").alias("width"),
        col("tree").alias("rank"),
        _block_root().alias("leaf"),
    )
    top_tree = _build_trees(subroots, shape)
    root_row = top_tree.filter(_is_root_block(shape)).select(_block_root()).first()
    entries = entries.drop("group", "number", "first", "width")
    return Manifest(root_row and root_row[0], entries, blocks.union(top_tree), shape)


def build_proofs(manifest: Manifest, entries: DataFrame | None = None) -> DataFrame:
    """Add ``proof``, ``subroot`` and ``root`` columns to manifest entries.

    ``entries`` must be distinct rows of ``manifest.entries`` and defaults to all of them.

    A proof has one step per level from leaf to root, holding the concatenated sibling digests
    ``before`` and ``after`` the path. Partial proofs propagate from parent to child blocks, and
    entries are shuffled to their block, so per-document proofs are never shuffled.
    """
    shape, blocks = manifest.shape, manifest.blocks
    ship_package(blocks.sparkSession)
    in_top_tree = col("tree") == TOP_TREE_ID
    tier = col("tier")
    parent_position = when(
        ~_is_root_block(shape), _leaf_position("tree", tier + 1, "block")
    ).when(~in_top_tree, _leaf_position(lit(TOP_TREE_ID), lit(0), "tree"))
    children = blocks.select(
        struct(*_BLOCK_KEY_COLUMNS).alias("asker"), parent_position.alias("place")
    )
    block_proofs = blocks.filter(in_top_tree & _is_root_block(shape)).select(
        *_BLOCK_KEY_COLUMNS,
        array().cast(_PROOF_TYPE).alias("proof"),
        lit(None).cast("string").alias("subroot"),
    )

    stages = sorted(blocks.select(in_top_tree, tier).distinct().collect(), reverse=True)
    for is_top_stage, stage_tier in stages[:-1]:
        parents = blocks.filter(
            (in_top_tree == is_top_stage) & (tier == stage_tier)
        ).join(block_proofs, _BLOCK_KEY_COLUMNS)
        in_stage = ((col("place.tree") == TOP_TREE_ID) == is_top_stage) & (
            col("place.tier") == stage_tier
        )
        child_proofs = _lookup_proofs(children.filter(in_stage), parents, shape)
        block_proofs = block_proofs.unionByName(materialize(child_proofs))

    entries = manifest.entries if entries is None else entries
    requests = entries.select(
        struct("*").alias("asker"), _leaf_position("tree", lit(0), "rank")
    )
    parents = blocks.filter(~in_top_tree & (tier == 0)).join(
        block_proofs, _BLOCK_KEY_COLUMNS
    )
    return _lookup_proofs(requests, parents, shape).withColumn(
        "root", lit(manifest.root).cast("string")
    )


def _leaf_position(tree: Column | str, tier: Column, rank: str) -> Column:
    """Build the ``place`` struct that locates a leaf by tree, tier and rank."""
    return (
        struct(tree, tier, rank)
        .cast("struct<tree:long,tier:int,rank:long>")
        .alias("place")
    )


def _is_root_block(shape: TreeShape) -> Column:
    """Check whether a block is the only one in its tier. ``width`` is the tier's leaf count."""
    return col("width") <= shape.block_leaves


def _block_root() -> Column:
    return lower(F.hex(substring("nodes", 1, DIGEST_BYTES)))


def _block_index(rank: Column, shape: TreeShape) -> Column:
    return call_function("div", rank, lit(shape.block_leaves))


def _build_trees(leaves: DataFrame, shape: TreeShape) -> DataFrame:
    """Build the blocks of each tree, tier by tier.

    Input rows hold a ``leaf``, its ``tree``, its ``rank`` and the tree's leaf count (``width``).
    """

    def build_block(rows: pa.Table) -> pa.Table:
        metadata = rows.select(["tree", "block", "width"]).slice(0, 1)
        layout = shape.layout(
            metadata["block"][0].as_py(), metadata["width"][0].as_py()
        )
        nodes = _hash_block(
            layout, bytes.fromhex("".join(rows.sort_by("rank")["leaf"].to_pylist()))
        )
        return metadata.append_column("nodes", pa.array([nodes]))

    tiers = []
    while True:
        blocks, metrics = materialize_with_metrics(
            leaves.select("tree", "width", "rank", "leaf")
            .withColumn("block", _block_index(col("rank"), shape))
            .groupBy("tree", "block")
            .applyInArrow(
                build_block, "tree long, block long, width long, nodes binary"
            ),
            unfinished=count_if(~_is_root_block(shape)),
        )
        tiers.append(blocks.withColumn("tier", lit(len(tiers))))
        if metrics["unfinished"] == 0:
            return reduce(DataFrame.union, tiers)
        leaves = blocks.filter(~_is_root_block(shape)).select(
            "tree",
            (_block_index(col("width") - 1, shape) + 1).alias("width"),
            col("block").alias("rank"),
            _block_root().alias("leaf"),
        )


def _hash_block(layout: SubtreeLayout, leaves: bytes) -> bytes:
    """Hash a block level by level, reading and writing each node at its address."""
    nodes = np.empty((layout.size, DIGEST_BYTES), np.uint8)
    addresses = layout.address(0, np.arange(layout.n_leaves))
    nodes[addresses] = _unpack_digests(leaves)
    stride = 2 * DIGEST_BYTES * layout.fan_out
    for level in range(1, layout.n_levels):
        children = _as_hex(nodes[addresses])
        parents = (
            sha256(children[i : i + stride]).digest()
            for i in range(0, len(children), stride)
        )
        addresses = layout.address(level, np.arange(layout.width(level)))
        nodes[addresses] = _unpack_digests(b"".join(parents))
    return nodes.tobytes()


def _lookup_proofs(
    requests: DataFrame, blocks: DataFrame, shape: TreeShape
) -> DataFrame:
    """Return each request's ``asker`` fields with the ``proof`` and ``subroot`` for its ``place``.

    Each row of ``blocks`` must already include the proof for that block's root.
    """

    def resolve_requests(block_requests: pa.Table, block: pa.Table) -> pa.Table:
        if block.num_rows == 0:
            raise ValueError("Some entries are not from this manifest")
        layout = shape.layout(block["block"][0].as_py(), block["width"][0].as_py())
        slots = block_requests["rank"].to_numpy() % shape.block_leaves
        nodes = _unpack_digests(block["nodes"][0].as_py())
        block_proof = block["proof"][0].values
        return pa.table(
            {
                "asker": block_requests["asker"],
                "proof": _build_proof_paths(layout, nodes, slots, block_proof),
                "subroot": pa.repeat(block["subroot"][0], len(slots)),
            }
        )

    keyed_requests = requests.select("asker", "place.*").withColumn(
        "block", _block_index(col("rank"), shape)
    )
    subroot = coalesce("subroot", when(col("tree") != TOP_TREE_ID, _block_root()))
    proof_schema = StructType.fromDDL(f"proof {_PROOF_TYPE}, subroot string")
    return (
        keyed_requests.groupBy(_BLOCK_KEY_COLUMNS)
        .cogroup(blocks.withColumn("subroot", subroot).groupBy(_BLOCK_KEY_COLUMNS))
        .applyInArrow(
            resolve_requests, StructType([requests.schema["asker"], *proof_schema])
        )
        .select("asker.*", "proof", "subroot")
    )


def _build_proof_paths(
    layout: SubtreeLayout, nodes: np.ndarray, slots: np.ndarray, block_proof: pa.Array
) -> pa.ListArray:
    """Build each leaf slot's proof: the steps to the block root, followed by ``block_proof``."""
    steps, step_indices = [], []
    for level in range(layout.n_levels - 1):
        path_nodes, inverse_indices = np.unique(
            slots // layout.fan_out**level, return_inverse=True
        )
        node_idx = path_nodes[:, None]
        sibling_idx = node_idx - node_idx % layout.fan_out + np.arange(layout.fan_out)
        sibling_arrays = []
        for is_sibling in (
            sibling_idx < node_idx,
            (sibling_idx > node_idx) & (sibling_idx < layout.width(level)),
        ):
            hex_data = _as_hex(nodes[layout.address(level, sibling_idx[is_sibling])])
            offsets = (
                np.cumsum([0, *is_sibling.sum(axis=1)], dtype=np.int32)
                * 2
                * DIGEST_BYTES
            )
            sibling_arrays.append(
                pa.StringArray.from_buffers(
                    len(node_idx), *map(pa.py_buffer, (offsets, hex_data))
                )
            )
        step_indices.append(sum(map(len, steps)) + inverse_indices)
        steps.append(
            pa.StructArray.from_arrays(sibling_arrays, fields=list(block_proof.type))
        )
    step_indices += [
        np.full(len(slots), sum(map(len, steps)) + step)
        for step in range(len(block_proof))
    ]
    ordered_steps = pa.concat_arrays([*steps, block_proof]).take(
        np.array(step_indices, np.int64).T.ravel()
    )
    return pa.ListArray.from_arrays(
        np.arange(len(slots) + 1) * len(step_indices), ordered_steps
    )


def _unpack_digests(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, np.uint8).reshape(-1, DIGEST_BYTES)


def _as_hex(digests: np.ndarray) -> bytes:
    return digests.tobytes().hex().encode()
