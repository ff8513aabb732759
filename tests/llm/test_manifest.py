import zlib
from collections import defaultdict

import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import length

from cartomill import settings
from cartomill.llm import manifest
from cartomill.llm.manifest import SubtreeLayout, Manifest, TreeShape
from tests.llm.texts import LOWER_ASCII, digest


def compute_leaf_hash(*fields):
    return digest(
        "".join("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields)
    )


def reference_merkle_tree(nodes, fan_out):
    """Return the root hash and each leaf's proof: the left and right siblings at every level."""
    indices, proofs = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for proof, index in zip(proofs, indices, strict=True):
            start = index - index % fan_out
            proof.append(
                (
                    "".join(nodes[start:index]),
                    "".join(nodes[index + 1 : start + fan_out]),
                )
            )
        nodes = [
            digest("".join(nodes[i : i + fan_out]))
            for i in range(0, len(nodes), fan_out)
        ]
        indices = [index // fan_out for index in indices]
    return nodes[0], proofs


def reference_manifest(rows, fan_out=8):
    """Return ``(doc_id, leaf, proof, subroot, root)`` for each row, in leaf order."""
    groups = defaultdict(list)
    for row in rows:
        groups[row["lang"]].append(
            (row["doc_id"], compute_leaf_hash(*(row[f] for f in manifest.FIELDS)))
        )
    sorted_groups = [
        sorted(
            groups[lang], key=lambda leaf: (leaf[0] is not None, leaf[0] or 0, leaf[1])
        )
        for lang in sorted(
            groups, key=lambda lang: (lang is not None, (lang or "").encode())
        )
    ]
    trees = [
        reference_merkle_tree([leaf for _, leaf in leaves], fan_out)
        for leaves in sorted_groups
    ]
    root, subroot_proofs = reference_merkle_tree(
        [subroot for subroot, _ in trees], fan_out
    )
    return [
        (doc_id, leaf, proof + subroot_proof, subroot, root)
        for leaves, (subroot, proofs), subroot_proof in zip(
            sorted_groups, trees, subroot_proofs, strict=True
        )
        for (doc_id, leaf), proof in zip(leaves, proofs, strict=True)
    ]


def collect_proofs(doc_manifest, entries=None):
    rows = sorted(
        manifest.build_proofs(doc_manifest, entries).collect(),
        key=lambda row: (row.tree, row.rank),
    )
    return [
        (r.doc_id, r.leaf, list(map(tuple, r.proof)), r.subroot, r.root) for r in rows
    ]


def test_report_matches_reference_tree_and_detects_tampering(report, rows, corpus):
    result = report(manifest.manifest_report)
    for doc_id, leaf, proof, subroot, root in reference_manifest(rows.values()):
        candidate = dict(rows[doc_id])
        if zlib.crc32(str(doc_id).encode()) % 3 == 0 and candidate["text"]:
            candidate["text"] = candidate["text"].translate(LOWER_ASCII)
        node = compute_leaf_hash(*(candidate[field] for field in manifest.FIELDS))
        for left, right in proof:
            node = digest(left + node + right)
        proof_hash = digest("".join(map("".join, proof)))
        is_intact = candidate == rows[doc_id]
        assert result[doc_id] == (
            doc_id,
            leaf,
            subroot,
            root,
            proof_hash,
            node,
            is_intact,
        )
    assert 0.6 < np.mean([row.verified for row in result.values()]) < 0.75

    connection = duckdb.connect()
    connection.read_parquet(f"{corpus}/documents.parquet").create_view("documents")
    roots = connection.sql(manifest.ROOTS_SQL).fetchall()
    assert sorted(roots) == sorted(row[:4] for row in result.values())


@pytest.mark.parametrize("shape", [TreeShape(2, 2), TreeShape(8, 1), TreeShape(3, 6)])
def test_multi_tier_tree_handles_nulls_ties_and_duplicate_rows(
    documents, configure, shape
):
    configure({settings.BROADCAST_ROWS: 3})
    sizes = {
        None: 65,
        "": 64,
        "a": 1,
        "Z": 9,
        "é": 4,
        "￿": 5,
        "\U0001f600": 2,
        "b": 1,
        "c": 17,
    }
    input_rows = [
        (i, f"text {i}", lang) for lang, size in sizes.items() for i in range(size)
    ]
    input_rows += [
        (None, None, "Z", None),
        (3, "text 3", "Z"),
        (3, "other", "Z"),
        (-5, "", "Z"),
    ]
    docs = documents(input_rows).withColumn("n_chars", length("text")).repartition(5)
    expected = reference_manifest(
        [row.asDict() for row in docs.collect()], shape.fan_out
    )
    assert collect_proofs(manifest.build_manifest(docs, shape=shape)) == expected


def test_saved_manifest_builds_proofs_for_selected_documents(
    spark, documents, tmp_path
):
    docs = documents(map(str, range(30))).withColumn("n_chars", length("text"))
    manifest.build_manifest(docs, shape=TreeShape(4, 2)).save(str(tmp_path))
    loaded = Manifest.load(spark, str(tmp_path))
    expected = reference_manifest([row.asDict() for row in docs.collect()], 4)
    assert collect_proofs(loaded, loaded.entries.filter("doc_id in (7, 29)")) == [
        expected[7],
        expected[29],
    ]


def test_empty_input_has_no_root_and_single_leaf_is_root(documents):
    empty_manifest = manifest.build_manifest(documents([]), ["text"])
    assert empty_manifest.root is None and collect_proofs(empty_manifest) == []
    leaf = compute_leaf_hash("x")
    single_leaf_manifest = manifest.build_manifest(documents(["x"]), ["text"])
    assert collect_proofs(single_leaf_manifest) == [(0, leaf, [], leaf, leaf)]


@pytest.mark.parametrize(
    ("fan_out", "n_levels", "n_leaves"),
    [(2, 4, 8), (2, 7, 37), (8, 5, 4096), (8, 5, 513), (3, 4, 1)],
)
def test_addresses_follow_van_emde_boas_layout(fan_out, n_levels, n_leaves):
    layout = SubtreeLayout(fan_out, n_levels, n_leaves)

    def traverse(level, index, height):
        if height == 1:
            return [(level, index)] if index < layout.width(level) else []
        top_height = height - height // 2
        bottom_roots = range(
            index * fan_out**top_height, (index + 1) * fan_out**top_height
        )
        subtrees = (
            traverse(level - top_height, root, height // 2) for root in bottom_roots
        )
        return traverse(level, index, top_height) + [
            node for subtree in subtrees for node in subtree
        ]

    nodes = traverse(n_levels - 1, 0, n_levels)
    addresses = [layout.address(level, np.array(index)) for level, index in nodes]
    assert addresses == list(range(layout.size))
