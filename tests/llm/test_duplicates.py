import random
from collections import defaultdict
from itertools import combinations

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import create_map

from cartomill.llm import exact_duplicates, near_duplicates
from cartomill.llm.near_duplicates import SimilarityConfig
from tests.llm.texts import (
    LOWER_ASCII,
    replace_random_words,
    make_random_text,
    split_words,
)


def test_exact_duplicate_report_matches_sql(report, corpus):
    conn = duckdb.connect()
    conn.read_parquet(f"{corpus}/documents.parquet").create_view("documents")
    expected = conn.sql(exact_duplicates.DUPLICATE_GROUPS_SQL).fetchall()
    assert sorted(map(tuple, report(exact_duplicates.copy_report).values())) == sorted(
        expected
    )


def test_distinguishes_different_texts_that_share_all_blocks(documents):
    rng = random.Random(1)
    texts = ["".join(rng.choices("ab ", k=rng.randint(0, 16))) for _ in range(400)]
    texts += ["abababab"] * 200 + ["ab" * n for n in range(9)]
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[text.replace(" ", "")].append((-len(text), doc_id))
    expected = {
        i: (min(group)[1], len(group)) for group in groups.values() for _, i in group
    }

    result = exact_duplicates.find_duplicate_groups(
        documents(texts), block_chars=2
    ).collect()
    assert {row.doc_id: (row.keep_id, row.group_size) for row in result} == expected


def test_exact_dedup_handles_duplicate_rows_and_null_ids(documents):
    docs = documents(
        [(1, "a b"), (1, "a b"), (None, "ab "), (None, "c"), (2, "d"), (2, "e")]
    )
    deduped_df = exact_duplicates.drop_exact_duplicates(
        docs.withColumn("key", create_map("lang", "source"))
    )
    assert deduped_df.columns == [*docs.columns, "key"]
    assert sorted((row.text, row.doc_id) for row in deduped_df.collect()) == [
        ("a b", 1),
        ("c", None),
        ("d", 2),
        ("e", 2),
    ]


def brute_force_groups(texts, shingle_size=5, threshold_pct=80):
    sets, inverted_index = {}, defaultdict(list)
    for doc_id, text in texts.items():
        words = split_words(text.translate(LOWER_ASCII))
        starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
        sets[doc_id] = {tuple(words[i : i + shingle_size]) for i in starts}
        for shingle in sets[doc_id]:
            inverted_index[shingle].append(doc_id)
    component_ids = {doc_id: doc_id for doc_id in texts}
    for a, b in {
        pair
        for ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(ids, 2)
    }:
        low, high = sorted((component_ids[a], component_ids[b]))
        if low != high and 100 * len(sets[a] & sets[b]) >= threshold_pct * len(
            sets[a] | sets[b]
        ):
            component_ids = {
                i: low if label == high else label for i, label in component_ids.items()
            }
    return {doc_id: (len(sets[doc_id]), component_ids[doc_id]) for doc_id in texts}


def test_near_duplicate_report_matches_brute_force(report, texts):
    result = report(near_duplicates.near_copy_report)
    assert {i: tuple(row[1:]) for i, row in result.items()} == brute_force_groups(texts)


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(cell_weight=900), SimilarityConfig(2, 50, 300)]
)
def test_groups_spanning_many_cells_match_brute_force(documents, similarity):
    rng = random.Random(2)
    base = make_random_text(rng, 110)
    header = make_random_text(rng, 40)
    chain = [make_random_text(rng, 70)]
    for _ in range(25):
        chain.append(replace_random_words(rng, chain[-1], 1))
    texts = [
        replace_random_words(rng, base, rng.randint(1, 4)) for _ in range(120)
    ] + chain
    texts += [
        f"{header} {make_random_text(rng, rng.randint(3, 14))}" for _ in range(60)
    ]
    texts += [" ".join(rng.choices("aAb", k=rng.randint(0, 9))) for _ in range(120)]
    # Add pairs exactly at and just below the similarity threshold, across size band boundaries.
    for size in range(5, 140, 5):
        words = make_random_text(rng, size + 4).split()
        texts += [" ".join(words), " ".join(words[: size * 4 // 5 + 4 - size % 2])]

    result = near_duplicates.find_near_duplicate_groups(
        documents(texts), similarity
    ).collect()
    expected = brute_force_groups(
        dict(enumerate(texts)), similarity.shingle_words, similarity.percent
    )
    assert {
        row.doc_id: (row.n_shingles, row.component_id) for row in result
    } == expected


@settings(deadline=None, max_examples=300)
@given(st.integers(1, 600), st.floats(0, 1), st.integers(0, 2**32))
def test_sets_at_the_threshold_share_a_signature(n_common, split, seed):
    n_different = n_common // 4
    hashes = np.random.default_rng(seed).integers(
        0, 2**64, n_common + n_different, np.uint64
    )
    n_left_only = round(split * n_different)
    left, right = (
        {
            s
            for band, _ in near_duplicates._signatures(shingles, SimilarityConfig())
            for s in band.ravel()
        }
        for shingles in (hashes[: n_left_only + n_common], hashes[n_left_only:])
    )
    assert left & right


def test_near_dedup_handles_duplicate_rows_and_null_ids(documents):
    text = make_random_text(random.Random(3), 60)
    docs = documents(
        [(5, text), (5, text), (7, f"{text} more"), (None, text), (8, None), (9, "")]
    )
    result = near_duplicates.drop_near_duplicates(docs).collect()
    assert sorted(str(row.doc_id) for row in result) == ["5", "8", "9", "None"]


def test_dedup_handles_empty_input(documents):
    assert exact_duplicates.drop_exact_duplicates(documents([])).collect() == []
    assert near_duplicates.drop_near_duplicates(documents([])).collect() == []
