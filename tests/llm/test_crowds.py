import random
from collections import defaultdict
from itertools import combinations

import pytest

from cartomill.llm import crowds, near_duplicates
from cartomill.llm.near_duplicates import SimilarityConfig
from tests.llm.test_duplicates import brute_force_groups
from tests.llm.texts import make_random_text

COMPONENT_MEMBERS_SCHEMA = (
    "member long, component long, weight long, n_shingles long, shingles array<long>"
)


def make_templated_texts(n_texts, n_values):
    """Generate texts from a synthetic 200-word template with ten variable slots."""
    rng = random.Random(4)
    words = make_random_text(rng, 200).split()
    texts = []
    for _ in range(n_texts):
        words[10:200:20] = [f"value{rng.randrange(n_values)}" for _ in range(10)]
        texts.append(" ".join(words))
    return texts


@pytest.fixture
def seats(monkeypatch):
    """Record the number of set-to-cell assignments passed to each ``_link_cells`` call."""
    counts = []
    original_link_cells = near_duplicates._link_cells

    def link_cells_spy(build_df, probe_df, *args):
        counts.append(build_df.count() + probe_df.count())
        return original_link_cells(build_df, probe_df, *args)

    monkeypatch.setattr(near_duplicates, "_link_cells", link_cells_spy)
    return counts


def test_similar_sets_from_different_components_share_a_cell(spark):
    rng = random.Random(5)
    slots = (100, 200, 300, 400)
    sets = [
        {*range(6), *(slot + rng.randrange(9) for slot in slots)} for _ in range(300)
    ]
    sets += [set(rng.sample(range(20, 32), rng.randint(1, 12))) for _ in range(150)]
    sets += [{50, 51, 52, 53}] * 20 + [{50, 51, 52, 53, 1000 + i} for i in range(20)]
    rows = [
        (i, i // 2, 1, len(shingles), list(shingles)) for i, shingles in enumerate(sets)
    ]

    build_df, probe_df = crowds.partition_skewed_members(
        spark.createDataFrame(rows, COMPONENT_MEMBERS_SCHEMA), 80, cell_weight=4
    )
    build_cells = defaultdict(set)
    probe_cells = defaultdict(set)
    for cells, df in ((build_cells, build_df), (probe_cells, probe_df)):
        for row in df.collect():
            cells[row.member].add(row.cell)
    for a, b in combinations(range(len(sets)), 2):
        if a // 2 != b // 2 and 100 * len(sets[a] & sets[b]) >= 80 * len(
            sets[a] | sets[b]
        ):
            assert (
                build_cells[a] & (build_cells[b] | probe_cells[b])
                or build_cells[b] & probe_cells[a]
            )


def test_templated_text_groups_match_brute_force(documents):
    texts = make_templated_texts(400, 9)
    texts += [
        " ".join(text.split()[:size]) for size, text in zip(range(150, 200), texts)
    ]
    groups = near_duplicates.find_near_duplicate_groups(
        documents(texts), SimilarityConfig(cell_weight=8000)
    )
    expected = brute_force_groups(dict(enumerate(texts)))
    assert {
        row.doc_id: (row.n_shingles, row.component_id) for row in groups.collect()
    } == expected
    assert 300 < len({component for _, component in expected.values()}) < 420


def test_cell_assignments_scale_linearly_for_templated_texts(documents, seats):
    totals = []
    for n_texts in (4000, 8000):
        seats.clear()
        near_duplicates.find_near_duplicate_groups(
            documents(make_templated_texts(n_texts, 100))
        )
        totals.append(sum(seats))
    assert totals[1] < 2.3 * totals[0]


def test_recounts_only_buckets_of_skewed_members(documents, monkeypatch):
    rng = random.Random(6)
    texts = (
        make_templated_texts(200, 9)
        + [make_random_text(rng, 30) for _ in range(400)] * 2
    )
    member_counts = []
    original_holders = near_duplicates._holders

    def holders_spy(members):
        member_counts.append(members.count())
        return original_holders(members)

    monkeypatch.setattr(near_duplicates, "_holders", holders_spy)
    groups = near_duplicates.find_near_duplicate_groups(
        documents(texts), SimilarityConfig(cell_weight=4000)
    )
    expected = brute_force_groups(dict(enumerate(texts)))
    assert {
        row.doc_id: (row.n_shingles, row.component_id) for row in groups.collect()
    } == expected
    assert member_counts[0] >= 800
    assert [
        0 < n_members <= 200
        for n_members in member_counts
        if n_members < member_counts[0]
    ] == [True]
