from collections import Counter, defaultdict

import pytest

from cartomill.llm import mixing
from tests.llm.texts import split_words

SCHEDULES_SCHEMA = "source string, weights array<double>"


def capped_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (5, 2, 1)[i % 3] for i, name in enumerate(names)}
    capped = {}
    while True:
        remaining = sum(sizes.values()) - sum(capped.values())
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        targets = {
            name: remaining * weight / sum(uncapped.values())
            for name, weight in uncapped.items()
        }
        newly_capped = {
            name: 3 * sizes[name]
            for name in uncapped
            if targets[name] > 3 * sizes[name]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


def test_report_meets_capped_targets(report, rows):
    result = report(mixing.mix_report)
    by_source = defaultdict(list)
    for doc_id, row in rows.items():
        assert result[doc_id]["size"] == len(split_words(row["text"]))
        by_source[row["source"]].append(result[doc_id])
    sizes = {
        source: sum(row["size"] for row in group) for source, group in by_source.items()
    }
    for source, target in capped_targets(sizes).items():
        group = by_source[source]
        assert all(row.source_size == sizes[source] for row in group)
        assert all(row.target == pytest.approx(target) for row in group)
        assert all(row.taken <= 3 * row["size"] for row in group)
        assert (
            abs(sum(row.taken for row in group) - target)
            <= max(row["size"] for row in group) / 2
        )


def test_redistributes_excess_until_no_source_exceeds_cap(documents):
    sizes = {"a": 10, "b": 150, "c": 2000, "é": 0, None: 260}
    docs = documents(
        [(i, "w " * n, "en", source) for i, (source, n) in enumerate(sizes.items())]
    )
    plan = mixing.plan_mix(docs, mixing.assign_round_robin_schedules(docs)).collect()
    assert {row.source: row.target for row in plan} == pytest.approx(
        capped_targets(sizes)
    )


def test_positions_follow_schedule_integral(documents, table):
    docs = documents(
        [(i, "w", "en", ("rising", "late", "unplanned")[i % 3]) for i in range(600)]
    )
    schedules = table(
        SCHEDULES_SCHEMA, [("rising", [0.0, 4.0]), ("late", [0.0, 0.0, 4.0])]
    )
    positions = defaultdict(list)
    for row in mixing.plan_mix(docs, schedules).collect():
        positions[row.source] += row.positions
    assert sorted(positions["rising"]) == pytest.approx(
        [((i + 0.5) / 400) ** 0.5 for i in range(400)]
    )
    assert sorted(positions["late"]) == pytest.approx(
        [0.5 + ((i + 0.5) / 200) ** 0.5 / 2 for i in range(200)]
    )
    assert positions["unplanned"] == []


def test_orders_documents_by_position_regardless_of_partitioning(documents):
    docs = documents([(i, "w " * (1 + i % 7), "en", f"s{i % 4}") for i in range(200)])
    schedules = mixing.assign_round_robin_schedules(docs)
    plan = mixing.plan_mix(docs, schedules).collect()
    samples = sorted(
        (position, row.doc_id) for row in plan for position in row.positions
    )
    mixed = mixing.mix_documents(docs.repartition(7), schedules)
    assert mixed.columns == [*docs.columns, "training_order"]
    actual = mixed.select("training_order", "doc_id").collect()
    assert actual == [(order, doc_id) for order, (_, doc_id) in enumerate(samples, 1)]


def test_breaks_position_ties_by_id_and_overwrites_existing_order(documents, table):
    docs = documents([(i, "w", "en", f"s{i}") for i in (3, 1, 2)])
    schedules = table(SCHEDULES_SCHEMA, [(f"s{i}", [1.0, 1.0]) for i in (1, 2, 3)])
    mixed = mixing.mix_documents(
        docs.withColumn("training_order", docs.lang), schedules
    )
    assert mixed.select("doc_id", "training_order").collect() == [
        (1, 1),
        (2, 2),
        (3, 3),
    ]


@pytest.mark.parametrize(
    ("given", "expected"),
    [
        ([], {}),
        ([(1, None)], {}),
        ([(1, "a b"), (1, "a b"), (None, "c")], {1: 1, None: 1}),
    ],
)
def test_handles_empty_input_duplicate_rows_and_null_ids(documents, given, expected):
    docs = documents(given)
    mixed = mixing.mix_documents(docs, mixing.assign_round_robin_schedules(docs))
    assert Counter(row.doc_id for row in mixed.collect()) == expected
