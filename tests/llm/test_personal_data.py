# All addresses, numbers and keys in this file are synthetic test data.
import random
import re

import pytest
from pyspark.sql.functions import col, lit

from cartomill.llm import personal_data
from tests.llm.texts import digest


def extract_digits(value):
    return [int(char) for char in value if char in "0123456789"]


def is_card(value):
    luhn_terms = [
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(reversed(extract_digits(value)))
    ]
    return 13 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


BASE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "@", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        ".",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", "", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        "",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def base_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, required_substring, is_valid) in BASE_DETECTORS.items()
        if required_substring in text
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def model(spark):
    return personal_data.fit_span_model(
        personal_data.generate_synthetic_examples(spark)
    )


def test_report_includes_all_base_spans_and_ignores_plain_prose(report, texts):
    for doc_id, row in report(personal_data.personal_data_report).items():
        spans = base_spans(texts[doc_id])
        serialized_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in BASE_DETECTORS
        )
        assert row.base_sha256 == digest(",".join(serialized_spans))
        assert [
            span for span in row.spans.split(",") if span in serialized_spans
        ] == serialized_spans
        assert re.search("[0-9@]", texts[doc_id]) or not row.spans


def test_base_spans_match_reference_on_concatenated_values(documents, model):
    rng = random.Random(0)
    parts = [
        "a@b.co",
        "_",
        "+",
        "1.2.3.4",
        "0255",
        "256",
        ".",
        "4111 1111 1111 1111",
        "-",
        " ",
        "@",
    ]
    parts += ["+1 (301) 555-0346", "\U0001f600", "é\n", "٣"]
    texts = ["".join(rng.choices(parts, k=25)) for _ in range(300)]
    spans_by_doc = {
        row.key.doc_id: [span[:3] for span in row.spans if span.base]
        for row in personal_data.find_spans(documents(texts), model).collect()
    }
    assert [spans_by_doc.get(i, []) for i in range(len(texts))] == list(
        map(base_spans, texts)
    )


def test_redaction_depends_on_format_and_context(documents, model):
    pii_cases = {
        "Write to jo [at] example [dot] org now.": "Write to [EMAIL] now.",
        "\U0001f600 jo@example.org, 10.0.0.1": "\U0001f600 [EMAIL], [IP]",
        "Call 3015550346 or +1 (301) 555-0346": "Call [PHONE] or [PHONE]",
        "We are on (301) 555-0346 today": "We are on [PHONE] today",
        "It was 4111 1111 2345 1112, I think": "It was [CARD], I think",
        "SSN: 123456789": "SSN: [SSN]",
        f'token = "{"3f" * 20}"': 'token = "[SECRET]"',
    }
    non_pii_texts = [
        "Order 3015550346 left on 2024-05-17 at 10:30:00.",
        f"commit {'3f' * 20}",
    ]
    non_pii_texts += ["It took 123456789 ms in 1999.", None, ""]
    docs = documents([*pii_cases, *non_pii_texts]).withColumn("spans", lit(1))
    redacted = personal_data.redact(docs, model)
    assert redacted.columns == docs.columns
    assert [row.text for row in sorted(redacted.collect())] == [
        *pii_cases.values(),
        *non_pii_texts,
    ]


# Handwritten, unlike the training sentences. Braces mark the PII spans.
MISLEADING_CONTEXT_SENTENCES = [
    "Invoice to SSN {078-05-1120}",
    "For your order, call {(301) 555-0346}",
    "Invoice IBAN {DE89 3704 0044 0532 0130 00}",
    'build token = "{sk-4fXq9LmzT2vBRk7hwP3NdcY}"',
]
SENTENCES = [
    *MISLEADING_CONTEXT_SENTENCES,
    "My mobile number is {07700900461}, but not after nine.",
    "Reach the front desk at {212-555-0187} during the day.",
    "Lost your ticket? Phone us on {020 7946 0958}.",
    "The applicant's social security number, {219099999}, was checked.",
    "Please wire the rent to {GB82WEST12345698765432} by Friday.",
    "She paid with the Visa ending so: {4539 1488 0343 6460}.",
    "Authorization: Bearer {9f86d081884c7d659a2feaa0c55ad015}",
    "Questions go to {mara.lind [at] example [dot] net} as before.",
    "Total due; fax the form to {415.555.0132} and wait.",
    "Your order number is 8264019375 and ships on Monday.",
    "Call about tracking code 940011189922 if it is late.",
    "Fixed in commit 2c26b46b68ffc68ff99b453c1d30413413422d70 last week.",
    "The dump holds 4831205967 bytes in all.",
    "It opened on 2019-03-14 and closed on 30.06.2021.",
    "The second edition has ISBN 978-3-16-148410-0.",
    "Card reader, serial 551230984, is out of service.",
]


def test_precision_and_recall_on_handwritten_sentences(documents, model):
    expected = {
        (i, s.index("{"), s.index("}") - 1) for i, s in enumerate(SENTENCES) if "{" in s
    }
    docs = documents([re.sub("[{}]", "", sentence) for sentence in SENTENCES])
    rows = personal_data.find_spans(docs, model).collect()
    predicted = {
        (row.key.doc_id, span.start, span.end) for row in rows for span in row.spans
    }
    assert {
        span for span in expected if span[0] < len(MISLEADING_CONTEXT_SENTENCES)
    } <= predicted
    assert len(expected & predicted) >= 0.9 * max(len(expected), len(predicted)), (
        expected ^ predicted
    )


def test_compiled_trees_match_reference_traversal(table, model):
    rng = random.Random(0)
    rows = [(rng.choices([0, 1, 2, 3, 4, 5, 9, 10, 16, 32], k=17),) for _ in range(200)]

    def predict(node, features):
        while isinstance(node, personal_data.SplitNode):
            node = node.low if features[node.feature] <= node.limit else node.high
        return node

    predictions = table("features array<int>", rows).select(
        *map(personal_data._tree_to_column, model.trees)
    )
    assert predictions.collect() == [
        tuple(predict(tree, *row) for tree in model.trees) for row in rows
    ]


def test_held_out_precision_and_recall(spark, model):
    held_out = personal_data.generate_synthetic_examples(spark, 14_000).filter(
        col("doc_id") >= 12_000
    )
    expected = {(row.doc_id, *span) for row in held_out.collect() for span in row.spans}
    predicted = [
        ((row.key.doc_id, *span[:3]), span.base)
        for row in personal_data.find_spans(held_out, model).collect()
        for span in row.spans
    ]
    model_spans = {span for span, is_base in predicted if not is_base}
    assert len(expected & {span for span, _ in predicted}) > 0.9 * len(expected)
    assert len(expected & model_spans) > 0.9 * len(model_spans)


def test_handles_duplicate_rows_null_ids_and_empty_input(documents, model):
    docs = documents([(None, "to a@b.co"), (None, "to a@b.co"), (None, "plain")])
    redacted = personal_data.redact(docs, model).collect()
    assert sorted(row.text for row in redacted) == ["plain", "to [EMAIL]", "to [EMAIL]"]
    assert personal_data.redact(documents([]), model).collect() == []
