import math
import random
import string
import unicodedata
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from cartomill.llm import quality_model, quality_rules
from tests.llm.texts import make_random_text, split_words

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_classifier_separates_held_out_documents_by_quality(report, quality):
    predictions_by_label = {0: [], 1: []}
    for doc_id, row in report(quality_model.quality_report).items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        if row.held_out and doc_id in quality:
            predictions_by_label[quality[doc_id]].append(row.predicted)
    assert (
        np.mean(predictions_by_label[1]) > 0.98
        and np.mean(predictions_by_label[0]) < 0.15
    )


def test_sharded_training_learns_word_order_and_is_deterministic(
    spark, documents, table
):
    rng = random.Random(0)
    docs = documents(
        [
            f"{make_random_text(rng, 3)} {('b a', 'a b')[i % 2]} {make_random_text(rng, 3)}"
            for i in range(400)
        ]
    )
    labels = table(
        LABELS_SCHEMA,
        [(i, i % 2) for i in range(300)] + [(None, 1), (301, None), (999, 0)],
    )
    config = quality_model.TrainingConfig(max_examples=240, examples_per_shard=80)
    scores, rerun_scores = (
        docs.select(quality_model.quality_score(spark, model)).collect()
        for model in (
            quality_model.fit_quality(df, labels, config)
            for df in (docs, docs.union(docs))
        )
    )
    assert scores == rerun_scores
    assert [round(score) for (score,) in scores[300:]] == [0, 1] * 50


def test_training_matches_per_coordinate_ftrl_updates():
    rng = random.Random(0)
    config = quality_model.TrainingConfig(feature_bits=8, epochs=3)
    tokens = pa.array([rng.choices(range(30), k=rng.randrange(12)) for _ in range(40)])
    labels = [float(rng.random() < 0.5) for _ in tokens]
    z, n = Counter(), Counter()

    def compute_weight(i):
        if abs(z[i]) <= config.l1:
            return 0.0
        denominator = (config.beta + math.sqrt(n[i])) / config.alpha + config.l2
        return -(z[i] - math.copysign(config.l1, z[i])) / denominator

    for row in [*range(len(labels))] * config.epochs:
        [(_, features, values)] = quality_model._sparse_vectors(
            tokens[row : row + 1], config
        )
        vector = dict(zip(features, values, strict=True))
        probability = 1 / (
            1 + math.exp(-sum(compute_weight(i) * value for i, value in vector.items()))
        )
        for i, value in vector.items():
            gradient = (probability - labels[row]) * value
            sigma = (math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])) / config.alpha
            z[i], n[i] = z[i] + gradient - sigma * compute_weight(i), n[i] + gradient**2

    examples = pa.table({"turn": range(len(labels)), "label": labels, "tokens": tokens})
    fitted = quality_model._train_ftrl(examples, config).to_pydict()
    expected = {i: compute_weight(i) for i in z if compute_weight(i)}
    assert dict(zip(*fitted.values(), strict=True)) == pytest.approx(expected)


def test_scores_match_reference_dot_product(spark, documents):
    # Use the same weight for every feature so the dot product is independent of the hash buckets.
    config = quality_model.TrainingConfig()
    features = np.arange(1 << config.feature_bits)
    model = quality_model.QualityModel(config, features, np.full(len(features), 0.1))
    texts = ["one", "a b a b b c", make_random_text(random.Random(0), 30)]

    def reference_score(text):
        words = text.split()
        repeat_counts = [sum(map(str.__eq__, words, words[lag:])) for lag in (1, 2)]
        counts = [*Counter([*words, *pairwise(words)]).values(), *repeat_counts]
        return 1 / (
            1 + math.exp(-0.1 * (1 + sum(math.sqrt(n / len(words)) for n in counts)))
        )

    scores = (
        documents(texts).select(quality_model.quality_score(spark, model)).collect()
    )
    assert [score for (score,) in scores] == pytest.approx(
        list(map(reference_score, texts))
    )


def test_classifier_without_labels_or_documents(spark, documents, table):
    score = quality_model.quality_score(
        spark, quality_model.fit_quality(documents([]), table(LABELS_SCHEMA, []))
    )
    assert (
        documents([(None, None), (1, "a"), (1, "a")]).select(score).collect()
        == [(0.5,)] * 3
    )
    assert documents([]).select(score).collect() == []


def reference_base_metrics(text):
    words = split_words(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    lines = [line for line in text.split("\n") if split_words(line)]
    return (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 50 or 2 * len(repeated) > len(words),
    )


def test_rule_metrics_match_reference_and_predictions_match_labels(
    report, texts, quality
):
    predictions_by_label = {0: [], 1: []}
    for doc_id, row in report(quality_rules.rule_report).items():
        assert row[1:7] == reference_base_metrics(texts[doc_id])
        assert not (row.base_failed and row.kept)
        if doc_id in quality and not row.base_failed:
            predictions_by_label[quality[doc_id]].append(row.kept)
    assert (
        np.mean(predictions_by_label[1]) > 0.99
        and np.mean(predictions_by_label[0]) < 0.1
    )


def test_char_and_word_histograms_reject_different_outliers(documents, rows, quality):
    clean_texts = [
        row["text"] for i, row in rows.items() if row["lang"] == "en" and quality.get(i)
    ][:60]
    keywords = make_random_text(random.Random(0), 400)
    text = max(clean_texts, key=len)
    edge_cases = [
        (-1, keywords),
        (-2, text.replace(" th", " 99")),
        (-3, keywords, "rare"),
        (-4, keywords, None),
        (
            -5,
            keywords.translate(
                str.maketrans(string.ascii_lowercase, "0123456789#$%" * 2)
            ),
            "xx",
        ),
        (
            -6,
            text.lower().translate({ord("a") + i: 0x5D0 + i for i in range(26)}),
            "caseless",
        ),
    ]
    docs = documents([*clean_texts, *edge_cases, (None, text), (None, text)])
    result = quality_rules.apply_rules(docs).collect()
    by_id = {row.doc_id: row for row in result}
    assert not by_id[-1].kept and by_id[-1].char_distance < 0.2
    assert not by_id[-2].kept and by_id[-2].word_distance < 0.25
    assert by_id[-3].kept and by_id[-3].char_distance < 0.2
    assert not by_id[-5].kept and by_id[-6].kept
    assert by_id[-4].kept and by_id[-4].word_distance is None
    assert [row.kept for row in result if row.doc_id is None] == [True, True]


def char_class_distribution(text):
    by_category = {
        "Ll": 0,
        "Lu": 2,
        "Lt": 2,
        "Lo": 3,
        "Lm": 3,
        "Pd": 5,
        "Pi": 5,
        "Pf": 5,
    }
    overrides = {1: string.whitespace, 5: ".,;:'\"()", 6: "!?"}
    by_character = {
        character: index
        for index, members in overrides.items()
        for character in members
    }
    counts = np.zeros(quality_rules.N_CLASSES)
    for character, count in Counter(text).items():
        category = unicodedata.category(character)
        fallback_class = {"M": 3, "N": 4}.get(category[0], 7)
        counts[
            by_character.get(character, by_category.get(category, fallback_class))
        ] += count
    return counts / len(text)


def word_distribution(text, common_words):
    counts = Counter(
        word if word in common_words else None for word in split_words(text)
    )
    return np.array([counts[word] for word in (*common_words, None)]) / counts.total()


def reference_js_distance(distribution, reference):
    def entropy(values):
        return -sum(value * math.log2(value) for value in values if value)

    reference = reference / reference.sum()
    return math.sqrt(
        entropy((distribution + reference) / 2)
        - (entropy(distribution) + entropy(reference)) / 2
    )


def test_histogram_distances_match_reference(documents, rows):
    sample = [
        row
        for row in rows.values()
        if row["lang"] and len(split_words(row["text"])) >= 80
    ][:160]
    input_rows = [(row["doc_id"], row["text"], row["lang"]) for row in sample]
    result = {
        row.doc_id: row
        for row in quality_rules.apply_rules(documents(input_rows)).collect()
    }
    rules = quality_rules.QualityRules()

    for language in {lang for _, _, lang in input_rows}:
        lang_texts = {
            doc_id: text for doc_id, text, lang in input_rows if lang == language
        }
        doc_freq = Counter(
            word for text in lang_texts.values() for word in set(split_words(text))
        )
        common_words = sorted(doc_freq, key=lambda word: (-doc_freq[word], word))[
            : rules.n_common_words
        ]
        passing_texts = {
            text
            for doc_id, text in lang_texts.items()
            if not result[doc_id].base_failed
        }

        medians = np.median(
            [char_class_distribution(text) for text in passing_texts], axis=0
        )
        prior = rules.prior_weight * np.array(quality_rules.PROSE_SHARES)
        char_reference = len(passing_texts) ** 2 * medians / medians.sum() + prior
        word_reference = sum(
            word_distribution(text, common_words) for text in passing_texts
        )
        for doc_id, text in lang_texts.items():
            char_distance = reference_js_distance(
                char_class_distribution(text), char_reference
            )
            word_distance = reference_js_distance(
                word_distribution(text, common_words), word_reference
            )
            # The operator quantizes its reference distributions to steps of 1e-4.
            assert result[doc_id].char_distance == pytest.approx(
                char_distance, abs=1e-3
            )
            assert result[doc_id].word_distance == pytest.approx(
                word_distance, abs=1e-3
            )


def test_jensen_shannon_distance(spark):
    pairs = [
        ([1.0, 0.0], [0.0, 1.0]),
        ([0.3, 0.7], [0.3, 0.7]),
        ([1.0, 0.0], [0.5, 0.5]),
    ]
    columns = [quality_rules.jensen_shannon_distance(lit(p), lit(q)) for p, q in pairs]
    assert list(spark.range(1).select(columns).first()) == pytest.approx(
        [1, 0, 0.557923], abs=1e-6
    )


def test_rules_handle_empty_input(documents):
    assert quality_rules.apply_rules(documents([])).collect() == []
