import random
import re
from collections import defaultdict

from cartomill.llm import licenses
from tests.llm.texts import LOWER_ASCII, make_random_text

PHRASES = {
    "gpl": ["gnu", "general", "public", "license"],
    "apache": ["apache", "license"],
    "cc-by": ["cc", "by"],
    "mit": ["mit", "license"],
}


def find_phrase_positions(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.translate(LOWER_ASCII))
    return len(words), [
        (start, label)
        for start, word in enumerate(words)
        for label, phrase in PHRASES.items()
        if word == phrase[0] and words[start : start + len(phrase)] == phrase
    ]


def test_report_matches_naive_search(report, texts):
    for doc_id, row in report(licenses.license_report).items():
        n_words, matches = find_phrase_positions(texts[doc_id])
        starts = [start for start, _ in matches]
        labels = sorted({label for _, label in matches})
        first = min(starts, default=None)
        last = max(starts, default=None)
        assert row[1:6] == (n_words, len(matches), first, last, ",".join(labels))
        assert set(labels) <= set(row.labels.split(",")) and row.score == bool(
            row.labels
        )


def test_finds_all_license_names_and_ignores_near_misses(documents):
    rng = random.Random(0)
    parts = [
        "GNU general",
        "public",
        "License",
        "CC",
        "by",
        "MİT",
        "mit",
        "Apache",
        "licenseé",
    ]
    texts = [
        "".join(w + rng.choice(" -\n_") for w in rng.choices(parts, k=300))
        for _ in range(20)
    ]
    matches = licenses.find_licenses(
        documents(texts), licenses.BASE_NAME_TEMPLATES
    ).collect()
    assert {row.label for row in matches} == set(PHRASES)
    assert sorted((row.doc_id, row.start, row.label) for row in matches) == [
        (doc_id, *match)
        for doc_id, text in enumerate(texts)
        for match in find_phrase_positions(text)[1]
    ]


def test_matches_edited_notice_as_one_span_and_ignores_scattered_notice(documents):
    rng = random.Random(1)
    notice = licenses.NOTICE_TEXTS["unlicense"].split()
    reworded = [*notice[:8], "really", "truly", *notice[8:17], *notice[18:]]
    scattered = [
        f"{' '.join(notice[i : i + 5])} {make_random_text(rng, 20)}"
        for i in range(0, 25, 5)
    ]
    texts = [
        f"{make_random_text(rng, 10)} {' '.join(reworded)} end",
        " ".join(scattered),
        " ".join(notice * 2),
    ]
    matches = licenses.find_licenses(documents(texts)).select(
        "doc_id", "start", "end", "similarity"
    )
    n = len(notice)
    assert sorted(matches.collect()) == [
        (0, 10, 11 + n, (n - 1) / (n + 1)),
        (2, 0, n, 1),
        (2, n, 2 * n, 1),
    ]


def reference_spans(text, template):
    """Yield matching spans by comparing all text and template n-grams and merging close diagonals."""
    text_words, template_words = (
        re.findall("[a-z0-9]+", part.lower()) for part in (text, template.wording)
    )
    ngram_size = template.gram_words
    hits = defaultdict(list)
    for text_pos in range(len(text_words) - ngram_size + 1):
        for template_pos in range(len(template_words) - ngram_size + 1):
            if (
                text_words[text_pos : text_pos + ngram_size]
                == template_words[template_pos : template_pos + ngram_size]
            ):
                hits[text_pos - template_pos].append((text_pos, template_pos))
    spans, previous = [], None
    for diagonal in sorted(hits):
        if previous is None or diagonal - previous > template.max_drift:
            spans.append([])
        spans[-1] += hits[diagonal]
        previous = diagonal
    for span in spans:
        start = min(span)[0]
        end = max(span)[0] + ngram_size
        covered = {
            template_pos + offset
            for _, template_pos in span
            for offset in range(ngram_size)
        }
        similarity = len(covered) / max(len(template_words), end - start)
        if similarity >= template.min_similarity:
            yield start, end, similarity


def test_merged_diagonals_match_brute_force_ngram_comparison(documents):
    rng, texts = random.Random(2), []
    for notice in list(licenses.NOTICE_TEXTS.values()) * 8:
        words = notice.split() * rng.randint(1, 2)
        for _ in range(rng.randint(0, 5)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randint(0, 2)] = make_random_text(
                rng, rng.randint(0, 10)
            ).split()
        texts.append(" ".join([make_random_text(rng, rng.randint(0, 9)), *words]))
    expected = [
        (doc_id, index, *span)
        for doc_id, text in enumerate(texts)
        for index, template in enumerate(licenses.TEMPLATES)
        for span in reference_spans(text, template)
    ]
    matches = licenses.find_licenses(documents(texts)).drop("key", "label").collect()
    assert sorted(matches) == sorted(expected)
    assert sum(row.similarity < 1 for row in matches) >= 10


def test_handles_duplicate_rows_null_ids_and_empty_input(documents):
    docs = documents([(None, "CC BY-SA"), (None, "CC BY-SA"), (1, None)])
    matches = licenses.find_licenses(docs).select("label", "doc_id").collect()
    assert sorted(matches) == [("cc-by", None), ("cc-by-sa", None)]
    assert licenses.find_licenses(documents([])).collect() == []
