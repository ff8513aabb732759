import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from cartomill.llm import language
from tests.llm.texts import make_random_text


def test_held_out_accuracy(report, rows):
    is_correct = []
    for doc_id, row in report(language.language_report).items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        assert (row.lang_pred != "und") == any(
            map(str.isalpha, rows[doc_id]["text"] or "")
        )
        assert 0 <= row.score <= 1
        if row.held_out and rows[doc_id]["lang"]:
            is_correct.append(row.lang_pred == rows[doc_id]["lang"])
    assert np.mean(is_correct) > 0.98


@settings(deadline=None)
@given(
    st.text("abcé", min_size=1, max_size=200),
    st.text("abcdé", min_size=1, max_size=100),
    st.integers(1, 300),
)
@example("a" * 700, "a", 9_000)
@example("ab" * 5 + "a", "ab", 4_000)
@example(
    make_random_text(random.Random(0), 900),
    make_random_text(random.Random(0), 2_000),
    1,
)
def test_phrase_count_matches_greedy_longest_match_parsing(reference, text, n_repeats):
    reference, text = reference.encode(), text.encode() * n_repeats
    n_phrases, phrase = 1, b""
    for byte in (text[i : i + 1] for i in range(len(text))):
        if phrase + byte in reference:
            phrase += byte
        else:
            n_phrases = n_phrases + 1
            phrase = byte if byte in reference else b""

    [automaton_row] = language._build_automaton(
        pa.table({"lang": ["x"], "letters": [reference]})
    ).to_pylist()
    automaton = language.SuffixAutomaton(
        "x", len(reference), np.frombuffer(automaton_row["table"], np.uint32)
    )
    counts = language.count_phrases([text, b"", text], [automaton])
    assert counts[0, 0] == counts[2, 0] == n_phrases


def test_handles_non_latin_scripts_ties_duplicate_rows_and_null_ids(documents):
    train_rows = [
        (1, "это простой текст", "ru"),
        (2, "これは簡単な文です", "ja"),
        (3, "?", "xx"),
    ]
    automata = language.fit_languages(
        documents([*train_rows, (4, "same", "b"), (5, "same", "a")])
    )
    assert [automaton.lang for automaton in automata] == ["a", "b", "ja", "ru"]
    docs = documents(
        [(None, "ПРОСТО"), (1, "簡単です"), (1, "簡単です"), (2, "same"), (3, "42")]
    )
    predictions = language.identify_languages(docs, automata).collect()
    assert [row.lang_pred for row in predictions] == ["ru", "ja", "ja", "a", "und"]


def test_handles_empty_training_and_prediction_input(documents):
    automata = language.fit_languages(documents([]))
    assert language.identify_languages(documents(["text"]), automata).collect() == [
        (0, "und", 0)
    ]
    assert language.identify_languages(documents([]), automata).collect() == []


def test_rejects_oversized_models(documents):
    with pytest.raises(ValueError, match="fewer passages"):
        language.fit_languages(documents(["some text"]), max_model_bytes=100)
