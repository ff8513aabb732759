import os
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from cartomill.llm import pieces
from tests.llm.texts import digest

MODEL_BYTES = Path(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE).read_bytes()
REFERENCE_TOKENIZER = SentencePieceProcessor(model_proto=MODEL_BYTES)
TOKEN_IDS = st.integers(0, len(REFERENCE_TOKENIZER) - 1)
FRAGMENTS = (
    st.text(max_size=6)
    | TOKEN_IDS.map(REFERENCE_TOKENIZER.id_to_piece)
    | st.builds(
        str.__mul__,
        st.sampled_from([" ", "-", "=", "*", "a", "ab"]),
        st.integers(1, 70),
    )
)


@pytest.fixture(scope="module")
def encoder():
    return pieces.Encoder(MODEL_BYTES)


@pytest.fixture(scope="module")
def decoder():
    return pieces.Decoder(MODEL_BYTES)


def test_report_matches_sentencepiece(report, texts):
    for doc_id, row in report(pieces.token_report).items():
        ids = REFERENCE_TOKENIZER.encode(texts[doc_id])
        assert row[1:] == (
            len(ids),
            digest(",".join(map(str, ids))),
            digest(REFERENCE_TOKENIZER.decode(ids)),
        )


@settings(deadline=None, max_examples=500)
@given(st.lists(st.lists(FRAGMENTS, max_size=8).map("".join), min_size=1, max_size=4))
def test_encoding_matches_sentencepiece(encoder, batch):
    assert encoder.encode(
        [text.encode() for text in batch]
    ).to_pylist() == REFERENCE_TOKENIZER.encode(batch)


def test_cache_overflow_does_not_change_token_ids(monkeypatch, texts):
    monkeypatch.setattr(pieces, "CACHED_CHUNKS", 50)
    monkeypatch.setattr(pieces, "CACHED_PAIRS", 20)
    small_cache_encoder = pieces.Encoder(MODEL_BYTES)
    for text in list(texts.values())[:40]:
        assert small_cache_encoder.encode([text.encode()]).to_pylist() == [
            REFERENCE_TOKENIZER.encode(text)
        ]


def test_encoding_matches_sentencepiece_for_full_vocabulary(encoder):
    batch = [
        REFERENCE_TOKENIZER.id_to_piece(i) * 2 for i in range(len(REFERENCE_TOKENIZER))
    ]
    assert encoder.encode(
        [text.encode() for text in batch]
    ).to_pylist() == REFERENCE_TOKENIZER.encode(batch)


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        TOKEN_IDS | st.integers(0, 270) | st.sampled_from([1, 2, 198, 172]), min_size=1
    )
)
def test_decoding_matches_sentencepiece(decoder, ids):
    assert decoder.decode(pa.array([ids])).to_pylist() == [
        REFERENCE_TOKENIZER.decode(ids)
    ]


def test_handles_duplicate_rows_null_ids_and_empty_input(documents):
    docs = documents([(1, "Hi there"), (1, "Hi there"), (None, " é\n"), (2, None)])
    decoded = (
        pieces.decode_ids(pieces.encode_texts(docs))
        .select("doc_id", "decoded")
        .collect()
    )
    assert decoded == [(1, "Hi there"), (1, "Hi there"), (None, " é\n"), (2, "")]
    assert pieces.decode_ids(pieces.encode_texts(documents([]))).collect() == []


def test_invalid_token_ids_decode_as_unknown(table):
    encoded = table(
        "doc_id bigint, ids array<int>", [(1, None), (2, [None, -1, 10**6])]
    )
    decoded = [row.decoded for row in pieces.decode_ids(encoded).collect()]
    assert decoded == [
        "",
        REFERENCE_TOKENIZER.decode([REFERENCE_TOKENIZER.unk_id()] * 3),
    ]
