import os
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.texts import DOCUMENTS_SCHEMA, make_random_text

# Synthetic texts that exercise edge cases in the operators.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "12345 !!! ...",
    "Ünï cödé \U0001f600 K İ ▁   漢字かな \x00 \x1c\x85 é\n",
    "a" * 40_000,
    "7" * 30_000,
    "1 " * 9_000,
    "a." * 9_000 + "@b" + ".c" * 9_000,
    "one line\n\n \none line\r\none line\n" * 40,
    make_random_text(random.Random(0), 25_000),
]

# Column names that the operators also use internally.
CONFLICTING_COLUMN_NAMES = [
    "key",
    "row",
    "size",
    "score",
    "position",
    "shard",
    "words",
    "spans",
    "name",
    "salt",
]


@pytest.fixture(scope="session")
def corpus(tmp_path_factory):
    """Return a directory of sample documents and labels, plus edge cases and conflicting columns."""
    sample_dir = Path(os.environ["TEST_DATA_DIR"], "sf0.01")
    corpus_dir = tmp_path_factory.mktemp("corpus")
    edge_cases = [
        {
            "doc_id": 10**12 + i,
            "text": text,
            "lang": None,
            "source": None if i % 2 else "ödd",
        }
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    docs = pq.read_table(sample_dir / "documents.parquet")
    docs = pa.concat_tables([docs, pa.Table.from_pylist(edge_cases, docs.schema)])
    for name in CONFLICTING_COLUMN_NAMES:
        docs = docs.append_column(name, pa.repeat(name, len(docs)))
    pq.write_table(docs, corpus_dir / "documents.parquet")
    pq.write_table(
        pq.read_table(sample_dir / "labels.parquet"), corpus_dir / "labels.parquet"
    )
    return str(corpus_dir)


@pytest.fixture(scope="session")
def rows(corpus):
    """Return the corpus documents keyed by ``doc_id``."""
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{corpus}/documents.parquet").to_pylist()
    }


@pytest.fixture(scope="session")
def texts(rows):
    """Return the corpus texts keyed by ``doc_id``, with nulls replaced by empty strings."""
    return {doc_id: row["text"] or "" for doc_id, row in rows.items()}


@pytest.fixture(scope="session")
def quality(corpus):
    """Return the quality labels keyed by ``doc_id``."""
    labels = pq.read_table(f"{corpus}/labels.parquet").to_pylist()
    return {label["doc_id"]: label["quality"] for label in labels}


@pytest.fixture(scope="session")
def report(spark, corpus, rows):
    """Run a query on the corpus, assert one row per document, and key the rows by ``doc_id``."""

    def run_query(query):
        result = query(spark, corpus).collect()
        assert sorted(row["doc_id"] for row in result) == sorted(rows)
        return {row["doc_id"]: row for row in result}

    return run_query


@pytest.fixture(scope="session")
def documents(table):
    """Build a documents DataFrame from texts or ``(doc_id, text[, lang[, source]])`` tuples."""

    def make_documents(items):
        records = [
            item if isinstance(item, tuple) else (i, item)
            for i, item in enumerate(items)
        ]
        return table(
            DOCUMENTS_SCHEMA,
            [(*row, *("en", "web")[len(row) - 2 :]) for row in records],
        )

    return make_documents
