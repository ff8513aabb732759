from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.test_duplicates import brute_force_groups
from tests.llm.test_pieces import REFERENCE_TOKENIZER
from tests.llm.texts import split_words


def test_each_stage_processes_previous_stage_output(
    spark, corpus, texts, quality, tmp_path
):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    columns, stage_id_counts = docs.columns, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns + ["training_order"] * (name == "sentencepiece")
        stage(spark, docs, corpus).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        stage_id_counts.append(
            Counter(row.doc_id for row in docs.select("doc_id").collect())
        )
    filtered, exact_deduped, near_deduped, mixed, encoded = stage_id_counts

    assert (
        sum((doc_id in filtered) != label for doc_id, label in quality.items())
        <= len(quality) / 100
    )
    normalized_texts = {
        doc_id: "".join(split_words(texts[doc_id])) for doc_id in filtered
    }
    assert sorted(
        normalized_texts[doc_id] for doc_id in exact_deduped.elements()
    ) == sorted(set(normalized_texts.values()))
    groups = brute_force_groups({doc_id: texts[doc_id] for doc_id in exact_deduped})
    assert near_deduped == Counter({component for _, component in groups.values()})

    def count_words(id_counts):
        return sum(len(split_words(texts[doc_id])) for doc_id in id_counts.elements())

    assert set(mixed) < set(near_deduped) and max(mixed.values()) == 3
    assert count_words(mixed) == pytest.approx(count_words(near_deduped), rel=0.05)
    assert encoded == mixed
    assert all(
        row.ids == REFERENCE_TOKENIZER.encode(texts[row.doc_id])
        for row in docs.collect()
    )
    assert all(
        row.decoded == REFERENCE_TOKENIZER.decode(row.ids) for row in docs.collect()
    )
    files = sorted((tmp_path / "source_mix").glob("part-*"))
    written_ids = [
        doc_id for file in files for doc_id in pq.read_table(file)["doc_id"].to_pylist()
    ]
    assert [
        row.doc_id for row in docs.orderBy("training_order").collect()
    ] == written_ids


def test_training_order_survives_shuffle_without_intermediate_write(spark, documents):
    docs = documents([(i, "w " * (1 + i % 7), "en", f"s{i % 4}") for i in range(60)])
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    encoded = corpus_pipeline.tokenize(spark, mixed.repartition(5), "").orderBy(
        "training_order"
    )
    assert encoded.select("doc_id").collect() == mixed.select("doc_id").collect()


@pytest.mark.parametrize(
    ("given", "expected"),
    [
        ([], []),
        ([(1, "a b"), (1, "a b"), (None, "c", None, None), (2, None)], ["1", "None"]),
    ],
)
def test_handles_empty_input_nulls_and_duplicate_rows(
    spark, documents, tmp_path, given, expected
):
    docs = documents(given)
    docs.withColumn("source", lit(None).cast("string")).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    docs.select("doc_id", lit(1).alias("quality")).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    result = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(str(row.doc_id) for row in result) == expected
