"""Pipeline that converts raw documents into token IDs in training order.

The stages are quality filtering, exact deduplication, near-duplicate removal, curriculum-based
source mixing and tokenization. Each takes the Spark session, the previous stage's output and the
input table directory. All but the last preserve their input columns; mixing also adds the
training order.

See each operator for how it handles nulls, empty and very long texts, ties, duplicate rows and
empty tables. The second stage deduplicates rows with the same ``doc_id`` and ``text``. After
mixing, a document has one row for each time it is used in training.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from cartomill.execution import create_scratch_dir
from cartomill.llm import (
    exact_duplicates,
    mixing,
    near_duplicates,
    pieces,
    quality_model,
)


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on the labelled documents and drop low-scoring documents."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = quality_model.fit_quality(docs, labels.filter(~quality_model.held_out()))
    return docs.filter(
        quality_model.quality_score(spark, model) >= quality_model.THRESHOLD
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace."""
    return exact_duplicates.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate group, linked by shingle Jaccard similarity >= 0.8."""
    return near_duplicates.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight, and sort into training order."""
    return mixing.mix_documents(docs, mixing.assign_round_robin_schedules(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``doc_id``, SentencePiece ``ids``, ``n_tokens`` and ``decoded`` text.

    Preserves ``training_order``, if present, so that a data loader can sort by it.
    """
    passthrough_cols = [
        name for name in ("doc_id", mixing.ORDER_COLUMN) if name in docs.columns
    ]
    encoded_df = pieces.encode_texts(docs, carry=passthrough_cols, and_decode=True)
    return encoded_df.withColumn("n_tokens", size("ids").cast("long"))


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("source_mix", mix_sources),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages, writing each stage's output as Parquet to the shared scratch directory."""
    scratch_dir = create_scratch_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token ids for training."
    )
    parser.add_argument(
        "source", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("target", help="new folder for the token table")
    arguments = parser.parse_args()
    session = SparkSession.builder.appName("corpus-pipeline").getOrCreate()
    run(session, arguments.source).write.parquet(arguments.target)
