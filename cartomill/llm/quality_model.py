"""A document quality classifier using logistic regression on hashed word n-grams.

The model is trained with FTRL-Proximal (McMahan et al. 2013), whose L1 penalty yields sparse
weights. Shards of the labelled sample are trained in parallel and their weights are averaged.
Scoring takes one sparse dot product per document and requires no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    pmod,
    regexp_extract_all,
    transform,
    xxhash64,
)

from cartomill.execution import materialize_with_count
from cartomill.llm.corpus import slice_by_size, splitmix64
from cartomill.llm.workers import evict_cached_tables
from cartomill.session import ship_package

THRESHOLD = 0.3

# Punctuation runs are separate tokens, since junk often differs from prose only in punctuation.
TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+|[^\p{L}\p{M}\p{N}\s]+"

# Feature 0 is the intercept. Features 1 and 2 count tokens that repeat the token one or two
# positions earlier, so repetition is detected even for tokens not seen in training.
INTERCEPT_INDEX = 0
REPEAT_DISTANCES = (1, 2)
N_RESERVED_FEATURES = 3

BATCH_TOKENS = 1 << 18


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. At most ``max_examples`` labelled documents are sampled."""

    max_examples: int = 20_000
    examples_per_shard: int = 2_500
    feature_bits: int = 20
    max_ngram: int = 2
    epochs: int = 8
    alpha: float = 4.0
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.001


@dataclass(frozen=True)
class QualityModel:
    """A sparse model of at most ``2**feature_bits`` non-zero weights and their feature indices."""

    training: TrainingConfig
    features: np.ndarray
    weights: np.ndarray


def quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train on 80% of the labels, then score and classify every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = fit_quality(docs, labels.filter(~held_out()))
    return docs.select(
        "doc_id",
        held_out().alias("held_out"),
        quality_score(spark, model).alias("score"),
    ).withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def held_out() -> Column:
    """Check whether ``doc_id`` is in the 20% evaluation holdout. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)


def fit_quality(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Fit a model that predicts the ``quality`` (0 or 1) in ``labels`` from the text in ``docs``.

    Null labels and labels with a null or unmatched ``doc_id`` are ignored. Multiple labels for the
    same document are averaged. With no labels, the model scores every document 0.5.
    """
    ship_package(docs.sparkSession)
    sample, n_examples = materialize_with_count(
        labels.select("doc_id", "quality")
        .dropna()
        .groupBy("doc_id")
        .agg(avg(col("quality").cast("double")).alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .withColumn("draw", xxhash64("doc_id"))
        .orderBy("draw", "doc_id")
        .limit(config.max_examples)
    )
    n_shards = max(1, math.ceil(n_examples / config.examples_per_shard))

    def train_shard(examples: pa.Table) -> pa.Table:
        evict_cached_tables()
        return _train_ftrl(examples, config)

    weights = (
        docs.select("doc_id", "text")
        .join(broadcast(sample), "doc_id")
        .distinct()
        .select(
            pmod("draw", lit(n_shards)).alias("shard"),
            xxhash64("doc_id", "text").alias("turn"),
            "label",
            _token_hashes().alias("tokens"),
        )
        .groupBy("shard")
        .applyInArrow(train_shard, "feature long, weight double")
        .groupBy("feature")
        # Decimal sums are order-independent, which keeps the model deterministic across runs.
        .agg(
            (F.sum(col("weight").cast("decimal(24,12)")) / n_shards)
            .cast("double")
            .alias("mean")
        )
        .toArrow()
    )
    return QualityModel(
        config, weights["feature"].to_numpy(), weights["mean"].to_numpy()
    )


def quality_score(spark: SparkSession, model: QualityModel) -> Column:
    """Return the probability that a row's full ``text`` is high quality.

    No other column is used, so identical texts get identical scores. Null, empty and blank texts
    get the intercept-only score.
    """
    ship_package(spark)
    broadcast_model = spark.sparkContext.broadcast(model)

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        evict_cached_tables()
        config = broadcast_model.value.training
        weights = np.zeros(1 << config.feature_bits)
        weights[broadcast_model.value.features] = broadcast_model.value.weights
        for tokens in batches:
            margins = [
                np.add.reduceat(weights[features] * values, offsets)
                for offsets, features, values in _sparse_vectors(tokens, config)
            ]
            yield pa.array(_sigmoid(np.concatenate([np.empty(0), *margins])))

    return score(_token_hashes())


def _token_hashes() -> Column:
    tokens = regexp_extract_all(coalesce("text", lit("")), lit(TOKEN_PATTERN), 0)
    return transform(tokens, lambda token: xxhash64(token))


def _sparse_vectors(
    tokens: pa.ListArray, config: TrainingConfig
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of sparse vectors as (document start offsets, feature indices, values).

    Each value is the square root of the feature's count per token in the document, so the scale of
    a vector does not depend on text length.
    """
    bits = config.feature_bits
    all_sizes = tokens.value_lengths().to_numpy()
    for row_slice in slice_by_size(all_sizes, BATCH_TOKENS):
        sizes = all_sizes[row_slice]
        hashes = tokens[row_slice].flatten().to_numpy().view(np.uint64)
        doc_keys = np.arange(len(sizes)) << bits
        token_docs = np.repeat(doc_keys, sizes)

        keys = [doc_keys | INTERCEPT_INDEX]
        ngrams = hashes
        for shift in range(config.max_ngram):
            if shift:
                ngrams = splitmix64(ngrams[:-1]) + hashes[shift:]
            buckets = (
                N_RESERVED_FEATURES + ngrams % ((1 << bits) - N_RESERVED_FEATURES)
            ).view(np.int64)
            keys.append(
                (token_docs[shift:] | buckets)[
                    token_docs[shift:] == token_docs[: len(ngrams)]
                ]
            )
        for lag in REPEAT_DISTANCES:
            is_repeat = (hashes[lag:] == hashes[:-lag]) & (
                token_docs[lag:] == token_docs[:-lag]
            )
            keys.append(token_docs[lag:][is_repeat] | lag)

        unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        values = np.sqrt(counts / np.maximum(sizes, 1)[unique_keys >> bits])
        offsets = np.searchsorted(unique_keys, doc_keys)
        values[offsets] = 1.0
        yield offsets, unique_keys & ((1 << bits) - 1), values


def _train_ftrl(examples: pa.Table, config: TrainingConfig) -> pa.Table:
    """Train on one shard, one example at a time, and return the non-zero weights."""
    examples = examples.sort_by("turn")
    vectors = []
    for offsets, features, values in _sparse_vectors(
        examples["tokens"].combine_chunks(), config
    ):
        vectors += zip(
            np.split(features, offsets[1:]), np.split(values, offsets[1:]), strict=True
        )
    labels = examples["label"].to_pylist()

    def compute_weights(z: np.ndarray, grad_norm: np.ndarray) -> np.ndarray:
        soft_thresholded = np.clip(z, -config.l1, config.l1) - z
        return soft_thresholded / ((config.beta + grad_norm) / config.alpha + config.l2)

    # Per-feature state: adjusted gradient sum (z in the paper) and L2 norm of past gradients.
    z_sums, grad_norms = np.zeros((2, 1 << config.feature_bits))
    for _ in range(config.epochs):
        for (features, values), label in zip(vectors, labels, strict=True):
            z, grad_norm = z_sums[features], grad_norms[features]
            weights = compute_weights(z, grad_norm)
            gradient = (_sigmoid((weights * values).sum()) - label) * values
            new_grad_norm = np.sqrt(grad_norm * grad_norm + gradient * gradient)
            z_sums[features] = (
                z + gradient - (new_grad_norm - grad_norm) / config.alpha * weights
            )
            grad_norms[features] = new_grad_norm

    weights = compute_weights(z_sums, grad_norms)
    return pa.table(
        {"feature": np.flatnonzero(weights), "weight": weights[weights != 0]}
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
