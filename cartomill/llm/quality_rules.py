"""Document quality rules based on distribution divergence, using only DataFrame operations.

Prose in a given language has a stable distribution of character classes and common words; menus,
symbol runs, all-caps text and keyword lists do not. Each document's two histograms are compared
with its language's reference distributions using Jensen-Shannon distance. The references are
estimated from the whole corpus and are robust to low-quality and duplicate documents.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_remove,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    desc,
    explode,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    log2,
    median,
    regexp_extract_all,
    regexp_replace,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from cartomill.execution import broadcast_if_small, materialize, materialize_with_count
from cartomill.llm.corpus import WORD_PATTERN

SYMBOLS = "#*$%&|<>"

# Lower-case letters, whitespace and all other characters form three additional classes.
RARE_CLASSES = {
    "capitals": r"\p{Lu}\p{Lt}",
    "caseless_letters": r"\p{Lo}\p{Lm}\p{M}",
    "digits": r"\p{N}",
    "punctuation": r".,;:'\x22()\p{Pd}\p{Pi}\p{Pf}",
    "exclamations": r"!?",
}
N_CLASSES = len(RARE_CLASSES) + 3

# Approximate proportions in prose: lower-case letters, whitespace, the classes above, all others.
PROSE_SHARES = (0.78, 0.16, 0.025, 0.0, 0.005, 0.027, 0.001, 0.002)
_LOWER, _CASELESS = 0, 3

BASE_METRICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to pass the quality filter."""

    min_words: int = 50
    max_repeated_percent: int = 50
    max_char_distance: float = 0.2
    max_word_distance: float = 0.25
    n_common_words: int = 24
    # Shorter texts skip the corresponding distance check: their histogram would be mostly noise.
    min_chars_for_classes: int = 200
    min_words_for_common: int = 80
    # Weight of the PROSE_SHARES prior in each reference, relative to its squared text count.
    # Without it, a language with a single low-quality text would use that text as its reference.
    prior_weight: float = 8.0


def rule_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's metrics, distances and pass/fail result under the default rules."""
    return apply_rules(spark.read.parquet(f"{sf_dir}/documents.parquet"))


def apply_rules(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Compute quality metrics over the full text of each row and evaluate the rules.

    Returns ``doc_id``; ``n_words``; ``word_chars``; ``n_symbols``; ``n_dup_lines`` (lines that
    contain a word and duplicate an earlier line); ``n_repeat_words`` (words in trigrams that occur
    more than once); ``base_failed`` (too short or too repetitive); ``kept``; and ``char_distance``
    and ``word_distance``, which are null if the text is too short for them or if its ``lang`` has
    no text that passes the base rules. All other texts are scored, however rare their language.

    Null and blank texts have no words and fail. Rows with a null ``lang`` share one character class
    reference and have no word reference. Duplicate rows and null ids are evaluated like any other
    row, and identical texts count once towards a reference. Word frequency ties are broken
    alphabetically. Extra columns are ignored regardless of name. Empty input gives empty output.
    """
    texts = docs.select(
        "doc_id",
        # Wrap the language in a struct to make the join key null-safe.
        struct("lang").alias("language"),
        coalesce("text", lit("")).alias("text"),
    )
    top_words, n_languages = materialize_with_count(
        _common_words(texts, rules.n_common_words)
    )
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeated_percent * col(
        "n_words"
    )
    profiles = materialize(
        _build_profiles(
            texts.join(broadcast_if_small(top_words, n_languages), "language", "left")
        )
    ).withColumn("base_failed", (col("n_words") < rules.min_words) | too_repetitive)

    references, n_references = materialize_with_count(
        _build_reference_distributions(
            profiles.filter(~col("base_failed") & (col("n_words") > 0)), rules
        )
    )
    scored = profiles.join(
        broadcast_if_small(references, n_references), "language", "left"
    ).withColumns(
        {
            "char_distance": when(
                col("n_chars") >= max(rules.min_chars_for_classes, 1),
                jensen_shannon_distance(col("class_shares"), col("class_reference")),
            ),
            "word_distance": when(
                col("n_words") >= max(rules.min_words_for_common, 1),
                jensen_shannon_distance(col("word_shares"), col("word_reference")),
            ),
        }
    )
    char_limit = _adjust_for_sampling_noise(
        rules.max_char_distance, N_CLASSES, col("n_chars")
    )
    word_limit = _adjust_for_sampling_noise(
        rules.max_word_distance, rules.n_common_words + 1, col("n_words")
    )
    diverges = (col("char_distance") > char_limit) | (col("word_distance") > word_limit)
    return scored.select(
        "doc_id",
        *BASE_METRICS,
        "base_failed",
        (~col("base_failed") & ~diverges.eqNullSafe(True)).alias("kept"),
        "char_distance",
        "word_distance",
    )


def jensen_shannon_distance(observed: Column, reference: Column) -> Column:
    """Return the Jensen-Shannon distance (0 to 1) between two arrays that each sum to 1."""

    def kl_term(p: Column, q: Column) -> Column:
        return when(p > 0, p * log2(2 * p / (p + q))).otherwise(0.0)

    return aggregate(
        zip_with(observed, reference, lambda p, q: (kl_term(p, q) + kl_term(q, p)) / 2),
        lit(0.0),
        lambda total, term: total + term,
        lambda total: sqrt(greatest(total, lit(0.0))),
    )


def _adjust_for_sampling_noise(limit: float, n_bins: int, n_samples: Column) -> Column:
    """Raise a distance limit by the divergence expected in ``n_samples`` from the reference."""
    expected_divergence = (n_bins - 1) / (8 * math.log(2) * greatest(n_samples, lit(1)))
    return sqrt(limit**2 + expected_divergence)


def _common_words(texts: DataFrame, n_words: int) -> DataFrame:
    """Return the top ``n_words`` words by document frequency for each language."""
    words = array_distinct(regexp_extract_all("text", lit(WORD_PATTERN), 0))
    frequency_window = Window.partitionBy("lang").orderBy(desc("count"), "word")
    return (
        texts.filter(col("language.lang").isNotNull())
        .select("language.lang", explode(words).alias("word"))
        .groupBy("lang", "word")
        .count()
        .withColumn("rank", row_number().over(frequency_window))
        .filter(col("rank") <= n_words)
        .groupBy("lang")
        .agg(sort_array(collect_list("word")).alias("common_words"))
        .select(struct("lang").alias("language"), "common_words")
    )


def _build_profiles(texts: DataFrame) -> DataFrame:
    """Compute the base metrics and both histograms for each text without a shuffle."""
    rare_chars = col("rare_chars")
    n_chars = col("n_chars")
    words = regexp_extract_all("text", lit(WORD_PATTERN), 0)
    prepared = texts.select(
        "*",
        length("text").alias("n_chars"),
        inline(array(_let(words, _word_metrics))),
    ).withColumns(
        {
            "lines": F.filter(
                split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)
            ),
            "rare_chars": regexp_replace("text", r"[\p{Ll}\x20\x09-\x0D]+", ""),
        }
    )
    class_counts = array(
        col("word_chars") - length(rare_chars),
        n_chars - col("word_chars"),
        *(
            length(regexp_replace(rare_chars, f"[^{chars}]+", ""))
            for chars in RARE_CLASSES.values()
        ),
        length(regexp_replace(rare_chars, f"[{''.join(RARE_CLASSES.values())}]+", "")),
    )
    metrics = prepared.select(
        "doc_id",
        "language",
        xxhash64("text").alias("text_hash"),
        "n_chars",
        "n_words",
        "word_chars",
        "n_repeat_words",
        "common_counts",
        length(regexp_replace(rare_chars, f"[^{SYMBOLS}]+", ""))
        .cast("long")
        .alias("n_symbols"),
        (size("lines") - size(array_distinct("lines")))
        .cast("long")
        .alias("n_dup_lines"),
        transform(class_counts, lambda n: try_divide(n, n_chars)).alias("class_shares"),
    )
    n_other_words = aggregate("common_counts", col("n_words"), lambda acc, n: acc - n)
    word_counts = concat("common_counts", array(n_other_words))
    return metrics.withColumn(
        "word_shares", transform(word_counts, lambda n: try_divide(n, col("n_words")))
    ).drop("common_counts")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate an array once for reuse in ``body``; element access is cheaper than on a column."""
    return transform(array(value), body)[0]


def _word_metrics(words: Column) -> Column:
    n_words = size(words).cast("long")
    counts = transform(
        "common_words", lambda word: n_words - size(array_remove(words, word))
    )
    return struct(
        n_words.alias("n_words"),
        length(concat_ws("", words)).cast("long").alias("word_chars"),
        _count_repeated_words(words).cast("long").alias("n_repeat_words"),
        counts.alias("common_counts"),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams. Hash matches are verified word by word."""
    hashes = transform(
        F.slice(words, 1, greatest(size(words) - 2, lit(0))),
        lambda word, i: xxhash64(word, words[i + 1], words[i + 2]),
    )

    def count_covered_words(trigrams: Column) -> Column:
        # Duplicate trigrams are adjacent after sorting.
        def duplicate_positions(trigram: Column, i: Column) -> Column:
            previous = get(trigrams, i - 1)
            positions = (
                t["start"] + offset for t in (previous, trigram) for offset in range(3)
            )
            is_duplicate = trigram["hash"] == previous["hash"]
            for offset in (-1, 0, 1):
                is_duplicate &= (
                    words[trigram["start"] + offset]
                    == words[previous["start"] + offset]
                )
            return when(is_duplicate, array(*positions)).otherwise(array())

        return size(array_distinct(flatten(transform(trigrams, duplicate_positions))))

    def count_from_hashes(hashes: Column) -> Column:
        starts = sequence(lit(1), size(hashes))
        trigrams = sort_array(arrays_zip(hashes.alias("hash"), starts.alias("start")))
        all_distinct = size(array_distinct(hashes)) == size(hashes)
        return when(all_distinct, 0).otherwise(_let(trigrams, count_covered_words))

    return _let(hashes, count_from_hashes)


def _build_reference_distributions(
    profiles: DataFrame, rules: QualityRules
) -> DataFrame:
    """Compute the median character class proportions and mean word proportions per language.

    Proportions are quantized to units of 1/10,000, which bounds the aggregation state of the exact
    median and makes the sums order-independent.
    """

    def quantize(column: str, index: int) -> Column:
        return F.round(get(column, index) * 10_000).cast("long")

    def normalize(column: str) -> Column:
        total = aggregate(column, lit(0.0), lambda acc, x: acc + x)
        return when(total > 0, transform(column, lambda x: x / total))

    medians = [median(quantize("class_shares", i)) for i in range(N_CLASSES)]
    sums = [F.sum(quantize("word_shares", i)) for i in range(rules.n_common_words + 1)]
    return (
        profiles.select("language", "text_hash", "class_shares", "word_shares")
        .distinct()
        .groupBy("language")
        .agg(
            count("*").alias("n_texts"),
            array(*medians).alias("classes"),
            array_compact(array(*sums)).alias("words"),
        )
        .withColumn("classes", _with_prior(normalize("classes"), rules.prior_weight))
        .select(
            "language",
            normalize("classes").alias("class_reference"),
            normalize("words").alias("word_reference"),
        )
    )


def _with_prior(observed: Column, prior_weight: float) -> Column:
    """Smooth a distribution with the prose prior, matched to its lower-case/caseless letter mix."""
    caseless_ratio = zeroifnull(
        try_divide(observed[_CASELESS], observed[_CASELESS] + observed[_LOWER])
    )
    prior = list(PROSE_SHARES)
    prior[_LOWER], prior[_CASELESS] = (
        PROSE_SHARES[_LOWER] * s for s in (1 - caseless_ratio, caseless_ratio)
    )
    weighted = (col("n_texts") ** 2 * zeroifnull(observed[i]) for i in range(N_CLASSES))
    return array(*(a + prior_weight * b for a, b in zip(weighted, prior, strict=True)))
