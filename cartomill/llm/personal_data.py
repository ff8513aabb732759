"""PII detection and redaction using gradient-boosted trees over candidate spans.

High-recall regexes generate candidate spans, which may overlap. Gradient-boosted trees classify
each candidate from format features and context word scores learned from the training examples. A
holdout set is used to calibrate the margin to a probability and to tune a threshold per PII kind.

Matches of the four strict base patterns that pass validation are always reported. The model adds
what those miss, such as mistyped card numbers or national phone numbers, and rejects look-alikes
such as order numbers. The trees are compiled to column expressions, so documents stay in the JVM.
"""

from __future__ import annotations

import json
import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_position,
    array_prepend,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    conv,
    count,
    desc,
    exists,
    exp,
    flatten,
    from_json,
    get,
    greatest,
    inline,
    least,
    left,
    length,
    lit,
    lower,
    pmod,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    upper,
    when,
    xxhash64,
)

from cartomill.execution import materialize, evaluate_once
from cartomill.llm.corpus import document_key

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "ssn", "iban", "secret")


class SpanPattern(NamedTuple):
    """A regex ``pattern`` for candidate spans, run only on texts matching the ``needs`` prefilter."""

    kind: str
    needs: str
    pattern: str
    base: bool = False


# Lookbehinds and possessive quantifiers keep matching linear and avoid stack overflows on any text.
SPAN_PATTERNS = (
    SpanPattern(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        base=True,
    ),
    SpanPattern("ip", r"\d", r"(?<!\d)\d++\.\d++\.\d++\.\d++", base=True),
    SpanPattern("card", r"\d", r"\d(?:[ -]?\d)++", base=True),
    SpanPattern("phone", r"\d", r"\+\d[ ().\d-]+\d", base=True),
    SpanPattern(
        "email",
        r"@|[(\[]at[)\]]",
        r"(?<![\p{L}\d._%+-])[\p{L}\d._%+-]++(?:@| @ | ?[(\[]at[)\]] ?)"
        r"[\p{L}\d-]++(?:(?:\.| ?[(\[]dot[)\]] ?)[\p{L}\d-]++)++",
    ),
    SpanPattern(
        "ip", ":", r"(?<![\w:])\p{XDigit}{1,4}+(?::\p{XDigit}{0,4}+){2,7}+(?![\w:])"
    ),
    SpanPattern(
        "card",
        r"\d",
        r"(?<!\d)\d{4}[ .-]?(?:\d{4}[ .-]?\d{4}|\d{6})[ .-]?\d{4,5}(?!\d)",
    ),
    SpanPattern(
        "phone", r"\d", r"(?<![\d+])\(?\d{2,5}+\)?(?:[ ./-]\d{2,8}+){1,4}+(?!\d)"
    ),
    SpanPattern("phone", r"\d", r"(?<![\d+])\d{9,12}+(?!\d)"),
    SpanPattern("ssn", r"\d", r"(?<!\d)\d{3}[ -]?\d{2}[ -]?\d{4}(?!\d)"),
    SpanPattern(
        "iban", r"\d", r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z\d]{4}){3,7}+(?: ?\d{1,3})?(?!\w)"
    ),
    SpanPattern("secret", r"\d", r"(?<![\w-])(?=[A-Za-z_-]*+\d)[\w-]{20,}+"),
)

CONTEXT_CHARS = 32
CONTEXT_WORDS = 4
MAX_INFORMATIVE_WORDS = 2_000

# Word scores range from 0 (strong evidence against PII) to twice this value (strong evidence for).
NEUTRAL_WORD_SCORE = 4

# Context words for synthetic training data. The model sees only hashes and learns their scores.
PERSONAL_CUES = (
    "account",
    "call",
    "card",
    "carte",
    "contact",
    "fax",
    "iban",
    "karte",
    "mail",
    "mobile",
    "phone",
    "social security",
    "ssn",
    "tarjeta",
    "tel",
    "telefon",
    "téléphone",
    "teléfono",
    "visa",
)
SECRET_CUES = ("api_key", "apikey", "bearer", "key", "password", "secret", "token")
IMPERSONAL_CUES = (
    "build",
    "checksum",
    "commit",
    "invoice",
    "isbn",
    "order",
    "part",
    "serial",
    "sha1",
    "sku",
    "ticket",
    "timestamp",
    "total",
    "tracking",
    "version",
)
UNITS = ("bytes", "eur", "items", "kg", "km", "ms", "usd")

# Synthetic value templates: 9 is a digit, x a lowercase letter, X an uppercase one, h a hex digit.
# Distinctive formats are PII unless the context indicates otherwise; ambiguous ones need a PII cue.
DISTINCTIVE_FORMATS = {
    "email": (
        "xxxx.xxx@xxxx.com",
        "xxéxx@xxxxx.fr",
        "xxxx [at] xxxx [dot] org",
        "xxx(at)xxxx.de",
        "xxxxx @ xxxx.com",
    ),
    "ip": ("2hhh:hhhh:hhhh:hhhh:hhhh:hhhh:hhhh:hhhh", "2hhh:hhh::hhhh:hhh:hhhh"),
    "card": (
        "9999999999999999",
        "4999 9999 9999 9999",
        "5999-9999-9999-9999",
        "3799 999999 99999",
        "4999.9999.9999.9999",
    ),
    "phone": (
        "(999) 999-9999",
        "999-999-9999",
        "999.999.9999",
        "09 99 99 99 99",
        "0999/9999999",
    ),
    "ssn": ("999-99-9999",),
    "iban": ("XX99 9999 9999 9999 9999 99", "XX99XXXX99999999999999"),
    "secret": ("xx-9xXx9XxxX9xXXx9xxX9XxxX", "XXXX9XXX9XXXXX99XXXX"),
}
# Distinctive formats of these kinds are PII regardless of context.
UNAMBIGUOUS_KINDS = ("email", "ssn", "iban", "secret")
AMBIGUOUS_FORMATS = {
    "card": ("99999999999999", "999999999999999"),
    "phone": ("9999999999", "09999999999", "999-9999", "999 999 999"),
    "ssn": ("999999999", "999 99 9999"),
    "secret": ("9" + "h" * 31, "9" + "h" * 39, "9" + "h" * 63),
}
NON_PII_FORMATS = (
    "99",
    "999",
    "9999",
    "99999",
    "9999999",
    "99.99",
    "999.999.999",
    "99 999 999",
    "1999-2099",
    "2099-09-19",
    "19.09.2099",
    "09/19/2099",
    "19:59:59",
    "9.99.9",
    "978-9-99-999999-9",
    "99-999",
    "99.999999",
    "(2099) 99-99",
    "xxxxxx-xxxx-xxxxxxx-xxx-2099",
    "xxxxx_xxxxxxx_xxxxxx_x9",
    "xxxxxxxxxxxxxxxxxxxxx99",
    "1000000000000000",
    "99 99 99 99 99 99 99 99",
    "9 @ 9.99",
)


class SplitNode(NamedTuple):
    """A decision tree split: ``low`` if the ``feature`` value is <= ``limit``. Leaves are floats."""

    feature: int
    limit: int
    low: SplitNode | float
    high: SplitNode | float


@dataclass(frozen=True)
class SpanModel:
    """A tree ensemble whose summed output, times ``slope`` plus ``offset``, is the PII log odds.

    ``word_scores`` maps the hashes of informative context words to their scores.
    """

    trees: list[SplitNode | float]
    slope: float
    offset: float
    thresholds: dict[str, float]
    word_scores: dict[int, int]


def personal_data_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's base finding counts by kind, a digest of those findings, and all spans.

    Duplicate rows get the same findings, and empty input produces empty output.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    findings = find_spans(docs, fit_span_model(generate_synthetic_examples(spark)))
    spans = coalesce("spans", array())
    base_spans = F.filter(spans, lambda span: span["base"])

    def count_base_spans(kind: str) -> Column:
        return size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    def serialize_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return concat_ws(",", parts)

    return (
        docs.select(document_key().alias("key"))
        .join(findings, "key", "left")
        .select(
            "key.doc_id",
            *(count_base_spans(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
            sha2(serialize_spans(base_spans), 256).alias("base_sha256"),
            serialize_spans(spans).alias("spans"),
        )
    )


def find_spans(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Return the ``key`` and ``spans`` of each document that contains PII.

    Each span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, a ``probability``
    and a ``base`` finding flag. Spans are sorted by kind, then start. Model-detected spans that are
    contained in another span are dropped. Texts are never truncated, null and empty texts have no
    spans, and rows are deduplicated on ``doc_id`` (including null) and ``text``. All other columns
    are ignored, regardless of name.
    """
    tree_outputs = array(*(_tree_to_column(tree) for tree in model.trees))
    margin = aggregate(tree_outputs, lit(0.0), lambda acc, x: acc + x)
    threshold = lit([model.thresholds[kind] for kind in KINDS])[col("kind_index")]
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("start", desc("end"), desc("base"), desc("probability"), "kind_index")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    kind = lit(list(KINDS))[col("kind_index")].alias("kind")
    span = struct(kind, "start", "end", "probability", "base").alias("span")
    return (
        _with_word_scores(_find_candidates(docs), model.word_scores)
        .withColumn(
            "probability",
            evaluate_once(1 / (1 + exp(-model.slope * margin - model.offset))),
        )
        .filter(col("base") | (col("probability") >= threshold))
        .withColumn("reached", coalesce(F.max("end").over(preceding_window), lit(0)))
        .filter(col("base") | (col("end") > col("reached")))
        .groupBy("key")
        .agg(
            sort_array(collect_list(struct("kind_index", span)))["span"].alias("spans")
        )
    )


def redact(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Return all rows of ``docs`` with each PII span replaced by a tag such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's tag. Null texts stay null.
    """
    span_window = Window.partitionBy("key").orderBy("start", desc("end"), "kind")
    prev_max_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    tag = concat(lit("["), upper("kind"), lit("]")).alias("tag")
    redaction = when(col("start") >= col("reached"), struct("reached", "start", tag))
    redactions = (
        find_spans(docs, model)
        .select("key", inline("spans"))
        .withColumn("reached", coalesce(prev_max_end, lit(0)))
        .groupBy("key")
        .agg(
            sort_array(collect_list(redaction)).alias("cuts"),
            F.max("end").alias("tail"),
        )
    )

    def build_tagged_segment(redaction: Column) -> Column:
        return transform(
            sequence(redaction["reached"], redaction["start"]),
            lambda i: when(i < redaction["start"], col("chars")[i]).otherwise(
                redaction["tag"]
            ),
        )

    text = col("row.text")
    redacted_prefix = array_join(flatten(transform("cuts", build_tagged_segment)), "")
    redacted = concat(redacted_prefix, substr(text, col("tail") + 1))
    return (
        docs.select(document_key().alias("key"), struct("*").alias("row"))
        .join(redactions, "key", "left")
        .withColumn(
            "chars", evaluate_once(when(col("cuts").isNotNull(), split(text, "")))
        )
        .select(col("row").withField("text", coalesce(redacted, text)).alias("row"))
        .select("row.*")
    )


def _find_candidates(docs: DataFrame) -> DataFrame:
    """Return one row per candidate span, with its ``features`` and ``base`` finding flag."""
    text = col("text")
    prefilters = sorted({rule.needs for rule in SPAN_PATTERNS})
    matches = array(
        *(
            when(
                col("passed")[prefilters.index(rule.needs)] & text.rlike(rule.pattern),
                struct(
                    regexp_extract_all("text", lit(rule.pattern), 0).alias("values"),
                    split("text", rule.pattern).alias("gaps"),
                ),
            )
            for rule in SPAN_PATTERNS
        )
    )
    gaps = col("proposal.gaps")
    matches_with_context = transform(
        "proposal.values",
        lambda value, i: struct(
            i.alias("turn"),
            value.alias("value"),
            length(gaps[i]).alias("gap"),
            right(gaps[i], lit(CONTEXT_CHARS)).alias("before"),
            left(gaps[i + 1], lit(CONTEXT_CHARS)).alias("after"),
        ),
    )
    # A match's end offset is the running total of gap and match lengths for its pattern.
    match_window = Window.partitionBy("key", "generator").orderBy("turn")
    kind_indexes = lit([KINDS.index(rule.kind) for rule in SPAN_PATTERNS])
    kind_index = kind_indexes[col("generator")]
    is_base_pattern = lit([rule.base for rule in SPAN_PATTERNS])[col("generator")]
    return (
        docs.select(document_key().alias("key"), "text")
        .withColumn(
            "passed", evaluate_once(array(*(text.rlike(regex) for regex in prefilters)))
        )
        .select("key", posexplode(matches).alias("generator", "proposal"))
        .select("key", "generator", inline(matches_with_context))
        .repartition("key")
        .distinct()
        .withColumn(
            "end", F.sum(col("gap") + length("value")).over(match_window).cast("int")
        )
        .withColumns(
            {"kind_index": kind_index, "digits": regexp_replace("value", r"\D+", "")}
        )
        .withColumn("valid", evaluate_once(_is_valid_candidate()))
        .select(
            "key",
            "kind_index",
            (col("end") - length("value")).alias("start"),
            "end",
            (is_base_pattern & col("valid")).alias("base"),
            evaluate_once(_features()).alias("features"),
            _context_words().alias("words"),
        )
    )


def _is_valid_candidate() -> Column:
    """Check whether ``value`` has a valid structure, length or checksum for its kind."""
    kind = col("kind_index")
    n_digits = length("digits")
    octet = r"0*(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]\d|\d)"

    def compute_luhn_term(digit: Column, pos: Column) -> Column:
        value = digit.cast("int") * (1 + pos % 2)
        return when(value > 9, value - 9).otherwise(value)

    terms = transform(split(reverse("digits"), ""), compute_luhn_term)
    passes_luhn = aggregate(terms, lit(0), lambda acc, x: acc + x) % 10 == 0

    def update_mod_97(remainder: Column, char: Column) -> Column:
        number = conv(char, 36, 10).cast("int")
        return (remainder * when(number > 9, 100).otherwise(10) + number) % 97

    rotated = regexp_replace(replace("value", lit(" ")), "^(....)(.*)", "$2$1")
    passes_mod_97 = aggregate(split(rotated, ""), lit(0), update_mod_97) == 1
    return (
        when(kind == KINDS.index("email"), True)
        .when(
            kind == KINDS.index("ip"),
            col("value").rlike(rf"^(?:{octet}\.){{3}}{octet}$"),
        )
        .when((kind == KINDS.index("card")) & n_digits.between(13, 19), passes_luhn)
        .when(kind == KINDS.index("phone"), n_digits.between(9, 15))
        .when(
            kind == KINDS.index("ssn"),
            ~col("digits").rlike("^(?:000|666|9|...00)|0000$"),
        )
        .when(kind == KINDS.index("iban"), passes_mod_97)
        .otherwise(False)
    )


def _features() -> Column:
    """Build small integer features describing a candidate's format and boundaries."""
    value = col("value")
    before = col("before")
    after = col("after")

    def count_chars(char_class: str) -> Column:
        return least(length(regexp_replace(value, f"[^{char_class}]+", "")), lit(48))

    features = [
        col("kind_index"),
        col("valid"),
        count_chars(r"\d"),
        count_chars(r"\p{Ll}"),
        count_chars(r"\p{Lu}"),
        count_chars(" "),
        count_chars("."),
        count_chars(":/"),
        count_chars("_-"),
        value.rlike(r"^0"),
        value.rlike(r"^\(\d{3}\)"),
        value.rlike(r"\D\d{4}$"),
        value.rlike(r"(\d)\1{7}"),
        value.rlike(r"^\(?(?:19|20)\d\d\D|^\d\d\D\d\d\D(?:19|20)\d\d$"),
        before.rlike(r"(?:\w|\d[ .:/-]|\d\) ?)\z") | after.rlike(r"^(?:\w|[ .:/-]\d)"),
    ]
    return array(*(feature.cast("int") for feature in features))


def _context_words() -> Column:
    """Return hashes of the word after a candidate, then of the preceding words, nearest first."""
    following = regexp_extract(lower("after"), r"^ ?(\p{L}*)", 1)
    preceding = reverse(regexp_extract_all(lower("before"), lit(r"\p{L}+"), 0))
    hashes = transform(
        F.slice(preceding, 1, CONTEXT_WORDS), lambda word: xxhash64(word)
    )
    return array_prepend(hashes, xxhash64(following, lit("after")))


def _with_word_scores(candidates: DataFrame, word_scores: dict[int, int]) -> DataFrame:
    """Append scores for the next word and nearest informative preceding word to ``features``."""
    hashes = from_json(lit(json.dumps(list(word_scores))), "array<bigint>")
    scores = from_json(
        lit(json.dumps([NEUTRAL_WORD_SCORE, *word_scores.values()])), "array<int>"
    )
    context_scores = transform(
        "words", lambda word: scores[array_position(hashes, word)]
    )
    informative = F.filter(
        "scored", lambda score, pos: (pos > 0) & (score != NEUTRAL_WORD_SCORE)
    )
    word_features = array(
        col("scored")[0], coalesce(get(informative, 0), lit(NEUTRAL_WORD_SCORE))
    )
    return candidates.withColumn("scored", context_scores).withColumn(
        "features", evaluate_once(concat("features", word_features))
    )


def _learn_word_scores(candidates: DataFrame) -> dict[int, int]:
    """Score each context word by how far it shifts the log odds from the format-only baseline.

    Takes one Newton step per word, down-weighting occurrences farther from the candidate.
    """
    baseline_prob = avg(col("label").cast("double")).over(
        Window.partitionBy("features")
    )
    weight = 1 / greatest("place", lit(1)) ** 2
    gradient = F.sum(weight * (col("label").cast("double") - col("chance")))
    hessian = F.sum(weight * col("chance") * (1 - col("chance"))) + 1
    score = least(
        greatest(F.round(2 * col("step")), lit(-NEUTRAL_WORD_SCORE)),
        lit(NEUTRAL_WORD_SCORE),
    )
    return dict(
        candidates.withColumn("chance", baseline_prob)
        .select("label", "chance", posexplode("words").alias("place", "word"))
        .groupBy("word")
        .agg(F.round(gradient / hessian, 6).alias("step"), count("*").alias("count"))
        .filter(F.abs("step") >= 0.6)
        .orderBy(desc("count"), "word")
        .select("word", (score + NEUTRAL_WORD_SCORE).cast("int"))
        .take(MAX_INFORMATIVE_WORDS)
    )


def generate_synthetic_examples(
    spark: SparkSession, n_examples: int = 12_000
) -> DataFrame:
    """Generate labelled sentences for ``fit_span_model`` with random formats, values and contexts.

    Many have two cues of any type, as in "your order, call"; the nearer cue determines the label.
    """

    def sample_element(options: Column, *salt: Column | str) -> Column:
        return options[pmod(xxhash64("id", *map(lit, salt)), size(options))]

    def sample_string(options: Sequence[str], *salt: Column | str) -> Column:
        return sample_element(split(lit("|".join(options)), r"\|"), *salt)

    templates = [
        struct(
            lit(template).alias("shape"),
            lit(kind).alias("kind"),
            lit(is_distinctive).alias("telling"),
        )
        for is_distinctive, formats_by_kind in (
            (True, DISTINCTIVE_FORMATS),
            (False, AMBIGUOUS_FORMATS | {None: NON_PII_FORMATS}),
        )
        for kind, formats in formats_by_kind.items()
        for template in formats
    ]
    alphabets = {
        "9": string.digits,
        "x": string.ascii_lowercase,
        "X": string.ascii_uppercase,
        "h": string.hexdigits[:16],
    }

    def fill_placeholder(symbol: Column, pos: Column) -> Column:
        cases = (
            when(symbol == k, sample_string(chars, "value", pos))
            for k, chars in alphabets.items()
        )
        return coalesce(*cases, symbol)

    value = array_join(transform(split("shape", ""), fill_placeholder), "")
    contexts = ["plain", "plain", "personal", "personal", "impersonal", "unit"]
    context = col("context")
    cue = (
        when(
            (context == "personal") & (col("kind") == "secret"),
            sample_string(SECRET_CUES, "cue"),
        )
        .when(context == "personal", sample_string(PERSONAL_CUES, "cue"))
        .when(context == "impersonal", sample_string(IMPERSONAL_CUES, "cue"))
        .otherwise(sample_string(["and then", "it said", "und dann", "voici"], "cue"))
    )
    distractor_cue = concat(
        sample_string(PERSONAL_CUES + SECRET_CUES + IMPERSONAL_CUES, "earlier"),
        sample_string([" ", ", ", " to ", " for the "], "between"),
    )
    has_two_cues = context.isin("personal", "impersonal") & (col("id") % 2 == 0)
    cue = when(has_two_cues, concat(distractor_cue, cue)).otherwise(cue)
    before = concat(
        cue, sample_string([" ", ": ", " is ", " no. ", ' = "', "\n"], "link")
    )
    after = when(
        context == "unit", concat(lit(" "), sample_string(UNITS, "unit"))
    ).otherwise(
        sample_string(["", ".", " and so on", '" there', ", thanks", "\nNext"], "end")
    )
    is_pii_by_format = col("telling") & (
        (context == "plain") | col("kind").isin(*UNAMBIGUOUS_KINDS)
    )
    is_pii = is_pii_by_format | (col("kind").isNotNull() & (context == "personal"))
    start = length("before")
    span = struct("kind", start.alias("start"), (start + length("shape")).alias("end"))
    return (
        spark.range(n_examples)
        .select("id", inline(array(sample_element(array(*templates), "shape"))))
        .withColumn("context", sample_string(contexts, "context"))
        .withColumn("before", before)
        .select(
            col("id").alias("doc_id"),
            concat("before", value, after).alias("text"),
            array_compact(array(when(is_pii, span))).alias("spans"),
        )
    )


def fit_span_model(
    examples: DataFrame,
    max_candidates: int = 100_000,
    n_trees: int = 24,
    max_depth: int = 5,
    false_negative_cost: float = 2.0,
) -> SpanModel:
    """Fit a model to documents labelled with PII ``spans`` (``kind``, ``start``, ``end``).

    At most ``max_candidates`` candidates are sampled and aggregated in Spark to counts per feature
    vector. Word scores and trees are trained on 75% of the documents. The rest are held out to
    calibrate the model and select the minimum-cost thresholds, where ``false_negative_cost`` is the
    cost of a false negative relative to a false positive.
    """
    examples = materialize(examples.select("doc_id", "text", "spans"))
    matches_labelled_span = exists(
        "spans",
        lambda span: (span["kind"] == lit(list(KINDS))[col("kind_index")])
        & (span["start"] == col("start"))
        & (span["end"] == col("end")),
    )
    sample = materialize(
        _find_candidates(examples)
        .join(examples.select(document_key().alias("key"), "spans"), "key")
        .select(
            xxhash64("key", "kind_index", "start", "end").alias("draw"),
            (pmod(xxhash64("key"), lit(4)) == 0).alias("held_back"),
            "kind_index",
            "features",
            "words",
            matches_labelled_span.eqNullSafe(True).alias("label"),
        )
        .orderBy("draw")
        .limit(max_candidates)
    )
    word_scores = _learn_word_scores(sample.filter(~col("held_back")))
    vector_counts = (
        _with_word_scores(sample, word_scores)
        .groupBy("held_back", "kind_index", "features", "label")
        .count()
        .collect()
    )
    if len({(row["held_back"], row["label"]) for row in vector_counts}) < 4:
        raise ValueError(
            "Too few examples: both personal and harmless candidates are needed."
        )
    is_holdout, kinds, features, labels, counts = map(
        np.array, zip(*sorted(vector_counts), strict=True)
    )

    trees, margins = [], np.zeros(len(labels))
    for _ in range(n_trees):
        probs = _sigmoid(margins)
        weights = counts * ~is_holdout
        gradients = weights * (labels - probs)
        hessians = weights * probs * (1 - probs)
        trees.append(_grow_tree(features, gradients, hessians, max_depth))
        margins += _predict_tree(trees[-1], features)

    kinds, margins, labels, counts = (
        a[is_holdout] for a in (kinds, margins, labels, counts)
    )
    slope, offset = _platt_scaling(margins, labels, counts)
    cutoffs = np.linspace(0.05, 0.95, 19)
    predictions = _sigmoid(slope * margins + offset) >= cutoffs[:, None]
    costs = counts * np.where(labels, false_negative_cost * ~predictions, predictions)
    thresholds = {}
    for index, kind in enumerate(KINDS):
        cost = costs[:, kinds == index].sum(axis=1)
        best_cutoffs = cutoffs[cost == cost.min()]
        thresholds[kind] = float(best_cutoffs[len(best_cutoffs) // 2])
    return SpanModel(trees, slope, offset, thresholds, word_scores)


def _grow_tree(
    features: np.ndarray, gradients: np.ndarray, hessians: np.ndarray, max_depth: int
) -> SplitNode | float:
    """Greedily fit a regression tree as one damped Newton step on the logistic loss."""
    learning_rate, l2, best_gain = 0.6, 1.0, 2.0
    total_gradient = gradients.sum()
    total_hessian = hessians.sum()
    best_split = None
    for feature, values in enumerate(features.T if max_depth else ()):
        left_gradient = np.bincount(values, gradients).cumsum()
        left_hessian = np.bincount(values, hessians).cumsum()
        gains = (
            left_gradient**2 / (left_hessian + l2)
            + (total_gradient - left_gradient) ** 2
            / (total_hessian - left_hessian + l2)
            - total_gradient**2 / (total_hessian + l2)
        )
        if gains.max() > best_gain:
            best_split = (feature, int(gains.argmax()))
            best_gain = gains.max()
    if best_split is None:
        return float(learning_rate * total_gradient / (total_hessian + l2))
    is_left = features[:, best_split[0]] <= best_split[1]
    branches = (
        _grow_tree(features[mask], gradients[mask], hessians[mask], max_depth - 1)
        for mask in (is_left, ~is_left)
    )
    return SplitNode(*best_split, *branches)


def _predict_tree(tree: SplitNode | float, features: np.ndarray) -> np.ndarray | float:
    if not isinstance(tree, SplitNode):
        return tree
    is_left = features[:, tree.feature] <= tree.limit
    return np.where(
        is_left, _predict_tree(tree.low, features), _predict_tree(tree.high, features)
    )


def _tree_to_column(tree: SplitNode | float) -> Column:
    if not isinstance(tree, SplitNode):
        return lit(tree)
    is_left = get("features", tree.feature) <= tree.limit
    return when(is_left, _tree_to_column(tree.low)).otherwise(
        _tree_to_column(tree.high)
    )


def _platt_scaling(
    margins: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> list[float]:
    """Fit the Platt scaling slope and offset, using label smoothing to keep them finite."""
    n_positive = counts[labels].sum()
    n_negative = counts[~labels].sum()
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(30):
        probs = _sigmoid(inputs @ coefficients)
        hessian = inputs.T * (counts * probs * (1 - probs)) @ inputs + 1e-3 * np.eye(2)
        coefficients += np.linalg.solve(
            hessian, inputs.T @ (counts * (targets - probs))
        )
    return coefficients.tolist()


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
