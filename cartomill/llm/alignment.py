"""Token alignment between two tokenizations of the same text, for cross-tokenizer distillation.

Each tokenization is an incidence matrix with a row per token and a column per byte. The product
of the first with the transpose of the second has an entry for each pair of tokens that *overlap*,
whose value is the number of shared bytes. Overlapping tokens that *end* at the same byte mark a
*group* boundary. The product of the two token-group incidence matrices links all tokens in a group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    lit,
    monotonically_increasing_id,
    sha2,
    shiftleft,
    shiftright,
    size,
    struct,
    when,
    zeroifnull,
    zip_with,
)

from cartomill.execution import materialize, materialize_with_count
from cartomill.llm.corpus import slice_by_size, broadcast_or_salted_join
from cartomill.llm.sparse import CsrMatrix, CooMatrix, multiply, multiply_in_bands
from cartomill.llm.vocabularies import TokenizerFile, Vocabulary, lexicon_of
from cartomill.session import ship_package

TOKENIZERS = ("byte_bpe_50k.json", "piece_bpe_32k.model")

# Tokenize in large batches, since words repeat across texts, and align in smaller ones.
TOKENIZE_BATCH_BYTES = 3 << 20
ALIGN_BATCH_BYTES = 1 << 18


def alignment_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Align each document and score its end-aligned token pairs by corpus frequency."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    digest = when(col("n_groups") > 0, sha2("groups", 256)).otherwise("")
    summaries = align_tokens(docs, links="end").select(
        "doc_id",
        size("a_ids").cast("long").alias("n_a"),
        size("b_ids").cast("long").alias("n_b"),
        "n_groups",
        size("link_a").cast("long").alias("n_links"),
        digest.alias("groups_sha256"),
        pack_token_id_pairs().alias("pairs"),
    )
    return score_links(summaries).select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def align_tokens(
    docs: DataFrame,
    tokenizers: tuple[str, str] = TOKENIZERS,
    links: Literal["overlap", "end"] = "overlap",
) -> DataFrame:
    """Tokenize each full text, prefixed with a space, with both tokenizers and align the tokens.

    Returns ``doc_id``, ``a_ids``, ``b_ids``, ``n_groups``, the ``groups`` as a string of ids like
    ``1,2|3;4|5,6``, and for each link the token positions ``link_a`` and ``link_b`` and the overlap
    size ``link_bytes``. ``links="end"`` keeps only links whose tokens end at the same byte.

    ``tokenizers`` are two files on the submitting machine, or names in ``$TOKENIZER_DIR``. Special
    token strings are treated as plain text. A text yields no tokens if it is null or empty, or if
    either tokenizer cannot round-trip it byte for byte. Duplicate rows and null ids are aligned
    normally, other columns are ignored regardless of name, and empty input produces empty output.
    """
    if links not in ("overlap", "end"):
        raise ValueError(f"links must be 'overlap' or 'end', not {links!r}")

    def build_batches(doc_ids: pa.Array, alignment: Alignment) -> Iterator[dict]:
        a, b, n_bytes = alignment.overlaps if links == "overlap" else alignment.ends
        offsets = np.searchsorted(a, alignment.a_bounds)

        def split_by_doc(values: np.ndarray) -> pa.ListArray:
            return pa.ListArray.from_arrays(offsets, values.astype(np.int32))

        yield {
            "doc_id": doc_ids,
            "a_ids": alignment.a_ids,
            "b_ids": alignment.b_ids,
            "n_groups": np.diff(
                np.searchsorted(alignment.ends.rows, alignment.a_bounds)
            ),
            "groups": alignment.group_texts(),
            "link_a": split_by_doc(
                a - np.repeat(alignment.a_bounds[:-1], np.diff(offsets))
            ),
            "link_b": split_by_doc(
                b - np.repeat(alignment.b_bounds[:-1], np.diff(offsets))
            ),
            "link_bytes": split_by_doc(n_bytes),
        }

    schema = (
        "doc_id long, a_ids array<int>, b_ids array<int>, n_groups long, groups string, "
        "link_a array<int>, link_b array<int>, link_bytes array<int>"
    )
    return _map_alignments(docs, tokenizers, build_batches, schema)


def explode_group_links(
    docs: DataFrame, tokenizers: tuple[str, str] = TOKENIZERS
) -> DataFrame:
    """Return one row of ``doc_id, link_a, link_b, a_id, b_id`` per token pair within each group.

    Most groups span at most a word, but a long run of one letter can form a single group, so links
    are streamed as rows instead of being held in memory for a whole text. Edge cases are handled
    as in ``align_tokens``.
    """

    def build_batches(doc_ids: pa.Array, alignment: Alignment) -> Iterator[dict]:
        for a, b, _ in alignment.shared_groups():
            doc_indices = np.searchsorted(alignment.a_bounds, a, side="right") - 1
            yield {
                "doc_id": doc_ids.take(doc_indices),
                "link_a": (a - alignment.a_bounds[doc_indices]).astype(np.int32),
                "link_b": (b - alignment.b_bounds[doc_indices]).astype(np.int32),
                "a_id": alignment.a_ids.values.take(a),
                "b_id": alignment.b_ids.values.take(b),
            }

    schema = "doc_id long, link_a int, link_b int, a_id int, b_id int"
    return _map_alignments(docs, tokenizers, build_batches, schema)


def pack_token_id_pairs() -> Column:
    """Pack each link's two token ids into one long, with the first id in the high 32 bits."""

    def pack_pair(a: Column, b: Column) -> Column:
        return shiftleft(col("a_ids")[a].cast("long"), 32) + col("b_ids")[b]

    return zip_with("link_a", "link_b", pack_pair)


def count_links(df: DataFrame) -> DataFrame:
    """Return the ``count`` of each ``pair`` of ``a_id`` and ``b_id`` across all ``pairs`` arrays.

    ``is_best`` flags the most frequent pairs for each ``b_id``, including ties.
    """
    max_count = F.max("count").over(Window.partitionBy("b_id"))
    return (
        df.select(explode("pairs").alias("pair"))
        .groupBy("pair")
        .count()
        .withColumn("a_id", shiftright("pair", 32).cast("int"))
        .withColumn("b_id", col("pair").bitwiseAND(2**32 - 1).cast("int"))
        .withColumn("is_best", col("count") == max_count)
    )


def score_links(df: DataFrame) -> DataFrame:
    """Replace ``pairs`` with the number of ``is_best`` pairs and the sum of corpus pair counts.

    The input is materialized to avoid tokenizing texts twice. Rows without pairs get 0 for
    ``n_best`` and ``count_sum``. Duplicate rows each contribute to the counts.
    """
    payload = struct(*(name for name in df.columns if name != "pairs")).alias("others")
    indexed = materialize(
        df.select(monotonically_increasing_id().alias("row"), payload, "pairs")
    )
    counts, n_pairs = materialize_with_count(
        count_links(indexed).select("pair", "count", "is_best")
    )
    links = indexed.select("row", explode("pairs").alias("pair"))
    scores = (
        broadcast_or_salted_join(links, counts, n_pairs, ["pair"], "row")
        .groupBy("row")
        .agg(count_if("is_best").alias("n_best"), F.sum("count").alias("count_sum"))
    )
    # Spark's size estimates ignore rows added by explode, so the scores must not be broadcast.
    return indexed.join(scores.hint("merge"), "row", "left").select(
        "others.*", *(zeroifnull(name).alias(name) for name in ("n_best", "count_sum"))
    )


class Alignment:
    """Token alignment over a batch of concatenated texts. No token or link spans two texts."""

    def __init__(self, token_ids: list[pa.ListArray], vocabularies: list[Vocabulary]):
        # Copy the sliced arrays so that their offsets start at 0.
        self.a_ids, self.b_ids = (pa.concat_arrays([ids]) for ids in token_ids)
        a_vocab, b_vocab = vocabularies
        self.a_bounds, self.b_bounds = (
            self.a_ids.offsets.to_numpy(),
            self.b_ids.offsets.to_numpy(),
        )
        self._n_ids = max(len(a_vocab.token_sizes), len(b_vocab.token_sizes))

        a_bytes = CsrMatrix.of_runs(a_vocab.token_sizes[self.a_ids.values.to_numpy()])
        b_bytes = CsrMatrix.of_runs(b_vocab.token_sizes[self.b_ids.values.to_numpy()])
        self.overlaps = links = multiply(a_bytes, b_bytes.transposed())
        a_ends = a_bytes.starts[1:]
        b_ends = b_bytes.starts[1:]
        end_aligned = np.flatnonzero(a_ends[links.rows] == b_ends[links.columns])
        self.ends = CooMatrix(*(values[end_aligned] for values in links))
        self._a_per_group = np.diff(self.ends.rows, prepend=-1)
        self._b_per_group = np.diff(self.ends.columns, prepend=-1)

    def shared_groups(self) -> Iterator[CooMatrix]:
        """Return the links between tokens in the same group, in chunks of bounded size."""
        a_in_groups = CsrMatrix.of_runs(self._a_per_group).transposed()
        return multiply_in_bands(a_in_groups, CsrMatrix.of_runs(self._b_per_group))

    def group_texts(self) -> pa.StringArray:
        """Serialize each text's groups as token ids delimited by ``_SEPARATORS``."""
        a = self.a_ids.values.to_numpy() * len(_SEPARATORS)
        b = self.b_ids.values.to_numpy() * len(_SEPARATORS)
        a[self.ends.rows] += _SEPARATORS.index("|")
        b[self.ends.columns] += _SEPARATORS.index(";")
        last_tokens = self.b_bounds[1:][np.diff(self.b_bounds) > 0] - 1
        b[last_tokens] += _SEPARATORS.index("") - _SEPARATORS.index(";")

        run_lengths = np.column_stack([self._a_per_group, self._b_per_group]).ravel()
        is_a = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
        label_indices = np.empty(len(is_a), np.int32)
        label_indices[is_a], label_indices[~is_a] = a, b
        labels = _build_token_labels(self._n_ids).take(label_indices)
        return pc.binary_join(
            pa.ListArray.from_arrays(self.a_bounds + self.b_bounds, labels), ""
        )


# Delimiter after a token id: within a side, between sides, between groups and at the end of a text.
_SEPARATORS = (",", "|", ";", "")


@lru_cache(maxsize=1)
def _build_token_labels(n_ids: int) -> pa.StringArray:
    return pa.array(
        [f"{token_id}{sep}" for token_id in range(n_ids) for sep in _SEPARATORS]
    )


def _map_alignments(
    docs: DataFrame,
    tokenizers: tuple[str, str],
    build_batches: Callable[[pa.Array, Alignment], Iterator[dict]],
    schema: str,
) -> DataFrame:
    ship_package(docs.sparkSession)
    files = docs.sparkSession.sparkContext.broadcast(
        tuple(map(TokenizerFile.read, tokenizers))
    )

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = lexicon_of(files.value)
        for batch in batches:
            sizes = pc.binary_length(batch["utf8"]).to_numpy()
            for chunk in slice_by_size(sizes, TOKENIZE_BATCH_BYTES):
                token_ids = lexicon.encode(batch["utf8"][chunk])
                pa.default_memory_pool().release_unused()
                for subchunk in slice_by_size(sizes[chunk], ALIGN_BATCH_BYTES):
                    alignment = Alignment(
                        [ids[subchunk] for ids in token_ids], lexicon.vocabularies
                    )
                    yield from map(
                        pa.record_batch,
                        build_batches(batch["doc_id"][chunk][subchunk], alignment),
                    )

    utf8 = coalesce("text", lit("")).cast("binary").alias("utf8")
    return docs.select(col("doc_id").cast("long"), utf8).mapInArrow(
        align_partition, schema
    )
