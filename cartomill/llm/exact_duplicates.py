"""Exact deduplication by deterministic block id assignment, using only DataFrame operations.

Texts are split into fixed-size blocks, which are sorted to give equal blocks the same integer id
(column ``name``). Adjacent ids are paired and the pairs get ids in the same way, level by level,
until each text has a single id. Hashes are used only for partitioning; ids come from comparing the
values themselves, so two different texts can never collide.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    greatest,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    sha2,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
)

from cartomill.execution import (
    broadcast_if_small,
    materialize,
    materialize_with_metrics,
)
from cartomill.llm.corpus import (
    WHITESPACE_PATTERN,
    document_key,
    filter_documents,
    salted_join,
)

BLOCK_CHARS = 2048

DUPLICATE_GROUPS_SQL = r"""
WITH normalised AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER best_first AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size,
       row_number() OVER best_first = 1 AS kept, sha256(content) AS text_sha256
FROM normalised
WINDOW best_first AS (PARTITION BY content ORDER BY n_chars DESC, doc_id)
"""


def copy_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the canonical document id, duplicate group size and text digest for each document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return find_duplicate_groups(docs, with_digest=True).drop("key")


def drop_exact_duplicates(docs: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Keep only the canonical document of each group found by ``find_duplicate_groups``."""
    return filter_documents(docs, find_duplicate_groups(docs, block_chars), col("kept"))


def find_duplicate_groups(
    docs: DataFrame, block_chars: int = BLOCK_CHARS, with_digest: bool = False
) -> DataFrame:
    """Group documents whose texts are identical after removing all whitespace.

    Returns ``key``, ``doc_id``, ``keep_id``, ``group_size`` and ``kept`` for every document. The
    longest original text in a group is canonical; ties go to the smallest ``doc_id``, nulls last.
    Null, empty and blank texts form one group. Rows with the same ``doc_id`` and ``text`` count as
    one document. Each doubling of text length adds only one level. ``with_digest`` adds
    ``text_sha256``, the digest of the text without whitespace, which is not used for grouping.
    Other columns are ignored regardless of name, and empty input produces empty output.
    """
    texts = docs.select(
        document_key().alias("key"),
        coalesce(length("text"), lit(0)).alias("n_chars"),
        _remove_whitespace().alias("content"),
    )
    extra_cols = {"text_sha256": sha2("content", 256)} if with_digest else {}
    owner = struct("key", "n_chars", *extra_cols).alias("owner")
    content_ids = assign_content_ids(
        texts.withColumns(extra_cols).select(owner, "content"), block_chars
    )
    docs_with_ids = materialize(content_ids.select("owner.*", "level", "name"))

    sort_key = struct(-col("n_chars"), col("key.doc_id").isNull(), col("key"))
    groups = docs_with_ids.groupBy("level", "name").agg(
        F.min(sort_key)["key"].alias("keeper"), count("*").alias("group_size")
    )
    return salted_join(
        docs_with_ids, groups, ["level", "name"], spread_by="key"
    ).select(
        "key",
        "key.doc_id",
        col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (col("key") == col("keeper")).alias("kept"),
        *extra_cols,
    )


def assign_content_ids(texts: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Assign each ``owner`` a (``level``, ``name``) id that uniquely identifies its ``content``."""
    n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block_pattern = lit(f"(?s).{{1,{block_chars}}}")
    blocks = (
        texts.select(
            "owner", regexp_extract_all("content", block_pattern, 0).alias("blocks")
        )
        .withColumn("n_items", greatest(size("blocks"), lit(1)))
        .select(
            "owner", "n_items", posexplode_outer("blocks").alias("position", "value")
        )
        .fillna({"position": 0, "value": ""})
    )

    # With n partitions, a block outside the 2n most frequent fills at most half a partition.
    hot_keys = (
        blocks.groupBy(xxhash64("value").alias("route"))
        .agg(count("*").alias("n_copies"))
        .filter(col("n_copies") > 1)
        .orderBy(desc("n_copies"), "route")
        .limit(2 * n_partitions)
    )
    items = blocks.join(broadcast(hot_keys), xxhash64("value") == col("route"), "left")
    items = items.select(*blocks.columns, col("route").isNotNull().alias("hot"))

    level_results = []
    while True:
        ranked, max_items = _assign_ids_by_rank(items, n_partitions)
        level = lit(len(level_results)).alias("level")
        level_results.append(
            ranked.filter(col("n_items") == 1).select("owner", level, "name")
        )
        if max_items <= 1:
            return reduce(DataFrame.unionByName, level_results).distinct()
        items = _adjacent_pairs(ranked.filter(col("n_items") > 1))


def _assign_ids_by_rank(items: DataFrame, n_salts: int) -> tuple[DataFrame, int]:
    """Assign each ``value`` its lowest rank as an id; also return the maximum ``n_items``.

    Hot values are salted across tasks. The first row for each salt retains the value in
    ``witness``, and a second, small sort of these representative rows reconciles their ids.
    """
    salt = when(col("hot"), pmod(xxhash64("owner", "position"), lit(n_salts)))
    representative = when(col("hot") & (col("rank") == col("name")), col("value"))
    ranked, metrics = materialize_with_metrics(
        items.withColumn("salt", salt.otherwise(0))
        .repartition("value", "salt")
        .sortWithinPartitions("value", "salt")
        .withColumn("rank", monotonically_increasing_id())
        .withColumn("name", F.min("rank").over(Window.partitionBy("value", "salt")))
        .select(
            "owner",
            "n_items",
            "position",
            "hot",
            "name",
            representative.alias("witness"),
        ),
        most_items=F.max("n_items"),
        n_witnesses=count("witness"),
    )
    if metrics["n_witnesses"]:
        id_mapping = ranked.filter(col("witness").isNotNull()).select(
            "name", F.min("name").over(Window.partitionBy("witness")).alias("agreed")
        )
        ranked = ranked.join(
            broadcast_if_small(id_mapping, metrics["n_witnesses"]), "name", "left"
        )
        ranked = ranked.withColumn("name", coalesce("agreed", "name"))
    return ranked.drop("witness", "agreed"), metrics["most_items"] or 0


def _adjacent_pairs(ranked: DataFrame) -> DataFrame:
    """Pair adjacent ids to form the next level. A pair can only be hot if both elements are."""
    is_left = col("position") % 2 == 0
    return ranked.groupBy(
        "owner",
        shiftright(col("n_items") + 1, 1).alias("n_items"),
        shiftright("position", 1).alias("position"),
    ).agg(
        struct(
            F.max(when(is_left, col("name"))).alias("left"),
            F.max(when(~is_left, col("name"))).alias("right"),
        ).alias("value"),
        bool_and("hot").alias("hot"),
    )


def _remove_whitespace() -> Column:
    return regexp_replace(coalesce("text", lit("")), WHITESPACE_PATTERN, "")
