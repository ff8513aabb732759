"""Detect license names and notices by diagonal voting, using only DataFrame operations.

Each rolling word n-gram of a document is hashed and joined to the template n-grams. Each match
votes for a diagonal: its document position minus its template position. An exact quotation puts
all its votes on one diagonal, while inserted or deleted words shift later votes to nearby
diagonals. Neighbouring diagonals are merged into a span, which is reported if it covers enough of
the template.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_if,
    explode,
    flatten,
    greatest,
    lag,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_extract_all,
    replace,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from cartomill.llm.corpus import document_key

# Matches runs of digits, letters and non-ASCII characters.
LICENSE_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


class LicenseTemplate(NamedTuple):
    """License text to match, at least ``gram_words`` words long. Defaults to an exact match."""

    label: str
    wording: str
    gram_words: int = 2
    max_drift: int = 0
    min_similarity: float = 1.0


BASE_NAME_TEMPLATES = (
    LicenseTemplate("gpl", "GNU General Public License"),
    LicenseTemplate("apache", "Apache License"),
    LicenseTemplate("cc-by", "CC BY"),
    LicenseTemplate("mit", "MIT License"),
)

EXTRA_NAME_TEMPLATES = (
    LicenseTemplate("agpl", "GNU Affero General Public License"),
    LicenseTemplate("lgpl", "GNU Lesser General Public License"),
    LicenseTemplate("mpl", "Mozilla Public License"),
    LicenseTemplate("bsd", "BSD License"),
    LicenseTemplate("odbl", "Open Database License"),
    LicenseTemplate("cc-by", "Creative Commons Attribution"),
    LicenseTemplate("cc-by-nc", "CC BY-NC"),
    LicenseTemplate("cc-by-nd", "CC BY-ND"),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate("all-rights-reserved", "All rights reserved"),
)

# The opening words of the standard notices of public licenses.
NOTICE_TEXTS = {
    "apache": "Licensed under the Apache License, Version 2.0 (the License); you may not use this "
    "file except in compliance with the License. You may obtain a copy of the License at",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met",
    "gpl": "This program is free software: you can redistribute it and/or modify it under the "
    "terms of the GNU General Public License as published by the Free Software Foundation",
    "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with "
    "or without fee is hereby granted, provided that the above copyright notice and this "
    "permission notice appear in all copies",
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
    "software and associated documentation files (the Software), to deal in the Software without "
    "restriction, including without limitation the rights to use, copy, modify, merge, publish, "
    "distribute, sublicense, and/or sell copies of the Software",
    "mpl": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. "
    "If a copy of the MPL was not distributed with this file, You can obtain one at",
    "unlicense": "This is free and unencumbered software released into the public domain. Anyone "
    "is free to copy, modify, publish, use, compile, sell, or distribute this software",
}
NOTICE_TEMPLATES = tuple(
    LicenseTemplate(label, wording, gram_words=4, max_drift=8, min_similarity=0.6)
    for label, wording in NOTICE_TEXTS.items()
)

TEMPLATES = (*BASE_NAME_TEMPLATES, *EXTRA_NAME_TEMPLATES, *NOTICE_TEMPLATES)


def license_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's base license name positions, matched labels and highest similarity."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    is_base = col("template") < len(BASE_NAME_TEMPLATES)
    match_stats = (
        find_licenses(docs)
        .groupBy("key")
        .agg(
            count_if(is_base).alias("n_base"),
            F.min(when(is_base, col("start"))).alias("first_word"),
            F.max(when(is_base, col("start"))).alias("last_word"),
            collect_set(when(is_base, col("label"))).alias("base_labels"),
            collect_set("label").alias("labels"),
            F.max("similarity").alias("score"),
        )
    )
    n_words = zeroifnull(regexp_count("text", lit(LICENSE_WORD_PATTERN)))
    return (
        docs.select(document_key().alias("key"), n_words.alias("n_words"))
        .join(match_stats, "key", "left")
        .select(
            "key.doc_id",
            col("n_words").cast("long"),
            coalesce("n_base", lit(0)).alias("n_base"),
            "first_word",
            "last_word",
            concat_ws(",", sort_array("base_labels")).alias("base_labels"),
            concat_ws(",", sort_array("labels")).alias("labels"),
            coalesce("score", lit(0.0)).alias("score"),
        )
    )


def find_licenses(
    docs: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES
) -> DataFrame:
    """Return one row per template match in each document. Matches may overlap.

    The columns are ``key``, ``doc_id``, ``template`` (its index), ``label``, ``start`` and ``end``
    (zero-based word offsets, end exclusive), and ``similarity``: the number of matched template
    words divided by the template length or the span length, whichever is greater. Texts are never
    truncated. Null and empty texts have no matches. Rows are deduplicated on ``doc_id`` (including
    null) and ``text``. Other columns are ignored regardless of name. Empty input returns no rows.
    """
    ngram_sizes = sorted({template.gram_words for template in templates})
    template_structs = [
        struct(
            *(lit(value).alias(field) for field, value in template._asdict().items())
        )
        for template in templates
    ]
    template_lookup = (
        docs.sparkSession.range(1, numPartitions=1)
        .select(posexplode(array(*template_structs)).alias("template", "fields"))
        .select("template", "fields.*")
        .withColumn("words", _tokenize("wording"))
        .withColumn("template_words", F.size("words"))
    )
    template_ngrams = (
        _explode_ngrams(
            template_lookup.select("template", "gram_words", "words"), ngram_sizes
        )
        .filter(col("gram_size") == col("gram_words"))
        .select(
            "gram_hash",
            "template",
            "gram_words",
            col("position").alias("template_position"),
            F.slice("following", 1, col("gram_words")).alias("template_gram"),
        )
    )

    tokenized_docs = docs.select(
        document_key().alias("key"), _tokenize("text").alias("words")
    )
    ngram_matches = (
        _explode_ngrams(tokenized_docs, ngram_sizes)
        .join(broadcast(template_ngrams), "gram_hash")
        .filter(F.slice("following", 1, col("gram_words")) == col("template_gram"))
    )
    diagonals = ngram_matches.groupBy(
        "key",
        "template",
        (col("position") - col("template_position")).alias("diagonal"),
    ).agg(
        F.min("position").alias("start"),
        F.max(col("position") + col("gram_words")).alias("end"),
        collect_set("template_position").alias("hits"),
    )

    diagonal_window = Window.partitionBy("key", "template").orderBy("diagonal")
    drift = col("diagonal") - lag("diagonal").over(diagonal_window)
    covered_words = flatten(
        transform("hits", lambda start: sequence(start, start + col("gram_words") - 1))
    )
    spans = (
        diagonals.join(broadcast(template_lookup.drop("words", "wording")), "template")
        .withColumn("opens_span", when(drift <= col("max_drift"), 0).otherwise(1))
        .withColumn("span", F.sum("opens_span").over(diagonal_window))
        .groupBy("key", "template", "span", "label", "template_words", "min_similarity")
        .agg(
            F.min("start").cast("long").alias("start"),
            F.max("end").cast("long").alias("end"),
            F.size(array_distinct(flatten(collect_set(covered_words)))).alias(
                "n_covered"
            ),
        )
    )
    max_length = greatest("template_words", col("end") - col("start"))
    return (
        spans.withColumn("similarity", col("n_covered") / max_length)
        .filter(col("similarity") >= col("min_similarity"))
        .select("key", "key.doc_id", "template", "label", "start", "end", "similarity")
    )


def _tokenize(column: str) -> Column:
    # The Kelvin sign is the only non-ASCII character that lowercases to ASCII.
    text = replace(coalesce(column, lit("")), lit("\N{KELVIN SIGN}"), lit("\ufffd"))
    return regexp_extract_all(lower(text), lit(LICENSE_WORD_PATTERN), 0)


def _explode_ngrams(df: DataFrame, ngram_sizes: list[int]) -> DataFrame:
    """Explode ``words`` into one row per ``position`` and ``gram_size``.

    Each row has a ``gram_hash`` and, to rule out hash collisions, the words starting at that
    position in ``following``.
    """
    other_cols = [name for name in df.columns if name != "words"]
    aliases = [f"plus_{offset}" for offset in range(ngram_sizes[-1])]
    shifted = [
        F.slice("words", i + 1, F.size("words")).alias(a) for i, a in enumerate(aliases)
    ]
    window_words = [col("window")[alias] for alias in aliases]
    ngram_hash = coalesce(
        *(
            when(
                (col("gram_size") == size) & window_words[size - 1].isNotNull(),
                xxhash64(*window_words[:size]),
            )
            for size in ngram_sizes
        )
    )
    return (
        df.select(
            *other_cols, posexplode(arrays_zip(*shifted)).alias("position", "window")
        )
        .withColumn("gram_size", explode(lit(ngram_sizes)))
        .withColumns({"gram_hash": ngram_hash, "following": array(*window_words)})
        .drop("window")
    )
