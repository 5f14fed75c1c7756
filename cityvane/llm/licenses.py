"""Detect license notices by diagonal voting, using only built-in DataFrame functions.

Each document's n-grams of ``gram_words`` words are joined to the template n-grams by hash. Each match votes for a
diagonal: its document position minus its template position. A verbatim notice puts all its votes on one diagonal.
Inserted or deleted words shift later votes to nearby diagonals, which are merged into a band. Each band's span is
then verified against the actual words.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_max,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    flatten,
    floor,
    greatest,
    ifnull,
    inline,
    isnotnull,
    isnull,
    lag,
    least,
    lit,
    max_by,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from cityvane.functions.columns import evaluate_once
from cityvane.operators.joins import BROADCAST_LIMIT
from cityvane.session import materialize

# A word is a sequence of ASCII letters, digits and non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class Template(NamedTuple):
    """A license notice and the fraction of its words that must match in order. 1 requires a verbatim match."""

    label: str
    text: str
    min_similarity: float = 1.0


# Short phrases used to cite the three most common licenses.
BASE_PHRASES = (
    Template("mit", "under the mit license"),
    Template("apache-2", "apache license version 2"),
    Template("cc-by-nc", "cc by nc"),
)

# Additional license names and standard notice text.
NOTICES = (
    Template("all-rights-reserved", "all rights reserved"),
    Template("agpl", "gnu affero general public license"),
    Template("cc-by", "cc by 4.0"),
    Template("cc-by", "creative commons attribution 4.0"),
    Template("cc-by-nc", "creative commons attribution noncommercial"),
    Template("cc-by-nd", "cc by nd"),
    Template("cc-by-sa", "cc by sa"),
    Template("cc-by-sa", "creative commons attribution sharealike"),
    Template("cc0", "cc0 1.0 universal"),
    Template("gpl-2", "gnu general public license version 2"),
    Template("gpl-3", "gnu general public license version 3"),
    Template("lgpl", "gnu lesser general public license"),
    Template("mit", "spdx license identifier mit"),
    Template("apache-2", "spdx license identifier apache 2.0"),
    Template(
        "apache-2",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License.",
        0.7,
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
        0.7,
    ),
    Template(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
        0.7,
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
        0.7,
    ),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
        0.7,
    ),
    Template(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        0.7,
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
        0.8,
    ),
)


def create_template_table(
    spark: SparkSession, templates: Sequence[Template]
) -> DataFrame:
    """Convert ``templates`` to the DataFrame that `scan_licenses` expects."""
    rows = [
        struct(*(lit(value).alias(name) for name, value in row._asdict().items()))
        for row in templates
    ]
    template_array = array(*rows).cast(
        "array<struct<label: string, text: string, min_similarity: double>>"
    )
    return spark.range(1, numPartitions=1).select(inline(template_array))


def _explode_ngrams(df: DataFrame, gram_words: int, *keys: Column | str) -> DataFrame:
    """Explode ``text`` into word n-grams, with ``place`` (position), ``gram``, ``hash`` and the text's ``length``.

    Every text, even an empty one, ends with a sentinel row that has ``is_end`` set and a null hash.
    """
    lowercased = translate(
        ifnull(col("text").cast("string"), lit("")), _UPPER, _UPPER.lower()
    )
    tokenized = df.select(
        *keys,
        evaluate_once(regexp_extract_all(lowercased, lit(_WORD_PATTERN), 0)).alias(
            "words"
        ),
    )
    num_ngrams = greatest(size("words") - gram_words + 1, lit(0))
    shifted = [
        array_append(F.slice("words", i + 1, num_ngrams), "").alias(f"word{i}")
        for i in range(gram_words)
    ]
    words_df = tokenized.withColumn("length", size("words"))
    ngrams = words_df.select(
        *words_df.drop("words").columns,
        posexplode(arrays_zip(*shifted)).alias("place", "gram"),
    )
    is_end = col("place") > col("length") - gram_words
    return ngrams.withColumns(
        {"is_end": is_end, "hash": when(~is_end, xxhash64("gram"))}
    )


def _verify_votes(votes: Column, gram_words: int) -> Column:
    """Greedily chain the votes that advance in both the document and the template, skipping hash collisions.

    Returns the covered span, from ``start`` to the exclusive ``end``, and the number of matched words.
    """

    def extend_span(span: Column, vote: Column) -> Column:
        advance = least(
            vote.place + gram_words - span.end,
            vote.template_place + gram_words - span.template_end,
        )
        extended_span = struct(
            least(span.start, vote.place).alias("start"),
            (vote.place + gram_words).alias("end"),
            (vote.template_place + gram_words).alias("template_end"),
            (span.matched + least(advance, lit(gram_words))).alias("matched"),
        )
        return when(vote.same_words & (advance > 0), extended_span).otherwise(span)

    zeros = [lit(0).alias(name) for name in ("end", "template_end", "matched")]
    return aggregate(
        sort_array(votes),
        struct(lit(None).cast("int").alias("start"), *zeros),
        extend_span,
    )


def _compute_votes(doc_ngrams: DataFrame, template_ngrams: DataFrame) -> DataFrame:
    """Return a ``vote`` per n-gram match with a ``template``, plus each text's sentinel row, in a single scan."""
    same_words = (col("gram") == col("template_gram")).alias("same_words")
    joined = doc_ngrams.join(template_ngrams, "hash", "left").where(
        col("is_end") | isnotnull("template")
    )
    diagonal = col("place") - col("template_place")
    vote = struct("place", "template_place", same_words)
    return joined.select(
        "key", "length", "template", diagonal.alias("diagonal"), vote.alias("vote")
    )


def _match_notices(votes: DataFrame, gram_words: int) -> DataFrame:
    """Return the verified ``matches`` per document ``key``, omitting documents with none."""
    diagonals = votes.groupBy("key", "template", "diagonal").agg(
        collect_set("vote").alias("votes")
    )

    template = col("template")
    window = Window.partitionBy("key", "template").orderBy("diagonal")
    max_gap = floor(template["length"] * (1 - template.min_similarity))
    is_band_start = coalesce(
        col("diagonal") - lag("diagonal").over(window) > max_gap, lit(True)
    )
    with_band_ids = diagonals.repartition("key").withColumn(
        "band", count_if(is_band_start).over(window)
    )
    bands = with_band_ids.groupBy("key", "template", "band").agg(
        flatten(collect_list("votes")).alias("votes"),
        max_by("votes", struct(size("votes"), -col("diagonal"))).alias("winning"),
    )

    def score_votes(column_name: str) -> Column:
        def score_span(span: Column) -> Column:
            similarity = span.matched / greatest(
                template["length"], span.end - span.start
            )
            return struct(
                similarity.alias("similarity"),
                span.start.alias("start"),
                span.end.alias("end"),
            )

        return transform(
            array(_verify_votes(col(column_name), gram_words)), score_span
        )[0]

    # Spurious nearby votes can misalign a band, so also score its top-voted diagonal on its own.
    candidates = bands.where(
        size("votes") * gram_words >= template["length"] * template.min_similarity
    )
    spans = candidates.select(
        "key",
        "template",
        inline(array(greatest(score_votes("votes"), score_votes("winning")))),
    )
    match = struct(
        col("start").cast("long").alias("start"),
        col("end").cast("long").alias("end"),
        template.label.alias("label"),
        template.id.alias("template_id"),
        "similarity",
    )
    accepted = spans.where(col("similarity") >= template.min_similarity)
    return accepted.groupBy("key").agg(sort_array(collect_list(match)).alias("matches"))


def template_id(text: Column) -> Column:
    """Return the hash that identifies a template in match results."""
    return xxhash64(text)


def scan_licenses(
    docs: DataFrame, templates: DataFrame | None = None, gram_words: int = 3
) -> DataFrame:
    """Scan documents for license notices.

    Returns ``doc_id``, ``n_words``, the sorted ``labels`` found, the best similarity as ``score``, and all ``matches``.

    ``templates`` has the columns of `Template` and defaults to `BASE_PHRASES` and `NOTICES`. Templates shorter than
    ``gram_words`` words never match. ASCII case and punctuation are ignored. Each match has zero-based word offsets
    ``start`` and ``end`` (exclusive), a ``label``, a `template_id` and a ``similarity``: the number of words matched
    in order, divided by the length of the template or the span, whichever is longer.

    Every input row gets a result, including duplicates and rows with a null id. Null or empty text has no words, no
    matches and a score of 0. Long text is not truncated. Other columns are ignored, and empty input returns an empty
    DataFrame.
    """
    if templates is None:
        templates = create_template_table(docs.sparkSession, BASE_PHRASES + NOTICES)
    template_ngrams = _explode_ngrams(
        templates,
        gram_words,
        template_id(col("text")).alias("id"),
        "label",
        "min_similarity",
    ).select(
        "hash",
        struct("id", "label", "length", "min_similarity").alias("template"),
        col("place").alias("template_place"),
        col("gram").alias("template_gram"),
    )
    if template_ngrams.count() <= BROADCAST_LIMIT:
        template_ngrams = broadcast(template_ngrams)

    key = struct("doc_id", xxhash64("text").alias("content")).alias("key")
    votes = materialize(
        _compute_votes(
            _explode_ngrams(docs.select(key, "text"), gram_words, "key"),
            template_ngrams,
        )
    )
    notices = _match_notices(votes.where(isnotnull("template")), gram_words)
    matches = coalesce("matches", array())
    return (
        votes.where(isnull("template"))
        .join(notices, "key", "left")
        .select(
            "key.doc_id",
            col("length").cast("long").alias("n_words"),
            sort_array(array_distinct(matches.label)).alias("labels"),
            coalesce(array_max(matches.similarity), lit(0.0)).alias("score"),
            matches.alias("matches"),
        )
    )
