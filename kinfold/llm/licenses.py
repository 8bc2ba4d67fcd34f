"""License notice detection by diagonal voting, using only native Spark expressions.

Each word trigram in a text is hashed and joined to the template trigrams on that hash.
Each hit votes for a diagonal: its offset between text and template. A verbatim notice puts all its votes on one
diagonal, while insertions and deletions shift later hits to neighbouring ones. Runs of hits near each peak are
therefore merged, then verified by chaining them in both text and template order. Only hits are shuffled.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    expr,
    flatten,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    regexp_count,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from kinfold.llm.corpus import (
    lower_ascii,
    read_documents,
    row_key,
    text_or_empty,
    words,
)

# Words in a notice consist of letters, digits and non-ASCII characters. Excluded characters are listed individually
# because Java's regex engine checks those with a table lookup, whereas it tests ranges sequentially.
NOTICE_WORD_PATTERN = "[^{}]+".format(
    "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
)
NGRAM_SIZE = 3
# Limit on the total word count of all templates, since they are broadcast.
MAX_TEMPLATE_WORDS = 1_000_000


@dataclass(frozen=True)
class LicenseTemplate:
    """The text of a license notice and its minimum match score. A `min_score` of 1 requires the exact phrase."""

    label: str
    text: str
    min_score: float = 0.8


KEY_PHRASES = (
    LicenseTemplate("mit", "under the mit license", 1.0),
    LicenseTemplate("apache-2", "apache license version 2", 1.0),
    LicenseTemplate("cc-by-nc", "cc by nc", 1.0),
)

# Standard opening sentences of widely used licenses and their notices.
_GNU_HEADER = (
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License as "
    "published by the Free Software Foundation, either version {} of the License"
)
NOTICES = (
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ),
    LicenseTemplate(
        "apache-2",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License",
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    LicenseTemplate(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    LicenseTemplate("gpl-2", _GNU_HEADER.format("General", 2)),
    LicenseTemplate("gpl-3", _GNU_HEADER.format("General", 3)),
    LicenseTemplate("lgpl-3", _GNU_HEADER.format("Lesser General", 3)),
    LicenseTemplate("agpl-3", _GNU_HEADER.format("Affero General", 3)),
    LicenseTemplate("gpl-2", "under the GNU General Public License, version 2", 0.88),
    LicenseTemplate("gpl-3", "under the GNU General Public License, version 3", 0.88),
    LicenseTemplate(
        "cc-by",
        "licensed under a Creative Commons Attribution 4.0 International License",
    ),
    LicenseTemplate(
        "cc-by-sa",
        "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    LicenseTemplate(
        "cc-by-nc",
        "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    LicenseTemplate("all-rights-reserved", "All rights reserved"),
)
TEMPLATES = (*KEY_PHRASES, *NOTICES)


def _explode_ngrams(texts: DataFrame, position_col: str) -> DataFrame:
    """Explode `text` into one row per word n-gram, with its start position, `gram` and `hash`."""
    ngram_count = greatest(size("words") - (NGRAM_SIZE - 1), lit(0))
    shifted = [
        F.slice("words", offset + 1, ngram_count) for offset in range(NGRAM_SIZE)
    ]
    tokenized = texts.withColumn(
        "words", words(lower_ascii(col("text")), NOTICE_WORD_PATTERN)
    ).drop("text")
    ngrams = tokenized.select(
        "*", posexplode(arrays_zip(*shifted)).alias(position_col, "gram")
    ).drop("words")
    return ngrams.withColumn("hash", xxhash64("gram"))


def _template_ngrams(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    lengths = [
        len(re.findall(NOTICE_WORD_PATTERN, template.text.lower()))
        for template in templates
    ]
    if min(lengths, default=0) < NGRAM_SIZE or sum(lengths) > MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"Give templates of at least {NGRAM_SIZE} words each and {MAX_TEMPLATE_WORDS} in all"
        )
    rows = [
        struct(
            *map(
                lit,
                (
                    template_id,
                    template.label,
                    float(template.min_score),
                    length,
                    template.text,
                ),
            )
        )
        for template_id, (template, length) in enumerate(zip(templates, lengths))
    ]
    table = spark.range(1, numPartitions=1).select(inline(array(*rows)))
    ngrams = _explode_ngrams(
        table.toDF("template", "label", "min_score", "length", "text"), "at"
    )
    return ngrams.withColumnRenamed("gram", "wording")


def _score_diagonals(
    docs: DataFrame, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    """Compute the `votes` and contiguous `runs` of matching words for each text, template and `diagonal`."""
    ngrams = _explode_ngrams(
        docs.select(row_key("text"), text_or_empty().alias("text")), "position"
    )
    hits = ngrams.join(
        broadcast(_template_ngrams(docs.sparkSession, templates)), "hash"
    ).filter("gram = wording")
    diagonals = hits.groupBy(
        "key",
        "template",
        "label",
        "min_score",
        "length",
        expr("position - at AS diagonal"),
    )
    starts_sql = "filter(places, (at, index) -> NOT get(places, index - 1) <=> at - 1)"
    ends_sql = "filter(places, (at, index) -> NOT get(places, index + 1) <=> at + 1)"
    run_sql = f"struct(diagonal + first AS start, diagonal + last + {NGRAM_SIZE} AS end, last + {NGRAM_SIZE} AS reached)"
    return diagonals.agg(sort_array(collect_set("at")).alias("places")).withColumns(
        {
            "votes": size("places"),
            "runs": expr(
                f"zip_with({starts_sql}, {ends_sql}, (first, last) -> {run_sql})"
            ),
        }
    )


def _merge_nearby_diagonals(diagonals: DataFrame, max_drift: int) -> DataFrame:
    """Keep full template matches and local vote maxima, merging nearby diagonals' runs into the partial matches."""
    window = (
        Window.partitionBy("key", "template")
        .orderBy("diagonal")
        .rangeBetween(-max_drift, max_drift)
    )
    rank = struct("votes", "diagonal")
    is_full = col("votes") == col("length") - (NGRAM_SIZE - 1)
    merged = sort_array(flatten(collect_list("runs").over(window)))
    peaks = diagonals.withColumns(
        {
            "peak": is_full | (rank == F.max(rank).over(window)),
            "runs": when(is_full, col("runs")).otherwise(merged),
        }
    )
    return peaks.filter("peak")


def _best_chain(runs: Column) -> Column:
    """Find the collinear chain of runs with the most `matched` words, along with its `start` and `end`."""

    def make_chain(matched: Column, start: Column, run: Column) -> Column:
        end_fields = run.end.alias("end"), run.reached.alias("reached")
        return struct(matched.alias("matched"), start.alias("start"), *end_fields)

    def add_run(chains: Column, run: Column) -> Column:
        def extend_chain(previous: Column) -> Column:
            gain = least(
                run.end - run.start,
                run.end - previous.end,
                run.reached - previous.reached,
            )
            return when(
                gain > 0, make_chain(previous.matched + gain, previous.start, run)
            )

        new_chain = make_chain(run.end - run.start, run.start, run)
        return array_append(
            chains, array_max(array_append(transform(chains, extend_chain), new_chain))
        )

    initial_chains = array().cast(
        "array<struct<matched: int, start: int, end: int, reached: int>>"
    )
    return array_max(aggregate(runs, initial_chains, add_run))


def _verify_matches(peaks: DataFrame, max_drift: int) -> DataFrame:
    """Score spans and filter by `min_score`. Where fuzzy matches overlap, keep only the highest-scoring ones."""
    spans = peaks.withColumn("chain", _best_chain(col("runs"))).selectExpr(
        "key",
        "label",
        "min_score",
        "chain.start",
        "chain.end",
        "chain.matched / greatest(length, chain.end - chain.start) AS score",
        "min_score >= 1 AS exact",
    )
    window = (
        Window.partitionBy("key").orderBy("start").rangeBetween(-max_drift, max_drift)
    )
    nearby_matches = collect_list(
        when(~col("exact"), struct("start", "end", "score"))
    ).over(window)
    overlap_sql = (
        "2 * (least(rival.end, end) - greatest(rival.start, start)) > end - start"
    )
    candidates = spans.filter("score >= min_score").withColumn("rivals", nearby_matches)
    return candidates.filter(
        f"exact OR NOT exists(rivals, rival -> rival.score > score AND {overlap_sql})"
    )


def find_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    max_drift: int = 6,
) -> DataFrame:
    """Return each row's `doc_id`, `n_words` and sorted `notices` (`start`, `end`, `label`, `score`, `exact`).

    Positions are 0-based word offsets, end exclusive. The score is the matched word count divided by the template
    or span length, whichever is greater. Up to `max_drift` words may be inserted or deleted on either side of a
    notice's longest verbatim part. Null, empty and very short texts have no notices. Duplicate rows are preserved.
    """
    spans = _verify_matches(
        _merge_nearby_diagonals(_score_diagonals(docs, templates), max_drift), max_drift
    )
    notice = struct("start", "end", "label", "score", "exact")
    notices = spans.groupBy("key").agg(sort_array(collect_set(notice)).alias("notices"))
    n_words = regexp_count(text_or_empty(), lit(NOTICE_WORD_PATTERN)).cast("long")
    joined = docs.select(row_key("text"), n_words.alias("n_words")).join(
        notices, "key", "left"
    )
    return joined.select(
        "key.doc_id", "n_words", coalesce("notices", array()).alias("notices")
    )


def _format_labels(notices_col: str) -> Column:
    return array_join(array_sort(array_distinct(col(f"{notices_col}.label"))), ",")


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's license labels, key phrase positions and best match score."""
    licenses = find_licenses(read_documents(spark, data_dir))
    return licenses.withColumn(
        "phrases", F.filter("notices", lambda notice: notice.exact)
    ).select(
        "doc_id",
        "n_words",
        size("phrases").cast("long").alias("n_base"),
        array_min("phrases.start").cast("long").alias("first_word"),
        array_max("phrases.start").cast("long").alias("last_word"),
        _format_labels("phrases").alias("base_labels"),
        _format_labels("notices").alias("labels"),
        coalesce(array_max("notices.score"), lit(0.0)).alias("score"),
    )
