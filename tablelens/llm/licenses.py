"""Licence texts in documents, by an exact set-similarity join in DataFrame operations.

A text is cut into overlapping blocks of words, and a template matches a block if at least the given share of the
template's words stands in it. The join finds all such pairs without comparing every block with every template:

* words are ordered by how many documents hold them, the rarest first;
* a match must share one of the template's first ``size - needed + 1`` words (prefix filter), and the block must hold
  enough template words before (length filter) and after (positional filter) the shared one;
* a pair is taken at its first shared word only, so it comes up once.

Templates of the kind ``phrase`` must also stand word by word; each place is counted once, in the block where it starts.
The templates are a short fixed list, so they are sent to all tasks; texts are not shuffled.

Words are runs of a-z, 0-9 and all letters beyond ASCII, after A-Z are lower-cased. NULL is an empty text without
words or labels. Every input row gives a row, repeated ones too.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BLOCK, STEP = 64, 32


class Template(NamedTuple):
    """A licence's name, words that tell it, the share of them that must be found, and whether they stand in order."""

    label: str
    text: str
    share: float = 0.8
    phrase: bool = False


#: Names of licences and the first lines of their notices. No template may be longer than ``BLOCK - STEP`` words.
TEMPLATES = (
    Template("mit", "mit license", 1.0, True),
    Template("apache", "apache license", 1.0, True),
    Template("gpl", "general public license", 1.0, True),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    Template("apache", "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    Template("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    Template("mpl", "this source code form is subject to the terms of the mozilla public license"),
    Template("cc-by-nc", "licensed under cc by nc", 1.0),
    Template("cc-by-sa", "licensed under cc by sa", 1.0),
)


def words_of(text: Column) -> Column:
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.regexp_extract_all(F.translate(F.coalesce(text, F.lit("")), upper, upper.lower()), F.lit(WORD), F.lit(0))


def literal(values: Sequence) -> Column:
    return F.array(*map(F.lit, values))


def scan(docs: DataFrame, templates: Sequence[Template] = TEMPLATES) -> DataFrame:
    """One row for each document: ``doc_id``, ``n_words``, ``phrases`` (label and first word of every phrase found, in
    no order), ``labels`` (all licences found) and ``score`` (largest share of a template's words, 0 without a match)."""
    texts = docs.select("doc_id", words_of(F.col("text")).alias("words"))
    vocabulary = sorted({w for t in templates for w in t.text.split()})
    held = texts.select(F.explode(F.array_intersect("words", literal(vocabulary))).alias("word")).groupBy("word").count()
    frequency = dict(held.collect())  # a row for each word of the templates at most
    order = sorted(vocabulary, key=lambda w: (frequency.get(w, 0), w))
    rank = {w: i + 1 for i, w in enumerate(order)}

    index, least_needed = [], min(math.ceil(t.share * len(set(t.text.split()))) for t in templates)
    for t in templates:
        ranks = sorted({rank[w] for w in t.text.split()})
        needed = math.ceil(t.share * len(ranks))
        index += [(r, i, t.label, t.text.split() if t.phrase else None, ranks, needed) for i, r in enumerate(ranks[: len(ranks) - needed + 1])]
    index_rows = F.broadcast(docs.sparkSession.createDataFrame(
        index, "rank int, place int, label string, phrase array<string>, ranks array<int>, needed int"))

    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size("words") - 1) / STEP).cast("int")), lambda b: F.struct(
        (b * STEP).alias("start"), F.slice("words", b * STEP + 1, F.lit(BLOCK)).alias("words")))
    first = literal(sorted({order[row[0] - 1] for row in index}))
    rows = texts.withColumn("row", F.monotonically_increasing_id()).select(
        "doc_id", "row", F.size("words").alias("n_words"), F.explode_outer(F.when(F.arrays_overlap("words", first), blocks)).alias("block"))
    known = F.array_sort(F.transform(F.array_intersect("block.words", literal(order)), lambda w: F.array_position(literal(order), w).cast("int")))
    rows = rows.withColumn("known", known)
    rows = rows.select("*", F.posexplode_outer(F.slice("known", F.lit(1), F.greatest(F.lit(0), F.size("known") - least_needed + 1))).alias("at", "shared"))

    common = F.array_intersect("known", "ranks")
    match = ((F.col("shared") == F.col("rank")) & (F.size("known") >= F.col("needed"))
             & (1 + F.least(F.size("ranks") - F.col("place") - 1, F.size("known") - F.col("at") - 1) >= F.col("needed"))
             & (F.array_min(common) == F.col("rank")) & (F.size(common) >= F.col("needed")))
    found = rows.join(index_rows, match, "left")
    starts = F.filter(F.sequence(F.lit(0), F.lit(STEP - 1)), lambda p: F.slice("block.words", p + 1, F.size("phrase")) == F.col("phrase"))
    found = found.withColumn("places", F.when(F.col("phrase").isNotNull(), F.transform(starts, lambda p: F.struct(
        F.col("label"), (p + F.col("block.start")).cast("long").alias("first_word")))))
    counts = F.col("label").isNotNull() & (F.col("phrase").isNull() | (F.size("places") > 0))
    return found.groupBy("row", "doc_id").agg(
        F.first("n_words").cast("long").alias("n_words"), F.flatten(F.collect_list("places")).alias("phrases"),
        F.array_sort(F.collect_set(F.when(counts, F.col("label")))).alias("labels"),
        F.coalesce(F.max(F.when(counts, F.size(common) / F.size("ranks"))), F.lit(0.0)).alias("score")).drop("row")
