"""License notices in documents, found by voting along diagonals.

Every three words in a row of a document are joined, by their hash, with the
same three words in the license notices.  A match at place p of the document and
place q of a notice is a vote for the diagonal p - q, so a copied notice gives
many votes for one diagonal.  Words left out or put in shift the rest of the
notice to a diagonal close by, so neighbouring diagonals are merged.  A notice
counts as found where enough of its word triples are matched in a span about as
long as itself.  Phrases count only word for word: all their triples on one
diagonal.

Null texts count as empty.  Every input row gives one output row, repeated rows
included.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet.llm.tables import let

GRAM = 3
MAX_SHIFT = 3
MIN_SHARE = 0.7
NOT_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Phrases that name a license, with the label they stand for.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: Customary license notices, by label.
NOTICES = {
    "mit": (
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
        "documentation files to deal in the software without restriction"
    ),
    "apache-2": (
        "licensed under the apache license version 2 0 you may not use this file except in compliance with the license"
    ),
    "gpl": "licensed under the gnu general public license version",
    "gpl-program": (
        "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
        "public license as published by the free software foundation"
    ),
    "bsd": (
        "redistribution and use in source and binary forms with or without modification are permitted provided that "
        "the following conditions are met"
    ),
    "cc-by": "this work is licensed under a creative commons attribution 4 0 international license",
    "cc-by-nc": "this work is licensed under a creative commons attribution noncommercial 4 0 international license",
    "mpl-2": "this source code form is subject to the terms of the mozilla public license v 2 0",
}


def _grams(words: Column) -> Column:
    starts = F.when(F.size(words) >= GRAM, F.sequence(F.lit(0), F.size(words) - GRAM))
    return F.transform(starts, lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(GRAM))))


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), NOT_WORDS), "")


def notice_grams(documents: DataFrame, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """Each word triple of the phrases and notices: hash, place, and what it belongs to."""
    rows = [(text, label, True) for text, label in phrases.items()] + [(text, label, False) for label, text in notices.items()]
    short = [text for text, *_ in rows if len(re.split(NOT_WORDS, text.strip())) < GRAM]
    if short:
        raise ValueError(f"a phrase or notice needs {GRAM} words: {short}")
    table = documents.sparkSession.createDataFrame(rows, "notice string, label string, exact boolean")
    grams = _grams(_words(F.col("notice")))
    return table.select("notice", "label", "exact", F.size(grams).alias("n_grams"), F.posexplode(grams).alias("place", "gram"))


def scan_licenses(documents: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES) -> DataFrame:
    """One row per document: phrase places, the labels of phrases and of all notices, and the best share matched."""
    text = F.coalesce("text", F.lit(""))
    found = lambda words: F.struct(F.size(words).cast("long").alias("n_words"), _grams(words).alias("grams"))
    measured = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", let(_words(text), found).alias("t"))
    placed = measured.select("row", "doc_id", F.col("t.n_words").alias("n_words"), F.posexplode_outer("t.grams").alias("at", "gram"))
    # The notices are a fixed list of texts, so their triples fit every task.
    joined = placed.join(F.broadcast(notice_grams(documents, phrases, notices)), "gram", "left")
    document, notice = ["row", "doc_id", "n_words"], ["notice", "label", "exact", "n_grams"]
    diagonals = joined.groupBy(*document, *notice, (F.col("at") - F.col("place")).alias("diagonal")).agg(
        F.count("place").alias("votes"), F.min("at").alias("first"), F.max("at").alias("last")
    )
    along = Window.partitionBy("row", "notice").orderBy("diagonal")
    apart = F.col("exact") | F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > MAX_SHIFT, F.lit(True))
    groups = diagonals.withColumn("apart", apart.cast("int")).withColumn("part", F.sum("apart").over(along))
    merged = groups.groupBy(*document, *notice, "part").agg(
        F.sum("votes").alias("votes"), F.min("first").alias("first"), F.max("last").alias("last"), F.min("diagonal").alias("start")
    )
    share = F.least(F.col("votes") / F.col("n_grams"), F.lit(1.0))
    fits = (share >= MIN_SHARE) & (F.col("last") - F.col("first") < 2 * F.col("n_grams"))
    is_base = F.col("exact") & (F.col("votes") == F.col("n_grams"))
    base, label = merged.select("*", share.alias("share"), is_base.alias("base"), (is_base | (~F.col("exact") & fits)).alias("hit")), F.col("label")
    joined_labels = lambda which: F.array_join(F.sort_array(F.collect_set(F.when(F.col(which), label))), ",")
    place = F.when(F.col("base"), F.col("start").cast("long"))
    return base.groupBy(*document).agg(
        F.count(place).alias("n_base"),
        F.min(place).alias("first_word"),
        F.max(place).alias("last_word"),
        joined_labels("base").alias("base_labels"),
        joined_labels("hit").alias("labels"),
        F.coalesce(F.max(F.when(F.col("base"), 1.0).when(~F.col("exact"), F.col("share"))), F.lit(0.0)).alias("score"),
    ).drop("row")
