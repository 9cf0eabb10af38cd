"""Licenses named or quoted in texts, found by votes for where a template lies.

Everything here is DataFrame expressions; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Names of licenses, and the label that each stands for. They must occur word for word.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Other names, and the usual notices by which authors put a work under a license.
NOTICES = {
    "cc by 4.0": "cc-by",
    "cc by-sa 4.0": "cc-by-sa",
    "cc by-nc 4.0": "cc-by-nc",
    "creative commons attribution": "cc-by",
    "mozilla public license": "mpl",
    "bsd license": "bsd",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
    "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software": "mit",
    "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
    "with the License. You may obtain a copy of the License at": "apache",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
    "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any "
    "later version": "gpl",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met": "bsd",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0": "mpl",
}

GRAM_WORDS = 2
# Templates of more words may occur with changes: words put in or left out move the rest to another diagonal.
EXACT_WORDS = 8
# How far apart diagonals may lie that still count as one place, and the votes each of them needs.
NEAR_DIAGONALS, LEAST_VOTES = 4, 3
# The share of a longer template's word pairs that must be there, and how much longer than it a place may be.
LEAST_SHARE, LONGEST = 0.7, 1.25
# Templates up to so many word pairs are sent to every executor; more are joined by a shuffle.
BROADCAST_GRAMS = 100_000


def words_of(text: Column) -> Column:
    """Runs of letters, digits and characters beyond ASCII, in lower case.

    The signs between them give way to single spaces, where the text is then cut:
    several times faster than to match each word.
    """
    spaced = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ")
    return F.array_remove(F.split(spaced, " "), "")


def grams(rows: DataFrame) -> DataFrame:
    """A row for each place in `words` where GRAM_WORDS words begin, with their hash."""
    # An inner explode would add a filter on the number of words, and with it cut every text twice.
    places = rows.select("*", F.posexplode_outer("words").alias("at", "word"))
    hashed = F.xxhash64("word", *[F.get("words", F.col("at") + i) for i in range(1, GRAM_WORDS)])
    return places.where(F.col("at") <= F.size("words") - GRAM_WORDS).withColumn("gram", hashed).drop("words", "word")


def found_templates(docs: DataFrame, templates: DataFrame, count: int) -> DataFrame:
    """Places of templates (template, label, words) in `docs` (doc_id, text_hash, words):
    template, label, start, end and share, the part of its word pairs found there.

    Each shared word pair votes for the diagonal on which the template would lie.
    """
    pairs = grams(templates.withColumn("length", F.size("words"))).withColumnRenamed("at", "place")
    pairs = F.broadcast(pairs) if count <= BROADCAST_GRAMS else pairs
    where = ["doc_id", "text_hash", "template", "label", "length"]
    votes = (grams(docs).join(pairs, "gram").groupBy(*where, (F.col("at") - F.col("place")).alias("diagonal"))
             .agg(F.collect_set("place").alias("places")))
    exact = F.col("length") <= EXACT_WORDS
    wanted = F.when(exact, F.col("length") - GRAM_WORDS + 1).otherwise(LEAST_VOTES)
    line = Window.partitionBy(where).orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(line) > F.when(exact, 0).otherwise(NEAR_DIAGONALS)
    merged = (votes.where(F.size("places") >= wanted).withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int"))
              .withColumn("number", F.sum("apart").over(line))
              .groupBy(*where, "number").agg(
                  F.min(F.col("diagonal") + F.array_min("places")).alias("start"),
                  F.max(F.col("diagonal") + F.array_max("places") + GRAM_WORDS).alias("end"),
                  F.array_distinct(F.flatten(F.collect_list("places"))).alias("places")))
    share = F.size("places") / (F.col("length") - GRAM_WORDS + 1)
    return (merged.withColumn("share", share)
            .where((F.col("share") >= LEAST_SHARE) & (F.col("end") - F.col("start") <= F.col("length") * LONGEST))
            .select("doc_id", "text_hash", "template", "label", "start", "end", "share"))


def license_scan(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES) -> DataFrame:
    """One row per document: doc_id, n_words, and the spans of `phrases` and `notices` in it.

    A span has label, start and end (words, from 0, end exclusive) and share, the
    part of the template found; spans are in order of their start. Templates of
    up to EXACT_WORDS words occur whole, longer ones also with changes; they have
    two words at least. Null and empty texts have no words and no spans.
    Repeated rows each get a row, and so do rows that share an id. Other
    columns are ignored.
    """
    spark = docs.sparkSession
    texts = [*phrases.items(), *notices.items()]
    templates = (spark.createDataFrame([(i, label, text) for i, (text, label) in enumerate(texts)], "template int, label string, text string")
                 .select("template", "label", words_of(F.col("text")).alias("words")))
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), words_of(F.col("text")).alias("words"))
    span = F.struct("start", "end", "label", "share", "template")
    found = (found_templates(rows, templates, sum(len(t) for t, _ in texts))
             .groupBy("doc_id", "text_hash").agg(F.array_sort(F.collect_list(span)).alias("spans"))
             .withColumnsRenamed({"doc_id": "id", "text_hash": "hash"}))
    of = lambda test: F.transform(F.filter(F.coalesce("spans", F.array().cast(found.schema["spans"].dataType)), test),
                                  lambda s: F.struct(s["label"].alias("label"), s["start"].alias("start"), s["end"].alias("end"), s["share"].alias("share")))
    return (rows.select("doc_id", "text_hash", F.size("words").cast("long").alias("n_words"))
            .join(found, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash")), "left")
            .select("doc_id", "n_words", of(lambda s: s["template"] < len(phrases)).alias("phrases"),
                    of(lambda s: s["template"] >= len(phrases)).alias("notices")))
