"""Finding licence notices by diagonal voting of word pairs.

Every pair of neighbouring words of every text is joined to the places of the same pair in the
templates. Matches of one alignment share the difference of their places, their diagonal: counting
by diagonal separates real alignments from chance pairs. Short phrases must fill a diagonal; longer
notices may lose or gain words, so neighbouring diagonals are merged before their span is verified.
Where notices of several licences fit the same words, the best covered one counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.quality import bound

#: Phrases that must stand word for word.
PHRASES = (("cc-by", "cc by"), ("gpl", "general public license"), ("reserved", "all rights reserved"))
#: Notices that may differ in a few words.
NOTICES = (
    ("apache", "licensed under the apache license version 2 0"),
    ("apache", "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation"),
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("public-domain", "this is free and unencumbered software released into the public domain"),
)
#: The conditions of the Creative Commons licences, as short and as long names give them.
CREATIVE_COMMONS = (
    ("by", "attribution"), ("by sa", "attribution sharealike"), ("by nd", "attribution noderivatives"), ("by nc", "attribution noncommercial"),
    ("by nc sa", "attribution noncommercial sharealike"), ("by nc nd", "attribution noncommercial noderivatives"),
)
NOTICES += tuple((f"cc-{short.replace(' ', '-')}", f"licensed under cc {short} 4 0") for short, _ in CREATIVE_COMMONS)
NOTICES += tuple(
    (f"cc-{short.replace(' ', '-')}", f"this work is licensed under a creative commons {long} 4 0 international license") for short, long in CREATIVE_COMMONS
)
#: Diagonals at most this far apart belong to one alignment with words added or left out.
DRIFT = 3
MIN_COVERAGE = 0.75


def license_words(text: Column) -> Column:
    """Lower-case runs of letters, digits and characters beyond ASCII; none for null."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), lambda w: w != "")


def _templates(spark: SparkSession, phrases, notices) -> DataFrame:
    """One row for each word pair of each template: a table whose size the given templates fix."""
    rows = [
        (n, label, exact, len(text.split()) - 1, place, *pair)
        for n, (label, text, exact) in enumerate([(*p, True) for p in phrases] + [(*p, False) for p in notices])
        for place, pair in enumerate(zip(text.split(), text.split()[1:], strict=False))
    ]
    table = spark.createDataFrame(rows, "template int, label string, exact boolean, pairs int, place int, one string, two string")
    return table.withColumn("pair", F.xxhash64("one", "two")).drop("one", "two")


def license_scan(docs: DataFrame, phrases=PHRASES, notices=NOTICES) -> DataFrame:
    """Licence labels of every row of ``docs (doc_id, text)``.

    Columns: ``doc_id``, ``n_words``, ``n_base`` (places of ``phrases``), ``first_word`` and
    ``last_word`` (smallest and largest start of these), ``base_labels``, ``labels`` (both distinct,
    sorted, comma-joined) and ``score``, the best coverage of any template. A null or empty text has
    no words, empty labels and score 0. Rows that repeat a document give one result each.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("_text"))
    pairs = bound(license_words(F.col("text")), lambda words: F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1))))
    found = docs.select("doc_id", "_text", F.posexplode(pairs).alias("at", "pair"))
    votes = found.join(F.broadcast(_templates(docs.sparkSession, phrases, notices)), "pair")
    key = ["doc_id", "_text", "template"]
    # The sets hold a template's pairs at most, so a diagonal's row is bounded however long the text.
    diagonals = votes.groupBy(*key, (F.col("at") - F.col("place")).alias("diagonal")).agg(
        F.first("label").alias("label"), F.first("exact").alias("exact"), F.first("pairs").alias("pairs"),
        F.collect_set("place").alias("places"), F.min("at").alias("start"), F.max("at").alias("stop"),
    ).filter(~F.col("exact") | (F.size("places") == F.col("pairs")))
    order = Window.partitionBy(*key).orderBy("diagonal")
    fresh = F.col("exact") | F.coalesce(F.col("diagonal") - F.lag("diagonal").over(order) > DRIFT, F.lit(True))
    merged = diagonals.withColumn("fresh", fresh.cast("int")).withColumn("run", F.sum("fresh").over(order))
    spans = merged.groupBy(*key, "run").agg(
        F.first("label").alias("label"), F.first("exact").alias("exact"), F.first("pairs").alias("pairs"),
        F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("covered"), F.min("start").alias("start"), F.max("stop").alias("stop"),
        F.count("*").alias("diagonals"),
    )
    spans = spans.withColumn("coverage", F.col("covered") / F.col("pairs")).filter(
        (F.col("coverage") >= MIN_COVERAGE) & (F.col("stop") - F.col("start") < F.col("pairs") + DRIFT * F.col("diagonals"))
    )
    # Notices whose spans overlap form one group, in which the best covered one stays, of equals the longest.
    document = Window.partitionBy("doc_id", "_text", "exact").orderBy("start", "stop", "template")
    reached = F.max("stop").over(document.rowsBetween(Window.unboundedPreceding, -1))
    spans = spans.withColumn("apart", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int")).withColumn("group", F.sum("apart").over(document))
    rank = F.struct("coverage", "pairs")
    best = F.max(rank).over(Window.partitionBy("doc_id", "_text", "exact", "group"))
    spans = spans.withColumn("best", best).filter(F.col("exact") | (rank == F.col("best")))
    base = F.when(F.col("exact"), F.col("start"))
    labels = spans.groupBy("doc_id", "_text").agg(
        F.count(base).alias("n_base"), F.min(base).cast("long").alias("first_word"), F.max(base).cast("long").alias("last_word"),
        F.array_join(F.sort_array(F.collect_set(F.when(F.col("exact"), F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.collect_set("label")), ",").alias("labels"), F.max("coverage").alias("score"),
    ).select(F.col("doc_id").alias("_doc"), F.col("_text").alias("_hash"), *(c for c in ("n_base", "first_word", "last_word", "base_labels", "labels", "score")))
    counted = docs.select("doc_id", "_text", F.size(license_words(F.col("text"))).cast("long").alias("n_words"))
    joined = counted.join(labels, F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("_text") == F.col("_hash")), "left")
    return joined.select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
