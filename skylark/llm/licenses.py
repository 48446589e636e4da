"""License scans: find license phrases, and passages that hold most words of a license notice, however it is wrapped."""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skylark.functions.core import bind
from skylark.llm.storage import stored
from skylark.sources.tables import read_table

PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Notices by which works name their license, with the label each gives.
TEMPLATES = [
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
]
#: Share of a notice's distinct words that a line or run of words must hold.
CONTAINMENT = 0.9

WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _words(text: Column) -> Column:
    """The words of a text in lower case."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))


def _phrase_places(words: Column, phrase: list[str], label: str) -> Column:
    """Start and label of every place where the phrase's words stand in a row; texts without its last word are passed over."""
    *before, last = phrase
    n = len(before)
    ends = F.filter(F.transform(words, lambda w, i: F.when(w == last, i)), lambda i: i >= n)
    fits = lambda i: F.slice(words, i - n + 1, F.lit(n)) == F.array(*map(F.lit, before))
    places = F.transform(F.filter(ends, fits), lambda i: F.struct((i - n).cast("long").alias("start"), F.lit(label).alias("label")))
    return F.when(F.array_contains(words, last), places).otherwise(F.array().cast("array<struct<start: long, label: string>>"))


def _places(words: Column) -> Column:
    """Start (a word number from 0) and label of every phrase, sorted."""
    return F.array_sort(F.concat(*(_phrase_places(words, phrase.split(), label) for phrase, label in PHRASES.items())))


def scan_licenses(documents: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, containment: float = CONTAINMENT) -> DataFrame:
    """Find license phrases and notices in `documents` (doc_id, text); one row per document.

    Returns doc_id; n_words; places, the start and label of every phrase; and
    notices, the label of each notice of `templates` that a block of the text
    holds with the largest share of the notice's distinct words found in one
    block, at least `containment`. Blocks are the lines, and overlapping runs of
    words across lines such that the longest notice lies whole in one of them.
    A null or empty text has no words. Repeated rows are kept.

    Blocks are matched with notices by an exact set join. Words are ordered by
    how many blocks they are in, rarest first. A block that holds enough of a
    notice shares one of the first words of both, so the two meet on those
    alone; sizes and positions rule out most of the rest before they are compared.
    """
    spark = documents.sparkSession
    notices = spark.createDataFrame(templates, "label string, text string").select("label", F.array_distinct(_words(F.col("text"))).alias("words"), F.size(_words(F.col("text"))).alias("length")).collect()
    longest = max((n.length for n in notices if n.length), default=1)
    notices = [(label, words, ceil(containment * len(words))) for label, words, _ in notices if words]
    vocabulary = sorted({w for _, words, _ in notices for w in words})
    fewest = min((least for _, _, least in notices), default=1)
    known = F.array(*map(F.lit, vocabulary)).cast("array<string>")

    def held(parts: Column) -> Column:
        return F.filter(F.transform(parts, lambda part: F.array_intersect(known, part)), lambda w: F.size(w) >= fewest)

    def scanned(lines: Column) -> Column:
        def described(words: Column) -> Column:
            runs = F.transform(F.sequence(F.lit(1), F.greatest(F.size(words), F.lit(1)), F.lit(longest)), lambda at: F.slice(words, at, F.lit(2 * longest)))
            found = F.array_distinct(F.concat(held(lines), held(runs)))
            return F.struct(F.size(words).cast("long").alias("n_words"), _places(words).alias("places"), found.alias("blocks"))

        return bind(F.flatten(lines), described)

    lines = F.transform(F.split(F.coalesce("text", F.lit("")), "\n"), _words)
    rows = documents.select("doc_id", F.explode(F.array(bind(lines, scanned))).alias("found")).select("doc_id", "found.*")
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()), "license-blocks")

    blocks = rows.select("row", F.explode("blocks").alias("words"))
    counts = {r.word: r["count"] for r in blocks.select(F.explode("words").alias("word")).groupBy("word").count().collect()}
    order = sorted(vocabulary, key=lambda w: (counts.get(w, 0), w))
    prefixes = []
    for label, words, least in notices:
        words = sorted(words, key=order.index)
        prefixes += [(word, k, label, words, least) for k, word in enumerate(words[: len(words) - least + 1])]
    prefixes = spark.createDataFrame(prefixes, "word string, notice_at int, label string, notice array<string>, least int")
    ordered = F.array_intersect(F.array(*map(F.lit, order)).cast("array<string>"), "words")
    met = blocks.select("row", ordered.alias("words")).select("row", "words", F.posexplode("words").alias("at", "word")).join(F.broadcast(prefixes), "word")
    rest = F.least(F.size("words") - F.col("at"), F.size("notice") - F.col("notice_at"))
    met = met.where((F.size("words") >= F.col("least")) & (F.col("at") <= F.size("words") - F.col("least")) & (rest + F.least("at", "notice_at") >= F.col("least")))
    shared = F.size(F.array_intersect("words", "notice"))
    matches = met.where(shared >= F.col("least")).groupBy("row", "label").agg(F.max(shared / F.size("notice")).alias("share"))
    matches = matches.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("label", "share"))).alias("notices"))
    none = F.array().cast(matches.schema["notices"].dataType)
    return rows.join(matches, "row", "left").select("doc_id", "n_words", "places", F.coalesce("notices", none).alias("notices"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's license phrases, the labels of phrases and notices, and how surely it names a license."""
    found = scan_licenses(read_table(spark, folder, "documents"))
    labels = lambda *columns: F.array_join(F.array_sort(F.array_distinct(F.concat(*columns))), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places.start").alias("first_word"),
        F.array_max("places.start").alias("last_word"),
        labels("places.label").alias("base_labels"),
        labels("places.label", "notices.label").alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce(F.array_max("notices.share"), F.lit(0.0))).alias("score"),
    )
