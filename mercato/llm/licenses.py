"""Finds licence notices in documents by an exact set-similarity join, natively in Spark.

A template is a phrase, whose words must follow each other, or a notice, of whose different words a text
block must hold a given share. The templates' words are ordered by how often the corpus uses them, the
rarest first. A block that holds ``least`` of a notice's ``n`` words holds at least one of the first
``n - least + 1``, so only these few words are joined with the texts (prefix filter). A word found at
place ``i`` of a notice leaves ``n - i`` words to share, and a block shares no more words than it has
(positional and length filter). What is left is compared word by word, so nothing is missed or guessed.

All of it is DataFrame operations. Texts are read in overlapping stretches of bounded length, so a very
long text costs as much per word as a short one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm import tables

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Words of a text that are handled at once.
STRETCH = 256

#: Phrases that count wherever they stand.
PHRASES = [("cc-by", "cc by"), ("gpl", "general public license"), ("reserved", "all rights reserved")]
#: Usual wordings of licence notices. Of a short one every word must be near, of a long one most.
NOTICES = [
    ("apache", "Licensed under the Apache License, Version 2.0", 1.0),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met", 0.8),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License", 0.8),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0", 1.0),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
            "Public License as published by the Free Software Foundation", 0.8),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted", 0.8),
    ("mit", "Released under the MIT License", 1.0),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files", 0.8),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License", 0.8),
]


def words_of(text: Column) -> Column:
    """The words of a text: runs of digits, letters and characters beyond ASCII, A-Z as a-z. Null and
    empty texts have none."""
    text = F.coalesce(text, F.lit(""))
    # lower() is much faster, and the same where every character is one byte.
    lowered = F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, UPPER.lower()))
    return F.array_remove(F.split(lowered, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def usual_templates(spark: SparkSession) -> DataFrame:
    """Label, wording, share of its words needed, and whether it is a phrase, of the templates above."""
    rows = [(label, text, 1.0, True) for label, text in PHRASES] + [(*n, False) for n in NOTICES]
    names = ("label", "text", "share", "phrase")
    return spark.range(1).select(F.inline(F.array(*(
        F.struct(*(F.lit(value).alias(name) for name, value in zip(names, row))) for row in rows))))


def _prefixes(docs: DataFrame, templates: DataFrame) -> DataFrame:
    """One row for each word that a template is looked up by, with the template and the word's place."""
    known = templates.where("label is not null and text is not null").select(
        "label", "phrase", "share", words_of(F.col("text")).alias("wording")).distinct()
    known = known.withColumn("template", F.xxhash64("label", "phrase", "wording")).where(F.size("wording") > 0)
    each = known.select("template", F.explode(F.array_distinct("wording")).alias("word"))
    vocabulary = tables.saved(each.select("word").distinct())
    counts = (docs.select(F.explode(words_of(F.col("text"))).alias("word")).join(vocabulary, "word")
              .groupBy("word").agg(F.count("*").alias("n")))
    ordered = each.join(counts, "word", "left").groupBy("template").agg(F.transform(F.array_sort(F.collect_list(
        F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word"))), lambda x: x["word"]).alias("ordered"))
    least = F.greatest(F.ceil(F.size("ordered") * F.col("share") - 1e-9), F.lit(1)).cast("int")
    return tables.saved(
        known.join(ordered, "template").withColumn("least", least)
        .select("*", F.posexplode(F.slice("ordered", F.lit(1), F.size("ordered") - F.col("least") + 1)).alias("place", "word"))
        .withColumn("offset", (F.array_position("wording", F.col("word")) - 1).cast("int")))


def find_templates(docs: DataFrame, templates: DataFrame) -> DataFrame:
    """Where the texts of ``docs`` (doc_id, text) hold ``templates`` (label, text, share, phrase).

    Returns doc_id, version (a hash of the text), label, phrase, ``first`` (the word at which the block
    starts, from 0) and ``held``, the share of the template's different words in it. A phrase has one row
    for each place. A notice is looked for in blocks twice as long as itself that overlap by half, so
    wherever it stands, one block holds it whole. Repeated rows count once; null texts hold nothing.
    """
    prefixes = _prefixes(docs, templates)
    reach = 2 * (prefixes.agg(F.max(F.size("wording"))).first()[0] or 1)

    texts = docs.select("doc_id", F.xxhash64("text").alias("version"), words_of(F.col("text")).alias("words"))
    from_ = lambda at: F.greatest(at - reach, F.lit(0))
    stretches = texts.where(F.size("words") > 0).select("doc_id", "version", F.inline(F.transform(
        F.sequence(F.lit(0), F.size("words") - 1, F.lit(STRETCH)), lambda at: F.struct(
            at.alias("own"), from_(at).alias("begin"), F.slice("words", from_(at) + 1, STRETCH + 2 * reach).alias("words")))))
    met = (stretches.select("*", F.posexplode("words").alias("at", "word"))
           .where(F.expr(f"begin + at >= own and begin + at < own + {STRETCH}")).join(prefixes, "word"))

    size = F.size("wording")
    grid = F.floor((F.col("begin") + F.col("at")) / size).cast("int") * size
    first = F.when(F.col("phrase"), F.array(F.col("begin") + F.col("at") - F.col("offset"))).otherwise(F.array(grid - size, grid))
    length = F.when(F.col("phrase"), size).otherwise(2 * size)
    blocks = (met.withColumn("first", F.explode(first)).where(F.col("first") >= 0)
              .withColumn("block", F.slice("words", F.col("first") - F.col("begin") + 1, length))
              .where(F.least(F.size("ordered") - F.col("place"), F.size("block")) >= F.col("least")))
    shared = F.size(F.array_intersect("ordered", "block"))
    return (blocks.withColumn("shared", shared)
            .where((F.col("shared") >= F.col("least")) & (~F.col("phrase") | (F.col("block") == F.col("wording"))))
            .select("doc_id", "version", "label", "phrase", "first", (F.col("shared") / F.size("ordered")).alias("held")).distinct())


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Every document's number of words, the places of licence phrases in it, and the labels of all
    phrases and notices that it holds. The score is the largest share of a template found."""
    docs = tables.read(spark, root, "documents").select("doc_id", "text")
    labels = lambda which: F.array_join(F.array_sort(F.collect_set(which)), ",")
    phrase = lambda value: F.when(F.col("phrase"), F.col(value))
    found = find_templates(docs, usual_templates(spark)).groupBy("doc_id", "version").agg(
        F.count(phrase("first")).alias("n_base"), F.min(phrase("first")).cast("long").alias("first_word"),
        F.max(phrase("first")).cast("long").alias("last_word"), labels(phrase("label")).alias("base_labels"),
        labels(F.col("label")).alias("labels"), F.max("held").alias("score")).withColumnsRenamed(
        {"doc_id": "found_id", "version": "found_version"})
    sizes = docs.select("doc_id", F.xxhash64("text").alias("version"), F.size(words_of(F.col("text"))).cast("long").alias("n_words"))
    same = F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("version") == F.col("found_version"))
    return sizes.join(found, same, "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).alias("n_base"), "first_word", "last_word",
        *(F.coalesce(c, F.lit("")).alias(c) for c in ("base_labels", "labels")), F.coalesce("score", F.lit(0.0)).alias("score"))
