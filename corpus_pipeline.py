"""Prepares a corpus for training: from raw documents to packed sequences, stage by stage.

Each stage takes what the one before it kept. ``run`` writes every stage's result to the shared
checkpoint folder and reads it back, so a lost executor costs no more than the stage it was in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm import decontaminate, language_id, line_dedup, near_duplicates, packing, tables


def _versions(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_version``, a hash of the text: with the doc_id it tells all different rows apart."""
    return docs.withColumn("_version", F.xxhash64("text"))


def _without(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """``docs`` without the texts in ``gone`` (doc_id, version)."""
    gone = tables.saved(gone.select(F.col("doc_id").alias("_gone_id"), F.col("version").alias("_gone_version")).distinct())
    same = F.col("doc_id").eqNullSafe(F.col("_gone_id")) & (F.col("_version") == F.col("_gone_version"))
    return _versions(docs).join(gone, same, "left_anti").drop("_version")


def keep_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents in some language; those without text or without a letter go. Where no document is
    labelled, no language can be told from another, and all texts with a letter stay. Repeated rows are
    judged alike."""
    filters = language_id.learn(docs)
    if not filters.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    # Numbered names keep a document's own columns apart from those that the prediction adds.
    names = {c: f"_{i}" for i, c in enumerate(docs.columns) if c != "text"}
    found = language_id.predict(docs.withColumnsRenamed(names), filters, carry=[names.get(c, c) for c in docs.columns])
    return found.where(F.col("lang_pred") != language_id.UNDETERMINED).select(
        *(F.col(names.get(c, c)).alias(c) for c in docs.columns))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, without the long lines that many of them repeat. Null texts stay null."""
    names = {c: f"_{i}" for i, c in enumerate(docs.columns) if c not in ("doc_id", "text")}
    plain = docs.withColumnsRenamed(names)
    kept = line_dedup.kept_lines(plain, line_dedup.repeated_lines(plain))
    text = F.when(F.col("text").isNotNull(), F.col("kept"))
    new = {"text": text, "n_chars": F.char_length(text).cast("long")}
    return kept.select(*(new.get(c, F.col(names.get(c, c))).alias(c) for c in docs.columns))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of every class of near-duplicates the document with the smallest doc_id, those without one last.
    Equal rows and texts without a doc_id are duplicates like all others; null and empty texts form one class."""
    classes = tables.saved(near_duplicates.near_duplicates(docs))
    kept = _versions(_without(docs, classes.where("not stands_for_class")))
    # Rows with one doc_id and text stand for their class together. They are few, and one of them stays.
    often = tables.saved(classes.where("stands_for_class").groupBy("doc_id", "version").count().where("count > 1"))
    twice = often.select(F.col("doc_id").alias("_often_id"), F.col("version").alias("_often_version"))
    same = F.col("doc_id").eqNullSafe(F.col("_often_id")) & (F.col("_version") == F.col("_often_version"))
    one = kept.join(twice, same, "left_semi").dropDuplicates(["doc_id", "_version"])
    return kept.join(twice, same, "left_anti").unionByName(one).drop("_version")


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no benchmark item. Null and empty texts hold none; repeated rows are judged alike."""
    return _without(docs, decontaminate.find_items(docs, tables.read(spark, root, "benchmark")))


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Every document's pieces and their places in training sequences. A null or empty text is one piece of
    just the end mark; repeated rows are packed one by one."""
    return packing.pack_documents(docs)


STAGES = [
    ("language", keep_languages),
    ("repeated lines", drop_repeated_lines),
    ("near-duplicates", keep_one_of_each),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    docs = tables.read(spark, root, "documents")
    for _, stage in STAGES:
        docs = tables.saved(stage(spark, docs, root))
    return docs
