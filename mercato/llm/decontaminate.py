"""Finds benchmark items inside documents by MinHash containment, natively in Spark.

An item's sketch is its smallest shingle hashes. A document that contains the share ``t`` of the
item's ``q`` shingles lacks at most ``(1 - t) * q`` of them, so it holds at least one of any
``(1 - t) * q + 1``. Items are partitioned by size, and each partition's sketches are just that long:
no match can be missed, however long the document is. Each candidate is then verified by counting
the item's shingles in the document exactly.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.llm import tables

SHINGLE = 5


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def shingles(text: Column, length: int = SHINGLE) -> Column:
    """Hashes of a text's runs of ``length`` words, in order.

    Words are runs of letters and digits in lower case. Texts of fewer words have none; null stays
    null.
    """
    hashed = F.transform(_words(text), lambda w: F.xxhash64(w))

    def runs(h: Column) -> Column:
        starts = F.slice(h, F.lit(1), F.greatest(F.size(h) - (length - 1), F.lit(0)))
        return F.transform(starts, lambda x, at: F.xxhash64(x, *(F.get(h, at + i) for i in range(1, length))))

    # As a lambda's argument the word hashes are computed once, not once for every run.
    return F.get(F.transform(F.array(hashed), runs), 0)


def find_items(docs: DataFrame, items: DataFrame, containment: float = 0.8) -> DataFrame:
    """Which documents (doc_id, text) hold at least ``containment`` of an item's (item_id, text)
    shingles: one row per doc_id, item_id and version (a hash of the text) with the share found.

    An item of fewer than five words is one run of all its words. Items without a word or an id and null
    texts are never reported; repeated rows count once; texts that share an id, or have none, are judged
    one by one.
    """
    lengths = items.where("item_id is not null").select(
        F.least(F.size(_words(F.col("text"))), F.lit(SHINGLE)).alias("length"), "item_id", "text").where("length > 0")
    item_rows = reduce(DataFrame.union, [
        lengths.where(F.col("length") == n).select("item_id", "length", F.array_distinct(shingles(F.col("text"), n)).alias("shingles"))
        for n in range(1, SHINGLE + 1)])
    item_shingles = tables.saved(item_rows.select("item_id", "length", F.xxhash64("shingles").alias("item"), "shingles",
                                                  F.size("shingles").alias("n")).distinct())
    # Sizes from 2^k to 2^(k+1) - 1 form a partition; its largest size sets the sketches' length.
    largest = F.pow(F.lit(2), F.floor(F.log2("n")) + 1) - 1
    sketch = F.floor(largest * F.lit(1 - containment) + F.lit(1e-9)) + 1
    sketches = tables.saved(item_shingles.select("item_id", "item", "length", F.explode(
        F.slice(F.array_sort("shingles"), F.lit(1), sketch.cast("int"))).alias("hash")))

    texts = docs.where("text is not null").select("doc_id", "text", F.xxhash64("text").alias("version"))
    held = F.size(F.array_intersect("shingles", "item_shingles")) / F.size("item_shingles")
    found = []
    for row in sketches.select("length").distinct().collect():  # five at most; usually all items are long enough
        n = row["length"]
        doc_hashes = texts.select("doc_id", "version", F.explode(shingles(F.col("text"), n)).alias("hash"))
        candidates = tables.saved(doc_hashes.join(sketches.where(F.col("length") == n), "hash").select(
            F.col("doc_id").alias("_id"), F.col("version").alias("_version"), "item_id", "item").distinct())
        same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("version") == F.col("_version"))
        suspects = texts.join(candidates.select("_id", "_version").distinct(), same, "left_semi")
        found.append(suspects.select("doc_id", "version", shingles(F.col("text"), n).alias("shingles")).distinct()
                     .join(candidates, same)
                     .join(item_shingles.select("item_id", "item", F.col("shingles").alias("item_shingles")), ["item_id", "item"])
                     .select("doc_id", "version", "item_id", held.alias("containment")).where(F.col("containment") >= containment))
    nothing = texts.join(item_shingles.limit(0), F.lit(False)).select(
        "doc_id", "version", "item_id", F.lit(0.0).alias("containment"))
    return reduce(DataFrame.union, found or [nothing]).groupBy("doc_id", "item_id", "version").agg(
        F.max("containment").alias("containment")).select("doc_id", "item_id", "containment", "version")


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the share of it found."""
    return find_items(tables.read(spark, root, "documents"), tables.read(spark, root, "benchmark")).drop("version")
