"""Removes lines that many documents repeat, and keeps each in one document.

Every long line becomes a 128-bit hash of its key. The hashes are range-partitioned and sorted by
hash and document, latest first, so the first row of a hash is the occurrence that stays. What comes
back is a bitmap of lines per document, never text: 64 lines to a word, words without a bit left out.
All of it is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.llm import tables

WHITE_SPACE = " \t\n\v\f\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: A hash's documents are counted in so many shares first, so that a very common line is spread out.
SHARES = 64


def lines_of(text: Column) -> Column:
    """The lines of a text; null and empty texts are one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """The line without white space at its ends and with A-Z in lower case; other letters stay."""
    bare = F.btrim(line, F.lit(WHITE_SPACE))
    # lower() is much faster, and the same where every character is one byte.
    return F.when(F.octet_length(bare) == F.char_length(bare), F.lower(bare)).otherwise(
        F.translate(bare, UPPER, UPPER.lower()))


def _named(docs: DataFrame) -> DataFrame:
    """Rows with a hash of their text, which tells documents with the same id apart."""
    return docs.withColumn("version", F.xxhash64("text"))


def repeated_lines(docs: DataFrame, least_chars: int = 40, least_docs: int = 5) -> DataFrame:
    """A bitmap of the lines to drop for each document of ``docs`` (doc_id, text) that has any.

    Keys of at least ``least_chars`` code points found in at least ``least_docs`` documents are
    dropped everywhere but in the largest doc_id that holds them, where every occurrence stays.
    Returns doc_id, version (a hash of the text) and ``dropped``: bit ``n % 64`` of word ``n / 64``
    stands for line ``n``. Documents without an id are neither counted nor changed.
    """
    lines = _named(docs.select("doc_id", "text").where("doc_id is not null")).select(
        "doc_id", "version", F.posexplode(lines_of(F.col("text"))).alias("line", "text"))
    long = lines.where(F.char_length(F.btrim("text", F.lit(WHITE_SPACE))) >= least_chars)
    keyed = tables.saved(long.withColumn("text", line_key(F.col("text"))).select(
        "doc_id", "version", "line", F.xxhash64("text").alias("hash"),
        F.xxhash64(F.lit(1), "text").alias("hash2")))

    hashes = ["hash", "hash2"]
    shares = keyed.groupBy(*hashes, F.pmod("doc_id", F.lit(SHARES)).alias("share")).agg(
        F.count_distinct("doc_id").alias("docs"), F.max("doc_id").alias("keeper"))
    one_hash = Window.partitionBy(*hashes)
    firsts = (shares.repartitionByRange(*hashes)
              .withColumn("place", F.row_number().over(one_hash.orderBy(F.desc("keeper"))))
              .withColumn("docs", F.sum("docs").over(one_hash))
              .where((F.col("place") == 1) & (F.col("docs") >= least_docs)).select(*hashes, "keeper"))

    dropped = keyed.join(firsts, hashes).where(F.col("doc_id") != F.col("keeper"))
    bit = F.expr("shiftleft(1L, line % 64)")
    words = dropped.groupBy("doc_id", "version", F.expr("line div 64").cast("int").alias("word")).agg(
        F.bit_or(bit).alias("bits"))
    return words.groupBy("doc_id", "version").agg(
        F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("dropped"))


def kept_lines(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """``docs`` with the lines left by ``repeated_lines`` as ``kept``, joined as text, and the
    counts ``n_lines`` and ``n_dropped``."""
    marked = (_named(docs).join(bitmaps, ["doc_id", "version"], "left").drop("version")
              .withColumn("_lines", lines_of(F.col("text"))))
    # One word for every 64 lines, so that each line finds its own at once.
    dense = F.expr("transform(sequence(0, (size(_lines) - 1) div 64), w -> coalesce(dropped[int(w)], 0L))")
    left = F.expr("filter(_lines, (x, i) -> _words is null or shiftright(_words[i div 64], i % 64) & 1 = 0)")
    return (marked.withColumn("_words", F.when(F.col("dropped").isNotNull(), dense)).withColumn("_left", left)
            .withColumn("kept", F.array_join("_left", "\n"))
            .withColumn("n_lines", F.size("_lines").cast("long"))
            .withColumn("n_dropped", (F.size("_lines") - F.size("_left")).cast("long"))
            .drop("_lines", "_words", "_left", "dropped"))


def document_lines(spark: SparkSession, root: str) -> DataFrame:
    """For every document its lines, how many of them are dropped, and a checksum of the rest."""
    docs = tables.read(spark, root, "documents").select("doc_id", "text")
    return kept_lines(docs, repeated_lines(docs)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
