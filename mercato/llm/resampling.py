"""Draws the documents of a corpus that resemble a target collection, by importance resampling.

Every word (and, if wanted, every pair of neighbouring words) falls into one of a fixed number of
buckets by its CRC-32. A bucket that is more common in the target than in the corpus adds to a
document's weight, others take from it. Random noise on the weights turns "the best" into a draw in
which a document's chance follows its weight.

Words repeat by a few rules: a small head makes up most of a text. The head's words are known from an
exact count, and their checksums are broadcast, as are the buckets of the most frequent pairs. A word of
the tail gets its checksum when it is met. Both give the same buckets, so all totals are exact.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.llm import tables

BUCKETS = 10_000
#: A word or pair belongs to the head if it is at least one in so many. There can be no more than these.
HEAD = 50_000
#: Bytes of the longest word or pair in the head.
LONGEST = 64
#: Bytes of text that are split into words at once.
PIECE = 1 << 20
#: Letters, digits and everything beyond ASCII make up words; A-Z count as a-z.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def words_of(text: bytes | None) -> Iterator[list[bytes]]:
    """The words of a text in UTF-8, piece by piece, so that a very long text needs little memory."""
    at, text = 0, (text or b"").translate(LETTERS)
    while at < len(text):
        end = text.find(b" ", at + PIECE)
        end = end if end >= 0 else len(text)
        yield text[at:end].split()
        at = end + 1


class _Checksums(dict):
    """CRC-32 of the head's words; any other word's is computed and not kept."""

    def __missing__(self, word: bytes) -> int:
        return zlib.crc32(word)


@dataclass
class Head:
    """Checksums of frequent words and buckets of frequent pairs."""

    words: dict[bytes, int] = field(default_factory=_Checksums)
    pairs: dict[tuple[bytes, bytes], int] = field(default_factory=dict)


def buckets_of(text: bytes | None, head: Head, pairs: bool = False) -> Iterator[np.ndarray]:
    """The buckets of all words of a text and, with ``pairs``, of all words that follow each other."""
    last: list[bytes] = []
    for words in words_of(text):
        yield np.fromiter(map(head.words.__getitem__, words), dtype=np.int64, count=len(words)) % BUCKETS
        if pairs:
            words = last + words
            known = map(head.pairs.get, zip(words, words[1:]))
            yield np.array([zlib.crc32(b" " + b, head.words[a]) % BUCKETS if k is None else k
                            for k, a, b in zip(known, words, words[1:])], dtype=np.int64)
            last = words[-1:]


def _texts(batch: pa.RecordBatch) -> Iterator[bytes | None]:
    return (value.as_py() for value in batch["text"].cast(pa.binary()))


def frequent(docs: DataFrame, pairs: bool = False) -> Head:
    """The head of ``docs`` (text): what makes up at least one in ``HEAD`` of all words, or of all pairs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: Counter = Counter()
            for text in _texts(batch):
                last: list[bytes] = []
                for words in words_of(text):
                    seen.update(words)
                    if pairs:
                        words = last + words
                        seen.update(map(b" ".join, zip(words, words[1:])))
                        last = words[-1:]
            yield pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.binary()), pa.array(seen.values(), pa.int64())],
                                             names=["term", "n"])

    counts = tables.saved(docs.select("text").mapInArrow(count, "term binary, n long").groupBy("term").agg(F.sum("n").alias("n")))
    is_pair = F.instr(F.col("term").cast("string"), " ") > 0
    total = counts.groupBy(is_pair.alias("pair")).agg(F.sum("n").alias("total"))
    terms = (counts.withColumn("pair", is_pair).join(F.broadcast(total), "pair")  # two rows
             .where((F.col("n") * HEAD >= F.col("total")) & (F.octet_length("term") <= LONGEST)).select("term").collect())
    head = Head()
    for term in (bytes(r["term"]) for r in terms):
        if b" " in term:
            head.pairs[tuple(term.split(b" "))] = zlib.crc32(term) % BUCKETS
        else:
            head.words[term] = zlib.crc32(term)
    return head


def totals(docs: DataFrame, head: Head, pairs: bool = False) -> np.ndarray:
    """How often each bucket occurs in all texts of ``docs`` (text)."""
    shared = docs.sparkSession.sparkContext.broadcast(head)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for text in _texts(batch):
                for buckets in buckets_of(text, shared.value, pairs):
                    found += np.bincount(buckets, minlength=BUCKETS)
        held = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(found[held])], names=["bucket", "n"])

    counts = docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    out = np.zeros(BUCKETS, dtype=np.int64)
    for r in counts:
        out[r["bucket"]] = r["n"]
    return out


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What an occurrence adds to the weight, per bucket: 1000 times the logarithm of the smoothed
    frequency in the target over that in the corpus, rounded down."""
    s, t = float(corpus.sum() + len(corpus)), float(target.sum() + len(corpus))
    return np.array([math.floor(1000 * math.log((b + 1.0) * s / ((a + 1.0) * t)))
                     for a, b in zip(corpus.tolist(), target.tolist())], dtype=np.int64)


def weigh(docs: DataFrame, target: DataFrame, pairs: bool = False) -> DataFrame:
    """Each row of ``docs`` (doc_id, text) with its ``n_words``, ``n_features`` (words, and pairs if
    wanted) and ``weight``: how much more likely its words are in ``target`` (text) than in ``docs``.

    Null and empty texts have no words and weigh 0; repeated rows are weighed alike.
    """
    head = frequent(docs, pairs)
    shared = docs.sparkSession.sparkContext.broadcast((head, gains(totals(docs, head, pairs), totals(target, head, pairs))))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, gain = shared.value
        for batch in batches:
            found = []
            for text in _texts(batch):
                words = features = weight = 0
                for i, buckets in enumerate(buckets_of(text, known, pairs)):
                    features += len(buckets)
                    words += 0 if pairs and i % 2 else len(buckets)
                    weight += int(gain[buckets].sum())
                found.append((words, features, weight))
            counted = np.array(found, dtype=np.int64).reshape(-1, 3)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, counted.T.copy())],
                                             names=["doc_id", "n_words", "n_features", "weight"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        work, "doc_id long, n_words long, n_features long, weight long")


def draw(weighed: DataFrame, percent: int = 10, least_words: int = 20, seed: int = 2024) -> DataFrame:
    """Adds ``score``, the weight with noise that depends on the seed and the doc_id only, and ``rank``
    from 1 for the drawn ``percent`` of all documents with ``least_words`` words or more.

    The highest scores are drawn; of equal ones the smaller doc_id comes first. Others have no rank.
    Ranks are counted within ranges of scores, so no task sees more than its share.
    """
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(name.cast("binary"), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0)))
    scored = tables.saved(weighed.withColumn("score", F.col("weight") + noise))
    order = [F.desc("score"), F.asc("doc_id")]
    able = scored.where(F.col("n_words") >= least_words)
    ranged = tables.saved(able.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))
    sizes = ranged.groupBy("_range").agg(F.count("*").alias("_n"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    starts = sizes.select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    ranked = ranged.withColumn("_place", place).join(F.broadcast(starts), "_range")
    rank = F.col("_start") + F.col("_place")
    drawn = able.count() * percent // 100
    others = scored.where(F.col("n_words") < least_words).withColumn("rank", F.lit(None).cast("long"))
    return ranked.withColumn("rank", F.when(rank <= drawn, rank)).select(*others.columns).unionByName(others)


def resampled_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its resemblance to the benchmark texts, and its rank if it is drawn."""
    weighed = weigh(tables.read(spark, root, "documents"), tables.read(spark, root, "benchmark"))
    return draw(weighed).select("doc_id", "n_features", "weight", "score", "rank")
