"""Language identification with bit-sliced Bloom filters over byte n-grams.

One table of bit masks holds a Bloom filter per language side by side: bit ``l`` of a slot belongs
to language ``l``. Looking an n-gram up in a few slots and AND-ing the masks returns every language
that contains it at once. A text's per-language counts of such bits, corrected for the share that
each filter would answer by chance, decide its language.

The filters are learned from at most ``sample`` labelled texts per language (chosen by a hash of
their id, so the choice is the same in every run); every text is then scored whole.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.llm import tables

UNDETERMINED = "und"
GRAM = 4
PROBES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], dtype=np.uint64)
#: Bytes of text handled at once, so that a very long text needs no more memory than this asks for.
PIECE = 1 << 20
#: Different outcomes of the draw that picks the sample.
DRAWS = 1 << 40
BITS = np.array([[mask >> bit & 1 for bit in range(8)] for mask in range(256)], dtype=np.int64)


def grams(text: str) -> Iterator[np.ndarray]:
    """The text's byte n-grams as 32-bit numbers, piece by piece; case is folded, and spaces mark
    where the text starts and ends."""
    data = np.frombuffer(f"  {text.lower()}  ".encode("utf-8", "replace"), dtype=np.uint8)
    for at in range(0, len(data) - GRAM + 1, PIECE):
        part = data[at:at + PIECE + GRAM - 1].astype(np.uint32)
        n = len(part) - GRAM + 1
        yield part[:n] | part[1:n + 1] << 8 | part[2:n + 2] << 16 | part[3:n + 3] << 24


def slots(values: np.ndarray, log2_size: int) -> np.ndarray:
    """The filter slots of each n-gram, one row per hash function."""
    mixed = (values.astype(np.uint64) + np.uint64(1)) * PROBES[:, None]
    return (mixed >> np.uint64(64 - log2_size)).astype(np.int64)


class LanguageFilters:
    """Bloom filters of all languages, eight to a slice of one byte per slot."""

    def __init__(self, by_language: dict[str, np.ndarray], shares: dict[str, float]):
        self.languages = sorted(by_language)
        self.shares = np.array([shares.get(x, 0.0) for x in self.languages])
        largest = max((len(g) for g in by_language.values()), default=0)
        self.log2_size = max(12, int(np.ceil(np.log2(max(1, 16 * largest)))))
        self.slices = np.zeros(((len(self.languages) + 7) // 8, 1 << self.log2_size), dtype=np.uint8)
        for i, name in enumerate(self.languages):
            self.slices[i // 8][slots(by_language[name], self.log2_size).ravel()] |= np.uint8(1 << i % 8)
        filled = np.array([(self.slices[i // 8] >> i % 8 & 1).mean() for i in range(len(self.languages))])
        self.by_chance = filled ** len(PROBES)

    def predict(self, text: str | None) -> tuple[str, float]:
        if text is None or not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        hits, total = np.zeros(8 * len(self.slices), dtype=np.int64), 0
        for values in grams(text):
            total += len(values)
            first, *others = slots(values, self.log2_size)
            for s, table in enumerate(self.slices):
                masks = table[first]
                for other in others:
                    masks &= table[other]
                hits[8 * s:8 * s + 8] += np.bincount(masks, minlength=256) @ BITS
        counts = hits[:len(self.languages)]
        held = np.maximum(0.0, counts - total * self.by_chance) / (1 - self.by_chance)
        best = max(range(len(held)), key=lambda i: (held[i], self.shares[i]))
        return self.languages[best], float(min(1.0, held[best] / total))


def _gram_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for lang, texts in pdf.groupby("lang")["text"]:
            each = [np.unique(np.concatenate(list(grams(t)))) for t in texts]
            gram, docs = np.unique(np.concatenate(each), return_counts=True)
            yield pd.DataFrame({"lang": lang, "gram": gram.astype(np.int64), "docs": docs})


def _sizes(rows: DataFrame) -> dict[str, int]:
    """Rows per language; there is one entry per language, however many rows."""
    return {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}


def _by_language(values: dict[str, float]) -> F.Column:
    return F.coalesce(*[F.when(F.col("lang") == k, F.lit(v)) for k, v in values.items()], F.lit(0))


def learn(labelled: DataFrame, sample: int = 1000, least_share: float = 0.02) -> LanguageFilters:
    """Filters from rows (doc_id, text, lang); rows without text or lang are passed over.

    At most ``sample`` different texts per language are read. A hash draws about twice as many where
    the rows lie, so what one task then has to rank is the same at every size. A filter holds the
    n-grams that at least ``least_share`` of its language's sampled texts contain, which leaves out
    quoted foreign words, codes and names; what reaches the driver is bounded by the sample, not by
    the corpus.
    """
    rows = labelled.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    drawn = rows.withColumn("draw", F.pmod(F.xxhash64("doc_id", "text"), F.lit(DRAWS)))
    limit = _by_language({k: -(-2 * sample * DRAWS // n) for k, n in _sizes(rows).items()})
    order = Window.partitionBy("lang").orderBy("draw")
    texts = tables.saved(drawn.where(F.col("draw") < limit).groupBy("lang", "draw").agg(F.min("text").alias("text"))
                         .withColumn("place", F.row_number().over(order)).where(F.col("place") <= sample)
                         .select("lang", "text"))
    sizes = _sizes(texts)
    counted = (texts.mapInPandas(_gram_counts, "lang string, gram long, docs long")
               .groupBy("lang", "gram").agg(F.sum("docs").alias("docs")))
    least = _by_language({k: least_share * n for k, n in sizes.items()})
    kept = counted.where(F.col("docs") >= least).select("lang", "gram").toPandas()
    by_language = {k: kept.loc[kept["lang"] == k, "gram"].to_numpy(dtype=np.uint32) for k in sizes}
    total = sum(sizes.values())
    return LanguageFilters(by_language, {k: n / total for k, n in sizes.items()})


def predict(docs: DataFrame, filters: LanguageFilters, carry: Iterable[str] = ("doc_id",)) -> DataFrame:
    """The columns ``carry`` of ``docs`` (with a ``text``), and ``lang_pred`` and ``score``, the share of the text's n-grams
    that the predicted language holds. A text that is null or has no letter gets ``und`` and 0;
    equal scores go to the language with more sampled texts. Repeated rows are scored alike."""
    shared = docs.sparkSession.sparkContext.broadcast(filters)
    fields = pa.schema([("lang_pred", pa.string()), ("score", pa.float64())])
    return tables.per_text(docs, lambda texts: map(shared.value.predict, texts), fields,
                           "lang_pred string, score double", carry)


def held_out() -> F.Column:
    """True for the fifth of all documents, by a checksum of the id, that is never learned from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicts the language of every document from filters learned on the documents not held out."""
    docs = tables.read(spark, root, "documents")
    filters = learn(docs.where(~held_out()))
    return predict(docs, filters).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
