"""Packs tokenised documents into fixed-length training sequences by the sum-of-squares rule.

A piece goes into the open sequence for which the squared counts of open sequences per free length
become smallest. That keeps the free lengths spread out, so later pieces find a gap that fits.
Pieces are taken longest first, and a new sequence is begun only when no open one has room.

Tokenising and packing both run in tasks of bounded size: pieces are dealt to cells by a hash, and
each cell packs its own. A cell leaves a handful of sequences partly empty among tens of thousands.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.llm import tables

VOCABULARY = "word_bpe_49k.json"
LENGTH = 4096
END_ID = 1
#: Bytes of text encoded at once; one longer text is encoded by itself.
TEXT_AT_ONCE = 2 << 20


class WordTokenizer:
    """The ids of whole texts, word by word.

    The vocabulary's splitting rule never joins what white space separates, so a text's ids are
    those of its white-space separated words in a row, and each different word is encoded once.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.known = tables.Remembered(self._encode)
        # Letters up to Latin-1 as the model spells their bytes.
        split = self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.spelling = {c: split(chr(c))[0][0] for c in range(256) if chr(c).isalpha()}
        self.marks = {m: self._encode(m) for m in (".", ",")}

    def _encode(self, word: str) -> bytes:
        if word.isalpha() and word.islower() and max(word) <= "\xff":
            # Lower-case letters pass the normalizer and the splitting rule as they are.
            ids = [t.id for t in self.model.tokenize(word.translate(self.spelling))]
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        return np.array(ids, dtype="<u4").tobytes()

    def ids_of(self, words: list[str]) -> list[bytes]:
        """The ids of single words. A full stop or comma after letters is a token of its own; only
        letters beyond Latin-1 may end in a mark once they are in lower case, and join it."""
        known, marks, out = self.known, self.marks, []
        for word in words:
            stem, last = word[:-1], word[-1:]
            if last not in marks or not stem.isalpha() or stem[-1] > "\xff":
                stem, last = word, ""
            ids = known[stem]
            out.append(ids + marks[last] if last else ids)
        return out

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and where each text's ids start (with the total at the end)."""
        # Lower case lets more words repeat. Beyond Latin-1 it can depend on a letter's neighbours,
        # so such texts are left to the tokenizer as they are.
        plain = pc.invert(pc.match_substring_regex(texts, "[^\\x{00}-\\x{ff}]"))
        split = pc.ascii_split_whitespace(pc.if_else(plain, pc.utf8_lower(texts), texts))
        words = split.flatten().dictionary_encode()
        ids = self.ids_of(words.dictionary.to_pylist())
        sizes = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids)) // 4
        starts = np.cumsum(sizes) - sizes
        order = words.indices.to_numpy()
        each = sizes[order]
        ends = np.concatenate([[0], np.cumsum(each)])
        at = np.repeat(starts[order] - ends[:-1], each) + np.arange(ends[-1])
        return np.frombuffer(b"".join(ids), dtype="<u4")[at], ends[split.offsets.to_numpy() - split.offsets[0].as_py()]


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordTokenizer(path)


def _by_size(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows with at most ``TEXT_AT_ONCE`` bytes of text, or one row."""
    sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False).cumsum(dtype=np.int64)
    at = 0
    while at < len(sizes):
        before = sizes[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(sizes, before + TEXT_AT_ONCE, side="right")))
        yield batch.slice(at, to - at)
        at = to


def tokenize(docs: DataFrame, vocabulary: str, length: int = LENGTH, end_id: int = END_ID) -> DataFrame:
    """Cuts ``docs`` (doc_id, text) into pieces (doc_id, piece, start, length, ids) of at most
    ``length`` ids. Each document's ids end with ``end_id``; only longer documents are cut. A null
    or empty text gives one piece that holds just ``end_id``. ``ids`` are little-endian uint32."""
    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                        ("length", pa.int64()), ("ids", pa.binary())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = word_tokenizer(vocabulary), np.array([end_id], dtype="<u4").tobytes()
        for batch in (part for whole in batches for part in _by_size(whole)):
            ids, at = encoder.encode(pc.fill_null(batch["text"], ""))
            rows: list[tuple] = []
            for doc, first, stop in zip(batch["doc_id"].to_pylist(), at[:-1].tolist(), at[1:].tolist()):
                data, n = ids[first:stop].tobytes() + end, stop - first + 1
                rows += [(doc, piece, start, min(length, n - start), data[4 * start:4 * (start + length)])
                         for piece, start in enumerate(range(0, n, length))]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
        tables.end_task()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids binary")


def place(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Packs ``lengths`` (longest first) into sequences of ``size``: each one's sequence and offset."""
    count = np.zeros(size + 1, dtype=np.int64)  # open sequences by free length
    open_ = defaultdict(list)
    where, offset, made = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0
    for i, n in enumerate(lengths.tolist()):
        fits = count[n:size] > 0
        if fits.any():
            # A sequence whose free length shrinks from g to g - n changes the sum of squares by
            # 2 * (count[g - n] - count[g] + 1); a full one is no longer counted.
            change = 2 * (count[:size - n] - count[n:size] + 1)
            change[0] = 1 - 2 * count[n]
            change[~fits] = np.iinfo(np.int64).max
            left = int(np.argmin(change))
            sequence = open_[left + n].pop()
            count[left + n] -= 1
        else:
            left, sequence, made = size - n, made, made + 1
        if left:
            open_[left].append(sequence)
            count[left] += 1
        where[i], offset[i] = sequence, size - left - n
    return where, offset


def pack(pieces: DataFrame, size: int = LENGTH, per_cell: int = 50_000) -> DataFrame:
    """Gives each row of ``pieces`` (doc_id, piece, length, and any other columns) a ``sequence_id``
    and its ``offset`` there. The pieces of a sequence follow each other without gaps. Repeated
    rows are packed one by one; a length above ``size`` is an error."""
    cells = -(-pieces.count() // per_cell) or 1

    def fill(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")])
        sequence, offset = place(table["length"].to_numpy(), size)
        return (table.drop_columns("_cell").append_column("sequence_id", pa.array((key[0].as_py() << 32) + sequence))
                .append_column("offset", pa.array(offset)))

    schema = T.StructType(pieces.schema.fields + [
        T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    return pieces.withColumn("_cell", F.pmod(F.xxhash64(*pieces.columns), F.lit(cells))).groupBy(
        "_cell").applyInArrow(fill, schema)


def document_sequences(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Packs every document into training sequences: one row per piece, with a checksum of its ids.

    ``vocabulary`` is the tokenizer's file, by default the word vocabulary in ``TOKENIZER_DIR``.
    """
    return pack_documents(tables.read(spark, root, "documents"), vocabulary)


def pack_documents(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``docs`` (doc_id, text) tokenised and packed; see ``document_sequences``."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    pieces = tables.saved(tokenize(docs, vocabulary).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
    return pack(pieces)
