"""Near-duplicate documents by a MinHash LSH forest with exact verification.

Every text becomes the set of its five-word shingles and a MinHash signature, cut into several labels.
Each label is a text's path down one prefix trie of the forest. Sorted by label, the texts of a task form
such tries, and texts that share a prefix stand together. Matching begins at whole labels and shortens
the prefixes level by level. Texts that already hang together are not compared again, so copies settle
at long prefixes, and only what is left meets at shorter ones. Shortening ends where a pair at the wanted
similarity has met in some trie with the wanted probability.

Texts under one node whose whole signatures agree well enough become candidates, and candidates are
compared by their exact sets. Equal sets are handled once, whatever the number of copies. No list of
pairs is ever made: tasks return how many partners each text has and one chain per group of texts that
hang together.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm import tables
from mercato.llm.components import connected

SHINGLE, TREES, DEEPEST = 5, 16, 6
SIMILARITY, RECALL = 0.8, 0.9995
#: How far below the wanted similarity a signature's estimate may lie: five standard deviations.
SLACK = 0.2
#: Texts under one node, or in one group of candidates, that a task compares with as many others.
#: Larger ones are dealt to several tasks, one for each pair of blocks.
BLOCK = 1024
#: Bits by which a path tells the values below a node apart. Two values that agree in them only cost a comparison.
STEP_BITS = 12
WORD = re.compile(r"[^\W_]+")
_random = np.random.default_rng(7)
FACTORS = _random.integers(1, 1 << 63, TREES * DEEPEST, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
PLACES = _random.integers(1, 1 << 63, SHINGLE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shortest_prefix(similarity: float = SIMILARITY, recall: float = RECALL) -> int:
    """Where shortening ends: the longest prefix at which a pair of that similarity has met in some trie
    with probability ``recall``."""
    level = DEEPEST
    while level > 1 and 1 - (1 - similarity ** level) ** TREES < recall:
        level -= 1
    return level


_hashes = tables.Remembered(xxhash.xxh3_64_intdigest)


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted hashes of the text's runs of five words (letters and digits, in lower case). A
    shorter text is one run; a text without words is one by itself, null being empty."""
    words = WORD.findall((text or "").lower()) or [f"\n{text or ''}"]
    h = np.fromiter(map(_hashes.__getitem__, words), dtype=np.uint64, count=len(words))
    n = max(1, len(h) - SHINGLE + 1)
    mixed = np.zeros(n, dtype=np.uint64)
    for i, factor in enumerate(PLACES[:len(h)]):
        mixed += (h[i:i + n] ^ (h[i:i + n] >> np.uint64(29))) * factor
    mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed * PLACES[0])


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of every hash function over the set."""
    least = np.full(len(FACTORS), np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(shingles), 256):
        np.minimum(least, (shingles[at:at + 256] * FACTORS[:, None]).min(axis=1), out=least)
    return least


def _set_id(shingles: np.ndarray) -> int:
    return int(np.uint64(xxhash.xxh3_64_intdigest(shingles.tobytes())).astype(np.int64))


def sketches(docs: DataFrame, shortest: int) -> DataFrame:
    """doc_id, version (a hash of the text), a hash of the shingle set, one byte per signature value, and
    for each trie the ``node`` of the shortest prefix and the ``path`` from there, which sorts as the label."""
    def sketch(texts: list[str | None]) -> Iterator[tuple]:
        for text in texts:
            shingles = shingle_set(text)
            values = signature(shingles)
            labels = values.reshape(TREES, DEEPEST)
            nodes = [xxhash.xxh3_64_intdigest(x[:shortest].tobytes(), seed=t) for t, x in enumerate(labels)]
            nodes = np.array(nodes, dtype=np.uint64).astype(np.int64).tolist()
            steps = labels[:, shortest:] >> np.uint64(64 - STEP_BITS)
            paths = [0] * TREES
            for level in range(steps.shape[1]):
                paths = [p << STEP_BITS | int(v) for p, v in zip(paths, steps[:, level])]
            yield (_set_id(shingles), (values >> np.uint64(40)).astype(np.uint8).tobytes(),
                   [{"node": n, "path": p} for n, p in zip(nodes, paths)])

    places = pa.list_(pa.struct([("node", pa.int64()), ("path", pa.int64())]))
    fields = pa.schema([("text_id", pa.int64()), ("bytes", pa.binary()), ("places", places)])
    return tables.per_text(docs.select("doc_id", "text", F.xxhash64("text").alias("version")), sketch, fields,
                           "text_id long, bytes binary, places array<struct<node: long, path: long>>", ("doc_id", "version"))


def _in_blocks(members: DataFrame, group: str) -> DataFrame:
    """Members of groups of two or more, once for each pair of blocks that their block belongs to."""
    sizes = members.groupBy(group).agg(F.count("*").alias("_n")).where("_n > 1")
    blocks = F.ceil(F.col("_n") / BLOCK)
    return (members.join(sizes, group)
            .withColumn("block", F.pmod(F.xxhash64("text_id", F.lit(3)), blocks).cast("int"))
            .withColumn("_other", F.explode(F.sequence(F.lit(0), (blocks - 1).cast("int"))))
            .withColumn("cell", F.xxhash64(group, F.least("block", "_other"), F.greatest("block", "_other")))
            .withColumn("alone", F.col("block") == F.col("_other")).drop("_n", "_other"))


def _by_cell(rows: DataFrame, work: Callable[[pa.Table], pa.RecordBatch], columns: str, *order: str) -> DataFrame:
    """Runs ``work`` on whole cells, sorted by ``order``, as many at once as arrive together."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([kept, table]) if kept is not None else table
            cells = table["cell"].to_numpy()
            cut = int(np.argmax(cells == cells[-1])) if len(cells) else 0
            if cut:
                yield work(table.slice(0, cut))
            kept = table.slice(cut)
        if kept is not None and len(kept):
            yield work(kept)
        tables.end_task()

    return rows.repartition("cell").sortWithinPartitions("cell", *order).mapInArrow(run, columns)


def _join(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``labels`` after the rows ``a`` and ``b`` have been linked pairwise."""
    while True:
        low = np.minimum(labels[a], labels[b])
        if (labels[a] == low).all() and (labels[b] == low).all():
            return labels
        np.minimum.at(labels, labels[a], low)
        np.minimum.at(labels, labels[b], low)
        while (labels[labels] != labels).any():
            labels = labels[labels]


def _alike(table: pa.Table, least: int, levels: int) -> pa.RecordBatch:
    """Chains of texts under one node whose signatures share at least ``least`` bytes.

    Rows come sorted by path. Whole paths are matched first; then each level's prefix is a value shorter,
    until only the node is shared. Within a prefix every row meets the next, the one after it, and so on;
    pairs that hang together already are passed over.
    """
    cells, texts, paths = (table[c].to_numpy() for c in ("cell", "text_id", "path"))
    bytes_ = np.frombuffer(b"".join(table["bytes"].to_pylist()), dtype=np.uint8).reshape(len(cells), -1)
    labels = np.arange(len(cells))
    for level in range(levels + 1):
        prefix = paths >> (STEP_BITS * level)
        new = np.concatenate([[True], (cells[1:] != cells[:-1]) | (prefix[1:] != prefix[:-1])])
        run = np.cumsum(new)
        rows, step = np.arange(len(cells)), 1
        while len(rows := rows[rows < len(cells) - step]):
            rows = rows[run[rows] == run[rows + step]]
            apart = rows[labels[rows] != labels[rows + step]]
            if level:  # what shares a longer prefix has been compared
                longer = paths >> (STEP_BITS * (level - 1))
                apart = apart[longer[apart] != longer[apart + step]]
            for at in range(0, len(apart), 50_000):
                a = apart[at:at + 50_000]
                a = a[(bytes_[a] == bytes_[a + step]).sum(axis=1) >= least]
                labels = _join(labels, a, a + step)
            step += 1
    linked = np.flatnonzero(labels != np.arange(len(cells)))
    return pa.RecordBatch.from_arrays([pa.array(texts[linked]), pa.array(texts[labels[linked]])], names=["a", "b"])


def _verified(table: pa.Table, similarity: float) -> pa.RecordBatch:
    """Each text's partners by exact Jaccard similarity, and one text that it hangs together with."""
    cells = table["cell"].to_numpy()
    borders = [0, *np.flatnonzero(np.diff(cells)) + 1, len(cells)]
    out = []
    for first, stop in zip(borders, borders[1:]):
        part = table.slice(first, stop - first)
        texts, copies = part["text_id"].to_numpy(), part["copies"].to_numpy()
        sets = part["shingles"].combine_chunks()
        values = sets.flatten().to_numpy()
        sizes = np.diff(sets.offsets.to_numpy())
        _, column, times = np.unique(values, return_inverse=True, return_counts=True)
        owner, shared = np.repeat(np.arange(len(texts)), sizes), times[column] > 1
        owner, column = owner[shared], np.unique(column[shared], return_inverse=True)[1]
        order = np.argsort(column, kind="stable")
        owner, column = owner[order], column[order]
        common = np.zeros((len(texts), len(texts)), dtype=np.float32)
        width = min(4096, int(column[-1]) + 1) if len(column) else 0
        for start in range(0, int(column[-1]) + 1 if len(column) else 0, width or 1):
            at = slice(*np.searchsorted(column, [start, start + width]))
            held = np.zeros((len(texts), width), dtype=np.float32)
            held[owner[at], column[at] - start] = 1
            common += held @ held.T
        linked = common >= similarity * (sizes[:, None] + sizes - common) - 1e-4
        np.fill_diagonal(linked, False)
        block, alone = part["block"].to_numpy(), part["alone"].to_numpy(zero_copy_only=False)
        if not alone.all():  # two blocks meet here; each has been compared with itself elsewhere
            linked &= block[:, None] != block
        a, b = np.nonzero(np.triu(linked))
        labels = _join(np.arange(len(texts)), a, b)
        out.append((texts, linked @ copies, texts[labels]))
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], names=["a", "links", "b"])


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """Each row of ``docs`` (doc_id, text) with its class_id and n_links.

    ``n_links`` counts the other documents whose shingle sets have at least that Jaccard similarity,
    copies included. A class is what hangs together by such links; its id is its smallest doc_id.
    Null and empty texts are copies of each other, and repeated rows count as copies. Texts without a
    doc_id take part like all others; a class of nothing else has no id. ``version`` is a hash of the text,
    and ``stands_for_class`` is true for the row that comes first in its class by doc_id and version, and
    for rows equal to it.
    """
    shortest = shortest_prefix(similarity, recall)
    known = tables.saved(sketches(docs, shortest))
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "version")
    texts = tables.saved(known.groupBy("text_id").agg(F.count("*").alias("copies"), F.min(row).alias("row")))
    one = known.dropDuplicates(["text_id"])

    under_nodes = _in_blocks(one.select("text_id", F.inline("places")), "node").join(
        one.select("text_id", "bytes"), "text_id").select("cell", "path", "text_id", "bytes")
    least = int(TREES * DEEPEST * (similarity - SLACK))
    groups = connected(_by_cell(under_nodes, lambda t: _alike(t, least, DEEPEST - shortest), "a long, b long", "path"))

    chosen = texts.join(groups.withColumnRenamed("node", "text_id"), "text_id").select(
        "text_id", "root", "copies", F.col("row.doc_id").alias("_id"), F.col("row.version").alias("_version"))
    candidates = docs.select("doc_id", "text", F.xxhash64("text").alias("version")).join(
        chosen, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("version") == F.col("_version")))
    sets = _sets(candidates).dropDuplicates(["text_id"])
    links = tables.saved(_by_cell(_in_blocks(sets, "root"), lambda t: _verified(t, similarity),
                                  "a long, links long, b long"))
    classes = connected(links.select("a", "b"))

    counts = links.groupBy(F.col("a").alias("text_id")).agg(F.sum("links").alias("links"))
    placed = (texts.join(classes.withColumnRenamed("node", "text_id"), "text_id", "left")
              .join(counts, "text_id", "left").withColumn("root", F.coalesce("root", "text_id")))
    first = placed.groupBy("root").agg(F.min("row").alias("first"))
    found = placed.join(first, "root").select(
        "text_id", "first", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    return known.select("doc_id", "version", "text_id").join(found, "text_id").select(
        "doc_id", F.col("first.doc_id").alias("class_id"), "n_links", "version", (row == F.col("first")).alias("stands_for_class"))


def _sets(candidates: DataFrame) -> DataFrame:
    """The shingle sets of rows (text, text_id, root, copies)."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t) for t in batch["text"].to_pylist()]
            shingles = pa.array([s.astype(np.int64) for s in sets], pa.list_(pa.int64()))
            columns = [batch["text_id"], batch["root"], batch["copies"], shingles]
            yield pa.RecordBatch.from_arrays(columns, names=["text_id", "root", "copies", "shingles"])
        tables.end_task()

    return candidates.select("text", "text_id", "root", "copies").mapInArrow(
        work, "text_id long, root long, copies long, shingles array<long>")


def document_classes(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the class of near-duplicates it belongs to and its number of links."""
    return near_duplicates(tables.read(spark, root, "documents")).select("doc_id", "class_id", "n_links")
