"""Approximate nearest neighbours by learned partitions.

On a sample, every vector is linked to its nearest neighbours, and that graph is cut into parts of
equal size with few links between them. A small classifier learns the parts from the vectors. It
then gives every vector of the table its part, and sends each query to the parts it finds most
probable, where all vectors are compared exactly. How many parts that takes depends on the vectors: a
few if they lie in clusters, most of them if they point anywhere. So some queries are first compared
with the whole table, and the others probe as many parts as those needed for the wanted recall.

Only the graph and the classifier rest on the sample, of at most ``sample`` vectors; all vectors are
indexed. Equal vectors are compared once, with the few smallest ids that a result could need, so one
vector may make up any share of the table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.llm import tables

#: Vectors per part aimed at, and vectors that one task compares with its queries.
PART, BLOCK = 2000, 4000
#: Queries that are compared with the whole table, and queries that a task compares at once.
TRIED, SLICE = 256, 256
HITS = "array<struct<below: double, vec_id: long, part: int>>"


def neighbour_graph(vectors: np.ndarray, links: int = 10) -> np.ndarray:
    """For each vector its ``links`` nearest others by inner product."""
    out = np.empty((len(vectors), links), dtype=np.int64)
    for at in range(0, len(vectors), 1024):
        scores = vectors[at:at + 1024] @ vectors.T
        scores[np.arange(len(scores)), np.arange(at, at + len(scores))] = -np.inf
        out[at:at + 1024] = np.argpartition(-scores, links - 1, axis=1)[:, :links]
    return out


def _fill(wish: np.ndarray, room: int) -> np.ndarray:
    """Gives each row its best column by ``wish``, strongest wishes first, ``room`` rows to a column."""
    goes, left = np.full(len(wish), -1), np.full(wish.shape[1], room)
    wish = wish.copy()
    while (open_ := np.flatnonzero(goes < 0)).size:
        best = wish[open_].argmax(axis=1)
        order = np.argsort(-wish[open_, best], kind="stable")
        for part in np.unique(best):
            taken = open_[order[best[order] == part]][:left[part]]
            goes[taken] = part
            left[part] -= len(taken)
        wish[:, left == 0] = -np.inf
    return goes


def cut(graph: np.ndarray, vectors: np.ndarray, parts: int, rounds: int = 15) -> np.ndarray:
    """Balanced parts of the graph with few links between them.

    Starts from the nearest of ``parts`` vectors and lets each vector move to the part that most of
    its neighbours are in, as long as there is room."""
    seeds = vectors[np.random.default_rng(1).choice(len(vectors), parts, replace=False)]
    room = int(np.ceil(1.1 * len(vectors) / parts))
    part = _fill(vectors @ seeds.T, room)
    for _ in range(rounds):
        votes = np.zeros((len(vectors), parts))
        np.add.at(votes, (np.repeat(np.arange(len(graph)), graph.shape[1]), part[graph.ravel()]), 1)
        np.add.at(votes, (graph.ravel(), np.repeat(part, graph.shape[1])), 1)
        votes[np.arange(len(part)), part] += 0.5
        part = _fill(votes, room)
    return part


class Router:
    """A classifier with one hidden layer that gives the parts' probabilities for a vector."""

    def __init__(self, vectors: np.ndarray, part: np.ndarray, parts: int, hidden: int = 128, steps: int = 400):
        random = np.random.default_rng(2)
        self.scale = 1 / max(1e-30, float(np.sqrt((vectors ** 2).mean())))
        self.weights = [random.normal(0, (2 / vectors.shape[1]) ** 0.5, (vectors.shape[1], hidden)), np.zeros(hidden),
                        random.normal(0, (1 / hidden) ** 0.5, (hidden, parts)), np.zeros(parts)]
        first, second = [0.0] * 4, [0.0] * 4
        for step in range(1, steps + 1):
            rows = random.integers(0, len(vectors), 1024)
            x = vectors[rows] * self.scale
            h = np.maximum(0, x @ self.weights[0] + self.weights[1])
            error = self._softmax(h @ self.weights[2] + self.weights[3])
            error[np.arange(len(rows)), part[rows]] -= 1
            error /= len(rows)
            back = (error @ self.weights[2].T) * (h > 0)
            for i, g in enumerate((x.T @ back, back.sum(0), h.T @ error, error.sum(0))):
                first[i] = 0.9 * first[i] + 0.1 * g
                second[i] = 0.99 * second[i] + 0.01 * g * g
                self.weights[i] -= 0.01 * first[i] / (1 - 0.9 ** step) / (np.sqrt(second[i] / (1 - 0.99 ** step)) + 1e-8)

    @staticmethod
    def _softmax(x: np.ndarray) -> np.ndarray:
        e = np.exp(x - x.max(axis=1, keepdims=True))
        return e / e.sum(axis=1, keepdims=True)

    def probabilities(self, vectors: np.ndarray) -> np.ndarray:
        h = np.maximum(0, vectors * self.scale @ self.weights[0] + self.weights[1])
        return self._softmax(h @ self.weights[2] + self.weights[3])


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)


def fit(distinct: DataFrame, rows: int, sample: int = 8192) -> Router:
    """A router for about ``rows / PART`` parts, from the ``sample`` vectors with the smallest hashes."""
    taken = distinct.orderBy(F.xxhash64("vector"), "vector").limit(sample).select("vector").toArrow()
    vectors = _matrix(taken["vector"])
    parts = max(1, min(-(-rows // PART), len(vectors) // 32))
    if parts == 1:
        return Router(vectors, np.zeros(len(vectors), dtype=np.int64), 1, steps=0)
    return Router(vectors, cut(neighbour_graph(vectors), vectors, parts), parts)


def usable(vectors: DataFrame) -> DataFrame:
    """Rows (vec_id, vector) that can be compared: an id, no null or non-finite component, not all
    zero, and as many components as most vectors have."""
    fine = F.expr("""vec_id is not null and exists(vector, x -> x <> 0)
                     and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('Infinity'))""")
    rows = vectors.where(fine)
    width = rows.groupBy(F.size("vector").alias("width")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), "width").first()
    return rows.where(F.size("vector") == (width["width"] if width else 0))


def _hits(asked: np.ndarray, there: pa.Table | pa.RecordBatch, most: int) -> Iterator[list[tuple[float, int, int]]]:
    """For each vector asked for, the ``most`` best of ``there``: (negative score, vec_id, part)."""
    ids, parts, matrix = there["ids"].to_pylist(), there["part"].to_pylist(), _matrix(there["vector"])
    for at in range(0, len(asked), SLICE):
        below = -(asked[at:at + SLICE] @ matrix.T)
        last = np.partition(below, min(most, len(ids)) - 1, axis=1)[:, min(most, len(ids)) - 1]
        for row, limit in zip(below, last):
            yield sorted((float(row[i]), vec, parts[i]) for i in np.flatnonzero(row <= limit) for vec in ids[i])[:most]


def _merged(found: DataFrame, most: int) -> DataFrame:
    """The ``most`` best ``hits`` of each query from all its rows."""
    return found.groupBy("query").agg(F.slice(F.array_sort(F.flatten(F.collect_list("hits"))), 1, most).alias("hits"))


def probes_needed(placed: DataFrame, asked: DataFrame, order: Callable[[np.ndarray], np.ndarray], nearest: int,
                  recall: float) -> int:
    """The number of parts in which queries find the share ``recall`` of their true neighbours.

    Measured on ``TRIED`` of the queries against all vectors, and two standard errors on the safe side."""
    tried = asked.orderBy(F.xxhash64("query"), "query").limit(TRIED).toArrow()
    if not len(tried):
        return 1
    queries, matrix = tried["query"].to_pylist(), _matrix(tried["vector"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [[] for _ in queries]
        for batch in batches:
            if len(batch):
                best = [sorted(a + b)[:nearest + 1] for a, b in zip(best, _hits(matrix, batch, nearest + 1))]
        yield _answers(queries, best)

    place = {q: np.argsort(row) for q, row in zip(queries, order(matrix))}  # of each part on the query's way
    needed = []
    for r in _merged(placed.mapInArrow(compare, f"query long, hits {HITS}"), nearest + 1).collect():
        others = [h["part"] for h in r["hits"] if h["vec_id"] != r["query"]][:nearest]
        if others:
            needed.append(place[r["query"]][others])
    parts = len(next(iter(place.values())))
    for probes in range(1, parts):
        shares = np.array([(n < probes).mean() for n in needed])
        if not needed or shares.mean() - 2 * shares.std() / len(shares) ** 0.5 >= recall:
            return probes
    return parts


def _answers(queries: list[int], hits: Iterable[list[tuple[float, int, int]]]) -> pa.RecordBatch:
    hit = pa.struct([("below", pa.float64()), ("vec_id", pa.int64()), ("part", pa.int32())])
    rows = [[dict(zip(("below", "vec_id", "part"), h)) for h in each] for each in hits]
    return pa.RecordBatch.from_arrays([pa.array(queries, pa.int64()), pa.array(rows, pa.list_(hit))], names=["query", "hits"])


def search(vectors: DataFrame, queries: DataFrame, nearest: int = 20, recall: float = 0.9) -> DataFrame:
    """The ``nearest`` found among ``vectors`` (vec_id, vector) for each of ``queries`` (the same
    columns, taken from the same table), without the query itself. On average at least the share
    ``recall`` of the true neighbours is among them.

    Returns query_id, rank from 1, vec_id and score, the inner product in double precision; ties go
    to the smaller vec_id. Fewer rows come back only if there are fewer candidates. An id that
    repeats with another vector takes part with each; a repeated query is answered once.
    """
    spark = vectors.sparkSession
    same = Window.partitionBy("vector").orderBy("vec_id")
    distinct = tables.saved(usable(vectors).distinct().withColumn("_place", F.row_number().over(same))
                            .where(F.col("_place") <= nearest + 1)
                            .groupBy("vector").agg(F.array_sort(F.collect_list("vec_id")).alias("ids"))
                            .withColumn("unit", F.get("ids", 0)))
    rows = distinct.count()
    if not rows:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    router = spark.sparkContext.broadcast(fit(distinct, rows))

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part = router.value.probabilities(_matrix(batch["vector"])).argmax(axis=1) if len(batch) else []
            yield batch.append_column("part", pa.array(part, pa.int32()))

    placed = tables.saved(distinct.mapInArrow(locate, "vector array<double>, ids array<long>, unit long, part int"))
    held = {r["part"]: (r["n"], r["ids"]) for r in placed.groupBy("part").agg(
        F.count("*").alias("n"), F.sum(F.size("ids")).alias("ids")).collect()}  # one row per part

    def order(matrix: np.ndarray) -> np.ndarray:
        """All parts for each vector, most probable first; parts without vectors come last."""
        likely = router.value.probabilities(matrix)
        likely[:, [p for p in range(likely.shape[1]) if p not in held]] = -1
        return np.argsort(-likely, axis=1, kind="stable")

    wanted = tables.saved(queries.select(F.col("vec_id").alias("query_id"), "vector").distinct().join(
        distinct.select("vector", F.col("unit").alias("query")), "vector"))
    asked = wanted.select("query", "vector").distinct()
    probes = probes_needed(placed, asked, order, nearest, recall)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = []
            for row in order(_matrix(batch["vector"])) if len(batch) else []:
                found, probed, to = 0, 0, []
                for part in map(int, row):
                    if part in held and (probed < probes or found <= nearest):
                        n, ids = held[part]
                        to += [part << 32 | block for block in range(-(-n // BLOCK))]
                        found, probed = found + ids, probed + 1
                cells.append(to)
            yield pa.RecordBatch.from_arrays([batch["query"], batch["vector"], pa.array(cells, pa.list_(pa.int64()))],
                                             names=["query", "vector", "cells"])

    def compare(asked: pa.Table, there: pa.Table) -> pa.Table:
        if not len(asked) or not len(there):
            return pa.Table.from_batches([_answers([], [])])
        return pa.Table.from_batches([_answers(asked["query"].to_pylist(), _hits(_matrix(asked["vector"]), there, nearest + 1))])

    blocks = F.coalesce(*[F.when(F.col("part") == p, -(-n // BLOCK)) for p, (n, _) in held.items()])
    index = placed.withColumn("cell", F.shiftleft(F.col("part").cast("long"), 32) + F.pmod(F.xxhash64("unit"), blocks))
    sent = (asked.mapInArrow(route, "query long, vector array<double>, cells array<long>")
            .select("query", "vector", F.explode("cells").alias("cell")))
    found = sent.groupBy("cell").cogroup(index.select("cell", "ids", "vector", "part").groupBy("cell")).applyInArrow(
        compare, f"query long, hits {HITS}")
    others = F.slice(F.filter("hits", lambda h: h["vec_id"] != F.col("query_id")), 1, nearest)
    return (wanted.select("query_id", "query").join(_merged(found, nearest + 1), "query")
            .select("query_id", F.posexplode(others).alias("place", "hit"))
            .select("query_id", (F.col("place") + 1).alias("rank"), "hit.vec_id", (-F.col("hit.below")).alias("score")))


def nearest_vectors(spark: SparkSession, root: str, every: int = 20) -> DataFrame:
    """The 20 nearest other vectors of each vector whose id is divisible by ``every``."""
    vectors = tables.read(spark, root, "embeddings").select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    return search(vectors, vectors.where(F.col("vec_id") % every == 0))
