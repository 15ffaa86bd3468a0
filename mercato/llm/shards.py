"""Byte-balanced shards of indivisible groups by Karmarkar-Karp differencing.

Rows with equal text stay in one shard. A group starts as a partial partition that holds its bytes
in one part and nothing in the others. Again and again the two partial partitions with the largest
spread are combined, the largest part of one with the smallest of the other, until one is left.

That runs in tasks of bounded size: groups are dealt to cells, each cell is differenced by itself,
and the cells' partial partitions are then combined by the same rule, in as many levels as needed.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.llm import tables


def difference(parts: np.ndarray) -> np.ndarray:
    """Combines partial partitions (one row each, one column per part) into one.

    Returns, in the shape of ``parts``, the final part that each given part goes to.
    """
    n, k = parts.shape
    places = np.argsort(-parts, axis=1, kind="stable")
    sums = list(np.take_along_axis(parts, places, axis=1))
    heap = [(int(s[-1] - s[0]), i) for i, s in enumerate(sums)]
    heapq.heapify(heap)
    merged = []
    while len(heap) > 1:
        _, a = heapq.heappop(heap)
        _, b = heapq.heappop(heap)
        total = sums[a] + sums[b][::-1]
        order = np.argsort(-total, kind="stable")
        sums[a] = sums[b] = None
        heapq.heappush(heap, (int(total[order[-1]] - total[order[0]]), len(sums)))
        sums.append(total[order])
        merged.append((a, b, order))
    goes = np.empty((n + len(merged), k), dtype=np.int32)
    goes[-1] = np.arange(k)
    for i in range(len(merged) - 1, -1, -1):
        a, b, order = merged[i]
        final = np.empty(k, dtype=np.int32)
        final[order] = goes[n + i]
        goes[a], goes[b] = final, final[::-1]
    out = np.empty((n, k), dtype=np.int32)
    np.put_along_axis(out, places, goes[:n], axis=1)
    return out


def _combined(units: DataFrame, shards: int, cells: int) -> DataFrame:
    """``units`` (unit, part, bytes) dealt to cells; adds the cell and the unit's part in it."""
    def combine(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["unit", "part"], ignore_index=True)
        row, _ = pd.factorize(pdf["unit"])
        parts = np.zeros((row.max() + 1, shards), dtype=np.int64)
        parts[row, pdf["part"]] = pdf["bytes"]
        return pdf.assign(shard=difference(parts)[row, pdf["part"]])

    dealt = units.withColumn("cell", F.pmod(F.xxhash64("unit"), F.lit(cells)))
    return tables.saved(dealt.groupBy("cell").applyInPandas(
        combine, "unit long, part int, bytes long, cell long, shard int"))


def assign(groups: DataFrame, shards: int, per_cell: int = 20_000) -> DataFrame:
    """``groups`` (unit long, bytes long), one row per unit, as (unit, shard)."""
    cells = -(-groups.count() // per_cell) or 1
    level = _combined(groups.select("unit", F.lit(0).alias("part"), "bytes"), shards, cells)
    placed = level.select("unit", "cell", "shard")
    while cells > 1:
        sums = level.groupBy(F.col("cell").alias("unit"), F.col("shard").alias("part")).agg(
            F.sum("bytes").alias("bytes"))
        cells = -(-cells // per_cell)
        level = _combined(sums, shards, cells)
        above = level.select(F.col("unit").alias("cell"), F.col("part").alias("shard"),
                             F.col("cell").alias("next_cell"), F.col("shard").alias("next_shard"))
        placed = placed.join(above, ["cell", "shard"]).select(
            "unit", F.col("next_cell").alias("cell"), F.col("next_shard").alias("shard"))
    return placed.select("unit", "shard")


def numbered(rows: DataFrame, part: str, order: list[str], name: str, per_task: int = 100_000) -> DataFrame:
    """Adds a gapless number from 0 within each value of ``part``, without gathering a part in one task."""
    chunks = -(-rows.count() // per_task) or 1
    rows = rows.withColumn("_chunk", F.pmod(F.xxhash64(*order), F.lit(chunks)))
    before = Window.partitionBy(part).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(part, "_chunk").agg(F.count("*").alias("_n")).select(
        part, "_chunk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy(part, "_chunk").orderBy(*order)) - 1
    return (rows.withColumn("_place", place).join(starts, [part, "_chunk"])
            .withColumn(name, F.col("_start") + F.col("_place")).drop("_chunk", "_start", "_place"))


def document_shards(spark: SparkSession, root: str, shards: int = 24) -> DataFrame:
    """Every document's shard and its place there, with shard sizes in bytes as equal as can be.

    A document weighs its text's UTF-8 bytes plus 8; null and empty texts weigh 8 and form one
    group. Groups are told apart by a 64-bit hash: should two texts ever share one, they only stay
    together. Documents with the same id are placed one by one.
    """
    text = F.coalesce("text", F.lit(""))
    docs = tables.saved(tables.read(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + F.lit(8)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("unit")))
    groups = tables.saved(docs.groupBy("unit").agg(F.sum("size").alias("bytes")))
    placed = tables.saved(docs.join(assign(groups, shards), "unit").drop("unit"))
    return numbered(placed, "shard", ["doc_id", "text_crc32"], "slot").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
