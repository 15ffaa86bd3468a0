"""Sequential stock allocation per variant, done set-based where the data allows.

Semantics: per variant, lines are taken in arrival order; a line is accepted when the remaining
stock is at least its quantity, and then takes its quantity (a negative quantity gives stock
back). A rejected line takes nothing, so later smaller lines may still fit. Optionally a line
carries a *static* rule (a failure known before allocation) and a duplicate key: such lines never
take stock, and a line whose key was already accepted is a duplicate.

Plan:

1. **Prefix scan in buckets.** Assume no line is refused for stock. Then the lines that take
   stock are known up front, and each line's remaining stock is ``opening - prefix``. Prefix sums
   are computed per (variant, arrival bucket) with a window, and bucket offsets by a second window
   over the small per-bucket summaries. No variant's lines are ever gathered in one task, so a
   best-selling variant that holds a third of all lines costs no more than any other.
2. **Exact fold only after stock runs out.** A variant whose largest prefix exceeds its opening
   stock is *oversold*. Up to its first shortage the prefix sums hold; only the lines from there on are
   re-done by a sequential fold, which begins with the stock left then: partitioned by variant, sorted
   by arrival, and streamed through ``mapInPandas`` with O(1) state per variant (plus the keys that
   repeat), so memory stays bounded however hot the variant is.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.session import checkpoint_dir

# Ship the fold by value, so executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Arrival numbers per prefix-scan bucket.
BUCKET_SPAN = 1 << 15

FOLD_SCHEMA = "_line bigint, accepted boolean, rule string, stock_after bigint"


def _bucketed_prefix(df: DataFrame, part: str, order: str, value: str, flag: str) -> DataFrame:
    """Add ``_before`` (sum of ``value`` over earlier rows of the same ``part``), ``_max_incl``
    (per part: the largest inclusive prefix over rows where ``flag`` holds)."""
    b = df.withColumn("_bucket", F.floor(F.col(order) / F.lit(BUCKET_SPAN)))
    # The bucket comes first, so that sorting compares numbers: codes begin alike.
    wl = Window.partitionBy("_bucket", part).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    b = b.withColumn("_local", F.sum(value).over(wl))
    summary = b.groupBy("_bucket", part).agg(
        F.sum(value).alias("_bsum"),
        F.max(F.when(F.col(flag), F.col("_local"))).alias("_bmax"),
    )
    wb = Window.partitionBy(part).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn("_offset", F.coalesce(F.sum("_bsum").over(wb), F.lit(0)))
    wmax = Window.partitionBy(part)
    summary = summary.withColumn("_max_incl", F.max(F.col("_offset") + F.col("_bmax")).over(wmax))
    return (
        b.join(summary.select("_bucket", part, "_offset", "_max_incl"), ["_bucket", part])
        .withColumn("_before", F.col("_offset") + F.col("_local") - F.col(value))
        .drop("_bucket", "_local", "_offset")
    )


def running_total(df: DataFrame, part: str, order: str, value: str, name: str) -> DataFrame:
    """Add ``name``, the sum of ``value`` over a row and all earlier ones of its ``part``, without gathering
    a part in one task."""
    total = _bucketed_prefix(df.withColumn("_any", F.lit(True)), part, order, value, "_any")
    return total.withColumn(name, F.col("_before") + F.col(value)).drop("_any", "_before", "_max_incl")


def _with_takers(df: DataFrame, part: str, order: str) -> DataFrame:
    """Add ``_repeats`` (the row's ``_dkey`` occurs again in its ``part``), ``_takes`` (the row takes stock if none is
    refused for want of it: the first of its key without a ``_static`` rule) and ``_taken_at`` (that first row's
    ``order``). All come from one window, so each line is shuffled and sorted once."""
    # The hash comes first, so that sorting compares numbers: codes begin alike.
    same_key = Window.partitionBy(F.xxhash64(part, "_dkey"), part, "_dkey")
    passes = F.col("_static").isNull()
    df = df.withColumns({"_repeats": F.count(F.lit(1)).over(same_key) > 1,
                         "_taken_at": F.min(F.when(passes, F.col(order))).over(same_key)})
    return df.withColumn("_takes", passes & F.col(order).eqNullSafe(F.col("_taken_at")))


def _fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sequential allocation over rows sorted by (variant, arrival)."""
    cur = None
    stock = 0
    taken: set = set()
    for pdf in batches:
        n = len(pdf)
        acc = np.zeros(n, dtype=bool)
        rule = np.empty(n, dtype=object)
        after = np.zeros(n, dtype=np.int64)
        part = pdf["_part"].to_numpy()
        opening = pdf["_opening"].to_numpy()
        qty = pdf["_qty"].to_numpy()
        static = pdf["_static"].to_numpy()
        dkey = pdf["_dkey"].to_numpy()
        repeats = pdf["_repeats"].to_numpy()
        known = pdf["_known"].to_numpy()  # accepted before the first shortage
        for i in range(n):
            if part[i] != cur:
                cur = part[i]
                stock = int(opening[i])
                taken = set()
            q = int(qty[i])
            if stock < q:
                rule[i] = "no_stock"
            elif static[i] is not None:
                rule[i] = static[i]
            elif repeats[i] and (known[i] or dkey[i] in taken):
                rule[i] = "duplicate"
            else:
                acc[i] = True
                stock -= q
                if repeats[i]:
                    taken.add(dkey[i])
            after[i] = stock
        yield pd.DataFrame({"_line": pdf["_line"].to_numpy(), "accepted": acc, "rule": rule,
                            "stock_after": after})


def allocate(
    lines: DataFrame,
    *,
    part: str,
    order: str,
    quantity: str,
    opening: str,
    static_rule: str | None = None,
    dup_key: list[str] | None = None,
) -> DataFrame:
    """Allocate stock; returns ``lines`` plus ``accepted``, ``alloc_rule`` ('no_stock', the
    static rule, 'duplicate' or null) and ``stock_after``.

    ``part`` is a plain-string variant key, ``order`` a unique bigint arrival order, ``opening``
    the variant's opening stock. ``dup_key`` columns (plain strings) identify duplicates within a
    variant: a later line whose key was accepted before is a duplicate.
    """
    df = lines.withColumn("_static", F.col(static_rule) if static_rule else F.lit(None).cast("string"))
    if dup_key:
        df = df.withColumn("_dkey", F.concat_ws("\u0001", *[F.col(c) for c in dup_key]))
        df = _with_takers(df, part, order)
    else:
        df = df.withColumn("_dkey", F.lit("")).withColumn("_repeats", F.lit(False))
        df = df.withColumn("_takes", F.col("_static").isNull()).withColumn("_taken_at", F.lit(None).cast("bigint"))
    df = df.withColumn("_q", F.when(F.col("_takes"), F.col(quantity).cast("bigint")).otherwise(F.lit(0)))
    df = _bucketed_prefix(df, part, order, "_q", "_takes")
    # Both branches below read the scanned lines; a reliable checkpoint (shared checkpoint folder)
    # computes them once and survives a lost executor.
    checkpoint_dir(df.sparkSession)
    df = df.checkpoint(eager=True)
    safe = F.coalesce(F.col("_max_incl") <= F.col(opening).cast("bigint"), F.lit(True))

    remaining = F.col(opening).cast("bigint") - F.col("_before")
    # Each oversold variant's first line that finds too little stock, and what was taken before it.
    over = df.filter(~safe)
    short = over.filter(F.col("_takes") & (remaining < F.col("_q"))).groupBy(F.col(part).alias("_short_part")).agg(
        F.min(order).alias("_short_at"), F.min_by("_before", order).alias("_short_before"))
    over = over.join(short, F.col(part) == F.col("_short_part")).drop("_short_part")
    settled = F.col(order) < F.col("_short_at")
    plain = (
        df.filter(safe).unionByName(over.filter(settled).drop("_short_at", "_short_before"))
        .withColumn("accepted", F.col("_takes"))
        .withColumn(
            "alloc_rule",
            F.when(F.col("_takes"), F.lit(None).cast("string"))
            .when(remaining < F.col(quantity), "no_stock")
            .when(F.col("_static").isNotNull(), F.col("_static"))
            .otherwise("duplicate"),
        )
        .withColumn("stock_after", remaining - F.col("_q"))
    )

    over = over.filter(~settled)
    folded_in = (
        over.select(
            F.col(order).alias("_line"),
            F.col(part).alias("_part"),
            (F.col(opening).cast("bigint") - F.col("_short_before")).alias("_opening"),
            F.col(quantity).cast("bigint").alias("_qty"),
            "_static", "_dkey", "_repeats",
            F.coalesce(F.col("_taken_at") < F.col("_short_at"), F.lit(False)).alias("_known"),
        )
        .repartition("_part")
        .sortWithinPartitions("_part", "_line")
    )
    folded = folded_in.mapInPandas(_fold, FOLD_SCHEMA).withColumnRenamed("rule", "alloc_rule")
    exact = over.join(folded, over[order] == folded["_line"]).drop("_line")

    helper = ["_static", "_dkey", "_repeats", "_takes", "_taken_at", "_q", "_before", "_max_incl", "_short_at", "_short_before"]
    return plain.drop(*helper).unionByName(exact.drop(*helper))
