"""Sketch-based and quantile reports against exact brute-force answers."""

from __future__ import annotations

import math

from mercato.plans import logistics, sales
from mercato.plans.market import Market


def test_reach_sketch_within_bounds(spark, mid_root):
    exact = dict((r[0], r[1]) for r in sales.vendor_customer_reach(spark, mid_root).collect())
    approx = dict((r[0], r[1]) for r in sales.approx_vendor_reach(spark, mid_root).collect())
    assert set(exact) == set(approx)
    for vendor, n in exact.items():
        if n < 100:
            assert approx[vendor] == n, vendor
        else:
            assert abs(approx[vendor] - n) <= 0.05 * n, vendor


def test_delivery_quantiles_match_ranks(spark, mid_root):
    from mercato.functions.dates import day_boundaries
    from mercato.functions.text import fold_label
    from pyspark.sql import functions as F

    s = Market(spark, mid_root).shipments.filter(F.col("delivered_at").isNotNull() & F.col("shipped_at").isNotNull())
    days = s.select(fold_label("carrier_name").alias("c"),
                    day_boundaries(F.col("shipped_at"), F.col("delivered_at")).alias("d")).collect()
    per: dict[str, list[int]] = {}
    for c, d in days:
        per.setdefault(c, []).append(d)
    got = {r["carrier_name"]: r for r in logistics.carrier_delivery_quantiles(spark, mid_root).collect()}
    assert set(got) == set(per)
    for c, values in per.items():
        values.sort()
        n = len(values)
        assert got[c]["deliveries"] == n
        assert got[c]["p50_days"] == values[math.ceil(0.5 * n) - 1]
        assert got[c]["p90_days"] == values[math.ceil(0.9 * n) - 1]
