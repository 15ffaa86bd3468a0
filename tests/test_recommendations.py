"""Recommendations against a plain model with exact fractions."""

from __future__ import annotations

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import permutations

import pytest

from mercato.plans import sales
from mercato.plans.market import Market


@pytest.mark.parametrize("companions", [2, 10])
def test_recommendations(spark, small_root, companions):
    orders, bought = defaultdict(set), defaultdict(set)
    for email, order, sku in Market(spark, small_root).sold.select("u_email", "o_order_code", "p_product_sku").collect():
        orders[order].add(sku)
        bought[email].add(sku)
    held = Counter(sku for skus in orders.values() for sku in skus)
    shared = Counter(pair for skus in orders.values() for pair in permutations(skus, 2))
    close = defaultdict(list)
    for (a, b), n in shared.items():
        if n >= 3:
            close[a].append((-Fraction(n, held[a] * held[b]), -n, b))
    want = []
    for email, skus in bought.items():
        scores = Counter()
        for a in skus:
            for _, n, b in sorted(close[a])[:companions]:
                scores[b] -= n
        best = sorted((-n, b) for b, n in scores.items() if b not in skus)[:5]
        want += [(email, b, -n, rank) for rank, (n, b) in enumerate(best, 1)]
    got = sales.recommend_products(spark, small_root, companions=companions)
    assert want and sorted(map(tuple, got.collect())) == sorted(want)
