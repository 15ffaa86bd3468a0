"""A tiny hand-written marketplace for rule tests.

All rows are made up for the tests. ``write_market`` writes the twelve feeds as Parquet under a
folder; tests pass overrides to add or replace rows of a feed.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from mercato.sources.feeds import SCHEMAS

UTC = dt.timezone.utc


def ts(day: int, hour: int = 12) -> dt.datetime:
    return dt.datetime(2025, 3, day, hour, tzinfo=UTC)


BASE = {
    "country_currency": [("Dünmark", "DUN"), ("Pélune", "PEL")],
    "fx_rates": [
        ("DUN", "DUN", D("1.000000"), ts(1)), ("PEL", "PEL", D("1.000000"), ts(1)),
        ("DUN", "PEL", D("0.100000"), ts(1)), ("PEL", "DUN", D("9.500000"), ts(1)),
    ],
    "categories": [("Home", None, None, None), ("Home / Lamps", "Home", None, None)],
    "shoppers": [
        ("ana@example.com", "Ana Lind", "h1", dt.date(1990, 1, 1), None, "Dünmark", ts(1), 35, '["5551234"]', 1),
        ("bo@example.com", "Bo Ek", "h2", dt.date(1991, 1, 1), None, "Pélune", ts(1), 34, '["5559876"]', 2),
    ],
    "merchants": [
        ("Lamp Co", "Dünmark", "TX-1", dt.date(2020, 1, 1), "company", 1),
        ("Pel Shop", "Pélune", "TX-2", None, "company", 2),
    ],
    "products": [
        ("SKU-1", "Lamp Co", "Home / Lamps", "Glow", "Desk Lamp Édition", None, None, None, ts(1, 0), 0, 1),
        ("SKU-2", "Pel Shop", "Home", None, "Rug", None, None, None, ts(1, 0), 0, 2),
    ],
    "product_variants": [
        ("SCU-1", "SKU-1", None, None, None, 5, D("1.25"), "USD", 1),
        ("SCU-2", "SKU-2", None, None, None, 100, D("40.00"), "USD", 2),
    ],
    "shop_orders": [
        ("ORD-1", "bo@example.com", "Pélune", "Town", None, "1 Road", "Home", D("0.00"), ts(2), "OK", 1),
        ("ORD-2", "ana@example.com", "Dünmark", "City", None, "2 Road", "Home", D("0.00"), ts(3), "OK", 2),
    ],
    "order_lines": [
        ("ORD-1", "SCU-1", 3, D("0.00"), "USD", D("0.00"), D("18.00"), ts(2, 13), 1),
        ("ORD-2", "SCU-2", 1, D("0.00"), "USD", D("0.00"), None, ts(3, 13), 2),
    ],
    "payments": [
        ("ORD-1", D("0.00"), "USD", D("0.00"), "Card", ts(2, 14), 1),
        ("ORD-2", D("0.00"), "USD", D("0.00"), "Card", ts(3, 14), 2),
    ],
    "shipments": [
        ("TRK-1", "ORD-1", "Fast Post", ts(2, 20), ts(4, 9), 1),
        ("TRK-2", "ORD-2", "Fast Post", ts(3, 20), ts(6, 9), 2),
    ],
    "reviews": [
        ("SKU-1", "bo@example.com", 4, None, ts(5), 1),
        ("SKU-2", "ana@example.com", 2, None, ts(7), 2),
    ],
}


def write_market(spark, folder: str, **overrides) -> str:
    for name, rows in {**BASE, **overrides}.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/{name}.parquet")
    return folder
