"""Values of the cohort, basket, currency, stock-cover and cube reports, worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from minimarket import BASE, ts, write_market

from mercato.plans import catalog, sales


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=str)


def order(n: int, buyer: str, at: dt.datetime) -> tuple:
    return (f"ORD-{n}", f"{buyer}@example.com", "Pélune", "Town", None, "1 Road", "Home", D("0.00"), at, "OK", n)


def line(n: int, code: int, scu: str, quantity: int = 1) -> tuple:
    return (f"ORD-{code}", scu, quantity, D("0.00"), "USD", D("0.00"), None, ts(20), n)


def test_currency_exposure(spark, tmp_path):
    root = write_market(spark, str(tmp_path))
    got = rows(sales.currency_exposure(spark, root), "merchant_currency", "buyer_currency", "lines", "revenue", "spend")
    assert got == [("DUN", "PEL", 1, D("3.75"), D("0.39")), ("PEL", "DUN", 1, D("40.00"), D("380.00"))]


def test_products_bought_together(spark, tmp_path):
    orders = [order(n, "ana", ts(2)) for n in range(1, 6)]
    lines = [line(n, n, "SCU-1") for n in range(1, 5)] + [line(10 + n, n, "SCU-2") for n in (1, 2, 3, 5)]
    root = write_market(spark, str(tmp_path), shop_orders=orders, order_lines=lines)
    got = rows(sales.bought_together(spark, root), "product_sku_a", "product_sku_b", "orders", "lift")
    assert got == [("SKU-1", "SKU-2", 3, 3 * 5 / (4 * 4))]
    assert rows(sales.bought_together(spark, root, min_orders=4), "orders") == []


def test_stock_cover_counts_recent_demand(spark, tmp_path):
    variants = BASE["product_variants"] + [("SCU-3", "SKU-2", None, None, None, 7, D("1.00"), "USD", 3)]
    root = write_market(spark, str(tmp_path), product_variants=variants)
    # ORD-1 (3 of SCU-1) was created exactly 30 days before; ORD-2 after.
    got = rows(catalog.stock_cover(spark, root, as_of=ts(2) + dt.timedelta(days=30)),
               "stock_control_unit", "stock_number", "units", "cover_days")
    assert got == [("SCU-1", 2, 3, 20.0), ("SCU-2", 99, 1, 2970.0), ("SCU-3", 7, 0, None)]


def test_deleted_brand_leaves_products_unbranded(spark, tmp_path):
    root = write_market(spark, str(tmp_path / "feeds"))
    out = str(tmp_path / "store")
    assert rows(catalog.delete_brand(spark, root, "GLÖW ", out), "product_sku", "brand_name") == [
        ("SKU-1", None), ("SKU-2", None)]
    assert rows(catalog.delete_brand(spark, root, "Other", out), "brand_name") == [("Glow",), (None,)]


def test_cube_totals(spark, tmp_path):
    root = write_market(spark, str(tmp_path))
    got = {(r["month"], r["root_name"], r["country_name"]): (r["lines"], r["units"], r["revenue"], r["unconverted"])
           for r in sales.sales_cube(spark, root, "PEL").collect()}
    # 3 x round(1.25 x 0.1, 2) = 0.39 PEL and 1 x 40.00 PEL
    assert got[None, None, None] == (2, 4, D("40.39"), 0)
    assert got[dt.date(2025, 3, 1), "Home", "Pélune"] == (1, 3, D("0.39"), 0)
    assert len(got) == 2 * 2 * 3
    fx = [r for r in BASE["fx_rates"] if not (r[0] == "DUN" and r[1] == "DUN")]
    root = write_market(spark, str(tmp_path / "gap"), fx_rates=fx)
    total = sales.sales_cube(spark, root, "DUN").where("month is null and root_name is null and country_name is null").first()
    assert (total["lines"], total["revenue"], total["unconverted"]) == (2, D("380.00"), 1)
