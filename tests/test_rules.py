"""Rule boundaries and worked examples on the tiny marketplace."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from minimarket import BASE, ts, write_market

from mercato.plans import catalog, categories, logistics, payments, reviews, sales


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_pricing_rounds_half_up_and_totals(spark, tmp_path):
    root = write_market(spark, str(tmp_path))
    priced = {r["order_code"]: r for r in sales.price_order_items(spark, root).collect()}
    # price 1.25 DUN, rate DUN->PEL 0.1: 0.125 rounds to 0.13; three units total 0.39
    assert priced["ORD-1"]["unit_price_customer"] == D("0.13")
    assert priced["ORD-1"]["customer_currency"] == "PEL"
    totals = dict(rows(catalog.refresh_order_totals(spark, root), "order_code", "total_amount"))
    assert totals["ORD-1"] == D("0.39")


def test_missing_pair_is_no_rate(spark, tmp_path):
    fx = [r for r in BASE["fx_rates"] if not (r[0] == "DUN" and r[1] == "PEL")]
    root = write_market(spark, str(tmp_path), fx_rates=fx)
    status = dict(rows(sales.price_order_items(spark, root), "order_code", "status"))
    assert status["ORD-1"] == "no_rate"  # only the opposite pair PEL->DUN exists


def test_keys_match_without_case_accents_trailing_spaces(spark, tmp_path):
    lines = [("ord-1 ", "scu-1", 3, D("0"), "USD", D("0"), None, ts(2, 13), 1)]
    shoppers = BASE["shoppers"][:1] + [("BO@example.com", "Bo Ek", "h2", dt.date(1991, 1, 1), None, "PELUNE ",
                                        ts(1), 34, '["1"]', 2)]
    root = write_market(spark, str(tmp_path), order_lines=lines, shoppers=shoppers)
    got = sales.price_order_items(spark, root).collect()
    assert [(r["order_code"], r["status"]) for r in got] == [("ord-1 ", "priced")]


def test_refund_rules(spark, tmp_path):
    pays = [("ORD-2", D("0"), "USD", r, "Card", ts(3, 14), i + 1)
            for i, r in enumerate([D("0"), D("380.00"), None, D("5"), D("381"), D("-1")])]
    root = write_market(spark, str(tmp_path), payments=pays)
    got = rows(payments.ingest_payments(spark, root), "ingest_seq", "rule")
    # amount is derived: ORD-2 is one line of 40.00 PEL at PEL->DUN 9.5, so 380.00 DUN; the first
    # passing payment wins the order
    assert got == [(1, None), (2, "duplicate"), (3, "duplicate"), (4, "partial_refund"),
                   (5, "partial_refund"), (6, "negative_refund")]


def test_shipment_dates_and_updates(spark, tmp_path):
    ships = [
        ("TRK-1", "ORD-1", "Fast Post", ts(2), ts(2), 1),          # shipped = ordered = delivered passes
        ("TRK-2", "ORD-2", "fast post ", None, ts(6, 9), 2),       # delivered with null shipped passes
        ("TRK-2", "ORD-1", "Fast Post", ts(3, 20), ts(6, 9), 3),   # update moving the order: refused
        ("TRK-3", "ORD-9", "Fast Post", ts(3, 20), None, 4),       # unknown order
        ("TRK-1", "ORD-1", "Slow Post", ts(2), ts(5), 5),          # accepted update
    ]
    root = write_market(spark, str(tmp_path), shipments=ships)
    final = rows(logistics.ingest_shipments(spark, root), "tracking_number", "carrier_name", "delivered_at")
    assert final == [("TRK-1", "Slow Post", ts(5).replace(tzinfo=None)),
                     ("TRK-2", "fast post ", ts(6, 9).replace(tzinfo=None))]
    counts = rows(logistics.carrier_delivered_counts(spark, root, more_than=0), "carrier_name", "delivered")
    assert counts == [("fast post", 1), ("slow post", 1)]


def test_review_after_latest_delivery_and_first_accepted(spark, tmp_path):
    orders = BASE["shop_orders"] + [("ORD-3", "bo@example.com", "Pélune", "Town", None, "1 Road", "Home",
                                     D("0"), ts(2), "OK", 3)]
    lines = BASE["order_lines"] + [("ORD-3", "SCU-1", 1, D("0"), "USD", D("0"), None, ts(2, 13), 3)]
    ships = BASE["shipments"] + [("TRK-3", "ORD-3", "Fast Post", ts(2, 20), ts(9), 3)]
    revs = [
        ("SKU-1", "bo@example.com", 5, None, ts(5), 1),   # before the latest delivery (day 9)
        ("sku-1", "BO@example.com", 4, None, ts(10), 2),  # valid: the first accepted of the pair
        ("SKU-1", "bo@example.com", 3, None, ts(11), 3),  # a second review of the pair
        ("SKU-2", "bo@example.com", 6, None, ts(11), 4),  # never bought
    ]
    root = write_market(spark, str(tmp_path), shop_orders=orders, order_lines=lines, shipments=ships, reviews=revs)
    got = rows(reviews.ingest_reviews(spark, root), "ingest_seq", "rule", "product_sku")
    assert got == [(1, "not_delivered", "SKU-1"), (2, None, "SKU-1"), (3, "duplicate", "SKU-1"),
                   (4, "not_purchased", "SKU-2")]


def test_category_tree_cycles_and_orphans(spark, tmp_path):
    cats = [("A", None, None, None), ("A / B", "a", None, None), ("C", "D", None, None), ("D", "C ", None, None),
            ("E", "Nowhere", None, None), ("F", "F", None, None)]
    root = write_market(spark, str(tmp_path), categories=cats)
    got = rows(categories.category_paths(spark, root), "category_name", "root_name", "depth", "path", "status")
    assert got == [
        ("A", "A", 0, "A", "ok"), ("A / B", "A", 1, "A > A / B", "ok"),
        ("C", None, None, None, "cycle"), ("D", None, None, None, "cycle"),
        ("E", "E", 0, "E", "orphan"), ("F", None, None, None, "cycle"),
    ]
    verdicts = rows(categories.ingest_categories(spark, root), "category_name", "rule")
    assert verdicts == [("A", None), ("A / B", None), ("C", None), ("D", None), ("E", "unknown_parent"),
                        ("F", "self_parent")]


def test_title_search_ignores_case_and_accents(spark, tmp_path):
    root = write_market(spark, str(tmp_path))
    assert rows(catalog.product_title_search(spark, root, term="EDITION"), "product_sku") == [("SKU-1",)]


def test_branded_reports_exclude_unbranded(spark, tmp_path):
    root = write_market(spark, str(tmp_path))
    brands = rows(catalog.brand_inventory_value(spark, root), "brand_name")
    assert brands == [("Glow",)]
