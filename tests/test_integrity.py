"""Deletes, renames and upserts on the tiny marketplace: restrict, cascade and set-null rules."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from minimarket import BASE, ts, write_market

from mercato.functions.text import key_join
from mercato.plans import categories, fx, integrity
from mercato.plans.market import Market


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_delete_is_blocked_by_sold_variants(spark, tmp_path):
    merchants = BASE["merchants"] + [("Idle Co", "Dünmark", "TX-3", None, "company", 3)]
    products = BASE["products"] + [("SKU-3", "idle co ", "Home", None, "Vase", None, None, None, ts(1, 0), 0, 3)]
    variants = BASE["product_variants"] + [("SCU-3", "SKU-3", None, None, None, 4, D("9.00"), "USD", 3)]
    reviews = BASE["reviews"] + [("SKU-3", "ana@example.com", 5, None, ts(8), 3)]
    root = write_market(spark, str(tmp_path), merchants=merchants, products=products, product_variants=variants,
                        reviews=reviews)
    verdict = rows(integrity.delete_blockers(spark, root, country="dunmark"), "vendor_name", "blocked", "blocking_lines")
    assert verdict == [("Idle Co", False, 0), ("Lamp Co", True, 1)]
    removed = dict(rows(integrity.cascade_delete(spark, root, country="dunmark"), "table_name", "removed"))
    assert removed == {"merchants": 1, "products": 1, "product_variants": 1, "reviews": 1}


def test_cascade_leaves_no_orphans(spark, tmp_path):
    merchants = BASE["merchants"] + [("Idle Co", "Dünmark", "TX-3", None, "company", 3)]
    products = BASE["products"] + [("SKU-3", "Idle Co", "Home", None, "Vase", None, None, None, ts(1, 0), 0, 3)]
    variants = BASE["product_variants"] + [("SCU-3", "sku-3", None, None, None, 4, D("9.00"), "USD", 3)]
    root = write_market(spark, str(tmp_path), merchants=merchants, products=products, product_variants=variants)
    split = integrity.cascade_delete_split(Market(spark, root), "Dünmark")
    kept = {t: df for t, (df, _) in split.items()}
    orphans = key_join(kept["product_variants"], kept["products"].select("product_sku"),
                       [("product_sku", "product_sku")], "left_anti")
    assert orphans.count() == 0
    orphan_products = key_join(kept["products"], kept["merchants"].select("vendor_name"),
                               [("vendor_name", "vendor_name")], "left_anti")
    assert orphan_products.count() == 0


def test_set_null_makes_children_roots(spark, tmp_path):
    cats = [("Toys & Kids", None, None, None), ("Toys & Kids / Blocks", "toys & kids ", None, None),
            ("Home", None, None, None)]
    root = write_market(spark, str(tmp_path), categories=cats)
    got = rows(categories.nullify_references(spark, root), "category_name", "parent_category_name")
    assert got == [("Home", None), ("Toys & Kids / Blocks", None)]


def test_rename_follows_the_composite_key(spark, tmp_path):
    orders = BASE["shop_orders"] + [
        # made up for the test: an order shipped to the old country by a shopper who lives elsewhere
        ("ORD-3", "bo@example.com", "Dünmark", "Town", None, "1 Road", "Home", D("0"), ts(2), "OK", 3),
    ]
    root = write_market(spark, str(tmp_path), shop_orders=orders)
    got = dict(((t, c), n) for t, c, n in rows(integrity.cascade_key_update(spark, root), "table_name",
                                                 "column_name", "rewritten"))
    assert got == {("country_currency", "country_name"): 1, ("merchants", "country_name"): 1,
                   ("shop_orders", "shipping_country_name"): 1, ("shoppers", "country_name"): 1}


def test_rate_upsert_moves_time_only_for_changes(spark, tmp_path):
    root = write_market(spark, str(tmp_path))
    current = Market(spark, root).feeds.firsts("fx_rates").drop("_seq")
    batch = spark.createDataFrame(
        [("DUN", "PEL", D("0.100000")), ("PEL", "DUN", D("9.600000")), ("NEW", "DUN", D("2.000000"))],
        "from_currency string, to_currency string, rate decimal(18,6)")
    as_of = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
    got = {(r["from_currency"], r["to_currency"]): (r["rate"], r["updated_at"])
           for r in fx.merge_rates(current, batch, as_of).collect()}
    old = ts(1).replace(tzinfo=None)
    new = as_of.replace(tzinfo=None)
    assert got[("DUN", "PEL")] == (D("0.100000"), old)
    assert got[("PEL", "DUN")] == (D("9.600000"), new)
    assert got[("NEW", "DUN")] == (D("2.000000"), new)
    assert got[("DUN", "DUN")] == (D("1.000000"), old)
    assert len(got) == 5
