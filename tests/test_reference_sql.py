"""Sold-line reports against their DuckDB reference SQL, as multisets."""

from __future__ import annotations

import pytest

from mercato.plans import catalog, sales
from mercato.plans.sales_sql import REFERENCE_SQL, inline_text_keys
from mercato.testing.compare import diff, duckdb_rows

JOBS = {
    "price_order_items": sales.price_order_items,
    "category_sales": sales.category_sales,
    "category_revenue_share": sales.category_revenue_share,
    "order_total_reconciliation": sales.order_total_reconciliation,
    "high_spenders": sales.high_spenders,
    "customer_category_diversity": sales.customer_category_diversity,
    "vendor_customer_reach": sales.vendor_customer_reach,
    "approx_vendor_reach": sales.approx_vendor_reach,
    "line_price_gap": sales.line_price_gap,
    "average_basket_size": sales.average_basket_size,
    "domestic_spend": sales.domestic_spend,
    "sold_variants": sales.sold_variants,
    "top_exporting_vendors": sales.top_exporting_vendors,
    "global_vendors": sales.global_vendors,
    "top_selling_variants": sales.top_selling_variants,
    "refresh_total_sold": catalog.refresh_total_sold,
    "refresh_order_totals": catalog.refresh_order_totals,
    "daily_sales": sales.daily_sales,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference(spark, mid_root, name):
    cols, ref = duckdb_rows(mid_root, inline_text_keys(REFERENCE_SQL[name]))
    df = JOBS[name](spark, mid_root)
    assert df.columns == cols
    d = diff([tuple(r) for r in df.collect()], ref)
    assert not d, d


def test_stock_allocation_matches_row_model(spark, mid_root):
    from mercato.plans.sales_sql import SOLD_LINES

    _, rows = duckdb_rows(mid_root, inline_text_keys(
        SOLD_LINES + " SELECT ingest_seq, order_code, stock_control_unit, quantity, v_scu, stock_number "
                     "FROM sold ORDER BY v_scu, ingest_seq"))
    exp, cur, left = [], None, 0
    for seq, oc, scu, q, v, opening in rows:
        if v != cur:
            cur, left = v, opening
        ok = left >= q
        left -= q if ok else 0
        exp.append((seq, oc, scu, q, ok, left))
    got = [tuple(r) for r in catalog.allocate_stock(spark, mid_root).collect()]
    d = diff(got, exp)
    assert not d, d


def test_check_unique_matches_reference(spark, mid_root):
    from mercato.plans import integrity
    from mercato.plans.integrity_sql import CHECK_UNIQUE_SQL

    cols, ref = duckdb_rows(mid_root, inline_text_keys(CHECK_UNIQUE_SQL))
    df = integrity.check_unique(spark, mid_root)
    assert df.columns == cols
    d = diff([tuple(r) for r in df.collect()], ref)
    assert not d, d


def test_check_foreign_keys_matches_reference(spark, mid_root):
    from mercato.plans import integrity
    from mercato.plans.integrity_sql import CHECK_FOREIGN_KEYS_SQL

    cols, ref = duckdb_rows(mid_root, inline_text_keys(CHECK_FOREIGN_KEYS_SQL))
    df = integrity.check_foreign_keys(spark, mid_root)
    assert df.columns == cols
    d = diff([tuple(r) for r in df.collect()], ref)
    assert not d, d


CATALOG_JOBS = {
    "product_title_search": catalog.product_title_search,
    "never_ordered_products": catalog.never_ordered_products,
    "variants_above_category_average": catalog.variants_above_category_average,
}


@pytest.mark.parametrize("name", sorted(CATALOG_JOBS))
def test_catalog_and_customer_reports_match_reference(spark, mid_root, name):
    from mercato.plans.catalog_sql import REFERENCE_SQL as CATALOG_SQL

    cols, ref = duckdb_rows(mid_root, inline_text_keys(CATALOG_SQL[name]))
    df = CATALOG_JOBS[name](spark, mid_root)
    assert df.columns == cols
    d = diff([tuple(r) for r in df.collect()], ref)
    assert not d, d
