"""Physical plans: no cartesian products, pruned scans of the line fact, broadcast reference data."""

from __future__ import annotations

import contextlib
import io

import pytest

from mercato.plans import integrity, reviews, sales
from mercato.plans.market import Market


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


# Jobs that write return stored rows, so their joins show only in the plans of what they write.
WRITTEN = {
    "stock": lambda m: [m.allocation, m.closing_stock],
    "reviews": lambda m: [m.checked_reviews],
    "deletes": lambda m: [df for pair in integrity.cascade_delete_split(m, integrity.DELETE_COUNTRY).values() for df in pair],
}


@pytest.mark.parametrize("frames", WRITTEN.values(), ids=WRITTEN)
def test_no_cartesian_product_in_written_tables(spark, small_root, frames):
    for df in frames(Market(spark, small_root)):
        plan = plan_of(df)
        assert "CartesianProduct" not in plan
        assert "BroadcastNestedLoopJoin" not in plan


def test_line_scan_is_pruned(spark, small_root):
    plan = plan_of(sales.category_sales(spark, small_root))
    scans = [ln for ln in plan.splitlines() if "ReadSchema" in ln and "ingest_seq" in ln and "quantity" in ln]
    assert scans, plan
    assert all("received_at" not in ln and "unit_price" not in ln for ln in scans)


def test_reference_tables_are_broadcast(spark, small_root):
    plan = plan_of(sales.price_order_items(spark, small_root))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_sold_lines_are_looked_up_and_not_sorted_for_nothing(spark, small_root):
    plan = plan_of(sales.sold_variants(spark, small_root))
    assert "WindowGroupLimit" not in plan  # a sort of all rows before the shuffle
    assert "ShuffledHashJoin" in plan


def test_lines_are_shuffled_once_by_variant_and_once_by_order(spark, small_root):
    steps = plan_of(sales.price_order_items(spark, small_root)).split("\n\n")
    assert sum("Exchange\n" in step and "quantity#" in step for step in steps) == 2
