"""Payment intake and the payment reports.

A payment's amount and currency are derived, replacing what the client sent: the amount is its
order's refreshed total (spend over the order's sold lines) and the currency the lines' buyer
currency. First failure wins: ``no_lines`` (no priced line, unknown orders included),
``bad_amount`` (amount <= 0), ``negative_refund``, ``partial_refund`` (refund neither 0 nor the
whole amount; null passes), ``too_long`` (method over 30 characters), ``duplicate`` (an earlier
accepted payment of the same order). Only ``duplicate`` depends on other rows, and only on the
first row of the order that passes the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.functions.text import char_len, fold_label, key, key_join
from mercato.operators.ids import assign_ids
from mercato.plans.market import Market
from mercato.sources import snapshot

METHOD_MAX_LEN = 30


def check_payments(m: Market) -> DataFrame:
    p = m.feeds.rows("payments").drop("amount", "currency")
    totals = m.order_spend.select(F.col("o_order_code").alias("_order"),
                                  F.col("calc_total").cast("decimal(12,2)").alias("amount"),
                                  F.col("order_currency").alias("currency"))
    j = key_join(p, totals, [("order_code", "_order")], "left", unique_right=True)
    refund = F.col("refund_amount")
    static = (
        F.when(F.col("_order").isNull(), "no_lines")
        .when(F.col("amount") <= 0, "bad_amount")
        .when(F.coalesce(refund < 0, F.lit(False)), "negative_refund")
        .when(F.coalesce((refund != 0) & (refund != F.col("amount")), F.lit(False)), "partial_refund")
        .when(char_len("method_type") > METHOD_MAX_LEN, "too_long")
    )
    j = j.withColumn("_static", static)
    w = Window.partitionBy(key("order_code"))
    j = j.withColumn("_first_ok", F.min(F.when(F.col("_static").isNull(), F.col("ingest_seq"))).over(w))
    rule = F.when(F.col("_static").isNotNull(), F.col("_static")).when(
        F.col("_first_ok") < F.col("ingest_seq"), "duplicate")
    return j.select(
        "ingest_seq", "order_code", "amount", "currency", "refund_amount", "method_type", "created_at",
        F.col("_order").alias("o_order_code"), rule.isNull().alias("accepted"), rule.alias("rule"),
    )


def ingest_payments(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every payment row with its derived amount and currency and its verdict. Accepted payments,
    numbered in arrival order, and the quarantine are written as a snapshot version."""
    checked = snapshot.judged(spark, "ingest-payments", "payments", Market(spark, root).checked_payments.drop("o_order_code"),
                              out, lambda accepted: assign_ids(accepted, "ingest_seq", "payment_id"))
    return checked.select("ingest_seq", "order_code", "amount", "currency", "refund_amount", "accepted", "rule")


def refunds_by_method(spark: SparkSession, root: str) -> DataFrame:
    """Refunded total per payment method (methods folded: case and trailing spaces)."""
    m = Market(spark, root)
    return (
        m.accepted_payments.groupBy(fold_label("method_type").alias("method_type"))
        .agg(F.sum("refund_amount").cast("decimal(22,2)").alias("total_refund"))
        .orderBy(F.col("total_refund").desc_nulls_last(), "method_type")
    )


CANCELLED = "CANCELED"


def cancellations_by_method(spark: SparkSession, root: str, status: str = CANCELLED) -> DataFrame:
    """Cancelled orders that have a payment, per payment method."""
    m = Market(spark, root)
    o = m.feeds.firsts("shop_orders").filter(fold_label("order_status") == fold_label(F.lit(status)))
    j = m.accepted_payments.join(o.select(F.col("order_code").alias("_oc")), F.col("o_order_code") == F.col("_oc"))
    return (
        j.groupBy(fold_label("method_type").alias("method_type"))
        .agg(F.count_distinct("_oc").alias("cancelled"))
        .orderBy(F.col("cancelled").desc(), "method_type")
    )


def payment_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Paid entries (no refund, positive amount) and refunded entries (the refund)."""
    m = Market(spark, root)
    p = m.accepted_payments
    role = F.when((F.col("refund_amount") == 0) & (F.col("amount") > 0), "paid").when(
        F.col("refund_amount") > 0, "refunded")
    amount = F.when(F.col("refund_amount") > 0, F.col("refund_amount")).otherwise(F.col("amount"))
    return (
        p.withColumn("role", role)
        .filter(F.col("role").isNotNull())
        .select("order_code", "method_type", amount.cast("decimal(12,2)").alias("amount"), "role")
        .distinct()
        .orderBy("order_code", "role")
    )


def refunded_low_rating_orders(spark: SparkSession, root: str, below: int = 3) -> DataFrame:
    """Each sold line of a refunded order paired with each low accepted review of its buyer.

    The pairs are the output, so they are produced; the join runs on the buyer key, hashed, and a
    buyer with very many orders and reviews is split by AQE's skew handling.
    """
    m = Market(spark, root)
    refunded = m.accepted_payments.filter(F.col("refund_amount") > 0).select(
        F.col("o_order_code").alias("_oc"), "refund_amount")
    lines = m.sold.join(refunded, F.col("o_order_code") == F.col("_oc")).select(
        "o_order_code", "o_user_email", "m_vendor_name", "refund_amount")
    low = m.accepted_reviews.filter(F.col("rating") < below).select(F.col("user_email").alias("_r_email"), "rating")
    return (
        key_join(lines, low, [("o_user_email", "_r_email")])
        .select(F.col("o_order_code").alias("order_code"), F.col("m_vendor_name").alias("vendor_name"),
                "refund_amount", "rating")
    )
