"""Pricing of order lines and the "sold lines" every sales report reads.

A line is priced from three lookups:

* its variant -> product -> merchant -> merchant country's currency (the *from* currency),
* its order -> buyer (shoppers.email) -> buyer country's currency (the *to* currency),
* the current rate of the directed pair (from, to); no inversion or triangulation.

``unit_price`` is the variant's price in the merchant's currency, ``customer_currency`` the
buyer's, and ``unit_price_customer = round(price * rate, 2)`` (half away from zero, exact
decimals). The first missing link decides the status: ``no_variant``, ``no_currency``,
``no_rate``; otherwise ``priced``. Priced lines are the *sold lines*.

Plan shape: the variant and order dimensions are joined at dimension scale first, so the line
fact meets exactly two shuffled joins (by variant, by order). The two reference tables
(countries, rates) are broadcast; their size is fixed by the model. A hot variant is split by
AQE's skew-join handling. A dimension has one row for each key, so lines look it up in a hash table for
each partition and are not sorted. The shuffle by order also brings repeated lines together, so that
finding the ones that count takes no shuffle of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.functions.text import key, key_join
from mercato.sources.feeds import Feeds, first_per_value


def prefixed(df: DataFrame, prefix: str, cols: list[str] | None = None) -> DataFrame:
    cols = cols if cols is not None else df.columns
    return df.select(*[F.col(c).alias(prefix + c) for c in cols])


def currencies(feeds: Feeds, prefix: str) -> DataFrame:
    """Country -> currency, broadcast (fixed-size reference table)."""
    cc = feeds.firsts("country_currency").select(
        F.col("country_name").alias(prefix + "cc_country"),
        F.col("currency_code").alias(prefix + "currency"),
    )
    return F.broadcast(cc)


def variant_dim(feeds: Feeds) -> DataFrame:
    """Counted variants with their product, merchant and merchant currency (``v_`` / ``p_`` /
    ``m_`` prefixes; ``from_currency`` and ``from_country``, the country as spelled in the
    currency table)."""
    v = prefixed(feeds.firsts("product_variants"), "v_")
    p = prefixed(feeds.firsts("products"), "p_")
    m = prefixed(feeds.firsts("merchants"), "m_")
    cc = currencies(feeds, "f_")
    vp = key_join(v, p, [("v_product_sku", "p_product_sku")], "left", unique_right=True)
    vpm = key_join(vp, m, [("p_vendor_name", "m_vendor_name")], "left")
    return (
        key_join(vpm, cc, [("m_country_name", "f_cc_country")], "left", broadcast_right=True)
        .withColumnRenamed("f_currency", "from_currency")
        .withColumnRenamed("f_cc_country", "from_country")
    )


def order_dim(feeds: Feeds) -> DataFrame:
    """Counted orders with their buyer and the buyer's currency (``o_`` / ``u_`` prefixes;
    ``to_currency`` and ``to_country``)."""
    o = prefixed(feeds.firsts("shop_orders"), "o_")
    u = prefixed(feeds.firsts("shoppers"), "u_")
    cc = currencies(feeds, "t_")
    ou = key_join(o, u, [("o_user_email", "u_email")], "left", unique_right=True)
    return (
        key_join(ou, cc, [("u_country_name", "t_cc_country")], "left", broadcast_right=True)
        .withColumnRenamed("t_currency", "to_currency")
        .withColumnRenamed("t_cc_country", "to_country")
    )


def rates(feeds: Feeds) -> DataFrame:
    fx = feeds.firsts("fx_rates").select(
        F.col("from_currency").alias("fx_from"),
        F.col("to_currency").alias("fx_to"),
        F.col("rate").alias("fx_rate"),
    )
    return F.broadcast(fx)


def price_status(
    variant: Column, product: Column, merchant: Column, from_cur: Column,
    order: Column, buyer: Column, to_cur: Column, rate: Column,
) -> Column:
    """First missing link of the pricing chain, else ``priced``."""
    return (
        F.when(variant.isNull() | product.isNull() | merchant.isNull() | from_cur.isNull(), "no_variant")
        .when(order.isNull() | buyer.isNull() | to_cur.isNull(), "no_currency")
        .when(rate.isNull(), "no_rate")
        .otherwise("priced")
    )


def convert(price: Column, rate: Column) -> Column:
    """``round(price * rate, 2)`` on exact decimals (HALF_UP rounds halves away from zero)."""
    return F.round(price * rate, 2).cast("decimal(12,2)")


def attach_prices(lines: DataFrame, vdim: DataFrame, odim: DataFrame, fx: DataFrame, firsts: bool = False) -> DataFrame:
    """Join lines (``order_code``, ``stock_control_unit``) to both dimensions and the rate, and
    add ``status``, ``unit_price``, ``customer_currency``, ``unit_price_customer``. With ``firsts``, only the
    line with the lowest ``ingest_seq`` per order and variant is kept."""
    joined = lines.withColumns({"_variant_key": key("stock_control_unit"), "_order_key": key("order_code")})
    joined = key_join(joined, vdim, [("_variant_key", "v_stock_control_unit")], "left", unique_right=True, folded=True)
    if firsts:
        joined = first_per_value(joined.repartition("_order_key"), ["_order_key", "_variant_key"])
    joined = key_join(joined, odim, [("_order_key", "o_order_code")], "left", unique_right=True, folded=True)
    joined = joined.drop("_variant_key", "_order_key")
    joined = key_join(joined, fx, [("from_currency", "fx_from"), ("to_currency", "fx_to")], "left",
                      broadcast_right=True)
    status = price_status(
        F.col("v_stock_control_unit"), F.col("p_product_sku"), F.col("m_vendor_name"),
        F.col("from_currency"), F.col("o_order_code"), F.col("u_email"), F.col("to_currency"),
        F.col("fx_rate"),
    )
    priced = status == "priced"
    return (
        joined.withColumn("status", status)
        .withColumn("unit_price", F.when(priced, F.col("v_price")))
        .withColumn("customer_currency", F.when(priced, F.col("to_currency")))
        .withColumn("unit_price_customer", F.when(priced, convert(F.col("v_price"), F.col("fx_rate"))))
    )


def priced_lines(feeds: Feeds) -> DataFrame:
    """Every counted line (lowest ``ingest_seq`` per order and variant) with its prices and
    status, and all dimension columns for downstream reports."""
    lines = feeds.raw("order_lines").drop("unit_price", "customer_currency", "unit_price_customer")
    return attach_prices(lines, variant_dim(feeds), order_dim(feeds), rates(feeds), firsts=True)


def sold_lines(feeds: Feeds) -> DataFrame:
    """The priced lines, with ``spend = quantity * unit_price_customer`` and
    ``vendor_revenue = quantity * unit_price``."""
    return (
        priced_lines(feeds)
        .filter(F.col("status") == "priced")
        .withColumn("spend", F.col("quantity") * F.col("unit_price_customer"))
        .withColumn("vendor_revenue", F.col("quantity") * F.col("unit_price"))
    )
