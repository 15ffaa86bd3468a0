"""The marketplace as the report jobs see it: counted feed rows plus the derived tables.

``Market`` wraps ``Feeds`` and memoizes (as lazy DataFrames) the shared building blocks that
several jobs read: sold lines, refreshed units sold and order totals, stock allocation, the final
shipment state, and the checked reviews and payments. Every job takes ``(spark, root)`` and
builds one ``Market``; nothing is collected to the driver.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.functions.text import key
from mercato.operators import pricing, stock
from mercato.sources.feeds import Feeds


class Market:
    def __init__(self, spark: SparkSession, root: str, given: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.feeds = Feeds(spark, root, given)

    # ---- pricing -------------------------------------------------------------------------
    @cached_property
    def priced(self) -> DataFrame:
        return pricing.priced_lines(self.feeds)

    @cached_property
    def sold(self) -> DataFrame:
        return (
            self.priced.filter(F.col("status") == "priced")
            .withColumn("spend", F.col("quantity") * F.col("unit_price_customer"))
            .withColumn("vendor_revenue", F.col("quantity") * F.col("unit_price"))
        )

    @cached_property
    def categories(self) -> DataFrame:
        """Counted categories, broadcast: a reference table of fixed size."""
        c = self.feeds.firsts("categories")
        return F.broadcast(c.select(F.col("category_name").alias("c_category_name"),
                                    F.col("parent_category_name").alias("c_parent"),
                                    F.col("_seq").alias("c_seq")))

    @cached_property
    def countries(self) -> DataFrame:
        return pricing.currencies(self.feeds, "")

    # ---- refreshed derived columns ------------------------------------------------------
    @cached_property
    def units_per_product(self) -> DataFrame:
        """Units over sold lines per product (``p_product_sku`` as in the product row)."""
        return self.sold.groupBy("p_product_sku").agg(F.sum("quantity").cast("bigint").alias("units_sold"))

    @cached_property
    def product_totals(self) -> DataFrame:
        """Every counted product with ``total_sold`` recomputed from its sold lines; products
        without any keep the supplied value."""
        p = self.feeds.firsts("products")
        return (
            p.join(self.units_per_product, p["product_sku"] == F.col("p_product_sku"), "left")
            .withColumn("total_sold", F.coalesce(F.col("units_sold"), F.col("total_sold").cast("bigint")))
            .drop("p_product_sku", "units_sold")
        )

    @cached_property
    def order_spend(self) -> DataFrame:
        """Sum of spend and the buyer currency per order with sold lines (order row spelling)."""
        return self.sold.groupBy("o_order_code").agg(
            F.sum("spend").alias("calc_total"),
            F.min("customer_currency").alias("order_currency"),
        )

    @cached_property
    def order_totals(self) -> DataFrame:
        o = self.feeds.firsts("shop_orders")
        return (
            o.join(self.order_spend, o["order_code"] == F.col("o_order_code"), "left")
            .withColumn("total_amount", F.coalesce(F.col("calc_total"), F.col("total_amount")).cast("decimal(12,2)"))
            .drop("o_order_code", "calc_total", "order_currency")
        )

    # ---- stock -----------------------------------------------------------------------------
    @cached_property
    def allocation(self) -> DataFrame:
        cand = self.sold.select(
            "ingest_seq", "order_code", "stock_control_unit", "quantity",
            F.col("v_stock_control_unit").alias("_variant"),
            F.col("v_stock_number").alias("_opening"),
        )
        return stock.allocate(cand, part="_variant", order="ingest_seq", quantity="quantity",
                              opening="_opening")

    @cached_property
    def closing_stock(self) -> DataFrame:
        """Every counted variant with ``stock_number`` = stock after its last allocated line,
        else its opening stock."""
        last = self.allocation.groupBy("_variant").agg(
            F.max_by("stock_after", "ingest_seq").alias("closing")
        )
        v = self.feeds.firsts("product_variants")
        return (
            v.join(last, v["stock_control_unit"] == F.col("_variant"), "left")
            .withColumn("stock_number", F.coalesce(F.col("closing"), F.col("stock_number").cast("bigint")))
            .drop("_variant", "closing")
        )

    # ---- logistics, reviews, payments --------------------------------------------------------
    @cached_property
    def shipments(self) -> DataFrame:
        from mercato.plans.logistics import shipment_events

        ev = shipment_events(self.feeds)
        return ev.final

    @cached_property
    def shipment_events(self):
        from mercato.plans.logistics import shipment_events

        return shipment_events(self.feeds)

    @cached_property
    def checked_reviews(self) -> DataFrame:
        from mercato.plans.reviews import check_reviews

        return check_reviews(self)

    @cached_property
    def accepted_reviews(self) -> DataFrame:
        return self.checked_reviews.filter(F.col("accepted"))

    @cached_property
    def checked_payments(self) -> DataFrame:
        from mercato.plans.payments import check_payments

        return check_payments(self)

    @cached_property
    def accepted_payments(self) -> DataFrame:
        return self.checked_payments.filter(F.col("accepted"))


def matches(col: str, value: str):
    """Text-key equality with a caller-supplied literal."""
    return key(col) == key(F.lit(value))
