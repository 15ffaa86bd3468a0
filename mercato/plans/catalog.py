"""Catalog, brand and inventory reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.functions.dates import AS_OF, instant, utc_day
from mercato.functions.text import contains_ci_ai, key, key_join
from mercato.plans.ingest import Intake
from mercato.plans.market import Market, matches
from mercato.session import checkpoint_dir
from mercato.sources import snapshot


def _known_merchant(m: Market, products: DataFrame) -> DataFrame:
    vendors = m.feeds.firsts("merchants").select(F.col("vendor_name").alias("_m_vendor"))
    return key_join(products, vendors, [("vendor_name", "_m_vendor")], "left_semi")


def refresh_total_sold(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every product's units sold over all its variants; unsold products keep their value. The
    refreshed products are written as a snapshot version."""
    products = Market(spark, root).product_totals.drop("_seq")
    return snapshot.publish(spark, "refresh-total-sold", {"products": products}, out)["products"].select(
        "product_sku", "total_sold")


def refresh_order_totals(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every order's total recomputed from its sold lines; orders without any keep theirs. The
    refreshed orders are written as a snapshot version."""
    orders = Market(spark, root).order_totals.drop("_seq")
    return snapshot.publish(spark, "refresh-order-totals", {"orders": orders}, out)["orders"].select(
        "order_code", "total_amount")


def allocate_stock(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stock allocation of every sold line in arrival order, with the stock left after it. The
    variants with their closing stock are written as a snapshot version."""
    m = Market(spark, root)
    checkpoint_dir(spark)
    m.allocation = m.allocation.checkpoint()
    snapshot.publish(spark, "allocate-stock", {"product_variants": m.closing_stock.drop("_seq")}, out)
    return m.allocation.select("ingest_seq", "order_code", "stock_control_unit", "quantity", "accepted",
                               F.col("stock_after").cast("bigint").alias("stock_after"))


def _branded_variants(m: Market) -> DataFrame:
    """Counted variants of branded products with a known merchant, with closing stock and the
    product's refreshed units sold."""
    p = _known_merchant(m, m.product_totals.filter(F.col("brand_name").isNotNull()))
    p = p.select(F.col("product_sku").alias("_sku"), "brand_name", "vendor_name", "total_sold",
                 F.col("ingest_seq").alias("_p_seq"))
    return key_join(m.closing_stock, p, [("product_sku", "_sku")])


def stock_alerts(spark: SparkSession, root: str, max_stock: int = 10) -> DataFrame:
    """Branded variants whose product never sold or whose closing stock is at most ``max_stock``."""
    m = Market(spark, root)
    v = _branded_variants(m)
    return (
        v.filter((F.col("total_sold") == 0) | (F.col("stock_number") <= max_stock))
        .select("stock_control_unit", "brand_name", "price", "vendor_name",
                F.col("total_sold").cast("bigint").alias("total_sold"),
                F.col("stock_number").cast("bigint").alias("stock_number"))
        .orderBy(F.col("price").desc(), "stock_control_unit")
    )


def brand_inventory_value(spark: SparkSession, root: str) -> DataFrame:
    """Closing stock times vendor price, summed per brand (currencies unconverted)."""
    m = Market(spark, root)
    p = m.feeds.firsts("products").filter(F.col("brand_name").isNotNull()).select(
        F.col("product_sku").alias("_sku"), "brand_name", F.col("ingest_seq").alias("_p_seq"))
    v = key_join(m.closing_stock, p, [("product_sku", "_sku")])
    return (
        v.groupBy(key("brand_name").alias("_b"))
        .agg(F.min_by("brand_name", "_p_seq").alias("brand_name"),
             F.sum(F.col("stock_number").cast("decimal(20,0)") * F.col("price")).cast("decimal(30,2)").alias("stock_value"))
        .select("brand_name", "stock_value")
        .orderBy(F.col("stock_value").desc(), "brand_name")
    )


def dead_stock_brands(spark: SparkSession, root: str, above: int = 100) -> DataFrame:
    """Brands holding more than ``above`` units (opening stock) of products that never sold."""
    m = Market(spark, root)
    p = m.product_totals.filter(F.col("brand_name").isNotNull() & (F.col("total_sold") == 0)).select(
        F.col("product_sku").alias("_sku"), "brand_name", F.col("ingest_seq").alias("_p_seq"))
    v = key_join(m.feeds.firsts("product_variants"), p, [("product_sku", "_sku")])
    return (
        v.groupBy(key("brand_name").alias("_b"))
        .agg(F.min_by("brand_name", "_p_seq").alias("brand_name"),
             F.sum(F.col("stock_number").cast("bigint")).alias("idle_stock"))
        .filter(F.col("idle_stock") > above)
        .select("brand_name", F.lit(0).cast("bigint").alias("total_sold"), "idle_stock")
        .orderBy(F.col("idle_stock").desc(), "brand_name")
    )


SEARCH_TERM = "edition"


def product_title_search(spark: SparkSession, root: str, term: str = SEARCH_TERM) -> DataFrame:
    """Products whose title contains ``term`` ignoring case and accents."""
    m = Market(spark, root)
    p = _known_merchant(m, m.feeds.firsts("products").filter(contains_ci_ai("title", term)))
    return p.select("product_sku", "title", "vendor_name").orderBy("product_sku")


def sold_unreviewed_products(spark: SparkSession, root: str) -> DataFrame:
    """Products that sold (refreshed units above 0) but have no accepted review."""
    m = Market(spark, root)
    p = _known_merchant(m, m.product_totals.filter(F.col("total_sold") > 0))
    reviewed = m.accepted_reviews.select(F.col("product_sku").alias("_r_sku")).distinct()
    return (
        p.join(reviewed, F.col("product_sku") == F.col("_r_sku"), "left_anti")
        .select("product_sku", "title", "vendor_name")
        .orderBy("product_sku")
    )


def catalog_labels(spark: SparkSession, root: str) -> DataFrame:
    """All category names and brand names, tagged with their kind; one spelling per label."""
    m = Market(spark, root)
    cats = (
        m.feeds.firsts("categories")
        .groupBy(key("category_name").alias("_k"))
        .agg(F.min_by("category_name", "_seq").alias("label"))
        .select("label", F.lit("category").alias("kind"))
    )
    brands = (
        m.feeds.firsts("products").filter(F.col("brand_name").isNotNull())
        .groupBy(key("brand_name").alias("_k"))
        .agg(F.min_by("brand_name", "ingest_seq").alias("label"))
        .select("label", F.lit("brand").alias("kind"))
    )
    return cats.unionByName(brands).orderBy("label", "kind")


def variants_above_category_average(spark: SparkSession, root: str) -> DataFrame:
    """Variants priced strictly above the mean variant price of their product's category.

    The mean is compared exactly: ``price * n > total`` per category, with the per-category sum
    and count aggregated first and joined back (a category's variants are never gathered).
    """
    m = Market(spark, root)
    p = m.feeds.firsts("products").select(F.col("product_sku").alias("_sku"), "title", "category_name")
    v = key_join(m.feeds.firsts("product_variants"), p, [("product_sku", "_sku")])
    per = v.groupBy(key("category_name").alias("_ck")).agg(
        F.sum("price").alias("_total"), F.count(F.lit(1)).alias("_n"))
    return (
        key_join(v, per, [("category_name", "_ck")])
        .filter(F.col("price") * F.col("_n") > F.col("_total"))
        .select("stock_control_unit", "title", "category_name", "price")
        .orderBy(F.col("price").desc(), "stock_control_unit")
    )


def never_ordered_products(spark: SparkSession, root: str) -> DataFrame:
    """Products with at least one variant but no sold line for any of them."""
    m = Market(spark, root)
    p = m.feeds.firsts("products")
    has_variant = m.feeds.firsts("product_variants").select(F.col("product_sku").alias("_v_sku"))
    sold = m.sold.select(F.col("p_product_sku").alias("_s_sku")).distinct()
    return (
        key_join(p, has_variant, [("product_sku", "_v_sku")], "left_semi")
        .join(sold, F.col("product_sku") == F.col("_s_sku"), "left_anti")
        .select("product_sku")
        .orderBy("product_sku")
    )


def stock_cover(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF, days: int = 30) -> DataFrame:
    """How many days each variant's closing stock lasts at its mean daily sales of the last ``days``
    days before ``as_of``. Lines that found no stock count as demand; variants without recent
    sales have no ``cover_days``."""
    m = Market(spark, root)
    ordered = F.col("o_created_at")
    recent = (
        m.sold.filter((ordered >= instant(as_of - dt.timedelta(days=days))) & (ordered < instant(as_of)))
        .groupBy("v_stock_control_unit").agg(F.sum("quantity").cast("bigint").alias("_units"))
    )
    stock = m.closing_stock.select("stock_control_unit", F.col("stock_number").cast("bigint").alias("stock_number"))
    units = F.coalesce("_units", F.lit(0).cast("bigint"))
    return (
        stock.join(recent, F.col("stock_control_unit") == F.col("v_stock_control_unit"), "left")
        .select("stock_control_unit", "stock_number", units.alias("units"))
        .withColumn("cover_days", F.when(F.col("units") > 0, F.col("stock_number") / (F.col("units") / F.lit(days))))
    )


DELETED_BRAND = "Bridal"


def delete_brand(spark: SparkSession, root: str, brand: str = DELETED_BRAND, out: str | None = None) -> DataFrame:
    """Delete one brand: its products stay and become unbranded (set-null key rule). The new
    products table is written as a snapshot version."""
    products = Market(spark, root).feeds.firsts("products").drop("_seq")
    hit = F.coalesce(matches("brand_name", brand), F.lit(False))
    kept = products.withColumn("brand_name", F.when(~hit, F.col("brand_name")))
    return snapshot.publish(spark, "delete-brand", {"products": kept}, out)["products"].select("product_sku", "brand_name")


def publish_price_list(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every accepted variant's price in each currency that buyers pay in and for which there is a rate from
    the merchant's currency. Rates are never inverted or chained. The list is written split by currency."""
    i = Intake(Market(spark, root))
    paid_in = i.feeds.firsts("country_currency").groupBy(key("currency_code").alias("_key")).agg(
        F.min_by("currency_code", "_seq").alias("currency")).drop("_key")
    fx = i.feeds.firsts("fx_rates").select(F.col("from_currency").alias("_from"), F.col("to_currency").alias("_to"), "rate")
    rates = key_join(fx, paid_in, [("_to", "currency")], broadcast_right=True)
    prices = key_join(i.accepted_variants.select("stock_control_unit", "price", "base_currency"), rates,
                      [("base_currency", "_from")], broadcast_right=True).select(
        "stock_control_unit", "currency", F.round(F.col("price") * F.col("rate"), 2).cast("decimal(22,2)").alias("price"))
    return snapshot.publish(spark, "price-list", {"prices": prices}, out, ["currency", "stock_control_unit"])["prices"].select(
        "stock_control_unit", "currency", "price")


#: How much the latest week counts in a demand forecast.
SMOOTHING = 0.1


def forecast_demand(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Units that each variant is expected to sell in the coming week: the chance that it sells at all times
    the usual quantity, both smoothed week by week (Croston's method, which suits slow sellers).

    A variant's history runs from the week of its first sold line to the last whole week before ``as_of``;
    weeks begin on Monday (UTC). Lines are summed to weeks first, so a variant has at most one row a week.
    """
    def week(day: Column) -> Column:
        return F.floor((day + 3) / 7).cast("int")  # 1970-01-01 was a Thursday

    last = week(utc_day(instant(as_of))) - 1
    weekly = Market(spark, root).sold.groupBy("v_stock_control_unit", week(utc_day(F.col("o_created_at"))).alias("_week")).agg(
        F.sum("quantity").cast("double").alias("_units")).where(F.col("_week") <= last)
    history = weekly.groupBy(F.col("v_stock_control_unit").alias("stock_control_unit")).agg(
        F.min("_week").alias("_first"), F.map_from_entries(F.collect_list(F.struct("_week", "_units"))).alias("_by_week"),
        F.count_if(F.col("_units") > 0).cast("int").alias("selling_weeks"),
        F.avg(F.when(F.col("_units") > 0, F.col("_units"))).alias("_mean")).where("selling_weeks > 0")
    history = history.withColumn("weeks", last - F.col("_first") + 1)
    state = lambda chance, size: F.struct(chance.alias("chance"), size.alias("size"))

    def step(before: Column, at: Column) -> Column:
        units = F.coalesce(F.try_element_at("_by_week", at), F.lit(0.0))
        smooth = lambda new, old: SMOOTHING * new + (1 - SMOOTHING) * old
        return state(smooth(F.when(units > 0, 1.0).otherwise(0.0), before["chance"]),
                     F.when(units > 0, smooth(units, before["size"])).otherwise(before["size"]))

    end = F.aggregate(F.sequence("_first", last), state(F.col("selling_weeks") / F.col("weeks"), F.col("_mean")), step)
    return history.withColumn("_end", end).select(
        "stock_control_unit", "weeks", "selling_weeks", "_end.chance", "_end.size",
        (F.col("_end.chance") * F.col("_end.size")).alias("forecast"))
