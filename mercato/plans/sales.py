"""Sales reports over the sold lines (priced order lines).

Amounts in different currencies are added unconverted where a report says "vendor-currency" or
"across currencies"; that is the report's definition, not an oversight. Group keys that come
from free text are compared as text keys and printed in the spelling of the row that counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.functions.text import key, key_join
from mercato.plans.market import Market, matches
from mercato.session import checkpoint_dir

MONEY = "decimal(22,2)"


def price_order_items(spark: SparkSession, root: str) -> DataFrame:
    """Every counted order line with its vendor price, buyer currency, converted customer price
    and pricing status (``priced``, ``no_variant``, ``no_currency``, ``no_rate``)."""
    m = Market(spark, root)
    return m.priced.select(
        "order_code", "stock_control_unit", "quantity", "unit_price", "customer_currency",
        "unit_price_customer", "status",
    )


def _in_categories(m: Market) -> DataFrame:
    return key_join(m.sold, m.categories, [("p_category_name", "c_category_name")], broadcast_right=True)


def category_sales(spark: SparkSession, root: str) -> DataFrame:
    """Units and vendor-currency revenue per category (the product's own category)."""
    m = Market(spark, root)
    return (
        _in_categories(m)
        .groupBy("c_category_name")
        .agg(F.sum("quantity").cast("bigint").alias("units"),
             F.sum("vendor_revenue").cast(MONEY).alias("revenue"))
        .withColumnRenamed("c_category_name", "category_name")
        .orderBy(F.col("revenue").desc(), "category_name")
    )


def category_revenue_share(spark: SparkSession, root: str) -> DataFrame:
    """Customer spend per category and its percentage of all categorised spend."""
    m = Market(spark, root)
    per = (
        _in_categories(m)
        .groupBy("c_category_name")
        .agg(F.sum("spend").cast(MONEY).alias("revenue"))
        .withColumnRenamed("c_category_name", "category_name")
    )
    # The window runs over the aggregated rows (one per category), not over the lines.
    total = F.sum("revenue").over(Window.partitionBy())
    return (
        per.withColumn("share_pct", F.lit(100.0) * F.col("revenue").cast("double") / total.cast("double"))
        .orderBy(F.col("revenue").desc(), "category_name")
    )


def order_total_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Recomputed total of every order with sold lines next to the total stored on the order."""
    m = Market(spark, root)
    return (
        m.sold.groupBy("o_order_code", "o_total_amount")
        .agg(F.sum("spend").cast(MONEY).alias("calc_total"))
        .select(F.col("o_order_code").alias("order_code"), "calc_total",
                F.col("o_total_amount").alias("total_amount"))
        .orderBy("order_code")
    )


def high_spenders(spark: SparkSession, root: str, country: str = "Dünmark", above: int = 1000) -> DataFrame:
    """Shoppers of one country whose spend is strictly above a threshold."""
    m = Market(spark, root)
    return (
        m.sold.filter(matches("u_country_name", country))
        .groupBy("u_email", "u_full_name")
        .agg(F.sum("spend").cast(MONEY).alias("total_spend"))
        .filter(F.col("total_spend") > F.lit(above))
        .select(F.col("u_email").alias("email"), F.col("u_full_name").alias("full_name"), "total_spend")
        .orderBy(F.col("total_spend").desc(), "email")
    )


def customer_category_diversity(spark: SparkSession, root: str) -> DataFrame:
    """Per buyer: distinct categories bought from and total spend, busiest buyers first."""
    m = Market(spark, root)
    return (
        m.sold.groupBy("u_email", "u_full_name")
        .agg(F.count_distinct(key("p_category_name")).alias("category_count"),
             F.sum("spend").cast(MONEY).alias("total_spend"),
             F.count(F.lit(1)).alias("_lines"))
        .orderBy(F.col("_lines").desc(), "u_email")
        .select(F.col("u_email").alias("email"), F.col("u_full_name").alias("full_name"),
                "category_count", "total_spend")
    )


def vendor_customer_reach(spark: SparkSession, root: str) -> DataFrame:
    """Exact number of distinct buyers per merchant."""
    m = Market(spark, root)
    return (
        m.sold.groupBy("m_vendor_name")
        .agg(F.count_distinct("u_email").alias("customers"))
        .withColumnRenamed("m_vendor_name", "vendor_name")
        .orderBy(F.col("customers").desc(), "vendor_name")
    )


# log2 of the HLL sketch's register count: relative standard error 1.04 / sqrt(2^14) ~ 0.8%,
# so the 5% bound holds with a margin of six standard errors.
REACH_SKETCH_LG_K = 14


def approx_vendor_reach(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct buyers per merchant from mergeable HLL sketches.

    The sketches are built map-side (partial aggregation), so no merchant's buyers are ever
    gathered in one place; a sketch per merchant could equally be stored and merged later.
    """
    m = Market(spark, root)
    return (
        m.sold.groupBy("m_vendor_name")
        .agg(F.hll_sketch_agg("u_email", REACH_SKETCH_LG_K).alias("_sketch"))
        .select(F.col("m_vendor_name").alias("vendor_name"),
                F.hll_sketch_estimate("_sketch").alias("customers"))
        .orderBy(F.col("customers").desc(), "vendor_name")
    )


def line_price_gap(spark: SparkSession, root: str) -> DataFrame:
    """Per sold line, (vendor price - customer price) / vendor price in percent."""
    m = Market(spark, root)
    up = F.col("unit_price").cast("double")
    gap = F.when(F.col("unit_price") != 0,
                 (F.col("unit_price") - F.col("unit_price_customer")).cast("double") / up * F.lit(100.0))
    return (
        m.sold.select("order_code", "stock_control_unit", F.col("p_title").alias("title"),
                      F.col("m_vendor_name").alias("vendor_name"), gap.alias("gap_pct"))
        .orderBy(F.col("gap_pct").desc_nulls_last(), "order_code", "stock_control_unit")
    )


def average_basket_size(spark: SparkSession, root: str) -> DataFrame:
    """Mean units per order for each customer name; namesakes merge."""
    m = Market(spark, root)
    per_order = m.sold.groupBy("o_order_code", "u_full_name", "u_ingest_seq").agg(
        F.sum("quantity").alias("units"))
    return (
        per_order.groupBy(key("u_full_name").alias("_name"))
        .agg(F.avg(F.col("units").cast("double")).alias("avg_units"),
             F.min_by(F.rtrim("u_full_name"), "u_ingest_seq").alias("full_name"))
        .select("full_name", "avg_units")
        .orderBy(F.col("avg_units").desc(), "full_name")
    )


def domestic_spend(spark: SparkSession, root: str) -> DataFrame:
    """Spend with merchants of the buyer's own country, per customer name and country."""
    m = Market(spark, root)
    return (
        m.sold.filter(key("m_country_name") == key("u_country_name"))
        .groupBy(key("u_full_name").alias("_name"), F.col("to_country").alias("country_name"))
        .agg(F.sum("spend").cast(MONEY).alias("local_spend"),
             F.min_by(F.rtrim("u_full_name"), "u_ingest_seq").alias("full_name"))
        .select("full_name", "country_name", "local_spend")
        .orderBy(F.col("local_spend").desc(), "full_name")
    )


def sold_variants(spark: SparkSession, root: str) -> DataFrame:
    """Every sold line as (product SKU, variant SCU); a variant sold n times appears n times."""
    m = Market(spark, root)
    return (
        m.sold.select(F.col("p_product_sku").alias("product_sku"),
                      F.col("v_stock_control_unit").alias("stock_control_unit"))
        .orderBy("product_sku", "stock_control_unit")
    )


def top_exporting_vendors(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """The ``n`` merchants with most sold lines shipped outside their own country."""
    m = Market(spark, root)
    return (
        m.sold.filter(key("o_shipping_country_name") != key("m_country_name"))
        .groupBy("m_vendor_name", "m_country_name")
        .agg(F.count(F.lit(1)).alias("export_lines"))
        .orderBy(F.col("export_lines").desc(), F.col("m_vendor_name").asc())
        .limit(n)
        .select(F.col("m_vendor_name").alias("vendor_name"),
                F.col("m_country_name").alias("country_name"), "export_lines")
    )


def global_vendors(spark: SparkSession, root: str, more_than: int = 3) -> DataFrame:
    """Merchants whose sold lines ship to more than ``more_than`` distinct countries."""
    m = Market(spark, root)
    return (
        m.sold.groupBy("m_vendor_name", "m_country_name")
        .agg(F.count_distinct(key("o_shipping_country_name")).alias("countries"))
        .filter(F.col("countries") > more_than)
        .select(F.col("m_vendor_name").alias("vendor_name"),
                F.col("m_country_name").alias("country_name"), "countries")
        .orderBy(F.col("countries").desc(), "vendor_name")
    )


def trade_lanes(spark: SparkSession, root: str) -> DataFrame:
    """Sold-line counts per (category, merchant, merchant country, destination country)."""
    m = Market(spark, root)
    cc_v = m.countries.select(F.col("cc_country").alias("vendor_country"))
    cc_s = m.countries.select(F.col("cc_country").alias("shipping_country"))
    totals = m.units_per_product
    lanes = key_join(_in_categories(m), cc_v, [("m_country_name", "vendor_country")], broadcast_right=True)
    lanes = key_join(lanes, cc_s, [("o_shipping_country_name", "shipping_country")], broadcast_right=True)
    lanes = lanes.join(totals.withColumnRenamed("p_product_sku", "_sku"), F.col("p_product_sku") == F.col("_sku"))
    return (
        lanes.groupBy(F.col("c_category_name").alias("category_name"),
                      F.col("m_vendor_name").alias("vendor_name"), "vendor_country", "shipping_country")
        .agg(F.count(F.lit(1)).alias("line_count"), F.sum("units_sold").alias("_sold"))
        .orderBy(F.col("_sold").desc(), "category_name", "vendor_name", "vendor_country", "shipping_country")
        .drop("_sold")
    )


def top_selling_variants(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` variants with most units sold; ties by SCU in code-point order.

    Units are summed with partial aggregation before the shuffle, so a variant that dominates the
    lines is combined map-side and never lands whole in one task.
    """
    m = Market(spark, root)
    return (
        m.sold.groupBy("v_stock_control_unit", "p_product_sku")
        .agg(F.sum("quantity").cast("bigint").alias("units"), F.count(F.lit(1)).alias("lines"))
        .orderBy(F.col("units").desc(), F.col("v_stock_control_unit").asc())
        .limit(k)
        .select(F.col("v_stock_control_unit").alias("stock_control_unit"),
                F.col("p_product_sku").alias("product_sku"), "units", "lines")
    )


def daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC order day and buyer currency: orders, sold lines, units and customer spend.

    Days and currencies are few, so the aggregate combines map-side; the distinct order count is
    a two-level aggregate keyed by (day, currency, order).
    """
    from mercato.functions.dates import utc_day

    m = Market(spark, root)
    day = F.date_add(F.lit("1970-01-01").cast("date"), utc_day(F.col("o_created_at")).cast("int"))
    return (
        m.sold.groupBy(day.alias("order_day"), F.col("customer_currency").alias("currency"))
        .agg(F.count_distinct("o_order_code").alias("orders"), F.count(F.lit(1)).alias("lines"),
             F.sum("quantity").cast("bigint").alias("units"), F.sum("spend").cast(MONEY).alias("spend"))
        .orderBy("order_day", "currency")
    )


def vendor_payouts(spark: SparkSession, root: str) -> DataFrame:
    """Per merchant and vendor currency: what is owed for delivered orders paid without refund.

    Sold lines count when their order's shipment (final state) is delivered and its accepted
    payment has a zero refund; the payout is the vendor-currency revenue of those lines. Both
    conditions are semi joins on the order key, so no line is duplicated.
    """
    m = Market(spark, root)
    delivered = m.shipments.filter(F.col("delivered_at").isNotNull()).select(F.col("order_code").alias("_d"))
    paid = m.accepted_payments.filter(F.col("refund_amount") == 0).select(F.col("o_order_code").alias("_p"))
    lines = key_join(m.sold, delivered, [("o_order_code", "_d")], "left_semi").join(
        paid, F.col("o_order_code") == F.col("_p"), "left_semi")
    return (
        lines.groupBy(F.col("m_vendor_name").alias("vendor_name"), F.col("from_currency").alias("currency"))
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").cast("bigint").alias("units"),
             F.sum("vendor_revenue").cast(MONEY).alias("payout"))
        .orderBy(F.col("payout").desc(), "vendor_name")
    )


def currency_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Sold lines, vendor-currency revenue and customer spend per pair of merchant and buyer
    currency: which exchange rates the business depends on."""
    return (
        Market(spark, root).sold
        .groupBy(F.col("from_currency").alias("merchant_currency"), F.col("customer_currency").alias("buyer_currency"))
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("vendor_revenue").cast(MONEY).alias("revenue"),
             F.sum("spend").cast(MONEY).alias("spend"))
    )


def sales_cube(spark: SparkSession, root: str, currency: str = "ALD") -> DataFrame:
    """Sales in one reporting currency by order month, top-level category and buyer country, with
    subtotals: a collapsed dimension is null.

    Lines are summed to the finest grouping first, so the eightfold expansion of the cube works on
    a few thousand rows. Lines without a rate into ``currency`` add nothing to revenue and are
    counted in ``unconverted``. Orders without a creation time count in the totals over all months.
    """
    from mercato.functions.dates import utc_month
    from mercato.plans.categories import paths

    m = Market(spark, root)
    tree = paths(m).filter(F.col("status") != "cycle").select(F.col("category_name").alias("_cat"), "root_name")
    fx = m.feeds.firsts("fx_rates").filter(matches("to_currency", currency)).select(
        F.col("from_currency").alias("_from"), F.col("rate").alias("_rate"))
    lines = key_join(m.sold, tree, [("p_category_name", "_cat")], broadcast_right=True)
    lines = key_join(lines, fx, [("from_currency", "_from")], "left", broadcast_right=True)
    converted = F.coalesce(F.col("quantity") * F.round(F.col("unit_price") * F.col("_rate"), 2), F.lit(0))
    finest = lines.groupBy(utc_month(F.col("o_created_at")).alias("month"), "root_name",
                           F.col("to_country").alias("country_name")).agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("quantity").alias("_units"),
        F.sum(converted).cast(MONEY).alias("_revenue"), F.count_if(F.col("_rate").isNull()).alias("_unconverted"))
    cube = finest.cube("month", "root_name", "country_name").agg(
        F.sum("_lines").alias("lines"), F.sum("_units").cast("bigint").alias("units"),
        F.sum("_revenue").cast(MONEY).alias("revenue"), F.sum("_unconverted").alias("unconverted"),
        F.grouping("month").alias("_all_months"))
    return cube.filter(F.col("month").isNotNull() | (F.col("_all_months") == 1)).drop("_all_months")


def _baskets(spark: SparkSession, root: str) -> DataFrame:
    """Every product of every order once, with the buyer."""
    checkpoint_dir(spark)
    return Market(spark, root).sold.select("u_email", "o_order_code", "p_product_sku").distinct().checkpoint()


def bought_together(spark: SparkSession, root: str, min_orders: int = 3) -> DataFrame:
    """Pairs of products that at least ``min_orders`` orders contain together, with their lift."""
    return _pairs(_baskets(spark, root), min_orders)


def _pairs(baskets: DataFrame, min_orders: int) -> DataFrame:
    """Products in fewer orders than ``min_orders`` cannot be in such a pair, so they leave before orders
    are paired with themselves. Pairs arise within one order only and are counted map-side."""
    n = baskets.select("o_order_code").distinct().count()
    per = baskets.groupBy("p_product_sku").agg(F.count(F.lit(1)).alias("_in")).filter(F.col("_in") >= min_orders)
    common = baskets.join(per, "p_product_sku")
    a = common.select("o_order_code", F.col("p_product_sku").alias("product_sku_a"), F.col("_in").alias("_in_a"))
    b = common.select("o_order_code", F.col("p_product_sku").alias("product_sku_b"), F.col("_in").alias("_in_b"))
    return (
        a.join(b, "o_order_code").filter(F.col("product_sku_a") < F.col("product_sku_b"))
        .groupBy("product_sku_a", "product_sku_b", "_in_a", "_in_b").agg(F.count(F.lit(1)).alias("orders"))
        .filter(F.col("orders") >= min_orders)
        .select("product_sku_a", "product_sku_b", "orders",
                (F.col("orders").cast("double") * n / (F.col("_in_a").cast("double") * F.col("_in_b"))).alias("lift"))
    )


def recommend_products(spark: SparkSession, root: str, min_orders: int = 3, companions: int = 10, most: int = 5) -> DataFrame:
    """Up to ``most`` products for every shopper that go with what they bought.

    A product's companions are the ``companions`` products with the highest lift to it, then with more
    shared orders, then with the smaller SKU. A companion that the shopper never bought scores the orders
    it shares with each product they did buy. So a purchase leads to a fixed number of candidates at most,
    however popular the product is.
    """
    baskets = _baskets(spark, root)
    pairs = _pairs(baskets, min_orders)
    both = pairs.select(F.col("product_sku_a").alias("_bought"), F.col("product_sku_b").alias("product_sku"), "orders", "lift").unionByName(
        pairs.select(F.col("product_sku_b").alias("_bought"), F.col("product_sku_a").alias("product_sku"), "orders", "lift"))
    closest = Window.partitionBy("_bought").orderBy(F.desc("lift"), F.desc("orders"), "product_sku")
    close = both.withColumn("_place", F.row_number().over(closest)).where(F.col("_place") <= companions)

    bought = baskets.select(F.col("u_email").alias("email"), F.col("p_product_sku").alias("_bought")).distinct()
    scored = bought.join(close, "_bought").groupBy("email", "product_sku").agg(F.sum("orders").alias("score"))
    new = scored.join(bought.withColumnRenamed("_bought", "product_sku"), ["email", "product_sku"], "left_anti")
    best = Window.partitionBy("email").orderBy(F.desc("score"), "product_sku")
    return new.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most).select("email", "product_sku", "score", "rank")
