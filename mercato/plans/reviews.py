"""Review intake and the rating reports.

A review is accepted only from a buyer who bought the product (a sold line of one of their
orders, any variant) and received it (a delivered shipment of such an order, no later than the
review), once per buyer and product, with a rating of 1 to 5. First failure wins:
``not_purchased``, ``duplicate``, ``not_delivered``, ``bad_rating``, ``unknown_product``,
``unknown_user``. "Duplicate" means an earlier *accepted* review of the same pair; since every
other rule depends on the row alone, the accepted review of a pair is simply the first row that
passes them, found with one window per pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.functions.text import key, key_join
from mercato.plans.market import Market
from mercato.sources import snapshot


def purchases(m: Market) -> DataFrame:
    """Per (buyer, product): purchased, and the latest delivery time of those orders."""
    ship = m.shipments.filter(F.col("delivered_at").isNotNull()).select(
        F.col("order_code").alias("_s_order"), "delivered_at")
    lines = m.sold.select("u_email", "p_product_sku", "o_order_code")
    return (
        key_join(lines, ship, [("o_order_code", "_s_order")], "left", unique_right=True)
        .groupBy("u_email", "p_product_sku")
        .agg(F.max("delivered_at").alias("_last_delivery"))
    )


def check_reviews(m: Market) -> DataFrame:
    r = m.feeds.rows("reviews")
    bought = purchases(m)
    products = m.feeds.firsts("products").select(F.col("product_sku").alias("_p_sku"))
    users = m.feeds.firsts("shoppers").select(F.col("email").alias("_u_email"))
    j = key_join(r, bought, [("user_email", "u_email"), ("product_sku", "p_product_sku")], "left", unique_right=True)
    j = key_join(j, products, [("product_sku", "_p_sku")], "left", unique_right=True)
    j = key_join(j, users, [("user_email", "_u_email")], "left", unique_right=True)
    not_delivered = F.col("_last_delivery").isNull() | (F.col("created_at") < F.col("_last_delivery"))
    later = (
        F.when(not_delivered, "not_delivered")
        .when(~F.col("rating").between(1, 5), "bad_rating")
        .when(F.col("_p_sku").isNull(), "unknown_product")
        .when(F.col("_u_email").isNull(), "unknown_user")
    )
    j = j.withColumn("_purchased", F.col("u_email").isNotNull()).withColumn("_later", later)
    passes = F.col("_purchased") & F.col("_later").isNull()
    w = Window.partitionBy(key("user_email"), key("product_sku"))
    j = j.withColumn("_first_ok", F.min(F.when(passes, F.col("ingest_seq"))).over(w))
    rule = (
        F.when(~F.col("_purchased"), "not_purchased")
        .when(F.col("_first_ok") < F.col("ingest_seq"), "duplicate")
        .otherwise(F.col("_later"))
    )
    return j.select(
        "ingest_seq", F.col("_p_sku").alias("product_sku"), "user_email", "rating",
        rule.isNull().alias("accepted"), rule.alias("rule"), "created_at", "comment",
    )


def ingest_reviews(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every review row with its verdict. Accepted reviews and the quarantine are written as a
    snapshot version."""
    checked = snapshot.judged(spark, "ingest-reviews", "reviews", Market(spark, root).checked_reviews, out)
    return checked.select("ingest_seq", "product_sku", "user_email", "rating", "accepted", "rule")


def brand_ratings(spark: SparkSession, root: str, more_than: int = 2) -> DataFrame:
    """Mean rating and review count per brand with more than ``more_than`` accepted reviews."""
    m = Market(spark, root)
    p = m.feeds.firsts("products").filter(F.col("brand_name").isNotNull()).select(
        F.col("product_sku").alias("_sku"), "brand_name", F.col("ingest_seq").alias("_p_seq"))
    j = m.accepted_reviews.join(p, F.col("product_sku") == F.col("_sku"))
    return (
        j.groupBy(key("brand_name").alias("_b"))
        .agg(F.min_by("brand_name", "_p_seq").alias("brand_name"),
             F.avg(F.col("rating").cast("double")).alias("avg_rating"),
             F.count(F.lit(1)).alias("review_count"))
        .filter(F.col("review_count") > more_than)
        .select("brand_name", "avg_rating", "review_count")
        .orderBy(F.col("avg_rating").desc(), "brand_name")
    )


def low_rated_categories(spark: SparkSession, root: str, below: int = 3) -> DataFrame:
    """Categories whose accepted reviews average below ``below``, with their low-rating count."""
    m = Market(spark, root)
    p = m.feeds.firsts("products").select(F.col("product_sku").alias("_sku"), "category_name")
    j = key_join(m.accepted_reviews.join(p, F.col("product_sku") == F.col("_sku")), m.categories,
                 [("category_name", "c_category_name")], broadcast_right=True)
    return (
        j.groupBy("c_category_name")
        .agg(F.avg(F.col("rating").cast("double")).alias("avg_rating"),
             F.count_if(F.col("rating") < below).alias("low_reviews"))
        .filter(F.col("avg_rating") < below)
        .select(F.col("c_category_name").alias("category_name"), "avg_rating", "low_reviews")
        .orderBy("avg_rating", "category_name")
    )
