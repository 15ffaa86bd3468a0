"""The category tree: paths to the root, roll-ups, intake and set-null deletes.

Categories are reference data of fixed size (a few hundred nodes), so each job broadcasts them;
sales facts meet the tree through one broadcast join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.functions.text import key, key_join
from mercato.operators.tree import walk_to_root
from mercato.plans.market import Market, matches
from mercato.sources import snapshot


def paths(m: Market) -> DataFrame:
    return walk_to_root(m.feeds.firsts("categories"), "category_name", "parent_category_name")


def category_paths(spark: SparkSession, root: str) -> DataFrame:
    """Each category's root, depth and full path; cycles and orphans flagged."""
    m = Market(spark, root)
    return paths(m).orderBy("category_name")


def root_category_sales(spark: SparkSession, root: str) -> DataFrame:
    """Units and vendor-currency revenue rolled up to each top-level category."""
    m = Market(spark, root)
    tree = F.broadcast(paths(m).filter(F.col("status") != "cycle").select(
        F.col("category_name").alias("_cat"), "root_name"))
    return (
        key_join(m.sold, tree, [("p_category_name", "_cat")], broadcast_right=True)
        .groupBy("root_name")
        .agg(F.sum("quantity").cast("bigint").alias("units"),
             F.sum("vendor_revenue").cast("decimal(22,2)").alias("revenue"))
        .orderBy(F.col("revenue").desc(), "root_name")
    )


def check_categories(m: Market) -> DataFrame:
    """Category intake: ``duplicate`` (repeated name, first row wins), ``self_parent``, then
    ``unknown_parent`` (parent not null and not accepted), repeated until nothing changes."""
    raw = m.feeds.raw("categories")
    from pyspark.sql import Window

    w = Window.partitionBy(key("category_name")).orderBy("_seq")
    c = raw.withColumn("_rn", F.row_number().over(w))
    c = c.withColumn(
        "rule",
        F.when(F.col("_rn") > 1, "duplicate")
        .when(F.coalesce(key("parent_category_name") == key("category_name"), F.lit(False)), "self_parent"),
    )
    ok = c.filter(F.col("rule").isNull())
    while True:
        names = F.broadcast(ok.select(F.col("category_name").alias("_pn")))
        nxt = ok.join(names, key("parent_category_name") == key("_pn"), "left").filter(
            F.col("parent_category_name").isNull() | F.col("_pn").isNotNull()).drop("_pn")
        if nxt.count() == ok.count():
            break
        ok = nxt
    accepted = F.broadcast(ok.select(F.col("category_name").alias("_acc"), F.lit(True).alias("_ok")))
    parents = F.broadcast(ok.select(F.col("category_name").alias("_par")))
    out = (
        c.join(accepted, F.col("category_name") == F.col("_acc"), "left")
        .join(parents, key("parent_category_name") == key("_par"), "left")
    )
    accepted_col = F.coalesce(F.col("_ok"), F.lit(False))
    return out.select(
        "category_name",
        F.when(accepted_col, F.col("_par")).alias("parent_category_name"),
        accepted_col.alias("accepted"),
        F.when(~accepted_col, F.coalesce(F.col("rule"), F.lit("unknown_parent"))).alias("rule"),
        "description", "gender_focus", "_seq",
    )


def ingest_categories(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every category with its verdict and its parent in the accepted parent's spelling. Accepted
    categories and the quarantine are written as a snapshot version."""
    checked = snapshot.judged(spark, "ingest-categories", "categories", check_categories(Market(spark, root)).drop("_seq"), out)
    return checked.select("category_name", "parent_category_name", "accepted", "rule").orderBy("category_name")


DELETED_CATEGORY = "Toys & Kids"


def nullify_references(spark: SparkSession, root: str, category: str = DELETED_CATEGORY,
                       out: str | None = None) -> DataFrame:
    """Delete one category; its child categories become roots (set-null key rule). The
    new categories table is written as a snapshot version."""
    m = Market(spark, root)
    c = m.feeds.firsts("categories")
    result = (
        c.filter(~matches("category_name", category))
        .withColumn("parent_category_name",
                    F.when(F.coalesce(matches("parent_category_name", category), F.lit(False)),
                           F.lit(None).cast("string")).otherwise(F.col("parent_category_name")))
        .drop("_seq")
    )
    return snapshot.publish(spark, "delete-category", {"categories": result}, out)["categories"].select(
        "category_name", "parent_category_name")
