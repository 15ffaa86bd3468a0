"""Key audits and change propagation across the feeds.

The marketplace model declares business keys and fifteen parent-child relations; Parquet tables
enforce none of them, so these jobs check and carry them as DataFrame operations:

* ``check_unique``        rows that repeat an earlier row's business key, with the winner,
* ``check_foreign_keys``  child values without a parent,
* ``resolve_keys``        child values spelled differently from their parent key,
* ``delete_blockers`` / ``cascade_delete``  restrict and cascade rules for merchant deletes,
* ``cascade_key_update``  a renamed country key carried into every referring row.

Every audit unions one small plan per relation; each is an anti/semi join against the distinct
parent keys (aggregated before the shuffle), never a row-by-row lookup.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.functions.text import key, key_join
from mercato.plans.market import Market, matches
from mercato.session import checkpoint_dir
from mercato.sources import snapshot
from mercato.sources.feeds import KEYS

# Feeds audited for repeated business keys.
UNIQUE_AUDITED = [
    "shoppers", "merchants", "products", "product_variants", "shop_orders", "order_lines",
    "payments", "reviews", "categories",
]

# (child table, child columns, parent table, parent columns): the declared relations.
FOREIGN_KEYS = [
    ("shoppers", ["country_name"], "country_currency", ["country_name"]),
    ("merchants", ["country_name"], "country_currency", ["country_name"]),
    ("products", ["vendor_name"], "merchants", ["vendor_name"]),
    ("products", ["category_name"], "categories", ["category_name"]),
    ("categories", ["parent_category_name"], "categories", ["category_name"]),
    ("product_variants", ["product_sku"], "products", ["product_sku"]),
    ("shop_orders", ["user_email", "shipping_country_name"], "shoppers", ["email", "country_name"]),
    ("order_lines", ["order_code"], "shop_orders", ["order_code"]),
    ("order_lines", ["stock_control_unit"], "product_variants", ["stock_control_unit"]),
    ("payments", ["order_code"], "shop_orders", ["order_code"]),
    ("shipments", ["order_code"], "shop_orders", ["order_code"]),
    ("reviews", ["product_sku"], "products", ["product_sku"]),
    ("reviews", ["user_email"], "shoppers", ["email"]),
]

# Single-column relations whose child spellings are resolved to the parent's.
RESOLVED_KEYS = [
    ("shoppers", "country_name", "country_currency", "country_name"),
    ("merchants", "country_name", "country_currency", "country_name"),
    ("products", "vendor_name", "merchants", "vendor_name"),
    ("products", "category_name", "categories", "category_name"),
    ("categories", "parent_category_name", "categories", "category_name"),
    ("product_variants", "product_sku", "products", "product_sku"),
    ("shop_orders", "user_email", "shoppers", "email"),
    ("order_lines", "order_code", "shop_orders", "order_code"),
    ("payments", "order_code", "shop_orders", "order_code"),
    ("shipments", "order_code", "shop_orders", "order_code"),
    ("order_lines", "stock_control_unit", "product_variants", "stock_control_unit"),
    ("reviews", "product_sku", "products", "product_sku"),
    ("reviews", "user_email", "shoppers", "email"),
]

KEY_SEPARATOR = "|"


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Rows repeating an earlier row's business key (as text keys), each with the winner's seq."""
    m = Market(spark, root)
    frames = []
    for t in UNIQUE_AUDITED:
        cols = KEYS[t]
        seq = "_seq" if t == "categories" else "ingest_seq"
        df = m.feeds.rows(t)
        w = Window.partitionBy(*[key(c) for c in cols])
        df = df.withColumn("first_seq", F.min(seq).over(w)).filter(F.col(seq) != F.col("first_seq"))
        frames.append(df.select(
            F.lit(t).alias("table_name"), F.col(seq).cast("bigint").alias("ingest_seq"),
            F.concat_ws(KEY_SEPARATOR, *[F.col(c) for c in cols]).alias("key_value"),
            F.col("first_seq").cast("bigint").alias("first_seq"),
        ))
    return _union(frames).orderBy("table_name", "ingest_seq")


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """Child values (as given) that match no parent key, with the number of child rows."""
    m = Market(spark, root)
    frames = []
    for child, ccols, parent, pcols in FOREIGN_KEYS:
        rows = m.feeds.rows(child)
        rows = rows.filter(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in ccols]))
        parents = m.feeds.raw(parent).select(*[F.col(c).alias(f"_pk{i}") for i, c in enumerate(pcols)])
        missing = key_join(rows, parents, [(c, f"_pk{i}") for i, c in enumerate(ccols)], "left_anti")
        frames.append(
            missing.groupBy(F.concat_ws(KEY_SEPARATOR, *[F.col(c) for c in ccols]).alias("missing_value"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(child).alias("child_table"), F.lit(",".join(ccols)).alias("child_column"),
                    "missing_value", "rows")
        )
    return _union(frames).orderBy("child_table", "child_column", "missing_value")


def resolve_keys(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Distinct child values that match a parent key only as text keys, with the parent's spelling.

    All child tables are written with their keys in that spelling, as one snapshot version, so that later
    jobs join them by plain equality."""
    m = Market(spark, root)
    frames = []
    for child, ccol, parent, pcol in RESOLVED_KEYS:
        values = m.feeds.firsts(child).select(F.col(ccol).alias("value")).filter(F.col("value").isNotNull()).distinct()
        parents = m.feeds.firsts(parent).select(F.col(pcol).alias("resolved"))
        frames.append(
            key_join(values, parents, [("value", "resolved")])
            .filter(F.col("value") != F.col("resolved"))
            .select(F.lit(child).alias("child_table"), F.lit(ccol).alias("child_column"), "value", "resolved")
        )
    checkpoint_dir(spark)
    resolved = _union(frames).checkpoint()
    tables: dict[str, DataFrame] = {}
    for child, ccol, _, _ in RESOLVED_KEYS:
        df = tables[child] if child in tables else m.feeds.firsts(child).drop("_seq")
        tables[child] = rewrite_keys(df, ccol, resolved.where((F.col("child_table") == child) & (F.col("child_column") == ccol)))
    snapshot.publish(spark, "resolve-keys", tables, out)
    return resolved


DELETE_COUNTRY = "Aldoria"


def merchant_cascade(m: Market, country: str) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Requested merchants with their blocking line counts, and the products and variants in
    each merchant's cascade (tagged with ``_root`` = the merchant)."""
    req = m.feeds.firsts("merchants").filter(matches("country_name", country))
    products = key_join(m.feeds.firsts("products"), req.select(F.col("vendor_name").alias("_root")),
                        [("vendor_name", "_root")])
    variants = key_join(m.feeds.firsts("product_variants"),
                        products.select(F.col("product_sku").alias("_psku"), "_root"), [("product_sku", "_psku")])
    lines = m.feeds.rows("order_lines").select(key("stock_control_unit").alias("_lscu"))
    per_variant = lines.groupBy("_lscu").agg(F.count(F.lit(1)).alias("_n"))
    blocking = (
        variants.join(per_variant, key("stock_control_unit") == F.col("_lscu"))
        .groupBy("_root").agg(F.sum("_n").alias("blocking_lines"))
    )
    verdict = (
        req.join(blocking, req["vendor_name"] == blocking["_root"], "left")
        .select("vendor_name", F.coalesce("blocking_lines", F.lit(0)).cast("bigint").alias("blocking_lines"))
        .withColumn("blocked", F.col("blocking_lines") > 0)
    )
    return req, verdict, products, variants


def delete_blockers(spark: SparkSession, root: str, country: str = DELETE_COUNTRY) -> DataFrame:
    """For a delete of every merchant of ``country``: which merchants order lines block
    (a line references a variant in the merchant's cascade)."""
    m = Market(spark, root)
    _, verdict, _, _ = merchant_cascade(m, country)
    return verdict.select("vendor_name", "blocked", "blocking_lines").orderBy("vendor_name")


def cascade_delete_split(m: Market, country: str) -> dict[str, tuple[DataFrame, DataFrame]]:
    """Per table, (kept rows, removed rows) when the unblocked merchants of ``country`` are
    deleted with their descendants: products, their variants and the reviews of those products.
    Blocked merchants keep everything."""
    _, verdict, products, variants = merchant_cascade(m, country)
    gone = verdict.filter(~F.col("blocked")).select(F.col("vendor_name").alias("_gone"))
    gone_products = products.join(gone, F.col("_root") == F.col("_gone"), "left_semi").select(
        F.col("product_sku").alias("_gsku"))
    gone_variants = variants.join(gone, F.col("_root") == F.col("_gone"), "left_semi").select(
        F.col("stock_control_unit").alias("_gscu"))
    plan = {
        "merchants": (m.feeds.firsts("merchants"), gone, [("vendor_name", "_gone")]),
        "products": (m.feeds.firsts("products"), gone_products, [("product_sku", "_gsku")]),
        "product_variants": (m.feeds.firsts("product_variants"), gone_variants, [("stock_control_unit", "_gscu")]),
        "reviews": (m.feeds.rows("reviews"), gone_products, [("product_sku", "_gsku")]),
    }
    return {t: (key_join(df, g, on, "left_anti"), key_join(df, g, on, "left_semi")) for t, (df, g, on) in plan.items()}


def cascade_delete(spark: SparkSession, root: str, country: str = DELETE_COUNTRY, out: str | None = None) -> DataFrame:
    """Rows removed per table by deleting the unblocked merchants of ``country`` with all their
    cascading descendants. The four tables without the removed rows are written as a new
    snapshot version."""
    m = Market(spark, root)
    split = cascade_delete_split(m, country)
    snapshot.publish(spark, "cascade-delete", {t: kept.drop("_seq") for t, (kept, _) in split.items()}, out)
    frames = [
        removed.agg(F.count(F.lit(1)).cast("bigint").alias("removed")).select(F.lit(t).alias("table_name"), "removed")
        for t, (_, removed) in split.items()
    ]
    return _union(frames).orderBy("table_name")


RENAME_FROM = "Dünmark"
RENAME_TO = "Dunmark Union"


def cascade_key_update_tables(m: Market, old: str, new: str) -> dict[str, DataFrame]:
    """Country key renamed in country_currency, shoppers, merchants, and in the orders that
    follow a rewritten shopper by the composite (email, country) key. Each table carries a
    ``_rewritten`` flag."""
    cc = m.feeds.firsts("country_currency")
    hit_cc = matches("country_name", old)
    u = m.feeds.firsts("shoppers")
    hit_u = matches("country_name", old)
    v = m.feeds.firsts("merchants")
    o = m.feeds.firsts("shop_orders")
    moved = u.filter(hit_u).select(F.col("email").alias("_moved"))
    o = key_join(o, moved, [("user_email", "_moved")], "left")
    hit_o = F.col("_moved").isNotNull() & matches("shipping_country_name", old)

    def rewrite(df, col, hit):
        return df.withColumn("_rewritten", F.coalesce(hit, F.lit(False))).withColumn(
            col, F.when(F.col("_rewritten"), F.lit(new)).otherwise(F.col(col)))

    return {
        "country_currency": rewrite(cc, "country_name", hit_cc),
        "shoppers": rewrite(u, "country_name", hit_u),
        "merchants": rewrite(v, "country_name", matches("country_name", old)),
        "shop_orders": rewrite(o, "shipping_country_name", hit_o).drop("_moved"),
    }


def cascade_key_update(spark: SparkSession, root: str, old: str = RENAME_FROM, new: str = RENAME_TO,
                       out: str | None = None) -> DataFrame:
    """Rows given the new name per (table, column) when a country key is renamed. The
    rewritten tables are written as a new snapshot version; priced order lines are not
    touched (they carry their currency and converted price)."""
    m = Market(spark, root)
    t = cascade_key_update_tables(m, old, new)
    snapshot.publish(spark, "rename-country", {name: df.drop("_rewritten", "_seq") for name, df in t.items()}, out)
    cols = {"country_currency": "country_name", "shoppers": "country_name", "merchants": "country_name",
            "shop_orders": "shipping_country_name"}
    frames = [
        t[name].agg(F.count_if(F.col("_rewritten")).alias("rewritten")).select(
            F.lit(name).alias("table_name"), F.lit(col).alias("column_name"), "rewritten")
        for name, col in cols.items()
    ]
    return _union(frames).orderBy("table_name", "column_name")


def rewrite_keys(child: DataFrame, column: str, resolved: DataFrame) -> DataFrame:
    """Rewrite ``child[column]`` to the parent's spelling using ``resolve_keys`` rows of that
    column (``value`` -> ``resolved``); after this, joins on the column can use plain equality.
    The mapping holds one row per distinct misspelt value, so it is joined on the raw string."""
    m = resolved.select(F.col("value").alias("_from"), F.col("resolved").alias("_to"))
    return (
        child.join(m, child[column] == F.col("_from"), "left")
        .withColumn(column, F.coalesce(F.col("_to"), F.col(column)))
        .drop("_from", "_to")
    )
