"""Shipments: the event feed applied as inserts and keyed updates, and the carrier reports.

The first event of a tracking number creates the shipment; later events update it. Checks, in
order (first failure wins):

* insert: ``shipped_after_delivered``, ``shipped_before_order``, ``unknown_order``, ``duplicate``
  (an accepted shipment already has the order),
* update: ``no_shipment`` (its insert was rejected), ``order_changed``, then the two date checks.

An accepted update replaces carrier, shipped and delivered times. Every check looks at the event
itself and at its shipment's insert only, so the whole feed is settled with joins and windows:
no per-shipment loop, and the final state is the last accepted event per tracking number.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.functions.dates import day_boundaries
from mercato.functions.text import fold_label, key, key_join
from mercato.plans.market import Market
from mercato.session import checkpoint_dir
from mercato.sources import snapshot
from mercato.sources.feeds import Feeds


@dataclass
class ShipmentEvents:
    checked: DataFrame  # every event: its columns, _first_seq (its shipment's insert), kind, accepted, rule
    final: DataFrame  # one row per accepted shipment


def shipment_events(feeds: Feeds) -> ShipmentEvents:
    ev = feeds.rows("shipments")
    orders = feeds.firsts("shop_orders").select(
        F.col("order_code").alias("_o_code"), F.col("created_at").alias("_o_created"))
    w_track = Window.partitionBy(key("tracking_number"))
    ev = ev.withColumn("_first_seq", F.min("ingest_seq").over(w_track))
    ev = ev.withColumn("_is_insert", F.col("ingest_seq") == F.col("_first_seq"))
    ev = key_join(ev, orders, [("order_code", "_o_code")], "left", unique_right=True)

    after_delivered = F.coalesce(F.col("shipped_at") > F.col("delivered_at"), F.lit(False))
    before_order = F.coalesce(F.col("shipped_at") < F.col("_o_created"), F.lit(False))
    static_insert = (
        F.when(after_delivered, "shipped_after_delivered")
        .when(before_order, "shipped_before_order")
        .when(F.col("_o_code").isNull(), "unknown_order")
    )
    ins = ev.filter(F.col("_is_insert")).withColumn("_static", static_insert)
    w_order = Window.partitionBy(key("order_code"), F.col("_static").isNull()).orderBy("ingest_seq")
    ins = ins.withColumn(
        "rule",
        F.when(F.col("_static").isNotNull(), F.col("_static"))
        .when(F.row_number().over(w_order) > 1, "duplicate"),
    )
    ins_state = ins.select(
        F.col("ingest_seq").alias("_first_seq"),
        F.col("rule").isNull().alias("_insert_ok"),
        F.col("order_code").alias("_ins_order"),
    )
    upd = ev.filter(~F.col("_is_insert")).join(ins_state, "_first_seq", "left")
    upd = upd.withColumn(
        "rule",
        F.when(~F.col("_insert_ok"), "no_shipment")
        .when(key("order_code") != key("_ins_order"), "order_changed")
        .when(after_delivered, "shipped_after_delivered")
        .when(before_order, "shipped_before_order"),
    )
    cols = ["ingest_seq", "tracking_number", "order_code", "carrier_name", "shipped_at",
            "delivered_at", "_first_seq", "rule"]
    checked = (
        ins.select(*cols, F.lit("insert").alias("kind"))
        .unionByName(upd.select(*cols, F.lit("update").alias("kind")))
        .withColumn("accepted", F.col("rule").isNull())
    )
    return ShipmentEvents(checked=checked, final=current_shipments(checked))


def current_shipments(checked: DataFrame) -> DataFrame:
    """One row per accepted shipment, as its last accepted event left it."""
    return (
        checked.filter(F.col("accepted"))
        .groupBy("_first_seq")
        .agg(F.max_by(F.struct("tracking_number", "order_code", "carrier_name", "shipped_at", "delivered_at"),
                      "ingest_seq").alias("_s"))
        .select("_s.*")
    )


def ingest_shipments(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Current row of every accepted shipment after applying the event feed. That table and the refused
    inserts and updates, with their rule, are written as a snapshot version."""
    checkpoint_dir(spark)
    checked = shipment_events(Feeds(spark, root)).checked.checkpoint()
    return snapshot.publish(spark, "ingest-shipments", {
        "shipments": current_shipments(checked), "quarantine": checked.filter("not accepted").drop("_first_seq")}, out)["shipments"]


def _by_carrier(m: Market) -> DataFrame:
    return m.shipments.withColumn("carrier", fold_label("carrier_name"))


def carrier_delivery_speed(spark: SparkSession, root: str) -> DataFrame:
    """Delivered shipments and mean delivery days (UTC day boundaries) per carrier."""
    m = Market(spark, root)
    s = _by_carrier(m).filter(F.col("delivered_at").isNotNull())
    return (
        s.groupBy(F.col("carrier").alias("carrier_name"))
        .agg(F.count(F.lit(1)).alias("deliveries"),
             F.avg(day_boundaries(F.col("shipped_at"), F.col("delivered_at")).cast("double")).alias("avg_days"))
        .orderBy(F.col("avg_days").asc_nulls_last(), "carrier_name")
    )


def carrier_delivered_counts(spark: SparkSession, root: str, more_than: int = 2) -> DataFrame:
    """Carriers with more than ``more_than`` delivered shipments."""
    m = Market(spark, root)
    return (
        _by_carrier(m).groupBy(F.col("carrier").alias("carrier_name"))
        .agg(F.count("delivered_at").alias("delivered"))
        .filter(F.col("delivered") > more_than)
        .orderBy("carrier_name")
    )


def carrier_backlog(spark: SparkSession, root: str, more_than: int = 2) -> DataFrame:
    """Carriers with more than ``more_than`` undelivered shipments."""
    m = Market(spark, root)
    return (
        _by_carrier(m).filter(F.col("delivered_at").isNull())
        .groupBy(F.col("carrier").alias("carrier_name"))
        .agg(F.count(F.lit(1)).alias("undelivered"))
        .filter(F.col("undelivered") > more_than)
        .orderBy("carrier_name")
    )


def delivered_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose shipment has a delivery time."""
    m = Market(spark, root)
    return m.shipments.filter(F.col("delivered_at").isNotNull()).select("order_code").distinct().orderBy("order_code")


def carrier_delivery_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median and 90th-percentile delivery days per carrier.

    Day differences are integers, so the quantiles come exactly from a per-(carrier, days)
    histogram: the histogram is built with partial aggregation (a handful of rows per carrier
    and day), then a running count over each carrier's histogram finds the value at rank
    ``ceil(q * n)``. Exact, and cheaper than a quantile sketch.
    """
    m = Market(spark, root)
    s = _by_carrier(m).filter(F.col("delivered_at").isNotNull() & F.col("shipped_at").isNotNull())
    hist = s.groupBy("carrier", day_boundaries(F.col("shipped_at"), F.col("delivered_at")).alias("days")).agg(
        F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("carrier").orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    wall = Window.partitionBy("carrier")
    hist = hist.withColumn("cum", F.sum("n").over(w)).withColumn("total", F.sum("n").over(wall))

    def at(q: float):
        rank = F.ceil(F.lit(q) * F.col("total"))
        return F.min(F.when(F.col("cum") >= rank, F.col("days"))).cast("int")

    return (
        hist.groupBy(F.col("carrier").alias("carrier_name"))
        .agg(F.max("total").cast("bigint").alias("deliveries"), at(0.5).alias("p50_days"), at(0.9).alias("p90_days"))
        .orderBy("carrier_name")
    )


def slow_carrier_ratings(spark: SparkSession, root: str, above_days: int = 5) -> DataFrame:
    """Carriers averaging more than ``above_days`` delivery days, with mean product rating over
    (accepted review, shipped sold line of the same product) pairs.

    The pairs fan out (every review of a product meets every shipped line of it), so both sides
    are aggregated per product first and combined with weighted sums:
    ``avg_days = sum(nr * sd) / sum(nr * nd)``, ``avg_rating = sum(sr * nl) / sum(nr * nl)``.
    The join is then product-by-carrier rows against product rows; nothing is expanded.
    """
    m = Market(spark, root)
    ship = m.shipments.select(F.col("order_code").alias("_s_order"), fold_label("carrier_name").alias("carrier"),
                              "shipped_at", "delivered_at")
    lines = key_join(m.sold, ship, [("o_order_code", "_s_order")], unique_right=True)
    both = F.col("shipped_at").isNotNull() & F.col("delivered_at").isNotNull()
    days = day_boundaries(F.col("shipped_at"), F.col("delivered_at")).cast("bigint")
    per_line = lines.groupBy(F.col("p_product_sku").alias("sku"), "carrier").agg(
        F.count(F.lit(1)).alias("nl"),
        F.count(F.when(both, 1)).alias("nd"),
        F.sum(F.when(both, days)).alias("sd"),
    )
    per_review = m.accepted_reviews.groupBy(F.col("product_sku").alias("sku")).agg(
        F.count(F.lit(1)).alias("nr"), F.sum("rating").cast("bigint").alias("sr"))
    j = per_line.join(per_review, "sku")
    out = j.groupBy(F.col("carrier").alias("carrier_name")).agg(
        F.try_divide(F.sum(F.col("nr") * F.col("sd")).cast("double"),
                     F.sum(F.col("nr") * F.col("nd")).cast("double")).alias("avg_days"),
        F.try_divide(F.sum(F.col("sr") * F.col("nl")).cast("double"),
                     F.sum(F.col("nr") * F.col("nl")).cast("double")).alias("avg_rating"),
    )
    return out.filter(F.col("avg_days") > above_days).orderBy(F.col("avg_rating").desc(), "carrier_name")
