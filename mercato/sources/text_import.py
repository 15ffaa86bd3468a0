"""Importing a feed's text export, so that a bad value costs one record and not the load.

An export holds one JSON object of texts per line. A name that is missing from an object was left out and
takes the feed's default; one with the value null is null. Values that do not fit their declared type set
their record aside, with its original text, the rule and the column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType, TimestampType

from mercato.sources import snapshot
from mercato.sources.feeds import DEFAULTS, SCHEMAS


def typed(text: Column, kind) -> Column:
    """``text`` as a value of ``kind``, or null if it isn't one. Spaces around it don't matter; a time
    without a zone is in UTC."""
    if isinstance(kind, StringType):
        return text
    bare = F.btrim(text)
    if isinstance(kind, TimestampType):
        zoned = bare.rlike(r"\d\d:\d\d.*([A-Za-z]|[+-]\d\d?:?\d\d)$")
        bare = F.when(zoned | ~bare.contains(":"), bare).otherwise(F.concat(bare, F.lit("Z")))
    return bare.try_cast(kind)


def conform(records: DataFrame, feed: str, columns: list[str], lengths: dict[str, int], optional: set[str]) -> DataFrame:
    """The JSON objects in ``records`` (value) as typed ``columns`` of ``feed``, with ``accepted``, ``rule`` and
    ``bad_column``.

    First failure wins: ``missing`` (null, but not ``optional``), ``too_long`` (beyond ``lengths`` characters),
    ``bad_value`` (not of its type or too large for it), each in the order of ``columns``. A line that holds
    no object is ``bad_record``. A refused row's typed columns are null, except for texts.
    """
    kinds = {f.name: f.dataType for f in StructType.fromDDL(SCHEMAS[feed]) if f.name in columns}
    given = records.withColumn("_given", F.from_json("value", "map<string,string>"))

    def text(c: str) -> Column:
        default = DEFAULTS.get(feed, {}).get(c)
        return F.when(F.map_contains_key("_given", F.lit(c)), F.get(F.map_values(F.map_filter(
            "_given", lambda k, v: k == c)), F.lit(0))).otherwise(F.lit(None if default is None else str(default)))

    rows = given.select("value", F.col("_given").isNull().alias("_broken"), *(text(c).alias(f"_{c}") for c in columns))
    rows = rows.select("*", *(typed(F.col(f"_{c}"), kinds[c]).alias(c) for c in columns))
    checks = [("bad_record", "", F.col("_broken"))]
    checks += [("missing", c, F.col(f"_{c}").isNull()) for c in columns if c not in optional]
    checks += [("too_long", c, F.char_length(f"_{c}") > n) for c, n in lengths.items()]
    checks += [("bad_value", c, F.col(f"_{c}").isNotNull() & F.col(c).isNull()) for c in columns]
    failed = F.coalesce(*(F.when(bad, F.struct(F.lit(rule).alias("rule"), F.lit(c or None).cast("string").alias("bad_column")))
                          for rule, c, bad in checks))
    rows = rows.withColumn("_failed", failed)
    ok = F.col("_failed").isNull()
    keep = lambda c: F.col(c) if isinstance(kinds[c], StringType) or c == "ingest_seq" else F.when(ok, F.col(c))
    return rows.select("value", *(keep(c).alias(c) for c in columns), ok.alias("accepted"), "_failed.rule", "_failed.bad_column")


LINE_COLUMNS = ["order_code", "stock_control_unit", "quantity", "tax_rate", "received_at", "ingest_seq"]


def import_order_lines(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The order lines exported as text to ``folder``. Accepted rows are written as a typed table, the
    others with their text, rule and column as ``quarantine``."""
    judged = conform(spark.read.text(folder), "order_lines", LINE_COLUMNS,
                     {"order_code": 40, "stock_control_unit": 80}, {"tax_rate"})
    verdicts = snapshot.judged(spark, "import-order-lines", "order_lines", judged, out, lambda rows: rows.drop("value", "bad_column"))
    return verdicts.select("ingest_seq", "accepted", "rule", "bad_column", "quantity", "tax_rate", "received_at")
