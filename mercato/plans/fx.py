"""Exchange-rate upserts.

Rates are keyed by the directed pair (from, to). A batch is merged with a full outer join on the
pair: new pairs are inserted, pairs whose rate changes take the new rate, and only those two
kinds move ``updated_at`` to the load time; unchanged and untouched pairs keep theirs. Lines
priced earlier are never re-priced: they carry their converted price.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.functions.dates import AS_OF, instant
from mercato.functions.text import key
from mercato.sources import snapshot


def merge_rates(current: DataFrame, batch: DataFrame, as_of: dt.datetime = AS_OF) -> DataFrame:
    """``current`` (from_currency, to_currency, rate, updated_at) upserted with ``batch``
    (from_currency, to_currency, rate)."""
    cur = current.select(F.col("from_currency").alias("c_from"), F.col("to_currency").alias("c_to"),
                         F.col("rate").alias("c_rate"), F.col("updated_at").alias("c_at"))
    new = batch.select(F.col("from_currency").alias("b_from"), F.col("to_currency").alias("b_to"),
                       F.col("rate").cast("decimal(18,6)").alias("b_rate"))
    j = cur.join(new, (key("c_from") == key("b_from")) & (key("c_to") == key("b_to")), "full_outer")
    changed = F.col("b_rate").isNotNull() & (F.col("c_rate").isNull() | ~F.col("c_rate").eqNullSafe(F.col("b_rate")))
    return j.select(
        F.coalesce("c_from", "b_from").alias("from_currency"),
        F.coalesce("c_to", "b_to").alias("to_currency"),
        F.coalesce("b_rate", "c_rate").alias("rate"),
        F.when(changed, instant(as_of)).otherwise(F.col("c_at")).alias("updated_at"),
    )


def update_rates(spark: SparkSession, current: DataFrame, batch: DataFrame, as_of: dt.datetime = AS_OF,
                 out: str | None = None) -> DataFrame:
    """``merge_rates``, with the merged table written as a new snapshot version and read back."""
    return snapshot.publish(spark, "update-rates", {"fx_rates": merge_rates(current, batch, as_of)}, out)["fx_rates"]
