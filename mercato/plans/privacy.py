"""Privacy requests: shoppers who ask to be forgotten.

A shopper without orders is deleted together with their reviews. Orders must stay for the books, so a
shopper who has any gets a pseudonym in place of the email in every table, and their personal data is
cleared. The pseudonym is made from the arrival number of the shopper's first row: it is the same
everywhere, belongs to one shopper only, and cannot be computed from an email.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.functions.text import key, key_join
from mercato.sources import snapshot
from mercato.sources.feeds import Feeds

#: The column with the shopper's email in each table, and what replaces personal data there.
EMAILS = {"shoppers": "email", "shop_orders": "user_email", "reviews": "user_email"}
CLEARED: dict[str, dict[str, str | None]] = {
    "shoppers": {"full_name": "erased", "password_hash": "erased", "birth_date": None, "tel_no": None},
    "shop_orders": {"shipping_city": "erased", "shipping_address_line": "erased", "shipping_postal_code": None},
    "reviews": {"comment": None},
}


def pseudonym_domain(feeds: Feeds) -> str:
    """A mail domain that no email of the feeds has. Each erasure run over its own results takes the next one."""
    used = reduce(DataFrame.unionByName, (feeds.raw(t).select(F.lower(F.rtrim(c)).alias("email")) for t, c in EMAILS.items()))
    number = F.regexp_extract("email", r"@erased-([0-9]{1,9})\.invalid$", 1)
    last = used.agg(F.max(F.when(number != "", number.cast("long")))).first()[0]
    return f"erased-{(last or 0) + 1}.invalid"


def erase_shoppers(spark: SparkSession, root: str, requests: DataFrame, out: str | None = None) -> DataFrame:
    """Forget the shoppers whose emails are in ``requests`` (email). New versions of the three tables that
    name shoppers are written; everyone else's rows stay as they are.

    Returns what became of every row: table_name, ingest_seq, action ('deleted', 'pseudonymised' or
    'kept') and user_email afterwards. Emails that no shopper has are ignored. Nothing but the new tables
    is written, so no scratch file keeps an erased email.
    """
    feeds = Feeds(spark, root)
    domain = pseudonym_domain(feeds)
    shoppers = feeds.raw("shoppers").groupBy(key("email").alias("_key")).agg(
        F.min_by("email", "ingest_seq").alias("_shopper"), F.min("ingest_seq").alias("_number"))
    asked = key_join(shoppers.drop("_key"), requests.select(F.col("email").alias("_asked")), [("_shopper", "_asked")], "left_semi")
    buyers = feeds.raw("shop_orders").select(key("user_email").alias("_buyer")).distinct()
    asked = key_join(asked, buyers, [("_shopper", "_buyer")], "left").select(
        "_shopper", F.when(F.col("_buyer").isNotNull(), F.concat(F.lit("shopper-"), "_number", F.lit(f"@{domain}"))).alias("_pseudonym"))

    tables, rows = {}, []
    for name, email in EMAILS.items():
        found = key_join(feeds.rows(name), asked, [(email, "_shopper")], "left")
        hit = F.col("_shopper").isNotNull()
        action = F.when(~hit, "kept").when(F.col("_pseudonym").isNull(), "deleted").otherwise("pseudonymised")
        cleared = {c: F.when(hit, F.lit(value)).otherwise(F.col(c)) for c, value in CLEARED[name].items()}
        found = found.withColumns({"_action": action, **cleared, email: F.when(hit, F.col("_pseudonym")).otherwise(F.col(email))})
        tables[name] = found.where("_action <> 'deleted'").drop("_action", "_shopper", "_pseudonym")
        rows.append(found.select(F.lit(name).alias("table_name"), "ingest_seq", F.col("_action").alias("action"),
                                 F.col(email).alias("user_email")))
    snapshot.publish(spark, "erase-shoppers", tables, out)
    return reduce(DataFrame.unionByName, rows)
