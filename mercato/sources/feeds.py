"""Typed scans of the marketplace feeds.

Every feed is one Parquet table under a root folder (``{root}/{name}.parquet``). Schemas are
declared, never inferred, so a scan prunes columns and pushes filters into the Parquet reader.

``Feeds`` is the entry object every job takes: it hands out

* ``raw(name)``      the typed scan,
* ``rows(name)``     the scan with re-delivered rows collapsed (same ``ingest_seq`` = same row),
* ``firsts(name)``   the row with the lowest ``ingest_seq`` per business key (text keys compared
                     ignoring case, accents and trailing spaces); these are the rows that count.

All three are lazy DataFrames; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.window import WindowSpec

from mercato.functions.text import key

SCHEMAS: dict[str, str] = {
    "country_currency": "country_name string, currency_code string",
    "fx_rates": "from_currency string, to_currency string, rate decimal(18,6), updated_at timestamp",
    "categories": (
        "category_name string, parent_category_name string, description string, gender_focus string"
    ),
    "shoppers": (
        "email string, full_name string, password_hash string, birth_date date, gender string, "
        "country_name string, created_at timestamp, age int, tel_no string, ingest_seq bigint"
    ),
    "merchants": (
        "vendor_name string, country_name string, tax_no string, registration_date date, "
        "vendor_type string, ingest_seq bigint"
    ),
    "products": (
        "product_sku string, vendor_name string, category_name string, brand_name string, "
        "title string, description string, eco_friendly boolean, target_age string, "
        "created_at timestamp, total_sold int, ingest_seq bigint"
    ),
    "product_variants": (
        "stock_control_unit string, product_sku string, color string, size string, "
        "weight_gram decimal(15,2), stock_number int, price decimal(12,2), base_currency string, "
        "ingest_seq bigint"
    ),
    "shop_orders": (
        "order_code string, user_email string, shipping_country_name string, shipping_city string, "
        "shipping_postal_code string, shipping_address_line string, shipping_address_type string, "
        "total_amount decimal(12,2), created_at timestamp, order_status string, ingest_seq bigint"
    ),
    "order_lines": (
        "order_code string, stock_control_unit string, quantity int, unit_price decimal(12,2), "
        "customer_currency string, unit_price_customer decimal(12,2), tax_rate decimal(5,2), "
        "received_at timestamp, ingest_seq bigint"
    ),
    "payments": (
        "order_code string, amount decimal(12,2), currency string, refund_amount decimal(12,2), "
        "method_type string, created_at timestamp, ingest_seq bigint"
    ),
    "shipments": (
        "tracking_number string, order_code string, carrier_name string, shipped_at timestamp, "
        "delivered_at timestamp, ingest_seq bigint"
    ),
    "reviews": (
        "product_sku string, user_email string, rating int, comment string, created_at timestamp, "
        "ingest_seq bigint"
    ),
    "order_returns": (
        "order_code string, stock_control_unit string, quantity int, returned_at timestamp, ingest_seq bigint"
    ),
}

# What a column holds when a batch leaves it out. An explicit null is not replaced.
DEFAULTS: dict[str, dict[str, object]] = {
    "products": {"total_sold": 0},
    "product_variants": {"stock_number": 0, "base_currency": "USD"},
    "shop_orders": {"total_amount": 0, "order_status": "OK"},
    "order_lines": {"quantity": 1, "unit_price": 0, "customer_currency": "USD", "unit_price_customer": 0},
    "payments": {"currency": "USD", "refund_amount": 0},
}

# Business key of each feed (the unique columns of the marketplace model).
KEYS: dict[str, list[str]] = {
    "country_currency": ["country_name"],
    "fx_rates": ["from_currency", "to_currency"],
    "categories": ["category_name"],
    "shoppers": ["email"],
    "merchants": ["vendor_name"],
    "products": ["product_sku"],
    "product_variants": ["stock_control_unit"],
    "shop_orders": ["order_code"],
    "order_lines": ["order_code", "stock_control_unit"],
    "payments": ["order_code"],
    "shipments": ["tracking_number"],
    "reviews": ["user_email", "product_sku"],
}

# Reference tables: fixed size whatever the data volume, so they may be broadcast.
REFERENCE_TABLES = ("country_currency", "fx_rates", "categories")

# Feeds without an arrival column keep their file order in ``_seq``.
FILE_ORDERED = ("country_currency", "fx_rates", "categories")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Typed scan of one feed under ``root``."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


def with_defaults(batch: DataFrame, name: str) -> DataFrame:
    """``batch`` with all columns of feed ``name``, typed as declared. A column that the batch leaves
    out takes its default, or null where none is declared; null values of other columns stay null."""
    declared = StructType.fromDDL(SCHEMAS[name])
    value = lambda f: F.col(f.name) if f.name in batch.columns else F.lit(DEFAULTS.get(name, {}).get(f.name))
    return batch.select(*(value(f).cast(f.dataType).alias(f.name) for f in declared))


def first_per_key(df: DataFrame, cols: list[str], order: str = "ingest_seq") -> DataFrame:
    """Keep the row with the lowest ``order`` per key, keys compared as text keys.

    One hash shuffle on the folded key, then a sort within each partition: the plan stays
    distributed however large the table is, and no key is gathered in one place beyond its own
    rows (business keys repeat only a handful of times).
    """
    keys = [f"_k{i}" for i in range(len(cols))]
    return first_per_value(df.withColumns({k: key(c) for k, c in zip(keys, cols)}), keys, order).drop(*keys)


def first_per_value(df: DataFrame, cols: list[str], order: str = "ingest_seq") -> DataFrame:
    """Keep the row with the lowest ``order`` per value of ``cols``, compared as they are."""
    # The hash comes first, so that sorting compares numbers: codes begin alike.
    return _first_of(df, Window.partitionBy(F.xxhash64(*cols), *cols).orderBy(F.col(order).asc()))


def _first_of(df: DataFrame, w: WindowSpec) -> DataFrame:
    """The first row of each part of ``w``. For ``_rn = 1`` Spark would also sort and rank the rows before
    the shuffle; keys rarely repeat, so that drops almost none. A null-safe comparison leaves it out."""
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn").eqNullSafe(1)).drop("_rn")


class Feeds:
    """The raw feeds under one root folder. A table in ``given`` takes the place of its feed."""

    def __init__(self, spark: SparkSession, root: str, given: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.given = given or {}
        self._memo: dict[tuple[str, str], DataFrame] = {}

    def _cached(self, kind: str, name: str, build):
        k = (kind, name)
        if k not in self._memo:
            self._memo[k] = build()
        return self._memo[k]

    def raw(self, name: str) -> DataFrame:
        def build():
            df = self.given.get(name)
            df = df if df is not None else read_table(self.spark, self.root, name)
            if name in FILE_ORDERED:
                # Single-file reference tables: the id grows with file position.
                df = df.withColumn("_seq", F.monotonically_increasing_id())
            return df

        return self._cached("raw", name, build)

    def rows(self, name: str) -> DataFrame:
        """Re-delivered rows (equal ``ingest_seq``) collapsed to one."""
        if name in FILE_ORDERED:
            return self.raw(name)
        return self._cached("rows", name, lambda: _first_of(
            self.raw(name), Window.partitionBy("ingest_seq").orderBy("ingest_seq")))

    def firsts(self, name: str) -> DataFrame:
        """The row that counts per business key: the lowest ``ingest_seq`` (file order for
        reference tables)."""
        order = "_seq" if name in FILE_ORDERED else "ingest_seq"
        return self._cached("firsts", name, lambda: first_per_key(self.raw(name), KEYS[name], order))
