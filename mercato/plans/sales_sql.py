"""Reference SQL (DuckDB dialect) for the sold-line reports, used to test the Spark jobs.

The feeds are registered as views under their own names. ``TEXT_KEY`` folds a text key the way
the jobs compare them (case, accents, trailing spaces); ``SOLD_LINES`` is the shared prefix that
builds counted rows, prices every line and keeps the sold ones.
"""

TEXT_KEY = "CREATE OR REPLACE MACRO tk(x) AS rtrim(strip_accents(lower(x)), ' ');"

SOLD_LINES = """
WITH
cc AS (SELECT * FROM country_currency),
fx AS (SELECT DISTINCT from_currency, to_currency, rate FROM fx_rates),
u AS (SELECT * FROM shoppers QUALIFY row_number() OVER (PARTITION BY tk(email) ORDER BY ingest_seq) = 1),
v AS (SELECT * FROM merchants QUALIFY row_number() OVER (PARTITION BY tk(vendor_name) ORDER BY ingest_seq) = 1),
p AS (SELECT * FROM products QUALIFY row_number() OVER (PARTITION BY tk(product_sku) ORDER BY ingest_seq) = 1),
pv AS (SELECT * FROM product_variants
       QUALIFY row_number() OVER (PARTITION BY tk(stock_control_unit) ORDER BY ingest_seq) = 1),
o AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY tk(order_code) ORDER BY ingest_seq) = 1),
l AS (SELECT * FROM order_lines
      QUALIFY row_number() OVER (PARTITION BY tk(order_code), tk(stock_control_unit) ORDER BY ingest_seq) = 1),
priced AS (
  SELECT l.order_code, l.stock_control_unit, l.quantity, l.ingest_seq,
         pv.stock_control_unit AS v_scu, pv.price, pv.stock_number,
         p.product_sku AS p_sku, p.title, p.category_name, p.brand_name,
         v.vendor_name AS m_vendor, v.country_name AS m_country,
         o.order_code AS o_code, o.shipping_country_name, o.total_amount AS o_total, o.created_at AS o_created,
         u.email AS u_email, u.full_name, u.country_name AS u_country, u.ingest_seq AS u_seq,
         fc.currency_code AS from_cur, tc.currency_code AS to_cur, tc.country_name AS to_country,
         fx.rate,
         CASE WHEN pv.stock_control_unit IS NULL OR p.product_sku IS NULL OR v.vendor_name IS NULL
                   OR fc.currency_code IS NULL THEN 'no_variant'
              WHEN o.order_code IS NULL OR u.email IS NULL OR tc.currency_code IS NULL THEN 'no_currency'
              WHEN fx.rate IS NULL THEN 'no_rate' ELSE 'priced' END AS status
  FROM l
  LEFT JOIN pv ON tk(l.stock_control_unit) = tk(pv.stock_control_unit)
  LEFT JOIN p ON tk(pv.product_sku) = tk(p.product_sku)
  LEFT JOIN v ON tk(p.vendor_name) = tk(v.vendor_name)
  LEFT JOIN cc fc ON tk(v.country_name) = tk(fc.country_name)
  LEFT JOIN o ON tk(l.order_code) = tk(o.order_code)
  LEFT JOIN u ON tk(o.user_email) = tk(u.email)
  LEFT JOIN cc tc ON tk(u.country_name) = tk(tc.country_name)
  LEFT JOIN fx ON tk(fc.currency_code) = tk(fx.from_currency) AND tk(tc.currency_code) = tk(fx.to_currency)
),
sold AS (
  SELECT *, price AS unit_price, to_cur AS customer_currency,
         CAST(round(price * rate, 2) AS DECIMAL(12,2)) AS unit_price_customer,
         quantity * CAST(round(price * rate, 2) AS DECIMAL(12,2)) AS spend,
         quantity * price AS vendor_revenue
  FROM priced WHERE status = 'priced'
)
"""

PRICE_ORDER_ITEMS_SQL = SOLD_LINES + """
SELECT order_code, stock_control_unit, quantity,
       CASE WHEN status = 'priced' THEN price END AS unit_price,
       CASE WHEN status = 'priced' THEN to_cur END AS customer_currency,
       CASE WHEN status = 'priced' THEN CAST(round(price * rate, 2) AS DECIMAL(12,2)) END AS unit_price_customer,
       status
FROM priced
"""

CATEGORY_SALES_SQL = SOLD_LINES + """
SELECT c.category_name, CAST(sum(s.quantity) AS BIGINT) AS units,
       CAST(sum(s.vendor_revenue) AS DECIMAL(22,2)) AS revenue
FROM sold s JOIN categories c ON tk(s.category_name) = tk(c.category_name)
GROUP BY c.category_name
"""

CATEGORY_REVENUE_SHARE_SQL = SOLD_LINES + """
, per AS (
  SELECT c.category_name, CAST(sum(s.spend) AS DECIMAL(22,2)) AS revenue
  FROM sold s JOIN categories c ON tk(s.category_name) = tk(c.category_name)
  GROUP BY c.category_name)
SELECT category_name, revenue,
       100.0 * CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER () AS DOUBLE) AS share_pct
FROM per
"""

ORDER_TOTAL_RECONCILIATION_SQL = SOLD_LINES + """
SELECT o_code AS order_code, CAST(sum(spend) AS DECIMAL(22,2)) AS calc_total, o_total AS total_amount
FROM sold GROUP BY o_code, o_total
"""

HIGH_SPENDERS_SQL = SOLD_LINES + """
SELECT u_email AS email, full_name, CAST(sum(spend) AS DECIMAL(22,2)) AS total_spend
FROM sold WHERE tk(u_country) = tk('Dünmark')
GROUP BY u_email, full_name HAVING sum(spend) > 1000
"""

CUSTOMER_CATEGORY_DIVERSITY_SQL = SOLD_LINES + """
SELECT u_email AS email, full_name, CAST(count(DISTINCT tk(category_name)) AS BIGINT) AS category_count,
       CAST(sum(spend) AS DECIMAL(22,2)) AS total_spend
FROM sold GROUP BY u_email, full_name
"""

VENDOR_CUSTOMER_REACH_SQL = SOLD_LINES + """
SELECT m_vendor AS vendor_name, CAST(count(DISTINCT u_email) AS BIGINT) AS customers
FROM sold GROUP BY m_vendor
"""

LINE_PRICE_GAP_SQL = SOLD_LINES + """
SELECT order_code, stock_control_unit, title, m_vendor AS vendor_name,
       CASE WHEN unit_price <> 0 THEN CAST(unit_price - unit_price_customer AS DOUBLE)
                                      / CAST(unit_price AS DOUBLE) * 100.0 END AS gap_pct
FROM sold
"""

AVERAGE_BASKET_SIZE_SQL = SOLD_LINES + """
, per_order AS (SELECT o_code, full_name, u_seq, sum(quantity) AS units FROM sold GROUP BY o_code, full_name, u_seq)
SELECT rtrim(arg_min(full_name, u_seq), ' ') AS full_name, avg(CAST(units AS DOUBLE)) AS avg_units
FROM per_order GROUP BY tk(full_name)
"""

DOMESTIC_SPEND_SQL = SOLD_LINES + """
SELECT rtrim(arg_min(full_name, u_seq), ' ') AS full_name, to_country AS country_name,
       CAST(sum(spend) AS DECIMAL(22,2)) AS local_spend
FROM sold WHERE tk(m_country) = tk(u_country)
GROUP BY tk(full_name), to_country
"""

SOLD_VARIANTS_SQL = SOLD_LINES + """
SELECT p_sku AS product_sku, v_scu AS stock_control_unit FROM sold
"""

TOP_EXPORTING_VENDORS_SQL = SOLD_LINES + """
SELECT m_vendor AS vendor_name, m_country AS country_name, CAST(count(*) AS BIGINT) AS export_lines
FROM sold WHERE tk(shipping_country_name) <> tk(m_country)
GROUP BY m_vendor, m_country ORDER BY export_lines DESC, vendor_name LIMIT 3
"""

GLOBAL_VENDORS_SQL = SOLD_LINES + """
SELECT m_vendor AS vendor_name, m_country AS country_name,
       CAST(count(DISTINCT tk(shipping_country_name)) AS BIGINT) AS countries
FROM sold GROUP BY m_vendor, m_country HAVING count(DISTINCT tk(shipping_country_name)) > 3
"""

TOP_SELLING_VARIANTS_SQL = SOLD_LINES + """
SELECT v_scu AS stock_control_unit, p_sku AS product_sku, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(count(*) AS BIGINT) AS lines
FROM sold GROUP BY v_scu, p_sku ORDER BY units DESC, stock_control_unit LIMIT 20
"""

REFRESH_TOTAL_SOLD_SQL = SOLD_LINES + """
, t AS (SELECT p_sku, sum(quantity) AS n FROM sold GROUP BY p_sku)
SELECT p.product_sku, CAST(coalesce(t.n, p.total_sold) AS BIGINT) AS total_sold
FROM p LEFT JOIN t ON p.product_sku = t.p_sku
"""

REFRESH_ORDER_TOTALS_SQL = SOLD_LINES + """
, t AS (SELECT o_code, sum(spend) AS s FROM sold GROUP BY o_code)
SELECT o.order_code, CAST(coalesce(t.s, o.total_amount) AS DECIMAL(12,2)) AS total_amount
FROM o LEFT JOIN t ON o.order_code = t.o_code
"""

APPROX_VENDOR_REACH_SQL = VENDOR_CUSTOMER_REACH_SQL

DAILY_SALES_SQL = SOLD_LINES + """
SELECT DATE '1970-01-01' + CAST(floor(epoch(o_created) / 86400) AS INTEGER) AS order_day,
       customer_currency AS currency, CAST(count(DISTINCT o_code) AS BIGINT) AS orders,
       CAST(count(*) AS BIGINT) AS lines, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(spend) AS DECIMAL(22,2)) AS spend
FROM sold GROUP BY 1, 2
"""


def inline_text_keys(sql: str) -> str:
    """Expand ``tk(x)`` into the folding expression, for engines run without the macro."""
    import re

    return re.sub(r"tk\(([^()]*)\)", r"rtrim(strip_accents(lower(\1)), ' ')", sql)


REFERENCE_SQL = {
    "price_order_items": PRICE_ORDER_ITEMS_SQL,
    "category_sales": CATEGORY_SALES_SQL,
    "category_revenue_share": CATEGORY_REVENUE_SHARE_SQL,
    "order_total_reconciliation": ORDER_TOTAL_RECONCILIATION_SQL,
    "high_spenders": HIGH_SPENDERS_SQL,
    "customer_category_diversity": CUSTOMER_CATEGORY_DIVERSITY_SQL,
    "vendor_customer_reach": VENDOR_CUSTOMER_REACH_SQL,
    "approx_vendor_reach": APPROX_VENDOR_REACH_SQL,
    "line_price_gap": LINE_PRICE_GAP_SQL,
    "average_basket_size": AVERAGE_BASKET_SIZE_SQL,
    "domestic_spend": DOMESTIC_SPEND_SQL,
    "sold_variants": SOLD_VARIANTS_SQL,
    "top_exporting_vendors": TOP_EXPORTING_VENDORS_SQL,
    "global_vendors": GLOBAL_VENDORS_SQL,
    "top_selling_variants": TOP_SELLING_VARIANTS_SQL,
    "refresh_total_sold": REFRESH_TOTAL_SOLD_SQL,
    "refresh_order_totals": REFRESH_ORDER_TOTALS_SQL,
    "daily_sales": DAILY_SALES_SQL,
}
