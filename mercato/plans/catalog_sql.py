"""Reference SQL (DuckDB dialect) for customer and catalog reports, used to test the Spark jobs.

Built on the counted-rows prefix of ``sales_sql.SOLD_LINES`` (CTEs ``u``, ``v``, ``p``, ``pv``,
``o``, ``sold``); text keys are folded with ``tk``. Day and weekday come from epoch seconds, so
the answers do not depend on the engine's time zone.
"""

from mercato.plans.sales_sql import SOLD_LINES

ORDERS_IN_COUNTRY_SQL = SOLD_LINES + """
SELECT cc.country_name, so.order_code, so.created_at
FROM (SELECT DISTINCT ON (ingest_seq) * FROM shop_orders) so
JOIN u ON tk(so.user_email) = tk(u.email)
JOIN cc ON tk(u.country_name) = tk(cc.country_name)
WHERE tk(u.country_name) = tk('Dünmark')
"""

CUSTOMER_ORDERS_IN_COUNTRY_SQL = SOLD_LINES + """
SELECT u.full_name, cc.country_name, so.order_code
FROM (SELECT DISTINCT ON (ingest_seq) * FROM shop_orders) so
JOIN u ON tk(so.user_email) = tk(u.email)
JOIN cc ON tk(u.country_name) = tk(cc.country_name)
WHERE tk(u.country_name) = tk('Pélune')
"""

# Full English weekday names starting from 1970-01-01, a Thursday.
ORDERS_BY_WEEKDAY_SQL = SOLD_LINES + """
SELECT list_extract(['Thursday', 'Friday', 'Saturday', 'Sunday', 'Monday', 'Tuesday', 'Wednesday'],
                    CAST(floor(epoch(created_at) / 86400) AS BIGINT) % 7 + 1) AS weekday,
       CAST(count(*) AS BIGINT) AS order_count
FROM o GROUP BY 1
"""

SHARED_COUNTRIES_SQL = SOLD_LINES + """
SELECT cc.country_name FROM cc
WHERE EXISTS (SELECT 1 FROM u WHERE tk(u.country_name) = tk(cc.country_name))
  AND EXISTS (SELECT 1 FROM v WHERE tk(v.country_name) = tk(cc.country_name))
"""

PRODUCT_TITLE_SEARCH_SQL = SOLD_LINES + """
SELECT p.product_sku, p.title, p.vendor_name FROM p
WHERE strip_accents(lower(p.title)) LIKE '%edition%'
  AND EXISTS (SELECT 1 FROM v WHERE tk(v.vendor_name) = tk(p.vendor_name))
"""

NEVER_ORDERED_PRODUCTS_SQL = SOLD_LINES + """
SELECT p.product_sku FROM p
WHERE EXISTS (SELECT 1 FROM pv WHERE tk(pv.product_sku) = tk(p.product_sku))
  AND NOT EXISTS (SELECT 1 FROM sold s WHERE s.p_sku = p.product_sku)
"""

VARIANTS_ABOVE_CATEGORY_AVERAGE_SQL = SOLD_LINES + """
, vp AS (SELECT pv.stock_control_unit, pv.price, p.title, p.category_name
         FROM pv JOIN p ON tk(pv.product_sku) = tk(p.product_sku)),
per AS (SELECT tk(category_name) AS ck, sum(price) AS total, count(*) AS n FROM vp GROUP BY 1)
SELECT vp.stock_control_unit, vp.title, vp.category_name, vp.price
FROM vp JOIN per ON tk(vp.category_name) = per.ck WHERE vp.price * per.n > per.total
"""

INACTIVE_CUSTOMERS_SQL = SOLD_LINES + """
, last AS (SELECT lower(rtrim(user_email, ' ')) AS e, max(created_at) AS last_order_at
           FROM (SELECT DISTINCT ON (ingest_seq) * FROM shop_orders) GROUP BY 1)
SELECT u.email, u.full_name, last.last_order_at
FROM u LEFT JOIN last ON lower(rtrim(u.email, ' ')) = last.e
WHERE last.last_order_at IS NULL OR last.last_order_at < TIMESTAMPTZ '2026-06-01 00:00:00+00'
"""

REFERENCE_SQL = {
    "product_title_search": PRODUCT_TITLE_SEARCH_SQL,
    "never_ordered_products": NEVER_ORDERED_PRODUCTS_SQL,
    "variants_above_category_average": VARIANTS_ABOVE_CATEGORY_AVERAGE_SQL,
}
