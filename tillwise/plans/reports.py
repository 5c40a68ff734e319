"""Read-only jobs over the shop's tables: one function per report, each (spark, root) -> DataFrame.

Beside each job that a plain SQL query can state, a ``*_SQL`` constant gives that
query (over views named like the tables); the test suite checks the job against it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import carts, catalog, forecast, imports, insights, invoices, lines, sales, settings, stock, tax
from tillwise.sources.tables import read_table
from tillwise.sources.uploads import upload_headers, upload_rows

# Shared SQL fragments: the UTC date of a bill, a line's revenue.
_DAY = "CAST(created_at AT TIME ZONE 'UTC' AS DATE)"
_MONTH = "CAST(date_trunc('month', created_at AT TIME ZONE 'UTC') AS DATE)"


def _t(spark: SparkSession, root: str):
    return lambda name: read_table(spark, root, name)


# ---------------------------------------------------------------- catalog

def in_stock_products(spark: SparkSession, root: str) -> DataFrame:
    """Products that can be sold now."""
    return catalog.in_stock(_t(spark, root)("products"))


IN_STOCK_PRODUCTS_SQL = """
SELECT id, name, category, current_stock, selling_price, min_stock_level, cost_price
FROM products WHERE current_stock > 0
"""


def last_units(spark: SparkSession, root: str, threshold: int = 3) -> DataFrame:
    """Products down to their last few units."""
    return catalog.last_units(_t(spark, root)("products"), threshold)


LAST_UNITS_SQL = "SELECT id, name, current_stock FROM products WHERE current_stock > 0 AND current_stock <= 3"


def reorder_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Products at or below their reorder threshold, lowest stock first."""
    return catalog.reorder_alerts(_t(spark, root)("products"))


REORDER_ALERTS_SQL = """
SELECT row_number() OVER (ORDER BY current_stock, id) AS position, id, name, current_stock, min_stock_level
FROM products WHERE current_stock <= min_stock_level
"""


def reorder_count(spark: SparkSession, root: str) -> DataFrame:
    """How many products need reordering."""
    return insights.reorder_count(_t(spark, root)("products"))


REORDER_COUNT_SQL = "SELECT count(*) FILTER (WHERE current_stock <= min_stock_level) AS reorder_count FROM products"


def search_products(spark: SparkSession, root: str, term: str = "led bulb") -> DataFrame:
    """Case-insensitive regex search of product names."""
    return catalog.search_products(_t(spark, root)("products"), term)


SEARCH_PRODUCTS_SQL = """
SELECT id, name, category, current_stock, selling_price, min_stock_level
FROM products WHERE regexp_matches(name, 'led bulb', 'i')
"""


def inventory_view(spark: SparkSession, root: str) -> DataFrame:
    """The inventory grid without cost."""
    return catalog.inventory_view(_t(spark, root)("products"))


INVENTORY_VIEW_SQL = "SELECT id, name, category, current_stock, selling_price, min_stock_level FROM products"


def list_products(spark: SparkSession, root: str) -> DataFrame:
    """The whole catalog ranked by name."""
    return catalog.list_products(_t(spark, root)("products"))


LIST_PRODUCTS_SQL = """
SELECT id, name, category, current_stock, selling_price, min_stock_level, cost_price,
  row_number() OVER (ORDER BY name COLLATE "binary" ASC NULLS LAST, id) AS position
FROM products
"""


def product_labels(spark: SparkSession, root: str) -> DataFrame:
    """Pick-list labels of sellable products and the names parsed back."""
    return catalog.product_labels(_t(spark, root)("products"))


PRODUCT_LABELS_SQL = """
SELECT id, label, parsed_name, parsed_name = name AS round_trip FROM (
  SELECT id, name, name || ' (Stock: ' || CAST(current_stock AS VARCHAR) || ')' AS label,
    split_part(name || ' (Stock: ' || CAST(current_stock AS VARCHAR) || ')', ' (Stock:', 1) AS parsed_name
  FROM products WHERE current_stock > 0)
"""


def duplicate_product_names(spark: SparkSession, root: str) -> DataFrame:
    """Names shared by several catalog ids."""
    return catalog.duplicate_product_names(_t(spark, root)("products"))


def stock_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Current stock of every product a cart request refers to."""
    t = _t(spark, root)
    return catalog.stock_lookup(t("cart_adds"), t("products"))


STOCK_LOOKUP_SQL = """
SELECT a.product_id, p.id IS NOT NULL AS found, p.current_stock
FROM (SELECT DISTINCT product_id FROM cart_adds) a LEFT JOIN products p ON p.id = a.product_id
"""


def stock_valuation(spark: SparkSession, root: str) -> DataFrame:
    """Stock on hand per category at cost and at price."""
    return catalog.stock_valuation(_t(spark, root)("products"))


STOCK_VALUATION_SQL = """
SELECT category, count(*) AS products, CAST(sum(current_stock) AS BIGINT) AS units,
  CAST(sum(current_stock * cost_price) AS DECIMAL(38,2)) AS at_cost,
  CAST(sum(current_stock * selling_price) AS DECIMAL(38,2)) AS at_price,
  count(*) FILTER (WHERE cost_price IS NULL) AS missing_cost
FROM products WHERE current_stock > 0 GROUP BY category
"""


# ---------------------------------------------------------------- sale lines

def embedded_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines with nested parent sale and product."""
    t = _t(spark, root)
    return lines.embed_parents(t("bill_lines"), t("bills"), t("products"))


def enriched_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines flattened with product name, cost and sale date."""
    t = _t(spark, root)
    return lines.enrich_lines(t("bill_lines"), t("bills"), t("products"))


ENRICHED_LINES_SQL = f"""
SELECT l.sale_id, l.line_no, l.product_id, l.quantity, l.price_at_sale,
  CASE WHEN p.id IS NULL THEN 'Unknown' ELSE p.name END AS product_name,
  CASE WHEN p.id IS NULL THEN CAST(0 AS DECIMAL(18,2)) ELSE p.cost_price END AS cost_price,
  b.created_at, CAST(b.created_at AT TIME ZONE 'UTC' AS DATE) AS sale_date
FROM bill_lines l LEFT JOIN products p ON p.id = l.product_id LEFT JOIN bills b ON b.id = l.sale_id
"""


def sales_fact(spark: SparkSession, root: str) -> DataFrame:
    """Lines whose sale and product both exist."""
    t = _t(spark, root)
    return lines.sales_fact(t("bill_lines"), t("bills"), t("products"))


SALES_FACT_SQL = """
SELECT b.created_at, l.quantity, l.price_at_sale, p.cost_price, p.name AS product_name
FROM bill_lines l JOIN bills b ON b.id = l.sale_id JOIN products p ON p.id = l.product_id
"""


def line_profit(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, cost and profit of every line."""
    t = _t(spark, root)
    return lines.line_profit(t("bill_lines"), t("products"))


LINE_PROFIT_SQL = """
SELECT sale_id, line_no, product_id, quantity,
  CAST(price_at_sale * quantity AS DECIMAL(38,2)) AS total_revenue,
  CAST(cost * quantity AS DECIMAL(38,2)) AS total_cost,
  CAST(price_at_sale * quantity - cost * quantity AS DECIMAL(38,2)) AS profit
FROM (SELECT l.*, CASE WHEN p.id IS NULL THEN CAST(0 AS DECIMAL(18,2)) ELSE p.cost_price END AS cost
      FROM bill_lines l LEFT JOIN products p ON p.id = l.product_id)
"""


def orphan_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines pointing to a missing sale or product."""
    t = _t(spark, root)
    return lines.orphan_lines(t("bill_lines"), t("bills"), t("products"))


ORPHAN_LINES_SQL = """
SELECT l.sale_id, l.line_no, l.product_id, l.quantity, l.price_at_sale,
  b.id IS NULL AS missing_sale, p.id IS NULL AS missing_product
FROM bill_lines l LEFT JOIN bills b ON b.id = l.sale_id LEFT JOIN products p ON p.id = l.product_id
WHERE b.id IS NULL OR p.id IS NULL
"""


def duplicate_lines(spark: SparkSession, root: str) -> DataFrame:
    """Line values stored more than once."""
    return lines.duplicate_lines(_t(spark, root)("bill_lines"))


DUPLICATE_LINES_SQL = """
SELECT sale_id, line_no, product_id, quantity, price_at_sale, count(*) AS copies
FROM bill_lines GROUP BY ALL HAVING count(*) >= 2
"""


def price_overrides(spark: SparkSession, root: str) -> DataFrame:
    """Lines sold at a price other than the catalog price."""
    t = _t(spark, root)
    return lines.price_overrides(t("bill_lines"), t("products"))


PRICE_OVERRIDES_SQL = """
SELECT l.sale_id, l.line_no, l.product_id, l.quantity, l.price_at_sale, p.selling_price,
  CAST((p.selling_price - l.price_at_sale) * l.quantity AS DECIMAL(38,2)) AS discount
FROM bill_lines l JOIN products p ON p.id = l.product_id WHERE l.price_at_sale <> p.selling_price
"""


# ---------------------------------------------------------------- insights

# Per-line revenue and cost as the dashboard sees them (cost 0 for a missing product).
_COSTED = """
(SELECT l.*, CAST(l.quantity * l.price_at_sale AS DECIMAL(38,2)) AS revenue,
   CAST(l.quantity * l.price_at_sale AS DECIMAL(38,2))
   - CAST(l.quantity * CASE WHEN p.id IS NULL THEN 0 ELSE p.cost_price END AS DECIMAL(38,2)) AS profit,
   CASE WHEN p.id IS NULL THEN 'Unknown' ELSE p.name END AS product_name
 FROM bill_lines l LEFT JOIN products p ON p.id = l.product_id)
"""


def lifetime_totals(spark: SparkSession, root: str) -> DataFrame:
    """Lifetime revenue and profit."""
    t = _t(spark, root)
    return insights.lifetime_totals(t("bill_lines"), t("products"))


LIFETIME_TOTALS_SQL = f"""
SELECT CAST(coalesce(sum(revenue), 0) AS DECIMAL(38,2)) AS lifetime_revenue,
  CAST(coalesce(sum(profit), 0) AS DECIMAL(38,2)) AS lifetime_profit FROM {_COSTED}
"""


def revenue_today(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Revenue on a day and the day before (default: the latest sale day)."""
    t = _t(spark, root)
    return insights.revenue_today(t("bill_lines"), t("bills"), as_of)


REVENUE_TODAY_SQL = f"""
WITH d AS (SELECT max({_DAY}) AS as_of FROM bills),
x AS (SELECT {_DAY} AS day, CAST(l.quantity * l.price_at_sale AS DECIMAL(38,2)) AS rev
      FROM bill_lines l JOIN bills b ON b.id = l.sale_id)
SELECT as_of, CAST(coalesce(sum(rev) FILTER (WHERE day = as_of), 0) AS DECIMAL(38,2)) AS today,
  CAST(coalesce(sum(rev) FILTER (WHERE day = as_of - 1), 0) AS DECIMAL(38,2)) AS yesterday,
  CAST(coalesce(sum(rev) FILTER (WHERE day = as_of), 0)
     - coalesce(sum(rev) FILTER (WHERE day = as_of - 1), 0) AS DECIMAL(38,2)) AS delta
FROM d, x GROUP BY as_of
"""


def units_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Units sold per product name."""
    t = _t(spark, root)
    return insights.units_by_product(t("bill_lines"), t("products"))


UNITS_BY_PRODUCT_SQL = f"""
SELECT product_name, CAST(sum(quantity) AS BIGINT) AS units FROM {_COSTED}
WHERE product_name IS NOT NULL GROUP BY product_name
"""


def top_products(spark: SparkSession, root: str, k: int = 8) -> DataFrame:
    """The best-seller chart."""
    t = _t(spark, root)
    return insights.top_products(t("bill_lines"), t("products"), k)


TOP_PRODUCTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY units DESC, product_name COLLATE "binary") AS INT) AS rank,
  product_name, units FROM (
  SELECT product_name, CAST(sum(quantity) AS BIGINT) AS units FROM {_COSTED}
  WHERE product_name IS NOT NULL GROUP BY product_name)
ORDER BY units DESC, product_name COLLATE "binary" LIMIT 8
"""


def daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue of every calendar day in the sales range, with the previous day."""
    t = _t(spark, root)
    return insights.daily_revenue(t("bill_lines"), t("bills"))


DAILY_REVENUE_SQL = f"""
WITH d AS (SELECT {_DAY} AS day, sum(l.quantity * l.price_at_sale) AS rev
           FROM bill_lines l JOIN bills b ON b.id = l.sale_id GROUP BY 1),
cal AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM d),
f AS (SELECT cal.day, coalesce(d.rev, 0) AS rev FROM cal LEFT JOIN d USING (day))
SELECT day AS sale_date, CAST(rev AS DECIMAL(38,2)) AS revenue,
  CAST(coalesce(lag(rev) OVER (ORDER BY day), 0) AS DECIMAL(38,2)) AS previous_revenue,
  CAST(rev - coalesce(lag(rev) OVER (ORDER BY day), 0) AS DECIMAL(38,2)) AS delta
FROM f
"""


def dashboard_kpis(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """The dashboard's headline figures."""
    t = _t(spark, root)
    return insights.dashboard_kpis(t("bill_lines"), t("bills"), t("products"), as_of)


DASHBOARD_KPIS_SQL = f"""
WITH r AS ({REVENUE_TODAY_SQL}), l AS ({LIFETIME_TOTALS_SQL}), c AS ({REORDER_COUNT_SQL})
SELECT r.as_of, r.today AS revenue_today, r.yesterday AS revenue_yesterday, r.delta AS revenue_delta,
  l.lifetime_revenue, l.lifetime_profit, c.reorder_count FROM r, l, c
"""


def product_profitability(spark: SparkSession, root: str) -> DataFrame:
    """Units, revenue, cost, profit and margin per product id."""
    t = _t(spark, root)
    return insights.product_profitability(t("bill_lines"), t("products"))


PRODUCT_PROFITABILITY_SQL = """
SELECT product_id, product_name, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units,
  CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue, CAST(sum(cost) AS DECIMAL(38,2)) AS cost,
  CAST(sum(revenue - cost) AS DECIMAL(38,2)) AS profit,
  CASE WHEN sum(revenue) <> 0 AND sum(revenue - cost) IS NOT NULL
       THEN CAST(sum(revenue - cost) AS DOUBLE) / CAST(sum(revenue) AS DOUBLE) END AS margin
FROM (SELECT l.product_id, l.quantity, CASE WHEN p.id IS NULL THEN 'Unknown' ELSE p.name END AS product_name,
        CAST(l.quantity * l.price_at_sale AS DECIMAL(38,2)) AS revenue,
        CAST(l.quantity * CASE WHEN p.id IS NULL THEN 0 ELSE p.cost_price END AS DECIMAL(38,2)) AS cost
      FROM bill_lines l LEFT JOIN products p ON p.id = l.product_id)
GROUP BY product_id, product_name
"""


def category_monthly_sales(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, profit, units and bills per category and month."""
    t = _t(spark, root)
    return insights.category_monthly_sales(t("bill_lines"), t("bills"), t("products"))


CATEGORY_MONTHLY_SALES_SQL = f"""
SELECT CASE WHEN p.id IS NULL THEN 'Unknown' ELSE p.category END AS category,
  {_MONTH} AS month, CAST(sum(l.quantity) AS BIGINT) AS units,
  CAST(sum(l.quantity * l.price_at_sale) AS DECIMAL(38,2)) AS revenue,
  CAST(sum(l.quantity * l.price_at_sale
           - l.quantity * CASE WHEN p.id IS NULL THEN 0 ELSE p.cost_price END) AS DECIMAL(38,2)) AS profit,
  count(DISTINCT l.sale_id) AS bills
FROM bill_lines l JOIN bills b ON b.id = l.sale_id LEFT JOIN products p ON p.id = l.product_id
GROUP BY 1, 2
"""


def top_products_monthly(spark: SparkSession, root: str, k: int = 8) -> DataFrame:
    """The best-selling names in each month."""
    t = _t(spark, root)
    return insights.top_products_monthly(t("bill_lines"), t("bills"), t("products"), k)


TOP_PRODUCTS_MONTHLY_SQL = f"""
SELECT month, CAST(rank AS INT) AS rank, product_name, units FROM (
  SELECT month, product_name, units,
    row_number() OVER (PARTITION BY month ORDER BY units DESC, product_name COLLATE "binary") AS rank
  FROM (SELECT {_MONTH} AS month, CASE WHEN p.id IS NULL THEN 'Unknown' ELSE p.name END AS product_name,
          CAST(sum(l.quantity) AS BIGINT) AS units
        FROM bill_lines l JOIN bills b ON b.id = l.sale_id LEFT JOIN products p ON p.id = l.product_id
        WHERE p.id IS NULL OR p.name IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 8
"""


def payment_mode_daily(spark: SparkSession, root: str) -> DataFrame:
    """Bills and value per day and payment method."""
    return insights.payment_mode_daily(_t(spark, root)("bills"))


PAYMENT_MODE_DAILY_SQL = f"""
SELECT {_DAY} AS sale_date,
  CASE lower(trim(payment_mode)) WHEN 'cash' THEN 'Cash' WHEN 'upi' THEN 'UPI' WHEN 'card' THEN 'Card'
       ELSE 'Other' END AS mode,
  count(*) AS bills, CAST(sum(total_amount) AS DECIMAL(38,2)) AS amount
FROM bills GROUP BY 1, 2
"""

# A phone with outer white space removed and 91 put before a bare 10-character number.
_PHONE = """CASE WHEN length(regexp_replace(customer_phone, '^\\s+|\\s+$', '', 'g')) = 10
        AND NOT starts_with(regexp_replace(customer_phone, '^\\s+|\\s+$', '', 'g'), '91')
   THEN '91' || regexp_replace(customer_phone, '^\\s+|\\s+$', '', 'g')
   ELSE regexp_replace(customer_phone, '^\\s+|\\s+$', '', 'g') END"""


def customer_summary(spark: SparkSession, root: str) -> DataFrame:
    """Purchase history per customer phone."""
    return insights.customer_summary(_t(spark, root)("bills"))


CUSTOMER_SUMMARY_SQL = f"""
SELECT phone, count(*) AS bills, CAST(sum(total_amount) AS DECIMAL(38,2)) AS spent,
  min(created_at) AS first_purchase, max(created_at) AS last_purchase, count(DISTINCT {_DAY}) AS days
FROM (SELECT *, {_PHONE} AS phone FROM bills WHERE customer_phone IS NOT NULL AND customer_phone <> '')
WHERE phone <> '' GROUP BY phone
"""


def approx_daily_customers(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct customers per day."""
    return insights.approx_daily_customers(_t(spark, root)("bills"))


def approx_bill_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of bill totals per month."""
    return insights.approx_bill_value_quantiles(_t(spark, root)("bills"))


def bill_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Bills whose stored total differs from their lines."""
    t = _t(spark, root)
    return insights.bill_reconciliation(t("bills"), t("bill_lines"))


BILL_RECONCILIATION_SQL = """
SELECT id, total_amount, line_total, CAST(total_amount - line_total AS DECIMAL(38,2)) AS difference,
  line_count FROM (
  SELECT b.id, b.total_amount, CAST(coalesce(s.total, 0) AS DECIMAL(38,2)) AS line_total,
    coalesce(s.n, 0) AS line_count
  FROM bills b LEFT JOIN (SELECT sale_id, sum(quantity * price_at_sale) AS total, count(*) AS n
                          FROM bill_lines GROUP BY sale_id) s ON s.sale_id = b.id)
WHERE total_amount <> line_total
"""


def demand_forecast(spark: SparkSession, root: str, as_of=None, history_days: int = 365,
                    horizon_days: int = 7, lead_days: int = 7) -> DataFrame:
    """Forecast units per product and suggest reorder thresholds from recent sales."""
    t = _t(spark, root)
    return forecast.demand_forecast(t("bill_lines"), t("bills"), t("products"), as_of,
                                    history_days, horizon_days, lead_days)


def bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Products sold on the same bill, and how much more often than by chance."""
    return lines.bought_together(_t(spark, root)("bill_lines"))


BOUGHT_TOGETHER_SQL = """
WITH on_sale AS (SELECT DISTINCT sale_id, product_id FROM bill_lines),
sales AS (SELECT product_id, count(*) AS n FROM on_sale GROUP BY product_id),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS sales_both
  FROM on_sale a JOIN on_sale b ON a.sale_id = b.sale_id AND a.product_id < b.product_id GROUP BY 1, 2)
SELECT product_a, product_b, sales_both, a.n AS sales_a, b.n AS sales_b,
  sales_both::DOUBLE * (SELECT count(DISTINCT sale_id) FROM bill_lines) / (a.n::DOUBLE * b.n) AS lift
FROM pairs JOIN sales a ON a.product_id = product_a JOIN sales b ON b.product_id = product_b
"""


def dead_stock(spark: SparkSession, root: str, as_of=None, days: int = 90) -> DataFrame:
    """Stocked products that sold nothing in the last ``days`` days."""
    t = _t(spark, root)
    return insights.dead_stock(t("bill_lines"), t("bills"), t("products"), as_of, days)


DEAD_STOCK_SQL = f"""
WITH d AS (SELECT max({_DAY}) AS as_of FROM bills),
s AS (SELECT l.product_id, max({_DAY}) AS last_sale_date,
        sum(CASE WHEN {_DAY} > (SELECT as_of FROM d) - 90 THEN l.quantity END) AS recent
      FROM bill_lines l JOIN bills b ON b.id = l.sale_id GROUP BY l.product_id)
SELECT p.id AS product_id, p.name, p.category, p.current_stock,
  CAST(p.current_stock * p.cost_price AS DECIMAL(38,2)) AS stock_at_cost, s.last_sale_date
FROM products p LEFT JOIN s ON s.product_id = p.id
WHERE p.current_stock > 0 AND coalesce(s.recent, 0) <= 0
"""


def hourly_sales_profile(spark: SparkSession, root: str) -> DataFrame:
    """Bills and value per weekday and hour of day."""
    return insights.hourly_sales_profile(_t(spark, root)("bills"))


HOURLY_SALES_PROFILE_SQL = """
SELECT isodow(created_at AT TIME ZONE 'UTC') AS weekday, hour(created_at AT TIME ZONE 'UTC') AS hour,
  count(*) AS bills, CAST(sum(total_amount) AS DECIMAL(38,2)) AS amount
FROM bills GROUP BY 1, 2
"""


def till_cash_summary(spark: SparkSession, root: str) -> DataFrame:
    """The till closing report: bills recorded, voided and remaining per day and payment method."""
    t = _t(spark, root)
    return insights.till_cash_summary(t("bills"), t("void_requests"))


TILL_CASH_SUMMARY_SQL = f"""
SELECT sale_date, mode, count(*) AS bills, CAST(sum(total_amount) AS DECIMAL(38,2)) AS amount,
  count(*) FILTER (WHERE voided) AS voided_bills,
  CAST(coalesce(sum(total_amount) FILTER (WHERE voided), 0) AS DECIMAL(38,2)) AS voided_amount,
  count(*) - count(*) FILTER (WHERE voided) AS net_bills,
  CAST(sum(total_amount) - coalesce(sum(total_amount) FILTER (WHERE voided), 0) AS DECIMAL(38,2)) AS net_amount
FROM (SELECT {_DAY} AS sale_date,
        CASE lower(trim(payment_mode)) WHEN 'cash' THEN 'Cash' WHEN 'upi' THEN 'UPI' WHEN 'card' THEN 'Card'
             ELSE 'Other' END AS mode,
        total_amount, id IN (SELECT sale_id FROM void_requests) AS voided
      FROM bills)
GROUP BY 1, 2
"""


def customer_recency(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Days since the last purchase and purchase frequency per customer phone."""
    return insights.customer_recency(_t(spark, root)("bills"), as_of)


CUSTOMER_RECENCY_SQL = f"""
WITH d AS (SELECT max({_DAY}) AS as_of FROM bills),
per_day AS (
  SELECT phone, {_DAY} AS day, count(*) AS n, sum(total_amount) AS spent
  FROM (SELECT *, {_PHONE} AS phone FROM bills WHERE customer_phone IS NOT NULL AND customer_phone <> '')
  WHERE phone <> '' GROUP BY 1, 2)
SELECT phone, sum(n) AS bills, CAST(sum(spent) AS DECIMAL(38,2)) AS spent,
  min(day) AS first_purchase_date, max(day) AS last_purchase_date, count(*) AS active_days,
  datediff('day', max(day), (SELECT as_of FROM d)) AS days_since_last,
  CASE WHEN count(*) > 1 THEN datediff('day', min(day), max(day)) / (count(*) - 1) END AS mean_gap_days
FROM per_day GROUP BY phone
"""


def basket_stats(spark: SparkSession, root: str) -> DataFrame:
    """Bills, bill value and mean lines and units per bill, per month."""
    t = _t(spark, root)
    return insights.basket_stats(t("bill_lines"), t("bills"))


BASKET_STATS_SQL = f"""
SELECT {_MONTH} AS month, count(*) AS bills, CAST(sum(total_amount) AS DECIMAL(38,2)) AS amount,
  CAST(sum(total_amount) AS DOUBLE) / count(*) AS mean_bill_value,
  CAST(sum(coalesce(s.n, 0)) AS DOUBLE) / count(*) AS mean_lines,
  CAST(sum(coalesce(s.units, 0)) AS DOUBLE) / count(*) AS mean_units
FROM bills b LEFT JOIN (SELECT sale_id, count(*) AS n, sum(quantity) AS units FROM bill_lines GROUP BY sale_id) s
  ON s.sale_id = b.id
GROUP BY 1
"""


def void_rate_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Units sold and units on voided sales per product, with the share voided."""
    t = _t(spark, root)
    return insights.void_rate_by_product(t("bill_lines"), t("void_requests"), t("products"))


VOID_RATE_BY_PRODUCT_SQL = """
SELECT l.product_id, CASE WHEN p.id IS NULL THEN 'Unknown' ELSE p.name END AS product_name,
  sum(l.quantity) AS units,
  coalesce(sum(l.quantity) FILTER (WHERE l.sale_id IN (SELECT sale_id FROM void_requests)), 0) AS voided_units,
  CASE WHEN sum(l.quantity) > 0 THEN CAST(coalesce(sum(l.quantity) FILTER (
       WHERE l.sale_id IN (SELECT sale_id FROM void_requests)), 0) AS DOUBLE) / sum(l.quantity) END AS void_rate
FROM bill_lines l LEFT JOIN products p ON p.id = l.product_id
GROUP BY l.product_id, p.id, p.name
"""


# ---------------------------------------------------------------- sale headers

def recent_sales(spark: SparkSession, root: str) -> DataFrame:
    """All bills, newest first."""
    return sales.recent_sales(_t(spark, root)("bills"))


RECENT_SALES_SQL = """
SELECT row_number() OVER (ORDER BY created_at DESC, id) AS position, id, created_at, customer_phone,
  total_amount, payment_mode FROM bills
"""


def search_sales_by_phone(spark: SparkSession, root: str, term: str = "^91") -> DataFrame:
    """Bills whose phone matches a pattern."""
    return sales.search_sales_by_phone(_t(spark, root)("bills"), term)


SEARCH_SALES_BY_PHONE_SQL = """
SELECT id, created_at, customer_phone, total_amount, payment_mode FROM bills
WHERE regexp_matches(customer_phone, '^91')
"""


def sales_log(spark: SparkSession, root: str, term: str | None = None) -> DataFrame:
    """The detailed sales log."""
    return sales.sales_log(_t(spark, root)("bills"), term)


SALES_LOG_SQL = """
SELECT row_number() OVER (ORDER BY created_at DESC, id) AS position, id,
  strftime(created_at AT TIME ZONE 'UTC', '%d %b, %I:%M %p') AS date_time,
  customer_phone AS customer,
  '₹' || CASE WHEN total_amount < 0 THEN '-' ELSE '' END || format('{:,.2f}', abs(total_amount)) AS amount,
  payment_mode AS method
FROM bills
"""


# ---------------------------------------------------------------- carts

def check_stock(spark: SparkSession, root: str) -> DataFrame:
    """Each add judged on its own against the catalog."""
    t = _t(spark, root)
    return carts.check_stock(t("cart_adds"), t("products"))


CHECK_STOCK_SQL = """
SELECT a.cart_id, a.seq, a.product_id, a.quantity, p.current_stock AS stock,
  CASE WHEN a.quantity < 1 THEN 'invalid_quantity'
       WHEN p.id IS NULL OR p.current_stock IS NULL OR p.current_stock <= 0 THEN 'unavailable'
       WHEN a.quantity > p.current_stock THEN 'exceeds_stock' ELSE 'ok' END AS status
FROM cart_adds a LEFT JOIN products p ON p.id = a.product_id
"""


def admit_to_cart(spark: SparkSession, root: str) -> DataFrame:
    """Per-cart stock admission of adds."""
    t = _t(spark, root)
    return carts.admit_to_cart(t("cart_adds"), t("products"))


def allocate_stock(spark: SparkSession, root: str) -> DataFrame:
    """Stock admission across all carts in time order."""
    t = _t(spark, root)
    return carts.allocate_stock(t("cart_adds"), t("products"))


def lost_sales(spark: SparkSession, root: str) -> DataFrame:
    """Units that carts didn't get for lack of stock, per product, to see what to stock more of."""
    t = _t(spark, root)
    return carts.lost_sales(t("cart_adds"), t("products"))


def resolve_by_label(spark: SparkSession, root: str) -> DataFrame:
    """Picked labels resolved to products the way the till does."""
    t = _t(spark, root)
    return carts.resolve_by_label(t("cart_adds"), t("products"))


RESOLVE_BY_LABEL_SQL = """
SELECT a.cart_id, a.seq, a.name, r.resolved_id, coalesce(r.resolved_id = a.product_id, false) AS matches
FROM (SELECT cart_id, seq, product_id, split_part(picked_label, ' (Stock:', 1) AS name
      FROM cart_adds WHERE picked_label IS NOT NULL) a
LEFT JOIN (SELECT name, min(id) AS resolved_id FROM products WHERE current_stock > 0 GROUP BY name) r
  ON r.name = a.name
"""


def cart_lines(spark: SparkSession, root: str) -> DataFrame:
    """Each cart's accepted adds merged into priced lines."""
    t = _t(spark, root)
    return carts.cart_lines(t("cart_adds"), t("products"))


def edit_cart(spark: SparkSession, root: str) -> DataFrame:
    """Cart lines after grid edits."""
    t = _t(spark, root)
    return carts.edit_cart(carts.cart_lines(t("cart_adds"), t("products")), t("cart_changes"))


def cart_totals(spark: SparkSession, root: str) -> DataFrame:
    """Each cart's total after edits."""
    t = _t(spark, root)
    return carts.cart_totals(t("cart_adds"), t("products"), t("cart_changes"))


# ---------------------------------------------------------------- stock

def stock_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Balance after every stock event."""
    t = _t(spark, root)
    return stock.stock_ledger(t("stock_moves"), t("products"))


# The events once each, with the balance after them.
_LEDGER = """
WITH events AS (
  SELECT product_id, seq, arg_min(ts, recorded_at) AS ts, arg_min(kind, recorded_at) AS kind,
    arg_min(quantity, recorded_at) AS quantity
  FROM stock_moves GROUP BY product_id, seq),
segments AS (
  SELECT *, sum(CASE WHEN kind = 'set' THEN 1 ELSE 0 END)
      OVER (PARTITION BY product_id ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS segment,
    CASE kind WHEN 'sale' THEN -quantity WHEN 'void' THEN quantity ELSE 0 END AS delta
  FROM events),
ledger AS (
  SELECT s.*, CASE WHEN segment = 0 THEN coalesce(p.current_stock, 0) ELSE first_value(quantity) OVER w END
      + sum(delta) OVER w AS balance
  FROM segments s LEFT JOIN products p ON p.id = s.product_id
  WINDOW w AS (PARTITION BY s.product_id, segment ORDER BY ts, seq ROWS UNBOUNDED PRECEDING)),
"""


def stock_turnover(spark: SparkSession, root: str) -> DataFrame:
    """Units sold over average stock per product and month, from the stock ledger."""
    t = _t(spark, root)
    return stock.stock_turnover(t("stock_moves"), t("products"))


STOCK_TURNOVER_SQL = _LEDGER + """
monthly AS (
  SELECT product_id, CAST(date_trunc('month', ts AT TIME ZONE 'UTC') AS DATE) AS month,
    last(balance ORDER BY ts, seq) AS closing_stock,
    sum(CASE WHEN kind = 'sale' THEN quantity ELSE 0 END) AS units_sold,
    sum(CASE WHEN kind = 'void' THEN quantity ELSE 0 END) AS units_returned
  FROM ledger GROUP BY 1, 2),
opened AS (
  SELECT m.*, p.name, coalesce(lag(closing_stock) OVER (PARTITION BY m.product_id ORDER BY month),
                              p.current_stock, 0) AS opening_stock
  FROM monthly m LEFT JOIN products p ON p.id = m.product_id)
SELECT product_id, name, month, opening_stock, closing_stock, units_sold, units_returned,
  (opening_stock + closing_stock) / 2 AS average_stock,
  CASE WHEN opening_stock + closing_stock > 0
       THEN (units_sold - units_returned) / ((opening_stock + closing_stock) / 2) END AS turnover
FROM opened
"""


def stockout_periods(spark: SparkSession, root: str) -> DataFrame:
    """When each product was out of stock, and how far below zero it went."""
    t = _t(spark, root)
    return stock.stockout_periods(t("stock_moves"), t("products"))


STOCKOUT_PERIODS_SQL = _LEDGER + """
marked AS (
  SELECT *, lead(ts) OVER w AS next_ts,
    balance <= 0 AND coalesce(lag(balance) OVER w > 0, true) AS starts
  FROM ledger WINDOW w AS (PARTITION BY product_id ORDER BY ts, seq)),
runs AS (
  SELECT *, sum(CASE WHEN starts THEN 1 ELSE 0 END)
      OVER (PARTITION BY product_id ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS run
  FROM marked)
SELECT product_id, first(seq ORDER BY ts, seq) AS first_seq, min(ts) AS started_at,
  last(next_ts ORDER BY ts, seq) AS ended_at, min(balance) AS lowest_balance
FROM runs WHERE balance <= 0 GROUP BY product_id, run
"""


def stock_count_losses(spark: SparkSession, root: str) -> DataFrame:
    """Units missing or surplus at every manual count, to find theft, breakage and unrecorded sales."""
    t = _t(spark, root)
    return stock.stock_count_losses(t("stock_moves"), t("products"))


STOCK_COUNT_LOSSES_SQL = _LEDGER + """
numbered AS (
  SELECT *, coalesce(lag(segment) OVER w, 0) AS segment_before, lag(balance) OVER w AS balance_before
  FROM ledger WINDOW w AS (PARTITION BY product_id ORDER BY ts, seq)),
sold AS (
  SELECT product_id, segment, sum(-delta) AS units FROM ledger GROUP BY product_id, segment)
SELECT n.product_id, n.seq, n.ts AS counted_at,
  CASE WHEN first_in_history THEN coalesce(p.current_stock, 0) ELSE balance_before END AS expected,
  n.quantity AS counted, n.quantity - CASE WHEN first_in_history THEN coalesce(p.current_stock, 0) ELSE balance_before END AS difference,
  coalesce(s.units, 0) AS sold_since,
  CASE WHEN p.id IS NULL THEN 0 ELSE p.cost_price
    * (n.quantity - CASE WHEN first_in_history THEN coalesce(p.current_stock, 0) ELSE balance_before END) END AS value
FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY ts, seq) = 1 AS first_in_history FROM numbered) n
LEFT JOIN products p ON p.id = n.product_id
LEFT JOIN sold s ON s.product_id = n.product_id AND s.segment = n.segment_before AND NOT first_in_history
WHERE n.kind = 'set'
"""


def stock_sales_audit(spark: SparkSession, root: str) -> DataFrame:
    """Stock deductions against recorded sales, per product."""
    t = _t(spark, root)
    return stock.stock_sales_audit(t("stock_moves"), t("bill_lines"), t("bills"), t("void_requests"))


STOCK_SALES_AUDIT_SQL = """
WITH moved AS (
  SELECT product_id, sum(CASE kind WHEN 'sale' THEN quantity ELSE -quantity END) AS units
  FROM (SELECT product_id, seq, arg_min(kind, recorded_at) AS kind, arg_min(quantity, recorded_at) AS quantity
        FROM stock_moves GROUP BY product_id, seq)
  WHERE kind IN ('sale', 'void') GROUP BY product_id),
sold AS (
  SELECT product_id, sum(quantity) AS units FROM bill_lines
  WHERE sale_id IN (SELECT id FROM bills) AND sale_id NOT IN (SELECT sale_id FROM void_requests)
  GROUP BY product_id)
SELECT product_id, coalesce(moved.units, 0) AS moved_units, coalesce(sold.units, 0) AS sold_units,
  coalesce(moved.units, 0) - coalesce(sold.units, 0) AS difference
FROM moved FULL JOIN sold USING (product_id)
"""


# ---------------------------------------------------------------- settings and invoices

def effective_settings(spark: SparkSession, root: str, default_shop: str = "My Shop") -> DataFrame:
    """Settings used by invoices and receipts."""
    return settings.effective_settings(_t(spark, root)("shop_profile"), default_shop)


EFFECTIVE_SETTINGS_SQL = """
SELECT coalesce(p.shop_name, 'My Shop') AS shop_name, coalesce(p.shop_address, '') AS shop_address,
  coalesce(p.shop_contact, '') AS shop_contact, coalesce(p.upi_id, '') AS upi_id,
  coalesce(p.tax_percent, CAST(0 AS DECIMAL(5,2))) AS tax_percent
FROM (SELECT 1 AS one) o LEFT JOIN (SELECT * FROM shop_profile WHERE id = 1) p ON true
"""


def invoice_headers(spark: SparkSession, root: str, default_shop: str = "My Shop") -> DataFrame:
    """Invoice header fields for every bill."""
    t = _t(spark, root)
    return invoices.invoice_headers(t("bills"), t("bill_lines"), t("shop_profile"), default_shop)


INVOICE_HEADERS_SQL = """
SELECT b.id AS sale_id, upper(coalesce(nullif(s.shop_name, ''), 'My Shop')) AS shop_name,
  substr(coalesce(s.shop_address, ''), 1, 65) AS shop_address, coalesce(s.shop_contact, '') AS shop_contact,
  substr(CAST(b.id AS VARCHAR), 1, 8) AS short_id, coalesce(nullif(b.customer_phone, ''), 'Walk-in') AS customer,
  coalesce(nullif(b.payment_mode, ''), 'Cash') AS payment_mode,
  strftime(b.created_at AT TIME ZONE 'UTC', '%d-%m-%Y') AS invoice_date,
  'Rs. ' || CASE WHEN b.total_amount < 0 THEN '-' ELSE '' END || format('{:,.2f}', abs(b.total_amount)) AS total_text,
  coalesce(c.n, 0) AS line_count, CAST(floor((coalesce(c.n, 0) + 6) / 24) + 1 AS INT) AS pages
FROM bills b LEFT JOIN (SELECT sale_id, count(*) AS n FROM bill_lines GROUP BY sale_id) c ON c.sale_id = b.id
LEFT JOIN (SELECT * FROM shop_profile WHERE id = 1) s ON true
"""


def invoice_lines(spark: SparkSession, root: str) -> DataFrame:
    """Invoice body lines for every bill."""
    t = _t(spark, root)
    return invoices.invoice_lines(t("bill_lines"), t("bills"), t("products"))


INVOICE_LINES_SQL = """
SELECT sale_id, CAST(n AS INT) AS n, item_name, quantity, unit_price, CAST(floor((n + 5) / 24) + 1 AS INT) AS page
FROM (SELECT l.sale_id, l.quantity,
        row_number() OVER (PARTITION BY l.sale_id ORDER BY l.line_no, l.product_id, l.quantity, l.price_at_sale) AS n,
        CASE WHEN p.id IS NULL THEN 'Unknown' ELSE substr(p.name, 1, 35) END AS item_name,
        CASE WHEN l.price_at_sale < 0 THEN '-' ELSE '' END || format('{:,.2f}', abs(l.price_at_sale)) AS unit_price
      FROM bill_lines l LEFT JOIN products p ON p.id = l.product_id
      WHERE l.sale_id IN (SELECT id FROM bills))
"""


def invoice_documents(spark: SparkSession, root: str, default_shop: str = "My Shop") -> DataFrame:
    """One invoice per bill with nested lines and paged text."""
    t = _t(spark, root)
    return invoices.invoice_documents(t("bills"), t("bill_lines"), t("products"), t("shop_profile"), default_shop)


def receipt_link_run(spark: SparkSession, root: str, default_shop: str = "My Shop",
                     overrides: DataFrame | None = None) -> DataFrame:
    """A chat receipt link for every bill with a phone; ``overrides`` has phones typed at the till."""
    t = _t(spark, root)
    return invoices.receipt_links(t("bills"), t("shop_profile"), default_shop, overrides=overrides)


def typed_receipt_links(spark: SparkSession, root: str, default_shop: str = "My Shop") -> DataFrame:
    """Receipt links to the phones typed at the till after the sale."""
    t = _t(spark, root)
    return invoices.typed_receipt_links(t("bills"), t("checkouts"), t("shop_profile"), default_shop)


def monthly_tax_return(spark: SparkSession, root: str) -> DataFrame:
    """Tax contained in each month's takings, by rate."""
    t = _t(spark, root)
    return tax.monthly_tax_return(t("bills"), t("void_requests"), t("shop_profile"), t("profile_changes"))


MONTHLY_TAX_RETURN_SQL = f"""
WITH rated AS (
  SELECT {_MONTH} AS month, total_amount, coalesce(
    (SELECT tax_percent FROM profile_changes
     WHERE tax_percent BETWEEN 0 AND 28 AND changed_at <= created_at
     ORDER BY changed_at DESC, change_id DESC LIMIT 1),
    (SELECT max(tax_percent) FROM shop_profile WHERE id = 1 AND tax_percent BETWEEN 0 AND 28), 0) AS tax_percent
  FROM bills WHERE id NOT IN (SELECT sale_id FROM void_requests)),
months AS (
  SELECT month, tax_percent, count(*) AS bills, sum(total_amount) AS total,
    CAST(sum(total_amount) * 100 AS HUGEINT) AS paise, CAST(tax_percent * 100 AS HUGEINT) AS share
  FROM rated GROUP BY month, tax_percent),
taxed AS (
  SELECT *, CAST(sign(paise) * ((2 * abs(paise) * share + share + 10000) // (2 * (share + 10000)))
                 AS DECIMAL(38,2)) / 100 AS tax FROM months)
SELECT month, tax_percent, bills, total, total - CAST(tax AS DECIMAL(38,2)) AS taxable, CAST(tax AS DECIMAL(38,2)) AS tax
FROM taxed
"""


# ---------------------------------------------------------------- uploads

def import_file_check(spark: SparkSession, root: str) -> DataFrame:
    """Header check of every uploaded catalog file."""
    return imports.file_check(upload_headers(_t(spark, root)("upload_files")))


def import_csv_rows(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows of every uploaded CSV file."""
    rows = upload_rows(_t(spark, root)("upload_files").where("lower(path) like '%.csv'"))
    return rows.filter(rows.format == "csv").select("path", "source_row", "cells")


def import_xlsx_rows(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows of every uploaded workbook's first sheet."""
    rows = upload_rows(_t(spark, root)("upload_files").where("lower(path) like '%.xlsx'"))
    return rows.filter(rows.format == "xlsx").select("path", "source_row", "cells")


def import_preview(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The first rows of every upload."""
    return imports.preview(upload_rows(_t(spark, root)("upload_files")), n)


def import_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Rows of acceptable uploads whose values cannot be read."""
    uploads = _t(spark, root)("upload_files")
    return imports.rejects(upload_rows(uploads), imports.file_check(upload_headers(uploads)))
