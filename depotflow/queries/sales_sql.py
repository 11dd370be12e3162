"""DuckDB SQL reference implementations of the sales queries."""

from depotflow.queries.inputs_sql import (
    BRANCH_SALES,
    CENTRAL_WAREHOUSE,
    CLEAN_STOCK,
    RATINGS,
    SALES,
)

WAREHOUSE_SALES_SHARES = f"""
WITH totals AS (
    SELECT warehouse, coalesce(sum(quantity), 0) AS quantity,
           coalesce(sum(cogs), 0)::DECIMAL(28, 2) AS cogs
    FROM ({SALES}) WHERE warehouse <> {CENTRAL_WAREHOUSE} GROUP BY ALL)
SELECT *, round_even((cogs * 10000)::DOUBLE / NULLIF(sum(cogs * 100) OVER (), 0)::DOUBLE, 0) / 100
          AS sales_share
FROM totals
"""

BRANCH_SHARES = f"""
WITH shares AS ({WAREHOUSE_SALES_SHARES})
SELECT branch, min(s.warehouse) AS share_warehouse,
       coalesce(arg_min(sales_share, s.warehouse), 0) AS sales_share,
       coalesce(sum(cogs)::DOUBLE / NULLIF((SELECT sum(cogs) FROM shares), 0)::DOUBLE, 0)
           AS full_share
FROM branch_warehouses w LEFT JOIN shares s ON s.warehouse = w.warehouse
GROUP BY branch
"""

BRANCH_DAILY_SALES = f"""
SELECT branch, sold_at::DATE AS sold_on, code, count(*) AS sale_rows,
       coalesce(sum(quantity), 0) AS quantity, coalesce(sum(cogs), 0)::DECIMAL(28, 2) AS cogs
FROM ({BRANCH_SALES}) WHERE sold_at IS NOT NULL AND code IS NOT NULL GROUP BY ALL
"""

BRANCH_MONTHLY_SALES = f"""
SELECT branch, date_trunc('month', sold_on)::DATE AS month_start, code,
       sum(sale_rows)::BIGINT AS sale_rows, sum(quantity) AS quantity,
       sum(cogs)::DECIMAL(28, 2) AS cogs
FROM ({BRANCH_DAILY_SALES}) GROUP BY ALL
"""

BRANCH_DEMAND = f"""
SELECT branch, code, count(*) AS active_months,
       round_even(sum(quantity) / count(*), 0) + 0.0 AS avg_monthly_qty,
       (round_even(sum(cogs * 100)::DOUBLE / count(*), 0)::BIGINT * 0.01)::DECIMAL(28, 2)
           AS avg_monthly_cogs
FROM ({BRANCH_MONTHLY_SALES}) GROUP BY ALL
"""

_ZERO_FILLED_MONTHLY_SALES = f"""
WITH monthly AS ({BRANCH_MONTHLY_SALES}),
calendar AS (
    SELECT branch, code, last_month,
           unnest(generate_series(first_month, last_month, INTERVAL 1 MONTH))::DATE AS month_start
    FROM (SELECT branch, code, min(month_start) AS first_month,
                 max(max(month_start)) OVER () AS last_month
          FROM monthly GROUP BY branch, code))
SELECT branch, code, month_start, date_diff('month', month_start, last_month) AS months_ago,
       quantity AS sold, coalesce(quantity, 0) AS units, coalesce(cogs, 0) AS cogs
FROM calendar LEFT JOIN monthly USING (branch, code, month_start)
"""

CALENDAR_DEMAND = f"""
SELECT branch, code, count(sold) AS active_months,
       round_even(sum(sold) / count(sold), 0) + 0.0 AS avg_monthly_qty,
       count(*) AS calendar_months, avg(units) AS calendar_avg_qty,
       stddev_pop(units) AS calendar_sd_qty,
       sum(units) FILTER (months_ago < 3) / 3 AS recent_avg_qty
FROM ({_ZERO_FILLED_MONTHLY_SALES}) GROUP BY ALL
"""

SMOOTHED_DEMAND = f"""
WITH RECURSIVE series AS MATERIALIZED ({_ZERO_FILLED_MONTHLY_SALES}),
levels AS (
    SELECT branch, code, max(months_ago) AS months_ago, count(*) AS calendar_months,
           arg_max(units, months_ago) AS level, 0::DOUBLE AS errors
    FROM series GROUP BY ALL
    UNION ALL
    SELECT l.branch, l.code, s.months_ago, calendar_months, 0.75 * level + 0.25 * units,
           errors + abs(units - level)
    FROM levels l JOIN series s
      ON s.branch = l.branch AND s.code = l.code AND s.months_ago = l.months_ago - 1)
SELECT branch, code, calendar_months, level AS smoothed_qty,
       errors / NULLIF(calendar_months - 1, 0) AS mean_abs_error
FROM levels WHERE months_ago = 0
"""

DEMAND_BACKTEST = f"""
WITH tested AS (
    SELECT *, round_even(sum(sold) OVER past / count(sold) OVER past, 0) AS forecast
    FROM ({_ZERO_FILLED_MONTHLY_SALES})
    WINDOW past AS (PARTITION BY branch, code ORDER BY month_start
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT branch, month_start, count(*) AS codes, sum(forecast) AS forecast_qty,
       sum(units) AS actual_qty, sum(abs(forecast - units)) AS abs_error_qty,
       CASE WHEN actual_qty > 0 THEN abs_error_qty / actual_qty END AS error_rate
FROM tested WHERE forecast IS NOT NULL GROUP BY branch, month_start
"""

ABC_XYZ_FROM_SALES = f"""
WITH months AS (
    SELECT code, month_start, sum(units) AS units, sum(cogs) AS cogs
    FROM ({_ZERO_FILLED_MONTHLY_SALES}) GROUP BY ALL),
codes AS (
    SELECT code, sum(cogs)::DECIMAL(28, 2) AS cogs,
           CASE WHEN avg(units) > 0 THEN stddev_pop(units) / avg(units) END AS variation
    FROM months GROUP BY code),
ranked AS (
    SELECT *, sum(cogs) OVER (ORDER BY cogs DESC, code) - cogs AS ahead,
           sum(greatest(cogs, 0)) OVER () AS all_cogs
    FROM codes),
classed AS (
    SELECT code, cogs,
           CASE WHEN cogs <= 0 THEN 'C' WHEN ahead * 100 < all_cogs * 80 THEN 'A'
                WHEN ahead * 100 < all_cogs * 95 THEN 'B' ELSE 'C' END AS abc,
           variation,
           CASE WHEN variation <= 0.5 + 1e-12 THEN 'X' WHEN variation <= 1 + 1e-12 THEN 'Y'
                ELSE 'Z' END AS xyz
    FROM ranked)
SELECT c.*, r.abc || r.xyz AS supplied_class, supplied_class = c.abc || c.xyz AS agrees
FROM classed c LEFT JOIN ({RATINGS}) r USING (code)
"""

TOP_SELLERS = f"""
WITH ranked AS (
    SELECT branch, month_start,
           row_number() OVER (PARTITION BY branch, month_start ORDER BY cogs DESC, code)
               AS sales_rank,
           code, quantity, cogs,
           cogs::DOUBLE / (sum(cogs) OVER (PARTITION BY branch, month_start))::DOUBLE AS cogs_share
    FROM ({BRANCH_MONTHLY_SALES}) WHERE cogs > 0)
SELECT r.*, p.sales_rank AS previous_rank
FROM ranked r LEFT JOIN ranked p
  ON p.branch = r.branch AND p.code = r.code AND p.month_start + INTERVAL 1 MONTH = r.month_start
WHERE r.sales_rank <= 20
"""

_PRODUCT_CATEGORIES = f"""
SELECT code, arg_min(category, row_no) AS category FROM ({CLEAN_STOCK}) GROUP BY code
"""

CATEGORY_SEASONALITY = f"""
WITH monthly AS (SELECT *, month(month_start)::INT AS month_of_year FROM ({BRANCH_MONTHLY_SALES})),
categories AS ({_PRODUCT_CATEGORIES}),
sold AS (
    SELECT category, month_of_year, sum(quantity) AS units
    FROM monthly JOIN categories USING (code) GROUP BY ALL),
seen AS (SELECT month_of_year, count(DISTINCT month_start) AS years FROM monthly GROUP BY ALL),
means AS (
    SELECT category, month_of_year, coalesce(units, 0) AS quantity,
           coalesce(years, 0) AS years_seen, coalesce(units, 0) / years AS avg_qty
    FROM (SELECT category, unnest(range(1, 13))::INT AS month_of_year
          FROM (SELECT DISTINCT category FROM sold))
    LEFT JOIN sold USING (category, month_of_year) LEFT JOIN seen USING (month_of_year))
SELECT *, CASE WHEN avg(avg_qty) OVER c > 0 THEN avg_qty / avg(avg_qty) OVER c END AS season_index
FROM means WINDOW c AS (PARTITION BY category)
"""

SEASONAL_DEMAND = f"""
WITH monthly AS (
    SELECT *, (max(month_start) OVER () + INTERVAL 1 MONTH)::DATE AS coming
    FROM ({BRANCH_MONTHLY_SALES})),
seasons AS (
    SELECT code, month_of_year, season_index
    FROM ({_PRODUCT_CATEGORIES})
    JOIN ({CATEGORY_SEASONALITY}) USING (category) WHERE season_index > 0)
SELECT branch, m.code, coming AS month_start,
       round_even(sum(quantity) / count(*), 0) + 0.0 AS avg_monthly_qty,
       coalesce(max(ahead.season_index), 1) AS season_index,
       sum(quantity) / sum(coalesce(past.season_index, 1)) * coalesce(max(ahead.season_index), 1)
           AS seasonal_qty
FROM monthly m
LEFT JOIN seasons past ON past.code = m.code AND past.month_of_year = month(m.month_start)
LEFT JOIN seasons ahead ON ahead.code = m.code AND ahead.month_of_year = month(coming)
GROUP BY branch, m.code, coming
"""
