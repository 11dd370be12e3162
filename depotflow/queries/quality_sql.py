"""DuckDB SQL reference implementations of the data quality queries."""

from depotflow.queries.inputs_sql import (
    BLOCKED_CODES,
    BOX_SIZE_ROWS,
    CENTRAL_WAREHOUSE,
    CLEAN_STOCK,
    FORWARD_FILLED_STOCK_REPORT,
    PENDING_RESERVE_ROWS,
    RATING_ROWS,
    SALES,
    number,
)

_IS_OUTSIDE_CHAIN = f"warehouse <> {CENTRAL_WAREHOUSE} AND warehouse NOT IN (SELECT warehouse FROM branch_warehouses)"

VALIDATE_LOOKUPS = f"""
WITH checked AS (
    SELECT 'evaluation' AS source_table, code AS lookup_key, count(*) AS row_count,
           count(DISTINCT r) AS versions FROM ({RATING_ROWS}) r GROUP BY ALL
    UNION ALL
    SELECT 'box_sizes', code, count(*), count(DISTINCT r) FROM ({BOX_SIZE_ROWS}) r GROUP BY ALL
    UNION ALL
    SELECT 'reserves', sku, count(*), count(DISTINCT r) FROM ({PENDING_RESERVE_ROWS}) r GROUP BY ALL)
SELECT *, CASE versions WHEN 1 THEN 'repeated' ELSE 'conflict' END AS verdict
FROM checked WHERE lookup_key IS NOT NULL AND row_count > 1
"""

DROPPED_STOCK_REPORT = f"""
WITH judged AS (
    SELECT *, CASE WHEN code IS NULL THEN 'no_code' WHEN warehouse IS NULL THEN 'no_warehouse'
                   WHEN {_IS_OUTSIDE_CHAIN} THEN 'other_warehouse'
                   WHEN category IS NULL OR category NOT IN (SELECT category FROM kept_categories)
                       THEN 'other_category'
                   WHEN product_name IS NULL OR product_type IS NULL THEN 'incomplete'
                   WHEN code IN ({BLOCKED_CODES}) THEN 'blocked' ELSE 'kept' END AS outcome
    FROM ({FORWARD_FILLED_STOCK_REPORT}))
SELECT warehouse, outcome, count(*) AS stock_rows, coalesce(sum(quantity), 0) AS quantity,
       coalesce(sum(cogs), 0)::DECIMAL(28, 2) AS cogs
FROM judged GROUP BY ALL
"""

REPORT_SUBTOTAL_CHECK = f"""
WITH report AS (
    SELECT row_no, warehouse, code, count(warehouse) OVER (ORDER BY row_no) AS block,
           coalesce({number("quantity")}, 0) AS quantity,
           coalesce(cogs, 0)::DECIMAL(18, 2) AS cogs
    FROM closing_stock)
SELECT h.row_no, h.warehouse, h.quantity AS stated_qty, h.cogs AS stated_cogs,
       count(d.row_no) AS detail_rows, coalesce(sum(d.quantity), 0) AS detail_qty,
       coalesce(sum(d.cogs), 0)::DECIMAL(28, 2) AS detail_cogs,
       h.cogs = detail_cogs AND abs(h.quantity - detail_qty) < 0.001 AS agrees
FROM report h LEFT JOIN report d ON d.block = h.block AND d.warehouse IS NULL
WHERE h.code IS NULL AND h.warehouse <> 'Total' GROUP BY h.row_no, h.warehouse, h.quantity, h.cogs
"""

RESERVE_RECONCILIATION = f"""
WITH pending AS (
    SELECT sku, count(*) > 1 AS differ, CASE WHEN count(*) = 1 THEN max(code) END AS code,
           CASE WHEN count(*) = 1 THEN coalesce(max(in_transit - reserved), 0) END AS not_removed
    FROM (SELECT DISTINCT * FROM ({PENDING_RESERVE_ROWS})) WHERE sku IS NOT NULL GROUP BY sku)
SELECT p.sku, p.code, not_removed, count(row_no) AS stock_rows,
       coalesce(sum(quantity), 0) AS stock_qty,
       CASE WHEN differ THEN 'conflict' WHEN stock_rows = 0 THEN 'no_stock'
            WHEN bool_or(s.code <> p.code) THEN 'other_code' WHEN stock_rows > 1 THEN 'several_rows'
            WHEN not_removed > stock_qty THEN 'exceeds_stock'
            WHEN not_removed < 0 THEN 'adds_stock' ELSE 'ok' END AS finding
FROM pending p LEFT JOIN ({CLEAN_STOCK}) s ON s.sku = p.sku AND warehouse = {CENTRAL_WAREHOUSE}
GROUP BY p.sku, p.code, not_removed, differ
"""

UNIT_COST_OUTLIERS = f"""
WITH priced AS (
    SELECT row_no, warehouse, code, cogs::DOUBLE / quantity AS unit_cost FROM ({CLEAN_STOCK})
    WHERE quantity > 0 AND cogs > 0),
usual AS (SELECT code, median(unit_cost) AS median_cost, count(*) AS n FROM priced GROUP BY code)
SELECT priced.*, median_cost, unit_cost / median_cost AS cost_ratio, n AS priced_rows
FROM priced JOIN usual USING (code) WHERE n >= 3 AND (cost_ratio > 2 OR cost_ratio < 0.5)
"""

SALES_QUALITY_REPORT = f"""
WITH journal AS (
    SELECT *, loaded_at::DATE AS loaded_on, {_IS_OUTSIDE_CHAIN} AS is_outside,
           code NOT IN (SELECT code FROM closing_stock WHERE code IS NOT NULL) AS is_unknown,
           row_number() OVER (PARTITION BY sold_at, warehouse, code, sku, quantity, cogs
                              ORDER BY loaded_at) AS copy_no
    FROM ({SALES}))
SELECT loaded_on, count(*) AS sale_rows,
       count(*) FILTER (sold_at IS NULL OR warehouse IS NULL OR code IS NULL) AS blank_key_rows,
       count(*) FILTER (quantity IS NULL OR cogs IS NULL) AS blank_amount_rows,
       count(*) FILTER (quantity < 0) AS return_rows,
       count(*) FILTER (loaded_on - sold_at::DATE > 1) AS late_rows,
       count(warehouse) FILTER (is_outside) AS outside_rows,
       count(code) FILTER (is_unknown) AS unknown_code_rows,
       count(*) FILTER (copy_no > 1) AS repeated_rows
FROM journal GROUP BY loaded_on
"""

PRODUCT_IDENTITY_GROUPS = """
WITH RECURSIVE seen AS MATERIALIZED (
    SELECT * FROM (SELECT code, sku FROM sales_journal UNION SELECT code, sku FROM closing_stock)
    WHERE code IS NOT NULL),
reach(code, other) AS (
    SELECT DISTINCT code, code FROM seen
    UNION
    SELECT r.code, b.code
    FROM reach r JOIN seen a ON a.code = r.other JOIN seen b ON b.sku = a.sku),
members AS (SELECT code, min(other) AS group_code FROM reach GROUP BY code),
sizes AS (
    SELECT group_code, count(DISTINCT code) AS group_codes, count(DISTINCT sku) AS group_skus
    FROM members JOIN seen USING (code) GROUP BY group_code)
SELECT code, group_code, group_codes, group_skus FROM members JOIN sizes USING (group_code)
"""

BARCODE_HANDOVERS = """
WITH days AS (
    SELECT sku, sold_at::DATE AS day, list_sort(list(DISTINCT code)) AS codes
    FROM sales_journal WHERE sku IS NOT NULL AND code IS NOT NULL AND sold_at IS NOT NULL
    GROUP BY ALL),
steps AS (
    SELECT *, lag(day) OVER w AS previous_day, lag(codes) OVER w AS previous_codes
    FROM days WINDOW w AS (PARTITION BY sku ORDER BY day))
SELECT sku, code, day AS first_sold_on, previous_codes[1] AS previous_code,
       previous_day AS previous_last_sold_on, list_contains(codes, previous_code) AS "overlaps",
       trim(code, ' ') = trim(previous_code, ' ') AS is_padding
FROM (SELECT *, unnest(codes) AS code FROM steps) WHERE NOT list_contains(previous_codes, code)
"""
