"""DuckDB SQL equivalents of the stock queries."""

from depotflow.queries.inputs_sql import (
    BLOCKED_CODES,
    BRANCH_SALES,
    BRANCHES,
    CENTRAL_WAREHOUSE,
    CLEAN_STOCK,
    PENDING_RESERVE_ROWS,
    SNAPSHOTS,
)
from depotflow.queries.sales_sql import BRANCH_DEMAND, BRANCH_MONTHLY_SALES

CLEAN_CLOSING_STOCK = CLEAN_STOCK

BRANCH_ASSORTMENT = f"""
WITH sources AS (
    SELECT branch, warehouse, list_position FROM branch_warehouses
    UNION ALL SELECT branch, {CENTRAL_WAREHOUSE}, NULL FROM ({BRANCHES}))
SELECT branch, warehouse, list_position, row_no, code, sku, product_name, category, product_type,
       CASE WHEN warehouse = {CENTRAL_WAREHOUSE} THEN 0 ELSE quantity END AS quantity,
       CASE WHEN warehouse = {CENTRAL_WAREHOUSE} THEN 0 ELSE cogs END::DECIMAL(18, 2) AS cogs
FROM ({CLEAN_STOCK}) JOIN sources USING (warehouse)
QUALIFY warehouse <> {CENTRAL_WAREHOUSE} OR row_no = min(row_no) OVER (PARTITION BY branch, code)
"""

BRANCH_STOCK_POSITIONS = f"""
SELECT branch, code, sku, product_name, category, product_type,
       coalesce(sum(quantity), 0) AS on_hand_qty,
       coalesce(sum(cogs), 0)::DECIMAL(28, 2) AS on_hand_cogs
FROM ({BRANCH_ASSORTMENT}) WHERE product_name IS NOT NULL AND product_type IS NOT NULL GROUP BY ALL
"""

BRANCH_STOCK_MATRIX = f"""
SELECT branch, code, sku, product_name, category, product_type,
       coalesce(sum(quantity) FILTER (list_position = 0), 0) AS first_qty,
       coalesce(sum(quantity) FILTER (list_position = 1), 0) AS second_qty,
       coalesce(sum(quantity) FILTER (list_position > 1), 0) AS other_qty,
       coalesce(sum(cogs) FILTER (list_position = 0), 0)::DECIMAL(28, 2) AS first_cogs,
       coalesce(sum(cogs) FILTER (list_position = 1), 0)::DECIMAL(28, 2) AS second_cogs,
       coalesce(sum(cogs) FILTER (list_position > 1), 0)::DECIMAL(28, 2) AS other_cogs
FROM ({BRANCH_ASSORTMENT}) WHERE product_name IS NOT NULL AND product_type IS NOT NULL GROUP BY ALL
"""

ASSORTMENT_COVERAGE = f"""
WITH by_code AS (
    SELECT branch, code, count(*) AS variants, sum(on_hand_qty) AS units
    FROM ({BRANCH_STOCK_POSITIONS}) GROUP BY ALL),
places AS (SELECT branch, count(DISTINCT warehouse) AS n FROM ({BRANCH_ASSORTMENT}) GROUP BY ALL)
SELECT branch, coalesce(max(n), 0) AS stocked_warehouses,
       coalesce(sum(variants), 0)::BIGINT AS products, count(code) AS codes,
       count(*) FILTER (units > 0) AS codes_in_stock,
       count(*) FILTER (variants > 1) AS codes_with_variants,
       codes_in_stock / NULLIF(codes, 0) AS coverage
FROM ({BRANCHES}) LEFT JOIN places USING (branch) LEFT JOIN by_code USING (branch) GROUP BY branch
"""

PENDING_RESERVES = f"SELECT sku, code, in_transit - reserved AS not_removed FROM ({PENDING_RESERVE_ROWS})"

CENTRAL_STOCK_AUDIT = f"""
WITH deductions AS (
    SELECT sku, in_transit - reserved AS amount FROM (SELECT DISTINCT * FROM ({PENDING_RESERVE_ROWS}))
    QUALIFY count(*) OVER (PARTITION BY sku) = 1)
SELECT row_no, code, sku, product_name, category, product_type, s.quantity AS stock_qty,
       coalesce(amount, 0) AS not_removed, stock_qty - not_removed AS quantity,
       s.cogs::DOUBLE * (stock_qty - not_removed) / NULLIF(stock_qty, 0) AS cogs
FROM ({CLEAN_STOCK}) s LEFT JOIN deductions USING (sku) WHERE warehouse = {CENTRAL_WAREHOUSE}
"""

CENTRAL_SUPPLY = f"""
SELECT code, coalesce(sum(quantity), 0) AS central_qty FROM ({CENTRAL_STOCK_AUDIT}) GROUP BY code
"""

STOCK_COVER = f"""
WITH held AS (
    SELECT branch, code, sum(on_hand_qty) AS on_hand_qty FROM ({BRANCH_STOCK_POSITIONS})
    WHERE code NOT IN ({BLOCKED_CODES}) GROUP BY ALL)
SELECT branch, code, on_hand_qty, avg_monthly_qty,
       CASE WHEN avg_monthly_qty > 0 THEN on_hand_qty / avg_monthly_qty END AS months_of_cover,
       CASE WHEN avg_monthly_qty > 0 THEN greatest(avg_monthly_qty - on_hand_qty, 0) ELSE 0 END
           AS shortfall_qty,
       greatest(on_hand_qty - 3 * greatest(avg_monthly_qty, 0), 0) AS surplus_qty,
       CASE WHEN months_of_cover IS NULL THEN 'no_demand' WHEN on_hand_qty <= 0 THEN 'out'
            WHEN shortfall_qty > 0 THEN 'short' WHEN surplus_qty > 0 THEN 'over' ELSE 'ok' END
           AS cover_status
FROM held LEFT JOIN ({BRANCH_DEMAND}) USING (branch, code)
"""

_BRANCH_STOCK = f"""
SELECT branch, code, coalesce(sum(quantity), 0) AS stock_qty,
       coalesce(sum(cogs), 0)::DECIMAL(28, 2) AS stock_cogs
FROM ({CLEAN_STOCK}) JOIN branch_warehouses USING (warehouse) GROUP BY ALL
"""

SOLD_OUT_PRODUCTS = f"""
WITH monthly AS ({BRANCH_MONTHLY_SALES}),
recent AS (
    SELECT branch, code, sum(quantity) AS recent_qty, sum(cogs)::DECIMAL(28, 2) AS recent_cogs
    FROM monthly WHERE month_start >= (SELECT max(month_start) FROM monthly) - INTERVAL 2 MONTH
    GROUP BY ALL),
listed AS (SELECT DISTINCT branch, code, true AS is_listed FROM ({BRANCH_STOCK_POSITIONS}))
SELECT recent.*, coalesce(s.stock_qty, 0) AS stock_qty, coalesce(central_qty, 0) AS central_qty,
       coalesce(is_listed, false) AS on_form
FROM recent LEFT JOIN ({_BRANCH_STOCK}) s USING (branch, code)
LEFT JOIN listed USING (branch, code) LEFT JOIN ({CENTRAL_SUPPLY}) USING (code)
WHERE recent_qty > 0 AND coalesce(s.stock_qty, 0) <= 0 AND code NOT IN ({BLOCKED_CODES})
"""

DEAD_STOCK = f"""
WITH last_sales AS (
    SELECT branch, code, max(sold_at)::DATE AS last_sold_on,
           ((SELECT max(sold_at)::DATE FROM sales_journal) - max(sold_at)::DATE)::INT AS idle_days
    FROM ({BRANCH_SALES}) WHERE sold_at IS NOT NULL AND quantity > 0 GROUP BY branch, code),
selling AS (SELECT code, count(*) AS branches FROM last_sales WHERE idle_days <= 180 GROUP BY code)
SELECT branch, code, stock_qty, stock_cogs, last_sold_on, idle_days,
       coalesce(branches, 0) AS selling_branches
FROM ({_BRANCH_STOCK}) LEFT JOIN last_sales USING (branch, code) LEFT JOIN selling USING (code)
WHERE stock_qty > 0 AND (idle_days IS NULL OR idle_days > 180)
"""

_MONTH_END_VALUES = f"""
SELECT branch, month_start, coalesce(sum(cogs), 0)::DECIMAL(28, 2) AS cogs
FROM ({SNAPSHOTS}) JOIN branch_warehouses USING (warehouse) GROUP BY ALL
"""

INVENTORY_PEAKS = f"""
SELECT branch, count(month_start) AS snapshot_months,
       first(month_start ORDER BY cogs DESC, month_start) AS peak_month, max(cogs) AS peak_cogs,
       max(month_start) AS latest_month, first(cogs ORDER BY month_start DESC) AS latest_cogs
FROM ({BRANCHES}) LEFT JOIN ({_MONTH_END_VALUES}) USING (branch) GROUP BY branch
"""

INVENTORY_TURNOVER = f"""
WITH stock AS ({_MONTH_END_VALUES}),
sold AS (SELECT branch, month_start, sum(cogs) AS cogs FROM ({BRANCH_MONTHLY_SALES}) GROUP BY ALL)
SELECT c.branch, c.month_start, o.cogs AS opening_cogs, c.cogs AS closing_cogs,
       coalesce(s.cogs, 0)::DECIMAL(28, 2) AS sold_cogs,
       CASE WHEN o.cogs + c.cogs > 0 THEN sold_cogs::DOUBLE / ((o.cogs + c.cogs)::DOUBLE / 2) END
           AS turnover,
       CASE WHEN s.cogs > 0 THEN c.cogs::DOUBLE / s.cogs::DOUBLE * day(last_day(c.month_start)) END
           AS days_of_stock
FROM stock c
LEFT JOIN stock o ON o.branch = c.branch AND o.month_start + INTERVAL 1 MONTH = c.month_start
LEFT JOIN sold s ON s.branch = c.branch AND s.month_start = c.month_start
"""

STOCK_SPELLS = f"""
WITH months AS (
    SELECT warehouse, sku, month_start, sum(cogs) AS cogs FROM ({SNAPSHOTS})
    WHERE warehouse IS NOT NULL AND sku IS NOT NULL GROUP BY ALL),
held AS (
    SELECT *, date_diff('month', lag(month_start) OVER w, month_start) - 1 AS gap
    FROM months WHERE cogs > 0 WINDOW w AS (PARTITION BY warehouse, sku ORDER BY month_start)),
spells AS (
    SELECT *, count(*) FILTER (gap > 0) OVER (PARTITION BY warehouse, sku ORDER BY month_start)
              AS spell
    FROM held)
SELECT warehouse, sku, min(month_start) AS first_month, max(month_start) AS last_month,
       count(*)::INT AS held_months, max(cogs)::DECIMAL(28, 2) AS peak_cogs,
       NULLIF(max(gap), 0)::INT AS gap_months,
       max(month_start) = (SELECT max(month_start) FROM months) AS is_current
FROM spells GROUP BY warehouse, sku, spell
"""

IMPLIED_RECEIPTS = f"""
WITH closing AS (
    SELECT branch, month_start, sku, sum(cogs) AS closed
    FROM ({SNAPSHOTS}) JOIN branch_warehouses USING (warehouse) WHERE sku IS NOT NULL GROUP BY ALL),
opening AS (
    SELECT branch, (month_start + INTERVAL 1 MONTH)::DATE AS month_start, sku, closed AS opened
    FROM closing),
sales AS (
    SELECT branch, date_trunc('month', sold_at)::DATE AS month_start, sku, sum(cogs) AS sold
    FROM ({BRANCH_SALES}) WHERE sku IS NOT NULL AND sold_at IS NOT NULL GROUP BY ALL),
counted AS (
    SELECT branch, month_start FROM closing INTERSECT SELECT branch, month_start FROM opening)
SELECT branch, month_start, sku, coalesce(opened, 0)::DECIMAL(28, 2) AS opening_cogs,
       coalesce(sold, 0)::DECIMAL(28, 2) AS sold_cogs,
       coalesce(closed, 0)::DECIMAL(28, 2) AS closing_cogs,
       (closing_cogs - opening_cogs + sold_cogs)::DECIMAL(28, 2) AS received_cogs
FROM closing FULL JOIN opening USING (branch, month_start, sku)
FULL JOIN sales USING (branch, month_start, sku) JOIN counted USING (branch, month_start)
"""
