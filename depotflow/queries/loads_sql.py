"""Reference DuckDB SQL for the load and merge queries."""

from depotflow.queries.delivery_sql import (
    VALIDATED_LINES_CTE,
    VALIDATED_LINES,
    STOCK_ROWS,
    accepted,
)
from depotflow.queries.forms_sql import REPLENISHMENT_FORM
from depotflow.queries.inputs_sql import (
    BLOCKED_CODES,
    BOX_SIZE_ROWS,
    BOX_SIZES,
    BRANCH_SALES,
    CENTRAL_WAREHOUSE,
    CLEAN_STOCK,
    RATING_ROWS,
    RATINGS,
    SNAPSHOTS,
)
from depotflow.queries.orders_sql import CENTRAL_PICK_LIST, LATEST_ORDER_ENTRIES
from depotflow.queries.sales_sql import WAREHOUSE_SALES_SHARES
from depotflow.queries.stock_sql import CENTRAL_STOCK_AUDIT

PREPARE_INPUTS = f"""
SELECT 'stock' AS prepared_table, count(*) AS row_count, count(DISTINCT code) AS key_count
FROM ({CLEAN_STOCK})
UNION ALL SELECT 'central', count(*), count(DISTINCT code) FROM ({CENTRAL_STOCK_AUDIT})
UNION ALL SELECT 'shares', count(*), count(DISTINCT warehouse) FROM ({WAREHOUSE_SALES_SHARES})
UNION ALL SELECT 'sales', count(*), count(DISTINCT code) FROM sales_journal
UNION ALL SELECT 'history', count(*), count(DISTINCT sku) FROM ({SNAPSHOTS})
UNION ALL SELECT 'evaluation', count(*), count(DISTINCT code) FROM ({RATINGS})
UNION ALL SELECT 'box_sizes', count(*), count(DISTINCT code) FROM ({BOX_SIZES})
"""

VALIDATE_EXPORTS = f"""
SELECT file_name, line_no, line_text, reason FROM ({VALIDATED_LINES}) WHERE reason IS NOT NULL
"""

LOAD_SALES_EXPORTS = f"WITH {VALIDATED_LINES_CTE} {accepted('sales')}"

LOAD_STOCK_REPORTS = f"WITH {VALIDATED_LINES_CTE} {STOCK_ROWS}"

LOAD_HISTORY_EXPORTS = f"WITH {VALIDATED_LINES_CTE} {accepted('history')}"

LOAD_RESERVE_EXPORTS = f"""
WITH {VALIDATED_LINES_CTE}
SELECT file_name, line_no, sku, code, in_transit - reserved AS not_removed
FROM ({accepted("reserves")}) WHERE system_balance > balance
"""

_LATEST_LINE_FILTER = """
WHERE code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY code ORDER BY file_name DESC, line_no DESC) = 1
"""

UPSERT_PRODUCT_MASTER = f"""
WITH {VALIDATED_LINES_CTE},
old_master AS (
    SELECT code, abc, xyz, dsi, doh, margin, box_quant, code IN ({BLOCKED_CODES}) AS is_blocked
    FROM (SELECT code FROM ({RATING_ROWS}) UNION SELECT code FROM ({BOX_SIZE_ROWS}) UNION {BLOCKED_CODES})
    LEFT JOIN ({RATINGS}) USING (code) LEFT JOIN ({BOX_SIZES}) USING (code)),
rated AS (SELECT code, abc, xyz, dsi, doh, margin FROM ({accepted("evaluation")}) {_LATEST_LINE_FILTER}),
boxed AS (SELECT code, box_quant FROM ({accepted("boxes")}) {_LATEST_LINE_FILTER}),
barred AS (SELECT code FROM ({accepted("blocked")}) WHERE code IS NOT NULL UNION {BLOCKED_CODES}),
all_rated AS (
    FROM rated UNION ALL
    SELECT code, abc, xyz, dsi, doh, margin FROM old_master ANTI JOIN rated USING (code)),
all_boxed AS (
    FROM boxed UNION ALL SELECT code, box_quant FROM old_master ANTI JOIN boxed USING (code)),
new_master AS (
    SELECT *, code IN (FROM barred) AS is_blocked
    FROM all_rated FULL JOIN all_boxed USING (code) FULL JOIN barred USING (code))
SELECT n.*, CASE WHEN o.code IS NULL THEN 'inserted' WHEN n IS DISTINCT FROM o THEN 'updated'
                 ELSE 'unchanged' END AS change_kind
FROM new_master n LEFT JOIN old_master o ON o.code = n.code
"""

REFRESH_FORMS = f"""
WITH merged AS MATERIALIZED ({UPSERT_PRODUCT_MASTER}),
new_form AS (
    WITH evaluation AS (FROM merged), box_sizes AS (FROM merged),
         blocked_codes AS (FROM merged WHERE is_blocked)
    SELECT * FROM ({REPLENISHMENT_FORM}))
SELECT o.branch, o.code, o.sku, o.product_name, o.category, o.product_type,
       CASE WHEN n.code IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
       o.priority AS old_priority, n.priority AS new_priority,
       o.recommended_qty AS old_recommended_qty, n.recommended_qty AS new_recommended_qty,
       o.available_qty AS old_available_qty, n.available_qty AS new_available_qty
FROM ({REPLENISHMENT_FORM}) o LEFT JOIN new_form n
  ON n.branch = o.branch AND n.code = o.code AND n.sku IS NOT DISTINCT FROM o.sku
 AND n.product_name = o.product_name AND n.category = o.category
 AND n.product_type = o.product_type
WHERE o.priority IS DISTINCT FROM n.priority OR o.available_qty IS DISTINCT FROM n.available_qty
   OR o.recommended_qty IS DISTINCT FROM n.recommended_qty
"""

MERGE_INVENTORY_SNAPSHOTS = f"""
WITH {VALIDATED_LINES_CTE},
kept AS (
    SELECT month_start, warehouse, sku, coalesce(sum(cogs), 0) AS old_cogs
    FROM ({SNAPSHOTS}) GROUP BY ALL),
delivered AS (
    SELECT make_date(snapshot_year, snapshot_month, 1) AS month_start, warehouse, sku,
           coalesce(sum(cogs), 0) AS new_cogs
    FROM ({accepted("history")}) GROUP BY ALL)
SELECT month_start, warehouse, sku, coalesce(new_cogs, old_cogs)::DECIMAL(28, 2) AS cogs,
       CASE WHEN old_cogs IS NULL THEN 'inserted' WHEN new_cogs IS NULL THEN 'kept'
            ELSE 'restated' END AS change_kind
FROM kept FULL JOIN delivered USING (month_start, warehouse, sku)
WHERE month_start IS NOT NULL AND warehouse IS NOT NULL AND sku IS NOT NULL
"""

MERGE_MONTHLY_SALES = f"""
SELECT branch, date_trunc('month', sold_at)::DATE AS month_start, code, count(*) AS sale_rows,
       coalesce(sum(quantity), 0) AS quantity, coalesce(sum(cogs), 0)::DECIMAL(28, 2) AS cogs,
       CASE WHEN min(loaded_at) >= '2024-12-01' THEN 'inserted'
            WHEN max(loaded_at) < '2024-12-01' THEN 'kept' ELSE 'updated' END AS change_kind
FROM ({BRANCH_SALES}) WHERE sold_at IS NOT NULL AND code IS NOT NULL GROUP BY ALL
"""

STANDING_REQUESTS = LATEST_ORDER_ENTRIES

POST_SHIPMENTS = f"""
WITH picks AS (SELECT * FROM ({CENTRAL_PICK_LIST}) WHERE shipped_qty > 0),
doors AS (
    SELECT branch, arg_min(warehouse, list_position) AS warehouse FROM branch_warehouses
    GROUP BY branch),
moves AS (
    SELECT warehouse, code, shipped_qty AS moved FROM picks JOIN doors USING (branch)
    UNION ALL SELECT {CENTRAL_WAREHOUSE}, code, -sum(shipped_qty) FROM picks GROUP BY code),
opening AS (
    SELECT warehouse, code, coalesce(sum(quantity), 0) AS held FROM ({CLEAN_STOCK}) GROUP BY ALL)
SELECT warehouse, code, coalesce(held, 0) AS opening_qty, coalesce(moved, 0) AS moved_qty,
       opening_qty + moved_qty AS closing_qty, held IS NULL AS is_new
FROM opening FULL JOIN moves USING (warehouse, code)
"""
