"""DuckDB SQL for the expected output of each streaming job after all input is processed."""

from depotflow.queries.delivery_sql import VALIDATED_LINES_CTE, accepted
from depotflow.queries.forms_sql import REPLENISHMENT_FORM
from depotflow.queries.inputs_sql import BOX_SIZES, BRANCH_SALES, ORDER_ENTRIES, SALES
from depotflow.queries.orders_sql import BRANCH_SUMMARY, REVIEW_BRANCH_ORDERS
from depotflow.queries.sales_sql import (
    BRANCH_DAILY_SALES,
    BRANCH_DEMAND,
    WAREHOUSE_SALES_SHARES,
)

STREAM_SALES_FILES = f"""
WITH {VALIDATED_LINES_CTE}
SELECT file_name, count(*) - count(reason) AS accepted_rows, count(reason) AS rejected_rows,
       coalesce(sum(quantity), 0) AS quantity, coalesce(sum(cogs), 0)::DECIMAL(28, 2) AS cogs,
       min(sold_at) AS first_sold_at, max(sold_at) AS last_sold_at
FROM checked LEFT JOIN ({accepted("sales")}) USING (file_name, line_no)
WHERE folder = 'sales' GROUP BY file_name
"""

STREAM_DISTINCT_SALES = f"SELECT DISTINCT * EXCLUDE (loaded_at) FROM ({SALES})"

STREAM_BRANCH_DEMAND = BRANCH_DEMAND

STREAM_WAREHOUSE_SHARES = WAREHOUSE_SALES_SHARES

STREAM_TRAILING_SALES = f"""
SELECT sold_on - days_back::INT AS window_start, code, sum(sale_rows)::BIGINT AS sale_rows,
       sum(quantity) AS quantity, sum(cogs)::DECIMAL(28, 2) AS cogs
FROM ({BRANCH_DAILY_SALES}), range(28) AS back(days_back)
WHERE isodow(window_start) = 1 GROUP BY ALL
"""

STREAM_REORDER_TRIGGERS = f"""
WITH loads AS (
    SELECT branch, code, loaded_at,
           sum(coalesce(sum(quantity), 0)) OVER (PARTITION BY branch, code ORDER BY loaded_at)
               AS sold_qty,
           floor(sold_qty / box_quant)::BIGINT AS boxes_sold
    FROM ({BRANCH_SALES}) JOIN ({BOX_SIZES}) USING (code) WHERE box_quant > 0
    GROUP BY branch, code, loaded_at, box_quant)
SELECT *, boxes_sold - greatest(max(boxes_sold) OVER earlier, 0) AS new_boxes FROM loads
WINDOW earlier AS (PARTITION BY branch, code ORDER BY loaded_at
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY new_boxes > 0
"""

STREAM_REQUEST_VALIDATION = f"""
WITH cells AS (
    SELECT DISTINCT branch, code, available_qty, true AS has_line FROM ({REPLENISHMENT_FORM}))
SELECT request_id, entered_at, branch, code, requested_qty, available_qty,
       CASE WHEN has_line IS NULL THEN 'no_line' WHEN requested_qty IS NULL THEN 'cleared'
            WHEN requested_qty <= coalesce(available_qty, 0) THEN 'accepted' ELSE 'refused' END
           AS verdict
FROM ({ORDER_ENTRIES}) LEFT JOIN cells USING (branch, code)
"""

STREAM_ORDER_TOTALS = f"""
WITH orders AS (
    SELECT branch, count(*) FILTER (is_valid) AS accepted,
           count(*) FILTER (NOT is_valid) AS refused,
           sum(accepted_qty) AS units
    FROM ({REVIEW_BRANCH_ORDERS}) GROUP BY branch)
SELECT branch, coalesce(accepted, 0) AS accepted_lines, coalesce(refused, 0) AS refused_lines,
       coalesce(units, 0) AS accepted_qty, updated_a, updated_b, updated_c, updated_d,
       projected_value, min_fill, max_fill
FROM ({BRANCH_SUMMARY}) LEFT JOIN orders USING (branch)
"""
