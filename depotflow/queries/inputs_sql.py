"""Shared DuckDB SQL for the cleaned input tables, with NaN converted to null."""

CENTRAL_WAREHOUSE = "'4500 - Central Depot'"


def number(column: str) -> str:
    """Return a SQL expression that converts NaN to null in a double column.

    Compares as text because DuckDB optimizes `isnan` away when Parquet statistics show no NaN.
    """
    return f"if({column}::VARCHAR LIKE '%nan', NULL, {column})"


SALES = f"SELECT * REPLACE ({number('quantity')} AS quantity) FROM sales_journal"

BRANCH_SALES = f"SELECT * FROM ({SALES}) JOIN branch_warehouses USING (warehouse)"

BRANCHES = "SELECT DISTINCT branch FROM branch_warehouses"

BLOCKED_CODES = "SELECT DISTINCT code FROM blocked_codes WHERE code IS NOT NULL"

FORWARD_FILLED_STOCK_REPORT = f"""
SELECT * REPLACE (
    last_value(warehouse IGNORE NULLS) OVER (ORDER BY row_no) AS warehouse,
    {number("quantity")} AS quantity)
FROM closing_stock
"""

CLEAN_STOCK = f"""
SELECT * FROM ({FORWARD_FILLED_STOCK_REPORT})
WHERE code IS NOT NULL AND category IN (SELECT category FROM kept_categories)
  AND (warehouse = {CENTRAL_WAREHOUSE} OR warehouse IN (SELECT warehouse FROM branch_warehouses))
"""

SNAPSHOTS = """
SELECT make_date(snapshot_year, snapshot_month, 1) AS month_start, warehouse, sku, cogs
FROM inventory_history
WHERE snapshot_year BETWEEN 1 AND 9999 AND snapshot_month BETWEEN 1 AND 12
"""

RATING_ROWS = f"""
SELECT code, abc, xyz, {number("dsi")} AS dsi, {number("doh")} AS doh,
       {number("margin")} AS margin
FROM evaluation WHERE code IS NOT NULL
"""

RATINGS = f"""
SELECT * FROM (SELECT DISTINCT * FROM ({RATING_ROWS})) QUALIFY count(*) OVER (PARTITION BY code) = 1
"""

BOX_SIZE_ROWS = f"""
SELECT code, {number("box_quant")} AS box_quant FROM box_sizes WHERE code IS NOT NULL
"""

BOX_SIZES = f"""
SELECT * FROM (SELECT DISTINCT * FROM ({BOX_SIZE_ROWS})) QUALIFY count(*) OVER (PARTITION BY code) = 1
"""

PENDING_RESERVE_ROWS = f"""
SELECT sku, code, system_balance, balance, {number("in_transit")} AS in_transit,
       {number("reserved")} AS reserved
FROM reserves WHERE {number("system_balance")} > {number("balance")}
"""

ORDER_ENTRIES = f"""
SELECT DISTINCT request_id, entered_at, branch, code,
       {number("requested_qty")} AS requested_qty
FROM requests
"""
