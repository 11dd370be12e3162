"""Reference DuckDB SQL for the form queries."""

from depotflow.queries.delivery_sql import DELIVERED_TABLE_CTES
from depotflow.queries.inputs_sql import (
    BLOCKED_CODES,
    BOX_SIZES,
    CLEAN_STOCK,
    RATING_ROWS,
    RATINGS,
)
from depotflow.queries.sales_sql import BRANCH_DEMAND, BRANCH_SHARES
from depotflow.queries.stock_sql import BRANCH_STOCK_POSITIONS, CENTRAL_SUPPLY

_DEFAULT_LIMITS = "SELECT 90 AS dsi_limit, 180 AS doh_limit, 54.47 AS margin_limit"

_EXPLICIT_PRIORITY = """
CASE WHEN dsi <= dsi_limit AND margin > margin_limit::DOUBLE THEN
         CASE WHEN abc || xyz IN ('AX', 'AY', 'BX') THEN 'A'
              WHEN abc || xyz IN ('AZ', 'BY', 'CX') THEN 'B'
              WHEN abc || xyz IN ('BZ', 'CY', 'CZ') AND doh <= doh_limit THEN 'B'
              WHEN abc || xyz IN ('BZ', 'CY', 'CZ') AND doh > doh_limit THEN 'C' END
     WHEN dsi > dsi_limit AND margin <= margin_limit::DOUBLE THEN
         CASE WHEN abc || xyz IN ('AX', 'AY', 'BX') AND doh <= doh_limit THEN 'B'
              WHEN abc || xyz IN ('AX', 'AY', 'BX') AND doh > doh_limit THEN 'C'
              WHEN abc || xyz IN ('AZ', 'BY', 'CX') THEN 'C'
              WHEN abc || xyz IN ('BZ', 'CY', 'CZ') THEN 'D' END
END
"""

_PRIORITY_EXPR = f"""
coalesce({_EXPLICIT_PRIORITY},
         CASE WHEN abc || xyz IN ('AX', 'AY', 'BX')
                   AND (dsi <= dsi_limit OR margin > margin_limit::DOUBLE) THEN 'B' ELSE 'C' END)
"""

PRODUCT_PRIORITY = f"""
SELECT code, abc || xyz AS abc_xyz, {_PRIORITY_EXPR} AS priority,
       {_EXPLICIT_PRIORITY} IS NULL AS is_fallback
FROM (SELECT DISTINCT code FROM ({RATING_ROWS})) LEFT JOIN ({RATINGS}) USING (code),
     ({_DEFAULT_LIMITS})
"""

UNCLASSIFIED_PRODUCTS = f"""
SELECT s.code, coalesce(p.priority, 'C') AS priority,
       CASE WHEN p.code IS NULL THEN 'not_rated' WHEN r.code IS NULL THEN 'conflict'
            WHEN NOT coalesce(regexp_full_match(abc_xyz, '[ABC][XYZ]'), false) THEN 'unknown_class'
            WHEN dsi IS NULL OR doh IS NULL OR margin IS NULL THEN 'missing_metric'
            ELSE 'no_rule' END AS reason,
       coalesce(sum(quantity), 0) AS stock_qty, coalesce(sum(cogs), 0)::DECIMAL(28, 2) AS stock_cogs
FROM ({CLEAN_STOCK}) s LEFT JOIN ({PRODUCT_PRIORITY}) p ON p.code = s.code
LEFT JOIN ({RATINGS}) r ON r.code = s.code
WHERE coalesce(is_fallback, true) GROUP BY ALL
"""

PRIORITY_LIMIT_SENSITIVITY = f"""
WITH limits AS (
    SELECT * FROM (SELECT unnest([60, 90, 120]) AS dsi_limit),
                  (SELECT unnest([120, 180, 240]) AS doh_limit),
                  (SELECT unnest([50.00, 54.47, 60.00])::DECIMAL(18, 2) AS margin_limit)),
held AS (
    SELECT code, sum(on_hand_qty) AS units FROM ({BRANCH_STOCK_POSITIONS})
    WHERE code NOT IN ({BLOCKED_CODES}) GROUP BY code),
classed AS (
    SELECT limits.*, code, units, {_PRIORITY_EXPR} AS priority, coalesce(p.priority, 'C') AS standard
    FROM held LEFT JOIN ({RATINGS}) USING (code) LEFT JOIN ({PRODUCT_PRIORITY}) p USING (code),
         limits),
counted AS (
    SELECT dsi_limit, doh_limit, margin_limit, priority, count(code) AS codes,
           count(*) FILTER (priority <> standard) AS moved_codes,
           coalesce(sum(units), 0) AS on_hand_qty
    FROM (SELECT *, unnest(['A', 'B', 'C', 'D']) AS priority FROM limits)
    LEFT JOIN classed USING (dsi_limit, doh_limit, margin_limit, priority) GROUP BY ALL)
SELECT *, on_hand_qty / NULLIF(sum(on_hand_qty) OVER w, 0) AS unit_share
FROM counted WINDOW w AS (PARTITION BY dsi_limit, doh_limit, margin_limit)
"""

_AVAILABLE_QTY_EXPR = """
CASE WHEN allocated < box_quant THEN 0
     ELSE round_even(allocated / NULLIF(box_quant, 0), 0) * box_quant + 0.0 END
"""

CENTRAL_ALLOCATION = f"""
SELECT branch, code, central_qty,
       CASE WHEN central_qty > 12 THEN round_even(central_qty * sales_share, 0) + 0.0
            ELSE central_qty END AS allocated,
       box_quant, {_AVAILABLE_QTY_EXPR} AS available_qty
FROM ({CENTRAL_SUPPLY}) LEFT JOIN ({BOX_SIZES}) USING (code), ({BRANCH_SHARES})
"""

REPLENISHMENT_FORM = f"""
WITH lines AS (
    SELECT s.*, coalesce(p.priority, 'C') AS priority, coalesce(is_fallback, true) AS is_fallback,
           avg_monthly_qty, coalesce(a.allocated, 0) AS allocated, b.box_quant,
           round_even((avg_monthly_qty - on_hand_qty) / NULLIF(b.box_quant, 0), 0) * b.box_quant
               AS need
    FROM ({BRANCH_STOCK_POSITIONS}) s LEFT JOIN ({BRANCH_DEMAND}) USING (branch, code)
    LEFT JOIN ({CENTRAL_ALLOCATION}) a USING (branch, code)
    LEFT JOIN ({PRODUCT_PRIORITY}) p USING (code) LEFT JOIN ({BOX_SIZES}) b USING (code)
    WHERE code NOT IN ({BLOCKED_CODES}))
SELECT branch,
       row_number() OVER (PARTITION BY branch ORDER BY priority, is_fallback, code, sku NULLS LAST,
                          product_name, category, product_type) AS line_no,
       code, sku, product_name, category, product_type, priority, avg_monthly_qty, on_hand_cogs,
       on_hand_qty,
       CASE WHEN allocated = 0 THEN 0 WHEN box_quant IS NULL THEN NULL
            WHEN avg_monthly_qty > 0 AND need >= allocated THEN need + 0.0
            WHEN avg_monthly_qty > 0 THEN least(allocated, box_quant)
            WHEN box_quant = 1 THEN 10 ELSE box_quant END AS recommended_qty,
       box_quant, {_AVAILABLE_QTY_EXPR} AS available_qty
FROM lines
"""

REPLENISHMENT_RUN = f"WITH {DELIVERED_TABLE_CTES} SELECT * FROM ({REPLENISHMENT_FORM})"

WRITE_BRANCH_FORMS = f"""
SELECT f.branch, coalesce(NULLIF(split_part(warehouse, ' - ', 2), ''), f.branch) AS file_label,
       f.* EXCLUDE (branch)
FROM ({REPLENISHMENT_FORM}) f
LEFT JOIN branch_warehouses w ON w.branch = f.branch AND list_position = 0
"""

RECOMMENDATION_CONFLICTS = f"""
SELECT branch, line_no, code, priority, avg_monthly_qty, on_hand_qty, recommended_qty,
       available_qty, recommended_qty > coalesce(available_qty, 0) AS over_available,
       coalesce(recommended_qty > 0 AND avg_monthly_qty > 0 AND on_hand_qty >= avg_monthly_qty,
                false) AS already_covered,
       recommended_qty < 0 AS is_negative
FROM ({REPLENISHMENT_FORM})
WHERE recommended_qty IS NOT NULL AND (over_available OR already_covered OR is_negative)
"""

FORM_CATEGORY_ROLLUP = f"""
SELECT CASE grouping(branch, category, product_type)
           WHEN 0 THEN 'type' WHEN 1 THEN 'category' WHEN 3 THEN 'branch'
           WHEN 5 THEN 'chain_category' ELSE 'chain' END AS grain,
       branch, category, product_type, count(*) AS form_lines, count(DISTINCT code) AS codes,
       coalesce(sum(on_hand_qty), 0) AS on_hand_qty,
       coalesce(sum(on_hand_cogs), 0)::DECIMAL(28, 2) AS on_hand_cogs,
       coalesce(sum(recommended_qty), 0) AS recommended_qty,
       count(*) FILTER (box_quant IS NULL) AS unboxed_lines
FROM ({REPLENISHMENT_FORM})
GROUP BY GROUPING SETS (
    (branch, category, product_type), (branch, category), (branch), (category), ())
"""
