"""DuckDB SQL reference implementations of the order queries."""

from depotflow.queries.forms_sql import (
    CENTRAL_ALLOCATION,
    PRODUCT_PRIORITY,
    REPLENISHMENT_FORM,
)
from depotflow.queries.inputs_sql import (
    BLOCKED_CODES,
    BOX_SIZES,
    BRANCHES,
    CENTRAL_WAREHOUSE,
    CLEAN_STOCK,
    ORDER_ENTRIES,
)
from depotflow.queries.sales_sql import (
    BRANCH_DAILY_SALES,
    BRANCH_MONTHLY_SALES,
    BRANCH_SHARES,
)
from depotflow.queries.stock_sql import CENTRAL_SUPPLY, INVENTORY_PEAKS, STOCK_COVER

LATEST_ORDER_ENTRIES = f"""
SELECT branch, code, request_id, entered_at, requested_qty,
       count(*) OVER (PARTITION BY branch, code) AS entries
FROM ({ORDER_ENTRIES}) WHERE branch IS NOT NULL AND code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY branch, code ORDER BY entered_at DESC, request_id DESC) = 1
"""

REVIEW_BRANCH_ORDERS = f"""
WITH placed AS (
    SELECT f.*, CASE WHEN line_no = min(line_no) OVER (PARTITION BY branch, code)
                     THEN e.requested_qty END AS requested_qty
    FROM ({REPLENISHMENT_FORM}) f LEFT JOIN ({LATEST_ORDER_ENTRIES}) e USING (branch, code))
SELECT branch, line_no, code, priority, on_hand_cogs, on_hand_qty, recommended_qty, box_quant,
       available_qty, requested_qty, requested_qty <= coalesce(available_qty, 0) AS is_valid,
       CASE WHEN is_valid THEN requested_qty ELSE 0 END AS accepted_qty,
       on_hand_qty + accepted_qty AS updated_qty
FROM placed
"""

PRIORITY_MIX = f"""
WITH summed AS (
    SELECT branch, priority, target_share, coalesce(sum(on_hand_qty), 0) AS on_hand_qty,
           coalesce(sum(updated_qty), 0) AS updated_qty
    FROM (SELECT branch, unnest(['A', 'B', 'C', 'D']) AS priority,
                 unnest([0.2, 0.5, 0.2, 0.1])::DOUBLE AS target_share FROM ({BRANCHES}))
    LEFT JOIN ({REVIEW_BRANCH_ORDERS}) USING (branch, priority) GROUP BY ALL)
SELECT *, on_hand_qty / NULLIF(sum(on_hand_qty) OVER b, 0) AS current_share,
       updated_qty / NULLIF(sum(updated_qty) OVER b, 0) AS updated_share
FROM summed WINDOW b AS (PARTITION BY branch)
"""

_BRANCH_PROFILES = """
SELECT branch,
       coalesce(max(NULLIF(split_part(warehouse, ' - ', 2), '')) FILTER (list_position = 1),
                max(NULLIF(split_part(warehouse, ' - ', 2), '')) FILTER (list_position = 0))
           AS title,
       arg_min(m.min_value, pattern_order) AS min_value,
       round_even(arg_min(m.min_value, pattern_order) * 1.3::DOUBLE * 100, 0) / 100 AS max_value
FROM branch_warehouses LEFT JOIN branch_minimums m ON contains(warehouse, name_pattern)
GROUP BY branch
"""

_MIX_COLUMNS = ", ".join(
    f"max({mix}_share) FILTER (priority = '{priority}') AS {mix}_{priority.lower()}"
    for mix in ("current", "updated")
    for priority in "ABCD"
)

BRANCH_SUMMARY = f"""
WITH mix AS (SELECT branch, {_MIX_COLUMNS} FROM ({PRIORITY_MIX}) GROUP BY branch),
projected AS (
    SELECT branch, sum(on_hand_cogs)::DOUBLE / NULLIF(sum(on_hand_qty), 0) * sum(updated_qty)
                   AS projected_value
    FROM ({REVIEW_BRANCH_ORDERS}) GROUP BY branch)
SELECT branch, title, mix.* EXCLUDE (branch), projected_value, min_value, max_value,
       min_value - projected_value AS min_fill, max_value - projected_value AS max_fill, peak_cogs
FROM ({_BRANCH_PROFILES}) JOIN mix USING (branch) LEFT JOIN projected USING (branch)
JOIN ({INVENTORY_PEAKS}) USING (branch)
"""

CENTRAL_OVERCOMMITMENT = f"""
WITH cells AS (
    SELECT branch, code, max(available_qty) AS offered,
           sum(accepted_qty) FILTER (accepted_qty > 0) AS ordered
    FROM ({REVIEW_BRANCH_ORDERS}) GROUP BY ALL)
SELECT code, central_qty, coalesce(sum(offered), 0) AS offered_qty,
       coalesce(sum(ordered), 0) AS ordered_qty, count(ordered) AS ordering_branches,
       greatest(offered_qty - greatest(central_qty, 0), 0) AS over_offered_qty,
       greatest(ordered_qty - greatest(central_qty, 0), 0) AS over_ordered_qty
FROM cells JOIN ({CENTRAL_SUPPLY}) USING (code) GROUP BY code, central_qty
"""

REQUEST_EXCEPTIONS = f"""
WITH judged AS (
    SELECT e.branch, e.code, request_id, e.requested_qty, available_qty, box_quant,
           CASE WHEN e.branch NOT IN ({BRANCHES}) THEN 'unknown_branch'
                WHEN e.code IN ({BLOCKED_CODES}) THEN 'blocked'
                WHEN line_no IS NULL THEN 'not_on_form' WHEN NOT is_valid THEN 'over_available'
                WHEN e.requested_qty < 0 THEN 'negative'
                WHEN box_quant > 0 AND e.requested_qty % box_quant <> 0 THEN 'broken_box' END
               AS reason
    FROM ({LATEST_ORDER_ENTRIES}) e LEFT JOIN ({REVIEW_BRANCH_ORDERS}) l
      ON l.branch = e.branch AND l.code = e.code AND l.requested_qty IS NOT NULL
    WHERE e.requested_qty IS NOT NULL)
SELECT *, reason IN ('negative', 'broken_box') AS was_accepted FROM judged WHERE reason IS NOT NULL
"""

REQUEST_ADHERENCE = f"""
SELECT branch, priority, count(*) AS form_lines, count(requested_qty) AS requested_lines,
       count(*) FILTER (requested_qty = advice) AS followed_lines,
       count(*) FILTER (requested_qty > advice) AS above_lines,
       count(*) FILTER (requested_qty < advice) AS below_lines,
       count(*) FILTER (NOT is_valid) AS refused_lines,
       count(*) FILTER (advice > 0 AND requested_qty IS NULL) AS ignored_lines,
       sum(advice) AS recommended_qty, sum(accepted_qty) AS accepted_qty
FROM (SELECT *, coalesce(recommended_qty, 0) AS advice FROM ({REVIEW_BRANCH_ORDERS})) GROUP BY ALL
"""

CENTRAL_PICK_LIST = f"""
WITH queue AS (
    SELECT branch, code, accepted_qty, box_quant, greatest(central_qty, 0) AS supply,
           row_number() OVER w AS queue_no, sum(accepted_qty) OVER w AS wanted
    FROM ({REVIEW_BRANCH_ORDERS}) JOIN ({LATEST_ORDER_ENTRIES}) USING (branch, code)
    LEFT JOIN ({CENTRAL_SUPPLY}) USING (code) WHERE accepted_qty > 0
    WINDOW w AS (PARTITION BY code ORDER BY entered_at, request_id))
SELECT branch, code, queue_no, accepted_qty,
       least(wanted, supply) - least(wanted - accepted_qty, supply) AS shipped_qty,
       accepted_qty - shipped_qty AS short_qty,
       CASE WHEN box_quant > 0 THEN floor(shipped_qty / box_quant) ELSE 0 END::BIGINT AS full_boxes,
       shipped_qty - full_boxes * coalesce(box_quant, 0) AS loose_qty
FROM queue
"""

CAPPED_RECOMMENDATIONS = f"""
WITH short AS (
    SELECT branch, code, shortfall_qty, coalesce(a.allocated, 0) AS allocated, b.box_quant
    FROM ({STOCK_COVER}) LEFT JOIN ({CENTRAL_ALLOCATION}) a USING (branch, code)
    LEFT JOIN ({BOX_SIZES}) b USING (code) WHERE shortfall_qty > 0)
SELECT *,
       CASE WHEN box_quant > 0 THEN
           greatest(least(ceil(shortfall_qty / box_quant), floor(allocated / box_quant)), 0)::BIGINT
       END AS order_boxes,
       order_boxes * box_quant AS order_qty,
       greatest(shortfall_qty - coalesce(order_qty, 0), 0) AS unmet_qty
FROM short
"""

BRANCH_TRANSFERS = f"""
WITH cover AS (
    SELECT *, sum(surplus_qty) OVER (PARTITION BY code ORDER BY surplus_qty DESC, branch) AS given,
           sum(shortfall_qty) OVER (PARTITION BY code ORDER BY shortfall_qty DESC, branch) AS taken
    FROM ({STOCK_COVER}))
SELECT code, g.branch AS from_branch, t.branch AS to_branch,
       least(g.given, t.taken) - greatest(g.given - g.surplus_qty, t.taken - t.shortfall_qty)
           AS transfer_qty
FROM cover g JOIN cover t USING (code) WHERE transfer_qty > 0
"""

FAIR_CENTRAL_ALLOCATION = f"""
WITH claims AS (
    SELECT branch, code, shortfall_qty, full_share, greatest(central_qty, 0) AS supply_qty
    FROM ({STOCK_COVER}) JOIN ({BRANCH_SHARES}) USING (branch)
    LEFT JOIN ({CENTRAL_SUPPLY}) USING (code) WHERE shortfall_qty > 0 AND full_share > 0),
tested AS (
    SELECT c.*, sum(least(o.shortfall_qty, o.full_share * c.shortfall_qty / c.full_share))
                <= c.supply_qty AS is_filled
    FROM claims c JOIN claims o USING (code)
    GROUP BY c.branch, c.code, c.shortfall_qty, c.full_share, c.supply_qty)
SELECT branch, code, shortfall_qty, supply_qty,
       CASE WHEN is_filled THEN shortfall_qty
            ELSE (supply_qty - coalesce(sum(shortfall_qty) FILTER (is_filled) OVER w, 0))
                 * full_share / sum(full_share) FILTER (NOT is_filled) OVER w END AS granted_qty
FROM tested WINDOW w AS (PARTITION BY code)
"""

BOX_ALLOCATION_ROUNDS = f"""
WITH wanted AS (
    SELECT *, unnest(range(ceil(shortfall_qty / box_quant)::BIGINT)) AS box_no
    FROM ({STOCK_COVER}) JOIN ({CENTRAL_SUPPLY}) USING (code) JOIN ({BOX_SIZES}) USING (code)
    WHERE shortfall_qty > 0 AND box_quant > 0),
turns AS (
    SELECT *, row_number() OVER (
        PARTITION BY code ORDER BY (on_hand_qty + box_no * box_quant) / avg_monthly_qty, branch)
        AS turn
    FROM wanted)
SELECT branch, code, count(*) FILTER (turn <= floor(central_qty / box_quant)) AS boxes,
       boxes * box_quant AS granted_qty,
       (on_hand_qty + granted_qty) / avg_monthly_qty AS final_cover
FROM turns GROUP BY branch, code, box_quant, on_hand_qty, avg_monthly_qty
"""

CAPACITY_FITTED_ORDER = f"""
WITH RECURSIVE form AS MATERIALIZED ({REPLENISHMENT_FORM}),
costs AS (
    SELECT code, sum(cogs * 100)::DOUBLE AS cents, sum(quantity) AS units FROM ({CLEAN_STOCK})
    WHERE warehouse = {CENTRAL_WAREHOUSE} GROUP BY code HAVING cents > 0 AND units > 0),
costed AS MATERIALIZED (
    SELECT branch, line_no, code, recommended_qty,
           (round_even(recommended_qty * cents / units, 0)::BIGINT * 0.01)::DECIMAL(28, 2)
               AS line_cost,
           row_number() OVER (PARTITION BY branch ORDER BY line_no) AS step
    FROM form JOIN costs USING (code) WHERE recommended_qty > 0),
walk AS (
    SELECT branch, 0::BIGINT AS step, false AS is_taken,
           (max_value::DECIMAL(28, 2) - sum(on_hand_cogs))::DECIMAL(28, 2) AS room_left
    FROM form JOIN ({_BRANCH_PROFILES}) USING (branch) GROUP BY branch, max_value
    UNION ALL
    SELECT w.branch, c.step, coalesce(line_cost <= room_left, true),
           CASE WHEN line_cost <= room_left THEN room_left - line_cost ELSE room_left END
    FROM walk w JOIN costed c ON c.branch = w.branch AND c.step = w.step + 1)
SELECT costed.* EXCLUDE (step), is_taken, room_left FROM costed JOIN walk USING (branch, step)
"""

REORDER_POINTS = f"""
WITH days AS (SELECT *, (max(sold_on) OVER () - sold_on) // 7 AS week FROM ({BRANCH_DAILY_SALES})),
weeks AS (
    SELECT branch, code, on_hand_qty, week, coalesce(sum(quantity), 0) AS units
    FROM (SELECT branch, code, unnest(range(max(week) + 1)) AS week FROM days GROUP BY branch, code)
    JOIN ({STOCK_COVER}) USING (branch, code)
    LEFT JOIN days USING (branch, code, week) GROUP BY ALL),
series AS (
    SELECT branch, code, coalesce(p.priority, 'C') AS priority, on_hand_qty,
           avg(units) AS weekly_qty, stddev_pop(units) AS spread
    FROM weeks LEFT JOIN ({PRODUCT_PRIORITY}) p USING (code) GROUP BY ALL)
SELECT * EXCLUDE (spread),
       CASE priority WHEN 'A' THEN 2.053748910632 WHEN 'B' THEN 1.644853626951
                     WHEN 'C' THEN 1.281551565545 ELSE 0.841621233573 END * spread * sqrt(2)
           AS safety_qty,
       2 * weekly_qty + safety_qty AS reorder_point, on_hand_qty <= reorder_point AS is_due
FROM series WHERE weekly_qty > 0
"""

CENTRAL_PURCHASE_NEEDS = f"""
WITH needs AS (
    SELECT code, count(*) AS branches, sum(2 * avg_monthly_qty - on_hand_qty) AS needed_qty
    FROM ({STOCK_COVER}) WHERE months_of_cover < 2 GROUP BY code)
SELECT needs.*, greatest(central_qty, 0) AS supply_qty, box_quant,
       CASE WHEN box_quant > 0 THEN ceil((needed_qty - supply_qty) / box_quant) * box_quant
            ELSE needed_qty - supply_qty END AS purchase_qty
FROM needs LEFT JOIN ({CENTRAL_SUPPLY}) USING (code) LEFT JOIN ({BOX_SIZES}) USING (code)
WHERE needed_qty > supply_qty
"""

ORDER_RULE_REPLAY = f"""
WITH RECURSIVE monthly AS MATERIALIZED ({BRANCH_MONTHLY_SALES}),
calendar AS (
    SELECT branch, code, unnest(generate_series(
        min(month_start), (SELECT max(month_start) FROM monthly), INTERVAL 1 MONTH))::DATE
        AS month_start
    FROM monthly GROUP BY branch, code),
months AS MATERIALIZED (
    SELECT *, count(*) OVER past AS turn, round_even(avg(quantity) OVER past, 0) AS average,
           greatest(quantity, 0) AS demand_qty
    FROM calendar LEFT JOIN monthly USING (branch, code, month_start)
    JOIN ({CENTRAL_ALLOCATION}) USING (branch, code)
    WHERE box_quant > 0 AND code NOT IN ({BLOCKED_CODES})
    WINDOW past AS (PARTITION BY branch, code ORDER BY month_start
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
replayed(order_rule, branch, code, turn, opening, ordered, wanted) AS (
    SELECT unnest(['form', 'capped']), branch, code, turn, 0::DOUBLE, 0::DOUBLE, 0::DOUBLE
    FROM months WHERE turn = 0
    UNION ALL
    SELECT order_rule, branch, code, turn, on_hand,
           CASE WHEN order_rule = 'capped' THEN box_quant * greatest(0, least(
                         ceil((average - on_hand) / box_quant), floor(allocated / box_quant)))
                ELSE least(available_qty, greatest(0, CASE
                         WHEN average > 0 AND need >= allocated THEN need
                         WHEN average > 0 THEN least(allocated, box_quant)
                         WHEN box_quant = 1 THEN 10 ELSE box_quant END)) END,
           demand_qty
    FROM (SELECT order_rule, m.*, greatest(0, opening + ordered - wanted) AS on_hand,
                 round_even((average - on_hand) / box_quant, 0) * box_quant AS need
          FROM replayed r JOIN months m
            ON m.branch = r.branch AND m.code = r.code AND m.turn = r.turn + 1))
SELECT order_rule, branch, month_start, count(*) AS codes, sum(wanted) AS demand_qty,
       sum(ordered) AS ordered_qty, sum(greatest(0, wanted - opening - ordered)) AS lost_qty,
       sum(greatest(0, opening + ordered - wanted)) AS closing_qty,
       1 - lost_qty / NULLIF(sum(wanted), 0) AS fill_rate
FROM replayed JOIN months USING (branch, code, turn)
WHERE turn > 0 GROUP BY order_rule, branch, month_start
"""
