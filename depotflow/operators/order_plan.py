"""Chain-wide order planning based on the target priority mix and capacity bands.

The plan is computed in three non-iterative steps:

1. Compute the units each branch needs to bring its projected stock value to the midpoint of its
   band, and distribute them across priorities to best match the target mix.
2. Reserve each code's whole boxes for the branches in proportion to those targets. No box is
   reserved twice, so later steps cannot over-allocate central stock.
3. Redistribute the targets within the reserved quantities, then select each branch's boxes in
   order of need until the targets are met.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depotflow.functions.numbers import (
    at_least_zero,
    money_total,
    safe_divide,
    unit_cost,
    zero_if_null,
)
from depotflow.functions.quantities import full_boxes
from depotflow.operators.sequences import running_total
from depotflow.rules import PRIORITIES, Rules
from depotflow.session import materialize

_SLOT_KEYS = ["branch", "priority"]
# Reserve a small amount even for priorities with a zero target, in case the others run out.
_BASELINE_WEIGHT = 0.05


def plan_target_mix_orders(
    cells: DataFrame, band: DataFrame, rules: Rules
) -> DataFrame:
    """Plan whole-box orders per branch and code from `Replenishment.cells` with demand attached.

    Each row also includes the branch's projected value and the priority's share after the plan. A
    branch without a capacity band orders its one-month shortfall.
    """
    cells = materialize(cells)
    slots = materialize(
        _distribute_target_units(
            _build_priority_slots(cells, band, rules), F.col("branch_want")
        )
    )
    reservations = materialize(_reserve_boxes(cells, slots))
    reserved_totals = reservations.groupBy(*_SLOT_KEYS).agg(
        F.sum(F.col("reserved") * F.col("box_quant")).alias("reserved_qty")
    )
    budgets = _distribute_target_units(
        slots.join(reserved_totals, _SLOT_KEYS, "left"), zero_if_null("reserved_qty")
    )
    orders = materialize(_select_reserved_boxes(reservations, budgets, rules))
    return orders.join(
        F.broadcast(_project_stock_after_orders(orders, slots)), _SLOT_KEYS
    ).select(
        "branch",
        "code",
        "priority",
        "box_quant",
        "order_boxes",
        "order_qty",
        "target_share",
        "planned_share",
        "projected_value",
        "min_value",
        "max_value",
    )


def _build_priority_slots(cells: DataFrame, band: DataFrame, rules: Rules) -> DataFrame:
    """Return stock, target share and the branch's total order target per branch and priority.

    As on the forms, value is projected at the branch's mean unit cost. A branch without stock
    falls back to the chain-wide mean.
    """
    branch_window = Window.partitionBy("branch")
    shortfall = at_least_zero(F.col("avg_monthly_qty") - F.col("on_hand_qty"))
    target_shares = F.map_from_arrays(
        F.lit(list(PRIORITIES)), F.lit(list(map(float, rules.target_mix)))
    )
    units = F.sum("on_hand_qty")
    value = F.sum("on_hand_cogs")
    mean_cost = F.coalesce(
        unit_cost(value.over(branch_window), units.over(branch_window)),
        cells.agg(unit_cost(value, units)).scalar(),
    )
    midpoint = (F.col("min_value") + F.col("max_value")) / 2
    target_qty = F.coalesce(
        midpoint / F.col("mean_cost") - units.over(branch_window),
        F.sum("short").over(branch_window),
    )
    return (
        cells.groupBy(*_SLOT_KEYS)
        .agg(
            units.alias("on_hand_qty"),
            money_total("on_hand_cogs").alias("on_hand_cogs"),
            F.sum(shortfall).alias("short"),
            F.round(F.avg(_preference_weight()), 6).alias("mean_appeal"),
        )
        .join(F.broadcast(band), "branch")
        .withColumns(
            {"target_share": target_shares[F.col("priority")], "mean_cost": mean_cost}
        )
        .withColumn("branch_want", at_least_zero(target_qty))
    )


def _preference_weight() -> Column:
    """Return a branch's weight for a code, which is always positive and sublinear in demand."""
    return F.sqrt(1 + at_least_zero("avg_monthly_qty"))


def _distribute_target_units(slots: DataFrame, cap: Column) -> DataFrame:
    """Set `want` to each slot's water-filling allocation of branch_want, limited to `cap`.

    At level L, a slot is filled to L times its target share, so the most understocked slots fill
    first. The total allocation is piecewise linear in L, with a breakpoint wherever a slot starts
    or stops filling. The required level is interpolated between the two surrounding breakpoints.
    """

    def allocate_at_level(slot: Column, level: Column) -> Column:
        gap = level * slot["target_share"] - slot["on_hand_qty"]
        return F.least(at_least_zero(gap), slot["cap"])

    def get_breakpoints(slot: Column) -> Column:
        bounds = (slot["on_hand_qty"], slot["on_hand_qty"] + slot["cap"])
        return F.array(*[safe_divide(bound, slot["target_share"]) for bound in bounds])

    def build_curve_point(level: Column) -> Column:
        units = F.aggregate(
            "slots", F.lit(0.0), lambda acc, slot: acc + allocate_at_level(slot, level)
        )
        return F.struct(level.alias("level"), units.alias("units"))

    breakpoints = F.array_compact(F.flatten(F.transform("slots", get_breakpoints)))
    target_qty = F.col("branch_want")
    lower = F.col("below")
    upper = F.col("above")
    slope = (upper["level"] - lower["level"]) / (upper["units"] - lower["units"])
    fill_level = lower["level"] + zero_if_null((target_qty - lower["units"]) * slope)
    return (
        slots.withColumn(
            "slot", F.struct("on_hand_qty", "target_share", cap.alias("cap"))
        )
        .withColumn("slots", F.collect_list("slot").over(Window.partitionBy("branch")))
        .withColumn("curve", F.transform(breakpoints, build_curve_point))
        .withColumn(
            "below",
            F.array_max(F.filter("curve", lambda point: point["units"] <= target_qty)),
        )
        .withColumn(
            "above",
            F.array_min(F.filter("curve", lambda point: point["units"] > target_qty)),
        )
        .withColumn("want", allocate_at_level(F.col("slot"), fill_level))
        .drop("slot", "slots", "curve", "below", "above")
    )


def _reserve_boxes(cells: DataFrame, slots: DataFrame) -> DataFrame:
    """Add `reserved`, the number of boxes of a code reserved for the branch, weighted by demand.

    Boxes are apportioned by rounding the cumulative claims to whole boxes. A rounding offset
    derived from a hash of the code spreads the remainder boxes evenly across branches.
    """
    code_window = Window.partitionBy("code")
    preceding_window = code_window.orderBy("branch").rowsBetween(
        Window.unboundedPreceding, -1
    )
    supply_boxes = full_boxes(F.col("central_qty"), F.col("box_quant"))
    rounding_offset = (F.pmod(F.xxhash64("code"), F.lit(1000)) + 0.5) / 1000
    demand_weight = _preference_weight() / F.col("mean_appeal")
    prior_claims = zero_if_null(F.sum("claim").over(preceding_window))

    def claims_to_boxes(cumulative_claims: Column) -> Column:
        return F.floor(
            supply_boxes * cumulative_claims / F.sum("claim").over(code_window)
            + rounding_offset
        )

    return (
        cells.filter(supply_boxes > 0)
        .join(
            F.broadcast(
                slots.select(*_SLOT_KEYS, "want", "branch_want", "mean_appeal")
            ),
            _SLOT_KEYS,
        )
        .withColumn(
            "claim",
            (F.col("want") + _BASELINE_WEIGHT * F.col("branch_want")) * demand_weight,
        )
        .filter(F.col("claim") > 0)
        .withColumn(
            "reserved",
            claims_to_boxes(prior_claims + F.col("claim"))
            - claims_to_boxes(prior_claims),
        )
        .filter(F.col("reserved") > 0)
        .select(
            *_SLOT_KEYS,
            "code",
            "box_quant",
            "on_hand_qty",
            "avg_monthly_qty",
            "reserved"
        )
    )


def _select_reserved_boxes(
    reservations: DataFrame, budgets: DataFrame, rules: Rules
) -> DataFrame:
    """Fill each slot's target from its reserved boxes, selecting lots in order of need.

    A code's boxes are split into lots: one month of demand, then up to the surplus limit, then the
    remainder in increasing sizes. This spreads stock ordered only to fill the band over many codes.
    """
    box_size = F.col("box_quant")
    reserved_boxes = F.col("reserved")

    def boxes_to_cover(months: float) -> Column:
        shortfall = months * at_least_zero("avg_monthly_qty") - F.col("on_hand_qty")
        return F.least(at_least_zero(F.ceil(shortfall / box_size)), reserved_boxes)

    demand_boxes = boxes_to_cover(max(rules.surplus_months, 1))
    surplus_bounds = [
        demand_boxes + F.ceil((reserved_boxes - demand_boxes) / divisor)
        for divisor in (8, 4, 2, 1)
    ]
    lot_bounds = [F.lit(0), boxes_to_cover(1), demand_boxes, *surplus_bounds]
    lot_sizes = F.array(
        *[end - start for start, end in zip(lot_bounds, lot_bounds[1:])]
    )
    lots = (
        reservations.join(F.broadcast(budgets.select(*_SLOT_KEYS, "want")), _SLOT_KEYS)
        .filter(F.col("want") > 0)
        .select(
            *_SLOT_KEYS,
            "code",
            "box_quant",
            "want",
            F.posexplode(lot_sizes).alias("lot", "boxes")
        )
        .filter(F.col("boxes") > 0)
    )
    lot_qty = F.col("boxes") * box_size
    remaining_qty = F.col("want") - (F.col("units_so_far") - lot_qty)
    selected_boxes = F.least(
        F.col("boxes"), F.rint(remaining_qty / box_size).cast("bigint")
    )
    return (
        running_total(
            lots,
            "units_so_far",
            lot_qty,
            _SLOT_KEYS,
            ["lot", F.xxhash64("code"), "code"],
        )
        .filter(selected_boxes > 0)
        .groupBy(*_SLOT_KEYS, "code", "box_quant")
        .agg(
            F.sum(selected_boxes).alias("order_boxes"),
            F.sum(selected_boxes * box_size).alias("order_qty"),
        )
    )


def _project_stock_after_orders(orders: DataFrame, slots: DataFrame) -> DataFrame:
    """Add each slot's share of branch units and the branch's stock value after the orders arrive."""
    projected_qty = F.col("on_hand_qty") + zero_if_null("ordered")
    branch_projected_qty = F.sum(projected_qty).over(Window.partitionBy("branch"))
    order_totals = orders.groupBy(*_SLOT_KEYS).agg(F.sum("order_qty").alias("ordered"))
    return slots.join(order_totals, _SLOT_KEYS, "left").withColumns(
        {
            "planned_share": safe_divide(projected_qty, branch_projected_qty),
            "projected_value": F.col("mean_cost") * branch_projected_qty,
        }
    )
