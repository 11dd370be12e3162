"""Backtest the form's ordering rule and the capped rule against historical sales.

Each (branch, code) series is simulated independently with an array aggregate over its months,
within one task. Only the monthly totals for each branch are shuffled afterwards.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotflow.functions.months import month_from_number
from depotflow.functions.numbers import (
    at_least_zero,
    safe_divide,
    round_half_even,
    zero_if_null,
)
from depotflow.functions.quantities import (
    capped_order_boxes,
    recommend_quantity,
    shortfall,
)
from depotflow.operators.sales import with_month_numbers
from depotflow.rules import Rules

_AMOUNT_COLUMNS = ("demand_qty", "ordered_qty", "lost_qty", "closing_qty")
_STATE_SCHEMA = (
    "struct<month:int,units:double,active:int,"
    "demand_qty:double,ordered_qty:double,lost_qty:double,closing_qty:double>"
)


def backtest_order_rules(
    monthly_sales: DataFrame, allocation: DataFrame, rules: Rules
) -> DataFrame:
    """Simulate demand, orders, lost sales and closing stock per rule, branch and month.

    Each code in `allocation` with a positive box size starts with zero stock after its first month
    of sales. Every month it orders based on the average of its earlier active months, receives the
    order with no lead time, and fulfils as much demand as stock allows.
    """
    series = (
        with_month_numbers(monthly_sales, "quantity")
        .groupBy("branch", "code")
        .agg(
            F.min("month").alias("first_month"),
            (F.max("last_month") - F.min("month")).alias("later_months"),
            F.map_from_entries(F.collect_list(F.struct("month", "quantity"))).alias(
                "sold"
            ),
        )
        .join(allocation.filter(F.col("box_quant") > 0), ["branch", "code"])
        .withColumn("order_rule", F.explode(F.lit(["form", "capped"])))
    )

    def simulate_next_month(states: Column, step: Column) -> Column:
        previous = F.element_at(states, -1)
        sold_qty = F.col("sold")[previous["month"] + step]
        avg_demand = round_half_even(previous["units"] / previous["active"])
        ordered_qty = _order_quantity(avg_demand, previous["closing_qty"], rules)
        balance = previous["closing_qty"] + ordered_qty - at_least_zero(sold_qty)
        next_state = F.struct(
            previous["month"] + step,
            previous["units"] + zero_if_null(sold_qty),
            previous["active"] + sold_qty.isNotNull().cast("int"),
            *(
                at_least_zero(sold_qty),
                ordered_qty,
                at_least_zero(-balance),
                at_least_zero(balance),
            ),
        )
        return F.array_append(states, next_state.cast(_STATE_SCHEMA))

    first_month = F.col("first_month")
    initial_state = F.struct(
        first_month,
        F.col("sold")[first_month],
        F.lit(1),
        *(F.lit(0.0) for _ in _AMOUNT_COLUMNS),
    )
    steps = F.array_repeat(F.lit(1), "later_months")
    monthly_states = F.aggregate(
        steps, F.array(initial_state.cast(_STATE_SCHEMA)), simulate_next_month
    )
    return (
        series.select("order_rule", "branch", first_month, F.inline(monthly_states))
        .filter(F.col("month") > first_month)
        .groupBy(
            "order_rule",
            "branch",
            month_from_number(F.col("month")).alias("month_start"),
        )
        .agg(
            F.count("*").alias("codes"),
            *(F.sum(name).alias(name) for name in _AMOUNT_COLUMNS),
        )
        .withColumn(
            "fill_rate", 1 - safe_divide(F.col("lost_qty"), F.col("demand_qty"))
        )
    )


def _order_quantity(demand: Column, on_hand: Column, rules: Rules) -> Column:
    box_size = F.col("box_quant")
    allocated = F.col("allocated")
    recommended_qty = at_least_zero(
        recommend_quantity(demand, on_hand, box_size, allocated, rules)
    )
    form_qty = F.least(recommended_qty, F.col("available_qty"))
    capped_qty = (
        capped_order_boxes(shortfall(demand, on_hand), allocated, box_size) * box_size
    )
    return F.when(F.col("order_rule") == "form", form_qty).otherwise(capped_qty)
