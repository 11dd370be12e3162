"""Business rules for calculating order form quantities from central stock and demand."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from depotflow.functions.numbers import (
    at_least_zero,
    round_half_even,
    normalize_negative_zero,
)
from depotflow.rules import Rules


def round_to_boxes(units: Column, box: Column) -> Column:
    """Round units to the nearest multiple of the box size; null if the box size is 0."""
    return normalize_negative_zero(F.rint(F.try_divide(units, box)) * box)


def full_boxes(units: Column, box: Column) -> Column:
    """Return the number of full boxes; null unless the box size is positive."""
    return F.when(box > 0, F.floor(F.try_divide(units, box)))


def allocated_quantity(
    central_qty: Column, sales_share: Column, rules: Rules
) -> Column:
    """Allocate central stock to a branch by sales share, or in full up to `small_stock_limit`."""
    prorated_qty = round_half_even(central_qty * sales_share)
    return F.when(central_qty > rules.small_stock_limit, prorated_qty).otherwise(
        central_qty
    )


def available_in_boxes(allocated: Column, box: Column) -> Column:
    """Round the allocation to the nearest whole box for the order form; 0 if below one box.

    The result can exceed the allocation: 18 units in boxes of 12 are shown as 24.
    """
    return F.when(allocated < box, 0.0).otherwise(round_to_boxes(allocated, box))


def recommend_quantity(
    demand: Column, on_hand: Column, box: Column, allocated: Column, rules: Rules
) -> Column:
    """Return the recommended order quantity for the form.

    A product with demand gets its full net requirement if that is at least the allocation, and
    otherwise up to one box. A product without demand gets a starter quantity. The result may exceed
    the available quantity; see `operators.allocation.capped_recommendations` for a capped version.
    """
    required_qty = round_to_boxes(demand - on_hand, box)
    return (
        F.when(allocated == 0, 0.0)
        .when(box.isNull(), None)
        .when((demand > 0) & (required_qty >= allocated), required_qty)
        .when(demand > 0, F.least(allocated, box))
        .when(box == 1, float(rules.starter_units))
        .otherwise(box)
    )


def shortfall(demand: Column, on_hand: Column) -> Column:
    """Return the monthly demand not covered by stock on hand; 0 if there is no demand."""
    return at_least_zero(F.when(demand > 0, demand - on_hand))


def capped_order_boxes(shortfall_qty: Column, allocated: Column, box: Column) -> Column:
    """Return the number of boxes needed to cover the shortfall, capped by the allocation.

    The result is null unless the box size is positive.
    """
    required_boxes = F.ceil(F.try_divide(shortfall_qty, box))
    return F.when(
        box > 0, at_least_zero(F.least(required_boxes, full_boxes(allocated, box)))
    )
