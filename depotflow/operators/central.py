"""Adjust central stock for pending reserves and allocate it to branches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotflow.functions.numbers import safe_divide, total, zero_if_null
from depotflow.functions.quantities import allocated_quantity, available_in_boxes
from depotflow.operators.branches import branch_names_array
from depotflow.operators.joins import skew_safe_join
from depotflow.operators.lookups import attach_box_size, drop_conflicting_keys
from depotflow.operators.stock import PRODUCT_COLUMNS
from depotflow.rules import Rules
from depotflow.sources.chain import RetailChain


def pending_reserves(reserves: DataFrame) -> DataFrame:
    """Return reserve rows whose system balance exceeds the physical balance."""
    return reserves.filter(F.col("system_balance") > F.col("balance"))


def not_removed() -> Column:
    """Return a pending reserve's units that have shipped but are still booked. May be negative."""
    return F.col("in_transit") - F.col("reserved")


def adjust_central_stock(central: DataFrame, pending: DataFrame) -> DataFrame:
    """Deduct pending reserves from central stock rows, at each row's own unit cost.

    Reserves are joined on barcode, never on code, and the full amount is deducted from every
    matching row. Barcodes with conflicting reserves get no deduction. The result may be negative.
    """
    deductions = drop_conflicting_keys(pending, "sku").select(
        "sku", not_removed().alias("not_removed")
    )
    booked_qty = F.col("quantity")
    deducted_qty = zero_if_null("not_removed")
    return skew_safe_join(central, deductions, ["sku"]).select(
        "row_no",
        *PRODUCT_COLUMNS,
        booked_qty.alias("stock_qty"),
        deducted_qty.alias("not_removed"),
        (booked_qty - deducted_qty).alias("quantity"),
        safe_divide(F.col("cogs") * (booked_qty - deducted_qty), booked_qty).alias(
            "cogs"
        ),
    )


def aggregate_central_supply(adjusted_stock: DataFrame) -> DataFrame:
    """Sum adjusted central stock by code as central_qty."""
    return adjusted_stock.groupBy("code").agg(total("quantity").alias("central_qty"))


def attach_allocation(
    df: DataFrame, branch_shares: DataFrame, rules: Rules
) -> DataFrame:
    """Add `allocated` to rows with branch and central_qty; 0 for codes not in central stock."""
    shares = F.broadcast(branch_shares.select("branch", "sales_share"))
    allocated_qty = allocated_quantity(
        zero_if_null("central_qty"), F.col("sales_share"), rules
    )
    return (
        df.join(shares, "branch")
        .withColumn("allocated", allocated_qty)
        .drop("sales_share")
    )


def allocate_central(
    supply: DataFrame,
    boxes: DataFrame,
    branch_shares: DataFrame,
    chain: RetailChain,
    rules: Rules,
) -> DataFrame:
    """Allocate each central code to every branch, in units and rounded to boxes.

    Branches are allocated independently, so total allocations can exceed the stock.
    """
    branch_supply = attach_box_size(supply, boxes).withColumn(
        "branch", F.explode(branch_names_array(chain))
    )
    available_qty = available_in_boxes(F.col("allocated"), F.col("box_quant"))
    return attach_allocation(branch_supply, branch_shares, rules).select(
        "branch",
        "code",
        "central_qty",
        "allocated",
        "box_quant",
        available_qty.alias("available_qty"),
    )
