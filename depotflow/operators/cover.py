"""Compare stock with demand to find shortfalls, surpluses, stockouts and dead stock."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depotflow.functions.numbers import (
    at_least_zero,
    is_true,
    money_total,
    divide_if_positive,
    total,
    zero_if_null,
)
from depotflow.functions.quantities import shortfall
from depotflow.operators.branches import assign_branch
from depotflow.operators.sales import with_month_numbers
from depotflow.operators.stock import has_name_and_type, stock_totals
from depotflow.operators.trends import RECENT_MONTHS
from depotflow.rules import Rules
from depotflow.session import materialize
from depotflow.sources.chain import RetailChain


def stock_cover(positions: DataFrame, rules: Rules) -> DataFrame:
    """Add stock cover metrics to rows with on_hand_qty and avg_monthly_qty.

    shortfall_qty is the extra quantity needed to cover one month. surplus_qty is the stock beyond
    `rules.surplus_months` of demand, or all stock when there is no demand.
    """
    on_hand = F.col("on_hand_qty")
    demand = F.col("avg_monthly_qty")
    shortfall_qty = shortfall(demand, on_hand)
    surplus_qty = at_least_zero(on_hand - rules.surplus_months * at_least_zero(demand))
    status = (
        F.when(~is_true(demand > 0), "no_demand")
        .when(on_hand <= 0, "out")
        .when(shortfall_qty > 0, "short")
        .when(surplus_qty > 0, "over")
        .otherwise("ok")
    )
    return positions.withColumns(
        {
            "months_of_cover": divide_if_positive(on_hand, demand),
            "shortfall_qty": shortfall_qty,
            "surplus_qty": surplus_qty,
            "cover_status": status,
        }
    )


def sold_out_products(
    monthly_sales: DataFrame, assortment: DataFrame, supply: DataFrame
) -> DataFrame:
    """Return codes that a branch sold in the last three months and no longer has in stock."""
    recent_sales = (
        with_month_numbers(materialize(monthly_sales.drop("sale_rows")))
        .filter(F.col("month") > F.col("last_month") - RECENT_MONTHS)
        .groupBy("branch", "code")
        .agg(
            total("quantity").alias("recent_qty"),
            money_total("cogs").alias("recent_cogs"),
        )
        .filter(F.col("recent_qty") > 0)
    )
    branch_stock = assortment.groupBy("branch", "code").agg(
        total("quantity").alias("stock_qty"),
        F.bool_or(has_name_and_type()).alias("on_form"),
    )
    return (
        recent_sales.join(branch_stock, ["branch", "code"], "left")
        .filter(zero_if_null("stock_qty") <= 0)
        .join(supply, "code", "left")
        .select(*recent_sales.columns, "stock_qty", "central_qty", "on_form")
        .fillna({"stock_qty": 0.0, "central_qty": 0.0, "on_form": False})
    )


def dead_stock(
    stock: DataFrame, sales: DataFrame, chain: RetailChain, max_idle_days: int = 180
) -> DataFrame:
    """Return stock unsold at its branch for over `max_idle_days`, as of the last journal date.

    selling_branches counts the other branches where the product still sells.
    """
    sale_date = F.col("sold_at").cast("date")
    latest_dates = materialize(
        sales.groupBy("warehouse", "code").agg(
            F.max(sale_date).alias("last_row_on"),
            F.max(F.when(F.col("quantity") > 0, sale_date)).alias("last_sold_on"),
        )
    )
    as_of_date = latest_dates.agg(F.max("last_row_on")).scalar()
    last_sales = (
        assign_branch(latest_dates.dropna(), chain)
        .groupBy("branch", "code")
        .agg(F.max("last_sold_on").alias("last_sold_on"))
        .withColumn("idle_days", F.datediff(as_of_date, "last_sold_on"))
    )
    has_recent_sale = is_true(F.col("idle_days") <= max_idle_days)
    return (
        stock_totals(assign_branch(stock, chain), "branch", "code")
        .join(last_sales, ["branch", "code"], "full")
        .withColumn(
            "selling_branches",
            F.count_if(has_recent_sale).over(Window.partitionBy("code")),
        )
        .filter((F.col("stock_qty") > 0) & ~has_recent_sale)
    )
