"""Metrics from month-end stock snapshots: peaks, turnover, in-stock periods and implied receipts.

Window functions run over monthly totals, so partition size is bounded by the number of months.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depotflow.functions.months import month_from_number, month_number, month_start
from depotflow.functions.numbers import (
    MONEY_TOTAL_TYPE,
    money_total,
    divide_if_positive,
    zero_if_null,
)
from depotflow.operators.branches import assign_branch, fill_missing_branches
from depotflow.operators.joins import broadcast_if_small
from depotflow.operators.sales import with_month_numbers
from depotflow.sources.chain import RetailChain


def with_month_start(history: DataFrame) -> DataFrame:
    """Add the first day of each snapshot's month; null if its year or month is invalid."""
    first_day = month_start(F.col("snapshot_year"), F.col("snapshot_month"))
    return history.withColumn("month_start", first_day)


def filter_dated_snapshots(history: DataFrame) -> DataFrame:
    """Add month_start and keep only snapshot rows with a valid month."""
    return with_month_start(history).filter(F.col("month_start").isNotNull())


def monthly_stock_value(snapshots: DataFrame, chain: RetailChain) -> DataFrame:
    """Sum month-end stock value as closing_cogs, for each branch and month with a snapshot."""
    branch_snapshots = assign_branch(snapshots, chain)
    return branch_snapshots.groupBy("branch", "month_start").agg(
        money_total("cogs").alias("closing_cogs")
    )


def peak_inventory_value(snapshots: DataFrame, chain: RetailChain) -> DataFrame:
    """Return each branch's peak and latest month-end stock value. Ties use the earliest month."""
    peak_sort_key = F.struct(-F.col("closing_cogs"), "month_start")
    peaks = (
        monthly_stock_value(snapshots, chain)
        .groupBy("branch")
        .agg(
            F.count("*").alias("snapshot_months"),
            F.min_by("month_start", peak_sort_key).alias("peak_month"),
            F.max("closing_cogs").alias("peak_cogs"),
            F.max("month_start").alias("latest_month"),
            F.max_by("closing_cogs", "month_start").alias("latest_cogs"),
        )
    )
    return fill_missing_branches(peaks, chain).fillna({"snapshot_months": 0})


def inventory_turnover(
    snapshots: DataFrame, sales: DataFrame, chain: RetailChain
) -> DataFrame:
    """Compute monthly turnover and days of stock per branch. opening_cogs is null after a gap."""
    closing_cogs = F.col("closing_cogs")
    sold_cogs = zero_if_null("sold_cogs")
    previous_month_window = (
        Window.partitionBy("branch")
        .orderBy(month_number("month_start"))
        .rangeBetween(-1, -1)
    )
    monthly_sales = sales.groupBy("branch", "month_start").agg(
        money_total("cogs").alias("sold_cogs")
    )
    days_in_month = F.dayofmonth(F.last_day("month_start"))
    return (
        monthly_stock_value(snapshots, chain)
        .join(monthly_sales, ["branch", "month_start"], "left")
        .withColumn("opening_cogs", F.max(closing_cogs).over(previous_month_window))
        .select(
            "branch",
            "month_start",
            "opening_cogs",
            "closing_cogs",
            sold_cogs.alias("sold_cogs"),
            divide_if_positive(
                sold_cogs, (F.col("opening_cogs") + closing_cogs) / 2
            ).alias("turnover"),
            (divide_if_positive(closing_cogs, sold_cogs) * days_in_month).alias(
                "days_of_stock"
            ),
        )
    )


def stock_spells(snapshots: DataFrame) -> DataFrame:
    """Return each period of consecutive months in which a warehouse had a barcode in stock."""
    monthly_stock = (
        snapshots.dropna(subset=["warehouse", "sku"])
        .groupBy("warehouse", "sku", "month_start")
        .agg(money_total("cogs").alias("cogs"))
    )
    position_window = Window.partitionBy("warehouse", "sku")
    # Gaps and islands: month minus row number is constant across consecutive months.
    island_id = F.col("month") - F.row_number().over(position_window.orderBy("month"))
    return (
        with_month_numbers(monthly_stock, "cogs")
        .filter(F.col("cogs") > 0)
        .withColumn("spell", island_id)
        .groupBy("warehouse", "sku", "spell")
        .agg(
            F.min("month_start").alias("first_month"),
            F.max("month_start").alias("last_month"),
            F.count("*").cast("int").alias("held_months"),
            F.max("cogs").alias("peak_cogs"),
            (
                F.col("spell") - F.lag("spell").over(position_window.orderBy("spell"))
            ).alias("gap_months"),
            F.bool_or(F.col("month") == F.col("last_month")).alias("is_current"),
        )
        .drop("spell")
    )


def implied_receipts(
    snapshots: DataFrame, sales: DataFrame, chain: RetailChain
) -> DataFrame:
    """Infer monthly receipts per branch and barcode as closing minus opening value, plus sales.

    A month is included only if the branch has both its opening and closing snapshots. The three
    amounts are unioned and aggregated in one shuffle rather than joined.
    """

    def build_amount_tag(month: Column, amount_type: str) -> Column:
        return F.struct(month.alias("month"), F.lit(amount_type).alias("amount"))

    month = month_number("month_start")
    balance_tags = F.array(
        build_amount_tag(month, "closing"), build_amount_tag(month + 1, "opening")
    )
    stock_amounts = assign_branch(snapshots.dropna(subset=["sku"]), chain).select(
        "branch", "sku", "cogs", F.inline(balance_tags)
    )
    sales_amounts = assign_branch(
        sales.dropna(subset=["sku", "sold_at"]), chain
    ).select(
        "branch",
        "sku",
        "cogs",
        month_number(F.col("sold_at").cast("date")).alias("month"),
        F.lit("sold").alias("amount"),
    )
    complete_months = (
        stock_amounts.groupBy("branch", "month")
        .agg(
            *[
                F.bool_or(F.col("amount") == balance_type).alias(balance_type)
                for balance_type in ("opening", "closing")
            ]
        )
        .filter("opening AND closing")
    )
    aggregations = [
        money_total(F.when(F.col("amount") == amount_type, F.col("cogs"))).alias(
            f"{amount_type}_cogs"
        )
        for amount_type in ("opening", "sold", "closing")
    ]
    received_cogs = F.col("closing_cogs") - F.col("opening_cogs") + F.col("sold_cogs")
    return (
        stock_amounts.unionByName(sales_amounts)
        .join(broadcast_if_small(complete_months), ["branch", "month"], "left_semi")
        .groupBy("branch", "month", "sku")
        .agg(*aggregations)
        .select(
            "branch",
            month_from_number(F.col("month")).alias("month_start"),
            "sku",
            "opening_cogs",
            "sold_cogs",
            "closing_cogs",
            received_cogs.cast(MONEY_TOTAL_TYPE).alias("received_cogs"),
        )
    )
