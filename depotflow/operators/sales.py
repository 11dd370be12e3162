"""Aggregate point-of-sale transactions into sales shares and monthly demand.

The sales journal is by far the largest input. It is joined only to the broadcast warehouse list
before aggregation, so map-side partial aggregation keeps best sellers from skewing a single task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotflow.functions.months import month_number, truncate_to_month
from depotflow.functions.numbers import (
    MONEY_TOTAL_TYPE,
    to_cents,
    money_total,
    safe_divide,
    round_half_even,
    total,
    divide_half_even,
    zero_if_null,
)
from depotflow.operators.branches import assign_branch
from depotflow.rules import Rules
from depotflow.session import materialize
from depotflow.sources.chain import RetailChain

# Natural key of a sale; rows that match on all of these columns are duplicates.
SALE_COLUMNS = ("sold_at", "warehouse", "code", "sku", "quantity", "cogs")


def sales_totals() -> list[Column]:
    """Return the sale_rows, quantity and cogs aggregates. Nulls count as 0 and returns subtract."""
    return [
        F.count("*").alias("sale_rows"),
        total("quantity").alias("quantity"),
        money_total("cogs").alias("cogs"),
    ]


def warehouse_sales(sales: DataFrame, central_warehouse: str) -> DataFrame:
    """Sum all-time quantity and cogs per non-central warehouse, including those with no branch."""
    store_sales = sales.filter(F.col("warehouse") != central_warehouse)
    return store_sales.groupBy("warehouse").agg(*sales_totals()).drop("sale_rows")


def warehouse_share(totals: DataFrame, rules: Rules) -> DataFrame:
    """Add each warehouse's rounded share of the cogs in `totals`, or null if the cogs sum to 0.

    The totals are used twice, so they are materialized to avoid a second scan of the journal.
    """
    totals = materialize(totals)
    scale = 10**rules.share_digits
    scaled_share = divide_half_even(
        to_cents(F.col("cogs")) * scale, to_cents(F.col("chain_cogs"))
    )
    return (
        totals.withColumn("chain_cogs", totals.agg(money_total("cogs")).scalar())
        .withColumn("sales_share", scaled_share.cast("double") / scale)
        .drop("chain_cogs")
    )


def branch_share(shares: DataFrame, chain: RetailChain) -> DataFrame:
    """Return each branch's sales_share, which drives its allocation, and its actual full_share.

    sales_share comes from a single warehouse, the first by label that has sales. full_share is the
    unrounded share of all the branch's warehouses. Both are 0 for a branch without sales.
    """
    warehouse_with_sales = F.when(F.col("cogs").isNotNull(), F.col("warehouse"))
    chain_cogs = shares.agg(money_total("cogs")).scalar()
    return (
        chain.warehouses.join(shares, "warehouse", "left")
        .groupBy("branch")
        .agg(
            F.min(warehouse_with_sales).alias("share_warehouse"),
            zero_if_null(F.min_by("sales_share", warehouse_with_sales)).alias(
                "sales_share"
            ),
            money_total("cogs").alias("cogs"),
        )
        .withColumn("full_share", zero_if_null(safe_divide(F.col("cogs"), chain_cogs)))
        .drop("cogs")
    )


def filter_branch_sales(sales: DataFrame, chain: RetailChain) -> DataFrame:
    """Keep branch warehouse sales with non-null sold_at and code, adding branch and month_start."""
    valid_sales = sales.filter(F.col("sold_at").isNotNull() & F.col("code").isNotNull())
    return assign_branch(valid_sales, chain).withColumn(
        "month_start", truncate_to_month(F.col("sold_at"))
    )


def daily_sales(branch_sales: DataFrame) -> DataFrame:
    """Aggregate `filter_branch_sales` rows by branch, calendar day and code."""
    sale_date = F.col("sold_at").cast("date").alias("sold_on")
    return branch_sales.groupBy("branch", sale_date, "code").agg(*sales_totals())


def monthly_sales(branch_sales: DataFrame) -> DataFrame:
    """Aggregate `filter_branch_sales` rows by branch, calendar month and code."""
    return branch_sales.groupBy("branch", "month_start", "code").agg(*sales_totals())


def avg_monthly_sales(branch_sales: DataFrame) -> DataFrame:
    """Compute demand as the mean sales of each branch and code over the months that have rows.

    Accepts `filter_branch_sales` rows or stored monthly totals. The mean needs only the totals and
    the month count, so months are shuffled as 64-bit bitmaps instead of one row per month.
    """
    return _compute_demand(_aggregate_months(branch_sales, "branch"))


def aggregate_warehouse_code_sales(
    sales: DataFrame, central_warehouse: str
) -> DataFrame:
    """Pre-aggregate the sales journal by warehouse and code, as input to both shares and demand.

    Rows with a null code or date are kept in separate groups because they count toward the shares.
    """
    store_sales = sales.filter(F.col("warehouse") != central_warehouse)
    return _aggregate_months(
        store_sales.withColumn("month_start", truncate_to_month(F.col("sold_at"))),
        "warehouse",
    )


def tallied_demand(tallies: DataFrame, chain: RetailChain) -> DataFrame:
    """Compute the `avg_monthly_sales` result from `aggregate_warehouse_code_sales` output."""
    branch_aggregates = assign_branch(tallies.dropna(subset=["code", "months"]), chain)
    return _compute_demand(branch_aggregates.repartition("branch", "code"))


def _aggregate_months(sales: DataFrame, location_column: str) -> DataFrame:
    month = month_number("month_start")
    month_bit = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod(month, F.lit(64))
    )
    month_bucket = F.shiftright(month, 6).alias("stretch")
    month_bitmap = F.bit_or(month_bit).alias("months")
    return (
        sales.groupBy(location_column, "code", month_bucket)
        .agg(month_bitmap, *sales_totals())
        .drop("sale_rows")
    )


def _compute_demand(tallies: DataFrame) -> DataFrame:
    totals = (
        tallies.groupBy("branch", "code", "stretch")
        .agg(F.bit_or("months").alias("months"), *sales_totals())
        .groupBy("branch", "code")
        .agg(F.sum(F.bit_count("months")).alias("active_months"), *sales_totals())
    )
    return monthly_averages(totals)


def monthly_averages(totals: DataFrame) -> DataFrame:
    """Compute the forms' rounded monthly averages from all-time quantity, cogs and active_months."""
    active_months = F.col("active_months")
    return totals.select(
        "branch",
        "code",
        "active_months",
        round_half_even(F.col("quantity") / active_months).alias("avg_monthly_qty"),
        F.bround(F.col("cogs") / active_months, 2)
        .cast(MONEY_TOTAL_TYPE)
        .alias("avg_monthly_cogs"),
    )


def attach_demand(df: DataFrame, demand: DataFrame) -> DataFrame:
    """Add avg_monthly_qty to rows unique by branch and code; null if the branch never sold it."""
    return df.join(
        demand.select("branch", "code", "avg_monthly_qty"), ["branch", "code"], "left"
    )


def with_month_numbers(monthly_totals: DataFrame, *measure_columns: str) -> DataFrame:
    """Add `month`, the month number of month_start, and `last_month`, its maximum over all rows.

    `measure_columns` names the aggregates that the caller uses downstream. The latest-month
    subquery references the same columns, so that Spark reuses their shuffle instead of scanning
    the input a second time.
    """
    latest_month_start = F.max(F.struct("month_start", *measure_columns))["month_start"]
    last_month = monthly_totals.agg(month_number(latest_month_start)).scalar()
    return monthly_totals.withColumns(
        {"month": month_number("month_start"), "last_month": last_month}
    )
