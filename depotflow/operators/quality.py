"""Input data quality checks: filtered row counts, reconciliations and outlier detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.functions.numbers import (
    is_true,
    money_total,
    total,
    unit_cost,
    zero_if_null,
)
from depotflow.operators.central import not_removed
from depotflow.operators.joins import skew_safe_join
from depotflow.operators.lookups import distinct_blocked_codes, deduplicate_by_key
from depotflow.operators.sales import SALE_COLUMNS
from depotflow.operators.sequences import number_rows
from depotflow.operators.stock import is_in_chain, has_name_and_type
from depotflow.session import materialize, sized_for
from depotflow.sources.chain import RetailChain

GRAND_TOTAL_LABEL = "Total"
QUANTITY_TOLERANCE = 0.001


def count_stock_filter_outcomes(
    labelled_report: DataFrame, blocked_codes: DataFrame, chain: RetailChain
) -> DataFrame:
    """Count report rows by warehouse and the first filter that excludes them, or 'kept' if none."""
    outcome = (
        F.when(F.col("code").isNull(), "no_code")
        .when(F.col("warehouse").isNull(), "no_warehouse")
        .when(~is_in_chain(chain), "other_warehouse")
        .when(~is_true(F.col("category").isin(chain.categories)), "other_category")
        .when(~has_name_and_type(), "incomplete")
        .when(F.col("is_blocked"), "blocked")
        .otherwise("kept")
    )
    blocked = distinct_blocked_codes(blocked_codes).withColumn(
        "is_blocked", F.lit(True)
    )
    return (
        skew_safe_join(labelled_report, blocked, ["code"])
        .groupBy("warehouse", outcome.alias("outcome"))
        .agg(
            F.count("*").alias("stock_rows"),
            total("quantity").alias("quantity"),
            money_total("cogs").alias("cogs"),
        )
    )


def reconcile_subtotals(labelled_report: DataFrame) -> DataFrame:
    """Reconcile the subtotals in each group header of the labelled report with its detail rows."""
    is_first_row = F.col("row_no") == F.col("filled_from")
    is_within_tolerance = (
        F.abs(F.col("stated_qty") - F.col("detail_qty")) < QUANTITY_TOLERANCE
    )
    return (
        labelled_report.filter(F.col("warehouse") != GRAND_TOTAL_LABEL)
        .groupBy("filled_from", "warehouse")
        .agg(
            F.bool_or(is_first_row & F.col("code").isNull()).alias("has_header"),
            zero_if_null(F.max(F.when(is_first_row, F.col("quantity")))).alias(
                "stated_qty"
            ),
            zero_if_null(F.max(F.when(is_first_row, F.col("cogs")))).alias(
                "stated_cogs"
            ),
            F.count_if(~is_first_row).alias("detail_rows"),
            total(F.when(~is_first_row, F.col("quantity"))).alias("detail_qty"),
            money_total(F.when(~is_first_row, F.col("cogs"))).alias("detail_cogs"),
        )
        .filter("has_header")
        .drop("has_header")
        .withColumnRenamed("filled_from", "row_no")
        .withColumn(
            "agrees",
            (F.col("stated_cogs") == F.col("detail_cogs")) & is_within_tolerance,
        )
    )


def reserve_reconciliation(pending: DataFrame, central_stock: DataFrame) -> DataFrame:
    """Reconcile each SKU's pending reservation with the central stock rows it is deducted from."""
    reservations = deduplicate_by_key(pending, "sku").withColumn(
        "not_removed", F.when(~F.col("is_conflict"), zero_if_null(not_removed()))
    )
    stock_by_sku = central_stock.groupBy("sku").agg(
        F.count("*").alias("stock_rows"),
        total("quantity").alias("stock_qty"),
        F.min("code").alias("lowest_code"),
        F.max("code").alias("highest_code"),
    )
    code = F.col("code")
    reserved_qty = F.col("not_removed")
    finding = (
        F.when(F.col("is_conflict"), "conflict")
        .when(F.col("stock_rows") == 0, "no_stock")
        .when(
            (code != F.col("lowest_code")) | (code != F.col("highest_code")),
            "other_code",
        )
        .when(F.col("stock_rows") > 1, "several_rows")
        .when(reserved_qty > F.col("stock_qty"), "exceeds_stock")
        .when(reserved_qty < 0, "adds_stock")
        .otherwise("ok")
    )
    return (
        reservations.join(stock_by_sku, "sku", "left")
        .fillna(0, ["stock_rows", "stock_qty"])
        .select(
            "sku",
            "code",
            "not_removed",
            "stock_rows",
            "stock_qty",
            finding.alias("finding"),
        )
    )


def unit_cost_outliers(
    stock: DataFrame, factor: float = 2.0, min_rows: int = 3
) -> DataFrame:
    """Return stock rows whose unit cost is not within a ratio of `factor` of their code's median.

    Spark's built-in median collects a group's values in one task. To tolerate skewed codes, the
    exact median is computed by ranking rows across range partitions and averaging the middle ranks.
    """
    cost = unit_cost(F.col("cogs"), F.col("quantity")).alias("unit_cost")
    priced = stock.select("row_no", "warehouse", "code", cost).dropna(
        subset=["unit_cost"]
    )
    ranked = number_rows(priced, "rank", ["code"], ["unit_cost", "row_no"])
    row_counts = ranked.groupBy("code").agg(F.count("*").alias("priced_rows"))
    is_median_rank = (F.col("rank") * 2 - F.col("priced_rows")).between(0, 2)
    medians = (
        skew_safe_join(
            ranked,
            row_counts.filter(F.col("priced_rows") >= min_rows),
            ["code"],
            "inner",
        )
        .filter(is_median_rank)
        .groupBy("code", "priced_rows")
        .agg(F.avg("unit_cost").alias("median_cost"))
    )
    return (
        skew_safe_join(priced, medians, ["code"], "inner")
        .withColumn("cost_ratio", F.col("unit_cost") / F.col("median_cost"))
        .filter(~F.col("cost_ratio").between(1 / factor, factor))
        .select(*priced.columns, "median_cost", "cost_ratio", "priced_rows")
    )


def compute_sales_quality_metrics(
    sales: DataFrame, stock_report: DataFrame, chain: RetailChain
) -> DataFrame:
    """Count incomplete, late, duplicate and unmatched sales rows for each load date.

    Rows are pre-aggregated by date and code before the code lookup. Duplicates are a date's row
    count minus the sales first seen on that date, which avoids collecting all copies of a sale.
    Nearly every row is distinct, so the result is materialized eagerly with bounded task sizes.
    """
    loaded_sales = sales.withColumn("loaded_on", F.col("loaded_at").cast("date"))
    conditions = {
        "sale_rows": F.lit(True),
        "blank_key_rows": F.isnull("sold_at")
        | F.isnull("warehouse")
        | F.isnull("code"),
        "blank_amount_rows": F.isnull("quantity") | F.isnull("cogs"),
        "return_rows": F.col("quantity") < 0,
        "late_rows": F.datediff("loaded_on", F.col("sold_at").cast("date")) > 1,
        "outside_rows": ~is_in_chain(chain),
    }
    code_counts = loaded_sales.groupBy("loaded_on", "code").agg(
        *[F.count_if(condition).alias(name) for name, condition in conditions.items()]
    )
    known_codes = (
        stock_report.select("code", F.lit(True).alias("is_known")).dropna().distinct()
    )
    is_unknown_code = F.col("code").isNotNull() & F.col("is_known").isNull()
    daily_counts = (
        skew_safe_join(code_counts, known_codes, ["code"])
        .groupBy("loaded_on")
        .agg(
            *[F.sum(name).alias(name) for name in conditions],
            total(F.when(is_unknown_code, F.col("sale_rows"))).alias(
                "unknown_code_rows"
            ),
        )
    )
    first_seen_counts = (
        loaded_sales.groupBy(*SALE_COLUMNS)
        .agg(F.min("loaded_on").alias("loaded_on"))
        .groupBy("loaded_on")
        .agg(F.count("*").alias("new_sales"))
    )
    metrics = (
        daily_counts.join(first_seen_counts, "loaded_on", "left")
        .withColumn("repeated_rows", F.col("sale_rows") - zero_if_null("new_sales"))
        .drop("new_sales")
    )
    with sized_for(sales.sparkSession, sales.count()):
        return materialize(metrics)
