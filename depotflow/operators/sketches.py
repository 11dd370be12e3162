"""Estimates from mergeable sketches. Each reads its input once and shuffles only the sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotflow.functions.numbers import safe_divide
from depotflow.operators.branches import assign_branch, branch_names_array
from depotflow.operators.stock import get_first_row_per_code
from depotflow.sources.chain import RetailChain

# 2**14 buckets give distinct counts a standard error of about 0.8%.
_DISTINCT_SKETCH_BITS = 14
# Limits the quantile rank error to 1/10,000 of the row count.
_QUANTILE_ACCURACY = 10_000
# Tracking this many codes keeps frequency errors under 0.03% of the row count.
_MAX_TRACKED_CODES = 10_000


def approx_distinct_products(sales: DataFrame) -> DataFrame:
    """Estimate distinct codes sold per branch-month, branch, month and overall (HyperLogLog)."""
    grains = F.lit(["branch_month", "branch", "month", "chain"])
    return (
        sales.filter(F.col("quantity") > 0)
        .groupBy("branch", "month_start")
        .agg(
            F.count("*").alias("sale_rows"),
            F.hll_sketch_agg(F.xxhash64("code"), _DISTINCT_SKETCH_BITS).alias("codes"),
        )
        .cube("branch", "month_start")
        .agg(
            grains[F.grouping_id().cast("int")].alias("grain"),
            F.sum("sale_rows").alias("sale_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("codes")).alias("products_estimate"),
        )
        .select("grain", "branch", "month_start", "sale_rows", "products_estimate")
    )


def sale_size_quantiles(
    sales: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of sales line quantity and COGS per warehouse."""
    valid_df = sales.filter("warehouse IS NOT NULL AND quantity > 0 AND cogs > 0")
    estimates_df = valid_df.groupBy("warehouse").agg(
        F.count("*").alias("sale_rows"),
        _approx_percentiles("quantity", percentiles).alias("quantities"),
        _approx_percentiles("cogs", percentiles).alias("values"),
    )
    return _explode_percentiles(estimates_df, percentiles).select(
        "warehouse",
        "percentile_no",
        "sale_rows",
        F.get("quantities", "index").alias("quantity_estimate"),
        F.get("values", "index").alias("cogs_estimate"),
    )


def metric_quantiles(
    ratings: DataFrame, stock: DataFrame, percentiles: Sequence[int] = (25, 50, 75)
) -> DataFrame:
    """Estimate percentiles of dsi, doh and margin per category, ignoring non-finite values."""
    estimates_df = (
        ratings.join(get_first_row_per_code(stock, ["category"]), "code")
        .unpivot("category", ["dsi", "doh", "margin"], "metric", "value")
        .filter(F.abs("value") < float("inf"))
        .groupBy("category", "metric")
        .agg(
            F.count("*").alias("products"),
            _approx_percentiles("value", percentiles).alias("values"),
        )
    )
    return _explode_percentiles(estimates_df, percentiles).select(
        "category",
        "metric",
        "percentile_no",
        "products",
        F.get("values", "index").alias("estimate"),
    )


def find_frequent_products(
    sales: DataFrame, chain: RetailChain, min_share: float = 0.005
) -> DataFrame:
    """Find codes on at least `min_share` of a branch's sales lines (frequent-items sketch).

    The threshold is set 10% below `min_share`. This margin exceeds the sketch's error bound, so
    there are no false negatives.
    """
    threshold = 0.9 * min_share
    max_tracked = max(_MAX_TRACKED_CODES, round(50 / min_share))
    top_k = F.call_function(
        "approx_top_k", F.col("code"), F.lit(int(2 / threshold)), F.lit(max_tracked)
    )
    return (
        assign_branch(sales.filter(F.col("code").isNotNull()), chain)
        .groupBy("branch")
        .agg(F.count("*").alias("branch_rows"), top_k.alias("leaders"))
        .select(
            "branch", "branch_rows", F.inline("leaders").alias("code", "rows_estimate")
        )
        .filter(F.col("rows_estimate") >= threshold * F.col("branch_rows"))
        .select("branch", "code", "branch_rows", "rows_estimate")
    )


def estimate_branch_overlap(sales: DataFrame, chain: RetailChain) -> DataFrame:
    """Estimate the Jaccard similarity of codes sold for each pair of branches (theta sketches).

    Compares one sketch per branch, which avoids a product-level self-join.
    """
    valid_df = sales.filter(F.col("code").isNotNull() & (F.col("quantity") > 0))
    sketches_df = (
        assign_branch(valid_df, chain)
        .groupBy("branch")
        .agg(F.theta_sketch_agg(F.xxhash64("code"), _DISTINCT_SKETCH_BITS))
    )
    paired_branches = F.filter(
        branch_names_array(chain), lambda branch: branch > F.col("branch_a")
    )
    union_size = F.theta_sketch_estimate(F.theta_union("a", "b", _DISTINCT_SKETCH_BITS))
    intersection_size = F.theta_sketch_estimate(F.theta_intersection("a", "b"))
    return (
        sketches_df.toDF("branch_a", "a")
        .withColumn("branch_b", F.explode(paired_branches))
        .join(sketches_df.toDF("branch_b", "b"), "branch_b")
        .select(
            "branch_a",
            "branch_b",
            union_size.alias("union_estimate"),
            F.least(safe_divide(intersection_size, union_size), F.lit(1.0)).alias(
                "overlap_estimate"
            ),
        )
    )


def _approx_percentiles(column: str, percentiles: Sequence[int]) -> Column:
    return F.percentile_approx(
        column, [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )


def _explode_percentiles(
    estimates_df: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    percentile_cols = F.posexplode(F.lit(list(percentiles))).alias(
        "index", "percentile_no"
    )
    return estimates_df.select("*", percentile_cols)
