"""Derive each branch's assortment and stock positions from the grouped closing stock report."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotflow.functions.numbers import money_total, safe_divide, total
from depotflow.operators.branches import (
    assign_branch,
    branch_names_array,
    fill_missing_branches,
)
from depotflow.operators.sequences import forward_fill
from depotflow.sources.chain import RetailChain

# One code can have several barcodes or names; each variant is treated as a separate product.
VARIANT_COLUMNS = ("sku", "product_name", "category", "product_type")
PRODUCT_COLUMNS = ("code", *VARIANT_COLUMNS)


def forward_fill_warehouse(report: DataFrame) -> DataFrame:
    """Forward-fill the warehouse column, recording the source row's row_no in `filled_from`."""
    return forward_fill(report, "warehouse", "row_no")


def drop_blank_codes(df: DataFrame) -> DataFrame:
    """Drop rows with a null code: headers, subtotals and empty rows.

    These rows may hold the warehouse label, so forward-fill the report first.
    """
    return df.filter(F.col("code").isNotNull())


def filter_warehouses(stock: DataFrame, chain: RetailChain) -> DataFrame:
    """Keep rows for the central warehouse and the branch warehouses."""
    return stock.filter(is_in_chain(chain))


def filter_categories(stock: DataFrame, chain: RetailChain) -> DataFrame:
    """Keep the categories that the chain orders. Names match exactly, trailing spaces included."""
    return stock.filter(F.col("category").isin(chain.categories))


def is_in_chain(chain: RetailChain) -> Column:
    """Return a predicate matching the central warehouse and the branch warehouses."""
    return F.col("warehouse").isin(chain.central, *chain.warehouse_labels)


def has_name_and_type() -> Column:
    """Return a predicate matching rows with the product name and type required for a form line."""
    return F.col("product_name").isNotNull() & F.col("product_type").isNotNull()


def clean_stock(report: DataFrame, chain: RetailChain) -> DataFrame:
    """Forward-fill the warehouse and keep product rows in the chain's warehouses and categories."""
    return filter_orderable_rows(
        forward_fill_warehouse(report).drop("filled_from"), chain
    )


def filter_orderable_rows(filled_df: DataFrame, chain: RetailChain) -> DataFrame:
    """Filter a forward-filled report to product rows in the chain's warehouses and categories."""
    return filter_categories(
        filter_warehouses(drop_blank_codes(filled_df), chain), chain
    )


def filter_central_stock(stock: DataFrame, chain: RetailChain) -> DataFrame:
    """Keep rows for the central warehouse."""
    return stock.filter(F.col("warehouse") == chain.central)


def get_first_row_per_code(stock: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate by code, keeping row_no and `columns` from the row with the lowest row_no."""
    first_row = F.min(F.struct("row_no", *columns)).alias("first")
    return stock.groupBy("code").agg(first_row).select("code", "first.*")


def build_branch_assortment(stock: DataFrame, chain: RetailChain) -> DataFrame:
    """Union each branch's stock with a zero-stock row for every product it can order from central.

    The first central warehouse row for each code is copied to every branch that does not list the
    code earlier in the report. Eligible branches are computed once per code, so the rows are
    exploded only after the last shuffle.
    """
    branch_stock_df = assign_branch(stock, chain)
    listings_df = (
        branch_stock_df.groupBy("code", "branch")
        .agg(F.min("row_no").alias("row_no"))
        .groupBy("code")
        .agg(F.collect_list(F.struct("branch", "row_no")).alias("listings"))
    )
    listed_branches = F.filter(
        "listings", lambda listing: listing["row_no"] < F.col("row_no")
    )["branch"]
    eligible_branches = F.array_except(
        branch_names_array(chain), F.coalesce(listed_branches, F.array())
    )
    central_products_df = (
        get_first_row_per_code(
            filter_central_stock(stock, chain), ["warehouse", *VARIANT_COLUMNS]
        )
        .join(listings_df, "code", "left")
        .withColumn("branch", F.explode(eligible_branches))
        .withColumns({"quantity": F.lit(0.0), "cogs": F.lit(0)})
        .drop("listings")
    )
    return branch_stock_df.unionByName(
        central_products_df, allowMissingColumns=True
    ).select(
        "branch",
        "warehouse",
        "list_position",
        "row_no",
        *PRODUCT_COLUMNS,
        "quantity",
        "cogs",
    )


def aggregate_branch_stock(
    assortment: DataFrame, keys: Sequence[str] = PRODUCT_COLUMNS
) -> DataFrame:
    """Sum shop and back-room stock by branch and `keys`, which default to the product columns."""
    return (
        assortment.filter(has_name_and_type())
        .groupBy("branch", *keys)
        .agg(
            total("quantity").alias("on_hand_qty"),
            money_total("cogs").alias("on_hand_cogs"),
        )
    )


def stock_totals(stock: DataFrame, *keys: str) -> DataFrame:
    """Sum quantity and COGS by `keys` into stock_qty and stock_cogs."""
    return stock.groupBy(*keys).agg(
        total("quantity").alias("stock_qty"), money_total("cogs").alias("stock_cogs")
    )


def build_stock_matrix(assortment: DataFrame) -> DataFrame:
    """Pivot stock per branch and product into first, second and other warehouse columns."""
    position = F.col("list_position")
    conditions = {
        "first": position == 0,
        "second": position == 1,
        "other": ~position.isin(0, 1),
    }
    agg_exprs = [
        agg_func(F.when(condition, F.col(measure))).alias(f"{prefix}_{suffix}")
        for agg_func, measure, suffix in (
            (total, "quantity", "qty"),
            (money_total, "cogs", "cogs"),
        )
        for prefix, condition in conditions.items()
    ]
    return (
        assortment.filter(has_name_and_type())
        .groupBy("branch", *PRODUCT_COLUMNS)
        .agg(*agg_exprs)
    )


def pivot_stock(stock: DataFrame, warehouses: Sequence[str], measure: str) -> DataFrame:
    """Sum `measure` per product, with a total and one column per warehouse (0 if missing)."""
    agg_exprs = [
        total(F.when(F.col("warehouse") == warehouse, F.col(measure))).alias(warehouse)
        for warehouse in warehouses
    ]
    return (
        stock.filter(has_name_and_type())
        .groupBy(*PRODUCT_COLUMNS)
        .agg(total(measure).alias("total"), *agg_exprs)
    )


def count_stocked_warehouses(assortment: DataFrame) -> DataFrame:
    """Count the distinct warehouses in each branch's assortment, including the central one."""
    return assortment.groupBy("branch").agg(
        F.count_distinct("warehouse").alias("stocked_warehouses")
    )


def assortment_coverage(assortment: DataFrame, chain: RetailChain) -> DataFrame:
    """Compute each branch's assortment size and the share of its codes that are in stock."""
    product_counts_df = (
        aggregate_branch_stock(assortment)
        .groupBy("branch", "code")
        .agg(F.count("*").alias("variants"), F.sum("on_hand_qty").alias("on_hand_qty"))
        .groupBy("branch")
        .agg(
            F.sum("variants").alias("products"),
            F.count("*").alias("codes"),
            F.count_if(F.col("on_hand_qty") > 0).alias("codes_in_stock"),
            F.count_if(F.col("variants") > 1).alias("codes_with_variants"),
        )
    )
    counts_df = count_stocked_warehouses(assortment).join(
        product_counts_df, "branch", "left"
    )
    return (
        fill_missing_branches(counts_df, chain)
        .fillna(0)
        .withColumn("coverage", safe_divide(F.col("codes_in_stock"), F.col("codes")))
    )
