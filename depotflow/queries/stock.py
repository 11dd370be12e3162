"""Stock queries: the cleaned report, branch positions, central stock, cover and history."""

from pyspark.sql import DataFrame, SparkSession

from depotflow.operators import central, cover, history, lookups, stock
from depotflow.operators.branches import assign_branch
from depotflow.plans.prepare import write_central_audit
from depotflow.plans.replenishment import Replenishment
from depotflow.sinks.tables import Store


def clean_closing_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stock report's product rows, filtered to the chain's warehouses and categories."""
    return Replenishment.open(spark, data_dir).stock


def branch_assortment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source stock report rows for each branch's form, for tracing line lineage."""
    return Replenishment.open(spark, data_dir).assortment


def branch_stock_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stock per branch and product, including products stocked only centrally."""
    return Replenishment.open(spark, data_dir).positions


def branch_stock_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stock per branch and product, with the branch's warehouses pivoted into columns."""
    return stock.build_stock_matrix(Replenishment.open(spark, data_dir).assortment)


def pivot_stock_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each product's stock quantity into one column per branch warehouse in the chain."""
    return _pivot_branch_stock(Replenishment.open(spark, data_dir), "quantity")


def pivot_stock_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each product's stock value into one column per branch warehouse in the chain."""
    return _pivot_branch_stock(Replenishment.open(spark, data_dir), "cogs")


def assortment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each branch's assortment size and how much of it is in stock."""
    flow = Replenishment.open(spark, data_dir)
    return stock.assortment_coverage(flow.assortment, flow.chain)


def pending_reserves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reserves that are still booked in central stock but not physically on hand."""
    pending = Replenishment.open(spark, data_dir).pending_reserves
    return pending.select("sku", "code", central.not_removed().alias("not_removed"))


def central_stock_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return an audit table of central stock adjusted for pending reserves."""
    return write_central_audit(
        Replenishment.open(spark, data_dir), Store.scratch(spark, "audit")
    )


def stock_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return months of stock cover and the shortfall or surplus per branch and code."""
    return Replenishment.open(spark, data_dir).cover


def sold_out_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recently sold codes that are out of stock at a branch, whether or not on its form."""
    flow = Replenishment.open(spark, data_dir)
    sold_out = cover.sold_out_products(flow.monthly_sales, flow.assortment, flow.supply)
    return lookups.exclude_blocked(sold_out, flow.tables["blocked_codes"])


def dead_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stock with no sales at its branch for over 180 days, and report where it still sells."""
    flow = Replenishment.open(spark, data_dir)
    return cover.dead_stock(flow.stock, flow.sales, flow.chain)


def inventory_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak and latest month-end stock value for each branch."""
    return Replenishment.open(spark, data_dir).peaks


def inventory_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute inventory turnover and days of stock per branch and month."""
    flow = Replenishment.open(spark, data_dir)
    return history.inventory_turnover(flow.history, flow.sold, flow.chain)


def stock_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive in-stock months per warehouse and barcode, and the gaps between."""
    return history.stock_spells(Replenishment.open(spark, data_dir).history)


def implied_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer receipts or losses per branch, barcode and month from stock history and sales."""
    flow = Replenishment.open(spark, data_dir)
    return history.implied_receipts(flow.history, flow.sales, flow.chain)


def _pivot_branch_stock(flow: Replenishment, measure: str) -> DataFrame:
    branch_stock = assign_branch(flow.stock, flow.chain)
    return stock.pivot_stock(branch_stock, flow.chain.warehouse_labels, measure)
