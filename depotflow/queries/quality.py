"""Data quality checks on the input tables."""

from pyspark.sql import DataFrame, SparkSession

from depotflow.operators import identity, lookups, quality
from depotflow.operators.stock import forward_fill_warehouse
from depotflow.plans.prepare import quarantine_lookups
from depotflow.plans.replenishment import Replenishment
from depotflow.sinks.tables import Store
from depotflow.sources.tables import Tables


def validate_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate and conflicting keys in the ratings, box size and reserve lookups.

    Also writes the lookup quarantine to a scratch store.
    """
    flow = Replenishment.open(spark, data_dir)
    quarantine_lookups(flow, Store.scratch(spark, "lookups"))
    return lookups.find_duplicate_keys(flow.keyed_lookups)


def dropped_stock_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stock report rows by the filter that excludes them from the forms, if any."""
    flow = Replenishment.open(spark, data_dir)
    filled_stock = forward_fill_warehouse(flow.tables["closing_stock"])
    return quality.count_stock_filter_outcomes(
        filled_stock, flow.tables["blocked_codes"], flow.chain
    )


def report_subtotal_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stock report subtotals with their detail rows to detect truncation or edits."""
    return quality.reconcile_subtotals(
        forward_fill_warehouse(Tables(spark, data_dir)["closing_stock"])
    )


def reserve_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile pending reserves with central stock.

    Flags unmatched barcodes, code mismatches, duplicates and reserves that exceed stock.
    """
    flow = Replenishment.open(spark, data_dir)
    return quality.reserve_reconciliation(flow.pending_reserves, flow.booked_central)


def unit_cost_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stock rows whose unit cost is over twice or under half the median for their code."""
    return quality.unit_cost_outliers(Replenishment.open(spark, data_dir).stock)


def sales_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, returns, late-arriving rows, duplicates and unknown keys per sales load date."""
    flow = Replenishment.open(spark, data_dir)
    return quality.compute_sales_quality_metrics(
        flow.sales, flow.tables["closing_stock"], flow.chain
    )


def product_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of product codes that shared barcodes link, in sales or in stock."""
    tables = Tables(spark, data_dir)
    sales_pairs = tables["sales_journal"].select("code", "sku")
    stock_pairs = tables["closing_stock"].select("code", "sku")
    return identity.resolve_product_identities(sales_pairs.unionByName(stock_pairs))


def barcode_handovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect when a barcode starts selling under another code, flagging overlap with the old one."""
    return identity.barcode_handovers(Tables(spark, data_dir)["sales_journal"])
