"""Queries that backfill a streaming job from a stored table and return its output table.

Stored rows are replayed in several batches, and the job restarts from its checkpoint for each one.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from depotflow.operators.sales import SALE_COLUMNS
from depotflow.plans.replenishment import Replenishment
from depotflow.sinks.tables import Store
from depotflow.sources.delivery import extract_delivery_folder
from depotflow.sources.tables import Tables
from depotflow.streaming import files, orders, sales
from depotflow.streaming.backfill import (
    backfill_entries,
    backfill_files,
    backfill_journal,
)

_SOLD = ("sold_at", "warehouse", "code", "quantity", "cogs")


def stream_sales_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each sales file exactly once and return a load summary per file."""
    tables = Tables(spark, data_dir)
    store = Store.scratch(spark, "stream")
    lines_df = tables["export_lines"].filter(extract_delivery_folder() == "sales")
    backfill_files(lines_df, store, files.sales_files_job)
    return store.table("sales_receipts").read()


def stream_distinct_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate sales, which the point-of-sale terminals sometimes resend."""
    tables = Tables(spark, data_dir)
    store = Store.scratch(spark, "stream")
    backfill_journal(
        tables["sales_journal"], store, sales.distinct_sales_job, SALE_COLUMNS
    )
    return store.table("distinct_sales").read()


def stream_branch_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute average monthly demand per branch and product code."""
    plan = Replenishment.open(spark, data_dir)
    store = Store.scratch(spark, "stream")
    backfill_journal(
        plan.sales, store, partial(sales.branch_demand_job, chain=plan.chain), _SOLD
    )
    return sales.demand_table(store).read()


def stream_warehouse_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute each warehouse's share of sales."""
    plan = Replenishment.open(spark, data_dir)
    store = Store.scratch(spark, "stream")
    job = partial(sales.warehouse_shares_job, rules=plan.rules)
    backfill_journal(plan.sales, store, job, ["warehouse", "quantity", "cogs"])
    return store.table("warehouse_shares").read()


def stream_trailing_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate branch sales per product code over four-week windows that slide weekly."""
    plan = Replenishment.open(spark, data_dir)
    store = Store.scratch(spark, "stream")
    backfill_journal(
        plan.sales, store, partial(sales.trailing_sales_job, chain=plan.chain), _SOLD
    )
    return sales.trailing_sales_table(store).read()


def stream_reorder_triggers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a reorder signal when a load takes a branch's sales of a code to another full box."""
    plan = Replenishment.open(spark, data_dir)
    store = Store.scratch(spark, "stream")
    job = partial(sales.reorder_signals_job, chain=plan.chain, box_sizes=plan.box_sizes)
    columns = ["warehouse", "code", "quantity", "loaded_at"]
    backfill_journal(plan.sales, store, job, columns, whole_loads=True)
    return store.table("reorder_signals").read()


def stream_request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each order entry as it arrives."""
    plan = Replenishment.open(spark, data_dir)
    store = Store.scratch(spark, "stream")
    backfill_entries(
        plan.tables["requests"], store, partial(orders.verdicts_job, cells=plan.cells)
    )
    return store.table("verdicts").read()


def stream_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each branch's priority mix, projected value and min/max fill as its orders arrive."""
    plan = Replenishment.open(spark, data_dir)
    store = Store.scratch(spark, "stream")
    job = partial(
        orders.order_totals_job, cells=plan.cells, chain=plan.chain, rules=plan.rules
    )
    backfill_entries(plan.tables["requests"], store, job)
    return store.table("order_totals").read()
