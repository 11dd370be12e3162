"""Queries that load the archived delivery and incrementally update stored tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.operators import allocation, central
from depotflow.plans import loads, merges, prepare
from depotflow.plans.replenishment import Replenishment
from depotflow.session import run_concurrently
from depotflow.sinks.tables import Store
from depotflow.sources.delivery import LINE_KEY, Delivery, extract_delivery_folder
from depotflow.sources.files import read_delivery, unpack_archive
from depotflow.sources.tables import Tables
from depotflow.streaming.backfill import assign_batches

_LOOKUP_FOLDERS = ("evaluation", "boxes", "blocked")


def prepare_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and clean the inputs, write the seven prepared tables, and count rows and keys."""
    flow = Replenishment.open(spark, data_dir)
    store = Store.scratch(spark, "prepared")
    return prepare.count_prepared_rows(prepare.prepare_inputs(flow, store))


def validate_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the delivered lines that fail validation and return them with the reason."""
    delivery = Delivery(Tables(spark, data_dir)["export_lines"], folders=())
    return loads.quarantine_rejected(Store.scratch(spark, "delivery"), delivery)


def load_sales_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered sales files into a typed table."""
    return _load_export_folder(spark, data_dir, "sales")


def load_stock_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the product rows of the delivered stock reports, with the warehouse forward-filled."""
    return _load_export_folder(spark, data_dir, "stock")


def load_history_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered month-end snapshot files into a typed table."""
    return _load_export_folder(spark, data_dir, "history")


def load_reserve_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered reserves still booked in central stock but not physically there."""
    pending = central.pending_reserves(_load_export_folder(spark, data_dir, "reserves"))
    return pending.select(
        *LINE_KEY, "sku", "code", central.not_removed().alias("not_removed")
    )


def upsert_product_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delivered ratings, box sizes and blocked codes into the product master by code."""
    flow = Replenishment.open(spark, data_dir)
    store = Store.scratch(spark, "master")
    master_table = store.table("product_master")
    master_table.replace(flow.master)
    delivery = _unpack_delivery(flow.tables, store, *_LOOKUP_FOLDERS)
    loads.quarantine_rejected(store, delivery)
    return merges.upsert_product_master(master_table, delivery)


def refresh_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return form lines changed or removed by delivered ratings, box sizes and blocked codes."""
    flow = Replenishment.open(spark, data_dir)
    store = Store.scratch(spark, "refresh")
    lines_table = store.table("form_lines")
    lines_table.replace(flow.form)
    delivery = Delivery(
        _read_archived_lines(flow.tables, *_LOOKUP_FOLDERS), _LOOKUP_FOLDERS
    )
    return merges.refresh_forms(
        lines_table, merges.build_updated_master(flow.master, delivery), flow.rules
    )


def merge_inventory_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delivered snapshots into the stock history, replacing restated positions."""
    tables = Tables(spark, data_dir)
    store = Store.scratch(spark, "snapshots")
    merges.merge_snapshots(store, tables["inventory_history"], "stored")
    delivery = Delivery(_read_archived_lines(tables, "history"), ["history"])
    loads.quarantine_rejected(store, delivery)
    return merges.merge_snapshots(store, delivery.accepted("history"), "delivered")


def merge_monthly_sales(
    spark: SparkSession, data_dir: str, first_new_load: str = "2024-12-01"
) -> DataFrame:
    """Build monthly sales from loads before `first_new_load`, then merge in the later loads."""
    flow = Replenishment.open(spark, data_dir)
    store = Store.scratch(spark, "monthly")
    table = store.table("monthly_sales")
    before_cutoff = F.col("loaded_at") < F.lit(first_new_load).cast("timestamp_ntz")
    # Write the later loads to separate files to simulate nightly incremental loads.
    _, new_loads = run_concurrently(
        spark,
        partial(
            merges.merge_monthly_sales,
            table,
            flow.sales.filter(before_cutoff),
            flow.chain,
        ),
        partial(
            store.table("new_loads").replace,
            flow.sales.filter(~before_cutoff).drop("sku"),
        ),
    )
    return merges.merge_monthly_sales(table, new_loads, flow.chain)


def standing_requests(
    spark: SparkSession, data_dir: str, batches: int = 2
) -> DataFrame:
    """Upsert the order entries in batches and return the latest entry per branch and code."""
    entries = assign_batches(
        Tables(spark, data_dir)["requests"], F.col("request_id"), batches
    )
    store = Store.scratch(spark, "requests")
    for batch_id in range(1, batches + 1):
        merges.upsert_order_entries(
            store, entries.filter(F.col("arrival") == batch_id).drop("arrival")
        )
    return merges.get_latest_entries_table(store).read()


def post_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post the pick list from central to the branches and return stock per warehouse and code."""
    flow = Replenishment.open(spark, data_dir)
    ledger = Store.scratch(spark, "ledger").table("stock_ledger")
    merges.initialize_stock_ledger(ledger, flow.stock)
    picks = allocation.pick_list(flow.ordered_cells)
    return merges.post_pick_list(ledger, picks, flow.chain, "standing orders")


def _load_export_folder(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    store = Store.scratch(spark, folder)
    return loads.load_folder(
        store, _unpack_delivery(Tables(spark, data_dir), store, folder), folder
    )


def _read_archived_lines(tables: Tables, *folders: str) -> DataFrame:
    return tables["export_lines"].filter(extract_delivery_folder().isin(*folders))


def _unpack_delivery(tables: Tables, store: Store, *folders: str) -> Delivery:
    unpack_archive(_read_archived_lines(tables, *folders), store.path("delivery"))
    return Delivery(read_delivery(store.spark, store.path("delivery")), folders)
