"""Merge and upsert jobs for stored tables. Each is safe to retry after a failure."""

from collections.abc import Sequence
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotflow.functions.numbers import money_total, total
from depotflow.operators import form, lookups, orders, sales
from depotflow.operators.history import with_month_start
from depotflow.operators.joins import laid_out_by, filter_by_batch_keys
from depotflow.rules import Rules
from depotflow.session import materialize, run_concurrently
from depotflow.sinks.tables import Store, StoredTable
from depotflow.sinks.upserts import UpsertTable
from depotflow.sources.chain import RetailChain
from depotflow.sources.delivery import LINE_KEY, Delivery
from depotflow.sources.tables import SCHEMAS

_POSITION = ("month_start", "warehouse", "sku")


def build_updated_master(master: DataFrame, delivery: Delivery) -> DataFrame:
    """Apply a delivery to the product master, keeping the latest record per folder and code."""

    def get_latest_records(folder: str, columns: Sequence[str]) -> DataFrame:
        # Existing rows have a null file and line. Nulls sort first, so delivered rows override them.
        versions_df = master.unionByName(
            delivery.accepted(folder), allowMissingColumns=True
        )
        latest = F.max(F.struct(*LINE_KEY, *columns)).alias("last")
        return (
            versions_df.dropna(subset=["code"])
            .groupBy("code")
            .agg(latest)
            .select("code", "last.*")
        )

    blocked_df = master.filter("is_blocked").unionByName(
        delivery.accepted("blocked"), allowMissingColumns=True
    )
    return lookups.product_master(
        get_latest_records("evaluation", lookups.RATING_COLUMNS),
        get_latest_records("boxes", ["box_quant"]),
        blocked_df,
    )


def upsert_product_master(table: StoredTable, delivery: Delivery) -> DataFrame:
    """Upsert delivered ratings, box sizes and blocked codes; return the master with change_kind."""
    old_df = table.read()
    new_df = table.replace(build_updated_master(old_df, delivery))
    values = F.struct(*lookups.MASTER_VALUE_COLUMNS)
    change_kind = (
        F.when(F.col("before").isNull(), "inserted")
        .when(F.col("before") == values, "unchanged")
        .otherwise("updated")
    )
    joined_df = new_df.join(
        old_df.select("code", values.alias("before")), "code", "left"
    )
    return joined_df.select(*new_df.columns, change_kind.alias("change_kind"))


def refresh_forms(table: StoredTable, master: DataFrame, rules: Rules) -> DataFrame:
    """Recompute stored `Replenishment.form` rows from a new product master and return the diff."""
    old_df = table.read()
    new_df = table.replace(
        form.number_form_lines(form.recompute_form_lines(old_df, master, rules))
    )
    return form.diff_forms(old_df, new_df)


def merge_snapshots(store: Store, snapshots: DataFrame, source: str) -> DataFrame:
    """Upsert snapshot rows into the `snapshots` table by month, warehouse and SKU.

    Rows with a null key column are quarantined under `source`. Returns the table with each row's
    change_kind for this merge.
    """
    dated_df = with_month_start(snapshots)
    null_key_df = dated_df.filter(" OR ".join(f"{name} IS NULL" for name in _POSITION))
    valid_df = dated_df.dropna(subset=_POSITION)
    totals_df = valid_df.groupBy(*_POSITION).agg(money_total("cogs").alias("cogs"))
    table = store.table("snapshots")
    quarantine = store.quarantine("snapshots")
    merge_exprs = [F.max_by("cogs", "last_merge").alias("cogs")]
    run_concurrently(
        store.spark,
        lambda: quarantine.put(
            source, null_key_df.select(*SCHEMAS["inventory_history"])
        ),
        lambda: _merge_by_month(table, materialize(totals_df), _POSITION, merge_exprs),
    )
    return _read_with_change_kind(table, "restated")


def merge_monthly_sales(
    table: StoredTable, journal: DataFrame, chain: RetailChain
) -> DataFrame:
    """Add journal rows loaded after the `merged_until` watermark to the monthly totals.

    `journal` is read once and only needs to contain the new loads, each of which must be complete.
    Returns the table with each row's change_kind for this merge.
    """
    loaded_at = F.col("loaded_at")
    if watermark := table.progress.get("merged_until"):
        journal = journal.filter(loaded_at > F.lit(watermark).cast("timestamp_ntz"))
    keys = ["branch", "month_start", "code"]
    agg_exprs = [*sales.sales_totals(), F.max(loaded_at).alias("loaded_at")]
    monthly_df = materialize(
        sales.filter_branch_sales(journal, chain).groupBy(*keys).agg(*agg_exprs)
    )
    watermark = monthly_df.agg(F.max(loaded_at).cast("string")).first()[0] or watermark
    merge_exprs = [
        F.sum("sale_rows").alias("sale_rows"),
        F.sum("quantity").alias("quantity"),
        money_total("cogs").alias("cogs"),
    ]
    _merge_by_month(
        table, monthly_df.drop("loaded_at"), keys, merge_exprs, merged_until=watermark
    )
    return _read_with_change_kind(table, "updated")


def get_latest_entries_table(store: Store) -> UpsertTable:
    """Return the latest-entries table maintained by `upsert_order_entries`."""
    return UpsertTable(store.table("standing_requests"), orders.CELL_KEYS)


def upsert_order_entries(store: Store, entries: DataFrame) -> DataFrame:
    """Upsert a batch of order entries into the latest-entries table and return that table.

    New entries are first appended to a write-ahead log, which deduplicates entries across batches
    and lets the next call recover from a partial failure. Lookups in both tables fetch only the
    rows that match the batch's keys.
    """
    entry_log = store.table("entry_log")
    dedup_keys = ["request_id"]
    _apply_logged_entries(store, entry_log)
    new_entries_df = entries.distinct()
    if entry_log.exists:
        existing_keys_df = filter_by_batch_keys(
            entry_log.read().select(*dedup_keys), entries, dedup_keys
        )
        new_entries_df = new_entries_df.join(existing_keys_df, dedup_keys, "left_anti")
    entry_log.append(
        new_entries_df.sortWithinPartitions(*dedup_keys),
        merge=partial(laid_out_by, keys=dedup_keys),
    )
    _apply_logged_entries(store, entry_log)
    return get_latest_entries_table(store).read()


def _apply_logged_entries(store: Store, entry_log: StoredTable) -> None:
    """Apply any pending log batch to the latest-entries table. At most one is ever pending."""
    latest_table = get_latest_entries_table(store)
    batch_id = entry_log.last_batch
    if latest_table.last_batch == batch_id:
        return
    batch_df = entry_log.read_last_batch()
    store.quarantine("entries").append(
        batch_df.filter(~orders.has_cell_keys()), batch_id
    )
    entries_df = batch_df.filter(orders.has_cell_keys()).withColumn("entries", F.lit(1))
    if latest_table.last_batch >= 0:
        entries_df = entries_df.unionByName(latest_table.read_keys_of(batch_df))
    latest_table.upsert(orders.deduplicate_entries(entries_df), batch_id)


def initialize_stock_ledger(table: StoredTable, stock: DataFrame) -> None:
    """Initialize the ledger with opening balances from cleaned stock rows and no postings."""
    opening_df = stock.groupBy("warehouse", "code").agg(
        total("quantity").alias("opening_qty"),
        F.lit(0.0).alias("moved_qty"),
        total("quantity").alias("closing_qty"),
        F.lit(False).alias("is_new"),
    )
    table.replace(opening_df, posted=[])


def post_pick_list(
    table: StoredTable, picks: DataFrame, chain: RetailChain, name: str
) -> DataFrame:
    """Transfer shipped units from central to each branch's first warehouse and return the ledger.

    Idempotent: a pick list whose `name` has already been posted is skipped.
    """
    if name in table.progress["posted"]:
        return table.read()
    first_warehouse = F.min_by("warehouse", "list_position")
    destinations_df = chain.warehouses.groupBy("branch").agg(
        first_warehouse.alias("door")
    )
    shipped_qty = F.col("shipped_qty")
    movements = F.array(
        F.struct(
            F.lit(chain.central).alias("warehouse"), (-shipped_qty).alias("moved_qty")
        ),
        F.struct(F.col("door").alias("warehouse"), shipped_qty.alias("moved_qty")),
    )
    postings_df = (
        picks.filter(shipped_qty > 0)
        .join(F.broadcast(destinations_df), "branch")
        .select("code", F.inline(movements), F.lit(True).alias("is_new"))
    )
    ledger_df = (
        table.read()
        .unionByName(postings_df, allowMissingColumns=True)
        .groupBy("warehouse", "code")
        .agg(
            total("opening_qty").alias("opening_qty"),
            total("moved_qty").alias("moved_qty"),
            (total("opening_qty") + total("moved_qty")).alias("closing_qty"),
            F.bool_and("is_new").alias("is_new"),
        )
    )
    return table.replace(ledger_df, posted=[*table.progress["posted"], name])


def _merge_by_month(
    table: StoredTable,
    updates_df: DataFrame,
    keys: Sequence[str],
    merge_exprs: Sequence[Column],
    **progress: Any,
) -> None:
    """Merge rows that are unique by `keys`, reading and rewriting only affected month partitions.

    `updates_df` is read twice, so materialize it first. Each row records the first and last merge
    that included its key.
    """
    merge_no = table.progress.get("merges", 0) + 1
    merged_df = updates_df.withColumns(
        {"first_merge": F.lit(merge_no), "last_merge": F.lit(merge_no)}
    )
    if table.exists:
        months = (
            merged_df.select(F.col("month_start").cast("string")).distinct().collect()
        )
        audit_exprs = F.min("first_merge").alias("first_merge"), F.max(
            "last_merge"
        ).alias("last_merge")
        existing_df = table.read(row["month_start"] for row in months)
        merged_df = (
            existing_df.unionByName(merged_df)
            .groupBy(*keys)
            .agg(*merge_exprs, *audit_exprs)
        )
    table.put_partitioned(F.col("month_start"), merged_df, merges=merge_no, **progress)


def _read_with_change_kind(table: StoredTable, matched_kind: str) -> DataFrame:
    latest_merge_no = table.progress["merges"]
    change_kind = (
        F.when(F.col("first_merge") == latest_merge_no, "inserted")
        .when(F.col("last_merge") == latest_merge_no, matched_kind)
        .otherwise("kept")
    )
    return (
        table.read()
        .withColumn("change_kind", change_kind)
        .drop("first_merge", "last_merge")
    )
