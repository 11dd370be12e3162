"""Streaming jobs over point-of-sale line items."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from depotflow.functions.months import weekly_window_starts
from depotflow.functions.numbers import total, zero_if_null
from depotflow.functions.quantities import full_boxes
from depotflow.operators import sales
from depotflow.operators.branches import assign_branch
from depotflow.operators.joins import filter_by_batch_keys
from depotflow.operators.lookups import attach_box_size
from depotflow.rules import Rules
from depotflow.session import materialize
from depotflow.sinks.tables import Store
from depotflow.sinks.upserts import UpsertTable
from depotflow.sources.chain import RetailChain
from depotflow.streaming.repeats import deduplicate_stream
from depotflow.streaming.running import create_checkpointed_writer

WINDOW_WEEKS = 4
_SERIES_KEYS = ["branch", "code"]


def distinct_sales_job(journal: DataFrame, store: Store) -> DataStreamWriter:
    """Append deduplicated sales to `distinct_sales`, no matter how late the duplicates arrive."""
    deduplicated_df = deduplicate_stream(journal.select(*sales.SALE_COLUMNS))
    writer = create_checkpointed_writer(
        deduplicated_df, "update", store, "distinct_sales"
    )
    return writer.foreachBatch(store.table("distinct_sales").append)


def demand_table(store: Store) -> UpsertTable:
    """Return the table maintained by `branch_demand_job`."""
    return UpsertTable(store.table("branch_demand"), _SERIES_KEYS)


def branch_demand_job(
    journal: DataFrame, store: Store, chain: RetailChain
) -> DataStreamWriter:
    """Maintain average monthly demand. State per key is two sums and the set of active months."""
    totals_df = (
        sales.filter_branch_sales(journal, chain)
        .groupBy(*_SERIES_KEYS)
        .agg(
            F.size(F.collect_set("month_start")).cast("bigint").alias("active_months"),
            *sales.sales_totals(),
        )
    )
    writer = create_checkpointed_writer(
        sales.monthly_averages(totals_df), "update", store, "branch_demand"
    )
    return writer.foreachBatch(demand_table(store).upsert)


def warehouse_shares_job(
    journal: DataFrame, store: Store, rules: Rules
) -> DataStreamWriter:
    """Overwrite `warehouse_shares` after each batch, so all shares use the same total."""
    table = store.table("warehouse_shares")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.replace(sales.warehouse_share(batch_df, rules), batch_id=batch_id)

    totals_df = sales.warehouse_sales(journal, rules.central)
    return create_checkpointed_writer(
        totals_df, "complete", store, "warehouse_shares"
    ).foreachBatch(process_batch)


def trailing_sales_table(store: Store) -> UpsertTable:
    """Return the table maintained by `trailing_sales_job`."""
    return UpsertTable(store.table("trailing_sales"), ["window_start", "code"])


def trailing_sales_job(
    journal: DataFrame, store: Store, chain: RetailChain
) -> DataStreamWriter:
    """Maintain sales per code in four-week windows sliding each Monday, including late data."""
    window_start = F.explode(weekly_window_starts(F.col("sold_at"), WINDOW_WEEKS))
    totals_df = (
        sales.filter_branch_sales(journal, chain)
        .withColumn("window_start", window_start)
        .groupBy("window_start", "code")
        .agg(*sales.sales_totals())
    )
    writer = create_checkpointed_writer(totals_df, "update", store, "trailing_sales")
    return writer.foreachBatch(trailing_sales_table(store).upsert)


def reorder_signals_job(
    journal: DataFrame, store: Store, chain: RetailChain, box_sizes: DataFrame
) -> DataStreamWriter:
    """Append a row to `reorder_signals` whenever a branch has sold another full box.

    Loads must arrive complete and in order, so use a stream without a batch size limit for
    multi-file loads. Running totals are stored in a table rather than in per-key state, which would
    have to process a hot key's rows one by one. Each batch reads only the totals for its own keys.
    """
    signals_table = store.table("reorder_signals")
    totals_table = UpsertTable(store.table("reorder_tallies"), _SERIES_KEYS)
    valid_box_sizes = materialize(box_sizes.filter(F.col("box_quant") > 0))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= totals_table.last_batch:
            return
        loads_df = batch_df.groupBy(*_SERIES_KEYS, "loaded_at").agg(
            total("quantity").alias("quantity")
        )
        loads_df = materialize(loads_df)
        previous_df = (
            totals_table.read_keys_of(loads_df)
            if totals_table.last_batch >= 0
            else None
        )
        running_totals_df = materialize(
            _compute_running_totals(
                loads_df,
                filter_by_batch_keys(valid_box_sizes, loads_df, ["code"]),
                previous_df,
            )
        )
        # Upsert the totals last: once they record this batch, its signals are known to be written.
        signals_table.append(
            running_totals_df.filter("new_boxes > 0").drop("signalled"), batch_id
        )
        updated_totals_df = running_totals_df.groupBy(*_SERIES_KEYS).agg(
            F.max_by("sold_qty", "loaded_at").alias("sold_before"),
            F.max("signalled").alias("signalled_before"),
        )
        totals_table.upsert(updated_totals_df, batch_id)

    branch_sales_df = assign_branch(journal.filter(F.col("code").isNotNull()), chain)
    line_items_df = branch_sales_df.select(*_SERIES_KEYS, "loaded_at", "quantity")
    return create_checkpointed_writer(
        line_items_df, "append", store, "reorder_signals"
    ).foreachBatch(process_batch)


def _compute_running_totals(
    loads_df: DataFrame, box_sizes: DataFrame, previous_df: DataFrame | None
) -> DataFrame:
    """Per load, compute cumulative units and boxes, boxes over the prior peak, and the new peak."""
    loads_df = attach_box_size(loads_df, box_sizes).filter(
        F.col("box_quant").isNotNull()
    )
    if previous_df is None:
        loads_df = loads_df.withColumns(
            {"sold_before": F.lit(0.0), "signalled_before": F.lit(0)}
        )
    else:
        loads_df = loads_df.join(previous_df, _SERIES_KEYS, "left")
    window = Window.partitionBy(*_SERIES_KEYS).orderBy("loaded_at")
    prior_max_in_batch = F.max("boxes_sold").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    high_water_mark = F.greatest(zero_if_null("signalled_before"), prior_max_in_batch)
    return (
        loads_df.withColumn(
            "sold_qty", zero_if_null("sold_before") + F.sum("quantity").over(window)
        )
        .withColumn("boxes_sold", full_boxes(F.col("sold_qty"), F.col("box_quant")))
        .select(
            *_SERIES_KEYS,
            "loaded_at",
            "sold_qty",
            "boxes_sold",
            (F.col("boxes_sold") - high_water_mark).alias("new_boxes"),
            F.greatest("boxes_sold", high_water_mark).alias("signalled"),
        )
    )
