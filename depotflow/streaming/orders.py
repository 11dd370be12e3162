"""Streaming jobs that validate order entries against a static snapshot of the order forms."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from depotflow.functions.numbers import money_total, total, zero_if_null
from depotflow.operators import orders
from depotflow.operators.joins import laid_out_by, filter_by_batch_keys
from depotflow.rules import PRIORITIES, Rules
from depotflow.session import materialize
from depotflow.sinks.tables import Store
from depotflow.sinks.upserts import UpsertTable
from depotflow.sources.chain import RetailChain
from depotflow.streaming.repeats import deduplicate_stream
from depotflow.streaming.running import create_checkpointed_writer

_OUTPUT_COLUMNS = (
    "branch",
    "accepted_lines",
    "refused_lines",
    "accepted_qty",
    *[f"updated_{priority.lower()}" for priority in PRIORITIES],
    "projected_value",
    "min_fill",
    "max_fill",
)
# Orders are added and retracted as decimals, so totals do not depend on batch boundaries.
_EXACT = "decimal(27,12)"
_EXACT_TOTAL = "decimal(38,12)"


def verdicts_job(
    entries: DataFrame, store: Store, cells: DataFrame
) -> DataStreamWriter:
    """Append deduplicated entries to `entries` and their validation results to `verdicts`.

    Entries are read back from the table before validation. Spark disables adaptive query execution
    in stateful streams, so a frequently overwritten cell would otherwise skew a single task.
    """
    cells = _get_or_create_cells_snapshot(store, cells)
    entries_table = store.table("entries")
    verdicts_table = store.table("verdicts")

    def process_batch(new_entries: DataFrame, batch_id: int) -> None:
        entries_table.append(new_entries, batch_id)
        batch_df = entries_table.read_last_batch()
        verdicts_table.append(
            orders.classify_entries(
                batch_df, filter_by_batch_keys(cells, batch_df, orders.CELL_KEYS)
            ),
            batch_id,
        )

    return create_checkpointed_writer(
        deduplicate_stream(entries), "update", store, "verdicts"
    ).foreachBatch(process_batch)


def order_totals_job(
    entries: DataFrame, store: Store, cells: DataFrame, chain: RetailChain, rules: Rules
) -> DataStreamWriter:
    """Overwrite `order_totals` after each batch with each branch's projected stock mix and fill.

    On-hand stock is aggregated once. Each batch reads only the cells it affects, retracts their
    previous orders from the running sums and adds the new ones.
    """
    cells = _get_or_create_cells_snapshot(store, cells)
    stock_df = cells.groupBy("branch", "priority").agg(
        F.sum("on_hand_qty").alias("on_hand_qty"),
        money_total("on_hand_cogs").alias("on_hand_cogs"),
    )
    baseline_df = materialize(orders.with_empty_orders(stock_df))
    limits_df = cells.select(*orders.CELL_KEYS, "priority", "available_qty")
    latest_entries_table = UpsertTable(
        store.table("standing_entries"), orders.CELL_KEYS
    )
    sums_table = store.table("order_sums")
    totals_table = store.table("order_totals")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= latest_entries_table.last_batch:
            return
        deltas, candidates_df = [], batch_df
        if latest_entries_table.last_batch >= 0:
            previous_df = materialize(latest_entries_table.read_keys_of(batch_df))
            deltas = [sums_table.read(), _to_signed_deltas(previous_df, -1)]
            candidates_df = batch_df.union(previous_df[batch_df.columns])
        latest_df = orders.standing_entries(candidates_df)
        matched_df = latest_df.join(
            filter_by_batch_keys(limits_df, batch_df, orders.CELL_KEYS),
            list(orders.CELL_KEYS),
        )
        validated_df = materialize(
            matched_df.withColumn("is_valid", orders.is_within_limit())
        )
        if sums_table.last_batch < batch_id:
            sums_table.replace(
                _aggregate_deltas([*deltas, _to_signed_deltas(validated_df, 1)]),
                batch_id=batch_id,
            )
        totals_table.replace(
            _build_order_outlook(baseline_df, sums_table.read(), chain, rules),
            batch_id=batch_id,
        )
        # Upsert the entries last, so a retry before this commit still reads the previous entries.
        latest_entries_table.upsert(validated_df, batch_id)

    return create_checkpointed_writer(
        entries, "append", store, "order_totals"
    ).foreachBatch(process_batch)


def _to_signed_deltas(validated_df: DataFrame, sign: int) -> DataFrame:
    """Convert orders to signed deltas. Quantities that overflow a decimal are counted by value."""
    accepted_qty = F.when(F.col("is_valid"), F.col("requested_qty"))
    exact_qty = (sign * accepted_qty).try_cast(_EXACT)
    return validated_df.dropna(subset=["is_valid"]).select(
        "branch",
        "priority",
        "is_valid",
        F.when(exact_qty.isNull(), accepted_qty).alias("outsized_qty"),
        F.lit(sign).alias("lines"),
        exact_qty.alias("exact_qty"),
    )


def _aggregate_deltas(deltas: list[DataFrame]) -> DataFrame:
    return (
        reduce(DataFrame.unionByName, deltas)
        .groupBy("branch", "priority", "is_valid", "outsized_qty")
        .agg(
            F.sum("lines").alias("lines"),
            total("exact_qty").cast(_EXACT_TOTAL).alias("exact_qty"),
        )
        .filter(F.col("lines") > 0)
    )


def _build_order_outlook(
    baseline_df: DataFrame, sums_df: DataFrame, chain: RetailChain, rules: Rules
) -> DataFrame:
    ordered_qty = F.col("exact_qty").cast("double") + zero_if_null(
        F.col("outsized_qty") * F.col("lines")
    )
    orders_df = sums_df.withColumns(
        {"accepted_qty": ordered_qty, "updated_qty": ordered_qty}
    )
    combined_df = baseline_df.unionByName(orders_df, allowMissingColumns=True)
    totals_df = orders.order_totals(combined_df, chain, lines=F.col("lines"))
    return orders.order_outlook(totals_df, chain, rules).select(*_OUTPUT_COLUMNS)


def _get_or_create_cells_snapshot(store: Store, cells: DataFrame) -> DataFrame:
    """Return the cells saved on the store's first use, so validation is stable across restarts."""
    table = store.table("order_cells")
    return (
        table.read()
        if table.exists
        else table.replace(laid_out_by(cells, orders.CELL_KEYS))
    )
