"""Streaming job that ingests sales files as they arrive and records a load summary per file."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from depotflow.functions.numbers import money_total, total
from depotflow.session import run_concurrently
from depotflow.sinks.tables import Store
from depotflow.sources.delivery import Delivery, extract_delivery_folder
from depotflow.sources.files import add_line_numbers
from depotflow.streaming.running import create_checkpointed_writer


def sales_files_job(lines: DataFrame, store: Store) -> DataStreamWriter:
    """Load `read_line_stream` output into `sales`, `sales_receipts` and the `lines` quarantine."""
    sales_table = store.table("sales")
    quarantine_table = store.quarantine("lines")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        delivery = Delivery(add_line_numbers(batch_df), ["sales"])
        run_concurrently(
            store.spark,
            partial(sales_table.append, delivery.accepted("sales"), batch_id),
            partial(quarantine_table.append, delivery.rejected, batch_id),
        )
        summary_df = summarize_files(
            sales_table.read_last_batch(), quarantine_table.read_last_batch()
        )
        store.table("sales_receipts").append(summary_df, batch_id)

    sales_lines = lines.filter(extract_delivery_folder() == "sales")
    return create_checkpointed_writer(
        sales_lines, "append", store, "sales_files"
    ).foreachBatch(process_batch)


def summarize_files(accepted_df: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Return per-file accepted and rejected counts, plus totals and date range of accepted rows."""
    return (
        accepted_df.unionByName(rejected_df, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            F.count_if(F.col("reason").isNull()).alias("accepted_rows"),
            F.count("reason").alias("rejected_rows"),
            total("quantity").alias("quantity"),
            money_total("cogs").alias("cogs"),
            F.min("sold_at").alias("first_sold_at"),
            F.max("sold_at").alias("last_sold_at"),
        )
    )
