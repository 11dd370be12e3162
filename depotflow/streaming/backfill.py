"""Backfill streaming jobs with historical data."""

import math
import threading
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from depotflow import folders
from depotflow.session import ROWS_PER_TASK, sized_for, temporary_settings
from depotflow.sinks.tables import Store
from depotflow.sources.files import unpack_archive
from depotflow.streaming.running import (
    BYTES_PER_BATCH,
    run_available_now,
    read_line_stream,
    read_table_stream,
)

FEWEST_ARRIVALS = 3
ROWS_PER_ARRIVAL = 500_000_000
# With one open writer per `arrival` partition, a task can skip sorting its rows before writing.
_STAGING_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "16"}
# Serialize staging: a write planned without the sort fails if another backfill resets that setting.
_STAGING_LOCK = threading.Lock()

StreamingJob = Callable[[DataFrame, Store], DataStreamWriter]


def assign_batches(
    rows: DataFrame, order_col: Column, num_batches: int | None = None
) -> DataFrame:
    """Add a 1-based `arrival` batch number by equal-width bucketing of the numeric `order_col`.

    By default, the number of batches scales with the row count.
    """
    min_value, max_value, row_count = rows.agg(
        F.min(order_col), F.max(order_col), F.count("*")
    ).first()
    num_batches = num_batches or _get_batch_count(row_count)
    bucket = F.width_bucket(order_col, F.lit(min_value), F.lit(max_value), num_batches)
    return rows.withColumn("arrival", F.least(bucket, F.lit(num_batches)))


def backfill_journal(
    journal: DataFrame,
    store: Store,
    job: StreamingJob,
    columns: Sequence[str],
    whole_loads: bool = False,
) -> None:
    """Backfill a job with the required `columns` of the sales journal, in load order.

    With `whole_loads`, no load is split across micro-batches. The number of state partitions is
    sized for the journal and stays fixed when the job is resumed.
    """
    load_day = F.unix_date(F.col("loaded_at").cast("date"))
    max_bytes = None if whole_loads else BYTES_PER_BATCH
    with sized_for(store.spark, journal.count()):
        _stage_backlog(
            assign_batches(journal, load_day).select("arrival", *columns), store
        )
        stream = read_table_stream(
            store.spark, store.path("landing"), "sales_journal", max_bytes
        )
        _replay_backlog(store, job(stream, store))


def backfill_entries(entries: DataFrame, store: Store, job: StreamingJob) -> None:
    """Backfill a job with order entries in `request_id` order."""
    _stage_backlog(assign_batches(entries, F.col("request_id")), store)
    _replay_backlog(
        store,
        job(read_table_stream(store.spark, store.path("landing"), "requests"), store),
    )


def backfill_files(lines: DataFrame, store: Store, job: StreamingJob) -> None:
    """Backfill a job with archived lines as text files. All parts of a file share one batch."""
    if line_count := lines.count():
        batch_number = (
            F.crc32(F.col("file_name").cast("binary")) % _get_batch_count(line_count)
            + 1
        )
        unpack_archive(lines.withColumn("arrival", batch_number), store.path("backlog"))
    else:
        lines.select("line_text").write.text(store.path("backlog/arrival=1"))
    _replay_backlog(
        store, job(read_line_stream(store.spark, store.path("landing"), None), store)
    )


def _get_batch_count(rows: int) -> int:
    return max(FEWEST_ARRIVALS, math.ceil(rows / ROWS_PER_ARRIVAL))


def _stage_backlog(rows: DataFrame, store: Store) -> None:
    with _STAGING_LOCK, temporary_settings(rows.sparkSession, _STAGING_SETTINGS):
        writer = rows.write.option("maxRecordsPerFile", ROWS_PER_TASK)
        writer.parquet(store.path("backlog"), partitionBy="arrival")
    if not folders.list_names(store.spark, store.path("backlog")):
        rows.drop("arrival").write.parquet(store.path("backlog/arrival=1"))


def _replay_backlog(store: Store, writer: DataStreamWriter) -> None:
    """Replay one staged partition at a time, so no micro-batch has to process the whole backlog.

    Empty input still has one empty partition, because a job creates its tables in its first batch.
    """
    partitions = folders.list_names(store.spark, store.path("backlog"))
    for partition in sorted(
        partitions, key=lambda name: int(name.removeprefix("arrival="))
    ):
        staged_path = store.path(f"backlog/{partition}")
        landing_path = store.path(f"landing/{partition}")
        folders.move(store.spark, staged_path, landing_path)
        run_available_now(store.spark, writer)
