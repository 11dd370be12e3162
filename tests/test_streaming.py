"""Test that streaming jobs match the batch results regardless of arrival order or restarts."""

from datetime import datetime, timedelta
from functools import partial

import pytest
from pyspark.sql import functions as F

from depotflow import Replenishment
from depotflow.sinks.upserts import UpsertTable
from depotflow.sources.files import unpack_archive
from depotflow.streaming import files, orders, sales
from depotflow.streaming.running import (
    run_available_now,
    read_line_stream,
    read_table_stream,
)
from tests.compare import REFERENCE_SQL, assert_matches_sql, collect_rows
from tests.small_chain import LOADED_AT, SHOP, SOUTH, TABLES, ENTERED_AT
from tests.stops import stopped_at_commit
from tests.tables import create_flow, create_df

# Query name -> (input table name, job factory, function that opens the output table).
STREAMING_JOBS = {
    "stream_sales_files": (
        "export_lines",
        lambda flow: files.sales_files_job,
        lambda store: store.table("sales_receipts"),
    ),
    "stream_distinct_sales": (
        "sales_journal",
        lambda flow: sales.distinct_sales_job,
        lambda store: store.table("distinct_sales"),
    ),
    "stream_branch_demand": (
        "sales_journal",
        lambda flow: partial(sales.branch_demand_job, chain=flow.chain),
        sales.demand_table,
    ),
    "stream_warehouse_shares": (
        "sales_journal",
        lambda flow: partial(sales.warehouse_shares_job, rules=flow.rules),
        lambda store: store.table("warehouse_shares"),
    ),
    "stream_trailing_sales": (
        "sales_journal",
        lambda flow: partial(sales.trailing_sales_job, chain=flow.chain),
        sales.trailing_sales_table,
    ),
    "stream_reorder_triggers": (
        "sales_journal",
        lambda flow: partial(
            sales.reorder_signals_job, chain=flow.chain, box_sizes=flow.box_sizes
        ),
        lambda store: store.table("reorder_signals"),
    ),
    "stream_request_validation": (
        "requests",
        lambda flow: partial(orders.verdicts_job, cells=flow.cells),
        lambda store: store.table("verdicts"),
    ),
    "stream_order_totals": (
        "requests",
        lambda flow: partial(
            orders.order_totals_job,
            cells=flow.cells,
            chain=flow.chain,
            rules=flow.rules,
        ),
        lambda store: store.table("order_totals"),
    ),
}


@pytest.fixture(scope="module")
def messy(spark, messy_dir):
    return Replenishment.open(spark, messy_dir)


def write_to_landing(df, store, subdir):
    if "line_text" in df.columns:
        unpack_archive(df, store.path(f"landing/{subdir}"))
    else:
        df.write.parquet(store.path(f"landing/{subdir}"))


def restart_stream(job, store, table):
    spark = store.spark
    landing = store.path("landing")
    is_text = table == "export_lines"
    stream = (
        read_line_stream(spark, landing)
        if is_text
        else read_table_stream(spark, landing, table)
    )
    run_available_now(spark, job(stream, store))


@pytest.mark.parametrize(
    ("name", "stop"),
    [
        *[(name, 1) for name in STREAMING_JOBS],
        ("stream_reorder_triggers", 2),
        ("stream_order_totals", 2),
        ("stream_order_totals", 3),
    ],
)
def test_replaying_interrupted_batch_is_idempotent(messy, messy_dir, store, name, stop):
    table, make_job, open_output = STREAMING_JOBS[name]
    input_df = messy.tables[table]
    job = make_job(messy)
    in_first_batch = {
        "stream_sales_files": F.col("file_name") > "sales/2",
        "stream_reorder_triggers": F.year("loaded_at") < 2024,
    }.get(name, F.rand(0) < 0.5)
    flagged_df = input_df.withColumn("comes_first", in_first_batch)
    write_to_landing(
        flagged_df.filter("comes_first").drop("comes_first"), store, "first"
    )
    restart_stream(job, store, table)
    write_to_landing(
        flagged_df.filter("NOT comes_first").drop("comes_first"), store, "second"
    )
    with stopped_at_commit(stop, committed=True):
        restart_stream(job, store, table)
    restart_stream(job, store, table)
    assert_matches_sql(open_output(store).read(), REFERENCE_SQL[name], messy_dir)


def test_csv_files_are_ingested_incrementally(spark, store, tmp_path):
    (tmp_path / "store/landing/sales").mkdir(parents=True)
    for file_name in ("1.csv", "2.csv"):
        content = "date,warehouse,code,sku,quantity,cogs\n2025-01-05,W,P,S,2,3\n"
        (tmp_path / "store/landing/sales" / file_name).write_text(content)
        restart_stream(files.sales_files_job, store, "export_lines")
    sale_date = datetime(2025, 1, 5)
    expected_receipts = [
        (f"sales/{n}.csv", 1, 0, 2, 3, sale_date, sale_date) for n in (1, 2)
    ]
    assert collect_rows(store.table("sales_receipts").read()) == expected_receipts
    assert collect_rows(store.table("sales").read(), "line_no") == [(2,), (2,)]


def test_sale_in_one_warehouse_updates_all_shares(spark, messy, store):
    job = partial(sales.warehouse_shares_job, rules=messy.rules)
    for warehouse, cogs, expected in ((SHOP, 10, [1]), (SOUTH, 30, [0.25, 0.75])):
        sale = (None, warehouse, None, None, 1, cogs, LOADED_AT)
        write_to_landing(create_df(spark, "sales_journal", [sale]), store, cogs)
        restart_stream(job, store, "sales_journal")
        assert [
            row[-1] for row in collect_rows(store.table("warehouse_shares").read())
        ] == expected


def test_form_lines_use_streamed_demand_and_shares_without_journal(spark, store):
    flow = create_flow(spark, TABLES)
    live_flow = create_flow(spark, TABLES | {"sales_journal": []})
    write_to_landing(flow.sales, store, "all")
    for name in ("stream_branch_demand", "stream_warehouse_shares"):
        restart_stream(STREAMING_JOBS[name][1](flow), store, "sales_journal")
    live_flow.demand = sales.demand_table(store).read()
    live_flow.shares = store.table("warehouse_shares").read()
    assert collect_rows(live_flow.lines) == collect_rows(flow.lines)


def test_order_totals_retract_overwritten_cell_values(spark, store):
    job = STREAMING_JOBS["stream_order_totals"][1](create_flow(spark, TABLES))
    updates = [
        (0, 24, 24),
        (1, -1e300, -1e300),
        (2, -1e14, -1e14),
        (9, 0.1, 0.1),
        (5, 1, 0.1),
    ]
    for request_id, (minute, quantity, expected_qty) in enumerate(updates):
        row = (
            request_id,
            ENTERED_AT + timedelta(minutes=minute),
            "north",
            "P1",
            quantity,
        )
        write_to_landing(create_df(spark, "requests", [row]), store, request_id)
        restart_stream(job, store, "requests")
        totals = collect_rows(
            store.table("order_totals").read(), "branch", "accepted_qty"
        )
        assert totals == [("north", expected_qty), ("south", 0)]


def test_upserts_survive_compaction_and_replay(spark, store, monkeypatch):
    monkeypatch.setattr("depotflow.sinks.tables.PARTS_PER_MERGE", 2)
    table = UpsertTable(store.table("rows"), ["key"])
    batches = [[("a", 1), ("b", 1)], [("a", None)], [("c", 3)], [("b", 4)], [("d", 5)]]
    for batch_id in (0, 1, 1, 2, 3, 3, 4, 4):
        table.upsert(
            spark.createDataFrame(batches[batch_id], "key string, value int"), batch_id
        )
    assert collect_rows(table.read()) == [("a", None), ("b", 4), ("c", 3), ("d", 5)]
    assert len(store.table("rows").parts) == 2


def test_backlog_is_processed_in_bounded_micro_batches(spark, store):
    for index, row in enumerate(TABLES["sales_journal"][:3]):
        write_to_landing(
            create_df(spark, "sales_journal", [row]).coalesce(1), store, index
        )
    stream = read_table_stream(
        spark, store.path("landing"), "sales_journal", bytes_per_batch=1
    )
    run_available_now(spark, sales.distinct_sales_job(stream, store))
    table = store.table("distinct_sales")
    assert [table.read([part]).count() for part in table.parts] == [1, 1, 1]
