"""Test merges into stored tables: late-arriving rows, idempotency and failure recovery."""

from datetime import date, datetime, timedelta

import pytest

from depotflow.operators.allocation import pick_list
from depotflow.operators.sales import avg_monthly_sales
from depotflow.plans import merges
from depotflow.sources.delivery import Delivery
from tests.compare import collect_rows
from tests.small_chain import CENTRAL, DEPOT, LOADED_AT, SHOP, SOUTH, TABLES, ENTERED_AT
from tests.stops import stopped_at_commit
from tests.tables import to_export_lines, create_flow, create_df

LOOKUP_FILES = {
    "evaluation/1.csv": ["code,ABC,XYZ,DSI,doh,margin", "P2,A,X,1,1,1", "P9,B,,,,"],
    "evaluation/2.csv": ["margin,doh,DSI,XYZ,ABC,code", "99,,5,X,A,P2"],
    "boxes/1.csv": ["შიდა კოდი,რაოდენობა ყუთში", "P1,12", "P4,9", "P4,2", ",5"],
    "blocked/1.csv": ["შიდა კოდი", "P5"],
}


@pytest.fixture(scope="module")
def flow(spark):
    return create_flow(spark, TABLES)


@pytest.fixture(scope="module")
def delivery(spark):
    return Delivery(create_df(spark, "export_lines", to_export_lines(LOOKUP_FILES)))


def test_product_master_upsert_keeps_latest_record_and_is_idempotent(
    flow, delivery, store
):
    table = store.table("master")
    table.replace(flow.master)
    merged_rows = collect_rows(merges.upsert_product_master(table, delivery))
    assert [row for row in merged_rows if row[-1] != "unchanged"] == [
        ("P2", "A", "X", 5, None, 99, 6, False, "updated"),
        ("P4", None, None, None, None, None, 2, False, "inserted"),
        ("P5", "B", "Y", 30, 30, 70, 4, True, "updated"),
        ("P9", "B", None, None, None, None, None, False, "inserted"),
    ]
    rerun_rows = collect_rows(merges.upsert_product_master(table, delivery))
    assert rerun_rows == [(*row[:-1], "unchanged") for row in merged_rows]


def test_incremental_form_refresh_matches_full_rebuild(spark, flow, delivery, store):
    table = store.table("forms")
    table.replace(flow.form)
    master_df = merges.build_updated_master(flow.master, delivery)
    changes_df = merges.refresh_forms(table, master_df, flow.rules).filter(
        "branch = 'north'"
    )
    expected = [("P2", "changed"), ("P4", "changed"), ("P5", "removed")]
    assert collect_rows(changes_df, "code", "change_kind") == expected
    rebuilt_flow = create_flow(spark, TABLES)
    rebuilt_flow.master = master_df
    assert collect_rows(table.read()) == collect_rows(rebuilt_flow.form)
    assert merges.refresh_forms(table, master_df, flow.rules).isEmpty()


def test_snapshot_merge_restates_by_key_without_rewriting_other_partitions(
    spark, flow, store
):
    merges.merge_snapshots(store, flow.tables["inventory_history"], "stored")
    partitions_before = store.table("snapshots").manifest.state["parts"]
    rows = [(2024, 1, SHOP, "S1", 1)] * 2 + [
        (2024, 3, SHOP, "S1", None),
        (2024, 3, SHOP, None, 7),
    ]
    incoming_df = create_df(spark, "inventory_history", rows)
    merged_df = merges.merge_snapshots(store, incoming_df, "march")
    assert collect_rows(
        merged_df, "month_start", "warehouse", "cogs", "change_kind"
    ) == [
        (date(2024, 1, 1), DEPOT, 100, "kept"),
        (date(2024, 1, 1), SHOP, 2, "restated"),
        (date(2024, 1, 1), SOUTH, 30, "kept"),
        (date(2024, 2, 1), SHOP, 140, "kept"),
        (date(2024, 3, 1), SHOP, 0, "inserted"),
    ]
    rerun_df = merges.merge_snapshots(store, incoming_df, "march")
    assert collect_rows(rerun_df.drop("change_kind")) == collect_rows(
        merged_df.drop("change_kind")
    )
    assert (
        store.table("snapshots").manifest.state["parts"]["2024-02-01"]
        == partitions_before["2024-02-01"]
    )
    assert collect_rows(store.quarantine("snapshots").read()) == [rows[-1]]


@pytest.mark.parametrize("committed", [False, True])
def test_sales_batch_is_merged_exactly_once_without_full_history(
    spark, flow, store, committed
):
    merges.merge_monthly_sales(store.table("monthly"), flow.sales, flow.chain)
    late_rows = [
        (
            datetime(2024, 1, 31),
            SHOP,
            "P1",
            "S1",
            5,
            25,
            LOADED_AT + timedelta(microseconds=1),
        )
    ]
    batch_df = create_df(spark, "sales_journal", late_rows)
    with stopped_at_commit(1, committed):
        merges.merge_monthly_sales(store.table("monthly"), batch_df, flow.chain)
    merged_df = merges.merge_monthly_sales(store.table("monthly"), batch_df, flow.chain)
    assert collect_rows(merged_df) == [
        (
            "north",
            date(2024, 1, 1),
            "P1",
            3,
            55,
            275,
            "kept" if committed else "updated",
        ),
        ("north", date(2024, 1, 1), "P2", 1, 5, 300, "kept"),
        ("north", date(2024, 3, 1), "P1", 1, 43, 150, "kept"),
        ("south", date(2024, 2, 1), "P1", 1, 8, 250, "kept"),
    ]


def test_demand_can_be_derived_from_stored_monthly_totals(flow, store):
    monthly_df = merges.merge_monthly_sales(
        store.table("monthly"), flow.sales, flow.chain
    )
    assert collect_rows(avg_monthly_sales(monthly_df)) == collect_rows(flow.demand)


@pytest.mark.parametrize("stop", [1, 2, 3])
def test_late_and_duplicate_entries_do_not_overwrite_newer_entries(spark, store, stop):
    cleared_row = (5, ENTERED_AT + timedelta(hours=1), "north", "P1", None)
    null_branch_row = (6, ENTERED_AT, None, "P1", 1)
    merges.upsert_order_entries(
        store, create_df(spark, "requests", [cleared_row, cleared_row, null_branch_row])
    )
    tied_rows = [(7, ENTERED_AT, "south", "P1", 2), (8, ENTERED_AT, "south", "P1", 3)]
    late_rows = [
        (9, ENTERED_AT, "north", "P1", 24),
        cleared_row,
        null_branch_row,
        (10, ENTERED_AT, "north", None, 1),
        *tied_rows,
    ]
    with stopped_at_commit(stop, committed=True):
        merges.upsert_order_entries(store, create_df(spark, "requests", late_rows))
    latest_df = merges.upsert_order_entries(
        store, create_df(spark, "requests", late_rows)
    )
    expected = [("north", 5, None, 2), ("south", 8, 3, 2)]
    assert (
        collect_rows(latest_df, "branch", "request_id", "requested_qty", "entries")
        == expected
    )
    assert collect_rows(store.quarantine("entries").read(), "request_id") == [
        (6,),
        (10,),
    ]


def test_post_pick_list_is_idempotent(flow, store):
    merges.initialize_stock_ledger(store.table("ledger"), flow.stock)
    picks_df = pick_list(flow.ordered_cells)
    for _ in range(2):
        ledger_df = merges.post_pick_list(
            store.table("ledger"), picks_df, flow.chain, "week 1"
        )
        assert collect_rows(ledger_df.filter("moved_qty != 0")) == [
            (DEPOT, "P1", 4, 24, 28, False),
            (DEPOT, "P3", 0, 6, 6, True),
            (CENTRAL, "P1", 100, -24, 76, False),
            (CENTRAL, "P3", 12, -6, 6, False),
        ]
    assert (SOUTH, "P1", 2, 0, 2, False) in collect_rows(ledger_df)
