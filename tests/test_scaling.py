"""Test the physical plan properties that let the jobs scale to large, skewed data."""

import re
from contextlib import redirect_stdout
from datetime import timedelta
from io import StringIO

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from depotflow import Replenishment, Store
from depotflow.operators import joins
from depotflow.plans import merges
from depotflow.queries.catalog import QUERIES
from depotflow.sources import chain
from depotflow.streaming.running import run_available_now, read_table_stream
from tests.compare import collect_rows
from tests.plans import executed_nodes, count_scanned_rows, count_shuffled_rows
from tests.small_chain import CENTRAL, LOADED_AT, SHOP, TABLES, ENTERED_AT
from tests.tables import create_flow, create_df
from tests.test_streaming import STREAMING_JOBS, write_to_landing


def get_explain_output(df, mode="simple"):
    with redirect_stdout(StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


@pytest.fixture
def flow(cluster_like, sample_dir):
    return Replenishment.open(cluster_like, sample_dir)


@pytest.fixture(scope="module")
def unbroadcast(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.mark.parametrize("result", ["lines", "ordered_cells", "shortfalls", "peaks"])
def test_core_plans_avoid_python_udfs_windows_and_nested_loop_joins(flow, result):
    plan = get_explain_output(getattr(flow, result))
    assert not re.search("Python|Arrow|Pandas|Window|Cartesian|NestedLoop", plan)


def test_demand_prunes_columns_and_partially_aggregates_before_shuffle(flow):
    demand_df = flow.demand.select("branch", "code", "avg_monthly_qty")
    formatted_plan = get_explain_output(demand_df, "formatted")
    assert (
        "struct<sold_at:timestamp_ntz,warehouse:string,code:string,quantity:double>"
        in formatted_plan
    )
    assert re.search(r"PushedFilters: .*IsNotNull\(sold_at\)", formatted_plan)
    pre_shuffle_plan = get_explain_output(demand_df).rpartition(
        "Exchange hashpartitioning"
    )[2]
    assert "partial_sum" in pre_shuffle_plan
    assert "BroadcastHashJoin" in pre_shuffle_plan


def test_stock_report_cleaning_requires_no_shuffle(flow):
    assert not re.search(r"\bExchange", get_explain_output(flow.stock))
    assert re.search(
        r"PushedFilters: .*In\(category", get_explain_output(flow.stock, "formatted")
    )


def test_plan_size_is_independent_of_branch_count(spark):
    extra_branches = [(f"{n} - Shop", f"branch {n}", 0) for n in range(200)]
    expanded_tables = TABLES | {
        "branch_warehouses": TABLES["branch_warehouses"] + extra_branches
    }
    plan_sizes = {
        get_explain_output(create_flow(spark, tables).lines).count("\n")
        for tables in (TABLES, expanded_tables)
    }
    assert len(plan_sizes) == 1


def test_skew_safe_join_lets_aqe_split_skewed_partition(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    session.conf.set("spark.sql.shuffle.partitions", "40")
    join_key = F.when(F.col("id") % 3 == 0, "hot").otherwise(F.col("id").cast("string"))
    skewed_df = session.range(0, 90_000, 1, 10).select(
        join_key.alias("code"), F.md5(F.hex("id"))
    )
    joined_df = joins.skew_safe_join(
        skewed_df, skewed_df.groupBy("code").count(), ["code"]
    )
    assert joined_df.toArrow().num_rows == 90_000
    assert "skew=true" in get_explain_output(joined_df)


def test_summary_above_row_limit_is_not_broadcast(cluster_like, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 10)
    for row_count in (10, 11):
        summary_df = joins.broadcast_if_small(cluster_like.range(row_count))
        joined_df = cluster_like.range(99).join(summary_df, "id")
        assert ("Broadcast" in get_explain_output(joined_df), joined_df.count()) == (
            row_count == 10,
            row_count,
        )


def test_layout_above_row_limit_raises_value_error(spark, monkeypatch):
    monkeypatch.setattr(chain, "MAX_LAYOUT_ROWS", 2)
    with pytest.raises(ValueError, match="branch_warehouses has more than 2 rows"):
        create_flow(spark, TABLES).demand.count()


def get_plan_nodes(spark, query_name, data_dir):
    with executed_nodes(spark) as nodes:
        QUERIES[query_name](spark, data_dir).write.format("noop").mode("append").save()
    return nodes


def count_stored_rows(data_dir, table_name):
    return pq.read_metadata(f"{data_dir}/{table_name}.parquet").num_rows


def test_form_scans_sales_journal_once_and_stock_report_twice(spark, sample_dir):
    nodes = get_plan_nodes(spark, "replenishment_form", sample_dir)
    scans = [node.description for node in nodes if node.name == "Scan parquet"]
    assert sum("sales_journal" in scan for scan in scans) == 1
    assert sum("closing_stock" in scan for scan in scans) == 2


@pytest.mark.parametrize("name", ["reorder_points", "dead_stock", "sold_out_products"])
def test_query_scans_sales_journal_once(spark, sample_dir, name):
    nodes = get_plan_nodes(spark, name, sample_dir)
    assert count_scanned_rows(nodes, "sold_at") == count_stored_rows(
        sample_dir, "sales_journal"
    )


@pytest.mark.parametrize(
    "name", ["request_adherence", "barcode_handovers", "load_stock_reports"]
)
def test_query_avoids_global_sort(spark, sample_dir, name):
    assert not any(
        "rangepartitioning" in node.description
        for node in get_plan_nodes(spark, name, sample_dir)
    )


def test_capacity_fitted_order_sends_few_rows_to_python_workers(spark, sample_dir):
    nodes = get_plan_nodes(spark, "capacity_fitted_order", sample_dir)
    python_row_count = sum(
        node.counts["number of output rows"] for node in nodes if "Arrow" in node.name
    )
    assert (
        python_row_count
        < 0.25 * QUERIES["capacity_fitted_order"](spark, sample_dir).count()
    )


def test_monthly_sales_merge_scans_only_new_batches_once(
    spark, sample_dir, monkeypatch
):
    original_merge = merges.merge_monthly_sales
    scanned_row_counts = []

    def merge_spy(table, journal, layout):
        with executed_nodes(spark) as nodes:
            merged_df = original_merge(table, journal, layout)
        scanned_row_counts.append(count_scanned_rows(nodes, "sold_at"))
        return merged_df

    monkeypatch.setattr(merges, "merge_monthly_sales", merge_spy)
    QUERIES["merge_monthly_sales"](spark, sample_dir)
    sales_df = Replenishment.open(spark, sample_dir).sales
    assert scanned_row_counts[-1] == sales_df.where("loaded_at >= '2024-12-01'").count()


PRODUCT_CODES = [f"P{n}" for n in range(5000)]
LARGE_TABLES = TABLES | {
    "closing_stock": [
        (n, CENTRAL, code, "S", "Mug", "Home", "T", 9, 9)
        for n, code in enumerate(PRODUCT_CODES)
    ],
    "box_sizes": [(code, 1) for code in PRODUCT_CODES],
    "sales_journal": [
        (None, SHOP, code, "S", 1, 1, LOADED_AT) for code in PRODUCT_CODES
    ],
    "requests": [
        (n, ENTERED_AT, "north", code, 1) for n, code in enumerate(PRODUCT_CODES)
    ],
}
INCREMENTAL_ROWS = {
    "sales_journal": [(None, SHOP, "P7", "S", 1, 1, LOADED_AT + timedelta(1))],
    "requests": [(9999, ENTERED_AT, "north", "P7", 2)],
}


@pytest.mark.parametrize(
    "name",
    ["stream_order_totals", "stream_request_validation", "stream_reorder_triggers"],
)
def test_single_row_micro_batch_shuffles_only_affected_keys(
    unbroadcast, tmp_path, name
):
    (table_name, job_factory, _), flow = STREAMING_JOBS[name], create_flow(
        unbroadcast, LARGE_TABLES
    )
    store = Store(unbroadcast, str(tmp_path))
    job = job_factory(flow)(
        read_table_stream(unbroadcast, store.path("landing"), table_name), store
    )
    write_to_landing(flow.tables[table_name], store, "all")
    run_available_now(unbroadcast, job)
    write_to_landing(
        create_df(unbroadcast, table_name, INCREMENTAL_ROWS[table_name]), store, "one"
    )
    with executed_nodes(unbroadcast) as nodes:
        run_available_now(unbroadcast, job)
    assert 0 < count_shuffled_rows(nodes) < 50


def test_single_entry_upsert_shuffles_only_affected_keys(unbroadcast, tmp_path):
    store = Store(unbroadcast, str(tmp_path))
    merges.upsert_order_entries(
        store, create_df(unbroadcast, "requests", LARGE_TABLES["requests"])
    )
    with executed_nodes(unbroadcast) as nodes:
        latest_df = merges.upsert_order_entries(
            store, create_df(unbroadcast, "requests", INCREMENTAL_ROWS["requests"])
        )
    assert 0 < count_shuffled_rows(nodes) < 50
    assert collect_rows(latest_df.where("entries > 1"), "code", "requested_qty") == [
        ("P7", 2)
    ]
