"""Test that task count grows with the input while task size stays bounded, on synthetic sales."""

import re
from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from depotflow import Replenishment, Store, session
from depotflow.operators.sales import SALE_COLUMNS
from depotflow.queries.catalog import QUERIES
from depotflow.streaming import backfill, sales
from tests.compare import REFERENCE_SQL, assert_matches_sql
from tests.plans import executed_nodes
from tests.small_chain import LAYOUT_TABLES, SHOP
from tests.tables import write_tables

CODES, MONTHS, ROWS_PER_TASK = 1000, 12, 500
SCANS = "spark.sql.files.minPartitionNum"
SHUFFLES = "spark.sql.shuffle.partitions"


def make_tables_with_sales(months):
    days = [datetime(2024, month, 5) for month in months]
    sales_rows = [
        (day, SHOP, f"P{n}", f"S{n}", 1 + n * day.month % 7, 2, day + timedelta(1))
        for day in days
        for n in range(CODES)
    ]
    return LAYOUT_TABLES | {"sales_journal": sales_rows}


@pytest.fixture(scope="module")
def year_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("year"), make_tables_with_sales(range(1, MONTHS + 1))
    )


@pytest.fixture
def coarse(spark, monkeypatch):
    """Return a session whose settings would split the sales journal into only two partitions."""
    monkeypatch.setattr(session, "ROWS_PER_TASK", ROWS_PER_TASK)
    monkeypatch.setattr(backfill, "ROWS_PER_TASK", ROWS_PER_TASK)
    new_session = spark.newSession()
    new_session.conf.set(SCANS, "2")
    new_session.conf.set(SHUFFLES, "2")
    new_session.conf.set("spark.sql.files.openCostInBytes", "1")
    return new_session


@pytest.fixture
def short_scans(monkeypatch):
    """Fail any task that reads the journal's `code` column for over 3 * ROWS_PER_TASK rows."""
    index_in_partition = F.monotonically_increasing_id() % 2**33
    size_check = F.assert_true(
        index_in_partition < 3 * ROWS_PER_TASK, "a task read too many sales"
    )
    code_col = F.when(size_check.isNull(), F.col("code"))
    checked_sales = property(
        lambda flow: flow.tables["sales_journal"].withColumn("code", code_col)
    )
    monkeypatch.setattr(Replenishment, "sales", checked_sales)


def test_sized_for_only_increases_partitions_and_restores_conf_on_error(coarse):
    coarse.conf.unset(SCANS)
    with session.sized_for(coarse, 0):
        assert (coarse.conf.get(SCANS, None), coarse.conf.get(SHUFFLES)) == (None, "2")
    with pytest.raises(ZeroDivisionError), session.sized_for(
        coarse, 900 * ROWS_PER_TASK
    ):
        assert (coarse.conf.get(SCANS), coarse.conf.get(SHUFFLES)) == ("900", "900")
        raise ZeroDivisionError
    assert (coarse.conf.get(SCANS, None), coarse.conf.get(SHUFFLES)) == (None, "2")


def test_forecast_aggregates_journal_in_bounded_scan_tasks(
    coarse, year_dir, short_scans
):
    assert QUERIES["demand_forecast"](coarse, year_dir).count() == CODES


def test_forecast_partitioning_accounts_for_months_without_sales(coarse, tmp_path):
    df = QUERIES["demand_forecast"](
        coarse, write_tables(tmp_path, make_tables_with_sales([1, MONTHS]))
    )
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == CODES
    assert max(partition_sizes) * MONTHS < 2 * ROWS_PER_TASK


def test_quality_report_groups_sales_in_bounded_tasks(coarse, year_dir, short_scans):
    with executed_nodes(coarse) as nodes:
        report_df = QUERIES["sales_quality_report"](coarse, year_dir)
        assert_matches_sql(report_df, REFERENCE_SQL["sales_quality_report"], year_dir)
    matches = [
        re.search(r"hashpartitioning\(sold_at.*, (\d+)\)", n.description) for n in nodes
    ]
    assert {int(match[1]) for match in matches if match} == {
        CODES * MONTHS // ROWS_PER_TASK
    }


def count_rows_per_file(folder):
    return [pq.read_metadata(file).num_rows for file in folder.rglob("*.parquet")]


def test_distinct_sales_are_backfilled_in_bounded_tasks(coarse, year_dir, tmp_path):
    store = Store(coarse, str(tmp_path))
    journal_df = Replenishment.open(coarse, year_dir).sales
    backfill.backfill_journal(journal_df, store, sales.distinct_sales_job, SALE_COLUMNS)
    assert max(count_rows_per_file(tmp_path / "distinct_sales")) <= ROWS_PER_TASK
    distinct_df = store.table("distinct_sales").read()
    assert_matches_sql(distinct_df, REFERENCE_SQL["stream_distinct_sales"], year_dir)


def test_demand_backfill_stages_bounded_files_without_sorting(
    coarse, year_dir, tmp_path
):
    store = Store(coarse, str(tmp_path))
    flow = Replenishment.open(coarse, year_dir)
    job = partial(sales.branch_demand_job, chain=flow.chain)
    with executed_nodes(coarse) as nodes:
        backfill.backfill_journal(flow.sales.coalesce(1), store, job, SALE_COLUMNS)
    assert not any(
        node.name == "Sort" and "arrival" in node.description for node in nodes
    )
    rows_per_file = count_rows_per_file(tmp_path / "landing")
    assert (sum(rows_per_file), max(rows_per_file)) == (CODES * MONTHS, ROWS_PER_TASK)
    demand_df = sales.demand_table(store).read()
    assert_matches_sql(demand_df, REFERENCE_SQL["stream_branch_demand"], year_dir)


@pytest.mark.parametrize("batches", [2, 5])
def test_upserted_demand_is_read_in_bounded_tasks(coarse, tmp_path, batches):
    table = sales.demand_table(Store(coarse, str(tmp_path)))
    num_codes = 2 * ROWS_PER_TASK * coarse.sparkContext.defaultParallelism
    keys_df = coarse.range(num_codes).selectExpr(
        "'north' AS branch", "concat('P', id) AS code"
    )
    for batch_id in range(batches):
        table.upsert(keys_df.withColumn("active_months", F.lit(batch_id + 1)), batch_id)
    demand_rows = table.read().withColumn("task", F.spark_partition_id()).collect()
    expected = [("north", f"P{n}", batches) for n in range(num_codes)]
    assert sorted(row[:-1] for row in demand_rows) == sorted(expected)
    assert (
        max(Counter(row.task for row in demand_rows).values()) * batches
        < 2 * ROWS_PER_TASK
    )


def test_concurrent_backfills_serialize_session_conf_changes(
    coarse, tmp_path, monkeypatch
):
    events = []

    @contextmanager
    def spy_temporary_settings(spark, settings):
        events.append("set")
        with session.temporary_settings(spark, settings):
            yield
        events.append("undone")

    monkeypatch.setattr(backfill, "temporary_settings", spy_temporary_settings)
    df = coarse.range(100).withColumn("arrival", F.col("id") % 3 + 1)
    stores = [Store(coarse, str(tmp_path / name)) for name in ("first", "second")]
    session.run_concurrently(
        coarse, *[partial(backfill._stage_backlog, df, store) for store in stores]
    )
    assert events == ["set", "undone"] * 2
    assert sum(count_rows_per_file(tmp_path)) == 200
