"""Test that each query with an exact result matches its DuckDB reference SQL in rows and types.

Queries on small tables spend most of their time waiting, so the selected cases are submitted
to a thread pool up front.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from depotflow.operators.stock import PRODUCT_COLUMNS
from depotflow.queries.catalog import QUERIES
from depotflow.queries.inputs_sql import CLEAN_STOCK
from tests.compare import REFERENCE_SQL, assert_matches_sql

QUERY_CASES = [
    (dataset, name)
    for dataset in ("sample", "messy", "empty")
    for name in REFERENCE_SQL
]


@pytest.fixture(scope="module")
def comparisons(request, spark, cluster_like, sample_dir, messy_dir, empty_dir):
    dataset_configs = {
        "sample": (spark, sample_dir),
        "messy": (cluster_like, messy_dir),
        "empty": (spark, empty_dir),
    }

    def compare_with_reference(dataset, name):
        session, data_dir = dataset_configs[dataset]
        assert_matches_sql(
            QUERIES[name](session, data_dir), REFERENCE_SQL[name], data_dir
        )

    selected_cases = [
        (item.callspec.params["tables"], item.callspec.params["name"])
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(compare_with_reference, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("tables", "name"), QUERY_CASES)
def test_query_matches_reference_sql(comparisons, tables, name):
    comparisons[tables, name].result()


@pytest.mark.parametrize(
    ("name", "measure"),
    [("pivot_stock_quantity", "quantity"), ("pivot_stock_cost", "cogs")],
)
def test_pivot_values_match_per_warehouse_sums(spark, messy_dir, name, measure):
    reference_sql = f"""
        SELECT {", ".join(PRODUCT_COLUMNS)}, warehouse, sum({measure})::DOUBLE AS amount
        FROM ({CLEAN_STOCK}) JOIN branch_warehouses USING (warehouse)
        WHERE product_name IS NOT NULL AND product_type IS NOT NULL GROUP BY ALL HAVING amount <> 0
    """
    pivot_df = QUERIES[name](spark, messy_dir).drop("total")
    unpivoted_df = pivot_df.unpivot(
        list(PRODUCT_COLUMNS), None, "warehouse", "amount"
    ).filter("amount != 0")
    actual_df = unpivoted_df.withColumn("amount", unpivoted_df["amount"].cast("double"))
    assert_matches_sql(actual_df, reference_sql, messy_dir)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in REFERENCE_SQL]
)
def test_queries_without_reference_sql_handle_empty_tables(spark, empty_dir, name):
    rows_per_branch = name in ("resume_replenishment_run", "write_branch_workbooks")
    assert QUERIES[name](spark, empty_dir).count() == 2 * rows_per_branch
