"""Test that sketch estimates stay within their documented error bounds of the exact results."""

import random
from bisect import bisect_left, bisect_right
from itertools import combinations

import pytest

from depotflow.queries import estimates
from depotflow.queries.inputs_sql import BRANCH_SALES, CLEAN_STOCK, RATINGS, SALES
from tests.compare import connect_duckdb, collect_rows
from tests.small_chain import LOADED_AT, SHOP, SOUTH, TABLES
from tests.tables import write_tables


@pytest.fixture(scope="module")
def wide_range_dir(tmp_path_factory):
    """Write a sales journal with far more distinct codes than the sketches can track exactly."""
    rng = random.Random(0)

    def generate_sale():
        shop = rng.choice([SHOP, SOUTH])
        rare_code = rng.randrange(100_000) + 30_000 * (shop == SOUTH)
        code = str(int(rng.paretovariate(0.5)) if rng.random() < 0.3 else rare_code)
        return (
            LOADED_AT,
            shop,
            code,
            None,
            rng.expovariate(0.1),
            rng.randint(1, 10**6),
            LOADED_AT,
        )

    overrides = {"sales_journal": [generate_sale() for _ in range(200_000)]}
    return write_tables(tmp_path_factory.mktemp("wide"), TABLES | overrides)


@pytest.fixture(params=["large_sample_dir", "messy_dir", "wide_range_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def exact(data_dir, query):
    with connect_duckdb(data_dir) as connection:
        return connection.sql(query).fetchall()


def assert_near_percentile(estimate, sorted_values, percentile, slack):
    assert estimate in sorted_values
    assert bisect_left(sorted_values, estimate) <= (percentile + slack) / 100 * len(
        sorted_values
    )
    assert bisect_right(sorted_values, estimate) >= (percentile - slack) / 100 * len(
        sorted_values
    )


def test_approx_products_sold(spark, data_dir):
    query = f"""
        SELECT branch, date_trunc('month', sold_at)::DATE AS month, count(*), count(DISTINCT code)
        FROM ({BRANCH_SALES}) WHERE quantity > 0 AND code IS NOT NULL AND sold_at IS NOT NULL
        GROUP BY CUBE (branch, month)
    """
    expected = {row[:2]: row[2:] for row in exact(data_dir, query)}
    result = collect_rows(estimates.approx_products_sold(spark, data_dir))
    for grain, branch, month, row_count, estimate in result:
        expected_row_count, distinct_count = expected.pop((branch, month))
        dims = [
            name
            for name, value in (("branch", branch), ("month", month))
            if value is not None
        ]
        assert (grain, row_count) == ("_".join(dims) or "chain", expected_row_count)
        assert abs(estimate - distinct_count) <= max(2, 0.05 * distinct_count)
    assert not expected


def test_approx_sale_size_quantiles(spark, data_dir):
    query = f"""
        SELECT warehouse, list(quantity ORDER BY quantity), list(cogs ORDER BY cogs) FROM ({SALES})
        WHERE warehouse IS NOT NULL AND quantity > 0 AND cogs > 0 GROUP BY warehouse
    """
    expected = {row[0]: row[1:] for row in exact(data_dir, query)}
    result = collect_rows(estimates.approx_sale_size_quantiles(spark, data_dir))
    assert [row[:2] for row in result] == [
        (key, p) for key in sorted(expected) for p in (50, 90, 99)
    ]
    for warehouse, percentile, row_count, *quantiles in result:
        for estimate, sorted_values in zip(quantiles, expected[warehouse], strict=True):
            assert row_count == len(sorted_values)
            assert_near_percentile(estimate, sorted_values, percentile, 0.5)


def test_approx_metric_quantiles(spark, data_dir):
    query = f"""
        SELECT category, metric, list(value ORDER BY value)
        FROM (UNPIVOT ({RATINGS}) ON dsi, doh, margin INTO NAME metric VALUE value)
        JOIN (SELECT code, arg_min(category, row_no) AS category FROM ({CLEAN_STOCK}) GROUP BY code)
        USING (code) WHERE value::VARCHAR NOT LIKE '%inf' GROUP BY ALL
    """
    expected = {row[:2]: row[2] for row in exact(data_dir, query)}
    result = collect_rows(estimates.approx_metric_quantiles(spark, data_dir))
    assert [row[:3] for row in result] == [
        (*key, p) for key in sorted(expected) for p in (25, 50, 75)
    ]
    for category, metric, percentile, product_count, estimate in result:
        assert product_count == len(expected[category, metric])
        assert_near_percentile(estimate, expected[category, metric], percentile, 1)


def test_approx_frequent_products(spark, data_dir):
    query = f"""
        SELECT branch, code, count(*), sum(count(*)) OVER (PARTITION BY branch)
        FROM ({BRANCH_SALES}) WHERE code IS NOT NULL GROUP BY branch, code
    """
    result = collect_rows(estimates.approx_frequent_products(spark, data_dir))
    frequent_items = {row[:2]: row[2:] for row in result}
    for branch, code, row_count, branch_total in exact(data_dir, query):
        if (branch, code) in frequent_items:
            reported_total, estimate = frequent_items.pop((branch, code))
            assert reported_total == branch_total
            assert row_count >= 0.004 * branch_total
            assert abs(estimate - row_count) <= 0.001 * branch_total
        else:
            assert row_count < 0.005 * branch_total
    assert not frequent_items


def test_approx_branch_overlap(spark, data_dir):
    query = f"""
        SELECT branch, list(DISTINCT code) FROM ({BRANCH_SALES})
        WHERE code IS NOT NULL AND quantity > 0 GROUP BY branch
    """
    code_sets = {branch: set(codes) for branch, codes in exact(data_dir, query)}
    result = collect_rows(estimates.approx_branch_overlap(spark, data_dir))
    assert [row[:2] for row in result] == list(combinations(sorted(code_sets), 2))
    for left, right, union_estimate, jaccard in result:
        union_size = len(code_sets[left] | code_sets[right])
        assert abs(union_estimate - union_size) <= max(2, 0.05 * union_size)
        assert (
            abs(jaccard - len(code_sets[left] & code_sets[right]) / union_size) <= 0.05
        )
        assert 0 <= jaccard <= 1
