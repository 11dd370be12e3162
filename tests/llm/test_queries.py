"""Test the predefined queries for SQL parity, edge-case inputs and JVM-only execution."""

import re

import pytest

from depotflow.llm import queries, queries_sql
from tests.compare import collect_rows
from tests.llm.corpus import assert_matches_sql

QUERIES_WITH_SQL = [
    "archived_pages",
    "url_verdicts",
    "repeated_passages",
    "texts_without_boilerplate",
]
QUERIES_WITHOUT_SQL = [
    "token_round_trip",
    "embedding_neighbours",
    "quality_verdicts",
    "near_duplicates",
    "toxicity_scores",
    "source_mix",
]


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(request, spark, name, tables):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(
        getattr(queries, name)(spark, data_dir),
        getattr(queries_sql, name.upper()),
        data_dir,
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL + QUERIES_WITHOUT_SQL)
def test_empty_tables_return_no_rows(spark, no_rows_dir, name):
    assert getattr(queries, name)(spark, no_rows_dir).collect() == []


@pytest.mark.parametrize("name", QUERIES_WITH_SQL + QUERIES_WITHOUT_SQL)
def test_extra_columns_do_not_affect_results(spark, odd_dir, clashing_dir, name):
    query = getattr(queries, name)
    assert collect_rows(query(spark, clashing_dir)) == collect_rows(
        query(spark, odd_dir)
    )


@pytest.mark.parametrize(
    "name", ["url_verdicts", "texts_without_boilerplate", "source_mix"]
)
def test_query_avoids_python_udfs_and_cross_joins(spark, odd_dir, monkeypatch, name):
    df_class, captured_dfs = type(spark.range(0)), []
    original_checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: captured_dfs.append(df) or original_checkpoint(df),
    )
    monkeypatch.setattr(df_class, "toArrow", None)
    captured_dfs.append(getattr(queries, name)(spark, odd_dir))
    for df in captured_dfs:
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plan)
