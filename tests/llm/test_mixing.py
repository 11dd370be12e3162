"""Test source mixing against reference targets and the guarantees of systematic sampling."""

import math
import random
from collections import defaultdict

import pytest

from depotflow.llm import mixing, queries
from depotflow.llm.mixing import mix_sources, plan_mix
from tests.compare import sort_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    stored,
    add_conflicting_columns,
    split_words,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"


def compute_expected_targets(sizes, weights):
    targets, budget = {}, sum(sizes.values())
    while pending := sizes.keys() - targets.keys():
        shares = {
            source: budget * weights[source] / sum(map(weights.get, pending))
            for source in pending
        }
        capped = {
            source: 3 * sizes[source]
            for source in pending
            if shares[source] > 3 * sizes[source]
        }
        targets |= capped or shares
        budget -= sum(capped.values())
    return targets


def assert_valid_plan(plan, rows):
    result = collect_rows(
        plan, "doc_id", "source", "size", "source_size", "target", "copies", "taken"
    )
    assert [row[:3] for row in result] == sort_rows(
        (doc_id, source, len(split_words(text))) for doc_id, text, source in rows
    )
    by_source = defaultdict(list)
    for _, source, *values in result:
        by_source[source].append(values)
    sorted_sources = sorted(by_source, key=lambda source: (source is None, source))
    totals = {
        source: sum(row[0] for row in source_rows)
        for source, source_rows in by_source.items()
    }
    targets = compute_expected_targets(
        totals, {source: i % 3 + 1 for i, source in enumerate(sorted_sources)}
    )
    for source, source_rows in by_source.items():
        rate = targets[source] / max(1, totals[source])
        for size, source_size, target, copies, sampled_size in source_rows:
            assert (source_size, target) == (
                totals[source],
                pytest.approx(targets[source]),
            )
            assert (
                math.floor(rate) <= copies <= math.ceil(rate) <= 3
                and sampled_size == size * copies
            )
        assert abs(sum(row[3] for row in source_rows) - rate * len(source_rows)) < 1
        assert abs(sum(row[4] for row in source_rows) - targets[source]) <= max(
            row[0] for row in source_rows
        )


@pytest.fixture(scope="module")
def rows():
    """Return a skewed source with many duplicates, small sources that hit their caps, and edge cases."""
    rng = random.Random(0)
    counts = {
        "hot": 1500,
        "B": 300,
        "a": 130,
        "é": 60,
        "😀": 9,
        "\uffff": 2,
        "": 70,
        None: 200,
    }
    sources = [source for source, count in counts.items() for _ in range(count)]
    generated_rows = [
        (n, "w " * int(rng.lognormvariate(3, 1)), source)
        for n, source in enumerate(sources)
    ]
    generated_rows += [(7, "the same row", "hot")] * 800 + [
        (-1, "w " * 20_000, "hot"),
        (-2, None, "no words"),
    ]
    return generated_rows + [(None, text, "a") for text in EDGE_CASE_TEXTS]


def test_plan_meets_targets_regardless_of_partitioning(spark, cluster_like, rows):
    docs = add_conflicting_columns(
        create_df(spark, rows, DOCUMENTS_SCHEMA), "size", "cell", "count", "weight"
    )
    plan = plan_mix(docs, queries.build_cyclic_weights(docs))
    assert_valid_plan(plan, rows)
    repartitioned_df = create_df(
        cluster_like, rows[::-1], DOCUMENTS_SCHEMA
    ).repartition(7)
    repartitioned_plan = plan_mix(
        repartitioned_df, queries.build_cyclic_weights(repartitioned_df)
    )
    assert collect_rows(repartitioned_plan) == collect_rows(
        plan, *repartitioned_plan.columns
    )


def test_output_matches_planned_copies_and_depends_on_seed(spark, rows):
    docs = add_conflicting_columns(create_df(spark, rows, DOCUMENTS_SCHEMA), "copies")
    weights = queries.build_cyclic_weights(docs)
    planned_rows = collect_rows(plan_mix(docs, weights), "doc_id", "source", "copies")
    mixed_df = mix_sources(docs, weights)
    assert mixed_df.columns == docs.columns
    assert collect_rows(mixed_df, "doc_id", "source") == [
        row[:2] for row in planned_rows for _ in range(row[2])
    ]
    assert collect_rows(mix_sources(docs, weights, seed=1), "doc_id") != collect_rows(
        mixed_df, "doc_id"
    )


def test_duplicates_do_not_skew_cells_and_plan_is_independent_of_cell_size(
    spark, monkeypatch
):
    docs = create_df(
        spark, [(n, "the same text", "a") for n in range(4000)], DOCUMENTS_SCHEMA
    )
    weights = create_df(spark, [("a", 1)], WEIGHTS_SCHEMA)
    original_materialize = mixing.materialize
    captured_dfs = []
    large_cell_result = collect_rows(plan_mix(docs, weights, 0.37))
    monkeypatch.setattr(mixing, "CELL_ROWS", 100)
    monkeypatch.setattr(
        mixing,
        "materialize",
        lambda df: captured_dfs.append(df) or original_materialize(df),
    )
    assert collect_rows(plan_mix(docs, weights, 0.37)) == large_cell_result
    assert captured_dfs[0].groupBy().max("count").first()[0] <= 100


def test_sampling_is_order_independent_for_rows_differing_only_in_extra_columns(spark):
    rows = [(1, "text", "a", n) for n in range(40)]
    weights = create_df(spark, [("a", 1)], WEIGHTS_SCHEMA)
    forward_result, reversed_result = (
        collect_rows(
            mix_sources(
                create_df(spark, input_rows, f"{DOCUMENTS_SCHEMA}, note int"),
                weights,
                0.5,
            )
        )
        for input_rows in (rows, rows[::-1])
    )
    assert forward_result == reversed_result and len(forward_result) == 20


def test_handles_missing_duplicate_and_infeasible_weights(spark):
    docs = create_df(
        spark,
        [(n, "one two", source) for n, source in enumerate("abcde")],
        DOCUMENTS_SCHEMA,
    )
    weights = [
        ("a", 0.5),
        ("a", 0.5),
        ("b", 4),
        ("c", None),
        ("d", -1),
        ("d", math.nan),
        ("z", 9),
    ]
    weights = create_df(spark, weights, WEIGHTS_SCHEMA)
    zero_target_rows = [(source, 0, 0) for source in "cde"]
    for fraction, expected in (
        (1, [("a", 4, 2), ("b", 6, 3)]),
        (9, [("a", 6, 3), ("b", 6, 3)]),
    ):
        assert (
            collect_rows(
                plan_mix(docs, weights, fraction), "source", "target", "copies"
            )
            == expected + zero_target_rows
        )


def test_source_mix_query_handles_dirty_data(spark, odd_dir):
    rows = stored(odd_dir, "documents", "doc_id", "text", "source")
    assert_valid_plan(queries.source_mix(spark, odd_dir), rows)
