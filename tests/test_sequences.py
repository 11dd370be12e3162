"""Test range-partitioned row numbers, running totals and forward fill against plain Python."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from depotflow.operators import joins, sequences
from tests.compare import sort_rows, collect_rows


@pytest.fixture(params=["broadcast", "shuffled"])
def session(request, cluster_like, monkeypatch):
    """Run each test with summaries below and above the broadcast thresholds."""
    if request.param == "shuffled":
        monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
        monkeypatch.setattr(sequences, "MAX_BROADCAST_LABELS", 1)
    return cluster_like


def generate_skewed_rows():
    rng = random.Random(0)
    groups = ["hot"] * 12 + [None, "", "a", "z"]
    values = [None, -3, 0, 1, 20]
    return [
        (rng.choice(groups), pos, rng.choice(values))
        for pos in rng.sample(range(999), 300)
    ]


def test_number_rows(session):
    row_counts, expected = Counter(), []
    for group, pos, value in sorted(generate_skewed_rows(), key=lambda row: -row[1]):
        row_counts[group] += 1
        expected.append((group, pos, value, row_counts[group]))
    df = session.createDataFrame(generate_skewed_rows(), "g string, at int, v int")
    assert collect_rows(
        sequences.number_rows(df, "n", ["g"], [F.desc("at")])
    ) == sort_rows(expected)


def test_number_rows_spreads_skewed_group_across_partitions(cluster_like):
    df = cluster_like.range(5000).withColumn("g", F.lit("only"))
    numbered_df = sequences.number_rows(df, "n", ["g"], ["id"])
    sizes = [
        size
        for _, size in collect_rows(numbered_df.groupBy(F.spark_partition_id()).count())
    ]
    assert max(sizes) < 5000 / 3


def test_running_total(session):
    totals, expected = Counter(), []
    for group, pos, value in sorted(generate_skewed_rows(), key=lambda row: row[1]):
        totals[group] += value or 0
        expected.append((group, pos, value, totals[group]))
    df = session.createDataFrame(generate_skewed_rows(), "g string, at int, v int")
    totals_df = sequences.running_total(df, "sum", F.col("v"), ["g"], ["at"])
    assert collect_rows(totals_df) == sort_rows(expected)


@pytest.mark.parametrize("labelled_share", [0, 0.02, 0.7, 1])
def test_forward_fill_handles_gaps_in_order_column(session, labelled_share):
    rng = random.Random(1)
    positions = sorted(
        {-(2**63), 2**63 - 1, *range(-50, 100), *rng.sample(range(10**15), 100)}
    )
    labels = [
        rng.choice(["", "a"]) if rng.random() < labelled_share else None
        for _ in positions
    ]
    rows = list(zip(positions, labels, strict=True))
    expected, last_non_null = [], (None, None)
    for pos, label in rows:
        last_non_null = last_non_null if label is None else (label, pos)
        expected.append((pos, *last_non_null))
    df = session.createDataFrame(rng.sample(rows, len(rows)), "at bigint, label string")
    assert collect_rows(sequences.forward_fill(df, "label", "at")) == expected


def test_forward_fill_does_not_cross_groups(session):
    rows = [
        ("a", 1, "x"),
        ("a", 2, None),
        ("b", 1, None),
        ("b", 3, "y"),
        ("b", 4, None),
    ]
    df = session.createDataFrame(rows, "file string, at int, label string")
    filled_rows = collect_rows(sequences.forward_fill(df, "label", "at", ["file"]))
    assert [row[2] for row in filled_rows] == ["x", "x", None, "y", "y"]
