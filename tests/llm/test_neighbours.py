"""Test collision-counting nearest-neighbour search against brute-force search."""

import math

import numpy as np
import pytest

from depotflow.llm import queries
from depotflow.llm.neighbours import CollisionIndex, find_nearest_neighbours
from tests.compare import collect_rows
from tests.llm.corpus import create_df, stored, add_conflicting_columns

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def compute_exact_neighbours(vectors, query_ids, k):
    pairs = set()
    for query_id in query_ids:
        ranked_ids = np.argsort(
            -(vectors * vectors[query_id]).sum(axis=1), kind="stable"
        )
        pairs |= {
            (query_id, vec_id)
            for vec_id in ranked_ids[ranked_ids != query_id][:k].tolist()
        }
    return pairs


def compute_recall(actual, expected):
    return len(expected & set(actual)) / len(expected)


def generate_vectors(distribution, count):
    rng = np.random.default_rng(0)
    gaussian = rng.normal(size=(count, 48))
    return {
        "unit": gaussian / np.linalg.norm(gaussian, axis=1, keepdims=True),
        "uneven norms": gaussian * rng.lognormal(size=(count, 1)),
        "clusters": gaussian[rng.integers(0, 9, count)] + gaussian / 20,
        "flat": gaussian[:, :2],
        "wide": rng.normal(size=(count, 300)),
        "a third equal": np.where(
            np.arange(count)[:, None] % 3 == 0, gaussian[0], gaussian
        ),
    }[distribution]


@pytest.mark.parametrize(
    "shape", ["unit", "uneven norms", "clusters", "flat", "wide", "a third equal"]
)
def test_single_shard_meets_recall_target(shape):
    vectors = generate_vectors(shape, 3000)
    ids = np.arange(3000)
    index = CollisionIndex(ids, vectors, projections=192, recall=0.9, seed=0)
    neighbours = index.search(ids[::50], vectors[::50], 20).to_pydict()
    assert (
        compute_recall(
            zip(neighbours["query_id"], neighbours["vec_id"]),
            compute_exact_neighbours(vectors, range(0, 3000, 50), 20),
        )
        >= 0.9
    )
    if shape == "unit":
        assert index.verified < 0.25 * 3000 * 60


def test_recall_is_preserved_across_shards_and_blocks(cluster_like):
    vectors = generate_vectors("a third equal", 900)
    vectors_df = create_df(cluster_like, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    neighbours_df = find_nearest_neighbours(
        vectors_df,
        vectors_df.filter("vec_id % 20 = 0"),
        5,
        shard_size=200,
        block_size=10,
    )
    ranked = collect_rows(neighbours_df, "query_id", "rank", "vec_id")
    assert len(ranked) == 45 * 5
    assert ranked[:5] == [(0, rank, 3 * rank) for rank in range(1, 6)]
    assert (
        compute_recall(
            [(q, v) for q, _, v in ranked],
            compute_exact_neighbours(vectors, range(0, 900, 20), 5),
        )
        >= 0.95
    )


def test_handles_edge_case_rows_and_fewer_than_k_candidates(spark):
    valid_rows = [
        (0, [1, 0]),
        (0, [1, 0]),
        (1, [-2, 0]),
        (2, [3, 1]),
        (3, [3, 9]),
        (3, [1, 1]),
    ]
    invalid_vectors = [None, [], [0, -0.0], [1, None], [1, math.nan], [-math.inf, 1]]
    excluded_rows = [
        (None, [9, 9]),
        (40, [1, 1, 1]),
        *((20, vector) for vector in invalid_vectors),
    ]
    df = add_conflicting_columns(
        create_df(spark, valid_rows + excluded_rows, VECTORS_SCHEMA),
        "dim",
        "shard",
        "score",
        "rank",
    )
    assert collect_rows(find_nearest_neighbours(df, df.filter("vec_id % 20 = 0"))) == [
        (0, 1, 2, 3.0),
        (0, 2, 3, 3.0),
        (0, 3, 1, -2.0),
    ]


def test_recall_and_scores_on_sample_data(spark, large_sample_dir):
    ids, vectors = zip(
        *sorted(stored(large_sample_dir, "embeddings", "vec_id", "embedding"))
    )
    vectors = np.array(vectors)
    result = queries.embedding_neighbours(spark, large_sample_dir)
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    neighbours = collect_rows(result)
    assert [row[:2] for row in neighbours] == [
        (q, rank) for q in ids[::20] for rank in range(1, 21)
    ]
    assert [row[3] for row in neighbours] == pytest.approx(
        [vectors[q] @ vectors[v] for q, _, v, _ in neighbours], rel=1e-12
    )
    assert (
        compute_recall(
            [(q, v) for q, _, v, _ in neighbours],
            compute_exact_neighbours(vectors, ids[::20], 20),
        )
        >= 0.95
    )
