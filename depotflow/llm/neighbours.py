"""Approximate maximum inner product search using LSH collision counting.

Vectors are hash-partitioned into shards and queries into blocks, and each task searches one
(shard, block) pair. A shard's index holds one sorted array per random projection. Each query
defines a window around its own projected value in every array, and vectors that fall in enough
windows become candidates and are scored exactly. Instead of rehashing at a larger radius, the
search widens the windows until the top k results lie within the radius.
See Huang et al., "Query-Aware Locality-Sensitive Hashing" (PVLDB 2015).
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depotflow.llm.binomial import binomial_log_cdf
from depotflow.llm.frames import broadcast_if_fits, estimate_row_bytes

# Window half-width as a multiple of the radius. Values near this best separate near and far vectors.
_RADIUS_MULTIPLIER = 1.4
_RADIUS_GROWTH_FACTOR = 1.1
_MIN_RADIUS = 1e-3
_NUM_INDEX_PAGES = 256
_RADIUS_SAMPLE_SIZE = 32
_QUERY_BATCH_SIZE = 1024
_NEIGHBOUR_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.9,
    projections: int = 192,
    shard_size: int = 8192,
    block_size: int = 32_768,
    seed: int = 0,
) -> DataFrame:
    """Return the top `k` (query_id, rank, vec_id, score) rows per query, or all if there are fewer.

    Both inputs must have `vec_id` and `embedding`; other columns are ignored. Every vector is
    indexed, and each true neighbour is found with probability at least `recall`. The score is the
    exact inner product in double precision, and ties are broken by ascending vec_id.

    A query never matches its own id and is only compared with vectors of the same dimension. Rows
    are dropped if the id is null, or if the vector is null, all zeros or contains a null or
    non-finite value. Duplicate ids are deduplicated, keeping the highest score.

    Each task holds about `shard_size` vectors and `block_size` queries, regardless of how similar
    they are. Each vector is shuffled once per block and each query once per shard, so set both
    sizes as high as task memory allows.
    """
    if k < 1 or not 0 < recall < 1:
        raise ValueError("k must be positive and recall between 0 and 1")
    vectors = _filter_valid_vectors(vectors)
    queries = _filter_valid_vectors(queries)
    partition_counts = _count_partitions(vectors, shard_size, "shards").join(
        _count_partitions(queries, block_size, "blocks"), "dim"
    )
    partition_counts = broadcast_if_fits(partition_counts, estimate_row_bytes())
    group_keys = ["dim", "shard", "block"]
    shards = (
        vectors.distinct()
        .join(partition_counts, "dim")
        .select("*", _assign_partition("shard"), _replicate_to_partitions("block"))
    )
    blocks = (
        queries.distinct()
        .join(partition_counts, "dim")
        .select("*", _assign_partition("block"), _replicate_to_partitions("shard"))
    )

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not shard.num_rows or not block.num_rows:
            return _NEIGHBOUR_SCHEMA.empty_table()
        index = CollisionIndex(
            *_to_sorted_ids_and_matrix(shard), projections, recall, seed
        )
        return index.search(*_to_sorted_ids_and_matrix(block), k)

    shard_results = (
        shards.groupBy(*group_keys)
        .cogroup(blocks.groupBy(*group_keys))
        .applyInArrow(search_shard, "query_id long, vec_id long, score double")
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        shard_results.groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )


class CollisionIndex:
    """An LSH index of one shard's sorted projections. `verified` counts exact scores computed."""

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        projections: int,
        recall: float,
        seed: int,
    ):
        self._ids, self._vectors = ids, vectors
        # Add a coordinate that maps all vectors onto the unit sphere, where a smaller distance
        # means a larger inner product.
        scaled = vectors / np.abs(vectors).max()
        scaled /= np.linalg.norm(scaled, axis=1).max()
        extra_coordinate = np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1)))
        self._points = np.column_stack([scaled, extra_coordinate])
        self._directions = _directions(projections, self._points.shape[1], seed)
        projected = self._directions @ self._points.T
        order = np.argsort(projected, axis=1)
        self._sorted = np.take_along_axis(projected, order, axis=1)
        # Windows cover whole pages, so a vector's position in each array fits in one byte.
        self._page_at = (np.arange(len(ids)) * _NUM_INDEX_PAGES // len(ids)).astype(
            np.uint8
        )
        self._pages = np.empty(projected.shape, np.uint8)
        np.put_along_axis(self._pages, order, self._page_at[None, :], axis=1)
        # A vector within the radius misses the collision threshold with probability <= 1 - recall.
        log_cdf = binomial_log_cdf(
            projections, projections, math.erf(_RADIUS_MULTIPLIER / math.sqrt(2))
        )
        self._threshold = int(
            np.searchsorted(log_cdf, math.log(1 - recall), side="right")
        )
        self.verified = 0

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> pa.Table:
        """Return the top `k` neighbours in this shard for each query."""
        split_indices = range(_QUERY_BATCH_SIZE, len(queries), _QUERY_BATCH_SIZE)
        batches = zip(
            np.split(query_ids, split_indices), np.split(queries, split_indices)
        )
        return pa.concat_tables(
            [self._widen_until_found(*batch, k) for batch in batches]
        )

    def _widen_until_found(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> pa.Table:
        query_points = _normalize_queries(queries)
        centres = self._directions @ query_points.T
        radii = np.full(len(queries), self._first_radius(k))
        results = {}
        while pending := [i for i in range(len(queries)) if i not in results]:
            windows = self._windows(
                centres[:, pending], _RADIUS_MULTIPLIER * radii[pending]
            )
            for i, first_pages, last_pages in zip(pending, *windows):
                candidates = self._frequent(first_pages, last_pages)
                non_self_candidates = candidates[self._ids[candidates] != query_ids[i]]
                top_rows, scores = self._verify(non_self_candidates, queries[i], k)
                max_distance = (
                    math.dist(self._points[top_rows[-1]], query_points[i])
                    if len(top_rows)
                    else 0
                )
                if (
                    len(candidates) == len(self._ids)
                    or len(top_rows) == k
                    and max_distance <= radii[i]
                ):
                    results[i] = (
                        np.full(len(top_rows), query_ids[i]),
                        self._ids[top_rows],
                        scores,
                    )
                else:
                    radii[i] = (
                        max_distance
                        if len(top_rows) == k
                        else radii[i] * _RADIUS_GROWTH_FACTOR
                    )
        return pa.table(
            [np.concatenate(column) for column in zip(*results.values())],
            schema=_NEIGHBOUR_SCHEMA,
        )

    def _first_radius(self, k: int) -> float:
        """Estimate an initial radius just below the typical final one, from a sample of the shard.

        This only skips iterations that would find nothing; the recall guarantee holds for any
        initial radius.
        """
        inner_products = (
            _normalize_queries(self._vectors[:_RADIUS_SAMPLE_SIZE]) @ self._points.T
        )
        median_kth_product = np.median(
            np.sort(inner_products, axis=1)[:, -min(k + 1, len(self._ids))]
        )
        return max(
            _MIN_RADIUS,
            math.sqrt(max(0, 2 - 2 * median_kth_product)) / _RADIUS_GROWTH_FACTOR,
        )

    def _windows(
        self, centres: np.ndarray, half_widths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and last page of each query's window in each projection."""
        bounds = [
            np.searchsorted(sorted_values, [centre - half_widths, centre + half_widths])
            for sorted_values, centre in zip(self._sorted, centres)
        ]
        first_pages, last_pages = self._page_at[
            np.minimum(np.stack(bounds, axis=2), len(self._ids) - 1)
        ]
        return first_pages, last_pages

    def _frequent(self, first_pages: np.ndarray, last_pages: np.ndarray) -> np.ndarray:
        """Return the indices of rows whose collision count meets the threshold.

        The range check relies on uint8 wraparound: pages before the window compare as beyond it.
        """
        in_window = (
            self._pages - first_pages[:, None] <= (last_pages - first_pages)[:, None]
        )
        collision_counts = in_window.view(np.uint8).sum(
            axis=0, dtype=np.min_scalar_type(len(first_pages))
        )
        return np.flatnonzero(collision_counts >= self._threshold)

    def _verify(
        self, candidates: np.ndarray, query: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top `k` candidate rows, deduplicated by id and ranked, with their exact scores."""
        self.verified += len(candidates)
        # Avoid matrix multiplication, which could round identical vectors differently and break ties.
        scores = (self._vectors[candidates] * query).sum(axis=1)
        order = np.lexsort((self._ids[candidates], -scores))
        top_indices = order[
            np.sort(np.unique(self._ids[candidates[order]], return_index=True)[1])[:k]
        ]
        return candidates[top_indices], scores[top_indices]


def _directions(count: int, dim: int, seed: int) -> np.ndarray:
    """Sample Gaussian directions, orthogonalized in groups to reduce collision count variance."""
    rng = np.random.default_rng(seed)
    groups = rng.normal(size=(math.ceil(count / dim), dim, min(dim, count)))
    unit_vectors = np.concatenate([np.linalg.qr(group).Q.T for group in groups])[:count]
    return unit_vectors * np.sqrt(rng.chisquare(dim, size=(count, 1)))


def _normalize_queries(queries: np.ndarray) -> np.ndarray:
    scaled = queries / np.abs(queries).max(axis=1, keepdims=True)
    return np.pad(
        scaled / np.linalg.norm(scaled, axis=1, keepdims=True), [(0, 0), (0, 1)]
    )


def _to_sorted_ids_and_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and embedding matrix, sorted by row hash so the order is deterministic."""
    table = table.sort_by("lot")
    values = table["embedding"].combine_chunks().flatten().to_numpy()
    return table["vec_id"].to_numpy(), values.reshape(table.num_rows, -1)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    vector = F.col("embedding")
    is_finite = F.forall(
        vector, lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    return (
        df.select(F.col("vec_id").cast("long"), vector.cast("array<double>"))
        .filter(
            F.col("vec_id").isNotNull()
            & is_finite
            & F.exists(vector, lambda value: value != 0)
        )
        .withColumns({"dim": F.size(vector), "lot": F.xxhash64("vec_id", vector)})
    )


def _count_partitions(df: DataFrame, partition_size: int, output_col: str) -> DataFrame:
    return df.groupBy("dim").agg(
        F.ceil(F.count("*") / partition_size).alias(output_col)
    )


def _assign_partition(partition_col: str) -> Column:
    return F.pmod("lot", F.col(f"{partition_col}s")).alias(partition_col)


def _replicate_to_partitions(partition_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(f"{partition_col}s") - 1)).alias(
        partition_col
    )
