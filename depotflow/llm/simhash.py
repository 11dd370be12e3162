"""Near-duplicate detection using SimHash fingerprints, BK-tree search and connected components.

Identical fingerprints are deduplicated first. The 64 bits are split into `max_distance` + 2 blocks,
so matching fingerprints agree on at least two blocks, and each value of a block pair defines a
shard. A shard that is oversized because of many near duplicates is split again on its remaining
bits. Each shard with multiple fingerprints is indexed by BK-trees of bounded size, which its members
then probe. The trees are broadcast if their measured size allows, and otherwise matched to their
probes with a shuffle join.
"""

import itertools
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from depotflow.llm import bk_trees
from depotflow.llm.frames import (
    add_text_fields,
    broadcast_if_fits,
    pack_other_columns,
    slice_by_cost,
)
from depotflow.llm.words import TokenizedTexts
from depotflow.operators.components import find_connected_components
from depotflow.operators.joins import skew_safe_join
from depotflow.session import materialize

_SEED = 42
_SHARED_BLOCKS_PER_CUT = (2, 1, 1)
_VISITS_PER_SLICE = 2**20
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8)) & 1


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    tree_size: int = 1024,
) -> DataFrame:
    """Group near duplicates, returning (doc_id, fingerprint, component_id) for each row of `docs`.

    A fingerprint bit is set if it is set in more than half of the XXH64 hashes of the text's
    ASCII-lowercased shingles. A text shorter than `shingle_words` is a single shingle, and a null or
    blank text has fingerprint 0. Fingerprints within Hamming distance `max_distance` are connected,
    and component_id is the smallest doc_id in the connected component. No matching pair is missed.

    Rows are matched on text alone, even if they share a doc_id. component_id is null only if every
    doc_id in the component is null. Other columns are ignored. Memory usage scales with the longest
    text.
    """
    if shingle_words < 1 or not 0 <= max_distance <= 62:
        raise ValueError(
            "shingle_words must be positive and max_distance between 0 and 62"
        )
    fingerprinted = add_text_fields(
        docs, partial(_compute_fingerprints, shingle_words=shingle_words), "node long"
    )
    fingerprinted = materialize(fingerprinted.select("doc_id", "node"))
    nodes = materialize(
        fingerprinted.groupBy("node").agg(F.min("doc_id").alias("first_id"))
    )
    roots = find_connected_components(
        _find_similarity_edges(nodes.select("node"), max_distance, tree_size)
    )
    nodes_with_root = nodes.join(roots, "node", "left").withColumn(
        "root", F.coalesce("parent", "node")
    )
    component_ids = nodes_with_root.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    components = skew_safe_join(nodes_with_root, component_ids, ["root"]).select(
        "node", "component_id"
    )
    return skew_safe_join(fingerprinted, components, ["node"]).withColumnRenamed(
        "node", "fingerprint"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep one row per group from `find_near_duplicate_groups`, preserving all columns.

    The row with the smallest doc_id is kept, nulls last. Ties are broken by a hash of the row, and
    identical rows are deduplicated.
    """
    packed_row = pack_other_columns(docs)
    row_key = F.struct(
        F.isnull("doc_id"), "doc_id", F.xxhash64(packed_row.cast("string"))
    )
    keyed = docs.select(row_key.alias("doc_id"), "text", packed_row)
    groups = find_near_duplicate_groups(keyed, shingle_words, max_distance)
    canonical_keys = groups.select(F.col("component_id").alias("doc_id")).distinct()
    deduplicated = keyed.drop("text").dropDuplicates(["doc_id"])
    return deduplicated.join(canonical_keys, "doc_id", "semi").select("row.*")


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = TokenizedTexts(pc.ascii_lower(texts))
    lengths = np.minimum(words.counts, shingle_words)[words.text]
    starts = words.window_starts(lengths)
    shingles = words.phrases(starts, lengths[starts])
    hashes = np.fromiter(map(xxh64_intdigest, shingles, itertools.repeat(_SEED)), "<u8")
    # Per-text histograms of byte values take 8 passes, whereas counting each bit would take 64.
    bin_offsets = words.text[starts] * 256
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority_bits = 2 * np.hstack(bit_counts) > words.count_per_text(starts)[:, None]
    fingerprints = (
        np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()
    )
    return pa.StructArray.from_arrays([fingerprints], ["node"])


def _find_similarity_edges(
    fingerprints: DataFrame, radius: int, tree_size: int
) -> DataFrame:
    """Return edges (node, parent) with the same connected components as all pairs within `radius`."""
    tree_id = F.pmod(F.xxhash64("node"), F.ceil(F.col("count") / tree_size))
    node_groups = materialize(
        _assign_shards(fingerprints, radius, tree_size)
        .groupBy("shard", tree_id.alias("tree"))
        .agg(F.sort_array(F.collect_set("node")).alias("nodes"))
    )
    trees = node_groups.withColumn(
        "parents", F.arrow_udf(_build_trees, "array<int>")("nodes")
    )
    trees = broadcast_if_fits(trees, 12 * F.size("nodes") + 96)
    # Edges are undirected, so each group probes only its own tree and earlier trees in its shard.
    target_tree = F.explode(F.sequence(F.lit(0), "tree")).alias("tree")
    probes = node_groups.select("shard", F.col("nodes").alias("probes"), target_tree)
    probes_with_trees = probes.hint("rebalance", "shard", "tree").join(
        trees, ["shard", "tree"]
    )

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            max_visits = _list_lengths(batch["probes"]) * _list_lengths(batch["nodes"])
            for batch_slice in slice_by_cost(batch, max_visits, _VISITS_PER_SLICE):
                yield _search_trees(batch_slice, radius)

    # The edges emitted for a component depend on row order, so a retried task could emit different
    # ones. Materialize them so that a shuffle never mixes output from different task attempts.
    return materialize(
        probes_with_trees.mapInArrow(search_batches, "node long, parent long")
    )


def _assign_shards(fingerprints: DataFrame, radius: int, tree_size: int) -> DataFrame:
    """Return one row per `node` and `shard` with the shard's `count`, omitting single-node shards.

    Splitting a shard again replicates its members `radius` + 1 times, so it is done only when they
    would otherwise probe more trees than that.
    """
    is_oversized = F.col("count") > 2 * (radius + 1) * tree_size
    members = fingerprints.select(
        "node", F.lit(0).alias("shard"), F.lit(0).alias("layout")
    )
    layouts, final_shards = [list(range(64))], []
    for shared_blocks in _SHARED_BLOCKS_PER_CUT:
        splits = [
            _block_combinations(free_bits, radius, shared_blocks)
            for free_bits in layouts
        ]
        masks = F.lit([list(map(_to_bitmask, split)) for split in splits])[
            F.col("layout")
        ]
        members = members.select(
            "*", F.posexplode(masks).alias("choice", "mask")
        ).select(
            "node",
            F.xxhash64(
                "shard", "choice", F.col("node").bitwiseAND(F.col("mask"))
            ).alias("shard"),
            (F.col("layout") * len(splits[0]) + F.col("choice")).alias("layout"),
        )
        layouts = [
            sorted({*free_bits} - {*key_bits})
            for free_bits, split in zip(layouts, splits)
            for key_bits in split
        ]
        multi_node_shards = members.groupBy("shard").count().filter(F.col("count") > 1)
        members = materialize(
            skew_safe_join(members, multi_node_shards, ["shard"], "inner")
        )
        final_shards.append(members.filter(~is_oversized))
        if (members := members.filter(is_oversized)).isEmpty():
            break
    return reduce(DataFrame.union, final_shards, members)


def _block_combinations(
    bits: list[int], radius: int, shared_blocks: int
) -> list[list[int]]:
    """Return bit subsets such that any two fingerprints within `radius` agree on at least one."""
    n_blocks = radius + shared_blocks
    blocks = [bits[start::n_blocks] for start in range(n_blocks)]
    return [
        sum(combination, [])
        for combination in itertools.combinations(blocks, shared_blocks)
    ]


def _to_bitmask(bits: list[int]) -> int:
    return int(np.uint64(sum(1 << bit for bit in bits)).astype(np.int64))


def _build_trees(trees: pa.Array) -> pa.Array:
    """Build a BK-tree per fingerprint list and return each node's parent index within its list."""
    offsets = np.append(0, np.cumsum(_list_lengths(trees)))
    roots = np.repeat(offsets[:-1], _list_lengths(trees))
    parents = bk_trees.build_bk_trees(trees.flatten().to_numpy(), roots)
    return pa.ListArray.from_arrays(offsets, pa.array(parents - roots, pa.int32()))


def _search_trees(batch: pa.RecordBatch, radius: int) -> pa.RecordBatch:
    nodes, parents, probes = (
        batch[name].flatten().to_numpy() for name in ("nodes", "parents", "probes")
    )
    tree_sizes = _list_lengths(batch["nodes"])
    roots = np.cumsum(tree_sizes) - tree_sizes
    probe_roots = np.repeat(roots, _list_lengths(batch["probes"]))
    matches_by_level = bk_trees.search(
        nodes, parents + np.repeat(roots, tree_sizes), probes, probe_roots, radius
    )
    return _to_star_edges(
        np.hstack([np.stack(matches) for matches in matches_by_level])
    )


def _to_star_edges(pairs: np.ndarray) -> pa.RecordBatch:
    """Reduce pairs to one edge from each fingerprint to the minimum of its connected component."""
    nodes, edges = np.unique(pairs, return_inverse=True)
    roots = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        edges = roots[edges]
    has_parent = nodes != nodes[roots]
    return pa.record_batch(
        {"node": nodes[has_parent], "parent": nodes[roots][has_parent]}
    )


def _list_lengths(lists: pa.Array) -> np.ndarray:
    return lists.value_lengths().to_numpy().astype(np.int64)
