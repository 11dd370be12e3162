"""Passage-level deduplication across documents, using difference-cover anchors.

A difference cover is a set of residues whose pairwise differences give every residue modulo its
period. Whatever the offset between two copies of a passage, within one period they reach a word
whose position is on the cover in both. Only anchors that start on the cover, a fifth of all
positions, are hashed and shuffled. An anchor shared by two texts is then extended left and right to
the full windows that contain it, and those windows are compared by their 128-bit hashes.

No document pairs are generated. Exact duplicates are resolved by digest, and the occurrences of
each hash are pre-aggregated per batch before the shuffle. A very common passage would still cause
skew by sending one row per batch to a single task, so a pilot pass over a sample first finds the
frequent hashes, each with a document that contains it. Later occurrences are then resolved without
being grouped by hash. The pilot pass only affects partitioning, never the result.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from depotflow.llm.frames import (
    broadcast_if_fits,
    map_slices,
    estimate_row_bytes,
    sanitize_text,
)
from depotflow.llm.words import SPACE_PATTERN, WHITE_SPACE, WORD_PATTERN, TokenizedTexts
from depotflow.operators.joins import skew_safe_join
from depotflow.session import materialize

# The pilot pass samples PILOT_SHARE of the texts; a hash with FREQUENT_ROWS sampled rows is frequent.
# This caps the rows per hash in one task at about FREQUENT_ROWS / PILOT_SHARE, for any corpus size.
PILOT_SHARE = 1 / 64
FREQUENT_ROWS = 64
_WORD_AND_SPACE = re.compile(f"{WORD_PATTERN}{SPACE_PATTERN}*")
_CUT_TEXTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "removed": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
    }
)


@dataclass(frozen=True)
class DifferenceCover:
    """A difference cover. The default is perfect: each nonzero difference has exactly one pair."""

    period: int = 31
    residues: tuple[int, ...] = (0, 1, 3, 8, 12, 18)

    def __post_init__(self) -> None:
        differences = {
            (a - b) % self.period for a in self.residues for b in self.residues
        }
        if len(differences) < self.period or not differences.issuperset(self.residues):
            raise ValueError(
                f"{self.residues} is no difference cover modulo {self.period}"
            )


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, cover: DifferenceCover = DifferenceCover()
) -> DataFrame:
    """Remove every run of `window` words that also occurs in a document with a smaller doc_id.

    Returns one row per input row: doc_id, the remaining `text`, n_words, n_removed and `removed`,
    the removed spans as zero-based word positions with `end` exclusive. Each word is removed along
    with its trailing whitespace. Windows are matched against the original input, and repeats within
    a single document are kept.

    Null text is treated as empty. Rows with the same doc_id do not affect each other, and a row with
    a null doc_id neither loses words nor causes removals elsewhere. Other columns are ignored.
    Memory usage scales with the longest text.
    """
    if window < cover.period:
        raise ValueError("the window must be at least as long as the cover's period")
    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    texts = texts.withColumn("digest", F.unhex(F.sha2("text", 256)))
    text_key = F.xxhash64("digest").alias("text_key")
    first_id = F.min("doc_id").alias("first_id")
    distinct_texts = materialize(texts.groupBy("digest").agg(first_id, text_key))

    def compute_anchor_hashes(
        rows: DataFrame, fold: Callable = _aggregate_occurrences
    ) -> DataFrame:
        return map_slices(
            _sort_deterministically(rows.select(text_key, "text")),
            partial(
                _hash_anchors, length=window - cover.period + 1, cover=cover, fold=fold
            ),
            "hash long, text_key long, shared boolean, positions array<int>",
        )

    def compute_window_hashes(
        rows: DataFrame, fold: Callable = _aggregate_occurrences
    ) -> DataFrame:
        return map_slices(
            _sort_deterministically(
                rows.select("text", "first_id", "text_key", "positions")
            ),
            partial(
                _hash_candidate_windows,
                window=window,
                slack=cover.period - 1,
                fold=fold,
            ),
            "hash binary, first_id long, text_key long, positions array<int>",
        )

    sample = materialize(texts.sample(PILOT_SHARE, seed=0).select("*", text_key))
    sample_anchors = compute_anchor_hashes(sample, _emit_occurrences)
    frequent_anchors = _frequent(sample_anchors, "text_key")
    frequent_positions = _collect_positions(
        sample_anchors.join(frequent_anchors, "hash"), "text_key"
    )
    sample = sample.withColumnRenamed("doc_id", "first_id").join(
        frequent_positions, "text_key"
    )
    frequent_windows = _frequent(
        compute_window_hashes(sample, _emit_occurrences), "first_id"
    )

    # Treat frequent anchors as shared. If only exact duplicates contain one, its windows match nothing.
    is_frequent = F.col("witness").isNotNull()
    anchors = _settle(compute_anchor_hashes(texts), frequent_anchors, is_frequent)
    in_multiple_texts = F.min("text_key").over(_hash_window_spec()) < F.max(
        "text_key"
    ).over(_hash_window_spec())
    is_shared = F.col("hash").isNull() | F.col("shared") | in_multiple_texts
    anchors = anchors.withColumn("shared", is_shared).where("shared")
    candidates = distinct_texts.join(
        _collect_positions(anchors, "text_key"), "text_key"
    )

    # Blank out duplicates: a filter would change the `texts` side of the join and shuffle it twice.
    is_first = F.col("doc_id") == F.col("first_id")
    first_text = F.when(is_first, F.col("text")).otherwise("")
    windows = compute_window_hashes(
        skew_safe_join(texts, candidates, ["digest"]).withColumn("text", first_text)
    )
    windows = _settle(windows, frequent_windows, F.col("first_id") > F.col("witness"))
    is_later = F.col("hash").isNull() | (
        F.col("first_id") > F.min("first_id").over(_hash_window_spec())
    )
    repeats = _collect_positions(
        windows.withColumn("later", is_later).where("later"), "first_id", "text_key"
    )

    texts_with_repeats = skew_safe_join(
        texts,
        distinct_texts.join(repeats, ["first_id", "text_key"], "left"),
        ["digest"],
    )
    is_copy = (F.col("doc_id") > F.col("first_id")).alias("is_copy")
    repeat_positions = F.when(is_first, F.col("positions")).alias("positions")
    return map_slices(
        texts_with_repeats.select("doc_id", "text", is_copy, repeat_positions),
        partial(_remove_passages_from_batch, window=window),
        from_arrow_schema(_CUT_TEXTS).toDDL(),
    )


def _sort_deterministically(texts: DataFrame) -> DataFrame:
    """Sort within partitions so that a retried task produces the same batches.

    The shuffle partition of a pre-aggregated row depends on which batch it came from.
    """
    return texts.sortWithinPartitions("text_key", F.octet_length("text"))


def _frequent(places: DataFrame, owner_col: str) -> DataFrame:
    """Return the sample's frequent hashes, each with its minimum `owner_col` as `witness`."""
    hash_counts = places.groupBy("hash").agg(
        F.min(owner_col).alias("witness"), F.count("*").alias("rows")
    )
    frequent = hash_counts.where(F.col("rows") >= FREQUENT_ROWS).drop("rows")
    return broadcast_if_fits(frequent, estimate_row_bytes())


def _settle(places: DataFrame, frequent: DataFrame, is_known: Column) -> DataFrame:
    """Null out the hash of already resolved rows and salt them with a `lane` to avoid skew."""
    unresolved_hash = F.when(is_known, None).otherwise(F.col("hash"))
    salt = F.when(F.col("hash").isNull(), F.hash("text_key", F.spark_partition_id()))
    occurrences = places.join(frequent, "hash", "left").withColumn(
        "hash", unresolved_hash
    )
    return occurrences.drop("witness").withColumn("lane", salt)


def _hash_window_spec() -> WindowSpec:
    """Partition by hash. Resolved rows have a null hash and are salted by text and partition id."""
    return Window.partitionBy("hash", "lane")


def _collect_positions(places: DataFrame, *text: str) -> DataFrame:
    """Collect the distinct positions per text. Each set is bounded by the text's word count."""
    exploded = places.select(*text, F.explode("positions").alias("position"))
    return exploded.groupBy(*text).agg(F.collect_set("position").alias("positions"))


def _hash_anchors(
    rows: pa.RecordBatch, length: int, cover: DifferenceCover, fold: Callable
) -> pa.Table:
    words = TokenizedTexts(rows["text"])
    starts = words.window_starts(length)
    starts = starts[np.isin(words.position[starts] % cover.period, cover.residues)]
    hashes = np.fromiter(
        map(xxh3_64_intdigest, words.phrases(starts, length)), np.uint64
    )
    return fold(
        pa.array(hashes.view(np.int64)), rows.select(["text_key"]), words, starts
    )


def _hash_candidate_windows(
    rows: pa.RecordBatch, window: int, slack: int, fold: Callable
) -> pa.Table:
    """Hash the windows containing a shared anchor, which start up to `slack` words before it."""
    rows = rows.filter(pc.not_equal(rows["text"], ""))
    words = TokenizedTexts(rows["text"])
    positions = rows["positions"].flatten().to_numpy()
    anchors = (
        words.first[pc.list_parent_indices(rows["positions"]).to_numpy()] + positions
    )
    lookback = np.minimum(positions, slack)
    starts = words.window_starts(window)
    starts = starts[words.covered(anchors - lookback, lookback + 1)[starts]]
    hashes = pa.array(
        list(map(xxh3_128_digest, words.phrases(starts, window))), pa.binary()
    )
    owners = rows.select(["first_id", "text_key"])
    return fold(hashes, owners, words, starts).drop_columns("shared")


def _emit_occurrences(
    hashes: pa.Array, owners: pa.RecordBatch, words: TokenizedTexts, starts: np.ndarray
) -> pa.Table:
    """Like `_aggregate_occurrences`, but emit one row per occurrence for the pilot pass to count."""
    positions = pa.array(words.position[starts], pa.int32())
    return (
        pa.table(owners.take(words.text[starts]))
        .add_column(0, "hash", hashes)
        .append_column("shared", pa.repeat(False, len(starts)))
        .append_column(
            "positions", pa.ListArray.from_arrays(np.arange(len(starts) + 1), positions)
        )
    )


def _aggregate_occurrences(
    hashes: pa.Array, owners: pa.RecordBatch, words: TokenizedTexts, starts: np.ndarray
) -> pa.Table:
    """Aggregate positions by hash and owner, flagging hashes with multiple owners in the batch.

    Owners are ordered by their first column. Only the minimum owner of a hash needs to be compared
    across batches, so the hash is set to null for the others.
    """
    occurrences = pa.table(owners.take(words.text[starts])).add_column(
        0, "hash", hashes
    )
    group_keys = occurrences.column_names
    owner_col = owners.column_names[0]
    occurrences = occurrences.append_column(
        "position", pa.array(words.position[starts], pa.int32())
    )
    aggregated = occurrences.group_by(group_keys, use_threads=False).aggregate(
        [("position", "distinct")]
    )
    bounds = aggregated.group_by("hash", use_threads=False).aggregate(
        [(owner_col, "min"), (owner_col, "max")]
    )
    bounds = bounds.take(pc.index_in(aggregated["hash"], bounds["hash"]))
    is_later = pc.greater(aggregated[owner_col], bounds[f"{owner_col}_min"]).to_numpy()
    # Avoid `if_else`: with a null branch, pyarrow 23 corrupts sliced binary arrays.
    hashes = aggregated["hash"].take(pa.array(np.arange(len(is_later)), mask=is_later))
    return (
        aggregated.select(owners.column_names)
        .add_column(0, "hash", hashes)
        .append_column(
            "shared", pc.less(bounds[f"{owner_col}_min"], bounds[f"{owner_col}_max"])
        )
        .append_column("positions", aggregated["position_distinct"])
    )


def _remove_passages_from_batch(rows: pa.RecordBatch, window: int) -> pa.Table:
    return pa.Table.from_pylist(
        [_remove_passages_from_text(window, **row) for row in rows.to_pylist()],
        _CUT_TEXTS,
    )


def _remove_passages_from_text(
    window: int,
    doc_id: int | None,
    text: str,
    is_copy: bool | None,
    positions: list[int] | None,
) -> dict:
    n_words = len(text.encode().split())
    spans = []
    for start in range(n_words - window + 1) if is_copy else sorted(positions or ()):
        if spans and start <= spans[-1]["end"]:
            spans[-1]["end"] = start + window
        else:
            spans.append({"start": start, "end": start + window})
    if spans:
        words = _WORD_AND_SPACE.findall(text)
        for span in reversed(spans):
            del words[span["start"] : span["end"]]
        text = text.removesuffix(text.lstrip(WHITE_SPACE)) + "".join(words)
    n_removed = sum(span["end"] - span["start"] for span in spans)
    return dict(
        doc_id=doc_id, text=text, n_words=n_words, n_removed=n_removed, removed=spans
    )
