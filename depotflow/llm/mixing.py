"""Mix sources to target weights by systematic sampling, using only built-in DataFrame functions.

Within a source, documents occupy consecutive intervals whose lengths are their expected copy
counts. After a single random offset, each document is sampled once per integer in its interval.
Documents are ordered by size, so the sampled word count differs from the target by at most the size
of the source's longest document.

No window spans a whole source. Documents are bucketed into cells by source, size and a hash salt. A
range-partitioned running total is computed over the cells, and each document is then ranked only
within its own cell. The salt uses more bits as the row count grows, so a cell holds at most about
`CELL_ROWS` rows even in a heavily duplicated corpus.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depotflow.llm.frames import pack_other_columns
from depotflow.llm.words import WORD_PATTERN
from depotflow.operators.joins import skew_safe_join
from depotflow.operators.sequences import running_total
from depotflow.session import materialize

CELL_ROWS = 2**14
# Expected copy counts are fixed-point multiples of 1 / _UNIT, so their sums are exact in any order.
_UNIT = 2**40
_EXACT = "decimal(38,0)"
_ADDED = ("size", "source_size", "target", "copies", "taken")


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Annotate each row of `docs` (doc_id, text, source) with the number of times it is sampled.

    The word budget is `share` of all words, allocated according to `weights` (source, weight). Each
    source is capped at `max_repeats` times its size, and the excess is redistributed by weight.
    Adds `size` (in words), the source's `source_size` and `target`, `copies` (at most
    `max_repeats`) and `taken` = size * copies. The plan is deterministic for the same rows and
    `seed`, regardless of partitioning.

    A null text has size 0, and a null source is treated as its own group. A source with no words or
    no positive weight is not sampled, and multiple weights for a source are summed. Duplicate rows
    count as separate documents. Other columns act as tie-breakers and are preserved unless an added
    column has the same name.
    """
    return _build_sampling_plan(
        docs, pack_other_columns(docs, *_ADDED), weights, share, max_repeats, seed
    ).select("row.*", *_ADDED)


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return the rows of `docs` unchanged, each repeated as many times as `plan_mix` samples it."""
    plan = _build_sampling_plan(
        docs, pack_other_columns(docs), weights, share, max_repeats, seed
    )
    return plan.select(F.inline(F.array_repeat("row", F.col("copies").cast("int"))))


def compute_source_targets(
    sources: DataFrame, share: float = 1.0, max_repeats: int = 3
) -> DataFrame:
    """Add `target` to `sources` (source_size, weight): each source's capped share of the words.

    Each iteration redistributes the shortfall of capped sources, until no more sources are capped.
    """
    cap = max_repeats * F.col("source_size")
    weight = F.col("weight")
    word_budget = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = cap < words_per_weight * weight
        n_capped, capped_words, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources.withColumn(
                "target", F.least(words_per_weight * weight, cap.cast("double"))
            )
        words_per_weight = (word_budget - (capped_words or 0)) / float(uncapped_weight)
        prev_n_capped = n_capped


def _build_sampling_plan(
    docs: DataFrame,
    row_struct: Column,
    weights: DataFrame,
    share: float,
    max_repeats: int,
    seed: int,
) -> DataFrame:
    if share < 0 or max_repeats < 1:
        raise ValueError(
            "share must not be negative, and max_repeats must be at least 1"
        )
    doc_hash = F.xxhash64("doc_id", "text", F.lit(seed))
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    # Salt with the hash's leading bits so that the number of bits does not affect document order.
    salt = F.shiftright(doc_hash, 63 - (docs.count() // CELL_ROWS).bit_length())
    cell_key = F.struct("source", word_count.alias("size"), salt.alias("salt"))
    tiebreaker = F.xxhash64(pack_other_columns(docs, "text").cast("string"))
    keyed_docs = docs.select(
        row_struct,
        cell_key.alias("cell"),
        doc_hash.alias("lot"),
        tiebreaker.alias("tie"),
    )
    cells = materialize(keyed_docs.groupBy("cell").count().select("*", "cell.*"))

    targets = compute_source_targets(
        _aggregate_source_weights(cells, weights), share, max_repeats
    )
    sampling_rate = F.round(F.try_divide("target", "source_size") * _UNIT)
    source_rates = targets.withColumn(
        "expected", F.coalesce(sampling_rate, F.lit(0)).cast(_EXACT)
    )
    expected_copies = F.col("expected")
    cell_rates = skew_safe_join(cells, source_rates, ["source"])
    running_totals = running_total(
        cell_rates,
        "sum",
        expected_copies * F.col("count"),
        ["source"],
        ["size", "salt"],
    )
    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(_UNIT))
    cell_starts = running_totals.withColumn(
        "start", offset + F.col("sum") - expected_copies * F.col("count")
    )

    index_in_cell = (
        F.row_number().over(Window.partitionBy("cell").orderBy("lot", "tie")) - 1
    )
    fractional_start = (F.col("start") + F.col("place") * expected_copies) % _UNIT
    copies = F.floor((fractional_start + expected_copies).cast("long") / _UNIT)
    return (
        keyed_docs.withColumn("place", index_in_cell)
        .join(cell_starts, "cell")
        .withColumns({"copies": copies, "taken": copies * F.col("size")})
    )


def _aggregate_source_weights(cells: DataFrame, weights: DataFrame) -> DataFrame:
    """Return each source's total size and weight.

    Weights are cast to decimal because floating-point sums depend on evaluation order.
    """
    source_sizes = cells.groupBy("source").agg(
        F.sum(F.col("size") * F.col("count")).alias("source_size")
    )
    weight = F.col("weight").try_cast("decimal(28,12)")
    source_weights = (
        weights.filter(weight > 0).groupBy("source").agg(F.sum(weight).alias("weight"))
    )
    return materialize(
        skew_safe_join(source_sizes, source_weights, ["source"]).fillna({"weight": 0})
    )
