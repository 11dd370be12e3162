"""Quality filters with thresholds calibrated to bound the false rejection rate.

All rules tighten together, from level 1 to `NUM_LEVELS`; level 0 applies none. Labelled documents
are a holdout set: no rule is fitted to them. Within each stratum, a level is certified if the exact
binomial upper bound on its false rejection rate is within the limit. Each level rejects everything
the previous one does, so fixed-sequence testing applies and only the strata need a Bonferroni
correction. Any certified level may then be chosen. See Angelopoulos et al., "Learn then Test" (2021).
"""

import string
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotflow.llm.binomial import clopper_pearson_upper_bound
from depotflow.llm.frames import (
    get_consistent_labels,
    add_text_fields,
    broadcast_if_fits,
    pack_other_columns,
    estimate_row_bytes,
)
from depotflow.llm.words import WHITE_SPACE, TokenizedTexts
from depotflow.operators.joins import skew_safe_join
from depotflow.session import materialize

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
NUM_LEVELS = 10
# Each rule is (numerator metric, denominator metric, first-level threshold, last-level threshold).
QUALITY_RULES = {
    "symbols": ("n_symbols", "n_words", 1.0, 0.1),
    "capitals": ("n_capitals", "word_chars", 0.75, 0.3),
    "digits": ("n_digits", "word_chars", 0.75, 0.3),
    "stutter": ("n_stutters", "n_words", 0.6, 0.15),
    "repeated_lines": ("n_dup_lines", "n_lines", 0.9, 0.45),
    "long_words": ("word_chars", "n_words", 28.0, 10.0),
    "short_words": ("n_words", "word_chars", 0.85, 0.4),
}
METRIC_COLUMNS = (
    "n_words",
    "n_repeat_words",
    "n_stutters",
    "word_chars",
    "n_symbols",
    "n_capitals",
    "n_digits",
    "n_lines",
    "n_dup_lines",
)
_CHARACTER_CLASSES = (WHITE_SPACE, "#*$%&|<>", string.ascii_uppercase, string.digits)


def measure(docs: DataFrame) -> DataFrame:
    """Add the `METRIC_COLUMNS` for each full text, overwriting columns with the same names.

    n_repeat_words counts words in five-word windows that occur more than once in the text, and
    n_stutters counts words equal to the next word. n_lines counts non-blank lines, and n_dup_lines
    those that duplicate an earlier line. Apart from n_words, the rest are character counts. All
    metrics are 0 for null text. Memory usage scales with the longest text.
    """
    return add_text_fields(
        docs,
        _compute_text_metrics,
        ", ".join(f"{name} long" for name in METRIC_COLUMNS),
    )


def calibrate_levels(
    metrics: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
    min_good: int = 100,
) -> DataFrame:
    """Select a level per stratum from `labels` (doc_id, quality), where 1 marks a good document.

    With the given `confidence`, no stratum's level rejects more than `max_false_rejection` of its
    good documents that pass the base rules. The certified level with the fewest misclassifications
    is selected, taking the middle one on ties. With too few labels, only level 0 is certified.

    Returns stratum, pooled, level, n_good, n_good_rejected and risk_bound. Strata with fewer than
    `min_good` good examples share the row marked `pooled`, whose guarantee holds only in aggregate.
    Null is its own stratum. Duplicate rows count once; null and conflicting labels are ignored.
    """
    examples = metrics.filter(~_fails_base_rules()).select(
        "doc_id",
        F.col(stratum).cast("string").alias("stratum"),
        _first_violation()["level"].alias("at"),
    )
    label_counts = materialize(
        examples.distinct()
        .join(get_consistent_labels(labels, "quality"), "doc_id")
        .groupBy("stratum", "at")
        .agg(F.sum("label").alias("good"), F.sum(1 - F.col("label")).alias("bad"))
    )
    pooled_flags = label_counts.groupBy("stratum").agg(
        (F.sum("good") < min_good).alias("pooled")
    )
    histograms = (
        skew_safe_join(label_counts, pooled_flags, ["stratum"])
        .groupBy(
            F.when(~F.col("pooled"), F.col("stratum")).alias("stratum"), "pooled", "at"
        )
        .agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
    )
    alpha = (1 - confidence) / max(
        1, histograms.select("stratum", "pooled").distinct().count()
    )

    def calibrate_stratum(histogram: pa.Table) -> pa.Table:
        calibration = _choose_level(histogram, max_false_rejection, alpha)
        group_key = {name: histogram[name][:1] for name in ("stratum", "pooled")}
        return pa.table(
            group_key | {name: [value] for name, value in calibration.items()}
        )

    return histograms.groupBy("stratum", "pooled").applyInArrow(
        calibrate_stratum,
        "stratum string, pooled boolean, level long, n_good long, n_good_rejected long, "
        "risk_bound double",
    )


def apply_quality_rules(
    metrics: DataFrame, levels: DataFrame, stratum: str = "lang"
) -> DataFrame:
    """Add base_failed, kept and `rejected_by` (`base`, a rule name or null) to each row.

    A text fails the base rules if it has fewer than 10 words (including null or empty text) or more
    than 20% of its words are in repeated windows. A ratio equal to its threshold passes. A stratum
    missing from `levels` falls back to the pooled level, or 0 if there is none. Duplicate rows are
    preserved, as are all input columns except those overwritten by the three output columns.
    """
    levels = broadcast_if_fits(levels, estimate_row_bytes("stratum"))
    pooled_row = levels.filter("pooled").first()
    evaluated = metrics.select(
        pack_other_columns(metrics, "base_failed", "kept", "rejected_by"),
        F.col(stratum).cast("string").alias("stratum"),
        _fails_base_rules().alias("base_failed"),
        _first_violation().alias("breach"),
    )
    violates_rule = F.col("breach.level") <= F.coalesce(
        "level", F.lit(pooled_row["level"] if pooled_row else 0)
    )
    reason = F.when(F.col("base_failed"), "base").when(
        violates_rule, F.col("breach.rule")
    )
    return skew_safe_join(evaluated, levels.filter("NOT pooled"), ["stratum"]).select(
        "row.*",
        "base_failed",
        reason.isNull().alias("kept"),
        reason.alias("rejected_by"),
    )


def get_rule_thresholds(rule: str) -> list[float]:
    """Return the maximum ratio that passes `rule` at each level, starting from level 1."""
    *_, first, last = QUALITY_RULES[rule]
    return np.linspace(first, last, NUM_LEVELS).round(6).tolist()


def _fails_base_rules() -> Column:
    n_words = F.col("n_words")
    return (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )


def _first_violation() -> Column:
    """Return the lowest `level` that rejects a text (`NUM_LEVELS` + 1 if none) and its `rule`."""
    violations = []
    for rule, (numerator, denominator, _, _) in QUALITY_RULES.items():
        ratio = F.col(numerator) / F.greatest(denominator, F.lit(1))
        levels_passed = F.size(
            F.filter(F.lit(get_rule_thresholds(rule)), partial(_within, ratio))
        )
        violations.append(
            F.struct((levels_passed + 1).alias("level"), F.lit(rule).alias("rule"))
        )
    return F.least(*violations)


def _within(ratio: Column, cutoff: Column) -> Column:
    return ratio <= cutoff


def _choose_level(histogram: pa.Table, limit: float, error: float) -> dict:
    """Select the best certified level from `good` and `bad` counts by first rejecting level (`at`)."""
    cum_good, cum_bad = (
        np.bincount(histogram["at"], histogram[label], NUM_LEVELS + 2)
        .cumsum()
        .astype(int)
        .tolist()
        for label in ("good", "bad")
    )
    bounds = [0.0]
    for level in range(1, NUM_LEVELS + 1):
        if (
            bound := clopper_pearson_upper_bound(cum_good[level], cum_good[-1], error)
        ) > limit:
            break
        bounds.append(bound)
    misclassified = np.array(
        [cum_good[level] + cum_bad[-1] - cum_bad[level] for level in range(len(bounds))]
    )
    best_levels = np.flatnonzero(misclassified == misclassified.min()).tolist()
    level = best_levels[(len(best_levels) - 1) // 2]
    return dict(
        level=level,
        n_good=cum_good[-1],
        n_good_rejected=cum_good[level],
        risk_bound=bounds[level],
    )


def _compute_text_metrics(texts: pa.Array) -> pa.Array:
    words = TokenizedTexts(texts)
    word_ids = words.values.dictionary_encode().indices.to_numpy()
    bigram_starts = words.window_starts(2)
    word_metrics = [
        words.counts,
        words.count_per_text(_in_repeated_window(words, word_ids)),
        words.count_per_text(
            bigram_starts[word_ids[bigram_starts] == word_ids[bigram_starts + 1]]
        ),
    ]
    char_and_line_metrics = np.array(
        [_count_characters_and_lines(text) for text in texts.to_pylist()]
    )
    return pa.StructArray.from_arrays(
        [*word_metrics, *char_and_line_metrics.T], METRIC_COLUMNS
    )


def _in_repeated_window(words: TokenizedTexts, word_ids: np.ndarray) -> np.ndarray:
    """Flag words in repeated windows, matching windows exactly on text index and `word_ids`."""
    starts = words.window_starts(REPEAT_WINDOW)
    columns = [
        words.text[starts],
        *(word_ids[starts + offset] for offset in range(REPEAT_WINDOW)),
    ]
    keys = np.stack(columns, axis=1, dtype=np.int32)
    key_type = pa.binary(keys.itemsize * len(columns))
    windows = pa.Array.from_buffers(
        key_type, len(keys), [None, pa.py_buffer(keys.tobytes())]
    )
    window_ids = windows.dictionary_encode().indices.to_numpy()
    return words.covered(starts[np.bincount(window_ids)[window_ids] > 1], REPEAT_WINDOW)


def _count_characters_and_lines(text: str) -> tuple[int, ...]:
    raw = text.encode()
    n_spaces, *class_counts = (
        len(raw) - len(raw.translate(None, c.encode())) for c in _CHARACTER_CLASSES
    )
    lines = [line for line in raw.split(b"\n") if line.strip()]
    return len(text) - n_spaces, *class_counts, len(lines), len(lines) - len(set(lines))
