"""Test quality features against reference counts, and the risk bound of calibrated thresholds."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from depotflow.llm import quality, queries
from depotflow.llm.binomial import clopper_pearson_upper_bound
from tests.compare import sort_rows, collect_rows
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    create_df,
    prose,
    stored,
    create_text_df,
    add_conflicting_columns,
    split_words,
)

BASE_FEATURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
LABELS_SCHEMA = "doc_id long, quality int"


def compute_expected_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_computes_features_for_edge_case_long_and_repetitive_texts(cluster_like):
    rng = random.Random(0)
    corpus = [
        *EDGE_CASE_TEXTS * 2,
        "a b c d e",
        "a b c d e",
        "x\n \n \nx\r\nx\n<&>",
        prose(rng, 400_000),
    ]
    corpus += ["".join(rng.choices("aé#  \n", k=rng.randrange(200))) for _ in range(80)]
    corpus += [" ".join(rng.choices("ab", k=rng.randrange(30))) for _ in range(80)]
    features_df = quality.measure(
        add_conflicting_columns(
            create_text_df(cluster_like, enumerate(corpus)), "n_words"
        )
    )
    assert collect_rows(features_df, "doc_id", *BASE_FEATURES) == [
        (n, *compute_expected_counts(text)) for n, text in enumerate(corpus)
    ]


@pytest.mark.parametrize(("events", "trials"), [(0, 59), (3, 200), (40, 41)])
def test_upper_bound_matches_exact_binomial_cdf(events, trials):
    rate = clopper_pearson_upper_bound(events, trials, 0.05)
    tail_probability = sum(
        math.comb(trials, k) * rate**k * (1 - rate) ** (trials - k)
        for k in range(events + 1)
    )
    assert tail_probability == pytest.approx(0.05)
    assert (
        clopper_pearson_upper_bound(trials, trials, 0.05)
        == clopper_pearson_upper_bound(0, 0, 0.05)
        == 1
    )


def test_risk_limit_violations_stay_within_error_rate():
    """Each level rejects 1.3% more good texts and enough bad ones to favour the strictest level."""
    rng = np.random.default_rng(0)
    probabilities = [0.013] * 10 + [0.87]
    levels = []
    for good_counts in rng.multinomial(400, probabilities, size=300):
        histogram = pa.table(
            {"at": range(1, 12), "good": good_counts, "bad": [500] * 11}
        )
        levels.append(quality._choose_level(histogram, limit=0.05, error=0.05)["level"])
    assert np.mean(np.array(levels) * 0.013 > 0.05) <= 0.05
    assert np.median(levels) == 2


def test_calibrates_thresholds_per_stratum_and_pools_small_strata(spark):
    rng, rows, labels = random.Random(0), [], []
    groups = [
        ("prose", 0, 1, 150),
        ("prose", 10, 0, 20),
        ("code", 10, 1, 150),
        ("code", 40, 0, 20),
    ]
    groups += [
        (None, 0, 1, 45),
        ("rare", 0, 1, 45),
        ("rare", 10, 0, 5),
        ("unlabelled", 10, None, 1),
    ]
    for lang, n_symbols, label, count in groups:
        for doc_id in range(len(rows), len(rows) + count):
            rows.append((doc_id, prose(rng, 20) + "#" * n_symbols, lang))
            labels.append((doc_id, label))
    features_df = quality.measure(create_df(spark, rows + rows[:9], DOCUMENTS_SCHEMA))
    levels = quality.calibrate_levels(
        features_df,
        create_df(spark, [*labels, (0, 0), (1, 1), (None, 0)], LABELS_SCHEMA),
    )
    assert collect_rows(levels, "stratum", "pooled", "n_good", "n_good_rejected") == [
        (None, True, 90, 0),
        ("code", False, 150, 0),
        ("prose", False, 149, 0),
    ]
    assert levels.filter("pooled").first()["risk_bound"] == pytest.approx(
        1 - (0.05 / 3) ** (1 / 90)
    )
    assert set(
        collect_rows(
            quality.apply_quality_rules(features_df, levels),
            "lang",
            "n_symbols",
            "rejected_by",
        )
    ) == {
        (lang, n_symbols, None if label else "symbols")
        for lang, n_symbols, label, _ in groups
    }


def test_falls_back_to_base_rules_with_too_few_labels(spark):
    rng = random.Random(0)
    repeated_phrase = "a b c d e a b c d e "
    corpus = [
        None,
        prose(rng, 9),
        prose(rng, 10),
        repeated_phrase + prose(rng, 39),
        repeated_phrase + prose(rng, 40),
    ]
    corpus.append(prose(rng, 20) + "#" * 99)
    features_df = quality.measure(
        add_conflicting_columns(
            create_df(spark, enumerate(corpus), DOCUMENTS_SCHEMA), "kept", "level"
        )
    )
    levels = quality.calibrate_levels(
        features_df, create_df(spark, [(2, 1), (5, 0)], LABELS_SCHEMA)
    )
    assert collect_rows(
        quality.apply_quality_rules(features_df, levels),
        "doc_id",
        "base_failed",
        "kept",
        "level",
    ) == [(n, n in (0, 1, 3), n not in (0, 1, 3), "mine") for n in range(6)]


def test_accuracy_on_held_out_labels(spark, large_sample_dir):
    labels = queries.read_table(spark, large_sample_dir, "labels")
    features_df = quality.measure(
        queries.read_table(spark, large_sample_dir, "documents")
    )
    verdicts_df = quality.apply_quality_rules(
        features_df,
        quality.calibrate_levels(features_df, labels.filter("doc_id % 2 = 0")),
    )
    held_out_df = verdicts_df.filter("NOT base_failed").join(
        labels.filter("doc_id % 2 = 1"), "doc_id"
    )
    confusion_matrix = Counter(collect_rows(held_out_df, "quality", "kept"))
    assert confusion_matrix[1, False] < 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] < 0.05 * confusion_matrix[0, False]


def test_quality_verdicts_query_handles_dirty_data(spark, odd_dir):
    expected = [
        (n, *compute_expected_counts(text))
        for n, text in stored(odd_dir, "documents", "doc_id", "text")
    ]
    assert collect_rows(
        queries.quality_verdicts(spark, odd_dir), "doc_id", *BASE_FEATURES
    ) == sort_rows(expected)
