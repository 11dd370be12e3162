"""Test anchor-based passage deduplication against a brute-force comparison of all windows."""

import random

import pytest
from pyspark.sql import functions as F

from depotflow.llm import frames, passages
from depotflow.llm.passages import DifferenceCover, remove_repeated_passages
from tests.compare import sort_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    get_executed_plan,
    prose,
    create_text_df,
    add_conflicting_columns,
    split_words,
)


def remove_passages_brute_force(rows, window):
    def iter_windows(words):
        return enumerate(zip(*(words[offset:] for offset in range(window))))

    min_doc_ids = {}
    for doc_id, text in rows:
        for _, ngram in iter_windows(split_words(text) if doc_id is not None else []):
            min_doc_ids[ngram] = min(doc_id, min_doc_ids.get(ngram, doc_id))
    for doc_id, text in rows:
        words, removed_positions = split_words(text), set()
        for start, ngram in iter_windows(words):
            if doc_id is not None and min_doc_ids[ngram] < doc_id:
                removed_positions.update(range(start, start + window))
        yield doc_id, len(words), len(removed_positions), [
            w for i, w in enumerate(words) if i not in removed_positions
        ]


def assert_matches_brute_force(docs, rows, window, cover=DifferenceCover()):
    result = collect_rows(
        remove_repeated_passages(docs, window, cover),
        "doc_id",
        "n_words",
        "n_removed",
        "text",
    )
    assert sort_rows((*row[:3], split_words(row[3])) for row in result) == sort_rows(
        remove_passages_brute_force(rows, window)
    )


def test_detects_single_window_passage_at_every_offset_pair(spark):
    rng, rows = random.Random(0), []
    for first_offset in range(31):
        for second_offset in range(31):
            passage = prose(rng, 50)
            rows += [
                (len(rows) + n, f"{prose(rng, offset)} {passage}")
                for n, offset in enumerate((first_offset, second_offset))
            ]
    removed_counts = collect_rows(
        remove_repeated_passages(create_text_df(spark, rows)), "doc_id", "n_removed"
    )
    assert removed_counts == [(doc_id, 50 * (doc_id % 2)) for doc_id, _ in rows]


@pytest.mark.parametrize(
    ("session", "pilot_share", "broadcast_bytes"),
    [
        ("spark", 0.0, 2**24),
        ("spark", 1.0, 2**24),
        ("cluster_like", 0.0, 2**24),
        ("cluster_like", 0.5, 0),
    ],
)
def test_handles_dense_overlaps_with_duplicate_and_null_ids(
    request, monkeypatch, session, pilot_share, broadcast_bytes
):
    monkeypatch.setattr(passages, "PILOT_SHARE", pilot_share)
    monkeypatch.setattr(passages, "FREQUENT_ROWS", 2)
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(1)
    rows = [
        (
            rng.choice([None, *range(-5, 60)]),
            " ".join(rng.choices("ab", k=rng.randrange(40))),
        )
        for _ in range(120)
    ]
    rows += rng.sample(rows, 10) + [(rng.randrange(60), text) for _, text in rows[:20]]
    assert_matches_brute_force(
        create_text_df(request.getfixturevalue(session), rows),
        rows,
        10,
        DifferenceCover(7, (0, 1, 3)),
    )


def test_handles_edge_case_long_and_heavily_duplicated_texts(cluster_like):
    rng = random.Random(2)
    passage = prose(rng, 70)
    short_passage = prose(rng, 49)
    long_text = prose(rng, 30_000)
    corpus = [
        *EDGE_CASE_TEXTS * 2,
        long_text,
        f"{long_text[7000:90_000]} end",
        "echo " * 5000,
        "echo\n" * 50,
    ]
    corpus += [
        f"{prose(rng, n)} {passage} {prose(rng, 3)} {short_passage}" for n in range(40)
    ]
    corpus += (
        [passage.replace(" ", "\t\n")] * 30
        + [short_passage] * 2
        + [f"{prose(rng, 60)} " * 2]
    )
    rows = list(enumerate(corpus))
    assert_matches_brute_force(
        add_conflicting_columns(
            create_text_df(cluster_like, rows), "digest", "hash", "n_words"
        ),
        rows,
        50,
    )


def test_frequent_passage_does_not_skew_shuffle(cluster_like, monkeypatch):
    rng = random.Random(3)
    original_settle = passages._settle
    captured_dfs = []
    passage = prose(rng, 55)
    duplicate_text = prose(rng, 60)
    corpus = [f"{prose(rng, n % 31)} {passage} {n}" for n in range(1200)] + [
        duplicate_text
    ] * 1200
    rows = list(enumerate(rng.sample(corpus, len(corpus))))
    monkeypatch.setattr(passages, "PILOT_SHARE", 0.25)
    monkeypatch.setattr(passages, "FREQUENT_ROWS", 4)
    monkeypatch.setattr(
        passages,
        "_settle",
        lambda *args: captured_dfs.append(original_settle(*args)) or captured_dfs[-1],
    )
    assert_matches_brute_force(create_text_df(cluster_like, rows), rows, 50)
    for occurrences_df in captured_dfs:
        hash_counts = occurrences_df.filter("hash IS NOT NULL").groupBy("hash").count()
        assert hash_counts.agg(F.max("count")).first()[0] <= 32


def test_handles_many_shared_windows_in_single_partition(spark):
    first, second = (prose(random.Random(seed), 40_000) for seed in (0, 1))
    rows = list(
        enumerate([first, f"x {first}", second, f"{second} y", f"z {second[:99_999]}"])
    )
    assert_matches_brute_force(create_text_df(spark, rows).coalesce(1), rows, 50)


def test_reports_removed_spans_and_preserves_remaining_whitespace(spark):
    rows = [(1, "a b c d"), (2, " x\na  b c\td y\r\nb c d")]
    result = remove_repeated_passages(
        create_text_df(spark, rows), 3, DifferenceCover(3, (0, 1))
    )
    assert collect_rows(result.filter("doc_id = 2"), "text", "removed") == [
        (" x\ny\r\n", [{"start": 1, "end": 5}, {"start": 6, "end": 9}])
    ]


def test_texts_are_shuffled_once(cluster_like, odd_dir):
    plan = get_executed_plan(
        remove_repeated_passages(
            cluster_like.read.parquet(f"{odd_dir}/documents.parquet")
        )
    )
    assert any(
        "ReusedExchange" in line and "text#" in line for line in plan.splitlines()
    )


def test_rejects_incomplete_difference_cover():
    with pytest.raises(ValueError):
        DifferenceCover(7, (0, 1, 2))
