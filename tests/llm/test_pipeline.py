"""Test the corpus pipeline stages individually and end to end."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from corpus_pipeline import DOCUMENT_COLUMNS, STAGES
from depotflow.llm.bpe import decode_tokens
from depotflow.llm.queries import load_standard_tokenizer
from tests.compare import collect_rows
from tests.llm.corpus import DOCUMENTS_SCHEMA, create_df, prose, add_conflicting_columns

LONG_TEXT = prose(random.Random(0), 60_000)
PLAIN = prose(random.Random(1), 30)
EDGE_CASE_ROWS = [
    (1, None, "en", "s"),
    (2, "", "en", "s"),
    (None, LONG_TEXT, None, "s"),
]
EDGE_CASE_ROWS += [(3, PLAIN, "en", "s")] * 2


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = random.Random(0)
    bodies = {n: prose(rng, 400) for n in range(150)}
    rows = [
        (n, f"Accept our cookies\n{body}", "en", "ab"[n // 100])
        for n, body in bodies.items()
    ]
    rejected_texts = ["too short", bodies[0].replace(" ", " ### "), bodies[120].title()]
    rows += [(n, text, "en", "a") for n, text in enumerate(rejected_texts, 200)]
    create_df(spark, rows, DOCUMENTS_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    labels = create_df(
        spark, [(n, int(n < 200)) for n, *_ in rows[:-1]], "doc_id long, quality int"
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")

    tokens = corpus_pipeline.run(spark, str(tmp_path))
    result = collect_rows(
        decode_tokens(tokens, load_standard_tokenizer(spark)),
        "doc_id",
        "source",
        "decoded",
    )
    assert all(text.decode() == bodies[doc_id] for doc_id, _, text in result)
    assert Counter(source for _, source, _ in result) == {"a": 50, "b": 100}


@pytest.mark.parametrize(
    ("stage", "kept_ids"),
    [
        ("quality_rules", [None, 3, 3]),
        ("line_dedup", [None, 1, 2, 3, 3]),
        ("simhash_near_dedup", [None, 1, 3]),
        ("source_mixing", [None, 1, 2, 3, 3]),
        ("bpe_encoding", [None, 1, 2, 3, 3]),
    ],
)
def test_stage_handles_edge_case_rows(spark, odd_dir, stage, kept_ids):
    docs = add_conflicting_columns(
        create_df(spark, EDGE_CASE_ROWS, DOCUMENTS_SCHEMA),
        "kept",
        "lines",
        "node",
        "size",
        "tokens",
    )
    result = dict(STAGES)[stage](spark, docs, odd_dir)
    assert collect_rows(result, "doc_id") == list(zip(kept_ids))
    if stage != STAGES[-1][0]:
        assert result.dtypes == docs.select(*DOCUMENT_COLUMNS).dtypes


def test_drops_boilerplate_only_documents(spark, odd_dir):
    rows = [(n, "menu\n" + "own"[:n] * n, None, None, 99) for n in range(5)]
    cleaned_df = corpus_pipeline.strip_boilerplate(
        spark, create_df(spark, rows, DOCUMENTS_SCHEMA), odd_dir
    )
    assert collect_rows(cleaned_df, "doc_id", "n_chars") == [
        (1, 1),
        (2, 4),
        (3, 9),
        (4, 12),
    ]


def test_keeps_one_copy_of_heavily_duplicated_text(spark, odd_dir):
    rng = random.Random(2)
    bodies = [prose(rng, 30) for _ in range(10)] + [PLAIN] * 20
    rows = [(n, f"menu\n{body}", "en", "s") for n, body in enumerate(bodies)]
    cleaned_df = corpus_pipeline.strip_boilerplate(
        spark, create_df(spark, rows, DOCUMENTS_SCHEMA), odd_dir
    )
    deduplicated_df = corpus_pipeline.keep_one_of_each(spark, cleaned_df, odd_dir)
    assert collect_rows(deduplicated_df, "doc_id", "text") == list(
        enumerate(bodies[:11])
    )


def test_pipeline_handles_dirty_and_empty_tables(spark, odd_dir, no_rows_dir):
    assert corpus_pipeline.run(spark, odd_dir).count() > 100
    assert corpus_pipeline.run(spark, no_rows_dir).count() == 0
