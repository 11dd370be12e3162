"""Test the abuse grammar on hand-written clauses and the trained model on held-out documents."""

import random
import zlib
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from depotflow.llm import abuse_grammar, queries, toxicity
from depotflow.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tests.compare import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    prose,
    stored,
    create_text_df,
    add_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, toxic int"
# Synthetic insults and threats, mapped to the weight the grammar should assign them.
CLAUSE_SCORES = {
    "What an idiot.": 1,
    "You are an IDIOT!": 2,
    "You are kind. Some idiot is not.": 1,
    "Idiot jerk": 2.5,
    "You are not an idiot.": 0.1,
    "Not bad, but an idiot": 1,
    "The witness said that a jerk had come.": 0.15,
    "The word “moron” is rude.": 0.15,
    'An open " quote\nmoron': 1,
    "I’ll kill you": 1.4,
    "I will never hurt you.": 0.07,
    "Kill the process before you leave.": 0,
    "An oxymoron.": 0,
    "No, you idiot.": 2,
    "Idiot, jerk": 2.5,
    "I said you are a moron.": 2,
    "We are going to hurt you.": 1.4,
    "I am not going to hurt you.": 0.07,
    "The caller shouted “I will kill you”.": 0.21,
    "You deserve to die.": 1.4,
    "You don't deserve to die.": 0.07,
    "I hope you rot.": 1.4,
    "Go hurt yourself.": 1.4,
    "Don't hurt yourself.": 0.07,
    "Ich werde dich töten.": 1.4,
    "Je vais te tuer.": 1.4,
    "Te voy a matar.": 1.4,
    "You should kill the process.": 0,
    "I will help you kill the process.": 0,
    "A full scan will hurt your throughput.": 0,
    "Smoking will kill you.": 0,
    "You could hurt yourself.": 0,
}


def run(transducer, symbols):
    state, outputs, weight = 0, [], 1.0
    for symbol in symbols:
        state, output, factor = transducer[state, symbol]
        outputs = [*outputs, output]
        weight = weight * factor
    return outputs, weight


@given(st.lists(st.sampled_from(abuse_grammar.SYMBOLS)))
def test_composed_grammar_matches_transducers_applied_in_sequence(symbols):
    outputs, total_weight = symbols, 1.0
    for transducer in abuse_grammar.COMPONENT_TRANSDUCERS:
        outputs, weight = run(transducer, outputs)
        total_weight *= weight
    assert run(abuse_grammar.GRAMMAR, symbols) == (outputs, pytest.approx(total_weight))


def test_scores_depend_on_clause_context(spark):
    scored_df = score_toxicity(
        create_text_df(spark, enumerate(CLAUSE_SCORES)), ToxicityModel()
    )
    for text, abuse, score in collect_rows(scored_df, "text", "abuse", "score"):
        assert (text, abuse, score >= 0.5) == (
            text,
            pytest.approx(CLAUSE_SCORES[text]),
            CLAUSE_SCORES[text] >= 1,
        )


def test_handles_edge_case_texts_and_detects_insult_at_end_of_long_text(cluster_like):
    rows = [(None, text) for text in EDGE_CASE_TEXTS * 2]
    rows.append((1, prose(random.Random(0), 400_000) + ". You moron"))
    scored_df = score_toxicity(
        add_conflicting_columns(create_text_df(cluster_like, rows), "score", "abuse"),
        ToxicityModel({"moron": 1.0}),
    )
    *clean_rows, toxic_row = collect_rows(scored_df, "doc_id", "score", "worst_clause")
    assert len(clean_rows) == len(rows) - 1 and len(set(clean_rows)) == 1
    assert 0 < clean_rows[0][1] < 0.5 < toxic_row[1] < 1 and toxic_row[2] == "you moron"


def test_learns_stem_but_not_words_from_duplicated_text(spark):
    rng = random.Random(0)
    duplicate_text = prose(rng, 30)

    def append_insults(text):
        return f"{text} " + " ".join("zquk" + prose(rng, 1) for _ in range(6))

    corpus = [append_insults(prose(rng, 30)) for _ in range(20)] + [
        append_insults(duplicate_text) for _ in range(20)
    ]
    corpus += [prose(rng, 30) for _ in range(200)]
    labels = [(n, int(n < 40)) for n in range(240)] + [
        (0, 1),
        (1, 0),
        (2, None),
        (None, 1),
    ]
    model = fit_toxicity(
        create_text_df(spark, enumerate(corpus)),
        create_df(spark, labels, LABELS_SCHEMA),
    )
    assert model.insults.keys() - ToxicityModel().insults.keys() == {"zquk*"}
    scored_df = score_toxicity(
        create_text_df(
            spark, [(0, duplicate_text), (1, append_insults(prose(rng, 30)))]
        ),
        model,
    )
    assert collect_rows(scored_df, "doc_id", F.col("score") >= 0.5) == [
        (0, False),
        (1, True),
    ]


def test_learned_word_is_not_generalized_to_prefix(spark):
    corpus = ["pathetic"] * 20 + ["fine"] * 80
    labels = create_df(spark, [(n, int(n < 20)) for n in range(100)], LABELS_SCHEMA)
    model = fit_toxicity(create_text_df(spark, enumerate(corpus)), labels)
    assert model.insults.keys() - ToxicityModel().insults.keys() == {"pathetic"}


def fit_model(spark, toxic_texts, clean_texts, **options):
    corpus = toxic_texts + clean_texts
    labels = create_df(
        spark,
        [(n, int(n < len(toxic_texts))) for n in range(len(corpus))],
        LABELS_SCHEMA,
    )
    return fit_toxicity(create_text_df(spark, enumerate(corpus)), labels, **options)


@pytest.mark.parametrize("ending", ["", " {}"], ids=["exact", "near"])
def test_duplicates_of_long_toxic_text_do_not_displace_insults(spark, ending):
    # Synthetic insults and filler words.
    long_text = "zquk " * 10 + " ".join(f"w{n}" for n in range(8_000))
    toxic_texts = [
        f"{insult} {insult[0]}{n}" for insult in ("zquk", "vrag") for n in range(8)
    ]
    toxic_texts += [long_text + ending.format(n) for n in range(30)]
    model = fit_model(spark, toxic_texts, [f"fine f{n}" for n in range(200)])
    assert model.insults.keys() - ToxicityModel().insults.keys() == {"zquk", "vrag"}
    scored_df = score_toxicity(
        create_text_df(spark, [(0, "w1 w2"), (1, "what a vrag")]), model
    )
    assert collect_rows(scored_df, "doc_id", F.col("score") >= 0.5) == [
        (0, False),
        (1, True),
    ]


def test_duplicate_texts_count_once_towards_max_examples(spark):
    # Synthetic insults.
    toxic_texts = [f"zquk z{n}" for n in range(5)] + ["zquk table table table"]
    clean_texts = [f"fine f{n}" for n in range(30)]
    conflicting_texts = ["zquk perhaps"]
    model_with_duplicates = fit_model(
        spark,
        toxic_texts + toxic_texts[-1:] * 200 + conflicting_texts,
        clean_texts + conflicting_texts,
        max_examples=36,
    )
    assert model_with_duplicates == fit_model(spark, toxic_texts, clean_texts)


def test_batch_size_does_not_affect_model(spark, monkeypatch):
    # Synthetic insults that co-occur, tie and share stems.
    rng = random.Random(0)
    words = ["zquka", "zqukb", "vragol", "plix"]
    toxic_texts = [" ".join([*rng.choices(words, k=2), str(n)]) for n in range(20)]
    toxic_texts += [f"{word} {n}" for word in ("grob", "snek") for n in (20, 21)]
    clean_texts = [f"fine {n}" for n in range(100)] + ["fine plix"]
    single_batch_model = fit_model(spark, toxic_texts, clean_texts)
    assert {
        "zquk*",
        "vragol",
        "plix",
        "grob",
        "snek",
    } <= single_batch_model.insults.keys()
    monkeypatch.setattr(toxicity, "BATCH_TERMS", 2)
    assert fit_model(spark, toxic_texts, clean_texts) == single_batch_model


def test_uninformative_labels_leave_default_lexicon_unchanged(spark):
    docs = create_text_df(spark, [(1, "alpha"), (2, None)])
    assert (
        fit_toxicity(docs, create_df(spark, [(1, 1)], LABELS_SCHEMA)) == ToxicityModel()
    )
    assert (
        fit_toxicity(docs, create_df(spark, [(1, 1), (2, 0)], LABELS_SCHEMA)).insults
        == ToxicityModel().insults
    )


def test_held_out_precision_and_recall(spark, large_sample_dir):
    labels = dict(stored(large_sample_dir, "labels", "doc_id", "toxic"))
    predictions = collect_rows(
        queries.toxicity_scores(spark, large_sample_dir),
        "doc_id",
        "held_out",
        "predicted",
    )
    assert all(
        held_out == (zlib.crc32(b"%d" % n) % 5 == 0) for n, held_out, _ in predictions
    )
    confusion_matrix = Counter(
        (labels[n], predicted)
        for n, held_out, predicted in predictions
        if held_out and n in labels
    )
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[1, 1] >= 0.95 * (
        confusion_matrix[1, 1] + confusion_matrix[0, 1]
    )


def test_held_out_labels_do_not_leak_into_training(spark, odd_dir, tmp_path):
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    flipped_label = F.when(is_held_out, 1 - F.col("toxic")).otherwise(F.col("toxic"))
    labels = queries.read_table(spark, odd_dir, "labels").withColumn(
        "toxic", flipped_label
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    docs = queries.read_table(spark, odd_dir, "documents").select("doc_id", "text")
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_rows(queries.toxicity_scores(spark, str(tmp_path))) == collect_rows(
        queries.toxicity_scores(spark, odd_dir)
    )
