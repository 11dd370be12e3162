"""Score text toxicity from the clauses matched by `abuse_grammar`.

The grammar is fixed. Training learns two things from the labels: additional insult words and
stems, and the logistic regression coefficients that map clause weights to a probability.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotflow.llm import abuse_grammar as grammar
from depotflow.llm.frames import (
    get_consistent_labels,
    add_text_fields,
    broadcast_if_fits,
    sliced_udf,
    estimate_row_bytes,
    sanitize_text,
)
from depotflow.session import materialize

STEM_LENGTHS = range(4, 10)
# Number of candidate terms collected to the driver per batch. Does not affect the results.
BATCH_TERMS = 256
_MATCHES = pa.struct(
    {
        "n_clauses": pa.int64(),
        "abuse": pa.float64(),
        "abuse_density": pa.float64(),
        "worst_clause": pa.string(),
    }
)
# Strength of the L2 regularization towards the default coefficients.
_PRIOR_PRECISION = 0.5


@dataclass(frozen=True)
class ToxicityModel:
    """Insult weights and logistic coefficients. `stem*` matches any longer word with that prefix.

    The defaults need no training: a single plain insult or threat against a person scores as toxic.
    """

    insults: dict[str, float] = field(
        default_factory=lambda: dict.fromkeys(grammar.COMMON_INSULTS.split(), 1.0)
    )
    coefficients: tuple[float, ...] = (-3.0, 5.0, 0.0)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity `score` from 0 to 1, computed from the full `text` column only.

    Also adds the match details: n_clauses, `abuse` (total clause weight), abuse_density (weight per
    100 tokens) and worst_clause. Null or empty text gets the same score as any text with no match.
    Duplicate rows are preserved, as are other columns unless an output column overwrites them.
    Requires no shuffle, and memory usage scales with the longest text.
    """
    log_odds = sum(
        weight * value for weight, value in zip(model.coefficients, _feature_columns())
    )
    return _add_abuse_matches(docs, model.insults).withColumn(
        "score", 1 / (1 + F.exp(-log_odds))
    )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> ToxicityModel:
    """Train a model on the `docs` that have `labels` (doc_id, toxic), where 1 means toxic.

    Documents are deduplicated by doc_id and, except for single-word texts, by content. Null labels
    are ignored, as are labels that conflict within a doc_id or across duplicates. At most
    `max_examples` of the remaining documents are sampled by doc_id hash, and all their words and
    stems are candidate insults. Returns the default model unless both classes are present.
    """
    examples = materialize(_select_training_examples(docs, labels, max_examples))
    default_model = ToxicityModel()
    toxic_ratio = examples.agg(F.avg("label")).first()[0]
    if toxic_ratio in (None, 0, 1):
        return default_model
    insults = default_model.insults | _learn_insults(examples, toxic_ratio)
    rows = (
        _add_abuse_matches(examples, insults)
        .select("label", *_feature_columns())
        .collect()
    )
    data = np.array(sorted(rows), float)
    return ToxicityModel(
        insults,
        _fit_logistic_regression(data[:, 1:], data[:, 0], default_model.coefficients),
    )


def _select_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample (doc_id, label, text) rows, deduplicating first so duplicates don't fill the limit."""
    texts = docs.select("doc_id", sanitize_text().alias("text"))
    digest = F.unhex(F.sha2("text", 256))
    # Duplicates don't reveal which word is toxic, but a label on a single word is direct evidence.
    single_word_doc_id = F.when(F.col("text").rlike(r"(?U)^\w++\z"), F.col("doc_id"))
    sample = (
        texts.select("doc_id", F.struct(digest, single_word_doc_id).alias("content"))
        .groupBy("doc_id")
        .agg(F.max("content").alias("content"))
        .join(get_consistent_labels(labels, "toxic"), "doc_id")
        .groupBy("content")
        .agg(F.min("doc_id").alias("doc_id"), F.avg("label").alias("label"))
        .filter(F.col("label").isin(0, 1))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    return (
        texts.join(
            F.broadcast(sample.select("doc_id", F.col("label").cast("int"))), "doc_id"
        )
        .groupBy("doc_id", "label")
        .agg(F.max_by("text", digest).alias("text"))
    )


def _feature_columns() -> list[Column]:
    return [F.lit(1.0), F.log1p("abuse"), F.log1p("abuse_density")]


def _add_abuse_matches(docs: DataFrame, insults: dict[str, float]) -> DataFrame:
    insult_prefixes = {term[: STEM_LENGTHS[0]] for term in insults}

    def classify_token(token: str) -> tuple[str, float]:
        if (
            token in grammar.CUE_SYMBOLS
            or token[: STEM_LENGTHS[0]] not in insult_prefixes
        ):
            return grammar.CUE_SYMBOLS.get(token, grammar.OTHER), 1.0
        weight = max(insults.get(term, 0.0) for term in _word_and_stems(token))
        return grammar.INSULT if weight else grammar.OTHER, weight

    def match_clauses(texts: pa.Array) -> pa.Array:
        classify_cached = cache(classify_token)
        matches = []
        for tokens in map(grammar.tokenize, texts.to_pylist()):
            clauses = list(grammar.find_abusive_clauses(tokens, classify_cached))
            total_weight = sum(weight for weight, _ in clauses)
            worst_clause = max(clauses)[1] if clauses else None
            matches.append(
                (
                    len(clauses),
                    total_weight,
                    100 * total_weight / len(tokens),
                    worst_clause,
                )
            )
        return pa.array(matches, _MATCHES)

    schema = "n_clauses long, abuse double, abuse_density double, worst_clause string"
    return add_text_fields(docs, match_clauses, schema)


def _word_and_stems(word: str) -> list[str]:
    """Return the word followed by its prefix stems, each ending in `*`."""
    return [
        word,
        *(word[:length] + "*" for length in STEM_LENGTHS if length < len(word)),
    ]


def _count_terms(texts: pa.Array) -> pa.Array:
    counts = []
    for tokens in map(grammar.tokenize, texts.to_pylist()):
        words = (token for token in tokens if token not in grammar.CUE_SYMBOLS)
        counts.append(
            list(
                Counter(
                    term for word in words for term in _word_and_stems(word)
                ).items()
            )
        )
    return pa.array(counts, pa.map_(pa.string(), pa.int32()))


def _learn_insults(examples: DataFrame, toxic_ratio: float) -> dict[str, float]:
    """Select and weight insults from the terms that occur mostly in toxic examples."""
    terms = F.explode(sliced_udf(_count_terms, "map<string,int>")("text")).alias(
        "term", "times"
    )
    occurrences = examples.select("doc_id", "label", terms)
    # Upweight clean examples when toxic ones are common, so that only discriminative terms qualify.
    clean_weight = max(1.0, 4 * toxic_ratio / (1 - toxic_ratio))
    label = F.col("label")
    toxic_count = F.col("toxic")
    clean_count = F.col("clean")
    candidates = (
        occurrences.groupBy("term")
        .agg(
            F.sum(label).alias("toxic"),
            (clean_weight * F.sum(1 - label)).alias("clean"),
        )
        .filter((toxic_count >= 2) & (toxic_count > clean_count))
    )
    inverted_index = materialize(
        occurrences.filter(label == 1)
        .join(broadcast_if_fits(candidates, estimate_row_bytes("term")), "term")
        .groupBy("term", "toxic", "clean")
        .agg(F.sort_array(F.collect_list(F.struct("doc_id", "times"))).alias("uses"))
    )
    toxic_ids = np.unique(
        examples.filter(label == 1).select("doc_id").toArrow()["doc_id"]
    )
    insults = {}
    for term, weight in _select_terms_greedily(inverted_index, toxic_ids):
        # Skip a stem seen only in one known insult, as it would just generalize to unseen words.
        if not any(
            insults[known] == weight
            for known in insults
            if term in _word_and_stems(known)
        ):
            insults[term] = weight
    return insults


def _select_terms_greedily(
    candidates: DataFrame, ids: np.ndarray
) -> Iterator[tuple[str, float]]:
    """Greedily yield (term, weight) while toxic coverage outweighs the matches in clean examples.

    Each occurrence of a selected term halves its example's residual (unexplained) weight. This
    excludes words that merely co-occur with insults, as in near-duplicates of one toxic text. Ties
    go to the earlier term. Gains never increase, so a term that still ranks at or above the batch
    cutoff beats every unfetched term. Once no term in the batch does, all candidates are re-ranked.
    """
    residuals, selected = np.ones(len(ids)), []
    while batch := _top_terms_by_gain(
        candidates.filter(~F.col("term").isin(selected)), ids, residuals
    ):
        occurrences = term_idx, example_idx, coverage = _unpack_term_occurrences(
            batch["uses"].combine_chunks(), ids
        )
        toxic_counts = batch["toxic"].to_numpy()
        clean_counts = batch["clean"].to_numpy()
        cutoff = min((gain, -i) for i, gain in enumerate(batch["gain"].to_pylist()))
        available = np.ones(len(batch), bool)
        while available.any():
            gains = np.where(
                available, _compute_gains(occurrences, clean_counts, residuals), -np.inf
            )
            best = int(gains.argmax())
            if len(batch) == BATCH_TERMS and (gains[best], -best) < cutoff:
                break
            if gains[best] <= 0.5:
                return
            selected.append(batch["term"][best].as_py())
            yield selected[-1], float(
                toxic_counts[best] / (toxic_counts + clean_counts + 1)[best]
            )
            residuals[example_idx[term_idx == best]] *= 1 - coverage[term_idx == best]
            available[best] = False


def _top_terms_by_gain(
    candidates: DataFrame, ids: np.ndarray, residuals: np.ndarray
) -> pa.Table:
    """Collect the batch with the highest `gain`, sorted words before stems, then longest first."""

    @F.arrow_udf("double")
    def gain_udf(occurrences: pa.Array, clean_counts: pa.Array) -> pa.Array:
        return pa.array(
            _compute_gains(
                _unpack_term_occurrences(occurrences, ids),
                clean_counts.to_numpy(),
                residuals,
            )
        )

    tiebreakers = F.col("term").endswith("*"), -F.length("term"), "term"
    ranked = candidates.withColumn("gain", gain_udf("uses", "clean")).orderBy(
        F.desc("gain"), *tiebreakers
    )
    return ranked.limit(BATCH_TERMS).orderBy(*tiebreakers).toArrow()


def _unpack_term_occurrences(
    occurrences: pa.Array, ids: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Flatten occurrences into arrays of term index, example index in `ids` and coverage."""
    doc_ids, counts = (np.asarray(values) for values in occurrences.flatten().flatten())
    return (
        occurrences.value_parent_indices().to_numpy(),
        np.searchsorted(ids, doc_ids),
        1 - 0.5**counts,
    )


def _compute_gains(
    occurrences: tuple[np.ndarray, ...], clean_counts: np.ndarray, residuals: np.ndarray
) -> np.ndarray:
    """Return each term's marginal coverage minus a penalty for the clean examples it matches."""
    term_idx, example_idx, coverage = occurrences
    return np.bincount(term_idx, residuals[example_idx] * coverage) - clean_counts / 2


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, prior: tuple[float, ...]
) -> tuple[float, ...]:
    """Fit coefficients regularized towards `prior`. A quadratic bound prevents overshooting."""
    prior_precision = _PRIOR_PRECISION * np.eye(len(prior))
    weights = np.array(prior)
    rhs = features.T @ (labels - 0.5) + prior_precision @ weights
    for _ in range(500):
        margin = np.maximum(np.abs(features @ weights), 1e-9)
        curvature = np.tanh(margin / 2) / (2 * margin)
        weights = np.linalg.solve(
            (features.T * curvature) @ features + prior_precision, rhs
        )
    return tuple(weights.tolist())
