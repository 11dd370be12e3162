"""Tests for BPE encoding against tiktoken and for round-trip decoding."""

import base64
import hashlib
import os
import random
import struct
import unicodedata
from pathlib import Path

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from depotflow.llm import bpe, queries
from depotflow.llm.bpe import Tokenizer, decode_tokens, encode_texts, unpack_token_ids
from depotflow.llm.perfect_hash import PerfectHash
from tests.compare import sort_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    prose,
    stored,
    create_text_df,
    add_conflicting_columns,
)

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def tokenizer(spark):
    return queries.load_standard_tokenizer(spark)


@pytest.fixture(scope="module")
def expected_ids():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
        .read_text()
        .splitlines()
    )
    return build_reference_encoder(
        {base64.b64decode(token): int(rank) for token, rank in map(str.split, lines)}
    )


def build_reference_encoder(ranks):
    options = dict(pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    return tiktoken.Encoding("public", **options).encode_ordinary


def pack_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


@given(st.sets(st.binary(max_size=6), min_size=1, max_size=300))
@settings(deadline=None)
def test_hash_is_minimal_and_perfect(keys):
    table = PerfectHash(list(keys))
    assert sorted(table.slots(list(keys))) == list(range(len(keys)))
    assert 0 <= table.slots([b"not among the keys"])[0] < len(keys)


@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.text("ab", max_size=40),
)
@settings(deadline=None, max_examples=200)
def test_merge_order_matches_tiktoken_for_any_vocabulary(tokens, text):
    ranks = BYTE_RANKS | {
        token.encode(): rank for rank, token in enumerate(tokens, 256)
    }
    assert Tokenizer(ranks).encode([text]) == [
        pack_token_ids(build_reference_encoder(ranks)(text))
    ]


def test_assigned_unicode_characters_match_tiktoken(tokenizer, expected_ids):
    assigned_chars = [
        c
        for c in map(chr, range(0x20000))
        if unicodedata.category(c) not in ("Cn", "Cs")
    ]
    text = "".join(f" {character}'s" for character in assigned_chars)
    assert tokenizer.encode([text]) == [pack_token_ids(expected_ids(text))]


def test_pre_token_cache_eviction_does_not_change_output(
    tokenizer, expected_ids, monkeypatch
):
    monkeypatch.setattr(bpe, "_MEMO_BYTES", 0)
    for text in ("first unheardof words", "unheardof again", "words"):
        assert tokenizer.encode([text]) == [pack_token_ids(expected_ids(text))]


def test_round_trips_edge_case_and_long_texts(cluster_like, tokenizer, expected_ids):
    long_texts = [prose(random.Random(0), 50_000), "ab" * 20_000, " " * 9_999 + "x"]
    rows = [
        (None, text)
        for text in [*EDGE_CASE_TEXTS * 2, "<|endoftext|> it's  \n\n", *long_texts]
    ]
    encoded_df = encode_texts(
        add_conflicting_columns(
            create_text_df(cluster_like, rows), "tokens", "decoded"
        ),
        tokenizer,
    )
    result_df = decode_tokens(encoded_df, tokenizer).select(
        "text", unpack_token_ids("tokens"), "n_tokens", "decoded", "row"
    )
    assert collect_rows(result_df) == sort_rows(
        (text, ids := expected_ids(text or ""), len(ids), (text or "").encode(), "mine")
        for _, text in rows
    )


def test_replaces_malformed_utf8_bytes(spark, tokenizer, expected_ids):
    # The text is deliberately invalid UTF-8.
    docs_df = spark.range(1).select(F.lit(b"a\xffb").cast("string").alias("text"))
    assert collect_rows(encode_texts(docs_df, tokenizer), "tokens") == [
        (pack_token_ids(expected_ids("a\ufffdb")),)
    ]


def test_decode_handles_null_tokens_and_unknown_ids(spark):
    rows = [
        (0, None),
        (1, pack_token_ids([65, 200])),
        (2, pack_token_ids([65, 256])),
        (3, pack_token_ids([2**32 - 1])),
    ]
    decoded_df = decode_tokens(
        create_df(spark, rows, "n int, tokens binary"),
        Tokenizer(BYTE_RANKS | {b"ab": 300}),
    )
    assert collect_rows(decoded_df, "n", "decoded") == [
        (0, b""),
        (1, b"A\xc8"),
        (2, None),
        (3, None),
    ]


@pytest.mark.parametrize(
    "ranks", [{b"a": 0}, BYTE_RANKS | {b"ab": 0}, BYTE_RANKS | {b"ab": 2**31}]
)
def test_rejects_invalid_vocabularies(ranks):
    with pytest.raises(ValueError):
        Tokenizer(ranks)


def test_round_trip_digests_match_reference_on_sample_data(
    spark, sample_dir, expected_ids
):
    expected = []
    for doc_id, text in stored(sample_dir, "documents", "doc_id", "text"):
        ids = expected_ids(text)
        digests = (
            hashlib.sha256(content).hexdigest()
            for content in (pack_token_ids(ids), text.encode())
        )
        expected.append((doc_id, len(ids), *digests))
    assert collect_rows(queries.token_round_trip(spark, sample_dir)) == sort_rows(
        expected
    )
