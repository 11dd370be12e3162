"""Test token-indexed URL filtering against brute-force matching of every rule to every URL."""

import random
import re

from depotflow.llm import frames
from depotflow.llm.queries import SITE_RULES
from depotflow.llm.url_filter import index_rules, apply_url_rules
from tests.compare import sort_rows, collect_rows
from tests.llm.corpus import create_df, add_conflicting_columns

RULES_SCHEMA = "verdict string, host string, path string"


def judged(spark, urls, rules):
    return apply_url_rules(
        create_df(spark, zip(urls), "url string"), create_df(spark, rules, RULES_SCHEMA)
    )


def find_best_rule_brute_force(host, path, rules):
    def matches_pattern(pattern, text):
        return re.fullmatch(
            ".*".join(map(re.escape, pattern.split("*"))), text, re.DOTALL
        )

    matching_rules = [
        ("*" not in h + p, len(h + p), verdict == "block", h + p, verdict)
        for verdict, h, p in rules
        if matches_pattern(f"*.{h}", f".{host}") and matches_pattern(f"{p}*", path)
    ]
    return max(matching_rules)[-2:] if matching_rules else (None, "allow")


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    long_path = "/en/" + "a/" * 100_000
    expected = {
        "https://WWW.Example.COM/en/x?y#z": (
            "www.example.com",
            "/en/x",
            "www.example.com/en/",
            "allow",
        ),
        "http://awww.example.com/en/": (
            "awww.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "http://example.com:80/en/": ("example.com:80", "/en/", None, "allow"),
        "http://exampleXcom/en/": ("examplexcom", "/en/", None, "allow"),
        "x://net/es/?u=http://a.com/": ("net", "/es/", "net/es/", "block"),
        "http://a.org/b.net/es/": ("a.org", "/b.net/es/", None, "allow"),
        "http://É\n.net/fr/": ("É\n.net", "/fr/", "net/fr/", "block"),
        f"http://example.com{long_path}": (
            "example.com",
            long_path,
            "example.com/en/",
            "block",
        ),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    result = judged(spark, [*expected, *expected], SITE_RULES * 2)
    assert collect_rows(result) == sort_rows(
        [(url, *values) for url, values in expected.items()] * 2
    )


def test_random_patterns_match_brute_force_when_index_is_too_large_to_broadcast(
    cluster_like, monkeypatch
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", 0)
    rng = random.Random(0)

    def generate_text(special_chars, max_parts):
        return "".join(
            rng.choices(["a", "b", "cd", *special_chars], k=rng.randint(2, max_parts))
        )

    host_path_pairs = [
        (generate_text("..-", 6), "/" + generate_text("//.(+\\$", 6))
        for _ in range(600)
    ]
    rules = [
        (
            rng.choice(["allow", "block"]),
            generate_text(".-*", 3),
            "/" + generate_text("/.(+\\$**", 3),
        )
        for _ in range(400)
    ]
    expected = [
        (*pair, *find_best_rule_brute_force(*pair, rules)) for pair in host_path_pairs
    ]
    result = judged(
        cluster_like, [f"http://{host}{path}" for host, path in host_path_pairs], rules
    )
    assert collect_rows(result.drop("url")) == sort_rows(expected)
    assert len({row[2] for row in expected}) > 40


def test_indexes_rule_by_rarest_complete_token(spark):
    tokens = create_df(
        spark, zip(["com"] * 9 + ["shop"] * 5 + ["en"] * 2), "token string"
    )
    rules = [
        ("block", "shop.com", "/en/"),
        ("block", "shop.com", "/en"),
        ("block", "*shop*", None),
    ]
    assert collect_rows(
        index_rules(create_df(spark, rules, RULES_SCHEMA), tokens), "rule", "token"
    ) == [
        ("*shop*", ""),
        ("shop.com/en", "shop"),
        ("shop.com/en/", "en"),
    ]


def test_handles_null_rules_empty_rules_and_conflicting_columns(spark):
    pages = add_conflicting_columns(
        create_df(spark, [("http://a/b",)], "url string"), "Host", "verdict", "token"
    )
    rules = create_df(spark, [("block", None, None), (None, "a", "/b")], RULES_SCHEMA)
    row = apply_url_rules(pages, rules).first().asDict()
    expected = {
        "url": "http://a/b",
        "host": "a",
        "path": "/b",
        "rule": "*",
        "verdict": "block",
    }
    assert row == expected | dict.fromkeys(("token", "row", "a.`b"), "mine")
    empty_rules_result = apply_url_rules(pages, rules.limit(0), "block")
    assert collect_rows(empty_rules_result, "rule", "verdict") == [(None, "block")]
