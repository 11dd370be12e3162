"""Allow or block URLs by pattern rules, using only built-in DataFrame functions.

To avoid a cross join of rules and URLs, each rule is indexed by one token that any matching URL
must contain: its literal token that appears in the fewest URLs. URLs are joined to this index on
their tokens, and regular expressions are evaluated only for the resulting candidate rules.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotflow.llm.frames import (
    broadcast_if_fits,
    pack_other_columns,
    estimate_row_bytes,
)
from depotflow.operators.joins import skew_safe_join

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Added to every URL's tokens, and used as the index key for rules with no literal token.
_WILDCARD_TOKEN = ""


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host (first `://` up to `/`, `?` or `#`), or an empty string."""
    return _lower_ascii(
        F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, 1)
    )


def url_path(url: Column | str) -> Column:
    """Extract the path (after the host, up to `?` or `#`), or an empty string."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, 2)


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add host, path, rule and verdict columns to `pages`, based on its `url` column.

    `rules` has host, path and verdict. A rule matches its host and all subdomains when its path is
    a prefix of the URL's path; `*` in either part matches any characters within that part. Rules
    without `*` take precedence, then the longest rule, then `block`. `rule` is the host and path of
    the best match. If nothing matches, it is null and the verdict is `default`.

    A null url, or one without `://`, has an empty host and path. A null or empty host or path in a
    rule matches everything; rules with a null verdict are ignored. Duplicate pages are preserved,
    rules are deduplicated, and other columns are kept unless an output column overwrites them.
    """
    url_keys = ["host", "path"]
    urls = pages.select(
        pack_other_columns(pages, *url_keys, "rule", "verdict"),
        url_host("url").alias("host"),
        url_path("url").alias("path"),
    )
    host_and_path = F.concat(*url_keys)
    token_array = F.array_union(
        F.split(host_and_path, "[^A-Za-z0-9]+"), F.array(F.lit(_WILDCARD_TOKEN))
    )
    url_tokens = urls.select(*url_keys, F.explode(token_array).alias("token"))
    precedence = F.struct(
        ~F.col("rule").contains("*"),
        F.length("rule"),
        F.col("verdict") == "block",
        "rule",
        "verdict",
    )
    best_matches = (
        url_tokens.join(index_rules(rules, url_tokens), "token")
        .filter(F.regexp_like(host_and_path, "expression"))
        .groupBy(*url_keys)
        .agg(F.max(precedence).alias("winner"))
    )
    verdict = F.coalesce("winner.verdict", F.lit(default)).alias("verdict")
    return skew_safe_join(urls, best_matches, url_keys).select(
        "row.*", *url_keys, "winner.rule", verdict
    )


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Return each rule with its verdict, regex `expression` and rarest `token` among the URLs."""
    host = F.coalesce(F.nullif(_lower_ascii(F.col("host")), F.lit("")), F.lit("*"))
    path = F.coalesce("path", F.lit(""))
    # A token next to a wildcard or at the end of the path prefix may be only part of a URL token.
    rule_tokens = F.split(
        F.concat(host, F.lit("/"), path, F.lit("*")), "[^A-Za-z0-9*]+"
    )
    literal_tokens = F.filter(
        rule_tokens, lambda token: (token != "") & ~token.contains("*")
    )
    candidates = (
        rules.filter(F.col("verdict").isNotNull())
        .select(
            F.concat(host, path).alias("rule"),
            "verdict",
            _build_rule_regex(host, path).alias("expression"),
            F.explode_outer(literal_tokens).alias("token"),
        )
        .fillna({"token": _WILDCARD_TOKEN})
    )
    distinct_tokens = broadcast_if_fits(
        candidates.select("token").distinct(), estimate_row_bytes("token")
    )
    frequencies = (
        url_tokens.join(distinct_tokens, "token", "semi").groupBy("token").count()
    )
    rarest_first = F.struct(F.coalesce("count", F.lit(0)), -F.length("token"), "token")
    index = (
        skew_safe_join(candidates, frequencies, ["token"])
        .groupBy("rule", "verdict", "expression")
        .agg(F.min_by("token", rarest_first).alias("token"))
    )
    return broadcast_if_fits(index, estimate_row_bytes(*index.columns))


def _build_rule_regex(host: Column, path: Column) -> Column:
    """Build the regex that matches a rule against a URL's concatenated host and path."""

    def escape_literals(pattern: Column) -> Column:
        return F.regexp_replace(pattern, r"[\p{Punct}&&[^*]]", r"\\$0")

    return F.concat(
        F.lit(r"(?s)^(?:[^/]*\.)?"),
        F.regexp_replace(escape_literals(host), r"\*+", "[^/]*"),
        F.lit("(?![^/])"),
        # The first match after a wildcard suffices; atomic groups avoid backtracking on long paths.
        F.regexp_replace(escape_literals(path), r"\*+([^*]*)", "(?>.*?$1)"),
    )


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
