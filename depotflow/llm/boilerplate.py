"""Remove lines that a site repeats across its pages, using only built-in DataFrame functions.

Only line hashes are shuffled, after partial aggregation within each task. A site's boilerplate list
is bounded by its mean lines per page divided by `max_ratio`, so it stays small. The lists are then
joined to the pages, which are filtered within their existing partitions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotflow.llm.frames import (
    broadcast_if_fits,
    pack_other_columns,
    estimate_row_bytes,
)
from depotflow.llm.words import WHITE_SPACE
from depotflow.operators.joins import skew_safe_join


def drop_boilerplate(
    pages: DataFrame,
    site: Column | str,
    max_ratio: float = 0.02,
    min_copies: int = 5,
    count_copies: bool = True,
) -> DataFrame:
    """Remove lines from `text` that appear on more than `max_ratio` of the site's pages.

    `site` identifies a page's host, for example `url_host("url")`. To avoid removing all content
    from small sites, a line must also appear on two pages with different lines, or on `min_copies`
    duplicate pages. Lines are split on line feeds and compared with surrounding whitespace trimmed;
    blank lines are always kept. Adds `n_lines` and `n_dropped_lines`.

    Each line is counted once per page, and duplicate rows count as separate pages. A null site is
    treated as its own group. A null text stays null, has no lines and still counts as a page. Other
    columns are preserved unless an added column has the same name.

    A text that is duplicated often enough within a site therefore loses every line in every copy.
    If one copy should be retained, set `count_copies=False`: a site's pages with the same lines are
    then counted once.
    """
    if not 0 < max_ratio <= 1:
        raise ValueError("max_ratio must be above 0 and at most 1")
    split_pages = pages.select(
        pack_other_columns(pages, "text", "n_lines", "n_dropped_lines"),
        (F.col(site) if isinstance(site, str) else site).cast("string").alias("site"),
        F.split("text", "\n").alias("lines"),
    )
    line_hashes = F.array_except(
        F.transform("lines", _line_hash), F.array(_line_hash(F.lit("")))
    )
    hashed_pages = split_pages.select("site", line_hashes.alias("hashes"))
    if not count_copies:
        hashed_pages = hashed_pages.distinct()
    site_boilerplate = _collect_boilerplate_hashes(hashed_pages, max_ratio, min_copies)
    site_boilerplate = broadcast_if_fits(
        site_boilerplate, estimate_row_bytes("site") + 8 * F.size("boilerplate")
    )
    content_lines = F.filter("lines", lambda line: ~_is_boilerplate(_line_hash(line)))

    def count_lines(column: str) -> Column:
        return F.coalesce(F.array_size(column), F.lit(0)).cast("long")

    return (
        skew_safe_join(split_pages, site_boilerplate, ["site"])
        .withColumn("kept", content_lines)
        .select(
            "row.*",
            F.array_join("kept", "\n").alias("text"),
            count_lines("lines").alias("n_lines"),
            (count_lines("lines") - count_lines("kept")).alias("n_dropped_lines"),
        )
    )


def _collect_boilerplate_hashes(
    pages: DataFrame, max_ratio: float, min_copies: int
) -> DataFrame:
    """Return each site's sorted `boilerplate` hashes and the `strides` for binary-searching them."""
    # Use explode_outer: plain explode pushes a filter down to the scan, which rehashes every line.
    repeated_lines = (
        pages.withColumn("body", F.xxhash64("hashes"))
        .select("site", "body", F.explode_outer("hashes").alias("line"))
        .filter(F.col("line").isNotNull())
        .groupBy("site", "line")
        .agg(
            F.count("*").alias("pages"),
            (F.min("body") != F.max("body")).alias("shared"),
        )
        .filter(F.col("shared") | (F.col("pages") >= min_copies))
    )
    page_counts = pages.groupBy("site").agg(F.count("*").alias("site_pages"))
    stride_exponents = F.sequence(F.ceil(F.log2(F.count("*"))), F.lit(0), F.lit(-1))
    return (
        skew_safe_join(repeated_lines, page_counts, ["site"], "inner")
        .filter(F.col("pages") / F.col("site_pages") > max_ratio)
        .groupBy("site")
        .agg(
            F.sort_array(F.collect_list("line")).alias("boilerplate"),
            F.transform(
                stride_exponents, lambda exponent: F.pow(2, exponent).cast("int")
            ).alias("strides"),
        )
    )


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.btrim(line, F.lit(WHITE_SPACE)))


def _is_boilerplate(line_hash: Column) -> Column:
    """Check whether `line_hash` is in the sorted `boilerplate` array.

    Uses binary search, since a linear scan per line is quadratic for duplicates of a very long page.
    """

    def binary_search(target: Column) -> Column:
        def advance(index: Column, stride: Column) -> Column:
            return F.when(
                F.get("boilerplate", index + stride) <= target, index + stride
            ).otherwise(index)

        return F.get(
            "boilerplate", F.aggregate("strides", F.lit(0), advance)
        ).eqNullSafe(target)

    # Bind the hash to a lambda variable so it is evaluated once rather than at every search step.
    return F.exists(F.array(line_hash), binary_search)
