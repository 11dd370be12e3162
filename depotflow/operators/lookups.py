"""Lookup tables for ratings, box sizes and blocked codes, each expected to be unique per product.

Duplicates are common in practice. Identical rows are deduplicated and keys with conflicting rows
are treated as missing, so a lookup join can never fan out form lines.
"""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotflow.functions.priority import (
    abc_xyz_class,
    priority_columns,
    build_priority_criteria,
)
from depotflow.operators.joins import skew_safe_join
from depotflow.rules import Rules

RATING_COLUMNS = ("abc", "xyz", "dsi", "doh", "margin")
MASTER_VALUE_COLUMNS = (*RATING_COLUMNS, "box_quant", "is_blocked")


def agreed(column: Column | str) -> Column:
    """Aggregate to the group's single distinct non-null value, or null if the values conflict."""
    return F.when(F.min(column) == F.max(column), F.min(column))


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Return one row per non-null key. Conflicting keys get null values and `is_conflict` set."""
    value_struct = F.struct(*[name for name in df.columns if name != key])
    deduplicated = (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(agreed(value_struct).alias("agreed"))
    )
    return deduplicated.select(key, "agreed.*", F.isnull("agreed").alias("is_conflict"))


def drop_conflicting_keys(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate by key, dropping null keys and keys with conflicting rows."""
    return deduplicate_by_key(df, key).filter(~F.col("is_conflict")).drop("is_conflict")


def find_duplicate_keys(lookups: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Return duplicate keys, labeled 'repeated' if their rows are identical, else 'conflict'.

    `lookups` maps each table name to its DataFrame and key column.
    """
    counts_per_table = [
        df.filter(F.col(key).isNotNull())
        .groupBy(*df.columns)
        .count()
        .select(
            F.lit(table_name).alias("source_table"),
            F.col(key).alias("lookup_key"),
            "count",
        )
        for table_name, (df, key) in lookups.items()
    ]
    return (
        reduce(DataFrame.unionByName, counts_per_table)
        .groupBy("source_table", "lookup_key")
        .agg(F.sum("count").alias("row_count"), F.count("*").alias("versions"))
        .filter(F.col("row_count") > 1)
        .withColumn(
            "verdict", F.when(F.col("versions") == 1, "repeated").otherwise("conflict")
        )
    )


def find_invalid_key_rows(lookups: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Return rows with a null or conflicting key, serialized as JSON for a quarantine table."""

    def flag_invalid_keys(table_name: str, df: DataFrame, key: str) -> DataFrame:
        conflicts = (
            deduplicate_by_key(df, key).filter("is_conflict").select(key, "is_conflict")
        )
        reason = F.when(F.col(key).isNull(), "null_key").when(
            F.col("is_conflict"), "conflict"
        )
        return skew_safe_join(df, conflicts, [key]).select(
            F.lit(table_name).alias("source_table"),
            F.col(key).alias("lookup_key"),
            reason.alias("reason"),
            F.to_json(F.struct(*df.columns)).alias("record"),
        )

    flagged_tables = [
        flag_invalid_keys(table_name, df, key)
        for table_name, (df, key) in lookups.items()
    ]
    return reduce(DataFrame.unionByName, flagged_tables).filter(
        F.col("reason").isNotNull()
    )


def distinct_blocked_codes(blocked_codes: DataFrame) -> DataFrame:
    """Return the distinct blocked codes, ignoring nulls."""
    return blocked_codes.select("code").dropna().distinct()


def product_master(
    ratings: DataFrame, boxes: DataFrame, blocked_codes: DataFrame
) -> DataFrame:
    """Build one row per code with its rating, box size and blocked flag.

    Unioning and aggregating the three tables takes one shuffle, whereas joins would take several.
    """
    source_tables = [
        ratings.select("code", F.struct(*RATING_COLUMNS).alias("rating")),
        boxes.select("code", F.struct("box_quant").alias("box")),
        blocked_codes.select("code", F.lit(True).alias("is_blocked")),
    ]
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), source_tables)
        .filter(F.col("code").isNotNull())
        .groupBy("code")
        .agg(
            agreed("rating").alias("rating"),
            agreed("box").alias("box"),
            (F.count("is_blocked") > 0).alias("is_blocked"),
        )
        .select("code", "rating.*", "box.*", "is_blocked")
    )


def attach_box_size(df: DataFrame, boxes: DataFrame) -> DataFrame:
    """Add box_quant by code from a table with one row per code; null if it is unknown."""
    return skew_safe_join(df, boxes.select("code", "box_quant"), ["code"])


def attach_evaluation(df: DataFrame, ratings: DataFrame) -> DataFrame:
    """Add one rating per code to rows aggregated by code, or by branch and code; null if unrated."""
    return df.join(ratings, "code", "left")


def exclude_blocked(df: DataFrame, blocked_codes: DataFrame) -> DataFrame:
    """Drop blocked products from rows aggregated by code, or by branch and code."""
    return df.join(distinct_blocked_codes(blocked_codes), "code", "left_anti").select(
        *df.columns
    )


def with_priority(rated_products: DataFrame, rules: Rules) -> DataFrame:
    """Add abc_xyz, priority and is_fallback to rows that have the rating columns."""
    criteria = build_priority_criteria(
        rules.dsi_limit, rules.doh_limit, rules.margin_limit
    )
    return rated_products.withColumns(
        {"abc_xyz": abc_xyz_class("abc", "xyz")} | priority_columns(criteria)
    )


def product_priority(evaluation: DataFrame, rules: Rules) -> DataFrame:
    """Return the priority of each rated code. Codes with conflicting ratings fall back to C."""
    prioritized = with_priority(deduplicate_by_key(evaluation, "code"), rules)
    return prioritized.select("code", "abc_xyz", "priority", "is_fallback")
