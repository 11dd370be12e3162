"""Derive the ordering priority (A to D) from the rating columns abc, xyz, dsi, doh and margin."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# The nine ABC (profit) / XYZ (demand variability) classes, in three tiers from best to worst.
TOP_TIER = ("AX", "AY", "BX")
MIDDLE_TIER = ("AZ", "BY", "CX")
BOTTOM_TIER = ("BZ", "CY", "CZ")
ABC_XYZ_CLASSES = TOP_TIER + MIDDLE_TIER + BOTTOM_TIER

UNRATED_PRIORITY = "C"


class PriorityCriteria(NamedTuple):
    """Inputs to the priority rules. For a missing metric, a condition and its negation are null."""

    abc_xyz: Column
    fast: Column
    high_margin: Column
    lingers: Column


def abc_xyz_class(abc: Column | str, xyz: Column | str) -> Column:
    """Concatenate the ABC and XYZ classes; null if either is null."""
    return F.concat(abc, xyz)


def build_priority_criteria(
    dsi_limit: Column | float, doh_limit: Column | float, margin_limit: Column | float
) -> PriorityCriteria:
    """Build the criteria by comparing the rating columns with the given thresholds."""
    return PriorityCriteria(
        abc_xyz=abc_xyz_class("abc", "xyz"),
        fast=F.col("dsi") <= dsi_limit,
        high_margin=F.col("margin") > margin_limit,
        lingers=F.col("doh") > doh_limit,
    )


def classify_priority(criteria: PriorityCriteria) -> Column:
    """Return the priority when turnover and margin are both strong or both weak.

    The result is null if no rule matches.
    """
    is_strong = criteria.fast & criteria.high_margin
    is_weak = ~criteria.fast & ~criteria.high_margin
    doh_priority = F.when(criteria.lingers, "C").when(~criteria.lingers, "B")
    return (
        F.when(
            criteria.abc_xyz.isin(*TOP_TIER),
            F.when(is_strong, "A").when(is_weak, doh_priority),
        )
        .when(
            criteria.abc_xyz.isin(*MIDDLE_TIER),
            F.when(is_strong, "B").when(is_weak, "C"),
        )
        .when(
            criteria.abc_xyz.isin(*BOTTOM_TIER),
            F.when(is_strong, doh_priority).when(is_weak, "D"),
        )
    )


def fallback_priority(criteria: PriorityCriteria) -> Column:
    """Return B for a top-tier product that is fast-moving or high-margin, otherwise C."""
    qualifies_for_b = criteria.abc_xyz.isin(*TOP_TIER) & (
        criteria.fast | criteria.high_margin
    )
    return F.when(qualifies_for_b, "B").otherwise(UNRATED_PRIORITY)


def priority_columns(criteria: PriorityCriteria) -> dict[str, Column]:
    """Return the `priority` (never null) and `is_fallback` expressions for `withColumns`."""
    explicit_priority = classify_priority(criteria)
    return {
        "priority": F.coalesce(explicit_priority, fallback_priority(criteria)),
        "is_fallback": explicit_priority.isNull(),
    }
