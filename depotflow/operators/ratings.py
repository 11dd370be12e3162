"""Priority rule coverage of stocked products, and sensitivity analysis of the rule limits."""

from collections.abc import Sequence
from decimal import Decimal
from itertools import product

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depotflow.functions.numbers import is_true, safe_divide, total
from depotflow.functions.priority import (
    ABC_XYZ_CLASSES,
    priority_columns,
    build_priority_criteria,
)
from depotflow.operators.lookups import (
    attach_evaluation,
    deduplicate_by_key,
    with_priority,
)
from depotflow.operators.stock import stock_totals
from depotflow.rules import PRIORITIES, Rules

_LIMIT_COLUMNS = ("dsi_limit", "doh_limit", "margin_limit")


def unclassified_products(
    stock: DataFrame, evaluation: DataFrame, rules: Rules
) -> DataFrame:
    """Return stocked codes that have a fallback priority, with the reason and their stock totals."""
    rated = attach_evaluation(
        stock_totals(stock, "code"), deduplicate_by_key(evaluation, "code")
    )
    reason = (
        F.when(F.col("is_conflict").isNull(), "not_rated")
        .when(F.col("is_conflict"), "conflict")
        .when(~is_true(F.col("abc_xyz").isin(*ABC_XYZ_CLASSES)), "unknown_class")
        .when(F.isnull("dsi") | F.isnull("doh") | F.isnull("margin"), "missing_metric")
        .otherwise("no_rule")
    )
    return (
        with_priority(rated, rules)
        .filter("is_fallback")
        .select("code", "priority", reason.alias("reason"), "stock_qty", "stock_cogs")
    )


def compute_limit_sensitivity(
    positions: DataFrame,
    ratings: DataFrame,
    rules: Rules,
    dsi_limits: Sequence[int] = (60, 90, 120),
    doh_limits: Sequence[int] = (120, 180, 240),
    margin_limits: Sequence[Decimal] = (
        Decimal("50.00"),
        Decimal("54.47"),
        Decimal("60.00"),
    ),
) -> DataFrame:
    """Count codes and units per priority for every combination of the given limits.

    Products of the same class whose metrics lie between the same limits get the same priority. They
    are pre-aggregated into buckets, so only those few buckets are evaluated for each combination.
    """
    code_totals = positions.groupBy("code").agg(
        F.sum("on_hand_qty").alias("on_hand_qty")
    )
    rated = with_priority(attach_evaluation(code_totals, ratings), rules)
    buckets = rated.groupBy(
        "abc",
        "xyz",
        _round_up_to_limit("dsi", dsi_limits),
        _round_up_to_limit("doh", doh_limits),
        _round_up_to_limit("margin", margin_limits),
        F.col("priority").alias("standard"),
    ).agg(F.count("*").alias("codes"), F.sum("on_hand_qty").alias("on_hand_qty"))
    candidate_limits = (dsi_limits, doh_limits, margin_limits)
    for name, limits in zip(_LIMIT_COLUMNS, candidate_limits, strict=True):
        buckets = buckets.withColumn(name, F.explode(F.lit(list(limits))))
    reclassified_count = F.when(F.col("priority") != F.col("standard"), F.col("codes"))
    priority_totals = (
        buckets.withColumns(
            priority_columns(build_priority_criteria(*map(F.col, _LIMIT_COLUMNS)))
        )
        .groupBy(*_LIMIT_COLUMNS, "priority")
        .agg(
            F.sum("codes").alias("codes"),
            total(reclassified_count).alias("moved_codes"),
            F.sum("on_hand_qty").alias("on_hand_qty"),
        )
    )
    grid = positions.sparkSession.createDataFrame(
        pa.table(
            list(map(list, zip(*product(*candidate_limits, PRIORITIES)))),
            [*_LIMIT_COLUMNS, "priority"],
        ),
        "dsi_limit int, doh_limit int, margin_limit decimal(18,2), priority string",
    )
    total_qty = F.sum("on_hand_qty").over(Window.partitionBy(*_LIMIT_COLUMNS))
    return (
        grid.join(priority_totals, grid.columns, "left")
        .fillna(0)
        .withColumn("unit_share", safe_divide(F.col("on_hand_qty"), total_qty))
    )


def _round_up_to_limit(metric: str, limits: Sequence[int | Decimal]) -> Column:
    """Round a metric up to the nearest limit (or infinity), preserving the limit comparisons."""
    upper_bounds = [
        F.when(F.col(metric) <= float(limit), float(limit)) for limit in sorted(limits)
    ]
    return F.coalesce(
        *upper_bounds, F.when(F.col(metric).isNotNull(), float("inf"))
    ).alias(metric)
