"""Buyer reports on order form recommendations, availability and manager requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.functions.numbers import (
    at_least_zero,
    is_true,
    money_total,
    total,
    zero_if_null,
)
from depotflow.operators.lookups import distinct_blocked_codes
from depotflow.operators.orders import CELL_KEYS, validate_requests, is_within_limit
from depotflow.operators.stock import VARIANT_COLUMNS
from depotflow.sources.chain import RetailChain

_ROLLUP_COLUMNS = ("branch", "category", "product_type")
_ROLLUP_GRAINS = {
    "type": ("branch", "category", "product_type"),
    "category": ("branch", "category"),
    "branch": ("branch",),
    "chain_category": ("category",),
    "chain": (),
}


def recommendation_conflicts(form: DataFrame) -> DataFrame:
    """Return lines whose recommendation exceeds availability, is unnecessary, or is negative."""
    recommended_qty = F.col("recommended_qty")
    demand = F.col("avg_monthly_qty")
    is_covered = (recommended_qty > 0) & (demand > 0) & (F.col("on_hand_qty") >= demand)
    flagged = form.select(
        "branch",
        "line_no",
        "code",
        "priority",
        "avg_monthly_qty",
        "on_hand_qty",
        "recommended_qty",
        "available_qty",
        (recommended_qty > zero_if_null("available_qty")).alias("over_available"),
        is_true(is_covered).alias("already_covered"),
        (recommended_qty < 0).alias("is_negative"),
    )
    return flagged.filter("over_available OR already_covered OR is_negative")


def category_rollup(lines: DataFrame) -> DataFrame:
    """Aggregate form lines by branch, category and type, with subtotals up to the chain level.

    A placeholder row is unioned in so that the chain total exists even when the input is empty.
    """
    grouping_sets = {
        grain: F.struct(
            F.lit(grain).alias("grain"),
            *[
                (
                    F.col(name) if name in group_columns else F.lit(None).cast("string")
                ).alias(name)
                for name in _ROLLUP_COLUMNS
            ],
        )
        for grain, group_columns in _ROLLUP_GRAINS.items()
    }
    measures = ("code", "on_hand_qty", "on_hand_cogs", "recommended_qty", "box_quant")
    chain_placeholder = lines.sparkSession.range(1).select(
        F.lit("chain").alias("grain")
    )
    return (
        lines.select(F.inline(F.array(*grouping_sets.values())), *measures)
        .unionByName(chain_placeholder, allowMissingColumns=True)
        .groupBy("grain", *_ROLLUP_COLUMNS)
        .agg(
            F.count("code").alias("form_lines"),
            F.count_distinct("code").alias("codes"),
            total("on_hand_qty").alias("on_hand_qty"),
            money_total("on_hand_cogs").alias("on_hand_cogs"),
            total("recommended_qty").alias("recommended_qty"),
            (F.count("code") - F.count("box_quant")).alias("unboxed_lines"),
        )
    )


def central_overcommitment(ordered_cells: DataFrame) -> DataFrame:
    """Compute how much the offered and accepted quantities exceed central stock for each code."""
    ordered_qty = F.when(F.col("accepted_qty") > 0, F.col("accepted_qty"))
    supply_qty = at_least_zero("central_qty")
    return (
        ordered_cells.filter(F.col("central_qty").isNotNull())
        .groupBy("code")
        .agg(
            F.max("central_qty").alias("central_qty"),
            total("available_qty").alias("offered_qty"),
            total(ordered_qty).alias("ordered_qty"),
            F.count(ordered_qty).alias("ordering_branches"),
        )
        .withColumns(
            {
                "over_offered_qty": at_least_zero(F.col("offered_qty") - supply_qty),
                "over_ordered_qty": at_least_zero(F.col("ordered_qty") - supply_qty),
            }
        )
    )


def request_exceptions(
    latest_entries: DataFrame,
    cells: DataFrame,
    blocked_codes: DataFrame,
    chain: RetailChain,
) -> DataFrame:
    """Return the latest entries that need review, each labelled with the first matching reason."""
    requested_qty = F.col("requested_qty")
    box_size = F.col("box_quant")
    reason = (
        F.when(~F.col("branch").isin(chain.branch_names), "unknown_branch")
        .when(F.col("is_blocked"), "blocked")
        .when(F.col("priority").isNull(), "not_on_form")
        .when(~is_within_limit(), "over_available")
        .when(requested_qty < 0, "negative")
        .when((box_size > 0) & (F.try_mod(requested_qty, box_size) != 0), "broken_box")
    )
    return (
        latest_entries.filter(requested_qty.isNotNull())
        .join(
            distinct_blocked_codes(blocked_codes).withColumn("is_blocked", F.lit(True)),
            "code",
            "left",
        )
        .join(cells, list(CELL_KEYS), "left")
        .select(
            *CELL_KEYS,
            "request_id",
            "requested_qty",
            "available_qty",
            "box_quant",
            reason.alias("reason"),
        )
        .filter(F.col("reason").isNotNull())
        .withColumn("was_accepted", F.col("reason").isin("negative", "broken_box"))
    )


def request_adherence(lines: DataFrame, latest_entries: DataFrame) -> DataFrame:
    """Compare managers' entries with the recommendations, per branch and priority.

    An entry applies to its code's first variant, which is found without numbering the lines.
    """
    line_recommended_qty = zero_if_null("recommended_qty")
    nulls_last_keys = [
        key for name in VARIANT_COLUMNS for key in (F.isnull(name), F.col(name))
    ]
    cells = lines.groupBy(*CELL_KEYS).agg(
        *[F.max(name).alias(name) for name in ("priority", "available_qty")],
        F.min_by(line_recommended_qty, F.struct(*nulls_last_keys)).alias(
            "first_recommended"
        ),
        F.count("*").alias("lines"),
        F.count_if(line_recommended_qty > 0).alias("recommended_lines"),
        F.sum(line_recommended_qty).alias("recommended_qty"),
    )
    requested_qty = F.col("requested_qty")
    first_recommended_qty = F.col("first_recommended")
    response_count = F.count_if((first_recommended_qty > 0) & requested_qty.isNotNull())
    return (
        validate_requests(cells, latest_entries)
        .groupBy("branch", "priority")
        .agg(
            F.sum("lines").alias("form_lines"),
            F.count(requested_qty).alias("requested_lines"),
            F.count_if(requested_qty == first_recommended_qty).alias("followed_lines"),
            F.count_if(requested_qty > first_recommended_qty).alias("above_lines"),
            F.count_if(requested_qty < first_recommended_qty).alias("below_lines"),
            F.count_if(~F.col("is_valid")).alias("refused_lines"),
            (F.sum("recommended_lines") - response_count).alias("ignored_lines"),
            F.sum("recommended_qty").alias("recommended_qty"),
            total(F.when(F.col("is_valid"), requested_qty)).alias("accepted_qty"),
        )
    )
