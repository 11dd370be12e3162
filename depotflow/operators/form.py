"""Build the order form: one line per branch and product, with recommended quantity and priority."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.functions.priority import UNRATED_PRIORITY
from depotflow.functions.quantities import available_in_boxes, recommend_quantity
from depotflow.operators.central import attach_allocation
from depotflow.operators.joins import skew_safe_join
from depotflow.operators.lookups import with_priority
from depotflow.operators.sequences import number_rows
from depotflow.operators.stock import PRODUCT_COLUMNS
from depotflow.rules import Rules

FORM_COLUMNS = (
    *PRODUCT_COLUMNS,
    "priority",
    "avg_monthly_qty",
    "on_hand_cogs",
    "on_hand_qty",
    "recommended_qty",
    "box_quant",
    "available_qty",
)
_ORDERING_TERM_COLUMNS = ("priority", "is_fallback", "box_quant", "is_blocked")
_CHANGE_DETECTION_COLUMNS = ("priority", "recommended_qty", "available_qty")


def build_offer_lines(
    positions: DataFrame,
    master: DataFrame,
    supply: DataFrame,
    branch_shares: DataFrame,
    rules: Rules,
) -> DataFrame:
    """Add priority, box size and availability to stock positions, and drop blocked products.

    Per-code attributes are joined to each other first, so the positions are shuffled only once.
    """
    products = _get_ordering_terms(master, rules).join(supply, "code", "full")
    lines = skew_safe_join(positions, products, ["code"])
    return _apply_ordering_terms(attach_allocation(lines, branch_shares, rules))


def form_lines(offer_lines: DataFrame, demand: DataFrame, rules: Rules) -> DataFrame:
    """Add demand and a recommended quantity to offer lines. A code may have many variants."""
    avg_demand = demand.select("branch", "code", "avg_monthly_qty")
    return add_recommended_qty(
        skew_safe_join(offer_lines, avg_demand, ["branch", "code"]), rules
    )


def add_recommended_qty(lines: DataFrame, rules: Rules) -> DataFrame:
    """Add recommended_qty to offer lines that already have avg_monthly_qty."""
    recommended_qty = recommend_quantity(
        demand=F.col("avg_monthly_qty"),
        on_hand=F.col("on_hand_qty"),
        box=F.col("box_quant"),
        allocated=F.col("allocated"),
        rules=rules,
    )
    return lines.withColumn("recommended_qty", recommended_qty).select(
        "branch", *FORM_COLUMNS, "allocated", "is_fallback"
    )


def number_form_lines(lines: DataFrame, drop: Sequence[str] = ()) -> DataFrame:
    """Add line_no per branch, ordered by priority (explicit before fallback), then by product."""
    sort_keys = [
        "priority",
        "is_fallback",
        *[F.asc_nulls_last(name) for name in PRODUCT_COLUMNS],
    ]
    return number_rows(lines, "line_no", ["branch"], sort_keys, drop)


def select_form_columns(form: DataFrame) -> DataFrame:
    """Select branch, line_no and the columns shown to managers."""
    return form.select("branch", "line_no", *FORM_COLUMNS)


def recompute_form_lines(
    lines: DataFrame, master: DataFrame, rules: Rules
) -> DataFrame:
    """Recompute form lines from an updated product master, without reading sales or stock."""
    updated_lines = skew_safe_join(
        lines.drop(*_ORDERING_TERM_COLUMNS),
        _get_ordering_terms(master, rules),
        ["code"],
    )
    return add_recommended_qty(_apply_ordering_terms(updated_lines), rules)


def diff_forms(old_form: DataFrame, new_form: DataFrame) -> DataFrame:
    """Return old lines that were 'removed', or 'changed' in priority, recommendation or availability."""
    join_keys = ["branch", *PRODUCT_COLUMNS]

    def pack_compared_columns(form: DataFrame, name: str) -> DataFrame:
        return form.select(*join_keys, F.struct(*_CHANGE_DETECTION_COLUMNS).alias(name))

    change_kind = F.when(F.col("new").isNull(), "removed").otherwise("changed")
    return (
        skew_safe_join(
            pack_compared_columns(old_form, "old"),
            pack_compared_columns(new_form, "new"),
            join_keys,
        )
        .filter(~F.col("old").eqNullSafe(F.col("new")))
        .select(
            *join_keys,
            change_kind.alias("change_kind"),
            *[
                F.col(side)[name].alias(f"{side}_{name}")
                for name in _CHANGE_DETECTION_COLUMNS
                for side in ("old", "new")
            ],
        )
    )


def _get_ordering_terms(master: DataFrame, rules: Rules) -> DataFrame:
    return with_priority(master, rules).select("code", *_ORDERING_TERM_COLUMNS)


def _apply_ordering_terms(lines: DataFrame) -> DataFrame:
    default_terms = {
        "priority": UNRATED_PRIORITY,
        "is_fallback": True,
        "is_blocked": False,
    }
    return (
        lines.fillna(default_terms)
        .filter(~F.col("is_blocked"))
        .withColumn(
            "available_qty", available_in_boxes(F.col("allocated"), F.col("box_quant"))
        )
        .drop("is_blocked")
    )
