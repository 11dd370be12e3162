"""Deduplicate and validate managers' order entries, and project their effect on stock."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotflow.functions.numbers import money_total, safe_divide, total, zero_if_null
from depotflow.operators.branches import (
    branch_labels,
    capacity_band,
    fill_missing_branches,
)
from depotflow.operators.joins import skew_safe_join
from depotflow.rules import PRIORITIES, Rules
from depotflow.sources.chain import RetailChain

# Managers order by code, so (branch, code) uniquely identifies a cell in the form's order column.
CELL_KEYS = ("branch", "code")


def has_cell_keys() -> Column:
    """Return whether an entry's branch and code are both non-null."""
    return F.col("branch").isNotNull() & F.col("code").isNotNull()


def latest_entry() -> Column:
    """Aggregate to the latest entry as a struct, breaking ties by highest request_id."""
    return F.max(F.struct("entered_at", "request_id", "requested_qty"))


def deduplicate_entries(counted_entries: DataFrame) -> DataFrame:
    """Keep the latest entry for each cell and sum the cell's `entries` counts."""
    aggregated = counted_entries.groupBy(*CELL_KEYS).agg(
        latest_entry().alias("last"), F.sum("entries").alias("entries")
    )
    return aggregated.select(
        *CELL_KEYS,
        "last.request_id",
        "last.entered_at",
        "last.requested_qty",
        "entries",
    )


def standing_entries(requests: DataFrame) -> DataFrame:
    """Return the latest entry for each cell. A null requested_qty means the cell was cleared."""
    aggregated = (
        requests.filter(has_cell_keys())
        .groupBy(*CELL_KEYS)
        .agg(latest_entry().alias("last"))
    )
    return aggregated.select(*CELL_KEYS, "last.*")


def is_within_limit() -> Column:
    """Return whether the requested quantity is at most the available quantity.

    This is the form's only validation rule. It has no lower bound and does not require whole boxes.
    """
    return F.col("requested_qty") <= zero_if_null("available_qty")


def validate_requests(cells: DataFrame, latest_entries: DataFrame) -> DataFrame:
    """Join the latest entries to rows that are unique by branch and code, and add `is_valid`."""
    return cells.join(latest_entries, list(CELL_KEYS), "left").withColumn(
        "is_valid", is_within_limit()
    )


def validate_form(form: DataFrame, latest_entries: DataFrame) -> DataFrame:
    """Like `validate_requests` for numbered lines; an entry applies only to its code's first line."""
    first_lines = form.groupBy(*CELL_KEYS).agg(F.min("line_no").alias("line_no"))
    line_entries = latest_entries.join(first_lines, list(CELL_KEYS)).select(
        "branch", "line_no", "requested_qty"
    )
    return form.join(line_entries, ["branch", "line_no"], "left").withColumn(
        "is_valid", is_within_limit()
    )


def aggregate_form_cells(form: DataFrame) -> DataFrame:
    """Aggregate numbered lines by branch and code, keeping the line_no that the order applies to."""
    return form.groupBy(*CELL_KEYS, "priority", "box_quant", "available_qty").agg(
        F.min("line_no").alias("line_no"),
        F.sum("on_hand_qty").alias("on_hand_qty"),
        money_total("on_hand_cogs").alias("on_hand_cogs"),
    )


def apply_orders_to_stock(validated: DataFrame) -> DataFrame:
    """Add accepted_qty (0 without a valid entry) and updated_qty, the stock after the order."""
    accepted_qty = F.when(F.col("is_valid"), F.col("requested_qty")).otherwise(0.0)
    return validated.withColumns(
        {
            "accepted_qty": accepted_qty,
            "updated_qty": F.col("on_hand_qty") + accepted_qty,
        }
    )


def with_empty_orders(lines: DataFrame) -> DataFrame:
    """Return the `apply_orders_to_stock` output for form lines that have no entries yet."""
    null_columns = {
        "requested_qty": F.lit(None).cast("double"),
        "is_valid": F.lit(None).cast("boolean"),
    }
    return apply_orders_to_stock(lines.withColumns(null_columns))


def classify_entries(entries: DataFrame, cells: DataFrame) -> DataFrame:
    """Classify each entry independently as 'no_line', 'cleared', 'accepted' or 'refused'."""
    limits = cells.select(*CELL_KEYS, "available_qty", F.lit(True).alias("has_line"))
    status = (
        F.when(F.col("has_line").isNull(), "no_line")
        .when(F.col("requested_qty").isNull(), "cleared")
        .when(is_within_limit(), "accepted")
        .otherwise("refused")
    )
    return (
        skew_safe_join(entries, limits, CELL_KEYS)
        .withColumn("verdict", status)
        .drop("has_line")
    )


def order_totals(
    updated_stock: DataFrame, chain: RetailChain, lines: Column | int = 1
) -> DataFrame:
    """Aggregate `apply_orders_to_stock` rows per branch, both overall and by priority.

    Per-priority units are in on_hand_a to on_hand_d and after_a to after_d. `lines` is the number
    of form lines that each input row represents.
    """
    priority_aggs = [
        total(F.when(F.col("priority") == p, F.col(qty_column))).alias(
            f"{prefix}_{p.lower()}"
        )
        for prefix, qty_column in (("on_hand", "on_hand_qty"), ("after", "updated_qty"))
        for p in PRIORITIES
    ]
    totals = updated_stock.groupBy("branch").agg(
        total(F.when(F.col("is_valid"), lines)).alias("accepted_lines"),
        total(F.when(~F.col("is_valid"), lines)).alias("refused_lines"),
        *[
            total(name).alias(name)
            for name in ("accepted_qty", "on_hand_qty", "updated_qty")
        ],
        money_total("on_hand_cogs").alias("on_hand_cogs"),
        *priority_aggs,
    )
    return fill_missing_branches(totals, chain).fillna(0)


def priority_mix_current(priority: str) -> Column:
    """Return a priority's share of on-hand units from `order_totals`, or null without stock."""
    return safe_divide(F.col(f"on_hand_{priority.lower()}"), F.col("on_hand_qty"))


def priority_mix_updated(priority: str) -> Column:
    """Return a priority's share of post-order units from `order_totals`."""
    return safe_divide(F.col(f"after_{priority.lower()}"), F.col("updated_qty"))


def projected_stock_value() -> Column:
    """Return post-order stock value from `order_totals`, at the branch's current mean unit cost."""
    return safe_divide(F.col("on_hand_cogs"), F.col("on_hand_qty")) * F.col(
        "updated_qty"
    )


def priority_mix(totals: DataFrame, rules: Rules) -> DataFrame:
    """Unpivot totals to one row per branch and priority with current, updated and target shares."""
    priority_structs = [
        F.struct(
            F.lit(priority).alias("priority"),
            F.lit(float(target)).alias("target_share"),
            F.col(f"on_hand_{priority.lower()}").alias("on_hand_qty"),
            F.col(f"after_{priority.lower()}").alias("updated_qty"),
            priority_mix_current(priority).alias("current_share"),
            priority_mix_updated(priority).alias("updated_share"),
        )
        for priority, target in zip(PRIORITIES, rules.target_mix, strict=True)
    ]
    return totals.select("branch", F.inline(F.array(*priority_structs)))


def order_outlook(totals: DataFrame, chain: RetailChain, rules: Rules) -> DataFrame:
    """Add the current and updated mix, projected value, capacity band and gap to each bound."""
    current_shares = {
        f"current_{p.lower()}": priority_mix_current(p) for p in PRIORITIES
    }
    updated_shares = {
        f"updated_{p.lower()}": priority_mix_updated(p) for p in PRIORITIES
    }
    projected_value = projected_stock_value()
    capacity_columns = {
        "projected_value": projected_value,
        "min_fill": F.col("min_value") - projected_value,
        "max_fill": F.col("max_value") - projected_value,
    }
    band = F.broadcast(capacity_band(chain, rules))
    return totals.join(band, "branch").withColumns(
        current_shares | updated_shares | capacity_columns
    )


def branch_summary(
    totals: DataFrame, peaks: DataFrame, chain: RetailChain, rules: Rules
) -> DataFrame:
    """Build the summary header for each branch's order form."""
    return (
        order_outlook(totals, chain, rules)
        .join(F.broadcast(branch_labels(chain)), "branch")
        .join(F.broadcast(peaks), "branch")
        .select(
            "branch",
            "title",
            *[
                f"{prefix}_{p.lower()}"
                for prefix in ("current", "updated")
                for p in PRIORITIES
            ],
            "projected_value",
            "min_value",
            "max_value",
            "min_fill",
            "max_fill",
            "peak_cogs",
        )
    )
