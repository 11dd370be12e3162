"""Build a default order by greedily accepting recommendations, in form order, within capacity.

Skipping a line leaves headroom for later ones, so selection is sequential, and a form can be too
large for one task. Forms are therefore split into blocks. Once `_compute_block_headroom` has found
each block's starting headroom, all blocks are processed in parallel. Within a block, cumulative
sums resolve nearly every line, and only the few undecided lines are processed row by row.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depotflow.functions.numbers import (
    MONEY_TOTAL_TYPE,
    is_true,
    money_total,
    prorate,
    zero_if_null,
)
from depotflow.operators.joins import skew_safe_join
from depotflow.operators.stock import stock_totals
from depotflow.session import materialize

LINES_PER_BLOCK = 200_000
_BLOCK = ["branch", "block"]
_LINE = ["branch", "line_no", "code", "recommended_qty", "line_cost"]


def price_recommended_lines(form: DataFrame, central: DataFrame) -> DataFrame:
    """Price lines with a positive recommendation at their code's unit cost in central stock."""
    central_totals = stock_totals(central, "code").filter(
        "stock_qty > 0 AND stock_cogs > 0"
    )
    line_cost = prorate(
        F.col("stock_cogs"), F.col("recommended_qty"), F.col("stock_qty")
    )
    return skew_safe_join(
        form.filter("recommended_qty > 0"), central_totals, ["code"], "inner"
    ).select(
        "branch", "line_no", "code", "recommended_qty", line_cost.alias("line_cost")
    )


def compute_initial_headroom(form: DataFrame, value_band: DataFrame) -> DataFrame:
    """Return `room`: each branch's maximum stock value minus its on-hand value; null if no limit."""
    on_hand_values = form.groupBy("branch").agg(
        money_total("on_hand_cogs").alias("held")
    )
    headroom = F.col("max_value").cast(MONEY_TOTAL_TYPE) - F.col("held")
    return on_hand_values.join(F.broadcast(value_band), "branch").select(
        "branch", headroom.cast(MONEY_TOTAL_TYPE).alias("room")
    )


def fit_to_capacity(
    lines: DataFrame, branch_headroom: DataFrame, lines_per_block: int = LINES_PER_BLOCK
) -> DataFrame:
    """Add is_taken and room_left to `price_recommended_lines` output, given headroom per branch."""
    block_lines = materialize(
        lines.withColumn("block", F.floor(F.col("line_no") / lines_per_block))
    )
    branch_headroom = materialize(branch_headroom)
    uncapped_lines = block_lines.join(
        F.broadcast(branch_headroom.dropna()), "branch", "left_anti"
    )
    capped_results = _select_lines_within_capacity(
        block_lines.join(_compute_block_headroom(block_lines, branch_headroom), _BLOCK)
    )
    uncapped_results = uncapped_lines.select(*_LINE, F.lit(True).alias("is_taken"))
    return capped_results.unionByName(uncapped_results, allowMissingColumns=True)


def _select_lines_within_capacity(lines: DataFrame) -> DataFrame:
    """Accept or reject each line, given its block's starting headroom in `room`."""
    classified = _settle(lines)
    is_undecided = F.col("is_taken").isNull()
    greedy_results = (
        classified.filter(is_undecided)
        .groupBy(*_BLOCK)
        .applyInArrow(_greedy_fill_block, classified.schema)
    )
    block_window = Window.partitionBy(*_BLOCK).orderBy("line_no")
    cumulative_cost = F.sum(F.when(F.col("is_taken"), F.col("line_cost"))).over(
        block_window
    )
    remaining_headroom = (
        (F.col("room") - zero_if_null(cumulative_cost))
        .cast(MONEY_TOTAL_TYPE)
        .alias("room_left")
    )
    return (
        classified.filter(~is_undecided)
        .union(greedy_results)
        .select(*_LINE, "is_taken", remaining_headroom)
    )


def _settle(lines: DataFrame) -> DataFrame:
    """Accept the longest prefix of affordable lines that fits, and reject lines that cannot fit.

    `rest` is the headroom left after that prefix. is_taken stays null for undecided lines.
    """
    cost = F.col("line_cost")
    headroom = F.col("room")
    block_window = Window.partitionBy(*_BLOCK)
    cumulative_cost = F.sum(F.when(cost <= headroom, cost)).over(
        block_window.orderBy("line_no")
    )
    remaining_headroom = headroom - zero_if_null(
        F.sum(F.when(F.col("fits"), cost)).over(block_window)
    )
    return (
        lines.withColumn("fits", (cost <= headroom) & (cumulative_cost <= headroom))
        .withColumn("rest", remaining_headroom.cast(MONEY_TOTAL_TYPE))
        .withColumn(
            "is_taken", F.when(F.col("fits"), True).when(cost > F.col("rest"), False)
        )
    )


def _greedy_fill_block(open_lines: pa.Table) -> pa.Table:
    """Greedily accept a block's undecided lines in order, using the headroom left in `rest`."""
    lines = open_lines.sort_by("line_no")
    remaining_headroom = lines["rest"][0].as_py()
    taken_flags = []
    for cost in lines["line_cost"].to_pylist():
        taken_flags.append(cost <= remaining_headroom)
        remaining_headroom -= cost if taken_flags[-1] else 0
    return lines.drop_columns("is_taken").append_column(
        "is_taken", pa.array(taken_flags)
    )


def _compute_block_headroom(lines: DataFrame, branch_headroom: DataFrame) -> DataFrame:
    """Return the starting headroom of each block, for branches that have a capacity limit.

    Each iteration fast-forwards over blocks in which exactly the low-cost lines are accepted, then
    evaluates the first block where that does not hold. Headroom at least halves by the end of that
    block, so the iteration count is logarithmic in the initial headroom, whatever the form length.
    """
    capped_branches = F.broadcast(branch_headroom.dropna())
    pending_blocks = materialize(
        lines.select(*_BLOCK).distinct().join(capped_branches, "branch")
    )
    if pending_blocks.filter("block > 0").isEmpty():
        return pending_blocks
    resolved_blocks = pending_blocks.limit(0)
    while not pending_blocks.isEmpty():
        lines = materialize(
            lines.drop("room").join(pending_blocks, _BLOCK).filter("line_cost <= room")
        )
        projected = materialize(_coast(pending_blocks, lines))
        newly_resolved = projected.filter("stop IS NULL OR block <= stop").select(
            *_BLOCK, "room"
        )
        resolved_blocks = resolved_blocks.unionByName(newly_resolved)
        stop_block_lines = lines.drop("room").join(
            F.broadcast(projected.filter("block = stop")), _BLOCK
        )
        next_headroom = (
            _select_lines_within_capacity(stop_block_lines)
            .groupBy("branch")
            .agg(F.min("room_left").alias("room"))
        )
        remaining_blocks = projected.filter("block > stop").select(*_BLOCK)
        pending_blocks = materialize(
            remaining_blocks.join(F.broadcast(next_headroom), "branch")
        )
    return resolved_blocks


def _coast(ahead: DataFrame, affordable: DataFrame) -> DataFrame:
    """Project each block's starting headroom, assuming exactly the low-cost lines are accepted.

    A line is low-cost if it costs at most half the iteration's starting headroom. `stop` is the
    first block where the assumption fails: a low-cost line no longer fits, or a high-cost one does.
    """
    cost = F.col("line_cost")
    is_low_cost = cost * 2 <= F.col("room")
    block_window = Window.partitionBy(*_BLOCK).orderBy("line_no")
    block_summaries = (
        affordable.withColumn(
            "cheap_so_far", F.sum(F.when(is_low_cost, cost)).over(block_window)
        )
        .groupBy(*_BLOCK)
        .agg(
            F.max("cheap_so_far").alias("spent"),
            F.min(F.when(~is_low_cost, zero_if_null("cheap_so_far") + cost)).alias(
                "dear_needs"
            ),
        )
    )
    branch_window = Window.partitionBy("branch")
    preceding_window = branch_window.orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    headroom = F.col("room") - zero_if_null(F.sum("spent").over(preceding_window))
    violates_assumption = is_true(
        (F.col("spent") > F.col("room")) | (F.col("dear_needs") <= F.col("room"))
    )
    return (
        ahead.join(block_summaries, _BLOCK, "left")
        .withColumn("room", headroom.cast(MONEY_TOTAL_TYPE))
        .select(
            *_BLOCK,
            "room",
            F.min(F.when(violates_assumption, F.col("block")))
            .over(branch_window)
            .alias("stop"),
        )
    )
