"""Allocation strategies for scarce stock that, unlike the order forms, never exceed the supply.

Every input has at most one row per branch and code, so a window partitioned by code is bounded by
the number of branches and is not skewed by sales volume. Each strategy is solved in closed form
within that window, with one shuffle and no iteration.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from depotflow.functions.numbers import at_least_zero, zero_if_null
from depotflow.functions.quantities import capped_order_boxes, full_boxes


def capped_recommendations(shortfalls: DataFrame) -> DataFrame:
    """Recommend whole boxes to cover each shortfall, capped at the branch's allocation."""
    shortfall = F.col("shortfall_qty")
    box_size = F.col("box_quant")
    boxes = capped_order_boxes(shortfall, F.col("allocated"), box_size)
    return shortfalls.select(
        "branch",
        "code",
        "shortfall_qty",
        "allocated",
        "box_quant",
        boxes.alias("order_boxes"),
        (boxes * box_size).alias("order_qty"),
        at_least_zero(shortfall - zero_if_null(boxes * box_size)).alias("unmet_qty"),
    )


def pick_list(ordered_cells: DataFrame) -> DataFrame:
    """Fulfill accepted orders in FIFO order of entry until central stock runs out."""
    accepted = F.col("accepted_qty")
    shipped = F.col("shipped_qty")
    box_size = F.col("box_quant")
    fifo_window = _window_by_code("entered_at", "request_id")
    remaining_stock = at_least_zero(
        F.col("central_qty") - _sum_preceding(accepted, fifo_window)
    )
    boxes = zero_if_null(full_boxes(shipped, box_size))
    return (
        ordered_cells.filter(accepted > 0)
        .withColumns(
            {
                "queue_no": F.row_number().over(fifo_window).cast("bigint"),
                "shipped_qty": F.least(accepted, remaining_stock),
            }
        )
        .select(
            "branch",
            "code",
            "queue_no",
            "accepted_qty",
            "shipped_qty",
            (accepted - shipped).alias("short_qty"),
            boxes.alias("full_boxes"),
            (shipped - zero_if_null(boxes * box_size)).alias("loose_qty"),
        )
    )


def plan_branch_transfers(cover: DataFrame) -> DataFrame:
    """Match each code's surpluses to its shortfalls, largest first on both sides.

    Running totals of surpluses and shortfalls are merged into one sorted list of boundaries. Each
    interval between adjacent boundaries maps to one sender and one receiver, avoiding a self-join.
    """
    has_surplus = F.col("surplus_qty") > 0
    imbalances = cover.select(
        "code",
        "branch",
        has_surplus.alias("gives"),
        F.when(has_surplus, F.col("surplus_qty"))
        .otherwise(F.col("shortfall_qty"))
        .alias("amount"),
    ).filter(F.col("amount") > 0)

    def running_total(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("amount"))).over(
            _window_by_code(F.desc("amount"), "branch")
        )

    end_desc_window = _window_by_code(F.desc("end"), "branch")

    def forward_fill_branch(condition: Column) -> Column:
        return F.last(F.when(condition, F.col("branch")), ignorenulls=True).over(
            end_desc_window
        )

    is_sender = F.col("gives")
    is_receiver = ~F.col("gives")
    return (
        imbalances.withColumn(
            "end",
            F.when(is_sender, running_total(is_sender)).otherwise(
                running_total(is_receiver)
            ),
        )
        .select(
            "code",
            forward_fill_branch(is_sender).alias("from_branch"),
            forward_fill_branch(is_receiver).alias("to_branch"),
            (F.col("end") - F.lead("end", 1, 0.0).over(end_desc_window)).alias(
                "transfer_qty"
            ),
        )
        .dropna()
        .filter(F.col("transfer_qty") > 0)
    )


def allocate_by_sales_share(
    shortfalls: DataFrame, branch_shares: DataFrame
) -> DataFrame:
    """Allocate each code's supply by sales share, redistributing any excess over a shortfall.

    Branches reach their cap in ascending order of shortfall / share. Each row computes a candidate
    scaling factor assuming all preceding branches are fully supplied; the maximum is the solution.
    """
    shortfall = F.col("shortfall_qty")
    share = F.col("full_share")
    fill_order_window = _window_by_code(shortfall / share, "branch")
    remaining_share = F.sum(share).over(
        _window_by_code((shortfall / share).desc(), F.desc("branch"))
    )
    shares = F.broadcast(branch_shares.filter(share > 0).select("branch", "full_share"))
    code_window = Window.partitionBy("code")
    granted = F.when(
        F.sum(shortfall).over(code_window) <= F.col("supply_qty"), shortfall
    ).otherwise(F.least(shortfall, share * F.max("factor").over(code_window)))
    return (
        shortfalls.join(shares, "branch")
        .withColumn("supply_qty", at_least_zero("central_qty"))
        .withColumn(
            "factor",
            (F.col("supply_qty") - _sum_preceding(shortfall, fill_order_window))
            / remaining_share,
        )
        .select(
            "branch",
            "code",
            "shortfall_qty",
            "supply_qty",
            granted.alias("granted_qty"),
        )
    )


def allocate_boxes_by_lowest_cover(shortfalls: DataFrame) -> DataFrame:
    """Allocate each code's boxes as if greedily, one by one, to the branch with the lowest cover.

    Water-filling gives a common cover level, and the whole-box solution is within one box per
    branch of it. Boxes safely below that level are granted in bulk. Only the few near it are
    exploded and ranked, so the cost does not grow with the number of boxes.
    """
    on_hand = F.col("on_hand_qty")
    demand = F.col("avg_monthly_qty")
    box_size = F.col("box_quant")
    supply = F.col("supply")
    code_window = Window.partitionBy("code")
    cover_asc_window = _window_by_code(on_hand / demand, "branch")

    def projected_cover(boxes: Column) -> Column:
        return (on_hand + boxes * box_size) / demand

    def cumulative_cover_level(boxes: Column) -> Column:
        return (boxes * box_size + F.sum(on_hand).over(cover_asc_window)) / F.sum(
            demand
        ).over(cover_asc_window)

    def boxes_to_reach(level_col: str) -> Column:
        level = F.least(F.min(level_col).over(code_window), F.lit(1.0))
        return F.ceil((level * demand - on_hand) / box_size)

    allocation_bounds = (
        shortfalls.filter(F.col("central_qty").isNotNull() & (box_size > 0))
        .withColumn("supply", at_least_zero(full_boxes(F.col("central_qty"), box_size)))
        .withColumns(
            {
                "low": cumulative_cover_level(supply - F.count("*").over(code_window)),
                "high": cumulative_cover_level(supply),
            }
        )
        .withColumns(
            {
                "certain": at_least_zero(boxes_to_reach("low") - 1),
                "possible": at_least_zero(boxes_to_reach("high")),
            }
        )
        .withColumn("contested", supply - F.sum("certain").over(code_window))
    )
    cover_before = projected_cover(F.col("box_no"))
    box_rank = F.row_number().over(_window_by_code(cover_before, "branch", "box_no"))
    boxes = F.col("certain") + F.col("won")
    return (
        allocation_bounds.withColumn(
            "box_no", F.explode(F.sequence("certain", "possible"))
        )
        .withColumn("wins", (cover_before < 1) & (box_rank <= F.col("contested")))
        .groupBy("code", "branch", "certain", on_hand, demand, box_size)
        .agg(F.count_if("wins").alias("won"))
        .select(
            "branch",
            "code",
            boxes.alias("boxes"),
            (boxes * box_size).alias("granted_qty"),
            projected_cover(boxes).alias("final_cover"),
        )
    )


def _window_by_code(*order_by: Column | str) -> WindowSpec:
    return Window.partitionBy("code").orderBy(*order_by)


def _sum_preceding(value: Column, window: WindowSpec) -> Column:
    return zero_if_null(
        F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1))
    )
