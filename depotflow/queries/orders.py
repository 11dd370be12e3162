"""Order queries: validation of branch order entries and alternative allocation strategies."""

from pyspark.sql import DataFrame, SparkSession

from depotflow.operators import (
    allocation,
    capacity,
    order_plan,
    order_reports,
    orders,
    purchasing,
)
from depotflow.operators.branches import capacity_band
from depotflow.operators.central import allocate_central, attach_allocation
from depotflow.operators.lookups import (
    attach_evaluation,
    exclude_blocked,
    with_priority,
)
from depotflow.operators.replay import backtest_order_rules
from depotflow.operators.sales import attach_demand, daily_sales
from depotflow.plans.intake import collect_orders, run_order_intake
from depotflow.plans.replenishment import Replenishment
from depotflow.sinks.labels import GEORGIAN_LABELS
from depotflow.sinks.tables import Store
from depotflow.sources.returns import unpack_returned_workbooks
from depotflow.sources.tables import Tables


def review_branch_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each form line with its requested quantity, validity flag and post-order stock."""
    flow = Replenishment.open(spark, data_dir)
    flow.form = flow.figures
    return flow.ordered_lines.select(
        "branch",
        "line_no",
        "code",
        "priority",
        "on_hand_cogs",
        "on_hand_qty",
        "recommended_qty",
        "box_quant",
        "available_qty",
        "requested_qty",
        "is_valid",
        "accepted_qty",
        "updated_qty",
    )


def priority_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each branch's unit share per priority with the target, before and after ordering."""
    flow = Replenishment.open(spark, data_dir)
    return orders.priority_mix(flow.order_totals, flow.rules)


def branch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each form's header: title, priority mix, projected value, capacity band and peak."""
    flow = Replenishment.open(spark, data_dir)
    return orders.branch_summary(flow.order_totals, flow.peaks, flow.chain, flow.rules)


def central_overcommitment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare total offered and ordered quantities with central stock for each product code."""
    return order_reports.central_overcommitment(
        Replenishment.open(spark, data_dir).ordered_cells
    )


def request_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest entries that are rejected, unmatched, negative or not in whole boxes."""
    flow = Replenishment.open(spark, data_dir)
    blocked_codes = flow.tables["blocked_codes"]
    return order_reports.request_exceptions(
        flow.standing, flow.cells, blocked_codes, flow.chain
    )


def request_adherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how closely order entries follow the recommendations, per branch and priority."""
    flow = Replenishment.open(spark, data_dir)
    return order_reports.request_adherence(flow.lines, flow.standing)


def central_pick_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fulfill accepted orders in FIFO order until central stock is exhausted."""
    return allocation.pick_list(Replenishment.open(spark, data_dir).ordered_cells)


def capped_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend whole boxes to cover each shortfall, capped at the branch's allocation."""
    flow = Replenishment.open(spark, data_dir)
    flow.read_journal_once()
    allocated = attach_allocation(flow.shortfalls, flow.branch_shares, flow.rules)
    return allocation.capped_recommendations(allocated)


def branch_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan inter-branch transfers that cover shortfalls from surplus instead of central stock."""
    return allocation.plan_branch_transfers(Replenishment.open(spark, data_dir).cover)


def fair_central_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate central stock by sales share, redistributing any excess over a branch's need."""
    flow = Replenishment.open(spark, data_dir)
    flow.read_journal_once()
    return allocation.allocate_by_sales_share(flow.shortfalls, flow.branch_shares)


def box_allocation_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate central stock one box at a time to the branch with the lowest stock cover."""
    return allocation.allocate_boxes_by_lowest_cover(
        Replenishment.open(spark, data_dir).shortfalls
    )


def capacity_fitted_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the recommendations that fit within each branch's maximum stock value, in form order."""
    flow = Replenishment.open(spark, data_dir)
    lines = capacity.price_recommended_lines(flow.figures, flow.booked_central)
    headroom = capacity.compute_initial_headroom(
        flow.figures, capacity_band(flow.chain, flow.rules)
    )
    return capacity.fit_to_capacity(lines, headroom)


def target_mix_order_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan whole-box orders that move each branch toward the target mix and its capacity band."""
    flow = Replenishment.open(spark, data_dir)
    flow.read_journal_once()
    cells_with_demand = attach_demand(flow.cells, flow.demand)
    band = capacity_band(flow.chain, flow.rules)
    return order_plan.plan_target_mix_orders(cells_with_demand, band, flow.rules)


def reorder_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute safety stock and reorder point per branch and code, and flag orders that are due."""
    flow = Replenishment.open(spark, data_dir)
    positions = with_priority(
        attach_evaluation(flow.orderable, flow.evaluation), flow.rules
    )
    return purchasing.reorder_points(daily_sales(flow.sold), positions)


def central_purchase_needs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the central purchases needed to give every branch two months of stock cover."""
    flow = Replenishment.open(spark, data_dir)
    return purchasing.compute_purchase_needs(flow.cover, flow.goods)


def order_rule_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the form and capped order rules, reporting monthly lost sales and closing stock."""
    flow = Replenishment.open(spark, data_dir)
    supply = exclude_blocked(flow.supply, flow.tables["blocked_codes"])
    allocations = allocate_central(
        supply, flow.box_sizes, flow.branch_shares, flow.chain, flow.rules
    )
    return backtest_order_rules(flow.monthly_sales, allocations, flow.rules)


def collect_workbook_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each non-empty order cell in returned workbooks into an entry or a rejection reason."""
    flow = Replenishment.open(spark, data_dir)
    store = Store.scratch(spark, "returns")
    unpack_returned_workbooks(flow.tables["returned_workbooks"], store.path("inbox"))
    return collect_orders(store.path("inbox"), store, flow.chain, GEORGIAN_LABELS).drop(
        "typed"
    )


def order_intake_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack the returned workbooks, run the order intake job and read back its confirmations."""
    tables = Tables(spark, data_dir)
    store = Store.scratch(spark, "intake")
    unpack_returned_workbooks(tables["returned_workbooks"], store.path("inbox"))
    confirmations = run_order_intake(
        store.path("inbox"), store.path("output"), tables, labels=GEORGIAN_LABELS
    )
    return confirmations.read().drop("file_label", "order_no")
