"""Queries that build, publish and analyze the order forms."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.functions.numbers import money_total, total
from depotflow.operators import central, lookups, order_reports, ratings
from depotflow.operators.branches import fill_missing_branches
from depotflow.operators.form import select_form_columns
from depotflow.plans.replenishment import Replenishment
from depotflow.plans.run import resume_forms, run_replenishment
from depotflow.session import new_scratch_path
from depotflow.sinks.forms import BranchForms
from depotflow.sinks.tables import Store
from depotflow.sinks.workbooks import write_workbooks
from depotflow.sources.files import unpack_archive
from depotflow.sources.tables import Tables


def replenishment_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build every branch's order form: stock, demand, availability, recommendation and priority."""
    return select_form_columns(Replenishment.open(spark, data_dir).form)


def central_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate central stock per branch and code, in units and rounded to whole boxes."""
    flow = Replenishment.open(spark, data_dir)
    return central.allocate_central(
        flow.supply, flow.box_sizes, flow.branch_shares, flow.chain, flow.rules
    )


def product_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ordering priority, A to D, of every rated code."""
    flow = Replenishment.open(spark, data_dir)
    return lookups.product_priority(flow.tables["evaluation"], flow.rules)


def unclassified_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stocked codes that match no explicit priority rule, with the reason."""
    flow = Replenishment.open(spark, data_dir)
    return ratings.unclassified_products(
        flow.stock, flow.tables["evaluation"], flow.rules
    )


def priority_limit_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare priorities and the stock mix across 27 combinations of priority thresholds."""
    flow = Replenishment.open(spark, data_dir)
    return ratings.compute_limit_sensitivity(
        flow.orderable, flow.evaluation, flow.rules
    )


def recommendation_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return form lines whose recommendation exceeds availability, is unneeded, or is negative."""
    return order_reports.recommendation_conflicts(
        Replenishment.open(spark, data_dir).figures
    )


def form_category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up form totals by branch, category and product type, with subtotals to chain level."""
    return order_reports.category_rollup(Replenishment.open(spark, data_dir).lines)


def write_branch_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each branch's form as CSV and return the lines as read back."""
    flow = Replenishment.open(spark, data_dir)
    forms = BranchForms(spark, new_scratch_path(spark, "forms"))
    forms.publish(flow.form, flow.chain)
    return forms.read().drop("requested_qty")


def write_branch_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each branch's form as a spreadsheet and list the workbooks that were written."""
    flow = Replenishment.open(spark, data_dir)
    return write_workbooks(
        flow.form, flow.chain, flow.rules, new_scratch_path(spark, "workbooks")
    )


def replenishment_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack the archived delivery, run the end-to-end job on it, and read back the forms."""
    tables = Tables(spark, data_dir)
    run_dir = new_scratch_path(spark, "run")
    unpack_archive(tables["export_lines"], f"{run_dir}/delivery")
    return select_form_columns(
        run_replenishment(f"{run_dir}/delivery", f"{run_dir}/output", tables).read()
    )


def resume_replenishment_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write half of the forms, resume to write the rest, and aggregate the output per branch."""
    flow = Replenishment.open(spark, data_dir)
    store = Store.scratch(spark, "resume")
    resume_forms(flow, store, max(len(flow.chain.branch_names) // 2, 1), max_steps=1)
    forms = resume_forms(flow, store)
    totals = (
        forms.read()
        .groupBy("branch")
        .agg(
            F.count("*").alias("line_count"),
            money_total("on_hand_cogs").alias("on_hand_cogs"),
            total("recommended_qty").alias("recommended_qty"),
            total("available_qty").alias("available_qty"),
        )
    )
    attempt_by_branch = F.create_map(
        *[F.lit(item) for entry in forms.finished.items() for item in entry]
    )
    all_branch_totals = fill_missing_branches(totals, flow.chain).fillna(0)
    return all_branch_totals.withColumn(
        "attempt", attempt_by_branch[F.col("branch")].cast("int")
    )
