"""The end-to-end job, from a folder of delivered files to every branch's order form."""

import logging
from collections.abc import Mapping
from functools import partial

from depotflow.operators.orders import branch_summary, order_totals, with_empty_orders
from depotflow.operators.stock import filter_orderable_rows
from depotflow.plans.prepare import quarantine_lookups
from depotflow.plans.replenishment import Replenishment
from depotflow.rules import PRIORITIES, Rules
from depotflow.session import run_concurrently
from depotflow.sinks.forms import BranchForms
from depotflow.sinks.tables import Store
from depotflow.sinks.workbooks import write_workbooks
from depotflow.sources.delivery import Delivery
from depotflow.sources.files import read_delivery
from depotflow.sources.tables import SCHEMAS, Tables

log = logging.getLogger(__name__)


def run_replenishment(
    input_folder: str,
    output_folder: str,
    reference_tables: Tables,
    rules: Rules | None = None,
    labels: Mapping[str, str] | None = None,
    workbooks: bool = False,
) -> BranchForms:
    """Read and validate a delivery of the seven inputs, and write all outputs.

    Args:
        input_folder: Contains the folders listed in `sources.layouts.LAYOUTS`.
        output_folder: Receives `forms`, `form_headers`, `stock`, `central_audit` and `quarantine`.
            They atomically replace any earlier run's output; open them with `Store.published`.
        reference_tables: Supplies branch_warehouses, branch_minimums and kept_categories.
        rules: The business parameters; defaults to those stored with `reference_tables`.
        labels: Display labels for the forms' columns.
        workbooks: Whether to write the forms as spreadsheets too, under `workbooks`.
    """
    spark = reference_tables.spark
    try:
        with Store.publishing(spark, output_folder) as store:
            delivery = Delivery(read_delivery(spark, input_folder))
            flow = Replenishment(
                reference_tables.replacing(**delivery.as_tables()), rules
            )
            closing_stock = flow.tables["closing_stock"].select(
                *SCHEMAS["closing_stock"]
            )
            flow.stock = store.table("stock").replace(
                filter_orderable_rows(closing_stock, flow.chain)
            )
            forms, *_ = run_concurrently(
                spark,
                partial(_write_forms, flow, store, labels, workbooks),
                partial(store.quarantine("lines").replace, delivery.rejected),
                partial(quarantine_lookups, flow, store),
                partial(store.table("central_audit").replace, flow.central),
            )
    except Exception:
        log.exception("replenishment run on %s failed", input_folder)
        raise
    return forms


def resume_forms(
    flow: Replenishment,
    store: Store,
    branches_per_step: int = 50,
    max_steps: int | None = None,
    labels: Mapping[str, str] | None = None,
    workbooks: bool = False,
) -> BranchForms:
    """Write the forms still missing from `store`, one batch of branches at a time.

    The first attempt checkpoints all form lines, so later attempts resume from the same data even
    if the inputs have changed. `max_steps` limits the batches per attempt, for instance to fit a
    maintenance window. With `workbooks`, spreadsheets are written once all forms are complete.
    """
    forms = BranchForms(flow.spark, store.path("forms"), labels)
    pending = [
        branch for branch in flow.chain.branch_names if branch not in forms.finished
    ]
    log.info(
        "%d forms are complete and %d are to be written",
        len(forms.finished),
        len(pending),
    )
    attempt = max(forms.finished.values(), default=0) + 1
    lines_table = store.table("form_lines")
    try:
        form_lines = (
            lines_table.read() if lines_table.exists else lines_table.replace(flow.form)
        )
        for start in range(0, len(pending), branches_per_step)[:max_steps]:
            branch_batch = pending[start : start + branches_per_step]
            forms.publish_branches(form_lines, flow.chain, branch_batch, attempt)
        all_complete = len(forms.finished) == len(flow.chain.branch_names)
        if workbooks and all_complete and not store.table("workbooks").exists:
            write_workbooks(
                form_lines, flow.chain, flow.rules, store.path("workbooks"), labels
            )
    except Exception:
        log.exception(
            "attempt %d failed with %d forms complete", attempt, len(forms.finished)
        )
        raise
    return forms


def _write_forms(
    flow: Replenishment, store: Store, labels: Mapping[str, str] | None, workbooks: bool
) -> BranchForms:
    forms = BranchForms(flow.spark, store.path("forms"), labels)
    form_lines = flow.form

    def write_headers() -> None:
        totals = order_totals(with_empty_orders(form_lines), flow.chain)
        headers = branch_summary(totals, flow.peaks, flow.chain, flow.rules)
        post_order_columns = [f"updated_{priority.lower()}" for priority in PRIORITIES]
        store.table("form_headers").replace(headers.drop(*post_order_columns))

    run_concurrently(
        flow.spark, write_headers, partial(forms.publish, form_lines, flow.chain)
    )
    if workbooks:
        write_workbooks(
            form_lines, flow.chain, flow.rules, store.path("workbooks"), labels
        )
    return forms
