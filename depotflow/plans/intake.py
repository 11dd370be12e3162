"""Order intake job: build the pick list and confirmations from managers' returned workbooks."""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.operators import intake, orders
from depotflow.operators.allocation import pick_list
from depotflow.operators.order_reports import request_exceptions
from depotflow.plans.replenishment import Replenishment
from depotflow.rules import Rules
from depotflow.session import materialize, run_concurrently
from depotflow.sinks.forms import BranchConfirmations
from depotflow.sinks.tables import Store
from depotflow.sources.chain import RetailChain
from depotflow.sources.returns import (
    FILE_KEY,
    list_returned_workbooks,
    read_returned_workbooks,
)
from depotflow.sources.tables import Tables

log = logging.getLogger(__name__)


def collect_orders(
    folder: str,
    store: Store,
    chain: RetailChain,
    labels: Mapping[str, str] | None = None,
) -> DataFrame:
    """Ingest new workbooks from `folder` into `store`, then classify all cells ingested so far.

    Writes valid entries to `workbook_entries`, superseded entries to `superseded_entries` and
    everything else to the `workbooks` quarantine. Returns the union of all three. `labels` are
    the column headers that the forms were written with.
    """
    files_df = list_returned_workbooks(store.spark, folder)
    lines_table = store.table("workbook_lines")
    if lines_table.exists:
        new_files_df = files_df.join(
            lines_table.read().select(*FILE_KEY).distinct(), list(FILE_KEY), "left_anti"
        )
        files_df = new_files_df.repartition(
            store.spark.sparkContext.defaultParallelism, "path"
        )
    lines_table.append(read_returned_workbooks(files_df, labels))

    cells_df = materialize(intake.classify_cells(lines_table.read(), chain))
    status = F.col("status")
    output_filters = {
        store.table("workbook_entries"): status == "entry",
        store.table("superseded_entries"): status == "superseded",
        store.quarantine("workbooks"): ~status.isin("entry", "superseded"),
    }
    entries_df, superseded_df, quarantined_df = run_concurrently(
        store.spark,
        *(
            partial(table.replace, cells_df.filter(condition))
            for table, condition in output_filters.items()
        )
    )
    return entries_df.union(superseded_df).union(quarantined_df)


def run_order_intake(
    workbook_folder: str,
    output_folder: str,
    tables: Tables,
    rules: Rules | None = None,
    labels: Mapping[str, str] | None = None,
) -> BranchConfirmations:
    """Validate returned orders against the forms derived from `tables` and publish the results.

    Atomically publishes the `collect_orders` tables, `pick_list`, `order_outlook` and
    `confirmations` to `output_folder`; open them with `Store.published`. Stock and availability
    values in the workbooks themselves are never trusted.
    """
    spark = tables.spark
    try:
        with Store.publishing(spark, output_folder) as store:
            flow = Replenishment(tables, rules)
            _, form_df = run_concurrently(
                spark,
                partial(collect_orders, workbook_folder, store, flow.chain, labels),
                lambda: flow.figures,
            )
            flow.standing = intake.aggregate_workbook_orders(
                store.table("workbook_entries").read()
            )
            flow.cells = orders.aggregate_form_cells(form_df).join(
                flow.supply, "code", "left"
            )
            flow.ordered_cells = cells_df = materialize(flow.ordered_cells)
            outlook_df = orders.order_outlook(flow.order_totals, flow.chain, flow.rules)
            picks_df, outlook_df = run_concurrently(
                spark,
                partial(store.table("pick_list").replace, pick_list(cells_df)),
                partial(store.table("order_outlook").replace, outlook_df),
            )
            limits_df = cells_df.select(
                *orders.CELL_KEYS, "priority", "available_qty", "box_quant"
            )
            exceptions_df = request_exceptions(
                flow.standing, limits_df, tables["blocked_codes"], flow.chain
            )
            confirmations_df = intake.confirmations(
                flow.standing, cells_df, exceptions_df, picks_df, outlook_df
            )
            confirmations = BranchConfirmations(
                spark, store.path("confirmations"), labels
            )
            confirmations.publish(confirmations_df, flow.chain)
    except Exception:
        log.exception("order intake from %s failed", workbook_folder)
        raise
    return confirmations
