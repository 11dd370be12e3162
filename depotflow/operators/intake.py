"""Convert returned workbook lines into orders and build order confirmations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.functions.numbers import nan_to_null
from depotflow.operators.branches import branch_labels
from depotflow.operators.joins import broadcast_if_small, skew_safe_join
from depotflow.operators.orders import CELL_KEYS
from depotflow.operators.sequences import number_rows
from depotflow.sources.chain import RetailChain
from depotflow.sources.returns import FILE_KEY


def classify_cells(lines: DataFrame, chain: RetailChain) -> DataFrame:
    """Assign a branch and status to each non-empty order cell from `read_returned_workbooks`.

    An 'unreadable' file yields a single row. Other cells get the first status that applies:
    'unknown_branch' (the title does not match exactly one branch), 'no_code', 'not_a_number',
    'superseded' (a later file for the branch has the same code, even if left blank), or 'entry'.
    """
    is_error_marker = F.col("sheet_no") == 0
    unreadable_files = lines.filter(is_error_marker)
    branch_by_title = (
        branch_labels(chain)
        .groupBy("title")
        .agg(F.when(F.count("*") == 1, F.max("branch")).alias("branch"))
    )
    readable_lines = lines.join(
        broadcast_if_small(unreadable_files.select(*FILE_KEY)),
        list(FILE_KEY),
        "left_anti",
    )
    branch_lines = readable_lines.join(F.broadcast(branch_by_title), "title", "left")
    file_version = F.struct("entered_at", "file_name")
    latest_versions = branch_lines.groupBy(*CELL_KEYS).agg(
        F.max(file_version).alias("latest")
    )
    status = (
        F.when(is_error_marker, "unreadable")
        .when(F.isnull("branch"), "unknown_branch")
        .when(F.isnull("code"), "no_code")
        .when(F.isnull("requested_qty"), "not_a_number")
        .when(file_version < F.col("latest"), "superseded")
        .otherwise("entry")
    )
    return (
        skew_safe_join(
            branch_lines.dropna(subset=["typed"]), latest_versions, CELL_KEYS
        )
        .unionByName(unreadable_files, allowMissingColumns=True)
        .withColumn("requested_qty", nan_to_null("requested_qty"))
        .select(
            "file_name",
            "sheet_no",
            "row_no",
            *CELL_KEYS,
            "entered_at",
            "requested_qty",
            status.alias("status"),
            "typed",
        )
    )


def aggregate_workbook_orders(entries: DataFrame) -> DataFrame:
    """Sum entries into one current order per branch and code. Each group comes from a single file.

    The file name is used as the request_id for tie-breaking.
    """
    return entries.groupBy(*CELL_KEYS).agg(
        F.max("entered_at").alias("entered_at"),
        F.max("file_name").alias("request_id"),
        F.sum("requested_qty").alias("requested_qty"),
    )


def confirmations(
    current_orders: DataFrame,
    ordered_cells: DataFrame,
    exceptions: DataFrame,
    picks: DataFrame,
    outlook: DataFrame,
) -> DataFrame:
    """Enrich orders with their accepted and shipped quantities, and number them in form order."""
    join_keys = list(CELL_KEYS)
    enriched_orders = (
        current_orders.withColumnRenamed("request_id", "file_name")
        .join(
            ordered_cells.select(
                *join_keys, "line_no", "available_qty", "accepted_qty"
            ),
            join_keys,
            "left",
        )
        .join(exceptions.select(*join_keys, "reason"), join_keys, "left")
        .join(
            picks.select(*join_keys, "queue_no", "shipped_qty", "short_qty"),
            join_keys,
            "left",
        )
        .join(
            F.broadcast(outlook.select("branch", "projected_value", "max_fill")),
            "branch",
        )
        .fillna(0.0, ["accepted_qty", "shipped_qty", "short_qty"])
    )
    return number_rows(
        enriched_orders, "order_no", ["branch"], [F.asc_nulls_last("line_no"), "code"]
    )
