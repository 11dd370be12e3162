"""CSV sinks for order forms and other reports, with one output and header per branch."""

import logging
from collections.abc import Collection, Iterable, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow import folders
from depotflow.functions.numbers import MONEY_TOTAL_TYPE
from depotflow.operators.branches import branch_labels
from depotflow.operators.form import FORM_COLUMNS
from depotflow.operators.sequences import number_rows_in_read_order
from depotflow.operators.stock import PRODUCT_COLUMNS
from depotflow.sinks.labels import get_display_labels
from depotflow.sinks.tables import Manifest
from depotflow.sources.chain import RetailChain

log = logging.getLogger(__name__)

LINES_PER_PART = 250_000
OUTPUT_COLUMNS = (*FORM_COLUMNS, "requested_qty")
TEXT_COLUMNS = (*PRODUCT_COLUMNS, "priority")
OUTPUT_TYPES = (
    dict.fromkeys(OUTPUT_COLUMNS, "double")
    | dict.fromkeys(TEXT_COLUMNS, "string")
    | {"on_hand_cogs": MONEY_TOTAL_TYPE}
)

_PARTITION_COLUMNS = ("file_label", "branch")
_BRANCH_NAMES_SCHEMA = pa.schema(
    dict.fromkeys(
        ("branch_name", "label", "branch", "file_label", "folder"), pa.string()
    )
)
_CSV_OPTIONS = {
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# With the default nullValue of "", the reader would also parse quoted empty strings as null.
_NULL_SENTINEL = "\x00null"


class BranchForms:
    """Order forms stored as `<version>/file_label=…/branch=…/part-*.csv`.

    Concatenating a branch's part files in name order gives one CSV with a single header. A branch
    with no lines gets only the header. Large forms are written by several tasks, but each block of
    `lines_per_part` lines stays in one file. A form becomes visible only once it is committed to
    the manifest, so readers never see partial writes.
    """

    kind = "form"
    types = OUTPUT_TYPES
    numbered_by = "line_no"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        labels: Mapping[str, str] | None = None,
        lines_per_part: int = LINES_PER_PART,
    ):
        self._spark = spark
        self._path = path
        self._headings = get_display_labels(list(self.types), labels)
        self._lines_per_part = lines_per_part
        self.manifest = Manifest(spark, path)

    @property
    def finished(self) -> dict[str, int]:
        """Mapping of each branch with a committed form to the attempt that wrote it."""
        return {branch: entry["attempt"] for branch, entry in self._entries.items()}

    def publish(self, form_df: DataFrame, chain: RetailChain) -> None:
        """Write the forms for all branches, atomically replacing the previous versions."""
        self.publish_branches(form_df, chain, chain.branch_names, attempt=1)

    def publish_branches(
        self,
        form_df: DataFrame,
        chain: RetailChain,
        branches: Collection[str],
        attempt: int,
    ) -> None:
        """Write the forms for `branches`, leaving the chain's other branches unchanged.

        Output columns missing from `form_df`, such as `requested_qty`, are left blank.
        """
        folder = self.manifest.new_folder()
        new_entries = {
            row.branch: {
                "branch_name": row.branch,
                "label": row.file_label,
                "branch": folders.to_path_safe_name(self._spark, row.branch),
                "file_label": folders.to_path_safe_name(self._spark, row.file_label),
                "folder": folder,
                "attempt": attempt,
            }
            for row in branch_labels(chain).collect()
            if row.branch in branches
        }
        sort_col = self.numbered_by
        form_df = form_df.withColumns(
            {name: F.lit(None) for name in self.types.keys() - form_df.columns}
        )
        lines_df = form_df.select(
            "branch", sort_col, *(F.col(name).cast("string") for name in self.types)
        )
        headers_df = chain.branches.select(
            "branch", F.lit(0), *map(F.lit, self._headings)
        )
        (
            lines_df.union(headers_df)
            .withColumnRenamed("branch", "branch_name")
            .join(self._as_table(new_entries.values()), "branch_name")
            .repartitionByRange(
                "branch", F.floor(F.col(sort_col) / self._lines_per_part)
            )
            .sortWithinPartitions(*_PARTITION_COLUMNS, sort_col)
            .select(*_PARTITION_COLUMNS, *self.types)
            .write.partitionBy(*_PARTITION_COLUMNS)
            .csv(f"{self._path}/{folder}", **_CSV_OPTIONS)
        )
        all_entries = self._entries | new_entries
        active_entries = {
            branch: all_entries[branch]
            for branch in chain.branch_names
            if branch in all_entries
        }
        parts = {branch: entry["folder"] for branch, entry in active_entries.items()}
        self.manifest.commit(parts=parts, forms=active_entries)
        for branch in sorted(new_entries):
            log.info(
                "%s of branch %s is complete in %s/%s",
                self.kind,
                branch,
                self._path,
                folder,
            )

    def read(self) -> DataFrame:
        """Read all committed forms, numbering each form's lines from 1 after the header."""
        schema = ", ".join(
            f"{name} string" for name in (*self.types, *_PARTITION_COLUMNS)
        )
        reader = self._spark.read.schema(schema).options(
            multiLine=True, nullValue=_NULL_SENTINEL, **_CSV_OPTIONS
        )
        part_index = F.split_part(
            F.col("_metadata.file_name"), F.lit("-"), F.lit(2)
        ).cast("int")
        lines_df = self._spark.createDataFrame(
            [], f"{schema}, folder string, part int"
        ).limit(0)
        for folder in sorted(set(self.manifest.state["parts"].values())):
            csv_df = reader.csv(f"{self._path}/{folder}")
            with_source_df = csv_df.withColumns(
                {"folder": F.lit(folder), "part": part_index}
            )
            lines_df = lines_df.unionByName(with_source_df.fillna("", ["branch"]))
        return (
            number_rows_in_read_order(
                lines_df, "row_no", ["folder", "branch"], [F.col("part")]
            )
            .filter(F.col("row_no") > 1)
            .join(self._as_table(self._entries.values()), ["folder", "branch"])
            .select(
                F.col("branch_name").alias("branch"),
                F.col("label").alias("file_label"),
                (F.col("row_no") - 1).alias(self.numbered_by),
                *(F.col(name).try_cast(dtype) for name, dtype in self.types.items()),
            )
        )

    @property
    def _entries(self) -> dict[str, dict[str, Any]]:
        """Manifest entries by branch, with the original name and label and their path-safe names."""
        return self.manifest.state.get("forms", {})

    def _as_table(self, entries: Iterable[dict[str, Any]]) -> DataFrame:
        return F.broadcast(
            self._spark.createDataFrame(
                pa.Table.from_pylist(list(entries), _BRANCH_NAMES_SCHEMA)
            )
        )


class BranchConfirmations(BranchForms):
    """Order confirmations for each branch, stored in the same layout as the forms."""

    kind = "confirmation"
    types = {
        "code": "string",
        "file_name": "string",
        "entered_at": "timestamp_ntz",
        "requested_qty": "double",
        "line_no": "bigint",
        "available_qty": "double",
        "accepted_qty": "double",
        "reason": "string",
        "queue_no": "bigint",
        "shipped_qty": "double",
        "short_qty": "double",
        "projected_value": "double",
        "max_fill": "double",
    }
    numbered_by = "order_no"
