"""Retail chain configuration: branches, warehouses, stock minimums and orderable categories."""

from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame

from depotflow.sources.tables import Tables

MAX_LAYOUT_ROWS = 100_000


class RetailChain:
    """Cached access to the three configuration tables, which do not grow with sales volume.

    Each table is read once and rejected if it exceeds `MAX_LAYOUT_ROWS` rows. This limit makes it
    safe for operators to broadcast a DataFrame with one row per branch or warehouse, and to treat
    the branches of one product as a small group.
    """

    def __init__(self, tables: Tables, central: str):
        self._tables = tables
        self.central = central

    @cached_property
    def branch_names(self) -> list[str]:
        """Distinct branch names, sorted by code point."""
        return sorted(set(self._layout["branch"].to_pylist()))

    @cached_property
    def warehouse_labels(self) -> list[str]:
        """Branch warehouse labels, sorted by code point."""
        return sorted(self._layout["warehouse"].to_pylist())

    @cached_property
    def categories(self) -> list[str]:
        """The product categories included in order forms."""
        return self._read_checked("kept_categories")["category"].to_pylist()

    @cached_property
    def branches(self) -> DataFrame:
        """One row per branch."""
        names = pa.array(self.branch_names, pa.string())
        return self._tables.spark.createDataFrame(pa.table({"branch": names}))

    @cached_property
    def warehouses(self) -> DataFrame:
        """One row per branch warehouse: warehouse, branch and list_position."""
        return self._tables.spark.createDataFrame(self._layout)

    @cached_property
    def minimums(self) -> DataFrame:
        """Minimum stock values by branch name pattern."""
        return self._tables.spark.createDataFrame(self._read_checked("branch_minimums"))

    @cached_property
    def _layout(self) -> pa.Table:
        return self._read_checked("branch_warehouses")

    def _read_checked(self, name: str) -> pa.Table:
        table = self._tables[name].limit(MAX_LAYOUT_ROWS + 1).toArrow()
        if table.num_rows > MAX_LAYOUT_ROWS:
            raise ValueError(
                f"{name} has more than {MAX_LAYOUT_ROWS} rows; is it the right table?"
            )
        return table
