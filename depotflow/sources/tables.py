"""Input tables for the retail chain and their declared schemas."""

import json
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from depotflow import folders
from depotflow.functions.numbers import nan_to_null
from depotflow.rules import Rules

MONEY = "decimal(18,2)"

SCHEMAS = {
    "sales_journal": {
        "sold_at": "timestamp_ntz",
        "warehouse": "string",
        "code": "string",
        "sku": "string",
        "quantity": "double",
        "cogs": MONEY,
        "loaded_at": "timestamp_ntz",
    },
    "closing_stock": {
        "row_no": "bigint",
        "warehouse": "string",
        "code": "string",
        "sku": "string",
        "product_name": "string",
        "category": "string",
        "product_type": "string",
        "cogs": MONEY,
        "quantity": "double",
    },
    "inventory_history": {
        "snapshot_year": "int",
        "snapshot_month": "int",
        "warehouse": "string",
        "sku": "string",
        "cogs": MONEY,
    },
    "evaluation": {
        "code": "string",
        "abc": "string",
        "xyz": "string",
        "dsi": "double",
        "doh": "double",
        "margin": "double",
    },
    "box_sizes": {"code": "string", "box_quant": "double"},
    "reserves": {
        "sku": "string",
        "code": "string",
        "system_balance": "double",
        "balance": "double",
        "in_transit": "double",
        "reserved": "double",
    },
    "blocked_codes": {"code": "string"},
    "requests": {
        "request_id": "bigint",
        "entered_at": "timestamp_ntz",
        "branch": "string",
        "code": "string",
        "requested_qty": "double",
    },
    "export_lines": {"file_name": "string", "line_no": "bigint", "line_text": "string"},
    "returned_workbooks": {
        "file_name": "string",
        "received_at": "timestamp_ntz",
        "content": "binary",
    },
    "branch_warehouses": {
        "warehouse": "string",
        "branch": "string",
        "list_position": "int",
    },
    "branch_minimums": {
        "pattern_order": "bigint",
        "name_pattern": "string",
        "min_value": "double",
    },
    "kept_categories": {"category": "string"},
}


class SchemaError(ValueError):
    """Raised when a required column of an input table is missing or has the wrong type."""


def get_schema_ddl(name: str) -> str:
    """Return the declared schema of an input table as a DDL string."""
    return ", ".join(f"{column} {dtype}" for column, dtype in SCHEMAS[name].items())


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every double column. Operators assume NaN-free input."""
    double_exprs = {
        name: nan_to_null(name) for name, dtype in df.dtypes if dtype == "double"
    }
    return df.withColumns(double_exprs) if double_exprs else df


class Tables:
    """Lazily loaded input tables, looked up by name, with NaN replaced by null.

    A table is read from `<folder>/<name>.parquet` unless it is passed in as a DataFrame.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, **overrides: DataFrame
    ):
        if unknown := overrides.keys() - SCHEMAS.keys():
            raise ValueError(f"unknown input tables: {sorted(unknown)}")
        self.spark = spark
        self._folder = folder
        self._given = overrides
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            df = self._given.get(name)
            if df is None:
                df = self.spark.read.schema(get_schema_ddl(name)).parquet(
                    self._path(name)
                )
            self._opened[name] = replace_nan_with_null(df)
        return self._opened[name]

    def stored_rules(self) -> Rules:
        """Return the default rules, with overrides from the folder's `rules.json` if it exists."""
        path = f"{self._folder}/rules.json"
        if self._folder is None or not folders.exists(self.spark, path):
            return Rules()
        return Rules(**json.loads(folders.read_text(self.spark, path)))

    def replacing(self, **overrides: DataFrame) -> "Tables":
        """Return a copy with the given tables overridden."""
        return Tables(self.spark, self._folder, **(self._given | overrides))

    def check_schemas(self, names: Iterable[str]) -> None:
        """Raise `SchemaError` listing every required column that is missing or has the wrong type.

        Reading with a declared schema would silently fill a missing column with nulls.
        """
        errors = []
        for name in names:
            df = self._given.get(name)
            if df is None:
                df = self.spark.read.parquet(self._path(name))
            actual_types = dict(df.dtypes)
            errors += [
                f"{name}.{column} should be {dtype} but is {actual_types.get(column, 'missing')}"
                for column, dtype in SCHEMAS[name].items()
                if actual_types.get(column) != dtype
            ]
        if errors:
            raise SchemaError("; ".join(errors))

    def _path(self, name: str) -> str:
        if self._folder is None:
            raise KeyError(
                f"table {name} was not given, and there is no folder to read it from"
            )
        return f"{self._folder}/{name}.parquet"
