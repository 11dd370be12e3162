"""Helpers for building input tables from test rows."""

from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from depotflow import Replenishment, Rules, Tables
from depotflow.sources.tables import MONEY, SCHEMAS, get_schema_ddl

TableRows = dict[str, list[tuple]]

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    MONEY: pa.decimal128(18, 2),
    "timestamp_ntz": pa.timestamp("us"),
}


def create_arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    """Create an Arrow table from `rows` using the schema of the input table `name`."""
    columns = {}
    for index, (column, data_type) in enumerate(SCHEMAS[name].items()):
        values = [row[index] for row in rows]
        if data_type == MONEY:
            values = [
                None if value is None else Decimal(str(value)) for value in values
            ]
        columns[column] = pa.array(values, _ARROW_TYPES[data_type])
    return pa.table(columns)


def create_df(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from `rows` using the schema of the input table `name`."""
    return spark.createDataFrame(create_arrow_table(name, rows), get_schema_ddl(name))


def create_flow(
    spark: SparkSession, tables: TableRows, rules: Rules | None = None
) -> Replenishment:
    """Create the replenishment dataflow from the given rows. Omitted tables are empty."""
    dfs = {name: create_df(spark, name, tables.get(name, [])) for name in SCHEMAS}
    return Replenishment(Tables(spark, **dfs), rules)


def write_tables(folder: Path, tables: TableRows) -> str:
    """Write all input tables to a folder as Parquet. Omitted tables are empty."""
    for name in SCHEMAS:
        table = create_arrow_table(name, tables.get(name, []))
        pq.write_table(table, folder / f"{name}.parquet", row_group_size=500)
    return str(folder)


def to_export_lines(files: dict[str, list[str]]) -> list[tuple]:
    """Convert a mapping of file names to lines into `export_lines` rows."""
    return [
        (name, n, text)
        for name, lines in files.items()
        for n, text in enumerate(lines, 1)
    ]
