"""Small synthetic corpora and reference implementations for testing the operators."""

import random
import re
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.compare import assert_same_rows, collect_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Texts that are often counted or split incorrectly.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two Words",
    "  padded \r\n text\x0bwith\x0call six\tspaces \n",
    "no\xa0break\u2003em\x85next\x1cfile\u2028line are no spaces",
    "ÀÉÎ İstanbul ΣΊΣΥΦΟΣ Straße 😀 𝒳 \x00 nul",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(rng: random.Random, num_words: int) -> str:
    """Generate a text of `num_words` random words."""
    return " ".join(
        "".join(rng.choices("abcdefgilmnoprst", k=6)) for _ in range(num_words)
    )


def create_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def create_text_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_df(spark, rows, "doc_id long, text string")


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's, plus two with edge-case names."""
    return df.select(
        "*", *(F.lit("mine").alias(name) for name in (*names, "row", "a.`b"))
    )


def stored(folder: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{folder}/{table}.parquet")
            .select(columns)
            .to_pydict()
            .values()
        )
    )


def assert_matches_sql(df: DataFrame, statement: str, folder: str) -> None:
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.sql(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        expected = connection.sql(statement)
        assert df.columns == expected.columns
        assert_same_rows(collect_rows(df), expected.fetchall())


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
