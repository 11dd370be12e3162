"""Shared helpers for corpus operators: bounded Arrow batches, size-checked broadcasts and labels."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from depotflow.session import materialize

BATCH_BYTES = 2**21
SLICE_BYTES = 2**18
MAX_BROADCAST_BYTES = 2**24
_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitize_text(column: str = "text") -> Column:
    """Make text safe for Python UDFs: replace null with "" and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Set a small Arrow batch size for the session, unless one is already configured.

    Several copies of each batch are held off-heap. The batch size does not affect results.
    """
    if spark.conf.get(_BATCH_LIMIT, None) is None:
        spark.conf.set(_BATCH_LIMIT, BATCH_BYTES)


def slice_by_cost[Rows: (pa.Array, pa.RecordBatch)](
    rows: Rows, costs: np.ndarray, budget: int = SLICE_BYTES
) -> Iterator[Rows]:
    """Split rows into contiguous slices costing at most `budget` plus the cost of their last row."""
    starts = np.unique((np.cumsum(costs) - costs) // budget, return_index=True)[
        1
    ].tolist()
    for start, end in zip(starts, [*starts[1:], len(rows)]):
        yield rows.slice(start, end - start)


def sliced_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies `func` to strings or bytes in slices to bound memory usage."""

    @F.arrow_udf(return_type)
    def apply_in_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(
                func, slice_by_cost(batch, pc.binary_length(batch).to_numpy())
            )

    return apply_in_slices


def add_text_fields(
    docs: DataFrame, func: Callable[[pa.Array], pa.Array], schema: str
) -> DataFrame:
    """Apply `func` to `text` and add the fields of the resulting struct as columns.

    `schema` describes the struct in DDL. Existing columns with the same names are replaced.
    """
    limit_arrow_batch_size(docs.sparkSession)
    passthrough_df = docs.drop(*StructType.fromDDL(schema).names)
    # Expand with a generator so Spark does not re-evaluate `func` for a filter on its result.
    new_columns = F.inline(F.array(sliced_udf(func, schema)(sanitize_text())))
    return docs.select(*map(column_named, passthrough_df.columns), new_columns)


def map_slices(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.Table], schema: str
) -> DataFrame:
    """Map `func` over size-bounded slices of `df`, whose `text` column must not contain nulls."""

    def apply_in_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in slice_by_cost(
                batch, pc.binary_length(batch["text"]).to_numpy(), BATCH_BYTES
            ):
                yield from func(batch_slice).to_batches()

    limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(apply_in_slices, schema)


def column_named(name: str) -> Column:
    """Return the column with this exact name, quoted so that it may contain dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def pack_other_columns(df: DataFrame, *excluded: str) -> Column:
    """Pack all but the `excluded` columns into a `row` struct to avoid column name collisions."""
    return F.struct(*map(column_named, df.drop(*excluded).columns)).alias("row")


def broadcast_if_fits(df: DataFrame, row_bytes: Column) -> DataFrame:
    """Materialize `df` and add a broadcast hint if its total `row_bytes` is within the limit.

    A larger table falls back to a shuffle join, with the same result.
    """
    materialized_df = materialize(df)
    total_bytes = materialized_df.agg(F.sum(row_bytes)).first()[0] or 0
    return (
        F.broadcast(materialized_df)
        if total_bytes <= MAX_BROADCAST_BYTES
        else materialized_df
    )


def estimate_row_bytes(*columns: str) -> Column:
    """Estimate a row's size in bytes, assuming only `columns` hold large values."""
    return F.octet_length(F.concat_ws("", *columns)) + 64


def get_consistent_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return one (doc_id, label) row for each document whose 0/1 labels in `column` all agree."""
    return (
        labels.filter(F.col("doc_id").isNotNull() & F.col(column).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(column).alias("label"), F.max(column).alias("highest"))
        .filter(F.col("label") == F.col("highest"))
        .drop("highest")
    )
