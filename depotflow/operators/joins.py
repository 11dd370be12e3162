"""Join helpers that handle data skew and avoid unnecessary shuffles."""

from collections.abc import Sequence

import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 100_000


def skew_safe_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `rows`, which may have skewed keys, to a `lookup` table with one row per key.

    Adaptive query execution splits a skewed partition across tasks only if both sides of the join
    come directly from a shuffle, but an aggregated lookup would reuse its existing partitioning.
    Null-safe keys hash differently, which forces a new shuffle of the lookup. They also match
    null to null, so filter null keys out of the lookup if they should not match.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return rows.join(lookup.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def broadcast_if_small(summary: DataFrame) -> DataFrame:
    """Eagerly evaluate a narrow summary and add a broadcast hint if it is within the row limit.

    Spark estimates a summary's size from its large input, and would shuffle the other side of a
    join before runtime statistics are available. A summary over the limit is returned unchanged.
    """
    collected_rows = summary.limit(MAX_BROADCAST_ROWS + 1).toArrow()
    if collected_rows.num_rows > MAX_BROADCAST_ROWS:
        return summary
    return F.broadcast(
        summary.sparkSession.createDataFrame(collected_rows, summary.schema)
    )


def filter_by_batch_keys(
    table: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter a large `table` to rows whose string or integer `keys` appear in `batch`.

    If the batch has few keys, they are broadcast to avoid a shuffle and their range is pushed down
    to the scan. A table written with `laid_out_by` is then read only within that range.
    """
    batch_keys = batch.select(*keys).dropna().distinct()
    collected_keys = batch_keys.limit(MAX_BROADCAST_ROWS + 1).toArrow()
    if collected_keys.num_rows <= MAX_BROADCAST_ROWS:
        batch_keys = F.broadcast(
            table.sparkSession.createDataFrame(collected_keys, batch_keys.schema)
        )
        for key in keys:
            table = table.filter(
                F.col(key).between(*pc.min_max(collected_keys[key]).as_py().values())
            )
    return table.join(batch_keys, list(keys), "semi").select(*table.columns)


def laid_out_by(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Range-partition and sort rows by key, so Parquet min/max statistics enable data skipping."""
    return rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
