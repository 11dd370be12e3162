"""Row numbering, running totals and forward fill for groups too large for a single task.

A window function sends a whole group to one task, and a group here can be a branch's entire form
or the whole stock report. These functions range-partition the data instead, compute within each
partition, and then apply an offset aggregated from the preceding partitions. The partitioned data
is materialized first: range boundaries are sampled and must not change between the two passes.
"""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depotflow.functions.numbers import zero_if_null
from depotflow.operators.joins import broadcast_if_small, skew_safe_join
from depotflow.session import materialize

MAX_BROADCAST_LABELS = 2_000
_LAST_POSITION = 2**63 - 1
_ONE_GROUP = "_group"

Order = Sequence[Column | str]


def number_rows(
    df: DataFrame,
    name: str,
    group_by: Sequence[str],
    order_by: Order,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number per group as column `name`. `order_by` must have no ties.

    Columns in `drop` are used only for sorting and are dropped before materialization.
    """
    df, group_by = _ensure_group_keys(df, group_by)
    sort_keys = [*group_by, *order_by]
    sorted_df = (
        df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys).drop(*drop)
    )
    return number_rows_in_read_order(
        sorted_df, name, group_by, [F.spark_partition_id()]
    ).drop(_ONE_GROUP)


def number_rows_in_read_order(
    df: DataFrame, name: str, group_by: Sequence[str], chunk_by: Sequence[Column]
) -> DataFrame:
    """Add a 1-based row number per group in the existing row order, without shuffling the rows.

    `chunk_by` identifies and orders the chunks of a group, such as file splits. The rows of each
    chunk must be contiguous within a single partition.
    """
    chunk_cols = {f"_piece_{index}": column for index, column in enumerate(chunk_by)}
    indexed_df = materialize(
        df.withColumns(chunk_cols | {"_place": F.monotonically_increasing_id()})
    )
    keys = [*group_by, *chunk_cols]
    cumulative_count = F.sum(F.count("*")).over(
        Window.partitionBy(*group_by).orderBy(*chunk_cols)
    )
    offsets_df = indexed_df.groupBy(*keys).agg(
        (cumulative_count - F.max("_place")).alias("_shift")
    )
    return (
        skew_safe_join(indexed_df, broadcast_if_small(offsets_df), keys, "inner")
        .withColumn(name, F.col("_place") + F.col("_shift"))
        .drop("_place", "_shift", *chunk_cols)
    )


def running_total(
    df: DataFrame, name: str, value: Column, group_by: Sequence[str], order_by: Order
) -> DataFrame:
    """Add the cumulative sum of `value` per group, including the current row, as column `name`."""
    cumulative_df = _cumulative_aggregate_by_range(df, F.sum, value, group_by, order_by)
    cumulative_sum = zero_if_null("_before") + zero_if_null("_within")
    return cumulative_df.withColumn(name, cumulative_sum).drop("_before", "_within")


def forward_fill(
    df: DataFrame, column: str, order_by: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Fill nulls in a string column with the last preceding non-null value in the group.

    `order_by` must be an integer column that is unique within a group. The added `filled_from`
    column holds the `order_by` value of the row that supplied the fill value.

    Avoids a shuffle if the input is ungrouped with few non-null values, or has no nulls to fill.
    """
    if not group_by:
        non_null_df = df.filter(F.col(column).isNotNull()).select(order_by, column)
        labels = non_null_df.limit(MAX_BROADCAST_LABELS + 1).toArrow()
        if 0 < labels.num_rows <= MAX_BROADCAST_LABELS:
            return _fill_by_range_join(df, column, order_by, labels.sort_by(order_by))
    if df.filter(F.isnull(column)).isEmpty():
        return df.withColumn("filled_from", F.col(order_by))
    label = F.when(F.col(column).isNotNull(), F.struct(order_by, column))
    latest_label = F.greatest("_before", "_within")
    return (
        _cumulative_aggregate_by_range(df, F.max, label, group_by, [order_by])
        .withColumns(
            {column: latest_label[column], "filled_from": latest_label[order_by]}
        )
        .drop("_before", "_within")
    )


def _ensure_group_keys(
    df: DataFrame, group_by: Sequence[str]
) -> tuple[DataFrame, Sequence[str]]:
    """Add a constant group key if there is none, to avoid Spark's unpartitioned window warning."""
    return (
        (df, group_by)
        if group_by
        else (df.withColumn(_ONE_GROUP, F.lit(0)), [_ONE_GROUP])
    )


def _cumulative_aggregate_by_range(
    df: DataFrame,
    fold: Callable[[Column], Column],
    value: Column,
    group_by: Sequence[str],
    order_by: Order,
) -> DataFrame:
    """Range-partition the rows and aggregate `value` cumulatively per group using `fold`.

    Adds `_within`, the running aggregate within the row's partition, and `_before`, the aggregate
    over all preceding partitions.
    """
    df, group_by = _ensure_group_keys(df, group_by)
    # Use one struct as both the window key and the join key, so the rows are shuffled only once.
    range_key = F.struct(*group_by, F.spark_partition_id().alias("_number"))
    partitioned_df = materialize(
        df.repartitionByRange(*group_by, *order_by).withColumn("_range", range_key)
    )
    start = Window.unboundedPreceding
    group_window = Window.partitionBy(*(F.col("_range")[name] for name in group_by))
    preceding_window = group_window.orderBy("_range._number").rowsBetween(start, -1)
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(start, Window.currentRow)
    )
    offsets_df = (
        partitioned_df.groupBy("_range")
        .agg(fold(value).alias("_whole"))
        .select("_range", fold(F.col("_whole")).over(preceding_window).alias("_before"))
    )
    cumulative_df = partitioned_df.withColumn(
        "_within", fold(value).over(running_window)
    )
    return cumulative_df.join(offsets_df, "_range").drop("_range", _ONE_GROUP)


def _fill_by_range_join(
    df: DataFrame, column: str, order_by: str, labels: pa.Table
) -> DataFrame:
    """Forward-fill by joining each row to the label whose interval contains its position.

    Positions are split into equal-width bins and each interval is replicated to every bin it
    overlaps, which turns the range join into a hash join.
    """
    starts = labels[order_by].to_pylist()
    values = labels[column].to_pylist()
    ends = [start - 1 for start in starts[1:]] + [_LAST_POSITION]
    bin_bits = ((starts[-1] - starts[0]) // (4 * len(starts))).bit_length()
    last_bin = starts[-1] >> bin_bits
    intervals = [
        {"_stripe": bin_id, "filled_from": start, "_end": end, column: value}
        for value, start, end in zip(values, starts, ends, strict=True)
        for bin_id in range(start >> bin_bits, min(end >> bin_bits, last_bin) + 1)
    ]
    position = F.col(order_by)
    join_condition = [
        F.least(F.shiftright(position.cast("bigint"), bin_bits), F.lit(last_bin))
        == F.col("_stripe"),
        position.between(F.col("filled_from"), F.col("_end")),
    ]
    intervals_df = F.broadcast(
        df.sparkSession.createDataFrame(pa.Table.from_pylist(intervals))
    )
    return (
        df.drop(column)
        .join(intervals_df, join_condition, "left")
        .select(*df.columns, "filled_from")
    )
