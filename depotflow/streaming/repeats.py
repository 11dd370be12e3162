"""Deduplication of streaming rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.functions.numbers import normalize_negative_zero


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first batch containing it. Requires update output mode.

    `dropDuplicates` would shuffle all duplicates of a row to one task, whereas an aggregation
    combines them map-side. The state holds the timestamps of the first and latest batches that
    contained the row, and the row is new when the two are equal.
    """
    double_columns = [name for name, dtype in stream.dtypes if dtype == "double"]
    return (
        stream.withColumns(
            {name: normalize_negative_zero(F.col(name)) for name in double_columns}
        )
        .withColumn("batch_time", F.current_timestamp())
        .groupBy(*stream.columns)
        .agg(
            F.min("batch_time").alias("first_seen"),
            F.max("batch_time").alias("last_seen"),
        )
        .filter("first_seen = last_seen")
        .select(*stream.columns)
    )
