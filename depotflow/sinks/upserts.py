"""A merge-on-read table that supports upserts without a full rewrite or scan."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depotflow.operators.joins import laid_out_by, filter_by_batch_keys
from depotflow.session import get_task_count
from depotflow.sinks.tables import StoredTable


class UpsertTable:
    """A table that appends each batch's changes and returns the latest row per key on read."""

    def __init__(self, table: StoredTable, keys: Sequence[str]):
        self._table = table
        self._keys = list(keys)

    @property
    def last_batch(self) -> int:
        """The ID of the last applied batch, or -1 if there is none."""
        return self._table.last_batch

    def upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        """Upsert rows, which must be unique by key. Replaying a batch is idempotent."""
        versioned_df = updates_df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        self._table.append(
            versioned_df.sortWithinPartitions(*self._keys),
            batch_id,
            merge=lambda df: laid_out_by(self._newest(df), self._keys),
        )

    def read(self) -> DataFrame:
        """Return the latest row for each key.

        Rows are counted eagerly so the number of tasks, not their size, scales with the table.
        Each key has at most one row per part, so no pre-aggregation is needed before the shuffle.
        """
        df = self._table.read()
        if len(self._table.parts) > 1:
            num_partitions = max(
                df.sparkSession.sparkContext.defaultParallelism,
                get_task_count(df.count()),
            )
            df = self._newest(df.repartition(num_partitions, *self._keys))
        return df.drop("batch_id")

    def read_keys_of(self, batch_df: DataFrame) -> DataFrame:
        """Return the latest stored row for each key in `batch_df`."""
        return self._newest(
            filter_by_batch_keys(self._table.read(), batch_df, self._keys)
        ).drop("batch_id")

    def _newest(self, df: DataFrame) -> DataFrame:
        recency_window = Window.partitionBy(*self._keys).orderBy(F.desc("batch_id"))
        ranked_df = df.withColumn("_recency", F.row_number().over(recency_window))
        return ranked_df.filter("_recency = 1").drop("_recency")
