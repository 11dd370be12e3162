"""Deterministic train/holdout split that reserves 20% of labelled rows for model evaluation."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOLDOUT_FRACTION = 0.2
_NUM_HASH_BUCKETS = 1024


def add_holdout_flag(df: DataFrame, label_col: str, keys: Sequence[str]) -> DataFrame:
    """Add a `held_out` flag based on a hash of the keys only; false where `label_col` is null.

    Whole hash buckets are held out until the target fraction is reached. This keeps the holdout
    close to 20% even for a few hundred rows, and makes the split independent of partitioning.
    """
    has_label = F.col(label_col).isNotNull()
    bucket = F.pmod(F.xxhash64(*keys), F.lit(_NUM_HASH_BUCKETS))
    bucket_counts = dict(df.filter(has_label).groupBy(bucket).count().collect())
    cum_counts = list(
        accumulate(
            (bucket_counts.get(i, 0) for i in range(_NUM_HASH_BUCKETS)), initial=0
        )
    )
    cutoff = min(
        range(_NUM_HASH_BUCKETS),
        key=lambda i: abs(cum_counts[i] - HOLDOUT_FRACTION * cum_counts[-1]),
    )
    return df.withColumn("held_out", has_label & (bucket < cutoff))


def filter_training_rows(flagged_df: DataFrame, label_col: str) -> DataFrame:
    """Return the labelled rows that are not in the holdout set."""
    return flagged_df.filter(F.col(label_col).isNotNull() & ~F.col("held_out"))
