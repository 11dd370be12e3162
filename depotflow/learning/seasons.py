"""Cluster products by their seasonal sales profiles."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.functions.numbers import at_least_zero
from depotflow.operators.trends import MONTHS_OF_YEAR, yearly_profile
from depotflow.session import materialize

_MIN_PARTITIONS = 8
_PROFILES_PER_PARTITION = 100_000
_SEEDS = range(5)


def cluster_by_seasonality(
    sales_df: DataFrame, num_clusters: int = 5, min_units: float = 60
) -> DataFrame:
    """Cluster products that sold at least `min_units` by k-means on their monthly sales shares."""
    units = F.col("units")
    profiles_df = materialize(
        yearly_profile(sales_df)
        .withColumn("units", F.transform(units, at_least_zero))
        .withColumn(
            "total_qty", F.aggregate(units, F.lit(0.0), lambda acc, qty: acc + qty)
        )
        .filter(F.col("total_qty") >= min_units)
        .select(
            "code",
            "total_qty",
            F.array_position(units, F.array_max(units)).cast("int").alias("peak_month"),
            F.transform(units, lambda qty: qty / F.col("total_qty")).alias("profile"),
        )
    )
    clustered_df = _assign_clusters(profiles_df, num_clusters)
    # Decimal sums are independent of row order, which keeps the distances deterministic.
    shares = [
        F.element_at("profile", month).cast("decimal(18,17)")
        for month in MONTHS_OF_YEAR
    ]
    centroids_df = clustered_df.groupBy("cluster_no").agg(
        F.array(*[F.avg(share).cast("double") for share in shares]).alias("centre")
    )
    diffs = F.zip_with("profile", "centre", lambda share, mean: share - mean)
    distance = F.sqrt(
        F.aggregate(diffs, F.lit(0.0), lambda acc, diff: acc + diff * diff)
    )
    return clustered_df.join(F.broadcast(centroids_df), "cluster_no").select(
        "code", "total_qty", "peak_month", "cluster_no", distance.alias("distance")
    )


def _assign_clusters(profiles_df: DataFrame, num_clusters: int) -> DataFrame:
    """Add `cluster_no`, retrying with the next seed if k-means leaves an avoidable empty cluster."""
    num_rows, num_distinct = profiles_df.agg(
        F.count("*"), F.count_distinct("profile")
    ).first()
    if num_distinct < 2:
        return profiles_df.withColumn("cluster_no", F.lit(0))
    # Initialization depends on partitioning and row order, so make both deterministic.
    repartitioned_df = profiles_df.repartition(
        _MIN_PARTITIONS + num_rows // _PROFILES_PER_PARTITION, "code"
    )
    sorted_df = materialize(repartitioned_df.sortWithinPartitions("code"))
    features_df = sorted_df.withColumn("features", array_to_vector("profile"))
    # The block solver fails when initialization finds fewer than k centroids.
    kmeans = KMeans(
        k=num_clusters, maxIter=100, solver="row", predictionCol="cluster_no"
    )
    for seed in _SEEDS:
        model = kmeans.setSeed(seed).fit(features_df)
        if sum(size > 0 for size in model.summary.clusterSizes) == min(
            num_clusters, num_distinct
        ):
            break
    return model.transform(features_df)
