"""Entity resolution for product codes linked, directly or transitively, by shared barcodes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depotflow.operators.components import find_connected_components
from depotflow.operators.joins import skew_safe_join
from depotflow.session import materialize


def resolve_product_identities(product_records: DataFrame) -> DataFrame:
    """Map each code to its group's minimum code, given rows with a code and a nullable sku."""
    code_sku_pairs = materialize(
        product_records.select("code", "sku").dropna(subset=["code"]).distinct()
    )
    min_code_by_sku = (
        code_sku_pairs.dropna().groupBy("sku").agg(F.min("code").alias("parent"))
    )
    code_parents = materialize(
        skew_safe_join(code_sku_pairs, min_code_by_sku, ["sku"]).drop("sku")
    )
    # Count each barcode only under its minimum code, so it is counted once per group.
    sku_counts = code_parents.groupBy("code").agg(
        F.count_if(F.col("parent") == F.col("code")).alias("skus")
    )
    edges = code_parents.filter(F.col("parent") < F.col("code")).withColumnRenamed(
        "code", "node"
    )
    roots = find_connected_components(edges).withColumnRenamed("node", "code")
    group_code = F.coalesce("parent", "code")
    members = sku_counts.join(roots, "code", "left").withColumn(
        "group_code", group_code
    )
    group_sizes = members.groupBy("group_code").agg(
        F.count("*").alias("group_codes"), F.sum("skus").alias("group_skus")
    )
    return skew_safe_join(
        members.select("code", "group_code"), group_sizes, ["group_code"], "inner"
    )


def barcode_handovers(sales: DataFrame) -> DataFrame:
    """Return each date on which a barcode sold under a code not used on its previous sale date.

    previous_code is the minimum code on that earlier date. `overlaps` means it also sold on the new
    date, so the barcode is shared rather than reassigned. `is_padding` flags typos where the codes
    differ only by surrounding spaces. Arrays and window partitions hold at most one entry per day.
    """
    sale_dates = materialize(
        sales.dropna(subset=["sku", "code", "sold_at"])
        .groupBy("sku", "code")
        .agg(F.sort_array(F.collect_set(F.col("sold_at").cast("date"))).alias("days"))
    )
    multi_code_skus = (
        sale_dates.groupBy("sku").count().filter(F.col("count") > 1).select("sku")
    )
    daily_codes = (
        skew_safe_join(sale_dates, multi_code_skus, ["sku"], "semi")
        .select("*", F.posexplode("days").alias("turn", "day"))
        .select(
            "sku",
            "code",
            "day",
            F.get("days", F.col("turn") - 1).alias("own_previous_day"),
            F.get("days", F.col("turn") + 1).alias("own_next_day"),
        )
    )
    min_code_record = F.min(F.struct("code", "day", "own_next_day"))
    previous_record = (
        F.lag(min_code_record)
        .over(Window.partitionBy("sku").orderBy("day"))
        .alias("before")
    )
    return (
        skew_safe_join(
            daily_codes,
            daily_codes.groupBy("sku", "day").agg(previous_record),
            ["sku", "day"],
        )
        .dropna(subset=["before"])
        .filter(~F.col("own_previous_day").eqNullSafe(F.col("before.day")))
        .select(
            "sku",
            "code",
            F.col("day").alias("first_sold_on"),
            F.col("before.code").alias("previous_code"),
            F.col("before.day").alias("previous_last_sold_on"),
            F.col("before.own_next_day").eqNullSafe(F.col("day")).alias("overlaps"),
            (F.trim("code") == F.trim("before.code")).alias("is_padding"),
        )
    )
