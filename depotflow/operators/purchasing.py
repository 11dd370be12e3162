"""Branch reorder points and central warehouse purchase requirements."""

from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.functions.numbers import at_least_zero, total
from depotflow.rules import PRIORITIES

# Target probability of no stockout during the lead time, for priorities A to D.
SERVICE_LEVELS = (0.98, 0.95, 0.90, 0.80)


def reorder_points(
    daily_sales: DataFrame, positions: DataFrame, lead_weeks: float = 2.0
) -> DataFrame:
    """Compute the reorder point for each product with demand and flag whether it is reached.

    The reorder point is mean lead-time demand plus safety stock, which scales with the standard
    deviation of weekly sales and the priority's service level. Weeks are counted back from the last
    day in `daily_sales` to the week in which the branch first sold the product. `positions` has
    one row per branch and code, with on_hand_qty and priority.
    """
    # Including quantity lets this subquery reuse the shuffle of the daily totals.
    last_day = daily_sales.agg(
        F.max(F.struct("sold_on", "quantity"))["sold_on"]
    ).scalar()
    week_count = F.max("weeks_ago") + 1
    quantity = F.col("quantity")
    weekly_mean = F.col("weekly_qty")
    z_scores = F.map_from_arrays(
        F.lit(list(PRIORITIES)),
        F.lit([NormalDist().inv_cdf(level) for level in SERVICE_LEVELS]),
    )
    weekly_stddev = F.sqrt(
        at_least_zero(F.col("mean_square") - weekly_mean * weekly_mean)
    )
    safety_stock = z_scores[F.col("priority")] * weekly_stddev * lead_weeks**0.5
    reorder_point = weekly_mean * lead_weeks + safety_stock
    return (
        daily_sales.withColumn(
            "weeks_ago", F.floor(F.datediff(last_day, "sold_on") / 7)
        )
        .groupBy("branch", "code", "weeks_ago")
        .agg(total(quantity).alias("quantity"))
        .groupBy("branch", "code")
        .agg(
            (F.sum(quantity) / week_count).alias("weekly_qty"),
            (F.sum(quantity * quantity) / week_count).alias("mean_square"),
        )
        .filter(weekly_mean > 0)
        .join(positions, ["branch", "code"])
        .select(
            "branch",
            "code",
            "priority",
            "on_hand_qty",
            "weekly_qty",
            safety_stock.alias("safety_qty"),
            reorder_point.alias("reorder_point"),
            (F.col("on_hand_qty") <= reorder_point).alias("is_due"),
        )
    )


def compute_purchase_needs(
    cover: DataFrame, central_stock: DataFrame, months: float = 2.0
) -> DataFrame:
    """Compute the central purchases needed for every branch to hold `months` of demand.

    One branch's surplus does not offset another's shortfall. `central_stock` provides each code's
    central_qty and box_quant. Purchases are rounded up to whole boxes where the box size is known.
    """
    demand = F.col("avg_monthly_qty")
    box_size = F.col("box_quant")
    shortfall = F.col("needed_qty") - at_least_zero("central_qty")
    purchase_qty = F.when(
        box_size > 0, F.ceil(F.try_divide(shortfall, box_size)) * box_size
    ).otherwise(shortfall)
    return (
        cover.withColumn("need", months * demand - F.col("on_hand_qty"))
        .filter((demand > 0) & (F.col("need") > 0))
        .groupBy("code")
        .agg(F.count("*").alias("branches"), F.sum("need").alias("needed_qty"))
        .join(central_stock, "code", "left")
        .filter(shortfall > 0)
        .select(
            "code",
            "branches",
            "needed_qty",
            at_least_zero("central_qty").alias("supply_qty"),
            "box_quant",
            purchase_qty.alias("purchase_qty"),
        )
    )
