"""One-month-ahead demand forecasting per branch and product from lagged sales."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depotflow.functions.months import month_number
from depotflow.functions.numbers import at_least_zero, round_half_even, zero_if_null
from depotflow.learning.regression import fit_linear
from depotflow.operators.sales import with_month_numbers
from depotflow.session import materialize, get_task_count

# Each lookback window is an inclusive (min_lag, max_lag) range of months before the target month.
_LOOKBACK_WINDOWS = {
    "month": (1, 1),
    "quarter": (1, 3),
    "year": (1, 12),
    "year_ago": (12, 12),
    "before_year_ago": (13, 15),
}
_MAX_LOG_VALUE = 700.0


def forecast_demand(monthly_df: DataFrame) -> DataFrame:
    """Forecast the latest month, alongside actual sales and the order form's baseline average.

    The model is linear in a product's log-transformed past sales, at branch and chain level. It is
    trained on all months before the latest, each with features from its own history only. If none
    of those months has any history, there is no training data and the last month is carried forward.
    """
    monthly_df = materialize(
        monthly_df.select("branch", "code", "month_start", "quantity")
    )
    parallelism = monthly_df.sparkSession.sparkContext.defaultParallelism
    features_df = materialize(
        _build_features(
            monthly_df,
            max(parallelism, get_task_count(_count_series_months(monthly_df))),
        )
    )
    feature_cols = [
        name for name in features_df.columns if name.startswith(("own_", "chain_"))
    ]
    is_latest = F.col("is_latest")
    log_forecast = fit_linear(
        features_df.filter(~is_latest), feature_cols, "label", F.col("own_month")
    )
    forecast = at_least_zero(F.expm1(F.least(log_forecast, F.lit(_MAX_LOG_VALUE))))
    return features_df.filter(is_latest).select(
        "branch",
        "code",
        "actual_qty",
        "baseline_qty",
        F.round(forecast, 6).alias("forecast_qty"),
    )


def _count_series_months(monthly_df: DataFrame) -> int:
    """Return the row count after gap-filling each series through the latest month."""
    month = month_number("month_start")
    series_bounds_df = monthly_df.groupBy("branch", "code").agg(
        F.min(month).alias("first"), F.max(month).alias("last")
    )
    return series_bounds_df.agg(
        zero_if_null(F.count("*") * (F.max("last") + 1) - F.sum("first"))
    ).first()[0]


def _build_features(monthly_df: DataFrame, num_partitions: int) -> DataFrame:
    """Build one row per series and month after its first, with features from earlier months only.

    Each code has at most one row per branch and month, so one shuffle by code serves all steps.
    Spark cannot anticipate the rows and columns added after the shuffle, so `num_partitions` is set
    explicitly. A lookback window that predates the series falls back to the expanding mean.
    """
    series_window = Window.partitionBy("branch", "code").orderBy("month")
    history_window = series_window.rangeBetween(Window.unboundedPreceding, -1)
    expanding_mean = F.avg("label").over(history_window)
    lag_features = {
        name: F.coalesce(
            F.avg("label").over(series_window.rangeBetween(-max_lag, -min_lag)),
            expanding_mean,
        )
        for name, (min_lag, max_lag) in _LOOKBACK_WINDOWS.items()
    }
    lag_features["life"] = expanding_mean
    lag_features["regularity"] = (
        F.count("quantity").over(series_window.rangeBetween(-6, -1)) / 6
    )
    fill_end_month = F.coalesce(F.lead("month").over(series_window) - 1, "last_month")
    product_window = Window.partitionBy("code", "month")
    return (
        with_month_numbers(monthly_df, "quantity")
        .repartition(num_partitions, "code")
        .withColumns({"sold_in": F.col("month"), "until": fill_end_month})
        .withColumn("month", F.explode(F.sequence("sold_in", "until")))
        .withColumn(
            "quantity", F.when(F.col("month") == F.col("sold_in"), F.col("quantity"))
        )
        .withColumn("label", _log_quantity(F.col("quantity")))
        .select(
            "branch",
            "code",
            "month",
            "label",
            (F.col("month") == F.col("last_month")).alias("is_latest"),
            zero_if_null("quantity").alias("actual_qty"),
            round_half_even(F.avg("quantity").over(history_window)).alias(
                "baseline_qty"
            ),
            *[expr.alias(f"own_{name}") for name, expr in lag_features.items()],
        )
        .filter(F.col("baseline_qty").isNotNull())
        .withColumns(
            {
                f"chain_{name}": F.avg(f"own_{name}").over(product_window)
                for name in lag_features
            }
        )
    )


def _log_quantity(quantity: Column) -> Column:
    return F.log1p(at_least_zero(quantity))
