"""Queries that return estimates, from sketch-based aggregations and ML models."""

from pyspark.sql import DataFrame, SparkSession

from depotflow.learning import classes, forecast, seasons, starter
from depotflow.operators import sketches
from depotflow.plans.replenishment import Replenishment
from depotflow.session import sized_for


def approx_products_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of codes sold per branch and month, and at each coarser grain."""
    return sketches.approx_distinct_products(Replenishment.open(spark, data_dir).sold)


def approx_sale_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate sale size quantiles per warehouse, to show where bulk sales inflate demand."""
    return sketches.sale_size_quantiles(Replenishment.open(spark, data_dir).sales)


def approx_metric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rating metric quartiles per category, to review the fixed priority thresholds."""
    flow = Replenishment.open(spark, data_dir)
    return sketches.metric_quantiles(flow.evaluation, flow.stock)


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the codes in at least 0.5% of a branch's sales rows, which must stay in stock."""
    flow = Replenishment.open(spark, data_dir)
    return sketches.find_frequent_products(flow.sales, flow.chain)


def approx_branch_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the product overlap of each pair of branches, to pick partners for transfers."""
    flow = Replenishment.open(spark, data_dir)
    return sketches.estimate_branch_overlap(flow.sales, flow.chain)


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the latest month's demand from earlier months, alongside the form's average."""
    flow = Replenishment.open(spark, data_dir)
    with sized_for(spark, flow.sales.count()):
        return forecast.forecast_demand(flow.monthly_sales)


def starter_demand_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate demand per branch and code, including codes the branch has never sold."""
    flow = Replenishment.open(spark, data_dir)
    return starter.estimate_cold_start_demand(flow.demand, flow.chain)


def predict_abc_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the ABC profit class of every stocked code from sales and stock features."""
    flow = Replenishment.open(spark, data_dir)
    return classes.predict_abc_class(flow.stock, flow.sales, flow.tables["evaluation"])


def predict_missing_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category from the product name for every code that has a name."""
    flow = Replenishment.open(spark, data_dir)
    return classes.predict_category(flow.tables["closing_stock"], flow.chain)


def seasonal_product_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster codes into five groups by their seasonal sales profile."""
    return seasons.cluster_by_seasonality(Replenishment.open(spark, data_dir).sold)
