"""Test the ML models for holdout accuracy, target leakage and reproducibility."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from depotflow import Replenishment
from depotflow.learning import classes, forecast, seasons, starter
from depotflow.queries import estimates
from tests.compare import assert_same_rows, collect_rows
from tests.small_chain import LAYOUT_TABLES
from tests.tables import create_flow

MODEL_QUERIES = [
    estimates.demand_forecast,
    estimates.starter_demand_estimate,
    estimates.predict_abc_class,
    estimates.predict_missing_category,
    estimates.seasonal_product_clusters,
]


@pytest.fixture(scope="module")
def flow(spark, sample_dir):
    return Replenishment.open(spark, sample_dir)


def to_pandas(df):
    return df.toArrow().to_pandas()


def root_mean_squared_error(errors):
    return np.sqrt(np.mean(np.square(errors)))


@pytest.mark.parametrize("model", MODEL_QUERIES)
def test_results_on_messy_data_are_independent_of_partitioning(
    spark, cluster_like, messy_dir, model
):
    rows = collect_rows(model(spark, messy_dir))
    assert rows and all(row[-1] is not None and row[-1] == row[-1] for row in rows)
    assert_same_rows(collect_rows(model(cluster_like, messy_dir)), rows)


def test_forecast_trains_on_all_months_of_a_single_short_series(spark):
    # Sales alternate until June, so a model trained on those months predicts a fall after a rise.
    units = [0, 9, 0, 9, 0, 9, 9, 9, 9, 9, 5]
    monthly_rows = [
        ("north", date(2024, month, 1), "P1", float(n))
        for month, n in enumerate(units, 1)
    ]
    schema = "branch string, month_start date, code string, quantity double"
    short_forecast_df, long_forecast_df = (
        forecast.forecast_demand(spark.createDataFrame(rows, schema))
        for rows in (monthly_rows[:7], monthly_rows)
    )
    assert short_forecast_df.first()["forecast_qty"] < 1
    assert long_forecast_df.first()["forecast_qty"] != pytest.approx(9, abs=1e-3)


@pytest.mark.parametrize("tables", ["sample_dir", "large_sample_dir"])
def test_forecast_outperforms_mean_and_constant_baselines(request, spark, tables):
    flow = Replenishment.open(spark, request.getfixturevalue(tables))
    result_pdf = to_pandas(forecast.forecast_demand(flow.monthly_sales)).set_index(
        ["branch", "code"]
    )
    monthly_pdf = to_pandas(flow.monthly_sales).set_index(["branch", "code"])
    is_latest = monthly_pdf.month_start == monthly_pdf.month_start.max()
    baseline = (
        monthly_pdf[~is_latest].groupby(["branch", "code"]).quantity.mean().round()
    )
    actual = monthly_pdf[is_latest].quantity.reindex(baseline.index, fill_value=0)
    assert result_pdf.baseline_qty.to_dict() == baseline.to_dict()
    assert result_pdf.actual_qty.to_dict() == actual.to_dict()
    log_pdf = np.log1p(result_pdf.clip(lower=0))
    rmse = root_mean_squared_error(log_pdf.forecast_qty - log_pdf.actual_qty)
    assert rmse <= 0.8 * root_mean_squared_error(
        log_pdf.baseline_qty - log_pdf.actual_qty
    )
    assert rmse < log_pdf.actual_qty.std(ddof=0)
    assert result_pdf.forecast_qty.min() >= 0


def test_forecast_has_no_target_leakage(flow):
    is_december = F.col("month_start") == "2024-12-01"
    perturbed_qty = F.when(is_december, 999.0).otherwise(F.col("quantity"))
    before, after = (
        collect_rows(
            forecast.forecast_demand(monthly_df), "branch", "code", "forecast_qty"
        )
        for monthly_df in (
            flow.monthly_sales,
            flow.monthly_sales.withColumn("quantity", perturbed_qty),
        )
    )
    assert before == after


def test_cold_start_estimates_outperform_constant_baseline_on_holdout(flow):
    estimates_df = starter.estimate_cold_start_demand(flow.demand, flow.chain)
    result_pdf = to_pandas(estimates_df)
    holdout_pdf = result_pdf[result_pdf.held_out]
    assert len(result_pdf) == len(flow.chain.branch_names) * result_pdf.code.nunique()
    assert (
        result_pdf.known_qty.count() == flow.demand.where("avg_monthly_qty > 0").count()
    )
    assert 0.15 <= len(holdout_pdf) / result_pdf.known_qty.count() <= 0.25
    assert result_pdf.estimated_qty.min() > 0
    rmse = root_mean_squared_error(
        np.log(holdout_pdf.estimated_qty / holdout_pdf.known_qty)
    )
    assert rmse <= 0.9 * np.log(holdout_pdf.known_qty).std(ddof=0)

    perturbed_qty = F.when(F.col("held_out"), 999.0).otherwise(F.col("known_qty"))
    demand_df = estimates_df.withColumn("avg_monthly_qty", perturbed_qty)
    rerun_df = starter.estimate_cold_start_demand(demand_df, flow.chain)
    assert_same_rows(
        collect_rows(rerun_df.drop("known_qty")),
        collect_rows(estimates_df.drop("known_qty")),
    )


@pytest.mark.parametrize(
    ("model", "label"),
    [
        (estimates.predict_abc_class, "abc"),
        (estimates.predict_missing_category, "category"),
    ],
)
def test_classifiers_meet_holdout_accuracy_threshold(
    spark, large_sample_dir, model, label
):
    result_pdf = to_pandas(model(spark, large_sample_dir))
    known = result_pdf[f"known_{label}"]
    predicted = result_pdf[f"predicted_{label}"]
    accuracy = (known == predicted)[result_pdf.held_out].mean()
    assert result_pdf.code.is_unique
    assert set(predicted) <= set(known.dropna())
    assert known[result_pdf.held_out].notna().all()
    assert 0.15 <= result_pdf.held_out.sum() / known.count() <= 0.25
    assert accuracy >= max(
        0.5, known[result_pdf.held_out].value_counts(normalize=True).max() + 0.15
    )


def predict_categories(spark, names_and_categories):
    stock_rows = [
        (row_no, None, f"P{row_no:03d}", None, name, category, None, None, None)
        for row_no, (name, category) in enumerate(names_and_categories)
    ]
    flow = create_flow(spark, LAYOUT_TABLES | {"closing_stock": stock_rows})
    return collect_rows(
        classes.predict_category(flow.tables["closing_stock"], flow.chain)
    )


def test_category_prediction_ignores_case_and_whitespace_and_uses_full_name(spark):
    labeled = [("blue mug", "Home"), ("blue pen", "Office")] * 20
    unlabeled = [("  Red MUG ", None), ("filler " * 2000 + "pen", "Ofice")]
    assert [row[2:] for row in predict_categories(spark, labeled + unlabeled)[-2:]] == [
        (None, False, "Home"),
        (None, False, "Office"),
    ]


@pytest.mark.parametrize("category", [None, "Home"])
def test_category_prediction_is_constant_with_fewer_than_two_classes(spark, category):
    assert [
        row[-1] for row in predict_categories(spark, [("mug", category), ("pen", None)])
    ] == [category] * 2


@pytest.mark.parametrize("shapes", [1, 2, 4, 5])
def test_few_seasonal_profiles_get_separate_clusters_even_when_rare(spark, shapes):
    month = F.when(F.col("id") < shapes - 1, F.col("id") + 1).otherwise(12)
    sales_df = spark.range(500).select(
        F.col("id").cast("string").alias("code"),
        F.make_date(F.lit(2024), month, F.lit(1)).alias("month_start"),
        F.lit(60.0).alias("quantity"),
    )
    clusters_df = (
        seasons.cluster_by_seasonality(sales_df)
        .select("cluster_no", "distance")
        .distinct()
    )
    assert collect_rows(clusters_df) == [
        (cluster_no, 0) for cluster_no in range(shapes)
    ]
