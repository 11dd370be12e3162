"""Ridge regression that returns its prediction as a native column expression."""

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Floating-point sums vary slightly with task order; rounding keeps predictions deterministic.
_COEFFICIENT_DECIMALS = 6


def fit_linear(
    train_df: DataFrame, feature_cols: Sequence[str], label_col: str, fallback: Column
) -> Column:
    """Fit a ridge model and return its prediction expression, or `fallback` for empty input."""
    if train_df.isEmpty():
        return fallback
    assembled_df = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(train_df)
    model = LinearRegression(labelCol=label_col, solver="normal", regParam=1e-3).fit(
        assembled_df
    )
    terms = [
        F.col(name) * round(float(weight), _COEFFICIENT_DECIMALS)
        for name, weight in zip(feature_cols, model.coefficients, strict=True)
    ]
    return sum(terms, F.lit(round(model.intercept, _COEFFICIENT_DECIMALS)))
