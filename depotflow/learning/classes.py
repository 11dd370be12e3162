"""Predict missing labels that would lower a product's priority or exclude it from order forms."""

from pyspark.ml.classification import Classifier, LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotflow.functions.months import month_number
from depotflow.functions.numbers import at_least_zero, unit_cost
from depotflow.learning.holdout import add_holdout_flag, filter_training_rows
from depotflow.operators.sales import sales_totals
from depotflow.operators.stock import get_first_row_per_code, stock_totals
from depotflow.session import materialize
from depotflow.sources.chain import RetailChain

PROFIT_CLASSES = ("A", "B", "C")
_NUM_HASH_FEATURES = 2**15


def predict_abc_class(
    stock_df: DataFrame, sales_df: DataFrame, evaluation_df: DataFrame
) -> DataFrame:
    """Predict each stocked product's ABC class by logistic regression on its sales and stock."""
    has_single_class = (F.count("abc") == F.count("*")) & (F.min("abc") == F.max("abc"))
    labels_df = (
        evaluation_df.groupBy("code")
        .agg(F.when(has_single_class, F.min("abc")).alias("known_abc"))
        .filter(F.col("known_abc").isin(*PROFIT_CLASSES))
    )
    selling_months = month_number(F.max("sold_at")) - month_number(F.min("sold_at")) + 1
    sales_totals_df = sales_df.groupBy("code").agg(
        *sales_totals(), selling_months.alias("selling_months")
    )
    feature_exprs = {
        name: F.col(name)
        for name in (
            "sale_rows",
            "quantity",
            "cogs",
            "selling_months",
            "stock_qty",
            "stock_cogs",
        )
    }
    feature_exprs["unit_cost"] = unit_cost(F.col("stock_cogs"), F.col("stock_qty"))
    products_df = materialize(
        stock_totals(stock_df, "code")
        .join(sales_totals_df, "code", "left")
        .join(labels_df, "code", "left")
        .withColumns(
            {name: _clipped_log1p(expr) for name, expr in feature_exprs.items()}
        )
    )
    features_df = VectorAssembler(
        inputCols=list(feature_exprs), outputCol="features"
    ).transform(products_df)
    classifier = LogisticRegression(regParam=1e-3, maxIter=25)
    return _fit_and_predict(
        features_df, "known_abc", "predicted_abc", classifier, PROFIT_CLASSES[-1]
    ).select("code", "known_abc", "held_out", "predicted_abc")


def predict_category(report_df: DataFrame, chain: RetailChain) -> DataFrame:
    """Predict one of `chain.categories` for each named product by naive Bayes on name tokens."""
    named_df = report_df.dropna(subset=["code", "product_name"])
    valid_category = F.when(F.col("category").isin(chain.categories), F.col("category"))
    products_df = materialize(
        get_first_row_per_code(named_df, ["product_name", "category"]).select(
            "code", "product_name", valid_category.alias("known_category")
        )
    )
    tokens = F.regexp_extract_all(
        F.lower("product_name"), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
    features_df = HashingTF(
        inputCol="words",
        outputCol="features",
        numFeatures=_NUM_HASH_FEATURES,
        binary=True,
    ).transform(products_df.withColumn("words", tokens))
    classifier = NaiveBayes(smoothing=0.1, modelType="complement")
    return _fit_and_predict(
        features_df, "known_category", "predicted_category", classifier, None
    ).select("code", "product_name", "known_category", "held_out", "predicted_category")


def _fit_and_predict(
    df: DataFrame,
    label_col: str,
    prediction_col: str,
    classifier: Classifier,
    default: str | None,
) -> DataFrame:
    """Split off a holdout set by code, fit on the remaining labelled rows and predict all rows."""
    flagged_df = add_holdout_flag(df, label_col, ["code"])
    train_df = filter_training_rows(flagged_df, label_col)
    classes = sorted(
        row[label_col] for row in train_df.select(label_col).distinct().collect()
    )
    if len(classes) < 2:
        constant_class = classes[0] if classes else default
        return flagged_df.withColumn(
            prediction_col, F.lit(constant_class).cast("string")
        )
    class_names = F.lit(classes)
    model = classifier.fit(
        train_df.withColumn(
            "label", F.array_position(class_names, F.col(label_col)) - 1
        )
    )
    return model.transform(flagged_df).withColumn(
        prediction_col, class_names[F.col("prediction").cast("int")]
    )


def _clipped_log1p(value: Column) -> Column:
    return F.log1p(at_least_zero(value))
