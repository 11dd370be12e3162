"""Cold-start demand estimation for products that a branch has never sold."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depotflow.functions.numbers import total, zero_if_null
from depotflow.learning.holdout import add_holdout_flag, filter_training_rows
from depotflow.operators.branches import branch_names_array
from depotflow.session import materialize
from depotflow.sources.chain import RetailChain

# Pseudo-count of zero-valued observations that shrinks each effect towards zero.
_SHRINKAGE = 0.5
# Floating-point sums vary slightly with task order; rounding keeps the estimates deterministic.
_ROUNDING_DECIMALS = 6


def estimate_cold_start_demand(demand_df: DataFrame, chain: RetailChain) -> DataFrame:
    """Estimate demand at every branch for every product that sells in at least one branch.

    Log demand is modelled as a global mean plus a branch effect plus a product effect. Branches are
    compared on the same products, so a small branch that stocks only best sellers is not mistaken
    for a large one. Unseen branches and products get an effect of zero.
    """
    observed_df = materialize(
        demand_df.filter(F.col("avg_monthly_qty") > 0).select(
            "branch", "code", F.col("avg_monthly_qty").alias("known_qty")
        )
    )
    flagged_df = add_holdout_flag(observed_df, "known_qty", ["branch", "code"])
    train_df = filter_training_rows(flagged_df, "known_qty").withColumn(
        "log_qty", F.log("known_qty")
    )
    global_mean = train_df.agg(zero_if_null(F.avg("log_qty"))).first()[0]
    product_residual = F.col("log_qty") - F.avg("log_qty").over(
        Window.partitionBy("code")
    )
    branch_effects_df = F.broadcast(
        train_df.withColumn("lead", product_residual)
        .groupBy("branch")
        .agg(_regularized_effect(F.col("lead")).alias("branch_effect"))
    )
    product_effects_df = (
        train_df.join(branch_effects_df, "branch")
        .groupBy("code")
        .agg(
            _regularized_effect(
                F.col("log_qty") - global_mean - F.col("branch_effect")
            ).alias("code_effect")
        )
    )
    estimate = F.exp(
        global_mean + zero_if_null("branch_effect") + zero_if_null("code_effect")
    )
    rounded_estimate = F.greatest(
        F.round(estimate, _ROUNDING_DECIMALS), F.lit(10.0**-_ROUNDING_DECIMALS)
    )
    return (
        observed_df.select("code")
        .distinct()
        .join(product_effects_df, "code", "left")
        .withColumn("branch", F.explode(branch_names_array(chain)))
        .join(branch_effects_df, "branch", "left")
        .join(flagged_df, ["branch", "code"], "left")
        .fillna({"held_out": False})
        .select(*flagged_df.columns, rounded_estimate.alias("estimated_qty"))
    )


def _regularized_effect(residual: Column) -> Column:
    return total(residual) / (F.count(residual) + _SHRINKAGE)
