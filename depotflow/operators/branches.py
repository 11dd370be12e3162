"""Enrich DataFrames with the retail chain's branch and warehouse reference data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotflow.functions.numbers import round_half_even
from depotflow.functions.text import parse_warehouse_name
from depotflow.rules import Rules
from depotflow.sources.chain import RetailChain


def assign_branch(df: DataFrame, chain: RetailChain) -> DataFrame:
    """Filter to rows from branch warehouses and add the branch and list_position columns."""
    return df.join(F.broadcast(chain.warehouses), "warehouse")


def branch_names_array(chain: RetailChain) -> Column:
    """Return all branch names as an array literal, to explode rows per branch without a shuffle."""
    return F.lit(chain.branch_names).cast("array<string>")


def fill_missing_branches(branch_df: DataFrame, chain: RetailChain) -> DataFrame:
    """Add a null-filled row for each missing branch. Expects at most one input row per branch."""
    return chain.branches.join(F.broadcast(branch_df), "branch", "left")


def branch_labels(chain: RetailChain) -> DataFrame:
    """Derive each branch's form title and file label from the names in its warehouse labels.

    The title is the second warehouse's name (usually the shop), falling back to the first. The
    file label is the first warehouse's name, falling back to the branch.
    """

    def name_at(position: int) -> Column:
        return F.max(
            F.when(
                F.col("list_position") == position,
                parse_warehouse_name(F.col("warehouse")),
            )
        )

    return chain.warehouses.groupBy("branch").agg(
        F.coalesce(name_at(1), name_at(0)).alias("title"),
        F.coalesce(name_at(0), "branch").alias("file_label"),
    )


def branch_min_value(chain: RetailChain) -> DataFrame:
    """Look up each branch's minimum stock value by the first pattern matching any of its labels."""
    pattern = F.struct("pattern_order", "name_pattern", "min_value")
    patterns = chain.minimums.agg(F.collect_list(pattern)).scalar()
    matches = F.filter(
        "patterns", lambda entry: F.col("warehouse").contains(entry["name_pattern"])
    )
    return (
        chain.warehouses.withColumn("patterns", patterns)
        .withColumn("first_found", F.array_min(matches))
        .groupBy("branch")
        .agg(F.min("first_found")["min_value"].alias("min_value"))
    )


def capacity_band(chain: RetailChain, rules: Rules) -> DataFrame:
    """Return each branch's minimum and maximum stock value, both null if no pattern matches."""
    max_value = round_half_even(F.col("min_value") * rules.capacity_factor, 2)
    return branch_min_value(chain).withColumn("max_value", max_value)
