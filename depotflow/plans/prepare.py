"""Jobs that validate and clean the inputs once and persist the tables shared by all forms."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.operators.history import with_month_start
from depotflow.operators.lookups import find_invalid_key_rows
from depotflow.plans.replenishment import Replenishment
from depotflow.session import run_concurrently
from depotflow.sinks.tables import Store

# Maps each prepared table to its key column. Table names match `Replenishment` attributes.
PREPARED_KEYS = {
    "stock": "code",
    "central": "code",
    "shares": "warehouse",
    "sales": "code",
    "history": "sku",
    "evaluation": "code",
    "box_sizes": "code",
}
_INPUT_TABLES = (
    "sales_journal",
    "closing_stock",
    "inventory_history",
    "evaluation",
    "box_sizes",
    "reserves",
    "branch_warehouses",
    "kept_categories",
)


def quarantine_lookups(flow: Replenishment, store: Store) -> None:
    """Quarantine ratings, box sizes and pending reserves with null or conflicting keys."""
    store.quarantine("lookups").replace(find_invalid_key_rows(flow.keyed_lookups))


def write_central_audit(flow: Replenishment, store: Store) -> DataFrame:
    """Write adjusted central stock to the audit table and quarantine reserves with invalid keys."""
    invalid_reserves_df = find_invalid_key_rows(
        {"reserves": (flow.pending_reserves, "sku")}
    )
    audit_table = store.table("central_audit")
    run_concurrently(
        flow.spark,
        partial(store.quarantine("reserves").replace, invalid_reserves_df),
        partial(audit_table.replace, flow.central),
    )
    return audit_table.read()


def prepare_inputs(flow: Replenishment, store: Store) -> Replenishment:
    """Validate the inputs, overwrite the prepared tables, and return a dataflow that reads them."""
    flow.tables.check_schemas(_INPUT_TABLES)
    undated_df = with_month_start(flow.tables["inventory_history"]).filter(
        "month_start IS NULL"
    )
    run_concurrently(
        flow.spark,
        *[
            partial(store.table(name).replace, getattr(flow, name))
            for name in PREPARED_KEYS
        ],
        partial(store.quarantine("snapshots").replace, undated_df.drop("month_start")),
        partial(quarantine_lookups, flow, store),
    )
    return load_prepared_flow(flow, store)


def load_prepared_flow(flow: Replenishment, store: Store) -> Replenishment:
    """Return a copy of `flow` that reads prepared tables from `store` instead of computing them."""
    prepared_dfs = {name: store.table(name).read() for name in PREPARED_KEYS}
    tables = flow.tables.replacing(
        evaluation=prepared_dfs["evaluation"], box_sizes=prepared_dfs["box_sizes"]
    )
    prepared_flow = Replenishment(tables, flow.rules)
    for name, df in prepared_dfs.items():
        setattr(prepared_flow, name, df)
    return prepared_flow


def count_prepared_rows(prepared_flow: Replenishment) -> DataFrame:
    """Count the rows and distinct keys in each prepared table."""
    count_dfs = [
        getattr(prepared_flow, name).agg(
            F.lit(name).alias("prepared_table"),
            F.count("*").alias("row_count"),
            F.count_distinct(key).alias("key_count"),
        )
        for name, key in PREPARED_KEYS.items()
    ]
    return reduce(DataFrame.unionByName, count_dfs)
