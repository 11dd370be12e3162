"""The replenishment pipeline, from the input tables to order forms and validated orders."""

from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.operators import (
    central,
    cover,
    form,
    history,
    lookups,
    orders,
    sales,
    stock,
)
from depotflow.rules import Rules
from depotflow.session import materialize, run_concurrently
from depotflow.sources.chain import RetailChain
from depotflow.sources.tables import Tables


class Replenishment:
    """The intermediate results of the replenishment pipeline, as lazily built cached properties.

    A job computes only the results that it accesses. Assigning a DataFrame to a property before
    its first use overrides it for all downstream steps. This lets callers inject prepared tables,
    or the demand and shares maintained by the streaming jobs, instead of recomputing them.
    """

    def __init__(self, tables: Tables, rules: Rules | None = None):
        self.spark = tables.spark
        self.tables = tables
        self.rules = rules or tables.stored_rules()
        self.chain = RetailChain(tables, self.rules.central)

    @classmethod
    def open(
        cls, spark: SparkSession, folder: str, rules: Rules | None = None
    ) -> "Replenishment":
        """Create a pipeline over the Parquet tables in `folder`."""
        return cls(Tables(spark, folder), rules)

    @cached_property
    def stock(self) -> DataFrame:
        """The cleaned rows of the closing stock report."""
        return stock.clean_stock(self.tables["closing_stock"], self.chain)

    @cached_property
    def booked_central(self) -> DataFrame:
        """Central stock as reported, before adjusting for reserves."""
        return stock.filter_central_stock(self.stock, self.chain)

    @cached_property
    def pending_reserves(self) -> DataFrame:
        """Reserves that are still booked in central stock."""
        return central.pending_reserves(self.tables["reserves"])

    @cached_property
    def central(self) -> DataFrame:
        """Central stock rows after pending reserves are deducted."""
        return central.adjust_central_stock(self.booked_central, self.pending_reserves)

    @cached_property
    def supply(self) -> DataFrame:
        """Adjusted central stock per code."""
        return central.aggregate_central_supply(self.central)

    @cached_property
    def assortment(self) -> DataFrame:
        """Each branch's own stock rows and the products it could get from central."""
        return stock.build_branch_assortment(self._kept_stock(), self.chain)

    @cached_property
    def positions(self) -> DataFrame:
        """Stock on hand per branch and product."""
        return stock.aggregate_branch_stock(self.assortment)

    @cached_property
    def code_positions(self) -> DataFrame:
        """Stock on hand per branch and code, summed across variants."""
        return stock.aggregate_branch_stock(self.assortment, ["code"])

    @cached_property
    def sales(self) -> DataFrame:
        """The sales journal."""
        return self.tables["sales_journal"]

    @cached_property
    def shares(self) -> DataFrame:
        """Sales totals and shares per warehouse."""
        totals = sales.warehouse_sales(self.sales, self.rules.central)
        return sales.warehouse_share(totals, self.rules)

    @cached_property
    def branch_shares(self) -> DataFrame:
        """Sales shares per branch."""
        return sales.branch_share(self.shares, self.chain)

    @cached_property
    def sold(self) -> DataFrame:
        """The sales rows that count toward demand, with branch and month."""
        return sales.filter_branch_sales(self.sales, self.chain)

    @cached_property
    def monthly_sales(self) -> DataFrame:
        """Sales per branch, month and code."""
        return sales.monthly_sales(self.sold)

    @cached_property
    def demand(self) -> DataFrame:
        """Average monthly sales per branch and code."""
        return sales.avg_monthly_sales(self.sold)

    @cached_property
    def history(self) -> DataFrame:
        """The month-end snapshots that have a valid month."""
        return history.filter_dated_snapshots(self.tables["inventory_history"])

    @cached_property
    def peaks(self) -> DataFrame:
        """Each branch's highest and latest month-end stock value."""
        return history.peak_inventory_value(self.history, self.chain)

    @cached_property
    def keyed_lookups(self) -> dict[str, tuple[DataFrame, str]]:
        """The raw lookup tables that should have a unique key, as name -> (table, key column)."""
        return {
            "evaluation": (self.tables["evaluation"], "code"),
            "box_sizes": (self.tables["box_sizes"], "code"),
            "reserves": (self.pending_reserves, "sku"),
        }

    @cached_property
    def evaluation(self) -> DataFrame:
        """One rating per code, excluding codes with conflicting rows."""
        return lookups.drop_conflicting_keys(self.tables["evaluation"], "code")

    @cached_property
    def box_sizes(self) -> DataFrame:
        """One box size per code, excluding codes with conflicting rows."""
        return lookups.drop_conflicting_keys(self.tables["box_sizes"], "code")

    @cached_property
    def master(self) -> DataFrame:
        """The product master: rating, box size and blocked flag per code."""
        table_names = ("evaluation", "box_sizes", "blocked_codes")
        return lookups.product_master(*[self.tables[name] for name in table_names])

    @cached_property
    def lines(self) -> DataFrame:
        """The unsorted lines of all order forms."""
        self.read_journal_once()
        return form.form_lines(self._offer(self.positions), self.demand, self.rules)

    @cached_property
    def form(self) -> DataFrame:
        """The numbered lines of all forms. Numbering materializes them in the shared folder."""
        return form.number_form_lines(self.lines)

    @cached_property
    def figures(self) -> DataFrame:
        """Like `form`, without the product description columns that make up most of its size."""
        return form.number_form_lines(self.lines, drop=stock.VARIANT_COLUMNS)

    @cached_property
    def cells(self) -> DataFrame:
        """Order availability per branch and code.

        Orders are keyed by code rather than by form line, so most order queries can skip product
        names, demand and the sort that numbers the lines.
        """
        return self._offer(self.code_positions)

    @cached_property
    def standing(self) -> DataFrame:
        """The latest order entry for each branch and code."""
        return orders.standing_entries(self.tables["requests"])

    @cached_property
    def ordered_cells(self) -> DataFrame:
        """The branch and code rows of `cells`, with validated orders applied."""
        return orders.apply_orders_to_stock(
            orders.validate_requests(self.cells, self.standing)
        )

    @cached_property
    def ordered_lines(self) -> DataFrame:
        """The numbered form lines, with validated orders applied."""
        return orders.apply_orders_to_stock(
            orders.validate_form(self.form, self.standing)
        )

    @cached_property
    def order_totals(self) -> DataFrame:
        """Stock and orders summed per branch."""
        return orders.order_totals(self.ordered_cells, self.chain)

    @cached_property
    def orderable(self) -> DataFrame:
        """Stock on hand per branch and code, excluding blocked products."""
        return lookups.exclude_blocked(
            self.code_positions, self.tables["blocked_codes"]
        )

    @cached_property
    def cover(self) -> DataFrame:
        """Stock cover (how long stock lasts) per branch and code, excluding blocked products.

        Demand is joined first, while both sides are still partitioned by branch and code.
        """
        positions = sales.attach_demand(
            self.code_positions.drop("on_hand_cogs"), self.demand
        )
        orderable = lookups.exclude_blocked(positions, self.tables["blocked_codes"])
        return cover.stock_cover(orderable, self.rules)

    @cached_property
    def goods(self) -> DataFrame:
        """Each code's central_qty and box_quant, null where unknown."""
        return self.supply.join(self.box_sizes, "code", "full")

    @cached_property
    def shortfalls(self) -> DataFrame:
        """The `cover` rows with a positive shortfall, joined to central supply and box size."""
        return self.cover.filter(F.col("shortfall_qty") > 0).join(
            self.goods, "code", "left"
        )

    def read_journal_once(self) -> None:
        """Derive shares and demand from one scan of the sales journal, for jobs that need both.

        Both are left unchanged if `shares`, `demand` or `sold` is already cached or assigned.
        """

        def compute_shares_and_demand() -> None:
            if not {"shares", "demand", "sold"} & vars(self).keys():
                sales_agg = materialize(
                    sales.aggregate_warehouse_code_sales(self.sales, self.rules.central)
                )
                totals = sales.warehouse_sales(sales_agg, self.rules.central)
                self.shares, self.demand = run_concurrently(
                    self.spark,
                    partial(sales.warehouse_share, totals, self.rules),
                    partial(sales.tallied_demand, sales_agg, self.chain),
                )

        # The journal scan is the slowest step, so build the independent plans concurrently.
        run_concurrently(
            self.spark,
            compute_shares_and_demand,
            lambda: (self.positions, self.supply, self.master),
        )

    def _kept_stock(self) -> DataFrame:
        """Return the cleaned stock, materialized for reuse unless already cached or assigned."""
        if "stock" not in vars(self):
            self.stock = materialize(self.stock)
        return self.stock

    def _offer(self, positions: DataFrame) -> DataFrame:
        return form.build_offer_lines(
            positions, self.master, self.supply, self.branch_shares, self.rules
        )
