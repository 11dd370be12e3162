"""Test the order form and its header against hand-calculated results for a small retail chain."""

import pytest

from depotflow import Rules
from depotflow.operators import branches, orders, stock
from tests.compare import assert_same_rows, collect_rows
from tests.small_chain import CLOSED, DEPOT, LOADED_AT, SHOP, SOUTH, TABLES, ENTERED_AT
from tests.tables import create_flow

LINE_COLUMNS = (
    "branch line_no code priority avg_monthly_qty on_hand_cogs on_hand_qty allocated "
    "recommended_qty box_quant available_qty"
).split()
EXPECTED_FORM_LINES = [
    ("north", 1, "P1", "A", 46, 50, 10, 18, 36, 12, 24),
    ("north", 2, "P5", "B", None, 30, 10, 0, 0, 4, 0),
    ("north", 3, "P3", "B", None, 0, 0, 12, 10, 1, 12),
    ("north", 4, "P4", "C", None, 0, 0, 4, None, None, None),
    ("north", 5, "P2", "D", 5, 100, 50, 18, 6, 6, 18),
    ("south", 1, "P1", "A", 8, 10, 2, 15, 12, 12, 12),
    ("south", 2, "P3", "B", None, 8, 8, 12, 10, 1, 12),
    ("south", 3, "P4", "C", None, 0, 0, 4, None, None, None),
    ("south", 4, "P2", "D", None, 0, 0, 15, 6, 6, 12),
]


@pytest.fixture(scope="module")
def flow(spark):
    return create_flow(spark, TABLES)


def get_form_lines_with_overrides(spark, rules=None, **overrides):
    """Return the form lines keyed by (branch, code), with the given input tables overridden."""
    lines_df = create_flow(spark, TABLES | overrides, rules).lines
    return {(line.branch, line.code): line for line in lines_df.collect()}


def test_form_matches_expected_lines(flow):
    assert collect_rows(flow.form, *LINE_COLUMNS) == EXPECTED_FORM_LINES


def test_reserves_adjust_quantity_and_cogs_proportionally(flow):
    adjusted_df = flow.central.filter("not_removed != 0")
    assert collect_rows(adjusted_df, "code", "quantity", "cogs") == [
        ("P1", 60, 300),
        ("P4", 15, 45),
    ]


def test_branch_share_uses_only_first_warehouse_with_sales(flow):
    expected_shares = {DEPOT: 0.3, SHOP: 0.4, SOUTH: 0.25, CLOSED: 0.05}
    assert (
        dict(collect_rows(flow.shares, "warehouse", "sales_share")) == expected_shares
    )
    assert collect_rows(flow.branch_shares) == [
        ("north", DEPOT, 0.3, 0.7),
        ("south", SOUTH, 0.25, 0.25),
    ]


def test_order_exceeding_available_quantity_is_rejected(flow):
    requested_df = flow.ordered_lines.dropna(subset=["requested_qty"])
    expected = [("P1", True, 34), ("P2", False, 50), ("P3", True, 6)]
    assert collect_rows(requested_df, "code", "is_valid", "updated_qty") == expected


def test_branch_summary(flow):
    stock_value = 180 / 70 * 100
    north = (
        1 / 7,
        1 / 7,
        0,
        5 / 7,
        0.34,
        0.16,
        0,
        0.5,
        stock_value,
        1000,
        1300,
        1000 - stock_value,
    )
    south = (0.2, 0.8, 0, 0, 0.2, 0.8, 0, 0, 18, 10, 13, -8, -5, 30)
    assert_same_rows(
        collect_rows(
            orders.branch_summary(flow.order_totals, flow.peaks, flow.chain, flow.rules)
        ),
        [
            ("north", "North", *north, 1300 - stock_value, 150),
            ("south", "South", *south),
        ],
    )


def test_branch_labels_and_stocked_warehouse_counts(flow):
    expected_labels = [("north", "North", "North Depot"), ("south", "South", "South")]
    assert collect_rows(branches.branch_labels(flow.chain)) == expected_labels
    assert collect_rows(stock.count_stocked_warehouses(flow.assortment)) == [
        ("north", 3),
        ("south", 2),
    ]


@pytest.mark.parametrize(
    ("measure", "mug", "clip"),
    [
        ("quantity", (12, 4, 6, 2), (8, 0, 0, 8)),
        ("cogs", (60, 20, 30, 10), (8, 0, 0, 8)),
    ],
)
def test_pivot_has_one_column_per_warehouse(flow, measure, mug, clip):
    branch_stock_df = branches.assign_branch(flow.stock, flow.chain)
    pivot_df = stock.pivot_stock(branch_stock_df, flow.chain.warehouse_labels, measure)
    assert pivot_df.columns[-4:] == ["total", DEPOT, SHOP, SOUTH]
    values_by_code = {row[0]: row[-4:] for row in collect_rows(pivot_df)}
    assert (values_by_code["P1"], values_by_code["P3"], sorted(values_by_code)) == (
        mug,
        clip,
        ["P1", "P2", "P3", "P5"],
    )


def test_form_is_unchanged_by_leading_central_rows_and_null_blocked_code(spark):
    reordered_rows = [
        (row_no - 100 if 8 <= row_no <= 14 else row_no, *rest)
        for row_no, *rest in TABLES["closing_stock"]
    ]
    overrides = {"closing_stock": reordered_rows, "blocked_codes": [("P6",), (None,)]}
    assert (
        collect_rows(create_flow(spark, TABLES | overrides).form, *LINE_COLUMNS)
        == EXPECTED_FORM_LINES
    )


def test_warehouse_order_affects_labels_but_not_sales_share(spark):
    swapped_warehouses = [(DEPOT, "north", 1), (SHOP, "north", 0)]
    flow = create_flow(spark, TABLES | {"branch_warehouses": swapped_warehouses})
    assert collect_rows(branches.branch_labels(flow.chain)) == [
        ("north", "North Depot", "North")
    ]
    assert collect_rows(flow.branch_shares, "sales_share") == [(0.3,)]


def test_capacity_band_is_null_when_no_pattern_matches_branch(spark):
    flow = create_flow(
        spark, TABLES | {"branch_minimums": [(0, "North", 1000), (1, "S.uth", 10)]}
    )
    band_df = branches.capacity_band(flow.chain, flow.rules)
    assert collect_rows(band_df) == [("north", 1000, 1300), ("south", None, None)]


def test_branch_form_is_independent_of_other_branches(spark):
    south_only_flow = create_flow(
        spark, TABLES | {"branch_warehouses": [(SOUTH, "south", 0)]}
    )
    assert collect_rows(south_only_flow.form, *LINE_COLUMNS) == [
        line for line in EXPECTED_FORM_LINES if line[0] == "south"
    ]


def test_undated_sale_counts_toward_shares_but_not_demand(spark):
    undated_sale = (None, SOUTH, "P1", "S1", 500, 1000, LOADED_AT)
    line = get_form_lines_with_overrides(
        spark, sales_journal=[*TABLES["sales_journal"], undated_sale]
    )["south", "P1"]
    assert (line.avg_monthly_qty, line.allocated) == (8, round(60 * 0.62))


def test_negative_central_stock_is_allocated_in_full(spark):
    lines = get_form_lines_with_overrides(
        spark, reserves=[("S1", "P1", 100, 60, 115, 10)]
    )
    north = lines["north", "P1"]
    south = lines["south", "P1"]
    assert (north.allocated, north.recommended_qty, north.available_qty) == (-5, 36, 0)
    assert (south.allocated, south.recommended_qty, south.available_qty) == (-5, 0, 0)


def test_branch_without_sales_is_still_allocated_low_stock_products(spark):
    sales = [row for row in TABLES["sales_journal"] if row[1] != SOUTH]
    lines = get_form_lines_with_overrides(spark, sales_journal=sales)
    assert (lines["south", "P1"].allocated, lines["south", "P3"].allocated) == (0, 12)


def test_handles_invalid_duplicate_and_conflicting_lookup_rows(spark):
    box_sizes = [("P1", 0), ("P2", 6), ("P2", 6), ("P3", 1), ("P3", 2)]
    lines = get_form_lines_with_overrides(
        spark, box_sizes=box_sizes, evaluation=[("P1", "A", "X", 90, 10, float("nan"))]
    )
    north_p1 = lines["north", "P1"]
    assert len(lines) == len(EXPECTED_FORM_LINES)
    assert (north_p1.recommended_qty, north_p1.available_qty) == (0, None)
    assert (north_p1.priority, north_p1.is_fallback) == ("B", True)
    assert (lines["north", "P2"].box_quant, lines["north", "P3"].box_quant) == (6, None)


def test_branch_supports_any_number_of_warehouses(spark):
    layout = [*TABLES["branch_warehouses"], (CLOSED, "north", 2)]
    lines = get_form_lines_with_overrides(spark, branch_warehouses=layout)
    assert (lines["north", "P1"].on_hand_qty, lines["north", "P1"].on_hand_cogs) == (
        15,
        75,
    )


def test_rules_are_configurable(spark):
    rules = Rules(share_digits=1, small_stock_limit=15, starter_units=7, dsi_limit=89)
    lines = get_form_lines_with_overrides(spark, rules)
    assert (lines["south", "P1"].allocated, lines["south", "P1"].priority) == (
        60 * 0.2,
        "B",
    )
    assert (lines["south", "P4"].allocated, lines["south", "P3"].recommended_qty) == (
        15,
        7,
    )


def test_order_entry_matches_first_variant_and_requires_box_size(spark):
    variant = (0, DEPOT, "P1", None, "Mug", "Home", "T", 5, 1)
    overrides = {
        "closing_stock": [variant, *TABLES["closing_stock"]],
        "requests": [
            (1, ENTERED_AT, "north", "P1", 12),
            (2, ENTERED_AT, "north", "P4", 1),
        ],
    }
    lines_df = create_flow(spark, TABLES | overrides).ordered_lines
    north_df = lines_df.filter("branch = 'north' AND code IN ('P1', 'P4')")
    expected = [(1, "S1", True), (2, None, None), (5, "S4", False)]
    assert collect_rows(north_df, "line_no", "sku", "is_valid") == expected


@pytest.mark.parametrize(
    "bad",
    [{"target_mix": (1, 0, 0)}, {"target_mix": (0.5,) * 4}, {"capacity_factor": 0.9}],
)
def test_invalid_rules_raise_value_error(bad):
    with pytest.raises(ValueError, match=next(iter(bad))):
        Rules(**bad)
