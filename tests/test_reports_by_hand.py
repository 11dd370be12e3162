"""Test reports against hand-calculated values, using the small chain and a few extra rows."""

import math
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from depotflow.queries.catalog import QUERIES
from tests.compare import assert_same_rows, collect_rows
from tests.small_chain import (
    CENTRAL,
    CLOSED,
    DEPOT,
    LOADED_AT,
    SHOP,
    SOUTH,
    TABLES,
    ENTERED_AT,
)
from tests.tables import write_tables

JAN, FEB, MAR, APR, MAY = (date(2024, month, 1) for month in range(1, 6))


@pytest.fixture
def query(spark, tmp_path):
    """Return a function that runs a query on the small chain with optional table overrides."""
    return lambda name, **overrides: QUERIES[name](
        spark, write_tables(tmp_path, TABLES | overrides)
    )


def assert_result_rows(result_df, expected_rows, *columns):
    assert_same_rows(collect_rows(result_df, *columns), expected_rows)


def sale(
    day, quantity=1, code="P1", warehouse=SHOP, cogs=1, sku="S1", loaded_at=LOADED_AT
):
    sold_at = datetime.fromisoformat(str(day)) if day else None
    return sold_at, warehouse, code, sku, quantity, cogs, loaded_at


def report(*rows):
    """Build stock report rows from (warehouse, code, sku, cogs, quantity) tuples."""
    return [
        (row_no, *row[:3], "Mug", "Home", "T", *row[3:])
        for row_no, row in enumerate(rows, 1)
    ]


def typed(*cells):
    """Build order entries from (branch, code, quantity) tuples, timestamped one minute apart."""
    return [
        (n, ENTERED_AT + timedelta(minutes=n), *entry)
        for n, entry in enumerate(cells, 1)
    ]


def test_unclassified_products(query):
    ratings = [
        ("P1", "A", "X", 90, 10, 54.47),
        ("P2", "C", "Z", 91, 200, 1),
        ("P3", "A", "Y", math.nan, 1, 60),
        ("P4", "a", "X", 1, 1, 99),
        ("P5", "A", "X", 1, 1, 99),
        ("P5", "A", "X", 1, 1, 98),
    ]
    expected = [
        ("P1", "B", "no_rule", 112, 560),
        ("P3", "B", "missing_metric", 20, 20),
        ("P4", "C", "unknown_class", 13, 39),
        ("P5", "C", "conflict", 10, 30),
        ("P6", "C", "not_rated", 20, 40),
        ("P8", "C", "not_rated", 9, 9),
    ]
    assert_result_rows(query("unclassified_products", evaluation=ratings), expected)


def test_priority_limit_sensitivity(query):
    rows = collect_rows(query("priority_limit_sensitivity"))
    assert len(rows) == 108
    # P1 is no longer fast-moving, but still meets the margin threshold.
    strict_rows = [row[3:] for row in rows if row[:3] == (60, 180, Decimal("54.47"))]
    assert strict_rows == [
        ("A", 0, 0, 0, 0),
        ("B", 3, 1, 30, 3 / 8),
        ("C", 1, 0, 0, 0),
        ("D", 1, 0, 50, 5 / 8),
    ]
    # P2 now meets the DSI, margin and days-on-hand thresholds.
    relaxed_rows = [row[3:6] for row in rows if row[:3] == (120, 240, 50)]
    assert relaxed_rows == [("A", 1, 0), ("B", 3, 1), ("C", 1, 0), ("D", 0, 0)]


def test_recommendation_conflicts(query):
    columns = (
        "branch",
        "code",
        "recommended_qty",
        "over_available",
        "already_covered",
        "is_negative",
    )
    north_p1 = ("north", "P1", 36, True, False, False)
    assert_result_rows(
        query("recommendation_conflicts"),
        [north_p1, ("north", "P2", 6, False, True, False)],
        *columns,
    )
    excess_reserves = [TABLES["reserves"][0], ("S2", "P2", 60, 0, 65, 0)]
    expected = [
        north_p1,
        ("north", "P2", -5, False, False, True),
        ("south", "P2", 6, True, False, False),
    ]
    assert_result_rows(
        query("recommendation_conflicts", reserves=excess_reserves), expected, *columns
    )


def test_form_category_rollup(query):
    category_totals = {
        ("north", "Home"): (2, 2, 10, 50, 36, 1),
        ("north", "Office"): (2, 2, 50, 100, 16, 0),
        ("north", "Fitness "): (1, 1, 10, 30, 0, 0),
        ("south", "Home"): (2, 2, 2, 10, 12, 1),
        ("south", "Office"): (2, 2, 8, 8, 16, 0),
    }
    expected = [
        *[("type", *key, "T", *totals) for key, totals in category_totals.items()],
        *[("category", *key, None, *totals) for key, totals in category_totals.items()],
        ("branch", "north", None, None, 5, 5, 70, 180, 52, 1),
        ("branch", "south", None, None, 4, 4, 10, 18, 28, 1),
        ("chain_category", None, "Home", None, 4, 2, 12, 60, 48, 2),
        ("chain_category", None, "Office", None, 4, 2, 58, 108, 32, 0),
        ("chain_category", None, "Fitness ", None, 1, 1, 10, 30, 0, 0),
        ("chain", None, None, None, 9, 5, 80, 198, 80, 2),
    ]
    assert_result_rows(query("form_category_rollup"), expected)


def test_central_overcommitment(query):
    orders = typed(
        ("north", "P3", 12),
        ("south", "P3", 5),
        ("north", "P1", -3),
        ("north", "P2", 19),
    )
    expected = [
        ("P1", 60, 36, 0, 0, 0, 0),
        ("P2", 60, 30, 0, 0, 0, 0),
        ("P3", 12, 24, 17, 2, 12, 5),
        ("P4", 15, 0, 0, 0, 0, 0),
    ]
    assert_result_rows(query("central_overcommitment", requests=orders), expected)


def test_pick_list_partially_fills_later_order_when_stock_runs_out(query):
    orders = typed(("south", "P3", 9), ("north", "P3", 12))
    box_sizes = [("P3", 4)]
    expected = [("south", "P3", 1, 9, 9, 0, 2, 1), ("north", "P3", 2, 12, 3, 9, 0, 3)]
    assert_result_rows(
        query("central_pick_list", requests=orders, box_sizes=box_sizes), expected
    )


def test_request_exceptions(query):
    cases = {
        ("west", "P6", 1): (None, "unknown_branch", False),
        ("north", "P6", 1): (None, "blocked", False),
        ("south", "P5", 1): (None, "not_on_form", False),
        ("north", "P4", 1): (None, "over_available", False),
        ("north", "P2", -1): (18, "negative", True),
        ("south", "P1", 11): (12, "broken_box", True),
    }
    result_df = query(
        "request_exceptions",
        requests=typed(*cases, ("north", "P1", 24), ("west", "P1", None)),
    )
    assert_result_rows(
        result_df.drop("request_id", "box_quant"),
        [(*entry, *outcome) for entry, outcome in cases.items()],
    )


def test_request_adherence_matches_entry_to_first_variant_only(query):
    variant = (0, DEPOT, "P1", None, "Mug", "Home", "T", 0, 40)
    orders = typed(
        ("north", "P1", 36), ("north", "P3", 11), ("south", "P1", 0), ("south", "P4", 0)
    )
    stock = [variant, *TABLES["closing_stock"]]
    expected = [
        ("north", "A", 2, 1, 1, 0, 0, 1, 1, 36 + 12, 0),
        ("north", "B", 2, 1, 0, 1, 0, 0, 0, 10, 11),
        ("north", "C", 1, 0, 0, 0, 0, 0, 0, 0, 0),
        ("north", "D", 1, 0, 0, 0, 0, 0, 1, 6, 0),
        ("south", "A", 1, 1, 0, 0, 1, 0, 0, 12, 0),
        ("south", "B", 1, 0, 0, 0, 0, 0, 1, 10, 0),
        ("south", "C", 1, 1, 1, 0, 0, 0, 0, 0, 0),
        ("south", "D", 1, 0, 0, 0, 0, 0, 1, 6, 0),
    ]
    assert_result_rows(
        query("request_adherence", requests=orders, closing_stock=stock), expected
    )


def test_capped_recommendations(query):
    expected = [
        ("north", "P1", 36, 18, 12, 1, 12, 24),
        ("south", "P1", 6, 15, 12, 1, 12, 0),
    ]
    assert_result_rows(query("capped_recommendations"), expected)


def test_reorder_points_count_weeks_from_first_sale(query):
    today = date(2024, 12, 31)
    recent_sales = [sale(today - timedelta(weeks=n), 100) for n in range(4)]
    old_sales = [sale(today - timedelta(weeks=49), 50, "P2")]
    stock = report((SHOP, "P1", "S1", 1, 150), (None, "P2", "S2", 1, 11))
    # One week with 50 units and 49 weeks with none give a mean of 1 and a standard deviation of 7.
    safety_stock = 0.8416212336 * 7 * math.sqrt(2)
    expected = [
        ("P1", "A", 150, 100, 0, 200, True),
        ("P2", "D", 11, 1, safety_stock, 2 + safety_stock, False),
    ]
    result_df = query(
        "reorder_points", sales_journal=recent_sales + old_sales, closing_stock=stock
    )
    assert_result_rows(result_df.drop("branch"), expected)


def test_central_purchase_needs(query):
    # The shortfall is 2 * 46 - 10 for north and 2 * 8 - 2 for south; 96 - 60 rounds up to 4 boxes of 10.
    assert_result_rows(
        query("central_purchase_needs", box_sizes=[("P1", 10)]),
        [("P1", 2, 96, 60, 10, 40)],
    )


def test_order_rule_replay(query):
    # North is allocated 18 of P1, rounded to two boxes of 12. Its monthly average is 50 until March ends.
    expected = [
        ("form", FEB, 2, 0, 24 + 6, 0, 24 + 6, None),
        ("form", MAR, 2, 43, 24 + 6, 0, 5 + 12, 1),
        ("capped", FEB, 2, 0, 12 + 6, 0, 12 + 6, None),
        ("capped", MAR, 2, 43, 12 + 0, 19, 0 + 6, 24 / 43),
    ]
    assert_result_rows(
        query("order_rule_replay").filter("branch = 'north'").drop("branch"), expected
    )


def test_branch_stock_matrix(query):
    layout = [*TABLES["branch_warehouses"], (CLOSED, "north", 2)]
    matrix_df = query("branch_stock_matrix", branch_warehouses=layout)
    north_df = matrix_df.filter("branch = 'north' AND code IN ('P1', 'P4')")
    assert_result_rows(
        north_df,
        [("P1", 4, 6, 5, 20, 30, 25), ("P4", *[0] * 6)],
        "code",
        *matrix_df.columns[-6:],
    )


def test_stock_cover(query):
    demand = {"P1": 10, "P2": 16, "P3": 1, "P4": -1, "P5": 11}
    cover_df = query(
        "stock_cover",
        sales_journal=[sale(JAN, units, code) for code, units in demand.items()],
    )
    expected = [
        ("north", "P1", 10, 10, 1, 0, 0, "ok"),
        ("north", "P2", 50, 16, 3.125, 0, 2, "over"),
        ("north", "P3", 0, 1, 0, 1, 0, "out"),
        ("north", "P4", 0, -1, None, 0, 0, "no_demand"),
        ("north", "P5", 10, 11, 10 / 11, 1, 0, "short"),
    ]
    assert_result_rows(cover_df.filter("branch = 'north'"), expected)


def test_sold_out_products(query):
    sales = [
        sale("2024-01-31", 9, "P4"),
        sale(FEB, 2, "P3"),
        sale(APR, 3, "P3"),
        sale(APR, 1, "P3 "),
    ]
    sales += [sale(APR, 1, "P1"), sale(APR, 1, "P6")]
    expected = [("north", "P3", 5, 2, 0, 12, True), ("north", "P3 ", 1, 1, 0, 0, False)]
    assert_result_rows(query("sold_out_products", sales_journal=sales), expected)


def test_dead_stock_is_flagged_after_180_days(query):
    today = date(2024, 12, 31)
    at_threshold = today - timedelta(180)
    past_threshold = today - timedelta(181)
    sales = [
        sale(today, code=None, warehouse=None),
        sale(at_threshold),
        sale(past_threshold, warehouse=SOUTH),
    ]
    sales += [sale(today, -1, "P2"), sale(at_threshold, 1, "P5")]
    expected = [
        ("north", "P2", 50, 100, None, None, 0),
        ("south", "P1", 2, 10, past_threshold, 181, 1),
        ("south", "P3", 8, 8, None, None, 0),
    ]
    assert_result_rows(query("dead_stock", sales_journal=sales), expected)


def test_inventory_turnover_does_not_carry_stock_across_missing_months(query):
    history = [
        *TABLES["inventory_history"],
        (2024, 3, SHOP, None, 60),
        (2024, 3, SOUTH, "S1", 9),
    ]
    expected = [
        ("north", JAN, None, 150, 550, None, 150 / 550 * 31),
        ("north", FEB, 150, 140, 0, 0, None),
        ("north", MAR, 140, 60, 150, 1.5, 12.4),
        ("south", JAN, None, 30, 0, None, None),
        ("south", MAR, None, 9, 0, None, None),
    ]
    assert_result_rows(query("inventory_turnover", inventory_history=history), expected)


def test_stock_spells(query):
    monthly_cogs = [
        (2023, 12, 5),
        (2024, 1, 4),
        (2024, 1, 4),
        (2024, 2, 0),
        (2024, 4, 1),
        (2024, 13, 1),
    ]
    history = [(year, month, SHOP, "S1", cogs) for year, month, cogs in monthly_cogs]
    expected = [(date(2023, 12, 1), JAN, 2, 8, None, False), (APR, APR, 1, 1, 2, True)]
    assert_result_rows(
        query("stock_spells", inventory_history=history).drop("warehouse", "sku"),
        expected,
    )


def test_implied_receipts(query):
    sales = [
        sale(FEB, cogs=4),
        sale(FEB, cogs=7, sku="S2"),
        sale(JAN),
        sale(FEB, warehouse=SOUTH),
    ]
    expected = [("north", FEB, "S1", 150, 4, 140, -6), ("north", FEB, "S2", 0, 7, 0, 7)]
    assert_result_rows(query("implied_receipts", sales_journal=sales), expected)


SEASONAL_SALES = [
    sale("2023-01-09", 4),
    sale("2023-02-09", 9, "P4"),
    sale(JAN, 2),
    sale(JAN, 50, "unknown"),
]


def test_validate_lookups(query):
    result_df = query(
        "validate_lookups",
        evaluation=[("P1", "A", "X", None, 1, 1), ("P1", "A", "X", math.nan, 1, 1)],
        box_sizes=[
            ("P1", 6),
            ("P1", 6),
            ("P1", None),
            ("P1 ", 6),
            (None, 1),
            (None, 1),
        ],
        reserves=[("S1", "P1", 2, 1, 0, 0), ("S1", "P1", 1, 1, 9, 0)],
    )
    assert_result_rows(
        result_df,
        [("evaluation", "P1", 2, 1, "repeated"), ("box_sizes", "P1", 3, 2, "conflict")],
    )


def test_dropped_stock_report(query):
    stock = [
        (0, None, "P1", "S1", "Mug", "Home", "T", None, 3),
        *TABLES["closing_stock"],
    ]
    expected = [
        (None, "no_warehouse", 1, 3, 0),
        (DEPOT, "kept", 2, 54, 120),
        (SHOP, "no_code", 1, 16, 60),
        (SHOP, "kept", 2, 16, 60),
        (SOUTH, "kept", 2, 10, 18),
        (CENTRAL, "kept", 4, 185, 671),
        (CENTRAL, "blocked", 1, 20, 40),
        (CENTRAL, "other_category", 1, 7, 7),
        (CENTRAL, "incomplete", 1, 9, 9),
        (CLOSED, "other_warehouse", 1, 5, 25),
    ]
    assert_result_rows(query("dropped_stock_report", closing_stock=stock), expected)


def test_report_subtotal_check(query):
    stock = report(
        *[
            (SHOP, None, None, 3, 2.0009),
            (None, "P1", None, 1, 2),
            (None, None, None, 2, None),
        ],
        *[
            (SHOP, None, None, 1.01, 1),
            (None, "P1", None, 1, 1),
            (SOUTH, "P1", None, 9, 9),
        ],
        *[
            (DEPOT, None, None, None, None),
            ("Total", None, None, 99, 99),
            (None, "P1", None, 1, 1),
        ],
    )
    expected = [
        (1, SHOP, 2.0009, 3, 2, 2, 3, True),
        (4, SHOP, 1, Decimal("1.01"), 1, 1, 1, False),
        (7, DEPOT, 0, 0, 0, 0, 0, True),
    ]
    assert_result_rows(query("report_subtotal_check", closing_stock=stock), expected)


def test_reserve_reconciliation(query):
    expected = [
        ("a", None, None, 1, 5, "conflict"),
        ("b", "P1", 1, 0, 0, "no_stock"),
        ("c", "P2", 1, 1, 5, "other_code"),
        ("d", "P1", 1, 2, 10, "several_rows"),
        ("e", "P1", 6, 1, 5, "exceeds_stock"),
        ("f", "P1", -1, 1, 5, "adds_stock"),
        ("g", None, 5, 1, 5, "ok"),
    ]
    reserves = [(sku, code, 2, 1, units, 0) for sku, code, units, *_ in expected]
    reserves += [("a", "P1", 2, 1, 1, 0), ("h", "P1", 1, 1, 1, 0)]
    stock = report(*[(CENTRAL, "P1", sku, 5, 5) for sku in "acddefgh"])
    assert_result_rows(
        query("reserve_reconciliation", reserves=reserves, closing_stock=stock),
        expected,
    )


def test_unit_cost_outliers(query):
    unit_costs = {"P1": [4, 5, 9, 11, 20, 21, 0], "P2": [1, 100]}
    stock = report(
        *[
            (SHOP, code, "S", 2 * cost, 2)
            for code in unit_costs
            for cost in unit_costs[code]
        ]
    )
    expected = [(1, SHOP, "P1", 4, 10, 0.4, 6), (6, SHOP, "P1", 21, 10, 2.1, 6)]
    assert_result_rows(query("unit_cost_outliers", closing_stock=stock), expected)


def test_sales_quality_report(query):
    sales = [sale("2024-03-31")] * 2 + [sale("2024-03-30 23:59", -1, "P1 ", CLOSED)]
    sales += [
        sale(None, math.nan, warehouse=CENTRAL),
        sale("2024-03-31", loaded_at=datetime(2024, 5, 1)),
    ]
    expected = [(APR, 4, 1, 1, 1, 1, 1, 1, 1), (MAY, 1, 0, 0, 0, 1, 0, 0, 1)]
    assert_result_rows(query("sales_quality_report", sales_journal=sales), expected)


def test_barcode_reverting_to_original_code_counts_as_two_reassignments(query):
    september = date(2024, 9, 1)
    sales = [
        sale(day, code=code)
        for day, code in zip((JAN, FEB, APR, MAY, september), "AABBA")
    ]
    sales += [
        sale(day, code=code, sku="S2")
        for day, code in ((JAN, "C"), (FEB, "C"), (FEB, "C "))
    ]
    expected = [
        ("S1", "B", APR, "A", FEB, False, False),
        ("S1", "A", september, "B", MAY, False, False),
        ("S2", "C ", FEB, "C", JAN, True, True),
    ]
    assert_result_rows(
        query("barcode_handovers", sales_journal=[*sales, sale(MAR, sku="S3")]),
        expected,
    )


def test_stream_distinct_sales(query):
    one_year_later = LOADED_AT + timedelta(365)
    sales = [sale(JAN), sale(JAN, loaded_at=one_year_later), sale(JAN, code="P1 ")]
    sales += [sale(None, None), sale(None, math.nan, loaded_at=one_year_later)]
    assert_result_rows(
        query("stream_distinct_sales", sales_journal=sales),
        [sales[n][:-1] for n in (0, 2, 3)],
    )


def test_stream_trailing_sales_includes_late_row_at_window_boundary(query):
    sales = [
        sale("2024-01-29", 5),
        sale("2024-01-28 23:59:59", 2, loaded_at=LOADED_AT + timedelta(99)),
    ]
    totals = {1: (1, 2, 1), 8: (2, 7, 2), 15: (2, 7, 2), 22: (2, 7, 2), 29: (1, 5, 1)}
    expected = [(date(2024, 1, monday), "P1", *row) for monday, row in totals.items()]
    assert_result_rows(query("stream_trailing_sales", sales_journal=sales), expected)


def test_stream_reorder_triggers_emits_no_duplicate_after_product_return(query):
    load_times = [LOADED_AT + timedelta(day_offset) for day_offset in range(5)]
    sales = [
        sale(None, units, loaded_at=loaded_at)
        for loaded_at, units in zip(load_times, (11, 1, -5, 5, 24))
    ]
    expected = [
        ("north", "P1", load_times[1], 12, 1, 1),
        ("north", "P1", load_times[4], 36, 3, 2),
    ]
    assert_result_rows(query("stream_reorder_triggers", sales_journal=sales), expected)


def test_stream_request_validation(query):
    cases = {
        ("north", "P1", 24): (24, "accepted"),
        ("north", "P1", 24.5): (24, "refused"),
        ("north", "P1", math.nan): (24, "cleared"),
        ("north", "P4", 0): (None, "accepted"),
        ("north", "P4", 1): (None, "refused"),
        ("north", "P6", None): (None, "no_line"),
        (None, "P1", 1): (None, "no_line"),
    }
    result_df = query("stream_request_validation", requests=typed(*cases) * 2)
    expected = [
        (request_id, *outcome) for request_id, outcome in enumerate(cases.values(), 1)
    ]
    assert_result_rows(result_df, expected, "request_id", "available_qty", "verdict")
