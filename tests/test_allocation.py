"""Test the closed-form allocation rules against iterative reference implementations."""

import random
from collections import Counter, defaultdict, namedtuple
from decimal import Decimal

import pytest

from depotflow import Replenishment, Rules
from depotflow.operators import allocation, capacity, orders
from depotflow.queries.orders import target_mix_order_plan
from tests.compare import assert_same_rows, collect_rows

Need = namedtuple(
    "Need",
    "branch code on_hand_qty avg_monthly_qty shortfall_qty central_qty box_quant",
)
SHARES = {"a": 0.4, "b": 0.25, "c": 0.25, "d": 0.05, "e": 0.001, "f": 0.0}


def generate_needs_by_code():
    rng, needs = random.Random(0), {}
    for code in map(str, range(400)):
        stock = rng.choice([None, -5.0, 0.0, 3.0, 12.0, 25.5, 60.0, 200.0, 5000.0])
        box_size = rng.choice([None, 0.0, 0.5, 1.0, 1.0, 4.0, 12.0])
        needs[code] = []
        for branch in rng.sample(sorted(SHARES), rng.randint(1, 6)):
            demand = rng.choice([1.0, 2.0, 3.0, 10.0, 20.0, 400.0])
            on_hand = rng.choice(
                [-30.0, 0.0, 0.0, demand / 4, demand / 2, demand - 0.25]
            )
            needs[code].append(
                Need(branch, code, on_hand, demand, demand - on_hand, stock, box_size)
            )
    return needs


@pytest.fixture(scope="module")
def shortfalls(spark):
    return spark.createDataFrame(
        [need for needs in generate_needs_by_code().values() for need in needs]
    )


def test_box_allocation_matches_greedy_lowest_cover_reference(shortfalls):
    boxes, expected = Counter(), []

    def get_cover(need):
        return (need.on_hand_qty + boxes[need] * need.box_quant) / need.avg_monthly_qty

    for needs in generate_needs_by_code().values():
        stock, box_size = needs[0].central_qty, needs[0].box_quant
        if stock is None or not box_size:
            continue
        for _ in range(int(stock // box_size)):
            lowest_cover_need = min(
                needs, key=lambda need: (get_cover(need), need.branch)
            )
            boxes[lowest_cover_need] += get_cover(lowest_cover_need) < 1
        expected += [
            (*need[:2], boxes[need], boxes[need] * box_size, get_cover(need))
            for need in needs
        ]
    assert_same_rows(
        collect_rows(allocation.allocate_boxes_by_lowest_cover(shortfalls)), expected
    )


def test_box_allocation_scales_to_a_trillion_boxes(spark):
    needs = [
        Need(b, "bag", 0.0, d, d, 1e12 + 1, 1.0) for b, d in (("a", 3e12), ("b", 1e12))
    ]
    allocated_df = allocation.allocate_boxes_by_lowest_cover(
        spark.createDataFrame(needs)
    )
    assert collect_rows(allocated_df, "branch", "boxes") == [
        ("a", 75 * 10**10 + 1),
        ("b", 25 * 10**10),
    ]


def test_sales_share_allocation_redistributes_excess(spark, shortfalls):
    expected = []
    for needs in generate_needs_by_code().values():
        pending = [need for need in needs if SHARES[need.branch] > 0]
        remaining_qty = supply = max(needs[0].central_qty or 0, 0)
        while pending:
            factor = remaining_qty / sum(SHARES[need.branch] for need in pending)
            satisfied = [
                n for n in pending if n.shortfall_qty <= factor * SHARES[n.branch]
            ]
            for need in satisfied or list(pending):
                allocated_qty = min(need.shortfall_qty, factor * SHARES[need.branch])
                expected.append((*need[:2], need.shortfall_qty, supply, allocated_qty))
                pending.remove(need)
                remaining_qty -= allocated_qty
    shares_df = spark.createDataFrame(
        list(SHARES.items()), "branch string, full_share double"
    )
    assert_same_rows(
        collect_rows(allocation.allocate_by_sales_share(shortfalls, shares_df)),
        expected,
    )


def test_transfers_match_largest_surplus_to_largest_shortfall(spark):
    rng = random.Random(0)
    cover_rows = []
    expected = []
    for code in map(str, range(300)):
        balance = {
            branch: rng.choice([-8, -4, -4, -0.25, 0, 0.5, 4, 4, 12])
            for branch in SHARES
        }
        cover_rows += [
            (b, code, float(max(n, 0)), float(max(-n, 0))) for b, n in balance.items()
        ]
        destinations = sorted(
            (b for b in balance if balance[b] < 0), key=lambda b: (balance[b], b)
        )
        for source in sorted(balance, key=lambda b: (-balance[b], b)):
            for destination in destinations:
                if (transfer_qty := min(balance[source], -balance[destination])) > 0:
                    expected.append((code, source, destination, transfer_qty))
                    balance[source] -= transfer_qty
                    balance[destination] += transfer_qty
    cover_df = spark.createDataFrame(
        cover_rows, ["branch", "code", "surplus_qty", "shortfall_qty"]
    )
    assert_same_rows(collect_rows(allocation.plan_branch_transfers(cover_df)), expected)


def assert_fit_matches_reference(spark, costs, capacities, lines_per_block):
    lines, expected = [], []
    for branch, remaining in capacities.items():
        for line_no, cost in costs[branch]:
            fits = remaining is None or cost <= remaining
            remaining = (
                remaining - cost if fits and remaining is not None else remaining
            )
            lines.append((branch, line_no, "P", 1.0, Decimal(cost)))
            expected.append((*lines[-1], fits, remaining))
    schema = "branch string, line_no bigint, code string, recommended_qty double"
    limits = [
        (branch, None if limit is None else Decimal(limit))
        for branch, limit in capacities.items()
    ]
    fitted_df = capacity.fit_to_capacity(
        spark.createDataFrame(lines, f"{schema}, line_cost decimal(28,2)"),
        spark.createDataFrame(limits, "branch string, room decimal(28,2)"),
        lines_per_block,
    )
    assert_same_rows(collect_rows(fitted_df), expected)


@pytest.mark.parametrize("lines_per_block", [7, 10_000])
def test_accepts_lines_that_fit_remaining_capacity(spark, lines_per_block):
    rng = random.Random(0)
    capacities = {
        f"b{n}": limit for n, limit in enumerate([None, -1, 0, 1, 64, 500, 2000, 10**6])
    }
    costs = {
        branch: [
            (line_no, rng.choice([0, 1, 2, 3, 17, 32, 33, 90, 400]))
            for line_no in sorted(rng.sample(range(1, 200), 90))
        ]
        for branch in capacities
    }
    assert_fit_matches_reference(spark, costs, capacities, lines_per_block)


def test_fit_uses_single_pass_when_every_block_skips_a_line(spark, monkeypatch):
    passes, original_coast = [], capacity._coast
    monkeypatch.setattr(
        capacity, "_coast", lambda *dfs: passes.append(1) or original_coast(*dfs)
    )
    alternating_costs = [cost for step in range(200) for cost in (1, 1000 - step)]
    assert_fit_matches_reference(
        spark, {"b": list(enumerate(alternating_costs, 2))}, {"b": 1000}, 2
    )
    assert len(passes) == 1


def build_validated_plan(spark, data_dir):
    """Return the dataflow and order plan, asserting orders are whole boxes within central stock."""
    flow = Replenishment.open(spark, data_dir)
    cells = {(cell.branch, cell.code): cell for cell in flow.cells.collect()}
    plan = target_mix_order_plan(spark, data_dir).collect()
    ordered_by_code = Counter()
    assert len({(order.branch, order.code) for order in plan}) == len(plan) > 0
    for order in plan:
        cell = cells[order.branch, order.code]
        ordered_by_code[order.code] += order.order_qty
        assert order.order_qty == order.order_boxes * cell.box_quant > 0
        assert ordered_by_code[order.code] <= cell.central_qty
    return flow, plan


def test_order_plan_is_feasible_on_messy_tables(cluster_like, messy_dir):
    build_validated_plan(cluster_like, messy_dir)


def test_order_plan_meets_value_bounds_and_approaches_target_mix(spark, sample_dir):
    flow, plan = build_validated_plan(spark, sample_dir)
    ordered_by_branch = defaultdict(Counter)
    for order in plan:
        ordered_by_branch[order.branch][order.priority.lower()] += order.order_qty
    targets = dict(zip("abcd", Rules().target_mix, strict=True))

    def distance_to_target_mix(units):
        return sum(
            abs(units[p] / units.total() - target) for p, target in targets.items()
        )

    outlook_df = orders.order_outlook(flow.order_totals, flow.chain, flow.rules)
    for branch in outlook_df.filter("on_hand_qty > 0").collect():
        before = Counter({p: branch[f"on_hand_{p}"] for p in targets})
        after = before + ordered_by_branch[branch.branch]
        expected_value = float(branch.on_hand_cogs) / before.total() * after.total()
        actual_value = next(
            order.projected_value for order in plan if order.branch == branch.branch
        )
        assert actual_value == pytest.approx(expected_value)
        assert (
            branch.min_value is None
            or branch.min_value <= expected_value <= branch.max_value
        )
        assert distance_to_target_mix(after) < distance_to_target_mix(before)
