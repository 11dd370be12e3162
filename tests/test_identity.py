"""Test connected components of product codes against a breadth-first search reference."""

import random
from collections import defaultdict

from depotflow.operators.identity import resolve_product_identities
from tests.compare import collect_rows


def find_groups_bfs(edges):
    neighbours = defaultdict(set)
    for code, sku in edges:
        if code is not None and sku is not None:
            neighbours["code", code].add(("sku", sku))
            neighbours["sku", sku].add(("code", code))
    for code in sorted({code for code, _ in edges} - {None}):
        component = frontier = {("code", code)}
        while (
            frontier := {
                neighbour for node in frontier for neighbour in neighbours[node]
            }
            - component
        ):
            component = component | frontier
        codes = [name for node_type, name in component if node_type == "code"]
        yield code, min(codes), len(codes), len(component) - len(codes)


def test_resolves_long_chains_hubs_and_isolated_nodes(cluster_like):
    rng = random.Random(0)
    chain = [f"c{n}" for n in rng.sample(range(999), 120)]
    edges = [
        (code, f"s{index + offset}")
        for index, code in enumerate(chain)
        for offset in (0, 1)
    ]
    edges += [(f"h{n}", "shared barcode") for n in range(100)]
    edges += [("many barcodes", f"m{n}") for n in range(100)]
    edges += [(f"r{rng.randrange(60)}", f"q{rng.randrange(60)}") for _ in range(70)]
    edges += [
        ("x", "y"),
        ("y", "z"),
        ("", ""),
        ("alone", None),
        (None, "s1"),
        ("x", "y"),
    ]
    edges_df = cluster_like.createDataFrame(edges, "code string, sku string")
    assert collect_rows(resolve_product_identities(edges_df)) == list(
        find_groups_bfs(edges)
    )
