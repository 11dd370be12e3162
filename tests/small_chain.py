"""Synthetic data for a two-branch retail chain, small enough to verify every result by hand."""

from datetime import datetime

from depotflow import Rules
from tests.tables import TableRows

DEPOT = "110 - North Depot"
SHOP = "120 - North - Branch 1"
SOUTH = "210 - South"
CENTRAL, CLOSED = Rules().central, "990 - Closed"
LOADED_AT = datetime(2024, 4, 1, 3)
ENTERED_AT = datetime(2025, 1, 2, 9)

LAYOUT_TABLES: TableRows = {
    "branch_warehouses": [(DEPOT, "north", 0), (SHOP, "north", 1), (SOUTH, "south", 0)],
    "branch_minimums": [(0, "North", 1000), (1, "Depot", 5), (2, "South", 10)],
    "kept_categories": [("Home",), ("Office",), ("Fitness ",)],
}

TABLES: TableRows = LAYOUT_TABLES | {
    "closing_stock": [
        (1, DEPOT, "P1", "S1", "Mug", "Home", "T", 20, 4),
        (2, None, "P2", "S2", "Pen", "Office", "T", 100, 50),
        (3, SHOP, None, None, None, None, None, 60, 16),
        (4, None, "P1", "S1", "Mug", "Home", "T", 30, 6),
        (5, None, "P5", "S5", "Rope", "Fitness ", "T", 30, 10),
        (6, SOUTH, "P1", "S1", "Mug", "Home", "T", 10, 2),
        (7, None, "P3", "S3", "Clip", "Office", "T", 8, 8),
        (8, CENTRAL, "P1", "S1", "Mug", "Home", "T", 500, 100),
        (9, None, "P2", "S2", "Pen", "Office", "T", 120, 60),
        (10, None, "P3", "S3", "Clip", "Office", "T", 12, 12),
        (11, None, "P4", "S4", "Bowl", "Home", "T", 39, 13),
        (12, None, "P6", "S6", "Vase", "Home", "T", 40, 20),
        (13, None, "P7", "S7", "Mat", "Fitness", "T", 7, 7),
        (14, None, "P8", "S8", "Tray", "Home", None, 9, 9),
        (15, CLOSED, "P1", "S1", "Mug", "Home", "T", 25, 5),
    ],
    "sales_journal": [
        (datetime(2024, 1, 5), SHOP, "P1", "S1", 30, 150, LOADED_AT),
        (datetime(2024, 1, 20), SHOP, "P1", "S1", 20, 100, LOADED_AT),
        (datetime(2024, 3, 2), SHOP, "P1", "S1", 43, 150, LOADED_AT),
        (datetime(2024, 1, 10), DEPOT, "P2", "S2", 5, 300, LOADED_AT),
        (datetime(2024, 2, 1), SOUTH, "P1", "S1", 8, 250, LOADED_AT),
        (datetime(2024, 2, 1), CLOSED, "P1", "S1", 1, 50, LOADED_AT),
        (datetime(2024, 2, 1), CENTRAL, "P1", "S1", 99, 999, LOADED_AT),
    ],
    "evaluation": [
        ("P1", "A", "X", 90, 10, 54.48),
        ("P2", "C", "Z", 91, 200, 54.47),
        ("P3", "A", "Y", None, None, 60),
        ("P5", "B", "Y", 30, 30, 70),
    ],
    "box_sizes": [("P1", 12), ("P2", 6), ("P3", 1), ("P5", 4), ("P6", 2)],
    "reserves": [
        ("S1", "P1", 100, 60, 50, 10),
        ("S2", "P2", 60, 60, 9, 0),
        ("S4", "P4", 13, 10, 0, 2),
    ],
    "blocked_codes": [("P6",)],
    "inventory_history": [
        (2024, 1, DEPOT, "S1", 100),
        (2024, 1, SHOP, "S1", 50),
        (2024, 2, SHOP, "S1", 140),
        (2024, 1, SOUTH, "S1", 30),
    ],
    "requests": [
        (1, ENTERED_AT, "north", "P1", 24),
        (2, ENTERED_AT, "north", "P2", 19),
        (3, ENTERED_AT, "north", "P3", 6),
    ],
}
