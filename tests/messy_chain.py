"""Synthetic retail chain data with deliberate data quality issues.

The data is skewed: a third of the rows share one code. It includes nulls, NaN, empty and padded
strings, duplicate keys, gaps in row and line numbers, special characters and malformed input files.
"""

import random
from datetime import datetime, timedelta
from decimal import Decimal

from depotflow import Rules
from depotflow.sources.layouts import LAYOUTS
from tests.tables import TableRows

NAN = float("nan")
CENTRAL_WAREHOUSE = Rules().central

BRANCH_WAREHOUSES = [
    ("20 - Twin - Shop", "007", 1),
    ("10 - Twin", "007", 0),
    ("30 - Twin", "a/b=c%41+ [x]", 0),
    ("40 Cellar", "ზ", 0),
    ("41 -  - Annex", "ზ", 1),
    ('42 - Loft, "top"', "ზ", 2),
    ("50 - Late", "\U0001f600", 1),
    ("60 - Idle", "ｚ idle ", 0),
]
CATEGORIES = ["Home", "Toys ", "Café", ""]
CODES = ["", " ", "007", "7", "P1 ", "\U0001f600", "ｚ", *[f"P{n}" for n in range(40)]]
PRODUCT_NAMES = [
    "Mug",
    'Pan 12", red',
    " padded ",
    "two\nlines\r\n",
    "back\\slash",
    "",
    "<a & b>",
    "_x0041_\x07",
]
EXTERNAL_WAREHOUSES = ["10 - Twin ", "99 - Web"]
WAREHOUSES = [
    *[row[0] for row in BRANCH_WAREHOUSES[:-1]],
    CENTRAL_WAREHOUSE,
    CENTRAL_WAREHOUSE,
    *EXTERNAL_WAREHOUSES,
]
BRANCH_MINIMUMS = [
    (5, "Twin", 3100.5),
    (2, "Shop", 5000),
    (7, "Cellar", 1),
    (1, ".", 9),
]

VALID_FIELD_VALUES = {
    "number": ["1", "2", "6", "12", "40", "95.5", "300", "-3", "0", "007", "54.47"],
    "money": ["10", "3.5", "120.25", "-4.10", "0.00"],
    "date": [
        "2025-01-05",
        "2024-02-29 23:59:59",
        "2024-09-08 00:30:00",
        "2024-12-31 08:00:00",
    ],
    "year": ["2024", "2025", "02024"],
    "month": ["1", "01", "11", "12"],
}
INVALID_FIELD_VALUES = {
    "number": ["1e3", "+1", "1.", ".5", " 1", "NaN", "1234567890123456", "１"],
    "money": ["1.234", "1,5", "-", "5 "],
    "date": [
        "2025-02-29",
        "2025-1-5",
        "2025-01-05T10:00:00",
        "2025-01-05 24:00:00",
        "0000-01-01",
    ],
    "year": ["0", "10000", "-2024", "2024.0"],
    "month": ["0", "13", "1 "],
}


def make_tables(seed: int, size: int = 400) -> TableRows:
    """Generate all input tables, with about `size` rows in the stock report."""
    return _DataGenerator(seed).tables(size)


class _DataGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def tables(self, size: int) -> TableRows:
        rows_by_table = {
            "branch_warehouses": BRANCH_WAREHOUSES,
            "branch_minimums": BRANCH_MINIMUMS,
            "kept_categories": [(name,) for name in CATEGORIES],
            "closing_stock": self.report(size),
            "sales_journal": self.with_repeats([self.sale() for _ in range(size * 5)]),
            "inventory_history": self.with_repeats(
                [self.snapshot() for _ in range(size * 3)]
            ),
            "evaluation": self.with_repeats(
                [self.rating(code) for code in self.lookup_codes()]
            ),
            "box_sizes": self.with_repeats(
                [self.box(code) for code in self.lookup_codes()]
            ),
            "reserves": self.with_repeats(
                [self.reserve(code) for code in self.lookup_codes()]
            ),
            "blocked_codes": [(None,), ("P3",), ("P3",), ("P4 ",), ("7",)],
            "requests": self.with_repeats(
                [self.entry(request_id) for request_id in range(size)]
            ),
            "export_lines": self.delivery(size // 5),
        }
        return {
            name: self.random.sample(rows, len(rows))
            for name, rows in rows_by_table.items()
        }

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def maybe(self, value: object) -> object:
        return None if self.chance(0.04) else value

    def with_repeats(self, rows: list[tuple]) -> list[tuple]:
        return (
            rows
            + self.random.sample(rows, len(rows) // 8)
            + rows[:1] * (len(rows) // 4)
        )

    def code(self) -> str:
        return "P0" if self.chance(0.33) else self.pick(CODES)

    def lookup_codes(self) -> list[str | None]:
        return [
            "P0",
            None,
            "unknown",
            *self.random.sample(CODES[8:], 35),
            *CODES[:7],
            "P8",
            "P9",
        ]

    def sku(self, code: str) -> str | None:
        return self.maybe(
            f"0{self.pick(CODES[-8:])}" if self.chance(0.005) else f"0{code}"
        )

    def units(self, max_qty: int = 30) -> float | None:
        edge_cases = [None, NAN, 0.0, -0.0, -4.0, 0.25, 2.5]
        return (
            self.pick(edge_cases)
            if self.chance(0.2)
            else float(self.random.randint(1, max_qty))
        )

    def money(self) -> Decimal | None:
        return self.maybe(Decimal(self.random.randint(-500, 9000)) / 100)

    def report(self, size: int) -> list[tuple]:
        rows, row_no, warehouse = [], -20, None
        for index in range(size):
            row_no += self.pick([1, 1, 1, 9]) + (10**12 if index == size // 2 else 0)
            is_block_start = index % 12 == 3
            if is_block_start:
                warehouse = [*WAREHOUSES, "Total", CENTRAL_WAREHOUSE][
                    index // 12 % (len(WAREHOUSES) + 2)
                ]
            code = self.code()
            name = (
                self.pick(PRODUCT_NAMES)
                if self.chance(0.2)
                else PRODUCT_NAMES[len(code) % len(PRODUCT_NAMES)]
            )
            category = (
                self.pick([*CATEGORIES, "Toys", None]) if self.chance(0.3) else "Home"
            )
            rows.append(
                (
                    row_no,
                    warehouse if is_block_start else None,
                    None if self.chance(0.6 if is_block_start else 0.03) else code,
                    self.sku(code),
                    self.maybe(name),
                    category,
                    self.maybe("T"),
                    self.money(),
                    self.units(120 if warehouse == CENTRAL_WAREHOUSE else 30),
                )
            )
        return rows

    def sale(self) -> tuple:
        code = self.code()
        loaded_at = datetime(2023, 3, 1, 3) + timedelta(
            hours=12 * self.random.randint(0, 1340)
        )
        sold_at = loaded_at - timedelta(hours=self.pick([3, 5, 27, 900, 50_000]))
        keys = (
            self.maybe(sold_at),
            self.maybe(self.pick(WAREHOUSES)),
            self.maybe(code),
        )
        return (*keys, self.sku(code), self.units(), self.money(), loaded_at)

    def snapshot(self) -> tuple:
        year = self.pick(
            [0, 1, 9999, 10_000, None] if self.chance(0.03) else [2023, 2024]
        )
        month = self.maybe(self.pick([0, 1, 2, 4, 11, 12, 13]))
        return (
            year,
            month,
            self.maybe(self.pick(WAREHOUSES)),
            self.sku(self.code()),
            self.money(),
        )

    def rating(self, code: str | None) -> tuple:
        return (
            code,
            self.pick([*"AAABBCCa", None]),
            self.pick([*"XXYYZZ", "", None]),
            self.pick([30, 60, 90, 90.5, 150, float("inf"), NAN, None]),
            self.pick([120, 180, 181, 300, NAN, None]),
            self.pick([40, 50, 54.47, 54.48, 70, NAN, None]),
        )

    def box(self, code: str | None) -> tuple:
        return (
            code,
            (
                2
                if code == "P0"
                else self.pick([1, 1, 2, 6, 6, 12, 0.5, 0, -2, NAN, None])
            ),
        )

    def reserve(self, code: str | None) -> tuple:
        quantities = (self.units(90), self.units(), self.units(), self.units())
        return (
            code and f"0{code}",
            self.maybe(self.pick([code, code, "P5"])),
            *quantities,
        )

    def entry(self, request_id: int) -> tuple:
        entered_at = datetime(2025, 1, 2) + timedelta(
            seconds=self.random.randint(0, 40)
        )
        branch = self.pick([*[row[1] for row in BRANCH_WAREHOUSES], "elsewhere", None])
        return (request_id, entered_at, branch, self.maybe(self.code()), self.units(14))

    def delivery(self, length: int) -> list[tuple]:
        rows = [
            ("notes/1.csv", 1, "a"),
            ("notes/1.csv", 2, "b"),
            ("sales", 2, "no folder"),
        ]
        for folder, layout in LAYOUTS.items():
            fields = list(layout.fields)
            fields_by_file = {
                "1.csv": fields,
                "2 +%41é.csv": fields,
                "3.csv": fields[1:],
                "4.csv": fields * 2,
            }
            for name, file_fields in fields_by_file.items():
                columns = self.random.sample(
                    [*file_fields, ("note", "note", "text")], len(file_fields) + 1
                )
                header = ",".join(self.quoted(column[0]) for column in columns)
                lines = ['A "title', ""][: layout.header_line - 1] + [header]
                lines[0] = self.pick(["", "\ufeff"]) + lines[0]
                line_count = (
                    length if file_fields == fields and folder != "blocked" else 4
                )
                lines += [self.line(columns, header) for _ in range(line_count)]
                line_numbers = [n + (n > 20) * 5 for n in range(1, len(lines) + 1)]
                rows += [
                    (f"{folder}/{name}", *line)
                    for line in zip(line_numbers, lines, strict=True)
                ]
        return rows

    def line(self, columns: list[tuple], header: str) -> str:
        line = ",".join(
            self.quoted(self.field(column, field_type))
            for _, column, field_type in columns
        )
        corrupt_lines = [
            "",
            " ",
            header,
            f"{line},",
            f'{line}"',
            f'"{line}',
            line[: len(line) // 2],
        ]
        return self.pick(corrupt_lines) if self.chance(0.1) else line

    def field(self, column: str, field_type: str) -> str:
        values_by_column = {
            "warehouse": WAREHOUSES + [""] * 6,
            "code": CODES,
            "sku": [f"0{code}" for code in CODES[:12]],
            "category": CATEGORIES,
            "abc": "ABC",
            "xyz": "XYZ",
        }
        if self.chance(0.03):
            return ""
        if field_type == "text":
            return self.pick(values_by_column.get(column, PRODUCT_NAMES[:3]))
        return self.pick(
            (INVALID_FIELD_VALUES if self.chance(0.06) else VALID_FIELD_VALUES)[
                field_type
            ]
        )

    def quoted(self, text: str) -> str:
        needs_quotes = "," in text or '"' in text
        return (
            '"' + text.replace('"', '""') + '"'
            if needs_quotes or self.chance(0.1)
            else text
        )
