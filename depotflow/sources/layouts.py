"""File layouts for each delivery folder: required headers and field types."""

from dataclasses import dataclass
from typing import NamedTuple

from depotflow.sources.tables import MONEY

# Spark data type for each field kind.
KIND_TYPES = {
    "text": "string",
    "number": "double",
    "money": MONEY,
    "date": "timestamp_ntz",
    "year": "int",
    "month": "int",
}
# Validation patterns for the numeric field kinds.
KIND_PATTERNS = {
    "number": r"-?[0-9]{1,15}(\.[0-9]+)?",
    "money": r"-?[0-9]{1,15}(\.[0-9]{1,2})?",
    "year": r"0*[1-9][0-9]{0,3}",
    "month": r"0*([1-9]|1[0-2])",
}


class Field(NamedTuple):
    """A required source header, its target column name and its field kind."""

    header: str
    column: str
    kind: str = "text"


@dataclass(frozen=True)
class FileLayout:
    """The layout of a folder's files: target input table, required fields and header line number."""

    table: str
    fields: tuple[Field, ...]
    header_line: int = 1


class FormSheetLayout(NamedTuple):
    """The position of a form's table on a sheet: heading row, and code and order column letters."""

    heading_row: int = 21
    code: str = "C"
    order: str = "O"


FORM_SHEET_LAYOUT = FormSheetLayout()

# Headers match the source system exports exactly. The barcode header for reserves is deliberately
# one letter shorter than the one in the stock report.
LAYOUTS = {
    "sales": FileLayout(
        "sales_journal",
        (
            Field("date", "sold_at", "date"),
            Field("warehouse", "warehouse"),
            Field("code", "code"),
            Field("sku", "sku"),
            Field("quantity", "quantity", "number"),
            Field("cogs", "cogs", "money"),
        ),
    ),
    "stock": FileLayout(
        "closing_stock",
        (
            Field("საწყობი", "warehouse"),
            Field("შიდა კოდი", "code"),
            Field("შტრიხკოდი", "sku"),
            Field("საქონელი", "product_name"),
            Field("კატეგორია", "category"),
            Field("ტიპი", "product_type"),
            Field("თვითღირებულება (Sum)", "cogs", "money"),
            Field("რაოდენობა (Sum)", "quantity", "number"),
        ),
        header_line=3,
    ),
    "history": FileLayout(
        "inventory_history",
        (
            Field("year", "snapshot_year", "year"),
            Field("month", "snapshot_month", "month"),
            Field("warehouse", "warehouse"),
            Field("sku", "sku"),
            Field("cogs", "cogs", "money"),
        ),
    ),
    "evaluation": FileLayout(
        "evaluation",
        (
            Field("code", "code"),
            Field("ABC", "abc"),
            Field("XYZ", "xyz"),
            Field("DSI", "dsi", "number"),
            Field("doh", "doh", "number"),
            Field("margin", "margin", "number"),
        ),
    ),
    "boxes": FileLayout(
        "box_sizes",
        (Field("შიდა კოდი", "code"), Field("რაოდენობა ყუთში", "box_quant", "number")),
    ),
    "reserves": FileLayout(
        "reserves",
        (
            Field("შტრხკოდი", "sku"),
            Field("შიდა კოდი", "code"),
            Field("ნაშთი სისტემაში", "system_balance", "number"),
            Field("ნაშთი", "balance", "number"),
            Field("ნაშთი გზაში", "in_transit", "number"),
            Field("რეზერვი", "reserved", "number"),
        ),
    ),
    "blocked": FileLayout("blocked_codes", (Field("შიდა კოდი", "code"),)),
}
