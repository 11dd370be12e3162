"""Validate delivered lines against their folder's layout and parse valid lines into typed rows."""

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depotflow.functions.text import (
    is_full_match,
    parse_sale_date,
    split_csv_line,
    unquote,
)
from depotflow.operators.joins import broadcast_if_small, skew_safe_join
from depotflow.operators.sequences import forward_fill
from depotflow.operators.stock import drop_blank_codes
from depotflow.session import materialize_by
from depotflow.sources.layouts import KIND_PATTERNS, KIND_TYPES, LAYOUTS, FileLayout

LINE_KEY = ("file_name", "line_no")


def extract_delivery_folder() -> Column:
    """Extract the top-level folder from file_name, or null if the file is not in a folder."""
    file_name = F.col("file_name")
    return F.when(file_name.contains("/"), F.substring_index(file_name, "/", 1))


class Delivery:
    """Delivered lines (file_name, line_no, line_text), validated once and materialized for reuse.

    Every data line is either `rejected` or `accepted` for its folder, never both. Parsed values
    are retained only for the fields in the layouts of `folders`.
    """

    def __init__(self, lines: DataFrame, folders: Collection[str] = tuple(LAYOUTS)):
        self._checked = materialize_by(validate_lines(lines, folders), "accepted_in")

    @property
    def rejected(self) -> DataFrame:
        """The lines that failed validation, with reason 'header', 'malformed' or 'value'."""
        return self._checked.filter(F.isnull("accepted_in")).select(
            *LINE_KEY, "line_text", "reason"
        )

    @property
    def files(self) -> DataFrame:
        """One row per file with data lines, with their `fingerprint` and accepted_lines count."""
        return self._checked.groupBy("file_name").agg(
            F.bit_xor("line_hash").alias("fingerprint"),
            F.count("accepted_in").alias("accepted_lines"),
        )

    def accepted(self, folder: str) -> DataFrame:
        """Return a folder's valid lines as typed columns.

        Codes and barcodes remain strings to preserve leading zeros.
        """
        columns = [field.column for field in LAYOUTS[folder].fields]
        return self._checked.filter(F.col("accepted_in") == folder).select(
            *LINE_KEY, *columns
        )

    def stock_rows(self) -> DataFrame:
        """Return the product rows of the stock reports, with the warehouse forward-filled."""
        return self._numbered_stock_rows().drop("row_no")

    def as_tables(self) -> dict[str, DataFrame]:
        """Return the delivery as the seven input tables, keyed by table name.

        Stock rows before the first warehouse label in their file have no warehouse and are dropped.
        """
        tables = {
            layout.table: self.accepted(folder) for folder, layout in LAYOUTS.items()
        }
        tables["closing_stock"] = self._numbered_stock_rows().dropna(
            subset=["warehouse"]
        )
        return {name: df.drop(*LINE_KEY) for name, df in tables.items()}

    def _numbered_stock_rows(self) -> DataFrame:
        """Number stock rows across files and forward-fill the warehouse within each file.

        Gaps in row_no are allowed, so it is line_no offset by the length of the preceding files.
        """
        stock_df = self.accepted("stock")
        file_window = Window.partitionBy(extract_delivery_folder()).orderBy("file_name")
        file_offset = F.sum(F.max("line_no")).over(file_window) - F.max("line_no")
        offsets_df = broadcast_if_small(
            stock_df.groupBy("file_name").agg(file_offset.alias("offset"))
        )
        numbered_df = skew_safe_join(
            stock_df, offsets_df, ["file_name"], "inner"
        ).withColumn("row_no", F.col("offset") + F.col("line_no"))
        same_file_warehouse = F.when(
            F.col("filled_from") > F.col("offset"), F.col("warehouse")
        )
        filled_df = forward_fill(numbered_df, "warehouse", "row_no").withColumn(
            "warehouse", same_file_warehouse
        )
        return drop_blank_codes(filled_df).select(*stock_df.columns, "row_no")


def validate_lines(lines: DataFrame, folders: Collection[str]) -> DataFrame:
    """Validate each data line and return one row per line.

    Rejected lines have `reason` and line_text; accepted lines have typed values and accepted_in.
    Each file's header is joined to its lines, so files with different column orders and the
    splits of a large file are all validated in the same stage.
    """
    header_line = F.coalesce(
        _lookup_by_folder(lambda layout: layout.header_line), F.lit(1)
    )
    headers_df = _parse_valid_headers(lines.filter(F.col("line_no") == header_line))
    data_df = lines.filter(
        (F.col("line_no") > header_line) & (F.col("line_text") != "")
    )
    fields, reason = F.col("fields"), F.col("reason")
    first_error = (
        F.when(F.col("width").isNull(), "header")
        .when(fields.isNull() | (F.size(fields) != F.col("width")), "malformed")
        .when(
            F.array_contains(F.zip_with("values", "kinds", _is_valid_for_kind), False),
            "value",
        )
    )
    column_kinds = {
        field.column: field.kind
        for folder in folders
        for field in LAYOUTS[folder].fields
    }
    return (
        skew_safe_join(data_df, headers_df, ["file_name"])
        .withColumn("fields", split_csv_line(F.col("line_text")))
        .withColumn(
            "values", F.transform("places", lambda index: unquote(F.get(fields, index)))
        )
        .withColumn("reason", first_error)
        .withColumn("accepted_in", F.when(reason.isNull(), extract_delivery_folder()))
        .select(
            *LINE_KEY,
            reason,
            F.when(reason.isNotNull(), F.col("line_text")).alias("line_text"),
            F.xxhash64("line_no", "line_text", "width", "places").alias("line_hash"),
            *(
                _extract_typed_value(column, kind)
                for column, kind in column_kinds.items()
            ),
            "accepted_in",
        )
    )


def _extract_typed_value(column: str, kind: str) -> Column:
    """Extract and cast a field from `values`; null if the line is rejected or has no such field."""
    when_clauses = " ".join(
        f"WHEN '{folder}' THEN {index}"
        for folder, layout in LAYOUTS.items()
        for index, field in enumerate(layout.fields)
        if field.column == column
    )
    raw_value_sql = f"get(`values`, CASE accepted_in {when_clauses} END)"
    return F.expr(f"try_cast({raw_value_sql} AS {KIND_TYPES[kind]}) AS {column}")


def _parse_valid_headers(header_lines_df: DataFrame) -> DataFrame:
    """Return the column count, field indexes and field kinds of each file with a valid header.

    A header line is valid if it contains every required header exactly once.
    """
    header_names = F.col("names")
    line_without_bom = F.regexp_replace("line_text", "^\ufeff", "")
    required_headers = _lookup_by_folder(
        lambda layout: [field.header for field in layout.fields]
    )

    def occurs_once(header: Column) -> Column:
        return F.size(header_names) - F.size(F.array_remove(header_names, header)) == 1

    def get_header_index(header: Column) -> Column:
        return F.array_position(header_names, header).cast("int") - 1

    return (
        header_lines_df.withColumn(
            "names", F.transform(split_csv_line(line_without_bom), unquote)
        )
        .filter(F.forall(required_headers, occurs_once))
        .select(
            "file_name",
            F.size(header_names).alias("width"),
            F.transform(required_headers, get_header_index).alias("places"),
            _lookup_by_folder(
                lambda layout: [field.kind for field in layout.fields]
            ).alias("kinds"),
        )
    )


def _is_valid_for_kind(value: Column, kind: Column) -> Column:
    is_valid = F.when(value.isNull() | (kind == "text"), True)
    for kind_name, pattern in KIND_PATTERNS.items():
        is_valid = is_valid.when(kind == kind_name, is_full_match(value, pattern))
    return is_valid.when(kind == "date", parse_sale_date(value).isNotNull())


def _lookup_by_folder(getter: Callable[[FileLayout], object]) -> Column:
    """Look up `getter(layout)` for the row's folder, or null if the folder is unknown."""
    entries = [
        F.lit(item)
        for folder, layout in LAYOUTS.items()
        for item in (folder, getter(layout))
    ]
    return F.create_map(*entries)[extract_delivery_folder()]
