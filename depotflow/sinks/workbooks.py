"""Write order forms as protected workbooks with a validated order column and a formula header.

Each branch gets one workbook. Spark renders the rows as XML, each sheet is built in its own task,
and a final task streams the branch's staged sheets into the output file. The header is repeated on
every sheet and sums the orders across all sheets.
"""

import logging
import re
from collections.abc import Mapping
from functools import partial
from string import ascii_uppercase
from typing import Any
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from depotflow import folders
from depotflow.operators.branches import branch_labels, capacity_band
from depotflow.operators.joins import skew_safe_join
from depotflow.operators.orders import order_totals, with_empty_orders
from depotflow.rules import PRIORITIES, Rules
from depotflow.session import materialize, new_scratch_path
from depotflow.sinks.forms import OUTPUT_COLUMNS, OUTPUT_TYPES, TEXT_COLUMNS
from depotflow.sinks.labels import get_display_labels
from depotflow.sinks.tables import Store
from depotflow.sinks.xlsx import Style, get_sheet_name, build_sheet_part, zip_workbook
from depotflow.sources.chain import RetailChain
from depotflow.sources.files import get_relative_path
from depotflow.sources.layouts import FORM_SHEET_LAYOUT
from depotflow.sources.spreadsheets import (
    XLSX_SUFFIX,
    column_index,
    read_sheet_rows,
    read_workbook_files,
)

log = logging.getLogger(__name__)

LINES_PER_SHEET = 100_000
BRANCH_ROW = 2

# Captions shown outside the table. Like column headings, they can be overridden via `labels`.
CAPTIONS = {
    "target_share": "Target",
    "current_share": "Now",
    "updated_share": "After order",
    "min_value": "Minimum value",
    "max_value": "Maximum value",
    "projected_value": "Value after order",
    "min_fill": "To reach minimum",
    "max_fill": "Room to maximum",
    "refusal": "The order may not exceed the available quantity.",
}

_COLUMNS = (*OUTPUT_COLUMNS, "updated_qty")
_FIRST_COLUMN_INDEX = column_index(FORM_SHEET_LAYOUT.code)
_COLUMN_LETTERS = dict(zip(_COLUMNS, ascii_uppercase[_FIRST_COLUMN_INDEX:]))
_STAGED_SHEET_SCHEMA = "branch string, sheet_no bigint, line_count bigint, part string"
_WRITE_RESULT_SCHEMA = "branch string, file_name string, sheets bigint, line_count bigint, size_bytes bigint"
_UNSAFE_FILE_NAME_PATTERN = re.compile(r'[\x00-\x1f"%*/:<>?\\|]|^[._~]')

Header = Mapping[str, Any]


def write_workbooks(
    form_df: DataFrame,
    chain: RetailChain,
    rules: Rules,
    path: str,
    labels: Mapping[str, str] | None = None,
    lines_per_sheet: int = LINES_PER_SHEET,
) -> DataFrame:
    """Publish one workbook per branch under `path` and return their paths, line counts and sizes."""
    spark = form_df.sparkSession
    line_index = F.col("line_no") - 1
    paginated_df = form_df.withColumns(
        {
            "sheet_no": F.floor(line_index / lines_per_sheet) + 1,
            "row_no": line_index % lines_per_sheet + FORM_SHEET_LAYOUT.heading_row + 1,
        }
    )
    headers = _build_headers(paginated_df, chain, rules)
    captions = CAPTIONS | dict(labels or {})
    staging_uri = _create_folder(spark, new_scratch_path(spark, "sheets"))

    def stage_sheet(lines: pa.Table) -> pa.Table:
        return _stage_sheet(
            lines, staging_uri, headers[lines["branch"][0].as_py()], captions, rules
        )

    lines_df = paginated_df.select(
        "branch", "sheet_no", "line_no", _build_row_xml().alias("xml")
    )
    first_sheets_df = chain.branches.withColumn("sheet_no", F.lit(1))
    by_sheet = lines_df.unionByName(first_sheets_df, allowMissingColumns=True).groupBy(
        "branch", "sheet_no"
    )
    staged_df = by_sheet.applyInArrow(stage_sheet, _STAGED_SHEET_SCHEMA).repartition(
        max(1, len(headers)), "branch"
    )
    with Store.publishing(spark, path) as store:
        output_uri = _create_folder(spark, store.folder)

        def assemble_workbook(sheets: pa.Table) -> pa.Table:
            return _assemble_workbook(
                sheets, staging_uri, output_uri, headers[sheets["branch"][0].as_py()]
            )

        results_df = materialize(
            staged_df.groupBy("branch").applyInArrow(
                assemble_workbook, _WRITE_RESULT_SCHEMA
            )
        )
    log.info("workbooks are complete in %s", store.folder)
    return results_df.withColumn(
        "path", F.concat(F.lit(f"{store.folder}/"), "file_name")
    )


def read_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current form lines from the workbooks that `write_workbooks` wrote to a folder."""
    rows_df = materialize(read_sheet_rows(read_workbook_files(spark, folder)))
    sheet_key = ["path", "sheet_no"]
    sheet_metadata_df = rows_df.filter(F.col("row_no") == BRANCH_ROW).select(
        *sheet_key,
        F.get("cells", 0).alias("branch"),
        F.get("cells", 1).try_cast("bigint").alias("first_line"),
    )
    data_row_no = F.col("row_no") - FORM_SHEET_LAYOUT.heading_row
    return skew_safe_join(
        rows_df.filter(data_row_no > 0), sheet_metadata_df, sheet_key
    ).select(
        "branch",
        get_relative_path(spark, folder, F.col("path")).alias("file_name"),
        (F.col("first_line") + data_row_no - 1).alias("line_no"),
        *[
            F.get("cells", index).try_cast(data_type).alias(name)
            for index, (name, data_type) in enumerate(
                OUTPUT_TYPES.items(), _FIRST_COLUMN_INDEX
            )
        ],
    )


def _create_folder(spark: SparkSession, folder: str) -> str:
    folders.make_folder(spark, folder)
    return folders.to_pyarrow_uri(folders.qualified_uri(spark, folder))


def _build_headers(
    paginated_df: DataFrame, chain: RetailChain, rules: Rules
) -> dict[str, Header]:
    """Collect each branch's stock totals, capacity band, labels, sheet count and file stem."""
    sheet_counts_df = paginated_df.groupBy("branch").agg(
        F.max("sheet_no").alias("sheets")
    )
    headers_df = (
        order_totals(with_empty_orders(paginated_df), chain)
        .join(capacity_band(chain, rules), "branch")
        .join(branch_labels(chain), "branch")
        .join(sheet_counts_df, "branch", "left")
        .fillna({"sheets": 1})
    )
    spark = paginated_df.sparkSession
    return {
        row.branch: row.asDict() | {"stem": _build_file_stem(spark, row)}
        for row in headers_df.collect()
    }


def _build_file_stem(spark: SparkSession, header: Row) -> str:
    """Build a branch's file stem, including the branch name so equal file labels do not collide."""
    stem = folders.to_path_safe_name(spark, f"{header.file_label} - {header.branch}")
    return _UNSAFE_FILE_NAME_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", stem)


def _build_row_xml() -> Column:
    """Build an expression that renders a form line as worksheet row XML."""

    def build_text_cell(name: str) -> Column:
        text = F.regexp_replace(name, "_(?=x[0-9A-Fa-f]{4}_)", "_x005F_")
        for character in "&<>":
            text = F.replace(text, F.lit(character), F.lit(escape(character)))
        opening_tags = '<c t="inlineStr"><is><t xml:space="preserve">'
        return F.concat(F.lit(opening_tags), text, F.lit("</t></is></c>"))

    def build_number_cell(name: str) -> Column:
        return F.concat(F.lit("<c><v>"), F.col(name).cast("string"), F.lit("</v></c>"))

    value_cells = [
        F.coalesce(
            build_text_cell(name) if name in TEXT_COLUMNS else build_number_cell(name),
            F.lit("<c/>"),
        )
        for name in OUTPUT_COLUMNS[:-1]
    ]
    updated_qty_formula = (
        f"{_COLUMN_LETTERS['on_hand_qty']}%1$d+{_COLUMN_LETTERS['requested_qty']}%1$d"
    )
    cells_template = f'{"<c/>" * _FIRST_COLUMN_INDEX}%2$s<c s="{Style.INPUT}"/><c><f>{updated_qty_formula}</f></c>'
    return F.format_string(
        f'<row r="%1$d">{cells_template}</row>', "row_no", F.concat(*value_cells)
    )


def _stage_sheet(
    rows: pa.Table,
    staging_uri: str,
    header: Header,
    captions: Mapping[str, str],
    rules: Rules,
) -> pa.Table:
    """Write one sheet to a staging file. Rows without a line only ensure that the sheet exists."""
    sheet_no = rows["sheet_no"][0].as_py()
    lines = rows.drop_null().sort_by("line_no").to_pydict()
    header = {**header, "first_line": min(lines["line_no"], default=1)}
    fs, folder = FileSystem.from_uri(staging_uri)
    part_path = f"{folder}/{header['stem']} - {sheet_no}.xml"
    with folders.whole_file(fs, part_path) as stream:
        stream.write(
            build_sheet_part(_build_sheet_xml(lines["xml"], header, captions, rules))
        )
    result = {
        "branch": header["branch"],
        "sheet_no": sheet_no,
        "line_count": len(lines["xml"]),
    }
    return pa.Table.from_pylist([result | {"part": part_path}])


def _assemble_workbook(
    sheets: pa.Table, staging_uri: str, output_uri: str, header: Header
) -> pa.Table:
    staging_fs, (output_fs, folder) = FileSystem.from_uri(staging_uri)[
        0
    ], FileSystem.from_uri(output_uri)
    part_paths = sheets.sort_by("sheet_no")["part"].to_pylist()
    file_name = header["stem"] + XLSX_SUFFIX
    with folders.whole_file(output_fs, f"{folder}/{file_name}") as stream:
        zip_workbook(
            stream, [partial(staging_fs.open_input_stream, path) for path in part_paths]
        )
        metrics = {
            "line_count": sum(sheets["line_count"].to_pylist()),
            "size_bytes": stream.tell(),
        }
    result = {
        "branch": header["branch"],
        "file_name": file_name,
        "sheets": len(part_paths),
    }
    return pa.Table.from_pylist([result | metrics])


def _build_sheet_xml(
    rows: list[str], header: Header, captions: Mapping[str, str], rules: Rules
) -> str:
    """Render a sheet's header, table, protection and order validation, with the cost column hidden."""
    first_row = FORM_SHEET_LAYOUT.heading_row + 1
    last_row = FORM_SHEET_LAYOUT.heading_row + max(1, len(rows))
    ranges = {
        name: f"{letter}{first_row}:{letter}{last_row}"
        for name, letter in _COLUMN_LETTERS.items()
    }
    columns_xml = "".join(
        f'<col min="{column_no}" max="{column_no}" width="{40 if name == "product_name" else 17}" '
        f'customWidth="1" hidden="{int(name == "on_hand_cogs")}"/>'
        for column_no, name in enumerate(_COLUMNS, _FIRST_COLUMN_INDEX + 1)
    )
    header_xml = "".join(
        f'<row r="{row_no}">{"".join(cells)}</row>'
        for row_no, cells in sorted(
            _build_header_cells(header, ranges, captions, rules).items()
        )
    )
    return (
        f"<cols>{columns_xml}</cols><sheetData>{header_xml}{''.join(rows)}</sheetData>"
        '<sheetProtection sheet="1" autoFilter="0"/>'
        f'<autoFilter ref="{_COLUMN_LETTERS["code"]}{first_row - 1}:{_COLUMN_LETTERS["updated_qty"]}{last_row}"/>'
        '<dataValidations count="1"><dataValidation type="custom" showErrorMessage="1" '
        f'error={quoteattr(captions["refusal"])} sqref="{ranges["requested_qty"]}">'
        f"<formula1>{_COLUMN_LETTERS['requested_qty']}{first_row}&lt;=N({_COLUMN_LETTERS['available_qty']}{first_row})"
        "</formula1></dataValidation></dataValidations>"
    )


def _build_header_cells(
    header: Header, ranges: Mapping[str, str], captions: Mapping[str, str], rules: Rules
) -> dict[int, list[str]]:
    """Build the header cells by row number: priority mix in C4:F8 and capacity band in C11:D15.

    The hidden cells H5:H8 hold this sheet's order subtotals by priority. Summing those across
    sheets keeps the formulas short regardless of the sheet count.
    """

    def build_text_cell(value: str, style: Style = Style.HEADING) -> str:
        content = f'<t xml:space="preserve">{escape(value)}</t>'
        return f'<c s="{style}" t="inlineStr"><is>{content}</is></c>'

    def build_formula_cell(expression: str, style: Style) -> str:
        return f'<c s="{style}"><f>IFERROR({expression},"")</f></c>'

    padding = "<c/>" * _FIRST_COLUMN_INDEX
    sheet_range = f"'{get_sheet_name(1)}:{get_sheet_name(header['sheets'])}'"
    if header["sheets"] == 1:
        sheet_range = f"'{get_sheet_name(1)}'"
    mix_headings = ["priority", "target_share", "current_share", "updated_share"]
    cells = {
        1: [build_text_cell(header["title"] or header["branch"], Style.TITLE)],
        BRANCH_ROW: [
            build_text_cell(header["branch"], Style.PLAIN),
            f"<c><v>{header['first_line']}</v></c>",
        ],
        4: [padding, *map(build_text_cell, get_display_labels(mix_headings, captions))],
        FORM_SHEET_LAYOUT.heading_row: [
            padding,
            *map(build_text_cell, get_display_labels(_COLUMNS, captions)),
        ],
    }
    projected_qty = f"({header['on_hand_qty']}+SUM({sheet_range}!H5:H8))"
    for row_no, (priority, target_share) in enumerate(
        zip(PRIORITIES, rules.target_mix, strict=True), 5
    ):
        priority_qty = header[f"on_hand_{priority.lower()}"]
        updated_share = f"({priority_qty}+SUM({sheet_range}!H{row_no}))/{projected_qty}"
        shares = [
            f"{target_share}",
            f"{priority_qty}/{header['on_hand_qty']}",
            updated_share,
        ]
        sheet_subtotal = (
            f'SUMIF({ranges["priority"]},"{priority}",{ranges["requested_qty"]})'
        )
        cells[row_no] = [
            padding,
            build_text_cell(priority),
            *(build_formula_cell(share, Style.PERCENT) for share in shares),
        ]
        cells[row_no] += ["<c/>", build_formula_cell(sheet_subtotal, Style.PLAIN)]
    band_formulas = {
        "min_value": "NA()" if header["min_value"] is None else header["min_value"],
        "max_value": "NA()" if header["max_value"] is None else header["max_value"],
        "projected_value": f"{header['on_hand_cogs']}/{header['on_hand_qty']}*{projected_qty}",
        "min_fill": "D11-D13",
        "max_fill": "D12-D13",
    }
    for row_no, (name, formula) in enumerate(band_formulas.items(), 11):
        cells[row_no] = [
            padding,
            build_text_cell(captions[name]),
            build_formula_cell(formula, Style.AMOUNT),
        ]
    return cells
