"""Read cell values from XLSX workbooks, streaming each file row by row in a single task.

XLSX files are not splittable, but the format limits a sheet to about a million rows.
"""

import io
import itertools
import re
import struct
import zipfile
import zlib
from collections.abc import Iterator
from decimal import Decimal
from typing import NamedTuple
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

XLSX_SUFFIX = ".xlsx"
ROWS_PER_BATCH = 10_000
# Exceptions that `read_sheets` raises for a corrupt or invalid workbook.
CORRUPT_WORKBOOK_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    struct.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    RuntimeError,
    ValueError,
)

_ROWS_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "sheet_no": pa.int32(),
        "row_no": pa.int64(),
        "cells": pa.list_(pa.string()),
    }
)
_ESCAPED_CHARACTER_PATTERN = re.compile("_x((?![Dd][89A-Fa-f])[0-9A-Fa-f]{4})_")


class Cell(NamedTuple):
    """A cell value or cached formula result: text, a number, or `other` (such as an error)."""

    text: str | None = None
    number: float | None = None
    other: str | None = None

    def shown(self) -> str | None:
        """Return the display value, with numbers at up to 15 significant digits and no exponent."""
        if self.number is not None:
            return format(Decimal(f"{self.number:.15g}"), "f")
        return self.other or self.text


Sheet = Iterator[tuple[int, dict[int, Cell]]]


def read_workbook_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the URI (`path`) and `content` of every workbook under a folder, skipping lock files."""
    reader = spark.read.options(
        recursiveFileLookup=True, pathGlobFilter=f"[!~]*{XLSX_SUFFIX}"
    )
    files_df = reader.load(folder, "binaryFile")
    return files_df.select(F.col("_metadata.file_path").alias("path"), "content")


def read_sheet_rows(workbooks_df: DataFrame, first_only: bool = False) -> DataFrame:
    """Read non-empty sheet rows as path, sheet_no, row_no and a string array of `cells`.

    Empty cells are null, and trailing empty cells are omitted.
    """

    def parse_workbook(path: str, content: bytes) -> Iterator[dict]:
        try:
            sheets = itertools.islice(read_sheets(content), 1 if first_only else None)
            for sheet_no, sheet in enumerate(sheets, 1):
                for row_no, row in sheet:
                    cells = [
                        row.get(column, Cell()).shown()
                        for column in range(max(row) + 1)
                    ]
                    yield {
                        "path": path,
                        "sheet_no": sheet_no,
                        "row_no": row_no,
                        "cells": cells,
                    }
        except CORRUPT_WORKBOOK_ERRORS as error:
            raise ValueError(f"{path} is not a readable workbook") from error

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = (file.as_py() for batch in batches for file in batch.to_struct_array())
        return to_record_batches(
            (row for file in files for row in parse_workbook(**file)), _ROWS_SCHEMA
        )

    return workbooks_df.mapInArrow(read_partition, from_arrow_schema(_ROWS_SCHEMA))


def to_record_batches(
    rows: Iterator[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Yield Arrow record batches of at most `ROWS_PER_BATCH` rows."""
    for batch in itertools.batched(rows, ROWS_PER_BATCH):
        yield pa.RecordBatch.from_pylist(batch, schema)


def read_sheets(content: bytes) -> Iterator[Sheet]:
    """Yield each sheet in tab order as an iterator of (row number, non-empty cells by column).

    Row numbers are 1-based and column indexes are 0-based.
    """
    archive = zipfile.ZipFile(io.BytesIO(content))
    shared_strings = []
    part_paths = {}
    for rel in ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels")):
        target = rel.attrib["Target"]
        part_paths[rel.get("Id")] = part_path = (
            target[1:] if target.startswith("/") else f"xl/{target}"
        )
        if rel.get("Type", "").endswith("/sharedStrings"):
            part_paths["strings"] = part_path
    if (
        strings_path := part_paths.get("strings", "xl/sharedStrings.xml")
    ) in archive.namelist():
        shared_strings = [
            _extract_text(item) for item in _iter_elements(archive, strings_path, "si")
        ]
    for sheet in ElementTree.fromstring(archive.read("xl/workbook.xml")).iterfind(
        "{*}sheets/{*}sheet"
    ):
        (rel,) = (value for name, value in sheet.attrib.items() if name.endswith("}id"))
        yield _iter_rows(archive, part_paths[rel], shared_strings)


def column_index(address: str) -> int:
    """Return the 0-based column index of a cell address or column letters."""
    column_no = 0
    for letter in address.rstrip("0123456789"):
        column_no = column_no * 26 + ord(letter) - ord("A") + 1
    return column_no - 1


def _iter_elements(
    archive: zipfile.ZipFile, part_path: str, tag: str
) -> Iterator[ElementTree.Element]:
    for _, element in ElementTree.iterparse(archive.open(part_path)):
        if element.tag.endswith("}" + tag):
            yield element
            element.clear()


def _iter_rows(
    archive: zipfile.ZipFile, part_path: str, shared_strings: list[str]
) -> Sheet:
    row_no = 0
    for row in _iter_elements(archive, part_path, "row"):
        row_no = int(row.get("r", row_no + 1))
        if cells := dict(_iter_non_empty_cells(row, shared_strings)):
            yield row_no, cells


def _iter_non_empty_cells(
    row: ElementTree.Element, shared_strings: list[str]
) -> Iterator[tuple[int, Cell]]:
    namespace = row.tag.removesuffix("row")
    column = -1
    for cell in row:
        column = column_index(cell.get("r")) if cell.get("r") else column + 1
        cell_type = cell.get("t", "n")
        value = cell.findtext(f"{namespace}v")
        if cell_type == "inlineStr":
            yield column, Cell(
                text="".join(map(_extract_text, cell.findall(f"{namespace}is")))
            )
        elif value and cell_type in ("s", "str"):
            yield column, Cell(
                text=(
                    shared_strings[int(value)] if cell_type == "s" else _unescape(value)
                )
            )
        elif value:
            yield column, (
                Cell(number=float(value)) if cell_type == "n" else Cell(other=value)
            )


def _extract_text(item: ElementTree.Element) -> str:
    """Extract the text of a plain or rich text string, excluding phonetic runs."""
    runs = (run for run in item if not run.tag.endswith("}rPh"))
    text_nodes = (
        node for run in runs for node in run.iter() if node.tag.endswith("}t")
    )
    return _unescape("".join(node.text or "" for node in text_nodes))


def _unescape(text: str) -> str:
    return _ESCAPED_CHARACTER_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)
