"""Read the order form workbooks returned by managers.

A file's received time is its modification time, unless its path follows the layout written by
`unpack_returned_workbooks`: `received_at=<microseconds>/file_name=<name>.xlsx`.
"""

import re
from collections.abc import Iterator, Mapping
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from depotflow import folders
from depotflow.sources.files import get_relative_path, percent_decode
from depotflow.sources.layouts import FORM_SHEET_LAYOUT, KIND_PATTERNS
from depotflow.sources.spreadsheets import (
    CORRUPT_WORKBOOK_ERRORS,
    XLSX_SUFFIX,
    Cell,
    column_index,
    to_record_batches,
    read_sheets,
    read_workbook_files,
)

# The same file name with a different timestamp counts as a separate file.
FILE_KEY = ("file_name", "entered_at")

_ARCHIVE_PATH_PATTERN = rf"^received_at=(-?[0-9]+)/file_name=([^/]*)\{XLSX_SUFFIX}$"
_CELLS_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "entered_at": pa.timestamp("us"),
        "sheet_no": pa.int32(),
        "row_no": pa.int64(),
        "title": pa.string(),
        "code": pa.string(),
        "typed": pa.string(),
        "requested_qty": pa.float64(),
    }
)


def list_returned_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """List the `path`, file_name and entered_at (local time) of each workbook under a folder.

    Uses the file listing because Spark's file scans skip empty files.
    """

    @F.arrow_udf("long")
    def get_mtime_micros(uris: pa.Array) -> pa.Array:
        locations = (FileSystem.from_uri(uri) for uri in uris.to_pylist())
        return pa.array(
            [fs.get_file_info(path).mtime_ns // 1000 for fs, path in locations]
        )

    uris = [
        folders.to_pyarrow_uri(uri)
        for uri in read_workbook_files(spark, folder).inputFiles()
    ]
    files_df = spark.createDataFrame(pa.table({"path": pa.array(uris, pa.string())}))
    relative_path = get_relative_path(spark, folder, F.col("path"))
    micros, encoded_file_name = (
        F.regexp_extract(relative_path, _ARCHIVE_PATH_PATTERN, group)
        for group in (1, 2)
    )
    received_at = F.timestamp_add("MICROSECOND", micros.cast("long"), _epoch())
    modified_at = F.timestamp_micros(get_mtime_micros("path")).cast("timestamp_ntz")
    is_archived = relative_path.rlike(_ARCHIVE_PATH_PATTERN)
    return files_df.select(
        "path",
        F.when(is_archived, percent_decode(encoded_file_name))
        .otherwise(relative_path)
        .alias("file_name"),
        F.when(is_archived, received_at).otherwise(modified_at).alias("entered_at"),
    )


def read_returned_workbooks(
    files_df: DataFrame, labels: Mapping[str, str] | None
) -> DataFrame:
    """Read the form lines with a code or an order from the files in `list_returned_workbooks`.

    A form sheet is identified by its code and requested_qty headings, as mapped by `labels`. Each
    line has its file's title, the code if it is text, the raw order value in `typed`, and
    requested_qty if that value is numeric. A file that is corrupt or has no form sheet ends with a
    sentinel row whose sheet_no is 0.
    """
    headings = [(labels or {}).get(name, name) for name in ("code", "requested_qty")]

    def read_file(path: str, **metadata: object) -> Iterator[dict]:
        fs, path = FileSystem.from_uri(path)
        with fs.open_input_file(path) as stream:
            content = stream.read()
        try:
            yield from (
                metadata | line for line in _parse_form_lines(content, *headings)
            )
        except CORRUPT_WORKBOOK_ERRORS:
            yield metadata | {"sheet_no": 0, "row_no": 0}

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = (file for batch in batches for file in batch.to_pylist())
        return to_record_batches(
            (line for file in files for line in read_file(**file)), _CELLS_SCHEMA
        )

    return files_df.mapInArrow(
        read_partition, from_arrow_schema(_CELLS_SCHEMA, prefer_timestamp_ntz=True)
    )


def unpack_returned_workbooks(archive_df: DataFrame, folder: str) -> None:
    """Write a table of (file_name, received_at, content) back out as files under a new `folder`."""
    folders.make_folder(archive_df.sparkSession, folder)
    uri = folders.to_pyarrow_uri(folders.qualified_uri(archive_df.sparkSession, folder))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for batch in batches:
            for micros, file_name, content in zip(*batch.columns):
                partition_dir = f"{root}/received_at={micros}"
                fs.create_dir(partition_dir)
                target_path = f"{partition_dir}/file_name={quote(file_name.as_py(), safe='')}{XLSX_SUFFIX}"
                with folders.whole_file(fs, target_path) as stream:
                    stream.write(content.as_py() or b"")
            yield batch.select(["file_name"])

    micros = F.timestamp_diff("MICROSECOND", _epoch(), "received_at").alias("micros")
    archive_df.select(micros, "file_name", "content").mapInArrow(
        write_partition, "file_name string"
    ).count()


def _epoch() -> Column:
    return F.lit("1970-01-01").cast("timestamp_ntz")


def _parse_form_lines(
    content: bytes, code_heading: str, order_heading: str
) -> Iterator[dict]:
    code_index, order_index = map(
        column_index, (FORM_SHEET_LAYOUT.code, FORM_SHEET_LAYOUT.order)
    )
    form_titles = []
    for sheet_no, sheet in enumerate(read_sheets(content), 1):
        title, is_form = None, False
        for row_no, row in sheet:
            code = row.get(code_index, Cell()).text or None
            order_cell = row.get(order_index, Cell())
            if row_no == 1:
                title = row.get(0, Cell()).text
            elif row_no == FORM_SHEET_LAYOUT.heading_row:
                is_form = (code, order_cell.text) == (code_heading, order_heading)
                form_titles += [title] * is_form
            elif is_form and (code or order_cell.shown()):
                record = {
                    "sheet_no": sheet_no,
                    "row_no": row_no,
                    "title": form_titles[0],
                    "code": code,
                }
                yield record | {
                    "typed": order_cell.shown() or None,
                    "requested_qty": _parse_quantity(order_cell),
                }
    if not form_titles:
        raise LookupError("the workbook has no form sheet")


def _parse_quantity(cell: Cell) -> float | None:
    if cell.text and re.fullmatch(KIND_PATTERNS["number"], cell.text):
        return float(cell.text)
    return cell.number
