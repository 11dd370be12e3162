"""Read delivered files as numbered lines: file_name, line_no and line_text.

file_name is relative to the delivery folder, such as `sales/000001.csv`. Large files are read in
parallel splits. A file may also be stored in chunks, as written by `unpack_archive`:
`file_name=<name>/lines_before=<count>/...`.
"""

from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from depotflow import folders
from depotflow.functions.numbers import zero_if_null
from depotflow.functions.text import format_csv_line
from depotflow.operators.joins import skew_safe_join
from depotflow.operators.sequences import number_rows_in_read_order
from depotflow.session import materialize
from depotflow.sources.spreadsheets import (
    XLSX_SUFFIX,
    read_sheet_rows,
    read_workbook_files,
)

LINES_PER_CHUNK = 100_000


def read_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines of all files under a folder, converting each workbook's first sheet to CSV."""
    text_df = spark.read.text(folder, lineSep="\n", recursiveFileLookup=True)
    lines_df = add_line_numbers(add_file_metadata(text_df, folder))
    workbooks_df = read_workbook_files(spark, folder)
    if not workbooks_df.inputFiles():
        return lines_df
    rows_df = materialize(read_sheet_rows(workbooks_df, first_only=True))
    widths_df = rows_df.groupBy("path").agg(F.max(F.size("cells")).alias("width"))
    padding = F.array_repeat(F.lit(""), F.col("width") - F.size("cells"))
    sheet_lines_df = skew_safe_join(rows_df, widths_df, ["path"]).select(
        get_relative_path(spark, folder, F.col("path")).alias("file_name"),
        F.col("row_no").alias("line_no"),
        format_csv_line(F.concat("cells", padding)).alias("line_text"),
    )
    return lines_df.unionByName(sheet_lines_df)


def add_file_metadata(text_df: DataFrame, folder: str) -> DataFrame:
    """Add file and split metadata to each line of a batch or streaming text source on `folder`."""
    path = F.col("_metadata.file_path")
    relative_path = get_relative_path(text_df.sparkSession, folder, path)
    encoded_file_name = F.nullif(
        F.regexp_extract(relative_path, "(?:^|/)file_name=([^/]+)/", 1), F.lit("")
    )
    lines_before = F.regexp_extract(
        relative_path, "/lines_before=([0-9]+)/", 1
    ).try_cast("bigint")
    return text_df.filter(~path.endswith(XLSX_SUFFIX)).select(
        F.coalesce(percent_decode(encoded_file_name), relative_path).alias("file_name"),
        zero_if_null(lines_before).alias("lines_before"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.regexp_replace("value", r"\r\z", "").alias("line_text"),
    )


def add_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Number the rows from `add_file_metadata` within each file, without shuffling them."""
    chunk_key = ["file_name", "lines_before"]
    numbered_df = number_rows_in_read_order(
        lines_df, "place", chunk_key, [F.col("split_start")]
    )
    line_no = F.col("lines_before") + F.col("place")
    return numbered_df.select("file_name", line_no.alias("line_no"), "line_text")


def get_relative_path(spark: SparkSession, folder: str, uri: Column) -> Column:
    """Convert a URI from Spark's file metadata to a decoded path relative to `folder`."""
    depth = urlsplit(folders.qualified_uri(spark, folder)).path.rstrip("/").count("/")
    pattern = f"^[^:]+:(?://[^/]*)?(?:/[^/]+){{{depth}}}/(.*)"
    return percent_decode(F.regexp_extract(uri, pattern, 1))


def unpack_archive(
    lines_df: DataFrame, folder: str, lines_per_piece: int = LINES_PER_CHUNK
) -> None:
    """Write a table of archived lines back out as text files under a new `folder`.

    Each file is written in chunks so that a large file is spread across tasks. Missing line numbers
    become empty lines. Extra columns in `lines_df` become partition directories above the files.
    """
    partition_cols = [
        name
        for name in lines_df.columns
        if name not in ("file_name", "line_no", "line_text")
    ]
    partition_cols += ["file_name", "lines_before"]
    line_no = F.col("line_no")
    chunk_window = Window.partitionBy(*partition_cols).orderBy(line_no)
    gap_size = (
        line_no - 1 - F.coalesce(F.lag(line_no).over(chunk_window), "lines_before")
    )
    (
        lines_df.withColumn(
            "lines_before", line_no - 1 - (line_no - 1) % lines_per_piece
        )
        .withColumn(
            "line_text",
            F.concat(F.repeat(F.lit("\n"), gap_size.cast("int")), "line_text"),
        )
        .sortWithinPartitions(*partition_cols, line_no)
        .select(*partition_cols, "line_text")
        .write.partitionBy(*partition_cols)
        .text(folder, lineSep="\r\n")
    )


def percent_decode(text: Column) -> Column:
    """Decode percent-encoded text, preserving plus signs."""
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
