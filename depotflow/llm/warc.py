"""Read and write WARC web archives, deduplicating payloads on write.

Tasks open files through `pyarrow.fs`, so the folder must be on a filesystem it can access.
"""

import itertools
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from depotflow import folders
from depotflow.folders import to_pyarrow_uri
from depotflow.llm.frames import SLICE_BYTES, broadcast_if_fits, estimate_row_bytes
from depotflow.llm.warc_records import format_sha1_digest, pack_record, read_records
from depotflow.operators.joins import skew_safe_join
from depotflow.session import materialize

_FILE_LIST = "_files"
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")
_RECORDS = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "status": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    file_bytes: int = 2**28,
    captured_at: datetime | None = None,
) -> None:
    """Write one WARC record per row of `pages` (page_id, url, html) to a new folder.

    Payloads of at least `min_revisit_bytes` are deduplicated: the largest page_id is written as the
    response and the rest as revisit records. Files roll over once they reach `file_bytes`. Each
    task attempt writes its own files, and the manifest that Spark commits last lists only those
    from successful attempts, so losing an executor neither duplicates nor drops records.

    A null html becomes an empty payload and a null url becomes `about:blank`; control characters
    and spaces in a url are percent-encoded. A null page_id ranks lowest. Rows tied for the largest
    page_id are all responses. Other columns are ignored, and empty input produces no archives.
    """
    spark = pages.sparkSession
    payload = F.coalesce("html", F.lit("")).cast("binary")
    content_hash = F.when(
        F.length(payload) >= min_revisit_bytes, F.unhex(F.sha2(payload, 256))
    )
    hashed_pages = pages.select(
        "page_id", "url", payload.alias("payload"), content_hash.alias("content")
    )
    originals = (
        hashed_pages.groupBy("content")
        .agg(F.max("page_id").alias("original_id"), F.count("*").alias("copies"))
        .where(F.when(F.col("copies") > 1, F.col("content")).isNotNull())
    )
    records = skew_safe_join(
        hashed_pages,
        broadcast_if_fits(originals, estimate_row_bytes("content")),
        ["content"],
    )

    folders.make_folder(spark, folder)
    folder_uri = to_pyarrow_uri(folders.qualified_uri(spark, folder))
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = FileSystem.from_uri(folder_uri)
        page_rows = (
            page.as_py() for batch in batches for page in batch.to_struct_array()
        )
        members = (_build_page_record(date, **page) for page in page_rows)
        for first_member in members:
            file_name = f"{uuid.uuid4().hex}.warc.gz"
            with filesystem.open_output_stream(
                f"{path}/{file_name}", None, SLICE_BYTES
            ) as archive:
                for member in itertools.chain([first_member], members):
                    archive.write(member)
                    if archive.tell() >= file_bytes:
                        break
            yield pa.record_batch({"name": [file_name]})

    manifest = records.drop("content", "copies").mapInArrow(
        write_partition, "name string"
    )
    manifest.write.parquet(f"{folder}/{_FILE_LIST}")


def read_archives(
    spark: SparkSession, folder: str, max_record_bytes: int = 2**30
) -> DataFrame:
    """Read a folder's `.warc.gz` files as one (path, offset, status, headers, payload) per record.

    Each file is streamed by a single task, one gzip member at a time, so memory usage scales with
    the largest record. Header names are lowercased. The payload of an HTTP message is its body.

    `status` is `ok` if the framing and declared digests are valid. Otherwise the payload is null
    and the status is `bad_gzip`, `truncated`, `bad_header`, `bad_length`, `bad_digest` or
    `too_large`. Reading continues after an invalid record.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch["path"].to_pylist():
                yield from _read_archive_file(uri, max_record_bytes)

    paths = _list_archive_paths(spark, folder)
    partitioned_paths = paths.repartitionByRange(max(1, paths.count()), "path")
    return partitioned_paths.mapInArrow(read_partition, from_arrow_schema(_RECORDS))


def index_pages(records: DataFrame) -> DataFrame:
    """Return payload metadata for each record, resolving revisits to their original response.

    The columns are page_id, payload_bytes, payload_digest (SHA-1), record_type, refers_to (the
    response's page_id), url and status. A revisit whose response is missing, corrupt or has a
    different digest gets status `unresolved` and null payload metadata.
    """
    headers = F.col("headers")
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    index = materialize(
        records.withColumn("record_type", headers["warc-type"]).select(
            headers["page-id"].try_cast("long").alias("page_id"),
            F.length("payload").cast("long").alias("payload_bytes"),
            F.sha1("payload").alias("payload_digest"),
            "record_type",
            headers["warc-target-uri"].alias("url"),
            "status",
            F.when(is_revisit, headers["warc-refers-to"])
            .otherwise(headers["warc-record-id"])
            .alias("holder"),
            headers["warc-payload-digest"].alias("stated_digest"),
        )
    )
    join_keys = ["holder", "stated_digest"]
    payload_info = F.struct("page_id", "payload_bytes", "payload_digest")
    responses = (
        index.where("record_type = 'response' AND status = 'ok' AND holder IS NOT NULL")
        .groupBy(*join_keys)
        .agg(F.max(payload_info).alias("response"))
    )
    resolved_info = F.when(is_revisit, F.col("response")).otherwise(payload_info)
    is_unresolved = is_revisit & (F.col("status") == "ok") & F.col("response").isNull()
    # Force a sort-merge join: Spark estimates size from the file list and would always broadcast.
    return skew_safe_join(index, responses.hint("merge"), join_keys).select(
        "page_id",
        resolved_info["payload_bytes"].alias("payload_bytes"),
        resolved_info["payload_digest"].alias("payload_digest"),
        "record_type",
        F.when(is_revisit, resolved_info["page_id"]).alias("refers_to"),
        "url",
        F.when(is_unresolved, "unresolved").otherwise(F.col("status")).alias("status"),
    )


def _build_page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original_id: int | None,
) -> bytes:
    digest = format_sha1_digest(payload)
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _UNSAFE_IN_HEADER.sub(
            lambda match: quote(match[0]), url or ""
        )
        or "about:blank",
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page_id,
    }
    http_headers = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    if original_id in (None, page_id):
        return pack_record(headers, http_headers + payload)
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Refers-To": _record_id(original_id, digest),
    }
    return pack_record(headers | revisit_headers, http_headers)


def _record_id(page_id: int | None, digest: str) -> str:
    """Return a deterministic ID, so a revisit can reference its response without a lookup."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}').urn}>"


def _list_archive_paths(spark: SparkSession, folder: str) -> DataFrame:
    """List the file URIs in the manifest, or all archives if the folder has no manifest."""
    if folders.exists(spark, f"{folder}/{_FILE_LIST}"):
        prefix = F.lit(folders.qualified_uri(spark, folder) + "/")
        manifest = spark.read.parquet(f"{folder}/{_FILE_LIST}/*.parquet")
        return manifest.select(F.concat(prefix, "name").alias("path"))
    files = spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    return files.select(F.col("_metadata.file_path").alias("path"))


def _read_archive_file(uri: str, max_record_bytes: int) -> Iterator[pa.RecordBatch]:
    filesystem, path = FileSystem.from_uri(to_pyarrow_uri(uri))
    rows, buffered_bytes = [], 0
    with filesystem.open_input_file(path) as archive:
        for record in read_records(archive, max_record_bytes):
            rows.append(record | {"path": uri})
            buffered_bytes += len(record.get("payload", b"")) + 1024
            if buffered_bytes >= SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORDS)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORDS)
