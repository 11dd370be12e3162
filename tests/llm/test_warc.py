"""Test WARC archives with round trips, an independent reader and corrupted records."""

import gzip
import hashlib
import io
import random
import shutil
from types import SimpleNamespace

import pytest
from pyarrow.fs import LocalFileSystem

from depotflow.llm import warc, warc_records
from depotflow.llm.warc import index_pages, read_archives, write_archives
from depotflow.llm.warc_records import pack_record, read_records
from tests.compare import sort_rows, collect_rows
from tests.llm.corpus import create_df, prose, add_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"
SUMMARY_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)


def figures(page_id, html, refers_to=None):
    payload = (html or "").encode()
    record_type = "response" if refers_to is None else "revisit"
    return (
        page_id,
        len(payload),
        hashlib.sha1(payload).hexdigest(),
        record_type,
        refers_to,
    )


def read_statuses(content, max_bytes=2**20):
    return [record["status"] for record in read_records(io.BytesIO(content), max_bytes)]


def resource(block):
    return pack_record({"WARC-Type": "resource"}, block)


def corrupt_record(member, old, new):
    """Return a valid gzip member containing a deliberately corrupted record."""
    return gzip.compress(gzip.decompress(member).replace(old, new))


def test_round_trip_with_revisits_and_edge_case_rows(cluster_like, tmp_path):
    at_threshold = "é" * 500
    below_threshold = "x" * 999
    long_html = prose(random.Random(0), 200_000)
    warc_like_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00"
    pages = [
        (1, "http://a/", at_threshold),
        (9, None, at_threshold),
        (9, None, at_threshold),
    ]
    pages += [
        (None, "", at_threshold),
        (2, "http://a/\r\nPage-ID: 7", below_threshold),
        (3, "ü", below_threshold),
    ]
    pages += [
        (4, "u", None),
        (5, "u", ""),
        (6, "u", warc_like_html),
        (-7, "u", long_html),
    ]
    archive_dir = str(tmp_path / "with space")
    write_archives(
        add_conflicting_columns(
            create_df(cluster_like, pages, PAGES_SCHEMA), "payload", "content"
        ),
        archive_dir,
    )
    records = read_archives(cluster_like, archive_dir)
    index = index_pages(records)

    revisits = {1: 9, None: 9}
    assert collect_rows(index, *SUMMARY_COLUMNS) == sort_rows(
        figures(n, h, revisits.get(n)) for n, _, h in pages
    )
    assert collect_rows(records, "payload") == sort_rows(
        (b"" if n in revisits else (html or "").encode(),) for n, _, html in pages
    )
    assert {(2, "http://a/%0D%0APage-ID:%207"), (9, "about:blank")} < {
        *collect_rows(index, "page_id", "url")
    }


def test_rolls_over_files_and_ignores_output_of_failed_attempts(spark, tmp_path):
    pages = [(n, "u", prose(random.Random(n), 50)) for n in range(12)]
    write_archives(
        create_df(spark, pages, PAGES_SCHEMA).coalesce(1),
        str(tmp_path),
        file_bytes=2000,
    )
    files = list(tmp_path.glob("*.warc.gz"))
    assert 2 < len(files) < 12
    assert (
        sum(gzip.decompress(file.read_bytes()).count(b"WARC/1.1\r\n") for file in files)
        == 12
    )
    shutil.copy(files[0], tmp_path / "left-by-a-lost-executor.warc.gz")
    assert read_archives(spark, str(tmp_path)).count() == 12


def test_revisit_without_matching_response_is_unresolved(spark, tmp_path):
    headers = {"WARC-Type": "revisit", "WARC-Refers-To": "<urn:gone>", "Page-ID": 1}
    (tmp_path / "from elsewhere.warc.gz").write_bytes(
        pack_record(headers, b"") + b"noise"
    )
    index = index_pages(read_archives(spark, str(tmp_path)))
    assert collect_rows(index, "page_id", "payload_bytes", "status") == [
        (None, None, "bad_gzip"),
        (1, None, "unresolved"),
    ]


def test_reader_maps_s3a_scheme_to_s3(monkeypatch, tmp_path):
    # Mock the S3 bucket with a local file.
    (tmp_path / "a.warc.gz").write_bytes(resource(b"body"))
    locations_by_uri = {
        "s3://bucket/a.warc.gz": (LocalFileSystem(), str(tmp_path / "a.warc.gz"))
    }
    monkeypatch.setattr(
        warc, "FileSystem", SimpleNamespace(from_uri=locations_by_uri.__getitem__)
    )
    (batch,) = warc._read_archive_file("s3a://bucket/a.warc.gz", 1000)
    assert batch.select(["path", "payload"]).to_pylist() == [
        {"path": "s3a://bucket/a.warc.gz", "payload": b"body"}
    ]


@pytest.mark.parametrize("chunk_bytes", [1, 7, 2**16])
def test_corrupt_record_does_not_affect_adjacent_records(monkeypatch, chunk_bytes):
    monkeypatch.setattr(warc_records, "CHUNK_BYTES", chunk_bytes)
    valid_member = resource(b"payload" * 40)
    # Deliberately invalid gzip members, keyed by expected status.
    invalid_members = {
        "bad_digest": corrupt_record(valid_member, b"payload", b"pailoat"),
        "bad_length": corrupt_record(valid_member, b"Length: 280", b"Length: 279"),
        "bad_header": corrupt_record(valid_member, b"WARC/1.1", b"HTTP/1.1"),
        "bad_gzip": valid_member[:-8] + bytes(8),
        "too_large": resource(bytes(5000)),
    }
    for status, member in invalid_members.items():
        assert read_statuses(valid_member + member + valid_member, max_bytes=1000) == [
            "ok",
            status,
            "ok",
        ]
    assert read_statuses(valid_member + valid_member[:-20]) == ["ok", "truncated"]
    assert read_statuses(valid_member[:60] + valid_member)[1:] == ["ok"]
    assert read_statuses(b"") == []


def test_reports_offsets_and_validates_alternative_digest_formats():
    digest = "SHA-256:" + hashlib.sha256(b"body").hexdigest()
    first_member = pack_record(
        {"Content-Type": "application/http", "warc-payload-digest": digest},
        b"head\r\n\r\nbody",
    )
    records = list(read_records(io.BytesIO(first_member + resource(b"")), 1000))
    assert [(r["offset"], r["payload"]) for r in records] == [
        (0, b"body"),
        (len(first_member), b""),
    ]
    assert read_statuses(pack_record({"WARC-Payload-Digest": digest}, b"other")) == [
        "bad_digest"
    ]
