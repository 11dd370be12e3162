"""Serialize and parse WARC records, one gzip member each. Used per record by the `warc` jobs."""

import base64
import hashlib
import zlib
from collections.abc import Iterator
from typing import BinaryIO

CHUNK_BYTES = 2**16
_GZIP_FRAMING = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_DIGESTS = ("md5", "sha1", "sha256", "sha512")


def format_sha1_digest(content: bytes) -> str:
    """Return the SHA-1 digest of `content` in WARC header format."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def pack_record(headers: dict[str, object], block: bytes) -> bytes:
    """Serialize a record as a gzip member, omitting null headers and adding length and digest."""
    headers = headers | {
        "WARC-Block-Digest": format_sha1_digest(block),
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    header_bytes = "\r\n".join(["WARC/1.1", *lines]).encode()
    return zlib.compress(
        header_bytes + _BLANK_LINE + block + _BLANK_LINE, wbits=_GZIP_FRAMING
    )


def read_records(archive: BinaryIO, max_bytes: int) -> Iterator[dict]:
    """Yield each gzip member's `offset` and `status`, plus `headers` and `payload` where valid.

    A byte range that fails to decompress is reported once, and reading resumes at the next member.
    """
    buffer, in_corrupt_range = b"", False
    while buffer or (buffer := archive.read(CHUNK_BYTES)):
        offset = archive.tell() - len(buffer)
        try:
            content, buffer = _inflate_member(archive, buffer, max_bytes)
        except (zlib.error, EOFError) as error:
            if not in_corrupt_range:
                status = "truncated" if isinstance(error, EOFError) else "bad_gzip"
                yield {"offset": offset, "status": status}
            buffer, in_corrupt_range = _skip_to_member(archive, offset + 1), True
            continue
        in_corrupt_range = False
        yield {"offset": offset} | (
            {"status": "too_large"} if content is None else _parse_record(content)
        )


def _inflate_member(
    archive: BinaryIO, buffer: bytes, limit: int
) -> tuple[bytes | None, bytes]:
    """Decompress the member starting in `buffer` to (content or None if over `limit`, leftover)."""
    decompressor = zlib.decompressobj(_GZIP_FRAMING)
    chunks, size = [], 0
    while not decompressor.eof:
        buffer = buffer or archive.read(CHUNK_BYTES)
        chunk = decompressor.decompress(buffer, CHUNK_BYTES)
        if not (chunk or buffer):
            raise EOFError
        buffer = decompressor.unconsumed_tail
        size += len(chunk)
        if size <= limit:
            chunks.append(chunk)
    return b"".join(chunks) if size <= limit else None, decompressor.unused_data


def _skip_to_member(archive: BinaryIO, position: int) -> bytes:
    """Scan from `position` for the gzip magic number and return the buffer from that point on."""
    archive.seek(position)
    buffer = b""
    while chunk := archive.read(CHUNK_BYTES):
        buffer = buffer[1 - len(_GZIP_MAGIC) :] + chunk
        if (start := buffer.find(_GZIP_MAGIC)) >= 0:
            return buffer[start:]
    return b""


def _parse_record(content: bytes) -> dict:
    header_bytes, _, rest = content.partition(_BLANK_LINE)
    unfolded = (
        header_bytes.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    version, *lines = unfolded.split("\r\n")
    fields = (line.partition(":") for line in lines)
    headers = {name.lower(): value.strip(" \t") for name, _, value in fields}
    length = headers.get("content-length", "")
    if not (version.startswith("WARC/") and length.isdecimal() and len(length) < 20):
        return {"status": "bad_header"}
    block = rest[: int(length)]
    trailer = rest[int(length) :]
    if trailer != _BLANK_LINE:
        return {"status": "bad_length", "headers": headers}

    is_http = headers.get("content-type", "").startswith("application/http")
    payload = block.partition(_BLANK_LINE)[2] if is_http else block
    # A revisit's payload digest refers to another record's payload, so it can't be verified here.
    payload_digest = (
        None
        if headers.get("warc-type") == "revisit"
        else headers.get("warc-payload-digest")
    )
    if not (
        _digest_matches(headers.get("warc-block-digest"), block)
        and _digest_matches(payload_digest, payload)
    ):
        return {"status": "bad_digest", "headers": headers}
    return {"status": "ok", "headers": headers, "payload": payload}


def _digest_matches(expected_digest: str | None, content: bytes) -> bool:
    """Check a base32 or hex digest against `content`. Digests are optional, so None passes."""
    if expected_digest is None:
        return True
    label, _, value = expected_digest.partition(":")
    algorithm = label.lower().replace("-", "")
    if algorithm not in _DIGESTS:
        return False
    digest = hashlib.new(algorithm, content).digest()
    encoded_digests = (
        base64.b32encode(digest).decode().rstrip("="),
        digest.hex().upper(),
    )
    return value.upper().rstrip("=") in encoded_digests
