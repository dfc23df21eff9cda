"""Serialize and parse individual WARC 1.1 (ISO 28500) records."""

from __future__ import annotations

import hashlib
import string
import uuid
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO
from urllib.parse import quote

VERSION = b"WARC/1.1"
LINE_END = b"\r\n"
RECORD_END = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
NO_URL = "about:blank"
GZIP_LEVEL, GZIP_FRAME = 3, 31

# Extension fields, which the format allows and other readers skip.
PAGE_ID = "Page-ID"
REFERS_TO_PAGE = "Refers-To-Page-ID"
PAYLOAD_LENGTH = "Payload-Length"


class CorruptArchiveError(ValueError):
    """Raised when an archive's contents do not match its headers or manifest."""


@dataclass(frozen=True)
class Capture:
    """A page to archive. ``copy`` is its index among pages with the same id and payload."""

    page_id: int | None
    url: str | None
    payload: bytes
    digest: str
    copy: int
    refers_to: int | None


def build_warcinfo_record(file_name: str, date: str) -> bytes:
    """Build the compressed warcinfo record that starts a file."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(date, file_name),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _compress_record(
        headers, b"software: candlemill\r\nformat: WARC File Format 1.1\r\n"
    )


def build_capture_record(page: Capture, date: str) -> bytes:
    """Build a page's compressed response record, or a revisit record with only the HTTP header."""
    http_header = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(page.payload)}\r\n\r\n"
    ).encode()
    headers = {
        "WARC-Type": "response" if page.refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(date, page.page_id, page.digest, page.copy),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page.url or NO_URL, safe=string.punctuation),
        "WARC-Payload-Digest": f"sha256:{page.digest}",
        PAGE_ID: page.page_id,
        PAYLOAD_LENGTH: len(page.payload),
        "Content-Type": "application/http;msgtype=response",
    }
    if page.refers_to is None:
        return _compress_record(headers, http_header + page.payload)
    revisit_headers = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(date, page.refers_to, page.digest, 0),
        REFERS_TO_PAGE: page.refers_to,
    }
    return _compress_record(headers | revisit_headers, http_header)


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers and block from a decompressed stream, verifying its digest."""
    while version := stream.readline():
        if version != VERSION + LINE_END:
            raise CorruptArchiveError(f"a record starts with {version[:40]!r}")
        headers = {}
        while (line := stream.readline()) not in (LINE_END, b""):
            name, _, value = line.decode().partition(":")
            headers[name] = value.strip()
        block = stream.read(int(headers.get("Content-Length", 0)))
        is_terminated = stream.read(len(RECORD_END)) == RECORD_END
        if not is_terminated or headers.get("WARC-Block-Digest") != _labelled_digest(
            block
        ):
            raise CorruptArchiveError(
                f"record {headers.get('WARC-Record-ID')} is damaged"
            )
        yield headers, block


def read_captures(stream: BinaryIO) -> Iterator[dict]:
    """Yield the response and revisit records of a decompressed stream as rows."""
    for headers, block in read_records(stream):
        record_type = headers["WARC-Type"]
        if record_type not in ("response", "revisit"):
            continue
        payload = block.partition(RECORD_END)[2] if record_type == "response" else None
        if payload is not None and headers["WARC-Payload-Digest"] != _labelled_digest(
            payload
        ):
            raise CorruptArchiveError(
                f"record {headers['WARC-Record-ID']} has another payload"
            )
        yield {
            "page_id": int(headers[PAGE_ID]) if PAGE_ID in headers else None,
            "url": headers["WARC-Target-URI"],
            "record_id": headers["WARC-Record-ID"],
            "record_type": record_type,
            "refers_to": int(headers[REFERS_TO_PAGE]) if payload is None else None,
            "payload_bytes": (
                int(headers[PAYLOAD_LENGTH]) if payload is None else len(payload)
            ),
            "payload_digest": headers["WARC-Payload-Digest"].removeprefix("sha256:"),
            "payload": payload,
        }


def _record_id(*key_parts: object) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, '/'.join(map(str, key_parts)))}>"


def _labelled_digest(data: bytes) -> str:
    return f"sha256:{hashlib.sha256(data).hexdigest()}"


def _compress_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as its own gzip member, without a timestamp. Null headers are omitted."""
    headers = {
        **headers,
        "WARC-Block-Digest": _labelled_digest(block),
        "Content-Length": len(block),
    }
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    record = b"".join([VERSION, LINE_END, lines.encode(), LINE_END, block, RECORD_END])
    return zlib.compress(record, GZIP_LEVEL, GZIP_FRAME)
