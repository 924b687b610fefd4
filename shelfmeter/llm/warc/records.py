"""Serialize and parse individual WARC records (ISO 28500). Page IDs are stored in two extension fields."""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Mapping
from typing import NamedTuple

RESPONSE, REVISIT = "response", "revisit"

RECORD_COLUMNS = """
    page_id bigint, url string, record_type string, payload_bytes bigint, payload_digest string,
    refers_to bigint, refers_to_url string, payload binary
"""

# The standard WARC profile for a revisit whose payload is identical to the original's.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_NO_URL = "urn:x-unknown"
_BLANK_LINE = b"\r\n\r\n"
_UNSAFE = re.compile(r"[\x00-\x20\x7f]")


class Page(NamedTuple):
    page_id: int | None
    url: str | None

    def target(self) -> str:
        """Return the URL with spaces and control characters percent-encoded to prevent header injection."""
        return (
            _NO_URL
            if self.url is None
            else _UNSAFE.sub(lambda match: f"%{ord(match[0]):02X}", self.url)
        )

    def record_id(self, digest: str, date: str) -> str:
        return _record_id(f"{self.page_id} {self.target()} {digest} {date}")


def build_warcinfo_record(first_page: Page, date: str) -> bytes:
    """Build a file's leading warcinfo record, deriving its ID from `first_page`."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": first_page.record_id("warcinfo", date),
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        headers, b"software: shelfmeter\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(
    page: Page,
    sha1: bytes,
    payload_size: int,
    payload: bytes,
    original: Page | None,
    date: str,
) -> bytes:
    """Build a response record with the payload or, if `original` is given, a revisit with only the HTTP headers."""
    digest = "sha1:" + base64.b32encode(sha1).decode()
    headers = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": page.record_id(digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": page.target(),
        "WARC-Payload-Digest": digest,
        "Page-ID": page.page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": original.record_id(digest, date),
            "WARC-Refers-To-Target-URI": original.target(),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original.page_id,
        }
    http_headers = _serialize_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": payload_size},
    )
    return _serialize_record(
        headers, http_headers if original else http_headers + payload
    )


def parse_record(record: bytes) -> tuple:
    """Parse a record into `RECORD_COLUMNS` values. Raise an error if it is truncated or fails its digest check."""
    headers, body = _split_headers(record)
    length = int(headers["content-length"])
    if body[length:] != _BLANK_LINE:
        raise ValueError(
            f"the record {headers['warc-record-id']} does not have its stated length"
        )
    http_headers, payload = _split_headers(body[:length])
    page = _parse_page(headers.get("page-id"), headers["warc-target-uri"])
    digest = headers["warc-payload-digest"].removeprefix("sha1:")
    if headers["warc-type"] == REVISIT:
        original = _parse_page(
            headers.get("refers-to-page-id"), headers["warc-refers-to-target-uri"]
        )
        return (
            *page,
            REVISIT,
            int(http_headers["content-length"]),
            digest,
            *original,
            None,
        )
    if base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(
            f"the payload of {headers['warc-record-id']} does not match its digest"
        )
    return *page, RESPONSE, len(payload), digest, None, None, payload


def _parse_page(page_id: str | None, target_uri: str) -> Page:
    return Page(
        None if page_id is None else int(page_id),
        None if target_uri == _NO_URL else target_uri,
    )


def _record_id(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _serialize_record(headers: Mapping[str, object], block: bytes) -> bytes:
    return (
        _serialize_headers("WARC/1.1", {**headers, "Content-Length": len(block)})
        + block
        + _BLANK_LINE
    )


def _serialize_headers(start_line: str, headers: Mapping[str, object]) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE


def _split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    raw_headers, _, body = message.partition(_BLANK_LINE)
    pairs = (line.partition(":") for line in raw_headers.decode().split("\r\n")[1:])
    return {name.lower(): value.strip(" ") for name, _, value in pairs}, body
