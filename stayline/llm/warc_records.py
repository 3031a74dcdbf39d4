"""Serialise and parse WARC 1.1 records.

A ``response`` stores a page; a ``revisit`` references a response with an identical payload.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Mapping
from typing import Any, NamedTuple
from urllib.parse import quote

_VERSION_LINE = "WARC/1.1"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BLANK_LINE = b"\r\n\r\n"
_UNSAFE_HEADER_CHARACTERS = re.compile(r"[\x00-\x20\x7f]")


class Record(NamedTuple):
    """A parsed WARC record. Revisits have no ``payload`` but still report its size and digest."""

    record_id: str
    record_type: str
    page_id: int | None
    url: str
    refers_to_record: str | None
    payload_bytes: int
    payload_digest: str
    payload: bytes | None


RECORD_SCHEMA = """record_id string, record_type string, page_id long, url string,
    refers_to_record string, payload_bytes long, payload_digest string, payload binary"""


def payload_digest(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest, the conventional format for web archives."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _escape_uri(url: str | None) -> str:
    return _UNSAFE_HEADER_CHARACTERS.sub(
        lambda match: quote(match[0]), url or "about:blank"
    )


def format_record(page: Mapping[str, Any], date: str) -> bytes:
    """Serialise a page as a response record, or as a revisit record if ``original`` is set."""
    payload = page["payload"]
    original = page["original"]
    block = _HTTP_HEADER_TEMPLATE % len(payload) + (b"" if original else payload)
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": f"<{page['record_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": _escape_uri(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
    }
    if original:
        headers |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": f"<{original['record_id']}>",
            "WARC-Refers-To-Target-URI": _escape_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return (
        "\r\n".join([_VERSION_LINE, *lines]).encode()
        + _BLANK_LINE
        + block
        + _BLANK_LINE
    )


def _parse_message(message: bytes) -> tuple[str, dict[str, str], bytes]:
    head, _, body = message.partition(_BLANK_LINE)
    first_line, *lines = head.decode().split("\r\n")
    return first_line, dict(line.split(": ", 1) for line in lines), body


def parse_record(record: bytes) -> Record:
    """Parse one record. Raises ``ValueError`` on an invalid version, length or payload digest."""
    version, headers, body = _parse_message(record)
    block_bytes = int(headers["Content-Length"])
    if version != _VERSION_LINE or body[block_bytes:] != _BLANK_LINE:
        raise ValueError(f"Record {headers.get('WARC-Record-ID')} is malformed")
    _, http_headers, payload = _parse_message(body[:block_bytes])
    is_response = headers["WARC-Type"] == "response"
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    if is_response and digest != payload_digest(payload):
        raise ValueError(
            f"The payload of record {headers['WARC-Record-ID']} fails its digest"
        )
    return Record(
        record_id=headers["WARC-Record-ID"].strip("<>"),
        record_type=headers["WARC-Type"],
        page_id=int(headers["WARC-Page-ID"]) if "WARC-Page-ID" in headers else None,
        url=headers["WARC-Target-URI"],
        refers_to_record=None if is_response else headers["WARC-Refers-To"].strip("<>"),
        payload_bytes=(
            len(payload) if is_response else int(http_headers["Content-Length"])
        ),
        payload_digest=digest,
        payload=payload if is_response else None,
    )
