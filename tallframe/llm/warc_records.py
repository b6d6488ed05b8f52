"""Serialize and parse WARC 1.1 records (ISO 28500): warcinfo, response and revisit."""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from typing import NamedTuple
from urllib.parse import quote

from tallframe.errors import MalformedInput

RECORD_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, "
    "payload_bytes long, payload_digest string, payload binary"
)

_DOUBLE_CRLF = b"\r\n\r\n"
_URL_SAFE_CHARS = "!\"#$%&'()*+,/:;=?@[\\]^`{|}"
_PLACEHOLDER_URL = "about:blank"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class Page(NamedTuple):
    """The page id and URL that identify a capture."""

    page_id: int | None
    url: str | None

    def target(self) -> str:
        """Return the target URI, percent-encoded to prevent header injection."""
        return quote(self.url, safe=_URL_SAFE_CHARS) if self.url else _PLACEHOLDER_URL

    def record_id(self, date: str, digest: str) -> str:
        """Return a deterministic id that a revisit can derive without reading the response."""
        name = f"{self.target()} {self.page_id} {date} {digest}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def payload_digest(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest, as is conventional in web archives."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_warcinfo_record(file_name: str, date: str) -> bytes:
    """Build the warcinfo record that starts a WARC file."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, file_name).urn}>",
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        fields, b"software: tallframe\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(
    page: Page, payload: bytes, original: Page | None, date: str
) -> bytes:
    """Build a response record, or a revisit with only the HTTP header if ``original`` is given."""
    digest = payload_digest(payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": page.record_id(date, digest),
        "WARC-Date": date,
        "WARC-Target-URI": page.target(),
        "WARC-Page-ID": page.page_id,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    http_header = _serialize_header("HTTP/1.1 200 OK", http_fields)
    if not original:
        return _serialize_record(fields, http_header + payload)
    fields |= {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": original.record_id(date, digest),
        "WARC-Refers-To-Target-URI": original.target(),
        "WARC-Refers-To-Date": date,
        "WARC-Refers-To-Page-ID": original.page_id,
        "WARC-Truncated": "length",
    }
    return _serialize_record(fields, http_header)


def parse_record(record: bytes) -> tuple | None:
    """Parse a response or revisit into a ``RECORD_SCHEMA`` row; return None for other types.

    Validates the record length, and the payload digest if a response declares a SHA-1.
    """
    header, _, rest = record.partition(_DOUBLE_CRLF)
    fields = _fields(header)
    block = rest.removesuffix(_DOUBLE_CRLF)
    if not header.startswith(b"WARC/") or _parse_int_field(
        fields, "content-length"
    ) != len(block):
        raise MalformedInput(f"not a whole WARC record: {record[:80]!r}")
    if (record_type := fields["warc-type"]) not in ("response", "revisit"):
        return None

    http_header, _, payload = block.partition(_DOUBLE_CRLF)
    url = fields["warc-target-uri"].removeprefix("<").removesuffix(">")
    declared_digest = (
        fields.get("warc-payload-digest", "").partition("sha1:")[2] or None
    )
    if record_type == "revisit":
        content = (
            _parse_int_field(_fields(http_header), "content-length"),
            declared_digest,
            None,
        )
    else:
        content = len(payload), payload_digest(payload), payload
        if declared_digest not in (None, content[1]):
            raise MalformedInput(f"the payload of {url} does not match its digest")
    page_id, refers_to = (
        _parse_int_field(fields, n) for n in ("warc-page-id", "warc-refers-to-page-id")
    )
    return (
        page_id,
        None if url == _PLACEHOLDER_URL else url,
        record_type,
        refers_to,
        *content,
    )


def _parse_int_field(fields: dict[str, str], name: str) -> int | None:
    return (
        int(fields[name]) if re.fullmatch(r"-?[0-9]+", fields.get(name, "")) else None
    )


def _serialize_record(fields: dict[str, object], block: bytes) -> bytes:
    return (
        _serialize_header("WARC/1.1", fields | {"Content-Length": len(block)})
        + block
        + _DOUBLE_CRLF
    )


def _serialize_header(start_line: str, fields: dict[str, object]) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([start_line, *lines]).encode() + _DOUBLE_CRLF


def _fields(header: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in header.decode("latin-1").split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in lines}
