"""Parse and serialize WARC 1.1 records (ISO 28500), and format their CDXJ index lines."""

import json
import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

from slotgrid.llm.zip_directory import MalformedArchiveError

RESPONSE, REVISIT = "response", "revisit"
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_URL_PARTS = re.compile(r"(?:[a-z][a-z0-9+.-]*://)?([^/?#]*)([^#]*)")
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_MAX_LINE_BYTES = 1 << 24


class Record(NamedTuple):
    """A WARC record's header ``fields`` (names lowercased on read) and content ``block``."""

    fields: Mapping[str, object]
    block: bytes

    def to_bytes(self) -> bytes:
        """Serialize the record in WARC format, omitting fields whose value is None."""
        fields = {**self.fields, "Content-Length": len(self.block)}
        lines = [
            f"{name}: {value}\r\n"
            for name, value in fields.items()
            if value is not None
        ]
        return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % ("".join(lines).encode(), self.block)

    def http_message(self) -> tuple[dict[str, str], bytes]:
        """Return the HTTP headers and raw body. A non-HTTP block is returned whole as the body."""
        if not str(self.fields.get("content-type")).startswith("application/http"):
            return {}, self.block
        head, *body = _BLANK_LINE.split(self.block, maxsplit=1)
        return _parse_header_fields(head.splitlines()[1:]), b"".join(body)


def build_http_head(payload_bytes: int) -> bytes:
    """Build the status line and headers of a 200 OK HTML response."""
    template = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
    return template % payload_bytes


def escape_target_uri(url: str | None) -> str:
    """Make a URL header-safe by percent-encoding whitespace, control and non-ASCII characters."""
    return quote(url or "about:blank", safe="!#$%&'()*+,/:;=?@[]")


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield the WARC records in an uncompressed stream."""
    while line := stream.readline(_MAX_LINE_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise MalformedArchiveError(f"a record begins with {line[:20]!r}")
        header_lines = []
        while (line := stream.readline(_MAX_LINE_BYTES)).strip():
            header_lines.append(line)
        fields = _parse_header_fields(header_lines)
        length = fields.get("content-length", "")
        if not length.isdecimal() or len(block := stream.read(int(length))) < int(
            length
        ):
            raise MalformedArchiveError("a record has no length or is cut short")
        yield Record(fields, block)


def format_cdxj_line(url: str, timestamp: str, **metadata: object) -> str:
    """Format a CDXJ line with a SURT-style key (reversed host), so a site's lines sort together."""
    host, path = _URL_PARTS.match(url.lower()).groups()
    key = f"{','.join(reversed(host.split('.')))}){path or '/'}"
    return f"{key} {timestamp} {json.dumps({'url': url, **metadata})}\n"


def _parse_header_fields(lines: list[bytes]) -> dict[str, str]:
    fields, name = {}, None
    for line in lines:
        text = line.decode(errors="replace")
        if name and text[:1] in (" ", "\t"):
            fields[name] += f" {text.strip()}"
        else:
            name, _, value = text.partition(":")
            fields[name := name.strip().lower()] = value.strip()
    return fields
