"""WARC records of web pages: their bytes, each compressed on its own, and reading them back."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
from dataclasses import dataclass
from urllib.parse import quote

_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Characters that may stand in a header as they are.
_PRINTABLE = "".join(map(chr, range(33, 127)))


@dataclass(frozen=True)
class Record:
    """One record. ``payload`` is None for a revisit, whose ``payload_bytes`` and digest are those of the page it revisits."""

    record_id: str | None
    record_type: str
    target_uri: str | None
    refers_to: str | None
    payload_digest: str | None
    payload_bytes: int
    payload: bytes | None


def base32(sha1: bytes) -> str:
    """A digest as WARC headers hold it."""
    return base64.b32encode(sha1).decode()


def compressed_record(record: Record, date: str) -> bytes:
    """The record as a gzip member. White space, control and other characters of its URI are percent-encoded."""
    page = [f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {record.payload_bytes}\r\n\r\n".encode()]
    page += [record.payload] if record.payload is not None else []
    headers = {
        "WARC-Type": record.record_type, "WARC-Record-ID": f"<{record.record_id}>", "WARC-Date": date,
        "WARC-Target-URI": record.target_uri and quote(record.target_uri, safe=_PRINTABLE),
        "WARC-Refers-To": record.refers_to and f"<{record.refers_to}>", "WARC-Profile": record.refers_to and _PROFILE,
        "WARC-Payload-Digest": f"sha1:{record.payload_digest}", "Content-Type": "application/http; msgtype=response",
        "Content-Length": sum(map(len, page)),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value is not None and value != "")
    return gzip.compress(b"".join([b"WARC/1.1\r\n", head.encode(), b"\r\n", *page, b"\r\n\r\n"]), mtime=0)


def _headers(head: bytes) -> dict[str, str]:
    lines = re.sub(rb"\r?\n[ \t]+", b" ", head).decode("utf-8", "replace").splitlines()[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def parse_record(data: bytes) -> Record:
    """Read one record, compressed or not. Its payload must fit the SHA-1 digest that it states."""
    data = gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data
    head, found, block = data.partition(b"\r\n\r\n")
    if not found or not head.startswith(b"WARC/"):
        raise ValueError(f"not a WARC record: {data[:40]!r}")
    headers = _headers(head)
    payload, size = block[: int(headers["content-length"])], None
    if headers.get("content-type", "").startswith("application/http"):
        page, _, payload = payload.partition(b"\r\n\r\n")
        size = _headers(page).get("content-length")
    kind, stated = headers["warc-type"], headers.get("warc-payload-digest", "")
    if kind == "revisit":
        own, payload, length = stated.removeprefix("sha1:"), None, int(size or 0)
    else:
        own, length = base32(hashlib.sha1(payload).digest()), len(payload)
        if stated.startswith("sha1:") and stated != f"sha1:{own}":
            raise ValueError(f"record {headers.get('warc-record-id')} does not fit its digest")
    record_id, refers_to = (headers.get(name, "").strip("<>") or None for name in ("warc-record-id", "warc-refers-to"))
    return Record(record_id, kind, headers.get("warc-target-uri"), refers_to, own or None, length, payload)
