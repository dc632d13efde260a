"""Secrets in texts: assignments, access keys and hex strings, and encoded keys confirmed by their structure.

A long base64 or hex string is reported as a key only if it decodes to something with the form
of one: a DER structure whose nested lengths fit exactly and whose fields are those of a private
key, the length-prefixed fields of an SSH key, or a token header that is a JSON object naming its signature.
"""

from __future__ import annotations

import base64
import json
import re
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame

from tillroll.llm.spans import Span, add_spans, apart, matches

KINDS = ("assign", "access", "hex")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
_SIGNED = re.compile(r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*")
_BASE64 = re.compile(r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40,}(?:\r?\n[A-Za-z0-9+/]+)*={0,2}")
_LINE = re.compile(r"[A-Za-z0-9+/]+")
_KEY_TYPES = (b"ssh-", b"ecdsa-", b"sk-")
_LONG_HEX = re.compile(r"(?<![0-9A-Fa-f])(?:[0-9A-Fa-f]{2}){24,}(?![0-9A-Fa-f])")


def base_secrets(text: str) -> list[Span]:
    """Exact patterns by start, then kind: assigned values of 12 characters or more, access keys of
    18 or more and runs of 16 lower-case hex digits or more."""
    found = [*matches(_ASSIGN, "assign", text, lambda m: len(m[2]) >= 12)]
    found += matches(_ACCESS, "access", text, lambda m: len(m[0]) >= 18)
    found += matches(_HEX, "hex", text, lambda m: True)
    return sorted(found, key=_order)


def _order(span: Span) -> tuple:
    """By start, then exact patterns in the order of their kinds before confirmed keys."""
    kind, start, end = span
    return start, KINDS.index(kind) if kind in KINDS else len(KINDS), kind, end


def is_der(data: bytes) -> bool:
    """Whether the bytes are one DER sequence whose nested elements fill their stated lengths exactly."""
    outer = list(_elements(data)) if data[:1] == b"\x30" else []
    return len(outer) == 1 and outer[0] is not None and _fits(outer[0][1])


_INTEGER, _OCTETS, _NAME, _SEQUENCE = 0x02, 0x04, 0x06, 0x30


def is_private_key(data: bytes) -> bool:
    """Whether a sound DER structure has the fields of a private key; certificates and public keys have others.

    RSA and DSA keys are a version and at least five further numbers, elliptic-curve keys version 1 and
    octets. A wrapped key is a version, a named algorithm and octets; an encrypted one has no version.
    """
    if not is_der(data):
        return False
    fields = list(_elements(next(_elements(data))[1]))
    tags = [tag for tag, _ in fields]

    def named(place: int) -> bool:
        return tags[place] == _SEQUENCE and next(_elements(fields[place][1]), (0,))[0] == _NAME

    if tags[:1] == [_INTEGER]:
        numbers = len(tags) >= 6 and set(tags[:6]) == {_INTEGER}
        curve = tags[1:2] == [_OCTETS] and fields[0][1] == b"\1"
        return numbers or curve or (len(tags) >= 3 and named(1) and tags[2] == _OCTETS)
    return len(tags) == 2 and tags[1] == _OCTETS and named(0)


def _fits(content: bytes, depth: int = 0) -> bool:
    """Whether consecutive elements, and those nested in them up to eight levels, fit their lengths."""
    inner = list(_elements(content))
    if not inner or None in inner:
        return False
    return depth == 8 or all(_fits(body, depth + 1) for tag, body in inner if tag & 0x20 and body)


def _elements(data: bytes) -> Iterator[tuple[int, bytes] | None]:
    """Yield (tag, content) of consecutive DER elements; None where a length does not fit."""
    place = 0
    while place < len(data):
        if place + 2 > len(data):
            yield None
            return
        tag, size, place = data[place], data[place + 1], place + 2
        if size & 0x80:
            width = size & 0x7F
            size = int.from_bytes(data[place : place + width], "big")
            place += width
            if not 1 <= width <= 4:
                yield None
                return
        if place + size > len(data):
            yield None
            return
        yield tag, data[place : place + size]
        place += size


def is_ssh_key(data: bytes) -> bool:
    """Whether the bytes are length-prefixed fields that start with a key type, or a private key file."""
    if data.startswith(b"openssh-key-v1\0"):
        return True
    place, fields = 0, []
    while place + 4 <= len(data):
        size = int.from_bytes(data[place : place + 4], "big")
        fields.append(data[place + 4 : place + 4 + size])
        place += 4 + size
    return place == len(data) and len(fields) > 1 and fields[0].startswith(_KEY_TYPES)


def is_signed_token(text: str) -> bool:
    """Whether the first part of a dotted token is a JSON object that names a signature algorithm."""
    header = text.split(".")[0]
    try:
        value = json.loads(base64.urlsafe_b64decode(header + "=" * (-len(header) % 4)))
    except (ValueError, RecursionError):
        return False
    return isinstance(value, dict) and isinstance(value.get("alg"), str)


def key_kind(data: bytes) -> str | None:
    """The structure that decoded bytes have, if any."""
    return "der_key" if is_private_key(data) else "ssh_key" if is_ssh_key(data) else None


def stated_sizes(read: Callable[[int, int], bytes], size: int) -> list[int]:
    """Numbers of bytes after which a key at the start of ``size`` bytes may end, by its own lengths, likeliest first.

    ``read`` returns the bytes from one place to another, so that long data is not decoded as a whole.
    """
    head = read(0, 15)
    if head == b"openssh-key-v1\0":
        # Cipher, key derivation and its options, the number of keys, the public keys and the private part.
        place = 15
        for _ in range(3):
            place += 4 + int.from_bytes(read(place, place + 4), "big")
        count, place = int.from_bytes(read(place, place + 4), "big"), place + 4
        for _ in range(min(count, 64) + 1):
            place += 4 + int.from_bytes(read(place, place + 4), "big")
        return [place, size] if place < size else [size]
    if head[:1] == b"\x30" and len(head) > 6:
        width = head[1] & 0x7F if head[1] & 0x80 else 0
        total = 2 + width + (int.from_bytes(head[2 : 2 + width], "big") if width else head[1])
        return [total] if width <= 4 and total <= size else []
    place, ends = 0, []
    while place + 4 <= size:
        after = place + 4 + int.from_bytes(read(place, place + 4), "big")
        # A field that names a key type starts a key, the first or the next one.
        if after > size or read(place + 4, min(after, place + 10)).startswith(_KEY_TYPES) != (place == 0):
            break
        place = after
        ends.append(place)
    return ends[:0:-1]


def encoded_keys(text: str) -> Iterator[Span]:
    """Keys in base64, each from the start of a run or line to the line end that its own lengths state.

    Without padding nothing else tells a key's last line from a word or another key on the next line.
    """
    for match in _BASE64.finditer(text):
        lines = [x.span() for x in _LINE.finditer(text, *match.span())]
        packed = "".join(text[start:end] for start, end in lines)
        ends, place = {}, 0
        for start, end in lines:
            place += end - start
            ends[place] = end
        ends[place] = match.end()
        place = after = 0
        for start, end in lines:
            first, place = place, place + end - start
            if first < after or end - start < 40:
                continue

            def read(low: int, high: int, first: int = first) -> bytes:
                part = packed[first + low // 3 * 4 : first + -(-high // 3) * 4]
                part = part[: len(part) - (len(part) % 4 == 1)]
                return base64.b64decode(part + "=" * (-len(part) % 4))[low % 3 :][: high - low]

            for size in stated_sizes(read, (len(packed) - first) * 3 // 4):
                last = first - (-size * 4 // 3)
                if last in ends and (kind := key_kind(read(0, size))):
                    yield kind, start, ends[last]
                    after = last
                    break


def confirmed_secrets(text: str, base: list[Span]) -> list[Span]:
    """Encoded keys and signed tokens whose structure holds, also where an exact pattern was found; none overlap."""
    found = [*matches(_SIGNED, "signed_token", text, lambda m: is_signed_token(m[0]))]
    found += encoded_keys(text)
    for match in _LONG_HEX.finditer(text):
        if kind := key_kind(bytes.fromhex(match[0])):
            found.append((kind, *match.span()))
    return apart(sorted(found, key=lambda x: x[1]), [])


def find_secrets(docs: DataFrame) -> DataFrame:
    """Add base_spans (exact patterns) and spans (also confirmed keys), both by start, to ``docs`` (text)."""
    return add_spans(docs, base_secrets, confirmed_secrets, _order)
