"""Finding the members of a ZIP file, also a very large one, by reading only its directory."""

from __future__ import annotations

import struct
from collections.abc import Callable
from dataclasses import dataclass

#: (offset, length) -> bytes
ReadAt = Callable[[int, int], bytes]

_END, _END_64, _LOCATOR, _ENTRY, _LOCAL = b"PK\5\6", b"PK\6\6", b"PK\6\7", b"PK\1\2", b"PK\3\4"
_FULL_16, _FULL_32 = 0xFFFF, 0xFFFFFFFF


@dataclass(frozen=True)
class Member:
    """A member and where its bytes lie in the file; they are the content itself if it is stored."""

    name: str
    stored: bool
    offset: int
    length: int


def _directory(read: ReadAt, size: int) -> tuple[int, int, int]:
    """(entries, length, offset) of the central directory, from the ZIP64 record where there is one."""
    start = max(0, size - 22 - _FULL_16)
    tail = read(start, size - start)
    at = tail.rfind(_END)
    # The mark can also be part of the comment, which must reach the end of the file.
    while at >= 0 and (at + 22 > len(tail) or at + 22 + struct.unpack_from("<H", tail, at + 20)[0] != len(tail)):
        at = tail.rfind(_END, 0, at)
    if at < 0:
        raise ValueError("not a ZIP file: it has no end record")
    entries, length, offset = struct.unpack_from("<HII", tail, at + 10)
    locator = read(start + at - 20, 20) if start + at >= 20 else b""
    if locator.startswith(_LOCATOR):
        record = read(struct.unpack_from("<Q", locator, 8)[0], 56)
        if not record.startswith(_END_64):
            raise ValueError("damaged ZIP file: no ZIP64 record where the locator points")
        entries, length, offset = struct.unpack_from("<QQQ", record, 32)
    return entries, length, offset


def _wide(extra: bytes, values: list[int]) -> list[int]:
    """Replace full 32-bit values by those of the ZIP64 extra field, which holds just these in order."""
    at = 0
    while at + 4 <= len(extra):
        kind, length = struct.unpack_from("<HH", extra, at)
        if kind == 1:
            wide = iter(struct.unpack_from(f"<{length // 8}Q", extra, at + 4))
            return [next(wide) if value == _FULL_32 else value for value in values]
        at += 4 + length
    return values


def members(read: ReadAt, size: int) -> list[Member]:
    """All members of a ZIP file of ``size`` bytes in the order of its directory."""
    entries, length, offset = _directory(read, size)
    directory, at, found = read(offset, length), 0, []
    for _ in range(entries):
        if directory[at : at + 4] != _ENTRY:
            raise ValueError("damaged ZIP file: its directory ends early")
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, plain, name_size, extra_size, comment_size = struct.unpack_from("<IIHHH", directory, at + 20)
        header, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46 : at + 46 + name_size].decode("utf-8", "replace")
        extra = directory[at + 46 + name_size : at + 46 + name_size + extra_size]
        _, packed, header = _wide(extra, [plain, packed, header])
        local = read(header, 30)
        if local[:4] != _LOCAL:
            raise ValueError(f"damaged ZIP file: no member where {name} should be")
        # The lengths of name and extra field can differ from those in the directory.
        found.append(Member(name, method == 0, header + 30 + sum(struct.unpack_from("<HH", local, 26)), packed))
        at += 46 + name_size + extra_size + comment_size
    return found
