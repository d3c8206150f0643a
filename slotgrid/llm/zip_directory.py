"""Locate the members of a ZIP file using a few small reads at the end of the file.

Record layouts follow PKWARE's APPNOTE. ZIP64 is required at 4 GB or 65,535 members and above.
"""

from collections.abc import Iterator
from struct import calcsize, unpack_from
from typing import NamedTuple

import pyarrow as pa

from slotgrid.errors import SlotgridError

STORED, DEFLATED = 0, 8


class _ZipStructure(NamedTuple):
    """A ZIP record's signature and the ``struct`` format of the fields this module uses."""

    signature: bytes
    layout: str

    @property
    def size(self) -> int:
        return calcsize(self.layout)

    def unpack(self, data: bytes, offset: int = 0) -> tuple:
        if not data.startswith(self.signature, offset) or offset + self.size > len(
            data
        ):
            raise MalformedArchiveError(
                f"ZIP structure {self.signature!r} is missing or cut short"
            )
        return unpack_from(self.layout, data, offset)

    def read(self, file: pa.NativeFile, offset: int) -> tuple:
        return self.unpack(file.read_at(self.size, min(offset, file.size())))


_END = _ZipStructure(b"PK\x05\x06", "<10xHIIH")
_ZIP64_LOCATOR = _ZipStructure(b"PK\x06\x07", "<8xQ4x")
_ZIP64_END = _ZipStructure(b"PK\x06\x06", "<32xQQQ")
_CENTRAL_HEADER = _ZipStructure(b"PK\x01\x02", "<8xHH8xIIHHH8xI")
_LOCAL_HEADER = _ZipStructure(b"PK\x03\x04", "<26xHH")

_EXTRA_HEADER = _ZipStructure(b"", "<HH")
_ZIP64_EXTRA = 1
_ZIP64_SENTINEL = 0xFFFFFFFF
_ENCRYPTED, _UTF8_NAME = 0x1, 0x800
_MAX_COMMENT_BYTES = 0xFFFF


class MalformedArchiveError(SlotgridError):
    """Raised when a package or one of its records cannot be read."""


class Member(NamedTuple):
    """A ZIP member with its compression ``method``, data offset ``start`` and compressed ``size``."""

    name: str
    method: int
    start: int
    size: int


def read_members(file: pa.NativeFile) -> Iterator[Member]:
    """Yield the members listed in the central directory without reading their contents."""
    count, directory_size, directory_start = _locate_central_directory(file)
    directory = file.read_at(directory_size, directory_start)
    offset = 0
    for _ in range(count):
        flags, method, size, uncompressed_size, *lengths, header_start = (
            _CENTRAL_HEADER.unpack(directory, offset)
        )
        name_start = offset + _CENTRAL_HEADER.size
        name_end = name_start + lengths[0]
        offset = name_start + sum(lengths)
        name = directory[name_start:name_end].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        if flags & _ENCRYPTED:
            raise MalformedArchiveError(f"{name} is encrypted")
        extra = directory[name_end : name_end + lengths[1]]
        _, size, header_start = _resolve_zip64_fields(
            [uncompressed_size, size, header_start], extra
        )
        # The local header repeats the name, and its extra fields may differ from the directory's.
        start = (
            header_start
            + _LOCAL_HEADER.size
            + sum(_LOCAL_HEADER.read(file, header_start))
        )
        if start + size > directory_start:
            raise MalformedArchiveError(f"{name} runs into the ZIP directory")
        yield Member(name, method, start, size)


def _locate_central_directory(file: pa.NativeFile) -> tuple[int, int, int]:
    """Return the central directory's entry count, size and start offset."""
    tail_size = min(file.size(), _ZIP64_LOCATOR.size + _END.size + _MAX_COMMENT_BYTES)
    tail = file.read_at(tail_size, file.size() - tail_size)
    offset = max(len(tail) - _END.size + 1, 0)
    while (
        offset := tail.rfind(_END.signature, 0, offset + len(_END.signature) - 1)
    ) >= 0:
        *directory_info, comment_size = _END.unpack(tail, offset)
        # The signature may also occur inside the archive comment.
        if offset + _END.size + comment_size != len(tail):
            continue
        locator_start = offset - _ZIP64_LOCATOR.size
        if locator_start >= 0 and tail.startswith(
            _ZIP64_LOCATOR.signature, locator_start
        ):
            return _ZIP64_END.read(file, *_ZIP64_LOCATOR.unpack(tail, locator_start))
        return tuple(directory_info)
    raise MalformedArchiveError("there is no end of a ZIP directory")


def _resolve_zip64_fields(fields: list[int], extra: bytes) -> list[int]:
    """Replace overflowed fields, in order, with their values from the ZIP64 extra field."""
    offset, zip64_values = 0, []
    while offset + _EXTRA_HEADER.size <= len(extra):
        header_id, size = _EXTRA_HEADER.unpack(extra, offset)
        offset += _EXTRA_HEADER.size + size
        if header_id == _ZIP64_EXTRA:
            zip64_values = [
                int.from_bytes(extra[i : i + 8], "little")
                for i in range(offset - size, offset - 7, 8)
            ]
    if len(zip64_values) < fields.count(_ZIP64_SENTINEL):
        raise MalformedArchiveError("a member lacks its ZIP64 sizes")
    return [
        zip64_values.pop(0) if value == _ZIP64_SENTINEL else value for value in fields
    ]
