"""Minimal tag parser for the TIFF structure used by both EXIF blocks and TIFF files."""

from __future__ import annotations

import struct
from math import gcd

# Tag IDs from the TIFF and EXIF standards.
IMAGE_WIDTH = 0x0100
IMAGE_HEIGHT = 0x0101
MODEL = 0x0110
EXIF_DIRECTORY = 0x8769
FOCAL_LENGTH = 0x920A
EXPOSURE_TIME = 0x829A
DATE_TIME_ORIGINAL = 0x9003
F_NUMBER = 0x829D
ISO = 0x8827

EMPTY_EXIF = (None,) * 6

BYTE_ORDERS = {b"II*\0": "<", b"MM\0*": ">"}

# TIFF field types as (struct format, bytes per value). A rational is stored as two integers.
_FIELD_TYPES = {
    1: ("B", 1),
    2: ("s", 1),
    3: ("H", 2),
    4: ("I", 4),
    5: ("II", 8),
    6: ("b", 1),
    7: ("s", 1),
    8: ("h", 2),
    9: ("i", 4),
    10: ("ii", 8),
    11: ("f", 4),
    12: ("d", 8),
    13: ("I", 4),
    129: ("s", 1),
}
_ENTRY_BYTES = 12


class ImageFileDirectory:
    """The image file directory (IFD) at an offset in a block. Out-of-bounds data is treated as missing."""

    def __init__(self, block: bytes, order: str, offset: int):
        self.block = block
        self.order = order
        entries_start = offset + 2
        declared_count = (
            struct.unpack_from(order + "H", block, offset)[0]
            if 8 <= offset <= len(block) - 2
            else 0
        )
        entry_count = min(
            declared_count, max(len(block) - entries_start, 0) // _ENTRY_BYTES
        )
        self.is_whole = entry_count == declared_count
        entries = struct.iter_unpack(
            order + "HHI4s",
            block[entries_start : entries_start + entry_count * _ENTRY_BYTES],
        )
        self.entries = {entry[0]: entry for entry in entries}

    def integer(self, tag: int) -> int:
        """Return the tag's first value if it is an integer, otherwise 0."""
        fmt, data = self._field(tag)
        return (
            struct.unpack_from(self.order + fmt, data)[0]
            if fmt in ("B", "H", "I", "h", "i")
            else 0
        )

    def text(self, tag: int) -> str | None:
        """Format the tag's value as EXIF tools do, e.g. ``Cam-1``, ``200``, ``14/5`` or ``[100, 100]``."""
        fmt, data = self._field(tag)
        if fmt is None:
            return None
        if fmt == "s":
            return data.partition(b"\0")[0].decode("utf-8", "replace")
        formatted = [
            _format_rational(*value)
            for value in struct.iter_unpack(self.order + fmt, data)
        ]
        return formatted[0] if len(formatted) == 1 else f"[{', '.join(formatted)}]"

    def _field(self, tag: int) -> tuple[str | None, bytes]:
        _, field_type, count, value_or_offset = self.entries.get(
            tag, (tag, None, 0, b"")
        )
        if field_type not in _FIELD_TYPES or count == 0:
            return None, b""
        fmt, item_size = _FIELD_TYPES[field_type]
        size = count * item_size
        if size <= len(value_or_offset):
            return fmt, value_or_offset[:size]
        (start,) = struct.unpack(self.order + "I", value_or_offset)
        return (
            (fmt, self.block[start : start + size])
            if start + size <= len(self.block)
            else (None, b"")
        )


def read_primary_ifd(block: bytes) -> ImageFileDirectory | None:
    """Read the first IFD, which describes the main image. Subsequent IFDs describe thumbnails."""
    order = BYTE_ORDERS.get(block[:4])
    if order is None or len(block) < 8:
        return None
    return ImageFileDirectory(
        block, order, struct.unpack_from(order + "I", block, 4)[0]
    )


def parse_camera_tags(block: bytes) -> tuple[str | None, ...]:
    """Return model, focal length, exposure time, capture time, f-number and ISO; all None if the block is corrupt."""
    primary_ifd = read_primary_ifd(block)
    if primary_ifd is None or not primary_ifd.is_whole:
        return EMPTY_EXIF
    exif_ifd = ImageFileDirectory(
        block, primary_ifd.order, primary_ifd.integer(EXIF_DIRECTORY)
    )
    return primary_ifd.text(MODEL), *map(
        exif_ifd.text, (FOCAL_LENGTH, EXPOSURE_TIME, DATE_TIME_ORIGINAL, F_NUMBER, ISO)
    )


def _format_rational(numerator: float, denominator: int = 1) -> str:
    if denominator not in (0, 1):
        divisor = gcd(numerator, denominator) * (1 if denominator > 0 else -1)
        numerator = numerator // divisor
        denominator = denominator // divisor
    return str(numerator) if denominator == 1 else f"{numerator}/{denominator}"
