"""Extract the dimensions and EXIF block from an image file without decoding its pixel data."""

from __future__ import annotations

import re
import struct

from shutterlake.extract.exif import (
    IMAGE_HEIGHT,
    IMAGE_WIDTH,
    EMPTY_EXIF,
    parse_camera_tags,
    read_primary_ifd,
)

# (width, height, EXIF block). The block is empty if the image has no EXIF data.
Header = tuple[int, int, bytes]

_UNREADABLE_HEADER = (None, None, None, *EMPTY_EXIF)
_MAX_DIMENSION = 2**31 - 1
_EXIF_PREFIX = b"Exif\0\0"

# Matches a JPEG marker that starts a segment or ends the file, skipping byte stuffing, padding and restart markers.
_JPEG_MARKER = re.compile(rb"\xff[\xc0-\xcf\xd9-\xfe]")
_JPEG_SOF_MARKERS = frozenset(range(0xC0, 0xD0)) - {0xC4, 0xC8, 0xCC}
_JPEG_END = 0xD9
_JPEG_SCAN = 0xDA
_JPEG_APP1 = 0xE1

_BMP_CORE_HEADER_SIZE = 12
_BMP_INFO_HEADER_SIZES = (16, 40, 52, 56, 64, 108, 124)


def _parse_jpeg_header(data: bytes) -> Header:
    width, height, exif, offset = 0, 0, b"", 2
    while not (width and exif) and (marker := _JPEG_MARKER.search(data, offset)):
        start = marker.end()
        marker_type = data[start - 1]
        if marker_type in (_JPEG_END, _JPEG_SCAN):
            break
        offset = start + int.from_bytes(data[start : start + 2], "big")
        if marker_type in _JPEG_SOF_MARKERS and not width:
            height, width = struct.unpack_from(">HH", data, start + 3)
        elif (
            marker_type == _JPEG_APP1
            and not exif
            and data.startswith(_EXIF_PREFIX, start + 2)
        ):
            exif = data[start + 2 : offset]
    return width, height, exif


def _parse_png_header(data: bytes) -> Header:
    width, height = struct.unpack_from(">II", data, 16)
    offset = 8
    while offset + 8 <= len(data):
        length, chunk_type = struct.unpack_from(">I4s", data, offset)
        if chunk_type == b"eXIf":
            return width, height, data[offset + 8 : offset + 8 + length]
        offset += length + 12
    return width, height, b""


def _parse_gif_header(data: bytes) -> Header:
    return *struct.unpack_from("<HH", data, 6), b""


def _parse_bmp_header(data: bytes) -> Header:
    (header_size,) = struct.unpack_from("<I", data, 14)
    if header_size == _BMP_CORE_HEADER_SIZE:
        return *struct.unpack_from("<HH", data, 18), b""
    if header_size not in _BMP_INFO_HEADER_SIZES:
        return 0, 0, b""
    # A negative height only indicates top-down row order.
    width, height = struct.unpack_from("<ii", data, 18)
    return width, abs(height), b""


def _parse_webp_size(data: bytes) -> tuple[int, int]:
    chunk_type = data[12:16]
    if chunk_type == b"VP8X":
        width, height = struct.unpack_from("3s3s", data, 24)
        return int.from_bytes(width, "little") + 1, int.from_bytes(height, "little") + 1
    if chunk_type == b"VP8L" and data.startswith(b"\x2f", 20):
        (bits,) = struct.unpack_from("<I", data, 21)
        return (bits & 0x3FFF) + 1, (bits >> 14 & 0x3FFF) + 1
    if chunk_type == b"VP8 " and data.startswith(b"\x9d\x01\x2a", 23):
        width, height = struct.unpack_from("<HH", data, 26)
        return width & 0x3FFF, height & 0x3FFF
    return 0, 0


def _parse_webp_header(data: bytes) -> Header:
    offset = 12
    while offset + 8 <= len(data):
        chunk_type, length = struct.unpack_from("<4sI", data, offset)
        if chunk_type == b"EXIF":
            return *_parse_webp_size(data), data[offset + 8 : offset + 8 + length]
        offset += 8 + length + length % 2
    return *_parse_webp_size(data), b""


def _parse_tiff_header(data: bytes) -> Header:
    ifd = read_primary_ifd(data)
    return (
        (ifd.integer(IMAGE_WIDTH), ifd.integer(IMAGE_HEIGHT), data)
        if ifd
        else (0, 0, b"")
    )


_SIGNATURE = re.compile(
    rb"(?P<jpeg>\xff\xd8\xff)|(?P<png>\x89PNG\r\n\x1a\n....IHDR)|(?P<gif>GIF8[79]a)|(?P<bmp>BM)"
    rb"|(?P<webp>RIFF....WEBP)|(?P<tiff>II\*\0|MM\0\*)",
    re.DOTALL,
)
_HEADER_PARSERS = {
    "jpeg": _parse_jpeg_header,
    "png": _parse_png_header,
    "gif": _parse_gif_header,
    "bmp": _parse_bmp_header,
    "webp": _parse_webp_header,
    "tiff": _parse_tiff_header,
}


def describe(data: bytes, with_exif: bool = True) -> tuple:
    """Return format, width, height and the six camera tags; all None unless the header has valid dimensions."""
    signature = _SIGNATURE.match(data)
    if signature is None:
        return _UNREADABLE_HEADER
    try:
        width, height, exif = _HEADER_PARSERS[signature.lastgroup](data)
    except struct.error:
        return _UNREADABLE_HEADER
    if not (0 < width <= _MAX_DIMENSION and 0 < height <= _MAX_DIMENSION):
        return _UNREADABLE_HEADER
    tags = (
        parse_camera_tags(exif.removeprefix(_EXIF_PREFIX))
        if with_exif and exif
        else EMPTY_EXIF
    )
    return signature.lastgroup, width, height, *tags
