"""Builders for synthetic test images with valid headers but no real pixel data."""

from __future__ import annotations

import struct
import zlib

ASCII = 2
SHORT = 3
LONG = 4
RATIONAL = 5
SIGNED_RATIONAL = 10
_STRUCT_FORMATS = {SHORT: "H", LONG: "I", RATIONAL: "II", SIGNED_RATIONAL: "ii"}


def _make_tiff_ifd(
    order: str, offset: int, tags: dict, next_ifd_offset: int = 0
) -> bytes:
    """Build a TIFF image file directory (IFD) at ``offset``, followed by the values too large to store inline."""
    entries, values = b"", b""
    for tag, (field_type, value) in sorted(tags.items()):
        count = len(value) // len(_STRUCT_FORMATS.get(field_type, "s"))
        data = (
            value
            if field_type == ASCII
            else struct.pack(order + _STRUCT_FORMATS[field_type] * count, *value)
        )
        if len(data) > 4:
            data, values = (
                struct.pack(order + "I", offset + 6 + 12 * len(tags) + len(values)),
                values + data,
            )
        entries += struct.pack(order + "HHI4s", tag, field_type, count, data)
    return (
        struct.pack(order + "H", len(tags))
        + entries
        + struct.pack(order + "I", next_ifd_offset)
        + values
    )


def make_exif(
    order: str = "<",
    model: bytes | None = b"Cam-1\0",
    focal: tuple | None = (50, 1),
    exposure: tuple | None = (10, 2500),
    taken: bytes | None = b"2015:03:05 14:30:09\0",
    f_number: tuple | None = (28, 10),
    iso: tuple | None = (200,),
    size: tuple | None = None,
    ratio_type: int = RATIONAL,
) -> bytes:
    """Build an EXIF block, or a TIFF file if ``size`` is given.

    The result includes a thumbnail IFD with different dimensions and a different camera model.
    """
    exif_tags = {
        0x920A: (ratio_type, focal),
        0x829A: (ratio_type, exposure),
        0x9003: (ASCII, taken),
        0x829D: (ratio_type, f_number),
        0x8827: (SHORT, iso),
    }
    main_tags = {0x8769: (LONG, (0,))}
    if model is not None:
        main_tags[0x0110] = (ASCII, model)
    if size:
        main_tags.update({0x0100: (LONG, size[:1]), 0x0101: (SHORT, size[1:])})
    thumbnail_tags = {
        0x0100: (SHORT, (160,)),
        0x0101: (SHORT, (120,)),
        0x0110: (ASCII, b"Thumbnail\0"),
    }

    exif_offset = 8 + len(_make_tiff_ifd(order, 8, main_tags))
    exif_ifd = _make_tiff_ifd(
        order,
        exif_offset,
        {tag: entry for tag, entry in exif_tags.items() if entry[1] is not None},
    )
    thumbnail_offset = exif_offset + len(exif_ifd)
    main_ifd = _make_tiff_ifd(
        order, 8, {**main_tags, 0x8769: (LONG, (exif_offset,))}, thumbnail_offset
    )
    header = (b"II" if order == "<" else b"MM") + struct.pack(order + "HI", 42, 8)
    return (
        header
        + main_ifd
        + exif_ifd
        + _make_tiff_ifd(order, thumbnail_offset, thumbnail_tags)
        + make_jpeg(160, 120)
    )


def make_jpeg_segment(marker: int, data: bytes) -> bytes:
    return struct.pack(">BBH", 0xFF, marker, len(data) + 2) + data


def make_jpeg(
    width: int, height: int, exif: bytes = b"", frame: int = 0xC0, before: bytes = b""
) -> bytes:
    metadata = make_jpeg_segment(0xE1, b"Exif\0\0" + exif) if exif else b""
    frame_header = make_jpeg_segment(
        frame, struct.pack(">BHHB", 8, height, width, 1) + b"\x01\x11\x00"
    )
    return (
        b"\xff\xd8"
        + before
        + metadata
        + make_jpeg_segment(0xC4, bytes(20))
        + frame_header
        + make_jpeg_segment(0xDA, bytes(6))
        + b"\xff\xd9"
    )


def make_png(width: int, height: int, exif: bytes = b"") -> bytes:
    chunks = [b"IHDR" + struct.pack(">II5B", width, height, 8, 2, 0, 0, 0), b"IDATxyz"]
    chunks += [b"eXIf" + exif] * bool(exif) + [b"IEND"]
    framed = (
        struct.pack(">I", len(chunk) - 4) + chunk + struct.pack(">I", zlib.crc32(chunk))
        for chunk in chunks
    )
    return b"\x89PNG\r\n\x1a\n" + b"".join(framed)


def make_gif(width: int, height: int) -> bytes:
    return b"GIF89a" + struct.pack("<HH3x", width, height) + b";"


def make_bmp(width: int, height: int, core: bool = False) -> bytes:
    header = (
        struct.pack("<IHH", 12, width, height)
        if core
        else struct.pack("<Iii", 40, width, height)
    )
    return b"BM" + bytes(12) + header + bytes(28)


def make_webp(
    width: int, height: int, exif: bytes = b"", lossless: bool = False
) -> bytes:
    if lossless:
        chunks = [(b"VP8L", b"\x2f" + struct.pack("<I", width - 1 | height - 1 << 14))]
    else:
        chunks = [
            (b"VP8 ", bytes(3) + b"\x9d\x01\x2a" + struct.pack("<HHx", width, height))
        ]
    if exif:
        canvas = (width - 1).to_bytes(3, "little") + (height - 1).to_bytes(3, "little")
        chunks = [(b"VP8X", b"\x08\0\0\0" + canvas), *chunks, (b"EXIF", exif)]
    body = b"".join(
        fourcc + struct.pack("<I", len(data)) + data + bytes(len(data) % 2)
        for fourcc, data in chunks
    )
    return b"RIFF" + struct.pack("<I", len(body) + 4) + b"WEBP" + body
