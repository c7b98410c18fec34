"""Round-trip tests for image header parsing. All files, including the corrupt ones, are synthetic."""

from __future__ import annotations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from shutterlake.extract.image_headers import describe
from tests.support.pictures import (
    SIGNED_RATIONAL,
    make_bmp,
    make_exif,
    make_gif,
    make_jpeg,
    make_png,
    make_jpeg_segment,
    make_webp,
)

EXIF_TAGS = ("Cam-1", "50", "1/250", "2015:03:05 14:30:09", "14/5", "200")
NULL_EXIF_TAGS = (None,) * 6
UNREADABLE_HEADER = (None,) * 9
SAMPLE_IMAGES = [
    make_jpeg(9, 6, make_exif()),
    make_png(9, 6, make_exif(">")),
    make_webp(9, 6, make_exif()),
    make_exif(size=(9, 6)),
    make_gif(9, 6),
    make_bmp(9, 6),
]

side_lengths = st.integers(1, 16383)


@given(side_lengths, side_lengths)
def test_parses_dimensions_for_every_format(width, height):
    files_by_format = {
        "jpeg": [
            make_jpeg(width, height, frame=sof_marker)
            for sof_marker in (0xC0, 0xC1, 0xC2)
        ],
        "png": [make_png(width, height)],
        "gif": [make_gif(width, height)],
        "bmp": [
            make_bmp(width, height),
            make_bmp(width, -height),
            make_bmp(width, height, core=True),
        ],
        "webp": [make_webp(width, height), make_webp(width, height, lossless=True)],
    }
    for image_format, variants in files_by_format.items():
        assert {describe(data) for data in variants} == {
            (image_format, width, height, *NULL_EXIF_TAGS)
        }


@pytest.mark.parametrize("order", "<>")
def test_parses_primary_image_exif_in_either_byte_order(order):
    exif_block = make_exif(order)

    assert describe(make_jpeg(900, 600, exif_block)) == ("jpeg", 900, 600, *EXIF_TAGS)
    assert describe(make_png(900, 600, exif_block)) == ("png", 900, 600, *EXIF_TAGS)
    assert describe(make_webp(900, 600, exif_block)) == ("webp", 900, 600, *EXIF_TAGS)
    assert describe(make_webp(900, 600, b"Exif\0\0" + exif_block, lossless=True)) == (
        "webp",
        900,
        600,
        *EXIF_TAGS,
    )
    assert describe(make_exif(order, size=(900, 600))) == ("tiff", 900, 600, *EXIF_TAGS)


def test_parses_jpeg_dimensions_after_large_metadata_segments():
    metadata = (
        make_jpeg_segment(0xE1, b"http://ns.example/\0")
        + b"\xff\xff"
        + make_jpeg_segment(0xE2, b"\xff\xc0" * 30_000) * 40
    )

    assert describe(make_jpeg(900, 600, make_exif(), before=metadata)) == (
        "jpeg",
        900,
        600,
        *EXIF_TAGS,
    )


@pytest.mark.parametrize(
    ("change", "index", "printed"),
    [
        ({"model": "Камера \0left over".encode()}, 0, "Камера "),
        ({"model": b"X1\0"}, 0, "X1"),
        ({"model": b"Cam\xff"}, 0, "Cam\N{REPLACEMENT CHARACTER}"),
        ({"model": None}, 0, None),
        ({"focal": (0, 10)}, 1, "0"),
        ({"focal": (0, 0)}, 1, "0/0"),
        ({"focal": (6, 0)}, 1, "6/0"),
        ({"focal": (500, 10, 61, 10)}, 1, "[50, 61/10]"),
        ({"focal": (4, -6), "ratio_type": SIGNED_RATIONAL}, 1, "-2/3"),
        ({"iso": (100, 100)}, 5, "[100, 100]"),
        ({"iso": (1, 2, 3)}, 5, "[1, 2, 3]"),
    ],
)
def test_formats_values_like_common_exif_tools(change, index, printed):
    assert describe(make_jpeg(9, 6, make_exif(**change)))[3:] == (
        *EXIF_TAGS[:index],
        printed,
        *EXIF_TAGS[index + 1 :],
    )


@pytest.mark.parametrize(
    "block",
    [
        b"XX" + make_exif()[2:],
        make_exif()[:6],
        make_exif()[:4] + b"\xff\xff\0\0" + make_exif()[8:],
        make_exif()[:8] + b"\xff" * 40,
    ],
)
def test_corrupt_exif_yields_null_tags_but_keeps_dimensions(block):
    assert describe(make_jpeg(9, 6, block)) == ("jpeg", 9, 6, *NULL_EXIF_TAGS)


@pytest.mark.parametrize(
    "data",
    [
        b"",
        b"<svg width='9' height='6'/>",
        b"BMW dealers " * 9,
        b"RIFF\0\0\0\0WAVEfmt ",
        make_jpeg(9, 0),
        make_png(2**31, 6),
    ],
)
def test_unsupported_or_invalid_content_is_unreadable(data):
    assert describe(data) == UNREADABLE_HEADER


@pytest.mark.parametrize("data", SAMPLE_IMAGES, ids=lambda data: describe(data)[0])
def test_truncated_file_is_unreadable_or_has_correct_dimensions(data):
    assert {describe(data[:length])[:3] for length in range(len(data))} == {
        UNREADABLE_HEADER[:3],
        describe(data)[:3],
    }


@given(
    st.sampled_from(SAMPLE_IMAGES),
    st.dictionaries(st.integers(0, 300), st.integers(0, 255), max_size=20),
)
def test_corrupt_bytes_never_raise(data, byte_overrides):
    corrupted = bytes(
        byte_overrides.get(offset, byte) for offset, byte in enumerate(data)
    )

    image_format, width, height, *tags = describe(corrupted)

    assert image_format is None or min(width, height) > 0
    assert all(tag is None or isinstance(tag, str) for tag in tags)
