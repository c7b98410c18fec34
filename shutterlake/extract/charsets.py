"""Charset detection and decoding for cached pages."""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterator

BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8",
    codecs.BOM_UTF16_LE: "utf-16-le",
    codecs.BOM_UTF16_BE: "utf-16-be",
}

# The HTML spec requires the charset declaration to appear within this many bytes.
CHARSET_SNIFF_BYTES = 1024
_META_CHARSET_PATTERN = re.compile(
    rb"""<meta\s[^>]*?charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE
)


def decode_page(content: bytes, charset: str | None = None) -> str:
    """Decode a page using, in order of precedence, ``charset``, its BOM, its ``<meta>`` charset, or UTF-8.

    Unknown charset names are skipped, and invalid bytes are replaced with U+FFFD. The byte order mark (BOM) is
    stripped only when it determines the encoding. Line endings are preserved.
    """
    for encoding, payload in _candidate_encodings(content, charset):
        try:
            # Some codecs emit lone surrogates, which cannot be stored in a table.
            return payload.decode(encoding, "replace").encode(errors="replace").decode()
        except (LookupError, ValueError):
            continue
    return content.decode(errors="replace")


def _candidate_encodings(
    content: bytes, charset: str | None
) -> Iterator[tuple[str, bytes]]:
    if charset:
        yield charset, content
    for bom, encoding in BYTE_ORDER_MARKS.items():
        if content.startswith(bom):
            yield encoding, content.removeprefix(bom)
    # Ignore a declared UTF-16 or UTF-32 charset: it must be wrong if the declaration is readable as ASCII.
    meta_match = _META_CHARSET_PATTERN.search(content, 0, CHARSET_SNIFF_BYTES)
    if meta_match and not re.match(rb"utf.?(16|32)", meta_match[1], re.IGNORECASE):
        yield meta_match[1].decode(), content
