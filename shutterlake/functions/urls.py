"""Build, repair and parse URLs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    lit,
    lpad,
    regexp_extract,
    replace,
    when,
)

from shutterlake.functions.text import lower


def host(url: Column | str) -> Column:
    """Return the lowercased text between the first ``://`` and the next slash, or an empty string without ``://``."""
    return lower(regexp_extract(url, "://([^/]*)", 1))


def file_extension(url: Column | str) -> Column:
    """Return the URL's lowercased file extension, such as ``jpg``, or an empty string if it has none."""
    return lower(regexp_extract(url, r"\A[^?#]*\.(\w{1,5})(?:[?#]|\z)", 1))


def archive_url(base_url: Column | str, year: Column, month: Column) -> Column:
    """Build the URL of a blog's monthly archive page."""
    return concat_ws(
        "/", base_url, year.cast("string"), lpad(month.cast("string"), 2, "0")
    )


def is_photo_source(src: Column, excluded_suffixes: Sequence[str]) -> Column:
    """Return whether an ``img`` source should be fetched: it is non-empty with no excluded suffix (case-sensitive)."""
    is_photo = src.isNotNull() & (src != "")
    for suffix in excluded_suffixes:
        is_photo &= ~src.endswith(suffix)
    return is_photo


def add_default_scheme(url: Column) -> Column:
    """Convert a protocol-relative URL such as ``//host/path`` to ``http://host/path``."""
    return when(url.startswith("//"), concat(lit("http:"), url)).otherwise(url)


def repair_url(url: Column, host_prefix: str) -> Column:
    """Fix the number of slashes after ``http:``. A single slash is fixed only if the host starts with ``host_prefix``.

    If the URL starts with a malformed prefix, every occurrence of that prefix is replaced. This is not
    idempotent, so every job applies it exactly once.
    """
    # Malformed prefixes and their replacements; the first match takes precedence.
    typos = {
        f"http:/{host_prefix}": f"http://{host_prefix}",
        "http:////": "http://",
        "http:///": "http://",
    }
    repairs = [
        when(url.startswith(typo), replace(url, lit(typo), lit(fix)))
        for typo, fix in typos.items()
    ]
    return coalesce(*repairs, url)
