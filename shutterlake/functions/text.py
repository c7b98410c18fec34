"""Clean and parse free-form text from EXIF metadata and blog posts."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    lit,
    log2,
    regexp_extract_all,
    regexp_replace,
    substring_index,
    trim,
    try_divide,
    when,
)

WHITE_SPACE = r"\p{IsWhite_Space}"


def blank_to_null(text: Column) -> Column:
    """Replace strings that are empty or only Unicode whitespace with null. Other strings are not trimmed."""
    return when(text.rlike(f"[^{WHITE_SPACE}]"), text)


def parse_integer(text: Column) -> Column:
    """Parse a 32-bit integer, allowing a sign and surrounding spaces. Return null for any other input."""
    return when(text.rlike(r"\A *[-+]?\d+ *\z"), text.try_cast("int"))


def parse_ratio(text: Column) -> Column:
    """Parse a ratio such as ``50`` or ``14/5`` as a double. Return null for a zero denominator or invalid input."""
    numerator = substring_index(text, "/", 1).try_cast("double")
    denominator = when(
        text.contains("/"), substring_index(text, "/", -1).try_cast("double")
    ).otherwise(1.0)
    return when(text.rlike(r"\A\d+(?:/\d+)?\z"), try_divide(numerator, denominator))


def parse_log2_ratio(text: Column) -> Column:
    """Return the base-2 logarithm of a ratio (the scale of photographic stops), or null unless it is positive."""
    return log2(parse_ratio(text))


def normalize_text(text: Column) -> Column:
    """Normalize text to Unicode NFC, lowercase and trim it, and collapse each run of whitespace to one space.

    Spark has no built-in Unicode normalization, so this uses a Python UDF. Apply it to distinct values only.
    """

    @arrow_udf("string")
    def to_nfc_lowercase(texts: pa.Array) -> pa.Array:
        normalized = [
            value and unicodedata.normalize("NFC", value).lower()
            for value in texts.to_pylist()
        ]
        return pa.array(normalized, texts.type)

    return trim(regexp_replace(to_nfc_lowercase(text), f"{WHITE_SPACE}+", " "))


def lower(text: Column) -> Column:
    """Convert text to lowercase.

    Spark takes seconds to load its Unicode case tables in each JVM, so ``F.lower`` is skipped for strings
    that contain only lowercase letters and caseless ASCII characters.
    """
    return when(text.rlike(r"[^\x00-@\[-\x7f\p{Ll}]"), F.lower(text)).otherwise(text)


def words(text: Column) -> Column:
    """Tokenize text into an array of distinct lowercase words."""
    return array_distinct(
        regexp_extract_all(F.lower(text), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    )
