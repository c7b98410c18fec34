"""SQL templates for the few constructs that differ between database dialects."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Dialect:
    """SQL templates that default to standard SQL and can be overridden per database."""

    long_text: str = "TEXT"
    # Expression that makes a text column usable in GROUP BY and compares it by code point.
    exact_text: str = "{column} COLLATE ucs_basic"
    # Session initialization statement that ``exact_text`` requires, if any.
    exact_session: str | None = None
    date_part: str = "EXTRACT({part} FROM {column})"
    restart_counter: str = "ALTER TABLE {table} ALTER COLUMN id RESTART WITH {first}"


# A serial column is backed by a separate sequence rather than an identity counter.
POSTGRESQL = Dialect(
    restart_counter="SELECT setval(pg_get_serial_sequence('{table}', 'id'), {first}, false)"
)

# A cast inherits the collation of the current schema, and the SYS schema always collates by code point.
DERBY = Dialect(
    long_text="CLOB",
    exact_text="CAST({column} AS VARCHAR(32672))",
    exact_session="SET SCHEMA SYS",
    date_part="{part}({column})",
)


def get_dialect(url: str) -> Dialect:
    return {"derby": DERBY, "postgresql": POSTGRESQL}.get(url.split(":")[1], Dialect())
