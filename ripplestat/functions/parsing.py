"""Strict parsing of the feed's text fields into numbers and times.

The feed sends ages, share counts and times as free text. Each parser accepts
one documented shape and returns NULL for anything else, so a bad value never
fails a load and never turns into a wrong number. The results do not depend on
ANSI mode or on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A decimal number: optional sign, digits with an optional fraction, optional exponent.
NUMBER_TEXT_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# 'yyyy-MM-dd', optionally followed by 'T' or one space, 'HH:mm:ss', an optional
# fraction and an optional zone ('Z' or +HH:MM / -HH:MM).
TIME_TEXT_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?)?$"
)
_ZONE_SUFFIX = r"(Z|[+-][0-9]{2}:[0-9]{2})$"

# White space trimmed from text fields: space, tab, line feed, carriage return, form feed, vertical tab.
WHITE_SPACE = r"[ \t\n\r\f\x0B]"
_TRIM = f"^{WHITE_SPACE}+|{WHITE_SPACE}+$"

_INT_MIN = -2147483648
_INT_MAX = 2147483647


def strip_space(text: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(text, _TRIM, "")


def parse_int_text(text: Column) -> Column:
    """Read trimmed text as a decimal number truncated toward zero, as an INT.

    ' 42 ' gives 42, '25.7' gives 25, '1e2' gives 100; 'n/a', '' and values
    outside the 32-bit range give NULL.
    """
    trimmed = strip_space(text)
    number = trimmed.try_cast(T.DoubleType())
    readable = (
        trimmed.rlike(NUMBER_TEXT_PATTERN)
        & (number > F.lit(float(_INT_MIN) - 1.0))
        & (number < F.lit(float(_INT_MAX) + 1.0))
    )
    return F.when(readable, number.try_cast(T.IntegerType()))


def parse_time_text(text: Column) -> Column:
    """Parse trimmed text of the accepted shape into a UTC timestamp.

    A time without a zone is read as UTC; a date alone means midnight UTC.
    Impossible dates such as '2024-13-45T99:00:00' give NULL.
    """
    trimmed = strip_space(text)
    with_zone = (
        F.when(F.length(trimmed) == 10, F.concat(trimmed, F.lit("T00:00:00Z")))
        .when(trimmed.rlike(_ZONE_SUFFIX), trimmed)
        .otherwise(F.concat(trimmed, F.lit("Z")))
    )
    return F.when(trimmed.rlike(TIME_TEXT_PATTERN), with_zone.try_cast(T.TimestampType()))


def duckdb_strip_space_sql(expr: str) -> str:
    """DuckDB SQL removing leading and trailing white space from ``expr``."""
    return f"regexp_replace({expr}, '{_TRIM}', '', 'g')"


def duckdb_parse_int_sql(expr: str) -> str:
    """DuckDB SQL reading ``expr`` as parse_int_text does."""
    t = duckdb_strip_space_sql(expr)
    return (f"CASE WHEN regexp_full_match({t}, '{NUMBER_TEXT_PATTERN[1:-1]}') "
            f"AND TRY_CAST({t} AS DOUBLE) > -2147483649 AND TRY_CAST({t} AS DOUBLE) < 2147483648 "
            f"THEN trunc(TRY_CAST({t} AS DOUBLE))::INTEGER END")


def duckdb_parse_time_sql(expr: str) -> str:
    """DuckDB SQL reading ``expr`` as parse_time_text does, as a TIMESTAMPTZ."""
    t = duckdb_strip_space_sql(expr)
    zoned = (f"CASE WHEN length({t}) = 10 THEN {t} || 'T00:00:00Z' "
             f"WHEN regexp_matches({t}, '{_ZONE_SUFFIX}') THEN {t} ELSE {t} || 'Z' END")
    return (f"CASE WHEN regexp_full_match({t}, '{TIME_TEXT_PATTERN[1:-1]}') "
            f"THEN TRY_CAST({zoned} AS TIMESTAMPTZ) END")
