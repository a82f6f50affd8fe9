"""Column expressions for votes and generated SQL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Marker texts of a logical-SQL log line (case-sensitive) and the request
# hash label (matched in any case).
SQL_REQUEST_MARK = "SQL Request"
SELECT_MARK = "SELECT"
LSQL_MAX_CHARS = 3000
LSQL_HASH_REGEX = r"(?i)logical request hash:\s*(\w*)"
REQUEST_MESSAGE = "Assistant request"

POSITIVE, NEGATIVE, UNKNOWN = "positive", "negative", "unknown"


def sentiment(feedback: Column, reason: Column) -> Column:
    """positive / negative / unknown, first match on lower-cased text.

    1. vote equals 'positive' or contains 'up'; 2. vote equals 'negative' or
    contains 'down'; 3. reason contains 'positive'; 4. reason contains
    'negative'; 5. unknown.  Nothing is trimmed.
    """
    fb = F.lower(feedback)
    rs = F.lower(reason)
    return (F.when((fb == POSITIVE) | fb.contains("up"), F.lit(POSITIVE))
            .when((fb == NEGATIVE) | fb.contains("down"), F.lit(NEGATIVE))
            .when(rs.contains(POSITIVE), F.lit(POSITIVE))
            .when(rs.contains(NEGATIVE), F.lit(NEGATIVE))
            .otherwise(F.lit(UNKNOWN)))


def is_sql_line(message: Column) -> Column:
    """Message records generated logical SQL (both markers, any order)."""
    return message.contains(SQL_REQUEST_MARK) & message.contains(SELECT_MARK)


def lsql_text(message: Column, max_chars: int = LSQL_MAX_CHARS) -> Column:
    """The message from its first upper-case SELECT, cut to max_chars."""
    pos = F.instr(message, SELECT_MARK)
    return F.when(pos > 0, message.substr(pos, F.lit(max_chars)))


def lsql_hash(message: Column) -> Column:
    """Word after the first 'logical request hash:' label, else NULL."""
    return F.nullif(F.regexp_extract(message, LSQL_HASH_REGEX, 1), F.lit(""))


def elapsed_seconds(later: Column, earlier: Column) -> Column:
    """Signed seconds from ``earlier`` to ``later``, rounded to milliseconds."""
    return F.round((F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0), 3)


def seconds_between(later: Column, earlier: Column) -> Column:
    """Signed seconds between two timestamps with microsecond precision."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def satisfaction(n_positive: Column, n_negative: Column) -> Column:
    """positive / (positive + negative) as a double; NULL when both are 0."""
    return F.try_divide(n_positive.cast("double"), (n_positive + n_negative).cast("double"))


def normalise_text(c: Column) -> Column:
    """Trim, collapse inner white-space runs to one space, lower-case.

    White space is Unicode white space (no-break and other wide spaces too)."""
    return F.lower(F.trim(F.regexp_replace(c, r"(?U)\s+", " ")))


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_hour_of_day(ts: Column) -> Column:
    """UTC hour 0-23 of a timestamp."""
    return F.pmod(F.floor(F.unix_micros(ts) / F.lit(3_600_000_000)), F.lit(24)).cast("int")


def utc_period_start(ts: Column, grain: str) -> Column:
    """Start of the UTC hour, day, week (from Monday) or month holding ts."""
    if grain == "hour":
        return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(3_600_000_000)) * F.lit(3_600_000_000))
    day = utc_day(ts)
    if grain == "day":
        start = day
    elif grain == "week":
        start = F.date_sub(day, F.pmod(F.dayofweek(day) + F.lit(5), F.lit(7)))
    elif grain == "month":
        start = F.trunc(day, "month")
    else:
        raise ValueError(f"unsupported grain {grain!r}; use hour, day, week or month")
    return F.timestamp_micros(F.unix_date(start).cast("long") * F.lit(86_400_000_000))
