"""Column expressions that read RFC 822-style message text.

All parsing is done with built-in regular-expression and string functions,
so a message is parsed inside whole-stage generated code with no Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An address: a run of ASCII letters, digits and . _ % + - around one @.
ADDRESS = r"[A-Za-z0-9._%+\-]+@[A-Za-z0-9._%+\-]+"

# The instant inside a Date header: day, month name, year, time, numeric offset.
# Weekday and zone names around it are ignored.
DATE_CORE = r"(?<!\d)\d{1,2}\s+[A-Za-z]{3}\s+\d{4}\s+\d{2}:\d{2}:\d{2}\s+[+-]\d{4}(?!\d)"

EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def unify_newlines(message: Column) -> Column:
    """Drop CR before LF."""
    return F.regexp_replace(message, "\r\n", "\n")


def header_and_body(message: Column) -> tuple[Column, Column]:
    """Header block (up to the first empty line) and body (after it).

    The body is NULL when there is no empty line; a message starting with an
    empty line has an empty header block.
    """
    framed = F.concat(F.lit("\n"), message)
    pos = F.locate("\n\n", framed)
    header = F.when(pos > 0, F.substring(framed, F.lit(2), pos - 2)).otherwise(message)
    body = F.when(pos > 0, F.substring(framed, pos + 2, F.lit(2147483647)))
    return header, body


def unfold(header: Column) -> Column:
    """Join continuation lines (starting with space or tab) to their header."""
    return F.regexp_replace(header, r"\n(?=[ \t])", "")


def header_value(unfolded: Column, name: str) -> Column:
    """The first value of header ``name`` (case-insensitive, at line start),
    or the empty string when absent."""
    return F.regexp_extract(unfolded, rf"(?imd)^{name}:[ \t]*(.*)$", 1)


def has_header(unfolded: Column, name: str) -> Column:
    return unfolded.rlike(rf"(?imd)^{name}:")


def addresses(value: Column) -> Column:
    """Lower-cased addresses in order, repeats kept; display names dropped."""
    return F.transform(F.regexp_extract_all(value, F.lit(ADDRESS), 0), lambda a: F.lower(a))


def null_if_empty(c: Column) -> Column:
    return F.when(c != F.lit(""), c)


def strip_space(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def parse_date_header(value: Column) -> Column:
    """UTC send time (``timestamp_ntz``) of a Date header value, NULL when the
    value holds no readable ``d MMM yyyy HH:mm:ss +hhmm`` instant.

    Seconds since the epoch are added to the ``timestamp_ntz`` epoch, so the
    result does not depend on the session time zone.
    """
    core = F.regexp_replace(F.regexp_extract(value, DATE_CORE, 0), r"\s+", " ")
    instant = F.try_to_timestamp(null_if_empty(core), F.lit("d MMM yyyy HH:mm:ss Z"))
    return F.timestamp_add("SECOND", F.unix_seconds(instant), F.expr(EPOCH_NTZ))


def truncate_ntz(ts: Column, grain: str) -> Column:
    """Start of the hour, day, month or year of a ``timestamp_ntz``, as
    ``timestamp_ntz``, computed without any time zone."""
    day = F.to_date(ts)
    if grain == "hour":
        return F.timestamp_add("HOUR", F.hour(ts), day.cast("timestamp_ntz"))
    if grain == "day":
        return day.cast("timestamp_ntz")
    if grain == "month":
        return F.trunc(day, "month").cast("timestamp_ntz")
    if grain == "year":
        return F.trunc(day, "year").cast("timestamp_ntz")
    raise ValueError(f"unknown grain {grain!r}")


def mailbox_of(file: Column) -> Column:
    """Text of a path before the first '/'."""
    return F.substring_index(file, "/", 1)


def folder_of(file: Column) -> Column:
    """Text between the first and second '/' (NULL without a second '/')."""
    return F.when(F.size(F.split(file, "/")) > 2, F.split(file, "/").getItem(1))


def domain_of(address: Column) -> Column:
    """Text after the last '@'."""
    return F.substring_index(address, "@", -1)
