"""Quoted CSV held as text in a column: records, fields and quarantine.

Landing files arrive as rows of (path, content).  Spark's CSV reader cannot
bind each file's own header, number records or give the reason a record is
malformed, so the text is tokenised here with two Java regular expressions
evaluated by built-in ``regexp_extract_all`` inside generated code:

* a record is a run of fields separated by commas and ended by LF (CR before
  it is dropped) or the end of the text;
* a field is either quoted - it starts with ``"``, may hold commas, line
  breaks and doubled quotes, and runs to its closing quote (or to the end of
  the text when left open) - or unquoted, running to the next comma or LF.

Possessive quantifiers keep matching linear and the stack shallow, even for
fields of several kilobytes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_QUOTED = r'"(?:[^"]++|"")*+(?:"[^,\n]*+|\z)'
_UNQUOTED = r'[^",\n][^,\n]*+'
FIELD = rf"(?:{_QUOTED}|{_UNQUOTED})?+"
RECORD = rf"{FIELD}(?:,{FIELD})*+(?:\n|\z)"
OPEN_QUOTE = r'^"(?:[^"]++|"")*+\z'
BOM = "\ufeff"  # byte-order mark that may start a file


def strip_bom(content: Column) -> Column:
    return F.regexp_replace(content, f"^{BOM}", "")


def split_records(content: Column) -> Column:
    """Records of a CSV text, each with its line end, header included.

    The scan always ends with an empty match at the end of the text (the
    "final empty line"), which is dropped.
    """
    found = F.regexp_extract_all(content, F.lit(RECORD), 0)
    return F.slice(found, 1, F.size(found) - 1)


def record_text(record: Column) -> Column:
    """A record without its line end."""
    return F.regexp_replace(record, r"\r?\n\z", "")


def split_fields(text: Column) -> Column:
    """Raw fields of one record (quotes still in place).

    A comma is put in front so that every field match consumes one comma and
    no match is empty.
    """
    return F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(f",({FIELD})"), 1)


def unquote(field: Column) -> Column:
    """Value of a raw field: quotes removed and doubled quotes undone; empty
    becomes NULL."""
    inner = F.regexp_extract(field, r'^"((?:[^"]++|"")*+)', 1)
    value = F.when(field.startswith('"'), F.regexp_replace(inner, '""', '"')).otherwise(field)
    return F.when(value != F.lit(""), value)


def field_values(fields: Column) -> Column:
    return F.transform(fields, unquote)


def is_open_quote(field: Column) -> Column:
    """True when a raw field opens a quote that is never closed."""
    return field.rlike(OPEN_QUOTE)


def tokenize_files(files: DataFrame, path_col: str = "path", content_col: str = "content", keep: Sequence[str] = ()) -> DataFrame:
    """One row per record after the header of every file.

    Columns: ``path``, kept columns, ``header`` (the file's header names, BOM
    removed), ``header_fields``, ``record_no`` (1-based, malformed records
    counted), ``raw`` (the record text without its line end), ``values``
    (unquoted fields) and ``open_quote``.  A file's header travels with its
    records, so no join back to the file is needed.
    """
    recs = files.select(
        F.col(path_col).alias("path"),
        *keep,
        split_records(strip_bom(F.col(content_col))).alias("_recs"),
    )
    header = field_values(split_fields(record_text(F.get(F.col("_recs"), 0))))
    staged = recs.select(
        "path",
        *keep,
        F.coalesce(header, F.array().cast("array<string>")).alias("header"),
        F.posexplode(F.slice(F.col("_recs"), 2, F.greatest(F.size("_recs") - 1, F.lit(0)))).alias("_pos", "_rec"),
    )
    raw = record_text(F.col("_rec"))
    fields = split_fields(raw)
    return staged.select(
        "path",
        *keep,
        "header",
        F.size("header").alias("header_fields"),
        (F.col("_pos") + 1).cast("bigint").alias("record_no"),
        raw.alias("raw"),
        field_values(fields).alias("values"),
        F.size(fields).alias("found_fields"),
        F.coalesce(is_open_quote(F.element_at(fields, -1)), F.lit(False)).alias("open_quote"),
    )


def record_problem(tokens: DataFrame) -> Column:
    """Why a tokenised record is malformed, or NULL when it is well formed."""
    return (
        F.when(F.col("open_quote"), F.lit("unterminated_quote"))
        .when(F.col("found_fields") < F.col("header_fields"), F.lit("too_few_fields"))
        .when(F.col("found_fields") > F.col("header_fields"), F.lit("too_many_fields"))
    )


def bind_by_header(names: Sequence[tuple[str, str]]) -> list[Column]:
    """Columns bound by header name: for each ``(header name, column)``, the
    value at that name's position in the file's header, NULL when absent.

    A record too short to have that position reads NULL too: Spark may compute
    these columns before it drops malformed records.
    """
    out = []
    for header_name, col in names:
        pos = F.array_position(F.col("header"), F.lit(header_name))
        out.append(F.get(F.col("values"), pos.cast("int") - 1).alias(col))
    return out
