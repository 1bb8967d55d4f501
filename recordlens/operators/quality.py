"""Profiling and cleaning operators for any table of text columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordlens.functions.dates import YEAR_MONTH, YEAR_ONLY, parse_iso_date

MISSING_TOKENS = ("n/a", "na", "unknown", "null")


def null_profile(
    df: DataFrame, cols: Sequence[str], total_col: str | None = None, names: Mapping[str, str] | None = None
) -> DataFrame:
    """One row: the number of NULLs of each column under its own name (or
    ``names[c]``), plus the row count in ``total_col`` if given.

    One aggregate pass; ``count_if`` gives 0 rather than NULL on empty input.
    """
    names = names or {}
    aggs = [F.count(F.lit(1)).alias(total_col)] if total_col else []
    aggs += [F.count_if(F.col(c).isNull()).alias(names.get(c, c)) for c in cols]
    return df.agg(*aggs)


def placeholder_profile(df: DataFrame, cols: Sequence[str], token: str = "N/A") -> DataFrame:
    """One row: per column, the rows whose value equals ``token`` exactly."""
    return df.agg(*[F.count_if(F.col(c) == F.lit(token)).alias(c) for c in cols])


def fill_placeholder(df: DataFrame, cols: Sequence[str], token: str = "N/A") -> DataFrame:
    """Cast the columns to text and replace NULL with ``token``; rows are kept.

    ``na.fill`` would skip non-string columns, so each is cast first (numbers
    become their decimal digits).
    """
    return df.withColumns({c: F.coalesce(F.col(c).cast("string"), F.lit(token)) for c in cols})


def trim_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Remove leading and trailing U+0020 spaces (tabs stay) from the columns."""
    return df.withColumns({c: F.trim(F.col(c)) for c in cols})


def flag_present(c: Column, tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    """True unless the text is NULL, blank, or, lower-cased but untrimmed,
    one of the missing-value tokens.  Never NULL."""
    missing = c.isNull() | c.rlike(r"^ *\z") | F.lower(c).isin(*tokens)
    return F.when(missing, F.lit(False)).otherwise(F.lit(True))


def trim_audit(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct combinations of each column before and after trimming."""
    pairs = []
    for c in cols:
        pairs += [F.col(c).alias(f"{c}_before"), F.trim(F.col(c)).alias(f"{c}_after")]
    return df.select(*pairs).distinct()


def date_form(c: Column, tokens: Sequence[str] = MISSING_TOKENS + ("tbd",)) -> Column:
    """How a date is written: null, blank, full, month, year, token or other."""
    month_ok = F.substring(c, 6, 2).cast("int").between(1, 12)
    return (
        F.when(c.isNull(), "null")
        .when(c.rlike(r"^ *\z"), "blank")
        .when(parse_iso_date(c).isNotNull(), "full")
        .when(c.rlike(YEAR_MONTH) & month_ok, "month")
        .when(c.rlike(YEAR_ONLY), "year")
        .when(F.lower(F.trim(c)).isin(*tokens), "token")
        .otherwise("other")
    )


def date_format_audit(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per (date column, written form): rows and smallest and largest raw value.

    The columns are stacked with ``stack`` in one scan, then aggregated with a
    partial (map-side) aggregate, so a dominant form does not create skew.
    """
    stack = "stack({n}, {args}) as (date_column, value)".format(
        n=len(cols), args=", ".join(f"'{c}', `{c}`" for c in cols)
    )
    long = df.selectExpr(stack)
    return (
        long.withColumn("form", date_form(F.col("value")))
        .groupBy("date_column", "form")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )


__all__ = [
    "null_profile",
    "placeholder_profile",
    "fill_placeholder",
    "trim_columns",
    "flag_present",
    "trim_audit",
    "date_form",
    "date_format_audit",
]
