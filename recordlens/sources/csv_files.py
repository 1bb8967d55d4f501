"""Reading CSV files by their header.

Uses Spark's CSV source: a header row of names, ``"`` as quote and escape (a
doubled quote inside a quoted field), and records that may span lines.  All
files of one call must have the same header, as Spark refuses others, and end
their records alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordlens.sources.registry_schema import EXPORT_COLUMNS

# How fields are quoted; nothing is trimmed.
CSV_FORMAT = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Every value exactly as written: a quoted empty field stays an empty string
# while an unquoted one is NULL.
CSV_OPTIONS = {**CSV_FORMAT, "nullValue": "\0", "enforceSchema": "false"}


def read_csv(spark: SparkSession, path: str, multi_line: bool = True, infer_schema: bool = False) -> DataFrame:
    """CSV files at ``path`` with any header, one column per name, as text or
    with inferred types.

    A file whose records may span lines cannot be split, so each such file
    is read by one task; large exports should arrive as many files (or with
    ``multi_line=False`` when no field holds a line break).
    """
    reader = spark.read.options(**CSV_OPTIONS).option("multiLine", str(multi_line).lower())
    if multi_line:
        # left to find out how records end, Spark would change such line ends inside fields too
        first = spark.read.option("lineSep", "\n").text(path).first()
        reader = reader.option("lineSep", "\r\n" if first and first.value.endswith("\r") else "\n")
    return reader.option("inferSchema", str(infer_schema).lower()).csv(path)


def read_registry_csv(
    spark: SparkSession, path: str, multi_line: bool = True, infer_schema: bool = False
) -> DataFrame:
    """The 15 export columns of CSV files at ``path``, bound by header name.

    Without ``infer_schema`` every column is read as text and only the
    enrollment is converted, to a 64-bit integer (NULL when it is not one).
    """
    df = read_csv(spark, path, multi_line, infer_schema)
    present = set(df.columns)
    cols = []
    for name, col in EXPORT_COLUMNS:
        value = F.col(f"`{name}`") if name in present else F.lit(None).cast("string")
        if col == "enrollment":
            value = value.cast("string").try_cast("bigint")
        cols.append(value.alias(col))
    return df.select(*cols)
