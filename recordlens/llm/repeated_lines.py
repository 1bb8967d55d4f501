"""Lines that many documents share: menus, notices, signatures, boilerplate.

Every text is taken apart into lines, each line becomes the hash of its
normalised form, and the documents that hold a hash are counted.  A line found
in too many documents stays only in the one with the smallest id.  The rest of
each text is put together again in its order.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordlens.llm.common import join_by_key, stored
from recordlens.session import read_table

WHITE_SPACE = " \t\n\x0b\x0c\r"


def line_key(line: Column) -> Column:
    """What makes two lines the same: their text without ASCII white space at
    both ends and with A-Z in lower case."""
    key = F.btrim(line, F.lit(WHITE_SPACE))
    ascii_only = F.octet_length(key) == F.char_length(key)  # lower() would change other letters too
    return F.when(ascii_only, F.lower(key)).otherwise(F.translate(key, string.ascii_uppercase, string.ascii_lowercase))


def drop_repeated_lines(
    docs: DataFrame,
    min_documents: int = 2,
    min_chars: int = 10,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove lines whose key has at least ``min_chars`` characters and occurs
    in at least ``min_documents`` documents, except from the document with the
    smallest id among them, which keeps all of them.

    Returns one row for every row of ``docs``: ``doc_id``, ``text`` (what is
    left, joined by line feeds), ``n_lines`` (before) and ``n_dropped``.  A
    NULL or empty text is one empty line.  Rows that share an id count as one
    document and lose the same lines.  Rows without an id count together as
    one document, which comes after all others.  Other columns of ``docs`` are
    not read.
    """
    given = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    given = given.withColumn("version", F.xxhash64("text"))  # tells apart rows that share an id
    split = F.split("text", "\n")
    lines = given.select("doc_id", "version", F.posexplode(split).alias("position", "line"))
    lines = lines.select("doc_id", "version", "position", line_key(F.col("line")).alias("key"))
    lines = lines.where(F.char_length("key") >= min_chars)
    # two 64-bit hashes with different seeds: one alone would meet by chance in a large corpus
    hashes = ["hash", "check"]
    lines = lines.select("doc_id", "version", "position", F.xxhash64("key").alias("hash"), F.xxhash64(F.lit(1), "key").alias("check"))
    lines = stored(lines, "lines")

    holders = lines.groupBy(*hashes, "doc_id").agg(F.lit(1).alias("one"))
    repeated = holders.groupBy(*hashes).agg(F.count("one").alias("documents"), F.min("doc_id").alias("first"))
    repeated = stored(repeated.where(F.col("documents") >= min_documents), "repeated-lines")
    extra = join_by_key(lines, repeated, hashes, "documents").where(~F.col("doc_id").eqNullSafe(F.col("first")))
    dropped = extra.groupBy("doc_id", "version").agg(F.sort_array(F.collect_set("position")).alias("dropped"))

    dropped = dropped.select(F.col("doc_id").alias("id"), F.col("version").alias("of"), "dropped")
    same = given["doc_id"].eqNullSafe(F.col("id")) & (given["version"] == F.col("of"))
    found = given.join(dropped, same, "left").select("doc_id", split.alias("lines"), F.coalesce("dropped", F.array().cast("array<int>")).alias("dropped"))
    # the stretches between dropped lines, so that a text of many lines takes linear time
    ends = F.concat(F.array(F.lit(-1)), "dropped", F.array(F.size("lines")))
    stretch = F.transform(F.sequence(F.lit(1), F.size("dropped") + 1), lambda i: F.slice("lines", F.get("ends", i - 1) + 2, F.get("ends", i) - F.get("ends", i - 1) - 1))
    return found.withColumn("ends", ends).select(
        "doc_id",
        F.when(F.size("dropped") == 0, F.array_join("lines", "\n")).otherwise(F.array_join(F.flatten(stretch), "\n")).alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        F.size("dropped").cast("long").alias("n_dropped"),
    )


def document_lines(spark: SparkSession, root: str) -> DataFrame:
    """The table ``documents`` without its repeated lines: line counts and the
    SHA-256 of what is left of each text."""
    left = drop_repeated_lines(read_table(spark, root, "documents"))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
