"""Steps that several operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordlens.session import scratch_path


def stored(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write a DataFrame once into the shared checkpoint folder and read it
    back: later steps do not compute it again, and a lost executor costs only
    the tasks it was running."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold(doc_id: Column, folds: int) -> Column:
    """Stable fold of a document: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def row_key(doc_id: Column, text: Column) -> Column:
    """What a decision on a document is joined by: its id, or without one its text."""
    own = F.concat(F.lit("text "), F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256))
    return F.when(doc_id.isNotNull(), F.concat(F.lit("id "), doc_id.cast("string"))).otherwise(own)


def join_by_key(rows: DataFrame, keyed: DataFrame, key: str, count: str, heavy: int = 200) -> DataFrame:
    """Inner join of ``rows`` with ``keyed``, which has one row for every key
    and in ``count`` how many rows carry it.

    Keys that carry more than one in ``heavy`` rows number fewer than
    ``heavy``, whatever the size of the data, so they are broadcast and their
    rows stay where they are.  All other keys meet through a shuffle, in which
    no key is then large.
    """
    total = keyed.agg(F.sum(count)).first()[0] or 0
    hot = F.col(count) > F.lit(total / heavy)
    hot_rows = F.broadcast(keyed.where(hot))
    return rows.join(hot_rows, key).unionByName(
        rows.join(F.broadcast(keyed.where(hot).select(key)), key, "left_anti").join(keyed.where(~hot), key)
    )
