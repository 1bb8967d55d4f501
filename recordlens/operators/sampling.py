"""Reproducible stratified sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stratified_sample(df: DataFrame, stratum: str, fraction: float, seed: int) -> DataFrame:
    """Bernoulli sample of ``fraction`` per stratum, never empty for a stratum.

    Every row draws a number from ``seed`` and its values; rows below ``fraction`` are kept.  A
    stratum in which no row was kept adds its row with the smallest draw,
    taken with a partial ``min_by`` aggregate (one small row per stratum and
    partition crosses the shuffle, however large the stratum).  The same rows and
    seed give the same sample, however the input is split; equal rows share a draw.
    """
    cols = df.columns
    drawn = df.withColumn("_u", F.shiftrightunsigned(F.xxhash64(F.lit(seed), *cols), 11) / float(1 << 53))
    kept = drawn.where(F.col("_u") < fraction).select(*cols)
    least = drawn.groupBy(stratum).agg(
        F.min("_u").alias("_min_u"), F.min_by(F.struct(*cols), F.col("_u")).alias("_row")
    )
    fallback = least.where(F.col("_min_u") >= fraction).select("_row.*")
    return kept.unionByName(fallback)
