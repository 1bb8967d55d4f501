"""Bounded-memory summaries that Spark has no built-in for."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordlens.session import checkpoint_dir, materialize


def _misra_gries(col: str, k: int):
    import pandas as pd

    def summarise(batches):
        counters: dict = {}
        rows = 0
        for pdf in batches:
            values = pdf[col]
            rows += len(values)
            for value, c in values.value_counts().items():
                counters[value] = counters.get(value, 0) + int(c)
            if len(counters) > k:
                # Misra-Gries reduction: subtract the (k+1)-th largest count
                cut = sorted(counters.values(), reverse=True)[k]
                counters = {v: c - cut for v, c in counters.items() if c > cut}
        out = pd.DataFrame({"item": list(counters.keys()), "c": list(counters.values()), "is_total": False})
        total = pd.DataFrame({"item": [None], "c": [rows], "is_total": [True]})
        yield pd.concat([out, total], ignore_index=True)

    return summarise


def heavy_hitters(df: DataFrame, col: str, share: float = 0.01, eps: float = 0.001) -> DataFrame:
    """Items holding at least ``share`` of the non-NULL values, with counts
    accurate to ``eps`` x n, in memory bounded by about 1 / eps counters per
    task.

    Every partition streams its Arrow batches through a Misra-Gries summary
    of k = ceil(1 / eps) counters (each count at most n_p / (k + 1) too low)
    and emits it with its row count.  Summed summaries keep the guarantee
    (Agarwal et al., "Mergeable summaries", 2012), so reporting items whose
    summed count is at least (share - eps) x n finds every item at or above
    share x n and none below (share - eps) x n.  The reported estimate adds
    half the error bound, so it is within eps x n / 2 of the truth.
    """
    k = math.ceil(1.0 / eps)
    checkpoint_dir(df.sparkSession)
    values = df.where(F.col(col).isNotNull()).select(F.col(col).cast("string").alias(col))
    partial = values.mapInPandas(_misra_gries(col, k), "item string, c long, is_total boolean")
    merged = partial.groupBy("is_total", "item").agg(F.sum("c").alias("c")).transform(materialize)
    # the total row count is a single number; it is read back as a literal
    n = merged.where("is_total").agg(F.sum("c")).first()[0] or 0
    bound = n / (k + 1)
    items = merged.where(~F.col("is_total"))
    return items.where(F.col("c") >= F.lit(share * n - bound)).select(
        F.col("item").alias(col), (F.col("c") + F.lit(math.floor(bound / 2))).cast("bigint").alias("estimated")
    )
