"""Top-k selection without a global sort or a single hot task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(order_by: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order_by]


def top_k(df: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """The first ``k`` rows under a total order.

    Planned as ``TakeOrderedAndProject``: every partition keeps its own k best
    rows and only those reach the final merge, so nothing is sorted globally.
    """
    return df.orderBy(*_order(order_by)).limit(k)


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str = "rank",
    salt_col: str | None = None,
    salt_buckets: int = 64,
) -> DataFrame:
    """The first ``k`` rows of every group under a total order, numbered
    ``1..k`` in ``rank_col``.

    A single large group would otherwise land in one window task.  Rows are
    first ranked inside ``(group, hash(salt_col) % salt_buckets)`` slices and
    only each slice's k best survive; the final ranking per group then sees at
    most ``k * salt_buckets`` rows.  The result is exact because the order is
    total: the group's top k are among the union of the slices' top k.
    """
    order = _order(order_by)
    if salt_col is not None and salt_buckets > 1:
        bucket = F.pmod(F.xxhash64(F.col(salt_col)), F.lit(salt_buckets))
        salted = df.withColumn("_slice", bucket)
        w1 = Window.partitionBy(*group_cols, "_slice").orderBy(*order)
        df = (
            salted.withColumn("_r", F.row_number().over(w1))
            .where(F.col("_r") <= k)
            .drop("_r", "_slice")
        )
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
