"""Column-agnostic counting and statistics operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def frequency(df: DataFrame, keys: Sequence[Column | str], count_col: str = "count") -> DataFrame:
    """Row count per key combination (partial aggregation absorbs hot keys)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col))


def yearly_counts(df: DataFrame, date_col: str, year_col: str = "year", count_col: str = "count") -> DataFrame:
    """Rows per calendar year of a non-NULL date; empty years are absent."""
    return (
        df.where(F.col(date_col).isNotNull())
        .groupBy(F.year(date_col).alias(year_col))
        .agg(F.count(F.lit(1)).alias(count_col))
    )


def descriptive_stats(
    df: DataFrame,
    value: Column,
    group_cols: Sequence[str] = (),
    names: dict | None = None,
    mean_digits: int = 2,
) -> DataFrame:
    """Count, min, max, rounded mean, exact quartiles and sample deviation.

    The three quartiles come from one exact ``percentile`` call, interpolated
    linearly at position p x (n - 1).  Its buffer holds one entry per distinct
    value, which suits integer measures such as enrollment; use
    ``approx_quantiles`` for continuous measures at scale.
    """
    n = {
        "count": "count",
        "min": "min",
        "max": "max",
        "mean": "mean",
        "median": "median",
        "q1": "q1",
        "q3": "q3",
        "std": "std",
    }
    n.update(names or {})
    agg = [
        F.count(value).alias(n["count"]),
        F.min(value).alias(n["min"]),
        F.max(value).alias(n["max"]),
        F.round(F.avg(value), mean_digits).alias(n["mean"]),
        F.percentile(value, F.array(F.lit(0.5), F.lit(0.25), F.lit(0.75))).alias("_q"),
        F.stddev_samp(value).alias(n["std"]),
    ]
    out = df.groupBy(*group_cols).agg(*agg) if group_cols else df.agg(*agg)
    return out.select(
        *group_cols,
        n["count"],
        n["min"],
        n["max"],
        n["mean"],
        F.col("_q")[0].alias(n["median"]),
        F.col("_q")[1].alias(n["q1"]),
        F.col("_q")[2].alias(n["q3"]),
        n["std"],
    )


def exact_quartiles(df: DataFrame, value: Column, group_cols: Sequence[str], prefix: str, count_col: str) -> DataFrame:
    """Per group: count, min, exact q1, median, q3 and max of ``value``."""
    q = F.percentile(value, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return df.groupBy(*group_cols).agg(
        F.count(value).alias(count_col),
        F.min(value).alias(f"min_{prefix}"),
        q[0].alias(f"q1_{prefix}"),
        q[1].alias(f"median_{prefix}"),
        q[2].alias(f"q3_{prefix}"),
        F.max(value).alias(f"max_{prefix}"),
    )


def approx_quantiles(df: DataFrame, value: Column, probs: Sequence[float], accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles in bounded memory (Greenwald-Khanna summaries).

    One row per probability: ``p``, the exact count ``n`` and ``value``, with a
    rank error of at most n / accuracy.  No rows when there are no values.
    """
    probs = list(probs)
    agg = df.agg(
        F.count(value).alias("n"),
        F.percentile_approx(value, F.array(*[F.lit(p) for p in probs]), accuracy).alias("_v"),
    )
    zipped = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("p"), F.col("_v").alias("value"))
    return (
        agg.where(F.col("n") > 0)
        .select("n", F.inline(zipped))
        .select(F.col("p").cast("double").alias("p"), "n", "value")
    )


def share_of_group(df: DataFrame, count_col: str, group_cols: Sequence[str], share_col: str = "share") -> DataFrame:
    """Add each row's share of its group's total ``count_col``.

    Meant for already aggregated frames (one row per cell of a small table),
    so a window over the group is cheap.
    """
    from pyspark.sql import Window

    w = Window.partitionBy(*group_cols)
    return df.withColumn(share_col, F.col(count_col) / F.sum(count_col).over(w))


def exact_quantile(
    df: DataFrame, group_cols: Sequence[str], value: Column, p: float, out_col: str, extra: dict | None = None
) -> DataFrame:
    """Exact quantile ``p`` per group, interpolated linearly at 0-based
    position p x (n - 1), without gathering a group's values in one task.

    The values are reduced to (group, value, count) and dealt by range, so
    each partition holds a bounded run of consecutive values.  The sizes of
    the earlier partitions tell which ones hold the wanted ranks, and only
    those are ranked value by value.

    ``extra`` maps output names to functions of the value and the count column
    that give further aggregates, placed before ``out_col``.  Returns the
    group columns, the extra columns and ``out_col``; groups without values,
    and those with a NULL among the group columns, are absent.
    """
    from pyspark.sql import Window

    from recordlens.session import materialize

    g = list(group_cols)
    if not g:
        raise ValueError("exact_quantile needs at least one group column")
    given = df.select(*g, value.cast("double").alias("_v")).dropna()
    counted = given.groupBy(*g, "_v").agg(F.count(F.lit(1)).alias("_c")).repartitionByRange(*g, "_v")
    counted = counted.withColumn("_part", F.spark_partition_id()).transform(materialize)

    whole = Window.partitionBy(*g)
    earlier = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = counted.groupBy(*g, "_part").agg(F.sum("_c").alias("_n")).select(
        *g,
        "_part",
        "_n",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
        (F.lit(p) * (F.sum("_n").over(whole) - 1)).alias("_pos"),
    )
    low, high = F.floor("_pos"), F.ceil("_pos")
    wanted = parts.where((F.col("_before") + F.col("_n") > low) & (F.col("_before") <= high)).drop("_n")
    up_to = Window.partitionBy(*g, "_part").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = counted.join(wanted, [*g, "_part"]).withColumn("_end", F.col("_before") + F.sum("_c").over(up_to))
    # the value at 0-based rank k is the smallest whose cumulative end exceeds k
    picked = ranked.groupBy(*g).agg(
        F.min(F.when(F.col("_end") > low, F.col("_v"))).alias("_v1"),
        F.min(F.when(F.col("_end") > high, F.col("_v"))).alias("_v2"),
        F.first("_pos").alias("_pos"),
    )
    share = F.col("_pos") - low
    result = picked.select(*g, ((1 - share) * F.col("_v1") + share * F.col("_v2")).alias(out_col))
    if not extra:
        return result
    about = counted.groupBy(*g).agg(*[f(F.col("_v"), F.col("_c")).alias(name) for name, f in extra.items()])
    return about.join(result, g)


def count_above(limit: float):
    """For ``exact_quantile``: how many values are above ``limit``."""
    return lambda v, n: F.sum(F.when(v > limit, n).otherwise(0))
