"""Exact similarity join of sets.

Two sets of sizes m and n with Jaccard index t or more share at least
t x max(m, n) items.  Put in one common order, rare items first, they must
then share an item among the first n - t x n + 1 of each.  So only sets that
meet in such a beginning are compared, and no pair is missed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordlens.session import materialize


def similar_sets(sets: DataFrame, key: str, items: str, min_similarity: float) -> DataFrame:
    """All pairs ``(a, b, similarity)``, a before b, of rows whose sets have a
    Jaccard index of at least ``min_similarity`` (above 0).

    ``key`` is unique and ``items`` an array of distinct values; empty and NULL
    sets are similar to nothing.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must lie above 0 and not above 1")
    sets = materialize(sets.select(F.col(key).alias("key"), F.col(items).alias("items")).where(F.size("items") > 0))
    single = sets.select("key", F.explode("items").alias("item"))
    rarity = single.groupBy("item").agg(F.count(F.lit(1)).alias("n"))
    ordered = single.join(rarity, "item").groupBy("key").agg(F.sort_array(F.collect_list(F.struct("n", "item"))).alias("items"))
    size = F.size("items")
    # rounding errors must not shorten a beginning
    beginning = size - F.ceil(size * F.lit(min_similarity) - 1e-9).cast("int") + 1
    starts = ordered.select("key", size.alias("size"), F.explode(F.slice("items", 1, beginning)).alias("i")).select("key", "size", "i.item")
    a, b = (starts.select(F.col("key").alias(s), F.col("size").alias(f"n_{s}"), "item") for s in "ab")
    smaller, larger = F.least("n_a", "n_b"), F.greatest("n_a", "n_b")
    met = a.join(b, "item").where((F.col("a") < F.col("b")) & (smaller >= larger * min_similarity - 1e-9)).select("a", "b").distinct()
    for side in "ab":
        met = met.join(sets.select(F.col("key").alias(side), F.col("items").alias(f"items_{side}")), side)
    common = F.size(F.array_intersect("items_a", "items_b"))
    similarity = common / (F.size("items_a") + F.size("items_b") - common)
    return met.select("a", "b", similarity.alias("similarity")).where(F.col("similarity") >= min_similarity)
