"""Near-duplicate embeddings through an inverted multi-index.

Unit vectors are cut into halves, and each half has its own codebook.  The two
nearest codewords give a vector's cell in the product grid.  A vector then
visits cells in order of distance (the multi-sequence order of Babenko and
Lempitsky, 2012), as many as the wanted recall needs, and is compared with
their vectors exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordlens.llm.common import join_by_key, stored
from recordlens.operators.graph import connected_components
from recordlens.session import read_table

SAMPLE = 20_000


def unit_rows(vectors: pd.Series) -> np.ndarray:
    x = np.stack([np.asarray(v, dtype=np.float64) for v in vectors])
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _distances(x: np.ndarray, words: np.ndarray) -> np.ndarray:
    return (x**2).sum(1)[:, None] - 2 * x @ words.T + (words**2).sum(1)


def _nearest(x: np.ndarray, words: np.ndarray) -> np.ndarray:
    return np.concatenate([_distances(x[i : i + 1000], words).argmin(1) for i in range(0, len(x), 1000)])


def _codebook(x: np.ndarray, size: int, rng: np.random.Generator) -> np.ndarray:
    words = x[rng.permutation(len(x))[:size]].copy()
    for _ in range(10):
        near = _nearest(x, words)
        used, first = np.unique(near[order := np.argsort(near, kind="stable")], return_index=True)
        words[used] = np.add.reduceat(x[order], first) / np.diff(first, append=len(x))[:, None]
    return words


@dataclass
class MultiIndex:
    """Codebooks of both halves, and how many cells a vector visits."""

    first: np.ndarray
    second: np.ndarray
    visits: int = 1

    @classmethod
    def fit(cls, sample: np.ndarray, size: int, threshold: float, recall: float, seed: int = 3) -> MultiIndex:
        """Fit to sampled unit vectors.  The visits are those that reach
        ``recall`` of invented partners at exactly the threshold; real partners
        are as close or closer."""
        rng = np.random.default_rng(seed)
        half = sample.shape[1] // 2
        # the visits are measured on rows that the codewords were not fitted to
        kept = min(2000, len(sample) // 10)
        x, fitted = sample[:kept] if kept else sample, sample[kept:]
        index = cls(_codebook(fitted[:, :half], size, rng), _codebook(fitted[:, half:], size, rng))
        noise = rng.standard_normal(x.shape)
        noise -= (noise * x).sum(1, keepdims=True) * x
        length = np.linalg.norm(noise, axis=1, keepdims=True)
        partner = threshold * x + np.sqrt(1 - threshold**2) * noise / np.where(length > 0, length, 1)
        rank = []
        for i in range(0, len(x), 200):
            grid, own = index._grid(x[i : i + 200]), index._grid(partner[i : i + 200])
            for u, v, i_u, i_v in zip(*grid, *(d.argmin(1) for d in own)):
                # cells at most as far as the partner's: for each word of one half, count those of the other
                rank.append(np.searchsorted(np.sort(v), u[i_u] + v[i_v] + 1e-12 - u, side="right").sum())
        index.visits = int(np.quantile(rank, recall, method="higher"))
        return index

    def _grid(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        half = x.shape[1] // 2
        return _distances(x[:, :half], self.first), _distances(x[:, half:], self.second)

    def cells(self, x: np.ndarray) -> np.ndarray:
        """The nearest ``visits`` cells of each vector, its own first.

        A cell that is i-th by one half and j-th by the other has i * j cells
        at most as far, so only the ``visits`` nearest words of a half matter."""
        a, b = self._grid(x)
        order_a, order_b = (np.argsort(d, axis=1, kind="stable")[:, : self.visits] for d in (a, b))
        far = np.take_along_axis(a, order_a, 1)[:, :, None] + np.take_along_axis(b, order_b, 1)[:, None, :]
        best = np.argsort(far.reshape(len(x), -1), axis=1, kind="stable")[:, : self.visits]
        i, j = np.divmod(best, order_b.shape[1])
        return np.take_along_axis(order_a, i, 1) * len(self.second) + np.take_along_axis(order_b, j, 1)


def _linked(group: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Compare a block of a cell's visitors with a block of its members.
    Returns for every linked vector the number of vectors it newly met here and
    the smallest id it is connected to."""
    members, visitors = group[group["member"]], group[group["visitor"]]
    if members.empty or visitors.empty:
        return pd.DataFrame({"id": [], "links": [], "root": []}, dtype=np.int64)
    near = unit_rows(visitors["embedding"]) @ unit_rows(members["embedding"]).T >= threshold
    ids, own = visitors["id"].to_numpy(), members["id"].to_numpy()
    near &= ids[:, None] != own
    v, m = np.nonzero(near)
    # a member counts a visitor only if it does not visit that one's cell itself
    visited = np.stack(members["cells"].to_numpy())
    home = np.array([c[0] for c in visitors["cells"]])
    unseen, homes = np.ones(len(v), dtype=bool), home[v]
    for cell in visited.T:
        unseen &= cell[m] != homes
    links = np.concatenate((np.bincount(v, members["n"].to_numpy()[m], len(ids)), np.bincount(m[unseen], visitors["n"].to_numpy()[v[unseen]], len(own))))
    root_v, root_m = ids.copy(), own.copy()
    while len(v):
        before = root_v.sum() + root_m.sum()
        np.minimum.at(root_v, v, root_m[m])
        np.minimum.at(root_m, m, root_v[v])
        if root_v.sum() + root_m.sum() == before:
            break
    out = pd.DataFrame({"id": np.concatenate((ids, own)), "links": links.astype(np.int64), "root": np.concatenate((root_v, root_m))})
    return out[(out["links"] > 0) | (out["id"] != out["root"])]


def near_duplicate_vectors(
    vectors: DataFrame, threshold: float = 0.93, recall: float = 0.99, per_cell: int = 400, block: int = 2_000, sample: int = SAMPLE
) -> DataFrame:
    """Link vectors of the same label with a cosine of ``threshold`` or more.

    Returns one row per row of ``vectors`` (``vec_id``, ``embedding``,
    ``label``): ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest id reachable) and ``kept`` (it is the row's own).
    A vector that is NULL, all zero, or holds NULL or a non-finite number, and
    one without label, links with nothing.  Vectors of different length are not
    compared.  Rows that share an id are one vector in the groups.

    Equal vectors are one class, so copies are never compared.  Codebooks are
    fitted to ``sample`` classes and grow with the table, so that a cell holds
    about ``per_cell`` of them, up to one codeword for each class that they are
    fitted to (nine tenths of the sample; the rest measures the recall).  The members and the visitors of a crowded
    cell are cut into blocks of about ``block``, and each task compares two blocks.
    """
    usable = F.col("label").isNotNull() & F.coalesce(
        F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists("embedding", lambda v: v != 0), F.lit(False)
    )
    rows = vectors.select("vec_id", "embedding", "label").withColumn("usable", usable)
    key = F.when(F.col("usable") & F.col("vec_id").isNotNull(), F.struct(F.xxhash64("label", "embedding"), F.xxhash64(F.lit(1), "embedding", "label")))
    rows = stored(rows.withColumn("key", key), "vectors")
    classes = rows.where("key is not null").groupBy("key").agg(
        F.min("vec_id").cast("long").alias("id"), F.count(F.lit(1)).alias("n"), F.first("label").alias("label"), F.first("embedding").alias("embedding")
    )
    classes = stored(classes.withColumn("size", F.size("embedding")), "vector-classes")
    found = None
    for size, count in sorted(tuple(r) for r in classes.groupBy("size").count().collect()):
        own = classes.where(F.col("size") == size)
        taken = own.orderBy(F.xxhash64("key")).limit(sample).toPandas()
        words = int(np.clip(np.sqrt(count / per_cell), 1, len(taken)))
        index = MultiIndex.fit(unit_rows(taken["embedding"]), words, threshold, recall)
        part = _search(own, index, threshold, block)
        found = part if found is None else found.unionByName(part)
    alone = rows.where("key is null").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    if found is not None:
        found = stored(found, "vector-links")
        links = found.groupBy("id").agg(F.sum("links").alias("links"))
        edges = found.where("id <> root").select(F.col("id").alias("a"), F.col("root").alias("b"))
        groups = connected_components(found.select(F.col("id").alias("node")), edges).select(F.col("node").alias("id"), "component")
        about = classes.select("key", "id", "n").join(links, "id", "left").join(groups, "id", "left")
        linked = join_by_key(rows.where("key is not null").select("vec_id", "key"), stored(about, "vector-groups"), "key", "n").select(
            "vec_id", (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component_id")
        )
        alone = alone.unionByName(linked)
    return alone.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def _search(classes: DataFrame, index: MultiIndex, threshold: float, block: int) -> DataFrame:
    @F.pandas_udf("array<int>")
    def cells(embedding: pd.Series) -> pd.Series:
        parts = [index.cells(unit_rows(embedding[i : i + 100])) for i in range(0, len(embedding), 100)]
        return pd.Series([row for part in parts for row in part.astype(np.int32)])

    placed = stored(classes.select("id", "n", "label", "embedding").withColumn("cells", cells("embedding")), "vector-cells")
    visits = placed.select("*", F.posexplode("cells").alias("visit", "cell"))
    crowd = visits.groupBy("label", "cell").agg(
        F.ceil(F.count_if(F.col("visit") == 0) / block).cast("int").alias("member_blocks"), F.ceil(F.count(F.lit(1)) / block).cast("int").alias("visitor_blocks")
    )
    visits = visits.join(crowd.where("member_blocks > 0"), ["label", "cell"])
    # a visitor meets every block of members, and a member every block of visitors
    own_m, own_v = (F.pmod(F.xxhash64("id"), F.col(n)).cast("int") for n in ("member_blocks", "visitor_blocks"))
    visits = visits.withColumn("own_m", own_m).withColumn("own_v", own_v)
    as_visitor = F.transform(F.sequence(F.lit(0), F.col("member_blocks") - 1), lambda m: F.struct(m.alias("m"), F.col("own_v").alias("v")))
    as_member = F.transform(F.sequence(F.lit(0), F.col("visitor_blocks") - 1), lambda v: F.struct(F.col("own_m").alias("m"), v.alias("v")))
    pairs = F.when(F.col("visit") == 0, F.array_union(as_visitor, as_member)).otherwise(as_visitor)
    tasks = visits.withColumn("pair", F.explode(pairs)).select(
        "label", "cell", "pair.m", "pair.v", "id", "n", "cells", "embedding",
        ((F.col("visit") == 0) & (F.col("pair.m") == F.col("own_m"))).alias("member"), (F.col("pair.v") == F.col("own_v")).alias("visitor"),
    )
    return tasks.groupBy("label", "cell", "m", "v").applyInPandas(lambda g: _linked(g, threshold), "id long, links long, root long")


def embedding_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the table ``embeddings``."""
    return near_duplicate_vectors(read_table(spark, root, "embeddings"))
