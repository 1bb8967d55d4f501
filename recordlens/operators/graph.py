"""Graph algorithms over edge-list DataFrames.

Each round is a handful of joins and aggregates over the edge table.  Each
round's result is written as a table into the session's shared checkpoint
folder (``recordlens.session.materialize``), so a lost executor recomputes
one round, not the whole history, and plans stay small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordlens.session import checkpoint_dir, materialize


def _undirected(edges: DataFrame) -> DataFrame:
    """Both directions of every edge as (u, v), without self loops."""
    e = edges.where(F.col("a") != F.col("b"))
    return e.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        e.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of u to the smallest node around u."""
    d = _undirected(edges)
    m = d.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (
        d.where(F.col("v") > F.col("u"))
        .join(m, "u")
        .select(F.col("v").alias("a"), F.col("m").alias("b"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link u and its smaller neighbours to the smallest of them."""
    d = _undirected(edges).where(F.col("v") < F.col("u"))
    m = d.groupBy("u").agg(F.min("v").alias("m"))
    linked = d.join(m, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    own = m.select(F.col("u").alias("a"), F.col("m").alias("b"))
    return linked.unionByName(own).where(F.col("a") != F.col("b")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """True when the edges (child a > parent b) form stars: every child has
    one parent and no parent is itself a child.

    Every round keeps the connectivity and orients edges from the larger to
    the smaller node, so in that state each component is a star around its
    smallest node and the labels are final.  One aggregate over both ends of
    every edge decides it.
    """
    ends = edges.select(F.col("a").alias("x"), F.lit(1).alias("child"), F.lit(0).alias("parent")).unionByName(
        edges.select(F.col("b").alias("x"), F.lit(0).alias("child"), F.lit(1).alias("parent"))
    )
    per_node = ends.groupBy("x").agg(F.sum("child").alias("c"), F.max("parent").alias("p"))
    return per_node.where((F.col("c") > 1) | ((F.col("c") >= 1) & (F.col("p") == 1))).isEmpty()


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Label every node with the smallest node of its connected component.

    ``nodes`` has a column ``node``; ``edges`` has ``a`` and ``b``
    (undirected).  Uses the alternating large-star / small-star rounds of
    Kiveris et al. (2014), which converge in O(log^2 n) rounds with no step
    that gathers a component in one task.  Returns ``node``, ``component``
    and ``component_size``.
    """
    spark = nodes.sparkSession
    checkpoint_dir(spark)
    # orient every edge from the larger to the smaller node; self loops link nothing
    e = (
        edges.where(F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b")))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
        .transform(materialize)
    )
    for _ in range(max_rounds):
        if _is_star_forest(e):
            break
        e = _small_star(_large_star(e)).transform(materialize)
    else:
        raise RuntimeError(f"components did not settle within {max_rounds} rounds")
    # at convergence every non-root node has one edge to its component's root
    labels = e.where(F.col("a") > F.col("b")).select(F.col("a").alias("node"), F.col("b").alias("component"))
    labelled = nodes.select("node").distinct().join(labels, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )
    sizes = labelled.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labelled.join(sizes, "component").select("node", "component", "component_size")


def pagerank(
    nodes: DataFrame,
    links: DataFrame,
    damping: float = 0.85,
    tol: float = 3e-5,
    max_iter: int = 300,
    check_every: int = 4,
) -> DataFrame:
    """Weighted PageRank with uniform teleport and dangling mass.

    ``nodes`` has ``node``; ``links`` has ``src``, ``dst`` and ``w`` (no self
    loops).  The fixed point of rank(v) = (1 - d) / N + d (sum of rank(u)
    w(u,v) / W(u) + dangling / N) is proportional to that of the iteration
    x(v) = (1 - d) / N + d sum x(u) w(u,v) / W(u), because teleport and
    dangling mass together add the same amount to every node.  So rounds
    need no global aggregate: each is one join of the links with the ranks
    and one aggregate by destination, and the result is normalised to sum 1
    at the end.  Links and nodes are partitioned once, before the rounds, so
    that a round shuffles only what it sends to the destinations.  Every ``check_every`` rounds the ranks are written to the
    checkpoint folder and the largest relative change of the normalised
    ranks since the previous check is tested against ``tol``; the shape
    converges geometrically (rate at most d), so the remaining relative error
    is a small multiple of tol.
    """
    spark = nodes.sparkSession
    checkpoint_dir(spark)
    out_w = links.groupBy("src").agg(F.sum("w").alias("_W"))
    norm = links.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("_W")).alias("p"))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    norm = norm.transform(materialize).repartition(tasks, "src").persist()
    norm.count()  # joins see how the links are partitioned only once they are cached
    base = nodes.select("node").distinct().transform(materialize).repartition(tasks, "node").persist()
    n = base.count()
    if n == 0:
        return spark.createDataFrame([], "node string, rank double")
    teleport = (1.0 - damping) / n
    ranks = base.select("node", F.lit(1.0 / n).alias("rank")).transform(materialize)
    last, last_total = ranks, 1.0
    for i in range(1, max_iter + 1):
        contrib = (
            norm.join(ranks.select(F.col("node").alias("src"), "rank"), "src")
            .groupBy("dst")
            .agg(F.sum(F.col("rank") * F.col("p")).alias("c"))
        )
        ranks = base.join(contrib, base["node"] == contrib["dst"], "left").select(
            "node", (F.lit(teleport) + F.lit(damping) * F.coalesce("c", F.lit(0.0))).alias("rank")
        )
        if i % check_every == 0:
            ranks = ranks.transform(materialize)
            total = ranks.agg(F.sum("rank")).first()[0]
            # compare the normalised vectors: the overall scale, which the final
            # normalisation removes, converges more slowly than their shape
            delta = (
                ranks.join(last.withColumnRenamed("rank", "_old"), "node")
                .agg(
                    F.max(
                        F.abs(F.col("rank") / F.lit(total) - F.col("_old") / F.lit(last_total))
                        / (F.col("rank") / F.lit(total))
                    )
                )
                .first()[0]
            )
            last, last_total = ranks, total
            if delta is not None and delta < tol:
                break
    else:
        raise RuntimeError(f"ranks did not converge within {max_iter} rounds")
    norm.unpersist()
    base.unpersist()
    return ranks.select("node", (F.col("rank") / F.lit(total)).alias("rank"))


def reach_within_hops(links: DataFrame, seed: str, max_hops: int = 3) -> DataFrame:
    """Nodes reachable from ``seed`` along 1 to ``max_hops`` directed links,
    with the shortest hop count; ``seed`` itself is left out.

    Breadth-first: each hop joins the new frontier with the links and removes
    nodes already reached with an anti join.
    """
    spark = links.sparkSession
    checkpoint_dir(spark)
    l = links.select("src", "dst").distinct()
    visited = spark.createDataFrame([(seed, 0)], "node string, hops int")
    frontier = visited.select("node")
    for hop in range(1, max_hops + 1):
        nxt = (
            frontier.join(l, frontier["node"] == l["src"])
            .select(F.col("dst").alias("node"))
            .distinct()
            .join(visited, "node", "left_anti")
            .transform(materialize)
        )
        if nxt.isEmpty():
            break
        visited = visited.unionByName(nxt.withColumn("hops", F.lit(hop))).transform(materialize)
        frontier = nxt
    return visited.where(F.col("hops") > 0)


def triangles(links: DataFrame) -> DataFrame:
    """``node``, ``degree`` and ``triangles`` for each end of undirected links
    ``(a, b)``, given once each with a before b.

    Every link points from the node with fewer links to the one with more.
    Then no node, however many links it has, points to more than about the
    square root of twice the number of links, and each triangle is found once,
    at its node with the fewest.
    """
    links = materialize(links)
    ends = links.select(F.explode(F.array("a", "b")).alias("node"))
    degrees = materialize(ends.groupBy("node").agg(F.count(F.lit(1)).alias("degree")))
    for side in "ab":
        links = links.join(degrees.select(F.col("node").alias(side), F.struct("degree", "node").alias(f"of_{side}")), side)
    low, high = F.least("of_a", "of_b"), F.greatest("of_a", "of_b")
    pointed = materialize(links.select(low["node"].alias("low"), high.alias("high")))
    second, third = (pointed.select("low", F.col("high").alias(x)) for x in ("second", "third"))
    wedges = second.join(third, "low").where(F.col("second") < F.col("third"))
    wedges = wedges.select("low", F.col("second.node").alias("second"), F.col("third.node").alias("third"))
    closing = pointed.select(F.col("low").alias("second"), F.col("high.node").alias("third"))
    corners = wedges.join(closing, ["second", "third"]).select(F.explode(F.array("low", "second", "third")).alias("node"))
    counts = corners.groupBy("node").agg(F.count(F.lit(1)).alias("triangles"))
    return degrees.join(counts, "node", "left").fillna(0, ["triangles"])
