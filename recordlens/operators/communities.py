"""Groups of nodes that are linked more strongly to each other than to others.

The search follows the Louvain method.  Nodes move to the neighbouring group
that raises modularity most; groups then become the nodes of a smaller graph,
and so on.  Where the original moves one node at a time, here half of all
nodes decide at once, another half in each round, so that a round is a few
joins over the links and neighbours seldom swap places.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordlens.operators.graph import connected_components
from recordlens.session import materialize


def _settled(flows: DataFrame, total: float, rounds: int) -> DataFrame:
    """``node`` and its ``group`` after nodes have moved between groups.

    ``flows`` has each link in both directions (``u``, ``v``, ``w``), and a
    row from a node to itself with twice the weight inside it.
    """
    groups = flows.groupBy(F.col("u").alias("node")).agg(F.sum("w").alias("strength"))
    groups = materialize(groups.select("node", "strength", F.col("node").alias("group"), F.lit(False).alias("moved")))
    few, before = groups.count() / 1000, float("inf")
    for turn in range(rounds):
        held = groups.groupBy("group").agg(F.sum("strength").alias("held"))
        state = groups.join(held, "group").select("node", "strength", "group", "held")
        deciding = flows.where((F.col("u") != F.col("v")) & (F.pmod(F.xxhash64("u", F.lit(turn)), F.lit(2)) == 0))
        options = deciding.join(state.select(F.col("node").alias("v"), "group", "held"), "v")
        options = options.groupBy("u", "group").agg(F.sum("w").alias("w"), F.first("held").alias("held"))
        own = state.select(F.col("node").alias("u"), "strength", F.col("group").alias("own"), F.col("held").alias("own_held"))
        stays = F.col("group") == F.col("own")
        others = F.col("held") - F.when(stays, F.col("strength")).otherwise(0.0)
        options = options.join(own, "u").withColumn("gain", F.col("w") - F.col("strength") * others / total)
        alone = F.col("strength") * (F.col("strength") - F.col("own_held")) / total  # no link into the own group
        best = options.groupBy("u").agg(
            F.max(F.when(~stays, F.struct("gain", "group"))).alias("best"), F.coalesce(F.max(F.when(stays, F.col("gain"))), F.first(alone)).alias("now")
        )
        moves = best.where(F.col("best.gain") > F.col("now") + 1e-9).select(F.col("u").alias("node"), F.col("best.group").alias("to"))
        groups = groups.join(moves, "node", "left").select(
            "node", "strength", F.coalesce("to", "group").alias("group"), F.col("to").isNotNull().alias("moved")
        )
        groups = materialize(groups)
        moved = groups.where("moved").count()
        if moved + before <= few:
            break
        before = moved
    return groups.select("node", "group")


def communities(links: DataFrame, rounds: int = 16, least_gain: float = 1e-3) -> DataFrame:
    """Group the ends of undirected links ``(a, b, w)`` with positive weights.

    Returns ``node``, ``component`` (the smallest node of its group) and
    ``component_size``.  Every group is connected by links inside it.  The
    search ends when a further level raises modularity by less than
    ``least_gain``.  Links from a node to itself are ignored.
    """
    links = materialize(links.where("a <> b").select("a", "b", F.col("w").cast("double").alias("w")))
    ends = F.array(F.struct(F.col("a").alias("u"), F.col("b").alias("v"), "w"), F.struct(F.col("b").alias("u"), F.col("a").alias("v"), "w"))
    flows = materialize(links.select(F.inline(ends)))
    total = flows.agg(F.sum("w")).first()[0] or 0.0
    members = materialize(flows.select(F.col("u").alias("node"), F.col("u").alias("group")).distinct())
    best = -1.0
    while total:
        groups = _settled(flows, total, rounds)
        for end in "uv":
            flows = flows.join(groups.select(F.col("node").alias(end), F.col("group").alias(f"{end}_group")), end)
        flows = materialize(flows.groupBy(F.col("u_group").alias("u"), F.col("v_group").alias("v")).agg(F.sum("w").alias("w")))
        held = flows.groupBy("u").agg(F.sum("w").alias("all"), F.sum(F.when(F.col("u") == F.col("v"), F.col("w")).otherwise(0.0)).alias("inside"))
        quality = held.agg(F.sum(F.col("inside") / total - F.pow(F.col("all") / total, F.lit(2)))).first()[0]
        if quality <= best:
            break
        members = members.join(groups.select(F.col("node").alias("group"), F.col("group").alias("wider")), "group")
        members = materialize(members.select("node", F.col("wider").alias("group")))
        if quality < best + least_gain:
            break
        best = quality
    inside = links.join(members.select(F.col("node").alias("a"), F.col("group").alias("of_a")), "a")
    inside = inside.join(members.select(F.col("node").alias("b"), F.col("group").alias("of_b")), "b").where("of_a = of_b")
    return connected_components(members, inside)
