"""Who mails whom: searches in the archive, tight circles and communities of
contacts, and lasting changes in how much each person mails."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordlens.operators.communities import communities
from recordlens.operators.graph import triangles
from recordlens.operators.text_index import search_word_index, write_word_index
from recordlens.plans.emails import all_recipients, load_edges, load_unique, sent_edges
from recordlens.session import scratch_path

SEARCHES = ("credit review", "storage deal", "settlement invoice")


def write_message_index(messages: DataFrame, path: str) -> None:
    """Index the words of subjects and bodies of unique messages."""
    write_word_index(messages, "file", F.concat_ws("\n", "subject", "body"), path)


def search_messages(spark: SparkSession, index: str, queries: Sequence[str] = SEARCHES, k: int = 10) -> DataFrame:
    """The ``k`` messages that match each query best, from a stored index."""
    return search_word_index(spark, index, queries, k).withColumnRenamed("key", "file")


def contact_triangles(edges: DataFrame) -> DataFrame:
    """For each address its contacts, how many pairs of them are contacts
    themselves, and their share of all such pairs (NULL with one contact)."""
    a, b = F.least("sender", "recipient"), F.greatest("sender", "recipient")
    links = sent_edges(edges).where("sender != recipient").select(a.alias("a"), b.alias("b")).distinct()
    pairs = F.col("degree") * (F.col("degree") - 1) / 2
    return triangles(links).select(
        F.col("node").alias("address"),
        F.col("degree").alias("contacts"),
        "triangles",
        F.when(F.col("degree") > 1, F.col("triangles") / pairs).alias("clustering"),
    )


def contact_links(messages: DataFrame) -> DataFrame:
    """Undirected links ``(a, b, w)`` between addresses.  Each message has a weight
    of 1, shared by its recipients, so that mass mailings do not dominate."""
    sent = messages.where(F.col("sender").isNotNull()).select("sender", all_recipients().alias("to"))
    mail = sent.select("sender", F.explode("to").alias("recipient"), (1 / F.size("to")).alias("w")).where("sender != recipient")
    ends = F.least("sender", "recipient").alias("a"), F.greatest("sender", "recipient").alias("b")
    return mail.groupBy(*ends).agg(F.sum("w").alias("w"))


def mail_communities(messages: DataFrame) -> DataFrame:
    """The group of each address: people who mail each other more than others,
    named after its smallest address."""
    found = communities(contact_links(messages))
    return found.select(F.col("node").alias("address"), F.col("component").alias("community"), F.col("component_size").alias("community_size"))


def cheapest_cuts(counts: np.ndarray, shortest: int = 3) -> list[list[int]]:
    """Where to cut each row of monthly counts into stretches of even activity.

    A stretch of n months with s messages costs -2 s ln(s / n), each cut
    3 ln(months).  Among divisions of equal cost the one with the fewest cuts
    wins, then the one with the earliest last cut, and so on backwards.
    """
    rows, months = counts.shape
    until = np.concatenate((np.zeros((rows, 1)), np.cumsum(counts, axis=1)), axis=1)
    n = np.arange(months + 1)[None, :] - np.arange(months + 1)[:, None]
    s = until[:, None, :] - until[:, :, None]  # messages from month i to before month j
    with np.errstate(divide="ignore", invalid="ignore"):
        stretch = np.where(s > 0, -2 * s * np.log(s / n), 0.0)
    stretch = np.where(n >= shortest, stretch, np.inf)
    costs, chosen = [stretch[:, 0, :]], []
    for _ in range(months // shortest - 1):
        options = costs[-1][:, :, None] + stretch + 3 * np.log(months)
        costs.append(options.min(axis=1))
        chosen.append((options <= costs[-1][:, None, :] + 1e-6).argmax(axis=1))
    total = np.stack([c[:, months] for c in costs], axis=1)
    cuts = (total <= total.min(axis=1, keepdims=True) + 1e-6).argmax(axis=1)
    found = []
    for row, left in enumerate(cuts.tolist()):
        places, end = [], months
        for k in range(left - 1, -1, -1):
            end = int(chosen[k][row, end])
            places.append(end)
        found.append(places[::-1])
    return found


def sender_shifts(messages: DataFrame, first: str = "1999-01", last: str = "2002-06") -> DataFrame:
    """Lasting changes in each sender's messages per month, between the months
    ``first`` and ``last``: when it changed, and the means before and after."""
    start, end = (_dt.date.fromisoformat(f"{m}-01") for m in (first, last))
    months = (end.year - start.year) * 12 + end.month - start.month + 1
    month = (F.year("sent_at") - start.year) * 12 + F.month("sent_at") - start.month
    sent = messages.select("sender", month.alias("month")).where(F.col("sender").isNotNull() & F.col("month").between(0, months - 1))
    monthly = sent.groupBy("sender", "month").agg(F.count(F.lit(1)).alias("n"))
    activity = monthly.groupBy("sender").agg(F.collect_list("month").alias("at"), F.collect_list("n").alias("n"))

    def changes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for low in range(0, len(batch), 1000):
                part = batch.iloc[low : low + 1000]
                counts = np.zeros((len(part), months))
                for row, (at, n) in enumerate(zip(part["at"], part["n"])):
                    counts[row, at] = n
                rows = []
                for sender, own, cuts in zip(part["sender"], counts, cheapest_cuts(counts)):
                    means = [own[i:j].mean() for i, j in zip([0, *cuts], [*cuts, months])]
                    rows += [(sender, cut, *means[i : i + 2]) for i, cut in enumerate(cuts)]
                yield pd.DataFrame(rows, columns=["sender", "cut", "mean_before", "mean_after"])

    found = activity.mapInPandas(changes, "sender string, cut int, mean_before double, mean_after double")
    return found.select("sender", F.add_months(F.lit(start), F.col("cut")).alias("changed_in"), "mean_before", "mean_after")


def email_search_job(spark: SparkSession, root: str, queries: Sequence[str] = SEARCHES, k: int = 10) -> DataFrame:
    """Index the archive, then search the stored index."""
    index = scratch_path(spark, "message-index")
    write_message_index(load_unique(spark, root), index)
    return search_messages(spark, index, queries, k)


def email_contact_triangles_job(spark: SparkSession, root: str) -> DataFrame:
    return contact_triangles(load_edges(spark, root))


def email_sender_shifts_job(spark: SparkSession, root: str) -> DataFrame:
    return sender_shifts(load_unique(spark, root))


def email_communities_job(spark: SparkSession, root: str) -> DataFrame:
    return mail_communities(load_unique(spark, root))
