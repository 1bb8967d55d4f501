"""Near-duplicate documents by SimHash fingerprints and covering hashing.

A fingerprint has 64 bits.  Two documents are linked when their fingerprints
differ in at most ``max_distance`` bits.  The search uses a covering family of
bit masks (Pagh, 2016): with radius r there are 2^(r+1) - 1 masks, and for any
set of up to r differing bits one mask leaves all of them out.  So every pair
within the radius agrees on at least one masked fingerprint: no link is missed
by chance.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordlens.llm.common import join_by_key, stored
from recordlens.operators.graph import connected_components
from recordlens.session import read_table

BITS = 64
_CHUNK = 1 << 16


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """The signed 64-bit SimHash of a text's word shingles, repeats included.

    Words are runs without ASCII white space of the text with A-Z in lower
    case.  A text with fewer words than a shingle is one shingle; a text
    without words, or NULL, has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    total = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(BITS, dtype=np.int64)
    for start in range(0, total, _CHUNK):
        part = words[start : start + _CHUNK + shingle_words - 1]
        if len(part) >= shingle_words:
            grams = map(b" ".join, zip(*(part[i:] for i in range(shingle_words))))
        else:
            grams = iter([b" ".join(part)])
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, grams, repeat(42)), dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def fingerprints(text: Column, shingle_words: int = 4) -> Column:
    """``fingerprint`` of a text column."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return simhash(text)


def covering_masks(radius: int) -> list[int]:
    """Masks (as signed 64-bit numbers) of which at least one avoids any given
    ``radius`` bit positions.

    Bit i carries a non-zero vector of radius + 1 binary digits.  Mask v keeps
    the bits whose vector has an odd inner product with v.  Any ``radius``
    vectors span less than the whole space, so some v is orthogonal to all.
    """
    vectors = (1 << (radius + 1)) - 1
    masks = []
    for v in range(1, vectors + 1):
        mask = sum(1 << i for i in range(BITS) if ((i % vectors + 1) & v).bit_count() % 2)
        masks.append(mask - (1 << BITS) if mask >> (BITS - 1) else mask)
    return masks


def _stars(values: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links (member, smallest member) of the groups that fingerprints within
    ``radius`` bits of each other form.  A breadth-first search drops what it
    has reached, so a dense group costs little more than its size."""
    rest, links = np.sort(values.astype(np.int64)), []
    while len(rest) > 1:
        root, rest = rest[0], rest[1:]
        frontier = [root]
        while frontier and len(rest):
            differing = (rest ^ frontier.pop()).view(np.uint64)  # of a signed number only the magnitude is counted
            near = np.bitwise_count(differing) <= radius
            if near.any():
                found, rest = rest[near], rest[~near]
                frontier.extend(found)
                links.extend((int(f), int(root)) for f in found)
    return links


def link_fingerprints(prints: DataFrame, max_distance: int = 4, block: int = 20_000) -> DataFrame:
    """Links ``(a, b)`` that connect the distinct fingerprints in column ``fp``
    exactly as all pairs within ``max_distance`` bits would.

    Fingerprints meet under each covering mask.  Most meet none and go after
    one count.  A crowded bucket is dealt in blocks of about ``block`` values
    and every two blocks are compared in a task of their own, so no task holds
    more than two blocks.
    """
    keys = F.array(
        *[
            F.struct(F.lit(t).alias("mask"), F.col("fp").bitwiseAND(F.lit(m)).alias("key"))
            for t, m in enumerate(covering_masks(max_distance))
        ]
    )
    met = prints.select("fp", F.explode(keys).alias("k")).select("fp", "k.mask", "k.key")
    met = met.repartition("mask", "key")
    crowds = met.groupBy("mask", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / block).cast("int")
    dealt = (
        met.join(crowds, ["mask", "key"])
        .withColumn("blocks", blocks)
        .withColumn("i", F.pmod(F.xxhash64("fp"), F.col("blocks")).cast("int"))
        .withColumn("j", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .groupBy("mask", "key", F.least("i", "j").alias("i"), F.greatest("i", "j").alias("j"))
        .agg(F.collect_list("fp").alias("fps"))
    )

    @F.pandas_udf("array<struct<a:long,b:long>>")
    def stars(groups: pd.Series) -> pd.Series:
        return pd.Series([[{"a": a, "b": b} for a, b in _stars(np.asarray(g), max_distance)] for g in groups])

    return dealt.select(F.explode(stars("fps")).alias("e")).select("e.a", "e.b").distinct()


def near_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = 4,
    max_distance: int = 4,
) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row for every row of ``docs``: ``doc_id``, ``fingerprint`` (16
    hexadecimal digits) and ``component_id``, the smallest id in the group.
    NULL, empty and blank texts share fingerprint 0.  Rows with a NULL id take
    part and get the group's smallest other id, or NULL if there is none.
    Other columns of ``docs`` are not read.
    """
    rows = stored(
        docs.select(F.col(doc_id).alias("doc_id"), fingerprints(F.col(text), shingle_words).alias("fp")), "simhash"
    )
    classes = stored(rows.groupBy("fp").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n")), "simhash-classes")
    links = stored(link_fingerprints(classes.select("fp"), max_distance), "simhash-links")
    ends = links.select(F.col("a").alias("node")).union(links.select(F.col("b").alias("node")))
    groups = connected_components(ends, links).select(F.col("node").alias("fp"), "component")
    grouped = classes.join(groups, "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    smallest = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    named = stored(grouped.join(smallest, "component").select("fp", "n", "component_id"), "simhash-groups")
    return join_by_key(rows, named, "fp", "n").select(
        "doc_id", _digits(F.col("fp")).alias("fingerprint"), "component_id"
    )


def keep_one_of_each_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """``docs`` with one row of every near-duplicate group, the one with the
    smallest id; all columns are kept.

    Rows that share an id count as one document if their fingerprints are
    equal.  Rows with a NULL id cannot be told apart and all stay.
    """
    found = stored(near_duplicates(docs, doc_id, text, **options), "simhash-found")
    ids = found.groupBy(F.col("doc_id").alias("_id")).agg(
        F.count(F.lit(1)).alias("_rows"), F.max(F.col("doc_id") == F.col("component_id")).alias("_stays")
    )
    single, several = ids.where("_stays and _rows = 1"), ids.where("_stays and _rows > 1")
    once = docs.join(single, docs[doc_id] == single["_id"], "left_semi")
    repeated = docs.join(several, docs[doc_id] == several["_id"], "left_semi")
    firsts = found.where("doc_id = component_id").select(F.col("doc_id").alias("_id"), F.col("fingerprint").alias("_of"))
    repeated = repeated.withColumn("_print", _digits(fingerprints(F.col(text), options.get("shingle_words", 4))))
    repeated = repeated.dropDuplicates([doc_id, "_print"])
    repeated = repeated.join(firsts, (repeated[doc_id] == firsts["_id"]) & (repeated["_print"] == firsts["_of"]), "left_semi")
    return once.unionByName(repeated.drop("_print")).unionByName(docs.where(F.col(doc_id).isNull()))


def _digits(fp: Column) -> Column:
    return F.lower(F.lpad(F.hex(fp), 16, "0"))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the table ``documents``: 4-word shingles, at
    most 4 differing bits."""
    return near_duplicates(read_table(spark, root, "documents"))
