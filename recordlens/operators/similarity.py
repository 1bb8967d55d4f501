"""Near-duplicate pairs by MinHash and locality-sensitive hashing.

Documents become sets of word shingles.  Each set gets ``bands x rows``
MinHash values; the values of a band are hashed into one bucket key.  Two
sets with Jaccard similarity s share at least one bucket with probability
1 - (1 - s^rows)^bands.  With the defaults (16 bands of 10 rows) that is
above 0.999 at s = 0.9 and about 0.005 at s = 0.45, so only likely pairs are
ever formed.  Candidates are then verified with their exact Jaccard index,
which is reported; no pair below the threshold survives.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from recordlens.session import checkpoint_dir, materialize

_WORD = r"[\p{L}\p{Nd}]+"


def words(text: Column) -> Column:
    """Maximal runs of letters or digits of the lower-cased text."""
    return F.regexp_extract_all(F.lower(text), F.lit(_WORD), 0)


def word_text(text: Column) -> Column:
    """The lower-cased words of a text joined by single spaces."""
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{Nd}]+", " "))


def shingles(text: Column, k: int, short_whole: bool = True) -> Column:
    """Distinct k-word sequences of a text, each as its words joined by a space.

    One regular-expression pass over the normalised text: a lookahead at
    every word start captures the next k words, so no per-word arrays are
    built.  With ``short_whole`` a text of 1 to k - 1 words is one shingle,
    its whole word sequence; NULL when the text has no word (or, without
    ``short_whole``, fewer than k words).
    """
    norm = word_text(text)
    pattern = rf"(?:^| )(?=({_WORD}(?: {_WORD}){{{k - 1}}}))"
    grams = F.array_distinct(F.regexp_extract_all(norm, F.lit(pattern), 1))
    out = F.when(F.size(grams) > 0, grams)
    if short_whole:
        out = out.when(norm != F.lit(""), F.array(norm))
    return out


def _band_keys(bands: int, rows: int, seed: int):
    rng = np.random.default_rng(seed)
    seeds = rng.integers(0, 1 << 63, size=(bands, rows), dtype=np.uint64)
    odd = rng.integers(0, 1 << 63, size=(bands, rows), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    half = np.uint64(32)

    def keys(hashes: pd.Series) -> pd.Series:
        """Bucket keys of all (non-empty) sets of a batch at once."""
        if hashes.empty:
            return pd.Series([], dtype=object)
        values = np.concatenate(hashes.to_list()).astype(np.int64).view(np.uint64)
        starts = np.concatenate(([0], np.cumsum(hashes.map(len).to_numpy())[:-1]))
        out = np.zeros((len(hashes), bands), dtype=np.uint64)
        for band in range(bands):
            for row in range(rows):
                mixed = (values ^ seeds[band, row]) * odd[band, row]
                smallest = np.minimum.reduceat(mixed ^ (mixed >> half), starts)
                out[:, band] = (out[:, band] ^ smallest) * odd[band, row]
                out[:, band] ^= out[:, band] >> half
        return pd.Series(list(out.view(np.int64)))

    return keys


def _pairs_within(members: DataFrame, block: int) -> DataFrame:
    """All pairs of documents with the same ``rep``.  The pairs are part of the
    result; a group of more than ``block`` documents is cut into blocks, and
    every two blocks meet under a key of their own, so many tasks share them."""
    sizes = members.groupBy("rep").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"), F.count(F.lit(1)).alias("n"))
    dealt = members.join(sizes.where("n > 1"), "rep").withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    left = dealt.select("rep", F.col("own").alias("i"), other.alias("j"), F.col("id").alias("a"))
    right = dealt.select("rep", other.alias("i"), F.col("own").alias("j"), F.col("id").alias("b"))
    return left.join(right, ["rep", "i", "j"]).where(F.col("a") < F.col("b")).select("a", "b", F.lit(1.0).alias("similarity"))


def near_duplicate_pairs(
    docs: DataFrame,
    id_col: str,
    set_col: str,
    threshold: float = 0.7,
    bands: int = 16,
    rows: int = 10,
    seed: int = 1,
    block: int = 2_000,
) -> DataFrame:
    """Pairs ``(a, b)`` with ``a < b`` whose shingle sets have Jaccard index at
    least ``threshold``, with that index as ``similarity``.

    Shingles become 64-bit hashes before anything is written or shuffled.
    Documents with identical sets are first collapsed to one representative,
    so LSH buckets hold distinct sets only and a document repeated many times
    does not multiply the candidate join in every band.  Signatures come from
    a vectorised pandas UDF; bucketing, the candidate self-join on (band,
    bucket), the exact verification and the expansion back to documents are
    Spark joins.  Documents sharing a set are similar with index 1.
    """
    from pyspark.sql.functions import pandas_udf

    spark = docs.sparkSession
    checkpoint_dir(spark)
    keyer = pandas_udf(_band_keys(bands, rows, seed), ArrayType(LongType()))
    # the sets feed the signatures, both sides of the verification and the
    # expansion: write them once to the shared checkpoint folder
    sets = (
        docs.select(F.col(id_col).alias("id"), F.array_sort(F.array_distinct(F.transform(set_col, lambda x: F.xxhash64(x)))).alias("s"))
        .where(F.size("s") > 0)
        .transform(materialize)
    )
    groups = sets.groupBy("s").agg(F.min("id").alias("rep")).transform(materialize)
    members = sets.join(groups, "s").select("id", "rep")

    buckets = groups.select("rep", F.posexplode(keyer("s")).alias("band", "bucket"))
    left = buckets.select(F.col("rep").alias("ra"), "band", "bucket")
    right = buckets.select(F.col("rep").alias("rb"), "band", "bucket")
    cands = left.join(right, ["band", "bucket"]).where(F.col("ra") < F.col("rb")).select("ra", "rb").distinct()
    sa = groups.select(F.col("rep").alias("ra"), F.col("s").alias("sa"))
    sb = groups.select(F.col("rep").alias("rb"), F.col("s").alias("sb"))
    similar = (
        cands.join(sa, "ra")
        .join(sb, "rb")
        .select(
            "ra",
            "rb",
            (F.size(F.array_intersect("sa", "sb")) / F.size(F.array_union("sa", "sb"))).alias("similarity"),
        )
        .where(F.col("similarity") >= threshold)
    )
    ma = members.select(F.col("id").alias("x"), F.col("rep").alias("ra"))
    mb = members.select(F.col("id").alias("y"), F.col("rep").alias("rb"))
    across = similar.join(ma, "ra").join(mb, "rb").select(
        F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"), "similarity"
    )
    return across.unionByName(_pairs_within(members, block))
