"""A stored word index over texts, and ranked keyword searches in it.

The index is a folder of three Parquet tables: ``postings`` (one row per word
and text, in word order, so that a search reads only the row groups of its
words), ``words`` (how many texts hold each word) and ``totals``.  Searches
never read the texts again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordlens.operators.topk import top_k_per_group

WORD = r"[\p{L}\p{Nd}]+"


def found_words(text: Column) -> Column:
    """All maximal runs of letters or digits, lower-cased, in order."""
    return F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), 0), lambda w: F.lower(w))


def write_word_index(texts: DataFrame, key: str, text: Column, path: str) -> None:
    """Index ``text`` of every row under its unique ``key`` in the new folder ``path``."""
    spark = texts.sparkSession
    rows = texts.select(F.col(key).alias("key"), found_words(text).alias("words"))
    # the empty word stands for the text itself, so that texts without words are counted too
    held = rows.select("key", F.size("words").alias("length"), F.explode(F.concat("words", F.array(F.lit("")))).alias("word"))
    postings = held.groupBy("word", "key", "length").agg(F.count(F.lit(1)).alias("times"))
    # the key splits words that a large part of all texts hold
    postings.repartitionByRange("word", "key").sortWithinPartitions("word", "key").write.parquet(f"{path}/postings")
    postings = spark.read.parquet(f"{path}/postings")
    postings.groupBy("word").agg(F.count(F.lit(1)).alias("texts")).repartitionByRange("word").sortWithinPartitions("word").write.parquet(f"{path}/words")
    totals = postings.where("word = ''").agg(F.count(F.lit(1)).alias("texts"), F.avg("length").alias("mean_length"))
    totals.write.parquet(f"{path}/totals")


def search_word_index(spark: SparkSession, path: str, queries: Sequence[str], k: int = 10, k1: float = 1.2, b: float = 0.75) -> DataFrame:
    """The ``k`` best texts for each different query by BM25: ``query``,
    ``rank``, ``key`` and ``score``, rounded to six places before ranking; ties
    go to the smaller key.  Texts that hold no word of a query are never found."""
    totals = spark.read.parquet(f"{path}/totals").first()
    asked = spark.createDataFrame([(q,) for q in dict.fromkeys(queries)], "query string")
    terms = asked.select("query", F.explode(F.array_distinct(found_words(F.col("query")))).alias("word"))
    wanted = F.col("word").isin([r.word for r in terms.select("word").distinct().collect()])  # the caller's own words
    n = F.col("texts")
    rarity = F.log(1 + (F.lit(totals.texts) - n + 0.5) / (n + 0.5))
    terms = terms.join(spark.read.parquet(f"{path}/words").where(wanted), "word").select("query", "word", rarity.alias("rarity"))
    share = F.col("length") / F.lit(totals.mean_length)
    weight = F.col("rarity") * F.col("times") * (k1 + 1) / (F.col("times") + k1 * (1 - b + b * share))
    found = spark.read.parquet(f"{path}/postings").where(wanted).join(F.broadcast(terms), "word")
    scores = found.groupBy("query", "key").agg(F.round(F.sum(weight), 6).alias("score"))
    best = top_k_per_group(scores, ["query"], [F.col("score").desc(), "key"], k, salt_col="key")
    return best.select("query", "rank", "key", "score")
