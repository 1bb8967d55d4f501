"""Mix sources to target weights by balanced sampling (the cube method).

Each source gets a target in words.  Its documents are all taken the same
number of times on average: target / source size.  The whole part of that
ratio is taken of every document; the fraction is an inclusion probability.
The cube method (Deville and Tille, 2004) turns probabilities into 0 or 1
while the expected totals of documents and of words stay as they are.
"""

from __future__ import annotations

import math
import random
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordlens.llm.common import join_by_key, stored
from recordlens.session import read_table

WEIGHTS = (1.0, 2.0, 3.0)
_EPS = 1e-9


def word_count(text: Column) -> Column:
    """Runs without ASCII white space; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most_copies: float = 3.0) -> DataFrame:
    """Targets in words for sources (columns ``source``, ``source_size``).

    Sources in code point order, NULL last, weigh ``weights``, repeating.  They
    share the sum of all sizes by weight.  A target stops at ``most_copies``
    times its source; the excess is shared out again until none is above.
    Only the common share per unit of weight reaches the driver.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(order) - 1) % len(weights)
    weighed = stored(sizes.withColumn("weight", F.array(*map(F.lit, weights))[place]), "mix-weights")
    limit = F.col("source_size") * most_copies
    total = weighed.agg(F.sum("source_size")).first()[0] or 0
    share = 0.0
    while True:
        full = F.col("weight") * share >= limit
        spent, weight = weighed.agg(
            F.coalesce(F.sum(F.when(full, limit)), F.lit(0.0)), F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0.0))
        ).first()
        # sources that are full stay full, because the share only grows
        grown = (total - spent) / weight if weight else share
        if grown <= share * (1 + 1e-12):
            break
        share = grown
    return weighed.withColumn("target", F.least(limit, F.col("weight") * share))


class _Flight:
    """Flight phase over a stream of units (probability, size, row).

    Three undecided units have one direction in which their probabilities can
    move without changing the expected number of units or of words.  A random
    step along it, fair on average, decides at least one of them.
    """

    def __init__(self, seed: str):
        self.random = random.Random(seed)
        self.open: list[list] = []

    def add(self, probability: float, size: int, row: tuple) -> list[tuple]:
        """Take in a unit; returns what this decides as (row, 0 or 1)."""
        self.open.append([probability, size, row])
        if not _EPS < probability < 1 - _EPS:
            return self._step([0] * len(self.open))
        if len(self.open) < 3:
            return []
        a, b, c = (u[1] for u in self.open)
        return self._step([c - b, a - c, b - a] if not a == b == c else [1, -1, 0])

    def land(self) -> list[tuple]:
        """Decide the last units: two for the number of words alone, then one
        by a draw."""
        done = []
        while self.open:
            sizes = [u[1] for u in self.open]
            done += self._step([sizes[1], -sizes[0]] if len(sizes) == 2 and all(sizes) else [1] + [0] * (len(sizes) - 1))
        return done

    def _step(self, direction: list[int]) -> list[tuple]:
        moves = [(u[0], d) for u, d in zip(self.open, direction) if d]
        step = 0.0
        if moves:
            up = min((1 - p) / d if d > 0 else -p / d for p, d in moves)
            down = min(p / d if d > 0 else (p - 1) / d for p, d in moves)
            step = up if self.random.random() * (up + down) < down else -down
        done, undecided = [], []
        for unit, d in zip(self.open, direction):
            unit[0] += step * d
            if _EPS < unit[0] < 1 - _EPS:
                undecided.append(unit)
            else:
                done.append((unit[2], int(unit[0] > 0.5)))
        self.open = undecided
        return done


def _settled(decided: list[tuple], excess: float) -> list[tuple]:
    """Undo the error in words that the last draws left: reverse the decision
    that brings it closest to zero, as long as one does."""
    decided = list(decided)
    while decided:
        change = [row[1] * (1 - 2 * taken) for row, taken in decided]
        best = min(range(len(decided)), key=lambda i: abs(excess + change[i]))
        if abs(excess + change[best]) >= abs(excess):
            break
        excess += change[best]
        decided[best] = (decided[best][0], 1 - decided[best][1])
    return decided


_UNIT = ["source_key", "block", "doc_id", "size", "whole", "row", "chance"]


def _flight_round(units: DataFrame, seed: str, reserve: int = 0) -> DataFrame:
    """The flight phase in every block.  ``open`` marks what the landing gets:
    undecided units, and ``reserve`` decided ones of each source's first block."""

    def fly(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, flight, held = None, None, 0
        for frame in frames:
            out: list[tuple] = []
            for key, block, doc_id, size, whole, number, chance in frame[_UNIT].itertuples(index=False, name=None):
                if (key, block) != current:
                    out += [(*u[2], u[0], True) for u in flight.open] if flight else []
                    current, flight, held = (key, block), _Flight(f"{seed}/{key}/{block}"), 0
                for row, taken in flight.add(chance, size, (key, block, doc_id, size, whole, number)):
                    kept = block == 0 and held < reserve and chance > 0
                    held += kept
                    out.append((*row, float(taken), kept))
            yield pd.DataFrame(out, columns=names)
        if flight:
            yield pd.DataFrame([(*u[2], u[0], True) for u in flight.open], columns=names)

    names = [*_UNIT, "open"]
    units = units.withColumn("draw", F.xxhash64(F.lit(seed), "doc_id", "size"))
    dealt = units.repartition("source_key", "block").sortWithinPartitions("source_key", "block", "draw", "doc_id", "size", "row")
    return dealt.select(*_UNIT).mapInPandas(
        fly, "source_key string, block long, doc_id string, size long, whole long, row long, chance double, open boolean"
    )


def _landing(units: DataFrame, seed: int) -> DataFrame:
    """Decide each source's open units, two for a block and the reserve."""

    def land(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def close() -> pd.DataFrame:
            landed = done + flight.land() if flight else []
            excess = sum(row[1] * taken for row, taken in landed) - expected
            rows = [(current, *row[:2], row[2] + taken, row[3]) for row, taken in _settled(landed, excess)]
            return pd.DataFrame(rows, columns=["source_key", "doc_id", "size", "copies", "row"])

        current, flight, done, expected = None, None, [], 0.0
        for frame in frames:
            for key, doc_id, size, whole, number, chance in frame.itertuples(index=False, name=None):
                if key != current:
                    yield close()
                    current, flight, done, expected = key, _Flight(f"{seed}/{key}"), [], 0.0
                expected += size * chance
                done += flight.add(chance, size, (doc_id, size, whole, number))
        yield close()

    dealt = units.repartition("source_key").sortWithinPartitions("source_key", "size", "doc_id", "chance", "row")
    return dealt.select("source_key", "doc_id", "size", "whole", "row", "chance").mapInPandas(
        land, "source_key string, doc_id string, size long, copies long, row long"
    )


def mix(
    docs: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    most_copies: float = 3.0,
    seed: int = 7,
    block: int = 4_000,
    reserve: int = 100,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    size: str | None = None,
    row: str | None = None,
) -> DataFrame:
    """How often the mix takes each document.

    Returns one row per row of ``docs``: ``doc_id``, ``source``, ``size``
    (words), ``source_size``, ``target`` (its source's, in words), ``copies``
    and ``taken`` (``copies`` times ``size``).  A source is cut into blocks of
    about ``block`` documents that are sampled side by side.  Each leaves at
    most two documents undecided; these are sampled again in merged blocks until
    a source has no more than about ``block`` of them, which the landing decides.
    Its last draws miss the target by up to a document; reversing decisions among
    ``reserve`` other documents makes up for that.  Draws depend on ids, sizes and
    ``seed`` alone, so reruns agree however the rows are partitioned.  NULL and blank texts have size 0; a
    NULL source is a source of its own.  ``size`` names a column of known
    sizes, used instead of ``text``.  ``row`` names a column that numbers the
    rows, for tables whose ids do not; it is returned as ``row``.
    """
    key = F.coalesce(F.concat(F.lit("s"), F.col(source)), F.lit("null"))
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), key.alias("source_key"), (F.col(size) if size else word_count(F.col(text))).alias("size"), (F.col(row) if row else F.lit(0)).cast("long").alias("row"))
    id_type = dict(rows.dtypes)["doc_id"]
    rows = stored(rows, "mix-sizes")
    sizes = rows.groupBy("source", "source_key").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n"))
    targets = source_targets(sizes, weights, most_copies)
    ratio = F.when(F.col("source_size") > 0, F.round(F.col("target") / F.col("source_size"), 9)).otherwise(0.0)
    targets = stored(targets.withColumn("whole", F.floor(ratio)).withColumn("chance", ratio - F.floor(ratio)), "mix-targets")
    facts = targets.select("source_key", "n", "whole", "chance")
    units = (
        join_by_key(rows.select("source_key", F.col("doc_id").cast("string").alias("doc_id"), "size", "row"), facts, "source_key", "n")
        .withColumn("block", F.pmod(F.xxhash64(F.lit(seed), "doc_id", "size"), F.ceil(F.col("n") / block)))
    )
    undecided = (F.col("chance") > _EPS) & (F.col("chance") < 1 - _EPS)
    flown = stored(_flight_round(units, f"{seed}", reserve), "mix-flight")
    done, rest = flown.where(~undecided), flown.where(undecided)
    blocks, merged = math.ceil((targets.agg(F.max("n")).first()[0] or 0) / block), block // 2
    while blocks > merged:
        blocks = math.ceil(blocks / merged)
        again = _flight_round(rest.withColumn("block", F.floor(F.col("block") / merged)), f"{seed}/{blocks}")
        flown = stored(again, "mix-flight")
        done, rest = done.unionByName(flown.where(~undecided)), flown.where(undecided)
    decided = done.where("not open").select("source_key", "doc_id", "size", (F.col("whole") + F.col("chance").cast("long")).alias("copies"), "row")
    taken = stored(decided.unionByName(_landing(done.where("open").unionByName(rest), seed)), "mix-taken")
    about = targets.select("source_key", "source", "source_size", "target", "n")
    return join_by_key(taken, about, "source_key", "n").select(
        F.col("doc_id").cast(id_type).alias("doc_id"), "source", "size", "source_size", "target", "copies",
        (F.col("copies") * F.col("size")).alias("taken"), *(["row"] if row else []),
    )


def repeat_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source", **options) -> DataFrame:
    """``docs`` with each row repeated as often as the mix takes it; rows that
    it takes zero times go.  All columns are kept.  Rows without an id, and
    rows that share one, are each taken on their own."""
    numbered = docs.select(
        F.monotonically_increasing_id().alias("number"), F.struct("*").alias("given"),
        F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"),
    )
    numbered = stored(numbered, "mix-rows")  # once written, a row keeps its number
    copies = mix(numbered, row="number", size="size", **options).where("copies > 0").select(F.col("row").alias("number"), "copies")
    repeated = numbered.select("number", "given").join(copies, "number").select("given", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    return repeated.select("given.*")


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """The mix of all sources of the table ``documents``."""
    return mix(read_table(spark, root, "documents"))
