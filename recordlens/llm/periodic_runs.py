"""Stretches of text that repeat the same words over and over.

A run is a stretch of words with a smallest period q (words q apart are equal)
that neither neighbour extends.  Its beginning occurs again q words later, and
the two occurrences can be extended neither to the left nor to the right: they
are a maximal pair.  The other way round, a maximal pair whose distance is
small against its length is a run.  So it is enough to list such pairs:

* The suffixes of the word lists are sorted by doubling, with the number of
  words that neighbours share (LCP).
* The tree of LCP intervals is built from the leaves upward.  An interval
  holds the positions of one repeated word sequence, classed by the word to
  their left.  Where two intervals join, close positions of different classes
  are the maximal pairs.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordlens.llm.tokens import text_slices


def sorted_repeats(words: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions whose next ``shortest`` words occur elsewhere too, in the order
    of the suffixes that start there, and how many words each suffix shares
    with the one before it (0 if fewer than ``shortest``)."""
    _, group, sizes = np.unique(words, return_inverse=True, return_counts=True)
    # rank: how many suffixes come before all that begin alike; the end of the words has rank -1
    ranks = np.append((np.cumsum(sizes) - sizes)[group], -1).astype(np.int32)
    levels = [ranks]  # level k tells suffixes apart by their first 2^k words
    active = np.nonzero(sizes[group] > 1)[0]
    while len(active):
        own = ranks[active].astype(np.int64)
        after = ranks[np.minimum(active + (1 << (len(levels) - 1)), len(words))]
        order = np.argsort(own * (len(words) + 1) + after)
        active, own, after = active[order], own[order], after[order]
        place = np.arange(len(active))
        new_group = np.diff(own, prepend=-1) != 0
        begins = np.maximum.accumulate(np.where(new_group, place, 0))
        starts = np.maximum.accumulate(np.where(new_group | (np.diff(after, prepend=-2) != 0), place, 0))
        ranks = ranks.copy()
        ranks[active] = own + starts - begins
        levels.append(ranks)
        active = active[np.bincount(starts, minlength=len(active))[starts] > 1]

    known = levels[min(len(levels), shortest.bit_length()) - 1][:-1]
    repeated = np.nonzero(np.bincount(known, minlength=1)[known] > 1)[0]
    suffixes = repeated[np.argsort(ranks[repeated])]
    shared = np.zeros(len(suffixes), dtype=np.int64)
    for k in reversed(range(len(levels))):
        one, other = (np.minimum(s + shared[1:], len(words)) for s in (suffixes[:-1], suffixes[1:]))
        shared[1:] += (levels[k][one] == levels[k][other]).astype(np.int64) << k
    shared[shared < shortest] = 0
    return suffixes, shared


def periodic_runs(words: np.ndarray, min_length: int = 6, min_exponent: int = 4) -> np.ndarray:
    """All runs in a list of word numbers, as rows (start, length, period) by
    start and period: at least ``min_length`` words and ``min_exponent`` periods."""
    if min_exponent < 3:
        raise ValueError("runs are told from other repeats by three periods or more")
    # the two occurrences of a run's beginning share all but one period of it
    shortest = min(max(min_length - q, (min_exponent - 1) * q) for q in range(1, max(min_length, 1) + 1))
    suffixes, shared = sorted_repeats(words, shortest)
    left = [-1, *words.tolist()]
    found: dict[tuple[int, int], int] = {}

    def join(one: list[int], other: list[int], length: int) -> list[int]:
        """Join two intervals whose suffixes share ``length`` words.  Only the
        closest positions matter: between the two occurrences of a run's
        beginning lies no third one, or its period would be smaller."""
        if len(one) < len(other):
            one, other = other, one
        for position in other:
            at = bisect_left(one, position)
            for partner in one[max(at - 1, 0) : at + 1]:
                distance = abs(position - partner)
                long_enough = length >= (min_exponent - 1) * distance and length + distance >= min_length
                if long_enough and left[position] != left[partner]:
                    run = min(position, partner), length + distance
                    found[run] = min(distance, found.get(run, distance))
        for position in other:
            insort(one, position)
        return one

    unfinished: list[tuple[int, list[int]]] = []  # intervals around the current suffix, by shared words
    last: list[int] = []
    for position, length in zip([*suffixes.tolist(), -1], [*shared.tolist(), 0]):
        while unfinished and unfinished[-1][0] > length:
            depth, interval = unfinished.pop()
            last = join(interval, last, depth)
        if length and unfinished and unfinished[-1][0] == length:
            unfinished[-1] = length, join(unfinished[-1][1], last, length)
        elif length:
            unfinished.append((length, last))
        last = [position]
    runs = sorted((start, period, length) for (start, length), period in found.items())
    return np.array(runs, dtype=np.int64).reshape(-1, 3)[:, [0, 2, 1]]


def _collapse(texts: pa.Array, min_length: int, min_exponent: int) -> list[pa.Array]:
    """Words, runs and collapsed text of each text."""
    split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    flat = split.flatten()
    real = pc.greater(pc.binary_length(flat), 0)
    bounds = np.concatenate(([0], np.cumsum(pc.list_value_length(split).to_numpy())))
    bounds = np.concatenate(([0], np.cumsum(real.to_numpy(zero_copy_only=False))))[bounds]
    flat = flat.filter(real)
    coded = pc.dictionary_encode(flat)
    text_of = np.repeat(np.arange(len(texts)), np.diff(bounds))
    # words of different texts never count as equal
    words = text_of * np.int64(len(coded.dictionary) + 1) + coded.indices.to_numpy()
    start, length, period = periodic_runs(words, min_length, min_exponent).T

    covered = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(covered, start + period, 1)
    np.add.at(covered, start + length, -1)
    kept = np.cumsum(covered)[:-1] == 0
    left = np.concatenate(([0], np.cumsum(kept)))[bounds]
    lists = pa.ListArray.from_arrays(pa.array(left, pa.int32()), flat.filter(pa.array(kept)))
    own = np.searchsorted(start, bounds)  # runs are in order, and none reaches into the next text
    start = start - bounds[text_of[start]]
    runs = pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in (start, length, period)], ["start", "length", "period"])
    return [pa.array(np.diff(bounds), pa.int64()), pa.ListArray.from_arrays(pa.array(own, pa.int32()), runs), pc.binary_join(lists, " ")]


def collapse_runs(
    docs: DataFrame,
    min_length: int = 6,
    min_exponent: int = 4,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Find the runs of each whole text and keep one period of each.

    Words are runs without ASCII white space, numbered from 0.  Returns one row
    for every row of ``docs``: ``doc_id``, ``n_words``, ``runs`` (start, length
    and period in words, by start and period) and ``text``: the words that no
    run covers after its first period, joined by spaces.  NULL, empty and blank
    texts have no words and give an empty text.  Other columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch.column("text")):
                part = batch[rows]
                columns = _collapse(part.column("text"), min_length, min_exponent)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], ["doc_id", "n_words", "runs", "text"])

    given = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = given.schema["doc_id"].dataType.simpleString()
    return given.mapInArrow(run, f"doc_id {kind}, n_words long, runs array<struct<start:long,length:long,period:long>>, text string")


def run_digests(collapsed: DataFrame) -> DataFrame:
    """Each document's longest run (ties: the first, then the smallest period),
    how often it repeats in thousandths, and SHA-256 digests of all runs (one
    line ``start,length,period`` each) and of the collapsed text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")), F.lit("\n")))
    return collapsed.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("collapsed_sha256"),
    )
