"""Runs of repeated words against a brute-force search."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from recordlens.llm.periodic_runs import collapse_runs, periodic_runs, run_digests


def plain(words, min_length=6, exponent=4):
    """Runs found by trying every period at every place."""
    found = {}
    for q in range(1, len(words) // exponent + 1):
        start = 0
        while start + q < len(words):
            end = start + q
            while end < len(words) and words[end] == words[end - q]:
                end += 1
            if end - start >= max(min_length, exponent * q):
                found.setdefault((start, end - start), q)
            start = end - q + 1
    return sorted((s, n, q) for (s, n), q in found.items())


def in_order(runs):
    return sorted(runs, key=lambda r: (r[0], r[2]))


@settings(max_examples=400, deadline=None)
@given(st.lists(st.integers(0, 2), max_size=60), st.sampled_from([(6, 4), (1, 3), (10, 3), (6, 5)]))
def test_runs_equal_brute_force(words, limits):
    assert periodic_runs(np.array(words, dtype=np.int64), *limits).tolist() == [list(r) for r in in_order(plain(words, *limits))]


def test_nested_and_long_runs():
    rng = random.Random(3)
    for _ in range(60):
        words = []
        while len(words) < 300:
            unit = [rng.randint(0, 3) for _ in range(rng.randint(1, 9))]
            words += (unit * rng.randint(1, 12))[: rng.randint(1, 80)] * rng.randint(1, 5)
        assert periodic_runs(np.array(words)).tolist() == [list(r) for r in in_order(plain(words))]
    assert periodic_runs(np.zeros(200_000, dtype=np.int64)).tolist() == [[0, 200_000, 1]]
    assert periodic_runs(np.arange(100_000) % 7_001).tolist() == [[0, 100_000, 7001]]
    with pytest.raises(ValueError):
        periodic_runs(np.zeros(9), min_exponent=2)


# made-up texts
TEXTS = [
    None, "", " \t\n", "one", "ha " * 5, "ha " * 6, "\vwell ha\tha ha\nha ha  ha said she ", "a b a b a b a b a", "ha ha ha ha ha ha", "ha ha ha ha ha ha",
    "x y x y x y x y x y z z z z z z z", "Ha ha Ha ha Ha ha", "né né né né né né né né !", "a b a b a b a b a b a b", "menu home login " * 4000 + "end",
]


def test_documents(spark):
    rows = [(i if i % 6 else None, t) for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({c: F.lit(1) for c in ("runs", "n_words", "longest")})
    found = collapse_runs(docs.repartition(2)).collect()
    want = []
    for i, text in rows:
        words = [w.decode() for w in (text or "").encode().split()]
        runs = in_order(plain(words)) if len(words) < 1000 else [(0, 12_000, 3)]
        gone = {w for s, n, q in runs for w in range(s + q, s + n)}
        want.append((i, len(words), runs, " ".join(w for at, w in enumerate(words) if at not in gone)))
    assert sorted(((r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.text) for r in found), key=str) == sorted(want, key=str)
    assert collapse_runs(docs.limit(0)).count() == 0


def test_digests(spark):
    text = "b b b b b b b a c a c a c a c d d d d d d d"  # two runs of 7 words and one of 8
    row = run_digests(collapse_runs(spark.createDataFrame([(1, text), (2, "no run")], "doc_id long, text string"))).orderBy("doc_id").collect()
    assert row[0][1:6] == (3, 7, 8, 2, 4000) and row[1][1:6] == (0, None, None, None, None) and None not in row[1][6:]
