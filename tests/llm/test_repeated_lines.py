"""Repeated lines against a plain Python version."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from recordlens.llm import repeated_lines

WS = " \t\n\x0b\x0c\r"
UPPER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def plain(rows, min_documents=2, min_chars=10):
    """(doc_id, text, lines, dropped) of each row; ids may be None."""
    def key(line):
        return line.strip(WS).translate(UPPER)

    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    first = {k: min((i for i in ids if i is not None), default=None) for k, ids in holders.items() if len(ids) >= min_documents and len(k) >= min_chars}
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if key(x) not in first or first[key(x)] == i]
        yield i, "\n".join(kept), len(lines), len(lines) - len(kept)


def same(found, rows, **options):
    got = sorted(((r.doc_id or 0, r.text, r.n_lines, r.n_dropped) for r in found.collect()))
    assert got == sorted((i or 0, *rest) for i, *rest in plain(rows, **options))


ODD = [
    (5, "A shared line here\nown\n  a SHARED line here\t\nown"), (3, "\x0ba shared line HERE\nshort\n\n"), (3, "another text\nA shared line here"),
    (9, None), (8, ""), (7, "\n\n\n"), (6, "short\nÀ SHARED ÉTÉ LINE"), (4, "À shared ÉTÉ line\r"), (2, "à shared été line"),
    (None, "a shared line here\nonly without an id"), (None, "only without an id\n0123456789"), (1, "x" * 9 + "\n" + "x" * 10), (10, "X" * 10 + "\n" + "x" * 9),
    (11, "\n".join(f"line number {i % 5000}" for i in range(30_000))), (12, "\n".join(f"line number {i}" for i in range(0, 9000, 3))),
    (12, "\n".join(f"line number {i}" for i in range(0, 9000, 3))),
]


def test_odd_rows(spark):
    docs = spark.createDataFrame(ODD, "doc_id long, text string").withColumns({c: F.lit(1) for c in ("version", "position", "dropped", "hash", "id")})
    same(repeated_lines.drop_repeated_lines(docs.repartition(4)), ODD)
    same(repeated_lines.drop_repeated_lines(docs, min_documents=3, min_chars=1), ODD, min_documents=3, min_chars=1)
    assert repeated_lines.drop_repeated_lines(docs.limit(0)).count() == 0


def test_random_rows(spark):
    rng = random.Random(4)
    pool = [f"{rng.choice(['', ' '])}{'Line' * rng.randint(0, 4)} {i}" for i in range(60)]
    rows = [(i, "\n".join(rng.choices(pool, k=rng.randint(0, 12)))) for i in range(400)]
    same(repeated_lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")), rows)


def test_whole_table(spark, data_dir):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(str(data_dir / "sf0.01" / "documents.parquet")).collect()]
    found = repeated_lines.document_lines(spark, str(data_dir / "sf0.01")).collect()
    want = {(i, n, d, hashlib.sha256(t.encode()).hexdigest()) for i, t, n, d in plain(rows)}
    assert {tuple(r) for r in found} == want and len(found) == len(rows) and sum(r.n_dropped for r in found) > 0
