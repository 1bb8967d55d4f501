"""Analyses of current studies and of contacts: against reference SQL, and on small hand-made rows."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest

from recordlens.operators.set_join import similar_sets
from recordlens.operators.text_index import search_word_index, write_word_index
from recordlens.plans import contacts, contacts_sql, studies, studies_sql
from recordlens.sources.registry_schema import TRIAL_COLUMNS
from tests.compare import assert_same

CASES = [(m, name, sql) for m, s in ((contacts, contacts_sql), (studies, studies_sql)) for name, sql in s.ORACLE_SQL.items()]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("module, name, sql", CASES, ids=[c[1] for c in CASES])
def test_matches_reference_sql(spark, data_dir, folder, module, name, sql):
    root = str(data_dir / folder)
    assert_same(getattr(module, f"{name}_job")(spark, root), root, sql)


def registry(spark, rows):
    full = [{**dict.fromkeys(TRIAL_COLUMNS), "last_update_posted": "2024-01-01", **r} for r in rows]
    schema = ", ".join(f"{c} {'long' if c == 'enrollment' else 'string'}" for c in TRIAL_COLUMNS)
    return spark.createDataFrame([tuple(r[c] for c in TRIAL_COLUMNS) for r in full], schema)


def test_completion_curve_by_hand(spark):
    ends = ["2020-02-01", "2020-03-01", "2020-03-20", None, "2030-01-01", "2019-12-01"]  # after 1, 2 and 2 months; two run on; one is invalid
    rows = [{"nct_number": f"NCT{i:08}", "study_type": "A ", "start_date": "2020-01-01", "completion_date": e} for i, e in enumerate(ends)]
    found = studies.completion_curve(registry(spark, rows), dt.date(2020, 12, 31)).orderBy("month").collect()
    assert [tuple(r)[:4] for r in found] == [("A", 1, 5, 1), ("A", 2, 4, 2)]
    assert [r.share_open for r in found] == pytest.approx([0.8, 0.4])
    assert studies.completion_curve(registry(spark, rows[:1]).limit(0)).count() == 0
    assert [r.share_open for r in studies.completion_curve(registry(spark, rows[:3])).collect()][-1] == 0


def test_no_similar_set_is_missed(spark):
    rng = random.Random(5)
    base = [frozenset(rng.sample(range(40), rng.randint(1, 25))) for _ in range(60)]
    sets = dict(enumerate({b ^ frozenset(rng.sample(range(40), rng.randint(0, 4))) for b in base for _ in range(5)}))
    frame = spark.createDataFrame([(k, sorted(s)) for k, s in sets.items()], "k long, s array<int>")
    for t in (0.5, 0.8, 1.0):
        want = {(a, b) for a, b in itertools.combinations(sets, 2) if sets[a] | sets[b] and len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= t}
        assert {(r.a, r.b) for r in similar_sets(frame, "k", "s", t).collect()} == want


def test_searches_read_the_index_alone(spark, tmp_path):
    # made-up texts
    texts = spark.createDataFrame([("a", "Storage, STORAGE deal"), ("b", "été 2001"), ("c", None), ("d", "deal or no deal")], "id string, body string")
    write_word_index(texts, "id", texts.body, str(tmp_path / "index"))
    found = search_word_index(spark, str(tmp_path / "index"), ["deal Storage", "ÉTÉ", "nothing", "", "deal Storage"], k=2)
    assert {(r.query, r["rank"], r.key) for r in found.collect()} == {("deal Storage", 1, "a"), ("deal Storage", 2, "d"), ("ÉTÉ", 1, "b")}
    assert all(str(tmp_path) in f for f in found.inputFiles())
    n, mean = 4, (3 + 2 + 0 + 4) / 4
    expected = sum(math.log(1 + (n - h + 0.5) / (h + 0.5)) * f * 2.2 / (f + 1.2 * (0.25 + 0.75 * 3 / mean)) for h, f in ((1, 2), (2, 1)))
    assert found.where("key = 'a'").first().score == pytest.approx(expected, abs=1e-6)


def plain_cuts(counts, shortest=3):
    """The cheapest division found by trying all of them."""
    n, best = len(counts), None
    for k in range(n // shortest):
        for cuts in itertools.combinations(range(1, n), k):
            ends = [0, *cuts, n]
            if any(b - a < shortest for a, b in zip(ends, ends[1:])):
                continue
            cost = 3 * math.log(n) * k
            for a, b in zip(ends, ends[1:]):
                s = sum(counts[a:b])
                cost -= 2 * s * math.log(s / (b - a)) if s else 0
            rank = (k, cuts[::-1])
            if best is None or cost < best[0] - 1e-6 or (cost <= best[0] + 1e-6 and rank < best[1]):
                best = cost, rank
    return list(best[1][1][::-1])


def test_cheapest_cuts_equal_brute_force():
    rng = np.random.default_rng(7)
    rows = np.array([np.repeat(rng.integers(0, 30, 5), 3)[:14] * rng.integers(0, 2) + rng.integers(0, 4, 14) for _ in range(60)] + [[0] * 14, [5] * 14, [0] * 7 + [9] * 7])
    found = contacts.cheapest_cuts(rows.astype(float))
    assert found == [plain_cuts(r.tolist()) for r in rows]
    assert found[-3:] == [[], [], [7]]


def test_planted_shift_is_found(spark):
    # an invented sender who goes from one message a month to twelve, another with one busy month
    rows = [("a@x", dt.datetime(2000, m, d + 1)) for m in range(1, 13) for d in range(1 if m < 7 else 12)]
    rows += [("b@x", dt.datetime(2000, m, d + 1)) for m in range(1, 13) for d in range(12 if m == 5 else 10)] + [(None, rows[0][1]), ("a@x", None)]
    found = contacts.sender_shifts(spark.createDataFrame(rows, "sender string, sent_at timestamp_ntz"), "2000-01", "2000-12").collect()
    assert [tuple(r) for r in found] == [("a@x", dt.date(2000, 7, 1), 1.0, 12.0)]
