"""Graph, sketch, sampling and similarity analyses against brute force on
the small tables."""

from __future__ import annotations

import itertools
import math
from collections import Counter, defaultdict, deque

import numpy as np
from pyspark.sql import functions as F
import pytest

from recordlens.plans import emails as E
from recordlens.plans import registry as R
from recordlens.plans import trials as T


@pytest.fixture(scope="module")
def edges(spark, data_dir):
    return E.load_edges(spark, str(data_dir / "sf0.01")).cache()


@pytest.fixture(scope="module")
def edge_rows(edges):
    return [(r.sender, r.recipient) for r in edges.where("sender is not null").select("sender", "recipient").collect()]


def union_find(nodes, links):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_email_components(edges, edge_rows):
    nodes = {a for e in edge_rows for a in e}
    want = union_find(nodes, [e for e in edge_rows if e[0] != e[1]])
    got = {r.address: (r.component, r.component_size) for r in E.communication_components(edges).collect()}
    assert got == want


def test_sponsor_components(spark, data_dir):
    raw = T.load_registry(spark, str(data_dir / "sf0.01"))
    nodes, links = set(), []
    for r in raw.select("sponsor", "collaborators").collect():
        items = [r.sponsor.strip(" ")] if r.sponsor is not None else []
        items += [x.strip(" ") for x in (r.collaborators.split("|") if r.collaborators is not None else [])]
        items = [x for x in items if x not in ("", "N/A")]
        nodes.update(items)
        links += list(itertools.combinations(items, 2))
    want = union_find(nodes, links)
    got = {r.institution: (r.component, r.component_size) for r in T.collaboration_components(raw).collect()}
    assert got == want


def test_pagerank_fixed_point(edges, edge_rows):
    nodes = sorted({a for e in edge_rows for a in e})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    w = Counter((a, b) for a, b in edge_rows if a != b)
    out = defaultdict(float)
    for (a, _), c in w.items():
        out[a] += c
    m = np.zeros((n, n))
    for (a, b), c in w.items():
        m[idx[b], idx[a]] = c / out[a]
    dangling = np.array([out[x] == 0 for x in nodes])
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        nr = 0.15 / n + 0.85 * (m @ r + r[dangling].sum() / n)
        if np.abs(nr - r).max() < 1e-15:
            break
        r = nr
    got = {x.address: x.rank for x in E.address_pagerank(edges).collect()}
    assert set(got) == set(nodes)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-6)
    for x in nodes:
        assert got[x] == pytest.approx(r[idx[x]], rel=1e-3)


def test_reach_within_hops(edges, edge_rows):
    seed = E.busiest_sender(edges)
    adj = defaultdict(set)
    for a, b in edge_rows:
        adj[a].add(b)
    dist, q = {seed: 0}, deque([seed])
    while q:
        x = q.popleft()
        if dist[x] == 2:
            continue
        for y in adj[x]:
            if y not in dist:
                dist[y] = dist[x] + 1
                q.append(y)
    want = {k: v for k, v in dist.items() if v > 0}
    got = {r.address: r.hops for r in E.reach_from(edges, seed.upper(), 2).collect()}
    assert got == want


def test_distinct_count_estimates(edges, edge_rows):
    exact = E.unique_recipients(edges).first()[0]
    est = E.unique_recipients_approx(edges).first()[0]
    assert abs(est - exact) <= 0.05 * exact
    exact_c = {r.address: r.contacts for r in E.address_activity(edges).collect()}
    est_c = {r.address: r.contacts_estimate for r in E.contacts_approx(edges).collect()}
    assert set(exact_c) == set(est_c)
    for a, c in exact_c.items():
        assert abs(est_c[a] - c) <= (0.05 * c if c >= 100 else 5)


def test_heavy_senders_bounds(spark, data_dir):
    messages = E.load_unique(spark, str(data_dir / "sf0.01"))
    counts = Counter(r.sender for r in messages.where("sender is not null").select("sender").collect())
    n = sum(counts.values())
    got = {r.sender: r.estimated_messages for r in E.heavy_senders_approx(messages, 0.01).collect()}
    for s, c in counts.items():
        if c >= 0.01 * n:
            assert s in got
        if c < (0.01 - 0.002) * n:
            assert s not in got
    for s, e in got.items():
        assert abs(e - counts[s]) <= 0.002 * n


def test_quantiles_within_rank_error(spark, data_dir):
    clean = T.load_clean(spark, str(data_dir / "sf0.01"))
    values = sorted(r._enrollment for r in T.positive_enrollment(clean).select("_enrollment").collect())
    n = len(values)
    for r in T.enrollment_quantiles_approx(clean).collect():
        below = sum(v < r.value for v in values)
        at_or_below = sum(v <= r.value for v in values)
        assert r.n == n and r.value in values
        assert below <= (r.p + 0.01) * n and at_or_below >= (r.p - 0.01) * n


def test_stratified_sample_bounds(spark, data_dir):
    clean = T.load_clean(spark, str(data_dir / "sf0.1"))
    sizes = Counter(r.study_type for r in clean.select("study_type").collect())
    sample = T.trial_sample_by_type(clean, 0.01, seed=11)
    got = Counter(r.study_type for r in sample.select("study_type").collect())
    for t, n in sizes.items():
        k = got[t]
        assert k >= 1
        assert abs(k - 0.01 * n) <= 3 * math.sqrt(n * 0.01 * 0.99) + 1
    again = Counter(tuple(r) for r in T.trial_sample_by_type(clean, 0.01, seed=11).collect())
    assert again == Counter(tuple(r) for r in sample.collect())


def _shingles(title, k=3):
    import regex

    ws = regex.findall(r"[\p{L}\p{Nd}]+", title.lower())
    if not ws:
        return None
    if len(ws) < k:
        return {" ".join(ws)}
    return {" ".join(ws[i:i + k]) for i in range(len(ws) - k + 1)}


def test_title_near_duplicates_against_all_pairs(spark, data_dir):
    raw = R.load_registry(spark, str(data_dir / "sf0.01"))
    studies = [(r.nct_number, _shingles(r.study_title)) for r in R.latest_version(raw).collect()]
    studies = [(k, s) for k, s in studies if s]
    truth = {}
    for (a, sa), (b, sb) in itertools.combinations(sorted(studies), 2):
        j = len(sa & sb) / len(sa | sb)
        if j >= 0.7:
            truth[(a, b)] = j
    got = {(r.study_a, r.study_b): r.estimated_similarity for r in R.title_near_duplicates(raw).collect()}
    assert set(got) <= set(truth)
    strong = {p for p, j in truth.items() if j >= 0.9}
    assert len(strong & set(got)) >= 0.95 * len(strong)
    for p, j in got.items():
        assert abs(j - truth[p]) <= 0.1


def test_near_duplicates_with_repeated_documents(spark):
    from recordlens.operators.similarity import near_duplicate_pairs, shingles

    base = "the quarterly gas storage report is attached please review before friday"
    texts = {
        "d1": base,
        "d2": base,
        "d3": base,
        "d4": base + " thanks",
        "d5": "completely different words about a lunch meeting with the legal team today",
        "d6": "",
        "d7": "!!!",
    }
    df = spark.createDataFrame(list(texts.items()), "id string, text string").select(
        "id", shingles(F.col("text"), 3).alias("sh")
    )
    got = {(r.a, r.b): r.similarity for r in near_duplicate_pairs(df, "id", "sh").collect()}
    sets = {r.id: set(r.sh) for r in df.collect() if r.sh}
    want = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if j >= 0.7:
            want[(a, b)] = j
    assert set(got) == set(want)
    for p, j in want.items():
        assert got[p] == pytest.approx(j)


def test_copies_are_paired_across_blocks(spark):
    from recordlens.operators.similarity import near_duplicate_pairs

    df = spark.range(40).select("id", F.array(F.lit("a b c"), F.lit("b c d")).alias("sh"))
    got = [(r.a, r.b) for r in near_duplicate_pairs(df, "id", "sh", block=7).collect()]
    assert sorted(got) == list(itertools.combinations(range(40), 2))


def test_exact_quantile(spark):
    from recordlens.operators.summaries import exact_quantile

    rng = np.random.default_rng(3)
    rows = [("heavy", float(x)) for x in rng.lognormal(3, 2, 20_000)] + [("heavy", 5.0)] * 5000
    rows += [("pair", 1.0), ("pair", 4.0), ("one", 7.0)] + [("ties", float(x)) for x in rng.integers(0, 5, 1001)]
    df = spark.createDataFrame(rows, "g string, x double")
    for p in (0.5, 0.25, 0.75):
        got = {r.g: r.q for r in exact_quantile(df, ["g"], F.col("x"), p, "q").collect()}
        for g in ("heavy", "pair", "one", "ties"):
            want = float(np.quantile(np.array([x for k, x in rows if k == g]), p))
            assert got[g] == pytest.approx(want, rel=1e-12, abs=1e-12)


def test_components_on_small_hand_built_graphs(spark):
    from recordlens.operators.graph import connected_components

    # chains in both orientations, a self loop, a repeated edge and an isolated node
    links = [("b", "a"), ("b", "c"), ("d", "c"), ("x", "x"), ("y", "z"), ("z", "y"), ("e", "d")]
    nodes = sorted({n for e in links for n in e} | {"lonely"})
    got = {
        r.node: (r.component, r.component_size)
        for r in connected_components(
            spark.createDataFrame([(n,) for n in nodes], "node string"),
            spark.createDataFrame(links, "a string, b string"),
        ).collect()
    }
    assert got == union_find(nodes, [(a, b) for a, b in links if a != b])
