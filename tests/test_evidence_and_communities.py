"""Quoted originals, review sets, planned dates and mail communities."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from recordlens.operators.communities import communities
from recordlens.plans import contacts, evidence, evidence_sql, history
from recordlens.plans.emails import load_unique, parse_messages
from tests.compare import assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", evidence_sql.ORACLE_SQL)
def test_matches_reference_sql(spark, data_dir, folder, name):
    root = str(data_dir / folder)
    assert_same(getattr(evidence, f"{name}_job")(spark, root), root, evidence_sql.ORACLE_SQL[name])


def mail(spark, *rows):
    return spark.createDataFrame(list(rows), "file string, message string")


def test_quotations_find_their_originals(spark):
    # made-up messages
    quote = "see below\n -----Original Message----- \n\nFrom: Ann <ANN@x.com>\nSent: Monday\nTo: bob\n cc\nSubject: \n\nhello   there\n"
    rows = mail(
        spark,
        ("a/1", "Message-ID: 1\nFrom: ann@x.com\n\nhello there"),
        ("b/1", "Message-ID: 2\nFrom: bob@x.com\n\n" + quote),
        ("c/1", "Message-ID: 3\nFrom: cat@x.com\n\n" + quote + "-----Original Message-----\nSent: x\n\nhello there\n-----Original Message-----\nFrom: z@x.com\n\nlost\n-----Original Message-----\nno text"),
    )
    from recordlens.plans.emails import unique_messages

    found = evidence.quoted_originals(unique_messages(parse_messages(rows))).collect()
    assert {tuple(r) for r in found} == {
        ("ann@x.com", "Monday", "bob cc", None, "hello there", 2, "a/1"),
        (None, "x", None, None, "hello there", 1, "a/1"),
        ("z@x.com", None, None, None, "lost", 1, None),
    }


def test_review_set_reaches_as_far_as_asked(spark):
    # made-up messages: one hit on 10 January, others of its thread around it
    def row(file, day, subject, body="x", hour=12):
        return file, f"Message-ID: {file[2:]}\nDate: {day} Jan 2001 {hour}:00:00 +0000\nFrom: a@x.com\nSubject: {subject}\n\n{body}"

    rows = mail(
        spark, row("a/hit", 10, "Plan", "A LEGAL, issue!"), row("b/hit", 10, "Plan", "A LEGAL, issue!"), row("a/before", 8, "re: plan"), row("a/after", 12, "FW: Plan"),
        row("a/late", 12, "Plan", hour=13), row("a/other", 10, "Else"), row("a/part", 10, "Else", "illegal issue"), ("a/undated", "Subject: plan\n\nlegal issue"),
    )
    people = spark.createDataFrame([(1, "a"), (2, "b"), (3, "b")], "custodian_id long, mailbox string")
    found = {r.file: (r.thread, r.hits, r.custodians) for r in evidence.review_set(parse_messages(rows), people, ["legal issue", "Issue", "?"], 2).collect()}
    both = ["Issue", "legal issue"]
    assert found == {
        "a/hit": ("plan", both, [1, 2, 3]), "a/before": ("plan", [], [1]), "a/after": ("plan", [], [1]), "a/undated": ("plan", both, [1]), "a/part": ("else", ["Issue"], [1]),
        "a/other": ("else", [], [1]),
    }


def test_schedule_slip_by_hand(spark):
    # made-up studies
    plans = {"A": ["2020-01-31", "soon", "2020-01", "2021-03-01", "2020-12", None], "B": ["2020-05", "2020-05-09"], "C": ["2020", None], "D": ["2022-02", "2021"]}
    rows = [(k, dt.date(2019, 1, i + 1), f"{k}{i}", p) for k, own in plans.items() for i, p in enumerate(own)]
    found = history.schedule_slip(spark.createDataFrame(rows, "nct_number string, valid_from date, sponsor string, completion_date string"))
    month = lambda y, m: dt.date(y, m, 1)
    assert {tuple(r) for r in found.collect()} == {
        ("A", "A5", month(2020, 1), month(2020, 12), 2, 11), ("B", "B1", month(2020, 5), month(2020, 5), 0, 0), ("D", "D1", month(2022, 2), month(2021, 1), 1, -13),
    }


def modularity(links, group):
    total, inside, held = sum(w for _, _, w in links), defaultdict(float), defaultdict(float)
    for a, b, w in links:
        held[group[a]] += w
        held[group[b]] += w
        inside[group[a]] += w * (group[a] == group[b])
    return sum(inside[g] / total - (held[g] / 2 / total) ** 2 for g in held)


def plain_louvain(links):
    """One node at a time, level by level."""
    total = 2 * sum(w for _, _, w in links)
    near = defaultdict(lambda: defaultdict(float))
    for a, b, w in links:
        near[a][b] += w
        near[b][a] += w
    member = {n: n for n in near}
    while True:
        strength = {n: sum(near[n].values()) for n in near}
        group, held, changed, moving = {n: n for n in near}, dict(strength), False, True
        while moving:
            moving = False
            for n in sorted(near):
                held[group[n]] -= strength[n]
                toward = defaultdict(float, {group[n]: 0.0})
                for m, w in near[n].items():
                    if m != n:
                        toward[group[m]] += w
                gain = {g: w - strength[n] * held[g] / total for g, w in toward.items()}
                best = max(sorted(gain), key=gain.get)
                if gain[best] > gain[group[n]] + 1e-9:
                    group[n], moving, changed = best, True, True
                held[group[n]] += strength[n]
        if not changed:
            return member
        member = {n: group[g] for n, g in member.items()}
        wider = defaultdict(lambda: defaultdict(float))
        for n, own in near.items():
            for m, w in own.items():
                wider[group[n]][group[m]] += w
        near = wider


def check_groups(links, rows):
    group = {r[0]: r[1] for r in rows}
    assert len(group) == len(rows) and set(group) == {n for a, b, _ in links for n in (a, b)}
    root = {n: n for n in group}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b, _ in links:
        if group[a] == group[b]:
            low, high = sorted((find(a), find(b)))
            root[high] = low
    assert {n: find(n) for n in root} == group  # connected, and named after the smallest
    assert modularity(links, group) >= 0.9 * modularity(links, plain_louvain(links))


def test_planted_communities_are_found(spark):
    rng = random.Random(4)
    links = [(f"n{a:03}", f"n{b:03}", 1.0) for a in range(120) for b in range(a + 1, 120) if rng.random() < (0.5 if a // 20 == b // 20 else 0.02)]
    rows = communities(spark.createDataFrame(links, "a string, b string, w double")).collect()
    check_groups(links, rows)
    assert {(r[1], r[2]) for r in rows} == {(f"n{20 * i:03}", 20) for i in range(6)}
    assert communities(spark.createDataFrame([("x", "x", 1.0)], "a string, b string, w double")).count() == 0


def test_mail_communities_are_as_good_as_one_by_one(spark, data_dir):
    messages = load_unique(spark, str(data_dir / "sf0.01"))
    links = [tuple(r) for r in contacts.contact_links(messages).collect()]
    check_groups(links, contacts.mail_communities(messages).collect())
