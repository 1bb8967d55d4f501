"""Hand-built messages pinning session gaps, reply matching and rolling
windows at their boundaries."""

from __future__ import annotations

import datetime as dt

from recordlens.plans import emails as E

T0 = dt.datetime(2001, 3, 1, 10, 0, 0)


def msg(mid, sender, to, when, subject="status"):
    """An invented message as raw text."""
    date = when.strftime("%d %b %Y %H:%M:%S") + " +0000"
    return f"Message-ID: <{mid}@x.example>\nDate: {date}\nFrom: {sender}\nTo: {to}\nSubject: {subject}\n\nbody"


def unique(spark, rows):
    raw = spark.createDataFrame([(f"box/inbox/{i}.", m) for i, m in enumerate(rows)], "file string, message string")
    return E.unique_messages(E.parse_messages(raw))


def test_session_gap_is_inclusive(spark):
    a = "a@x.example"
    times = [T0, T0 + dt.timedelta(minutes=30), T0 + dt.timedelta(minutes=60, seconds=1), T0 + dt.timedelta(minutes=60, seconds=1)]
    m = unique(spark, [msg(i, a, "b@x.example", t) for i, t in enumerate(times)])
    got = sorted((r.session_start, r.session_end, r.messages) for r in E.sender_sessions(m).collect())
    assert got == [(times[0], times[1], 2), (times[2], times[3], 2)]


def test_session_spans_hour_boundaries(spark):
    a = "a@x.example"
    times = [T0 + dt.timedelta(minutes=50), T0 + dt.timedelta(minutes=70), T0 + dt.timedelta(minutes=95)]
    m = unique(spark, [msg(i, a, "b@x.example", t) for i, t in enumerate(times)])
    got = [(r.session_start, r.session_end, r.messages) for r in E.sender_sessions(m).collect()]
    assert got == [(times[0], times[2], 3)]


def test_reply_matches_latest_strictly_earlier_original(spark):
    rows = [
        msg(1, "a@x.example", "b@x.example", T0, "plan"),
        msg(2, "c@x.example", "b@x.example", T0 + dt.timedelta(hours=1), "Re: plan"),
        msg(3, "b@x.example", "a@x.example", T0 + dt.timedelta(hours=2), "RE: plan"),
        msg(4, "d@x.example", "b@x.example", T0 + dt.timedelta(hours=3), "Fwd: plan"),  # same instant as 5
        msg(5, "b@x.example", "d@x.example", T0 + dt.timedelta(hours=3), "re: plan"),
        msg(6, "e@x.example", "f@x.example", T0 + dt.timedelta(hours=4), "Re: other"),
    ]
    got = {r.sender: (r.replies, r.median_delay_seconds) for r in E.reply_latency(unique(spark, rows)).collect()}
    # b answered at +2h (latest earlier mail to b: +1h) and at +3h (latest earlier mail to b: +1h,
    # the +3h message to b is not strictly earlier); e's reply has no original
    assert got == {"b@x.example": (2, (3600.0 + 7200.0) / 2)}


def test_rolling_window_counts_six_days_back(spark):
    a = "a@x.example"
    days = [0, 0, 3, 6, 7, 13]
    m = unique(spark, [msg(i, a, "b@x.example", T0 + dt.timedelta(days=d)) for i, d in enumerate(days)])
    got = sorted((r.day, r.messages, r.rolling_7d) for r in E.sender_rolling_7d(m).collect())
    d0 = T0.date()
    assert got == [
        (d0, 2, 2),
        (d0 + dt.timedelta(days=3), 1, 3),
        (d0 + dt.timedelta(days=6), 1, 4),
        (d0 + dt.timedelta(days=7), 1, 3),
        (d0 + dt.timedelta(days=13), 1, 2),
    ]


def test_custodian_addresses_and_shared_aliases(spark):
    # invented custodians: one alias in upper case with spaces, one address shared by two people
    custodians = spark.createDataFrame(
        [
            (1, "lee-k", "Kim Lee", "kim.lee@x.example", [" KLEE@X.example "], "Legal", None),
            (2, "ray-s", "Sam Ray", "sam.ray@x.example", ["desk@x.example"], "Trading", None),
            (3, "fox-j", "Jo Fox", "jo.fox@x.example", ["desk@x.example"], "Trading", None),
            (4, "quiet-q", "Q Quiet", "q.quiet@x.example", [], "IT", None),
        ],
        "custodian_id long, mailbox string, display_name string, primary_address string, aliases array<string>, "
        "department string, title string",
    )
    m = unique(spark, [
        msg(1, "klee@x.example", "sam.ray@x.example", T0),
        msg(2, "desk@x.example", "kim.lee@x.example", T0 + dt.timedelta(hours=1)),
        msg(3, "kim.lee@x.example", "outsider@y.example", T0 + dt.timedelta(hours=2)),
    ])
    got = {r.custodian_id: (r.sent, r.recipients_reached, r.first_sent, r.last_sent)
           for r in E.custodian_sent_counts(m, custodians).collect()}
    assert got[1] == (2, 2, T0, T0 + dt.timedelta(hours=2))
    assert got[2] == got[3] == (1, 1, T0 + dt.timedelta(hours=1), T0 + dt.timedelta(hours=1))
    assert got[4] == (0, 0, None, None)
    matrix = {(r.from_department, r.to_department): (r.edges, r.messages)
              for r in E.department_matrix(E.message_edges(m), custodians).collect()}
    # the shared address belongs to one department, so its edge maps to one pair
    assert matrix == {("Legal", "Trading"): (1, 1), ("Trading", "Legal"): (1, 1)}


def test_mailbox_summary_rules(spark):
    custodians = spark.createDataFrame(
        [(1, "lee-k", "Kim Lee"), (2, "empty-e", "E Empty")], "custodian_id long, mailbox string, display_name string"
    )
    # invented files: a copy in a second folder, an exact repeat, a sent folder in capitals and a stranger's mailbox
    rows = [
        ("lee-k/inbox/1.", msg(1, "a@x.example", "kim@x.example", T0)),
        ("lee-k/Sent_Items/2.", msg(1, "a@x.example", "kim@x.example", T0)),
        ("lee-k/Sent_Items/2.", msg(1, "a@x.example", "kim@x.example", T0)),
        ("lee-k/notes/3.", "no headers"),
        ("stranger-s/inbox/1.", msg(9, "s@x.example", "t@x.example", T0)),
    ]
    raw = spark.createDataFrame(rows, "file string, message string")
    got = {r.custodian_id: tuple(r)[3:] for r in E.mailbox_summary(E.parse_messages(raw), custodians).collect()}
    assert got[1] == (4, 2, 2, T0, T0)
    assert got[2] == (0, 0, 0, None, None)


def test_external_share_domain_rule(spark):
    rows = [
        msg(1, "a@corp.example", "b@corp.example", T0),
        msg(2, "a@corp.example", "c@mail.corp.example", T0),
        msg(3, "a@corp.example", "d@evilcorp.example", T0),
        msg(4, "a@corp.example", "e@corp.example.org", T0),
    ]
    got = E.external_share(E.message_edges(unique(spark, rows))).collect()
    assert [(r.month, r.edges, r.external_edges, r.external_share) for r in got] == [(T0.date().replace(day=1), 4, 2, 0.5)]
