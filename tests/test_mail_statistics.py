"""Hand-written results of mail statistics on a few invented messages, with
ties, unknown senders and dates, and values on a limit."""

from __future__ import annotations

import datetime as dt

import pytest

from recordlens.plans import emails as E

EDGES = [
    ("f1", "a@x.example", "b@x.example", dt.datetime(2001, 1, 31, 23, 59, 59)),
    ("f2", "b@x.example", "a@x.example", None),
    ("f3", "a@x.example", "b@x.example", dt.datetime(2001, 2, 1)),
    ("f3", "a@x.example", "c@y.example", dt.datetime(2001, 2, 1)),
    ("f4", "a@x.example", "a@x.example", dt.datetime(2001, 2, 2)),
    ("f5", None, "a@x.example", dt.datetime(2000, 1, 1)),
    ("f6", "b@x.example", "a@x.example", dt.datetime(2001, 2, 3)),
]


@pytest.fixture(scope="module")
def edges(spark):
    return spark.createDataFrame(EDGES, "file string, sender string, recipient string, sent_at timestamp_ntz")


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_pairs_need_mail_both_ways(edges):
    assert rows(E.reciprocal_pairs(edges)) == [("a@x.example", "b@x.example", 2, 2, dt.datetime(2001, 1, 31, 23, 59, 59))]


def test_a_contact_is_new_once(edges):
    # February: a-b is known; a-c, a-a and the first dated b-a are new
    assert rows(E.new_contacts(edges)) == [(dt.date(2001, 1, 1), 1, 1), (dt.date(2001, 2, 1), 3, 4)]


def test_domains_count_edges_and_files(edges):
    assert rows(E.domain_matrix(edges)) == [("x.example", "x.example", 5, 5), ("x.example", "y.example", 1, 1)]


def test_weekdays_start_on_monday(spark):
    times = [dt.datetime(2001, 1, 1, 0, 0), dt.datetime(2001, 1, 7, 23, 59), dt.datetime(2001, 1, 14, 23, 0), None]
    messages = spark.createDataFrame([(t,) for t in times], "sent_at timestamp_ntz")
    assert rows(E.weekly_profile(messages)) == [(1, 0, 1), (7, 23, 2)]


def test_late_means_later_than_the_limit(spark):
    sent = dt.datetime(2001, 3, 31, 12)
    delays = [-5, 86_400, 86_401, 2_592_001]
    given = [(sent, sent + dt.timedelta(seconds=d)) for d in delays] + [(None, sent), (dt.datetime(2001, 4, 1), dt.datetime(2001, 4, 1))]
    found = E.landing_delay(spark.createDataFrame(given, "sent_at timestamp_ntz, modified_at timestamp_ntz"))
    assert rows(found) == [(dt.date(2001, 3, 1), 4, 86_400.5, 2_592_001.0, 2, 1), (dt.date(2001, 4, 1), 1, 0.0, 0.0, 0, 0)]


def test_spikes_stand_out_from_the_mean(spark):
    days = [dt.datetime(2001, 1, d) for d in range(1, 11)]
    series = spark.createDataFrame(list(zip(days, [1] * 9 + [11])), "period timestamp_ntz, messages long")
    # mean 2, sample deviation sqrt(10)
    (spike,) = E.activity_spikes(series).collect()
    assert (spike.period, spike.messages) == (days[9], 11) and spike.zscore == pytest.approx(9 / 10**0.5)
    assert E.activity_spikes(series.where("messages = 1")).count() == E.activity_spikes(series.limit(1)).count() == 0


def test_broadcasts_count_different_recipients(spark):
    schema = "file string, message_id string, sender string, sent_at timestamp_ntz, subject string, to_addrs array<string>, cc_addrs array<string>, bcc_addrs array<string>"
    given = [("f1", "m1", "a", None, "s", ["b", "c"], ["c", "b"], []), ("f2", None, None, None, None, ["b"], ["c"], ["d"])]
    assert rows(E.broadcasts(spark.createDataFrame(given, schema), 3)) == [("f2", None, None, None, None, 3)]
