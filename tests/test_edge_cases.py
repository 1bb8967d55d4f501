"""Hand-built rows pinning the semantics of the registry and e-mail analyses,
including row order where the analysis defines one."""

from __future__ import annotations

import datetime as dt

import pytest

from recordlens.plans import emails as E
from recordlens.plans import trials as T
from recordlens.sources.registry_schema import TRIAL_COLUMNS

# Invented registry records with padded codes, partial dates, tokens, empty
# list items and a negated condition.
TRIAL_ROWS = [
    ("T1", "COMPLETED", "INTERVENTIONAL", "Alpha", "Type 2 Diabetes|Obesity", "DRUG: a|DEVICE: b", "North|South", 100, "2020-01-15", "2021-01-15"),
    ("T2", " completed ", " INTERVENTIONAL ", "Alpha", "Prediabetes", "DEVICE: drug-eluting stent", "North| North", 9, "2020-03", "2020-09"),
    ("T3", "COMPLETED", "OBSERVATIONAL", "Beta", "Diabetes|Non-Diabetic Controls", "BEHAVIORAL: coaching", None, 20, "2021-01-31", "2021-02-28"),
    ("T4", "RECRUITING", "OBSERVATIONAL", "Beta", "Obesity|", "OTHER: behaviour therapy", "South|", 0, "2025-06-01", "2030-06-01"),
    ("T5", "WITHHELD", None, "Gamma", None, None, None, None, None, None),
    ("T6", "COMPLETED", "INTERVENTIONAL", "Gamma", "diabetes", "PROCEDURE: biopsy", "North", 71, "2019-12-31", "unknown"),
    ("T7", "TERMINATED", "INTERVENTIONAL", "Delta", " Obesity ", "PROCEDURE: knee surgery", "East", 300, "2022-05-01", "2022-03-01"),
    ("T8", "AVAILABLE", "EXPANDED_ACCESS", "Alpha", "Stroke", "BIOLOGICAL: c", None, None, "2023-01-01", "tbd"),
]
_GIVEN = ["nct_number", "study_status", "study_type", "sponsor", "conditions", "interventions",
          "collaborators", "enrollment", "start_date", "completion_date"]


@pytest.fixture(scope="module")
def raw(spark):
    rows = []
    for r in TRIAL_ROWS:
        given = dict(zip(_GIVEN, r))
        rows.append(tuple(given.get(c) if c in given else ("2024-01-01" if c == "last_update_posted" else None) for c in TRIAL_COLUMNS))
    ddl = ", ".join(f"{c} {'bigint' if c == 'enrollment' else 'string'}" for c in TRIAL_COLUMNS)
    return spark.createDataFrame(rows, ddl)


@pytest.fixture(scope="module")
def clean(raw):
    return T.clean_trials(raw).cache()


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_cleaning_keeps_rows_and_flags(clean):
    got = {r["nct_number"]: r["has_completion_date"] for r in clean.collect()}
    assert len(got) == 8
    assert [k for k, v in sorted(got.items()) if not v] == ["T5", "T6"]
    t2 = clean.where("nct_number = 'T2'").first()
    assert (t2.study_status, t2.study_type, t2.start_dt, t2.completion_dt) == (
        "completed", "INTERVENTIONAL", dt.date(2020, 3, 1), dt.date(2020, 9, 1))
    assert clean.where("nct_number = 'T5'").first().enrollment == "N/A"


def test_counts_sum_to_total(clean):
    total = T.total_trials(clean).first()[0]
    assert total == 8
    for df, col in [(T.completion_status(clean), "trial_count"), (T.condition_complexity(clean), "count"),
                    (T.study_type_frequency(clean), "frequency")]:
        assert sum(r[col] for r in df.collect()) == total


def test_completion_status(clean):
    assert dict(rows(T.completion_status(clean))) == {"Completed": 5, "Ongoing": 3}


def test_duration_by_type_order_and_values(clean):
    assert rows(T.duration_by(clean)) == [
        ("OBSERVATIONAL", 30.5, 60.0, 2),
        ("INTERVENTIONAL", 5.3, 12.0, 4),
        ("EXPANDED_ACCESS", None, None, 1),
        ("N/A", None, None, 1),
    ]


def test_top_sponsors_break_ties_by_name(clean):
    assert rows(T.top_values(clean, "sponsor", 2)) == [("Alpha", 3), ("Beta", 2)]


def test_trials_per_year_counts_partial_dates(clean):
    assert rows(T.trials_per_year(clean)) == [(2019, 1), (2020, 2), (2021, 1), (2022, 1), (2023, 1), (2025, 1)]


def test_top_sponsor_trend(clean):
    assert rows(T.top_value_trend(clean, "sponsor", 2)) == [
        (2020, "Alpha", 2), (2021, "Beta", 1), (2023, "Alpha", 1), (2025, "Beta", 1)]


def test_condition_complexity(clean):
    assert dict(rows(T.condition_complexity(clean))) == {"Multi-Condition": 3, "Single Condition": 5}


def test_intervention_types(clean):
    assert rows(T.intervention_types(clean)) == [
        ("Other", 3), ("Drug", 2), ("BEHAVIORAL", 1), ("BIOLOGICAL", 1), ("Device", 1), ("Procedure", 1)]


def test_top_collaborator_trend_pinned_clock(clean):
    got = rows(T.top_item_trend(clean, as_of=dt.date(2025, 6, 30)))
    assert got == [(2025, "", 1), (2022, "East", 1), (2020, "North", 3), (2020, "South", 1), (2025, "South", 1)]


def test_enrollment_stats(clean):
    r = T.numeric_summary(clean).first()
    assert tuple(r)[:7] == (5, 9, 300, 100.0, 71.0, 20.0, 100.0)
    assert r.std_dev == pytest.approx(117.8155, abs=1e-4)


def test_top_conditions_keep_empty_and_placeholder(clean):
    got = rows(T.top_conditions(clean))
    assert got[0] == ("Obesity", 3)
    assert ("", 1) in got and ("N/A", 1) in got and len(got) == 9


def test_mean_trial_length_month_ends(clean):
    assert T.mean_trial_length(clean).first()[0] == 15.4


def test_cohort_excludes_negated_rows(clean):
    assert rows(T.condition_cohort_trend(clean)) == [(2020, 1), (2021, 1)]


def test_enrollment_stats_on_empty_input(clean):
    r = T.numeric_summary(clean.limit(0)).first()
    assert r.total_trials == 0 and r.min_enrollment is None and r.std_dev is None


def test_profiles_are_zero_on_empty_input(raw):
    r = T.registry_null_profile(raw.limit(0)).first()
    assert all(v == 0 for v in r)


def test_describe_schema_needs_no_rows(clean):
    got = rows(T.describe_schema(clean.limit(0)))
    assert len(got) == 18 and got[0] == (1, "nct_number", "string") and got[-1] == (18, "has_completion_date", "boolean")


def test_results_survive_repartitioning(clean):
    a = sorted(rows(T.top_conditions(clean, k=20)))
    b = sorted(rows(T.top_conditions(clean.repartition(7), k=20)))
    assert a == b


# Invented messages: folded recipients, a display name, CRLF line ends,
# lower-case header names, an unreadable date and a decoy line in a body.
MESSAGES = [
    ("m1", "Message-ID: <1@example.com>\nDate: Mon, 4 Jun 2001 18:30:00 -0700 (PDT)\nFrom: A@Example.com\n"
           "To: b@example.com,\n\tc@example.com\nCc: b@example.com\nSubject: Re: Budget review\n\nTo: decoy@example.net"),
    ("m2", "date: 5 Jun 2001 09:00:00 +0000\r\nfrom: \"Doe, A\" <a@example.com>\r\nto: b@example.com\r\n"
           "subject: Fwd: the budget\r\n\r\nHello"),
    ("m3", "Date: not a date\nFrom: b@example.com\nSubject:\nX-To: decoy@example.net\n\nNo recipients"),
    ("m4", "no headers at all"),
]


@pytest.fixture(scope="module")
def messages(spark):
    raw = spark.createDataFrame(
        [(f, dt.datetime(2001, 6, 6), m) for f, m in MESSAGES], "file string, modified_at timestamp_ntz, message string"
    )
    return E.unique_messages(E.parse_messages(raw)).cache()


def test_extract(messages):
    m = {r.file: r for r in messages.collect()}
    assert m["m1"].sent_at == dt.datetime(2001, 6, 5, 1, 30)
    assert m["m1"].to_addrs == ["b@example.com", "c@example.com"] and m["m1"].sender == "a@example.com"
    assert m["m2"].sender == "a@example.com" and m["m2"].subject == "Fwd: the budget"
    assert m["m3"].sent_at is None and m["m3"].subject is None and m["m3"].to_addrs == []
    assert m["m4"].message_id is None and m["m4"].body is None and m["m4"].cc_addrs == []


def test_edges_and_counts(messages):
    edges = E.message_edges(messages)
    assert sorted(rows(edges.select("sender", "recipient"))) == [
        ("a@example.com", "b@example.com"), ("a@example.com", "b@example.com"), ("a@example.com", "c@example.com")]
    assert rows(E.message_counts(messages)) == [(4, 2, 2, 2)]
    assert rows(E.unique_recipients(edges)) == [(2,)]
    assert rows(E.top_senders(messages)) == [("a@example.com", 2), ("b@example.com", 1)]
    assert rows(E.top_pairs(edges)) == [("a@example.com", "b@example.com", 2), ("a@example.com", "c@example.com", 1)]
    act = {r[0]: tuple(r[1:]) for r in rows(E.address_activity(edges))}
    assert act == {"a@example.com": (3, 0, 2), "b@example.com": (0, 2, 1), "c@example.com": (0, 1, 1)}


def test_subject_terms_and_activity(messages):
    assert rows(E.subject_terms(messages)) == [("budget", 2), ("review", 1)]
    series = E.activity_series(messages, "day")
    assert rows(series) == [(dt.datetime(2001, 6, 5), 2)]
    assert rows(E.activity_spikes(series)) == []


def test_threads_join_prefixed_subjects(messages):
    got = {r.thread: (r.messages, r.replies) for r in E.threads(messages).collect()}
    assert got == {"budget review": (1, 1), "the budget": (1, 1)}


def test_recent_years_default_to_the_current_date(clean):
    today = dt.date.today()
    assert rows(T.top_item_trend(clean)) == rows(T.top_item_trend(clean, as_of=today))
    years = [r[0] for r in rows(T.top_item_trend(clean, as_of=dt.date(2021, 6, 1)))]
    assert years and all(2016 <= y <= 2021 for y in years)


def test_list_operators_take_any_column(clean):
    got = rows(T.top_conditions(clean, k=2, col="collaborators", out_col="collaborator"))
    assert got == [("North", 4), ("N/A", 3)]
    multi = dict(rows(T.condition_complexity(clean, col="interventions", out_col="kind")))
    assert multi == {"Multi-Condition": 1, "Single Condition": 7}


# Invented messages with awkward but readable headers.
AWKWARD = [
    ("w1", "Message-ID: < 9@x.example >\nDate:  Tue,  5 Jun 2001  09:00:00   +0100 (BST)\nFrom: \"Lee, K\" <K.Lee@X.example>, other@x.example\n"
           "To: a@x.example\nX-To: b@x.example\nSubject: Re: RE: fw: quarterly\n\tnumbers\n\nbody"),
    ("w2", "\nMessage-ID: <10@x.example>\n\nbody"),
    ("w3", ""),
]


def test_awkward_headers(spark):
    raw = spark.createDataFrame([(f, m) for f, m in AWKWARD], "file string, message string")
    got = {r.file: r for r in E.parse_messages(raw).collect()}
    w1 = got["w1"]
    assert w1.message_id == "9@x.example"
    assert w1.sent_at == dt.datetime(2001, 6, 5, 8, 0)
    assert w1.sender == "k.lee@x.example" and w1.to_addrs == ["a@x.example"]
    assert w1.subject == "Re: RE: fw: quarterly\tnumbers" and w1.body == "body"
    # a message starting with an empty line has no headers; its body follows
    assert got["w2"].message_id is None and got["w2"].body == "Message-ID: <10@x.example>\n\nbody"
    assert got["w3"].body is None and got["w3"].to_addrs == [] and got["w3"].has_date_header is False
    threads = {r.thread for r in E.threads(E.unique_messages(E.parse_messages(raw))).collect()}
    assert threads == {"quarterly numbers"}
