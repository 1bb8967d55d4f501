"""Hand-built registry versions pinning the version, merge and audit rules."""

from __future__ import annotations

import datetime as dt

from recordlens.plans import registry as R
from recordlens.sources.registry_schema import TRIAL_COLUMNS


def export(spark, rows):
    """Invented export rows given as (nct_number, study_status, last_update_posted, study_title)."""
    full = []
    for nct, status, updated, title in rows:
        values = {"nct_number": nct, "study_status": status, "last_update_posted": updated, "study_title": title}
        full.append(tuple(values.get(c) for c in TRIAL_COLUMNS))
    ddl = ", ".join(f"{c} {'bigint' if c == 'enrollment' else 'string'}" for c in TRIAL_COLUMNS)
    return spark.createDataFrame(full, ddl)


def test_status_transitions_skip_conflicting_dates(spark):
    raw = export(spark, [
        ("NCT00000001", "RECRUITING", "2020-01-01", "t"),
        ("NCT00000001", " completed ", "2021-01-01", "t"),
        ("NCT00000001", "RECRUITING", "2022-01-01", "t"),
        ("nct00000001 ", "RECRUITING", "2022-01-01", "t"),  # same study and status, other spelling
        ("NCT00000002", "RECRUITING", "2020-01-01", "t"),
        ("NCT00000002", "TERMINATED", "2020-01-01", "t"),  # two statuses on one date: skipped
        ("NCT00000002", "COMPLETED", "2021-01-01", "t"),
        ("NCT00000003", None, "2020-01-01", "t"),
        ("NCT00000003", "RECRUITING", "2021-01-01", "t"),
    ])
    got = {(r.from_status, r.to_status): (r.transitions, r.studies) for r in R.status_changes(raw).collect()}
    assert got == {("RECRUITING", "COMPLETED"): (1, 1), ("COMPLETED", "RECRUITING"): (1, 1), ("N/A", "RECRUITING"): (1, 1)}


def test_latest_version_and_as_of(spark):
    raw = export(spark, [
        ("NCT00000001", "A", "2020-01-01", "first"),
        ("NCT00000001", "B", "2021-06-01", "second"),
        ("NCT00000001", "C", "2021-06-01", "second"),  # same date: the greater row wins
        ("NCT00000001", "Z", "not a date", "zzz"),  # an unreadable date loses
        (" nct00000001", "B", "2021-06-01", "second"),
    ])
    latest = R.latest_version(raw).collect()
    assert len(latest) == 1
    row = latest[0]
    assert (row.nct_number, row.study_status, row.versions, row.rows) == ("NCT00000001", "C", 3, 5)
    old = R.state_as_of(raw, dt.date(2020, 12, 31)).collect()
    assert [(r.nct_number, r.study_status) for r in old] == [("NCT00000001", "A")]
    assert R.state_as_of(raw, dt.date(2019, 1, 1)).count() == 0


def test_file_record_beats_export_row_on_the_same_date(spark):
    raw = export(spark, [("NCT00000001", "EXPORTED", "2021-06-01", "t")])
    # an invented landed file holding a newer spelling of the same version
    content = "NCT Number,Study Status,Last Update Posted\nNCT00000001,LANDED,2021-06-01\n"
    files = spark.createDataFrame(
        [("in/2021-06-02/a.csv", dt.datetime(2021, 6, 2), content)], "path string, modified_at timestamp_ntz, content string"
    )
    row = R.upsert(raw, files).first()
    assert (row.study_status, row.source_path) == ("LANDED", "in/2021-06-02/a.csv")
    log = R.change_log(raw, files).first()
    assert (log.change, log.old_status, log.new_status) == ("update", "EXPORTED", "LANDED")


def test_id_audit_repairs(spark):
    raw = export(spark, [
        ("NCT00000001", "A", "2020-01-01", "t"),
        (" nct00000001\t", "A", "2020-01-01", "t"),
        ("nct00000009", "A", "2020-01-01", "t"),
        ("NCT1", "A", "2020-01-01", "t"),
    ])
    got = {r.nct_number: (r.rows, r.normalized, r.normalized_exists) for r in R.id_audit(raw).collect()}
    assert got == {
        " nct00000001\t": (1, "NCT00000001", True),
        "nct00000009": (1, "NCT00000009", False),
        "NCT1": (1, None, False),
    }


def test_header_audit_on_hand_built_files(spark):
    from recordlens.sources.registry_schema import EXPORT_NAMES

    standard = ",".join(EXPORT_NAMES)
    others = [n for n in EXPORT_NAMES if n not in ("NCT Number", "Acronym")]
    reordered = ",".join(["Study Title", "NCT Number", "Phases"] + [n for n in others if n != "Study Title"])
    files = spark.createDataFrame(
        [
            ("a.csv", dt.datetime(2025, 1, 1), standard + "\nx\n"),
            ("b.csv", dt.datetime(2025, 1, 1), reordered + "\n"),
            ("c.csv", dt.datetime(2025, 1, 1), "\ufeff" + standard + "\r\nr1\r\nr2"),
            ("d.csv", dt.datetime(2025, 1, 1), ""),
        ],
        "path string, modified_at timestamp_ntz, content string",
    )
    got = {r.path: (r.header_fields, r.missing, r.unknown, r.reordered, r.records) for r in R.header_audit(files).collect()}
    assert got["a.csv"] == (15, [], [], False, 1)
    assert got["b.csv"] == (15, ["Acronym"], ["Phases"], True, 0)
    assert got["c.csv"] == (15, [], [], False, 2)
    assert got["d.csv"] == (0, EXPORT_NAMES, [], False, 0)
