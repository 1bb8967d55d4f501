"""The CSV scan of landed files against a character-by-character reference
parser, and the merge against a brute-force winner search."""

from __future__ import annotations

import datetime as dt

import pytest

from recordlens.plans import registry as R
from recordlens.sources.registry_schema import EXPORT_COLUMNS, TRIAL_COLUMNS

FOLDERS = ["sf0.001", "sf0.01", "odd"]


def reference_records(content: str):
    """Split CSV text into records of raw text and field values, noting an
    unterminated quote.  A plain state machine, independent of the regexes."""
    if content.startswith("\ufeff"):
        content = content[1:]
    records, fields, field, raw = [], [], [], []
    i, n, quoted, in_quotes, started = 0, len(content), False, False, False
    while i < n:
        ch = content[i]
        if in_quotes:
            if ch == '"':
                if i + 1 < n and content[i + 1] == '"':
                    field.append('"')
                    raw.append('""')
                    i += 2
                    continue
                in_quotes = False
            else:
                field.append(ch)
            raw.append(ch)
            i += 1
            continue
        if ch == '"' and not field and not quoted:
            in_quotes, quoted, started = True, True, True
            raw.append(ch)
        elif ch == ",":
            fields.append("".join(field))
            field, quoted, started = [], False, True
            raw.append(ch)
        elif ch == "\n":
            text = "".join(raw)
            if text.endswith("\r") and not quoted:
                text = text[:-1]
                if field and field[-1] == "\r":
                    field.pop()
            fields.append("".join(field))
            records.append((text, fields, False))
            fields, field, raw, quoted, started = [], [], [], False, False
        else:
            if not quoted:
                field.append(ch)
            raw.append(ch)
            started = True
        i += 1
    if started or field or fields or in_quotes:
        fields.append("".join(field))
        records.append(("".join(raw), fields, in_quotes))
    return records


def reference_scan(files):
    good, bad = {}, {}
    for path, content in files:
        recs = reference_records(content)
        if not recs:
            continue
        header = recs[0][1]
        for no, (text, values, open_quote) in enumerate(recs[1:], start=1):
            if open_quote or len(values) != len(header):
                reason = "unterminated_quote" if open_quote else (
                    "too_few_fields" if len(values) < len(header) else "too_many_fields")
                bad[(path, no)] = (reason, len(header), len(values), text)
            else:
                row = dict(zip(header, values))
                good[(path, no)] = tuple((row.get(name) or None) for name, _ in EXPORT_COLUMNS)
    return good, bad


@pytest.mark.parametrize("folder", FOLDERS)
def test_scan_matches_reference_parser(spark, data_dir, folder):
    files = R.load_files(spark, str(data_dir / folder))
    content = [(r.path, r.content) for r in files.collect()]
    good, bad = reference_scan(content)
    got = {(r.path, r.record_no): tuple(r[c] for _, c in EXPORT_COLUMNS) for r in R.csv_scan(files).collect()}
    assert got == good
    got_bad = {(r.path, r.record_no): (r.reason, r.expected_fields, r.found_fields, r.raw)
               for r in R.bad_records(files).collect()}
    assert got_bad == bad


@pytest.mark.parametrize("folder", FOLDERS)
def test_header_audit_counts_every_record(spark, data_dir, folder):
    files = R.load_files(spark, str(data_dir / folder))
    audit = {r.path: r for r in R.header_audit(files).collect()}
    scanned = R.csv_scan(files).groupBy("path").count().collect()
    quarantined = R.bad_records(files).groupBy("path").count().collect()
    totals = {}
    for r in scanned + quarantined:
        totals[r.path] = totals.get(r.path, 0) + r["count"]
    for path, row in audit.items():
        assert row.records == totals.get(path, 0)
        assert row.header_fields == 15 - len(row.missing) + len(row.unknown)


def test_infer_schema_types(spark, data_dir):
    files = R.load_files(spark, str(data_dir / "sf0.01"))
    types = {r.column_name: r.data_type for r in R.infer_schema(files).collect()}
    assert types["Enrollment"] == "bigint"
    assert types["Last Update Posted"] == "date"
    assert types["NCT Number"] == "string"


def _parse_date(s):
    try:
        return dt.date.fromisoformat(s) if s and len(s) == 10 else None
    except ValueError:
        return None


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_upsert_matches_brute_force(spark, data_dir, folder):
    root = str(data_dir / folder)
    raw = R.load_registry(spark, root)
    files = R.load_files(spark, root)
    scanned = R.csv_scan_with_landing(files).collect()
    best = {}

    def consider(key, rank, row, source):
        if key not in best or rank > best[key][0]:
            best[key] = (rank, row, source)

    def order(v):
        # NULL lowest, then the value itself
        return (0, "") if v is None else (1, v)

    other = [c for c in TRIAL_COLUMNS if c != "nct_number"]
    for r in raw.collect():
        key = r.nct_number.strip(" ").upper()
        row = tuple(r[c] for c in other)
        d = _parse_date(r.last_update_posted)
        consider(key, (order(d), 0, order(None), order(None), order(None), tuple(order(v) for v in row)), row, None)
    for r in scanned:
        key = (r.nct_number or "").strip(" ").upper()
        if r.nct_number is None:
            continue
        e = r.enrollment
        e = int(e) if e is not None and e.lstrip("-").isdigit() else None
        row = tuple(e if c == "enrollment" else r[c] for c in other)
        d = _parse_date(r.last_update_posted)
        rank = (order(d), 1, order(r.modified_at), order(r.path), order(r.record_no), tuple(order(v) for v in row))
        consider(key, rank, row, r.path)
    want = {k: v[1] + (v[2],) for k, v in best.items()}
    got = {r.nct_number: tuple(r)[1:] for r in R.upsert(raw, files).collect()}
    assert got == want
    again = {r.nct_number: tuple(r)[1:] for r in R.upsert(raw, files.unionByName(files)).collect()}
    assert again == want
