"""The CSV reader binds columns by header name and keeps values exact."""

from __future__ import annotations

from recordlens.sources.csv_files import read_csv, read_registry_csv

# A made-up export file: columns reordered, Acronym missing, an unknown
# column, a quoted title with a comma, a doubled quote and a line break, a
# padded status and a non-integer enrollment.
CSV_TEXT = (
    'Study Title,NCT Number,Phases,Study Status,Enrollment,Last Update Posted\n'
    '"A study, with ""quotes""\nover two lines",NCT00000001,PHASE1, completed ,12,2024-01-01\n'
    'Plain title,NCT00000002,,RECRUITING,n/a,2024-02-01\n'
)


def test_reads_by_header_name(spark, tmp_path):
    path = tmp_path / "export.csv"
    path.write_text(CSV_TEXT, encoding="utf-8")
    rows = {r.nct_number: r for r in read_registry_csv(spark, str(path)).collect()}
    first, second = rows["NCT00000001"], rows["NCT00000002"]
    assert first.study_title == 'A study, with "quotes"\nover two lines'
    assert first.study_status == " completed "
    assert first.enrollment == 12 and second.enrollment is None
    assert first.acronym is None and first.last_update_posted == "2024-01-01"
    assert len(read_registry_csv(spark, str(path)).columns) == 15


def test_any_header_and_empty_fields(spark, tmp_path):
    (tmp_path / "any.csv").write_text('id,"note, long",x\n1,,"a ""b"""\n2,"",\n')
    found = read_csv(spark, str(tmp_path / "any.csv"), infer_schema=True)
    assert found.columns == ["id", "note, long", "x"] and [tuple(r) for r in found.collect()] == [(1, None, 'a "b"'), (2, "", None)]
