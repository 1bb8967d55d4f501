"""Property test: any table written by Python's csv module (minimal quoting,
LF or CRLF line ends, optional byte-order mark) is read back field for field
by the Spark CSV text scanner."""

from __future__ import annotations

import csv
import io

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from recordlens.sources.csv_text import tokenize_files

# Field text drawn from characters that stress the quoting rules.
FIELD = st.text(alphabet=st.sampled_from(list('ab ,"\n\r\té;')), max_size=12)


@st.composite
def documents(draw):
    width = draw(st.integers(min_value=1, max_value=5))
    header = [f"c{i}" for i in range(width)]
    rows = draw(st.lists(st.lists(FIELD, min_size=width, max_size=width), max_size=6))
    ending = draw(st.sampled_from(["\n", "\r\n"]))
    bom = draw(st.booleans())
    buf = io.StringIO()
    writer = csv.writer(buf, lineterminator=ending, quoting=csv.QUOTE_MINIMAL)
    writer.writerow(header)
    writer.writerows(rows)
    text = buf.getvalue()
    return header, rows, ("\ufeff" if bom else "") + text


def _row_values(fields):
    # the scanner reads an empty field as NULL
    return [f if f != "" else None for f in fields]


@settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(doc=documents())
def test_round_trip(spark, doc):
    header, rows, text = doc
    files = spark.createDataFrame([("f.csv", text)], "path string, content string")
    got = tokenize_files(files).orderBy("record_no").collect()
    assert [list(r.header) for r in got[:1]] in ([header], [])
    assert len(got) == len(rows)
    for r, want in zip(got, rows):
        assert not r.open_quote
        assert r.found_fields == len(want)
        assert list(r["values"]) == _row_values(want)


def test_unterminated_quote_is_reported(spark):
    files = spark.createDataFrame([("f.csv", 'a,b\n1,"open\nstill open')], "path string, content string")
    rows = tokenize_files(files).collect()
    assert len(rows) == 1 and rows[0].open_quote and rows[0].found_fields == 2
    assert rows[0].raw == '1,"open\nstill open'
