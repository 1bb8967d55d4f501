"""Property test: generated messages (header case, folding, CRLF, display
names, offsets, missing headers) parse to the values they were built from."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from recordlens.plans.emails import parse_messages

# Made-up mailbox parts for generated test messages.
LOCAL = st.text(alphabet=st.sampled_from(list("abcxyz019._-")), min_size=1, max_size=6).filter(
    lambda s: s[0].isalnum() and s[-1].isalnum()
)
ADDRESS = st.builds(lambda a, b: f"{a}@{b}.example", LOCAL, LOCAL)
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def case(draw, name):
    return draw(st.sampled_from([name, name.lower(), name.upper()]))


@st.composite
def messages(draw):
    nl = draw(st.sampled_from(["\n", "\r\n"]))
    sender = draw(ADDRESS)
    to = draw(st.lists(ADDRESS, max_size=4))
    cc = draw(st.lists(ADDRESS, max_size=3))
    when = draw(st.datetimes(min_value=dt.datetime(1990, 1, 1), max_value=dt.datetime(2030, 12, 31))).replace(
        microsecond=0
    )
    offset = draw(st.integers(min_value=-12 * 60, max_value=14 * 60).map(lambda m: m - m % 15))
    sign = "+" if offset >= 0 else "-"
    off = f"{sign}{abs(offset) // 60:02d}{abs(offset) % 60:02d}"
    weekday = draw(st.sampled_from(["", "Mon, ", "Tue, "]))
    date_text = f"{weekday}{when.day} {MONTHS[when.month - 1]} {when.year} {when:%H:%M:%S} {off}"
    subject = draw(st.text(alphabet=st.sampled_from(list("ab cé:")), max_size=10))
    display = draw(st.booleans())
    lines = [f"{case(draw, 'Message-ID')}: <{draw(LOCAL)}@gen.example>", f"{case(draw, 'Date')}: {date_text}"]
    lines.append(f"{case(draw, 'From')}: " + (f'"Some One" <{sender.upper()}>' if display else sender))
    if to:
        folded = ("," + nl + "\t").join(to)
        lines.append(f"{case(draw, 'To')}: {folded}")
    lines.append(f"{case(draw, 'Subject')}: {subject}")
    if cc:
        lines.append(f"{case(draw, 'Cc')}: {', '.join(cc)}")
    lines.append("X-To: decoy@decoy.example")
    text = nl.join(lines) + nl + nl + "To: not-a-header@body.example"
    utc = when - dt.timedelta(minutes=offset)
    return text, sender.lower(), [a.lower() for a in to], [a.lower() for a in cc], utc, subject.strip() or None


@settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(msg=messages())
def test_generated_messages_parse_back(spark, msg):
    text, sender, to, cc, utc, subject = msg
    row = parse_messages(spark.createDataFrame([("m", text)], "file string, message string")).first()
    assert row.sender == sender
    assert row.to_addrs == to and row.cc_addrs == cc and row.bcc_addrs == []
    assert row.sent_at == utc
    assert row.subject == subject
    assert row.body == "To: not-a-header@body.example"
