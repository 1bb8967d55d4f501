"""Reference SQL (DuckDB dialect) stating what the e-mail analyses return.

The statements parse ``emails_raw`` again with DuckDB's own regular
expressions and date parser, so they check the Spark parser independently.
"""

from __future__ import annotations

_ADDR = r"'[A-Za-z0-9._%+\-]+@[A-Za-z0-9._%+\-]+'"
_DATE_CORE = r"'\d{1,2}\s+[A-Za-z]{3}\s+\d{4}\s+\d{2}:\d{2}:\d{2}\s+[+-]\d{4}'"


def _hv(name: str) -> str:
    return f"regexp_extract(h, '(?im)^{name}:[ \\t]*(.*)$', 1)"


def _addrs(name: str) -> str:
    return f"list_transform(regexp_extract_all({_hv(name)}, {_ADDR}), lambda x: lower(x))"


# Parsed messages, unique messages and edges.
BASE_CTE = f"""
m AS (SELECT file, modified_at, replace(message, chr(13) || chr(10), chr(10)) AS msg FROM emails_raw),
hb AS (SELECT file, modified_at, msg, chr(10) || msg AS fr, strpos(chr(10) || msg, chr(10) || chr(10)) AS p FROM m),
hh AS (SELECT file, modified_at,
         regexp_replace(CASE WHEN p > 0 THEN substr(fr, 2, p - 2) ELSE msg END, '\\n([ \\t])', '\\1', 'g') AS h,
         CASE WHEN p > 0 THEN substr(fr, p + 2) END AS b FROM hb),
parsed AS (SELECT file, modified_at,
    nullif(regexp_replace({_hv('message-id')}, '[<>\\s]', '', 'g'), '') AS message_id,
    try_strptime(nullif(regexp_replace(regexp_extract({_hv('date')}, {_DATE_CORE}), '\\s+', ' ', 'g'), ''),
                 '%d %b %Y %H:%M:%S %z') AT TIME ZONE 'UTC' AS sent_at,
    {_addrs('from')}[1] AS sender,
    {_addrs('to')} AS to_addrs,
    {_addrs('cc')} AS cc_addrs,
    {_addrs('bcc')} AS bcc_addrs,
    nullif(regexp_replace({_hv('subject')}, '^\\s+|\\s+$', '', 'g'), '') AS subject,
    nullif(b, '') AS body,
    regexp_matches(h, '(?im)^date:') AS has_date_header
  FROM hh),
ranked AS (SELECT *,
    row_number() OVER (PARTITION BY message_id, CASE WHEN message_id IS NULL THEN file END ORDER BY file) AS rn,
    count(*) OVER (PARTITION BY message_id, CASE WHEN message_id IS NULL THEN file END) AS copies
  FROM parsed),
uniq AS (SELECT file, message_id, sent_at, sender, to_addrs, cc_addrs, bcc_addrs, subject, body, copies::BIGINT AS copies
  FROM ranked WHERE rn = 1),
edges AS (SELECT file, message_id, sent_at, sender,
    unnest(list_distinct(to_addrs || cc_addrs || bcc_addrs)) AS recipient FROM uniq),
sedges AS (SELECT * FROM edges WHERE sender IS NOT NULL)
"""


def _with(body: str) -> str:
    return f"WITH {BASE_CTE}{body}"


_MONTH = "CAST(date_trunc('month', sent_at) AS DATE)"
_STOP = (
    "('the', 'and', 'for', 'with', 'from', 'fwd', 'you', 'your', 'are', 'this', 'that', 'not', 'was', "
    "'has', 'have', 'will', 'our', 'all')"
)
_TERMS = (
    ", terms AS (SELECT sent_at, unnest(regexp_extract_all(lower(subject), '\\p{L}{3,}')) AS term "
    "FROM uniq WHERE subject IS NOT NULL), kept AS (SELECT * FROM terms WHERE term NOT IN " + _STOP + ")"
)
_THREADS = (
    ", t AS (SELECT *, regexp_replace(regexp_replace(regexp_replace(lower(subject), '^(?:(?:re|fw|fwd):\\s*)+', ''), "
    "'^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g') AS thread, regexp_matches(lower(subject), '^(?:(?:re|fw|fwd):\\s*)+') AS is_reply "
    "FROM uniq WHERE subject IS NOT NULL), th AS (SELECT * FROM t WHERE thread <> '')"
)
_FOLDER = "CASE WHEN len(string_split(file, '/')) > 2 THEN split_part(file, '/', 2) END"

EMAIL_EXTRACT_SQL = _with(
    "SELECT file, message_id, sent_at, sender, to_addrs, cc_addrs, bcc_addrs, subject, body FROM parsed"
)
EMAIL_UNIQUE_MESSAGES_SQL = _with("SELECT * FROM uniq")
EMAIL_EDGES_SQL = _with("SELECT * FROM edges")
EMAIL_COUNTS_SQL = _with(
    "SELECT count(*)::BIGINT AS messages, count(DISTINCT sender)::BIGINT AS senders, "
    "count(*) FILTER (WHERE len(to_addrs || cc_addrs || bcc_addrs) = 0)::BIGINT AS without_recipients, "
    "count(*) FILTER (WHERE sent_at IS NULL)::BIGINT AS undated FROM uniq"
)
EMAIL_UNIQUE_RECIPIENTS_SQL = _with("SELECT count(DISTINCT recipient)::BIGINT AS unique_recipients FROM edges")
EMAIL_TOP_SENDERS_SQL = _with(
    "SELECT sender, count(*)::BIGINT AS messages FROM uniq WHERE sender IS NOT NULL GROUP BY 1 "
    "ORDER BY 2 DESC, 1 LIMIT 10"
)
EMAIL_TOP_PAIRS_SQL = _with(
    "SELECT sender, recipient, count(*)::BIGINT AS messages FROM sedges GROUP BY 1, 2 ORDER BY 3 DESC, 1, 2 LIMIT 10"
)
EMAIL_ADDRESS_ACTIVITY_SQL = _with(
    ", d AS (SELECT sender AS address, recipient AS other, true AS out FROM sedges "
    "UNION ALL SELECT recipient, sender, false FROM sedges) "
    "SELECT address, count(*) FILTER (WHERE out)::BIGINT AS sent, count(*) FILTER (WHERE NOT out)::BIGINT AS received, "
    "count(DISTINCT other)::BIGINT AS contacts FROM d GROUP BY 1"
)
EMAIL_SUBJECT_TERMS_SQL = _with(
    _TERMS + " SELECT term, count(*)::BIGINT AS frequency FROM kept GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 20"
)
EMAIL_SUBJECT_TERMS_BY_MONTH_SQL = _with(
    _TERMS
    + f", c AS (SELECT {_MONTH} AS month, term, count(*)::BIGINT AS frequency FROM kept WHERE sent_at IS NOT NULL "
    "GROUP BY 1, 2), r AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY frequency DESC, term)::INT AS rank FROM c) "
    "SELECT month, rank, term, frequency FROM r WHERE rank <= 5"
)
EMAIL_ACTIVITY_SQL = _with(
    "SELECT date_trunc('day', sent_at) AS period, count(*)::BIGINT AS messages FROM uniq "
    "WHERE sent_at IS NOT NULL GROUP BY 1 ORDER BY 1"
)
EMAIL_ACTIVITY_SPIKES_SQL = _with(
    ", a AS (SELECT date_trunc('day', sent_at) AS period, count(*)::BIGINT AS messages FROM uniq "
    "WHERE sent_at IS NOT NULL GROUP BY 1), s AS (SELECT avg(messages) AS mu, stddev_samp(messages) AS sd, "
    "count(*) AS n FROM a) SELECT period, messages, (messages - mu) / sd AS zscore FROM a, s "
    "WHERE n >= 2 AND sd > 0 AND messages >= mu + 2.0 * sd ORDER BY period"
)
EMAIL_DUPLICATE_REPORT_SQL = _with(
    f", r AS (SELECT message_id, file, split_part(file, '/', 1) AS mailbox, {_FOLDER} AS folder FROM parsed "
    "WHERE message_id IS NOT NULL) SELECT message_id, count(DISTINCT file)::BIGINT AS files, count(*)::BIGINT AS rows, "
    "count(DISTINCT mailbox)::BIGINT AS mailboxes, "
    "coalesce(list_sort(list(DISTINCT folder) FILTER (WHERE folder IS NOT NULL)), []) AS folders "
    "FROM r GROUP BY 1 HAVING count(*) > 1"
)
EMAIL_THREADS_SQL = _with(
    _THREADS
    + ", p AS (SELECT thread, unnest([sender] || to_addrs || cc_addrs || bcc_addrs) AS addr FROM th) "
    ", pc AS (SELECT thread, count(DISTINCT addr)::BIGINT AS participants FROM p GROUP BY 1) "
    "SELECT th.thread, count(*)::BIGINT AS messages, count(*) FILTER (WHERE is_reply)::BIGINT AS replies, "
    "any_value(pc.participants) AS participants, min(sent_at) AS first_sent, max(sent_at) AS last_sent "
    "FROM th JOIN pc USING (thread) GROUP BY th.thread"
)
EMAIL_REPLY_LATENCY_SQL = _with(
    _THREADS
    + ", d AS (SELECT *, list_distinct(to_addrs || cc_addrs || bcc_addrs) AS rcpt FROM th WHERE sent_at IS NOT NULL), "
    "mt AS (SELECT r.sender, r.file, r.sent_at, max(o.sent_at) AS orig FROM d r JOIN d o ON r.thread = o.thread "
    "AND o.sent_at < r.sent_at AND list_contains(o.rcpt, r.sender) WHERE r.is_reply AND r.sender IS NOT NULL "
    "GROUP BY r.sender, r.file, r.sent_at) "
    "SELECT sender, count(*)::BIGINT AS replies, "
    "quantile_cont(epoch(sent_at) - epoch(orig), 0.5)::DOUBLE AS median_delay_seconds FROM mt GROUP BY 1"
)
EMAIL_WEEKLY_PROFILE_SQL = _with(
    "SELECT isodow(sent_at)::INT AS weekday, hour(sent_at)::INT AS hour, count(*)::BIGINT AS messages "
    "FROM uniq WHERE sent_at IS NOT NULL GROUP BY 1, 2"
)
EMAIL_SENDER_ROLLING_7D_SQL = _with(
    ", d AS (SELECT sender, CAST(sent_at AS DATE) AS day, count(*)::BIGINT AS messages FROM uniq "
    "WHERE sender IS NOT NULL AND sent_at IS NOT NULL GROUP BY 1, 2) "
    "SELECT sender, day, messages, sum(messages) OVER (PARTITION BY sender ORDER BY day "
    "RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)::BIGINT AS rolling_7d FROM d"
)
EMAIL_MAILBOX_SUMMARY_SQL = _with(
    f", s AS (SELECT split_part(file, '/', 1) AS mailbox, count(*)::BIGINT AS files, "
    "count(DISTINCT coalesce(message_id, chr(0) || 'file:' || file))::BIGINT AS messages, "
    f"count(*) FILTER (WHERE contains(lower({_FOLDER}), 'sent'))::BIGINT AS sent_files, "
    "min(sent_at) AS first_sent, max(sent_at) AS last_sent FROM parsed GROUP BY 1) "
    "SELECT c.custodian_id, c.mailbox, c.display_name, coalesce(files, 0)::BIGINT AS files, "
    "coalesce(messages, 0)::BIGINT AS messages, coalesce(sent_files, 0)::BIGINT AS sent_files, first_sent, last_sent "
    "FROM custodians c LEFT JOIN s USING (mailbox)"
)
EMAIL_DOMAIN_MATRIX_SQL = _with(
    "SELECT split_part(sender, '@', -1) AS sender_domain, split_part(recipient, '@', -1) AS recipient_domain, "
    "count(*)::BIGINT AS edges, count(DISTINCT file)::BIGINT AS messages FROM sedges GROUP BY 1, 2"
)
EMAIL_EXTERNAL_SHARE_SQL = _with(
    f", e AS (SELECT {_MONTH} AS month, split_part(recipient, '@', -1) AS d FROM sedges WHERE sent_at IS NOT NULL) "
    "SELECT month, count(*)::BIGINT AS edges, count(*) FILTER (WHERE NOT (d = 'corp.example' OR "
    "ends_with(d, '.corp.example')))::BIGINT AS external_edges, external_edges / edges AS external_share FROM e GROUP BY 1"
)
EMAIL_RECIPROCAL_PAIRS_SQL = _with(
    ", e AS (SELECT *, least(sender, recipient) AS a, greatest(sender, recipient) AS b FROM sedges "
    "WHERE sender <> recipient) SELECT a AS address_a, b AS address_b, count(*) FILTER (WHERE sender = a)::BIGINT AS a_to_b, "
    "count(*) FILTER (WHERE sender = b)::BIGINT AS b_to_a, min(sent_at) AS first_contact FROM e GROUP BY 1, 2 "
    "HAVING a_to_b > 0 AND b_to_a > 0"
)
EMAIL_BROADCASTS_SQL = _with(
    "SELECT file, message_id, sender, sent_at, subject, len(list_distinct(to_addrs || cc_addrs || bcc_addrs))::BIGINT "
    "AS recipients FROM uniq WHERE len(list_distinct(to_addrs || cc_addrs || bcc_addrs)) >= 50"
)
_CUSTODIAN_ADDR = (
    ", ca AS (SELECT DISTINCT custodian_id, mailbox, department, "
    "lower(regexp_replace(unnest([primary_address] || aliases), '^\\s+|\\s+$', '', 'g')) AS address FROM custodians)"
)
CUSTODIAN_SENT_COUNTS_SQL = _with(
    _CUSTODIAN_ADDR
    + ", s AS (SELECT custodian_id, count(*)::BIGINT AS sent, min(sent_at) AS first_sent, max(sent_at) AS last_sent "
    "FROM uniq JOIN ca ON sender = address GROUP BY 1), "
    "r AS (SELECT custodian_id, count(DISTINCT recipient)::BIGINT AS recipients_reached FROM sedges "
    "JOIN ca ON sender = address GROUP BY 1) "
    "SELECT c.custodian_id, c.mailbox, coalesce(sent, 0)::BIGINT AS sent, "
    "coalesce(recipients_reached, 0)::BIGINT AS recipients_reached, first_sent, last_sent "
    "FROM custodians c LEFT JOIN s USING (custodian_id) LEFT JOIN r USING (custodian_id)"
)
DEPARTMENT_MATRIX_SQL = _with(
    _CUSTODIAN_ADDR
    + ", dept AS (SELECT DISTINCT address, department FROM ca) "
    "SELECT a.department AS from_department, b.department AS to_department, count(*)::BIGINT AS edges, "
    "count(DISTINCT file)::BIGINT AS messages FROM sedges JOIN dept a ON sender = a.address "
    "JOIN dept b ON recipient = b.address GROUP BY 1, 2"
)
EMAIL_NEW_CONTACTS_SQL = _with(
    f", e AS (SELECT sender, recipient, {_MONTH} AS month FROM sedges WHERE sent_at IS NOT NULL), "
    "f AS (SELECT month, count(*)::BIGINT AS new_pairs FROM (SELECT sender, recipient, min(month) AS month FROM e "
    "GROUP BY 1, 2) GROUP BY 1), a AS (SELECT month, count(DISTINCT (sender, recipient))::BIGINT AS active_pairs "
    "FROM e GROUP BY 1) SELECT month, coalesce(new_pairs, 0)::BIGINT AS new_pairs, active_pairs FROM a "
    "LEFT JOIN f USING (month)"
)
EMAIL_LANDING_DELAY_SQL = _with(
    f", d AS (SELECT {_MONTH} AS month, (epoch_us(modified_at) - epoch_us(sent_at)) / 1e6 AS d FROM parsed "
    "WHERE sent_at IS NOT NULL) SELECT month, count(*)::BIGINT AS files, quantile_cont(d, 0.5) AS median_delay_seconds, "
    "max(d) AS max_delay_seconds, count(*) FILTER (WHERE d > 86400)::BIGINT AS late_1d, "
    "count(*) FILTER (WHERE d > 2592000)::BIGINT AS late_30d FROM d GROUP BY 1"
)
_CHECKS = [
    ("no_message_id", "message_id IS NULL"),
    ("no_date_header", "NOT has_date_header"),
    ("bad_date", "has_date_header AND sent_at IS NULL"),
    ("out_of_span", "sent_at < TIMESTAMP '1997-01-01' OR sent_at >= TIMESTAMP '2003-01-01'"),
    ("no_sender", "sender IS NULL"),
    ("no_recipients", "len(to_addrs || cc_addrs || bcc_addrs) = 0"),
    ("no_subject", "subject IS NULL"),
    ("no_body", "body IS NULL"),
]
EMAIL_HEADER_AUDIT_SQL = _with(
    " "
    + " UNION ALL ".join(
        f"SELECT '{n}' AS check_name, count(*) FILTER (WHERE {c})::BIGINT AS rows, "
        f"min(file) FILTER (WHERE {c}) AS example_file FROM parsed"
        for n, c in _CHECKS
    )
)
EMAIL_SENDER_SESSIONS_SQL = _with(
    ", s AS (SELECT sender, sent_at FROM uniq WHERE sender IS NOT NULL AND sent_at IS NOT NULL), "
    "g AS (SELECT *, CASE WHEN lag(sent_at) OVER w IS NULL OR sent_at - lag(sent_at) OVER w > INTERVAL 30 MINUTES "
    "THEN 1 ELSE 0 END AS brk FROM s WINDOW w AS (PARTITION BY sender ORDER BY sent_at)), "
    "n AS (SELECT *, sum(brk) OVER (PARTITION BY sender ORDER BY sent_at ROWS UNBOUNDED PRECEDING) AS sid FROM g) "
    "SELECT sender, min(sent_at) AS session_start, max(sent_at) AS session_end, count(*)::BIGINT AS messages "
    "FROM n GROUP BY sender, sid"
)
EMAIL_TOP_SENDERS_PER_MONTH_SQL = _with(
    f", c AS (SELECT {_MONTH} AS month, sender, count(*)::BIGINT AS messages FROM uniq "
    "WHERE sender IS NOT NULL AND sent_at IS NOT NULL GROUP BY 1, 2), "
    "r AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY messages DESC, sender)::INT AS rank FROM c) "
    "SELECT month, rank, sender, messages FROM r WHERE rank <= 5"
)

EMAIL_REACH_WITHIN_HOPS_SQL = _with(
    ", seed AS (SELECT sender AS node FROM sedges GROUP BY sender ORDER BY count(*) DESC, sender LIMIT 1), "
    "links AS (SELECT DISTINCT sender, recipient FROM sedges), "
    "r AS (SELECT node, 0 AS hops FROM seed), "
    "walk AS (WITH RECURSIVE w(node, hops) AS (SELECT node, hops FROM r UNION "
    "SELECT l.recipient, w.hops + 1 FROM w JOIN links l ON l.sender = w.node WHERE w.hops < 3) SELECT * FROM w) "
    "SELECT node AS address, min(hops)::INT AS hops FROM walk WHERE node <> (SELECT node FROM seed) GROUP BY node"
)

ORACLE_SQL = {
    "email_reach_within_hops": EMAIL_REACH_WITHIN_HOPS_SQL,
    "email_extract": EMAIL_EXTRACT_SQL,
    "email_unique_messages": EMAIL_UNIQUE_MESSAGES_SQL,
    "email_edges": EMAIL_EDGES_SQL,
    "email_counts": EMAIL_COUNTS_SQL,
    "email_unique_recipients": EMAIL_UNIQUE_RECIPIENTS_SQL,
    "email_top_senders": EMAIL_TOP_SENDERS_SQL,
    "email_top_pairs": EMAIL_TOP_PAIRS_SQL,
    "email_address_activity": EMAIL_ADDRESS_ACTIVITY_SQL,
    "email_subject_terms": EMAIL_SUBJECT_TERMS_SQL,
    "email_subject_terms_by_month": EMAIL_SUBJECT_TERMS_BY_MONTH_SQL,
    "email_activity": EMAIL_ACTIVITY_SQL,
    "email_activity_spikes": EMAIL_ACTIVITY_SPIKES_SQL,
    "email_duplicate_report": EMAIL_DUPLICATE_REPORT_SQL,
    "email_threads": EMAIL_THREADS_SQL,
    "email_reply_latency": EMAIL_REPLY_LATENCY_SQL,
    "email_weekly_profile": EMAIL_WEEKLY_PROFILE_SQL,
    "email_sender_rolling_7d": EMAIL_SENDER_ROLLING_7D_SQL,
    "email_mailbox_summary": EMAIL_MAILBOX_SUMMARY_SQL,
    "email_domain_matrix": EMAIL_DOMAIN_MATRIX_SQL,
    "email_external_share": EMAIL_EXTERNAL_SHARE_SQL,
    "email_reciprocal_pairs": EMAIL_RECIPROCAL_PAIRS_SQL,
    "email_broadcasts": EMAIL_BROADCASTS_SQL,
    "custodian_sent_counts": CUSTODIAN_SENT_COUNTS_SQL,
    "department_matrix": DEPARTMENT_MATRIX_SQL,
    "email_new_contacts": EMAIL_NEW_CONTACTS_SQL,
    "email_landing_delay": EMAIL_LANDING_DELAY_SQL,
    "email_header_audit": EMAIL_HEADER_AUDIT_SQL,
    "email_sender_sessions": EMAIL_SENDER_SESSIONS_SQL,
    "email_top_senders_per_month": EMAIL_TOP_SENDERS_PER_MONTH_SQL,
}
