"""Reference SQL (DuckDB dialect) for quoted originals and the review set."""

from __future__ import annotations

from recordlens.plans.emails_sql import _ADDR, _THREADS, BASE_CTE, _hv


def _tidy(text: str) -> str:
    return f"nullif(trim(regexp_replace({text}, '\\s+', ' ', 'g')), '')"


def _words(text: str) -> str:
    return f"' ' || lower(array_to_string(regexp_extract_all({text}, '[\\p{{L}}\\p{{Nd}}]+'), ' ')) || ' '"


EMAIL_QUOTED_ORIGINALS_SQL = f"""
WITH {BASE_CTE},
part AS (SELECT file, sender, string_split_regex(body, '(?m)^[ \\t\\r\\f\\v]*-----Original Message-----[ \\t\\r\\f\\v]*$') AS parts FROM uniq),
quote AS (SELECT file, chr(10) || ltrim(unnest(parts[2:]), chr(10)) AS q FROM part),
cut AS (SELECT file, q, strpos(q, chr(10) || chr(10)) AS p FROM quote),
head AS (SELECT file, regexp_replace(substr(q, 2, p - 2), '\\n([ \\t])', '\\1', 'g') AS h, {_tidy('substr(q, p + 2)')} AS text FROM cut WHERE p > 0),
field AS (SELECT file, lower(regexp_extract_all({_hv('from')}, {_ADDR})[1]) AS sender, {_tidy(_hv('sent'))} AS sent,
  {_tidy(_hv('to'))} AS recipients, {_tidy(_hv('subject'))} AS subject, text FROM head WHERE text IS NOT NULL),
own AS (SELECT file, sender, {_tidy('parts[1]')} AS text FROM part)
SELECT f.sender, sent, recipients, subject, f.text, count(DISTINCT f.file) AS quoted_by,
  min(o.file) AS archived_as
FROM field f LEFT JOIN own o ON o.text = f.text AND (f.sender IS NULL OR o.sender = f.sender)
GROUP BY ALL
"""

EMAIL_REVIEW_SET_SQL = f"""
WITH {BASE_CTE} {_THREADS},
held AS (SELECT u.file, u.message_id, th.thread, u.sender, u.sent_at, list_filter(['legal issue', 'revised invoice'],
    lambda p: coalesce(contains({_words('u.subject')}, ' ' || p || ' '), false) OR coalesce(contains({_words('u.body')}, ' ' || p || ' '), false)) AS hits
  FROM uniq u LEFT JOIN th USING (file)),
kept AS (SELECT * FROM held h WHERE len(hits) > 0 OR EXISTS (SELECT 1 FROM held o WHERE len(o.hits) > 0 AND o.thread = h.thread
    AND o.sent_at BETWEEN h.sent_at - INTERVAL 7 DAY AND h.sent_at + INTERVAL 7 DAY))
SELECT k.file, k.thread, k.sender, k.sent_at, k.hits,
  (SELECT coalesce(list_sort(list(DISTINCT custodian_id)), []) FROM parsed p JOIN custodians c ON c.mailbox = split_part(p.file, '/', 1)
   WHERE p.message_id = k.message_id OR (k.message_id IS NULL AND p.message_id IS NULL AND p.file = k.file)) AS custodians
FROM kept k
"""

ORACLE_SQL = {"email_quoted_originals": EMAIL_QUOTED_ORIGINALS_SQL, "email_review_set": EMAIL_REVIEW_SET_SQL}
