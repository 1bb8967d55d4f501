"""Reference SQL (DuckDB dialect) for message searches and contact triangles."""

from __future__ import annotations

from recordlens.plans.emails_sql import BASE_CTE

EMAIL_SEARCH_SQL = f"""
WITH {BASE_CTE},
doc AS (SELECT file, regexp_extract_all(concat_ws(chr(10), subject, body), '[\\p{{L}}\\p{{Nd}}]+') AS w FROM uniq),
size AS (SELECT count(*) AS n, avg(len(w)) AS a FROM doc),
word AS (SELECT file, len(w) AS l, lower(unnest(w)) AS t FROM doc),
post AS (SELECT t, file, l, count(*) AS f FROM word GROUP BY ALL),
asked AS (SELECT unnest(['credit review', 'storage deal', 'settlement invoice']) AS query),
term AS (SELECT DISTINCT query, unnest(string_split(query, ' ')) AS t FROM asked),
held AS (SELECT t, count(*) AS h FROM post GROUP BY t),
score AS (SELECT query, file, round(sum(ln(1 + (n - h + 0.5) / (h + 0.5)) * f * 2.2 / (f + 1.2 * (0.25 + 0.75 * l / a))), 6) AS score
  FROM term JOIN held USING (t) JOIN post USING (t), size GROUP BY query, file),
best AS (SELECT query, row_number() OVER (PARTITION BY query ORDER BY score DESC, file)::INT AS rank, file, score FROM score)
SELECT * FROM best WHERE rank <= 10
"""

EMAIL_CONTACT_TRIANGLES_SQL = f"""
WITH {BASE_CTE},
link AS (SELECT DISTINCT sender AS x, recipient AS y FROM sedges WHERE sender <> recipient
  UNION SELECT DISTINCT recipient, sender FROM sedges WHERE sender <> recipient),
degree AS (SELECT x, count(*) AS d FROM link GROUP BY x),
closed AS (SELECT p.x, count(*) // 2 AS t FROM link p JOIN link q ON p.y = q.x JOIN link r ON q.y = r.x AND r.y = p.x GROUP BY p.x)
SELECT x AS address, d::BIGINT AS contacts, coalesce(t, 0)::BIGINT AS triangles,
  CASE WHEN d > 1 THEN coalesce(t, 0) / (d * (d - 1) / 2) END AS clustering
FROM degree LEFT JOIN closed USING (x)
"""

ORACLE_SQL = {"email_search": EMAIL_SEARCH_SQL, "email_contact_triangles": EMAIL_CONTACT_TRIANGLES_SQL}
