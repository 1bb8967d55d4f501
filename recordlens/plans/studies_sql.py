"""Reference SQL (DuckDB dialect) for the analyses of current studies."""

from __future__ import annotations

from recordlens.plans.registry_sql import TRIAL_LATEST_VERSION_SQL
from recordlens.plans.trials_sql import CLEAN_TRIALS_CTE, MONTHS

_MONTHS_TO_END = MONTHS.replace("completion_dt", "until")

TRIAL_COMPLETION_CURVE_SQL = f"""
WITH latest AS ({TRIAL_LATEST_VERSION_SQL}),
{CLEAN_TRIALS_CTE.replace("FROM trial_registry", "FROM latest")},
day AS (SELECT max(try_strptime(last_update_posted, '%Y-%m-%d')::DATE) AS as_of FROM trial_registry),
ended AS (SELECT study_type, start_dt, coalesce(completion_dt <= as_of, false) AS done,
    CASE WHEN completion_dt <= as_of THEN completion_dt ELSE as_of END AS until
  FROM clean, day WHERE start_dt <= as_of AND (completion_dt IS NULL OR completion_dt >= start_dt)),
months AS (SELECT study_type, done, floor({_MONTHS_TO_END})::INT AS month FROM ended),
step AS (SELECT e.study_type, e.month, e.completed, count(*) AS at_risk
  FROM (SELECT study_type, month, count(*) AS completed FROM months WHERE done GROUP BY ALL) e
  JOIN months m ON m.study_type = e.study_type AND m.month >= e.month GROUP BY ALL)
SELECT study_type, month, at_risk::BIGINT AS at_risk, completed::BIGINT AS completed,
  product(1 - completed / at_risk) OVER (PARTITION BY study_type ORDER BY month) AS share_open
FROM step
"""


def _items(column: str) -> str:
    return f"list_distinct(list_filter(list_transform(string_split({column}, '|'), lambda x: lower(trim(x, ' '))), lambda x: x NOT IN ('', 'n/a')))"


CONDITION_INTERVENTIONS_SQL = f"""
WITH latest AS ({TRIAL_LATEST_VERSION_SQL}),
study AS (SELECT nct_number, {_items("conditions")} AS c, {_items("interventions")} AS i FROM latest),
both_lists AS (SELECT * FROM study WHERE len(c) > 0 AND len(i) > 0),
pair AS (SELECT condition, unnest(i) AS intervention FROM (SELECT unnest(c) AS condition, i FROM both_lists)),
total AS (SELECT count(*) AS n FROM both_lists),
nc AS (SELECT condition, count(*) AS k FROM (SELECT unnest(c) AS condition FROM both_lists) GROUP BY ALL),
ni AS (SELECT intervention, count(*) AS k FROM (SELECT unnest(i) AS intervention FROM both_lists) GROUP BY ALL)
SELECT condition, intervention, count(*)::BIGINT AS studies, count(*) / nc.k AS share, count(*) / nc.k / (ni.k / n) AS lift
FROM pair JOIN nc USING (condition) JOIN ni USING (intervention), total GROUP BY condition, intervention, nc.k, ni.k, n
"""

INSTITUTION_SIMILAR_NAMES_SQL = r"""
WITH listed AS (SELECT list_distinct(list_transform(list_concat([sponsor], string_split(collaborators, '|')),
    lambda x: regexp_replace(regexp_replace(lower(x), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) AS names FROM trial_registry),
carried AS (SELECT unnest(names) AS name FROM listed),
trials AS (SELECT name, count(*) AS n FROM carried WHERE name IS NOT NULL AND name NOT IN ('', 'n/a') GROUP BY name),
pieces AS (SELECT name, n, list_distinct(list_transform(range(1, greatest(length(name) - 2, 1) + 1), lambda i: substr(name, i, 3))) AS p FROM trials),
pair AS (SELECT a.name AS name_a, b.name AS name_b, len(list_intersect(a.p, b.p)) AS k, len(a.p) + len(b.p) AS m, a.n AS na, b.n AS nb
  FROM pieces a JOIN pieces b ON a.name < b.name)
SELECT name_a, name_b, k / (m - k) AS similarity, na::BIGINT AS trials_a, nb::BIGINT AS trials_b FROM pair WHERE k / (m - k) >= 0.8
"""

ORACLE_SQL = {
    "trial_completion_curve": TRIAL_COMPLETION_CURVE_SQL,
    "condition_interventions": CONDITION_INTERVENTIONS_SQL,
    "institution_similar_names": INSTITUTION_SIMILAR_NAMES_SQL,
}
