"""Reference SQL (DuckDB dialect) for the registry version analyses, the raw
text profile of landed files and their landing delay."""

from __future__ import annotations

_OTHER = [
    "study_title", "acronym", "study_status", "conditions", "interventions", "sponsor",
    "collaborators", "enrollment", "funder_type", "study_type", "study_design",
    "start_date", "completion_date", "last_update_posted",
]
_ISO = (
    "CASE WHEN regexp_full_match(last_update_posted, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "THEN try_strptime(last_update_posted, '%Y-%m-%d')::DATE END"
)
_KEY = "upper(trim(nct_number, ' '))"
_ORDER = "d DESC NULLS LAST, " + ", ".join(f"{c} DESC NULLS LAST" for c in _OTHER)
_OUT = ", ".join(_OTHER)

TRIAL_LATEST_VERSION_SQL = (
    f"WITH r AS (SELECT {_KEY} AS k, {_ISO} AS d, * EXCLUDE (nct_number) FROM trial_registry), "
    f"w AS (SELECT *, row_number() OVER (PARTITION BY k ORDER BY {_ORDER}) AS rn FROM r), "
    "c AS (SELECT k, count(DISTINCT last_update_posted)::BIGINT AS versions, count(*)::BIGINT AS rows FROM r GROUP BY k) "
    f"SELECT w.k AS nct_number, {', '.join('w.' + c for c in _OTHER)}, versions, rows FROM w JOIN c USING (k) WHERE rn = 1"
)

TRIAL_STATE_AS_OF_SQL = (
    f"WITH r AS (SELECT {_KEY} AS k, {_ISO} AS d, * EXCLUDE (nct_number) FROM trial_registry), "
    f"w AS (SELECT *, row_number() OVER (PARTITION BY k ORDER BY {_ORDER}) AS rn FROM r WHERE d <= DATE '2025-01-01') "
    f"SELECT k AS nct_number, {_OUT} FROM w WHERE rn = 1"
)

TRIAL_STATUS_CHANGES_SQL = (
    f"WITH v AS (SELECT DISTINCT {_KEY} AS k, last_update_posted AS lup, "
    "coalesce(upper(trim(study_status, ' ')), 'N/A') AS status FROM trial_registry), "
    "bad AS (SELECT DISTINCT k FROM v GROUP BY k, lup HAVING count(*) > 1), "
    "ok AS (SELECT * FROM v WHERE k NOT IN (SELECT k FROM bad)), "
    "t AS (SELECT k, lag(status) OVER (PARTITION BY k ORDER BY lup) AS from_status, status AS to_status FROM ok) "
    "SELECT from_status, to_status, count(*)::BIGINT AS transitions, count(DISTINCT k)::BIGINT AS studies FROM t "
    "WHERE from_status IS NOT NULL AND from_status <> to_status GROUP BY 1, 2"
)

TRIAL_DUPLICATE_REPORT_SQL = (
    f"SELECT {_KEY} AS nct_number, count(*)::BIGINT AS rows, "
    "count(DISTINCT (nct_number, " + _OUT + "))::BIGINT AS distinct_rows, "
    "count(DISTINCT last_update_posted)::BIGINT AS versions, min(last_update_posted) AS first_update, "
    "max(last_update_posted) AS last_update, count(DISTINCT struct_pack(s := study_status)) > 1 AS status_changed "
    "FROM trial_registry GROUP BY 1 HAVING count(*) > 1"
)

TRIAL_ID_AUDIT_SQL = (
    "WITH b AS (SELECT nct_number, count(*)::BIGINT AS rows FROM trial_registry "
    "WHERE NOT regexp_full_match(nct_number, 'NCT[0-9]{8}') GROUP BY 1), "
    "n AS (SELECT *, upper(regexp_replace(nct_number, '^\\s+|\\s+$', '', 'g')) AS cand FROM b) "
    "SELECT nct_number, rows, CASE WHEN regexp_full_match(cand, 'NCT[0-9]{8}') THEN cand END AS normalized, "
    "coalesce(CASE WHEN regexp_full_match(cand, 'NCT[0-9]{8}') THEN cand END IN "
    "(SELECT nct_number FROM trial_registry), false) AS normalized_exists FROM n"
)

_WS = "[\\t\\n\\v\\f\\r\\x{85}\\p{Z}]"
SPONSOR_NAME_VARIANTS_SQL = (
    f"WITH s AS (SELECT sponsor, regexp_replace(regexp_replace(lower(sponsor), '^{_WS}+|{_WS}+$', '', 'g'), "
    f"'{_WS}+', ' ', 'g') AS sponsor_norm FROM trial_registry WHERE sponsor IS NOT NULL) "
    "SELECT sponsor_norm, count(DISTINCT sponsor)::BIGINT AS spellings, count(*)::BIGINT AS trials, "
    "list_sort(list(DISTINCT sponsor)) AS variants FROM s GROUP BY 1 HAVING count(DISTINCT sponsor) >= 2"
)

RAW_TEXT_PROFILE_SQL = (
    "WITH p AS (SELECT path, content, string_split(replace(content, chr(13) || chr(10), chr(10)), chr(10)) AS pieces "
    "FROM registry_files), l AS (SELECT path, content, CASE WHEN ends_with(content, chr(10)) "
    "THEN pieces[1:len(pieces) - 1] ELSE pieces END AS ls FROM p) "
    "SELECT path, len(ls)::BIGINT AS lines, "
    "len(list_filter(ls, lambda x: contains(x, ',')))::BIGINT AS comma_lines, "
    "len(list_filter(ls, lambda x: contains(x, '\"')))::BIGINT AS quote_lines, "
    "len(list_filter(ls, lambda x: contains(x, '\"\"')))::BIGINT AS doubled_quote_lines, "
    "len(list_filter(ls, lambda x: (length(x) - length(replace(x, '\"', ''))) % 2 = 1))::BIGINT AS odd_quote_lines, "
    "contains(content, chr(13) || chr(10)) AS crlf, starts_with(content, chr(65279)) AS bom FROM l"
)

REGISTRY_LANDING_DELAY_SQL = (
    "WITH f AS (SELECT try_strptime(regexp_extract(path, '/([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1), '%Y-%m-%d')::DATE AS day, "
    "modified_at FROM registry_files), d AS (SELECT CAST(date_trunc('month', day) AS DATE) AS month, "
    "(epoch(modified_at) - epoch(CAST(day AS TIMESTAMP))) / 86400.0 AS d FROM f WHERE day IS NOT NULL) "
    "SELECT month, count(*)::BIGINT AS files, quantile_cont(d, 0.5) AS median_delay_days, max(d) AS max_delay_days, "
    "count(*) FILTER (WHERE d > 7)::BIGINT AS late_7d, count(*) FILTER (WHERE d > 30)::BIGINT AS late_30d "
    "FROM d GROUP BY 1"
)

ORACLE_SQL = {
    "registry_landing_delay": REGISTRY_LANDING_DELAY_SQL,
    "trial_latest_version": TRIAL_LATEST_VERSION_SQL,
    "trial_state_as_of": TRIAL_STATE_AS_OF_SQL,
    "trial_status_changes": TRIAL_STATUS_CHANGES_SQL,
    "trial_duplicate_report": TRIAL_DUPLICATE_REPORT_SQL,
    "trial_id_audit": TRIAL_ID_AUDIT_SQL,
    "sponsor_name_variants": SPONSOR_NAME_VARIANTS_SQL,
    "raw_text_profile": RAW_TEXT_PROFILE_SQL,
}
