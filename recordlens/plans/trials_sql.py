"""Reference SQL (DuckDB dialect) stating what the registry analyses return.

Each constant reads the raw ``trial_registry`` view and rebuilds the cleaned
table in a CTE, so the statements are independent of the Spark code.  Tests
run them over the same Parquet tables and compare results.
"""

from __future__ import annotations

_COLS = [
    "nct_number", "study_title", "acronym", "study_status", "conditions", "interventions",
    "sponsor", "collaborators", "enrollment", "funder_type", "study_type", "study_design",
    "start_date", "completion_date", "last_update_posted",
]

_TRIMMED = {"study_status", "funder_type", "study_type"}


def _loose_date(c: str) -> str:
    t = f"trim({c}, ' ')"
    return (
        f"CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime({t}, '%Y-%m-%d')::DATE "
        f"WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}') THEN try_strptime({t} || '-01', '%Y-%m-%d')::DATE "
        f"WHEN regexp_full_match({t}, '[0-9]{{4}}') THEN try_strptime({t} || '-01-01', '%Y-%m-%d')::DATE END"
    )


def _clean_select() -> str:
    filled = []
    for c in _COLS:
        v = f"coalesce(CAST({c} AS VARCHAR), 'N/A')"
        filled.append(f"trim({v}, ' ') AS {c}" if c in _TRIMMED else f"{v} AS {c}")
    return ", ".join(filled)


# The cleaned table: fill, trim, parse and flag.
CLEAN_TRIALS_CTE = f"""
filled AS (SELECT {_clean_select()} FROM trial_registry),
clean AS (
  SELECT *,
    {_loose_date('start_date')} AS start_dt,
    {_loose_date('completion_date')} AS completion_dt,
    NOT (regexp_full_match(completion_date, ' *')
         OR lower(completion_date) IN ('n/a', 'na', 'unknown', 'null')) AS has_completion_date
  FROM filled)
"""

# Months from s to e as Spark's months_between without rounding.
def _months(e: str, s: str) -> str:
    return (
        f"(12 * (year({e}) - year({s})) + month({e}) - month({s}) + "
        f"CASE WHEN day({e}) = day({s}) OR ({e} = last_day({e}) AND {s} = last_day({s})) THEN 0 "
        f"ELSE ((day({e}) - day({s})) * 86400) / 2678400.0 END)"
    )


MONTHS = _months("completion_dt", "start_dt")


def _round(x: str, d: int) -> str:
    return f"round(CAST({x} AS DECIMAL(38,10)), {d})::DOUBLE"


def _with(body: str) -> str:
    return f"WITH {CLEAN_TRIALS_CTE}{body}"


CLEAN_TRIALS_SQL = _with("SELECT * FROM clean")

TOTAL_TRIALS_SQL = "SELECT count(*)::BIGINT AS total_trials FROM trial_registry"

COMPLETION_STATUS_SQL = _with(
    "SELECT CASE WHEN completion_dt IS NOT NULL THEN 'Completed' ELSE 'Ongoing' END AS trial_status, "
    "count(*)::BIGINT AS trial_count FROM clean GROUP BY 1"
)

DURATION_BY_TYPE_SQL = _with(
    f"SELECT study_type, {_round(f'avg({MONTHS})', 1)} AS avg_duration_months, "
    f"{_round(f'max({MONTHS})', 1)} AS max_duration_months, count(*)::BIGINT AS study_count "
    "FROM clean GROUP BY study_type ORDER BY avg_duration_months DESC NULLS LAST, study_type"
)

TOP_SPONSORS_SQL = _with(
    "SELECT sponsor, count(*)::BIGINT AS num_trials FROM clean GROUP BY sponsor "
    "ORDER BY num_trials DESC, sponsor LIMIT 10"
)

TRIALS_PER_YEAR_SQL = _with(
    "SELECT year(start_dt)::INT AS start_year, count(*)::BIGINT AS trial_count FROM clean "
    "WHERE start_dt IS NOT NULL GROUP BY 1 ORDER BY 1"
)

TOP_SPONSOR_TREND_SQL = _with(
    ", top AS (SELECT sponsor FROM clean GROUP BY sponsor ORDER BY count(*) DESC, sponsor LIMIT 5) "
    "SELECT year(start_dt)::INT AS year, sponsor, count(*)::BIGINT AS trial_count FROM clean "
    "WHERE start_dt IS NOT NULL AND sponsor IN (SELECT sponsor FROM top) GROUP BY 1, 2 ORDER BY 1, 2"
)

CONDITION_COMPLEXITY_SQL = _with(
    "SELECT CASE WHEN len(string_split(conditions, '|')) > 1 THEN 'Multi-Condition' ELSE 'Single Condition' END "
    "AS condition_complexity, count(*)::BIGINT AS count FROM clean GROUP BY 1"
)

_CLASSIFY = (
    "CASE WHEN contains(lower(item), 'drug') THEN 'Drug' WHEN contains(lower(item), 'device') THEN 'Device' "
    "WHEN contains(lower(item), 'surgery') THEN 'Procedure' WHEN contains(lower(item), 'behaviour') THEN 'BEHAVIORAL' "
    "WHEN contains(lower(item), 'biological') THEN 'BIOLOGICAL' ELSE 'Other' END"
)

INTERVENTION_TYPES_SQL = _with(
    f", items AS (SELECT unnest(string_split(interventions, '|')) AS item FROM clean) "
    f"SELECT {_CLASSIFY} AS intervention_type, count(*)::BIGINT AS count FROM items GROUP BY 1 ORDER BY 2 DESC, 1"
)

TOP_COLLABORATOR_TREND_SQL = _with(
    ", items AS (SELECT year(start_dt)::INT AS year, trim(unnest(string_split(collaborators, '|')), ' ') AS collaborator "
    "FROM clean WHERE start_dt IS NOT NULL AND year(start_dt) BETWEEN year(current_date) - 5 AND year(current_date)), "
    "kept AS (SELECT * FROM items WHERE collaborator <> 'N/A'), "
    "top AS (SELECT collaborator FROM kept GROUP BY 1 ORDER BY count(*) DESC, collaborator LIMIT 5) "
    "SELECT year, collaborator, count(*)::BIGINT AS count FROM kept WHERE collaborator IN (SELECT collaborator FROM top) "
    "GROUP BY 1, 2 ORDER BY collaborator, year"
)

_STATS = (
    "count(v)::BIGINT AS total_trials, min(v) AS min_enrollment, max(v) AS max_enrollment, "
    f"{_round('avg(v)', 2)} AS avg_enrollment, quantile_cont(v, 0.5) AS median_enrollment, "
    "quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3, stddev_samp(v) AS std_dev"
)

ENROLLMENT_STATS_SQL = _with(
    f", pos AS (SELECT study_type, TRY_CAST(enrollment AS BIGINT) AS v FROM clean WHERE TRY_CAST(enrollment AS BIGINT) > 0) "
    f"SELECT {_STATS} FROM pos"
)

ENROLLMENT_STATS_BY_TYPE_SQL = _with(
    f", pos AS (SELECT study_type, TRY_CAST(enrollment AS BIGINT) AS v FROM clean WHERE TRY_CAST(enrollment AS BIGINT) > 0) "
    f"SELECT study_type, {_STATS} FROM pos GROUP BY study_type"
)

STUDY_TYPE_FREQUENCY_SQL = _with(
    "SELECT study_type, count(*)::BIGINT AS frequency FROM clean GROUP BY 1 ORDER BY 2 DESC, 1"
)

TOP_CONDITIONS_SQL = _with(
    ", items AS (SELECT trim(unnest(string_split(conditions, '|')), ' ') AS condition FROM clean) "
    "SELECT condition, count(*)::BIGINT AS frequency FROM items GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10"
)

MEAN_TRIAL_LENGTH_SQL = _with(
    f"SELECT {_round(f'avg({MONTHS})', 2)} AS average_trial_length_months FROM clean "
    "WHERE start_dt IS NOT NULL AND completion_dt IS NOT NULL"
)

_COHORT = (
    "contains(lower(conditions), 'diab') AND NOT regexp_matches(lower(conditions), '\\bnon[\\s-]*diab[a-z]*\\b')"
)

CONDITION_COHORT_TREND_SQL = _with(
    f"SELECT year(completion_dt)::INT AS year, count(*)::BIGINT AS study_count FROM clean "
    f"WHERE completion_dt IS NOT NULL AND upper(study_status) = 'COMPLETED' AND {_COHORT} GROUP BY 1 ORDER BY 1"
)

NULL_PROFILE_SQL = "SELECT " + ", ".join(
    f"count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS {c}" for c in _COLS
) + " FROM trial_registry"

PLACEHOLDER_PROFILE_SQL = _with(
    "SELECT " + ", ".join(f"count(*) FILTER (WHERE {c} = 'N/A')::BIGINT AS {c}" for c in _COLS) + " FROM clean"
)

TRIM_AUDIT_SQL = (
    "WITH f AS (SELECT coalesce(study_type, 'N/A') AS t, coalesce(study_status, 'N/A') AS s, "
    "coalesce(funder_type, 'N/A') AS u FROM trial_registry) "
    "SELECT DISTINCT t AS study_type_before, trim(t, ' ') AS study_type_after, s AS study_status_before, "
    "trim(s, ' ') AS study_status_after, u AS funder_type_before, trim(u, ' ') AS funder_type_after FROM f"
)

KEY_NULL_SUMMARY_SQL = (
    "SELECT count(*)::BIGINT AS total_rows, "
    "count(*) FILTER (WHERE study_type IS NULL)::BIGINT AS null_study_type, "
    "count(*) FILTER (WHERE study_status IS NULL)::BIGINT AS null_status, "
    "count(*) FILTER (WHERE conditions IS NULL)::BIGINT AS null_conditions, "
    "count(*) FILTER (WHERE start_date IS NULL)::BIGINT AS null_start_date, "
    "count(*) FILTER (WHERE completion_date IS NULL)::BIGINT AS null_completion_date FROM trial_registry"
)

_FORM = (
    "CASE WHEN v IS NULL THEN 'null' WHEN regexp_full_match(v, ' *') THEN 'blank' "
    "WHEN regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(v, '%Y-%m-%d') IS NOT NULL THEN 'full' "
    "WHEN regexp_full_match(v, '[0-9]{4}-(0[1-9]|1[0-2])') THEN 'month' "
    "WHEN regexp_full_match(v, '[0-9]{4}') THEN 'year' "
    "WHEN lower(trim(v, ' ')) IN ('n/a', 'na', 'unknown', 'null', 'tbd') THEN 'token' ELSE 'other' END"
)

DATE_FORMAT_AUDIT_SQL = (
    "WITH l AS (SELECT 'start_date' AS date_column, start_date AS v FROM trial_registry "
    "UNION ALL SELECT 'completion_date', completion_date FROM trial_registry) "
    f"SELECT date_column, {_FORM} AS form, count(*)::BIGINT AS rows, min(v) AS min_value, max(v) AS max_value "
    "FROM l GROUP BY 1, 2"
)

DESCRIBE_SCHEMA_SQL = "SELECT * FROM (VALUES " + ", ".join(
    f"({i + 1}, '{c}', '{t}')"
    for i, (c, t) in enumerate(
        [(c, "string") for c in _COLS]
        + [("start_dt", "date"), ("completion_dt", "date"), ("has_completion_date", "boolean")]
    )
) + ") AS t(ordinal, col_name, data_type)"

PREVIEW_ROWS_SQL = _with(
    "SELECT * FROM clean ORDER BY "
    + ", ".join(
        f"{c} NULLS FIRST"
        for c in ["nct_number", "last_update_posted"]
        + [c for c in _COLS if c not in ("nct_number", "last_update_posted")]
        + ["start_dt", "completion_dt", "has_completion_date"]
    )
    + " LIMIT 10"
)

DURATION_QUARTILES_BY_TYPE_SQL = _with(
    f", d AS (SELECT study_type, {MONTHS} AS m FROM clean WHERE start_dt IS NOT NULL AND completion_dt IS NOT NULL) "
    "SELECT study_type, count(*)::BIGINT AS studies, min(m) AS min_months, quantile_cont(m, 0.25) AS q1_months, "
    "quantile_cont(m, 0.5) AS median_months, quantile_cont(m, 0.75) AS q3_months, max(m) AS max_months "
    "FROM d GROUP BY study_type"
)

TOP_CONDITIONS_PER_YEAR_SQL = _with(
    ", items AS (SELECT year(start_dt)::INT AS start_year, trim(unnest(string_split(conditions, '|')), ' ') AS condition "
    "FROM clean WHERE start_dt IS NOT NULL), "
    "c AS (SELECT start_year, condition, count(*)::BIGINT AS mentions FROM items GROUP BY 1, 2), "
    "r AS (SELECT *, row_number() OVER (PARTITION BY start_year ORDER BY mentions DESC, condition)::INT AS rank FROM c) "
    "SELECT start_year, rank, condition, mentions FROM r WHERE rank <= 3"
)

CONDITION_PAIRS_SQL = (
    "WITH r AS (SELECT row_number() OVER () AS rid, conditions FROM trial_registry), "
    "i AS (SELECT DISTINCT rid, trim(unnest(string_split(conditions, '|')), ' ') AS item FROM r), "
    "k AS (SELECT * FROM i WHERE item <> '' AND item <> 'N/A') "
    "SELECT a.item AS condition_a, b.item AS condition_b, count(*)::BIGINT AS trials "
    "FROM k a JOIN k b ON a.rid = b.rid AND a.item < b.item GROUP BY 1, 2 ORDER BY 3 DESC, 1, 2 LIMIT 20"
)

SPONSOR_COLLABORATOR_PAIRS_SQL = (
    "WITH r AS (SELECT row_number() OVER () AS rid, trim(sponsor, ' ') AS sponsor, collaborators FROM trial_registry "
    "WHERE sponsor IS NOT NULL), "
    "i AS (SELECT DISTINCT rid, sponsor, trim(unnest(string_split(collaborators, '|')), ' ') AS collaborator FROM r) "
    "SELECT sponsor, collaborator, count(*)::BIGINT AS trials FROM i WHERE collaborator <> '' AND collaborator <> 'N/A' "
    "GROUP BY 1, 2 ORDER BY 3 DESC, 1, 2 LIMIT 20"
)

INTERVENTION_TYPES_PER_YEAR_SQL = _with(
    ", items AS (SELECT year(start_dt)::INT AS start_year, unnest(string_split(interventions, '|')) AS item "
    "FROM clean WHERE start_dt IS NOT NULL) "
    f"SELECT start_year, {_CLASSIFY} AS intervention_type, count(*)::BIGINT AS count FROM items "
    "GROUP BY 1, 2 ORDER BY 1, 3 DESC, 2"
)

COHORT_BY_TYPE_SQL = _with(
    ", c AS (SELECT study_type, upper(study_status) AS study_status, "
    "CASE WHEN TRY_CAST(enrollment AS BIGINT) > 0 THEN TRY_CAST(enrollment AS BIGINT) END AS e "
    f"FROM clean WHERE {_COHORT}) "
    "SELECT study_type, study_status, count(*)::BIGINT AS studies, count(e)::BIGINT AS with_enrollment, "
    "quantile_cont(e, 0.5) AS median_enrollment FROM c GROUP BY 1, 2"
)

FUNDER_TYPE_BY_YEAR_SQL = _with(
    ", c AS (SELECT year(start_dt)::INT AS start_year, funder_type, count(*)::BIGINT AS trials FROM clean "
    "WHERE start_dt IS NOT NULL GROUP BY 1, 2) "
    "SELECT start_year, funder_type, trials, trials / sum(trials) OVER (PARTITION BY start_year) AS share FROM c"
)

STUDY_TYPE_STATUS_MATRIX_SQL = _with(
    "SELECT study_type, study_status, count(*)::BIGINT AS trials FROM clean GROUP BY 1, 2"
)

ENROLLMENT_HISTOGRAM_SQL = _with(
    ", pos AS (SELECT TRY_CAST(enrollment AS BIGINT) AS v FROM clean WHERE TRY_CAST(enrollment AS BIGINT) > 0), "
    "b AS (SELECT (length(CAST(v AS VARCHAR)) - 1)::INT AS bucket, count(*)::BIGINT AS trials FROM pos GROUP BY 1) "
    "SELECT bucket, (10::BIGINT ** bucket)::BIGINT AS lower, (10::BIGINT ** (bucket + 1))::BIGINT - 1 AS upper, trials, "
    "trials / sum(trials) OVER () AS share FROM b"
)

FILL_PLACEHOLDER_SQL = _with("SELECT * FROM (SELECT " + ", ".join(
    f"coalesce(CAST({c} AS VARCHAR), 'N/A') AS {c}" for c in _COLS) + " FROM trial_registry)")

FILL_CHECK_SQL = _with("SELECT " + ", ".join(
    f"count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS {c}"
    for c in _COLS if c not in ("nct_number", "study_title", "enrollment")
) + " FROM filled")

TRIM_COLUMNS_SQL = _with("SELECT * FROM filled")

PARSE_DATES_SQL = _with("SELECT * EXCLUDE (has_completion_date) FROM clean")

COMPLETION_FLAG_SQL = (
    "SELECT nct_number, completion_date, NOT (completion_date IS NULL OR regexp_full_match(completion_date, ' *') "
    "OR lower(completion_date) IN ('n/a', 'na', 'unknown', 'null')) AS has_completion_date FROM trial_registry"
)

VIEW_SCAN_SQL = "SELECT * FROM trial_registry"

CLEAN_VIEWS_SQL = (
    "SELECT 'trials_raw' AS view, count(*)::BIGINT AS rows, 15 AS columns FROM trial_registry "
    "UNION ALL SELECT 'trials_filled', count(*)::BIGINT, 15 FROM trial_registry "
    "UNION ALL SELECT 'trials_trimmed', count(*)::BIGINT, 15 FROM trial_registry "
    "UNION ALL SELECT 'trials_clean', count(*)::BIGINT, 18 FROM trial_registry"
)

ORACLE_SQL = {
    "fill_placeholder": FILL_PLACEHOLDER_SQL,
    "fill_check": FILL_CHECK_SQL,
    "trim_columns": TRIM_COLUMNS_SQL,
    "parse_dates": PARSE_DATES_SQL,
    "completion_flag": COMPLETION_FLAG_SQL,
    "view_scan": VIEW_SCAN_SQL,
    "clean_views": CLEAN_VIEWS_SQL,
    "clean_trials": CLEAN_TRIALS_SQL,
    "total_trials": TOTAL_TRIALS_SQL,
    "completion_status": COMPLETION_STATUS_SQL,
    "duration_by_type": DURATION_BY_TYPE_SQL,
    "top_sponsors": TOP_SPONSORS_SQL,
    "trials_per_year": TRIALS_PER_YEAR_SQL,
    "top_sponsor_trend": TOP_SPONSOR_TREND_SQL,
    "condition_complexity": CONDITION_COMPLEXITY_SQL,
    "intervention_types": INTERVENTION_TYPES_SQL,
    "top_collaborator_trend": TOP_COLLABORATOR_TREND_SQL,
    "enrollment_stats": ENROLLMENT_STATS_SQL,
    "study_type_frequency": STUDY_TYPE_FREQUENCY_SQL,
    "top_conditions": TOP_CONDITIONS_SQL,
    "mean_trial_length": MEAN_TRIAL_LENGTH_SQL,
    "condition_cohort_trend": CONDITION_COHORT_TREND_SQL,
    "null_profile": NULL_PROFILE_SQL,
    "placeholder_profile": PLACEHOLDER_PROFILE_SQL,
    "trim_audit": TRIM_AUDIT_SQL,
    "key_null_summary": KEY_NULL_SUMMARY_SQL,
    "date_format_audit": DATE_FORMAT_AUDIT_SQL,
    "describe_schema": DESCRIBE_SCHEMA_SQL,
    "preview_rows": PREVIEW_ROWS_SQL,
    "enrollment_stats_by_type": ENROLLMENT_STATS_BY_TYPE_SQL,
    "duration_quartiles_by_type": DURATION_QUARTILES_BY_TYPE_SQL,
    "top_conditions_per_year": TOP_CONDITIONS_PER_YEAR_SQL,
    "condition_pairs": CONDITION_PAIRS_SQL,
    "sponsor_collaborator_pairs": SPONSOR_COLLABORATOR_PAIRS_SQL,
    "intervention_types_per_year": INTERVENTION_TYPES_PER_YEAR_SQL,
    "cohort_by_type": COHORT_BY_TYPE_SQL,
    "funder_type_by_year": FUNDER_TYPE_BY_YEAR_SQL,
    "study_type_status_matrix": STUDY_TYPE_STATUS_MATRIX_SQL,
    "enrollment_histogram": ENROLLMENT_HISTOGRAM_SQL,
}
