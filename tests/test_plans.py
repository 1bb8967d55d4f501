"""Physical plans have the intended shape, and results do not depend on the
session's ANSI mode."""

from __future__ import annotations

import pytest

from recordlens.plans import emails as E
from recordlens.plans import registry as R
from recordlens.plans import trials as T

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root(data_dir):
    return str(data_dir / "sf0.001")


@pytest.mark.parametrize(
    "job",
    [T.top_conditions_job, T.duration_by_type_job, T.condition_cohort_trend_job, T.enrollment_stats_job,
     R.registry_upsert_job, R.trial_latest_version_job, E.email_threads_job, E.email_reply_latency_job,
     E.email_top_pairs_job, E.email_sender_sessions_job],
)
def test_no_python_in_sql_expressible_analyses(spark, root, job):
    p = plan(job(spark, root))
    assert not any(n in p for n in PYTHON_NODES), p


def test_top_k_without_global_sort(spark, root):
    p = plan(T.top_conditions_job(spark, root))
    assert "TakeOrderedAndProject" in p


def test_top_sponsor_trend_scans_once_without_a_join(spark, root):
    p = plan(T.top_sponsor_trend_job(spark, root))
    assert p.count("FileScan") == 1 and "Join" not in p and "TakeOrderedAndProject" in p


def test_scans_read_only_needed_columns(spark, root):
    df = T.top_conditions_job(spark, root)
    scan = [line for line in df._jdf.queryExecution().executedPlan().toString().splitlines() if "FileScan" in line]
    assert scan and all("study_title" not in line and "conditions" in line for line in scan)


@pytest.mark.parametrize(
    "job",
    [T.duration_by_type_job, T.enrollment_stats_job, T.mean_trial_length_job, T.clean_trials_job,
     R.registry_upsert_job, E.email_extract_job, E.email_landing_delay_job],
)
def test_same_results_with_ansi_off(spark, data_dir, job):
    root = str(data_dir / "odd")
    on = sorted(map(tuple, job(spark, root).collect()), key=repr)
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        off = sorted(map(tuple, job(spark, root).collect()), key=repr)
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
    assert on == off
