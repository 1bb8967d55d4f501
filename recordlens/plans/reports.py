"""Whole-analysis runs: every registry question, or every e-mail question,
as one report table.

Each question stays a lazy DataFrame; the report unions their rows as JSON
under the question's name, so the whole report is planned and run as one
Spark job.  ``write_report`` stores it for downstream use.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordlens.plans import emails as E
from recordlens.plans import trials as T


def as_report(results: dict[str, DataFrame]) -> DataFrame:
    """Stack results of different shapes as (question, result) JSON rows."""
    parts = [
        df.select(F.lit(name).alias("question"), F.to_json(F.struct(*df.columns)).alias("result"))
        for name, df in results.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def trial_questions(clean: DataFrame, as_of: _dt.date | None = None) -> dict[str, DataFrame]:
    """The fourteen registry questions over the cleaned table."""
    return {
        "total_trials": T.total_trials(clean),
        "completion_status": T.completion_status(clean),
        "duration_by_type": T.duration_by(clean),
        "top_sponsors": T.top_values(clean),
        "trials_per_year": T.trials_per_year(clean),
        "top_sponsor_trend": T.top_value_trend(clean),
        "condition_complexity": T.condition_complexity(clean),
        "intervention_types": T.intervention_types(clean),
        "top_collaborator_trend": T.top_item_trend(clean, as_of=as_of),
        "enrollment_stats": T.numeric_summary(clean),
        "study_type_frequency": T.study_type_frequency(clean),
        "top_conditions": T.top_conditions(clean),
        "mean_trial_length": T.mean_trial_length(clean),
        "condition_cohort_trend": T.condition_cohort_trend(clean),
    }


def email_questions(messages: DataFrame) -> dict[str, DataFrame]:
    """Counting, sender, pattern, subject-theme and activity-spike questions."""
    edges = E.message_edges(messages)
    return {
        "email_counts": E.message_counts(messages),
        "email_unique_recipients": E.unique_recipients(edges),
        "email_top_senders": E.top_senders(messages),
        "email_top_pairs": E.top_pairs(edges),
        "email_subject_terms": E.subject_terms(messages),
        "email_activity_spikes": E.activity_spikes(E.activity_series(messages, "day")),
    }


def write_report(report: DataFrame, path: str) -> None:
    report.write.partitionBy("question").parquet(path)


def trial_analysis_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Load, clean (the cleaned table is written once to the shared
    checkpoint folder and read by all fourteen questions), then answer every
    question."""
    from recordlens.session import materialize

    clean = T.load_clean(spark, root).transform(materialize)
    return as_report(trial_questions(clean))


def email_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Parse and deduplicate the archive once (written to the shared
    checkpoint folder), then answer the e-mail questions from it."""
    from recordlens.session import materialize

    messages = E.load_unique(spark, root).transform(materialize)
    return as_report(email_questions(messages))
