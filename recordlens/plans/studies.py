"""Analyses of studies in their current version: how long they run, what they
test, and which institutions are one and the same."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordlens.functions.dates import months_between_dates, parse_iso_date
from recordlens.functions.lists import trimmed_items
from recordlens.operators.set_join import similar_sets
from recordlens.plans.registry import latest_version, load_registry
from recordlens.plans.trials import clean_trials
from recordlens.session import materialize


def completion_curve(raw: DataFrame, as_of: _dt.date | None = None) -> DataFrame:
    """Kaplan-Meier estimate of how long studies of each type take.

    A study that is not completed by ``as_of`` (default: the latest update in
    the export) still runs and counts as open up to then, instead of being left
    out as in a plain mean.  One row per type and month in which a study
    completed: ``at_risk`` studies open until then, ``completed`` in it, and
    ``share_open``, the share still open after it.
    """
    if as_of is None:
        as_of = raw.agg(F.max(parse_iso_date(F.col("last_update_posted")))).first()[0]
    until = F.lit(as_of).cast("date")
    done = F.coalesce(F.col("completion_dt") <= until, F.lit(False))
    valid = (F.col("start_dt") <= until) & F.coalesce(F.col("completion_dt") >= F.col("start_dt"), F.lit(True))
    end = F.when(done, F.col("completion_dt")).otherwise(until)
    studies = clean_trials(latest_version(raw)).where(valid).select(
        "study_type", F.floor(months_between_dates(end, F.col("start_dt"))).cast("int").alias("month"), done.alias("done")
    )
    months = studies.groupBy("study_type", "month").agg(F.count_if("done").alias("completed"), F.count(F.lit(1)).alias("ended"))
    # a row per type and month is left, a few hundred for each type
    later = Window.partitionBy("study_type").orderBy(F.col("month").desc())
    earlier = Window.partitionBy("study_type").orderBy("month")
    curve = months.withColumn("at_risk", F.sum("ended").over(later)).where("completed > 0")
    share = F.product(1 - F.col("completed") / F.col("at_risk")).over(earlier)
    return curve.select("study_type", "month", "at_risk", "completed", share.alias("share_open"))


def _items(column: str) -> Column:
    """The distinct lower-cased items of a list column."""
    items = F.transform(trimmed_items(F.col(column)), lambda x: F.lower(x))
    return F.array_distinct(F.filter(items, lambda x: ~x.isin("", "n/a")))


def condition_interventions(raw: DataFrame) -> DataFrame:
    """Every condition and intervention that some study has together.

    ``share`` is the part of the condition's studies that test the
    intervention; ``lift`` compares it with the intervention's share of all
    studies with both lists, so above 1 means more often than chance.
    """
    studies = latest_version(raw).select(_items("conditions").alias("conditions"), _items("interventions").alias("interventions"))
    studies = materialize(studies.where((F.size("conditions") > 0) & (F.size("interventions") > 0)))
    total = studies.count()
    each = {
        c: studies.select(F.explode(f"{c}s").alias(c)).groupBy(c).agg(F.count(F.lit(1)).alias(f"with_{c}"))
        for c in ("condition", "intervention")
    }
    pairs = studies.select(F.explode("conditions").alias("condition"), "interventions")
    pairs = pairs.select("condition", F.explode("interventions").alias("intervention"))
    pairs = pairs.groupBy("condition", "intervention").agg(F.count(F.lit(1)).alias("studies"))
    share = F.col("studies") / F.col("with_condition")
    return pairs.join(each["condition"], "condition").join(each["intervention"], "intervention").select(
        "condition", "intervention", "studies", share.alias("share"), (share / (F.col("with_intervention") / F.lit(total))).alias("lift")
    )


def _tidy(name: Column) -> Column:
    """Lower-cased, with single spaces and none at the ends."""
    return F.regexp_replace(F.regexp_replace(F.lower(name), r"(?U)^\s+|\s+$", ""), r"(?U)\s+", " ")


def name_pieces(name: Column) -> Column:
    """The set of three-character pieces of a name; a shorter name is its own piece."""
    starts = F.sequence(F.lit(1), F.greatest(F.char_length(name) - 2, F.lit(1)))
    return F.array_distinct(F.transform(starts, lambda i: F.substring(name, i, F.lit(3))))


def similar_institutions(raw: DataFrame, min_similarity: float = 0.8) -> DataFrame:
    """All pairs of sponsor or collaborator names that share most of their
    three-character pieces, with the registry rows that carry each name."""
    sponsor = F.array(F.coalesce("sponsor", F.lit("")))
    listed = F.concat(sponsor, F.split(F.coalesce("collaborators", F.lit("")), r"\|"))
    names = raw.select(F.explode(F.array_distinct(F.transform(listed, _tidy))).alias("name"))
    trials = materialize(names.where(~F.col("name").isin("", "n/a")).groupBy("name").agg(F.count(F.lit(1)).alias("trials")))
    pairs = similar_sets(trials.select("name", name_pieces(F.col("name")).alias("pieces")), "name", "pieces", min_similarity)
    for side in "ab":
        pairs = pairs.join(trials.select(F.col("name").alias(side), F.col("trials").alias(f"trials_{side}")), side)
    return pairs.select(F.col("a").alias("name_a"), F.col("b").alias("name_b"), "similarity", "trials_a", "trials_b")


def trial_completion_curve_job(spark: SparkSession, root: str) -> DataFrame:
    return completion_curve(load_registry(spark, root))


def condition_interventions_job(spark: SparkSession, root: str) -> DataFrame:
    return condition_interventions(load_registry(spark, root))


def institution_similar_names_job(spark: SparkSession, root: str) -> DataFrame:
    return similar_institutions(load_registry(spark, root))
