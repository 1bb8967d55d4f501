"""The version history of every study, with the dates each version was current.

The stored table has one row per study and update date: the record that wins
for that date, with the keys that it won by.  Files that land later are
compared with what is stored, so an old version is put in its place in time,
and neither the order nor a repeated delivery of files matters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordlens.functions.dates import month_start, parse_loose_date
from recordlens.plans.registry import OTHER_COLUMNS, bad_records, csv_scan_with_landing, load_files, load_registry, upsert_candidates
from recordlens.session import scratch_path
from recordlens.sources.registry_schema import TRIAL_COLUMNS


def versions(candidates: DataFrame) -> DataFrame:
    """The winner among ranked candidates for each study and update date;
    candidates without a key or a readable date are left out."""
    dated = candidates.where((F.col("nct_number") != "") & F.col("_w.d").isNotNull())
    return dated.groupBy("nct_number", F.col("_w.d").alias("valid_from")).agg(F.max("_w").alias("_w"))


def add_versions(stored: DataFrame, candidates: DataFrame) -> DataFrame:
    """The stored versions with further candidates merged in."""
    return versions(stored.select("nct_number", "_w").unionByName(candidates))


def history(stored: DataFrame) -> DataFrame:
    """Each version with the dates between which it was current: from its
    update to the next one, or to now (``valid_to`` NULL)."""
    following = Window.partitionBy("nct_number").orderBy("valid_from")
    values = [F.col(f"_w.r.{c}").alias(c) for c in OTHER_COLUMNS if c != "last_update_posted"]
    return stored.select(
        "nct_number", "valid_from", F.lead("valid_from").over(following).alias("valid_to"), *values, F.col("_w.p").alias("source_path")
    )


def file_candidates(files: DataFrame) -> DataFrame:
    """The well-formed records of landed files as ranked candidates."""
    nothing = files.sparkSession.createDataFrame([], ", ".join(f"{c} string" for c in TRIAL_COLUMNS))
    return upsert_candidates(nothing, csv_scan_with_landing(files))


def write_history(raw: DataFrame, path: str) -> None:
    """Store the versions that the export holds in the new folder ``path``."""
    nothing = raw.sparkSession.createDataFrame([], "path string, modified_at timestamp_ntz, content string")
    versions(upsert_candidates(raw, csv_scan_with_landing(nothing))).write.parquet(f"{path}/versions")


def add_files(files: DataFrame, old: str, new: str) -> None:
    """Merge landed files into the history in folder ``old`` and store the result
    in the new folder ``new``, with the files' malformed records beside it."""
    bad_records(files).write.parquet(f"{new}/quarantine")
    stored = files.sparkSession.read.parquet(f"{old}/versions")
    add_versions(stored, file_candidates(files)).write.parquet(f"{new}/versions")


def schedule_slip(versions: DataFrame) -> DataFrame:
    """How far each study's planned completion month has moved over its versions.

    Versions without a readable completion date are skipped, and studies with
    fewer than two others left out.  ``changes`` counts how often the month
    moved; ``slip_months`` is negative if the end was brought forward.
    """
    earlier = Window.partitionBy("nct_number").orderBy("valid_from").rowsBetween(Window.unboundedPreceding, -1)
    planned = versions.select("nct_number", "valid_from", "sponsor", month_start(parse_loose_date(F.col("completion_date"))).alias("month"))
    planned = planned.withColumn("before", F.last("month", ignorenulls=True).over(earlier))
    dated = F.when(F.col("month").isNotNull(), F.col("valid_from"))
    studies = planned.groupBy("nct_number").agg(
        F.max_by("sponsor", "valid_from").alias("sponsor"),
        F.min_by("month", dated).alias("first_planned"),
        F.max_by("month", dated).alias("last_planned"),
        F.count_if(F.col("month") != F.col("before")).alias("changes"),
        F.count("month").alias("dated"),
    )
    slip = F.months_between("last_planned", "first_planned").cast("int").alias("slip_months")
    return studies.where("dated > 1").select("nct_number", "sponsor", "first_planned", "last_planned", "changes", slip)


def registry_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Store the export's versions, add all landed files, and read the history."""
    path = scratch_path(spark, "registry-history")
    write_history(load_registry(spark, root), f"{path}/export")
    add_files(load_files(spark, root), f"{path}/export", f"{path}/all")
    return history(spark.read.parquet(f"{path}/all/versions"))


def trial_schedule_slip_job(spark: SparkSession, root: str) -> DataFrame:
    return schedule_slip(registry_history_job(spark, root))
