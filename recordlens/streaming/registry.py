"""Streaming application of registry update files.

Landed files (Parquet rows with ``path``, ``modified_at`` and ``content``)
are read as a stream in landing order.  Each micro-batch tokenises its
files, appends malformed records to the ``quarantine`` table and upserts the
well-formed ones into the ``state`` table, which starts from the export.  A
batch writes only the studies its files mention and reads none of the history;
old batches are merged now and then (see ``changelog``).  Every write is keyed by
the batch id, so a replayed batch rewrites its own output.

The current version of a study is the winner among its rows in the state table,
at most one for each folder of it.  The winner rules (latest update date, then file over export,
then landing time, path and record number, then the row itself) do not
depend on arrival order, so late files with older versions never overwrite
newer ones, and a file delivered twice only repeats rows that cannot
change a maximum.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordlens.plans.registry import bad_records, csv_scan_with_landing, pick_current, upsert_candidates
from recordlens.session import checkpoint_dir
from recordlens.streaming.changelog import merge_batches, read_changelog, write_batch

FILE_SCHEMA = "path string, modified_at timestamp_ntz, content string"
QUARANTINE_SCHEMA = (
    "path string, record_no long, reason string, expected_fields int, found_fields int, raw string"
)


@dataclass
class RegistryStreamPaths:
    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"

    @property
    def state(self) -> str:
        return f"{self.root}/state"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"


def _latest(versions: DataFrame) -> DataFrame:
    """The winning version of each study."""
    return versions.groupBy("nct_number").agg(F.max("_w").alias("_w"))


def _once(records: DataFrame) -> DataFrame:
    return records.dropDuplicates(["path", "record_no"])


def _state_schema(export: DataFrame) -> str:
    none = upsert_candidates(export.limit(0), csv_scan_with_landing(export.sparkSession.createDataFrame([], FILE_SCHEMA)))
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in none.schema.fields)


def process_batch(spark: SparkSession, export: DataFrame, paths: RegistryStreamPaths, batch: DataFrame, batch_id: int):
    write_batch(_once(bad_records(batch)), paths.quarantine, batch_id)
    merge_batches(spark, paths.quarantine, QUARANTINE_SCHEMA, batch_id, _once)
    # the first batch starts the table with the export
    versions = upsert_candidates(export if batch_id == 0 else export.limit(0), csv_scan_with_landing(batch))
    write_batch(_latest(versions), paths.state, batch_id)
    merge_batches(spark, paths.state, _state_schema(export), batch_id, _latest)


def start_file_stream(
    spark: SparkSession,
    export: DataFrame,
    landing: str,
    paths: RegistryStreamPaths,
    files_per_batch: int = 1,
    available_now: bool = True,
):
    checkpoint_dir(spark)
    stream = spark.readStream.schema(FILE_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(landing)
    writer = stream.writeStream.option("checkpointLocation", paths.checkpoint).foreachBatch(
        lambda df, bid: process_batch(spark, export, paths, df, bid)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_state(spark: SparkSession, export: DataFrame, paths: RegistryStreamPaths) -> DataFrame:
    """One current row per study, with every applied file merged into ``export``."""
    state = read_changelog(spark, paths.state, _state_schema(export))
    if state.isEmpty():  # no file has been applied yet
        state = upsert_candidates(export, csv_scan_with_landing(spark.createDataFrame([], FILE_SCHEMA)))
    return pick_current(state)


def quarantine(spark: SparkSession, paths: RegistryStreamPaths) -> DataFrame:
    """Malformed records of all applied files, each once."""
    return _once(read_changelog(spark, paths.quarantine, QUARANTINE_SCHEMA).drop("batch"))
