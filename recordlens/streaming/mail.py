"""Streaming ingest of landing message files.

One streaming query reads message files as they land (Parquet rows with
``file``, ``modified_at`` and ``message``) and, per micro-batch:

1. parses them (``recordlens.plans.emails.parse_messages``);
2. keeps, per message identity, the copy with the earliest ``modified_at``
   (ties by smallest file) among the batch's rows and the copies kept by
   earlier batches, so copies landing hours or months later never add a
   second row.  The kept copies are partitioned by a hash bucket of the
   identity, and a batch reads only its own identities' buckets;
3. appends the new winners to the ``messages`` changelog, and the hourly
   counts and sender-recipient counts of messages seen for the first time to
   the ``hourly`` and ``pairs`` changelogs.

Every write is keyed by the batch id, old batches are merged (see ``changelog``), and the streaming
checkpoint records which files were consumed, so a stop, a crash replay or a
re-delivered file leaves the final tables unchanged.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordlens.functions.mail import EPOCH_NTZ, truncate_ntz
from recordlens.plans.emails import MESSAGE_COLUMNS, all_recipients, parse_messages
from recordlens.session import checkpoint_dir, materialize
from recordlens.streaming.changelog import merge_batches, read_changelog, write_batch

RAW_SCHEMA = "file string, modified_at timestamp_ntz, message string"
MESSAGE_SCHEMA = (
    "id_key string, file string, modified_at timestamp_ntz, message_id string, sent_at timestamp_ntz, "
    "sender string, to_addrs array<string>, cc_addrs array<string>, bcc_addrs array<string>, "
    "subject string, body string"
)
HOURLY_SCHEMA = "period timestamp_ntz, messages long"
ALERT_SCHEMA = "period timestamp_ntz, messages long, recent_mean double, recent_sd double, zscore double"
PAIR_SCHEMA = "sender string, recipient string, messages long, last_sent timestamp_ntz"


@dataclass
class MailStreamPaths:
    """Folders of one ingest pipeline: its checkpoint and its three tables."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"

    @property
    def messages(self) -> str:
        return f"{self.root}/messages"

    @property
    def hourly(self) -> str:
        return f"{self.root}/hourly"

    @property
    def pairs(self) -> str:
        return f"{self.root}/pairs"

    @property
    def alerts(self) -> str:
        return f"{self.root}/alerts"


def identity_key() -> F.Column:
    """Message-ID, or the file for a message without one (kept apart by a prefix)."""
    return F.coalesce(F.concat(F.lit("id:"), F.col("message_id")), F.concat(F.lit("file:"), F.col("file")))


def _rank():
    return F.struct("modified_at", "file")


# Hash buckets of the message changelog: a micro-batch reads only its own.
BUCKETS = 64


def _bucket() -> F.Column:
    return F.pmod(F.xxhash64("id_key"), F.lit(BUCKETS)).cast("int")


def process_batch(spark: SparkSession, paths: MailStreamPaths, batch: DataFrame, batch_id: int) -> None:
    parsed = parse_messages(batch, keep=("modified_at",)).withColumn("id_key", identity_key())
    cols = [c for c in MESSAGE_SCHEMA_COLUMNS if c != "id_key"]
    winners = (
        parsed.groupBy("id_key")
        .agg(F.min_by(F.struct(*cols), _rank()).alias("m"))
        .select("id_key", "m.*")
        .withColumn("bucket", _bucket())
        .transform(materialize)
    )
    # the history is partitioned by a hash bucket of the identity: read only
    # the buckets of this batch's identities (at most BUCKETS small numbers),
    # and of those only the rows of identities present in the batch
    buckets = [r[0] for r in winners.select("bucket").distinct().collect()]
    prior = (
        read_changelog(spark, paths.messages, MESSAGE_SCHEMA, before=batch_id, partitions="bucket int")
        .where(F.col("bucket").isin(buckets))
        .join(winners.select("id_key"), "id_key", "left_semi")
        .groupBy("id_key")
        .agg(F.min(_rank()).alias("_best"))
    )
    joined = winners.join(prior, "id_key", "left")
    better = (
        joined.where(F.col("_best").isNull() | (_rank() < F.col("_best")))
        .withColumn("_new", F.col("_best").isNull())
        .drop("_best")
        .transform(materialize)
    )
    # one file per bucket and batch, or several where a bucket is large
    by_bucket = better.select(*MESSAGE_SCHEMA_COLUMNS, "bucket").hint("rebalance", F.col("bucket"))
    write_batch(by_bucket, paths.messages, batch_id, partition_by=("bucket",))

    # counts change only for identities seen for the first time
    first_seen = better.where("_new")
    hourly = (
        first_seen.where(F.col("sent_at").isNotNull())
        .groupBy(truncate_ntz(F.col("sent_at"), "hour").alias("period"))
        .agg(F.count(F.lit(1)).alias("messages"))
    )
    write_batch(hourly, paths.hourly, batch_id)
    pairs = (
        first_seen.where(F.col("sender").isNotNull())
        .select("sender", F.explode(all_recipients()).alias("recipient"), "sent_at")
        .groupBy("sender", "recipient")
        .agg(F.count(F.lit(1)).alias("messages"), F.max("sent_at").alias("last_sent"))
    )
    write_batch(pairs, paths.pairs, batch_id)

    # alerts for the days this batch added messages to, judged on the counts so far
    touched = hourly.select(truncate_ntz(F.col("period"), "day").alias("period")).distinct()
    counts = read_changelog(spark, paths.hourly, HOURLY_SCHEMA, before=batch_id + 1)
    raised = alerts_from(_hour_sums(counts)).join(touched, "period", "left_semi")
    write_batch(raised, paths.alerts, batch_id)

    merge_batches(spark, paths.messages, MESSAGE_SCHEMA, batch_id, _earliest_copies, partition_by="bucket")
    merge_batches(spark, paths.hourly, HOURLY_SCHEMA, batch_id, _hour_sums)
    merge_batches(spark, paths.pairs, PAIR_SCHEMA, batch_id, _pair_sums)
    merge_batches(spark, paths.alerts, ALERT_SCHEMA, batch_id, _latest_alerts)


def _earliest_copies(log: DataFrame) -> DataFrame:
    cols = [c for c in MESSAGE_SCHEMA_COLUMNS if c != "id_key"]
    best = log.groupBy("id_key", "bucket").agg(F.min_by(F.struct(*cols), _rank()).alias("m"))
    return best.select("id_key", "m.*", "bucket")


def _hour_sums(log: DataFrame) -> DataFrame:
    return log.groupBy("period").agg(F.sum("messages").alias("messages"))


def _pair_sums(log: DataFrame) -> DataFrame:
    return log.groupBy("sender", "recipient").agg(F.sum("messages").alias("messages"), F.max("last_sent").alias("last_sent"))


def _latest_alerts(log: DataFrame) -> DataFrame:
    cols = [c for c in log.columns if c not in ("period", "batch")]
    return log.groupBy("period").agg(F.max_by(F.struct(*cols), "batch").alias("a")).select("period", "a.*")


MESSAGE_SCHEMA_COLUMNS = [c.split(" ")[0] for c in MESSAGE_SCHEMA.split(", ")]


def start_ingest(
    spark: SparkSession,
    landing: str,
    paths: MailStreamPaths,
    files_per_batch: int = 1,
    available_now: bool = True,
):
    """Start the ingest query over a landing folder of Parquet files.

    With ``available_now`` the query processes what has landed and stops;
    otherwise it keeps running and picks files up as they arrive.
    """
    checkpoint_dir(spark)
    stream = spark.readStream.schema(RAW_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(landing)
    writer = stream.writeStream.option("checkpointLocation", paths.checkpoint).foreachBatch(
        lambda df, bid: process_batch(spark, paths, df, bid)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def unique_messages(spark: SparkSession, paths: MailStreamPaths) -> DataFrame:
    """The ingested messages: one row per identity, the earliest copy."""
    return _earliest_copies(read_changelog(spark, paths.messages, MESSAGE_SCHEMA, partitions="bucket int")).select(*MESSAGE_COLUMNS)


def hourly_counts(spark: SparkSession, paths: MailStreamPaths) -> DataFrame:
    return _hour_sums(read_changelog(spark, paths.hourly, HOURLY_SCHEMA))


def pair_counts(spark: SparkSession, paths: MailStreamPaths) -> DataFrame:
    return _pair_sums(read_changelog(spark, paths.pairs, PAIR_SCHEMA))


def alerts_from(
    hourly: DataFrame,
    grain: str = "day",
    window: int = 28,
    z: float = 3.0,
    min_messages: int = 10,
) -> DataFrame:
    """Periods whose volume is at least ``z`` deviations above the mean of the
    ``window`` periods before it (empty periods counting as zero) and at
    least ``min_messages``, from hourly counts (``period``, ``messages``).

    The counts have one row per hour, so the trailing window runs over a
    small table.
    """
    counts = hourly
    if grain == "day":
        counts = hourly.groupBy(truncate_ntz(F.col("period"), "day").alias("period")).agg(
            F.sum("messages").alias("messages")
        )
    step = 3600 if grain == "hour" else 86400
    t = F.timestamp_diff("SECOND", F.expr(EPOCH_NTZ), F.col("period"))
    w = Window.orderBy(t).rangeBetween(-window * step, -1)
    # missing periods count as zero: sums over the span divided by the window length
    s1 = F.coalesce(F.sum("messages").over(w), F.lit(0))
    s2 = F.coalesce(F.sum(F.col("messages") * F.col("messages")).over(w), F.lit(0))
    mean = s1 / F.lit(window)
    var = (s2 - F.lit(window) * mean * mean) / F.lit(window - 1)
    sd = F.sqrt(F.greatest(var, F.lit(0.0)))
    scored = counts.select("period", "messages", mean.alias("recent_mean"), sd.alias("recent_sd"))
    return scored.where(
        (F.col("recent_sd") > 0)
        & (F.col("messages") >= F.lit(min_messages))
        & (F.col("messages") >= F.col("recent_mean") + F.lit(z) * F.col("recent_sd"))
    ).withColumn("zscore", (F.col("messages") - F.col("recent_mean")) / F.col("recent_sd"))


def spike_alerts(spark: SparkSession, paths: MailStreamPaths) -> DataFrame:
    """Alerts raised while the stream ran: per period, the alert of the
    latest micro-batch that judged it."""
    return _latest_alerts(read_changelog(spark, paths.alerts, ALERT_SCHEMA))
