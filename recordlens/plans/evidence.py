"""Evidence in the archive: the messages that an investigation must read, and
messages that survive only as quotations in later mail."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordlens.functions.mail import addresses, header_and_body, header_value, mailbox_of, null_if_empty, strip_space, unfold
from recordlens.plans.emails import load_raw, load_unique, parse_messages, thread_key, unique_messages
from recordlens.session import materialize, read_table

PHRASES = ("legal issue", "revised invoice")
# The line that mail programs put before a quoted message.
QUOTATION = r"(?md)^[^\S\n]*-----Original Message-----[^\S\n]*$"


def _tidy(text: Column) -> Column:
    """Trimmed, with single spaces; NULL if nothing is left."""
    return null_if_empty(F.regexp_replace(strip_space(text), r"\s+", " "))


def quoted_originals(messages: DataFrame) -> DataFrame:
    """Each distinct message quoted in the bodies of ``messages``: how many of
    them quote it, and the archived message with the same text and sender
    (``archived_as``, NULL if the original is missing).

    Originals are compared by a 256-bit digest, so their texts are not shuffled.
    """
    parts = messages.select("file", "sender", F.split("body", QUOTATION).alias("parts"))
    quoted = parts.where(F.size("parts") > 1).select(F.explode(F.slice("parts", 2, 2147483647)).alias("part"), "file")
    header, text = header_and_body(F.regexp_replace("part", r"\A\n+", ""))
    quoted = quoted.select("file", unfold(header).alias("header"), _tidy(text).alias("text")).where("text is not null")
    fields = {"sent": "sent", "recipients": "to", "subject": "subject"}
    quoted = quoted.select(
        "file",
        F.get(addresses(header_value(F.col("header"), "from")), 0).alias("sender"),
        *(_tidy(header_value(F.col("header"), name)).alias(column) for column, name in fields.items()),
        "text",
    )
    quoted = quoted.distinct().groupBy("sender", *fields, "text").agg(F.count(F.lit(1)).alias("quoted_by"))
    # an original is found by its sender, and by "" for quotations that name none
    own = parts.select("file", F.explode(F.array_distinct(F.array(F.coalesce("sender", F.lit("")), F.lit("")))).alias("by"), _tidy(F.get("parts", F.lit(0))).alias("text"))
    originals = own.where("text is not null").groupBy(F.sha2("text", 256).alias("digest"), "by").agg(F.min("file").alias("archived_as"))
    keyed = quoted.withColumns({"digest": F.sha2("text", 256), "by": F.coalesce("sender", F.lit(""))})
    return keyed.join(originals, ["digest", "by"], "left").drop("digest", "by")


def _words(text: Column) -> Column:
    """The words of a text, lower-cased, each between single spaces."""
    return F.concat(F.lit(" "), F.lower(F.array_join(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{Nd}]+"), 0), " ")), F.lit(" "))


def review_set(parsed: DataFrame, custodians: DataFrame, phrases: Sequence[str] = PHRASES, days: int = 7) -> DataFrame:
    """The unique messages that hold one of ``phrases`` in their subject or body,
    and those of the same thread sent within ``days`` of one, with every
    custodian whose mailbox holds a copy.  A phrase without words is in none.

    Time is cut into stretches of ``days``.  A message is close to a hit in its
    own stretch, and otherwise only the last hit of the stretch before and the
    first of the one after matter, so busy threads need no pairs of messages.
    """
    texts = unique_messages(parsed).withColumns({"in_subject": _words(F.col("subject")), "in_body": _words(F.col("body"))})
    held = []
    for phrase in sorted(set(phrases)):
        wanted = _words(F.lit(phrase))
        inside = F.coalesce(F.contains("in_subject", wanted), F.lit(False)) | F.coalesce(F.contains("in_body", wanted), F.lit(False))
        held.append(F.when(inside & (F.length(wanted) > 2), F.lit(phrase)))
    limit = days * 86400
    second = F.timestamp_diff("SECOND", F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"), F.col("sent_at"))
    messages = texts.select(
        "file", "message_id", null_if_empty(thread_key(F.col("subject"))).alias("thread"), "sender", "sent_at",
        F.array_compact(F.array(*held)).cast("array<string>").alias("hits"), second.alias("second"),
    ).withColumn("stretch", F.floor(F.col("second") / max(limit, 1)))
    messages = materialize(messages)
    hits = messages.where((F.size("hits") > 0) & F.col("thread").isNotNull() & F.col("second").isNotNull())
    hits = hits.groupBy("thread", "stretch").agg(F.min("second").alias("first"), F.max("second").alias("last"))

    def reach(step: int, **known) -> Column:
        fields = {"same": F.lit(step == 0), "before": F.lit(None).cast("long"), "after": F.lit(None).cast("long"), **known}
        return F.struct((F.col("stretch") + step).alias("stretch"), *(value.alias(name) for name, value in fields.items()))

    near = hits.select("thread", F.inline(F.array(reach(0), reach(1, before=F.col("last")), reach(-1, after=F.col("first")))))
    near = near.groupBy("thread", "stretch").agg(F.max("same").alias("same"), F.max("before").alias("before"), F.min("after").alias("after"))
    close = F.col("same") | (F.col("second") - F.col("before") <= limit) | (F.col("after") - F.col("second") <= limit)
    found = messages.join(near, ["thread", "stretch"], "left").where((F.size("hits") > 0) | close)

    key = F.when(F.col("message_id").isNotNull(), F.concat(F.lit("id "), "message_id")).otherwise(F.concat(F.lit("file "), "file"))
    found = materialize(found.withColumn("key", key).select("key", "file", "thread", "sender", "sent_at", "hits"))
    copies = parsed.select(key.alias("key"), mailbox_of(F.col("file")).alias("mailbox")).join(found.select("key"), "key", "left_semi").distinct()
    keepers = copies.join(custodians.select("mailbox", "custodian_id"), "mailbox").groupBy("key").agg(F.sort_array(F.collect_set("custodian_id")).alias("custodians"))
    return found.join(keepers, "key", "left").select(
        "file", "thread", "sender", "sent_at", "hits", F.coalesce("custodians", F.array().cast("array<bigint>")).alias("custodians")
    )


def email_quoted_originals_job(spark: SparkSession, root: str) -> DataFrame:
    return quoted_originals(load_unique(spark, root))


def email_review_set_job(spark: SparkSession, root: str) -> DataFrame:
    return review_set(parse_messages(load_raw(spark, root)), read_table(spark, root, "custodians"))
