"""E-mail archive analyses: parsing, deduplication, edges and the questions
asked of them.

``parse_messages`` turns raw message files into typed metadata with built-in
expressions only (a narrow projection, no shuffle).  ``unique_messages``
removes copies with one partial aggregate; most analyses start from it or from
``message_edges``.  ``*_job(spark, root)`` functions read the tables of a
folder and run one analysis.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordlens.functions.mail import (
    addresses,
    domain_of,
    folder_of,
    has_header,
    header_and_body,
    header_value,
    mailbox_of,
    null_if_empty,
    parse_date_header,
    strip_space,
    truncate_ntz,
    unfold,
    unify_newlines,
)
from recordlens.operators.summaries import count_above, exact_quantile, frequency
from recordlens.operators.topk import top_k, top_k_per_group
from recordlens.session import materialize, read_table, spread

MESSAGE_COLUMNS = [
    "file",
    "message_id",
    "sent_at",
    "sender",
    "to_addrs",
    "cc_addrs",
    "bcc_addrs",
    "subject",
    "body",
]

# Words left out of subject themes: common English function words and the
# forward marker.
SUBJECT_STOP_WORDS = [
    "the", "and", "for", "with", "from", "fwd", "you", "your", "are",
    "this", "that", "not", "was", "has", "have", "will", "our", "all",
]

# Reply and forward markers that start a subject.
REPLY_PREFIX = r"^(?:(?:re|fw|fwd):\s*)+"


# --------------------------------------------------------------------------
# Parsing and deduplication
# --------------------------------------------------------------------------


def parse_messages(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed metadata of every raw message row, malformed ones included.

    ``keep`` names raw columns to carry along (such as ``modified_at``).  The
    extra column ``has_date_header`` tells a missing Date header from an
    unreadable one.
    """
    msg = unify_newlines(F.col("message"))
    header, body = header_and_body(F.col("_msg"))
    staged = raw.select("file", *keep, msg.alias("_msg")).select(
        "file", *keep, unfold(header).alias("_h"), body.alias("_body")
    )
    h = F.col("_h")
    date_value = header_value(h, "date")
    return staged.select(
        "file",
        *keep,
        null_if_empty(F.regexp_replace(header_value(h, "message-id"), r"[<>\s]", "")).alias("message_id"),
        parse_date_header(date_value).alias("sent_at"),
        F.get(addresses(header_value(h, "from")), 0).alias("sender"),
        addresses(header_value(h, "to")).alias("to_addrs"),
        addresses(header_value(h, "cc")).alias("cc_addrs"),
        addresses(header_value(h, "bcc")).alias("bcc_addrs"),
        null_if_empty(strip_space(header_value(h, "subject"))).alias("subject"),
        null_if_empty(F.col("_body")).alias("body"),
        has_header(h, "date").alias("has_date_header"),
    )


def extract_emails(raw: DataFrame) -> DataFrame:
    """One parsed row per raw message file, with the public columns."""
    return parse_messages(raw).select(*MESSAGE_COLUMNS)


def identity_cols():
    """A message's identity: its Message-ID, or its file when it has none."""
    return [F.col("message_id"), F.when(F.col("message_id").isNull(), F.col("file")).alias("_own")]


def unique_messages(parsed: DataFrame) -> DataFrame:
    """One row per message identity, taken from the copy with the smallest file.

    A single ``min_by`` aggregate: each partition keeps one candidate per
    identity before the shuffle, so copies never meet in a hot task.  Bodies
    are an aggregate of their own, which the optimizer removes from queries that
    do not return them.
    """
    cols = [c for c in MESSAGE_COLUMNS if c not in ("file", "body")]
    grouped = parsed.groupBy(*identity_cols()).agg(
        F.min("file").alias("file"),
        F.min_by(F.struct(*cols), F.col("file")).alias("_m"),
        F.min_by("body", "file").alias("body"),
        F.count(F.lit(1)).alias("copies"),
    )
    return grouped.select("file", *[F.col(f"_m.{c}").alias(c) for c in cols], "body", "copies")


def all_recipients():
    return F.array_distinct(F.concat("to_addrs", "cc_addrs", "bcc_addrs"))


def message_edges(messages: DataFrame) -> DataFrame:
    """One row per message and distinct recipient across To, Cc and Bcc."""
    return messages.select(
        "file", "message_id", "sent_at", "sender", F.explode(all_recipients()).alias("recipient")
    )


def load_raw(spark: SparkSession, root: str) -> DataFrame:
    return spread(read_table(spark, root, "emails_raw"))


def load_unique(spark: SparkSession, root: str) -> DataFrame:
    return unique_messages(parse_messages(load_raw(spark, root)))


def load_edges(spark: SparkSession, root: str) -> DataFrame:
    return message_edges(load_unique(spark, root))


def sent_edges(edges: DataFrame) -> DataFrame:
    return edges.where(F.col("sender").isNotNull())


# --------------------------------------------------------------------------
# Counting questions
# --------------------------------------------------------------------------


def message_counts(messages: DataFrame) -> DataFrame:
    return messages.agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("sender").alias("senders"),
        F.count_if(F.size(F.concat("to_addrs", "cc_addrs", "bcc_addrs")) == 0).alias("without_recipients"),
        F.count_if(F.col("sent_at").isNull()).alias("undated"),
    )


def unique_recipients(edges: DataFrame) -> DataFrame:
    return edges.agg(F.count_distinct("recipient").alias("unique_recipients"))


def unique_recipients_approx(edges: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate in fixed memory (2^14 registers at rsd 0.01)."""
    return edges.agg(F.approx_count_distinct("recipient", rsd).alias("unique_recipients_estimate"))


def top_senders(messages: DataFrame, k: int = 10) -> DataFrame:
    counts = frequency(messages.where(F.col("sender").isNotNull()), ["sender"], "messages")
    return top_k(counts, [F.col("messages").desc(), F.col("sender").asc()], k)


def top_pairs(edges: DataFrame, k: int = 10) -> DataFrame:
    counts = frequency(sent_edges(edges), ["sender", "recipient"], "messages")
    return top_k(counts, [F.col("messages").desc(), "sender", "recipient"], k)


def both_directions(edges: DataFrame) -> DataFrame:
    """Each edge seen from its sender (out) and from its recipient (in)."""
    return sent_edges(edges).select(
        F.inline(
            F.array(
                F.struct(F.col("sender").alias("address"), F.col("recipient").alias("other"), F.lit(True).alias("out")),
                F.struct(F.col("recipient").alias("address"), F.col("sender").alias("other"), F.lit(False).alias("out")),
            )
        )
    )


def address_activity(edges: DataFrame) -> DataFrame:
    return both_directions(edges).groupBy("address").agg(
        F.count_if(F.col("out")).alias("sent"),
        F.count_if(~F.col("out")).alias("received"),
        F.count_distinct("other").alias("contacts"),
    )


def contacts_approx(edges: DataFrame, lg_size: int = 14) -> DataFrame:
    """Distinct counterparts per address from a HyperLogLog sketch, which stays
    small for an address with few contacts and never exceeds 2^``lg_size``
    registers."""
    return both_directions(edges).groupBy("address").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("other", lg_size)).alias("contacts_estimate")
    )


def subject_terms_of(messages: DataFrame, stop_words=SUBJECT_STOP_WORDS) -> DataFrame:
    terms = F.regexp_extract_all(F.lower("subject"), F.lit(r"\p{L}{3,}"), 0)
    return (
        messages.where(F.col("subject").isNotNull())
        .select("sent_at", F.explode(terms).alias("term"))
        .where(~F.col("term").isin(*stop_words))
    )


def subject_terms(messages: DataFrame, k: int = 20) -> DataFrame:
    counts = frequency(subject_terms_of(messages), ["term"], "frequency")
    return top_k(counts, [F.col("frequency").desc(), F.col("term").asc()], k)


def subject_terms_by_month(messages: DataFrame, k: int = 5) -> DataFrame:
    terms = subject_terms_of(messages.where(F.col("sent_at").isNotNull()))
    counts = terms.groupBy(F.to_date(truncate_ntz(F.col("sent_at"), "month")).alias("month"), "term").agg(
        F.count(F.lit(1)).alias("frequency")
    )
    ranked = top_k_per_group(counts, ["month"], [F.col("frequency").desc(), F.col("term").asc()], k, salt_col="term")
    return ranked.select("month", "rank", "term", "frequency")


def activity_series(messages: DataFrame, grain: str = "day") -> DataFrame:
    dated = messages.where(F.col("sent_at").isNotNull())
    out = dated.groupBy(truncate_ntz(F.col("sent_at"), grain).alias("period")).agg(
        F.count(F.lit(1)).alias("messages")
    )
    return out.orderBy("period")


def activity_spikes(series: DataFrame, z: float = 2.0) -> DataFrame:
    """Periods at least ``z`` sample deviations above the mean of the series.

    The series is already aggregated (one row per period), so the mean and
    deviation over it are computed with a window over the small result.
    """
    w = Window.partitionBy()
    stats = series.select(
        "period",
        "messages",
        F.avg("messages").over(w).alias("_mean"),
        F.stddev_samp("messages").over(w).alias("_sd"),
        F.count(F.lit(1)).over(w).alias("_n"),
    )
    hot = stats.where(
        (F.col("_n") >= 2) & (F.col("_sd") > 0) & (F.col("messages") >= F.col("_mean") + F.lit(z) * F.col("_sd"))
    )
    return hot.select(
        "period", "messages", ((F.col("messages") - F.col("_mean")) / F.col("_sd")).alias("zscore")
    ).orderBy("period")


def duplicate_report(parsed: DataFrame) -> DataFrame:
    """Messages stored more than once: files, rows, mailboxes and folders.

    Two plain aggregates instead of several distinct counts: rows are first
    counted per (message, file) - mailbox and folder are functions of the
    file - and the per-message level then sees one row per file, so its sets
    of mailboxes and folders stay as small as a message's copies.
    """
    per_file = (
        parsed.where(F.col("message_id").isNotNull())
        .groupBy("message_id", "file")
        .agg(F.count(F.lit(1)).alias("_n"))
        .select("message_id", "_n", mailbox_of(F.col("file")).alias("mailbox"), folder_of(F.col("file")).alias("folder"))
    )
    out = per_file.groupBy("message_id").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("_n").alias("rows"),
        F.size(F.collect_set("mailbox")).cast("bigint").alias("mailboxes"),
        F.array_sort(F.collect_set("folder")).alias("folders"),
    )
    return out.where(F.col("rows") > 1)


def thread_key(subject):
    stripped = F.regexp_replace(F.lower(subject), REPLY_PREFIX, "")
    return F.regexp_replace(F.trim(strip_space(stripped)), r"\s+", " ")


def with_threads(messages: DataFrame) -> DataFrame:
    return messages.where(F.col("subject").isNotNull()).withColumns(
        {"thread": thread_key(F.col("subject")), "is_reply": F.lower("subject").rlike(REPLY_PREFIX)}
    ).where(F.col("thread") != "")


def threads(messages: DataFrame) -> DataFrame:
    """One row per normalised subject.

    Every message is exploded into its sender slot (position 0) and its
    recipients, so one aggregate yields the message counts (position 0 only)
    and the distinct participants together.
    """
    t = with_threads(messages)
    people = t.select(
        "thread",
        "is_reply",
        "sent_at",
        F.posexplode(F.concat(F.array(F.col("sender")), F.concat("to_addrs", "cc_addrs", "bcc_addrs"))).alias(
            "pos", "addr"
        ),
    )
    first = F.col("pos") == 0
    return people.groupBy("thread").agg(
        F.count_if(first).alias("messages"),
        F.count_if(first & F.col("is_reply")).alias("replies"),
        F.count_distinct("addr").alias("participants"),
        F.min("sent_at").alias("first_sent"),
        F.max("sent_at").alias("last_sent"),
    )


def reply_latency(messages: DataFrame) -> DataFrame:
    """Per replier: replies matched to the message answered, and median delay.

    The original of a reply is the latest earlier message of its thread that
    was sent to the replier; only its send time matters for the delay.  Both
    are laid out as one sequence per (thread, address) - replies (kind 0)
    and recipient mentions (kind 1) - and the lookup is done in two stages so
    that a busy thread never sorts in one task:

    1. within each (thread, address, hour) bucket, the last mention before a
       reply comes from a window over that bucket only;
    2. every bucket is summarised by its latest mention, and a window over a
       (thread, address)'s buckets (one row per active hour) carries the
       latest mention of any earlier hour forward.

    A reply uses the same-hour mention when there is one, else the carried one.
    """
    t = with_threads(messages).where(F.col("sent_at").isNotNull())
    reply = F.when(
        F.col("is_reply") & F.col("sender").isNotNull(),
        F.array(F.struct(F.col("sender").alias("address"), F.lit(0).alias("kind"))),
    ).otherwise(F.array().cast("array<struct<address:string,kind:int>>"))
    mention = F.transform(all_recipients(), lambda a: F.struct(a.alias("address"), F.lit(1).alias("kind")))
    seq = (
        t.select("thread", "sent_at", "file", F.inline(F.concat(reply, mention)))
        .withColumn("orig_sent", F.when(F.col("kind") == 1, F.col("sent_at")))
        .withColumn("bucket", truncate_ntz(F.col("sent_at"), "hour"))
    )
    keys = ["thread", "address", "bucket"]
    # replies sort before mentions of the same instant: only strictly earlier ones count
    w_in = Window.partitionBy(*keys).orderBy("sent_at", "kind").rowsBetween(Window.unboundedPreceding, -1)
    same = seq.withColumn("_same", F.max("orig_sent").over(w_in)).where(F.col("kind") == 0)
    buckets = seq.groupBy(*keys).agg(F.max("orig_sent").alias("_last"))
    w_before = Window.partitionBy("thread", "address").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = buckets.withColumn("_before", F.max("_last").over(w_before)).select(*keys, "_before")
    matched = same.join(carried, keys).withColumn("_orig", F.coalesce("_same", "_before")).where(
        F.col("_orig").isNotNull()
    )
    delay = F.timestamp_diff("MICROSECOND", F.col("_orig"), F.col("sent_at")) / F.lit(1e6)
    replies = matched.select(F.col("address").alias("sender"), delay.alias("_d"))
    return exact_quantile(
        replies, ["sender"], F.col("_d"), 0.5, "median_delay_seconds", extra={"replies": lambda v, n: F.sum(n)}
    )


def weekly_profile(messages: DataFrame) -> DataFrame:
    dated = messages.where(F.col("sent_at").isNotNull())
    return frequency(
        dated, [(F.weekday("sent_at") + 1).alias("weekday"), F.hour("sent_at").alias("hour")], "messages"
    )


def sender_rolling_7d(messages: DataFrame) -> DataFrame:
    daily = (
        messages.where(F.col("sender").isNotNull() & F.col("sent_at").isNotNull())
        .groupBy("sender", F.to_date("sent_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("messages"))
    )
    w = Window.partitionBy("sender").orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    return daily.withColumn("rolling_7d", F.sum("messages").over(w))


def mailbox_summary(parsed_with_ids: DataFrame, custodians: DataFrame) -> DataFrame:
    """Per custodian mailbox: files, distinct messages, sent-folder files and
    time range, from one aggregate over the parsed files.

    The aggregate has one row per mailbox, so joining it to the custodian list
    is a join of two small tables.
    """
    ident = F.coalesce(F.col("message_id"), F.concat(F.lit("\u0000file:"), F.col("file")))
    stats = (
        parsed_with_ids.select(
            mailbox_of(F.col("file")).alias("mailbox"),
            folder_of(F.col("file")).alias("folder"),
            ident.alias("_id"),
            "sent_at",
        )
        .groupBy("mailbox")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.count_distinct("_id").alias("messages"),
            F.count_if(F.lower("folder").contains("sent")).alias("sent_files"),
            F.min("sent_at").alias("first_sent"),
            F.max("sent_at").alias("last_sent"),
        )
    )
    out = custodians.select("custodian_id", "mailbox", "display_name").join(stats, "mailbox", "left")
    return out.select(
        "custodian_id",
        "mailbox",
        "display_name",
        F.coalesce("files", F.lit(0)).alias("files"),
        F.coalesce("messages", F.lit(0)).alias("messages"),
        F.coalesce("sent_files", F.lit(0)).alias("sent_files"),
        "first_sent",
        "last_sent",
    )


def domain_matrix(edges: DataFrame) -> DataFrame:
    return (
        sent_edges(edges)
        .groupBy(domain_of(F.col("sender")).alias("sender_domain"), domain_of(F.col("recipient")).alias("recipient_domain"))
        .agg(F.count(F.lit(1)).alias("edges"), F.count_distinct("file").alias("messages"))
    )


def external_share(edges: DataFrame, internal: str = "corp.example") -> DataFrame:
    d = domain_of(F.col("recipient"))
    is_internal = (d == F.lit(internal)) | d.endswith("." + internal)
    e = sent_edges(edges).where(F.col("sent_at").isNotNull())
    out = e.groupBy(F.to_date(truncate_ntz(F.col("sent_at"), "month")).alias("month")).agg(
        F.count(F.lit(1)).alias("edges"), F.count_if(~is_internal).alias("external_edges")
    )
    return out.withColumn("external_share", F.col("external_edges") / F.col("edges"))


def reciprocal_pairs(edges: DataFrame) -> DataFrame:
    """Pairs that mailed both ways, from one aggregate keyed by the
    unordered pair (no self join of the edge table)."""
    e = sent_edges(edges).where(F.col("sender") != F.col("recipient")).withColumns(
        {"address_a": F.least("sender", "recipient"), "address_b": F.greatest("sender", "recipient")}
    )
    out = e.groupBy("address_a", "address_b").agg(
        F.count_if(F.col("sender") == F.col("address_a")).alias("a_to_b"),
        F.count_if(F.col("sender") == F.col("address_b")).alias("b_to_a"),
        F.min("sent_at").alias("first_contact"),
    )
    return out.where((F.col("a_to_b") > 0) & (F.col("b_to_a") > 0))


def broadcasts(messages: DataFrame, min_recipients: int = 50) -> DataFrame:
    n = F.size(all_recipients())
    return messages.where(n >= min_recipients).select(
        "file", "message_id", "sender", "sent_at", "subject", n.cast("bigint").alias("recipients")
    )


def custodian_addresses(custodians: DataFrame) -> DataFrame:
    """(custodian_id, address) for the primary address and every alias,
    lower-cased and trimmed."""
    addrs = F.array_distinct(
        F.transform(F.concat(F.array("primary_address"), "aliases"), lambda a: F.lower(strip_space(a)))
    )
    return custodians.select("custodian_id", "mailbox", "department", F.explode(addrs).alias("address"))


def custodian_sent_counts(messages: DataFrame, custodians: DataFrame) -> DataFrame:
    """Messages sent from any of a custodian's addresses, with the distinct
    recipients reached and the time range.

    One pass: each matched message is exploded into a message slot (position
    0) and its distinct recipients, so counts, range and distinct recipients
    come from one aggregate.  The address list has one row per known address
    and is joined by the planner's size-checked strategy.
    """
    addr = custodian_addresses(custodians).select("custodian_id", "address")
    sent = messages.where(F.col("sender").isNotNull()).join(addr, F.col("sender") == F.col("address"))
    slots = sent.select(
        "custodian_id",
        "sent_at",
        F.posexplode(F.concat(F.array(F.lit(None).cast("string")), all_recipients())).alias("pos", "recipient"),
    )
    first = F.col("pos") == 0
    stats = slots.groupBy("custodian_id").agg(
        F.count_if(first).alias("sent"),
        F.count_distinct("recipient").alias("recipients_reached"),
        F.min("sent_at").alias("first_sent"),
        F.max("sent_at").alias("last_sent"),
    )
    out = custodians.select("custodian_id", "mailbox").join(stats, "custodian_id", "left")
    return out.select(
        "custodian_id",
        "mailbox",
        F.coalesce("sent", F.lit(0)).alias("sent"),
        F.coalesce("recipients_reached", F.lit(0)).alias("recipients_reached"),
        "first_sent",
        "last_sent",
    )


def department_matrix(edges: DataFrame, custodians: DataFrame) -> DataFrame:
    dept = custodian_addresses(custodians).select("address", "department").distinct()
    src = dept.select(F.col("address").alias("sender"), F.col("department").alias("from_department"))
    dst = dept.select(F.col("address").alias("recipient"), F.col("department").alias("to_department"))
    mapped = sent_edges(edges).join(src, "sender").join(dst, "recipient")
    return mapped.groupBy("from_department", "to_department").agg(
        F.count(F.lit(1)).alias("edges"), F.count_distinct("file").alias("messages")
    )


def new_contacts(edges: DataFrame) -> DataFrame:
    """Per month: pairs in contact for the first time, and all active pairs.

    Edges are reduced to (pair, month) once; a window over each pair's few
    months marks its first one, and one aggregate by month counts both.
    """
    e = sent_edges(edges).where(F.col("sent_at").isNotNull()).select(
        "sender", "recipient", F.to_date(truncate_ntz(F.col("sent_at"), "month")).alias("month")
    )
    pair_months = e.groupBy("sender", "recipient", "month").agg(F.lit(1).alias("_one"))
    first = F.min("month").over(Window.partitionBy("sender", "recipient"))
    marked = pair_months.withColumn("_first", first)
    return marked.groupBy("month").agg(
        F.count_if(F.col("month") == F.col("_first")).alias("new_pairs"),
        F.count(F.lit(1)).alias("active_pairs"),
    ).select("month", "new_pairs", "active_pairs")


def landing_delay(parsed_with_landing: DataFrame) -> DataFrame:
    rows = parsed_with_landing.where(F.col("sent_at").isNotNull())
    delay = F.timestamp_diff("MICROSECOND", F.col("sent_at"), F.col("modified_at")) / F.lit(1e6)
    rows = rows.select(F.to_date(truncate_ntz(F.col("sent_at"), "month")).alias("month"), delay.alias("d"))
    # delays are continuous, so a month's median is found without gathering it;
    # the other statistics come from the same pass over the (month, delay) table
    return exact_quantile(
        rows,
        ["month"],
        F.col("d"),
        0.5,
        "median_delay_seconds",
        extra={
            "files": lambda v, n: F.sum(n),
            "max_delay_seconds": lambda v, n: F.max(v),
            "late_1d": count_above(86400),
            "late_30d": count_above(2592000),
        },
    ).select("month", "files", "median_delay_seconds", "max_delay_seconds", "late_1d", "late_30d")


HEADER_CHECKS = [
    "no_message_id",
    "no_date_header",
    "bad_date",
    "out_of_span",
    "no_sender",
    "no_recipients",
    "no_subject",
    "no_body",
]


def header_audit(
    parsed: DataFrame, span_start: _dt.date = _dt.date(1997, 1, 1), span_end: _dt.date = _dt.date(2003, 1, 1)
) -> DataFrame:
    """One row per check: matching files and the smallest matching file.

    All checks are evaluated in one aggregate pass and then unpivoted.
    """
    lo = F.lit(span_start).cast("timestamp_ntz")
    hi = F.lit(span_end).cast("timestamp_ntz")
    conds = {
        "no_message_id": F.col("message_id").isNull(),
        "no_date_header": ~F.col("has_date_header"),
        "bad_date": F.col("has_date_header") & F.col("sent_at").isNull(),
        "out_of_span": (F.col("sent_at") < lo) | (F.col("sent_at") >= hi),
        "no_sender": F.col("sender").isNull(),
        "no_recipients": F.size(F.concat("to_addrs", "cc_addrs", "bcc_addrs")) == 0,
        "no_subject": F.col("subject").isNull(),
        "no_body": F.col("body").isNull(),
    }
    aggs = []
    for name in HEADER_CHECKS:
        c = F.coalesce(conds[name], F.lit(False))
        aggs += [F.count_if(c).alias(f"{name}__n"), F.min(F.when(c, F.col("file"))).alias(f"{name}__f")]
    one = parsed.agg(*aggs)
    stack = "stack({n}, {args}) as (check_name, rows, example_file)".format(
        n=len(HEADER_CHECKS), args=", ".join(f"'{c}', `{c}__n`, `{c}__f`" for c in HEADER_CHECKS)
    )
    return one.selectExpr(stack)


def sender_sessions(messages: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions per sender: a new session starts after a pause of more than
    ``gap_minutes``.

    Built in two stages so that a very active sender is never sorted in one
    task: sessions are first cut inside (sender, hour) buckets, then adjacent
    pieces are merged over each sender's piece summaries, which number at
    most a few per active hour.
    """
    gap_us = gap_minutes * 60 * 1_000_000
    m = messages.where(F.col("sender").isNotNull() & F.col("sent_at").isNotNull()).select(
        "sender", "sent_at", truncate_ntz(F.col("sent_at"), "hour").alias("bucket")
    )

    def cut(df, keys, start_col, end_col):
        w = Window.partitionBy(*keys).orderBy(start_col)
        pause = F.timestamp_diff("MICROSECOND", F.lag(end_col).over(w), F.col(start_col))
        starts = F.when(pause.isNull() | (pause > F.lit(gap_us)), 1).otherwise(0)
        return df.withColumn("_sid", F.sum(starts).over(w.rowsBetween(Window.unboundedPreceding, 0)))

    pieces = (
        cut(m, ["sender", "bucket"], "sent_at", "sent_at")
        .groupBy("sender", "bucket", "_sid")
        .agg(F.min("sent_at").alias("s"), F.max("sent_at").alias("e"), F.count(F.lit(1)).alias("n"))
    )
    merged = cut(pieces.drop("_sid"), ["sender"], "s", "e")
    out = merged.groupBy("sender", "_sid").agg(
        F.min("s").alias("session_start"), F.max("e").alias("session_end"), F.sum("n").alias("messages")
    )
    return out.select("sender", "session_start", "session_end", "messages")


def top_senders_per_month(messages: DataFrame, k: int = 5) -> DataFrame:
    m = messages.where(F.col("sender").isNotNull() & F.col("sent_at").isNotNull())
    counts = m.groupBy(F.to_date(truncate_ntz(F.col("sent_at"), "month")).alias("month"), "sender").agg(
        F.count(F.lit(1)).alias("messages")
    )
    ranked = top_k_per_group(counts, ["month"], [F.col("messages").desc(), F.col("sender").asc()], k, salt_col="sender")
    return ranked.select("month", "rank", "sender", "messages")


# --------------------------------------------------------------------------
# Jobs: (spark, root) -> DataFrame
# --------------------------------------------------------------------------


def email_extract_job(spark, root):
    return extract_emails(load_raw(spark, root))


def email_unique_messages_job(spark, root):
    return load_unique(spark, root)


def email_edges_job(spark, root):
    return load_edges(spark, root)


def email_counts_job(spark, root):
    return message_counts(load_unique(spark, root))


def email_unique_recipients_job(spark, root):
    return unique_recipients(load_edges(spark, root))


def email_unique_recipients_approx_job(spark, root):
    return unique_recipients_approx(load_edges(spark, root))


def email_top_senders_job(spark, root):
    return top_senders(load_unique(spark, root))


def email_top_pairs_job(spark, root):
    return top_pairs(load_edges(spark, root))


def email_address_activity_job(spark, root):
    return address_activity(load_edges(spark, root))


def email_contacts_approx_job(spark, root):
    return contacts_approx(load_edges(spark, root))


def email_subject_terms_job(spark, root):
    return subject_terms(load_unique(spark, root))


def email_subject_terms_by_month_job(spark, root):
    return subject_terms_by_month(load_unique(spark, root))


def email_activity_job(spark, root):
    return activity_series(load_unique(spark, root), "day")


def email_activity_spikes_job(spark, root):
    return activity_spikes(activity_series(load_unique(spark, root), "day"), 2.0)


def email_duplicate_report_job(spark, root):
    return duplicate_report(parse_messages(load_raw(spark, root)))


def email_threads_job(spark, root):
    return threads(load_unique(spark, root))


def email_reply_latency_job(spark, root):
    return reply_latency(load_unique(spark, root))


def email_weekly_profile_job(spark, root):
    return weekly_profile(load_unique(spark, root))


def email_sender_rolling_7d_job(spark, root):
    return sender_rolling_7d(load_unique(spark, root))


def email_mailbox_summary_job(spark, root):
    return mailbox_summary(parse_messages(load_raw(spark, root)), read_table(spark, root, "custodians"))


def email_domain_matrix_job(spark, root):
    return domain_matrix(load_edges(spark, root))


def email_external_share_job(spark, root):
    return external_share(load_edges(spark, root))


def email_reciprocal_pairs_job(spark, root):
    return reciprocal_pairs(load_edges(spark, root))


def email_broadcasts_job(spark, root):
    return broadcasts(load_unique(spark, root))


def custodian_sent_counts_job(spark, root):
    return custodian_sent_counts(load_unique(spark, root), read_table(spark, root, "custodians"))


def department_matrix_job(spark, root):
    return department_matrix(load_edges(spark, root), read_table(spark, root, "custodians"))


def email_new_contacts_job(spark, root):
    return new_contacts(load_edges(spark, root))


def email_landing_delay_job(spark, root):
    return landing_delay(parse_messages(load_raw(spark, root), keep=("modified_at",)))


def email_header_audit_job(spark, root):
    return header_audit(parse_messages(load_raw(spark, root)))


def email_sender_sessions_job(spark, root):
    return sender_sessions(load_unique(spark, root))


def email_top_senders_per_month_job(spark, root):
    return top_senders_per_month(load_unique(spark, root))


# --------------------------------------------------------------------------
# The mail graph
# --------------------------------------------------------------------------


def graph_nodes(edges: DataFrame) -> DataFrame:
    """Addresses at either end of an edge with a known sender."""
    e = sent_edges(edges)
    return e.select(F.col("sender").alias("node")).unionByName(e.select(F.col("recipient").alias("node"))).distinct()


def _graph_edges(edges: DataFrame) -> DataFrame:
    """Sender-recipient pairs of the edge table, written once to the shared
    checkpoint folder because every graph round reads them."""
    from recordlens.session import checkpoint_dir

    checkpoint_dir(edges.sparkSession)
    return sent_edges(edges).select("sender", "recipient").transform(materialize)


def communication_components(edges: DataFrame) -> DataFrame:
    from recordlens.operators.graph import connected_components

    edges = _graph_edges(edges)
    e = sent_edges(edges).select(F.col("sender").alias("a"), F.col("recipient").alias("b"))
    out = connected_components(graph_nodes(edges), e)
    return out.select(F.col("node").alias("address"), "component", "component_size")


def address_pagerank(edges: DataFrame) -> DataFrame:
    from recordlens.operators.graph import pagerank

    edges = _graph_edges(edges)
    links = (
        sent_edges(edges)
        .where(F.col("sender") != F.col("recipient"))
        .groupBy(F.col("sender").alias("src"), F.col("recipient").alias("dst"))
        .agg(F.count(F.lit(1)).cast("double").alias("w"))
    )
    return pagerank(graph_nodes(edges), links).select(F.col("node").alias("address"), "rank")


def reach_from(edges: DataFrame, seed: str, max_hops: int = 3) -> DataFrame:
    from recordlens.operators.graph import reach_within_hops

    edges = _graph_edges(edges)
    links = sent_edges(edges).select(F.col("sender").alias("src"), F.col("recipient").alias("dst"))
    out = reach_within_hops(links, seed.lower(), max_hops)
    return out.select(F.col("node").alias("address"), F.col("hops").cast("int").alias("hops"))


def busiest_sender(edges: DataFrame) -> str | None:
    """The sender with most edges (ties by address), a default seed."""
    row = top_k(frequency(sent_edges(edges), ["sender"], "n"), [F.col("n").desc(), "sender"], 1).first()
    return row["sender"] if row else None


def email_connected_components_job(spark, root):
    return communication_components(load_edges(spark, root))


def address_pagerank_job(spark, root):
    return address_pagerank(load_edges(spark, root))


def email_reach_within_hops_job(spark, root, seed: str | None = None, max_hops: int = 3):
    edges = _graph_edges(load_edges(spark, root))
    return reach_from(edges, seed or busiest_sender(edges) or "", max_hops)


def heavy_senders_approx(messages: DataFrame, share: float = 0.01) -> DataFrame:
    from recordlens.operators.sketches import heavy_hitters

    out = heavy_hitters(messages, "sender", share=share, eps=0.001)
    return out.select("sender", F.col("estimated").alias("estimated_messages"))


def email_heavy_senders_approx_job(spark, root):
    return heavy_senders_approx(load_unique(spark, root))


def near_duplicate_bodies(messages: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Pairs of distinct messages whose bodies share most 5-word shingles."""
    from recordlens.operators.similarity import near_duplicate_pairs, shingles

    docs = messages.select("file", shingles(F.col("body"), 5, short_whole=False).alias("sh")).where(
        F.col("sh").isNotNull()
    )
    pairs = near_duplicate_pairs(docs, "file", "sh", threshold)
    return pairs.select(
        F.col("a").alias("file_a"), F.col("b").alias("file_b"), F.col("similarity").alias("estimated_similarity")
    )


def email_near_duplicate_bodies_job(spark, root):
    return near_duplicate_bodies(load_unique(spark, root))
