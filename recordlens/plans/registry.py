"""Registry landing files and study versions.

Update files land as CSV text in ``registry_files`` (path, modified_at,
content).  They are tokenised with ``recordlens.sources.csv_text``, bound to
columns by each file's own header, and merged with the export
(``trial_registry``) into one current row per study.

Winner selection everywhere is one ``max`` over a struct whose leading fields
are the ranking keys and whose trailing fields are the row itself, grouped by
study key.  That is a partial (map-side) aggregate: every partition keeps a
single candidate per study before the shuffle, so neither repeated rows nor a
study with many versions concentrate work in one task.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordlens.functions.dates import parse_iso_date
from recordlens.session import read_table, spread
from recordlens.sources.csv_text import (
    BOM,
    bind_by_header,
    field_values,
    record_problem,
    record_text,
    split_fields,
    split_records,
    strip_bom,
    tokenize_files,
)
from recordlens.sources.registry_schema import EXPORT_COLUMNS, EXPORT_NAMES, TRIAL_COLUMNS

NCT_FORMAT = r"^NCT[0-9]{8}\z"
OTHER_COLUMNS = [c for c in TRIAL_COLUMNS if c != "nct_number"]


def study_key(c: Column) -> Column:
    """Study key: identifier without surrounding spaces, upper-cased."""
    return F.upper(F.trim(c))


def load_files(spark: SparkSession, root: str) -> DataFrame:
    return spread(read_table(spark, root, "registry_files"))


def load_registry(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "trial_registry").select(*TRIAL_COLUMNS)


# --------------------------------------------------------------------------
# Scanning landed files
# --------------------------------------------------------------------------


def file_records(files: DataFrame) -> DataFrame:
    """Tokenised records of every file with the reason each is malformed."""
    tokens = tokenize_files(files, keep=("modified_at",))
    return tokens.withColumn("reason", record_problem(tokens))


def csv_scan(files: DataFrame) -> DataFrame:
    """Well-formed records bound to the 15 export columns by header name."""
    recs = file_records(files).where(F.col("reason").isNull())
    return recs.select("path", "record_no", *bind_by_header(EXPORT_COLUMNS))


def csv_scan_with_landing(files: DataFrame) -> DataFrame:
    recs = file_records(files).where(F.col("reason").isNull())
    return recs.select("path", "modified_at", "record_no", *bind_by_header(EXPORT_COLUMNS))


def bad_records(files: DataFrame) -> DataFrame:
    """The quarantine: every malformed record with its reason and raw text."""
    recs = file_records(files).where(F.col("reason").isNotNull())
    return recs.select(
        "path",
        "record_no",
        "reason",
        F.col("header_fields").cast("int").alias("expected_fields"),
        F.col("found_fields").cast("int").alias("found_fields"),
        "raw",
    )


def file_headers(files: DataFrame) -> DataFrame:
    """Per file: header names (BOM removed) and the number of records after it."""
    recs = files.select("path", split_records(strip_bom(F.col("content"))).alias("_recs"))
    header = field_values(split_fields(record_text(F.get(F.col("_recs"), 0))))
    return recs.select(
        "path",
        # an empty header cell is a column named ''
        F.transform(F.coalesce(header, F.array().cast("array<string>")), lambda n: F.coalesce(n, F.lit(""))).alias("header"),
        F.greatest(F.size("_recs") - 1, F.lit(0)).cast("bigint").alias("records"),
    )


def header_audit(files: DataFrame) -> DataFrame:
    known = F.array(*[F.lit(n) for n in EXPORT_NAMES])
    h = F.col("header")
    present_in_header_order = F.filter(h, lambda n: F.array_contains(known, n))
    present_in_known_order = F.filter(known, lambda n: F.array_contains(h, n))
    return file_headers(files).select(
        "path",
        F.size(h).cast("int").alias("header_fields"),
        F.filter(known, lambda n: ~F.array_contains(h, n)).alias("missing"),
        F.filter(h, lambda n: ~F.array_contains(known, n)).alias("unknown"),
        (present_in_header_order != present_in_known_order).alias("reordered"),
        "records",
    )


def raw_text_profile(files: DataFrame) -> DataFrame:
    """Line counts and quoting signs of each file's raw text.

    Lines are split with ``split`` and measured with higher-order functions,
    so the profile is one projection per file with no explode or shuffle.
    """
    # splitting at CR LF or LF leaves the CR of a CRLF line end out of the line
    pieces = F.split(F.col("content"), r"\r?\n", -1)
    # the empty piece after a final LF is no line
    lines = F.when(F.col("content").endswith("\n"), F.slice(pieces, 1, F.size(pieces) - 1)).otherwise(pieces)

    def count(pred):
        return F.size(F.filter(F.col("_lines"), pred)).cast("bigint")

    def quotes(line):
        return F.length(line) - F.length(F.regexp_replace(line, '"', ""))

    staged = files.select("path", "content", lines.alias("_lines"))
    return staged.select(
        "path",
        F.size("_lines").cast("bigint").alias("lines"),
        count(lambda line: line.contains(",")).alias("comma_lines"),
        count(lambda line: line.contains('"')).alias("quote_lines"),
        count(lambda line: line.contains('""')).alias("doubled_quote_lines"),
        count(lambda line: quotes(line) % 2 == 1).alias("odd_quote_lines"),
        F.col("content").contains("\r\n").alias("crlf"),
        F.col("content").startswith(BOM).alias("bom"),
    )


def infer_schema(files: DataFrame) -> DataFrame:
    """A type per header name seen in any file, from its non-empty values in
    well-formed records: bigint, double, date, else string.

    Values are stacked as (name, value) and reduced with one partial
    aggregate of boolean tests, so no column's values meet in one task.
    """
    names = (
        file_headers(files)
        .select("path", F.explode(F.array_distinct("header")).alias("column_name"))
        .groupBy("column_name")
        # each (path, name) occurs once after array_distinct, and paths are unique
        .agg(F.count(F.lit(1)).alias("files"))
    )
    recs = file_records(files).where(F.col("reason").isNull())
    cells = recs.select(F.explode(F.arrays_zip(F.col("header").alias("n"), F.col("values").alias("v"))).alias("c")).select(
        F.coalesce("c.n", F.lit("")).alias("column_name"), F.col("c.v").alias("v")
    )
    v = F.col("v")
    is_bigint = v.rlike(r"^-?[0-9]+\z") & v.try_cast("bigint").isNotNull()
    is_double = v.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z")
    is_date = parse_iso_date(v).isNotNull()
    stats = cells.where(v.isNotNull()).groupBy("column_name").agg(
        F.count(F.lit(1)).alias("values"),
        F.bool_and(is_bigint).alias("_b"),
        F.bool_and(is_double).alias("_d"),
        F.bool_and(is_date).alias("_t"),
    )
    out = names.join(stats, "column_name", "left")
    dtype = (
        F.when(F.col("values").isNull(), "string")
        .when(F.col("_b"), "bigint")
        .when(F.col("_d"), "double")
        .when(F.col("_t"), "date")
        .otherwise("string")
    )
    return out.select(
        "column_name", "files", F.coalesce("values", F.lit(0)).cast("bigint").alias("values"), dtype.alias("data_type")
    )


# --------------------------------------------------------------------------
# Versions and the current-state table
# --------------------------------------------------------------------------


def _row_struct(enrollment: Column) -> Column:
    cols = [enrollment.alias("enrollment") if c == "enrollment" else F.col(c) for c in OTHER_COLUMNS]
    return F.struct(*cols)


def latest_version(raw: DataFrame) -> DataFrame:
    """One row per study key from the export: the latest update wins."""
    ranked = raw.select(
        study_key(F.col("nct_number")).alias("nct_number"),
        F.struct(
            parse_iso_date(F.col("last_update_posted")).alias("d"),
            _row_struct(F.col("enrollment").cast("bigint")).alias("r"),
        ).alias("_w"),
        "last_update_posted",
    )
    best = ranked.groupBy("nct_number").agg(
        F.max("_w").alias("_w"),
        F.count_distinct("last_update_posted").alias("versions"),
        F.count(F.lit(1)).alias("rows"),
    )
    return best.select("nct_number", *[F.col(f"_w.r.{c}").alias(c) for c in OTHER_COLUMNS], "versions", "rows")


def state_as_of(raw: DataFrame, as_of: _dt.date) -> DataFrame:
    """Each study as it stood on ``as_of``: its latest version posted by then."""
    d = parse_iso_date(F.col("last_update_posted"))
    # only exact yyyy-MM-dd values count, and those sort as text like dates,
    # so the text bound is implied; unlike the parsed one it reaches the scan
    text_bound = F.col("last_update_posted") <= F.lit(as_of.isoformat())
    ranked = raw.where(text_bound & (d <= F.lit(as_of))).select(
        study_key(F.col("nct_number")).alias("nct_number"),
        F.struct(d.alias("d"), _row_struct(F.col("enrollment").cast("bigint")).alias("r")).alias("_w"),
    )
    best = ranked.groupBy("nct_number").agg(F.max("_w").alias("_w"))
    return best.select("nct_number", *[F.col(f"_w.r.{c}").alias(c) for c in OTHER_COLUMNS])


def upsert_candidates(raw: DataFrame, scanned: DataFrame) -> DataFrame:
    """Export rows and file records as ranked candidates.

    Rank: parsed update date, then file over export, then landing time, path
    and record number, then the row's own columns; larger wins.
    """
    export = raw.select(
        study_key(F.col("nct_number")).alias("nct_number"),
        F.struct(
            parse_iso_date(F.col("last_update_posted")).alias("d"),
            F.lit(0).alias("src"),
            F.lit(None).cast("timestamp_ntz").alias("m"),
            F.lit(None).cast("string").alias("p"),
            F.lit(None).cast("bigint").alias("n"),
            _row_struct(F.col("enrollment").cast("bigint")).alias("r"),
        ).alias("_w"),
    )
    landed = scanned.select(
        study_key(F.col("nct_number")).alias("nct_number"),
        F.struct(
            parse_iso_date(F.col("last_update_posted")).alias("d"),
            F.lit(1).alias("src"),
            F.col("modified_at").cast("timestamp_ntz").alias("m"),
            F.col("path").alias("p"),
            F.col("record_no").alias("n"),
            _row_struct(F.col("enrollment").try_cast("bigint")).alias("r"),
        ).alias("_w"),
    )
    return export.unionByName(landed).where(F.col("nct_number").isNotNull())


def pick_current(candidates: DataFrame) -> DataFrame:
    best = candidates.groupBy("nct_number").agg(F.max("_w").alias("_w"))
    return best.select(
        "nct_number", *[F.col(f"_w.r.{c}").alias(c) for c in OTHER_COLUMNS], F.col("_w.p").alias("source_path")
    )


def upsert(raw: DataFrame, files: DataFrame) -> DataFrame:
    """One current row per study from the export and every landed file.

    The merge is a pure function of its inputs: running it again, or with
    repeated records, gives the same table.
    """
    return pick_current(upsert_candidates(raw, csv_scan_with_landing(files)))


def change_log_from(current: DataFrame, before: DataFrame) -> DataFrame:
    """Rows of the current-state table that came from a landed file, compared
    with the export's latest version of the same study."""
    won = current.where(F.col("source_path").isNotNull())
    old = before.select(
        "nct_number", F.col("study_status").alias("old_status"), F.col("last_update_posted").alias("old_update")
    )
    joined = won.join(old, "nct_number", "left")
    return joined.select(
        "nct_number",
        F.when(F.col("old_update").isNull(), "insert").otherwise("update").alias("change"),
        "old_status",
        F.col("study_status").alias("new_status"),
        "old_update",
        F.col("last_update_posted").alias("new_update"),
        "source_path",
    )


def change_log(raw: DataFrame, files: DataFrame) -> DataFrame:
    """Studies whose current row came from a landed file: inserts and updates."""
    return change_log_from(upsert(raw, files), latest_version(raw))


def status_changes(raw: DataFrame) -> DataFrame:
    """Transitions between statuses of successive versions of each study.

    A window per study orders that study's few versions; studies are the
    partition key, so the work spreads evenly.
    """
    status = F.coalesce(F.upper(F.trim("study_status")), F.lit("N/A"))
    versions = raw.select(
        study_key(F.col("nct_number")).alias("key"), "last_update_posted", status.alias("status")
    ).distinct()
    per_date = Window.partitionBy("key", "last_update_posted")
    w_key = Window.partitionBy("key")
    clean = (
        versions.withColumn("_n", F.count(F.lit(1)).over(per_date))
        .withColumn("_conflict", F.max("_n").over(w_key))
        .where(F.col("_conflict") == 1)
    )
    ordered = Window.partitionBy("key").orderBy("last_update_posted")
    moves = clean.withColumn("from_status", F.lag("status").over(ordered)).where(
        F.col("from_status").isNotNull() & (F.col("from_status") != F.col("status"))
    )
    return moves.groupBy("from_status", F.col("status").alias("to_status")).agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct("key").alias("studies")
    )


def duplicate_report(raw: DataFrame) -> DataFrame:
    """Studies with more than one export row: rows, distinct rows, versions,
    update range and whether the status changed.

    Two plain aggregates instead of several distinct counts (which Spark
    would expand into one copy of every row per distinct aggregate): rows
    are first counted per (study, whole row), and the per-study level then
    sees one row per distinct row, whose sets of update dates and statuses
    are as small as the study's versions.
    """
    per_row = raw.groupBy(study_key(F.col("nct_number")).alias("key"), *TRIAL_COLUMNS).agg(
        F.count(F.lit(1)).alias("_n")
    )
    out = per_row.groupBy(F.col("key").alias("nct_number")).agg(
        F.sum("_n").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.size(F.collect_set("last_update_posted")).cast("bigint").alias("versions"),
        F.min("last_update_posted").alias("first_update"),
        F.max("last_update_posted").alias("last_update"),
        (F.size(F.collect_set(F.struct("study_status"))) > 1).alias("status_changed"),
    )
    return out.where(F.col("rows") > 1)


def id_audit(raw: DataFrame) -> DataFrame:
    """Identifiers breaking the ``NCT`` + 8 digits format, and whether
    trimming and upper-casing repairs them to an identifier in use."""
    bad = raw.where(~F.col("nct_number").rlike(NCT_FORMAT)).groupBy("nct_number").agg(F.count(F.lit(1)).alias("rows"))
    norm = F.upper(F.regexp_replace("nct_number", r"^\s+|\s+$", ""))
    bad = bad.withColumn("normalized", F.when(norm.rlike(NCT_FORMAT), norm))
    used = raw.select(F.col("nct_number").alias("normalized")).where(F.col("normalized").rlike(NCT_FORMAT)).distinct()
    used = used.withColumn("_exists", F.lit(True))
    out = bad.join(used, "normalized", "left")
    return out.select("nct_number", "rows", "normalized", F.coalesce("_exists", F.lit(False)).alias("normalized_exists"))


def sponsor_name_variants(raw: DataFrame) -> DataFrame:
    norm = F.regexp_replace(F.regexp_replace(F.lower("sponsor"), r"(?U)^\s+|\s+$", ""), r"(?U)\s+", " ")
    out = (
        raw.where(F.col("sponsor").isNotNull())
        .groupBy(norm.alias("sponsor_norm"))
        .agg(F.count(F.lit(1)).alias("trials"), F.array_sort(F.collect_set("sponsor")).alias("variants"))
        .withColumn("spellings", F.size("variants").cast("bigint"))
    )
    return out.where(F.col("spellings") >= 2).select("sponsor_norm", "spellings", "trials", "variants")


# --------------------------------------------------------------------------
# Jobs: (spark, root) -> DataFrame
# --------------------------------------------------------------------------

# The registry state reconstructed by ``trial_state_as_of_job``.
DEFAULT_AS_OF = _dt.date(2025, 1, 1)


def registry_csv_scan_job(spark, root):
    return csv_scan(load_files(spark, root))


def registry_bad_records_job(spark, root):
    return bad_records(load_files(spark, root))


def registry_header_audit_job(spark, root):
    return header_audit(load_files(spark, root))


def raw_text_profile_job(spark, root):
    return raw_text_profile(load_files(spark, root))


def csv_infer_schema_job(spark, root):
    return infer_schema(load_files(spark, root))


def trial_latest_version_job(spark, root):
    return latest_version(load_registry(spark, root))


def trial_state_as_of_job(spark, root, as_of: _dt.date = DEFAULT_AS_OF):
    return state_as_of(load_registry(spark, root), as_of)


def registry_upsert_job(spark, root):
    return upsert(load_registry(spark, root), load_files(spark, root))


def registry_change_log_job(spark, root):
    return change_log(load_registry(spark, root), load_files(spark, root))


def trial_status_changes_job(spark, root):
    return status_changes(load_registry(spark, root))


def trial_duplicate_report_job(spark, root):
    return duplicate_report(load_registry(spark, root))


def trial_id_audit_job(spark, root):
    return id_audit(load_registry(spark, root))


def sponsor_name_variants_job(spark, root):
    return sponsor_name_variants(load_registry(spark, root))


def title_near_duplicates(raw: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Pairs of different studies with nearly identical titles (3-word
    shingles, Jaccard index at least ``threshold``), one title per study as
    in ``latest_version``."""
    from recordlens.operators.similarity import near_duplicate_pairs, shingles

    studies = latest_version(raw).select(
        "nct_number", shingles(F.col("study_title"), 3).alias("sh")
    )
    pairs = near_duplicate_pairs(studies, "nct_number", "sh", threshold)
    return pairs.select(
        F.col("a").alias("study_a"), F.col("b").alias("study_b"), F.col("similarity").alias("estimated_similarity")
    )


def trial_title_near_duplicates_job(spark, root):
    return title_near_duplicates(load_registry(spark, root))


def landing_delay(files: DataFrame) -> DataFrame:
    """How late update files land after the date of their folder.

    The folder date is the ``yyyy-MM-dd`` path segment; per month of that
    date: files, the exact median and the largest delay in days (landing
    time minus the folder date's midnight), and the files landing more than
    7 and more than 30 days late.  Sizes the lateness a registry stream must
    accept.  Files without a readable folder date are left out.
    """
    from recordlens.operators.summaries import count_above, exact_quantile

    folder_day = parse_iso_date(F.regexp_extract("path", r"/(\d{4}-\d{2}-\d{2})/", 1))
    delay = F.timestamp_diff("SECOND", folder_day.cast("timestamp_ntz"), F.col("modified_at")) / F.lit(86400.0)
    rows = files.select(F.trunc(folder_day, "month").alias("month"), delay.alias("d")).where(F.col("month").isNotNull())
    return exact_quantile(
        rows,
        ["month"],
        F.col("d"),
        0.5,
        "median_delay_days",
        extra={
            "files": lambda v, n: F.sum(n),
            "max_delay_days": lambda v, n: F.max(v),
            "late_7d": count_above(7),
            "late_30d": count_above(30),
        },
    ).select("month", "files", "median_delay_days", "max_delay_days", "late_7d", "late_30d")


def registry_landing_delay_job(spark, root):
    return landing_delay(load_files(spark, root))
