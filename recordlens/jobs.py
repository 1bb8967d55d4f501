"""Batch jobs that write their tables, and a command line to run them.

    python -m recordlens.jobs clean-trials   --tables DIR --out DIR
    python -m recordlens.jobs registry-merge --tables DIR --out DIR
    python -m recordlens.jobs mail-archive   --archive PATH --form csv|folder --out DIR
    python -m recordlens.jobs email-tables   --tables DIR --out DIR
    python -m recordlens.jobs analysis NAME  --tables DIR --out DIR
    python -m recordlens.jobs trial-report   --tables DIR --out DIR
    python -m recordlens.jobs email-report   --tables DIR --out DIR

``--tables`` is a folder of Parquet tables (``trial_registry``,
``registry_files``, ``emails_raw``, ``custodians``); results are written as
new Parquet folders under ``--out`` (a job fails rather than replace an
existing folder).  ``--archive`` names CSV files of messages, or with
``--form folder`` a tree of message files; its table ``emails_raw`` under ``--out`` is what the e-mail jobs read.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from recordlens.plans import emails as E
from recordlens.plans import registry as R
from recordlens.plans import trials as T
from recordlens.session import table_path
from recordlens.sources.mail_archive import load_archive


def clean_trials_table(spark: SparkSession, tables: str, out: str) -> None:
    """Expose the cleaning stages as views (``trials_raw`` to ``trials_clean``),
    check that no NULL is left and write the last one."""
    views = T.register_clean_views(spark, T.load_registry(spark, tables))
    T.write_clean_trials(views["clean"], f"{out}/trials_clean")


def registry_merge_tables(spark: SparkSession, tables: str, out: str) -> None:
    """Scan the landed files, write the parsed records, the quarantine and the
    report on file headers, merge them with the export into the current-state table and write the
    change log beside it.

    The scanned records are written first and read back, so the merge and the
    change log do not tokenise the files again.
    """
    files = R.load_files(spark, tables)
    raw = R.load_registry(spark, tables)
    R.csv_scan_with_landing(files).write.parquet(f"{out}/registry_records")
    R.bad_records(files).write.parquet(f"{out}/registry_quarantine")
    R.header_audit(files).write.parquet(f"{out}/registry_headers")
    scanned = spark.read.parquet(f"{out}/registry_records")
    current = R.pick_current(R.upsert_candidates(raw, scanned))
    current.write.parquet(f"{out}/registry_current")
    before = R.latest_version(raw)
    R.change_log_from(spark.read.parquet(f"{out}/registry_current"), before).write.parquet(
        f"{out}/registry_change_log"
    )


def mail_archive_table(spark: SparkSession, archive: str, out: str, form: str = "csv") -> None:
    """Load message files, or CSV files of them, into the table ``emails_raw``."""
    load_archive(spark, archive, form).write.parquet(table_path(out, "emails_raw"))


def email_tables(spark: SparkSession, tables: str, out: str) -> None:
    """Write the parsed message table, the deduplicated messages and the
    sender-recipient edges, each built from the table written before it."""
    E.extract_emails(E.load_raw(spark, tables)).write.parquet(f"{out}/email_messages")
    parsed = spark.read.parquet(f"{out}/email_messages")
    E.unique_messages(parsed).write.parquet(f"{out}/email_unique")
    unique = spark.read.parquet(f"{out}/email_unique")
    E.message_edges(unique).write.parquet(f"{out}/email_edges")


def analysis_table(spark: SparkSession, name: str, tables: str, out: str) -> None:
    """Run one analysis by its name and write its result."""
    from recordlens.plans import models, reports

    for module in (T, R, E, models, reports):
        job = getattr(module, f"{name}_job", None)
        if job is not None:
            job(spark, tables).write.parquet(f"{out}/{name}")
            return
    raise SystemExit(f"unknown analysis {name!r}")


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m recordlens.jobs")
    parser.add_argument(
        "job",
        choices=["clean-trials", "registry-merge", "mail-archive", "email-tables", "analysis", "trial-report", "email-report"],
    )
    parser.add_argument("name", nargs="?")
    parser.add_argument("--tables")
    parser.add_argument("--archive")
    parser.add_argument("--form", choices=["csv", "folder"], default="csv")
    parser.add_argument("--out", required=True)
    args = parser.parse_args(argv)
    needed = "archive" if args.job == "mail-archive" else "tables"
    if getattr(args, needed) is None:
        parser.error(f"{args.job} needs --{needed}")
    spark = SparkSession.builder.appName(f"recordlens {args.job}").getOrCreate()
    if args.job == "clean-trials":
        clean_trials_table(spark, args.tables, args.out)
    elif args.job == "registry-merge":
        registry_merge_tables(spark, args.tables, args.out)
    elif args.job == "mail-archive":
        mail_archive_table(spark, args.archive, args.out, args.form)
    elif args.job == "email-tables":
        email_tables(spark, args.tables, args.out)
    elif args.job in ("trial-report", "email-report"):
        from recordlens.plans import reports

        job = reports.trial_analysis_report_job if args.job == "trial-report" else reports.email_report_job
        reports.write_report(job(spark, args.tables), f"{args.out}/{args.job.replace('-', '_')}")
    else:
        analysis_table(spark, args.name, args.tables, args.out)


if __name__ == "__main__":
    main()
