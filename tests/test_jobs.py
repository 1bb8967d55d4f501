"""The table-writing jobs produce tables equal to the lazy analyses."""

from __future__ import annotations

import pytest

from recordlens import jobs
from recordlens.plans import emails as E
from recordlens.plans import registry as R
from recordlens.plans import trials as T


def same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_written_tables(spark, data_dir, tmp_path, folder):
    tables, out = str(data_dir / folder), str(tmp_path / folder)
    jobs.main(["clean-trials", "--tables", tables, "--out", out])
    jobs.main(["registry-merge", "--tables", tables, "--out", out])
    jobs.main(["email-tables", "--tables", tables, "--out", out])
    jobs.main(["analysis", "top_conditions", "--tables", tables, "--out", out])
    jobs.main(["trial-report", "--tables", tables, "--out", out])
    read = spark.read.parquet
    same(read(f"{out}/trials_clean"), T.clean_trials_job(spark, tables))
    same(read(f"{out}/registry_current"), R.registry_upsert_job(spark, tables))
    same(read(f"{out}/registry_change_log"), R.registry_change_log_job(spark, tables))
    same(read(f"{out}/registry_quarantine"), R.registry_bad_records_job(spark, tables))
    same(read(f"{out}/email_unique"), E.email_unique_messages_job(spark, tables))
    same(read(f"{out}/email_edges"), E.email_edges_job(spark, tables))
    same(read(f"{out}/top_conditions"), T.top_conditions_job(spark, tables))
    questions = {r.question for r in read(f"{out}/trial_report").select("question").distinct().collect()}
    assert "total_trials" in questions and len(questions) == 14
