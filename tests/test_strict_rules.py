"""Values that must match exactly: a final line break is not ignored, an
unnamed header cell is a column, and damaged dates are unreadable."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from recordlens.functions.mail import DATE_CORE
from recordlens.operators.graph import connected_components
from recordlens.operators.quality import date_form, flag_present
from recordlens.operators.sampling import stratified_sample
from recordlens.plans import emails, registry


def values(spark, rows, expression):
    return [r[0] for r in spark.createDataFrame([(r,) for r in rows], "v string").select(expression(F.col("v"))).collect()]


def test_line_breaks_are_not_blank_and_not_dates(spark):
    assert values(spark, ["\n", " ", "", "2020-01", None], flag_present) == [True, False, False, True, False]
    assert values(spark, ["\n", "  ", "2020-01\n", "2020-01", "2020"], date_form) == ["other", "blank", "other", "month", "year"]


def test_study_ids_are_matched_to_their_end(spark):
    assert values(spark, ["NCT00000001\n", "NCT00000001"], lambda v: v.rlike(registry.NCT_FORMAT)) == [False, True]


def test_damaged_message_dates_are_unreadable(spark):
    dates = ["131 May 2001 10:00:00 +0000", "1 May 2001 10:00:00 +00001", "1 May 2001 10:00:00 +0000"]
    assert values(spark, dates, lambda v: v.rlike(DATE_CORE)) == [False, False, True]


def test_unnamed_header_cell_is_a_column(spark):
    content = 'NCT Number,\n1,"2\n"\n'
    files = spark.createDataFrame([("a.csv", content)], "path string, content string").withColumn("modified_at", F.current_timestamp())
    audit = registry.header_audit(files).first()
    assert len(audit.missing) == 14 and audit.unknown == [""]
    types = {r.column_name: r.data_type for r in registry.infer_schema(files).collect()}
    assert types == {"NCT Number": "bigint", "": "string"}


def test_sample_does_not_depend_on_partitions(spark):
    rows = spark.range(2000).select("id", (F.col("id") % 3).alias("g"))
    samples = [sorted(map(tuple, stratified_sample(rows.repartition(n), "g", 0.1, 7).collect())) for n in (1, 5)]
    assert samples[0] == samples[1] and 100 < len(samples[0]) < 320


def test_unfinished_components_raise(spark):
    chain = spark.range(60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    with pytest.raises(RuntimeError):
        connected_components(chain.select(F.col("a").alias("node")), chain, max_rounds=1)


def test_counting_senders_shuffles_no_bodies(spark, data_dir):
    plan = emails.email_top_senders_job(spark, str(data_dir / "sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert "AS body" not in plan
