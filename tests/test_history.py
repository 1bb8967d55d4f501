"""Version histories: files may land in any order and more than once."""

from __future__ import annotations

from pyspark.sql import functions as F

from recordlens.plans import history, registry


def test_any_landing_order_gives_the_same_history(spark, data_dir, tmp_path):
    root = str(data_dir / "sf0.01")
    raw, files = registry.load_registry(spark, root), registry.load_files(spark, root)
    whole = history.registry_history_job(spark, root)
    columns = whole.columns
    want = sorted(map(tuple, whole.collect()), key=str)
    history.write_history(raw, str(tmp_path / "0"))
    late = F.xxhash64("path") % 2 == 0
    for step, part in enumerate([files.where(late), files.where(~late), files.where(late)]):
        history.add_files(part, str(tmp_path / str(step)), str(tmp_path / str(step + 1)))
    stored = history.history(spark.read.parquet(str(tmp_path / "3" / "versions")))
    assert sorted(map(tuple, stored.collect()), key=str) == want

    latest = [c for c in columns if c not in ("valid_from", "valid_to")]
    current = registry.upsert(raw, files).where("last_update_posted rlike '^[0-9]{4}-[0-9]{2}-[0-9]{2}$' and nct_number != ''")
    newest = whole.where("valid_to is null").select(latest)
    assert newest.exceptAll(current.select(latest)).count() == current.select(latest).exceptAll(newest).count() == 0
    assert whole.where("valid_to <= valid_from").count() == 0 and whole.groupBy("nct_number", "valid_from").count().where("count > 1").count() == 0


def test_a_late_old_version_is_put_in_its_place(spark, tmp_path):
    # made-up studies
    def files(*rows):
        text = [(f"f{i}.csv", f"2025-01-0{i + 1} 00:00:00", "NCT Number,Study Status,Last Update Posted\n" + r) for i, r in enumerate(rows)]
        return spark.createDataFrame(text, "path string, modified_at string, content string").withColumn("modified_at", F.col("modified_at").cast("timestamp_ntz"))

    nothing = spark.createDataFrame([], ", ".join(f"{c} string" for c in registry.TRIAL_COLUMNS))
    history.write_history(nothing, str(tmp_path / "a"))
    history.add_files(files("NCT1,OPEN,2024-01-01\nnct1 ,CLOSED,2024-03-01\nNCT2,OPEN,soon\n,OPEN,2024-01-01"), str(tmp_path / "a"), str(tmp_path / "b"))
    history.add_files(files("", "NCT1,PAUSED,2024-02-01\nNCT1,OPENED,2024-01-01\nbroken"), str(tmp_path / "b"), str(tmp_path / "c"))
    rows = history.history(spark.read.parquet(str(tmp_path / "c" / "versions"))).orderBy("valid_from").collect()
    assert [(r.nct_number, str(r.valid_from), str(r.valid_to), r.study_status, r.source_path) for r in rows] == [
        ("NCT1", "2024-01-01", "2024-02-01", "OPENED", "f1.csv"), ("NCT1", "2024-02-01", "2024-03-01", "PAUSED", "f1.csv"), ("NCT1", "2024-03-01", "None", "CLOSED", "f0.csv"),
    ]
    assert spark.read.parquet(str(tmp_path / "c" / "quarantine")).count() == 1


def test_a_short_record_before_its_key_is_only_quarantined(spark, tmp_path):
    # made-up studies; the key stands last, where the cut record has no field
    text = "Study Status,Last Update Posted,NCT Number\nOPEN,2024-01-01,NCT1\nOPEN\nCLOSED,2024-02-01,NCT1\n"
    files = spark.createDataFrame([("f.csv", text)], "path string, content string").withColumn("modified_at", F.lit("2025-01-01").cast("timestamp_ntz"))
    nothing = spark.createDataFrame([], ", ".join(f"{c} string" for c in registry.TRIAL_COLUMNS))
    history.write_history(nothing, str(tmp_path / "a"))
    history.add_files(files, str(tmp_path / "a"), str(tmp_path / "b"))
    rows = history.history(spark.read.parquet(str(tmp_path / "b" / "versions"))).orderBy("valid_from").collect()
    assert [(r.nct_number, r.study_status) for r in rows] == [("NCT1", "OPEN"), ("NCT1", "CLOSED")]
    assert [r.raw for r in spark.read.parquet(str(tmp_path / "b" / "quarantine")).collect()] == ["OPEN"]


def test_slip_with_a_short_record_in_a_landed_file(spark, tmp_path):
    # made-up studies; the key stands last, where the cut record has no field
    text = "Completion Date,Last Update Posted,NCT Number\n2025-03,2024-01-01,NCT1\n2025\n2025-08-15,2024-02-01,NCT1\n"
    files = spark.createDataFrame([("f.csv", text)], "path string, content string").withColumn("modified_at", F.lit("2025-01-01").cast("timestamp_ntz"))
    files.write.parquet(str(tmp_path / "registry_files.parquet"))
    types = ((c, "bigint" if c == "enrollment" else "string") for c in registry.TRIAL_COLUMNS)
    spark.createDataFrame([], ", ".join(" ".join(t) for t in types)).write.parquet(str(tmp_path / "trial_registry.parquet"))
    rows = history.trial_schedule_slip_job(spark, str(tmp_path)).collect()
    assert [(r.nct_number, str(r.first_planned), str(r.last_planned), r.changes, r.slip_months) for r in rows] == [("NCT1", "2025-03-01", "2025-08-01", 1, 5)]
