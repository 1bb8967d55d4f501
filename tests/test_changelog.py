"""A micro-batch written twice (a replay) is read once, and nothing is
deleted."""

from __future__ import annotations

from pyspark.sql import functions as F

from recordlens.plans.registry import bad_records, upsert
from recordlens.session import read_table
from recordlens.streaming import registry
from recordlens.streaming.changelog import _folders, merge_batches, read_changelog, write_batch


def test_replayed_batch_is_read_once(spark, tmp_path):
    table = str(tmp_path / "log")
    first = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v long")
    second = spark.createDataFrame([("c", 3)], "k string, v long")
    write_batch(first, table, 0)
    write_batch(second, table, 1)
    write_batch(second, table, 1)  # the replay of batch 1
    got = sorted(tuple(r) for r in read_changelog(spark, table, "k string, v long").collect())
    assert got == [("a", 1, 0), ("b", 2, 0), ("c", 3, 1)]
    before = sorted(tuple(r) for r in read_changelog(spark, table, "k string, v long", before=1).collect())
    assert before == [("a", 1, 0), ("b", 2, 0)]
    assert len(list((tmp_path / "log" / "level=0" / "batch=1").iterdir())) == 2


def test_missing_table_reads_empty(spark, tmp_path):
    assert read_changelog(spark, str(tmp_path / "none"), "k string").count() == 0


def test_unfinished_attempt_is_not_read(spark, tmp_path):
    table = str(tmp_path / "log")
    rows = spark.createDataFrame([(str(i), i) for i in range(10)], "k string, v long")
    # what a write leaves when it dies while its files are being published
    rows.where("v < 3").write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{table}/level=0/batch=0/run=0")
    assert read_changelog(spark, table, "k string, v long").count() == 0
    write_batch(rows, table, 0)
    assert sorted(r.v for r in read_changelog(spark, table, "k string, v long").collect()) == list(range(10))


def test_old_batches_are_merged(spark, tmp_path):
    table, schema = str(tmp_path / "t"), "k long, n long"

    def sums(log):
        return log.groupBy("k").agg(F.sum("n").alias("n"))

    def totals(**bounds):
        return {r.k: r.n for r in sums(read_changelog(spark, table, schema, **bounds)).collect()}

    def run(batch):
        write_batch(spark.range(2).selectExpr("id k", f"{batch} + id n"), table, batch)
        merge_batches(spark, table, schema, batch, sums)

    for batch in range(18):
        run(batch)
        if batch in (3, 15):  # a crash after the merge: the batch runs again
            run(batch)
        assert totals() == {0: sum(range(batch + 1)), 1: sum(range(1, batch + 2))}
    assert len(_folders(spark, table, -1, None)) == 3  # 16 merged batches and 2 others
    assert totals(before=7)[0] == sum(range(7)) and totals(before=10, after=5)[0] == 6 + 7 + 8 + 9


def test_registry_state_after_any_batch(spark, data_dir, tmp_path):
    root = str(data_dir / "odd")
    files = read_table(spark, root, "registry_files").select("path", "modified_at", "content")
    export, paths = read_table(spark, root, "trial_registry"), registry.RegistryStreamPaths(str(tmp_path / "out"))
    part = F.pmod(F.xxhash64("path"), F.lit(5))
    same(registry.current_state(spark, export, paths), upsert(export, files.limit(0)))
    for batch in (0, 1, 2, 3, 3, 4):  # batch 3 is replayed
        registry.process_batch(spark, export, paths, files.where(part == batch), batch)
        if batch in (0, 3):
            same(registry.current_state(spark, export, paths), upsert(export, files.where(part <= batch)))
    registry.process_batch(spark, export, paths, files.where(part == 1), 5)  # delivered twice
    same(registry.current_state(spark, export, paths), upsert(export, files))
    found = registry.quarantine(spark, paths).collect()
    assert len(found) == len(set(found)) and set(found) == set(bad_records(files).collect())


def same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
