"""Session helpers: scans are spread on request only, and
lineage cuts keep the data."""

from __future__ import annotations

from recordlens.session import checkpoint_dir, materialize, spread


def test_spread_only_on_request(spark):
    narrow = spark.range(100).coalesce(1)
    assert spread(narrow) is narrow
    assert spread(narrow, 6).rdd.getNumPartitions() == 6


def test_materialize_keeps_rows_and_cuts_lineage(spark):
    df = spark.range(50).selectExpr("id", "id * 2 AS twice")
    cut = materialize(df)
    assert sorted(map(tuple, cut.collect())) == sorted(map(tuple, df.collect()))
    assert "Range" not in cut._jdf.queryExecution().optimizedPlan().toString()


def test_checkpoint_folder_comes_from_the_session(spark):
    assert checkpoint_dir(spark)
