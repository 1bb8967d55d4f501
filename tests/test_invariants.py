"""Invariants that hold for any input: fills, counts and repartitioning."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from recordlens.plans import emails as E
from recordlens.plans import registry as R
from recordlens.plans import trials as T
from recordlens.sources.registry_schema import TRIAL_COLUMNS

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_placeholders_after_fill_equal_nulls_before(spark, data_dir, folder):
    raw = T.load_registry(spark, str(data_dir / folder))
    nulls = T.registry_null_profile(raw).first().asDict()
    placeholders = T.registry_placeholder_profile(T.clean_trials(raw)).first().asDict()
    literal = raw.agg(*[F.count_if(F.col(c).cast("string") == "N/A").alias(c) for c in TRIAL_COLUMNS]).first()
    for c in TRIAL_COLUMNS:
        assert placeholders[c] == nulls[c] + literal[c]


@pytest.mark.parametrize("folder", FOLDERS)
def test_cleaning_keeps_every_row_and_leaves_no_null(spark, data_dir, folder):
    raw = T.load_registry(spark, str(data_dir / folder))
    clean = T.clean_trials(raw)
    assert clean.count() == raw.count()
    assert all(v == 0 for v in T.remaining_nulls(clean).first())


@pytest.mark.parametrize("folder", FOLDERS)
def test_sent_equals_received(spark, data_dir, folder):
    edges = E.load_edges(spark, str(data_dir / folder))
    totals = E.address_activity(edges).agg(F.sum("sent"), F.sum("received")).first()
    assert totals[0] == totals[1] == E.sent_edges(edges).count()


@pytest.mark.parametrize("folder", FOLDERS)
def test_unique_messages_account_for_every_row(spark, data_dir, folder):
    raw = E.load_raw(spark, str(data_dir / folder))
    unique = E.unique_messages(E.parse_messages(raw))
    assert unique.agg(F.sum("copies")).first()[0] == raw.count()


def test_results_survive_repartitioning(spark, data_dir):
    root = str(data_dir / "sf0.01")
    raw = R.load_registry(spark, root)
    files = R.load_files(spark, root)
    a = sorted(map(tuple, R.upsert(raw, files).collect()), key=repr)
    b = sorted(map(tuple, R.upsert(raw.repartition(5), files.repartition(3)).collect()), key=repr)
    assert a == b
    msgs = E.load_raw(spark, root)
    x = sorted(map(tuple, E.threads(E.unique_messages(E.parse_messages(msgs))).collect()), key=repr)
    y = sorted(map(tuple, E.threads(E.unique_messages(E.parse_messages(msgs.repartition(7)))).collect()), key=repr)
    assert x == y
