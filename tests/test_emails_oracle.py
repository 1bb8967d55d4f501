"""Every e-mail analysis with reference SQL against it, on two scales and the odd tables."""

from __future__ import annotations

import pytest

from recordlens.plans import emails as E
from recordlens.plans.emails_sql import ORACLE_SQL
from tests.compare import assert_same

JOBS = {name: getattr(E, f"{name}_job") for name in ORACLE_SQL}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_reference_sql(spark, data_dir, folder, name):
    root = str(data_dir / folder)
    assert_same(JOBS[name](spark, root), root, ORACLE_SQL[name])
