"""Every report that has a SQL restatement must return the same multiset of
rows as DuckDB running that SQL over the same Parquet files, both on the
regular sample and on the copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from marketlens import jobs
from marketlens.plans.oracles import ORACLES
from tests.conftest import assert_same_rows, data_root, duck_for

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_sql(spark, name, folder):
    path = f"{data_root()}/{folder}"
    result = getattr(jobs, name)(spark, path)
    duck = duck_for(path).execute(ORACLES[name])
    duck_cols = [d[0] for d in duck.description]
    assert result.columns == duck_cols
    assert_same_rows(result.collect(), duck.fetchall(), result.columns)
