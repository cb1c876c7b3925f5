"""Each job with a SQL oracle gives exactly the oracle's rows."""

from __future__ import annotations

import pytest

from regloom import jobs
from regloom.oracles import ORACLE_SQL

from comparing import assert_same, duck_rows, odd_dir, rows_of, sample_dir


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
@pytest.mark.parametrize("where", ["sample", "odd"])
def test_job_matches_oracle(spark, name, where):
    data_dir = sample_dir() if where == "sample" else odd_dir()
    df = getattr(jobs, name)(spark, data_dir)
    assert_same(rows_of(df), duck_rows(ORACLE_SQL[name], data_dir, df.columns))
