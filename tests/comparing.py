"""Rows of Spark results and of DuckDB statements, in a form that compares."""

from __future__ import annotations

import datetime as _dt
import os
from collections import Counter

import duckdb
from pyspark.sql import Row

from regloom.config import INPUT_TABLES


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sample_dir(scale: str = "sf0.01") -> str:
    return os.path.join(data_root(), scale)


def odd_dir() -> str:
    """The small copy of the tables with nulls, repeated rows and repeated keys."""
    return os.path.join(data_root(), "odd")


def _norm(v):
    if isinstance(v, _dt.datetime) and v.tzinfo is not None:
        return v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, Row):
        v = v.asDict()
    if isinstance(v, dict):
        return tuple(sorted((_norm(k), _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df, columns=None) -> list[tuple]:
    cols = columns or df.columns
    return sorted((_norm(tuple(r)) for r in df.select(*cols).collect()), key=repr)


def duck_rows(sql: str, data_dir: str, columns=None) -> list[tuple]:
    con = duckdb.connect()
    for t in INPUT_TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    rows = rel.fetchall()
    if columns:
        idx = [names.index(c) for c in columns]
        rows = [tuple(r[i] for i in idx) for r in rows]
    return sorted((_norm(tuple(r)) for r in rows), key=repr)


def assert_same(actual: list, expected: list) -> None:
    """Equal as multisets of rows."""
    got, want = Counter(actual), Counter(expected)
    extra = list((got - want).elements())
    missing = list((want - got).elements())
    assert not extra and not missing, {"extra": extra[:5], "missing": missing[:5],
                                       "sizes": (len(actual), len(expected))}
