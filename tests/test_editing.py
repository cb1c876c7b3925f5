"""Turnover editing against plain versions of the same rules. All figures are made up or sampled."""

from __future__ import annotations

import random

import numpy as np
import pytest

from regloom.operators import editing as ED


@pytest.fixture(scope="module")
def enterprises(spark):
    """A division that holds most rows, one without any turnover, and many ties."""
    rng = random.Random(4)
    rows = []
    for i in range(900):
        sic = rng.choice(["47110", "47190", "47730", "1110", "62010", None, "99000"])
        turnover = None if sic == "99000" or rng.random() < 0.3 else rng.choice([0, 5, 10, rng.randint(1, 10**6)])
        rows.append((f"e{i:04}", f"{i}" if i % 3 else None, sic, rng.choice([0, 1, 2, 2, 3, 9, 40, rng.randint(0, 500)]), turnover))
    return rows, spark.createDataFrame(
        rows, "ern string, founder_ubrn string, sic07 string, employment long, ent_turnover long").repartition(5)


def division(sic):
    return sic.rjust(5, "0")[:2] if sic else ""


def test_missing_turnover_comes_from_the_nearest_donors(enterprises):
    rows, df = enterprises
    got = {r.ern: tuple(r)[2:] for r in ED.impute_turnover(df).collect()}
    assert len(got) == len(rows)
    for ern, _, sic, employment, turnover in rows:
        expected = (turnover, "own", None)
        if turnover is None:
            donors = [(abs(e - employment), t) for _, _, s, e, t in rows if t is not None and division(s) == division(sic)]
            near = min((d for d, _ in donors), default=None)
            values = sorted(t for d, t in donors if d == near)
            expected = (values[(len(values) - 1) // 2], "donor", near) if values else (None, "none", None)
        assert got[ern] == (division(sic), employment, *expected), ern


def test_outliers_follow_the_quartiles_of_their_division(spark, enterprises):
    rows, df = enterprises
    rng = random.Random(6)
    old = {r[0]: str(max(1, int((r[4] or 7) * rng.choice([0.9, 1, 1, 1.1, 1.2, 30])))) for r in rows if rng.random() < 0.9}
    register = spark.createDataFrame([*old.items(), (None, "5"), ("gone", "5")], "ern string, ent_turnover string")
    got = {r.ern: r for r in ED.turnover_outliers(register, df).collect()}
    parts = {}
    for ern, _, sic, _, new in rows:
        if ern in old and new:
            parts.setdefault(division(sic), []).append((ern, int(old[ern]), new))
    assert set(got) == {ern for part in parts.values() for ern, _, _ in part}
    outliers = 0
    for name, part in parts.items():
        before, after = (np.array([p[i] for p in part], float) for i in (1, 2))
        ratio = after / before
        m = np.quantile(ratio, 0.5)
        effect = np.where(ratio < m, 1 - m / ratio, ratio / m - 1) * np.sqrt(np.maximum(before, after))
        q1, q2, q3 = np.quantile(effect, [0.25, 0.5, 0.75])
        out = (effect < q2 - 4 * max(q2 - q1, abs(0.05 * q2))) | (effect > q2 + 4 * max(q3 - q2, abs(0.05 * q2)))
        outliers += out.sum()
        for (ern, *_), r, e, o in zip(part, ratio, effect, out):
            row = got[ern]
            assert (row.division, row.outlier) == (name, bool(o))
            assert row.ratio == pytest.approx(r) and row.effect == pytest.approx(e, abs=1e-9)
    assert outliers
