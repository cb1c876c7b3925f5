"""Tables made to be published: what they hide, and how exact their quantiles are. All figures are made up."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from regloom.operators import disclosure as D
from regloom.operators import statistics as ST


def fixed(hidden):
    """Which of the ``hidden`` cells have one possible value, given all totals: by linear algebra."""
    points = sorted({("r", r) for r, _ in hidden} | {("d", d) for _, d in hidden})
    totals = np.zeros((len(points), len(hidden)))
    for i, (r, d) in enumerate(hidden):
        totals[points.index(("r", r)), i] = -1 if d == "all" else 1
        totals[points.index(("d", d)), i] = -1 if r == "all" else 1
    rank = np.linalg.matrix_rank(totals)
    return {cell for cell, unit in zip(hidden, np.eye(len(hidden)))
            if np.linalg.matrix_rank(np.vstack([totals, unit])) == rank}


def test_no_sensitive_cell_follows_and_none_is_hidden_needlessly():
    rng = random.Random(7)
    for _ in range(40):
        size = {(r, d): rng.choice([1, 2, 4, 9, 50]) for r in "abcd" for d in "12345" if rng.random() < 0.6}
        for (r, d), n in list(size.items()):
            for total in ((r, "all"), ("all", d), ("all", "all")):
                size[total] = size.get(total, 0) + n
        sensitive = {c for c, n in size.items() if n < 3 and rng.random() < 0.7}
        cells = pd.DataFrame([(r, d, (r, d) in sensitive, n) for (r, d), n in size.items()],
                             columns=["region", "division", "sensitive", "enterprises"])
        got = D.hidden_cells(cells)
        hidden = {(r.region, r.division) for r in got.itertuples() if r.hidden}
        assert len(got) == len(size) and sensitive <= hidden
        assert not sensitive & fixed(sorted(hidden))
        for cell in hidden - sensitive:
            assert sensitive & fixed(sorted(hidden - {cell})), cell


@pytest.fixture(scope="module")
def enterprises(spark):
    rng = random.Random(2)
    rows = [(rng.choice(["a", "a", "a", "b", ""]), rng.choice(["47110", "47190", "1110", None]), f"{i}" if i % 9 else None,
             int(rng.paretovariate(1)), None if rng.random() < 0.3 else rng.randint(-5, 10**6)) for i in range(30_000)]
    rows += [("c", "47110", None, 900, 5), ("c", "47110", None, 1, 5), ("c", "47110", None, 1, 5),
             ("c", "99000", None, 4, None), ("c", "62010", None, 4, None), ("c", "62010", None, 4, None), ("c", "62010", None, 5, None)]
    return rows, spark.createDataFrame(
        rows, "region string, sic07 string, founder_ubrn string, employment long, ent_turnover long").repartition(6)


def test_shown_cells_equal_the_population_table(enterprises):
    table = {(r.region, r.division): r for r in D.safe_population_table(enterprises[1]).collect()}
    plain = {(r.region, r.division): r for r in ST.business_population(enterprises[1]).collect()}
    assert set(table) == set(plain)
    # One enterprise of three with nearly all employment; a single enterprise, in its region and its division.
    assert {c for c, r in table.items() if r.sensitive} == {("c", "47"), ("c", "99"), ("all", "99"), ("c", "all")}
    assert any(r.hidden and not r.sensitive for r in table.values()) or not fixed([c for c, r in table.items() if r.hidden])
    for cell, r in table.items():
        assert [r[f] for f in D.FIGURES] == [None if r.hidden else plain[cell][f] for f in D.FIGURES]


def test_quantiles_from_merged_summaries_are_within_one_percent(enterprises):
    rows, df = enterprises
    values = defaultdict(list)
    for region, sic, _, employment, turnover in rows:
        division = sic.rjust(5, "0")[:2] if sic else ""
        for measure, value in (("employment", employment), ("ent_turnover", turnover)):
            if value is not None:
                for r in (region, "all"):
                    for d in (division, "all"):
                        values[r, d, measure].append(value)
    got = defaultdict(list)
    for r in ST.measure_distributions(ST.distribution_summaries(df)).collect():
        group = np.array(values[r.region, r.division, r.measure])
        assert r["values"] == len(group) and r.quantile in group
        assert (group < r.quantile).mean() <= r.p + 0.01 and (group <= r.quantile).mean() >= r.p - 0.01
        got[r.region, r.division, r.measure].append((r.p, r.quantile))
    assert set(got) == set(values)
    for rises in got.values():
        assert len(rises) == 6 and [q for _, q in sorted(rises)] == sorted(q for _, q in rises)
