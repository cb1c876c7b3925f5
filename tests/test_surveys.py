"""Survey sizes and weights against plain versions of the same rules. All units are made up."""

from __future__ import annotations

import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from regloom.operators import surveys as SV

SCHEMA = "row_key string, rurn string, ern string, prn string, sic07 string, region string, employment string"


def units(spark, rows):
    """Reporting units from (division, region, employment)."""
    rng = random.Random(8)
    return spark.createDataFrame(
        [(f"k{i}", f"{i}", "1", f"0.{rng.randrange(10**9):09}", d and f"{d}110", r, e) for i, (d, r, e) in enumerate(rows)],
        SCHEMA).repartition(3)


def test_sizes_are_the_smallest_that_reach_the_precision():
    rng = random.Random(3)
    for _ in range(60):
        n = np.array([rng.randint(1, 7) for _ in range(4)])
        variance = np.array([0.0 if k == 1 else rng.choice([0.0, 1.0, 4.0, 4.0, rng.random() * 90]) for k in n])
        allowed = rng.choice([0.0, 5.0, 40.0, 300.0])

        def error(sizes):
            return (n**2 * variance * (1 / np.array(sizes) - 1 / n)).sum()

        best = min(sum(s) for s in itertools.product(*[range(min(2, k), k + 1) for k in n]) if error(s) <= allowed)
        got = SV.smallest_sizes(n, variance, allowed)
        assert error(got) <= allowed and got.sum() == best
        assert (got <= n).all() and (got >= np.minimum(n, 2)).all()


def test_allocation_reads_odd_employment_as_zero(spark):
    rows = [("10", "a", str(x)) for x in (0, 5, 900, 40, 7, 7, 300)] + [("20", "a", x) for x in (None, "-4", "x", " 6 ")]
    got = {r.division: r for r in SV.sample_allocation(units(spark, [*rows, (None, None, "3")])).collect()}
    assert {d: (r.units, r.employment) for d, r in got.items()} == {"10": (7, 1259), "20": (4, 6), "": (1, 3)}
    assert got["20"].variance == pytest.approx(np.var([0, 0, 0, 6], ddof=1))
    assert got[""].variance == 0 and got[""].sample_size == 1
    assert {r.total_size for r in got.values()} == {sum(r.sample_size for r in got.values())}
    assert SV.sample_allocation(units(spark, rows).where("false")).count() == 0


def test_amounts_can_be_shared_out_exactly_if_no_columns_ask_for_too_much():
    rng = random.Random(5)
    seen = Counter()
    for _ in range(400):
        cells = [c for c in itertools.product(range(4), range(3)) if rng.random() < 0.5]
        supply = [rng.randint(0, 6) for _ in range(4)]
        demand = [rng.randint(0, 8), rng.randint(0, 8)]
        demand.append(sum(supply) - sum(demand))
        possible = min(demand) >= 0 and all(
            sum(demand[j] for j in some) <= sum(supply[i] for i in {i for i, j in cells if j in some})
            for k in range(1, 4) for some in itertools.combinations(range(3), k))
        seen[possible] += 1
        assert SV.can_share_out(supply, demand, cells) == possible
    assert min(seen.values()) > 20


def test_weights_meet_the_totals_of_divisions_and_regions(spark):
    rng = random.Random(1)
    rows = [(rng.choice(["10", "10", "20", "30", None]), rng.choice(["a", "a", "a", "b", "c", None]), "1") for _ in range(900)]
    df = units(spark, rows)
    weights, undrawn = SV.calibrated_weights(df, size=40)
    got = weights.collect()
    assert len(got) == len({r.row_key for r in got}) == 160 and undrawn.count() == 0
    sums, factors = defaultdict(float), defaultdict(dict)
    for r in got:
        sums["division", r.division] += r.weight
        sums["region", r.region] += r.weight
        factors[r.division][r.region] = r.weight / r.start_weight
    for place, column in enumerate(["division", "region"]):
        for value, n in Counter(row[place] or "" for row in rows).items():
            assert sums[column, value] == pytest.approx(n, rel=1e-6)
    # One factor per division and one per region: ratios between regions agree.
    for region in "bc":
        ratios = [f[region] / f["a"] for f in factors.values() if region in f and "a" in f]
        assert ratios == pytest.approx([ratios[0]] * len(ratios), rel=1e-6)
    whole, _ = SV.calibrated_weights(df, size=1000)
    assert [r.weight for r in whole.collect()] == pytest.approx([1] * 900)


def test_regions_without_a_drawn_unit_are_reported(spark):
    df = spark.createDataFrame(
        [(f"k{i}", f"{i}", "1", f"0.{500 + i}", "10110", "ab"[i % 2] if i < 20 else "far", "1") for i in range(24)], SCHEMA)
    weights, undrawn = SV.calibrated_weights(df, size=10)
    assert [tuple(r) for r in undrawn.collect()] == [("far", 4)]
    assert [r.weight for r in weights.collect()] == pytest.approx([2.4] * 10)


def test_weights_are_null_if_none_meet_all_totals(spark):
    """Division 20 has a drawn unit in region b alone, but more units than that region."""
    rows = [("k0", "0", "1", "0.5", "10110", "a", "1"), ("k1", "1", "1", "0.5", "20110", "b", "1"),
            *[(f"m{i}", f"m{i}", "1", "0.7", "20110", "a", "1") for i in range(5)]]
    weights, _ = SV.calibrated_weights(spark.createDataFrame(rows, SCHEMA), size=1)
    assert [(r.row_key, r.weight) for r in weights.orderBy("row_key").collect()] == [("k0", None), ("k1", None)]
