"""Record linkage on planted pairs. All names and addresses are made up."""

from __future__ import annotations

import random

import pytest

from regloom.operators import linkage as LK
from regloom.sources.tables import written_step

FIELDS = "unit_id string, name string, address string, postcode string"


@pytest.fixture(scope="module")
def records(spark):
    """Stored units, a third at one address, and new records of most of them with one fault each."""
    rng = random.Random(2)

    def word(n):
        return "".join(rng.choice("abcdefghijklmnoprstuvw") for _ in range(n))

    stored = []
    for i in range(1500):
        place = ("1 Agents House", "AA1 1AA") if i % 3 == 0 else (f"{i} {word(6)} Street", f"B{i % 400} {i % 9}CD")
        stored.append((f"s{i}", f"{word(7)} {rng.choice(['Trading', 'Services', 'Foods'])} Ltd", *place))
    new = []
    for i, (_, name, address, postcode) in enumerate(stored[:1200]):
        at = rng.randrange(len(name))
        faulty = name[:at] + rng.choice(["", "x"]) + name[at + 1:]
        new.append((f"n{i}", f" {faulty.upper()}  ", None if i % 5 == 1 else address, None if i % 5 == 2 else postcode.lower()))
    new += [(f"n{i}", f"{word(9)} Holdings", f"{i} {word(5)} Road", "AA1 1AA") for i in range(1500, 1800)]
    new += [("n9000", None, None, None), ("n9001", "", "1 Agents House", "AA1 1AA")]

    def frame(rows):
        return LK.comparable(spark.createDataFrame(rows, FIELDS), "unit_id", "name", "address", "postcode")
    return frame(new), frame(stored), len(new)


def test_planted_pairs_are_found_once(records):
    new, stored, n = records
    got = {r.unit_id: r for r in LK.link_units(new, stored).collect()}
    assert len(got) == n
    matches = {u: r.match_id for u, r in got.items() if r.match_id}
    right = sum(u[1:] == m[1:] for u, m in matches.items())
    assert len(set(matches.values())) == len(matches)
    assert right >= 0.95 * len(matches) and right >= 0.95 * 1200
    assert all((r.match_id is None) == (r.score is None) and (r.score is None or 0.5 <= r.score <= 1) for r in got.values())


def test_candidates_grow_with_the_records(records):
    """A third of the stored units share an address, yet few pairs are compared."""
    new, stored, n = records
    assert LK.candidate_pairs(new, stored).count() < 2 * n


def test_name_keys_are_never_broadcast(spark, records, capsys):
    """A record has dozens of keys, which the size of its file doesn't show."""
    new, stored, _ = records
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1g")
    try:
        LK.candidate_pairs(written_step(new, "test-new"), written_step(stored, "test-stored")).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin [key#" in capsys.readouterr().out
