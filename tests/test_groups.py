"""Enterprise groups against a plain union of sets."""

from __future__ import annotations

import random

import pytest

from regloom import jobs
from regloom.operators import groups as G

from comparing import odd_dir, sample_dir


def plain_labels(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for group, founder in pairs:
        a, b = find(("group", group)), find(founder)
        if a != b:
            parent[a] = b
    lowest = {}
    for _, founder in pairs:
        root = find(founder)
        lowest[root] = min(lowest.get(root, founder), founder)
    return {founder: lowest[find(founder)] for _, founder in pairs}


def test_chains_and_large_groups_are_joined_whole(spark):
    rng = random.Random(1)
    chain = list(range(1000, 1300))
    rng.shuffle(chain)
    pairs = [(f"c{i}", x) for i, two in enumerate(zip(chain, chain[1:])) for x in two]
    pairs += [("hot", x) for x in range(5000, 9000)] + [("bridge", 8999), ("bridge", 20)]
    pairs += [(f"r{rng.randint(0, 300)}", rng.randint(10_000, 10_400)) for _ in range(350)]
    pairs = sorted(set(pairs))
    df = spark.createDataFrame(pairs, "vat_group string, founder long").repartition(4)
    assert {r.founder: r.label for r in G.shared_group_labels(df).collect()} == plain_labels(pairs)


@pytest.mark.parametrize("where", ["sample", "odd"])
def test_groups_count_each_vat_group_once(spark, where):
    data_dir = sample_dir() if where == "sample" else odd_dir()
    got = {r.founder_ubrn: r for r in jobs.enterprise_groups(spark, data_dir).collect()}
    measures = {r.founder_ubrn: r for r in jobs.admin_measures(spark, data_dir).collect()}
    assert set(got) == set(measures)
    plan = jobs._plan(spark, data_dir)
    founder = {r.ern: int(r.founder_ubrn) for r in measures.values()}
    refs = {(r.vat_group, founder[r.ern]) for r in plan.vat_refs.collect()}
    reps = {r.vat_group: r.rep_turnover for r in plan.vat_group_classes().collect()}
    labels = {int(f): int(f) for f in measures} | plain_labels(sorted(refs))
    parts = {}
    for f, r in measures.items():
        parts.setdefault(labels[int(f)], []).append(r.std_turnover)
    sizes = {label: len(std) for label, std in parts.items()}
    for group, label in {(g, labels[f]) for g, f in refs}:
        parts[label].append(reps[group])
    for f, r in got.items():
        label = labels[int(f)]
        known = [x for x in parts[label] if x is not None]
        assert (r.group_id, r.group_enterprises, r.group_turnover) == (
            str(label), sizes[label], sum(known) if known else None)
    assert max(sizes.values()) > 1
