"""Spelling variants against a comparison of all pairs of words. All words are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from regloom.llm import spelling_variants as S


def is_near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_variants(counts: dict[str, int]) -> set[tuple]:
    near = {w: [v for v in counts if is_near(w, v)] for w in counts}
    form = {w: best for w, vs in near.items()
            if vs and counts[best := min(vs, key=lambda v: (-counts[v], v))] >= 10 * counts[w]}
    out = set()
    for w, n in counts.items():
        root = w
        while root in form:
            root = form[root]
        out.add((w, n, len(near[w]), form.get(w), counts.get(form.get(w)), root))
    return out


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    words = ["".join(rng.choice("abé") for _ in range(rng.randint(7, 9))) for _ in range(120)]
    # A chain of forms, each ten times as common as the one before.
    chain = [w for n, w in ((2, "sparrow"), (20, "sparrows"), (200, "sparrowss")) for _ in range(n)]
    return [None, "", "short ones", " ".join(chain), *(" ".join(rng.choices(words, range(120), k=40)) for _ in range(60)),
            "Ünlänge ÜNLÄNGE Ünlänge", "Sparrow, SPARROW!"]


@pytest.mark.parametrize("pass_words", [S.PASS_WORDS, 40])
def test_variants_match_all_pairs(spark, texts, monkeypatch, pass_words):
    monkeypatch.setattr(S, "PASS_WORDS", pass_words)
    small = str.maketrans(S.CAPITALS, S.SMALL)
    counts = Counter(w.translate(small) for t in texts for w in re.findall(S.WORD + "{7,}", t or ""))
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, near string")
    got = S.spelling_variants(df).select("word", "n", "n_near", "form", "form_n", "root").collect()
    assert len(got) == len({r.word for r in got})
    assert {tuple(r) for r in got} == plain_variants({w: n for w, n in counts.items() if n >= 2})


def test_no_words_give_no_rows(spark):
    assert S.spelling_variants(spark.createDataFrame([(1, None)], "doc_id long, text string")).isEmpty()
