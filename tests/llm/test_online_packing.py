"""Online packing keeps every token once and leaves no padding. All texts are made up."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

from regloom.llm import online_packing as O
from regloom.llm.bpe import WordEndEncoder


def test_encoder_agrees_with_the_vocabulary_library():
    rng, path = random.Random(3), O.default_tokenizer_path()
    letters = list("abcSTÉΣς 's\n\t.,12½é日🎉 _-lĺ\x85\x1c\x00\x01İ<|>")
    texts = ["".join(rng.choices(letters, k=rng.randint(1, 40))) for _ in range(3000)] + ["a <|endoftext|>b", None]
    expected = Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)
    got = WordEndEncoder(path).encode_bytes(texts)
    assert [list(memoryview(b).cast("I")) for b in got] == [e.ids for e in expected]


@pytest.mark.parametrize("windows", [1, 3])
def test_each_token_lies_in_one_piece(spark, windows):
    rng = random.Random(windows)
    texts = {i: " ".join(["tree"] * rng.choice([0, 3, 20, 63, 64, 200])) for i in range(300)} | {300: None, 301: ""}
    df = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, part int").repartition(5)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in O.pack_online(df, capacity=64, windows=windows).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    tree = Tokenizer.from_file(O.default_tokenizer_path()).encode("tree", add_special_tokens=False).ids
    for i, t in texts.items():
        found = sorted(pieces[i], key=lambda r: r.start)
        ids = [x for r in found for x in r.token_ids]
        assert ids == tree * len((t or "").split()) + [1]
        assert all(r.doc_tokens == len(ids) and ids[r.start:r.start + len(r.token_ids)] == r.token_ids for r in found)
    lengths = []
    for rows in sequences.values():
        end = 0
        for r in sorted(rows, key=lambda r: r.offset):
            assert r.offset == end
            end += len(r.token_ids)
        lengths.append(end)
    short = [n for n in lengths if n < 64]
    assert max(lengths) == 64 and sorted(short, reverse=True) == O.tail_lengths(sum(lengths), 64)


def test_documents_go_to_the_fullest_window_that_holds_them():
    windows = O.OpenWindows(10, 2)

    def place(size):
        return [[len(p[2]) // 4 for p in w] for w in windows.place(1, bytes(4 * size))]

    assert place(6) == [] and place(7) == [] and windows.used == [6, 7]
    assert place(3) == [[7, 3]] and windows.used == [6, 0]
    assert place(5) == [] and windows.used == [6, 5]
    # None holds six more tokens: the fullest is filled up and the rest placed anew.
    assert place(6) == [[6, 4]] and windows.used == [0, 7]
    assert place(23) == [[10], [10], [5, 2, 3]] and windows.used == [0, 0]


def test_no_documents(spark):
    assert O.pack_online(spark.createDataFrame([], "doc_id long, text string")).isEmpty()
