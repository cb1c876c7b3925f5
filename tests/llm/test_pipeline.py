"""The corpus pipeline on planted documents, and operators on repeated rows. All texts and keys are made up."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from regloom.llm import bpe_round_trip, licences, near_duplicates, packing, secret_scan, surrogates, token_files
from regloom.llm.bpe import default_tokenizer_path, rank_encoder
from regloom.session import run_dir

KEY = "token = 'q8Zt4Lw1Xv7Rb2Nd'"


def story(rng: random.Random, n: int = 80) -> list[str]:
    return ["".join(rng.choices("abcdefghij", k=5)) for _ in range(n)]


def test_pipeline_keeps_clean_documents_and_their_ids(spark):
    rng = random.Random(12)
    texts = {i: " ".join(story(rng)) for i in range(200)}
    for i in range(40, 80):
        texts[i] += " you vile rotten scumbag go away"
    texts[100] = texts[90]
    near = texts[91].split()
    near[40] = "other"
    texts[101] = " ".join(near)
    texts[102] += " " + KEY
    texts[103], texts[104] = None, " ".join(story(rng, 3000))
    folder = run_dir(spark, "test-pipeline")
    spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in texts.items()],
                          "doc_id long, text string, lang string, source string, n_chars long"
                          ).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, int(40 <= i < 80)) for i in range(90)],
                          "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    rows = corpus_pipeline.run(spark, folder).collect()
    coder = Tokenizer.from_file(default_tokenizer_path())
    kept, places = defaultdict(dict), defaultdict(list)
    for r in rows:
        assert len(r.token_ids) == r.length and zlib.crc32(np.array(r.token_ids, "<u4").tobytes()) == r.ids_crc32
        kept[r.doc_id][r.start] = r.token_ids
        places[r.sequence_id].append((r.offset, r.length))
    assert set(texts) - set(kept) == {*range(40, 80), 100, 101}
    for i, pieces in kept.items():
        ids = [x for _, piece in sorted(pieces.items()) for x in piece]
        assert ids[-1] == 2
        if i == 102:
            assert "q8Zt4Lw1" not in coder.decode(ids[:-1], skip_special_tokens=False)
        else:
            assert ids[:-1] == coder.encode(texts[i] or "", add_special_tokens=False).ids
    for pieces in places.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 1024


def test_repeated_rows_are_documents_of_their_own(spark):
    texts = ["One two three.", "One two three.", " ".join(f"w{i}" for i in range(900)), None]
    docs = spark.createDataFrame([(7, t) for t in texts] + [(8, texts[2])] * 2, "doc_id long, text string")
    pieces = packing.pack_documents(docs, with_ids=True).collect()
    coder = Tokenizer.from_file(default_tokenizer_path())
    tokens = sum(len(coder.encode(t or "", add_special_tokens=False).ids) + 1 for t in [*texts, texts[2], texts[2]])
    assert sum(r.length for r in pieces) == tokens == sum(len(r.token_ids) for r in pieces)
    assert len({(r.sequence_id, r.offset) for r in pieces}) == len(pieces)
    path = f"{run_dir(spark, 'test-repeats')}/files"
    token_files.write_token_files(docs, path)
    for df in (token_files.read_token_files(spark, path), bpe_round_trip.encode_and_decode(docs),
               secret_scan.find_secrets(docs), surrogates.replace_personal_data(docs, "key")):
        assert Counter(r.doc_id for r in df.select("doc_id").collect()) == {7: 4, 8: 2}
    assert licences.scan_licences(docs, licences.known_licences(spark)).count() == 0


def test_near_duplicates_match_all_pairs(spark):
    """Groups of edited copies; classes are the components of all pairs at 0.8 or more."""
    rng = random.Random(21)
    texts = []
    for _ in range(60):
        base = story(rng, 150)
        for _ in range(rng.randint(1, 6)):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 1, 2, 12])):
                copy[rng.randrange(len(copy))] = "edited"
            texts.append(copy)
    sets = [{tuple(t[i:i + 5]) for i in range(len(t) - 4)} for t in texts]
    label = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]) and label[i] != label[j]:
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    df = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = near_duplicates.near_duplicate_classes(df).collect()
    classes = defaultdict(set)
    for r in got:
        classes[r.class_id].add(r.doc_id)
    expected = defaultdict(set)
    for i, x in enumerate(label):
        expected[x].add(i)
    assert sorted(map(sorted, classes.values())) == sorted(map(sorted, expected.values()))
    assert sum(r.kept for r in got) == len(expected)


@pytest.mark.parametrize("seed", range(5))
def test_known_shapes_of_secrets_match_a_scan_by_character(seed):
    """Hex and access keys found by walking over the text one character at a time."""
    rng = random.Random(seed)
    text = "".join(rng.choice(["AKIA", "AKIA" + "Q7" * 8, "0a" * rng.randint(10, 20), " ", "-", "Z9", "é", "token=", "f" * 31])
                   for _ in range(300))
    expected = []
    for kind, first, allowed, least in (("access", "AKIA", "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", 16),
                                        ("hex", "", "0123456789abcdef", 32)):
        at = 0
        while at < len(text):
            end = at + len(first)
            if text.startswith(first, at):
                while end < len(text) and text[end] in allowed:
                    end += 1
                if end - at >= least:
                    expected.append((kind, at, end))
            at = end if text.startswith(first, at) and end > at else at + 1
    found = secret_scan.secret_spans(text, rank_encoder(default_tokenizer_path()))
    assert sorted(s for s in found if s[0] in ("access", "hex")) == sorted(expected)
    assert all(re.match("(?i)token", text[a:]) for kind, a, _ in found if kind == "assign")
