"""Texts that would exhaust a matcher's stack, or take it hours, are handled like any other.

All texts are made up for the test.
"""

from __future__ import annotations

import numpy as np
import pytest
from tokenizers import Tokenizer

from regloom.llm import (bpe_round_trip, licences, online_packing, packing, secret_scan, spelling_variants,
                         surrogates, toxicity)
from regloom.llm.bpe import default_tokenizer_path, rank_encoder, trie_encoder, word_end_encoder

MILLION = 1_000_000
RUNS = {1: " " * MILLION, 2: "x" + "\n" * MILLION + "y", 3: "0" * MILLION, 4: "!" * MILLION, 5: "a" * MILLION,
        6: "x " + "\t" * MILLION + "<|endoftext|>"}
ADDRESS = "x@" + ".".join(["ab"] * 100_000)


@pytest.fixture(scope="module")
def long_docs(spark):
    return spark.createDataFrame([*RUNS.items(), (7, ADDRESS)], "doc_id long, text string").repartition(4)


def test_encoders_give_the_library_ids():
    for path, encoders in ((default_tokenizer_path(), (rank_encoder, trie_encoder)),
                           (online_packing.default_tokenizer_path(), (word_end_encoder,))):
        library = Tokenizer.from_file(path)
        for text in RUNS.values():
            ids = np.array(library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
            for encoder in encoders:
                assert encoder(path).encode_bytes([text]) == [ids]


def test_tokenising_operators_keep_every_text(long_docs):
    decoded = {r.doc_id: r.decoded for r in bpe_round_trip.encode_and_decode(long_docs).collect()}
    assert decoded == {**RUNS, 7: ADDRESS}
    for pieces in (packing.pack_documents(long_docs), online_packing.pack_online(long_docs)):
        assert {r.doc_id for r in pieces.select("doc_id").collect()} == set(decoded)


def test_long_addresses_and_runs_get_surrogates(long_docs):
    got = {r.doc_id: r for r in surrogates.replace_personal_data(long_docs, "key").collect()}
    assert {i: got[i].text for i in RUNS} == RUNS
    assert got[7].n_entities == 1 and got[7].text.partition("@")[2].startswith("example.")


def test_scans_finish(spark, long_docs):
    model = toxicity.ToxicityModel({"grumbleface": 5.0}, [-3.0, 1.0, 1.0])
    assert all(r.predicted == 0 for r in toxicity.score_documents(long_docs, model).collect())
    assert licences.scan_licences(long_docs, licences.known_licences(spark)).isEmpty()
    hexes = {r.doc_id for r in secret_scan.find_secrets(long_docs).collect() if any(s.kind == "hex" for s in r.spans)}
    assert hexes == {3, 5}
    twice = long_docs.union(long_docs)
    assert {len(r.word) for r in spelling_variants.spelling_variants(twice).collect()} == {MILLION, len("endoftext")}
