"""Each corpus operator against a plain version of itself, on odd rows.

All texts are made up for the tests, addresses, numbers and keys included.
"""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from regloom.llm import (ann_forest, bpe_round_trip, licences, near_duplicates, packing, secret_scan,
                         snapshot_dedup, surrogates, token_files, toxicity)
from regloom.llm.bpe import RankEncoder, TrieEncoder, default_tokenizer_path
from regloom.session import run_dir

STORY = " ".join(f"word{i} went home{i % 7}" for i in range(60))
TEXTS = {
    1: None, 2: "", 3: "   ", 4: "One two  three\nfour.", 5: "One two three four.",
    6: STORY, 7: STORY.replace("word30", "changed"), 8: STORY.upper(), 9: "a" * 5000,
    10: "<|endoftext|> café 日本 🎉\t\n x", 11: " ".join(str(i) for i in range(4000)), 12: "",
    13: "Mail anna.b@shop.test or +1 (555) 010-2030.", 14: "It was anna.b@shop.test again, 10.20.30.40.",
}
# Names that the operators use themselves.
CLASHING = ["digest", "bag", "found", "names", "part", "length", "score", "token_ids", "old", "hub"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, *["x"] * len(CLASHING)) for i, t in TEXTS.items()]
    schema = ", ".join(["doc_id long", "text string", *(f"{c} string" for c in CLASHING)])
    return spark.createDataFrame(rows, schema).repartition(3)


@pytest.fixture(scope="module")
def ids():
    coder = Tokenizer.from_file(default_tokenizer_path())
    return {i: coder.encode(t or "", add_special_tokens=False).ids for i, t in TEXTS.items()}


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_encoders_agree_with_the_vocabulary_library():
    rng = np.random.default_rng(3)
    alphabet = list("ab 's\n\t.,12½é日🎉 _-lĺ\x85")
    texts = ["".join(rng.choice(alphabet, n)) for n in rng.integers(1, 40, 3000)] + ["x " * 9, "\r\n \n y"]
    expected = [e.ids for e in Tokenizer.from_file(default_tokenizer_path()).encode_batch(
        texts, add_special_tokens=False)]
    for kind in (RankEncoder, TrieEncoder):
        assert [x.tolist() for x in kind(default_tokenizer_path()).encode_batch(texts)] == expected


def test_round_trip(docs, ids):
    got = {r.doc_id: r for r in bpe_round_trip.encode_and_decode(docs).collect()}
    assert {i: r.token_ids for i, r in got.items()} == ids
    assert {i: r.decoded for i, r in got.items()} == {i: t or "" for i, t in TEXTS.items()}


def test_token_files_keep_order_and_place(spark, docs, ids):
    path = run_dir(spark, "test-token-files")
    token_files.write_token_files(docs, path)
    rows = token_files.token_checksums(token_files.read_token_files(spark, path)).orderBy("doc_id").collect()
    start = 0
    for r, i in zip(rows, sorted(TEXTS), strict=True):
        own = ids[i] + [0]
        assert tuple(r) == (i, start, len(own), crc(own))
        start += len(own)


def test_packing_fills_sequences_without_gaps(docs, ids):
    rows, places = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(docs, capacity=1024).orderBy("doc_id", "piece").collect():
        rows[r.doc_id].append(r)
        places[r.sequence_id].append((r.offset, r.length))
    for i in TEXTS:
        own, at = ids[i] + [2], 0
        for n, r in enumerate(rows[i]):
            assert (r.piece, r.start, r.ids_crc32) == (n, at, crc(own[at:at + r.length]))
            at += r.length
        assert at == len(own)
    for place in places.values():
        end = 0
        for offset, length in sorted(place):
            assert offset == end
            end += length
        assert end <= 1024
    assert len(places) == -(-sum(len(i) + 1 for i in ids.values()) // 1024)


def test_matching_is_best_fit_decreasing():
    rng = np.random.default_rng(5)
    for _ in range(30):
        lengths = rng.integers(1, 33, rng.integers(1, 200))
        gaps = []
        for n in sorted(lengths.tolist(), reverse=True):
            fit = min((g for g in gaps if g >= n), default=None)
            gaps.remove(fit) if fit else None
            gaps.append((fit or 32) - n)
        counts = dict(zip(*np.unique(lengths, return_counts=True)))
        found = packing.match_gaps({int(k): int(v) for k, v in counts.items()}, 32)
        last = found.assign(n=found.groupby("length")["rank"].shift(-1)).fillna(
            {"n": found["length"].map(counts)})
        used = max(r.sequence + -(-int(r.n - r.rank) // r.per) for r in last.itertuples())
        assert used == len(gaps)


def test_exact_dedup_groups_equal_texts(docs):
    groups = defaultdict(list)
    plain = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t in TEXTS.items()}
    for i, t in plain.items():
        groups[t].append(i)
    for r in snapshot_dedup.dedup_halves(docs).collect():
        own = groups[plain[r.doc_id]]
        assert (r.keep_id, r.group_size, r.kept) == (min(own), len(own), r.doc_id == min(own))
        assert r.digest == hashlib.sha256(plain[r.doc_id].encode()).digest()


@pytest.mark.parametrize("n", [1, 2, 5, 1000, 60_000])
def test_fuse_filter_misses_no_key(n):
    keys = np.random.default_rng(n).integers(0, 2**63, 2 * n).astype(np.uint64)
    f = snapshot_dedup.FuseFilter.build(keys[:n])
    assert f.may_hold(keys[:n]).all()
    assert f.may_hold(keys[n:]).sum() <= 5 + 0.01 * n


def test_near_duplicates_share_a_class(docs):
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    same = {5: 4, 7: 6, 8: 6}
    assert got == {i: same.get(i, i) for i in TEXTS}


def test_near_copies_meet_among_many_alike(spark):
    """Pairs at 0.82 in a crowd that shares a template and is alike by 0.74."""
    def words(name, n):
        return [f"{name}x{i}" for i in range(n)]
    texts = [(i, " ".join(words("all", 172) + words(f"pair{i // 2}", 10) + words(f"own{i}", 20)))
             for i in range(1200)]
    df = spark.createDataFrame(texts, "doc_id long, text string").repartition(4)
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(df).collect()}
    assert got == {i: i - i % 2 for i, _ in texts}


def test_signatures_estimate_weighted_similarity():
    """Registers agree as often as the probability Jaccard similarity says."""
    a, b = {k: 1.0 + k % 3 for k in range(300)}, {k: 1.0 + k % 2 for k in range(60, 360)}
    exact = sum(1 / sum(max(a.get(j, 0) / a[k], b.get(j, 0) / b[k]) for j in {*a, *b}) for k in {*a} & {*b})
    agree = []
    for seed in range(40):
        keys = [np.array([(k + 1) * 7919 + seed * 10**9 for k in x], np.uint64) for x in (a, b)]
        one, two = near_duplicates.signatures(
            np.repeat([0, 1], [len(a), len(b)]), near_duplicates._mix(np.concatenate(keys)),
            np.array([*a.values(), *b.values()]), 2)
        agree.append((one == two).mean())
    assert abs(np.mean(agree) - exact) < 0.03


def test_secrets_by_shape_and_by_token_cost(spark):
    digest, random = "0123456789abcdef" * 2, "q7Zx9KpL2vWm4TnR8sYb3HcJ"
    rows = {1: f'API_KEY: "{random}" and {digest}', 2: f"see {random} there", 3: "password = short",
            4: "a_long_identifier_made_of_words and 2024-01-01-final-version", 5: None, 6: "",
            7: "internationalisation" * 9 + "9b"}
    df = spark.createDataFrame(list(rows.items()), "doc_id long, text string")
    got = {r.doc_id: [(s.kind, rows[r.doc_id][s.start:s.end]) for s in r.spans]
           for r in secret_scan.find_secrets(df).collect()}
    assert got == {1: [("assign", f'API_KEY: "{random}'), ("hex", digest)], 2: [("random", random)],
                   3: [], 4: [], 5: [], 6: [], 7: []}
    clean = {r.doc_id: r.t for r in df.select("doc_id", secret_scan.redact(F.col("text")).alias("t")).collect()}
    assert clean == {**rows, 1: '[secret]" and [secret]', 2: "see [secret] there"}


def test_random_keys_are_found_beside_words_and_other_secrets():
    """All keys are drawn at random for the test."""
    rng, coder = np.random.default_rng(4), secret_scan.rank_encoder(default_tokenizer_path())
    letters = list("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789")
    for _ in range(500):
        key = "".join(rng.choice(letters, 32))
        text = f"/documents/information/international/{key}/readme"
        assert any(a <= text.index(key) and b >= text.index(key) + 32
                   for _, a, b in secret_scan.secret_spans(text, coder)), text
    access = "AKIA" + "Q7" * 8
    assert secret_scan.secret_spans(f"{access}/{key}", coder) == [("access", 0, 20), ("random", 20, 53)]
    assert secret_scan.secret_spans("/usr/share/information/v2/international-files/part-00017", coder) == []


def test_toxicity_learns_a_folded_lexicon(spark):
    filler = "the garden was quiet and green that day".split()
    texts = [" ".join([*filler[i % 5:], *(["you", "grumbleface"] if i % 2 else [])]) for i in range(80)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = df.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic"))
    model = toxicity.learn(df, labels)
    new = spark.createDataFrame([(1, "What a GRUMBL3FаCE!"), (2, "A quiet garden."), (3, None), (4, "")],
                                "doc_id long, text string")
    assert {r.doc_id: r.predicted for r in toxicity.score_documents(new, model).collect()} == {
        1: 1, 2: 0, 3: 0, 4: 0}
    assert [r.doc_id for r in toxicity.drop_toxic(new, model).orderBy("doc_id").collect()] == [2, 3, 4]
    assert toxicity.learn(df, labels.limit(0)).score(["grumbleface"])[0] < 0.5


def test_exceptions_hide_whole_words_only(spark):
    """Harmless pairs are learned; a pair that only starts like one hides nothing."""
    filler = "the garden was quiet and green that day".split()
    texts = [" ".join([*filler[i % 5:], *("you grumbleface" if i % 2 else "now" if i % 30 else "a grumbleface fish").split()])
             for i in range(240)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = toxicity.learn(df, df.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic")))
    assert "grumbleface fish" in model.exceptions and "you grumbleface" not in model.exceptions
    fish, fishmonger = model.score(["a grumbleface fish", "you grumbleface fishmonger"])
    assert fishmonger > 0.5 > fish


def test_licences_by_canonical_form(spark):
    known = licences.known_licences(spark)
    mit = known.where("licence_id = 'MIT' and length(text) > 500").first().text
    df = spark.createDataFrame([
        (1, "Copyright (c) 1999 A. Person\n" + mit.upper().replace(",", " ,")), (2, mit[:-30]),
        (3, "Hello.\nReleased under the MIT Licence\nBye."), (4, None), (5, "")], "doc_id long, text string")
    assert {tuple(r) for r in licences.scan_licences(df, known).collect()} == {(1, 0, "MIT"), (3, 2, "MIT")}


def test_entire_licence_files_with_titles(spark):
    known = licences.known_licences(spark)
    text = {r.licence_id: r.text for r in known.where("length(text) > 500").orderBy(F.length("text")).collect()}
    own = "Copyright (c) 2001, A. Person\nAll rights reserved.\n\n"
    bsd = text["BSD-3-Clause"].replace("copyright holder nor", "Example Project nor")
    files = {"MIT": "The MIT License (MIT)\n\n" + own + text["MIT"], "ISC": "ISC License\n\n" + own + text["ISC"],
             "BSD-2-Clause": own + text["BSD-2-Clause"], "BSD-3-Clause": "BSD 3-Clause License\n\n" + own + bsd,
             "Zlib": "zlib License\n\n" + own + text["Zlib"],
             "GPL-2.0-only": text["GPL-2.0-only"].replace(
                 "51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA",
                 "59 Temple Place, Suite 330, Boston, MA  02111-1307  USA"),
             **{i: text[i] for i in ("Apache-2.0", "GPL-3.0-only", "LGPL-3.0-only", "MPL-2.0", "CC-BY-SA-4.0")}}
    df = spark.createDataFrame(list(enumerate(files.values())), "doc_id long, text string")
    found = licences.scan_licences(df, known).where("line = 0").collect()
    assert {(r.doc_id, r.licence_id) for r in found} == set(enumerate(files))


def test_surrogates_are_consistent_and_distinct(docs):
    got = {r.doc_id: r for r in surrogates.replace_personal_data(docs, "key").collect()}
    assert {i: r.text for i, r in got.items() if i not in (13, 14)} == {
        i: t for i, t in TEXTS.items() if i not in (13, 14)}
    mail = re.search(r"\S+@\S+\b", got[13].text)[0]
    assert mail in got[14].text and mail != "anna.b@shop.test"
    assert re.fullmatch(r"Mail \S+@example\.\w+ or \+1 \(\d{3}\) \d{3}-\d{4}\.", got[13].text)
    assert (got[13].n_entities, got[14].n_entities, got[1].n_entities) == (2, 2, 0)


def test_surrogate_names_keep_title_and_script(spark):
    df = spark.createDataFrame([(1, "Mrs. Jones met Mr. Adam Smith."), (2, "Г-жа Иванова")],
                               "doc_id long, text string")
    got = {r.doc_id: r.text for r in surrogates.replace_personal_data(df, "key").collect()}
    assert re.fullmatch(r"Mrs\. [A-Z][a-z]+rina met Mr\. [A-Z][a-z]+ron [A-Z][a-z]+ron\.", got[1])
    assert re.fullmatch(r"Г-жа [А-Я][а-я]+нова", got[2])


@pytest.fixture(scope="module")
def replaced(spark):
    """Texts with surrogates, by text."""
    def run(texts):
        df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        return {texts[r.doc_id]: r.text for r in surrogates.replace_personal_data(df, "key").collect()}
    return run


def test_formats_of_personal_data(replaced):
    """All numbers, addresses and names are made up for the test."""
    phones = ["743-555-3824", "743.555.3824", "743 555 3824", "1-743-555-3824", "030 1234567", "0171/1234567",
              "01 23 45 67 89"]
    others = ["2001:db8:0:1:2:3:4:5", "fe80::1f:2", "Dr. Jones", "Prof. Dr. Anna Jones", "Frau Dr. Jones"]
    rows = ["740 555 3824 12", "1 200 300 4000", "998 999 1000 1001", "100 200 300", "2024-01-02 12:30:45", "01.02.2024",
            "x[10::2]", "std::add", "3.743.555.3824"]
    got = replaced([f"See {x}, please." for x in [*phones, *others, *rows]])
    for x in phones:
        new = got[f"See {x}, please."]
        assert x not in new and re.sub(r"\d", "0", new) == re.sub(r"\d", "0", f"See {x}, please.")
    for x in others:
        assert x not in got[f"See {x}, please."] and "Jones" not in got[f"See {x}, please."]
    assert re.fullmatch(r"See Frau Dr\. [A-Z][a-z]+rina, please\.", got["See Frau Dr. Jones, please."])
    assert all(got[f"See {x}, please."] == f"See {x}, please." for x in rows)


def test_mentions_of_one_person_or_number_agree(replaced):
    """Names and numbers are made up for the test."""
    text = "Mr Adam Smith came. Mr Smith left, said Smith. Call +1 (743) 555-3824 or +1 743 555 3824."
    new = re.fullmatch(r"Mr (\w+) (\w+) came\. Mr (\w+) left, said (\w+)\. Call (.+) or (.+)\.", replaced([text])[text])
    assert new[2] == new[3] == new[4] != "Smith" and new[1] not in ("Adam", new[2])
    assert re.sub(r"\D", "", new[5]) == re.sub(r"\D", "", new[6]) != "17435553824"


def test_forest_finds_most_nearest_vectors(spark):
    x = np.random.default_rng(2).normal(size=(5000, 16))
    x[7] = x[8] = x[50]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(9001, None), (9050, [0.0] * 16),
                                                         (9100, [float("nan")] * 16)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = defaultdict(list)
    for r in ann_forest.nearest(df, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        got[r.query_id].append(r.vec_id)
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 5000, 50):
        score = unit @ unit[q]
        score[q] = -2
        hits += len(set(np.argsort(-score, kind="stable")[:5]) & set(got[q]))
    assert set(got) == set(range(0, 5000, 50)) and got[50][:2] == [7, 8]
    assert hits >= 0.9 * 5 * 100


def test_empty_tables_give_no_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    path = os.path.join(run_dir(spark, "test-empty"), "files")
    token_files.write_token_files(none, path)
    results = [
        bpe_round_trip.encode_and_decode(none), token_files.read_token_files(spark, path),
        packing.pack_documents(none), snapshot_dedup.dedup_halves(none),
        near_duplicates.near_duplicate_classes(none), secret_scan.find_secrets(none),
        surrogates.replace_personal_data(none, "key"),
        licences.scan_licences(none, licences.known_licences(spark)),
        ann_forest.nearest(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True))]
    assert [df.count() for df in results] == [0] * len(results)
