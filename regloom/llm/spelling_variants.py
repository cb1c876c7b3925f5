"""Spelling variants: words one edit apart, each led to its commonest form.

Every word generates the words one replacement or deletion away and looks them
up in Bloom filters of the vocabulary, one filter for each word length. Only
edits that a filter may hold are shuffled; an exact join with the vocabulary
then drops those that aren't words. An insertion is a deletion seen from the
longer word, so each pair is found once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regloom.llm.frames import written

WORD = r"[A-Za-zÀ-ÿ]"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Words whose filters are broadcast at a time: 16 bits each, so 16 MB at most.
# A larger vocabulary is looked up in several passes.
PASS_WORDS = 8_000_000
BLOCK_WORDS = 4
SPARE_BLOCKS = 64
# Edits generated at a time.
SLICE_EDITS = 1 << 20
BASE = 0x9E3779B97F4A7C15


def count_words(docs: DataFrame, min_length: int = 7, min_count: int = 2) -> DataFrame:
    """word and n, its occurrences over all ``docs`` (text); only A to Z are lower-cased."""
    runs = F.regexp_extract_all("text", F.lit(f"{WORD}{{{min_length},}}"), F.lit(0))
    return (docs.select(F.explode(runs).alias("word"))
            .groupBy(F.translate("word", CAPITALS, SMALL).alias("word")).agg(F.count("*").alias("n"))
            .where(F.col("n") >= min_count))


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def _powers(n: int) -> np.ndarray:
    """Odd factors for the places of a word's characters."""
    return _mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(BASE)) | np.uint64(1)


def _codes(words: list[str]) -> np.ndarray:
    """Code points of words of one length, a row each."""
    return np.frombuffer("".join(words).encode("utf-32-le"), "<u4").reshape(len(words), -1).astype(np.uint64)


def _bits(hashes: np.ndarray) -> np.ndarray:
    """Five bits of a 64-bit block for each hash."""
    out = np.zeros(len(hashes), np.uint64)
    for i in range(5):
        out |= np.uint64(1) << (hashes >> np.uint64(6 * i) & np.uint64(63))
    return out


def _block(hashes: np.ndarray, blocks: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype(np.int64)


def _hash(codes: np.ndarray) -> np.ndarray:
    """Sum over a word's places, so that an edit's hash follows from its word's."""
    return (_mix(codes * np.uint64(BASE)) * _powers(codes.shape[1])).sum(axis=1, dtype=np.uint64)


@dataclass
class LengthFilters:
    """A blocked Bloom filter for each word length: blocks of 64 bits, five set by each word."""

    blocks: dict[int, np.ndarray]
    letters: np.ndarray

    def may_hold(self, hashes: np.ndarray, length: int) -> np.ndarray:
        held = self.blocks[length]
        mixed = _mix(hashes)
        bits = _bits(mixed)
        return held[_block(mixed, len(held))] & bits == bits

    def edits(self, codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray | None]]:
        """(word's row, place, letter) of the edits that may be words.

        ``codes`` has words of one length. Replacements only put a later letter
        in; the other direction comes from the other word. A deletion has no letter.
        """
        length = codes.shape[1]
        powers = _powers(max(length, 1))
        values = _mix(codes * np.uint64(BASE)) * powers
        whole = values.sum(axis=1, dtype=np.uint64)
        if length in self.blocks:
            step = max(1, SLICE_EDITS // (len(codes) * len(self.letters)))
            new = _mix(self.letters * np.uint64(BASE))
            for at in range(0, length, step):
                places = slice(at, at + step)
                hashes = (whole[:, None] - values[:, places])[:, :, None] + new * powers[places, None]
                row, place, letter = np.nonzero(self.letters > codes[:, places, None])
                found = self.may_hold(hashes[row, place, letter], length)
                yield row[found], place[found] + at, self.letters[letter[found]]
        if length - 1 in self.blocks:
            # The characters after a deleted one move up by one place.
            moved = np.zeros_like(values)
            moved[:, 1:] = _mix(codes[:, 1:] * np.uint64(BASE)) * powers[:-1]
            before = np.cumsum(values, axis=1, dtype=np.uint64) - values
            after = np.cumsum(moved[:, ::-1], axis=1, dtype=np.uint64)[:, ::-1] - moved
            # Deleting any of several equal neighbours gives the same word.
            first = np.ones(codes.shape, bool)
            first[:, 1:] = codes[:, 1:] != codes[:, :-1]
            row, place = np.nonzero(first)
            found = self.may_hold((before + after)[row, place], length - 1)
            yield row[found], place[found], None


def build_filters(words: DataFrame, sizes: dict[int, int], letters: np.ndarray) -> LengthFilters:
    """Filters of ``words``, which number ``sizes[length]``. Blocks are put
    together by Spark; the driver gets 16 bits for each word."""
    blocks = {length: n // BLOCK_WORDS + SPARE_BLOCKS for length, n in sizes.items()}

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in frames:
            for length, group in pdf.groupby(pdf["word"].str.len())["word"]:
                mixed = _mix(_hash(_codes(group.tolist())))
                yield pd.DataFrame({"length": length, "block": _block(mixed, blocks[length]),
                                    "bits": _bits(mixed).view(np.int64)})

    found = words.select("word").mapInPandas(place, "length int, block long, bits long").groupBy(
        "length", "block").agg(F.bit_or("bits").alias("bits")).toArrow()
    filters = {length: np.zeros(n, np.uint64) for length, n in blocks.items()}
    lengths, block, bits = (found[c].to_numpy() for c in ("length", "block", "bits"))
    for length in np.unique(lengths):
        here = lengths == length
        filters[length][block[here]] = bits[here].view(np.uint64)
    return LengthFilters(filters, letters)


def near_words(words: DataFrame) -> DataFrame:
    """Pairs (word, n, near, near_n) of ``words`` (word, n) one edit apart, in both directions.

    A word has at most about 200 near words for each of its characters.
    """
    lengths = words.groupBy(F.length("word").alias("length")).agg(F.count("*").alias("n")).toPandas()
    total = int(lengths["n"].sum())
    passes = max(1, -(-total // PASS_WORDS))
    letters = words.select(F.explode(F.array_distinct(F.split("word", ""))).alias("letter")).distinct().toPandas()
    letters = np.sort(_codes(letters["letter"].tolist())[:, 0]) if total else np.zeros(0, np.uint64)
    found = None
    for turn in range(passes):
        part = words.where(F.pmod(F.xxhash64("word"), F.lit(passes)) == turn)
        sizes = lengths if passes == 1 else part.groupBy(F.length("word").alias("length")).agg(
            F.count("*").alias("n")).toPandas()
        filters = words.sparkSession.sparkContext.broadcast(
            build_filters(part, dict(zip(sizes["length"].tolist(), sizes["n"].tolist())), letters))

        def probe(batches: Iterator[pa.RecordBatch], filters=filters) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                own, n = np.array(batch.column("word").to_pylist(), object), batch.column("n")
                sizes = np.array([len(w) for w in own], int)
                for length in np.unique(sizes):
                    same, step = np.flatnonzero(sizes == length), max(1, SLICE_EDITS // (length * (1 + len(letters))))
                    for some in (same[at:at + step] for at in range(0, len(same), step)):
                        for row, place, letter in filters.value.edits(_codes(own[some].tolist())):
                            row = some[row]
                            put = [""] * len(row) if letter is None else map(chr, letter.tolist())
                            edits = [w[:p] + c + w[p + 1:] for w, p, c in zip(own[row], place.tolist(), put)]
                            yield pa.RecordBatch.from_arrays(
                                [pa.array(own[row].tolist(), pa.string()), n.take(pa.array(row)),
                                 pa.array(edits, pa.string())], ["word", "n", "near"])

        maybe = words.mapInArrow(probe, "word string, n long, near string")
        pairs = maybe.join(part.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
        found = pairs if found is None else found.union(pairs)
    pairs = written(found.select("word", "n", "near", "near_n"), "near-words")
    return pairs.union(pairs.select("near", "near_n", "word", "n"))


def spelling_variants(docs: DataFrame, min_length: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """Every word's commonest near word and the root that such forms lead to.

    ``docs`` needs text; null and empty ones have no words. Words are runs of
    Latin letters of at least ``min_length`` characters that occur at least
    ``min_count`` times. Two are near if they differ by one inserted, deleted or
    replaced character. A word's form is its near word of largest n (ties: the
    smallest), if that n is ``ratio`` times its own; root follows the forms to the
    last. Returns word, n, n_near, form, form_n and root; no words, no rows.
    """
    words = written(count_words(docs, min_length, min_count), "words")
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus"), "near")).alias("best"))
    is_form = -F.col("best.minus") >= ratio * F.col("n")
    found = written(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, -F.col("best.minus")).alias("form_n")), "word-forms")
    # Each step doubles how far a word has followed its forms.
    roots = written(found.where("form is not null").select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(further, "root", "left_semi").isEmpty():
            break
        roots = written(roots.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root")), "roots")
    return found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
