"""Exact dedup of a new batch against an immutable snapshot.

A snapshot keeps its distinct text digests in exact buckets, split into shards
of bounded size, and a static binary-fuse filter for each shard. A batch is
grouped by digest on its own; only groups that pass the filter join the
buckets, and their texts are compared byte by byte.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regloom.llm.frames import written

# Distinct digests a filter holds: 0.6 MB each, built in one task.
SHARD_KEYS = 500_000


def normal_text(text: Column) -> Column:
    """The text with each run of white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _mix(keys: np.ndarray, seed: int) -> np.ndarray:
    """A 64-bit finaliser: multiply and shift, twice."""
    x = keys + np.uint64(seed) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ x >> np.uint64(33)) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ x >> np.uint64(33)) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ x >> np.uint64(33)


class FuseFilter:
    """A static three-wise binary-fuse filter with 8-bit fingerprints.

    No false negatives; about 0.4 % false positives; 9 bits a key when large.
    """

    def __init__(self, seed: int, segment: int, segments: int, prints: np.ndarray):
        self.seed, self.segment, self.segments, self.prints = seed, segment, segments, prints

    def _places(self, mixed: np.ndarray) -> np.ndarray:
        mask = np.uint64(self.segment - 1)
        span = np.uint64(self.segments * self.segment)
        first = (mixed >> np.uint64(32)) * span >> np.uint64(32)
        second = first + np.uint64(self.segment) ^ mixed >> np.uint64(18) & mask
        third = first + np.uint64(2 * self.segment) ^ mixed & mask
        return np.stack([first, second, third]).astype(np.int64)

    @staticmethod
    def _print(mixed: np.ndarray) -> np.ndarray:
        return (mixed ^ mixed >> np.uint64(32)).astype(np.uint8)

    @classmethod
    def build(cls, keys: np.ndarray) -> "FuseFilter":
        """Peel keys that are alone in a slot, round by round, then fill the
        slots in reverse so that a key's three slots xor to its fingerprint."""
        keys = np.unique(keys.astype(np.uint64))
        n = max(len(keys), 2)
        segment = 1 << min(18, int(np.log(n) / np.log(3.33) + 2.25))
        slots = int(n * max(1.125, 0.875 + 0.25 * np.log(1e6) / np.log(n)))
        segments = max(1, -(-slots // segment) - 2)
        for seed in range(1000):
            out = cls(seed, segment, segments, np.zeros((segments + 2) * segment, np.uint8))
            mixed = _mix(keys, seed)
            places = out._places(mixed)
            count = np.bincount(places.ravel(), minlength=len(out.prints))
            holds = np.zeros(len(out.prints), np.int64)  # sum of the keys' numbers in a slot
            for p in places:
                np.add.at(holds, p, np.arange(len(keys)))
            peeled, left = [], len(keys)
            alone = np.flatnonzero(count == 1)
            while len(alone):
                which, index = np.unique(holds[alone], return_index=True)
                peeled.append((which, alone[index]))
                left -= len(which)
                touched = places[:, which]
                for p in touched:
                    np.subtract.at(count, p, 1)
                    np.subtract.at(holds, p, which)
                touched = np.unique(touched)
                alone = touched[count[touched] == 1]
            if not left:
                marks = cls._print(mixed)
                for which, slot in reversed(peeled):
                    a, b, c = (out.prints[p] for p in places[:, which])
                    out.prints[slot] ^= marks[which] ^ a ^ b ^ c
                return out
        raise RuntimeError("no seed gives a filter for these keys")

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        mixed = _mix(keys.astype(np.uint64), self.seed)
        a, b, c = (self.prints[p] for p in self._places(mixed))
        return a ^ b ^ c == self._print(mixed)


def _groups(digests: DataFrame, shards: int) -> DataFrame:
    return (digests.groupBy("digest").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("n"))
            .withColumn("key", F.xxhash64("digest"))
            .withColumn("shard", F.pmod(F.hash("digest"), F.lit(shards))))


def build_filters(buckets: DataFrame) -> DataFrame:
    """One filter row per shard of ``buckets`` (shard, key)."""
    def build(pdf: pd.DataFrame) -> pd.DataFrame:
        f = FuseFilter.build(pdf["key"].to_numpy().view(np.uint64))
        return pd.DataFrame({"shard": pdf["shard"].iloc[:1], "seed": f.seed, "segment": f.segment,
                             "segments": f.segments, "prints": [f.prints.tobytes()]})

    return buckets.select("shard", "key").groupBy("shard").applyInPandas(
        build, "shard int, seed int, segment int, segments int, prints binary")


def screen(groups: DataFrame, filters: DataFrame) -> DataFrame:
    """``groups`` (digest, keep_id, n, key, shard) with ``maybe``: the snapshot
    may hold the digest."""
    def test(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        maybe = np.zeros(len(left), bool)
        for r in right.itertuples():
            f = FuseFilter(r.seed, r.segment, r.segments, np.frombuffer(r.prints, np.uint8))
            maybe |= f.may_hold(left["key"].to_numpy().view(np.uint64))
        return left.assign(maybe=maybe)[["digest", "keep_id", "n", "maybe"]]

    return groups.groupBy("shard").cogroup(filters.groupBy("shard")).applyInPandas(
        test, "digest binary, keep_id long, n long, maybe boolean")


def same_bytes(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The digests of ``pairs`` (digest, keep_id, old_id) whose texts agree.

    Texts are always brought together by a shuffle, so that the job needs the
    same disk for each gigabyte however many pairs there are.
    """
    wanted = pairs.select("digest", F.explode(F.array("keep_id", "old_id")).alias("doc_id"))
    return (docs.select("doc_id", "text").join(wanted.hint("merge"), "doc_id")
            .select("digest", normal_text(F.col("text")).alias("body"))
            .groupBy("digest").agg((F.min("body") == F.max("body")).alias("same"))
            .where("same").select("digest"))


def dedup_batch(docs: DataFrame, in_snapshot: Column) -> DataFrame:
    """Exact duplicates in a snapshot and a new batch.

    ``docs`` needs doc_id (long) and text; ``in_snapshot`` tells the rows of
    the immutable snapshot from those of the batch. Texts are equal when they
    agree after white-space runs became single spaces; null is empty. Returns
    one row per input row: doc_id, keep_id (the smallest doc_id of its equal
    texts), group_size, kept, digest (SHA-256 of the normalised text).
    """
    digests = written(docs.select(
        "doc_id", in_snapshot.alias("old"),
        F.unhex(F.sha2(normal_text(F.col("text")), 256)).alias("digest")), "digests")
    shards = 1 + digests.count() // SHARD_KEYS
    buckets = written(_groups(digests.where("old"), shards), "exact-buckets")
    filters = written(build_filters(buckets), "fuse-filters")
    batch = written(screen(_groups(digests.where("not old"), shards), filters), "screened-batch")

    known = buckets.select("digest", F.col("keep_id").alias("old_id"), F.col("n").alias("old_n"))
    positive = batch.where("maybe").join(known, "digest")
    positive = written(positive.select("digest", "keep_id", "n", "old_id", "old_n"), "positives")
    shared = written(
        positive.join(same_bytes(docs, positive), "digest")
        .select("digest", F.least("keep_id", "old_id").alias("first_id"),
                (F.col("n") + F.col("old_n")).alias("total")), "shared-groups")
    sides = (buckets.select("digest", F.lit(True).alias("old"), "keep_id", "n")
             .union(batch.select("digest", F.lit(False), "keep_id", "n")))
    # Written, so that the last join reads both sides plainly and a hot digest can be split.
    groups = written(sides.join(shared, "digest", "left").select(
        "digest", "old", F.coalesce("first_id", "keep_id").alias("keep_id"),
        F.coalesce("total", "n").alias("group_size")), "text-groups")
    return digests.join(groups, ["digest", "old"]).select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        "digest")


def dedup_halves(docs: DataFrame) -> DataFrame:
    """``dedup_batch`` of one table: the lower half of its id range is the
    snapshot, the rest arrives as a new batch."""
    ids = docs.agg(F.min("doc_id"), F.max("doc_id")).first()
    middle = sum(ids) // 2 if ids[0] is not None else 0
    return dedup_batch(docs, F.coalesce(F.col("doc_id") <= middle, F.lit(True)))
