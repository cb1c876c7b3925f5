"""Near-duplicate documents by ProbMinHash signatures.

A document is its five-word shingles, weighted by how often they occur. In a
signature every shingle sends arrivals, a Poisson process whose rate is its
weight, to random registers; a register keeps the shingle that came first. Two
registers agree with the probability Jaccard similarity of the documents.
Bands of registers bring candidates together; the texts decide. Where many
documents share a band, those not yet in one class also meet on their rarest
shingles, which no two similar documents have entirely apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regloom.llm.components import connected_components
from regloom.llm.frames import written

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# 24 bands of 6 registers: documents at the threshold meet in a band with
# probability 0.9993, at half the threshold with 0.09.
BANDS, BAND_ROWS = 24, 6
REGISTERS = BANDS * BAND_ROWS
HUBS = 3
SLICE_WORDS = 500_000
# Shingles are counted by their first bits, to tell rare ones from common ones.
COUNTED_BITS = 20
ODD = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(text: Column) -> Column:
    """Hashes of a text's words: runs of letters and digits in lower case."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.transform(F.array_remove(words, ""), lambda w: F.xxhash64(w))


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def shingles(words: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(document number, shingle, count) of each document's distinct shingles.

    ``words`` holds all documents' word hashes one after the other. A document
    with fewer words than a shingle is one shingle.
    """
    doc = np.repeat(np.arange(len(sizes)), sizes)
    ends = np.cumsum(sizes)
    left = ends[doc] - np.arange(len(words))
    padded = np.concatenate([words, np.zeros(SHINGLE_WORDS, np.uint64)])
    shingle = np.zeros(len(words), np.uint64)
    for i in range(SHINGLE_WORDS):
        shingle = _mix(shingle + np.where(left > i, padded[i:i + len(words)], 0) + ODD)
    starts = np.zeros(len(words), bool)
    starts[(ends - sizes)[sizes > 0]] = True
    keep = (left >= SHINGLE_WORDS) | starts
    doc, shingle = doc[keep], shingle[keep]
    _, at, count = np.unique(shingle + _mix(doc.astype(np.uint64) + ODD),
                             return_index=True, return_counts=True)
    return doc[at], shingle[at], count


def signatures(doc: np.ndarray, shingle: np.ndarray, weight: np.ndarray, n: int) -> np.ndarray:
    """ProbMinHash registers (n documents x REGISTERS) of weighted shingles.

    Each round brings the next arrival of every shingle that is still early
    enough to change a register of its document; later ones never can.
    """
    first = np.full((n, REGISTERS), np.inf)
    holder = np.zeros((n, REGISTERS), np.uint64)
    time, turn = np.zeros(len(doc)), 0
    while len(doc):
        turn += 1
        random = _mix(shingle + np.uint64(turn * int(ODD) % 2**64))
        time = time - np.log((random >> np.uint64(20)) + np.uint64(1)) / weight \
            + 44 * np.log(2) / weight
        slot = ((random & np.uint64(0xFFFFF)) * np.uint64(REGISTERS) >> np.uint64(20)).astype(np.int64)
        np.minimum.at(first, (doc, slot), time)
        wins = first[doc, slot] == time
        holder[doc[wins], slot[wins]] = shingle[wins]
        present, number = np.unique(doc, return_inverse=True)
        early = time < first[present].max(axis=1)[number]
        doc, shingle, weight, time = doc[early], shingle[early], weight[early], time[early]
    return holder


def band_keys(registers: np.ndarray) -> np.ndarray:
    """One 64-bit key per document and band."""
    rows = registers.reshape(len(registers), BANDS, BAND_ROWS)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), rows.shape[:2])
    for i in range(BAND_ROWS):
        keys = _mix(keys + rows[:, :, i] + ODD)
    return keys


def _word_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    for batch in batches:
        group = np.cumsum(np.asarray(pc.list_value_length(batch.column("words")))) // SLICE_WORDS
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1), len(group)]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                part = batch.slice(a, b - a)
                words = part.column("words")
                yield (part, words.flatten().to_numpy(zero_copy_only=False).view(np.uint64),
                       np.asarray(pc.list_value_length(words)).astype(np.int64))


def band_table(docs: DataFrame) -> DataFrame:
    """doc_id, digest of its words, and bands array<long>; nulls without words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, words, sizes in _word_slices(batches):
            doc, shingle, count = shingles(words, sizes)
            keys = band_keys(signatures(doc, shingle, count.astype(float), len(sizes)))
            offsets = pa.array(np.arange(len(sizes) + 1) * BANDS, pa.int32())
            bands = pa.ListArray.from_arrays(offsets, pa.array(keys.view(np.int64).ravel()))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("digest"), bands], ["doc_id", "digest", "bands"])

    words = docs.select("doc_id", word_hashes(F.col("text")).alias("words"))
    return words.select(
        "doc_id", "words",
        F.when(F.size("words") > 0, F.struct(F.xxhash64("words").alias("a"), F.hash("words").alias("b"))
               ).alias("digest")
    ).mapInArrow(run, "doc_id long, digest struct<a:long,b:int>, bands array<long>")


def bucket_members(texts: DataFrame) -> DataFrame:
    """bucket, doc_id and the bucket's size n, of ``texts`` (doc_id, bands)
    that share a band with another."""
    buckets = texts.select("doc_id", F.explode("bands").alias("bucket"))
    sizes = buckets.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    return written(buckets.join(written(sizes, "bucket-sizes").hint("merge"), "bucket"), "bucket-members")


def candidate_pairs(members: DataFrame) -> DataFrame:
    """Pairs (doc_id, hub) of bucket ``members`` with the hubs of their buckets.

    Each bucket names at most three hubs: its most central document, the one
    that meets the most others over all bands, and two by a fixed order. Every
    member meets the hubs, so the pairs grow with the bucket, not its square,
    and buckets of two or three documents give all their pairs. All joins
    shuffle at every size, so that the disk needed grows with the input only.
    """
    met = written(members.groupBy("doc_id").agg(F.sum("n").alias("met")), "meetings")
    order = F.struct(F.xxhash64("doc_id"), "doc_id")
    hubs = members.join(met.hint("merge"), "doc_id").groupBy("bucket").agg(
        F.array(F.max(F.struct("met", "doc_id"))["doc_id"], F.min(order)["doc_id"],
                F.max(order)["doc_id"]).alias("hubs"))
    return (members.join(written(hubs, "bucket-hubs").hint("merge"), "bucket")
            .select("doc_id", F.explode(F.array_distinct("hubs")).alias("hub"))
            .where("doc_id <> hub")
            .select(F.least("doc_id", "hub").alias("doc_id"), F.greatest("doc_id", "hub").alias("hub"))
            .distinct())


def shingle_bags(docs: DataFrame) -> DataFrame:
    """doc_id and its shingles as a sorted array; the k-th time a shingle
    occurs counts as an element of its own."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, words, sizes in _word_slices(batches):
            doc, shingle, count = shingles(words, sizes)
            nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            doc, shingle = np.repeat(doc, count), np.repeat(shingle, count)
            item = _mix(shingle + nth.astype(np.uint64) * ODD).view(np.int64)
            order = np.lexsort((item, doc))
            offsets = np.searchsorted(doc[order], np.arange(len(sizes) + 1)).astype(np.int32)
            bags = pa.ListArray.from_arrays(pa.array(offsets), pa.array(item[order]))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), bags], ["doc_id", "bag"])

    return docs.select("doc_id", word_hashes(F.col("text")).alias("words")).mapInArrow(
        run, "doc_id long, bag array<long>")


def shingle_counts(bags: DataFrame) -> np.ndarray:
    """How many elements of all ``bags`` start with each value of the first bits."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNTED_BITS, np.int64)
        for b in batches:
            total += np.bincount(_first_bits(b.column("bag").flatten().to_numpy()), minlength=len(total))
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["bits", "n"])

    found = bags.select("bag").mapInArrow(run, "bits long, n long").groupBy("bits").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << COUNTED_BITS, np.int64)
    counts[found["bits"].to_numpy()] = found["n"].to_numpy()
    return counts


def _first_bits(items: np.ndarray) -> np.ndarray:
    return (items.view(np.uint64) >> np.uint64(64 - COUNTED_BITS)).astype(np.int64)


def rarest_shingles(bags: DataFrame, counts: np.ndarray) -> DataFrame:
    """The rarest shingles of ``bags`` (doc_id, component, bag), one row each.

    With all shingles in one order, the first that two similar documents share
    comes early in both: within the first fifth of the longer one, and within
    the first ninth, marked as ``early``, of the shorter one.
    """
    shared = bags.sparkSession.sparkContext.broadcast(counts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            items, sizes, places = [], [], []
            for x in b.column("bag"):
                x = x.values.to_numpy()
                n = len(x) - int(np.ceil(SIMILARITY * len(x) - 1e-6)) + 1
                items.append(x[np.lexsort((x, shared.value[_first_bits(x)]))[:n]])
                sizes.append(len(x))
                places.append(np.arange(1, len(items[-1]) + 1))
            if items:
                row = np.repeat(np.arange(len(items)), [len(i) for i in items])
                size, place = np.array(sizes)[row], np.concatenate(places)
                early = place <= size - 2 * SIMILARITY / (1 + SIMILARITY) * size + 1 + 1e-6
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(items)), b.column("doc_id").take(pa.array(row)),
                     b.column("component").take(pa.array(row)), pa.array(size), pa.array(place), pa.array(early)],
                    ["item", "doc_id", "component", "size", "place", "early"])

    return bags.select("doc_id", "component", "bag").mapInArrow(
        run, "item long, doc_id long, component long, size long, place long, early boolean")


def unsettled(members: DataFrame, classes: DataFrame) -> DataFrame:
    """doc_id and component of the ``members`` of buckets in which not all have
    met and that hold several components."""
    labelled = written(members.where(F.col("n") > HUBS).join(
        classes.withColumnRenamed("node", "doc_id").hint("merge"), "doc_id", "left").select(
        "bucket", "doc_id", F.coalesce("component", "doc_id").alias("component")), "bucket-components")
    mixed = labelled.groupBy("bucket").agg(F.min("component").alias("a"), F.max("component").alias("b"))
    # Written first: a join in the aggregate's own stage couldn't split a large bucket.
    mixed = written(mixed.where("a <> b").select("bucket"), "mixed-buckets")
    return labelled.join(mixed.hint("merge"), "bucket").select("doc_id", "component").distinct()


def rare_pairs(bags: DataFrame, open_docs: DataFrame) -> DataFrame:
    """Pairs (doc_id, hub) of ``open_docs`` (doc_id, component) from different
    components that can be similar: all that are, and few others.

    Of each shingle's largest component no two documents are paired, so that
    large groups of near copies are not compared with themselves.
    """
    rare = written(rarest_shingles(bags.join(open_docs.hint("merge"), "doc_id"), shingle_counts(bags)),
                   "rare-shingles")
    main = rare.groupBy("item", "component").agg(F.count("*").alias("n"), F.max("early").alias("early")).groupBy(
        "item").agg(F.max(F.struct("n", "component"))["component"].alias("main"), F.count("*").alias("components"),
                    F.max("early").alias("any_early")).where("components > 1 and any_early").select("item", "main")
    rare = written(rare.join(main.hint("merge"), "item").withColumn("apart", F.col("component") != F.col("main")),
                   "shared-rare-shingles")
    common = f"{SIMILARITY / (1 + SIMILARITY)} * (a.size + b.size) - 1 - 1e-6"
    can_match = F.expr(f"a.item = b.item and a.component <> b.component "
                       f"and (a.size < b.size or a.size = b.size and a.doc_id < b.doc_id) "
                       f"and a.size - a.place >= {common} and b.size - b.place >= {common}")
    short, long = rare.where("early"), rare.hint("merge")
    met = short.where("apart").alias("a").join(long.alias("b"), can_match).select("a.doc_id", F.col("b.doc_id").alias("hub"))
    return met.union(short.where("not apart").alias("a").join(long.where("apart").alias("b"), can_match).select(
        "a.doc_id", F.col("b.doc_id").alias("hub"))).distinct()


def similar_pairs(bags: DataFrame, pairs: DataFrame) -> DataFrame:
    """The ``pairs`` (doc_id, hub) whose weighted Jaccard similarity, over all
    shingles of both texts, reaches ``SIMILARITY``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            left, right = b.column("bag"), b.column("hub_bag")
            same = []
            for x, y in zip(left, right):
                x, y = (v.values.to_numpy() for v in (x, y))
                common = len(np.intersect1d(x, y, assume_unique=True))
                same.append(common >= SIMILARITY * (len(x) + len(y) - common))
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), b.column("hub")],
                                             ["doc_id", "hub"]).filter(pa.array(same, pa.bool_()))

    hub_bags = bags.select(F.col("doc_id").alias("hub"), F.col("bag").alias("hub_bag"))
    return pairs.hint("merge").join(bags, "doc_id").join(hub_bags.hint("merge"), "hub").select(
        "doc_id", "hub", "bag", "hub_bag").mapInArrow(run, "doc_id long, hub long")


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """The near-duplicate class of every document: doc_id, class_id, kept.

    ``docs`` needs doc_id (long) and text; other columns are ignored. Classes
    join documents whose five-word shingles are similar by 0.8 or more,
    directly or through others. class_id is the smallest doc_id of the class,
    and that document is kept. Null texts and texts without words are classes
    of their own; equal texts share a class.
    """
    bands = written(band_table(docs), "bands")
    # Texts with equal words are alike: one of them stands for all.
    texts = written(bands.where("digest is not null").groupBy("digest").agg(
        F.min(F.struct("doc_id", "bands")).alias("one")).select("digest", "one.*"), "distinct-texts")
    members = bucket_members(texts)
    pairs = written(candidate_pairs(members), "candidate-pairs")
    wanted = pairs.select(F.explode(F.array("doc_id", "hub")).alias("doc_id")).distinct()
    bags = written(shingle_bags(docs.select("doc_id", "text").join(wanted.hint("merge"), "doc_id")), "shingle-bags")
    links = written(similar_pairs(bags, pairs), "similar-pairs")
    classes = connected_components(links, "doc_id", "hub")
    open_docs = written(unsettled(members, classes), "unsettled")
    if not open_docs.isEmpty():
        more = written(similar_pairs(bags, written(rare_pairs(bags, open_docs), "rare-pairs")), "more-similar-pairs")
        if not more.isEmpty():
            classes = connected_components(classes.union(more), "node", "component")
    labels = written(texts.select("digest", "doc_id").join(classes.hint("merge"), texts.doc_id == classes.node, "left")
                     .select("digest", F.coalesce("component", "doc_id").alias("class_id")), "classes")
    return (bands.select("doc_id", "digest").join(labels.hint("merge"), "digest", "left")
            .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))
            .withColumn("kept", F.col("doc_id") == F.col("class_id")))
