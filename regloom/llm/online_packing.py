"""Online packing of documents into training sequences, in bounded memory.

Each partition keeps a fixed number of open windows. A document goes whole into
the fullest window that still holds it. When none does, the fullest window of
all is filled up with the document's first tokens and emitted, an empty one
opens, and the rest is placed the same way. The windows that are still open
when the partitions end are merged, one after the other.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regloom.llm.bpe import word_end_encoder
from regloom.llm.frames import id_lists, sliced, written

CAPACITY = 2048
OPEN_WINDOWS = 16


def default_tokenizer_path() -> str:
    """The vocabulary with word ends in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class OpenWindows:
    """The open windows of one partition, each a list of pieces (doc_id, start, ids, doc_tokens)."""

    def __init__(self, capacity: int, n: int):
        self.capacity = capacity
        self.used, self.pieces = [0] * n, [[] for _ in range(n)]

    def place(self, doc_id: int | None, ids: bytes) -> Iterator[list[tuple]]:
        """Place a document of 4 bytes a token; gives the windows that this fills."""
        total, at = len(ids) // 4, 0
        while at < total:
            left = total - at
            if left >= self.capacity:
                yield [(doc_id, at, ids[4 * at:4 * (at + self.capacity)], total)]
                at += self.capacity
                continue
            fits = [u for u in self.used if u + left <= self.capacity]
            slot = self.used.index(max(fits or self.used))
            size = min(left, self.capacity - self.used[slot])
            self.pieces[slot].append((doc_id, at, ids[4 * at:4 * (at + size)], total))
            self.used[slot] += size
            at += size
            if self.used[slot] == self.capacity:
                yield self.pieces[slot]
                self.used[slot], self.pieces[slot] = 0, []


def fill_windows(docs: DataFrame, capacity: int, windows: int, end_id: int, tokenizer_path: str | None) -> DataFrame:
    """The pieces of all documents: doc_id, start, token_ids, doc_tokens, part,
    window and offset. Pieces of the windows left open have no window; their
    offset runs on over all such windows of the partition."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_end_encoder(tokenizer_path or default_tokenizer_path())
        end = np.array([end_id], "<u4").tobytes()
        part, number, still_open = TaskContext.get().partitionId(), 0, OpenWindows(capacity, windows)

        def rows(full: list[list[tuple]], first: int | None) -> pa.RecordBatch:
            pieces = [p for window in full for p in window]
            doc_ids, starts, ids, totals = zip(*pieces)
            sizes = np.array([len(b) // 4 for b in ids])
            offset = np.cumsum(sizes) - sizes
            window = np.repeat(np.arange(len(full)), [len(w) for w in full])
            if first is not None:
                offset -= offset[np.searchsorted(window, window)]
            return pa.RecordBatch.from_arrays(
                [pa.array(doc_ids, pa.int64()), pa.array(starts, pa.int64()), id_lists(ids),
                 pa.array(totals, pa.int64()), pa.array(np.full(len(ids), part, np.int32)),
                 pa.nulls(len(ids), pa.int64()) if first is None else pa.array(window + first),
                 pa.array(offset)],
                ["doc_id", "start", "token_ids", "doc_tokens", "part", "window", "offset"])

        for batch in sliced(batches):
            ids = encoder.encode_bytes(batch.column("text").to_pylist())
            full = [w for doc_id, data in zip(batch.column("doc_id").to_pylist(), ids)
                    for w in still_open.place(doc_id, data + end)]
            if full:
                yield rows(full, number)
                number += len(full)
        if any(still_open.used):
            yield rows([w for w in still_open.pieces if w], None)

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, start long, token_ids array<int>, doc_tokens long, part int, window long, offset long")


def tail_lengths(tokens: int, capacity: int) -> list[int]:
    """Lengths of the last sequences: powers of two need no padding."""
    rest = tokens % capacity
    return [1 << i for i in reversed(range(rest.bit_length())) if rest >> i & 1]


def merge_open_windows(left: DataFrame, capacity: int) -> DataFrame:
    """Cut the pieces of all open windows, in order, into sequences."""
    totals = left.groupBy("part").agg(F.sum(F.size("token_ids")).alias("n"))
    # One row for each partition.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = written(totals.select("part", "n", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base")), "open-windows")
    total = bases.agg(F.sum("n")).first()[0] or 0
    tail = tail_lengths(total, capacity)
    starts = [total - sum(tail[i:]) for i in range(len(tail))]
    begin = F.col("base") + F.col("offset")
    end = begin + F.size("token_ids")
    # A piece is shorter than a sequence, so it meets one full sequence's end at most.
    cuts = F.array(F.floor(begin / capacity) * capacity + capacity, *[F.lit(s) for s in starts])
    cuts = F.array_sort(F.array_distinct(F.filter(cuts, lambda x: (x > F.col("begin")) & (x < F.col("end")))))
    pieces = left.join(F.broadcast(bases.drop("n")), "part").withColumns({"begin": begin, "end": end}).withColumn(
        "cuts", F.concat(F.array("begin"), cuts, F.array("end"))).select(
        "*", F.posexplode(F.slice("cuts", 2, F.size("cuts") - 1)).alias("i", "to")).withColumn(
        "from", F.element_at("cuts", F.col("i") + 1))
    # The last start at or before a piece, and its number, say where it lies.
    full = total - sum(tail)
    number, first = F.floor(F.col("from") / capacity), F.floor(F.col("from") / capacity) * capacity
    for i, s in enumerate(starts):
        number = F.when(F.col("from") >= s, F.lit(full // capacity + i)).otherwise(number)
        first = F.when(F.col("from") >= s, F.lit(s)).otherwise(first)
    skip = F.col("from") - F.col("begin")
    return pieces.select(
        "doc_id", (F.col("start") + skip).alias("start"),
        F.slice("token_ids", (skip + 1).cast("int"), (F.col("to") - F.col("from")).cast("int")).alias("token_ids"),
        "doc_tokens", (-1 - number).cast("long").alias("sequence_id"), (F.col("from") - first).alias("offset"))


def pack_online(docs: DataFrame, capacity: int = CAPACITY, windows: int = OPEN_WINDOWS, end_id: int = 1,
                tokenizer_path: str | None = None) -> DataFrame:
    """The token pieces of all documents and their places in sequences.

    ``docs`` needs doc_id and text; other columns are ignored. A document's ids
    are its text's ids and ``end_id``, so a null or empty text has one. Returns
    doc_id, start (the document's ids before the piece), token_ids, doc_tokens,
    sequence_id and offset. Every sequence holds ``capacity`` tokens, except
    the very last ones, whose lengths are powers of two. Rows that share a
    doc_id are packed each.
    """
    pieces = written(fill_windows(docs, capacity, windows, end_id, tokenizer_path), "window-pieces")
    closed = pieces.where("window is not null").select(
        "doc_id", "start", "token_ids", "doc_tokens",
        F.shiftleft(F.col("part").cast("long"), 32).bitwiseOR(F.col("window")).alias("sequence_id"), "offset")
    return closed.union(merge_open_windows(pieces.where("window is null"), capacity))
