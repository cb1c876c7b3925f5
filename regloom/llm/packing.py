"""Best-fit packing of documents into training sequences.

Documents are cut into pieces no longer than a sequence. Pieces and gaps
compare by length only, so a sweep matches groups of equal length: the longest
pieces first, each to its successor, the smallest gap that still holds it.
Gaps shrink and the sweep goes on with the next length. There are never more
groups than token positions in a sequence, whatever the corpus. Spark
range-sorts the pieces and ranks them within their length; a piece's rank says
which of the gaps matched to its length is its own.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regloom.llm.bpe import default_tokenizer_path, rank_encoder
from regloom.llm.frames import id_lists, sliced, written

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def cut_pieces(docs: DataFrame, capacity: int = 1024, end_id: int = 2,
               tokenizer_path: str | None = None, with_ids: bool = False) -> DataFrame:
    """Token pieces of every document: doc_id, piece, start, length, ids_crc32,
    and token_ids if asked for.

    A document's ids are its text's ids and ``end_id``; null text is empty.
    Only longer documents are cut: the first piece takes what is left over,
    all others fill a sequence. Other columns of ``docs`` are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = rank_encoder(tokenizer_path or default_tokenizer_path())
        end = np.array([end_id], "<u4").tobytes()
        for batch in sliced(batches):
            rows, pieces = [], []
            ids = encoder.encode_bytes(batch.column("text").to_pylist())
            for doc_id, data in zip(batch.column("doc_id").to_pylist(), ids):
                data += end
                n, at, piece = len(data) // 4, 0, 0
                while at < n:
                    size = (n - at) % capacity or capacity
                    pieces.append(data[4 * at:4 * (at + size)])
                    rows.append((doc_id, piece, at, size, zlib.crc32(pieces[-1])))
                    at, piece = at + size, piece + 1
            out = pa.RecordBatch.from_pandas(pd.DataFrame(
                rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"]).astype(
                {"doc_id": "Int64", "piece": "int32"}), preserve_index=False)
            yield out.append_column("token_ids", id_lists(pieces)) if with_ids else out

    return docs.select("doc_id", "text").mapInArrow(run, PIECES + ", token_ids array<int>" * with_ids)


def match_gaps(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """Best-fit matches of ``counts[length]`` pieces to gaps in sequences.

    Each row matches the pieces of one length from ``rank`` on: ``per`` of them
    to each sequence from ``sequence`` on, the first at ``offset``. Best fit
    fills a gap with as many equal pieces as it holds before it takes the next.
    """
    gaps: dict[int, list[tuple[int, int]]] = {}  # gap -> runs of (first sequence, count)
    opened, rows = 0, []
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        for gap in [*sorted(g for g in gaps if g >= length), capacity]:
            per = gap // length
            while left and (gaps.get(gap) or gap == capacity):
                if gap == capacity:
                    first, n = opened, -(-left // per)
                    opened += n
                else:
                    first, n = gaps[gap].pop()
                rows.append((length, rank, first, per, capacity - gap))
                full = min(n, left // per)
                rest = min(left - full * per, per - 1) if full < n else 0
                for start, size, used in ((first, full, per), (first + full, min(rest, 1), rest),
                                          (first + full + min(rest, 1), n - full - min(rest, 1), 0)):
                    if size and gap > used * length:
                        gaps.setdefault(gap - used * length, []).append((start, size))
                rank, left = rank + full * per + rest, left - full * per - rest
    return pd.DataFrame(rows, columns=["length", "rank", "sequence", "per", "offset"], dtype="int64")


def pack(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Give every piece a place: adds sequence_id and offset to its columns.

    ``pieces`` needs doc_id, piece and length (1 to ``capacity``). Places in a
    sequence are gapless from 0. No pieces give no rows.
    """
    columns = pieces.columns
    schema = pieces.schema.simpleString()[7:-1]

    def ranked(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, seen = TaskContext.get().partitionId(), {}
        for pdf in frames:
            pdf["part"] = part
            pdf["part_rank"] = pdf.groupby("length").cumcount()
            pdf["part_rank"] += pdf["length"].map(seen).fillna(0).astype("int64")
            for length, n in pdf["length"].value_counts().items():
                seen[length] = seen.get(length, 0) + n
            yield pdf

    ranks = written(
        pieces.repartitionByRange(F.desc("length"), "doc_id", "piece")
        .sortWithinPartitions(F.desc("length"), "doc_id", "piece")
        .mapInPandas(ranked, f"{schema}, part int, part_rank long"), "ranked-pieces")
    # Range-sorted parts share few lengths: at most one row per part and length border.
    totals = ranks.groupBy("length", "part").count().orderBy("length", "part").toPandas()
    totals["base"] = totals.groupby("length")["count"].cumsum() - totals["count"]
    base = totals.set_index(["length", "part"])["base"]
    matches = match_gaps(totals.groupby("length")["count"].sum().to_dict(), capacity)
    matches = matches.sort_values(["length", "rank"])
    keys = matches["length"].to_numpy() << 48 | matches["rank"].to_numpy()

    def placed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in frames:
            if pdf.empty:
                continue
            before = base.reindex(pd.MultiIndex.from_frame(pdf[["length", "part"]])).to_numpy()
            rank = before + pdf["part_rank"].to_numpy()
            at = np.searchsorted(keys, pdf["length"].to_numpy() << 48 | rank, "right") - 1
            match = matches.iloc[at]
            nth = rank - match["rank"].to_numpy()
            per = match["per"].to_numpy()
            out = pdf[columns].copy()
            out["sequence_id"] = match["sequence"].to_numpy() + nth // per
            out["offset"] = match["offset"].to_numpy() + nth % per * pdf["length"].to_numpy()
            yield out

    return ranks.mapInPandas(placed, f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, capacity: int = 1024, end_id: int = 2,
                   tokenizer_path: str | None = None, with_ids: bool = False) -> DataFrame:
    """Pieces of all documents with their places in sequences of ``capacity``.

    ``with_ids`` adds their token ids, ready to train from. Rows with a repeated
    doc_id are documents of their own.
    """
    pieces = cut_pieces(docs, capacity, end_id, tokenizer_path, with_ids)
    if not with_ids:
        return pack(written(pieces, "pieces"), capacity)
    # Only lengths and places are sorted; the ids join them at the end.
    pieces = written(pieces.withColumn("row", F.monotonically_increasing_id()), "pieces")
    return pack(pieces.drop("token_ids"), capacity).join(pieces.select("row", "token_ids"), "row").drop("row")
