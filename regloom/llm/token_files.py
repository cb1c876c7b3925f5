"""Token ids as ORC files, in document order.

ORC keeps integers run-length encoded in stripes. Each file has row indexes
and a Bloom filter on doc_id, so a reader skips stripes by metadata and reads
the others in parallel.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regloom.llm.bpe import default_tokenizer_path, rank_encoder
from regloom.llm.frames import id_lists, sliced

ORC_OPTIONS = {
    "compression": "zstd",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    "orc.create.index": "true",
    "orc.row.index.stride": "1000",
    "orc.stripe.size": str(16 << 20),
}


def write_token_files(docs: DataFrame, path: str, end_id: int = 0,
                      tokenizer_path: str | None = None) -> None:
    """Write every document's token ids and ``end_id`` under ``path``.

    Files follow each other in ascending doc_id order and so do their rows:
    doc_id, token_ids, n_tokens, and the row's place as (part, part_start): the
    file's number and the tokens before the row in it. A null text is empty,
    so its row holds the end id alone. ``docs`` needs doc_id and text; other
    columns are ignored. Repeated doc_ids keep a row each.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = rank_encoder(tokenizer_path or default_tokenizer_path())
        end = np.array([end_id], "<u4").tobytes()
        part, start = TaskContext.get().partitionId(), 0
        for batch in sliced(batches):
            encoded = [b + end for b in encoder.encode_bytes(batch.column("text").to_pylist())]
            sizes = np.array([len(b) // 4 for b in encoded], np.int64)
            before = start + np.cumsum(sizes) - sizes
            start += int(sizes.sum())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), id_lists(encoded), pa.array(sizes),
                 pa.array(np.full(len(sizes), part, np.int32)), pa.array(before)],
                ["doc_id", "token_ids", "n_tokens", "part", "part_start"])

    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(run, "doc_id long, token_ids array<int>, n_tokens long, part int, part_start long")
     .write.options(**ORC_OPTIONS).orc(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of written files: doc_id, start, token_ids.

    ``start`` counts the ids of all documents before this one. It needs one
    total per file, which come from the short n_tokens column.
    """
    rows = spark.read.orc(path)
    totals = rows.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    # One row for each file.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    return (rows.join(F.broadcast(starts), "part")
            .select("doc_id", (F.col("base") + F.col("part_start")).alias("start"), "token_ids"))


def ids_crc32(token_ids: pa.ListArray) -> pa.Array:
    """Unsigned CRC-32 of each list as little-endian 32-bit integers."""
    values = token_ids.flatten().to_numpy(zero_copy_only=False).astype("<u4").tobytes()
    ends = np.cumsum(np.asarray(pc.list_value_length(token_ids))).tolist()
    view = memoryview(values)
    return pa.array([zlib.crc32(view[4 * a:4 * b]) for a, b in zip([0, *ends], ends)], pa.int64())


def token_checksums(rows: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens and ids_crc32 of rows with doc_id, start, token_ids."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            ids = b.column("token_ids")
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id"), b.column("start"),
                 pc.list_value_length(ids).cast(pa.int64()), ids_crc32(ids)],
                ["doc_id", "start", "n_tokens", "ids_crc32"])

    return rows.select("doc_id", "start", "token_ids").mapInArrow(
        run, "doc_id long, start long, n_tokens long, ids_crc32 long")
