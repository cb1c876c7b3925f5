"""Helpers for passing documents through Arrow batches and shared tables."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from regloom.session import run_dir

# Text handled at a time in a worker, so that long documents don't add up.
SLICE_BYTES = 4 << 20


def sliced(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches into slices of about ``SLICE_BYTES`` of text, one row at least."""
    for batch in batches:
        col = batch.column(column)
        sizes = np.asarray(pc.binary_length(col).fill_null(0)).astype(np.int64)
        group = np.cumsum(sizes) // SLICE_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1), len(group)]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def id_lists(encoded: list[bytes]) -> pa.ListArray:
    """Token ids (little-endian 32-bit) as one list array."""
    offsets = np.cumsum([0, *(len(b) // 4 for b in encoded)]).astype(np.int32)
    values = np.frombuffer(b"".join(encoded), "<i4")
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, pa.int32()))


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and read it back:
    cuts lineage, and a lost executor costs no recomputation."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
