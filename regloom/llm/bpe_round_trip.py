"""BPE encoding and decoding of whole documents by trie traversal."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from regloom.llm.bpe import default_tokenizer_path, trie_encoder
from regloom.llm.frames import id_lists, sliced


def encode_and_decode(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Token ids of every document and the text they decode to.

    ``docs`` needs doc_id (long) and text; other columns are ignored. Returns
    one row per input row: doc_id, token_ids array<int>, decoded string. A
    null or empty text has no ids and decodes to ''. Workers read the
    vocabulary from ``tokenizer_path``, by default in ``TOKENIZER_DIR``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = trie_encoder(tokenizer_path or default_tokenizer_path())
        for batch in sliced(batches):
            encoded = coder.encode_bytes(batch.column("text").to_pylist())
            ids = id_lists(encoded)
            texts = [coder.decode(memoryview(b).cast("I")) for b in encoded]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), ids, pa.array(texts, pa.string())],
                ["doc_id", "token_ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, token_ids array<int>, decoded string")
