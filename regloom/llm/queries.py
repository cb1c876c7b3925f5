"""One query per corpus operator: (spark, data_dir) -> DataFrame.

Each reads its whole table and derives short digests from the operator's
texts, token ids or files, so that results are easy to compare.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regloom.llm import (ann_forest, bpe_round_trip, licences, near_duplicates, online_packing,
                         packing, secret_scan, snapshot_dedup, surrogates, token_files, toxicity)
from regloom.session import run_dir
from regloom.sources.tables import read_table


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token pieces and their places in 1024-token sequences."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"))


def token_file_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, read them back and sum them up."""
    path = run_dir(spark, "token-files")
    token_files.write_token_files(read_table(spark, data_dir, "documents"), path)
    return token_files.token_checksums(token_files.read_token_files(spark, path))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    coded = bpe_round_trip.encode_and_decode(read_table(spark, data_dir, "documents"))
    ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return coded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal texts; the later half of the ids arrives as a new batch."""
    found = snapshot_dedup.dedup_halves(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept",
                        F.lower(F.hex("digest")).alias("text_sha256"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's near-duplicate class."""
    return near_duplicates.near_duplicate_classes(read_table(spark, data_dir, "documents"))


def licence_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document and line that is a known licence text or notice."""
    return licences.scan_licences(read_table(spark, data_dir, "documents"),
                                  licences.known_licences(spark))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's secrets, counted and listed by kind and place."""
    found = secret_scan.find_secrets(read_table(spark, data_dir, "documents"))
    base = F.filter("spans", lambda s: s["kind"] != "random")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: str | Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed(base), 256).alias("base_sha256"), listed("spans").alias("spans"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity; a fifth of the labels is held out."""
    docs, labels = (read_table(spark, data_dir, t) for t in ("documents", "labels"))
    model = toxicity.learn(docs, labels.where(toxicity.in_training("doc_id")))
    return toxicity.score_documents(docs, model).select(
        "doc_id", (~toxicity.in_training("doc_id")).alias("held_out"), "score", "predicted")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return ann_forest.nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def documents_with_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its personal data replaced."""
    return surrogates.replace_personal_data(read_table(spark, data_dir, "documents"),
                                            key=spark.conf.get("spark.regloom.surrogateKey", "regloom"))


def online_packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces in 2048-token sequences, with a checksum for their ids."""
    def checked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            ids = b.column("token_ids")
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id"), b.column("start"), pc.list_value_length(ids).cast(pa.int64()),
                 token_files.ids_crc32(ids), *[b.column(c) for c in ("doc_tokens", "sequence_id", "offset")]],
                ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])

    return online_packing.pack_online(read_table(spark, data_dir, "documents")).mapInArrow(
        checked, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")
