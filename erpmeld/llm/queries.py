"""The corpus operators applied to a folder of corpus tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from erpmeld.llm import (
    licenses,
    mixing,
    outliers,
    packing,
    passages,
    personal_data,
    simhash,
    suffixes,
    token_files,
    vectors,
)
from erpmeld.llm.tokens import read_tokenizer
from erpmeld.session import work_dir


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _tokenizer() -> str:
    return read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of 150 % of the corpus takes from each document, by source weights 3, 1, 2."""
    mixed = mixing.mix(_table(spark, root, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near-duplicates it belongs to."""
    found = simhash.near_duplicates(_table(spark, root, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every piece of every document with its place in training sequences of 1024 tokens."""
    pieces = packing.token_pieces(_table(spark, root, "documents"), _tokenizer(), capacity=1024, end_id=2)
    return packing.pack(pieces, capacity=1024)


def token_file_documents(spark: SparkSession, root: str) -> DataFrame:
    """Write the corpus to token files, read them back, and return each document's place and checksum."""
    path = work_dir(spark, "token-files")
    token_files.write_token_files(_table(spark, root, "documents"), path, _tokenizer(), end_id=0)
    return token_files.read_token_files(spark, path, checksums=True)


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding with its number of near-duplicates of the same label and their group."""
    return vectors.near_duplicates(_table(spark, root, "embeddings"))


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """License notices in all documents, with their place and how much of the template they match."""
    return licenses.license_notices(_table(spark, root, "documents"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Text counts of every document and whether it is fit for training."""
    return outliers.judge_quality(_table(spark, root, "documents"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that belong to passages found elsewhere too, and a checksum of the rest."""
    return passages.remove_repeats(_table(spark, root, "documents")).select("doc_id", "n_words", "n_removed", "kept_sha256")


def known_strings(spark: SparkSession, root: str) -> DataFrame:
    """Bytes of every document that an earlier one already has, and a checksum of the rest."""
    found = suffixes.remove_known_strings(_table(spark, root, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Places of personal data in every document, and counts and a checksum of the plain kinds."""
    found = personal_data.personal_data(_table(spark, root, "documents"))
    kinds = personal_data.BASE_KINDS

    def listed(spans: str | Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def counted(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"].isin(*kinds))
    return found.select(
        "doc_id",
        *(counted(k) for k in kinds),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed("spans").alias("spans"),
    )
