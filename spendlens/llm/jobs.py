"""Runnable jobs over a folder that holds ``documents``, ``pages`` and ``labels`` as Parquet.

Each applies one operator to a whole table.  Jobs whose operator returns texts
or lists report digests of them, so that runs can be compared cheaply.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm import (
    bpe,
    exact_dedup,
    html_text,
    language_model,
    mixing,
    near_dedup,
    personal_data,
    quality,
    sharding,
    substring_dedup,
    warc,
)

RANKS = "byte_bpe_multi_50k.tiktoken"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents and the one of each that stays."""
    return near_dedup.near_duplicates(_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = _table(spark, data_dir, "pages").select("page_id", "url", "html")
    texts = html_text.extract_text(pages, html_text.train(pages))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds personal data, with counts of the values found by their form."""
    found = personal_data.find_personal_data(_table(spark, data_dir, "documents"))
    kinds = F.array(*[F.lit(k) for k in personal_data.KINDS])
    by_form = F.filter("spans", lambda s: s["seed"])

    def listed(spans: Column | str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", F.element_at(kinds, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: int) -> Column:
        return F.size(F.filter(by_form, lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id", *[count(i).alias(f"n_{k}") for i, k in enumerate(personal_data.KINDS)],
        F.sha2(listed(by_form).cast("binary"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, then list the records that the archives hold."""
    packages = warc.write_archives(_table(spark, data_dir, "pages"))
    return warc.read_archives(packages).select(
        F.col("key").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def read_ranks(folder: str | None = None) -> bytes:
    """The rank file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS), "rb") as file:
        return file.read()


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document and decode it again, with digests of both results."""
    lines = read_ranks()
    encoded = bpe.encode(_table(spark, data_dir, "documents").select("doc_id", "text"), lines)
    return bpe.decode(encoded, lines).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether it is good enough to keep."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return quality.judge(docs, quality.train(docs, _table(spark, data_dir, "labels")))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with equal texts and the one of each that stays."""
    return exact_dedup.exact_duplicates(_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    return mixing.mix_sources(_table(spark, data_dir, "documents")).select(
        "doc_id", "source", "size", "source_size", "target", "taken")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document earlier documents already have, with a digest of the rest."""
    return substring_dedup.remove_repeats(_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which of 24 shards of equal byte size each document goes to, and its place there."""
    return sharding.assign_shards(_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """How probable each document is by the words and word pairs of the others."""
    return language_model.score_documents(_table(spark, data_dir, "documents").select("doc_id", "text"))
