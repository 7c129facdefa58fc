"""Corpus jobs over the tables of one folder, each a function of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gtmflow.llm import byte_bpe, language, licenses, minhash, neighbours, packing, quality, repeats, secret_scan, token_counts, vector_copies


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def tokenizer(name: str) -> str:
    """A vocabulary file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the documents: three-word shingles, similarity 0.85 or more."""
    return minhash.near_duplicates(documents(spark, folder), words=3, percent=85)


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measurements and failed rules of every document, judged by the current policy."""
    rows = quality.ledger(documents(spark, folder))
    return rows.withColumn("base_failed", quality.fails("base")).withColumn("kept", ~quality.fails("2"))


def training_batches(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into batches by their length in tokens."""
    return packing.pack(token_counts.count_tokens(documents(spark, folder), tokenizer("piece_bpe_32k.model")))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without byte passages of 400 or more that occur elsewhere."""
    rows = repeats.without_repeats(documents(spark, folder), unit="bytes", length=400)
    # A passage may begin or end inside a character; what is left of it becomes U+FFFD in the text.
    text = F.make_valid_utf8(F.col("kept").cast("string")).alias("text")
    return rows.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"), text)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Length of every document in tokens, and whether it exceeds a context of 4096."""
    rows = token_counts.count_tokens(documents(spark, folder), tokenizer("piece_bpe_32k.model"))
    return rows.withColumn("over_limit", F.col("n_tokens") > 4096)


def document_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document and the text decoded from them, as digests."""
    ranks = tokenizer("byte_bpe_multi_50k.tiktoken")
    rows = byte_bpe.decode(byte_bpe.encode(documents(spark, folder), ranks), ranks)
    return rows.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts of the basic kinds and where each secret lies."""
    rows = secret_scan.find_secrets(documents(spark, folder).select("doc_id", "text"))

    def listed(spans: str) -> Column:
        return F.expr(f"array_join(transform({spans}, x -> concat(x.kind, ':', x.start, ':', x.end)), ',')")

    count = {k: F.expr(f"cast(size(filter(secrets, x -> x.kind = '{k}')) as long)").alias(f"n_{k}") for k in ("assign", "access", "hex")}
    base = listed("filter(secrets, x -> x.kind IN ('assign', 'access', 'hex'))")
    return rows.select("doc_id", *count.values(), F.sha2(base, 256).alias("base_sha256"), listed("secrets").alias("spans"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices found in every document."""
    return licenses.find_licenses(documents(spark, folder))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from two thirds of them; the rest is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    rows = language.predict_languages(documents(spark, folder), ~held_out)
    return rows.select("doc_id", (~F.col("labelled")).alias("held_out"), "lang_pred", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    rows = spark.read.parquet(f"{folder}/embeddings.parquet")
    return neighbours.nearest(rows, rows.where(F.col("vec_id") % 20 == 0), k=20)


def linked_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate embeddings: a cosine of 0.9 or more."""
    return vector_copies.near_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
