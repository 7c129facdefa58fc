"""From raw documents to training batches: quality, near copies, repeats, secrets, packing.

Each stage is a function of (spark, docs, folder) that returns a DataFrame; all but the last
return the columns of ``documents``, so stages can be run one by one on stored results.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gtmflow.llm import minhash, packing, quality, repeats, secret_scan, token_counts
from gtmflow.sources.store import shared_root

PASSAGE_WORDS = 50


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that fail no rule of the current quality policy. Null and empty texts fail; rows
    that repeat others or have a null id are judged like any other."""
    judged = quality.ledger(docs.withColumn("row", F.struct(*docs.columns)), id_col="row")
    return judged.where(~quality.fails("3")).select("row.*")


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each near-duplicate group: the one with the smallest id; null ids come last.

    Ids may repeat or be null, so rows are told apart by a number. It is stored with them, as it
    could change if it were computed again."""
    target = f"{shared_root(spark)}/numbered-{uuid.uuid4().hex}"
    docs.withColumn("row number", F.monotonically_increasing_id()).write.parquet(target)
    rows = spark.read.parquet(target)
    groups = minhash.near_duplicates(rows, id_col="row number", words=5, percent=80)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row number")
    first = groups.join(rows.select("row number", "doc_id"), "row number").groupBy("component_id").agg(F.min(order)["row number"].alias("row number"))
    return rows.join(first, "row number", "left_semi").select(docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts without passages of PASSAGE_WORDS words or more that occur elsewhere; documents of
    which nothing is left go."""
    rest = repeats.without_repeats(docs, unit="words", length=PASSAGE_WORDS, carry=[c for c in docs.columns if c != "text"])
    return with_text(rest.select("row.*", F.decode("kept", "UTF-8").alias("new text")), docs.columns).where("trim(text) != ''")


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts with every secret replaced by a placeholder; a null text stays null."""
    return with_text(secret_scan.find_secrets(docs, spans_col="found secrets", redacted_col="new text"), docs.columns)


def batches(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The batch of every document, by its length in tokens; null and empty texts have none."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return packing.pack(token_counts.count_tokens(docs, model))


def with_text(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``docs`` with "new text" as its text, and n_chars to match."""
    changed = {"text": F.col("new text"), "n_chars": F.length("new text").cast("int")}
    return docs.select(*[changed[c].alias(c) if c in changed else F.col(c) for c in columns])


STAGES = [
    ("quality", good_quality),
    ("near duplicates", without_near_copies),
    ("repeated passages", without_repeated_passages),
    ("secrets", without_secrets),
    ("packing", batches),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``. Each result is stored in the shared folder
    before the next stage reads it, so a lost executor costs one stage at most."""
    target = f"{shared_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{target}/{i}")
        docs = spark.read.parquet(f"{target}/{i}")
    return docs
