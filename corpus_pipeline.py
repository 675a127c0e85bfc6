"""From raw documents to packed training sequences.

Stages, each written as Parquet and read back by the next: line rules clean and
reject documents, one row of each group of near copies stays, secrets are
masked, sources are mixed to their target weights, and what is left is packed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roastbook.llm.jaccard_join import ngram_jaccard_join
from roastbook.llm.mixing import mix_documents
from roastbook.llm.packing import pack_documents
from roastbook.llm.quality_rules import quality_rules
from roastbook.llm.secret_scan import scan_secrets
from roastbook.llm.staging import staged


def clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without the lines that fail them."""
    kept = quality_rules(docs).filter("kept")
    return kept.withColumns({"text": F.col("clean_text"), "n_chars": F.length("clean_text").cast("long")}).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near copies: the one with the smallest id, or any if none has an id."""
    rows = staged(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    order = rows.select("_row", F.struct(F.col("doc_id").isNull(), "doc_id", F.xxhash64("text"), "_row").alias("order"))
    groups = ngram_jaccard_join(rows, "_row").join(order, "_row")
    first = groups.groupBy("component_id").agg(F.min("order").getField("_row").alias("_row"))
    # One bit tells whether a row stays, and 64 rows share a number. So short a table is broadcast, and the texts are not shuffled.
    bit = (F.col("_row") % 64).cast("int")
    block = F.shiftright("_row", 6)
    stay = first.groupBy(block.alias("_block")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("_stay"))
    return rows.join(staged(stay, "stay"), block == F.col("_block")).filter(F.getbit("_stay", bit) == 1).select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with each secret replaced by its kind in brackets."""
    masked = scan_secrets(docs, redact=lambda kind: f"[{kind}]")
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the target weights of their sources ask for."""
    return mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of all documents in training sequences, with their token ids."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), with_ids=True)


STAGES = [
    ("quality rules", clean_lines),
    ("near copies", drop_near_copies),
    ("secrets", mask_secrets),
    ("source mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
