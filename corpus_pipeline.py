"""Turns a table of documents into packed training sequences.

In this order: toxic documents go, one document of each group of near
duplicates stays, documents with benchmark items go, personal data is replaced
in what is left, and the rest is packed. Each stage is written as Parquet, so a
stage that fails can start again from the one before.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tifo.llm.decontamination import find_leaks
from tifo.llm.near_duplicates import near_duplicates
from tifo.llm.packing import pack_documents
from tifo.llm.pii import redacted
from tifo.llm.toxicity import fit_toxicity, toxicity
from tifo.session import shared_dir
from tifo.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity models, fitted on the folder's labels, don't call toxic."""
    model = fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(toxicity(model, F.col("text")) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document of the smallest id in each group of near duplicates; of repeated rows of one id and text, one."""
    # Ids as text sort like numbers; documents without an id come last.
    number = F.lpad(F.col("doc_id").cast("string"), 20, "0")
    key = F.concat(F.coalesce(number, F.lit("~")), F.lit(":"), F.hex(F.xxhash64("text")))
    keyed = docs.select(F.struct("*").alias("row"), "text", key.alias("key"))
    kept = near_duplicates(keyed, "key").where("key = component_id").select("key").distinct()
    return keyed.join(kept, "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without items of the folder's benchmark."""
    keyed = docs.select(F.struct("*").alias("row"), "text", F.xxhash64("text").alias("key"))
    leaks = find_leaks(keyed, read_table(spark, sf_dir, "benchmark"), "key").select("key").distinct()
    return keyed.join(leaks, "key", "left_anti").select("row.*")


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind, and n_chars counted anew."""
    clean = docs.withColumn("text", redacted(F.col("text")))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document goes in sequences of 2048 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_leaks),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the folder's documents; their tables are in a new folder beside the checkpoints."""
    folder = shared_dir(spark, "corpus", uuid.uuid4().hex)
    docs = read_table(spark, sf_dir, "documents")
    for k, (name, stage) in enumerate(STAGES):
        path = os.path.join(folder, f"{k}-{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
