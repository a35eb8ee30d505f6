"""From raw documents to packed training sequences, one stored table after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daybook.llm import exact_copies, mixing, near_copies, packing, toxicity
from daybook.llm.jobs import tokenizer_path, toxicity_model
from daybook.llm.text import table
from daybook.session import scratch_folder, short_batches


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents."""
    short_batches(spark)
    return toxicity.without_toxic(docs, toxicity_model(spark, sf_dir))


def distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of equal texts."""
    return exact_copies.without_copies(docs, keep="largest")


def dissimilar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of near-copies."""
    short_batches(spark)
    return near_copies.without_near_copies(docs, shingle=3, bits=2)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and leave out documents so that sources reach their target weights."""
    return mixing.mixed(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut documents into sequences of token ids."""
    short_batches(spark)
    return packing.pack(docs, tokenizer_path(), remembered=50_000)  # workers also serve the other stages


STAGES = [("toxicity", clean), ("exact dedup", distinct), ("near dedup", dissimilar), ("mixing", mix), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The stages over the documents in ``sf_dir``; each is written to the shared folder and read by the next."""
    folder, docs = scratch_folder(spark, "corpus"), table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
