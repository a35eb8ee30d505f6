"""Corpus jobs: each applies one operator to the whole table in a folder and reports the result per row."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm import (
    exact_copies,
    language,
    mixing,
    near_copies,
    near_vectors,
    packing,
    passages,
    periodic_runs,
    quality,
    sharding,
    toxicity,
    vector_codes,
    web_archive,
)
from daybook.llm.text import filled, fold, stored, table
from daybook.session import scratch_folder

TOKENIZER = "word_bpe_49k.json"


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, by default that named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER)


def equal_texts(spark: SparkSession, root: str) -> DataFrame:
    """Each document's group of equal texts; the one with the largest id stays."""
    return exact_copies.copy_groups(table(spark, root, "documents"), keep="largest")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to a web archive, read it back and report each record."""
    pages = table(spark, root, "pages")
    folder = scratch_folder(spark, "pages-archive")
    web_archive.write_archive(pages, folder)
    of = pages.schema["page_id"].dataType
    return web_archive.read_archive(spark, folder).select(
        F.col("page").cast(of).alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(of).alias("refers_to"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = table(spark, root, "documents")
    held_out = fold(F.col("doc_id"), 4) == 2
    filters = language.fit(docs.filter(~held_out))
    return language.predict(docs, filters, keep=[docs["doc_id"], held_out.alias("held_out")])


def near_equal_texts(spark: SparkSession, root: str) -> DataFrame:
    """Each document's SimHash fingerprint and its group of near-copies."""
    return near_copies.near_copy_groups(table(spark, root, "documents"), shingle=3, bits=2)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without passages of 50 words that earlier documents have."""
    return passages.remove_repeats(table(spark, root, "documents"), window=50).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"), "spans")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Statistics of every document and whether it is kept by fixed limits and by the learned rules."""
    docs, labels = table(spark, root, "documents"), table(spark, root, "labels")
    counted = stored(quality.statistics(docs, keep=[docs["doc_id"]]))
    rules = quality.fit(counted.join(labels.select("doc_id", "quality"), "doc_id"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return counted.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                          failed.alias("base_failed"), (~failed & quality.verdict(rules)).alias("kept"))


def toxicity_model(spark: SparkSession, root: str, rows: int = 20_000) -> toxicity.ToxicityModel:
    """Learned from about ``rows`` labelled documents outside the held-out fold, chosen by the hash of their ids.

    So few labels are sent to the texts, which are not shuffled.
    """
    docs, labels = table(spark, root, "documents"), table(spark, root, "labels")
    labels = labels.filter(fold(F.col("doc_id"), 5) != 0).select("doc_id", "toxic")
    share = int(min(1, rows / max(1, labels.count())) * (1 << 30))
    chosen = labels.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share)
    return toxicity.fit(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), rows)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of every document and its worst sentence."""
    docs = table(spark, root, "documents")
    held_out = (fold(F.col("doc_id"), 5) == 0).alias("held_out")
    scored = toxicity.score(docs, toxicity_model(spark, root), keep=[docs["doc_id"], held_out])
    return scored.select("doc_id", "held_out", F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), "worst_sentence")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Eight shards whose numbers of documents differ by one at most."""
    docs = table(spark, root, "documents")
    text = filled("text")
    carry = [(F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")]
    return sharding.shard(docs, shards=8, carry=carry).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Sequences of at most 4,096 tokens, each a piece of one document."""
    return packing.pack(table(spark, root, "documents"), tokenizer_path()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes, and the shards and places its copies go to."""
    return mixing.words_taken(mixing.draws(table(spark, root, "documents"))).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", "taken", "draws")


def linked_vectors(spark: SparkSession, root: str) -> DataFrame:
    """How many vectors each is linked with at a cosine of 0.9 or more, and its group."""
    return near_vectors.near_vectors(table(spark, root, "embeddings"), least=0.9)


def compressed_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Eight-byte codes of all vectors with their errors, also summed over each label."""
    coded, books = vector_codes.compress(table(spark, root, "embeddings"), parts=8, entries=16, rounds=6)
    coded = coded.select("row.vec_id", "row.label", "code", "error")
    sums = coded.groupBy(F.struct("label").alias("group")).agg(F.sum("error").alias("label_error"))  # a struct equals another with a null
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(sums, F.struct("label") == sums["group"]).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def run_report(docs: DataFrame) -> DataFrame:
    """Each document's strongest periodic run, and checksums of all its runs and of its text without their repetitions."""
    found = periodic_runs.collapse_runs(docs).withColumn("top", periodic_runs.strongest())
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.when(F.size("runs") > 0, F.concat(F.array_join(lines, "\n"), F.lit("\n"))).otherwise("")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
