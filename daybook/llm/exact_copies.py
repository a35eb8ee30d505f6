"""Exact de-duplication: group texts by a 128-bit hash and compare bytes inside the groups.

Texts are equal when they are the same after lower-casing A-Z; null counts as empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm.hot_keys import looked_up
from daybook.llm.text import ascii_lower, filled, packed, stored

KEEP = {"smallest": F.min, "largest": F.max}


def _digests(text: Column) -> list[Column]:
    return [F.unhex(F.md5(text)).alias("hash128"), F.sha2(text, 256).alias("text_sha256")]


def _classes(docs: DataFrame, id_column: str, text_column: str, keep: str) -> DataFrame:
    """One row per distinct text: its digests, its number of rows and the id that stays.

    The text itself is a grouping key, so texts that only share a 128-bit hash stay
    apart, and copies meet before the shuffle.  Rows find their class again by both
    digests; two texts that share both stop the job rather than lose a document.
    """
    text = ascii_lower(filled(docs[text_column]))
    texts = (
        docs.select(docs[id_column].alias("id"), F.unhex(F.md5(text)).alias("hash128"), text.alias("text"))
        .groupBy("hash128", "text")
        .agg(F.count("*").alias("n"), KEEP[keep]("id").alias("keep_id"))
    )
    classes = (
        texts.select("hash128", F.sha2("text", 256).alias("text_sha256"), "n", "keep_id")
        .groupBy("hash128", "text_sha256")
        .agg(F.count("*").alias("texts"), F.sum("n").alias("group_size"), F.min("keep_id").alias("keep_id"))
    )
    size = F.when(F.col("texts") == 1, F.col("group_size")).otherwise(
        F.raise_error(F.lit("two different texts share both digests")).cast("long")
    )
    return classes.select("hash128", "text_sha256", size.alias("group_size"), "keep_id")


def copy_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                keep: str = "smallest") -> DataFrame:
    """Each row's group of equal texts: id, keep_id, group_size, kept and text_sha256.

    ``keep`` names which id of a group stays.  Null ids never win over others; rows that
    repeat both the id and the text are all marked kept (``without_copies`` leaves one).
    An empty table gives an empty result.
    """
    rows = docs.select(docs[id_column].alias("id"), *_digests(ascii_lower(filled(docs[text_column]))))
    classes = stored(_classes(docs, id_column, text_column, keep)).withColumn("n", F.col("group_size"))
    return looked_up(rows, classes, ["hash128", "text_sha256"], ["id"], docs.count()).select(
        F.col("id").alias(id_column), "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256",
    )


def without_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   keep: str = "smallest") -> DataFrame:
    """The rows of ``docs`` that stay, one for each distinct text, with their own columns."""
    key = F.struct(F.col("id"), "hash128", "text_sha256").alias("key")  # a struct equals another with the same nulls
    rows = docs.select(packed(docs), docs[id_column].alias("id"), *_digests(ascii_lower(filled(docs[text_column]))))
    stay = _classes(docs, id_column, text_column, keep).withColumnRenamed("keep_id", "id").select(key)
    return rows.select("row", key).join(stay, "key", "left_semi").dropDuplicates(["key"]).select("row.*")
