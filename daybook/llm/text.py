"""Column helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.session import checkpoint_root

#: A word: anything between spaces and the controls 0x09 to 0x0D.
WORD = r"[^\x20\x09-\x0D]+"
SPACES = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One Parquet table of the corpus folder."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def filled(text: str | Column) -> Column:
    """The text, null counting as empty."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """A-Z lower-cased, every other character as it is."""
    return F.translate(text, UPPER, LOWER)


def word_count(text: Column) -> Column:
    """Number of words: each is cut down to one mark, then the white space goes."""
    return F.length(F.translate(F.regexp_replace(text, WORD, "x"), SPACES, "")).cast("long")


def packed(docs: DataFrame) -> Column:
    """All columns of a row as one struct, so that added columns cannot clash with them."""
    return F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row")


def fold(doc_id: Column, folds: int) -> Column:
    """Fold of a document by the checksum of its id as text; null ids are in fold 0."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds, F.lit(0))


def stored(df: DataFrame) -> DataFrame:
    """The rows written once to the shared checkpoint folder, so that a lost executor costs no recomputation."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()
