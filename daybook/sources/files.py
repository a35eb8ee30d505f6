"""Row-oriented files at the edges: tab-separated snapshots and reports, JSON-lines feeds and logs.

Schemas are declared, never inferred.  Snapshots are tab-separated with no
header and no quoting, an empty field being NULL; reports are
tab-separated UTF-8 with ``\\N`` for NULL, the usual interchange format of
serving loaders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

REPORT_NULL = "\\N"


def read_snapshot(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Tab-separated snapshot: no header, no quoting (a leading quote is data), empty field NULL."""
    return spark.read.schema(schema).csv(path, sep="\t", quote="", nullValue="", emptyValue=None, header=False,
                                         mode="PERMISSIVE")


def read_quoted_snapshot(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Tab-separated snapshot whose values may hold tabs, quotes and line breaks: such values are quoted, quotes doubled."""
    return spark.read.schema(schema).csv(path, sep="\t", quote='"', escape='"', nullValue="", multiLine=True, lineSep="\n",
                                         header=False, mode="FAILFAST")


def write_quoted_snapshot(df: DataFrame, path: str) -> None:
    """Write a table as :func:`read_quoted_snapshot` reads it, partitioned by ``dt``; NULL and empty text are empty fields."""
    df.write.partitionBy("dt").csv(path, sep="\t", quote='"', escape='"', nullValue="", emptyValue="", lineSep="\n", quoteAll=True,
                                   ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)


def read_json_lines(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """JSON lines (change feed envelopes or app log records) with a declared, possibly nested schema."""
    return spark.read.schema(schema).json(path, mode="PERMISSIVE")


def write_json_lines(df: DataFrame, path: str, mode: str = "errorifexists", rows_per_file: int = 200_000) -> None:
    """Write a table as :func:`read_json_lines` reads it, partitioned by ``dt``.

    JSON repeats every field name in every row, so the files are compressed.  A compressed file is read
    by one task, so none holds more than ``rows_per_file`` rows.
    """
    df.write.mode(mode).option("maxRecordsPerFile", rows_per_file).partitionBy("dt").json(path, compression="gzip")


def write_report_text(df: DataFrame, path: str) -> None:
    """Write a report as tab-separated UTF-8 text with ``\\N`` for NULL, one partition per ``dt``."""
    out = df.select([F.col(c).cast("string").alias(c) if c != "dt" else F.col(c) for c in df.columns])
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("dt")
     .csv(path, sep="\t", nullValue=REPORT_NULL, emptyValue="", quote="", escape="", encoding="UTF-8"))


def read_report_text(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a report written by :func:`write_report_text` (``schema`` without ``dt``)."""
    return spark.read.schema(schema).csv(path, sep="\t", nullValue=REPORT_NULL, quote="", encoding="UTF-8")


def register_table(spark: SparkSession, name: str, path: str, source: str = "parquet",
                   partitioned: bool = True) -> DataFrame:
    """Expose a stored table to SQL under ``name`` and pick up its day partitions, if it is ``partitioned``."""
    spark.catalog.createTable(name, path=path, source=source)
    if partitioned:
        spark.catalog.recoverPartitions(name)
    return spark.table(name)
