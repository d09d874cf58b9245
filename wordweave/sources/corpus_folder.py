"""A folder of plain text files, one document per file.

The document id comes from the file name: ASCII digits, one dot and an extension
(``7.txt``, ``0000007.md``).  Hidden files (names starting with ``_`` or ``.``) are skipped.
Files with any other name cannot be placed in the index: reading fails on them unless the
caller skips them, and ``rejected_files`` lists them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordweave.session import list_children
from wordweave.sources.landings import classify_file_name


def read_corpus_folder(
    spark: SparkSession, path: str, whole_text: bool = False, skip_rejected: bool = False
) -> DataFrame:
    """(doc_id, text): one row per line (or per file with ``whole_text``) of each document.

    Lines are split on LF, CR and CRLF by the text reader; empty files give no rows.
    Raises when a file's name gives no document id, unless ``skip_rejected`` leaves it out.
    """
    if not skip_rejected:
        rejected = rejected_files(spark, path)
        first = rejected.agg(F.count(F.lit(1)).alias("n"), F.min("file_name").alias("name")).first()
        if first.n:
            raise ValueError(f"{first.n} file names give no document id; the first is {first.name!r}")
    kind, doc_id = classify_file_name(F.col("_metadata.file_name"))
    files = spark.read.option("wholetext", whole_text).text(path)
    return files.where(kind == "document").select(doc_id.alias("doc_id"), F.col("value").alias("text"))


def rejected_files(spark: SparkSession, path: str) -> DataFrame:
    """(file_name): every visible file whose name gives no document id.

    Taken from the folder's listing, since Spark's readers pass over empty files.
    """
    names = spark.createDataFrame([(name,) for name in list_children(spark, path)], "file_name string")
    kind, _ = classify_file_name(F.col("file_name"))
    return names.where(kind == "invalid")
