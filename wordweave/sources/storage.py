"""Stored relations: the postings table and the report text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordweave.operators.ordering import number_rows


def write_postings(postings: DataFrame, path: str) -> DataFrame:
    """Store the postings (term, doc_id) as Parquet, replacing earlier output; read back."""
    postings.select("term", "doc_id").write.mode("overwrite").parquet(path)
    return postings.sparkSession.read.parquet(path)


def read_postings(spark, path: str) -> DataFrame:
    return spark.read.parquet(path).select("term", "doc_id")


def report_lines(report: DataFrame) -> DataFrame:
    """Report rows as numbered text lines: 'cluster_id<TAB>value'.

    Clusters ascend numerically; within a cluster the member terms ascend by code point and
    the size line comes last.  Terms are written as they are, never quoted or escaped.
    """
    kind_order = F.when(F.col("kind") == "size", F.lit(1)).otherwise(F.lit(0))
    lines = report.select(
        "cluster_id",
        kind_order.alias("_kind"),
        "value",
        F.concat_ws("\t", F.col("cluster_id").cast("string"), F.col("value")).alias("line"),
    )
    numbered = number_rows(lines, [F.col("cluster_id"), F.col("_kind"), F.col("value")], "line_no")
    return numbered.select("line_no", "line")


def write_report_lines(report: DataFrame, path: str) -> DataFrame:
    """Write the report as a text folder in line order and return the numbered lines."""
    spark = report.sparkSession
    numbered = report_lines(report)
    staged = f"{path.rstrip('/')}/_numbered"
    numbered.write.mode("overwrite").parquet(staged)
    numbered = spark.read.parquet(staged)
    numbered.orderBy("line_no").select("line").write.mode("overwrite").text(f"{path.rstrip('/')}/text")
    return numbered
