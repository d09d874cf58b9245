"""Centroid text files: parse saved models and export fitted ones.

Saved files hold one centroid per line (line i is cluster i) as space-separated decimal
numbers, one per document dimension.  Parsing validates each file as a whole: every
non-blank line must consist of finite decimal numbers, and all such lines of a file must
have the same width.  A malformed file yields no centroids and is listed as rejected.

Exported lines carry their own cluster id and the document id of every nonzero
component (``<cluster_id>\\t<doc_id>:<value> ...``), so line order never matters and
sparse models stay small.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A finite decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent.  NaN and Infinity are not numbers here, nor are values too
# large for a double.
DECIMAL_NUMBER_PATTERN = "^[+-]?(?:[0-9]+(?:\\.[0-9]*)?|\\.[0-9]+)(?:[eE][+-]?[0-9]+)?\\z"


def _is_finite_decimal(piece: Column) -> Column:
    finite = F.abs(piece.try_cast("double")) < float("inf")
    return piece.rlike(DECIMAL_NUMBER_PATTERN) & F.coalesce(finite, F.lit(False))


@dataclass
class ParsedCentroids:
    valid: DataFrame  # file_name, cluster_id, doc_id, value
    rejected: DataFrame  # file_name, reason


def parse_centroid_files(lines: DataFrame) -> ParsedCentroids:
    """Parse (file_name, line_no, line) rows of centroid files into long-form centroids."""
    content = lines.dropDuplicates(["file_name", "line_no"]).where(~F.col("line").rlike("^\\s*$"))
    pieces = content.select(
        "file_name",
        "line_no",
        F.split(F.trim(F.col("line")), " +").alias("pieces"),
    )
    checked = pieces.select(
        "file_name",
        "line_no",
        "pieces",
        F.size("pieces").alias("width"),
        F.forall("pieces", _is_finite_decimal).alias("numeric"),
    )
    per_file = checked.groupBy("file_name").agg(
        F.bool_and("numeric").alias("numeric"),
        F.min("width").alias("min_width"),
        F.max("width").alias("max_width"),
    )
    reason = (
        F.when(~F.col("numeric"), F.lit("a value is not a finite decimal number"))
        .when(F.col("min_width") != F.col("max_width"), F.lit("lines differ in width"))
    )
    judged = per_file.select("file_name", reason.alias("reason"))
    rejected = judged.where(F.col("reason").isNotNull())
    good = judged.where(F.col("reason").isNull()).select("file_name")
    valid = (
        checked.join(F.broadcast(good), "file_name", "left_semi")
        .select("file_name", "line_no", F.posexplode("pieces").alias("doc_id", "piece"))
        .select(
            "file_name",
            F.col("line_no").cast("int").alias("cluster_id"),
            F.col("doc_id").cast("long").alias("doc_id"),
            F.col("piece").cast("double").alias("value"),
        )
    )
    return ParsedCentroids(valid=valid, rejected=rejected)


def centroid_lines(values: DataFrame) -> DataFrame:
    """(cluster_id, line): 'cluster_id<TAB>doc:value doc:value ...' of nonzero components."""
    entries = values.where(F.col("value") != 0).select(
        "cluster_id",
        F.struct("doc_id", F.concat_ws(":", F.col("doc_id").cast("string"), F.col("value").cast("string")).alias("e")).alias("x"),
    )
    return entries.groupBy("cluster_id").agg(
        F.concat_ws(
            "\t",
            F.first(F.col("cluster_id").cast("string")),
            F.array_join(F.array_sort(F.collect_list("x")).getField("e"), " "),
        ).alias("line")
    )


def write_centroid_lines(values: DataFrame, path: str) -> None:
    centroid_lines(values).select("line").write.mode("overwrite").text(path)


def read_centroid_lines(spark: SparkSession, path: str) -> DataFrame:
    """(cluster_id, line) of an exported text folder."""
    text = spark.read.text(path).withColumnRenamed("value", "line")
    return text.select(
        F.substring_index("line", "\t", 1).cast("int").alias("cluster_id"), "line"
    )


def parse_centroid_lines(lines: DataFrame) -> DataFrame:
    """Exported lines back to (cluster_id, doc_id, value)."""
    body = F.substring_index(F.col("line"), "\t", -1)
    entries = lines.select(
        F.substring_index("line", "\t", 1).cast("int").alias("cluster_id"),
        F.explode(F.split(body, " ")).alias("e"),
    ).where(F.col("e") != "")
    return entries.select(
        "cluster_id",
        F.substring_index("e", ":", 1).cast("long").alias("doc_id"),
        F.substring_index("e", ":", -1).cast("double").alias("value"),
    )
