"""Bounded samples of labelled rows, for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_texts(
    docs: DataFrame, labels: DataFrame, limit: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Texts of ``limit`` labelled rows at most, with their labels.

    The rows with the smallest hashes of their ids are taken, so the sample is spread over
    the whole table and the same on every run.  Because ``limit`` bounds the sampled
    labels, they are shipped to the tasks that scan the texts, which then stay in place.
    """
    sample = labels.where(F.col(id_col).isNotNull()).orderBy(F.xxhash64(id_col), id_col).limit(limit)
    return docs.select(id_col, F.col(text_col).alias("text")).join(F.broadcast(sample), id_col)
