"""Global ordering helpers that stay distributed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordweave.session import materialize

# monotonically_increasing_id() keeps the position within a partition in its low 33 bits.
_POSITION_BITS = 33


def number_rows(df: DataFrame, order: list[Column], name: str = "row_no") -> DataFrame:
    """Add consecutive 0-based numbers in the given global order.

    The rows are range-partitioned and sorted once, and that one sorted copy is stored with
    each row's partition and position.  Row numbers and partition sizes are both taken from
    the stored copy, so they always belong to the same partitioning.  Rows that tie in
    ``order`` are numbered in some order among themselves.
    """
    ordered = df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id())
    stored = materialize(ordered, "numbered-rows")
    part = F.shiftright("_id", _POSITION_BITS)
    sizes = stored.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    position = F.col("_id").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    # One row per partition of the sort, so this side is bounded by the task count.
    return (
        stored.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part")
        .withColumn(name, (position + F.col("_offset")).cast("long"))
        .drop("_part", "_id", "_offset")
    )
