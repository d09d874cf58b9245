"""Session helpers: scratch locations, size-checked broadcasts and table loading."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Row counts below which a derived side is small enough to ship to every task.
SMALL_SIDE_ROWS = 2_000_000


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``).

    Where it is unset, a session that runs in one process gets a new temporary folder; on a
    cluster, whose machines would not see each other's files, that is an error.
    """
    context = spark.sparkContext
    root = context.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root and re.fullmatch(r"local(\[.*\])?", context.master):
        context.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        root = context.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a folder that all machines share")
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/wordweave/{name}-{uuid.uuid4().hex}"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def row_count_at_most(df: DataFrame, limit: int) -> bool:
    """True when ``df`` has at most ``limit`` rows; stops reading once it knows."""
    return df.limit(limit + 1).count() <= limit


def broadcast_if_small(df: DataFrame, limit: int = SMALL_SIDE_ROWS) -> DataFrame:
    """Hint a broadcast only after checking the side's row count against ``limit``.

    Larger sides stay as they are, so the planner shuffles both sides (and adaptive
    execution can still split skewed partitions).
    """
    return F.broadcast(df) if row_count_at_most(df, limit) else df


def collect_small(df: DataFrame, limit: int, what: str) -> list:
    """Collect a relation whose size is bounded by a parameter (k centroids, a label set).

    Raises when the bound is exceeded instead of pulling an unbounded result to the driver.
    """
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"{what} has more than {limit} rows; refusing to collect it")
    return rows


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the cluster's file system (HDFS, object store, local)."""
    fs, p = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below ``path`` (empty when it does not exist)."""
    fs, p = _hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a fresh folder below the checkpoint root and read it back.

    This cuts the lineage (a lost executor re-reads the files instead of recomputing the
    plan) and, unlike an eager RDD checkpoint, computes the input only once.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def bucketed_table(df: DataFrame, name: str, columns, buckets: int | None = None) -> DataFrame:
    """Store ``df`` as a table bucketed and sorted by ``columns`` below the checkpoint root.

    Scans of the table report hash partitioning on those columns, so aggregations and
    joins on them run without shuffling the table again.
    """
    spark = df.sparkSession
    cols = [columns] if isinstance(columns, str) else list(columns)
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = scratch_path(spark, name)
    table = f"{name.replace('-', '_')}_{uuid.uuid4().hex[:12]}"
    # Repartitioning on the bucket columns first makes each task write exactly one bucket
    # file instead of one file per bucket.
    df.repartition(n, *cols).write.bucketBy(n, *cols).sortBy(*cols).option("path", path).saveAsTable(table)
    return spark.table(table)


def spread(df: DataFrame, key: str | None = None) -> DataFrame:
    """Repartition a relation that arrives in fewer partitions than the cluster has cores.

    Large inputs are already split by the file scan and pass through unchanged; a small,
    CPU-heavy input (one row group of long texts) would otherwise run in a single task.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    n = max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return df.repartition(n, key) if key else df.repartition(n)
