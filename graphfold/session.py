"""Session helpers: parallelism for small inputs and lineage cuts."""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

#: Setting by which Spark deletes a query's shuffle files at its end.
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def spread(df: DataFrame, key: str | None = None) -> DataFrame:
    """Give CPU-heavy per-row work at least one task per core.

    Large inputs already arrive in many file splits and are returned as they
    are.  A small input that lands in fewer partitions than the cluster has
    cores (a handful of big documents in one Parquet row group, say) is
    hash-partitioned so that parsing runs in parallel.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    if key is not None:
        return df.repartition(cores, key)
    return df.repartition(cores)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from the running context or from 'spark.checkpoint.dir'.  Only a
    local session without one gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="graphfold-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise df in the checkpoint folder and return a plan that reads it back.

    Written as Parquet: columnar files are quicker to write and read than
    serialised checkpoint rows, and scans of them prune columns.
    """
    path = scratch_path(df.sparkSession, "lineage")
    made = _copies.get()
    if made is not None:
        made.append(path)
    return write_and_read(df, path)


_copies: ContextVar[list[str] | None] = ContextVar("copies", default=None)


@contextmanager
def copies_dropped(spark: SparkSession) -> Iterator[None]:
    """Delete, at the end of the block, the copies that cut_lineage made in it.

    For steps whose result is written before the block ends; nothing read
    later may depend on the copies.
    """
    made: list[str] = []
    token = _copies.set(made)
    try:
        yield
    finally:
        _copies.reset(token)
        for name in made:
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(name)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint folder, for tables a job writes."""
    import uuid

    base = checkpoint_dir(spark)
    return os.path.join(base, "graphfold", f"{name}-{uuid.uuid4().hex}")


def materialize(df: DataFrame, name: str, sort_by: list[str] | None = None) -> DataFrame:
    """Write df as Parquet below the checkpoint folder and read it back.

    Used for a table that several branches of one plan read (the parsed
    graph, say): it is computed once, later scans get column pruning and
    filter pushdown, and a lost executor re-reads files instead of
    recomputing the parse.  sort_by orders rows within each file so that
    filters on those columns skip row groups.
    """
    return write_and_read(df, scratch_path(df.sparkSession, name), sort_by)


def write_and_read(df: DataFrame, path: str, sort_by: list[str] | None = None) -> DataFrame:
    """Write df as Parquet at a new path and return a DataFrame reading it.

    The shuffle files of the write are deleted once it has ended, since
    nothing reads them again.
    """
    out = df.sortWithinPartitions(*sort_by) if sort_by else df
    conf = df.sparkSession.conf
    before = conf.get(DROP_SHUFFLES, "false")
    conf.set(DROP_SHUFFLES, "true")
    try:
        out.write.mode("errorifexists").parquet(path)
    finally:
        conf.set(DROP_SHUFFLES, before)
    return df.sparkSession.read.parquet(path)
