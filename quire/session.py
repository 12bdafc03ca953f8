"""Session helpers: shared working folders and stored intermediate results.

Jobs that write layers, sinks or checkpoints put them under the folder the
cluster names in ``spark.checkpoint.dir`` (shared storage on a cluster).  Without
that setting a local session uses a folder under its warehouse directory; on a
cluster the setting is required.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder for this session's checkpoints and work tables."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_quire_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def lasting_folder(spark: SparkSession, name: str) -> str:
    """The folder under the shared root that all runs have in common for ``name``."""
    return f"{shared_root(spark)}/quire/{name}"


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/quire/{job}/{uuid.uuid4().hex}"


def hadoop_path(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as it takes it."""
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), at


def path_exists(spark: SparkSession, path: str) -> bool:
    files, at = hadoop_path(spark, path)
    return files.exists(at)


@contextmanager
def listing_in_few_tasks(spark: SparkSession) -> Iterator[None]:
    """List folders in a few tasks for each core while this lasts.

    Spark lists every folder in a task of its own, up to 10,000; for thousands of small folders, starting the tasks takes
    far longer than the listing.
    """
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(setting)
    spark.conf.set(setting, min(int(before), 4 * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to the shared checkpoint folder (reliable checkpoint)."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over the session's cores when it arrives in fewer partitions.

    A small file with one row group is read by one task; row-wise work on it
    (validation, tokenising) would then use one core.  Inputs already split
    into at least ``defaultParallelism`` partitions, as large tables are,
    pass through without a shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
