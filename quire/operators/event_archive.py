"""Move an audit log's many small files into a compact archive with one folder for each month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quire.functions.dates import utc_month
from quire.operators.audit import event_instant
from quire.session import cut_lineage, path_exists

IDENTITY = ["run_id", "job_name", "event_type", "event_time"]


class LostEventError(RuntimeError):
    """An event of the log is not in the archive; the log's files still count."""


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table's own columns, without those of its folders; no rows before the first write."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames()) if path_exists(spark, path) else spark.createDataFrame([], schema)


def open_files(spark: SparkSession, log_dir: str, archive_dir: str, schema: T.StructType) -> list[str]:
    """Files of the log that no finished archiving has taken in."""
    done = {r["file"] for r in _read(spark, f"{archive_dir}/taken", T.StructType().add("file", "string")).collect()}
    return sorted(set(_read(spark, log_dir, schema).inputFiles()) - done)


def read_events(spark: SparkSession, log_dir: str, archive_dir: str, schema: T.StructType) -> DataFrame:
    """All events, archived or not; those of one identity may stand in both only while an archiving runs."""
    archived, files = _read(spark, f"{archive_dir}/events", schema), open_files(spark, log_dir, archive_dir, schema)
    return archived.unionByName(spark.read.schema(schema).parquet(*files)) if files else archived


def archive_events(spark: SparkSession, log_dir: str, archive_dir: str, schema: T.StructType) -> int:
    """Take all log files that exist now into the archive and return how many there were.

    Events equal in run, stage, type and time are kept once, with their row count if one has it.  Only months with new events
    are rewritten.  A file counts as taken once all its events are found in the archive; then its owner may delete it.
    Events appended meanwhile lie in other files and wait for the next archiving.
    """
    files = open_files(spark, log_dir, archive_dir, schema)
    if not files:
        return 0
    month = utc_month(event_instant(F.col("event_time")))
    new = cut_lineage(spark.read.schema(schema).parquet(*files).withColumn("month", month))
    months = [r[0] for r in new.select("month").distinct().collect()]
    old = _read(spark, f"{archive_dir}/events", T.StructType([*schema.fields, T.StructField("month", T.DateType())]))
    rows = old.where(F.col("month").isin(months)).unionByName(new)
    others = [c for c in schema.fieldNames() if c not in IDENTITY]
    once = cut_lineage(rows.groupBy("month", *IDENTITY).agg(F.max_by(F.struct(*others), F.coalesce("row_count", F.lit(-1))).alias("kept"))
                       .select(*IDENTITY, "kept.*", "month"))
    (once.repartition("month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month")
     .parquet(f"{archive_dir}/events"))
    lost = new.join(_read(spark, f"{archive_dir}/events", schema).select(*IDENTITY), IDENTITY, "left_anti").count()
    if lost:
        raise LostEventError(f"{lost} events of {log_dir} are not in {archive_dir}")
    spark.createDataFrame([(f,) for f in files], "file string").coalesce(1).write.mode("append").parquet(f"{archive_dir}/taken")
    return len(files)
