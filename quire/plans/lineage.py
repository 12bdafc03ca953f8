"""Lineage jobs over stored stage events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.dates import utc_month
from quire.operators import audit, event_archive
from quire.session import run_folder
from quire.sources.tables import read_table

STAGES = ("ingestion", "lakehouse", "quality_gate", "retrieval")


def stage_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each stage of each run took and how it ended."""
    return audit.stage_durations(read_table(spark, tables_dir, "lineage_events"))


def stage_run_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One status row per run, tolerant of repeated and late-stored events."""
    return audit.run_status(read_table(spark, tables_dir, "lineage_events"), STAGES, "ingestion")


def stage_report(events: DataFrame) -> DataFrame:
    """How each stage fared in each month: runs by outcome, and the median and longest duration of those that ended."""
    runs = audit.stage_durations(events)
    outcome = lambda name: F.count_if(F.col("outcome") == name)
    return (runs.groupBy(utc_month(F.col("started_at")).alias("month"), "job_name")
            .agg(F.count("*").alias("runs"), outcome("COMPLETE").alias("completed"), outcome("FAIL").alias("failed"),
                 outcome("OPEN").alias("open_runs"), F.median("seconds").alias("median_seconds"), F.max("seconds").alias("longest_seconds")))


def archive_stage_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive a log of daily appends by month and report from the archive how each stage fared."""
    work, events = run_folder(spark, "archive_stage_events"), read_table(spark, tables_dir, "lineage_events")
    day = F.date_from_unix_date(F.floor(F.unix_micros(audit.event_instant(F.col("event_time"))) / 86_400_000_000).cast("int"))
    events.withColumn("day", day).repartition("day").write.mode("append").partitionBy("day").parquet(f"{work}/log")
    event_archive.archive_events(spark, f"{work}/log", f"{work}/archive", events.schema)
    return stage_report(event_archive.read_events(spark, f"{work}/log", f"{work}/archive", events.schema))


# Expected-result SQL (DuckDB) over lineage_events.
_EVENTS_SQL = "SELECT DISTINCT run_id, job_name, event_type, CAST(event_time AS TIMESTAMPTZ) AS ts, row_count FROM lineage_events"
STAGE_DURATIONS_SQL = f"""
WITH ev AS ({_EVENTS_SQL}),
starts AS (SELECT run_id, job_name, min(ts) AS started_at FROM ev WHERE event_type = 'START' GROUP BY ALL),
ends AS (
  SELECT e.run_id, e.job_name, e.ts, e.event_type, e.row_count FROM ev e JOIN starts s USING (run_id, job_name)
  WHERE e.event_type IN ('COMPLETE', 'FAIL') AND e.ts >= s.started_at
  QUALIFY row_number() OVER (PARTITION BY e.run_id, e.job_name
                             ORDER BY e.ts, e.event_type, e.row_count IS NULL, e.row_count DESC) = 1)
SELECT s.run_id, s.job_name, s.started_at, e.ts AS ended_at, coalesce(e.event_type, 'OPEN') AS outcome,
       (epoch_us(e.ts) - epoch_us(s.started_at)) / 1000000.0 AS seconds,
       CASE WHEN e.event_type = 'COMPLETE' THEN e.row_count END AS row_count
FROM starts s LEFT JOIN ends e USING (run_id, job_name)
"""
STAGE_RUN_STATUS_SQL = f"""
WITH ev AS ({_EVENTS_SQL})
SELECT run_id, min(ts) AS started_at, max(ts) AS last_event_at,
  CASE WHEN count_if(event_type = 'FAIL') > 0 THEN 'FAILED'
       WHEN count(DISTINCT job_name) FILTER (WHERE event_type = 'COMPLETE'
            AND job_name IN ('ingestion', 'lakehouse', 'quality_gate', 'retrieval')) = 4 THEN 'COMPLETED'
       ELSE 'INCOMPLETE' END AS status,
  arg_min(job_name, ts) FILTER (WHERE event_type = 'FAIL') AS failed_stage,
  CAST(count(DISTINCT job_name) FILTER (WHERE event_type = 'COMPLETE') AS INTEGER) AS completed_stages,
  arg_min(row_count, (ts, row_count IS NULL, -row_count))
    FILTER (WHERE event_type = 'COMPLETE' AND job_name = 'ingestion') AS rows_ingested
FROM ev GROUP BY run_id
"""
STAGE_REPORT_SQL = f"""
SELECT CAST(date_trunc('month', started_at AT TIME ZONE 'UTC') AS DATE) AS month, job_name, count(*) AS runs,
       count_if(outcome = 'COMPLETE') AS completed, count_if(outcome = 'FAIL') AS failed, count_if(outcome = 'OPEN') AS open_runs,
       median(seconds) AS median_seconds, max(seconds) AS longest_seconds
FROM ({STAGE_DURATIONS_SQL}) GROUP BY ALL
"""
