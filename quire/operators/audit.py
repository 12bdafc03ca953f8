"""Stage events: an append-only audit table and summaries of stored events.

A run records START, then COMPLETE (with a row count) or FAIL, per stage,
under one run id.  Summaries tolerate repeated and late-stored events: they
aggregate per run or per (run, stage) and never depend on storage order.
"""

from __future__ import annotations

import contextlib
import datetime as dt
import uuid
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

EVENT_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("job_name", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("namespace", T.StringType()),
    T.StructField("producer", T.StringType()),
])

ENDINGS = ("COMPLETE", "FAIL")


def event_instant(event_time: Column) -> Column:
    """ISO-8601 text with an offset, read as a UTC instant."""
    return F.try_to_timestamp(event_time)


class StageRecorder:
    """Appends stage events of one run to the audit table at ``audit_path`` (never overwrites)."""

    def __init__(self, spark: SparkSession, audit_path: str, namespace: str = "quire",
                 producer: str = "quire", run_id: str | None = None):
        self.spark = spark
        self.audit_path = audit_path
        self.namespace = namespace
        self.producer = producer
        self.run_id = run_id or str(uuid.uuid4())
        self._last: dt.datetime | None = None

    def _now(self) -> dt.datetime:
        now = dt.datetime.now(dt.timezone.utc)
        if self._last is not None and now <= self._last:
            now = self._last + dt.timedelta(microseconds=1)
        self._last = now
        return now

    def emit(self, job_name: str, event_type: str, row_count: int | None = None) -> None:
        row = (self.run_id, job_name, event_type, self._now(), row_count, self.namespace, self.producer)
        self.spark.createDataFrame([row], EVENT_SCHEMA).coalesce(1).write.mode("append").parquet(self.audit_path)

    @contextlib.contextmanager
    def stage(self, job_name: str) -> Iterator[dict]:
        """Record START, run the body, then COMPLETE with ``out['row_count']`` or FAIL and re-raise."""
        out: dict = {"row_count": None}
        self.emit(job_name, "START")
        try:
            yield out
        except BaseException:
            self.emit(job_name, "FAIL")
            raise
        self.emit(job_name, "COMPLETE", out["row_count"])

    def events(self) -> DataFrame:
        return (self.spark.read.schema(EVENT_SCHEMA).parquet(self.audit_path)
                .where(F.col("run_id") == self.run_id))


def _count_preference() -> list[Column]:
    """Among events equal in time and type, prefer a stated row count, then the largest."""
    return [F.col("row_count").isNull().alias("_no_count"), (-F.col("row_count")).alias("_neg_count")]


def stage_durations(events: DataFrame) -> DataFrame:
    """Per (run, stage) with a START: start, first ending not before it, outcome, seconds, rows."""
    ev = events.select("run_id", "job_name", "event_type", event_instant(F.col("event_time")).alias("ts"),
                       "row_count")
    keys = ["run_id", "job_name"]
    starts = ev.where(F.col("event_type") == "START").groupBy(*keys).agg(F.min("ts").alias("started_at"))
    ends = (ev.where(F.col("event_type").isin(*ENDINGS)).join(starts, keys)
            .where(F.col("ts") >= F.col("started_at"))
            .groupBy(*keys).agg(F.min_by(F.struct("ts", "event_type", "row_count"),
                                         F.struct("ts", "event_type", *_count_preference())).alias("end")))
    return (starts.join(ends, keys, "left").select(
        *keys, "started_at", F.col("end.ts").alias("ended_at"),
        F.coalesce(F.col("end.event_type"), F.lit("OPEN")).alias("outcome"),
        ((F.unix_micros(F.col("end.ts")) - F.unix_micros("started_at")) / F.lit(1_000_000.0)).alias("seconds"),
        F.when(F.col("end.event_type") == "COMPLETE", F.col("end.row_count")).alias("row_count")))


def run_status(events: DataFrame, stages: tuple[str, ...], first_stage: str) -> DataFrame:
    """One row per run: span, FAILED/COMPLETED/INCOMPLETE, failed stage, completed stages, rows of the first stage."""
    ev = events.select("run_id", "job_name", "event_type", event_instant(F.col("event_time")).alias("ts"),
                       "row_count")
    fail = F.col("event_type") == "FAIL"
    done = F.col("event_type") == "COMPLETE"
    first_done = done & (F.col("job_name") == first_stage)
    agg = ev.groupBy("run_id").agg(
        F.min("ts").alias("started_at"),
        F.max("ts").alias("last_event_at"),
        F.count_if(fail).alias("_fails"),
        F.min_by(F.when(fail, F.col("job_name")), F.when(fail, F.col("ts"))).alias("failed_stage"),
        F.count_distinct(F.when(done, F.col("job_name"))).cast("int").alias("completed_stages"),
        F.count_distinct(F.when(done & F.col("job_name").isin(*stages), F.col("job_name"))).alias("_core"),
        F.min_by(F.when(first_done, F.col("row_count")),
                 F.when(first_done, F.struct("ts", *_count_preference()))).alias("rows_ingested"),
    )
    status = (F.when(F.col("_fails") > 0, F.lit("FAILED"))
              .when(F.col("_core") == len(stages), F.lit("COMPLETED")).otherwise(F.lit("INCOMPLETE")))
    return agg.select("run_id", "started_at", "last_event_at", status.alias("status"), "failed_stage",
                      "completed_stages", "rows_ingested")
