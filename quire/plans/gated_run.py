"""The whole book pipeline as one job: ingestion, layers, quality gate, question answering.

Each stage is recorded in an append-only audit table (START, then COMPLETE
with its row count or FAIL) under one run id.  A failed stage stops the run:
later stages are reported SKIPPED and never start.  The gate checks the
layers built in this run and answers are written only when it passes.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators import audit
from quire.operators import quality as q
from quire.plans import intake, library_search, quality
from quire.plans.books import SILVER_SQL, VALID_SUBMISSIONS_SQL
from quire.plans.lakehouse import refresh_layers
from quire.session import lasting_folder, run_folder
from quire.sources import layers
from quire.sources.tables import SUBMISSION_COLUMNS

log = logging.getLogger(__name__)

# The audit table that all runs append to, unless another path is given.
AUDIT = "stage_events"
STAGES = ("ingestion", "lakehouse", "quality_gate", "retrieval")


def run_pipeline(spark: SparkSession, tables_dir: str, work_dir: str, audit_path: str) -> tuple[list[tuple], str]:
    """Run the stages in order; returns ([(stage, status, row_count)], run_id)."""
    recorder = audit.StageRecorder(spark, audit_path, namespace="quire.books", producer="quire.plans.gated_run")
    results: list[tuple] = []
    failed = False
    state: dict = {}

    def ingestion(out: dict) -> None:
        intake.ingest_submissions(spark, tables_dir, f"{work_dir}/ingest")
        state["valid"] = intake.routed_rows(spark, f"{work_dir}/ingest", "valid").select(*SUBMISSION_COLUMNS)
        out["row_count"] = state["valid"].count()

    def lakehouse(out: dict) -> None:
        built = refresh_layers(spark, state["valid"], f"{work_dir}/layers")
        state["layers"] = built
        out["row_count"] = built.silver_rows

    def quality_gate(out: dict) -> None:
        built = state["layers"]
        results_df = q.run_suite({
            "bronze": layers.read_layer(spark, built.bronze_path),
            "silver": layers.read_layer(spark, built.silver_path),
            "gold": layers.read_layer(spark, built.gold_path),
        }, quality.layer_checks())
        verdict_path = f"{work_dir}/verdict"
        q.write_verdict(q.verdict(results_df), verdict_path)
        got = q.require_passed(spark, verdict_path)
        out["row_count"] = got["checks_passed"]

    def retrieval(out: dict) -> None:
        q.require_passed(spark, f"{work_dir}/verdict")
        answers = library_search.answers_from_gold(layers.read_layer(spark, state["layers"].gold_path),
                                                   library_search.questions(spark, tables_dir))
        answers.write.mode("overwrite").json(f"{work_dir}/answers")
        out["row_count"] = spark.read.json(f"{work_dir}/answers").count()

    bodies = {"ingestion": ingestion, "lakehouse": lakehouse, "quality_gate": quality_gate, "retrieval": retrieval}
    for stage in STAGES:
        if failed:
            results.append((stage, "SKIPPED", None))
            continue
        try:
            with recorder.stage(stage) as out:
                bodies[stage](out)
            results.append((stage, "COMPLETE", out["row_count"]))
        except Exception as exc:
            log.warning("stage %s failed: %s", stage, exc)
            results.append((stage, "FAIL", None))
            failed = True
    return results, recorder.run_id


def gated_books_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per stage: COMPLETE or FAIL for stages that ran, SKIPPED after a failure."""
    work = run_folder(spark, "gated_books_run")
    results, _ = run_pipeline(spark, tables_dir, work, lasting_folder(spark, AUDIT))
    return spark.createDataFrame(results, "stage string, status string, row_count bigint")


def record_stage_events(spark: SparkSession, tables_dir: str, audit_path: str | None = None) -> DataFrame:
    """The audit rows one gated run appended (earlier rows of the table stay as they were)."""
    work = run_folder(spark, "record_stage_events")
    path = audit_path or lasting_folder(spark, AUDIT)
    _, run_id = run_pipeline(spark, tables_dir, work, path)
    return (spark.read.schema(audit.EVENT_SCHEMA).parquet(path).where(F.col("run_id") == run_id)
            .select("run_id", "job_name", "event_type", "event_time", "row_count"))


# Expected-result SQL (DuckDB): each stage's status and row count, following this run's verdict.
STAGE_OUTCOMES_SQL = f"""
WITH v AS ({quality.VERDICT_SQL})
SELECT 'ingestion' AS stage, 'COMPLETE' AS status, (SELECT count(*) FROM ({VALID_SUBMISSIONS_SQL})) AS row_count
UNION ALL SELECT 'lakehouse', 'COMPLETE', (SELECT count(*) FROM ({SILVER_SQL}))
UNION ALL SELECT 'quality_gate', CASE WHEN all_passed THEN 'COMPLETE' ELSE 'FAIL' END,
                 CASE WHEN all_passed THEN CAST(checks_passed AS BIGINT) END FROM v
UNION ALL SELECT 'retrieval', CASE WHEN all_passed THEN 'COMPLETE' ELSE 'SKIPPED' END,
                 CASE WHEN all_passed THEN (SELECT count(*) FROM search_questions) END FROM v
"""
