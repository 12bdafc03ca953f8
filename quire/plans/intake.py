"""Intake jobs: check the source, validate submissions, route and publish them."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators import contract as ct
from quire.operators.lakehouse import stamp
from quire.plans.books import (
    BROKEN_RULES_SQL, CHECKED_SUBMISSIONS_SQL, CONTRACT_FIELDS, ERROR_TEXT_SQL, FAILED_FIELDS_SQL, IS_VALID_SQL, SUBMISSION_COLUMNS_SQL,
    VALID_SUBMISSIONS_SQL, book_contract,
)
from quire.session import run_folder
from quire.sources import csv_files, topic
from quire.sources.precheck import SourceCheckError, describe_failure, inspect_source, report_frame, require_source
from quire.sources.tables import SUBMISSION_COLUMNS, SUBMISSION_SCHEMA, read_submissions, table_path
from quire.streaming import sinks

log = logging.getLogger(__name__)

SUBMISSIONS = "book_submissions"


def source_precheck(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report row count and missing contract columns of the submissions; raise when not usable."""
    path = table_path(tables_dir, SUBMISSIONS)
    report, _ = inspect_source(spark, path, CONTRACT_FIELDS)
    log.info("source %s: rows=%s missing=%s ok=%s", path, report.row_count, report.missing_columns, report.ok)
    if not report.ok:
        raise SourceCheckError(describe_failure(path, report))
    return report_frame(spark, report)


def contract_rule_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every submission row breaking the contract, with aligned failed fields and rules."""
    return ct.violations(read_submissions(spark, tables_dir), book_contract(), ["submission_id"])


def valid_submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows meeting the contract, all source columns unchanged."""
    return ct.valid_rows(read_submissions(spark, tables_dir), book_contract())


def rejected_submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows breaking the contract, unchanged, with failed fields and a readable error."""
    return ct.rejected_rows(read_submissions(spark, tables_dir), book_contract())


def validation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total, valid and rejected row counts of one intake run."""
    return ct.outcome_counts(read_submissions(spark, tables_dir), book_contract())


def rejection_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected rows per failing (field, rule) pair."""
    return ct.rule_breakdown(read_submissions(spark, tables_dir), book_contract())


def csv_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write submissions as headed CSV and read them back with the explicit schema."""
    folder = run_folder(spark, "csv_round_trip")
    marker = csv_files.write_csv(read_submissions(spark, tables_dir), folder)
    return csv_files.read_csv(spark, folder, SUBMISSION_SCHEMA, marker)


def bronze_ingestion_stamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid submissions stamped with one ingestion time for the run."""
    return stamp(valid_submissions(spark, tables_dir))


def publish_valid_rows(spark: SparkSession, valid: DataFrame, target: str, fmt: str = "text",
                       kafka_options: dict[str, str] | None = None, topic_name: str = "catalog.submissions") -> int:
    """Publish each valid row as one JSON message with the ten contract fields; returns the count."""
    return topic.publish(topic.to_messages(valid, CONTRACT_FIELDS), target, fmt, kafka_options, topic_name)


def publish_valid_submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every valid submission to the topic (a text sink offline) and return the messages."""
    target = run_folder(spark, "publish_valid_submissions")
    delivered = publish_valid_rows(spark, valid_submissions(spark, tables_dir), target)
    log.info("published %d messages to %s", delivered, target)
    return topic.read_published(spark, target)


def ingest_submissions(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                       publish_fmt: str = "text", kafka_options: dict[str, str] | None = None,
                       topic_name: str = "catalog.submissions") -> DataFrame:
    """Check the source, write valid and rejected tables, publish valid rows, report each row.

    The source is read and validated once: annotated rows are written to one
    table partitioned by ``route``, whose ``route=valid`` and
    ``route=rejected`` folders are the valid and rejected tables (see
    ``routed_rows``).  Publishing and the per-row report
    read the stored table, not the source.  Outputs go under ``work_dir``
    (a fresh shared folder by default): ``routed/`` and ``messages/``.  With ``publish_fmt='kafka'`` messages go to
    ``topic_name`` on the broker that ``kafka_options`` names (``kafka.bootstrap.servers``).
    """
    work = work_dir or run_folder(spark, "ingest_submissions")
    require_source(spark, table_path(tables_dir, SUBMISSIONS), CONTRACT_FIELDS)
    annotated = ct.annotate(read_submissions(spark, tables_dir), book_contract())
    route = F.when(F.size("failed_fields") == 0, F.lit("valid")).otherwise(F.lit("rejected"))
    (annotated.select(*SUBMISSION_COLUMNS, "failed_fields", "error", route.alias("route"))
     .write.mode("overwrite").partitionBy("route").parquet(f"{work}/routed"))
    stored_valid = routed_rows(spark, work, "valid").select(*SUBMISSION_COLUMNS)
    publish_valid_rows(spark, stored_valid, f"{work}/messages", publish_fmt, kafka_options, topic_name)
    routed = spark.read.parquet(f"{work}/routed")
    return routed.select("submission_id", (F.col("route") == "valid").alias("is_valid"), "failed_fields")


def routed_rows(spark: SparkSession, work_dir: str, route: str) -> DataFrame:
    """Rows ``ingest_submissions`` routed to ``route`` ('valid' or 'rejected'); the filter prunes to one folder."""
    return spark.read.parquet(f"{work_dir}/routed").where(F.col("route") == route).drop("route")

# Expected-result SQL (DuckDB) for the intake results, over the input tables as views.

CONTRACT_RULE_VIOLATIONS_SQL = (f"SELECT submission_id, {FAILED_FIELDS_SQL} AS failed_fields, {BROKEN_RULES_SQL} AS rules "
                                f"FROM ({CHECKED_SUBMISSIONS_SQL}) WHERE NOT ({IS_VALID_SQL})")
REJECTED_SUBMISSIONS_SQL = (f"SELECT {SUBMISSION_COLUMNS_SQL}, {FAILED_FIELDS_SQL} AS failed_fields, {ERROR_TEXT_SQL} AS error "
                            f"FROM ({CHECKED_SUBMISSIONS_SQL}) WHERE NOT ({IS_VALID_SQL})")
VALIDATION_SUMMARY_SQL = (f"SELECT count(*) AS total_rows, count_if({IS_VALID_SQL}) AS valid_rows, "
                          f"count_if(NOT ({IS_VALID_SQL})) AS rejected_rows FROM ({CHECKED_SUBMISSIONS_SQL})")
REJECTION_BREAKDOWN_SQL = f"""
SELECT p.field_name, p.rule, count(*) AS rejected_rows
FROM (SELECT unnest(list_zip({FAILED_FIELDS_SQL}, {BROKEN_RULES_SQL})) AS z FROM ({CHECKED_SUBMISSIONS_SQL})) t,
     LATERAL (SELECT t.z[1] AS field_name, t.z[2] AS rule) p
GROUP BY ALL
"""
VALID_SUBMISSIONS_ORACLE_SQL = VALID_SUBMISSIONS_SQL
CSV_ROUND_TRIP_SQL = f"SELECT {SUBMISSION_COLUMNS_SQL} FROM book_submissions"
SOURCE_PRECHECK_SQL = "SELECT count(*) AS row_count, []::VARCHAR[] AS missing_columns, count(*) > 0 AS ok FROM book_submissions"
INGEST_SUBMISSIONS_SQL = (f"SELECT submission_id, {IS_VALID_SQL} AS is_valid, {FAILED_FIELDS_SQL} AS failed_fields "
                          f"FROM ({CHECKED_SUBMISSIONS_SQL})")


def validate_stream(spark: SparkSession, stream: DataFrame, work_dir: str) -> tuple[str, str]:
    """Route a stream of submission rows to valid and rejected sinks under ``work_dir``, exactly once.

    Returns the (valid, rejected) sink paths; progress is kept in ``work_dir/_checkpoint``.
    """
    valid_sink, rejected_sink = f"{work_dir}/valid", f"{work_dir}/rejected"
    rules = book_contract()

    def handle(batch: DataFrame, batch_id: int) -> None:
        annotated = ct.annotate(batch, rules)
        annotated.persist()
        try:
            sinks.write_batch(annotated.where(F.size("failed_fields") == 0).select(*SUBMISSION_COLUMNS),
                              valid_sink, batch_id)
            sinks.write_batch(annotated.where(F.size("failed_fields") > 0)
                              .select(*SUBMISSION_COLUMNS, "failed_fields", "error"), rejected_sink, batch_id)
        finally:
            annotated.unpersist()

    sinks.run_until_caught_up(stream, handle, f"{work_dir}/_checkpoint")
    return valid_sink, rejected_sink


def stream_validate_submissions(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Validate submissions arriving as files; valid and rejected rows go to separate exactly-once sinks.

    Returns the valid sink's rows once all available input is processed.
    """
    work = work_dir or run_folder(spark, "stream_validate_submissions")
    stream = sinks.file_stream(spark, table_path(tables_dir, SUBMISSIONS), SUBMISSION_SCHEMA)
    valid_sink, _ = validate_stream(spark, stream, work)
    return sinks.read_sink(spark, valid_sink, SUBMISSION_SCHEMA)


def publisher_rejection_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per publisher (exact name; null is its own group): total, valid and rejected rows and the rejection rate.

    One hash aggregation with map-side partial counts, so a publisher sending
    a large share of all rows is pre-combined in every task.
    """
    rules = book_contract()
    coded = ct.with_codes(read_submissions(spark, tables_dir), rules)
    ok = rules.all_pass()
    return (coded.groupBy("publisher_name").agg(
        F.count(F.lit(1)).alias("total_rows"), F.count_if(ok).alias("valid_rows"), F.count_if(~ok).alias("rejected_rows"))
        .withColumn("rejection_rate", F.col("rejected_rows") / F.col("total_rows")))


# Expected-result SQL (DuckDB): rejection rates per publisher.
PUBLISHER_REJECTION_RATES_SQL = (
    f"SELECT publisher_name, count(*) AS total_rows, count_if({IS_VALID_SQL}) AS valid_rows, "
    f"count_if(NOT ({IS_VALID_SQL})) AS rejected_rows, count_if(NOT ({IS_VALID_SQL})) / count(*) AS rejection_rate "
    f"FROM ({CHECKED_SUBMISSIONS_SQL}) GROUP BY publisher_name")
