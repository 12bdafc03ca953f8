"""Topic jobs: decode and validate submission messages, in batch or as a stream.

Consumers read the topic from its earliest offset (Kafka, or stored records
offline) with Structured Streaming.  Valid records are appended to Bronze,
malformed and rejected ones go to a quarantine with the raw payload and a
reason.  Both sinks are written per micro-batch id, so with the checkpointed
offsets a restart neither loses nor repeats a record.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quire.operators import contract as ct
from quire.operators import payloads
from quire.operators.lakehouse import run_instant
from quire.plans.books import CHECKED_SUBMISSIONS_SQL, CONTRACT_FIELDS, IS_VALID_SQL, book_contract
from quire.session import run_folder
from quire.sources.tables import read_table, table_path
from quire.streaming import sinks
from quire.streaming.topic import kafka_messages, stored_messages

log = logging.getLogger(__name__)

MESSAGES = "submission_messages"
FIELD_TYPES = [payloads.FieldType(f, "bigint" if f == "book_id" else "int" if f == "publication_year" else "string")
               for f in CONTRACT_FIELDS]

BRONZE_SCHEMA = T.StructType(
    [T.StructField("message_id", T.LongType())]
    + [T.StructField(f.name, T.LongType() if f.kind == "bigint" else T.IntegerType() if f.kind == "int"
                     else T.StringType()) for f in FIELD_TYPES]
    + [T.StructField("ingestion_time", T.TimestampType())])
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("message_id", T.LongType()), T.StructField("status", T.StringType()),
    T.StructField("payload", T.BinaryType()), T.StructField("reason", T.StringType())])
GOLD_SCHEMA = T.StructType([T.StructField("category", T.StringType()), T.StructField("language", T.StringType()),
                            T.StructField("number_of_books", T.LongType())])


def read_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, MESSAGES)


def classify(messages: DataFrame, keep: list[str]) -> DataFrame:
    """Decode, type and validate records: status is 'malformed', 'rejected' or 'valid', with a reason."""
    decoded = payloads.decode(messages, "payload", FIELD_TYPES, keep)
    checked = ct.annotate(decoded, book_contract())
    status = (F.when(~F.col("decodable"), F.lit("malformed"))
              .when(F.size("failed_fields") > 0, F.lit("rejected")).otherwise(F.lit("valid")))
    reason = (F.when(~F.col("decodable"), F.lit("payload is not a UTF-8 JSON object"))
              .otherwise(F.concat_ws("; ", F.when(F.size("type_errors") > 0,
                                                  F.concat(F.lit("type errors: "), F.array_join("type_errors", ", "))),
                                     F.when(F.col("error") != "", F.col("error")))))
    return checked.withColumns({"status": status, "reason": reason})


def contract_type_coercion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's payload decoded and coerced to the ten contract types, with type errors."""
    return payloads.decode(read_messages(spark, tables_dir), "payload", FIELD_TYPES, ["message_id"])


def drop_redelivered_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first delivery of each distinct (key, payload bytes), with the delivery count."""
    return payloads.first_deliveries(read_messages(spark, tables_dir), "msg_key", "payload",
                                     ["message_id", "topic_partition", "partition_offset", "published_at"],
                                     "published_at", "message_id")


def consume(spark: SparkSession, stream: DataFrame, work_dir: str) -> tuple[str, str]:
    """Run the consumer over everything available; returns (bronze, quarantine) sink paths."""
    bronze, quarantine = f"{work_dir}/bronze", f"{work_dir}/quarantine"
    keep = ["message_id", "payload"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        at = run_instant()
        checked = classify(batch, keep)
        checked.persist()
        try:
            sinks.write_batch(checked.where(F.col("status") == "valid").select(
                "message_id", *CONTRACT_FIELDS, F.lit(at).cast("timestamp").alias("ingestion_time")), bronze, batch_id)
            sinks.write_batch(checked.where(F.col("status") != "valid").select(
                "message_id", "status", "payload", "reason"), quarantine, batch_id)
        finally:
            checked.unpersist()

    sinks.run_until_caught_up(stream, handle, f"{work_dir}/_checkpoint")
    return bronze, quarantine


def consumed_outcomes(spark: SparkSession, bronze: str, quarantine: str) -> DataFrame:
    valid = sinks.read_sink(spark, bronze, BRONZE_SCHEMA).select("message_id", F.lit("valid").alias("status"), "book_id")
    other = sinks.read_sink(spark, quarantine, QUARANTINE_SCHEMA).select(
        "message_id", "status", F.lit(None).cast("bigint").alias("book_id"))
    return valid.unionByName(other)


def consume_kafka_topic(spark: SparkSession, topic_name: str, kafka_options: dict[str, str], work_dir: str) -> DataFrame:
    """Consume a broker's topic from where the last run under ``work_dir`` stopped; one outcome row per record so far."""
    return consumed_outcomes(spark, *consume(spark, kafka_messages(spark, topic_name, kafka_options), work_dir))


def consume_submission_topic(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Consume the stored topic from the earliest offset into Bronze and quarantine; one outcome row per record."""
    work = work_dir or run_folder(spark, "consume_submission_topic")
    bronze, quarantine = consume(spark, stored_messages(spark, table_path(tables_dir, MESSAGES)), work)
    outcomes = consumed_outcomes(spark, bronze, quarantine)
    report_delivery(read_messages(spark, tables_dir).count(), outcomes.count())
    return outcomes


def report_delivery(expected: int, consumed: int) -> tuple[int, int, bool]:
    complete = consumed == expected
    if not complete:
        log.warning("delivery shortfall: expected %d records, consumed %d", expected, consumed)
    return expected, consumed, complete


def delivery_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records on the topic against records the consumer stored, flagging a shortfall."""
    work = run_folder(spark, "delivery_check")
    bronze, quarantine = consume(spark, stored_messages(spark, table_path(tables_dir, MESSAGES)), work)
    row = report_delivery(read_messages(spark, tables_dir).count(),
                          consumed_outcomes(spark, bronze, quarantine).count())
    return spark.createDataFrame([row], "expected bigint, consumed bigint, complete boolean")


def count_deliveries(messages: DataFrame) -> DataFrame:
    """Distinct deliveries for each ``kind``, a valid record's (category, language); other records have none.

    Redeliveries go first: each delivery is decoded once, by the task that keeps its digest, however few files the topic has.
    Records that aren't valid stay as one group, as a filter on the status would be moved down and decode once more.
    """
    once = (messages.select("payload", F.unhex(payloads.delivery_key("msg_key", "payload")).alias("_delivery"))
            .dropDuplicates(["_delivery"]))
    kind = F.when(F.col("status") == "valid", F.struct("category", "language"))
    return classify(once, ["payload"]).groupBy(kind.alias("kind")).agg(F.count(F.lit(1)).alias("number_of_books"))


def stream_gold_counts(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Books per (category, language) kept current from the topic; redeliveries count once."""
    work = work_dir or run_folder(spark, "stream_gold_counts")
    counts = count_deliveries(stored_messages(spark, table_path(tables_dir, MESSAGES)))
    result = f"{work}/gold"

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.where("kind IS NOT NULL").select("kind.*", "number_of_books").write.mode("overwrite").parquet(result)

    sinks.run_until_caught_up(counts, handle, f"{work}/_checkpoint", output_mode="complete")
    return sinks.read_sink(spark, result, GOLD_SCHEMA)


# Expected-result SQL (DuckDB): first delivery of each (msg_key, payload).
FIRST_DELIVERIES_SQL = """
SELECT arg_min(message_id, (published_at, message_id)) AS message_id,
       arg_min(topic_partition, (published_at, message_id)) AS topic_partition,
       arg_min(partition_offset, (published_at, message_id)) AS partition_offset,
       min(published_at) AS published_at, count(*) AS deliveries
FROM submission_messages GROUP BY msg_key, payload
"""
TOPIC_RECORD_COUNT_SQL = """
SELECT count(*) AS expected, count(*) AS consumed, true AS complete FROM submission_messages
"""


def _coerced_field_sql(name: str, kind: str) -> str:
    """DuckDB: one contract field typed from the JSON text ``s`` (null when missing or wrongly typed)."""
    path = f"'$.{name}'"
    if kind == "string":
        return f"CASE WHEN json_type(s, {path}) = 'VARCHAR' THEN json_extract_string(s, {path}) END"
    target = "BIGINT" if kind == "bigint" else "INTEGER"
    num = f"TRY_CAST(json_extract(s, {path}) AS DOUBLE)"
    text = f"json_extract_string(s, {path})"
    return (f"TRY_CAST(CASE WHEN json_type(s, {path}) IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(s, {path}) AS BIGINT)"
            f" WHEN json_type(s, {path}) = 'DOUBLE' AND {num} = floor({num}) AND abs({num}) < 9.2e18"
            f" THEN CAST({num} AS BIGINT)"
            f" WHEN json_type(s, {path}) = 'VARCHAR' AND regexp_full_match({text}, '-?[0-9]+')"
            f" THEN TRY_CAST({text} AS BIGINT) END AS {target})")


# Expected-result SQL (DuckDB): payloads decoded and coerced to the contract types.
TYPED_PAYLOADS_SQL = f"""
WITH m AS (SELECT message_id, try(decode(payload)) AS s FROM submission_messages),
v AS (SELECT message_id, CASE WHEN coalesce(json_valid(s), false) THEN s END AS s FROM m),
j AS (SELECT message_id, CASE WHEN json_type(s) = 'OBJECT' THEN s END AS s,
             coalesce(json_type(s) = 'OBJECT', false) AS decodable FROM v),
t AS (SELECT message_id, decodable,
             {", ".join(f"CASE WHEN decodable THEN {_coerced_field_sql(f.name, f.kind)} END AS {f.name}" for f in FIELD_TYPES)}
      FROM j)
SELECT message_id, decodable, {", ".join(f.name for f in FIELD_TYPES)},
       CASE WHEN decodable THEN list_filter([{", ".join(f"CASE WHEN {f.name} IS NULL THEN '{f.name}' END" for f in FIELD_TYPES)}],
                                            lambda x: x IS NOT NULL) END AS type_errors
FROM t
"""

# Expected-result SQL (DuckDB): each record's outcome, and Gold counts of distinct valid deliveries.
CHECKED_RECORDS_SQL = CHECKED_SUBMISSIONS_SQL.replace(
    "FROM book_submissions",
    f"FROM (SELECT t.*, m.msg_key, m.payload, m.published_at FROM ({TYPED_PAYLOADS_SQL}) t JOIN submission_messages m USING (message_id))")
RECORD_OUTCOMES_SQL = f"""
SELECT message_id,
       CASE WHEN NOT decodable THEN 'malformed' WHEN NOT ({IS_VALID_SQL}) THEN 'rejected' ELSE 'valid' END AS status,
       CASE WHEN decodable AND {IS_VALID_SQL} THEN book_id END AS book_id
FROM ({CHECKED_RECORDS_SQL})
"""
DISTINCT_DELIVERY_GOLD_SQL = f"""
SELECT category, language, count(*) AS number_of_books
FROM (SELECT DISTINCT msg_key, payload, category, language FROM ({CHECKED_RECORDS_SQL})
      WHERE decodable AND {IS_VALID_SQL})
GROUP BY ALL
"""
