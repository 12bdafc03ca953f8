"""Questions about the catalogue over time and across its sources: identities, histories, open rejections, audits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.functions.dates import strict_date
from quire.operators import contract as ct
from quire.operators.components import components
from quire.operators.payloads import first_deliveries
from quire.plans.books import (
    CHECKED_SUBMISSIONS_SQL, CONTRACT_FIELDS, FAILED_FIELDS_SQL, IS_VALID_SQL, VALID_SUBMISSIONS_SQL, book_contract,
)
from quire.plans.corrections import read_updates
from quire.plans.lakehouse import valid_rows
from quire.plans.messages import CHECKED_RECORDS_SQL, classify, read_messages
from quire.session import cut_lineage
from quire.sources.tables import read_submissions

COMPARED_FIELDS = [f for f in CONTRACT_FIELDS if f not in ("book_id", "submission_date")]
# Java's Unicode white space; ISBNs are compared without it and without hyphens.
ISBN_FILLERS = r"(?U)[\s\-]"


def plain_isbn(isbn: Column) -> Column:
    return F.nullif(F.lower(F.regexp_replace(isbn, ISBN_FILLERS, "")), F.lit(""))


def resolve_book_identities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per book_id of the valid submissions with the lowest book_id it shares ISBNs with, over any chain.

    Books meet at their ISBNs: each links to the lowest book_id that carries the same one, so a much-used ISBN gives one
    link per book, not one per pair.
    """
    pairs = valid_rows(spark, tables_dir).select("book_id", plain_isbn(F.col("isbn")).alias("isbn")).distinct()
    lowest = pairs.where("isbn is not null").groupBy("isbn").agg(F.min("book_id").alias("b"))
    links = pairs.join(lowest, "isbn").select(F.col("book_id").alias("a"), "b")
    groups = components(links).select(F.col("node").alias("book_id"), "component")
    named = (pairs.join(groups, "book_id", "left")
             .withColumn("canonical_book_id", F.coalesce("component", "book_id")).drop("component"))
    books = named.select("canonical_book_id", "book_id").distinct().groupBy("canonical_book_id").agg(F.count("*").alias("group_size"))
    isbns = (named.select("canonical_book_id", "isbn").distinct().groupBy("canonical_book_id")
             .agg(F.count("isbn").alias("isbn_count")))
    return (named.select("book_id", "canonical_book_id").distinct().join(books, "canonical_book_id")
            .join(isbns, "canonical_book_id").select("book_id", "canonical_book_id", "group_size", "isbn_count"))


def outstanding_rejections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Books whose last rejected submission no later valid submission or correction has put right."""
    checked = ct.annotate(read_submissions(spark, tables_dir), book_contract()).where("book_id > 0")
    rejected = checked.where(F.size("failed_fields") > 0)
    shown = F.struct("submission_id", "received_at", "source_file", "publisher_name", "failed_fields")
    last = rejected.groupBy("book_id").agg(F.max_by(shown, F.struct("received_at", "submission_id")).alias("last"),
                                           F.count_distinct("submission_id").alias("rejected_rows"))
    good = (checked.where(F.size("failed_fields") == 0).select("book_id", F.col("received_at").alias("at"))
            .union(read_updates(spark, tables_dir).where("book_id is not null").select("book_id", "changed_at"))
            .groupBy("book_id").agg(F.max("at").alias("good_at")))
    return (last.join(good, "book_id", "left").where("good_at is null or good_at < last.received_at")
            .select("book_id", "last.*", "rejected_rows"))


def rebuild_book_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every book: what its record said, from when until when, by submission or correction.

    Of records at one instant the correction with the highest id counts, or else the submission; a version starts when any
    field differs from the record before.
    """
    fields = [f for f in CONTRACT_FIELDS if f != "book_id"]
    submitted = valid_rows(spark, tables_dir).select(
        "book_id", F.col("received_at").alias("valid_from"), F.lit(0).alias("order"), F.col("submission_id").alias("id"),
        *[strict_date(F.col(f)).alias(f) if f == "submission_date" else F.col(f) for f in fields])
    corrected = read_updates(spark, tables_dir).where("book_id is not null").select(
        "book_id", "changed_at", F.lit(1), "change_id", *fields)
    record = F.struct(*fields)
    at_instant = (submitted.union(corrected).groupBy("book_id", "valid_from")
                  .agg(F.max_by(F.struct("order", record.alias("record")), F.struct("order", "id")).alias("r")))
    in_time = Window.partitionBy("book_id").orderBy("valid_from")
    opened = (at_instant.withColumn("before", F.lag("r.record").over(in_time))
              .where(F.col("before").isNull() | ~F.col("r.record").eqNullSafe(F.col("before"))))
    return opened.select("book_id", F.row_number().over(in_time).alias("version"), "valid_from",
                         F.lead("valid_from").over(in_time).alias("valid_to"),
                         F.when(F.col("r.order") == 1, "correction").otherwise("submission").alias("source"), "r.record.*")


def books_on_topic(messages: DataFrame) -> DataFrame:
    """The newest valid record of each book; of redelivered records only the first delivery counts."""
    first = first_deliveries(messages, "msg_key", "payload", ["message_id", "published_at", "payload"], "published_at", "message_id")
    # Stored once: decoding and validation are long expressions, which an aggregate on top would repeat per field.
    checked = cut_lineage(classify(first, ["message_id", "published_at", "payload"])
                          .select("status", *CONTRACT_FIELDS, "message_id", "published_at"))
    valid = checked.where("status = 'valid'")
    row = F.struct(*[f for f in CONTRACT_FIELDS if f != "book_id"], "message_id", "published_at")
    return valid.groupBy("book_id").agg(F.max_by(row, F.struct("published_at", "message_id")).alias("r")).select("book_id", "r.*")


def audit_topic_against_intake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Books whose newest record on the topic is missing or differs from their newest valid submission."""
    fields = F.struct(*COMPARED_FIELDS).alias("fields")
    newest = F.max_by(F.struct("submission_id", fields), F.struct("received_at", "submission_id")).alias("intake")
    intake = valid_rows(spark, tables_dir).groupBy("book_id").agg(newest)
    topic = books_on_topic(read_messages(spark, tables_dir)).select("book_id", F.struct("message_id", fields).alias("topic"))
    both = intake.join(topic, "book_id", "full_outer")
    unequal = [F.when(~F.col(f"intake.fields.{f}").eqNullSafe(F.col(f"topic.fields.{f}")), F.lit(f)) for f in COMPARED_FIELDS]
    missing = F.when(F.col("topic").isNull(), "missing_on_topic").when(F.col("intake").isNull(), "missing_in_intake")
    differing = F.when(missing.isNull(), F.array_compact(F.array(*unequal))).otherwise(F.array().cast("array<string>"))
    return (both.select("book_id", F.coalesce(missing, F.lit("different")).alias("finding"), differing.alias("differing_fields"),
                        "intake.submission_id", "topic.message_id")
            .where((F.col("finding") != "different") | (F.size("differing_fields") > 0)))


# Expected-result SQL (DuckDB) over the input tables as views.
OPEN_REJECTIONS_SQL = f"""
WITH c AS (SELECT *, {FAILED_FIELDS_SQL} AS failed_fields, {IS_VALID_SQL} AS ok FROM ({CHECKED_SUBMISSIONS_SQL}) WHERE book_id > 0),
good AS (SELECT book_id, received_at AS at FROM c WHERE ok UNION ALL SELECT book_id, changed_at FROM book_updates),
r AS (SELECT *, row_number() OVER (PARTITION BY book_id ORDER BY received_at DESC, submission_id DESC) AS n FROM c WHERE NOT ok)
SELECT book_id, submission_id, received_at, source_file, publisher_name, failed_fields,
       (SELECT count(DISTINCT submission_id) FROM r o WHERE o.book_id = r.book_id) AS rejected_rows
FROM r WHERE n = 1 AND NOT EXISTS (SELECT 1 FROM good g WHERE g.book_id = r.book_id AND g.at >= r.received_at)
"""
_FIELDS = ", ".join(f for f in CONTRACT_FIELDS if f not in ("book_id", "submission_date"))
BOOK_VERSIONS_SQL = f"""
WITH r AS (
  SELECT book_id, received_at AS moment, 0 AS kind, submission_id AS id, {_FIELDS},
         CAST(strptime(submission_date, '%Y-%m-%d') AS DATE) AS submission_date FROM ({VALID_SUBMISSIONS_SQL})
  UNION ALL SELECT book_id, changed_at, 1, change_id, {_FIELDS}, submission_date FROM book_updates WHERE book_id IS NOT NULL),
one AS (SELECT *, row({_FIELDS}, submission_date) AS rec FROM r
        QUALIFY row_number() OVER (PARTITION BY book_id, moment ORDER BY kind DESC, id DESC) = 1),
opened AS (SELECT *, lag(rec) OVER w AS old, row_number() OVER w AS n FROM one WINDOW w AS (PARTITION BY book_id ORDER BY moment))
SELECT book_id, CAST(row_number() OVER v AS INTEGER) AS version, moment AS valid_from, lead(moment) OVER v AS valid_to,
       CASE kind WHEN 1 THEN 'correction' ELSE 'submission' END AS source, {_FIELDS}, submission_date
FROM opened WHERE n = 1 OR rec IS DISTINCT FROM old WINDOW v AS (PARTITION BY book_id ORDER BY moment)
"""
_VALID_RECORDS_SQL = f"""
SELECT * FROM ({CHECKED_RECORDS_SQL}) WHERE decodable AND {IS_VALID_SQL}
QUALIFY row_number() OVER (PARTITION BY msg_key, payload ORDER BY published_at, message_id) = 1
"""
BOOKS_ON_TOPIC_SQL = f"""
SELECT book_id, {_FIELDS}, CAST(strptime(submission_date, '%Y-%m-%d') AS DATE) AS submission_date, message_id, published_at
FROM ({_VALID_RECORDS_SQL}) QUALIFY row_number() OVER (PARTITION BY book_id ORDER BY published_at DESC, message_id DESC) = 1
"""
TOPIC_AUDIT_SQL = f"""
WITH i AS (SELECT * FROM ({VALID_SUBMISSIONS_SQL})
           QUALIFY row_number() OVER (PARTITION BY book_id ORDER BY received_at DESC, submission_id DESC) = 1),
b AS (SELECT coalesce(i.book_id, t.book_id) AS book_id, i.submission_id, t.message_id,
             list_filter([{", ".join(f"CASE WHEN i.{f} IS DISTINCT FROM t.{f} THEN '{f}' END" for f in COMPARED_FIELDS)}],
                         lambda x: x IS NOT NULL) AS unequal
      FROM i FULL JOIN ({BOOKS_ON_TOPIC_SQL}) t ON i.book_id = t.book_id)
SELECT book_id, CASE WHEN message_id IS NULL THEN 'missing_on_topic' WHEN submission_id IS NULL THEN 'missing_in_intake'
                     ELSE 'different' END AS finding,
       CASE WHEN message_id IS NULL OR submission_id IS NULL THEN [] ELSE unequal END AS differing_fields, submission_id, message_id
FROM b WHERE len(unequal) > 0
"""
