"""Lakehouse jobs: Bronze, Silver and Gold layers of the book catalogue.

Bronze holds the valid submissions with one ingestion time per run.  Silver
keeps one row per ISBN (lowest book_id, then earliest received_at, then
lowest submission_id) with typed year and date.  Gold counts Silver books per
(category, language).  Each layer is one declarative plan; the only shuffles
are the per-ISBN and per-(category, language) aggregations, both partially
aggregated before the exchange.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.dates import strict_date
from quire.operators import contract as ct
from quire.operators.lakehouse import (
    LayerCountError, count_by, counted, drop_identical, first_per_key, reconcile, run_instant, sorted_head, stamp,
)
from quire.plans.books import CONTRACT_FIELDS, GOLD_SQL, SILVER_COLUMNS, SILVER_SQL, VALID_SUBMISSIONS_SQL, book_contract
from quire.session import run_folder
from quire.sources import layers
from quire.sources.tables import SUBMISSION_COLUMNS, read_submissions

log = logging.getLogger(__name__)

# Survivor order within one ISBN.
ISBN_SURVIVOR_ORDER = ["book_id", "received_at", "submission_id"]
GOLD_KEYS = ["category", "language"]
SPLIT_INSTANT = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def valid_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ct.valid_rows(read_submissions(spark, tables_dir), book_contract())


def bronze_from_valid(valid: DataFrame, instant: dt.datetime | None = None) -> DataFrame:
    return stamp(valid, "ingestion_time", instant)


def silver_from_bronze(bronze: DataFrame) -> DataFrame:
    """One typed row per ISBN.

    Dropping fully identical rows first cannot change the per-ISBN survivor
    (identical rows are the same candidate), so the plan does one aggregation
    instead of two shuffles.
    """
    survivors = first_per_key(bronze, ["isbn"], ISBN_SURVIVOR_ORDER)
    return survivors.select(
        *[F.col(c) for c in CONTRACT_FIELDS if c not in ("publication_year", "submission_date")],
        F.col("publication_year").cast("int").alias("publication_year"),
        strict_date(F.col("submission_date")).alias("submission_date"),
        "ingestion_time",
    ).select(*SILVER_COLUMNS)


def gold_from_silver(silver: DataFrame) -> DataFrame:
    return count_by(silver, GOLD_KEYS, "number_of_books")


def gold_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold computed lazily from the submissions (same rows a refresh publishes)."""
    return gold_from_silver(silver_from_bronze(bronze_from_valid(valid_rows(spark, tables_dir))))


@dataclass(frozen=True)
class RefreshResult:
    bronze_path: str
    silver_path: str
    gold_path: str
    bronze_rows: int
    silver_rows: int
    gold_rows: int


def refresh_layers(spark: SparkSession, valid: DataFrame, work_dir: str,
                   instant: dt.datetime | None = None) -> RefreshResult:
    """Rebuild Bronze, Silver and Gold under ``work_dir``; Gold is written only if counts reconcile."""
    at = instant or run_instant()
    bronze_path, silver_path, gold_path = f"{work_dir}/bronze", f"{work_dir}/silver", f"{work_dir}/gold"
    bronze, b_obs = counted(bronze_from_valid(valid, at), "bronze_rows")
    layers.overwrite_layer(bronze, bronze_path)
    silver, s_obs = counted(silver_from_bronze(layers.read_layer(spark, bronze_path)), "silver_rows")
    layers.overwrite_layer(silver, silver_path)
    bronze_rows, silver_rows = int(b_obs.get["rows"]), int(s_obs.get["rows"])
    # Gold is staged while it is counted and replaces the published one only when the counts
    # reconcile, so a failed refresh leaves the earlier Gold readable.
    gold, g_obs = counted(gold_from_silver(layers.read_layer(spark, silver_path)), "gold_rows")
    staged = f"{work_dir}/_gold_staged"
    layers.overwrite_layer(gold, staged)
    gold_rows = int(g_obs.get["rows"])
    if not reconcile(bronze_rows, silver_rows, gold_rows):
        raise LayerCountError(f"inconsistent layers: bronze={bronze_rows} silver={silver_rows} gold={gold_rows}")
    layers.overwrite_layer(layers.read_layer(spark, staged), gold_path)
    return RefreshResult(bronze_path, silver_path, gold_path, bronze_rows, silver_rows, gold_rows)


def refresh_lakehouse_layers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild all three layers from the valid submissions and return Gold as stored."""
    result = refresh_layers(spark, valid_rows(spark, tables_dir), run_folder(spark, "refresh_lakehouse_layers"))
    return layers.read_layer(spark, result.gold_path)


def reconcile_layer_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of a refresh's three layers and whether they are consistent."""
    try:
        r = refresh_layers(spark, valid_rows(spark, tables_dir), run_folder(spark, "reconcile_layer_counts"))
        counts = (r.bronze_rows, r.silver_rows, r.gold_rows, True)
    except LayerCountError:
        log.exception("refresh failed its reconciliation")
        raise
    return spark.createDataFrame([counts], "bronze_rows bigint, silver_rows bigint, gold_rows bigint, consistent boolean")


def silver_typing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid rows with an INT year and the DATE their submission_date names."""
    return valid_rows(spark, tables_dir).select(
        "submission_id", "book_id", F.col("publication_year").cast("int").alias("publication_year"),
        strict_date(F.col("submission_date")).alias("submission_date"))


def dedup_identical_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct submission row."""
    return drop_identical(read_submissions(spark, tables_dir))


def dedup_by_isbn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One valid submission per exact ISBN text, the lowest book_id surviving."""
    return first_per_key(valid_rows(spark, tables_dir), ["isbn"], ISBN_SURVIVOR_ORDER)


def isbn_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ISBNs that valid submissions attach to two or more distinct books."""
    return (valid_rows(spark, tables_dir).groupBy("isbn").agg(
        F.count_distinct("book_id").alias("book_count"),
        F.count(F.lit(1)).alias("row_count"),
        F.min("book_id").alias("min_book_id"),
        F.max("book_id").alias("max_book_id"),
    ).where(F.col("book_count") >= 2))


def sorted_gold_report(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """First ``n`` Gold rows by category then language, ranked from 1."""
    return sorted_head(gold_table(spark, tables_dir), GOLD_KEYS, n)


def most_submitted_book(spark: SparkSession, tables_dir: str) -> int | None:
    """The non-null book_id in the most submission rows, ties to the smallest (one row to the driver)."""
    top = (read_submissions(spark, tables_dir).where(F.col("book_id").isNotNull())
           .groupBy("book_id").agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.desc("n"), F.asc("book_id")).limit(1).collect())
    return top[0]["book_id"] if top else None


def book_lookup(spark: SparkSession, tables_dir: str, target_book_id: int | None = None) -> DataFrame:
    """Every stored submission of one book; the predicate is pushed to the Parquet scan."""
    target = target_book_id if target_book_id is not None else most_submitted_book(spark, tables_dir)
    subs = read_submissions(spark, tables_dir)
    if target is None:
        return subs.where(F.lit(False))
    return subs.where(F.col("book_id") == F.lit(target).cast("bigint"))


def _split_valid(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    valid = valid_rows(spark, tables_dir)
    cut = F.lit(SPLIT_INSTANT).cast("timestamp")
    return valid.where(F.col("received_at") < cut), valid.where(F.col("received_at") >= cut)


def overwrite_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write a first batch, overwrite it with a second, and read the layer back."""
    path = f"{run_folder(spark, 'overwrite_layer')}/bronze"
    first, second = _split_valid(spark, tables_dir)
    layers.overwrite_layer(first, path)
    layers.overwrite_layer(second, path)
    return layers.read_layer(spark, path).select(*SUBMISSION_COLUMNS)


def append_bronze_checked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append a reordered, stamped batch to Bronze after the schema check; read Bronze back."""
    path = f"{run_folder(spark, 'append_bronze_checked')}/bronze"
    first, second = _split_valid(spark, tables_dir)
    at = run_instant()
    layers.overwrite_layer(stamp(first, "ingestion_time", at), path)
    batch = stamp(second, "ingestion_time", at)
    batch = batch.select(*reversed(batch.columns))
    layers.append_checked(spark, batch, path)
    return layers.read_layer(spark, path).select(*SUBMISSION_COLUMNS, "ingestion_time")


# Expected-result SQL (DuckDB) for the lakehouse results, over the input tables as views.
DISTINCT_SUBMISSIONS_SQL = "SELECT DISTINCT * FROM book_submissions"
ISBN_SURVIVORS_SQL = (f"SELECT * FROM ({VALID_SUBMISSIONS_SQL}) "
                      "QUALIFY row_number() OVER (PARTITION BY isbn ORDER BY book_id, received_at, submission_id) = 1")
ISBN_CONFLICTS_SQL = (f"SELECT isbn, count(DISTINCT book_id) AS book_count, count(*) AS row_count, "
                      f"min(book_id) AS min_book_id, max(book_id) AS max_book_id FROM ({VALID_SUBMISSIONS_SQL}) "
                      "GROUP BY isbn HAVING count(DISTINCT book_id) >= 2")
GOLD_COUNTS_SQL = GOLD_SQL
SILVER_TYPES_SQL = (f"SELECT submission_id, book_id, publication_year, "
                    f"CAST(strptime(submission_date, '%Y-%m-%d') AS DATE) AS submission_date FROM ({VALID_SUBMISSIONS_SQL})")
GOLD_HEAD_SQL = (f"SELECT CAST(row_number() OVER (ORDER BY category, language) AS INTEGER) AS rank, * "
                 f"FROM ({GOLD_SQL}) ORDER BY category, language LIMIT 5")
MOST_SUBMITTED_BOOK_ROWS_SQL = """
SELECT * FROM book_submissions WHERE book_id = (
  SELECT book_id FROM book_submissions WHERE book_id IS NOT NULL
  GROUP BY book_id ORDER BY count(*) DESC, book_id LIMIT 1)
"""
VALID_FROM_2026_SQL = f"SELECT * FROM ({VALID_SUBMISSIONS_SQL}) WHERE received_at >= TIMESTAMPTZ '2026-01-01 00:00:00+00'"
LAYER_COUNTS_SQL = f"""
SELECT (SELECT count(*) FROM ({VALID_SUBMISSIONS_SQL})) AS bronze_rows,
       (SELECT count(*) FROM ({SILVER_SQL})) AS silver_rows,
       (SELECT count(*) FROM ({GOLD_SQL})) AS gold_rows,
       true AS consistent
"""


# ISBN shapes, checked in this order: white space only, surrounding white space, hyphenated,
# 13 digits, 10 characters (9 digits then a digit or X), anything else.  \z anchors at the very end.
ISBN_SHAPES = [
    ("blank", r"^\s+\z"),
    ("padded", r"^\s|\s\z"),
    ("hyphenated", r"-"),
    ("isbn13", r"^[0-9]{13}\z"),
    ("isbn10", r"^[0-9]{9}[0-9Xx]\z"),
]


def isbn_shape(isbn: Column) -> Column:
    shape = F.when(F.lit(False), F.lit(None))
    for name, pattern in ISBN_SHAPES:
        shape = shape.when(isbn.rlike(pattern), F.lit(name))
    return shape.otherwise(F.lit("other"))


def isbn_shape_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid submissions per ISBN shape: the contract accepts any non-empty ISBN, and ISBN
    deduplication compares exact text, so padded, hyphenated and 10-digit forms of one book stay apart."""
    return (valid_rows(spark, tables_dir).groupBy(isbn_shape(F.col("isbn")).alias("shape"))
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("isbn").alias("distinct_isbns")))


# Expected-result SQL (DuckDB): ISBN shapes of the valid submissions.
ISBN_SHAPES_SQL = f"""
SELECT CASE WHEN regexp_matches(isbn, '^\\s+$') THEN 'blank'
            WHEN regexp_matches(isbn, '^\\s|\\s$') THEN 'padded'
            WHEN regexp_matches(isbn, '-') THEN 'hyphenated'
            WHEN regexp_matches(isbn, '^[0-9]{{13}}$') THEN 'isbn13'
            WHEN regexp_matches(isbn, '^[0-9]{{9}}[0-9Xx]$') THEN 'isbn10'
            ELSE 'other' END AS shape,
       count(*) AS rows, count(DISTINCT isbn) AS distinct_isbns
FROM ({VALID_SUBMISSIONS_SQL}) GROUP BY 1
"""
