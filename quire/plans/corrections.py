"""Correction jobs: conform publisher updates to Silver, merge them, refresh Gold."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators import merge
from quire.operators.lakehouse import run_instant
from quire.plans.books import SILVER_COLUMNS, SILVER_SCHEMA, SILVER_SQL
from quire.plans.lakehouse import gold_from_silver, refresh_layers, valid_rows
from quire.session import cut_lineage, run_folder
from quire.sources import layers
from quire.sources.tables import read_table

log = logging.getLogger(__name__)

UPDATES = "book_updates"
KEY = "book_id"
# Latest correction per book: greatest changed_at, ties to the highest change_id.
LATEST_ORDER = ["changed_at", "change_id"]


def read_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, UPDATES)


def conform_update_batch(spark: SparkSession, tables_dir: str, instant: dt.datetime | None = None) -> DataFrame:
    """The correction batch with exactly the Silver columns and one ingestion time."""
    return merge.conform(read_updates(spark, tables_dir), SILVER_SCHEMA, "ingestion_time", instant)


def latest_corrections(updates: DataFrame, instant: dt.datetime) -> DataFrame:
    """One correction per book (the latest), null-keyed rows all kept, in Silver shape."""
    latest = merge.latest_per_key(updates, KEY, LATEST_ORDER)
    return merge.conform(latest, SILVER_SCHEMA, "ingestion_time", instant)


def merge_into_silver(spark: SparkSession, silver: DataFrame, updates: DataFrame, instant: dt.datetime) -> DataFrame:
    """``silver`` with each book's latest correction; the reduced corrections are computed once."""
    source = cut_lineage(latest_corrections(updates, instant))
    return merge.upsert(silver, source, KEY)


def merge_corrections(spark: SparkSession, tables_dir: str, work_dir: str) -> tuple[str, str]:
    """Refresh the layers, merge the latest corrections into Silver as a new version, rebuild Gold.

    Returns (merged Silver path, Gold path).  Parquet folders cannot be
    rewritten while read, so the merged Silver is a new version beside the old.
    """
    at = run_instant()
    refreshed = refresh_layers(spark, valid_rows(spark, tables_dir), work_dir, at)
    target = layers.read_layer(spark, refreshed.silver_path)
    merged = merge_into_silver(spark, target, read_updates(spark, tables_dir), at)
    silver_v2, gold_v2 = f"{work_dir}/silver_v2", f"{work_dir}/gold_v2"
    layers.overwrite_layer(merged, silver_v2)
    layers.overwrite_layer(gold_from_silver(layers.read_layer(spark, silver_v2)), gold_v2)
    return silver_v2, gold_v2


def upsert_book_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged Silver after applying each book's latest correction."""
    silver_path, _ = merge_corrections(spark, tables_dir, run_folder(spark, "upsert_book_changes"))
    return layers.read_layer(spark, silver_path).select(*SILVER_COLUMNS)


def gold_after_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold recomputed from the merged Silver."""
    _, gold_path = merge_corrections(spark, tables_dir, run_folder(spark, "gold_after_upsert"))
    return layers.read_layer(spark, gold_path)


def replay_update_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver after applying corrections one UTC day at a time, refusing conflicting days."""
    work = run_folder(spark, "replay_update_batches")
    at = run_instant()
    refreshed = refresh_layers(spark, valid_rows(spark, tables_dir), work, at)
    target = layers.read_layer(spark, refreshed.silver_path)
    updates = read_updates(spark, tables_dir)
    # UTC calendar day of the correction, independent of the session time zone.
    day = F.date_from_unix_date(F.floor(F.unix_micros("changed_at") / F.lit(86_400_000_000)).cast("int"))
    batch = merge.conform(updates.withColumn("change_day", day), SILVER_SCHEMA, "ingestion_time", at,
                          keep=["change_day", "change_id"])
    outcome = merge.replay_batches(target, batch, KEY, "change_day",
                                   [c for c in SILVER_COLUMNS if c != KEY], "change_id")
    refused = [(d, why) for d, why in sorted(outcome.refused.items())]
    spark.createDataFrame(refused, "change_day date, reason string").write.mode("overwrite").parquet(f"{work}/refused_days")
    layers.overwrite_layer(outcome.result.select(*SILVER_COLUMNS), f"{work}/silver_replayed")
    return layers.read_layer(spark, f"{work}/silver_replayed")


# Expected-result SQL (DuckDB): Gold after merging each book's latest correction into Silver.
MERGED_GOLD_SQL = f"""
WITH silver AS ({SILVER_SQL}),
src AS (
  SELECT * FROM book_updates WHERE book_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY book_id ORDER BY changed_at DESC, change_id DESC) = 1
  UNION ALL SELECT * FROM book_updates WHERE book_id IS NULL),
merged AS (
  SELECT CASE WHEN s.change_id IS NOT NULL THEN s.category ELSE t.category END AS category,
         CASE WHEN s.change_id IS NOT NULL THEN s.language ELSE t.language END AS language
  FROM silver t LEFT JOIN src s ON t.book_id = s.book_id
  UNION ALL
  SELECT category, language FROM src s WHERE s.book_id IS NULL
     OR NOT EXISTS (SELECT 1 FROM silver t WHERE t.book_id = s.book_id))
SELECT category, language, count(*) AS number_of_books FROM merged GROUP BY ALL
"""
