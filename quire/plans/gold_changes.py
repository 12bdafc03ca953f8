"""Follow corrections month by month: stored Silver and Gold are brought up to date, not rebuilt."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.dates import utc_month
from quire.operators.lakehouse import run_instant
from quire.plans.books import SILVER_SQL
from quire.plans.corrections import KEY, latest_corrections, read_updates
from quire.plans.lakehouse import GOLD_KEYS, refresh_layers, valid_rows
from quire.session import cut_lineage, run_folder
from quire.sources import buckets, layers

SILVER_BUCKETS = 64


def count_changes(changes: DataFrame, keys: list[str]) -> DataFrame:
    """Rows that each combination of ``keys`` gained and lost; a row that keeps its combination counts in neither."""
    def side(name, gained, lost):
        return F.struct(*[F.col(f"{name}.{k}").alias(k) for k in keys], F.lit(gained).cast("long").alias("gained"), F.lit(lost).cast("long").alias("lost"))

    same = F.col("old").isNotNull()
    for k in keys:
        same &= F.col(f"old.{k}").eqNullSafe(F.col(f"new.{k}"))
    sides = F.array_compact(F.array(side("new", 1, 0), F.when(F.col("old").isNotNull(), side("old", 0, 1))))
    return (changes.where(~same).select(F.explode(sides).alias("side")).select("side.*").groupBy(*keys)
            .agg(F.sum("gained").alias("books_gained"), F.sum("lost").alias("books_lost")))


def apply_counts(gold: DataFrame, changed: DataFrame, keys: list[str], name: str) -> DataFrame:
    """``gold`` after the changes; combinations left without rows go."""
    moves = changed.select(*keys, (F.col("books_gained") - F.col("books_lost")).alias(name))
    return gold.unionByName(moves).groupBy(*keys).agg(F.sum(name).alias(name)).where(F.col(name) != 0)


def merge_by_month(spark: SparkSession, updates: DataFrame, silver_path: str, gold_path: str, log_path: str) -> None:
    """Merge ``updates`` month by month into bucketed Silver, keep Gold in line, and log each month's changes."""
    dated = updates.withColumn("month", utc_month(F.col("changed_at")))
    for first_day in sorted(r[0] for r in dated.select("month").distinct().collect()):
        batch = latest_corrections(dated.where(F.col("month") == F.lit(first_day)).drop("month"), run_instant())
        changed = cut_lineage(count_changes(buckets.merge(spark, silver_path, batch, KEY, SILVER_BUCKETS, GOLD_KEYS), GOLD_KEYS))
        gold = cut_lineage(apply_counts(layers.read_layer(spark, gold_path), changed, GOLD_KEYS, "number_of_books"))
        layers.overwrite_layer(gold, gold_path)
        now = changed.alias("c").join(gold.alias("g"), [F.col(f"c.{k}").eqNullSafe(F.col(f"g.{k}")) for k in GOLD_KEYS], "left")
        (now.select(*[f"c.{k}" for k in GOLD_KEYS], "books_gained", "books_lost", F.coalesce("number_of_books", F.lit(0)).alias("number_of_books"))
         .coalesce(1).write.mode("overwrite").parquet(f"{log_path}/month={first_day}"))


def track_gold_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each month of corrections changed the number of books per category and language."""
    work = run_folder(spark, "track_gold_changes")
    refreshed = refresh_layers(spark, valid_rows(spark, tables_dir), work)
    silver_path, log_path = f"{work}/silver_buckets", f"{work}/gold_changes"
    buckets.create(layers.read_layer(spark, refreshed.silver_path), silver_path, KEY, SILVER_BUCKETS)
    merge_by_month(spark, read_updates(spark, tables_dir), silver_path, refreshed.gold_path, log_path)
    schema = "month date, category string, language string, books_gained bigint, books_lost bigint, number_of_books bigint"
    return spark.read.schema(schema).parquet(log_path).select("month", *GOLD_KEYS, "books_gained", "books_lost", "number_of_books")


# Expected-result SQL (DuckDB): every Silver row's versions by month, compared with the version before.
GOLD_CHANGES_SQL = f"""
WITH silver AS (SELECT row_number() OVER () AS id, * FROM ({SILVER_SQL})),
monthly AS (
  SELECT *, CAST(date_trunc('month', changed_at AT TIME ZONE 'UTC') AS DATE) AS month FROM book_updates),
latest AS (
  SELECT * FROM monthly WHERE book_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY book_id, month ORDER BY changed_at DESC, change_id DESC) = 1),
versions AS (
  SELECT 'silver' || id AS row_id, DATE '0001-01-01' AS month, category, language FROM silver
  UNION ALL SELECT 'silver' || s.id, u.month, u.category, u.language FROM silver s JOIN latest u USING (book_id)
  UNION ALL SELECT 'new' || book_id, month, category, language FROM latest WHERE book_id NOT IN (SELECT book_id FROM silver)
  UNION ALL SELECT 'change' || change_id, month, category, language FROM monthly WHERE book_id IS NULL),
compared AS (
  SELECT *, lag(row_id) OVER w IS NOT NULL AS had, lag(category) OVER w AS old_category, lag(language) OVER w AS old_language
  FROM versions WINDOW w AS (PARTITION BY row_id ORDER BY month)),
moved AS (
  SELECT * FROM compared
  WHERE NOT had OR category IS DISTINCT FROM old_category OR language IS DISTINCT FROM old_language),
sides AS (
  SELECT month, category, language, 1 AS gained, 0 AS lost FROM moved
  UNION ALL SELECT month, old_category, old_language, 0, 1 FROM moved WHERE had),
summed AS (SELECT month, category, language, sum(gained) AS gained, sum(lost) AS lost FROM sides GROUP BY ALL)
SELECT * FROM (
  SELECT month, category, language, CAST(gained AS BIGINT) AS books_gained, CAST(lost AS BIGINT) AS books_lost,
         CAST(sum(gained - lost) OVER (PARTITION BY category, language ORDER BY month) AS BIGINT) AS number_of_books
  FROM summed) WHERE month > DATE '0001-01-01'
"""
