"""Quality jobs: column checks on the submissions and the six-check layer gate."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators import quality as q
from quire.plans.books import ALLOWED_LANGUAGES, CURRENT_YEAR, GOLD_SQL, SILVER_SQL, VALID_SUBMISSIONS_SQL
from quire.plans.lakehouse import refresh_layers, valid_rows
from quire.session import run_folder
from quire.sources import layers
from quire.sources.tables import read_submissions

log = logging.getLogger(__name__)

MIN_YEAR = 1900


def layer_checks() -> list[q.Check]:
    """The six declared checks, told apart by (layer, check_name)."""
    return [
        q.not_null("bronze", "book_id_not_null", "book_id"),
        q.not_null("bronze", "isbn_not_null", "isbn"),
        q.not_null("silver", "book_id_not_null", "book_id"),
        q.in_set("silver", "language_valid", "language", ALLOWED_LANGUAGES),
        q.between("silver", "publication_year_reasonable", "publication_year", MIN_YEAR, CURRENT_YEAR),
        q.between("gold", "number_of_books_positive", "number_of_books", 1, None),
    ]


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null count of every submission column in one pass; complete columns succeed."""
    df = read_submissions(spark, tables_dir)
    res = q.run_checks(df, [q.not_null("book_submissions", c, c) for c in df.columns])
    return res.select(F.col("column_name"), "element_count", "unexpected_count", "success")


def check_in_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Languages outside the allowed set: counts and the distinct offending values."""
    c = F.col("language")
    bad = c.isNotNull() & ~c.isin(*ALLOWED_LANGUAGES)
    return read_submissions(spark, tables_dir).agg(
        F.count(F.lit(1)).alias("element_count"),
        F.count_if(c.isNull()).alias("null_count"),
        F.count_if(bad).alias("unexpected_count"),
        (F.count_if(bad) == 0).alias("success"),
        F.array_sort(F.collect_set(F.when(bad, c))).alias("unexpected_values"))


def check_between(spark: SparkSession, tables_dir: str, low: int = MIN_YEAR, high: int = CURRENT_YEAR) -> DataFrame:
    """Publication years outside [low, high], counted on each side."""
    c = F.col("publication_year")
    return read_submissions(spark, tables_dir).agg(
        F.count(F.lit(1)).alias("element_count"),
        F.count_if(c.isNull()).alias("null_count"),
        F.count_if(c < low).alias("below_count"),
        F.count_if(c > high).alias("above_count"),
    ).withColumns({
        "unexpected_count": F.col("below_count") + F.col("above_count"),
        "success": (F.col("below_count") + F.col("above_count")) == 0,
    })


def unexpected_value_sample(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The offending language rows with the ``n`` lowest distinct submission ids."""
    c = F.col("language")
    bad = read_submissions(spark, tables_dir).where(c.isNotNull() & ~c.isin(*ALLOWED_LANGUAGES))
    return (bad.groupBy("submission_id").agg(F.min("language").alias("language"))
            .orderBy("submission_id").limit(n))


def gate_results(spark: SparkSession, tables_dir: str, work_dir: str) -> tuple[DataFrame, str]:
    """Build this run's layers, run the six checks, store the verdict; returns (results, verdict path)."""
    built = refresh_layers(spark, valid_rows(spark, tables_dir), work_dir)
    results = q.run_suite({
        "bronze": layers.read_layer(spark, built.bronze_path),
        "silver": layers.read_layer(spark, built.silver_path),
        "gold": layers.read_layer(spark, built.gold_path),
    }, layer_checks())
    stored = f"{work_dir}/checks"
    results.write.mode("overwrite").parquet(stored)
    results = spark.read.parquet(stored)
    verdict_path = f"{work_dir}/verdict"
    q.write_verdict(q.verdict(results), verdict_path)
    return results, verdict_path


def run_quality_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six check rows of this run; the stored verdict is what downstream stages require."""
    results, verdict_path = gate_results(spark, tables_dir, run_folder(spark, "run_quality_gate"))
    v = q.read_verdict(spark, verdict_path).first()
    if not v["all_passed"]:
        log.warning("quality gate failed (%s of %s checks passed); downstream stages will refuse to run",
                    v["checks_passed"], v["total_checks"])
    return results


def quality_verdict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The single pass/fail verdict of this run's six checks."""
    results, _ = gate_results(spark, tables_dir, run_folder(spark, "quality_verdict"))
    return q.verdict(results)


def result_json_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict after a round trip through a JSON file read with a fixed schema."""
    _, verdict_path = gate_results(spark, tables_dir, run_folder(spark, "result_json_files"))
    return q.read_verdict(spark, verdict_path)


# Expected-result SQL (DuckDB) for the checks.
_COLS = ["submission_id", "received_at", "source_file", "book_id", "isbn", "title", "author", "publisher_name",
         "publisher_city", "category", "language", "publication_year", "submission_date"]
NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS element_count, count_if({c} IS NULL) AS unexpected_count, "
    f"count_if({c} IS NULL) = 0 AS success FROM book_submissions" for c in _COLS)
LANGUAGE_SET_SQL = """
SELECT count(*) AS element_count, count_if(language IS NULL) AS null_count,
       count_if(language NOT IN ('Arabic', 'English')) AS unexpected_count,
       count_if(language NOT IN ('Arabic', 'English')) = 0 AS success,
       list_sort(list_distinct(list(language) FILTER (WHERE language NOT IN ('Arabic', 'English')))) AS unexpected_values
FROM book_submissions
"""
YEAR_RANGE_SQL = f"""
SELECT count(*) AS element_count, count_if(publication_year IS NULL) AS null_count,
       count_if(publication_year < {MIN_YEAR}) AS below_count, count_if(publication_year > {CURRENT_YEAR}) AS above_count,
       count_if(publication_year < {MIN_YEAR} OR publication_year > {CURRENT_YEAR}) AS unexpected_count,
       count_if(publication_year < {MIN_YEAR} OR publication_year > {CURRENT_YEAR}) = 0 AS success
FROM book_submissions
"""
LANGUAGE_SAMPLE_SQL = """
SELECT submission_id, min(language) AS language FROM book_submissions
WHERE language NOT IN ('Arabic', 'English') GROUP BY submission_id ORDER BY submission_id LIMIT 20
"""
LAYER_CHECKS_SQL = f"""
WITH bronze AS ({VALID_SUBMISSIONS_SQL}), silver AS ({SILVER_SQL}), gold AS ({GOLD_SQL})
SELECT 'bronze' AS layer, 'book_id_not_null' AS check_name, 'book_id' AS column_name, count(*) AS element_count,
       count_if(book_id IS NULL) AS unexpected_count, count_if(book_id IS NULL) = 0 AS success FROM bronze
UNION ALL SELECT 'bronze', 'isbn_not_null', 'isbn', count(*), count_if(isbn IS NULL), count_if(isbn IS NULL) = 0 FROM bronze
UNION ALL SELECT 'silver', 'book_id_not_null', 'book_id', count(*), count_if(book_id IS NULL), count_if(book_id IS NULL) = 0 FROM silver
UNION ALL SELECT 'silver', 'language_valid', 'language', count(*), count_if(language NOT IN ('Arabic', 'English')),
       count_if(language NOT IN ('Arabic', 'English')) = 0 FROM silver
UNION ALL SELECT 'silver', 'publication_year_reasonable', 'publication_year', count(*),
       count_if(publication_year < {MIN_YEAR} OR publication_year > {CURRENT_YEAR}),
       count_if(publication_year < {MIN_YEAR} OR publication_year > {CURRENT_YEAR}) = 0 FROM silver
UNION ALL SELECT 'gold', 'number_of_books_positive', 'number_of_books', count(*), count_if(number_of_books < 1),
       count_if(number_of_books < 1) = 0 FROM gold
"""
VERDICT_SQL = (f"SELECT coalesce(bool_and(success), true) AS all_passed, CAST(count_if(success) AS INTEGER) AS checks_passed, "
               f"CAST(count(*) AS INTEGER) AS total_checks FROM ({LAYER_CHECKS_SQL})")
