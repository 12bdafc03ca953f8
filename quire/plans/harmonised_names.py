"""One spelling for names that differ only in case or white space, so that Gold doesn't count them apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.functions.text import lower_words
from quire.plans.books import VALID_SUBMISSIONS_SQL
from quire.plans.lakehouse import refresh_layers, valid_rows
from quire.plans.ranking_sql import WORD_SQL
from quire.session import run_folder
from quire.sources import layers

NAME_FIELDS = ["category", "publisher_name", "publisher_city"]


def plain_name(spelling: Column) -> Column:
    """What all spellings of a name have in common: lower case, words parted by one space."""
    return F.array_join(lower_words(spelling), " ")


def preferred_spellings(rows: DataFrame, fields: list[str], id_col: str) -> DataFrame:
    """Each spelling in ``fields`` with the most frequent spelling of its name, ties to the lowest.

    Frequency is the number of distinct ids, so repeated rows don't count; nulls are no spellings.
    """
    pairs = F.array(*[F.struct(F.lit(f).alias("field_name"), F.col(f).alias("spelling")) for f in fields])
    counts = (rows.select(id_col, F.inline(pairs)).where("spelling IS NOT NULL").groupBy("field_name", "spelling")
              .agg(F.count_distinct(id_col).alias("submissions")))
    name = Window.partitionBy("field_name", plain_name(F.col("spelling")))
    best = F.min(F.struct(-F.col("submissions"), "spelling")).over(name)["spelling"]
    return counts.select("field_name", "spelling", best.alias("preferred_spelling"), "submissions")


def harmonise(rows: DataFrame, spellings: DataFrame, fields: list[str]) -> DataFrame:
    """``rows`` with every spelling replaced by the preferred one; only spellings that change are looked up."""
    columns, changing = rows.columns, spellings.where("spelling != preferred_spelling")
    for f in fields:
        new = changing.where(F.col("field_name") == f).select(F.col("spelling").alias(f), F.col("preferred_spelling").alias("_preferred"))
        rows = rows.join(new, f, "left").withColumn(f, F.coalesce("_preferred", f)).drop("_preferred")
    return rows.select(columns)


def harmonise_catalogue_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The spellings of categories, publishers and cities, and the one that Silver and Gold are built with."""
    work, valid = run_folder(spark, "harmonise_catalogue_names"), valid_rows(spark, tables_dir)
    layers.overwrite_layer(preferred_spellings(valid, NAME_FIELDS, "submission_id"), f"{work}/spellings")
    spellings = layers.read_layer(spark, f"{work}/spellings")
    refresh_layers(spark, harmonise(valid, spellings, NAME_FIELDS), f"{work}/layers")
    return spellings


# Expected-result SQL (DuckDB): spellings of valid submissions and the most frequent one of each name.
PREFERRED_SPELLINGS_SQL = f"""
WITH s AS (
  SELECT unnest(['category', 'publisher_name', 'publisher_city']) AS field_name,
         unnest([category, publisher_name, publisher_city]) AS spelling, submission_id
  FROM ({VALID_SUBMISSIONS_SQL})),
c AS (SELECT field_name, spelling, count(DISTINCT submission_id) AS submissions,
             array_to_string(regexp_extract_all(lower(spelling), '{WORD_SQL}'), ' ') AS name FROM s GROUP BY ALL)
SELECT field_name, spelling,
       first_value(spelling) OVER (PARTITION BY field_name, name ORDER BY submissions DESC, spelling) AS preferred_spelling, submissions
FROM c
"""
