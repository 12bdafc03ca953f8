"""Keyword search for books over an index that follows publishers' corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators import postings
from quire.operators.lakehouse import run_instant
from quire.plans.books import SILVER_SQL
from quire.plans.corrections import KEY, latest_corrections, read_updates
from quire.plans.lakehouse import refresh_layers, valid_rows
from quire.plans.library_search import K, questions
from quire.plans.ranking_sql import bm25_ranking_sql
from quire.session import run_folder
from quire.sources import layers

# Category and language come first, so that blocks of the index hold books of one kind.
SEARCHED = ["category", "language", "title", "author", "publisher_name"]


def book_texts(books: DataFrame) -> DataFrame:
    """One text (id, text) for each book_id; of several rows, the one whose text is lowest."""
    return (books.where(F.col(KEY).isNotNull()).groupBy(F.col(KEY).alias("id"))
            .agg(F.min(F.concat_ws(" ", *SEARCHED)).alias("text")))


def find_corrected_books(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five books that best match each library question by keywords, after publishers' corrections.

    The index is built from Silver once; corrections replace the texts of the books they name.  How many blocks each
    question's search scored is stored beside the index.
    """
    work = run_folder(spark, "find_corrected_books")
    refreshed = refresh_layers(spark, valid_rows(spark, tables_dir), f"{work}/layers")
    postings.update(spark, f"{work}/index", book_texts(layers.read_layer(spark, refreshed.silver_path)))
    postings.update(spark, f"{work}/index", book_texts(latest_corrections(read_updates(spark, tables_dir), run_instant())))
    found = postings.search(spark, f"{work}/index", questions(spark, tables_dir), "question_id", "question", K)
    layers.overwrite_layer(found.effort, f"{work}/search_effort")
    return found.hits.withColumnRenamed("id", KEY)


# Expected-result SQL (DuckDB): every book scored for every question over the corrected texts.
_TEXT_SQL = f"min(concat_ws(' ', {', '.join(SEARCHED)}))"
CORRECTED_TEXTS_SQL = f"""
SELECT book_id, coalesce(c.text, s.text) AS text
FROM (SELECT book_id, {_TEXT_SQL} AS text FROM ({SILVER_SQL}) WHERE book_id IS NOT NULL GROUP BY book_id) s
FULL JOIN (SELECT book_id, {_TEXT_SQL} AS text FROM (
  SELECT * FROM book_updates WHERE book_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY book_id ORDER BY changed_at DESC, change_id DESC) = 1) GROUP BY book_id) c
USING (book_id)
"""
BOOKS_FOUND_SQL = f"""
WITH r AS ({bm25_ranking_sql(CORRECTED_TEXTS_SQL, "book_id", "SELECT question_id AS qid, coalesce(question, '') AS qtext FROM search_questions", "book_id", 5)})
SELECT qid AS question_id, rank, book_id, score FROM r WHERE score > 0
"""
