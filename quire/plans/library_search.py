"""Question answering over the Gold catalogue: documents, chunks, keyword and hybrid search.

Gold rows become templated documents ``doc_0``, ``doc_1``, ... in binary
order of (category, language), are cut into overlapping word chunks, and
questions are answered from the best chunks with a citation of the chunk's
own document (looked up by chunk id, never by text).  Categories are free
text, so Gold can be large; documents are numbered by a distributed sort,
never by a single-task window.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators import bm25, fusion, text, vectors
from quire.plans.books import (
    ANSWER_TEMPLATE, CITATION_TEMPLATE, GOLD_SQL, LONG_TEMPLATE, SHORT_TEMPLATE, VISIBLE_CHAR_SQL,
)
from quire.operators.lakehouse import ordinals
from quire.plans import stored_index
from quire.plans.lakehouse import gold_table
from quire.plans.ranking_sql import bm25_ranking_sql, hashed_vectors_sql, rrf_sql, sq_distance_sql
from quire.session import cut_lineage, run_folder
from quire.sources import layers
from quire.sources.tables import read_table

log = logging.getLogger(__name__)

K = 5
META = ["doc_id", "category", "language", "number_of_books"]


class EmptyGoldError(ValueError):
    """Gold has no rows; there is nothing to index."""


def worded(column: str) -> Column:
    """A Gold value as texts show it; corrections can leave it null."""
    return F.coalesce(F.col(column), F.lit("None"))


def render_documents(gold: DataFrame, template: str = LONG_TEMPLATE) -> DataFrame:
    """One document per Gold row: doc_id, text, category, language, number_of_books."""
    numbered = ordinals(gold, ["category", "language"], "_n")
    body = fusion.render(template, {"c": worded("category"), "l": worded("language"), "n": F.col("number_of_books")})
    return numbered.select(F.concat(F.lit("doc_"), F.col("_n").cast("string")).alias("doc_id"),
                           body.alias("text"), "category", "language", "number_of_books")


def require_rows(df: DataFrame) -> DataFrame:
    if df.isEmpty():
        raise EmptyGoldError("Gold is empty")
    return df


def chunk_documents(docs: DataFrame, size: int = 15, overlap: int = 5) -> DataFrame:
    """Chunks with id ``{doc_id}_chunk_{j}`` and their own document's metadata."""
    chunks = text.chunk_texts(docs, META, "text", size, overlap)
    return chunks.select(F.concat("doc_id", F.lit("_chunk_"), F.col("chunk_index").cast("string")).alias("chunk_id"),
                         "doc_id", "chunk_index", "text", "category", "language", "number_of_books")


def gold_chunks(spark: SparkSession, tables_dir: str, template: str = LONG_TEMPLATE, size: int = 15,
                overlap: int = 5) -> DataFrame:
    return chunks_of_gold(gold_table(spark, tables_dir), template, size, overlap)


def chunks_of_gold(gold: DataFrame, template: str = LONG_TEMPLATE, size: int = 15, overlap: int = 5) -> DataFrame:
    """Documents and chunks of a given Gold table (fails when it is empty)."""
    docs = require_rows(cut_lineage(render_documents(gold, template)))
    return cut_lineage(chunk_documents(docs, size, overlap))


def questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "search_questions")


def keyword_hits(chunks: DataFrame, qs: DataFrame, k: int = K) -> DataFrame:
    """Top-k chunks per question by BM25 (ties by chunk_id) with their document's metadata."""
    index = bm25.build_index(chunks, ["chunk_id"])
    top = bm25.search(index, qs, "question_id", "question", ["chunk_id"], k)
    return top.join(chunks.select("chunk_id", *META), "chunk_id").select(
        "question_id", "rank", "chunk_id", "score", *META)


def dense_hits(chunks: DataFrame, qs: DataFrame, k: int = K) -> DataFrame:
    """Top-k chunks per question by squared distance of hashed vectors (ties by chunk_id)."""
    cvec = chunks.select("chunk_id", vectors.hashed_vector(F.col("text")).alias("embedding"))
    qvec = qs.select("question_id", vectors.hashed_vector(F.coalesce(F.col("question"), F.lit(""))).alias("q_emb"))
    return vectors.knn(cvec, qvec, "question_id", "q_emb", ["chunk_id"], "embedding", k)


def top1_answers(best: DataFrame, qs: DataFrame, chunks: DataFrame) -> DataFrame:
    """Templated answer and citation from each question's best chunk."""
    vals = {"n": F.col("number_of_books"), "c": worded("category"), "l": worded("language"), "doc_id": F.col("doc_id")}
    return (qs.select("question_id", "question")
            .join(best.select("question_id", "chunk_id"), "question_id", "left")
            .join(chunks.select("chunk_id", "text", *META), "chunk_id", "left")
            .select("question_id", "question", fusion.render(ANSWER_TEMPLATE, vals).alias("answer"),
                    fusion.render(CITATION_TEMPLATE, vals).alias("citation"),
                    F.col("text").alias("retrieved_passage")))


def render_gold_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold rows as templated documents with stable ids."""
    return require_rows(render_documents(gold_table(spark, tables_dir)))


def chunk_gold_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold documents split into 15-word chunks overlapping by 5."""
    return gold_chunks(spark, tables_dir)


def cite_keyword_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best five Gold chunks per question by keyword score, with citations."""
    return keyword_hits(gold_chunks(spark, tables_dir), questions(spark, tables_dir))


def answer_top1_keyword(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One templated answer per question from its best keyword-ranked chunk."""
    chunks, qs = gold_chunks(spark, tables_dir), questions(spark, tables_dir)
    best = keyword_hits(chunks, qs).where(F.col("rank") == 1)
    return top1_answers(best, qs, chunks)


def answer_top3_extractive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Short-template variant: each question answered by its three best chunks joined, each cited."""
    chunks = gold_chunks(spark, tables_dir, SHORT_TEMPLATE, 20, 5)
    qs = questions(spark, tables_dir)
    n_chunks = chunks.count()
    hits = keyword_hits(chunks, qs, 3).join(chunks.select("chunk_id", "text"), "chunk_id")
    cite = F.struct(F.col("text").alias("document"),
                    F.struct(*[F.col(c) for c in META]).alias("source"))
    per_q = hits.groupBy("question_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "text", cite.alias("citation")))).alias("_top"))
    out = (qs.select("question_id", F.col("question").alias("query")).join(per_q, "question_id", "left")
           .select("question_id", "query",
                   F.array_join(F.transform("_top", lambda x: x["text"]), " ").alias("answer"),
                   F.transform("_top", lambda x: x["citation"]).alias("citations"),
                   F.lit(n_chunks).cast("int").alias("chunks_indexed")))
    path = f"{run_folder(spark, 'answer_top3_extractive')}/answers"
    out.write.mode("overwrite").json(path)
    return spark.read.schema(out.schema).json(path)


def fused_candidates(chunks: DataFrame, qs: DataFrame, k: int = K) -> DataFrame:
    """Dense and keyword top-k per question fused by reciprocal rank (chunks identified by chunk_id)."""
    dense = dense_hits(chunks, qs, k)
    keyword = keyword_hits(chunks, qs, k)
    return fusion.rrf([dense, keyword], "question_id", ["chunk_id"])


def hybrid_answer_hashed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hybrid retrieval without reranking: the fused rank-1 chunk answers each question."""
    chunks, qs = gold_chunks(spark, tables_dir), questions(spark, tables_dir)
    best = fused_candidates(chunks, qs).where(F.col("fused_rank") == 1)
    return top1_answers(best, qs, chunks)


def reranked_candidates(chunks: DataFrame, qs: DataFrame, scorer_factory=None) -> DataFrame:
    """Fused candidates rescored by a cross-encoder (a supplied model, or the native overlap score)."""
    fused = (fused_candidates(chunks, qs).join(chunks.select("chunk_id", "text"), "chunk_id")
             .join(qs.select("question_id", "question"), "question_id"))
    if scorer_factory is None:
        scored = fused.withColumn("rerank_score", fusion.overlap_score(F.col("question"), F.col("text")))
    else:
        scored = fusion.score_pairs_with_model(fused, "question", "text", "rerank_score", scorer_factory)
    return fusion.rerank(scored, "question_id")


def rerank_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each question's fused candidates, rescored and reordered (ties keep fused order)."""
    chunks, qs = gold_chunks(spark, tables_dir), questions(spark, tables_dir)
    return reranked_candidates(chunks, qs).select(
        "question_id", "rerank_rank", "fused_rank", "chunk_id", F.col("score").alias("fused_score"), "rerank_score")


def answer_library_questions(spark: SparkSession, tables_dir: str, scorer_factory=None) -> DataFrame:
    """Hybrid retrieval with reranking; the reranked best chunk gives a cited templated answer."""
    return answers_from_gold(gold_table(spark, tables_dir), questions(spark, tables_dir), scorer_factory)


def answers_from_gold(gold: DataFrame, qs: DataFrame, scorer_factory=None) -> DataFrame:
    """Cited answers to the questions in ``qs`` from a given Gold table (e.g. the one a run just built)."""
    chunks = chunks_of_gold(gold)
    best = reranked_candidates(chunks, qs, scorer_factory).where(F.col("rerank_rank") == 1)
    return top1_answers(best, qs, chunks)


def build_retrieval_index(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                          encoder_factory=None) -> DataFrame:
    """Write chunk, vector and keyword-index tables for the Gold documents; return the chunk table."""
    work = work_dir or run_folder(spark, "build_retrieval_index")
    return stored_index.write_index(spark, gold_chunks(spark, tables_dir), work, encoder_factory).chunks


def _template_sql(template: str) -> str:
    """The template as a DuckDB string expression over category, language and number_of_books."""
    body = "'" + template.replace("'", "''") + "'"
    for key, col in (("c", "category"), ("l", "language"), ("n", "CAST(number_of_books AS VARCHAR)")):
        body = body.replace("{" + key + "}", f"' || {col} || '")
    return body


# Expected-result SQL (DuckDB): Gold documents and their 15-word chunks overlapping by 5.
GOLD_DOCUMENTS_SQL = f"""
SELECT 'doc_' || CAST(row_number() OVER (ORDER BY category, language) - 1 AS VARCHAR) AS doc_id,
       {_template_sql(LONG_TEMPLATE)} AS text, category, language, number_of_books
FROM ({GOLD_SQL})
"""
GOLD_CHUNKS_SQL = f"""
WITH d AS ({GOLD_DOCUMENTS_SQL}),
w AS (SELECT *, regexp_extract_all(text, '{VISIBLE_CHAR_SQL}+') AS ws FROM d),
c AS (SELECT *, unnest(range(0, 1 + CAST(ceil(greatest(len(ws) - 15, 0) / 10.0) AS BIGINT))) AS j FROM w WHERE len(ws) > 0)
SELECT doc_id || '_chunk_' || CAST(j AS VARCHAR) AS chunk_id, doc_id, CAST(j AS INTEGER) AS chunk_index,
       array_to_string(list_slice(ws, j * 10 + 1, j * 10 + 15), ' ') AS text, category, language, number_of_books
FROM c
"""


# Expected-result SQL (DuckDB): keyword hits and top-1 answers over the Gold chunks.
QUESTIONS_SQL = "SELECT question_id AS qid, coalesce(question, '') AS qtext FROM search_questions"
KEYWORD_HITS_SQL = f"""
WITH r AS ({bm25_ranking_sql(GOLD_CHUNKS_SQL, "chunk_id", QUESTIONS_SQL, "chunk_id", K)}),
c AS ({GOLD_CHUNKS_SQL})
SELECT r.qid AS question_id, r.rank, r.chunk_id, r.score, c.doc_id, c.category, c.language, c.number_of_books
FROM r JOIN c USING (chunk_id)
"""
TOP1_ANSWERS_SQL = f"""
WITH h AS ({KEYWORD_HITS_SQL}), c AS ({GOLD_CHUNKS_SQL})
SELECT s.question_id, s.question,
       'Based on the retrieved passage, the library holds ' || CAST(h.number_of_books AS VARCHAR) || ' books in the '
         || h.category || ' category, mostly in ' || h.language || '.' AS answer,
       '[Source: ' || h.doc_id || ' | Category=' || h.category || ', Language=' || h.language || ']' AS citation,
       c.text AS retrieved_passage
FROM search_questions s LEFT JOIN h ON h.question_id = s.question_id AND h.rank = 1 LEFT JOIN c ON c.chunk_id = h.chunk_id
"""


def _fused_hits_sql() -> str:
    """DuckDB: dense and keyword top five per question over the Gold chunks, fused by reciprocal rank."""
    dense = f"""
WITH cv AS ({hashed_vectors_sql(f"SELECT chunk_id, text FROM ({GOLD_CHUNKS_SQL})", "chunk_id")}),
qv AS ({hashed_vectors_sql("SELECT question_id, coalesce(question, '') AS text FROM search_questions", "question_id")}),
p AS (SELECT qv.question_id, cv.chunk_id, {sq_distance_sql("cv.embedding", "qv.embedding")} AS d FROM qv CROSS JOIN cv)
SELECT question_id, CAST(row_number() OVER (PARTITION BY question_id ORDER BY round(d, 6), chunk_id) AS INTEGER) AS rank,
       chunk_id
FROM p QUALIFY rank <= {K}
"""
    return rrf_sql(dense, KEYWORD_HITS_SQL, "question_id", "chunk_id")


def _answers_sql(best_sql: str) -> str:
    """DuckDB: templated answers from ``best_sql(question_id, chunk_id)``, one row per question."""
    return f"""
WITH f AS ({best_sql}), c AS ({GOLD_CHUNKS_SQL})
SELECT s.question_id, s.question,
       'Based on the retrieved passage, the library holds ' || CAST(c.number_of_books AS VARCHAR) || ' books in the '
         || c.category || ' category, mostly in ' || c.language || '.' AS answer,
       '[Source: ' || c.doc_id || ' | Category=' || c.category || ', Language=' || c.language || ']' AS citation,
       c.text AS retrieved_passage
FROM search_questions s LEFT JOIN f ON f.question_id = s.question_id
LEFT JOIN c ON c.chunk_id = f.chunk_id
"""


def _reranked_sql() -> str:
    word = VISIBLE_CHAR_SQL + "+"
    return f"""
WITH f AS ({_fused_hits_sql()}), c AS ({GOLD_CHUNKS_SQL}),
q AS (SELECT question_id, coalesce(question, '') AS qt FROM search_questions),
s AS (SELECT f.question_id, f.fused_rank, f.chunk_id, f.score AS fused_score,
             list_distinct(regexp_extract_all(lower(q.qt), '{word}')) AS qw,
             list_distinct(regexp_extract_all(lower(c.text), '{word}')) AS dw
      FROM f JOIN c USING (chunk_id) JOIN q USING (question_id)),
r AS (SELECT *, CASE WHEN len(qw) * len(dw) > 0 THEN len(list_intersect(qw, dw)) / sqrt(len(qw) * len(dw))
                     ELSE 0.0 END AS rerank_score FROM s)
SELECT question_id,
       CAST(row_number() OVER (PARTITION BY question_id ORDER BY round(rerank_score, 9) DESC, fused_rank) AS INTEGER)
         AS rerank_rank, fused_rank, chunk_id, fused_score, rerank_score
FROM r
"""


# Expected-result SQL (DuckDB): hybrid answers over the Gold chunks, without and with reranking.
HYBRID_ANSWERS_SQL = _answers_sql(f"SELECT question_id, chunk_id FROM ({_fused_hits_sql()}) WHERE fused_rank = 1")
RERANKED_SQL = _reranked_sql()
RERANKED_ANSWERS_SQL = _answers_sql(f"SELECT question_id, chunk_id FROM ({RERANKED_SQL}) WHERE rerank_rank = 1")


def _short_chunks_sql() -> str:
    docs = GOLD_DOCUMENTS_SQL.replace(_template_sql(LONG_TEMPLATE), _template_sql(SHORT_TEMPLATE))
    return f"""
WITH d AS ({docs}),
w AS (SELECT *, regexp_extract_all(text, '{VISIBLE_CHAR_SQL}+') AS ws FROM d),
c AS (SELECT *, unnest(range(0, 1 + CAST(ceil(greatest(len(ws) - 20, 0) / 15.0) AS BIGINT))) AS j FROM w WHERE len(ws) > 0)
SELECT doc_id || '_chunk_' || CAST(j AS VARCHAR) AS chunk_id, doc_id, CAST(j AS INTEGER) AS chunk_index,
       array_to_string(list_slice(ws, j * 15 + 1, j * 15 + 20), ' ') AS text, category, language, number_of_books
FROM c
"""


# Expected-result SQL (DuckDB): three-chunk extractive answers in the short-template variant.
SHORT_CHUNKS_SQL = _short_chunks_sql()
TOP3_ANSWERS_SQL = f"""
WITH c AS ({SHORT_CHUNKS_SQL}),
r AS ({bm25_ranking_sql(SHORT_CHUNKS_SQL, "chunk_id", QUESTIONS_SQL, "chunk_id", 3)}),
h AS (SELECT r.qid, r.rank, c.* FROM r JOIN c USING (chunk_id)),
a AS (SELECT qid,
             string_agg(text, ' ' ORDER BY rank) AS answer,
             list({{'document': text, 'source': {{'doc_id': doc_id, 'category': category, 'language': language,
                   'number_of_books': number_of_books}}}} ORDER BY rank) AS citations
      FROM h GROUP BY qid)
SELECT s.question_id, s.question AS query, a.answer, a.citations,
       CAST((SELECT count(*) FROM c) AS INTEGER) AS chunks_indexed
FROM search_questions s LEFT JOIN a ON a.qid = s.question_id
"""
