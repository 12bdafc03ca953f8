"""DuckDB SQL builders that state ranking results by brute force (used to check the jobs).

They score every (query, chunk) pair, which is fine for checking at test scale and is exactly what the
Spark jobs avoid doing.
"""

from __future__ import annotations

from quire.plans.books import VISIBLE_CHAR_SQL

# A word: a maximal run of non-white-space characters.
WORD_SQL = VISIBLE_CHAR_SQL + "+"


def bm25_ranking_sql(chunks_sql: str, chunk_key: str, queries_sql: str, order_sql: str, k: int) -> str:
    """DuckDB: BM25 of every (query, chunk) pair, top k per query (brute force, for checking)."""
    word = WORD_SQL
    return f"""
WITH ch AS ({chunks_sql}),
tok AS (SELECT {chunk_key}, regexp_extract_all(lower(text), '{word}') AS t FROM ch),
stats AS (SELECT count(*) AS n, avg(len(t)) AS mean FROM tok),
post AS (SELECT {chunk_key}, term, count(*) AS tf, any_value(length) AS length
         FROM (SELECT {chunk_key}, unnest(t) AS term, len(t) AS length FROM tok) GROUP BY ALL),
df AS (SELECT term, count(*) AS doc_freq FROM post GROUP BY term),
raw AS (SELECT term, ln(stats.n - doc_freq + 0.5) - ln(doc_freq + 0.5) AS raw_idf FROM df, stats),
idf AS (SELECT term, CASE WHEN raw_idf >= 0 THEN raw_idf ELSE 0.25 * (SELECT avg(raw_idf) FROM raw) END AS idf FROM raw),
q AS ({queries_sql}),
qtf AS (SELECT qid, term, count(*) AS qtf
        FROM (SELECT qid, unnest(regexp_extract_all(lower(qtext), '{word}')) AS term FROM q) GROUP BY ALL),
contrib AS (
  SELECT qid, {chunk_key}, sum(qtf * idf * tf * 2.5 / (tf + 1.5 * (0.25 + 0.75 * length / stats.mean))) AS score
  FROM qtf JOIN post USING (term) JOIN idf USING (term), stats GROUP BY ALL),
pairs AS (SELECT q.qid, ch.{chunk_key}, coalesce(c.score, 0.0) AS score
          FROM q CROSS JOIN (SELECT DISTINCT {chunk_key} FROM ch) ch LEFT JOIN contrib c USING (qid, {chunk_key}))
SELECT qid, CAST(row_number() OVER (PARTITION BY qid ORDER BY round(score, 6) DESC, {order_sql}) AS INTEGER) AS rank,
       {chunk_key}, round(score, 6) AS score
FROM pairs QUALIFY rank <= {k}
"""


def hashed_vectors_sql(source_sql: str, key: str) -> str:
    """DuckDB: unit-length 64-bucket hashed bag of lower-cased words per ``key`` of ``source_sql(key, text)``."""
    return f"""
WITH src AS ({source_sql}),
tok AS (SELECT {key}, unnest(regexp_extract_all(lower(text), '{WORD_SQL}')) AS t FROM src),
cnt AS (SELECT {key}, CAST(('0x' || substr(md5(t), 1, 8))::UBIGINT % 64 AS INTEGER) AS b, count(*)::DOUBLE AS c
        FROM tok GROUP BY ALL),
nrm AS (SELECT {key}, sqrt(sum(c * c)) AS n FROM cnt GROUP BY ALL),
grid AS (SELECT src.{key}, r.i FROM src, range(64) r(i))
SELECT g.{key}, list(CAST(CASE WHEN n.n > 0 THEN coalesce(c.c, 0) / n.n ELSE 0 END AS FLOAT) ORDER BY g.i) AS embedding
FROM grid g LEFT JOIN cnt c ON c.{key} = g.{key} AND c.b = g.i LEFT JOIN nrm n ON n.{key} = g.{key}
GROUP BY g.{key}
"""


def sq_distance_sql(a: str, b: str) -> str:
    return f"list_sum(list_transform(list_zip({a}::DOUBLE[], {b}::DOUBLE[]), lambda x: (x[1] - x[2]) * (x[1] - x[2])))"


def rrf_sql(dense_sql: str, keyword_sql: str, qid: str, key_cols: str) -> str:
    """DuckDB: reciprocal rank fusion (constant 60); ties keep first-seen order (dense list, then keyword)."""
    return f"""
WITH u AS (SELECT {qid}, {key_cols}, rank, 0 AS l FROM ({dense_sql})
           UNION ALL SELECT {qid}, {key_cols}, rank, 1 AS l FROM ({keyword_sql})),
f AS (SELECT {qid}, {key_cols}, sum(1.0 / (60 + rank)) AS score, min(l * 1000 + rank) AS seen FROM u GROUP BY ALL)
SELECT {qid}, CAST(row_number() OVER (PARTITION BY {qid} ORDER BY round(score, 9) DESC, seen) AS INTEGER) AS fused_rank,
       {key_cols}, score
FROM f
"""
