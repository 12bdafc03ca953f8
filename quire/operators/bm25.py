"""BM25 keyword index and top-k search.

Index: each chunk is one index document and stays one row with its tokens,
lower-cased words with punctuation kept.  The term table carries doc_freq and

    raw_idf = ln(N - df + 0.5) - ln(df + 0.5)
    idf     = raw_idf if raw_idf >= 0 else epsilon * mean(raw_idf over terms)

Search sends the terms of a block of queries to every task.  A task scores its
chunks batch by batch and keeps each query's best k, so neither tokens nor
(query, chunk) scores are shuffled and a task's memory doesn't grow with its
partition.  Chunks that share no term with a query score 0 and compete like all
others.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from quire.functions.text import lower_words
from quire.session import cut_lineage

K1 = 1.5
B = 0.75
EPSILON = 0.25
DIGITS = 6
QUERIES_PER_BLOCK = 5_000
# Scores held at once in a task: queries of the block times chunks of a batch.
SCORES_PER_BATCH = 4_000_000


@dataclass(frozen=True)
class Bm25Index:
    id_cols: tuple[str, ...]
    chunks: DataFrame  # id_cols, tokens
    terms: DataFrame  # term, doc_freq, raw_idf, idf
    total_chunks: int
    mean_length: float


def build_index(chunks: DataFrame, id_cols: Sequence[str], text_col: str = "text",
                epsilon: float = EPSILON) -> Bm25Index:
    tokens = F.coalesce(lower_words(F.col(text_col)), F.array().cast("array<string>"))
    return index_of_tokens(cut_lineage(chunks.select(*id_cols, tokens.alias("tokens"))), id_cols, epsilon)


def index_of_tokens(rows: DataFrame, id_cols: Sequence[str], epsilon: float = EPSILON) -> Bm25Index:
    """The index of stored rows of ids and tokens; only the term table is computed."""
    stats = rows.agg(F.count(F.lit(1)).alias("n"), F.avg(F.size("tokens")).alias("mean")).first()
    n_chunks, mean_length = int(stats["n"]), float(stats["mean"] or 0.0)
    df = (rows.select(F.explode(F.array_distinct("tokens")).alias("term"))
          .groupBy("term").agg(F.count(F.lit(1)).alias("doc_freq")))
    terms = weigh_terms(df, n_chunks, epsilon)
    return Bm25Index(tuple(id_cols), rows, terms, n_chunks, mean_length)


def weigh_terms(doc_freqs: DataFrame, n_chunks: int, epsilon: float = EPSILON) -> DataFrame:
    """``doc_freqs`` (term, doc_freq) with raw_idf and idf."""
    raw = F.log(F.lit(n_chunks) - F.col("doc_freq") + F.lit(0.5)) - F.log(F.col("doc_freq") + F.lit(0.5))
    with_raw = cut_lineage(doc_freqs.withColumn("raw_idf", raw))
    mean_raw = with_raw.agg(F.avg("raw_idf")).first()[0] or 0.0
    return with_raw.withColumn(
        "idf", F.when(F.col("raw_idf") >= 0, F.col("raw_idf")).otherwise(F.lit(epsilon * mean_raw)))


def term_stats(index: Bm25Index) -> DataFrame:
    """Per term: doc_freq, raw_idf, idf, and the corpus's total_chunks and mean_length."""
    return index.terms.select("term", "doc_freq", "raw_idf", "idf",
                              F.lit(index.total_chunks).cast("bigint").alias("total_chunks"),
                              F.lit(index.mean_length).cast("double").alias("mean_length"))


class QueryBlock:
    """The terms of some queries, arranged by term."""

    def __init__(self, ids: list, terms: pd.DataFrame):
        self.ids = ids
        terms = terms.sort_values(["term", "query"])
        self.terms = pa.array(terms["term"].unique(), pa.string())
        self.starts = np.searchsorted(terms["term"].to_numpy(), self.terms.to_numpy(zero_copy_only=False))
        self.starts = np.append(self.starts, len(terms)).astype(np.int64)
        self.query, self.weight = terms["query"].to_numpy(np.int64), terms["weight"].to_numpy(float)

    def scores(self, tokens: pa.ListArray, mean_length: float, k1: float, b: float) -> np.ndarray:
        """BM25 of every query (rows) and chunk (columns)."""
        lengths = np.diff(tokens.offsets.to_numpy())
        known = pc.index_in(tokens.flatten(), self.terms)
        at = np.flatnonzero(known.is_valid().to_numpy(zero_copy_only=False))
        term = known.take(pa.array(at)).to_numpy().astype(np.int64)
        pair, tf = np.unique(np.repeat(np.arange(len(lengths)), lengths)[at] * len(self.terms) + term, return_counts=True)
        chunk, term = np.divmod(pair, max(1, len(self.terms)))
        impact = tf * (k1 + 1) / (tf + k1 * (1 - b + b * lengths[chunk] / (mean_length or 1.0)))
        n = self.starts[term + 1] - self.starts[term]
        entry = np.repeat(np.arange(len(pair)), n)
        place = np.repeat(self.starts[term] - (np.cumsum(n) - n), n) + np.arange(len(entry))
        cell = self.query[place] * len(lengths) + chunk[entry]
        return np.bincount(cell, impact[entry] * self.weight[place], len(self.ids) * len(lengths)).reshape(len(self.ids), -1)


def search(index: Bm25Index, queries: DataFrame, qid: str, text_col: str, order_cols: Sequence[str], k: int,
           k1: float = K1, b: float = B) -> DataFrame:
    """Each query's ``k`` best chunks: qid, rank (from 1), id_cols and score.

    Order: the score rounded to 6 decimals, descending, then ``order_cols``.  Every chunk counts, also with a zero or
    negative score, so a query without known words gets the first chunks.  Queries are taken in blocks of bounded size,
    one pass over the chunks for each.
    """
    spark, ids = queries.sparkSession, list(index.id_cols)
    blocks = max(1, math.ceil(queries.count() / QUERIES_PER_BLOCK))
    types = {f.name: f.dataType for f in [*queries.schema.fields, *index.chunks.schema.fields]}
    schema = T.StructType([T.StructField("_query", types[qid])] + [T.StructField(c, types[c]) for c in ids]
                          + [T.StructField("score", T.DoubleType())])
    arrow_schema = to_arrow_schema(schema)
    found = None
    for number in range(blocks):
        block = (queries.where(F.pmod(F.xxhash64(qid), F.lit(blocks)) == number)
                 .select(qid, lower_words(F.col(text_col)).alias("tokens")))
        keys = [r[0] for r in block.select(qid).collect()]
        places = {key: i for i, key in enumerate(keys)}
        terms = (block.select(qid, F.explode("tokens").alias("term")).groupBy(qid, "term").agg(F.count(F.lit(1)).alias("n"))
                 .join(index.terms, "term").select(qid, "term", (F.col("n") * F.col("idf")).alias("weight")).toPandas())
        terms["query"] = terms[qid].map(places)
        shared = spark.sparkContext.broadcast(QueryBlock(keys, terms))

        def best(batches, shared=shared):
            asked, kept = shared.value, None
            ascending = [True, False] + [True] * len(order_cols)
            step = max(1, SCORES_PER_BATCH // max(1, len(asked.ids)))
            for batch in batches:
                for start in range(0, batch.num_rows, step):
                    part = batch.slice(start, step)
                    frame = part.select(ids).to_pandas()
                    order = frame.sort_values(list(order_cols)).index.to_numpy()
                    score = asked.scores(part.column("tokens").take(pa.array(order)), index_mean, k1, b)
                    points = np.floor(score * 10 ** DIGITS + 0.5).astype(np.int64)
                    # One whole number orders by score, then by place; it is unique, so a partial sort is exact.
                    rank = -(points * len(order) - np.arange(len(order)))
                    top = np.argpartition(rank, min(k, len(order)) - 1, axis=1)[:, :k]
                    query = np.repeat(np.arange(len(asked.ids)), top.shape[1])
                    new = frame.iloc[order[top.ravel()]].assign(_query=query, score=points[query, top.ravel()] / 10 ** DIGITS)
                    kept = new if kept is None else pd.concat([kept, new])
                    kept = kept.sort_values(["_query", "score", *order_cols], ascending=ascending).groupby("_query").head(k)
            if kept is not None and len(kept):
                kept["_query"] = [asked.ids[i] for i in kept["_query"]]
                yield pa.RecordBatch.from_pandas(kept[["_query", *ids, "score"]], schema=arrow_schema, preserve_index=False)

        index_mean = index.mean_length
        part = index.chunks.mapInArrow(best, schema)
        found = part if found is None else found.unionByName(part)
    by_score = Window.partitionBy("_query").orderBy(F.desc("score"), *order_cols)
    return (found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)
            .select(F.col("_query").alias(qid), "rank", *ids, "score"))
