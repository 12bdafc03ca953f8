"""Reciprocal rank fusion, reranking and templated answers."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quire.functions.text import lower_words

RRF_CONSTANT = 60


def rrf(rankings: Sequence[DataFrame], qid: str, id_cols: Sequence[str], constant: int = RRF_CONSTANT,
        rank_col: str = "rank", digits: int = 9) -> DataFrame:
    """Fuse ranked lists: score = sum of 1 / (constant + rank) over the lists holding a candidate.

    Every candidate is kept.  Ties keep first-seen order: earlier list first,
    then lower rank within it.  Output: qid, fused_rank (from 1), id_cols, score.
    """
    ids = list(id_cols)
    tagged = None
    for i, r in enumerate(rankings):
        part = r.select(qid, *ids, F.col(rank_col).alias("_rank"), F.lit(i).alias("_list"))
        tagged = part if tagged is None else tagged.unionByName(part)
    fused = tagged.groupBy(qid, *ids).agg(
        F.sum(F.lit(1.0) / (F.lit(constant) + F.col("_rank"))).alias("score"),
        F.min(F.struct("_list", "_rank")).alias("_seen"))
    w = Window.partitionBy(qid).orderBy(F.round("score", digits).desc(), F.col("_seen").asc())
    return fused.select(qid, F.row_number().over(w).cast("int").alias("fused_rank"), *ids, "score")


def overlap_score(query_text: Column, doc_text: Column) -> Column:
    """Native stand-in for a cross-encoder: shared distinct lower-cased words over sqrt of both sizes."""
    q = F.array_distinct(F.coalesce(lower_words(query_text), F.array().cast("array<string>")))
    d = F.array_distinct(F.coalesce(lower_words(doc_text), F.array().cast("array<string>")))
    shared = F.size(F.array_intersect(q, d)).cast("double")
    denom = F.sqrt(F.size(q).cast("double") * F.size(d).cast("double"))
    return F.when(denom > 0, shared / denom).otherwise(F.lit(0.0))


def score_pairs_with_model(pairs: DataFrame, query_col: str, doc_col: str, out_col: str,
                           scorer_factory: Callable[[], Callable[[list[tuple[str, str]]], np.ndarray]]) -> DataFrame:
    """Score (query, document) pairs with a supplied cross-encoder, loaded once per task."""
    @F.pandas_udf(T.DoubleType())
    def score(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        model = scorer_factory()
        for qs, ds in batches:
            pairs_ = list(zip(qs.fillna("").tolist(), ds.fillna("").tolist()))
            yield pd.Series(np.asarray(model(pairs_), dtype=np.float64))

    return pairs.withColumn(out_col, score(F.col(query_col), F.col(doc_col)))


def rerank(fused: DataFrame, qid: str, score_col: str = "rerank_score") -> DataFrame:
    """Reorder fused candidates by ``score_col`` descending, ties keeping fused order."""
    w = Window.partitionBy(qid).orderBy(F.round(score_col, 9).desc(), F.col("fused_rank").asc())
    return fused.withColumn("rerank_rank", F.row_number().over(w).cast("int"))


_PLACEHOLDER = re.compile(r"\{(\w+)\}")


def render(template: str, values: dict[str, Column]) -> Column:
    """Fill ``{name}`` placeholders with column values (numbers as decimal text)."""
    parts: list[Column] = []
    pos = 0
    for m in _PLACEHOLDER.finditer(template):
        if m.start() > pos:
            parts.append(F.lit(template[pos:m.start()]))
        parts.append(values[m.group(1)].cast("string"))
        pos = m.end()
    if pos < len(template):
        parts.append(F.lit(template[pos:]))
    return F.concat(*parts)
