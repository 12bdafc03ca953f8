"""The retrieval index as stored tables: chunks, vectors and keyword tokens with their statistics."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators import bm25, fusion, vectors
from quire.session import path_exists
from quire.sources import layers

META = ["doc_id", "category", "language", "number_of_books"]


class MissingIndexError(RuntimeError):
    """There is no index to answer from, or it holds no chunks."""


@dataclass(frozen=True)
class StoredIndex:
    chunks: DataFrame  # chunk_id, chunk_index, text and the document's columns
    vectors: DataFrame  # chunk_id, text, embedding and the document's columns
    keywords: bm25.Bm25Index


def write_index(spark: SparkSession, chunks: DataFrame, folder: str, encoder_factory=None,
                known_vectors: DataFrame | None = None) -> StoredIndex:
    """Replace the index in ``folder`` with one of ``chunks``; texts found in ``known_vectors`` are not encoded again."""
    layers.overwrite_layer(chunks, f"{folder}/chunks")
    stored = layers.read_layer(spark, f"{folder}/chunks")
    new = stored.select("chunk_id", "text", *META)
    old = None
    if known_vectors is not None:
        known = known_vectors.select("text", "embedding").dropDuplicates(["text"])
        old = new.join(known, "text").select("chunk_id", "text", "embedding", *META)
        new = new.join(known, "text", "left_anti")
    if encoder_factory is None:
        encoded = new.withColumn("embedding", vectors.hashed_vector(F.col("text")))
    else:
        encoded = vectors.encode_with_model(new, "text", "embedding", encoder_factory)
    encoded = encoded.select("chunk_id", "text", "embedding", *META)
    vectors.write_vector_table(encoded if old is None else encoded.unionByName(old), f"{folder}/vectors")
    index = bm25.build_index(stored, ["chunk_id"])
    layers.overwrite_layer(index.chunks, f"{folder}/tokens")
    layers.overwrite_layer(bm25.term_stats(index), f"{folder}/terms")
    return open_index(spark, folder)


def open_index(spark: SparkSession, folder: str) -> StoredIndex:
    """The index stored in ``folder``; raises when it is missing or empty."""
    names = ("chunks", "vectors", "tokens", "terms")
    missing = [n for n in names if not path_exists(spark, f"{folder}/{n}")]
    if missing:
        raise MissingIndexError(f"{folder} lacks {', '.join(missing)}")
    chunks, vecs, tokens, terms = (layers.read_layer(spark, f"{folder}/{n}") for n in names)
    stats = terms.select("total_chunks", "mean_length").first()
    if stats is None:
        raise MissingIndexError(f"the index in {folder} is empty")
    return StoredIndex(chunks, vecs, bm25.Bm25Index(("chunk_id",), tokens, terms.drop("total_chunks", "mean_length"),
                                                    stats["total_chunks"], stats["mean_length"]))


def rankings(index: StoredIndex, questions: DataFrame, k: int = 5) -> tuple[DataFrame, DataFrame]:
    """Each question's ``k`` best chunks by hashed vectors and by keywords."""
    asked = questions.select("question_id", vectors.hashed_vector(F.coalesce(F.col("question"), F.lit(""))).alias("q_emb"))
    dense = vectors.knn(index.vectors, asked, "question_id", "q_emb", ["chunk_id"], "embedding", k)
    return dense, bm25.search(index.keywords, questions, "question_id", "question", ["chunk_id"], k)


def fused(index: StoredIndex, questions: DataFrame, k: int = 5) -> DataFrame:
    return fusion.rrf(list(rankings(index, questions, k)), "question_id", ["chunk_id"])
