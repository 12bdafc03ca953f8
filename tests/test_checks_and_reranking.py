"""Column checks, chunk tables and reranking on small hand-written tables with their expected rows."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from quire.operators import fusion
from quire.plans import library_search, quality
from quire.sources.tables import SUBMISSION_SCHEMA


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Invented submissions that differ in language and year only; the last one is repeated."""
    folder = tmp_path_factory.mktemp("checks")
    values = [("Arabic", 1900), ("English", 2026), ("arabic", 1899), ("French", 2027), (None, None), ("French", -5), ("", 0)]
    values += [(f"Urdu{i}", 2000) for i in range(20)]
    rows = [(100 - i, dt.datetime(2026, 1, 1), "f", 1, "1", "t", "a", "p", "c", "Art", lang, year, "2026-01-02")
            for i, (lang, year) in enumerate(values)]
    spark.createDataFrame([*rows, rows[-1]], SUBMISSION_SCHEMA).write.parquet(f"{folder}/book_submissions.parquet")
    return str(folder)


def test_languages_in_set(spark, tables):
    row = quality.check_in_set(spark, tables).first()
    assert tuple(row) == (28, 1, 25, False, sorted(["", "French", "arabic", *[f"Urdu{i}" for i in range(20)]]))


def test_years_between_bounds(spark, tables):
    row = quality.check_between(spark, tables).first().asDict()
    assert row == {"element_count": 28, "null_count": 1, "below_count": 3, "above_count": 1, "unexpected_count": 4, "success": False}
    assert quality.check_between(spark, tables, -5, 2027).first()["success"]


def test_sample_shows_the_lowest_offending_submissions_once(spark, tables):
    sample = quality.unexpected_value_sample(spark, tables).orderBy("submission_id").collect()
    assert [tuple(r) for r in sample] == [(74 + i, f"Urdu{19 - i}") for i in range(20)]
    assert quality.unexpected_value_sample(spark, tables, 2).count() == 2


def test_chunks_carry_the_id_and_metadata_of_their_document(spark):
    docs = spark.createDataFrame([("doc_0", "a b c d e f g h", "Art", "Arabic", 3), ("doc_1", "x", None, "English", 1), ("doc_2", " ", "Law", "English", 2)],
                                 "doc_id string, text string, category string, language string, number_of_books long")
    assert sorted(map(tuple, library_search.chunk_documents(docs, 4, 1).collect())) == [
        ("doc_0_chunk_0", "doc_0", 0, "a b c d", "Art", "Arabic", 3), ("doc_0_chunk_1", "doc_0", 1, "d e f g", "Art", "Arabic", 3),
        ("doc_0_chunk_2", "doc_0", 2, "g h", "Art", "Arabic", 3), ("doc_1_chunk_0", "doc_1", 0, "x", None, "English", 1)]


def test_reranking_orders_by_score_and_keeps_fused_order_on_ties(spark):
    fused = spark.createDataFrame([(1, 1, "a", 0.2), (1, 2, "b", 0.9), (1, 3, "c", 0.2), (1, 4, "d", 0.9), (2, 1, "e", -1.0)],
                                  "q long, fused_rank int, chunk_id string, rerank_score double")
    got = fusion.rerank(fused, "q").orderBy("q", "rerank_rank").select("q", "rerank_rank", "chunk_id").collect()
    assert [tuple(r) for r in got] == [(1, 1, "b"), (1, 2, "d"), (1, 3, "a"), (1, 4, "c"), (2, 1, "e")]


def test_overlap_score_counts_shared_words(spark):
    pairs = spark.createDataFrame([("Art books art", "books of ART"), ("law", "art"), (None, "art"), ("", "")], "q string, d string")
    scores = [r[0] for r in pairs.select(fusion.overlap_score(F.col("q"), F.col("d"))).collect()]
    assert scores == [pytest.approx(2 / math.sqrt(2 * 3)), 0, 0, 0]


def test_hybrid_search_returns_fused_candidates_in_the_order_of_the_scorer(spark):
    texts = ["art books", "art", "law books", "law", "music", "history of art", "poetry"]
    chunks = spark.createDataFrame([(f"c{i}", f"doc_{i}", t, "Art", "English", i) for i, t in enumerate(texts)],
                                   "chunk_id string, doc_id string, text string, category string, language string, number_of_books long")
    asked = spark.createDataFrame([(1, "art books"), (2, "law")], "question_id long, question string")

    def longest_first():  # a made-up scorer: long texts win, whatever the question
        return lambda pairs: [len(text) for _, text in pairs]

    fused = {(r.question_id, r.chunk_id): r.fused_rank for r in library_search.fused_candidates(chunks, asked).collect()}
    got = library_search.reranked_candidates(chunks, asked, longest_first).collect()
    assert {(r.question_id, r.chunk_id) for r in got} == set(fused) and fused[1, "c0"] == fused[2, "c3"] == 1
    for question in (1, 2):
        ranked = [r.chunk_id for r in sorted(got, key=lambda r: r.rerank_rank) if r.question_id == question]
        assert ranked == sorted(ranked, key=lambda c: (-len(texts[int(c[1:])]), fused[question, c]))
