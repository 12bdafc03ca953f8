"""The stored index after corrections against a fresh build, and retriever measures against a plain loop."""

from collections import defaultdict

import pytest
import regex

from quire.operators.lakehouse import run_instant
from quire.plans import corrections, lakehouse, library_search, library_upkeep, stored_index
from quire.session import run_folder


def rows(df):
    return sorted(map(repr, df.collect()))


def test_corrected_index_equals_a_fresh_build(spark, data_dir):
    tables, work = f"{data_dir}/sf0.001", run_folder(spark, "upkeep_test")
    stored = lakehouse.refresh_layers(spark, lakehouse.valid_rows(spark, tables), f"{work}/layers")
    old = stored_index.write_index(spark, library_search.chunks_of_gold(spark.read.parquet(stored.gold_path)), f"{work}/index")
    updates = corrections.read_updates(spark, tables)
    current = stored_index.open_index(spark, library_upkeep.apply_corrections(spark, stored.silver_path, updates, f"{work}/index", f"{work}/new"))
    merged = corrections.merge_into_silver(spark, spark.read.parquet(stored.silver_path), updates, run_instant())
    fresh = stored_index.write_index(spark, library_search.chunks_of_gold(lakehouse.gold_from_silver(merged)), f"{work}/fresh")
    assert rows(current.chunks) != rows(old.chunks)
    for have, want in ((current.chunks, fresh.chunks), (current.vectors, fresh.vectors), (current.keywords.terms, fresh.keywords.terms)):
        assert rows(have.select(*want.columns)) == rows(want)
    asked = library_search.questions(spark, tables)
    answers = library_upkeep.answers_from_index(spark, f"{work}/new/index", asked)
    assert answers.count() == asked.count() and answers.where("answer is null").isEmpty()


def test_a_missing_index_is_an_error(spark, tmp_path):
    with pytest.raises(stored_index.MissingIndexError):
        stored_index.open_index(spark, f"{tmp_path}/none")


def test_retriever_measures(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    spoken = lambda text: " " + " ".join(regex.findall(r"[\p{L}\p{Nd}]+", (text or "").lower())) + " "
    chunks = library_search.gold_chunks(spark, tables)
    questions = library_search.questions(spark, tables)
    index = stored_index.write_index(spark, chunks, run_folder(spark, "measure_test"))
    meta = {r.chunk_id: (spoken(r.category), spoken(r.language)) for r in chunks.collect()}
    text = {r.question_id: spoken(r.question) for r in questions.collect()}
    named = lambda q, value: value.strip() != "" and value in text[q]
    judged = [q for q in text if any(named(q, c) for c, _ in meta.values())]
    any_language = {q: any(named(q, l) for _, l in meta.values()) for q in judged}
    dense, keyword = stored_index.rankings(index, questions)
    ranked = {"dense": dense, "keyword": keyword, "fused": stored_index.fused(index, questions).where("fused_rank <= 5").withColumnRenamed("fused_rank", "rank")}
    got = {r.method: r for r in library_upkeep.evaluate_retrievers(spark, tables).collect()}
    assert len(judged) > 0 and set(got) == set(ranked)
    for method, ranking in ranked.items():
        best = defaultdict(lambda: 0)
        for r in ranking.select("question_id", "chunk_id", "rank").orderBy("rank").collect():
            category, language = meta[r.chunk_id]
            if r.question_id in any_language and named(r.question_id, category) and (named(r.question_id, language) or not any_language[r.question_id]):
                best[r.question_id] = best[r.question_id] or r["rank"]
        assert (got[method].questions, got[method].hits_at_1, got[method].hits_at_5) == (len(judged), sum(v == 1 for v in best.values()), len(best))
        assert got[method].mean_reciprocal_rank == pytest.approx(sum(1 / v for v in best.values()) / len(judged))
