"""The updatable keyword index against fresh builds and full scoring."""

import random

import pytest
from pyspark.sql import functions as F

from quire.operators import bm25, postings

TOPICS = {"sea": "whale tide salt harbour sail", "sky": "cloud wind storm lark dawn", "land": "field plough barley stone hedge"}


def texts_of(seed, ids):
    """Made-up texts that start with their topic and share a few common words."""
    rng = random.Random(seed)
    rows = []
    for i in ids:
        topic = rng.choice(list(TOPICS))
        rows.append((i, " ".join([topic, *rng.choices(TOPICS[topic].split(), k=rng.randint(1, 6)), *rng.choices(["the", "a", "old"], k=3)])))
    return rows


@pytest.fixture(scope="module")
def corrected(spark, tmp_path_factory):
    """An index after two updates, and the texts that stand in it."""
    folder = str(tmp_path_factory.mktemp("index"))
    first = texts_of(1, range(1200)) + [(5000, None), (5001, "")]
    second = texts_of(2, range(1000, 1300)) + [(5000, "Whale whale")]
    third = texts_of(3, range(1250, 1260))
    postings.update(spark, folder, spark.createDataFrame(first, "id long, text string"))
    postings.update(spark, folder, spark.createDataFrame(second, "id long, text string"),
                    spark.createDataFrame([(i,) for i in [*range(50), 1001, 99999]], "id long"))
    postings.update(spark, folder, spark.createDataFrame(third, "id long, text string"), spark.createDataFrame([(1299,), (7,)], "id long"))
    standing = {i: t for i, t in first if i not in range(50)} | dict(second) | dict(third)
    del standing[1299]
    return folder, spark.createDataFrame(list(standing.items()), "id long, text string")


def test_statistics_after_updates_equal_a_fresh_build(spark, corrected):
    folder, texts = corrected
    fresh, now = bm25.build_index(texts, ["id"]), postings.latest(spark, folder)
    assert (now.texts, now.words / now.texts) == (fresh.total_chunks, pytest.approx(fresh.mean_length))
    kept = {r["term"]: (r["doc_freq"], pytest.approx(r["idf"])) for r in postings.term_weights(spark, folder, now).collect()}
    assert kept == {r["term"]: (r["doc_freq"], r["idf"]) for r in fresh.terms.collect()}


def test_search_equals_full_scoring_and_skips_blocks(spark, corrected):
    folder, texts = corrected
    asked = spark.createDataFrame([(1, "sea whale salt"), (2, "plough the field the"), (3, "storm"), (4, "unheard of"), (5, None), (6, "whale WHALE dawn")],
                                  "q long, text string")
    found = postings.search(spark, folder, asked, "q", "text", 5)
    full = bm25.search(bm25.build_index(texts, ["id"]), asked, "q", "text", ["id"], 5).where("score > 0")
    assert sorted(map(tuple, found.hits.collect())) == sorted(map(tuple, full.select("q", "rank", "id", "score").collect()))
    effort = found.effort.agg(F.sum("blocks_scored"), F.sum("blocks_with_terms")).first()
    assert effort[0] < effort[1]


def test_an_interrupted_update_is_not_read(spark, tmp_path):
    folder = str(tmp_path)
    postings.update(spark, folder, spark.createDataFrame([(1, "one text")], "id long, text string"))
    spark.createDataFrame([("text", 7)], "term string, doc_freq long").write.parquet(f"{folder}/counts/segment=s00000002-cut")
    now = postings.update(spark, folder, spark.createDataFrame([], "id long, text string"))
    assert {r["term"]: r["doc_freq"] for r in postings.term_weights(spark, folder, now).collect()} == {"one": 1, "text": 1}


def test_unclear_ids_are_refused(spark, tmp_path):
    for ids in ([1, 1], [None]):
        with pytest.raises(ValueError):
            postings.update(spark, str(tmp_path), spark.createDataFrame([(i, "x") for i in ids], "id long, text string"))


def test_ids_of_the_first_segment_are_not_looked_up(spark, tmp_path):
    folder = str(tmp_path)
    for ids in ([1, 2], [2]):
        now = postings.update(spark, folder, spark.createDataFrame([(i, "one text") for i in ids], "id long, text string"))
    rows = postings.standing(spark, folder, postings.read(spark, folder, "texts", now.segments), now.segments)
    assert sorted((r.id, r.segment) for r in rows.collect()) == [(1, now.segments[0]), (2, now.segments[1])]
    read = [f for f in rows.inputFiles() if "/replaced/" in f]
    assert read and all(now.segments[1] in f for f in read)
