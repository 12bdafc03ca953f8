import math
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quire.operators import bm25, fusion, text, vectors


def test_chunk_counts(spark):
    sizes = [0, 1, 15, 16, 25, 26, 48, 51]
    df = spark.createDataFrame([(n, " ".join(f"w{i}" for i in range(n))) for n in sizes], "n int, text string")
    got = Counter(r.n for r in text.chunk_texts(df, ["n"]).collect())
    assert [got.get(n, 0) for n in sizes] == [0, 1, 1, 2, 2, 3, 5, 5]


def test_chunks_rebuild_the_word_list(spark):
    words = [f"w{i}" for i in range(37)]
    df = spark.createDataFrame([(1, "  \t".join(words) + "\n")], "id int, text string")
    chunks = sorted(text.chunk_texts(df, ["id"], size=15, overlap=5).collect(), key=lambda r: r.chunk_index)
    rebuilt = chunks[0].text.split(" ") + sum((c.text.split(" ")[5:] for c in chunks[1:]), [])
    assert rebuilt == words


@pytest.mark.parametrize("size,overlap", [(0, 0), (15, -1), (15, 15)])
def test_chunk_window_must_be_valid(size, overlap):
    with pytest.raises(ValueError):
        text.check_window(size, overlap)


def test_rrf_keeps_first_seen_order(spark):
    dense = spark.createDataFrame([(1, "a", 1), (1, "b", 2), (1, "c", 3)], "q int, id string, rank int")
    keyword = spark.createDataFrame([(1, "c", 1), (1, "d", 2), (1, "a", 3)], "q int, id string, rank int")
    got = fusion.rrf([dense, keyword], "q", ["id"]).orderBy("fused_rank").collect()
    assert [r.id for r in got] == ["a", "c", "b", "d"]
    assert got[0].score == pytest.approx(1 / 61 + 1 / 63) and got[2].score == pytest.approx(1 / 62)


def brute_bm25(docs, query, k=5):
    toks = {i: t.lower().split() for i, t in docs.items()}
    n = len(toks)
    avg = sum(len(t) for t in toks.values()) / n
    df = Counter(w for t in toks.values() for w in set(t))
    raw = {w: math.log(n - c + 0.5) - math.log(c + 0.5) for w, c in df.items()}
    eps = 0.25 * sum(raw.values()) / len(raw)
    idf = {w: (v if v >= 0 else eps) for w, v in raw.items()}
    scores = {}
    for i, t in toks.items():
        tf = Counter(t)
        s = 0.0
        for w in query.lower().split():
            f = tf.get(w, 0)
            s += idf.get(w, 0.0) * f * 2.5 / (f + 1.5 * (0.25 + 0.75 * len(t) / avg))
        scores[i] = s
    return sorted(scores, key=lambda i: (-round(scores[i], 6), i))[:k]


def test_bm25_top_k_matches_brute_force_with_padding_and_negative_idf(spark):
    # A tiny corpus where common words get a floored, negative idf.
    docs = {1: "the cat sat", 2: "the dog sat", 3: "the cat ran", 4: "a bird", 5: "the end", 6: "cat cat cat",
            7: "the the", 8: "zebra"}
    queries = {10: "the", 11: "cat", 12: "unknown words", 13: "", 14: "The cat the"}
    cdf = spark.createDataFrame(list(docs.items()), "id int, text string")
    qdf = spark.createDataFrame(list(queries.items()), "q int, text string")
    index = bm25.build_index(cdf, ["id"])
    top = bm25.search(index, qdf, "q", "text", ["id"], 5).orderBy("q", "rank").collect()
    for q, qt in queries.items():
        assert [r.id for r in top if r.q == q] == brute_bm25(docs, qt), q


def test_exact_knn_matches_numpy(spark, monkeypatch):
    monkeypatch.setattr(vectors, "QUERIES_PER_BLOCK", 2)
    monkeypatch.setattr(vectors, "CANDIDATES_PER_BLOCK", 25)
    rng = np.random.default_rng(7)
    cands = rng.normal(size=(60, 8)).astype(np.float32)
    qs = rng.normal(size=(5, 8)).astype(np.float32)
    cdf = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(cands)], "id long, emb array<float>")
    qdf = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(qs)], "q long, qe array<float>")
    got = vectors.knn(cdf, qdf, "q", "qe", ["id"], "emb", 4).orderBy("q", "rank").collect()
    for qi, qv in enumerate(qs.astype(np.float64)):
        d = ((cands.astype(np.float64) - qv) ** 2).sum(1)
        want = sorted(range(len(cands)), key=lambda i: (round(d[i], 6), i))[:4]
        assert [r.id for r in got if r.q == qi] == want


def test_hashed_vector_is_unit_length_and_matches_python(spark):
    import hashlib
    t = "Books, books and more BOOKS"
    df = spark.createDataFrame([(t,), ("",)], "t string")
    v = df.select(vectors.hashed_vector(F.col("t")).alias("v")).collect()
    counts = np.zeros(64)
    for tok in re.findall(r"\S+", t.lower()):
        counts[int(hashlib.md5(tok.encode()).hexdigest()[:8], 16) % 64] += 1
    assert np.allclose(v[0].v, counts / np.linalg.norm(counts), atol=1e-6)
    assert v[1].v == [0.0] * 64


def test_bm25_in_many_small_blocks_matches_brute_force(spark, monkeypatch):
    import random
    rnd = random.Random(3)
    vocab = [f"w{i}" for i in range(60)]
    weights = [1 / (i + 1) for i in range(60)]  # Zipf-like: a few very common words
    docs = {i: " ".join(rnd.choices(vocab, weights, k=rnd.randint(3, 25))) for i in range(400)}
    queries = {q: " ".join(rnd.choices(vocab, weights, k=rnd.randint(1, 12))) for q in range(30)}
    queries[99] = "absent words only"
    cdf = spark.createDataFrame(list(docs.items()), "id int, text string")
    qdf = spark.createDataFrame(list(queries.items()), "q int, text string")
    index = bm25.build_index(cdf, ["id"])
    monkeypatch.setattr(bm25, "QUERIES_PER_BLOCK", 12)
    monkeypatch.setattr(bm25, "SCORES_PER_BATCH", 100)
    top = bm25.search(index, qdf, "q", "text", ["id"], 5).orderBy("q", "rank").collect()
    for q, qt in queries.items():
        assert [r.id for r in top if r.q == q] == brute_bm25(docs, qt), q


def test_ordinals_number_rows_in_order_across_partitions(spark):
    from quire.operators.lakehouse import ordinals
    rows = [(f"c{i % 37:02d}", f"l{i % 3}") for i in range(300)]
    df = spark.createDataFrame(list(set(rows)), "category string, language string").repartition(7)
    got = ordinals(df, ["category", "language"]).collect()
    want = sorted(set(rows))
    assert sorted((r.ordinal, r.category, r.language) for r in got) == [(i, c, l) for i, (c, l) in enumerate(want)]


def test_knn_with_no_queries_or_single_vector_is_empty(spark):
    cdf = spark.createDataFrame([(1, [0.0, 1.0])], "id long, emb array<float>")
    qdf = spark.createDataFrame([], "q long, qe array<float>")
    assert vectors.knn(cdf, qdf, "q", "qe", ["id"], "emb", 3).count() == 0
    assert vectors.approx_knn(cdf, "id", "emb", 3).count() == 0


def test_approximate_knn_finds_nine_tenths_of_the_exact_neighbours(spark, data_dir, monkeypatch):
    monkeypatch.setattr(vectors, "QUERIES_PER_BLOCK", 700)
    monkeypatch.setattr(vectors, "CANDIDATES_PER_BLOCK", 100)
    vecs = spark.read.parquet(f"{data_dir}/sf0.1/embeddings.parquet").select("vec_id", "embedding")
    x, ids = (np.stack(c) for c in zip(*[(np.array(r.embedding, float), r.vec_id) for r in vecs.collect()]))
    got = vectors.approx_knn(vecs, "vec_id", "embedding", 5).toPandas().groupby("vec_id")["neighbor_id"].agg(set)
    d = (x * x).sum(1)[:, None] + (x * x).sum(1)[None, :] - 2 * x @ x.T
    np.fill_diagonal(d, np.inf)
    exact = ids[np.argsort(d, axis=1)[:, :5]]
    assert len(got) == len(ids) and all(len(s) == 5 for s in got)
    assert np.mean([len(got[i] & set(e)) / 5 for i, e in zip(ids, exact)]) >= 0.9


@pytest.mark.parametrize("clustered", [True, False])
def test_search_effort_follows_the_vectors(spark, clustered):
    rng = np.random.default_rng(5)
    spread = rng.normal(size=(20_000, 16))
    points = rng.normal(size=(200, 16))[np.arange(20_000) % 200] + 0.1 * spread if clustered else spread
    vecs = spark.createDataFrame(pd.DataFrame({"id": np.arange(20_000), "emb": points.tolist()})).repartition(4).cache()
    index = vectors.fit_lists(vecs, "id", "emb", 5)
    if clustered:
        assert index.probes < 0.1 * len(index.centers)
    found = vectors.approx_knn(vecs, "id", "emb", 5, index).where("id % 40 = 0").toPandas().groupby("id")["neighbor_id"].agg(set)
    hits = 0
    for i, near in found.items():
        distance = ((points - points[i]) ** 2).sum(1)
        distance[i] = np.inf
        hits += len(near & set(np.argpartition(distance, 5)[:5].tolist()))
    assert len(found) == 500 and hits >= 0.9 * 5 * 500
    vecs.unpersist()


def test_few_queries_go_to_the_candidates(spark, capsys):
    rows = spark.createDataFrame([(i, [float(i), float(i % 7)]) for i in range(60)], "id long, x array<float>")
    asked = spark.createDataFrame([(100, [10.2, 3.0]), (5, [5.0, 5.0])], "qid long, q array<float>")
    found = vectors.knn(rows, asked, "qid", "q", ["id"], "x", 3, exclude_self=True)
    found.explain()
    assert "CoGroup" not in capsys.readouterr().out
    expected = {}
    for qid, q in ((100, (10.2, 3.0)), (5, (5.0, 5.0))):
        near = sorted((round((i - q[0]) ** 2 + (i % 7 - q[1]) ** 2, 4), i) for i in range(60) if i != qid)
        expected[qid] = [i for _, i in near[:3]]
    got = {qid: [r["id"] for r in sorted(found.collect(), key=lambda r: r["rank"]) if r["qid"] == qid] for qid in expected}
    assert got == expected
