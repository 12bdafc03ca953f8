"""Each operator against a brute-force version or an exact round trip, on small tables with odd rows."""

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quire.llm import (
    exact_dedup, language_id, license_scan, multi_index, near_duplicates, repeated_passages, sequence_packing,
    source_mixing, stratified_shards, warc_archive,
)
from quire.operators import components as components_module
from quire.operators.components import components
from quire.session import cut_lineage

DOCS = "doc_id long, text string, lang string, source string, n_chars long, size string, rank string, key string"
SPACE = re.compile(r"[\x20\x09-\x0D]+")


def words_of(text):
    return [w for w in SPACE.split(text or "") if w]


def made_up_rows():
    """Invented prose with copies, near copies, shared passages, nulls, empty texts, repeated rows and one long text."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choice("abcdeéfgh") for _ in range(rng.randint(1, 7))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    base, passage = prose(200), prose(60)
    texts = [prose(rng.randint(1, 120)) for _ in range(60)]
    for cut in (1, 3, 9, 30, 60):
        w = base.split(" ")
        w[50:50 + cut] = prose(cut).split(" ")
        texts.append(" ".join(w))
    texts += [base, base.replace(" ", "\n\t", 5), base + " ", base.upper(), f"{prose(20)} {passage} {prose(5)}", f"{passage} {prose(30)}",
              prose(3000), "", " \t", None, None, "one", "One ", "two words", "a a a a a a a", "😀   \x1c x", "word " * 90]
    rows = [(i * 3, t, None if i % 7 == 0 else ("xx" if i % 2 else "yy"), None if i % 11 == 0 else f"s{i % 3}", len(t or ""), "a", "b", "c")
            for i, t in enumerate(texts)]
    return rows + [rows[5], rows[60], (None, texts[3], None, None, None, None, None, None), (None, None, None, None, None, None, None, None),
                   (9, "other text under a repeated id", "xx", "s0", 1, "", "", "")]


ROWS = made_up_rows()


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, DOCS).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def as_set(df):
    return Counter(map(tuple, df.collect()))


def first_id(ids):
    return min((i for i in ids if i is not None), default=None)


def test_exact_copies(docs, no_docs):
    groups = defaultdict(list)
    for row in ROWS:
        groups[SPACE.sub(" ", row[1] or "")].append(row[0])
    want = Counter()
    for text, ids in groups.items():
        for i in ids:
            want[(i, first_id(ids), len(ids), i == first_id(ids), hashlib.sha256(text.encode()).hexdigest())] += 1
    assert as_set(exact_dedup.find_copies(docs).drop("raw_hash")) == want
    assert exact_dedup.find_copies(no_docs).count() == 0


def test_texts_that_share_a_digest_are_told_apart(docs):
    full = as_set(exact_dedup.find_copies(docs).select("doc_id", "keep_id", "group_size"))
    weak = exact_dedup.find_copies(docs, lambda text: F.substring(F.sha2(text, 256), 1, 1))
    assert as_set(weak.select("doc_id", "keep_id", "group_size")) == full


def test_dropping_copies_leaves_each_text_once(docs):
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    texts = [SPACE.sub(" ", r["text"] or "") for r in kept.collect()]
    assert sorted(texts) == sorted({SPACE.sub(" ", r[1] or "") for r in ROWS})


def test_shards_are_even_and_match_the_mixture(spark, docs, no_docs):
    assert stratified_shards.assign_shards(no_docs).count() == 0
    out = stratified_shards.assign_shards(docs).toPandas()
    assert sorted(zip(out["size"], out["text_crc32"])) == sorted((len((r[1] or "").encode()) + 1, zlib.crc32((r[1] or "").encode())) for r in ROWS)
    sizes = out.groupby("shard").size()
    assert list(sizes.index) == list(range(8)) and sizes.max() - sizes.min() <= 1
    assert all(sorted(g["slot"]) == list(range(len(g))) for _, g in out.groupby("shard"))
    many = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"), F.when(F.col("id") % 3 > 0, "hot").otherwise(F.concat(F.lit("s"), F.col("id") % 5)).alias("source"))
    mixed = stratified_shards.assign_shards(many).join(many, "doc_id").groupBy("source", "shard").count().toPandas()
    assert (mixed.groupby("source")["count"].agg(np.ptp) <= 2).all()  # cuts fall between sources, so one row may go either way at both ends


def test_many_small_sources_leave_room_for_the_large_one(spark):
    source = F.when(F.col("id") % 2 == 0, "large").otherwise(F.concat(F.lit("s"), "id"))
    rows = spark.range(8000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"), source.alias("source"))
    out = stratified_shards.assign_shards(rows).join(rows, "doc_id").where("source = 'large'").groupBy("shard").count().toPandas()
    assert len(out) == 8 and out["count"].between(450, 550).all()


def test_mixture_meets_its_budgets(docs, no_docs):
    assert source_mixing.plan_mixture(no_docs).count() == 0
    plan = source_mixing.plan_mixture(docs).toPandas()
    assert sorted(plan["size"]) == sorted(len(words_of(r[1])) for r in ROWS)
    assert (plan["taken"] <= 2 * plan["size"]).all()
    sizes = Counter()
    for row in ROWS:
        sizes[row[3]] += len(words_of(row[1]))
    order = sorted(sizes, key=lambda s: (s is None, s))
    target, left, open_ = dict.fromkeys(order, 0.0), 1.5 * sum(sizes.values()), dict(zip(order, [5, 2, 1] * len(order)))
    while left > 1e-9 and open_:  # hand out by weight, cut at the cap, hand out the excess again
        shares = {s: left * w / sum(open_.values()) for s, w in open_.items()}
        left = 0.0
        for s, share in shares.items():
            target[s] += share
            if target[s] >= 2 * sizes[s]:
                left += target[s] - 2 * sizes[s]
                target[s] = 2.0 * sizes[s]
                del open_[s]
    for (size, goal), rows in plan.groupby(["source_size", "target"]):
        assert any(abs(goal - target[s]) < 1e-6 and size == sizes[s] for s in order)
        assert 0 <= goal - rows["taken"].sum() < 1 + 1e-6
    mixed = source_mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    taken = sum(len(words_of(r["text"])) for r in mixed.collect())
    assert taken == plan["taken"].sum()


def test_hot_group_totals_are_exact(spark):
    rows = spark.range(30000).select(F.lit("s").alias("source"), F.col("id").alias("doc_id"), F.repeat(F.lit("w "), (F.col("id") % 5).cast("int")).alias("text"))
    plan = source_mixing.plan_mixture(rows, share=0.5).agg(F.sum("taken"), F.sum(F.when((F.col("taken") > 0) & (F.col("taken") < F.col("size")), 1).otherwise(0))).first()
    assert plan[0] == 30000 and plan[1] <= 1


def test_repeated_passages_against_brute_force(docs, no_docs):
    assert repeated_passages.remove_repeats(no_docs).count() == 0
    texts, starts = [(r[1] or "").encode().split() for r in ROWS], Counter()
    for w in texts:
        starts.update(tuple(w[i:i + 35]) for i in range(len(w) - 34))
    want = Counter()
    for row, w in zip(ROWS, texts):
        gone = {j for i in range(len(w) - 34) if starts[tuple(w[i:i + 35])] > 1 for j in range(i, i + 35)}
        kept = b" ".join(x for i, x in enumerate(w) if i not in gone)
        want[(row[0], len(w), len(gone), hashlib.sha256(kept).hexdigest(), kept.decode())] += 1
    assert sum(n for (_, _, n, _, _) in want) > 0
    assert as_set(repeated_passages.remove_repeats(docs, with_text=True)) == want


def test_frequent_prefixes_are_extended(docs, monkeypatch):
    want = as_set(repeated_passages.remove_repeats(docs))
    monkeypatch.setattr(repeated_passages, "SUFFIXES_PER_GROUP", 5)
    assert as_set(repeated_passages.remove_repeats(docs)) == want


def encode(text):
    from tokenizers import Tokenizer
    import os
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return tokenizer.encode(text, add_special_tokens=False).ids


def test_packed_sequences_give_back_every_document(docs, no_docs):
    assert sequence_packing.pack_sequences(no_docs).count() == 0
    out = sequence_packing.pack_sequences(docs, capacity=512, with_ids=True).toPandas()
    assert out.groupby("sequence_id")["length"].sum().max() <= 512
    out = out.sort_values(["sequence_id", "offset"])
    assert (out.groupby("sequence_id")["length"].cumsum() - out["length"] == out["offset"]).all()
    assert out["sequence_id"].nunique() <= out["length"].sum() / 512 + 2
    ids = {r.doc_id: encode(r.text) + [0] for r in docs.where("doc_id > 9").select("doc_id", "text").na.fill("").distinct().collect()}
    for doc_id, want in ids.items():
        pieces = out[out["doc_id"] == doc_id].drop_duplicates("piece").sort_values("piece")
        got = b"".join(pieces["ids"])
        assert np.frombuffer(got, "<u4").tolist() == want
        assert pieces["length"].iloc[1:].eq(512).all()
        assert [zlib.crc32(x) for x in pieces["ids"]] == pieces["ids_crc32"].tolist()


def test_corpus_pipeline_ends_in_token_ids(spark, docs):
    import corpus_pipeline
    packed = corpus_pipeline.packed_sequences(spark, docs, "").toPandas()
    assert len(packed) >= len(ROWS) and [len(x) for x in packed["ids"]] == (4 * packed["length"]).tolist()
    assert [zlib.crc32(x) for x in packed["ids"]] == packed["ids_crc32"].tolist()


def test_encoder_on_runs_of_white_space():
    import pyarrow as pa
    from quire.llm.tokens import encoder, read_ranks
    texts = ["", " ", "  ", "   a  b   c ", "a \n b", "a  \n  b  ", " x", "x ", "\n\n a", "it's  'll <|endoftext|> 12 34,,", "word.\n  next\t \tz",
             "a <|endoftext|> b", "<|endoftext|>", "x<|endoftext|><|endoftext|>  y", "<|endoftext|>a b", "a <|endoftext |> b", None, "é 日本 語  😀 a"]
    assert [x.tolist() for x in encoder(read_ranks()).encode_all(pa.array(texts))] == [encode(t or "") for t in texts]


def brute_links(size, percent):
    fold = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
    sets = []
    for row in ROWS:
        w = (row[1] or "").translate(fold).encode().split()
        sets.append({tuple(w[i:i + size]) for i in range(len(w) - size + 1)} if len(w) >= size else {tuple(w)} - {()})
    group = list(range(len(ROWS)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    ids = defaultdict(list)
    for row, g in zip(ROWS, group):
        ids[g].append(row[0])
    return Counter((row[0], len(s), first_id(ids[g])) for row, s, g in zip(ROWS, sets, group))


@pytest.mark.parametrize("size,percent", [(3, 90), (5, 80)])
def test_near_duplicates_against_brute_force(docs, no_docs, size, percent):
    assert near_duplicates.link_near_duplicates(no_docs, size, percent).count() == 0
    want = brute_links(size, percent)
    assert as_set(near_duplicates.link_near_duplicates(docs, size, percent)) == want


def test_large_groups_of_near_copies_are_split(docs, monkeypatch):
    want = brute_links(5, 80)
    monkeypatch.setattr(near_duplicates, "MEMBERS_PER_TASK", 2)
    monkeypatch.setattr(near_duplicates, "BYTES_PER_TASK", 3000)
    assert as_set(near_duplicates.link_near_duplicates(docs)) == want


def test_one_of_each_group_stays_with_repeated_and_null_ids(spark):
    base = [f"w{i}" for i in range(100)]
    near = lambda i: " ".join(base[:i] + ["other"] + base[i + 1:])
    rows = [(1, near(3)), (2, near(40)), (2, "a text of its own under a repeated id"), (None, near(60)), (None, "x y z"), (None, ""), (1, near(80)),
            (None, " ".join(["only", "null", "ids", *base[:50]])), (None, " ".join(["only", "null", "ids", *base[:51]]))]
    kept = Counter(map(tuple, near_duplicates.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()))
    assert kept.total() == 5 and sum(kept[rows[i]] for i in (0, 6)) == 1 and sum(kept[rows[i]] for i in (7, 8)) == 1
    assert all(kept[rows[i]] == 1 for i in (2, 4, 5))


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 20)] + [(7, 7), (119, 200)]
    found = dict(map(tuple, components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in [*range(100, 120), 200]}


def test_components_that_are_stars_take_no_round(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(components_module, "cut_lineage", lambda df: stored.append(df) or cut_lineage(df))
    edges = [(1, 2), (3, 1), (1, 4), (2, 1), (8, 9), (9, 9)]
    found = sorted(map(tuple, components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert found == [(1, 1), (2, 1), (3, 1), (4, 1), (8, 8), (9, 8)]
    assert len(stored) == 1


def test_archives_give_back_every_page(spark):
    # Page bodies made up for the test.
    html = ["<p>a</p>", "<p>é</p>", None, "", "<p>a</p>", "x" * 200_000, "<p>a</p>\r\n\r\nWARC/1.1\r\n"]
    rows = [(i, None if i == 3 else f"http://h/ä b{i}\n", html[i % 7]) for i in range(60)] + [(None, None, "<p>only here</p>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folders = [warc_archive.run_folder(spark, "archive_test") for _ in range(3)]
    first = warc_archive.write_archives(pages, folders[0], shard_bytes=300_000, file_bytes=1500)
    again = warc_archive.write_archives(pages.repartition(5), folders[1], shard_bytes=300_000, file_bytes=1500)
    assert first.count() > 3 and as_set(first) == as_set(again)
    back = {r["page_id"]: r for r in warc_archive.read_archives(spark, folders[0], with_payload=True).collect()}
    firsts = {}
    for page_id, _, body in sorted(rows, key=lambda r: (r[0] is None, r[0])):
        body = (body or "").encode()
        original = firsts.setdefault(body, page_id)
        row = back[page_id]
        assert bytes(back[original]["payload"]) == body and row["payload_bytes"] == len(body)
        assert (row["record_type"], row["refers_to"]) == (("response", None) if original == page_id else ("revisit", original))
        assert row["payload_digest"] == warc_archive.digest_of(body)
    warc_archive.write_archives(pages.limit(0), folders[2])
    assert warc_archive.read_archives(spark, folders[2]).count() == 0


def test_languages_of_held_out_texts(spark, data_dir, docs, no_docs):
    real = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    out = language_id.label_languages(real).join(real, "doc_id").where("held_out")
    assert out.where("lang = lang_pred").count() >= 0.97 * out.count()
    odd = {r["text"]: r for r in docs.select("text", language_id.language_of(F.col("text"), language_id.fit(docs)).alias("l")).select("text", "l.*").collect()}
    assert {odd[t]["lang_pred"] for t in (None, "", " \t")} == {"und"} and odd["one"]["lang_pred"] in ("xx", "yy")
    assert all(0 <= r["score"] <= 1 for r in odd.values())
    assert language_id.label_languages(no_docs).count() == 0
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert {r["lang_pred"] for r in language_id.label_languages(unlabelled).collect()} == {"und"}


def test_unlabelled_texts_with_letters_stay(docs):
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    want = Counter(r[1] for r in ROWS if any(c.isalpha() for c in r[1] or ""))
    assert Counter(r["text"] for r in language_id.keep_identified(unlabelled).collect()) == want


def test_language_model_equals_plain_counting():
    rng = random.Random(8)
    made_up = lambda letters, n: ["".join(rng.choice(letters) for _ in range(rng.randint(1, 8))) for _ in range(n)]
    counts = {"a": Counter(made_up("abcdé", 300)), "b": Counter(made_up("cdefß", 40)), "c": Counter({"uvwxyz": 1})}
    rows = [(x, w, n) for x in counts for w, n in counts[x].items()]
    model = language_id.WordModel(pa.table([list(column) for column in zip(*rows)], ["lang", "word", "n"]))

    def pieces(word, n):
        return [word] if n == 0 else [f"_{word}_"[i:i + n] for i in range(len(word) + 3 - n)]

    tables = {}
    for n in (0, 5, 4, 3, 2, 1):
        seen = {x: Counter() for x in "abc"}
        for x, word, count in rows:
            for piece in pieces(word, n):
                seen[x][piece] += count
        keys = set().union(*seen.values())
        tables[n] = {k: [np.log((seen[x][k] + 0.5) / sum(seen[x][j] + 0.5 for j in keys)) for x in "abc"] for k in keys}
    asked = sorted({*made_up("abcdefßéuvwxyz", 300), *list(counts["a"])[:20], "q", "ü" * 20})
    got = model.scores(pa.array(asked))
    for word, scores in zip(asked, got):
        known = next(([tables[n][p] for p in pieces(word, n) if p in tables[n]] for n in (0, 5, 4, 3, 2, 1)
                      if any(p in tables[n] for p in pieces(word, n))), [[0, 0, 0]])
        assert np.allclose(scores, np.mean(known, axis=0), atol=1e-4), word


def test_nearest_vectors(spark):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(3000, 16))
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(3000 + i, points[0].tolist()) for i in range(40)]
    rows += [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [float("inf")] + [1.0] * 15), (5004, [None] + [1.0] * 15), (5005, [1.0]), (5, points[5].tolist()), (None, points[1].tolist())]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = multi_index.search(vectors, F.col("vec_id") % 100 == 0, k=10, least=1500).toPandas()
    kept = np.concatenate([points, np.repeat(points[:1], 40, axis=0)])
    hits = 0
    for query, rows in found.groupby("query_id"):
        score = (kept * kept[query]).sum(axis=1)
        score[query] = -np.inf
        best = np.lexsort((np.arange(len(kept)), -score))[:10]
        rows = rows.sort_values("rank")
        assert rows["rank"].tolist() == list(range(1, 11)) and np.allclose(rows["score"], score[rows["vec_id"]])
        hits += len(set(best) & set(rows["vec_id"]))
    assert found["query_id"].nunique() == 31 and hits >= 0.9 * len(found)
    assert found[found["query_id"] == 0].sort_values("rank")["vec_id"].tolist() == list(range(3000, 3010))
    assert multi_index.search(vectors.limit(0), F.lit(True)).count() == 0


def test_licence_notices_are_found_wherever_they_stand(spark, docs, no_docs):
    notice = license_scan.TEMPLATES["mit-notice"]
    header = " ".join(license_scan.TEMPLATES["apache-2.0-header"].split())
    changed = header.replace("You may obtain a copy", "You can get one copy").upper()
    filler = "lorem ipsum " * 300  # made-up text around the notices
    rows = [(1, filler + notice), (2, f"{notice} {filler} {notice}"), (3, filler + changed + filler), (4, "released the license"), (5, None), (6, "")]
    found = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["first_word"]) for r in found if r["license"] == "mit-notice") == [(1, 600), (2, 0), (2, 605)]
    assert [r["doc_id"] for r in found if r["license"] == "apache-2.0-header" and 0.9 < r["coverage"] < 1] == [3]
    assert {r["doc_id"] for r in found} == {1, 2, 3}
    assert license_scan.scan_licenses(docs).count() == license_scan.scan_licenses(no_docs).count() == 0


def test_adjacent_licence_notices_against_brute_force(spark):
    # Made-up texts: whole notices between stray words of the notices and other words.
    rng, texts = random.Random(8), ["See the notice: Released under the MIT License. Released under the MIT License. Thanks everyone for reading"]
    notices = {name: license_scan.TEMPLATES[name].split() for name in ("mit-notice", "apache-2.0-header")}
    for i in range(60):
        notice, words = notices["apache-2.0-header" if i % 3 == 0 else "mit-notice"], []
        for _ in range(rng.randint(2, 5)):
            words += [rng.choice(["the", "License", "under", "lorem", "ipsum"]) for _ in range(rng.choice([0, 1, 2, 35]))] + notice
        texts.append(" ".join(words))
    want = set()
    for i, text in enumerate(texts):
        words = text.split()
        for name, notice in notices.items():
            want |= {(i, name, at, len(notice)) for at in range(len(words)) if words[at:at + len(notice)] == notice}
    found = license_scan.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {(0, "mit-notice", 3, 5), (0, "mit-notice", 8, 5)} <= want
    assert sorted((r["doc_id"], r["license"], r["first_word"], r["n_words"]) for r in found if r["license"] in notices) == sorted(want)


def test_common_licences_are_told_apart(spark):
    # Made-up notices in other words than the templates'.
    notices = {
        "bsd-3-clause-notice": "This project is licensed under the BSD 3-Clause License", "isc-notice": "Released under the ISC license",
        "mpl-2.0-notice": "distributed under the Mozilla Public License, version 2.0", "unlicense-tag": "// SPDX-License-Identifier: Unlicense",
        "lgpl-2.1-notice": "released under the GNU Lesser General Public License version 2.1", "cc-by-sa-4.0-notice": "Licensed under CC BY-SA 4.0",
        "gpl-2.0-notice": "covered by the GNU General Public License, version 2", "cc-by-4.0-long-notice":
        "This photo is licensed under a Creative Commons Attribution 4.0 International License"}
    texts = {name: license_scan.TEMPLATES[name] for name in license_scan.TEMPLATES}
    rows = [*notices.items(), *texts.items(), ("none", "Released under the Foo License."), ("none", "the license of this work is public")]
    docs = spark.createDataFrame([(i, f"lorem ipsum {text} dolor sit") for i, (_, text) in enumerate(rows)], "doc_id long, text string")
    found = defaultdict(set)
    for r in license_scan.scan_licenses(docs.repartition(4)).collect():
        found[r["doc_id"]].add(r["license"])
    assert [(name, found[i]) for i, (name, _) in enumerate(rows) if name != "none" and name not in found[i]] == []
    assert all(found[i] == {name} for i, (name, _) in enumerate(rows) if i < len(notices))
    assert not found[len(rows) - 1] and not found[len(rows) - 2]
    at = {name: i for i, (name, _) in enumerate(rows)}
    assert not found[at["agpl-3.0"]] & {"gpl-3.0", "gpl-3.0-header"} and "bsd-3-clause" not in found[at["bsd-2-clause"]]


def test_patience_alignment_recurses_into_gaps():
    assert license_scan.aligned(list("xababy"), list("zabw")) in ([1, 2], [3, 4], [1, 4])
    assert license_scan.aligned(list("xabcabcdy"), list("abcabcd")) == list(range(1, 8))
    assert license_scan.longest_rising([5, 1, 4, 2, 3]) == [1, 3, 4]


def test_the_pipeline_runs_through(spark, tmp_path):
    import corpus_pipeline
    tables = {"some": ROWS, "none": [], "nulls": [(None,) * 8] * 3}
    packed = {}
    for name, rows in tables.items():
        spark.createDataFrame(rows, DOCS).write.parquet(str(tmp_path / name / "documents.parquet"))
        packed[name] = corpus_pipeline.run(spark, str(tmp_path / name)).toPandas()
    assert packed["none"].empty and packed["nulls"].empty
    some = packed["some"]
    assert set(some["doc_id"]) <= {r[0] for r in ROWS} and some["doc_id"].nunique() > 50
    assert [len(x) for x in some["ids"]] == (4 * some["length"]).tolist() and (some.groupby("sequence_id")["length"].sum() <= 2048).all()
