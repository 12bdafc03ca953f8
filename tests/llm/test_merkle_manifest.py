"""Merkle manifests against a tree built in plain Python."""

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from quire.llm import merkle_manifest

DOCS = "doc_id long, text string, lang string, source string, n_chars long, hash string, place string, total string"


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(doc_id, text, lang, source, n_chars):
    parts = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)]
    return h(*parts)


def plain_tree(nodes):
    """The root of ``nodes`` and each node's siblings (before, after) on the way up."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            first = place - place % 3
            paths[i].append(("".join(nodes[first:place]), "".join(nodes[place + 1:first + 3])))
        nodes, at = [h(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)], [place // 3 for place in at]
    return nodes[0], paths


def plain_manifest(rows):
    sources = {}
    for row in rows:
        sources.setdefault(row[3], []).append((row, leaf_of(*row[:5])))
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    for source in order:
        sources[source].sort(key=lambda x: (x[0][0] is not None, x[0][0] or 0, x[1]))
    trees = {s: plain_tree([leaf for _, leaf in sources[s]]) for s in order}
    root, above = plain_tree([trees[s][0] for s in order])
    out = []
    for s, upper in zip(order, above):
        for (row, leaf), path in zip(sources[s], trees[s][1]):
            doc_id, text = row[:2]
            if text is not None and doc_id is not None and zlib.crc32(str(doc_id).encode()) % 2 == 0:
                text = text.replace("\n", "")
            folded = leaf_of(doc_id, text, *row[2:5])
            for before, after in path + upper:
                folded = h(before, folded, after)
            out.append((doc_id, leaf, trees[s][0], root, h(*[b + a for b, a in path + upper]), folded, folded == root))
    return sorted(out, key=str)


def rows_of(sizes):
    """Invented rows: short texts with line breaks, accents, nulls and empty texts, dealt to sources of the given sizes."""
    rows = []
    for source, size in sizes.items():
        for i in range(size):
            text = [None, "", "no break", "one\nbreak é", "two\n\nbreaks 😀"][i % 5]
            rows.append((len(rows) * 7 % 100_003, text, "en" if i % 3 else None, source, i if i % 4 else None, "x", None, "1"))
    return rows


@pytest.mark.parametrize("levels", [1, 2, 7])
def test_manifest_equals_a_plain_tree(spark, levels):
    rows = rows_of({None: 1, "": 2, "a": 100, "b": 9, "é": 10, "c": 3, "z" * 50: 28, "B": 5})
    rows += [rows[5], rows[5], (None, "no id", None, "a", None, "", "", ""), (3, "long text\n" * 50_000, "en", "b", 500_000, "", "", "")]
    docs = spark.createDataFrame(rows, DOCS).repartition(4)
    out = merkle_manifest.build_manifest(docs, block_levels=levels)
    assert sorted(map(tuple, out.collect()), key=str) == plain_manifest(rows)


@pytest.mark.parametrize("sizes", [{"only": 1}, {"only": 4}, {"a": 1, "b": 1}])
def test_small_manifests(spark, sizes):
    rows = rows_of(sizes)
    out = merkle_manifest.build_manifest(spark.createDataFrame(rows, DOCS))
    assert sorted(map(tuple, out.collect()), key=str) == plain_manifest(rows)


def test_an_empty_table_has_no_manifest(spark):
    assert merkle_manifest.build_manifest(spark.createDataFrame([], DOCS)).count() == 0


def test_rows_left_alone_are_verified(spark):
    docs = spark.createDataFrame(rows_of({"a": 30, "b": 3}), DOCS)
    out = merkle_manifest.build_manifest(docs, tampered=lambda d: d["text"])
    assert out.where("verified").count() == 33
    out = merkle_manifest.build_manifest(docs, tampered=lambda d: F.concat(F.coalesce(d["text"], F.lit("")), F.lit("!")))
    assert out.where("verified").count() == 0
