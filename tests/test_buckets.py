"""Bucketed merges against plain merges, and what they leave untouched."""

import os
from collections import Counter

import pytest

from quire.operators import merge
from quire.sources import buckets

BOOKS = "book_id long, title string, lang string"


def files_of(path):
    return {os.path.join(folder, f): os.stat(os.path.join(folder, f)).st_mtime_ns
            for folder, _, files in os.walk(path) for f in files if f.endswith(".parquet")}


def test_merge_rewrites_only_the_buckets_of_its_keys(spark, tmp_path):
    path = str(tmp_path / "books")
    target = spark.createDataFrame([(i % 900, f"t{i}", "Arabic") for i in range(1000)] + [(None, "no key", None)] * 2, BOOKS)
    source = spark.createDataFrame([(3, "new", None), (905, "inserted", "English"), (None, "no key either", "English")], BOOKS)
    buckets.create(target, path, "book_id", 50)
    before = files_of(path)
    changes = buckets.merge(spark, path, source, "book_id", 50)
    stored = buckets.read(spark, path, target.schema)
    assert Counter(map(tuple, stored.collect())) == Counter(map(tuple, merge.upsert(target, source, "book_id").collect()))
    kept = set(before.items()) & set(files_of(path).items())
    assert len(kept) >= len(before) - 2
    assert sorted((r["old"] and r["old"]["title"] or "", r["new"]["title"]) for r in changes.collect()) == [
        ("", "inserted"), ("", "no key either"), ("t3", "new"), ("t903", "new")]


def test_merge_refuses_two_rows_for_one_key(spark, tmp_path):
    path = str(tmp_path / "books")
    buckets.create(spark.createDataFrame([(1, "a", "b")], BOOKS), path, "book_id", 4)
    before = files_of(path)
    with pytest.raises(ValueError, match="book_id"):
        buckets.merge(spark, path, spark.createDataFrame([(1, "x", "y"), (1, "z", "y")], BOOKS), "book_id", 4)
    assert files_of(path) == before


def test_merging_rows_without_key_inserts_them(spark, tmp_path):
    path = str(tmp_path / "books")
    buckets.create(spark.createDataFrame([(1, "a", "b")], BOOKS), path, "book_id", 4)
    buckets.merge(spark, path, spark.createDataFrame([(None, "x", "y")] * 3, BOOKS), "book_id", 4)
    assert buckets.read(spark, path, spark.createDataFrame([], BOOKS).schema).count() == 4


def test_a_merge_adds_no_more_than_the_rows_it_changes(spark, tmp_path):
    path = str(tmp_path / "books")
    target = spark.createDataFrame([(i % 900, f"t{i}", "Arabic") for i in range(1000)], BOOKS)
    buckets.create(target, path, "book_id", 2)
    before, expected = files_of(path), target
    for batch in ([(3, "first", None), (905, "inserted", "English")], [(3, "second", "English"), (905, "replaced", None), (None, "no key", None)]):
        source = spark.createDataFrame(batch, BOOKS)
        changes = buckets.merge(spark, path, source, "book_id", 2, ["title"])
        expected = merge.upsert(expected, source, "book_id")
    assert Counter(map(tuple, buckets.read(spark, path, target.schema).collect())) == Counter(map(tuple, expected.collect()))
    assert sorted(r["old"]["title"] for r in changes.collect() if r["old"]) == ["first", "first", "inserted"]
    assert before.items() <= files_of(path).items()
    assert buckets.versions(spark, path, target.schema).count() == 1000 + 3 + 4
