"""Keyword search over corrected books and the report of payload fields, against plain SQL and small rows."""

import datetime as dt

import duckdb
import pytest

from quire.plans import book_search, schema_drift


@pytest.fixture(scope="module")
def tables(data_dir):
    folder, db = f"{data_dir}/sf0.001", duckdb.connect()
    db.sql("SET TimeZone = 'UTC'")
    for name in ("book_submissions", "book_updates", "search_questions", "submission_messages"):
        db.sql(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
    return folder, db


def test_books_found_after_corrections_equal_full_scoring(spark, tables):
    folder, db = tables
    got = book_search.find_corrected_books(spark, folder).collect()
    assert got and sorted(map(tuple, got)) == sorted(db.sql(book_search.BOOKS_FOUND_SQL).fetchall())


def test_field_kinds_of_the_topic_equal_their_sql(spark, tables):
    folder, db = tables
    counts = "field_name, kind, status, records"
    got = schema_drift.detect_schema_drift(spark, folder).selectExpr(*counts.split(", ")).collect()
    assert got and sorted(map(tuple, got)) == sorted(db.sql(f"SELECT {counts} FROM ({schema_drift.FIELD_KINDS_SQL})").fetchall())


def test_every_kind_is_told_apart(spark):
    """The payloads are made up for the test."""
    sent = ['{"a": 1, "b": "x"}', '{"a": 46.5, "b": null}', '{"a": "46", " b": true}', '{"a": 1e3, "b": [1], "\\u00e9\\"": {}}', "[1]", "{", "{} x", None]
    rows = [(s and s.encode(), dt.datetime(2026, 1, day)) for day, s in enumerate(sent, 1)] + [(b'{"a": "\xff"}', dt.datetime(2026, 2, 1))]
    found = schema_drift.field_kinds(spark.createDataFrame(rows, "payload binary, at timestamp"), "payload", "at", {"a": "number", "b": "string"})
    assert sorted((*r[:4], r[4].day, r[5].day) for r in found.collect()) == sorted([
        ("a", "number", "expected", 3, 1, 4), ("a", "string", "deviating", 1, 3, 3), ("b", "string", "expected", 1, 1, 1),
        ("b", "null", "deviating", 1, 2, 2), ("b", "missing", "deviating", 1, 3, 3), ("b", "array", "deviating", 1, 4, 4),
        (" b", "boolean", "undeclared", 1, 3, 3), ('é"', "object", "undeclared", 1, 4, 4)])
