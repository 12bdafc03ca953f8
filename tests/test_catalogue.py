"""Catalogue jobs against SQL over the same tables, against a union-find, and on hand-written rows."""

import datetime as dt
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quire.plans import catalogue, gold_changes, lakehouse, library_search, lineage, messages, topic_lakehouse
from quire.sources.tables import SUBMISSION_SCHEMA
from quire.streaming.topic import stored_messages

TABLES = ["book_submissions", "submission_messages", "book_updates", "lineage_events"]


def plain(value):
    if isinstance(value, dt.datetime):
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None) if value.tzinfo else value
    return tuple(map(plain, value)) if isinstance(value, (list, tuple)) else value


def from_sql(folder, sql):
    db = duckdb.connect()
    db.sql("SET TimeZone = 'UTC'")
    for name in TABLES:
        db.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return Counter(plain(r) for r in db.sql(sql).fetchall())


@pytest.fixture(autouse=True)
def utc(monkeypatch):
    import time
    monkeypatch.setenv("TZ", "UTC")
    time.tzset()


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", [
    (catalogue.outstanding_rejections, catalogue.OPEN_REJECTIONS_SQL), (catalogue.rebuild_book_history, catalogue.BOOK_VERSIONS_SQL),
    (catalogue.audit_topic_against_intake, catalogue.TOPIC_AUDIT_SQL), (topic_lakehouse.stream_topic_to_lakehouse, catalogue.BOOKS_ON_TOPIC_SQL),
    (gold_changes.track_gold_changes, gold_changes.GOLD_CHANGES_SQL),
    (lineage.archive_stage_events, lineage.STAGE_REPORT_SQL)])
def test_job_equals_its_sql(spark, data_dir, tables, job, sql):
    folder = f"{data_dir}/{tables}"
    assert Counter(plain(tuple(r)) for r in job(spark, folder).collect()) == from_sql(folder, sql)


def test_small_batches_and_restarts_leave_the_same_silver(spark, data_dir, tmp_path):
    table = spark.read.parquet(f"{data_dir}/sf0.001/submission_messages.parquet")
    table.orderBy("message_id").coalesce(1).write.option("maxRecordsPerFile", 150).parquet(f"{tmp_path}/late")
    files = sorted((tmp_path / "late").glob("part-*"), reverse=True)
    (tmp_path / "topic").mkdir()
    for file in files:  # newest records first, one run each
        (tmp_path / "topic" / file.name).write_bytes(file.read_bytes())
        silver = topic_lakehouse.follow_topic(spark, stored_messages(spark, f"{tmp_path}/topic"), f"{tmp_path}/work")
    assert len(files) > 2
    assert Counter(map(tuple, topic_lakehouse.read_gold(spark, f"{tmp_path}/work").collect())) == Counter(
        (*pair, n) for pair, n in Counter((r.category, r.language) for r in silver.collect()).items())
    assert Counter(plain(tuple(r)) for r in silver.collect()) == from_sql(f"{data_dir}/sf0.001", catalogue.BOOKS_ON_TOPIC_SQL)


def submissions(spark, folder, rows):
    """Invented valid submissions: (id, day, book, isbn) with everything else alike, changed by keyword."""
    base = dict(source_file="f", title="t", author="a", publisher_name="p", publisher_city="c", category="Art", language="English",
                publication_year=2000, submission_date="2026-01-02")
    full = [{**base, "submission_id": i, "received_at": dt.datetime(2026, 1, day), "book_id": book, "isbn": isbn, **other} for i, day, book, isbn, other in rows]
    spark.createDataFrame([tuple(r[f.name] for f in SUBMISSION_SCHEMA.fields) for r in full], SUBMISSION_SCHEMA).write.parquet(f"{folder}/book_submissions.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def small_tables(spark, tmp_path_factory):
    return submissions(spark, tmp_path_factory.mktemp("small"), [
        (1, 1, 9, "1-1", {}), (2, 2, 5, "11", {"category": "Law"}), (3, 3, 5, "22", {}), (4, 4, 3, "2 2", {}), (5, 5, 7, " - ", {}),
        (6, 6, 2, "33", {}), (6, 6, 2, "33", {}), (7, 7, 1, "11", {"language": "Arabic"}), (8, 8, 4, "44", {"category": None})])


def test_books_linked_over_a_chain_of_isbns(spark, small_tables):
    got = sorted(map(tuple, catalogue.resolve_book_identities(spark, small_tables).collect()))
    assert got == [(1, 1, 4, 2), (2, 2, 1, 1), (3, 1, 4, 2), (5, 1, 4, 2), (7, 7, 1, 0), (9, 1, 4, 2)]


def test_identities_agree_with_a_union_find(spark, data_dir):
    rows = lakehouse.valid_rows(spark, f"{data_dir}/sf0.001").select("book_id", catalogue.plain_isbn("isbn").alias("i")).distinct().collect()
    group, by_isbn = {r.book_id: r.book_id for r in rows}, {}

    def find(x):
        while group[x] != x:
            x = group[x]
        return x

    for book, isbn in rows:
        if isbn is not None:
            a, b = sorted((find(book), find(by_isbn.setdefault(isbn, book))))
            group[b] = a
    got = {r.book_id: r.canonical_book_id for r in catalogue.resolve_book_identities(spark, f"{data_dir}/sf0.001").collect()}
    assert got == {book: find(book) for book in group}


def test_isbn_survivor_is_the_lowest_book(spark, small_tables):
    kept = {r.isbn: (r.book_id, r.submission_id) for r in lakehouse.dedup_by_isbn(spark, small_tables).collect()}
    assert kept == {"1-1": (9, 1), "11": (1, 7), "22": (5, 3), "2 2": (3, 4), " - ": (7, 5), "33": (2, 6)}


def test_gold_counts_and_lookups(spark, small_tables):
    gold = sorted(map(tuple, lakehouse.refresh_lakehouse_layers(spark, small_tables).collect()))
    assert gold == [("Art", "Arabic", 1), ("Art", "English", 5)]
    assert sorted(r.submission_id for r in lakehouse.book_lookup(spark, small_tables).collect()) == [6, 6]
    assert [r.submission_id for r in lakehouse.book_lookup(spark, small_tables, 5).orderBy("submission_id").collect()] == [2, 3]
    assert [tuple(r) for r in lakehouse.sorted_gold_report(spark, small_tables).collect()] == [(1, "Art", "Arabic", 1), (2, "Art", "English", 5)]
    assert lakehouse.dedup_identical_rows(spark, small_tables).count() == 8


def test_answers_cite_the_gold_row_they_come_from(spark, small_tables):
    asked = dt.datetime(2026, 1, 1)
    questions = spark.createDataFrame([(1, asked, "titles in Arabic?", "en"), (2, asked, None, None)], "question_id long, asked_at timestamp, question string, lang string")
    questions.write.parquet(f"{small_tables}/search_questions.parquet")
    documents = {r.doc_id: r for r in library_search.render_gold_documents(spark, small_tables).collect()}
    assert list(sorted(documents)) == ["doc_0", "doc_1"] and documents["doc_0"].language == "Arabic"
    assert documents["doc_1"].text.startswith("In the Art category, the library holds 5 books, most of them written in English.")
    for job in (library_search.answer_top1_keyword, library_search.hybrid_answer_hashed, library_search.answer_library_questions):
        answers = {r.question_id: r for r in job(spark, small_tables).collect()}
        assert set(answers) == {1, 2}
        assert answers[1].citation == "[Source: doc_0 | Category=Art, Language=Arabic]"
        assert answers[1].answer == "Based on the retrieved passage, the library holds 1 books in the Art category, mostly in Arabic."
    hits = library_search.cite_keyword_hits(spark, small_tables).where("question_id = 1").orderBy("rank").collect()
    assert [r.rank for r in hits] == [1, 2, 3, 4, 5] and hits[0].language == "Arabic"
    top3 = {r.question_id: r for r in library_search.answer_top3_extractive(spark, small_tables).collect()}
    assert len(top3[1].citations) == 2 and top3[1].answer.startswith("The Art category contains 1 books in Arabic.")


def test_stage_durations_and_run_status(spark, tmp_path):
    # Invented stage events: one finished run with a repeated event, one failed run, one that just stopped.
    at = "2026-01-01T00:00:0{}.000000+00:00"
    rows = [("a", "ingestion", "START", 0, None), ("a", "ingestion", "COMPLETE", 4, 10), ("a", "ingestion", "COMPLETE", 4, 10),
            ("b", "ingestion", "START", 0, None), ("b", "ingestion", "FAIL", 1, None), ("c", "ingestion", "START", 2, None)]
    spark.createDataFrame([(i, run, job, kind, at.format(s), "n", "p", count) for i, (run, job, kind, s, count) in enumerate(rows)],
                          "event_id long, run_id string, job_name string, event_type string, event_time string, namespace string, producer string, row_count long"
                          ).write.parquet(f"{tmp_path}/lineage_events.parquet")
    db = duckdb.connect()
    db.sql("SET TimeZone = 'UTC'")
    db.sql(f"CREATE VIEW lineage_events AS SELECT * FROM read_parquet('{tmp_path}/lineage_events.parquet/*.parquet')")
    for job, sql in ((lineage.stage_durations, lineage.STAGE_DURATIONS_SQL), (lineage.stage_run_status, lineage.STAGE_RUN_STATUS_SQL)):
        got = job(spark, str(tmp_path)).collect()
        assert Counter(plain(tuple(r)) for r in got) == Counter(plain(r) for r in db.sql(sql).fetchall())
        assert len({r.run_id for r in got}) == 3


def test_a_book_in_state_counts_the_first_deliveries_only(spark):
    # Made-up entries: b was delivered again after c, the newest first delivery.
    def entry(delivery, minute, title):
        return delivery, (dt.datetime(2026, 1, 1, 0, minute), minute, 1, "i", title, "a", "p", "c", "Art", "English", 2000, dt.date(2026, 1, 1))

    rows = [([entry("b", 9, "b again"), entry("c", 5, "c"), entry("a", 1, "a"), entry("b", 3, "b")],), ([],)]
    schema = T.StructType([T.StructField("delivery", T.StringType()), T.StructField("record", topic_lakehouse.RECORD_SCHEMA)])
    found = spark.createDataFrame(rows, T.StructType([T.StructField("entries", T.ArrayType(schema))])).select(
        topic_lakehouse.newest_record(F.col("entries")).alias("new"))
    assert [r.new and r.new.title for r in found.collect()] == ["c", None]
