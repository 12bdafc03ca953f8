import datetime as dt

from pyspark.sql import functions as F

from quire.functions.dates import strict_date
from quire.operators import contract as ct
from quire.plans.books import book_contract
from quire.sources.tables import SUBMISSION_SCHEMA

BASE = dict(submission_id=1, received_at=dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc), source_file="f.csv",
            book_id=7, isbn="9786031000007", title="A title", author="An author", publisher_name="P",
            publisher_city="C", category="History", language="Arabic", publication_year=2020,
            submission_date="2026-07-02")


def frame(spark, *changes):
    rows = []
    for i, ch in enumerate(changes):
        r = dict(BASE, submission_id=i, **ch)
        rows.append(tuple(r[f.name] for f in SUBMISSION_SCHEMA.fields))
    return spark.createDataFrame(rows, SUBMISSION_SCHEMA)


def outcomes(spark, *changes):
    df = frame(spark, *changes)
    got = ct.annotate(df, book_contract()).orderBy("submission_id").select("failed_fields", "rules").collect()
    return [(list(r.failed_fields), list(r.rules)) for r in got]


def test_edge_values_that_pass(spark):
    res = outcomes(spark, {"isbn": " "}, {"publication_year": 1800}, {"submission_date": "2026-7-2"},
                   {"author": ""}, {"category": ""}, {"publication_year": 2026})
    assert all(r == ([], []) for r in res)


def test_edge_values_that_fail(spark):
    res = outcomes(spark, {"book_id": 0}, {"book_id": -3}, {"title": "\t"}, {"title": " \u001c "},
                   {"language": "arabic"}, {"language": " Arabic"}, {"submission_date": "2026-02-30"},
                   {"submission_date": "2026-07"}, {"submission_date": "0000-01-01"}, {"isbn": ""},
                   {"publication_year": 2027}, {"submission_date": "2026/15/40"})
    assert [r[1] for r in res] == [["not_positive"], ["not_positive"], ["blank"], ["blank"], ["not_allowed"],
                                   ["not_allowed"], ["bad_date"], ["bad_date"], ["bad_date"], ["empty"],
                                   ["future"], ["bad_date"]]


def test_null_breaks_only_the_null_rule_and_all_failures_in_field_order(spark):
    res = outcomes(spark, {"isbn": None, "language": "French", "book_id": None})
    assert res == [(["book_id", "isbn", "language"], ["null", "null", "not_allowed"])]


def test_routes_partition_the_input(spark):
    df = frame(spark, {}, {"title": None}, {"book_id": 0}, {}, {"language": None, "isbn": ""})
    valid = ct.valid_rows(df, book_contract())
    rejected = ct.rejected_rows(df, book_contract())
    assert valid.count() + rejected.count() == df.count()
    assert valid.join(rejected, "submission_id").count() == 0
    errors = [r.error for r in rejected.orderBy("submission_id").collect()]
    assert errors[0].startswith("title:") and "language: is required" in errors[2]


def test_routes_on_odd_table_agree_with_counts(spark, data_dir):
    from quire.plans import intake
    odd = f"{data_dir}/odd"
    summary = intake.validation_summary(spark, odd).first()
    assert summary.total_rows == summary.valid_rows + summary.rejected_rows
    assert intake.valid_submissions(spark, odd).count() == summary.valid_rows
    assert intake.rejected_submissions(spark, odd).count() == summary.rejected_rows


def test_strict_dates(spark):
    cases = {"2026-7-2": dt.date(2026, 7, 2), "2024-02-29": dt.date(2024, 2, 29), "2025-02-29": None,
             "2026-007-02": None, "12026-07-02": None, "2026-07-02\n": None, " 2026-07-02": None,
             "0001-01-01": dt.date(1, 1, 1), "0000-01-01": None, "": None}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.d for r in df.select("s", strict_date(F.col("s")).alias("d")).collect()}
    assert got == cases
