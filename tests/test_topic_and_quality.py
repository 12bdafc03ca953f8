import json

import pytest
from pyspark.sql import functions as F

from quire.operators import payloads
from quire.operators import quality as q
from quire.plans.messages import FIELD_TYPES, count_deliveries

FULL = {"book_id": 46, "isbn": "978", "title": "T", "author": "A", "publisher_name": "P", "publisher_city": "C",
        "category": "History", "language": "Arabic", "publication_year": 2020, "submission_date": "2026-07-02"}


def decode(spark, payloads_bytes):
    df = spark.createDataFrame([(i, p) for i, p in enumerate(payloads_bytes)], "message_id long, payload binary")
    return {r.message_id: r for r in payloads.decode(df, "payload", FIELD_TYPES, ["message_id"]).collect()}


def test_payload_types(spark):
    # Made-up payloads covering accepted and refused JSON shapes.
    cases = [
        json.dumps(FULL).encode(),
        json.dumps(dict(FULL, book_id="46", publication_year=2020.0)).encode(),
        json.dumps(dict(FULL, book_id=46.5, isbn=123)).encode(),
        json.dumps({k: v for k, v in FULL.items() if k != "title"} | {"extra": 1}).encode(),
        b'{"book_id": 46, "title": "\\u0628"',
        b"[1, 2]",
        b"\xff\xfe{}",
        json.dumps(dict(FULL, book_id=None, language=True)).encode(),
    ]
    got = decode(spark, cases)
    assert got[0].decodable and got[0].type_errors == [] and got[0].book_id == 46
    assert got[1].book_id == 46 and got[1].publication_year == 2020 and got[1].type_errors == []
    assert got[2].type_errors == ["book_id", "isbn"] and got[2].book_id is None
    assert got[3].type_errors == ["title"]
    assert [got[i].decodable for i in (4, 5, 6)] == [False, False, False]
    assert got[4].book_id is None and got[4].type_errors is None
    assert got[7].type_errors == ["book_id", "language"]


def test_checks_ignore_nulls_and_bounds_are_inclusive(spark):
    df = spark.createDataFrame([(1900, "Arabic"), (2026, None), (None, "English"), (1899, "French")],
                               "year int, language string")
    res = {r.check_name: r for r in q.run_checks(df, [
        q.between("l", "year", "year", 1900, 2026), q.in_set("l", "lang", "language", ["Arabic", "English"]),
        q.not_null("l", "year_nn", "year")]).collect()}
    assert res["year"].unexpected_count == 1 and res["lang"].unexpected_count == 1
    assert res["year_nn"].unexpected_count == 1 and res["year"].element_count == 4
    empty = q.run_checks(df.where(F.lit(False)), [q.not_null("l", "x", "year")]).first()
    assert empty.success and empty.element_count == 0


def test_missing_or_malformed_verdict_fails(spark, tmp_path):
    v = q.read_verdict(spark, str(tmp_path / "nothing"))
    assert tuple(v.first()) == (False, 0, 0)
    (tmp_path / "bad").mkdir()
    (tmp_path / "bad" / "part.json").write_text('{"all_passed": true}\n')
    assert tuple(q.read_verdict(spark, str(tmp_path / "bad")).first()) == (False, 0, 0)
    with pytest.raises(q.QualityGateError):
        q.require_passed(spark, str(tmp_path / "bad"))


def test_stream_validation_restart_adds_nothing(spark, data_dir, tmp_path):
    from quire.plans import intake
    work = str(tmp_path / "stream")
    first = intake.stream_validate_submissions(spark, f"{data_dir}/sf0.001", work)
    n = first.count()
    again = intake.stream_validate_submissions(spark, f"{data_dir}/sf0.001", work)
    assert again.count() == n == intake.valid_submissions(spark, f"{data_dir}/sf0.001").count()


def test_gate_fails_five_of_six_on_a_null_bronze_id(spark):
    from quire.plans.quality import layer_checks
    bronze = spark.createDataFrame([(None, "978"), (2, "979")], "book_id long, isbn string")
    silver = spark.createDataFrame([(2, "Arabic", 2020)], "book_id long, language string, publication_year int")
    gold = spark.createDataFrame([("History", "Arabic", 1)], "category string, language string, number_of_books long")
    results = q.run_suite({"bronze": bronze, "silver": silver, "gold": gold}, layer_checks())
    v = q.verdict(results).first()
    assert (v.all_passed, v.checks_passed, v.total_checks) == (False, 5, 6)
    failed = [(r.layer, r.check_name) for r in results.where(~F.col("success")).collect()]
    assert failed == [("bronze", "book_id_not_null")]


def test_topic_consumer_quarantines_and_restarts_without_new_rows(spark, tmp_path):
    import datetime as dt

    from quire.plans import messages
    from quire.streaming.topic import MESSAGE_SCHEMA, stored_messages
    at = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    # Made-up topic records: one valid, one truncated, one breaking the contract.
    rows = [(1, "t", 0, 0, at, None, json.dumps(FULL).encode()),
            (2, "t", 0, 1, at, None, b'{"book_id": 4'),
            (3, "t", 1, 0, at, "7", json.dumps(dict(FULL, language="French")).encode())]
    topic_dir = str(tmp_path / "topic")
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(topic_dir)
    work = str(tmp_path / "consumer")
    bronze, quarantine = messages.consume(spark, stored_messages(spark, topic_dir), work)
    got = {r.message_id: (r.status, r.book_id) for r in messages.consumed_outcomes(spark, bronze, quarantine).collect()}
    assert got == {1: ("valid", 46), 2: ("malformed", None), 3: ("rejected", None)}
    messages.consume(spark, stored_messages(spark, topic_dir), work)
    assert messages.consumed_outcomes(spark, bronze, quarantine).count() == 3


def test_published_messages_parse_back_to_the_valid_rows(spark, data_dir):
    from quire.plans import corrections, intake
    from quire.plans.books import CONTRACT_FIELDS, SILVER_COLUMNS
    d = f"{data_dir}/odd"
    msgs = intake.publish_valid_submissions(spark, d)
    schema = ", ".join(f"{c} {'bigint' if c == 'book_id' else 'int' if c == 'publication_year' else 'string'}"
                       for c in CONTRACT_FIELDS)
    parsed = msgs.select(F.from_json("value", schema).alias("m")).select("m.*")
    valid = intake.valid_submissions(spark, d).select(*CONTRACT_FIELDS)
    assert parsed.count() == valid.count()
    assert parsed.exceptAll(valid).count() == 0 and valid.exceptAll(parsed).count() == 0
    # Every object carries all ten fields, none omitted.
    keys = msgs.select(F.json_object_keys("value").alias("k")).collect()
    assert all(sorted(r.k) == sorted(CONTRACT_FIELDS) for r in keys)
    conformed = corrections.conform_update_batch(spark, d)
    raw = corrections.read_updates(spark, d).select(*[c for c in SILVER_COLUMNS if c != "ingestion_time"])
    assert conformed.drop("ingestion_time").exceptAll(raw).count() == 0
    assert conformed.select("ingestion_time").distinct().count() == 1


def test_decoding_looks_up_each_type_once(spark, capsys):
    rows = spark.createDataFrame([(1, bytearray(b'{"book_id": 7}'))], "message_id long, payload binary")
    payloads.decode(rows, "payload", FIELD_TYPES, ["message_id"]).explain()
    assert capsys.readouterr().out.count("SchemaOfVariant.schemaOfVariant(") == len(FIELD_TYPES)


def test_counting_deliveries_decodes_each_once(spark, capsys):
    rows = spark.createDataFrame([("a", bytearray(b'{"book_id": 7}'))], "msg_key string, payload binary")
    count_deliveries(rows).explain()
    assert capsys.readouterr().out.count("SchemaOfVariant.schemaOfVariant(") == len(FIELD_TYPES)
