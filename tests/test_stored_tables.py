"""Results that must not depend on how a table is stored, or on what an earlier run left behind."""

import pytest
from pyspark.sql import functions as F

from quire.operators import payloads, quality
from quire.operators.lakehouse import LayerCountError, ordinals
from quire.plans import intake, lakehouse, messages
from quire.session import run_folder


@pytest.fixture(scope="module")
def folder_tables(spark, data_dir, tmp_path_factory):
    """The smallest tables stored as folders of part files."""
    target = str(tmp_path_factory.mktemp("tables"))
    for name in ("submission_messages", "book_submissions"):
        spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").repartition(3).write.parquet(f"{target}/{name}.parquet")
    return target


@pytest.mark.parametrize("job", [intake.stream_validate_submissions, messages.consume_submission_topic,
                                 messages.delivery_check, messages.stream_gold_counts])
def test_streams_read_folders_as_they_read_files(spark, data_dir, folder_tables, job):
    from_file, from_folder = (sorted(map(str, job(spark, d).collect())) for d in (f"{data_dir}/sf0.001", folder_tables))
    assert from_file and from_file == from_folder


def test_large_tables_are_numbered_without_gaps(spark):
    rows = spark.range(300_000).select(F.sha2(F.col("id").cast("string"), 256).alias("k")).repartition(5)
    numbered = ordinals(rows, ["k"], "n")
    stats = numbered.agg(F.count_distinct("n"), F.min("n"), F.max("n")).first()
    assert tuple(stats) == (300_000, 0, 299_999)
    swapped = numbered.alias("a").join(numbered.alias("b"), F.expr("a.n + 1 = b.n")).where("a.k >= b.k")
    assert swapped.isEmpty()


def test_a_second_refresh_replaces_all_layers(spark, data_dir):
    valid, work = lakehouse.valid_rows(spark, f"{data_dir}/sf0.001"), run_folder(spark, "refresh_test")
    lakehouse.refresh_layers(spark, valid, work)
    second = lakehouse.refresh_layers(spark, valid.where("language = 'Arabic'"), work)
    stored = {n: spark.read.parquet(f"{work}/{n}") for n in ("bronze", "silver", "gold")}
    assert [stored[n].count() for n in stored] == [second.bronze_rows, second.silver_rows, second.gold_rows]
    assert stored["gold"].agg(F.sum("number_of_books")).first()[0] == second.silver_rows
    assert {r[0] for r in stored["gold"].select("language").collect()} == {"Arabic"}
    with pytest.raises(LayerCountError):
        lakehouse.refresh_layers(spark, valid.where("false"), work)
    assert spark.read.parquet(f"{work}/gold").count() == second.gold_rows


@pytest.mark.parametrize("text", [
    '{"all_passed":true,"checks_passed":6,"total_checks":6}\n{"all_passed":tr',  # cut off on purpose
    '{"all_passed":true,"checks_passed":6}', "", '{"all_passed":true,"checks_passed":6,"total_checks":6}\n' * 2])
def test_a_damaged_verdict_fails_the_gate(spark, tmp_path, text):
    (tmp_path / "v.json").write_text(text)
    assert tuple(quality.read_verdict(spark, str(tmp_path)).first()) == (False, 0, 0)


def test_numbers_in_payloads_are_taken_exactly(spark):
    # Payloads made up for the test.
    cases = {'{"n": 46}': 46, '{"n": 46.0}': 46, '{"n": 46.00000000000000001}': None, '{"n": 9007199254740993.0}': 9007199254740993,
             '{"n": 46.5}': None, '{"n": 4.6e1}': 46, '{"n": "-7"}': -7, '{"n": "7.0"}': None, '{"n": 9223372036854775808}': None, '{"n": null}': None}
    broken = ['{"n": 1} trailing', '{"n": 1}] x', '{"n": 1}} x', '{"n": 1},{"n": 2}', '{"n": 1}{"n": 2}', '[{"n": 1}]', "", "7", '{"n": 1, "n": 2}']
    rows = spark.createDataFrame([(t, t.encode()) for t in [*cases, *broken]], "t string, p binary")
    got = {r["t"]: (r["decodable"], r["n"]) for r in payloads.decode(rows, "p", [payloads.FieldType("n", "bigint")], ["t"]).collect()}
    assert got == {t: (True, n) for t, n in cases.items()} | {t: (False, None) for t in broken}
