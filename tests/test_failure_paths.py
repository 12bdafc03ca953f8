import pytest
from pyspark.sql import functions as F

from quire.operators import merge, vectors
from quire.plans.books import SILVER_SCHEMA
from quire.sources.precheck import SourceCheckError, inspect_source, require_source


def test_precheck_reports_and_raises(spark, tmp_path):
    good = str(tmp_path / "good")
    spark.createDataFrame([(1, "x")], "book_id long, isbn string").write.parquet(good)
    report, _ = inspect_source(spark, good, ["book_id", "isbn", "title"])
    assert (report.exists, report.row_count, report.missing_columns, report.ok) == (True, 1, ["title"], False)
    with pytest.raises(SourceCheckError, match="title"):
        require_source(spark, good, ["book_id", "isbn", "title"])
    with pytest.raises(SourceCheckError, match="does not exist"):
        require_source(spark, str(tmp_path / "missing"), ["book_id"])
    empty = str(tmp_path / "empty")
    spark.createDataFrame([], "book_id long").write.parquet(empty)
    with pytest.raises(SourceCheckError, match="no rows"):
        require_source(spark, empty, ["book_id"])


def test_conform_refuses_lossy_types_and_missing_columns(spark):
    cols = [f.name for f in SILVER_SCHEMA.fields if f.name != "ingestion_time"]
    batch = spark.createDataFrame([tuple([1] + [None] * (len(cols) - 1))], ", ".join(
        f"{c} {'long' if c == 'book_id' else 'int' if c == 'publication_year' else 'date' if c == 'submission_date' else 'string'}"
        for c in cols))
    assert merge.conform(batch, SILVER_SCHEMA, "ingestion_time").columns == [f.name for f in SILVER_SCHEMA.fields]
    with pytest.raises(merge.ConformError):
        merge.conform(batch.withColumn("publication_year", F.lit(1.5)), SILVER_SCHEMA, "ingestion_time")
    with pytest.raises(merge.ConformError):
        merge.conform(batch.drop("title"), SILVER_SCHEMA, "ingestion_time")


def test_vector_table_refuses_duplicate_ids_or_mixed_lengths(spark, tmp_path):
    path = str(tmp_path / "vectors")
    ok = spark.createDataFrame([("a", [1.0, 0.0]), ("b", [0.0, 1.0])], "chunk_id string, embedding array<float>")
    vectors.write_vector_table(ok, path)
    dup = spark.createDataFrame([("a", [1.0, 0.0]), ("a", [0.0, 1.0])], "chunk_id string, embedding array<float>")
    mixed = spark.createDataFrame([("c", [1.0]), ("d", [0.0, 1.0])], "chunk_id string, embedding array<float>")
    for bad in (dup, mixed):
        with pytest.raises(vectors.VectorTableError):
            vectors.write_vector_table(bad, path)
    assert sorted(r.chunk_id for r in spark.read.parquet(path).collect()) == ["a", "b"]
