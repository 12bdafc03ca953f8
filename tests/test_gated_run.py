from pyspark.sql import functions as F

from quire.operators import audit
from quire.plans import gated_run


def test_passing_run_answers_and_records_every_stage(spark, data_dir, tmp_path):
    tables = str(tmp_path / "tables")
    subs = spark.read.parquet(f"{data_dir}/sf0.001/book_submissions.parquet")
    # Drop books published before 1900 so the Silver year check passes and retrieval runs.
    subs.where(F.col("publication_year").isNull() | (F.col("publication_year") >= 1900)) \
        .write.parquet(f"{tables}/book_submissions.parquet")
    spark.read.parquet(f"{data_dir}/sf0.001/search_questions.parquet").write.parquet(f"{tables}/search_questions.parquet")
    work, audit_path = str(tmp_path / "work"), str(tmp_path / "audit")
    results, run_id = gated_run.run_pipeline(spark, tables, work, audit_path)
    assert [(s, st) for s, st, _ in results] == [(s, "COMPLETE") for s in gated_run.STAGES]
    assert results[2][2] == 6 and results[3][2] == 240
    events = (spark.read.schema(audit.EVENT_SCHEMA).parquet(audit_path).orderBy("event_time").collect())
    assert [(e.job_name, e.event_type) for e in events] == [
        (s, t) for s in gated_run.STAGES for t in ("START", "COMPLETE")]
    assert all(e.run_id == run_id for e in events)
    assert [e.row_count is None for e in events] == [True, False] * 4
    # A second run appends; the first run's rows stay.
    gated_run.run_pipeline(spark, tables, str(tmp_path / "work2"), audit_path)
    assert spark.read.parquet(audit_path).where(F.col("run_id") == run_id).count() == 8
    assert spark.read.parquet(audit_path).count() == 16
