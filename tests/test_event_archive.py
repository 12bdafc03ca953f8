"""The monthly archive of an audit log of many small appends."""

from quire.operators import event_archive
from quire.operators.audit import EVENT_SCHEMA, StageRecorder


def test_no_event_is_lost_when_a_run_appends_meanwhile(spark, tmp_path):
    log, archive = str(tmp_path / "log"), str(tmp_path / "archive")
    recorder = StageRecorder(spark, log)
    for number in range(4):
        recorder.emit("ingestion", "START", number)
    assert event_archive.archive_events(spark, log, archive, EVENT_SCHEMA) == 4
    recorder.emit("ingestion", "COMPLETE", 7)
    seen = event_archive.read_events(spark, log, archive, EVENT_SCHEMA)
    assert sorted(r["row_count"] for r in seen.collect()) == [0, 1, 2, 3, 7]
    assert event_archive.archive_events(spark, log, archive, EVENT_SCHEMA) == 1
    assert event_archive.archive_events(spark, log, archive, EVENT_SCHEMA) == 0
    assert sorted(r["row_count"] for r in spark.read.parquet(f"{archive}/events").collect()) == [0, 1, 2, 3, 7]
    assert len(list((tmp_path / "archive" / "events").rglob("*.parquet"))) == 1


def test_repeated_events_are_kept_once_with_their_count(spark, tmp_path):
    log, archive = str(tmp_path / "log"), str(tmp_path / "archive")
    recorder = StageRecorder(spark, log)
    recorder.emit("lakehouse", "COMPLETE", 9)
    recorder.events().write.mode("append").parquet(log)
    event_archive.archive_events(spark, log, archive, EVENT_SCHEMA)
    assert [r["row_count"] for r in event_archive.read_events(spark, log, archive, EVENT_SCHEMA).collect()] == [9]
