"""Find the records of a topic that never reached the consumer's store, and bring in exactly those."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quire.operators.lakehouse import run_instant
from quire.plans.books import CONTRACT_FIELDS
from quire.plans.messages import BRONZE_SCHEMA, QUARANTINE_SCHEMA, classify
from quire.session import cut_lineage
from quire.streaming import sinks

PARTITION = ["topic", "topic_partition"]
OFFSETS_PER_BLOCK = 1_000_000


class IncompleteStoreError(RuntimeError):
    """Records are missing from the store, or lie there twice, after a backfill."""


def missing_ranges(records: DataFrame, block: int = OFFSETS_PER_BLOCK) -> DataFrame:
    """Runs of missing offsets, from ``records`` (topic, topic_partition, partition_offset, stored).

    Missing offsets belong to one range when no stored offset lies between them, that is when equally many stored offsets
    precede them.  Those are counted block by block, so a long partition is never ordered in one task.
    """
    placed = records.withColumn("block", F.floor(F.col("partition_offset") / block)).withColumn("one", F.col("stored").cast("long"))
    earlier = Window.partitionBy(*PARTITION).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy(*PARTITION, "block").agg(F.sum("one").alias("held"))
              .withColumn("before", F.coalesce(F.sum("held").over(earlier), F.lit(0))).drop("held"))
    within = Window.partitionBy(*PARTITION, "block").orderBy("partition_offset")
    runs = (placed.withColumn("inside", F.sum("one").over(within)).join(starts, [*PARTITION, "block"]).where("NOT stored")
            .groupBy(*PARTITION, (F.col("before") + F.col("inside")).alias("run")))
    return (runs.agg(F.min("partition_offset").alias("first_offset"), F.max("partition_offset").alias("last_offset"),
                     F.count("*").alias("missing_offsets")).drop("run"))


def compare(topic: DataFrame, store: DataFrame) -> DataFrame:
    """The topic's records, each with ``stored``: whether the store holds it."""
    held = store.select(F.col("message_id").alias("_held")).distinct()
    return topic.join(held, F.col("message_id") == F.col("_held"), "left").withColumn("stored", F.col("_held").isNotNull()).drop("_held")


def backfill(spark: SparkSession, topic: DataFrame, store_dir: str, repaired_dir: str) -> DataFrame:
    """Write a repaired copy of the store in ``store_dir`` (bronze and quarantine) and return what was missing.

    The repaired store holds every record of the topic once: records stored twice are kept once, and missing ones are
    decoded and routed like any other.  Running it again on the result finds no missing range.
    """
    sides = {"bronze": BRONZE_SCHEMA, "quarantine": QUARANTINE_SCHEMA}
    stored = {name: sinks.read_sink(spark, f"{store_dir}/{name}", schema) for name, schema in sides.items()}
    records = compare(topic, stored["bronze"].select("message_id").union(stored["quarantine"].select("message_id")))
    ranges = cut_lineage(missing_ranges(records))
    late = classify(records.where("NOT stored"), ["message_id", "payload"]).withColumn("ingestion_time", F.lit(run_instant()).cast("timestamp"))
    routes = {"bronze": late.where("status = 'valid'").select("message_id", *CONTRACT_FIELDS, "ingestion_time"),
              "quarantine": late.where("status != 'valid'").select(*QUARANTINE_SCHEMA.fieldNames())}
    for name, schema in sides.items():
        sinks.write_batch(stored[name].dropDuplicates(["message_id"]), f"{repaired_dir}/{name}", 0)
        sinks.write_batch(routes[name], f"{repaired_dir}/{name}", 1)
    check_complete(spark, topic, repaired_dir, sides)
    return ranges


def check_complete(spark: SparkSession, topic: DataFrame, store_dir: str, sides: dict[str, T.StructType]) -> None:
    """Raise unless the store holds every record of the topic exactly once."""
    bronze, quarantine = (sinks.read_sink(spark, f"{store_dir}/{name}", schema).select("message_id") for name, schema in sides.items())
    held = bronze.union(quarantine)
    missing, rows = compare(topic, held).where("NOT stored").count(), held.count()
    if missing or rows != topic.count():
        raise IncompleteStoreError(f"{missing} records are missing from {rows} stored ones")
