"""Follow the submission topic into Bronze, a quarantine, an upserted Silver and Gold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quire.functions.dates import strict_date
from quire.operators import payloads
from quire.operators.lakehouse import run_instant
from quire.plans.books import CONTRACT_FIELDS
from quire.plans.messages import GOLD_SCHEMA, MESSAGES, QUARANTINE_SCHEMA, classify
from quire.session import run_folder
from quire.sources.tables import table_path
from quire.streaming import sinks
from quire.streaming.topic import kafka_messages, stored_messages

_TYPES = {"book_id": T.LongType(), "publication_year": T.IntegerType(), "submission_date": T.DateType()}
SILVER_SCHEMA = T.StructType([T.StructField(f, _TYPES.get(f, T.StringType())) for f in CONTRACT_FIELDS]
                             + [T.StructField("message_id", T.LongType()), T.StructField("published_at", T.TimestampType())])
BRONZE_SCHEMA = T.StructType([*SILVER_SCHEMA.fields, T.StructField("delivery", T.StringType()), T.StructField("repeated", T.BooleanType()),
                              T.StructField("ingestion_time", T.TimestampType())])

BATCHED_SCHEMA = T.StructType([*BRONZE_SCHEMA.fields, T.StructField("batch_id", T.LongType())])
# A record's age comes first, so that records compare by it.
RECORD_SCHEMA = T.StructType([SILVER_SCHEMA["published_at"], SILVER_SCHEMA["message_id"], *SILVER_SCHEMA.fields[:-2]])
# Keyed state lies on local disks and is checkpointed with the stream.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def newest_record(entries: Column) -> Column:
    """The newest of the first records of all deliveries in ``entries``, an array of (delivery, record, ...) in any order.

    A redelivery counts at its first delivery, which may arrive late; so a book's newest record can also become older.
    """
    def add(found: Column, entry: Column) -> Column:
        newer = F.struct(entry["delivery"].alias("delivery"), F.greatest(found["record"], entry["record"]).alias("record"))
        return F.when(found["delivery"] == entry["delivery"], found).otherwise(newer)

    none = F.struct(F.lit(None).cast("string").alias("delivery"), F.lit(None).cast(RECORD_SCHEMA).alias("record"))
    return F.aggregate(F.sort_array(entries), none, add)["record"]


def land_records(stream: DataFrame, work_dir: str) -> None:
    """Append all available valid records to Bronze and the others to a quarantine, one folder for each micro-batch.

    Records that repeat an earlier delivery of their micro-batch are marked ``repeated``.  Finding them also spreads the
    records over the cluster before they are decoded, however few files they came in.
    """
    by_age = Window.partitionBy("delivery").orderBy("published_at", "message_id")

    def handle(batch: DataFrame, batch_id: int) -> None:
        marked = (batch.withColumn("delivery", payloads.delivery_key("msg_key", "payload"))
                  .withColumn("repeated", F.row_number().over(by_age) > 1))
        checked = classify(marked, ["message_id", "published_at", "delivery", "repeated", "payload"]).persist()
        valid = (checked.where("status = 'valid'").withColumn("submission_date", strict_date(F.col("submission_date")))
                 .withColumn("ingestion_time", F.lit(run_instant()).cast("timestamp")).select(*BRONZE_SCHEMA.fieldNames()))
        sinks.write_batch(valid, f"{work_dir}/bronze", batch_id)
        refused = checked.where("status != 'valid'").select(*QUARANTINE_SCHEMA.fieldNames())
        sinks.write_batch(refused, f"{work_dir}/quarantine", batch_id)
        checked.unpersist()

    sinks.run_until_caught_up(stream, handle, f"{work_dir}/_landing")


def update_silver(spark: SparkSession, work_dir: str) -> None:
    """Stream new Bronze files through keyed state into the changes of Silver and Gold.

    State and changes grow with what is new: no micro-batch reads earlier Bronze or Silver.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    session.conf.set("spark.sql.session.timeZone", spark.conf.get("spark.sql.session.timeZone"))
    session.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    # The current time is one instant for a whole micro-batch, which tells its records from those before.
    entry = F.struct("delivery", F.struct(*RECORD_SCHEMA.fieldNames()).alias("record"), "taken_in")
    changes = (session.readStream.schema(BATCHED_SCHEMA).parquet(f"{work_dir}/bronze").where("NOT repeated")
               .withColumn("taken_in", F.current_timestamp())
               .groupBy("book_id").agg(F.collect_list(entry).alias("entries"))
               .select(newest_record(F.col("entries")).alias("new"),
                       newest_record(F.filter("entries", lambda e: e["taken_in"] != F.current_timestamp())).alias("old")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        changed = batch.persist().where("NOT new <=> old")
        sinks.write_batch(changed.select("new.*"), f"{work_dir}/silver", batch_id)
        moves = F.explode(F.array_compact(F.array(*[
            F.when(F.col(side).isNotNull(), F.struct(f"{side}.category", f"{side}.language", F.lit(sign).cast("long").alias("number_of_books")))
            for side, sign in (("new", 1), ("old", -1))])))
        sinks.write_batch(summed(changed.select(moves.alias("move")).select("move.*")), f"{work_dir}/gold", batch_id)
        batch.unpersist()

    sinks.run_until_caught_up(changes, handle, f"{work_dir}/_state", output_mode="update")


def summed(counts: DataFrame) -> DataFrame:
    return (counts.groupBy("category", "language").agg(F.sum("number_of_books").alias("number_of_books"))
            .where("number_of_books != 0"))


def read_silver(spark: SparkSession, work_dir: str) -> DataFrame:
    """Each book's newest record: what the last change of the book left."""
    changes = spark.read.schema(T.StructType([*SILVER_SCHEMA.fields, BATCHED_SCHEMA["batch_id"]])).parquet(f"{work_dir}/silver")
    row = F.struct(*SILVER_SCHEMA.fieldNames())
    return changes.groupBy("book_id").agg(F.max_by(row, "batch_id").alias("row")).select("row.*")


def read_gold(spark: SparkSession, work_dir: str) -> DataFrame:
    """Books per category and language: the sum of all changes."""
    return summed(sinks.read_sink(spark, f"{work_dir}/gold", GOLD_SCHEMA))


def follow_topic(spark: SparkSession, stream: DataFrame, work_dir: str) -> DataFrame:
    """Take in everything available on the topic and return Silver.

    Late and repeated records end up the same in any order.  Every output of a batch has a folder named by the batch, which
    a repeated batch overwrites, so a restart under the same ``work_dir`` changes nothing.
    """
    land_records(stream, work_dir)
    update_silver(spark, work_dir)
    return read_silver(spark, work_dir)


def stream_topic_to_lakehouse(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Silver of the stored topic: each book's newest record."""
    work = work_dir or run_folder(spark, "stream_topic_to_lakehouse")
    return follow_topic(spark, stored_messages(spark, table_path(tables_dir, MESSAGES)), work)


def follow_kafka_topic(spark: SparkSession, topic_name: str, kafka_options: dict[str, str], work_dir: str) -> DataFrame:
    """The same for a topic on the broker that ``kafka_options`` names (``kafka.bootstrap.servers``)."""
    return follow_topic(spark, kafka_messages(spark, topic_name, kafka_options), work_dir)
