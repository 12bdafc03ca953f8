"""Reading the submission topic as a stream, from Kafka or from stored records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quire.streaming.sinks import file_stream

MESSAGE_SCHEMA = T.StructType([
    T.StructField("message_id", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("partition_offset", T.LongType()),
    T.StructField("published_at", T.TimestampType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("payload", T.BinaryType()),
])


def kafka_messages(spark: SparkSession, topic: str, kafka_options: dict[str, str]) -> DataFrame:
    """The topic from its earliest offset, in the stored-record layout (needs the Kafka connector)."""
    raw = (spark.readStream.format("kafka").options(**kafka_options).option("subscribe", topic)
           .option("startingOffsets", "earliest").load())
    return raw.select(
        F.xxhash64("topic", "partition", "offset").alias("message_id"), "topic",
        F.col("partition").alias("topic_partition"), F.col("offset").alias("partition_offset"),
        F.col("timestamp").alias("published_at"), F.col("key").cast("string").alias("msg_key"),
        F.col("value").alias("payload"))


def stored_messages(spark: SparkSession, path: str) -> DataFrame:
    """Stored topic records (a Parquet file, or a folder of them) read as a stream: all of them, oldest files first."""
    return file_stream(spark, path, MESSAGE_SCHEMA)
