"""Publishing rows as JSON messages and reading them back.

Encoding is separate from transport: ``to_messages`` builds the message
value, ``publish`` sends it to Kafka when a broker is configured, or to a
text sink (one JSON object per line) offline.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def to_messages(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """One ``value`` per row: a JSON object with exactly ``fields``, nulls written as null."""
    return df.select(F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("value"))


def publish(messages: DataFrame, target: str, fmt: str = "text", kafka_options: dict[str, str] | None = None,
            topic: str | None = None) -> int:
    """Write messages and return how many were delivered (counted while writing).

    ``fmt='kafka'`` needs the Kafka connector and ``kafka.bootstrap.servers``
    in ``kafka_options``; ``target`` is then ignored in favour of ``topic``.
    """
    obs = Observation("published")
    counted = messages.observe(obs, F.count(F.lit(1)).alias("n"))
    if fmt == "kafka":
        writer = counted.write.format("kafka").options(**(kafka_options or {})).option("topic", topic)
        writer.save()
    else:
        counted.write.mode("errorifexists").text(target)
    return int(obs.get["n"])


def read_published(spark: SparkSession, target: str) -> DataFrame:
    """Messages written offline, one ``value`` string each."""
    return spark.read.text(target)
