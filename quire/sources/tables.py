"""Reading input tables by name from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from quire.session import spread

SUBMISSION_SCHEMA = T.StructType([
    T.StructField("submission_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("book_id", T.LongType()),
    T.StructField("isbn", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("publisher_name", T.StringType()),
    T.StructField("publisher_city", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("language", T.StringType()),
    T.StructField("publication_year", T.IntegerType()),
    T.StructField("submission_date", T.StringType()),
])

SUBMISSION_COLUMNS = [f.name for f in SUBMISSION_SCHEMA.fields]


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, schema: T.StructType | None = None,
               spread_rows: bool = False) -> DataFrame:
    """Read table ``name`` from ``base_dir``; an explicit schema skips footer inference.

    ``spread_rows`` spreads a scan that arrives in fewer partitions than the
    session has cores (see ``quire.session.spread``), for row-wise heavy work.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(table_path(base_dir, name))
    return spread(df) if spread_rows else df


def read_submissions(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "book_submissions", SUBMISSION_SCHEMA)
