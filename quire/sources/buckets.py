"""Keyed tables stored in buckets, so that a merge reads only the buckets of the keys it changes and rewrites none.

A bucket is a partition folder ``bucket=N`` of a Parquet table; N is hashed from the key.  Choose the number of buckets so
that one holds some hundred megabytes; it stays fixed for the life of a table.

Every stored row has a place, which it keeps when a merge replaces it.  A merge adds the new rows under their places in
folders ``merge=M`` of their buckets; of the rows of one place, that of the latest merge counts.  So the cost of a merge
follows the rows it changes, not the table.  One merge may run at a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quire.session import cut_lineage, run_folder

BUCKET, MERGE = "bucket", "merge"
# A row's place: the merge that inserted it (0 for the first rows), and its number in it.
PLACE = T.StructType([T.StructField("_since", T.IntegerType()), T.StructField("_number", T.LongType())])


def bucket_of(key: str, others: list[str], buckets: int) -> Column:
    """A row's bucket; rows without key are never looked up, so they are spread by their other columns."""
    spread = F.when(F.col(key).isNotNull(), F.xxhash64(key)).otherwise(F.xxhash64(*others))
    return F.pmod(spread, F.lit(buckets)).cast("int")


def create(df: DataFrame, path: str, key: str, buckets: int) -> None:
    """Store ``df`` as a new bucketed table, one file for each bucket."""
    placed = df.withColumn(BUCKET, bucket_of(key, df.columns, buckets)).repartition(BUCKET)
    (placed.withColumns({"_since": F.lit(0), "_number": F.monotonically_increasing_id(), MERGE: F.lit(0)})
     .write.partitionBy(BUCKET, MERGE).parquet(path))


def versions(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows ever stored, replaced ones too, with their places, buckets and merges."""
    folders = [T.StructField(BUCKET, T.IntegerType()), T.StructField(MERGE, T.IntegerType())]
    return spark.read.schema(T.StructType([*schema.fields, *PLACE.fields, *folders])).parquet(path)


def read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The whole table as the latest merge left it."""
    rows, place = versions(spark, path, schema), PLACE.fieldNames()
    latest = rows.where(F.col(MERGE) > 0).groupBy(*place).agg(F.max(MERGE).alias("_latest"))
    return rows.join(latest, place, "left").where(F.col("_latest").isNull() | (F.col(MERGE) == F.col("_latest"))).select(*schema.fieldNames())


def merge(spark: SparkSession, path: str, source: DataFrame, key: str, buckets: int, compare: list[str] | None = None) -> DataFrame:
    """Replace every stored row whose key equals a source row's by that row, and insert the other source rows.

    ``source`` has the table's columns and one row at most for each key; rows without key are all inserted.  Stored files
    stay as they are, and only buckets that hold a source key are read.

    Returns what changed, as structs ``old`` (null for inserted rows; the columns ``compare``, or all) and ``new``.
    """
    columns, place = source.columns, PLACE.fieldNames()
    # Stored source rows have a known size, so a small batch finds its rows without a shuffle of the table.
    staged = f"{run_folder(spark, 'merge')}/source"
    source.withColumns({"_new_number": F.monotonically_increasing_id(), BUCKET: bucket_of(key, columns, buckets)}).write.parquet(staged)
    new = spark.read.parquet(staged)
    keyed = new.where(F.col(key).isNotNull())
    repeated = keyed.groupBy(key).count().where("count > 1").limit(5).collect()
    if repeated:
        raise ValueError(f"several source rows for {key} in {[r[key] for r in repeated]}")
    found = [r[0] for r in keyed.select(BUCKET).distinct().collect()]
    stored = versions(spark, path, source.schema)
    number = stored.agg(F.max(MERGE)).first()[0] or 0
    same = stored.where(F.col(BUCKET).isin(found)).join(keyed.select(key), key, "left_semi")
    old = (same.groupBy(F.col(key).alias("_key"), *place).agg(F.max_by(F.struct(*(compare or columns)), MERGE).alias("old")))
    rows = cut_lineage(new.join(old, F.col(key) == F.col("_key"), "left").select(
        "old", F.struct(*columns).alias("new"), F.coalesce("_since", F.lit(number + 1)).alias("_since"),
        F.coalesce("_number", "_new_number").alias("_number"), BUCKET))
    (rows.select("new.*", *place, BUCKET, F.lit(number + 1).alias(MERGE)).repartition(BUCKET)
     .write.mode("append").partitionBy(BUCKET, MERGE).parquet(path))
    return rows.select("old", "new")
