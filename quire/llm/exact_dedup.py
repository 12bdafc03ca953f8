"""Exact deduplication with a keyed streaming state that never expires."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.session import cut_lineage, run_folder

SPACE = r"[\x20\x09-\x0D]+"
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "200",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
PRINT = "doc_id long, digest string, raw_hash long, file string"


def normalised(text="text"):
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), SPACE, " ")


def register(spark, prints_dir: str, folder: str) -> DataFrame:
    """Stream fingerprints through keyed state on local disks (RocksDB), checkpointed under ``folder``.

    Per digest the state holds the smallest doc_id seen, the file that holds its text, and the number of rows.  A
    restart continues from the last finished batch; a batch that is repeated overwrites its own output folder.
    """
    session = spark.newSession()
    for key, value in STATE_STORE.items():
        session.conf.set(key, value)
    session.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    first = F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "file")).alias("first")
    seen = (session.readStream.schema(PRINT).parquet(prints_dir)
            .groupBy("digest").agg(first, F.count("*").alias("copies")))

    def save(batch, batch_id):
        batch.write.mode("overwrite").parquet(f"{folder}/registry/batch_id={batch_id}")

    query = (seen.writeStream.outputMode("update").option("checkpointLocation", f"{folder}/state")
             .foreachBatch(save).trigger(availableNow=True).start())
    query.awaitTermination()
    return (spark.read.parquet(f"{folder}/registry").groupBy("digest")
            .agg(F.min("first").alias("first"), F.max("copies").alias("copies")))


def find_copies(docs: DataFrame, digest=None) -> DataFrame:
    """For every row of ``docs``: the row that stays of all rows with an equal text.

    Texts are equal when they are identical after each run of spaces, tabs and line breaks is replaced by one space; a
    null text counts as empty.  The smallest doc_id stays.  Rows are matched by digest in the streaming state, then
    the full texts of all matches are compared, so different texts that share a digest are told apart.

    Returns doc_id, keep_id, group_size, kept, text_sha256 and raw_hash.  Rows without doc_id stay only where no
    copy has one (keep_id is then null); rows that repeat both doc_id and text are all marked kept.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "exact_dedup")
    raw_hash = F.xxhash64("text")
    text_digest = (digest or (lambda text: F.sha2(text, 256)))(normalised())
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_digest.alias("digest"),
                       raw_hash.alias("raw_hash"), F.input_file_name().alias("file"))
    rows.write.parquet(f"{folder}/prints")
    prints = spark.read.schema(PRINT).parquet(f"{folder}/prints")
    if prints.isEmpty():
        return spark.createDataFrame([], "doc_id long, keep_id long, group_size long, kept boolean, "
                                         "text_sha256 string, raw_hash long")
    registry = register(spark, f"{folder}/prints", folder)
    members = cut_lineage(prints.join(registry, "digest").select(
        "doc_id", F.col("first.doc_id").alias("keep_id"), F.col("copies").alias("group_size"), "digest", "raw_hash"))

    hits = (members.where("group_size > 1")
            .select(F.col("doc_id").alias("_id"), F.col("raw_hash").alias("_hash"), "digest").distinct())
    texts = (docs.select("doc_id", "text").join(hits, F.col("doc_id").eqNullSafe(F.col("_id")) & (raw_hash == F.col("_hash")))
             .select("doc_id", "_hash", "digest", normalised().alias("normal")))
    groups = texts.groupBy("digest", "normal").agg(F.min("doc_id").alias("own_keep_id"), F.count("*").alias("own_size"))
    shared = cut_lineage(groups.groupBy("digest").count().where("count > 1").select("digest"))
    if not shared.isEmpty():
        own = (texts.join(shared, "digest").join(groups, ["digest", "normal"])
               .select(F.col("doc_id").alias("_id"), "_hash", "own_keep_id", "own_size").distinct())
        members = (members.join(own, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("raw_hash") == F.col("_hash")), "left")
                   .withColumn("keep_id", F.when(F.col("own_size").isNull(), F.col("keep_id")).otherwise(F.col("own_keep_id")))
                   .withColumn("group_size", F.coalesce("own_size", "group_size")))
    return members.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                          F.col("digest").alias("text_sha256"), "raw_hash")


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row per distinct text, all columns unchanged."""
    kept = cut_lineage(find_copies(docs).where("kept").groupBy("doc_id", "raw_hash", "text_sha256").count()
                       .select(F.col("doc_id").alias("id"), F.col("raw_hash").alias("hash"), "text_sha256", "count"))
    rows = docs.select(F.struct("*").alias("doc"), "doc_id", "text", F.xxhash64("text").alias("raw_hash"))
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("raw_hash") == F.col("hash"))
    repeated = kept.groupBy("id", "text_sha256").agg(F.sum("count").alias("rows"), F.min("hash").alias("hash")).where("rows > 1")
    if repeated.isEmpty():
        return rows.join(kept, same, "left_semi").select("doc.*")
    again = F.col("id").eqNullSafe(F.col("other_id")) & (F.col("text_sha256") == F.col("other_sha"))
    once = kept.join(repeated.select(F.col("id").alias("other_id"), F.col("text_sha256").alias("other_sha")), again, "left_anti")
    return (rows.join(once, same, "left_semi")
            .union(rows.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "raw_hash"])).select("doc.*"))
