"""Proportional stratified interleaving: shards of equal row counts that all show the corpus's mixture of sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.positions import cell_bits, leading_bits, total_before
from quire.session import cut_lineage

EMPTY = "doc_id long, size long, text_crc32 long, law string, shard int, slot long, grown_shard int"


def assign_shards(docs: DataFrame, n_shards: int = 8, seed: int = 17) -> DataFrame:
    """Deal every row of ``docs`` into shards 0 to ``n_shards - 1``; row counts differ by one at most.

    Rows of each source are shuffled by a seeded hash and ranked.  Row number r of a source with n rows gets the
    fraction (r + u) / n.  Here u is 1/2 for the few sources that could fill half a shard, and hashed from the source's
    name for all others, so that many small sources don't pile up.  All rows are ordered by fraction and cut into equal
    runs, so each run holds the same share of every source.  A null source is a source of its own.

    Returns doc_id, size (UTF-8 bytes plus 1; a null text has none), text_crc32, law (``rows``), shard, slot
    (gapless place in the shard) and grown_shard (null: this law moves rows when shards are added).  Repeated rows
    are dealt one by one, a null doc_id is kept, and an empty table gives no rows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = cut_lineage(docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("stratum"),
        F.xxhash64(F.lit(seed), "doc_id").alias("key"), F.lit(1).cast("long").alias("one")))
    total = rows.count()
    if not total:
        return docs.sparkSession.createDataFrame([], EMPTY)
    bits = cell_bits(total)
    ranked = total_before(rows, ["stratum"], leading_bits(F.col("key"), bits),
                          ["key", "doc_id", "size", "text_crc32"], "one", "rank")
    sizes = rows.groupBy("stratum").agg(F.sum("one").alias("stratum_rows"))
    hashed = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "stratum"), 11) / float(1 << 53)
    start = F.when(F.col("stratum_rows") * 2 * n_shards >= total, 0.5).otherwise(hashed)
    placed = (ranked.join(sizes, "stratum")
              .withColumn("fraction", (F.col("rank") + start) / F.col("stratum_rows")).withColumn("corpus", F.lit(0)))
    ordered = total_before(placed, ["corpus"], F.floor(F.col("fraction") * (1 << bits)),
                           ["fraction", "stratum", "rank"], "one", "position")
    shard = F.expr(f"({n_shards} * (position + 1) - 1) div {total}")
    return ordered.withColumn("shard", shard).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), F.col("shard").cast("int").alias("shard"),
        (F.col("position") - F.expr(f"(shard * {total}) div {n_shards}")).alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))
