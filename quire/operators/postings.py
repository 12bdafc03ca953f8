"""A stored keyword index that takes changed texts, and a BM25 search that skips blocks without hope.

Texts with alike beginnings lie in one block of ``BLOCK_SIZE``.  A posting says how often a term stands in a text; per
term and block, the greatest frequency and the least text length bound what the term can add to a score there.  These
bounds hold for any corpus statistics, so they stay valid when texts come and go.

Each update appends a segment: postings and bounds of the new texts, the ids whose earlier texts no longer count, and
the signed changes of each term's document frequency.  Stored texts that didn't change are not counted again.  An update
counts from the moment its row in ``versions`` is written; what an interrupted one left behind is never read.
One update may run at a time.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.functions.text import lower_words
from quire.operators.bm25 import DIGITS, K1, B, weigh_terms
from quire.session import cut_lineage, path_exists

BLOCK_SIZE = 32
# Blocks scored first for each query, to learn what score its k-th hit has at least.
FIRST_BLOCKS = 4
VERSIONS = "version int, segments array<string>, texts long, words long"


@dataclass(frozen=True)
class Version:
    version: int
    segments: list[str]
    texts: int
    words: int


@dataclass(frozen=True)
class Found:
    hits: DataFrame  # the query's id, rank, id, score
    effort: DataFrame  # the query's id, blocks_scored, blocks_with_terms


def latest(spark: SparkSession, folder: str) -> Version:
    """The newest complete version of the index; an index never written has no texts."""
    if not path_exists(spark, f"{folder}/versions"):
        return Version(0, [], 0, 0)
    row = spark.read.schema(VERSIONS).parquet(f"{folder}/versions").orderBy(F.desc("version")).first()
    return Version(**row.asDict()) if row else Version(0, [], 0, 0)


def read(spark: SparkSession, folder: str, table: str, segments: list[str]) -> DataFrame:
    """One table of the index, with the segment of each row."""
    return spark.read.option("basePath", f"{folder}/{table}").parquet(*[f"{folder}/{table}/segment={s}" for s in segments])


def standing(spark: SparkSession, folder: str, rows: DataFrame, segments: list[str]) -> DataFrame:
    """``rows`` without those of texts that a later one of ``segments`` replaced or removed.

    The first segment replaced nothing that is stored, so its ids, by far the most, are left out.
    """
    if len(segments) < 2:
        return rows
    replaced = read(spark, folder, "replaced", segments[1:])
    last = replaced.groupBy("id").agg(F.max("segment").alias("_replaced"))
    return rows.join(last, "id", "left").where("_replaced IS NULL OR segment >= _replaced").drop("_replaced")


def update(spark: SparkSession, folder: str, texts: DataFrame, removed: DataFrame | None = None) -> Version:
    """Store ``texts`` (id, text) in place of any earlier texts of these ids, and drop the ids in ``removed`` (id).

    Ids are never null and stand once in ``texts``; an id in both stays with its new text.  A null text has no words but
    counts as a text.
    """
    before = latest(spark, folder)
    segment = f"s{before.version + 1:08d}-{uuid.uuid4().hex}"
    tokens = F.coalesce(lower_words(F.col("text")), F.array().cast("array<string>"))
    rows = texts.select("id", tokens.alias("tokens")).repartitionByRange("tokens", "id").sortWithinPartitions("tokens", "id")
    placed = cut_lineage(rows.withColumn("block", F.floor(F.monotonically_increasing_id() / BLOCK_SIZE)))
    if placed.where("id IS NULL").limit(1).count() or placed.groupBy("id").count().where("count > 1").limit(1).count():
        raise ValueError("texts of an index need ids that are neither null nor repeated")

    def store(df: DataFrame, table: str) -> DataFrame:
        df.write.parquet(f"{folder}/{table}/segment={segment}")
        return read(spark, folder, table, [segment])

    length = F.size("tokens").alias("length")
    added = store(placed.select("id", length), "texts")
    postings = store(placed.select("id", "block", length, F.explode("tokens").alias("term")).groupBy("term", "block", "id", "length")
                     .agg(F.count(F.lit(1)).alias("tf")).repartitionByRange("term", "block").sortWithinPartitions("term", "block"), "postings")
    store(postings.groupBy("term", "block").agg(F.max("tf").alias("tf"), F.min("length").alias("length")), "bounds")
    ids = placed.select("id")
    replaced = store((ids if removed is None else ids.unionByName(removed.select("id"))).where("id IS NOT NULL").distinct(), "replaced")

    sizes = added.select(F.lit(1).alias("sign"), "length")
    counts = postings.select("term", F.lit(1).alias("sign"))
    if before.segments:
        gone = [standing(spark, folder, read(spark, folder, table, before.segments).join(replaced.select("id"), "id", "left_semi"), before.segments)
                for table in ("texts", "postings")]
        sizes = sizes.unionByName(gone[0].select(F.lit(-1).alias("sign"), "length"))
        counts = counts.unionByName(gone[1].select("term", F.lit(-1).alias("sign")))
    store(counts.groupBy("term").agg(F.sum("sign").alias("doc_freq")).where("doc_freq != 0"), "counts")
    change = sizes.agg(F.coalesce(F.sum("sign"), F.lit(0)), F.coalesce(F.sum(F.col("sign") * F.col("length")), F.lit(0))).first()
    now = Version(before.version + 1, [*before.segments, segment], before.texts + change[0], before.words + change[1])
    spark.createDataFrame([(now.version, now.segments, now.texts, now.words)], VERSIONS).coalesce(1).write.mode("append").parquet(f"{folder}/versions")
    return now


def term_weights(spark: SparkSession, folder: str, version: Version) -> DataFrame:
    """term, doc_freq, raw_idf and idf over the texts that stand."""
    counts = read(spark, folder, "counts", version.segments).groupBy("term").agg(F.sum("doc_freq").alias("doc_freq"))
    return weigh_terms(counts.where("doc_freq > 0"), version.texts)


def search(spark: SparkSession, folder: str, queries: DataFrame, qid: str, text_col: str, k: int) -> Found:
    """Each query's ``k`` best texts by BM25, best first, ties to the smaller id; texts without a positive score are no hits.

    Scores are rounded to 6 decimals.  Only blocks whose bound reaches the k-th score found in a query's most promising
    blocks are scored; the result is the same as if all were.  Ids of queries are never null or repeated.
    """
    version = latest(spark, folder)
    if not version.segments:
        raise ValueError(f"there is no index in {folder}")
    if queries.groupBy(qid).count().where(F.col(qid).isNull() | (F.col("count") > 1)).limit(1).count():
        raise ValueError(f"{qid} is null or repeated")
    mean_length = version.words / version.texts if version.words else 1.0
    impact = F.col("tf") * (K1 + 1) / (F.col("tf") + K1 * (1 - B + B * F.col("length") / mean_length))
    asked = cut_lineage(queries.select(F.col(qid).alias("query"), F.explode(lower_words(F.col(text_col))).alias("term"))
                        .groupBy("query", "term").agg(F.count(F.lit(1)).alias("n"))
                        .join(term_weights(spark, folder, version), "term").select("query", "term", (F.col("n") * F.col("idf")).alias("weight")))
    postings, bounds = (read(spark, folder, t, version.segments) for t in ("postings", "bounds"))
    by_bound = Window.partitionBy("query").orderBy(F.desc("bound"), "segment", "block")
    blocks = cut_lineage(asked.where("weight > 0").join(bounds, "term").groupBy("query", "segment", "block")
                         .agg(F.sum(F.col("weight") * impact).alias("bound")))
    first = blocks.withColumn("place", F.row_number().over(by_bound)).where(F.col("place") <= FIRST_BLOCKS)

    def best(scored: DataFrame) -> DataFrame:
        order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
        return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    def scores(chosen: DataFrame) -> DataFrame:
        matches = chosen.select("query", "segment", "block").join(asked, "query").join(postings, ["segment", "block", "term"])
        return (standing(spark, folder, matches, version.segments).groupBy("query", "id")
                .agg(F.round(F.sum(F.col("weight") * impact), DIGITS).alias("score")).where("score > 0"))

    leading = cut_lineage(best(scores(first)))
    least = leading.where(F.col("rank") == k).select("query", F.col("score").alias("least"))
    hopeful = cut_lineage(blocks.join(first.select("query", "segment", "block"), ["query", "segment", "block"], "left_anti")
                          .join(least, "query", "left").where(reaches(F.col("bound"), F.col("least"))))
    hits = best(leading.drop("rank").unionByName(scores(hopeful)))
    scored = first.select("query").unionByName(hopeful.select("query")).groupBy("query").agg(F.count(F.lit(1)).alias("blocks_scored"))
    effort = blocks.groupBy("query").agg(F.count(F.lit(1)).alias("blocks_with_terms")).join(scored, "query")
    return Found(hits.select(F.col("query").alias(qid), "rank", "id", "score"),
                 effort.select(F.col("query").alias(qid), "blocks_scored", "blocks_with_terms"))


def reaches(bound: Column, least: Column) -> Column:
    """Whether a block can hold a hit; the margin covers rounded scores."""
    return least.isNull() | (bound + F.lit(10.0 ** -DIGITS) >= least)
