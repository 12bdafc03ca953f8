"""Vectors: hashed bag-of-words encoding, encoder hooks, and exact and approximate k-NN.

Few queries are sent to all candidates.  Otherwise neighbours are searched in pairs
of blocks: both sides are dealt into blocks of bounded size, every two blocks meet
in one task, and a task returns its best k per query.  No more than one block of
queries reaches the driver, no (query, candidate) pair becomes a
row unless it is among a task's best, and task memory doesn't grow with either side.
"""

from __future__ import annotations

import hashlib
import itertools
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from quire.session import cut_lineage, run_folder

DIMS = 64
QUERIES_PER_BLOCK = 5_000
CANDIDATES_PER_BLOCK = 50_000
# Distances held at once inside a task.
DISTANCES_PER_BATCH = 4_000_000


def hash_texts(texts: pd.Series, dims: int) -> pd.Series:
    """Unit-length hashed bags of lower-cased words for a batch of texts; each distinct word is hashed once."""
    # str.split() splits on Unicode white space and U+001C..U+001F, as WORD_PATTERN does.
    words = [[] if t is None else t.lower().split() for t in texts.to_numpy()]
    index, distinct = pd.factorize(np.array(list(itertools.chain.from_iterable(words)), dtype=object))
    place = np.array([int(hashlib.md5(w.encode("utf-8")).hexdigest()[:8], 16) % dims for w in distinct], np.int64)
    text = np.repeat(np.arange(len(words)), [len(w) for w in words])
    out = np.bincount(text * dims + place[index], minlength=len(words) * dims).reshape(-1, dims).astype(np.float64)
    norms = np.sqrt((out * out).sum(1))
    np.divide(out, norms[:, None], out=out, where=norms[:, None] > 0)
    return pd.Series(list(out.astype(np.float32)))


def hashed_vector(text: Column, dims: int = DIMS) -> Column:
    """Unit-length hashed bag of lower-cased words (zero vector when there are none).

    A token falls in bucket (first 8 hex digits of MD5 of its UTF-8 bytes) mod
    ``dims``.  Map-only, in Arrow batches: MD5 per token has no efficient
    built-in form without a shuffle.
    """
    @F.pandas_udf(T.ArrayType(T.FloatType()))
    def encode(texts: pd.Series) -> pd.Series:
        return hash_texts(texts, dims)

    return encode(text)


def encode_with_model(df: DataFrame, text_col: str, out_col: str,
                      encoder_factory: Callable[[], Callable[[list[str]], np.ndarray]]) -> DataFrame:
    """Encode ``text_col`` with a supplied model, loaded once per task, in Arrow batches.

    ``encoder_factory()`` returns a function from a list of texts to a
    (n, d) array, e.g. a sentence-transformer's ``encode``.
    """
    @F.pandas_udf(T.ArrayType(T.FloatType()))
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = encoder_factory()
        for texts in batches:
            vecs = np.asarray(model(texts.fillna("").tolist()), dtype=np.float32)
            yield pd.Series(list(vecs))

    return df.withColumn(out_col, encode(F.col(text_col)))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    vectors = pa.concat_arrays(column.chunks)
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def _block_best(x: np.ndarray, q: np.ndarray, k: int, same: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """(row, query) pairs that can be among a query's k nearest of ``x``; ``same`` marks pairs to leave out.

    Distances come from the matrix product |x|^2 + |q|^2 - 2 x.q; every row
    within 1e-6 of a query's k-th smallest is kept, so rows tied with the
    k-th after rounding to 6 decimals are never lost.
    """
    d = (x * x).sum(1)[:, None] + (q * q).sum(1)[None, :] - 2.0 * (x @ q.T)
    if same is not None:
        d[same] = np.inf
    if len(x) > k:
        kth = np.partition(d, k - 1, axis=0)[k - 1]
        return np.nonzero((d <= kth[None, :] + 1e-6) & np.isfinite(d))
    return np.nonzero(np.isfinite(d))


def _finder(candidates: DataFrame, queries: DataFrame, ids: list[str], k: int, exclude_self: bool, digits: int) -> tuple[Callable, T.StructType]:
    """A function from a table of candidates (ids, _x) and one of queries (_query, _q) to each query's k best, and its schema."""
    types = {f.name: f.dataType for f in [*candidates.schema.fields, *queries.schema.fields]}
    order = ["_query", "_rounded", *ids]

    def best(found: pd.DataFrame) -> pd.DataFrame:
        return found.sort_values(order, kind="mergesort").groupby("_query", sort=False).head(k)

    def nearest(cs: pa.Table, qs: pa.Table) -> pa.Table:
        found = pd.DataFrame({"_query": [], **{c: [] for c in ids}, "distance": []})
        if cs.num_rows and qs.num_rows:
            x, q, names = _matrix(cs["_x"]), _matrix(qs["_q"]), cs.select(ids).to_pandas()
            q_ids, kept = qs["_query"].to_pandas().to_numpy(), None
            step = max(1, DISTANCES_PER_BATCH // len(q))
            for start in range(0, len(x), step):
                part, named = x[start:start + step], names.iloc[start:start + step]
                same = named[ids[0]].to_numpy()[:, None] == q_ids[None, :] if exclude_self else None
                rows, cols = _block_best(part, q, k, same)
                diff = part[rows] - q[cols]
                new = named.iloc[rows].assign(_query=q_ids[cols], distance=(diff * diff).sum(1))
                new["_rounded"] = new["distance"].round(digits)
                kept = best(new if kept is None else pd.concat([kept, new]))
            found = kept[["_query", *ids, "distance"]]
        return pa.Table.from_pandas(found, schema=arrow_schema, preserve_index=False)

    schema = T.StructType([T.StructField(c, types[c]) for c in ["_query", *ids]] + [T.StructField("distance", T.DoubleType())])
    arrow_schema = to_arrow_schema(schema)
    return nearest, schema


def _ranked(found: DataFrame, ids: list[str], k: int, digits: int) -> DataFrame:
    """The k best of all that tasks found: _query, rank, ids, distance (rounded)."""
    rounded = F.round("distance", digits)
    w = Window.partitionBy("_query").orderBy(rounded.asc(), *[F.col(c).asc() for c in ids])
    return (found.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
            .select("_query", "rank", *ids, rounded.alias("distance")))


def _nearest_in_pairs(candidates: DataFrame, queries: DataFrame, keys: list[str], ids: list[str], k: int,
                      exclude_self: bool, digits: int) -> DataFrame:
    """Each query's k nearest candidates overall, where both sides meet in every group of equal ``keys``.

    ``candidates`` has ids and _x, ``queries`` _query and _q.  Output: _query, rank, ids, distance (rounded).
    """
    nearest, schema = _finder(candidates, queries, ids, k, exclude_self, digits)
    return _ranked(candidates.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInArrow(nearest, schema), ids, k, digits)


def _nearest_to_block(candidates: DataFrame, queries: DataFrame, ids: list[str], k: int, exclude_self: bool, digits: int) -> DataFrame:
    """The same for queries that fit in one block: they are sent to the candidates, which stay where they are."""
    nearest, schema = _finder(candidates, queries, ids, k, exclude_self, digits)
    shared = candidates.sparkSession.sparkContext.broadcast(queries.toArrow())

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from nearest(pa.Table.from_batches([batch]), shared.value).to_batches()

    return _ranked(candidates.mapInArrow(search, schema), ids, k, digits)


def _dealt(df: DataFrame, by: Sequence[str], own: str, blocks: int, other: str, others: int) -> DataFrame:
    """Put each row in one of ``blocks`` blocks and copy it to every block of the other side."""
    return (df.withColumn(own, F.pmod(F.xxhash64(*by), F.lit(blocks)).cast("int"))
            .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))))


def _blocks(rows: int, size: int) -> int:
    return max(1, -(-rows // size))


def knn(candidates: DataFrame, queries: DataFrame, qid: str, q_emb: str, id_cols: Sequence[str], emb_col: str,
        k: int, exclude_self: bool = False, digits: int = 6) -> DataFrame:
    """Exact k nearest candidates per query by squared Euclidean distance (doubles).

    Order: distance rounded to ``digits``, then ``id_cols`` ascending.  With
    ``exclude_self`` a candidate whose first id equals the query id is skipped.
    Output: qid, rank (from 1), id_cols, distance (rounded).
    """
    ids = list(id_cols)
    cs, qs = candidates.select(*ids, F.col(emb_col).alias("_x")), queries.select(F.col(qid).alias("_query"), F.col(q_emb).alias("_q"))
    q_blocks = _blocks(queries.count(), QUERIES_PER_BLOCK)
    if q_blocks == 1:
        return _nearest_to_block(cs, qs, ids, k, exclude_self, digits).withColumnRenamed("_query", qid)
    c_blocks = _blocks(candidates.count(), CANDIDATES_PER_BLOCK)
    cs = _dealt(cs, ids, "_c_block", c_blocks, "_q_block", q_blocks)
    qs = _dealt(qs, ["_query"], "_q_block", q_blocks, "_c_block", c_blocks)
    return _nearest_in_pairs(cs, qs, ["_q_block", "_c_block"], ids, k, exclude_self, digits).withColumnRenamed("_query", qid)


class VectorTableError(ValueError):
    """Ids are not unique or vectors differ in length; the stored table was left as it was."""


def write_vector_table(df: DataFrame, path: str, id_col: str = "chunk_id", emb_col: str = "embedding") -> None:
    """Replace the vector table at ``path``, once unique ids and one vector length are proven.

    The rows are computed once: they are staged, checked, and only then take the table's place.
    """
    staged = f"{run_folder(df.sparkSession, 'vector_table')}/staged"
    df.write.parquet(staged)
    table = df.sparkSession.read.parquet(staged)
    stats = table.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(id_col).alias("ids"),
                      F.count_if(F.col(id_col).isNull()).alias("null_ids"),
                      F.min(F.size(emb_col)).alias("min_dim"), F.max(F.size(emb_col)).alias("max_dim")).first()
    if stats["null_ids"] or stats["ids"] != stats["rows"]:
        raise VectorTableError(f"{id_col} is not unique and non-null ({stats['ids']} ids for {stats['rows']} rows)")
    if stats["rows"] and (stats["min_dim"] != stats["max_dim"] or stats["min_dim"] is None or stats["min_dim"] < 0):
        raise VectorTableError(f"vectors differ in length ({stats['min_dim']} to {stats['max_dim']})")
    table.write.mode("overwrite").parquet(path)


# Approximate search: lists grow with the square root of the table, up to this many.
MOST_LISTS = 4096
VECTORS_PER_LIST_TO_FIT = 64
QUERIES_TO_MEASURE = 500


@dataclass(frozen=True)
class InvertedLists:
    """k-means centres of the lists, and how many of the nearest lists a search has to visit."""

    centers: np.ndarray
    probes: int

    def nearest(self, vector: Column, lists: int) -> Column:
        """Numbers of the ``lists`` lists nearest to ``vector``, nearest first."""
        centers = SparkSession.active().sparkContext.broadcast(self.centers)

        @F.pandas_udf("array<int>")
        def order(batch: pd.Series) -> pd.Series:
            x, c = np.stack(batch.to_numpy()).astype(np.float64), centers.value
            return pd.Series(list(np.argsort((c * c).sum(1)[None, :] - 2.0 * x @ c.T, axis=1, kind="stable")[:, :lists].astype(np.int32)))

        return order(vector)


def fit_lists(vecs: DataFrame, id_col: str, emb_col: str, k: int, recall: float = 0.93, seed: int = 42) -> InvertedLists:
    """Fit lists on a bounded sample of ``vecs`` and measure how many of them a search must visit for ``recall``.

    The exact k nearest of some hundred vectors are found, and the place of each neighbour's list in its query's order of
    lists is looked up.  Visiting p lists finds the neighbours whose place is p or less.  Vectors that lie in clusters need few
    lists, evenly spread ones need most.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    n = vecs.count()
    lists = min(n, MOST_LISTS, max(16, round(math.sqrt(n))))

    def sample(rows: int, salt: int) -> DataFrame:
        return vecs.where(F.pmod(F.xxhash64(F.lit(seed + salt), id_col), F.lit(n)) < rows) if rows < n else vecs

    fitted = KMeans(k=lists, seed=seed, maxIter=10).fit(
        sample(lists * VECTORS_PER_LIST_TO_FIT, 0).select(array_to_vector(emb_col).alias("features")))
    index = InvertedLists(np.array(fitted.clusterCenters()), 1)
    found = len(index.centers)
    asked = cut_lineage(sample(QUERIES_TO_MEASURE, 1).select(id_col, F.col(emb_col).alias("_emb")))
    exact = knn(vecs.select(F.col(id_col).alias("neighbor_id"), F.col(emb_col).alias("_near")), asked, id_col, "_emb",
                ["neighbor_id"], "_near", k, exclude_self=True).select(id_col, "neighbor_id")
    near = vecs.join(F.broadcast(exact), F.col("neighbor_id") == vecs[id_col]).select(
        exact[id_col].alias("_query"), index.nearest(F.col(emb_col), 1)[0].alias("_list"))
    orders = asked.select(F.col(id_col).alias("_query"), index.nearest(F.col("_emb"), found).alias("_order"))
    places = [r[0] for r in near.join(orders, "_query").select(F.array_position("_order", F.col("_list"))).collect()]
    return InvertedLists(index.centers, int(np.quantile(places, recall, method="higher")) if places else found)


def approx_knn(vecs: DataFrame, id_col: str, emb_col: str, k: int, index: InvertedLists | None = None) -> DataFrame:
    """Approximate k nearest other vectors per vector, by an inverted file of k-means lists.

    Each vector searches the lists nearest to it, as many as ``index`` says (see ``fit_lists``).  A list and the vectors that
    search it are both dealt into blocks of bounded size.  Distances are true squared Euclidean distances; vectors left with
    fewer than k neighbours are searched exactly.
    Output: id, rank, neighbor_id, distance.
    """
    id_type = vecs.schema[id_col].dataType
    n = vecs.count()
    if n < 2:
        return vecs.sparkSession.createDataFrame([], T.StructType([
            T.StructField(id_col, id_type), T.StructField("rank", T.IntegerType()),
            T.StructField("neighbor_id", id_type), T.StructField("distance", T.DoubleType())]))
    index = index or fit_lists(vecs, id_col, emb_col, k)
    placed = cut_lineage(vecs.select(id_col, emb_col, index.nearest(F.col(emb_col), index.probes).alias("_lists")))
    searches = placed.select(F.explode("_lists").alias("_list")).groupBy("_list").agg(F.count("*").alias("_searches"))
    members = placed.groupBy(F.element_at("_lists", 1).alias("_list")).agg(F.count("*").alias("_members"))
    # One row for each list, so never more than MOST_LISTS.
    blocks = F.broadcast(cut_lineage(members.join(searches, "_list").select(
        "_list", F.ceil(F.col("_members") / CANDIDATES_PER_BLOCK).alias("_parts"),
        F.ceil(F.col("_searches") / QUERIES_PER_BLOCK).alias("_q_blocks"))))
    numbers = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    cs = (placed.select(F.col(id_col).alias("neighbor_id"), F.col(emb_col).alias("_x"), F.element_at("_lists", 1).alias("_list"))
          .join(blocks, "_list").withColumn("_part", F.pmod(F.xxhash64("neighbor_id"), "_parts"))
          .withColumn("_q_block", numbers("_q_blocks")).drop("_parts", "_q_blocks"))
    qs = (placed.select(F.col(id_col).alias("_query"), F.col(emb_col).alias("_q"), F.explode("_lists").alias("_list"))
          .join(blocks, "_list").withColumn("_q_block", F.pmod(F.xxhash64("_query"), "_q_blocks"))
          .withColumn("_part", numbers("_parts")).drop("_parts", "_q_blocks"))
    approx = cut_lineage(_nearest_in_pairs(cs, qs, ["_list", "_part", "_q_block"], ["neighbor_id"], k, True, 6)
                         .withColumnRenamed("_query", id_col))
    enough = approx.groupBy(id_col).count().where(F.col("count") >= min(k, n - 1)).select(id_col)
    missing = vecs.join(enough, id_col, "left_anti")
    if missing.isEmpty():
        return approx
    exact = knn(vecs.select(F.col(id_col).alias("neighbor_id"), emb_col), missing.withColumnRenamed(emb_col, "_emb"),
                id_col, "_emb", ["neighbor_id"], emb_col, k, exclude_self=True)
    return approx.join(missing.select(id_col), id_col, "left_anti").unionByName(exact)
