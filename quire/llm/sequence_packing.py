"""Hierarchical best-fit packing of tokenised documents into training sequences."""

from __future__ import annotations

import math
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.llm.tokens import encoder, read_ranks, slices
from quire.session import cut_lineage

BINS_PER_TASK = 50_000
END_OF_TEXT = 0


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Bin number of each item: longest first, each into the fullest bin that still holds it."""
    bins_with, rooms, out, made = [[] for _ in range(capacity + 1)], 0, np.empty(len(lengths), np.int64), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = bins_with[room].pop()
            if not bins_with[room]:
                rooms ^= 1 << room
        else:
            room, chosen, made = capacity, made, made + 1
        out[i] = chosen
        if room > length:
            bins_with[room - length].append(chosen)
            rooms |= 1 << (room - length)
    return out


def id_type(vocabulary: tuple) -> str:
    """The smallest unsigned type that holds every id of a vocabulary."""
    ranks, added = vocabulary
    return "<u2" if ranks.count(b"\n") + len(added) < 1 << 16 else "<u4"


def widened(pieces: DataFrame, stored: str) -> DataFrame:
    """``pieces`` with their ids as little-endian unsigned 32-bit integers."""
    def widen(batches):
        for batch in batches:
            ids = [np.frombuffer(x, stored).astype("<u4").tobytes() for x in batch.column("ids").to_pylist()]
            yield batch.set_column(batch.schema.get_field_index("ids"), "ids", pa.array(ids, pa.binary()))

    return pieces.mapInArrow(widen, pieces.schema)


def token_pieces(docs: DataFrame, capacity: int, tokenizer_dir: str | None = None, with_ids: bool = False) -> DataFrame:
    """Tokenise whole texts and cut documents longer than ``capacity``; only the first piece may then be shorter.

    A document is its token ids and a closing id 0, so an empty or null text has length 1.  ``with_ids`` adds the ids of
    each piece as little-endian unsigned 16-bit integers, or 32-bit ones if the vocabulary needs them (see ``id_type``).
    """
    vocabulary = read_ranks(tokenizer_dir)
    ranks, stored = docs.sparkSession.sparkContext.broadcast(vocabulary), id_type(vocabulary)

    def cut(batches):
        for batch in batches:
            for rows in slices(batch, "text"):
                out = []
                for doc_id, ids in zip(rows.column("doc_id").to_pylist(),
                                       encoder(ranks.value).encode_all(rows.column("text"))):
                    ids = np.append(ids, np.array([END_OF_TEXT], "<u4"))
                    edges = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
                    for piece, (start, end) in enumerate(zip(edges, edges[1:])):
                        data = ids[start:end].tobytes()
                        out.append((doc_id, piece, start, end - start, zlib.crc32(data)) + ((ids[start:end].astype(stored).tobytes(),) if with_ids else ()))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()] + [pa.binary()] * with_ids
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, schema)


def _fit_tasks(items: DataFrame, capacity: int) -> DataFrame:
    """Best fit inside each partition, in blocks of bounded size; a bin is named by the smallest item in it."""
    def fit(frames):
        held, n = [], 0
        for frame in frames:
            held.append(frame)
            n += len(frame)
            if n >= BINS_PER_TASK:
                yield block(pd.concat(held))
                held, n = [], 0
        if n:
            yield block(pd.concat(held))

    def block(frame):
        frame = frame.sort_values("item")
        bins = best_fit(frame["length"].to_numpy(), capacity)
        return pd.DataFrame({"item": frame["item"].to_numpy(), "length": frame["length"].to_numpy(),
                             "bin": frame["item"].groupby(bins).transform("min").to_numpy()})

    return items.select("item", "length").mapInPandas(fit, "item long, length long, bin long")


def pack_sequences(docs: DataFrame, capacity: int = 2048, tokenizer_dir: str | None = None,
                   with_ids: bool = False) -> DataFrame:
    """Pack all rows of ``docs`` into few sequences of at most ``capacity`` tokens.

    Every task packs its own pieces by best fit.  Bins that are nearly full are final; the others are dealt out anew
    as items and packed again, until one task holds them all or a round saves under half a percent of them.

    Returns doc_id, piece, start, length, ids_crc32, sequence_id and offset (gapless within the sequence), and ids if
    ``with_ids`` is set: the piece's token ids as little-endian unsigned 32-bit integers.  Repeated
    rows and null ids are packed like any other row; an empty table gives no rows.
    """
    pieces = cut_lineage(token_pieces(docs, capacity, tokenizer_dir, with_ids)
                         .withColumn("item", F.monotonically_increasing_id()))
    placed = cut_lineage(_fit_tasks(pieces, capacity))
    rounds = []
    full = capacity - capacity // 64
    bins = placed.groupBy("bin").agg(F.sum("length").alias("length"))
    while True:
        items = cut_lineage(bins.where(F.col("length") < full).select(F.col("bin").alias("item"), "length"))
        before = items.count()
        if before < 2:
            break
        tasks = math.ceil(before / BINS_PER_TASK)
        deal = items.repartition(tasks, F.xxhash64("item", F.lit(len(rounds)))) if tasks > 1 else items.coalesce(1)
        merged = cut_lineage(_fit_tasks(deal, capacity))
        rounds.append(merged.select(F.col("item").alias("sequence_id"), F.col("bin").alias("_merged")))
        bins = merged.groupBy("bin").agg(F.sum("length").alias("length"))
        if tasks == 1 or bins.count() > 0.995 * before:
            break
    bin_of = placed.select("item", F.col("bin").alias("sequence_id"))
    for merged in rounds:
        bin_of = (bin_of.join(merged, "sequence_id", "left")
                  .withColumn("sequence_id", F.coalesce("_merged", "sequence_id")).drop("_merged"))
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    place = Window.partitionBy("sequence_id").orderBy("item").rowsBetween(Window.unboundedPreceding, 0)
    packed = (pieces.select("item", *columns).join(bin_of, "item")
              .withColumn("offset", F.sum("length").over(place) - F.col("length")))
    if not with_ids:
        return packed.select(*columns, "sequence_id", "offset")
    # Ids are the bulk of the data, so they are moved once, when every piece has its place.
    whole = pieces.select("item", "ids").join(cut_lineage(packed), "item").select(*columns, "sequence_id", "offset", "ids")
    return widened(whole, id_type(read_ranks(tokenizer_dir)))
