"""Join near-duplicate texts by parity sketches of their word shingles.

Two texts link when their sets of shingles have a Jaccard similarity of at least ``percent``.  The sets then differ in
at most D shingles, where D follows from their sizes.  Shingles are dealt by hash into D + k parts, so linked sets have k
parts in common at least.  Every set offers its D + 1 parts with most shingles; of the common parts the fullest is
among them on both sides, and linked sets meet under its exclusive-or hash.  Sets that met are compared by parity
sketches, in which every shingle flips one bit: the number of unequal bits never exceeds the number of unequal
shingles, so no link is lost.  What is left is verified on the full sets.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.operators.components import components
from quire.llm.tokens import slices
from quire.llm.word_arrays import from_planes, mix, places_within, planes, run_hashes, word_hashes
from quire.session import cut_lineage

BAND_BITS = 7
KEYS_PER_BUCKET = 1_000_000
MEMBERS_PER_TASK = 20_000
BYTES_PER_TASK = 8 << 20
SLICE_BYTES = 1 << 20
KEY_BLOCK = 500_000


class Rule:
    """What links two sets: runs of ``words`` words and a similarity of ``percent`` at least."""

    def __init__(self, words: int, percent: int):
        self.words, self.percent = words, percent
        self.smallest = -(-percent // (100 - percent))  # smaller sets link only when equal
        tops = [self.smallest]
        while len(tops) < 1 << BAND_BITS and tops[-1] < 1 << 40:
            tops.append(max(tops[-1] + self.smallest, tops[-1] * 3 // 2))
        self.tops = np.array(tops[1:], np.int64)

    def most_unequal(self, bands: np.ndarray) -> np.ndarray:
        """D for a band: how far linked sets may differ when the smaller one lies in it."""
        return (self.tops[bands] - 1) * (100 - self.percent) // self.percent

    def bands_of(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, band) for every band that can hold the smaller one of a linked pair, or the row itself."""
        rows = np.flatnonzero(sizes >= self.smallest)
        own = np.searchsorted(self.tops, sizes[rows], side="right")
        partner = np.maximum(-(-sizes[rows] * self.percent // 100), self.smallest)
        least = np.searchsorted(self.tops, partner, side="right")
        n = own - least + 1
        return np.repeat(rows, n), np.repeat(least, n) + places_within(n)


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """All distinct shingle hashes, sorted within each text, and the place of each text's first."""
    words, offsets = word_hashes(texts, lower=True)
    lengths = np.diff(offsets)
    n = np.maximum(lengths - size + 1, 0)
    row = np.repeat(np.arange(len(n)), n)
    code = run_hashes(words, size)[offsets[:-1][row] + places_within(n)] if len(row) else np.empty(0, np.uint64)
    for fewer in range(1, size):
        short = np.flatnonzero(lengths == fewer)
        if len(short):
            row = np.concatenate([row, short])
            code = np.concatenate([code, run_hashes(words, fewer)[offsets[:-1][short]] + np.uint64(fewer)])
    order = np.lexsort((code, row))
    row, code = row[order], code[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (code[1:] != code[:-1])
    return code[new], np.searchsorted(row[new], np.arange(len(texts) + 1))


def set_ids(codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One hash per set, the same for equal sets."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(codes ^ np.uint64(0x5851F42D4C957F2D)))])
    return mix(sums[offsets[1:]] - sums[offsets[:-1]] + np.diff(offsets).astype(np.uint64)).view(np.int64)


def sketches(rule: Rule, codes: np.ndarray, offsets: np.ndarray, rows: np.ndarray, bands: np.ndarray):
    """For each asked (row, band): exclusive-or hash, size and 16 parity bits of every part, and where its parts start."""
    unequal = rule.most_unequal(bands)
    parts = unequal + 1 + unequal // 3
    begins = np.concatenate([[0], np.cumsum(parts)])
    n = offsets[rows + 1] - offsets[rows]
    owner = np.repeat(np.arange(len(rows)), n)
    code = codes[np.repeat(offsets[rows] - (np.cumsum(n) - n), n) + np.arange(len(owner))]
    slot = begins[owner] + ((code >> np.uint64(32)) * parts[owner].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
    hashes, bits = np.zeros(begins[-1], np.uint64), np.zeros(begins[-1], np.uint16)
    if len(slot):
        pattern = mix(code)
        starts = np.flatnonzero(np.diff(slot, prepend=-1))
        hashes[slot[starts]] = np.bitwise_xor.reduceat(pattern, starts)
        bits[slot[starts]] = np.bitwise_xor.reduceat(np.uint16(1) << (pattern & np.uint64(15)).astype(np.uint16), starts)
    return hashes, np.bincount(slot, minlength=begins[-1]), bits, begins


def offered_parts(rule: Rule, codes, offsets, rows, bands) -> tuple[np.ndarray, np.ndarray]:
    """The asked row and the key of each part that its set offers: the fullest, ties by hash."""
    hashes, sizes, _, begins = sketches(rule, codes, offsets, rows, bands)
    parts = np.diff(begins)
    owner = np.repeat(np.arange(len(rows)), parts)
    place = np.arange(len(hashes)) - begins[:-1][owner]
    key = mix(hashes + mix(place.astype(np.uint64) + np.uint64(1))) >> np.uint64(BAND_BITS) << np.uint64(BAND_BITS)
    order = np.lexsort((key, -sizes, owner))
    chosen = order[np.arange(len(order)) - begins[:-1][owner] <= rule.most_unequal(bands)[owner]]
    return owner[chosen], key[chosen] | bands[owner[chosen]].astype(np.uint64)


def measure(docs: DataFrame, rule: Rule) -> DataFrame:
    """row, n_shingles and set_id of every text."""
    def sizes(batches):
        for batch in batches:
            for rows in slices(batch, "text", SLICE_BYTES):
                codes, offsets = shingle_sets(rows.column("text"), rule.words)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), rows.column("row"), pa.array(np.diff(offsets)), pa.array(set_ids(codes, offsets))],
                    ["doc_id", "row", "n_shingles", "set_id"])

    return docs.mapInArrow(sizes, "doc_id long, row long, n_shingles long, set_id long")


def shared_parts(docs: DataFrame, rule: Rule, n_buckets: int) -> DataFrame:
    """(part, set_id) for every part that two or more different sets offer.

    A task sends each set once, however many rows repeat it.
    """
    def deal(batches):
        seen, held, n = set(), ([], []), 0
        for batch in batches:
            for rows in slices(batch, "text", SLICE_BYTES):
                codes, offsets = shingle_sets(rows.column("text"), rule.words)
                ids, sizes = set_ids(codes, offsets), np.diff(offsets)
                for i, x in enumerate(ids.tolist()):
                    if x in seen:
                        sizes[i] = 0
                    seen.add(x)
                row, band = rule.bands_of(sizes)
                asked, part = offered_parts(rule, codes, offsets, row, band)
                held[0].append(part)
                held[1].append(ids[row[asked]])
                n += len(part)
                if n >= KEY_BLOCK:
                    yield block(*map(np.concatenate, held))
                    held, n = ([], []), 0
        if n:
            yield block(*map(np.concatenate, held))

    def block(part, ids):
        bucket = ((part >> np.uint64(BAND_BITS)) % np.uint64(n_buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        edges = np.flatnonzero(np.diff(bucket[order], prepend=-1, append=-1))
        out = []
        for a, b in zip(edges, edges[1:]):
            own = ids[order[a:b]]
            starts = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]]))
            out.append((int(bucket[order[a]]), part[order[a:b]].tobytes(), own[starts].tobytes(),
                        planes(np.diff(starts, append=len(own)), 4)))
        return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], ["bucket", "parts", "ids", "runs"])

    def meet(table):
        part = np.concatenate([np.frombuffer(x.as_py(), np.int64) for x in table["parts"]])
        ids = np.concatenate([np.repeat(np.frombuffer(x.as_py(), np.int64), from_planes(n.as_py(), 4).astype(np.int64))
                              for x, n in zip(table["ids"], table["runs"])])
        order = np.lexsort((ids, part))
        part, ids = part[order], ids[order]
        new = np.ones(len(part), bool)
        new[1:] = (part[1:] != part[:-1]) | (ids[1:] != ids[:-1])
        part, ids = part[new], ids[new]
        same = part[1:] == part[:-1]
        met = np.concatenate([same, [False]]) | np.concatenate([[False], same])
        return pa.table({"part": part[met], "set_id": ids[met]})

    return (docs.select("text").mapInArrow(deal, "bucket long, parts binary, ids binary, runs binary").groupBy("bucket")
            .applyInArrow(meet, "part long, set_id long"))


def in_pairs_of_chunks(rows: DataFrame, group: str, weight: str, most: int) -> DataFrame:
    """Split groups whose ``weight`` exceeds ``most`` into chunks and bring every two chunks together in one task."""
    sizes = rows.groupBy(group).agg(F.ceil(F.sum(weight) / most).alias("_chunks"))
    chunk = F.pmod(F.xxhash64("set_id"), F.col("_chunks"))
    return (rows.join(sizes, group).withColumn("_own", chunk)
            .withColumn("_other", F.explode(F.sequence(F.lit(0), F.greatest(F.lit(0), F.col("_chunks") - 1))))
            .withColumn("low", F.least("_own", "_other")).withColumn("high", F.greatest("_own", "_other"))
            .drop("_own", "_other", "_chunks"))


def spanning_links(n: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect what ``linked`` connects: each item found is compared only with those not found yet."""
    left, out = np.arange(n), []
    while len(left):
        queue, left = [int(left[0])], left[1:]
        while queue and len(left):
            item = queue.pop()
            hit = linked(item, left)
            out += [(item, int(x)) for x in left[hit]]
            queue += left[hit].tolist()
            left = left[~hit]
    return out


def edge_table(ids: np.ndarray, links: list[tuple[int, int]]) -> pa.Table:
    a, b = np.array(links, np.int64).reshape(-1, 2).T
    return pa.table({"a": ids[a], "b": ids[b]})


def close_sketches(members: pa.Table, rule: Rule) -> pa.Table:
    """Links between the sets of one part whose parity sketches allow the wanted similarity."""
    ids, sizes = members["set_id"].to_numpy(), members["n_shingles"].to_numpy()
    order = np.argsort(ids)
    ids, sizes = ids[order], sizes[order]
    sketch = [members["sketch"][int(i)].as_py() for i in order]
    bits = np.frombuffer(b"".join(sketch), np.uint16).reshape(len(ids), -1)

    def linked(item, others):
        allowed = (100 - rule.percent) * (sizes[others] + sizes[item])
        out = np.zeros(len(others), bool)
        for start in range(0, len(others), 4096):
            part = slice(start, start + 4096)
            unequal = np.bitwise_count(bits[others[part]] ^ bits[item]).sum(axis=1, dtype=np.int64)
            out[part] = (100 + rule.percent) * unequal <= allowed[part]
        return out

    return edge_table(ids, spanning_links(len(ids), linked))


def verified_links(members: pa.Table, rule: Rule) -> pa.Table:
    """Links between the texts of one task that hold on their full sets."""
    ids, codes, sizes = [], [], []
    for batch in members.to_batches():
        for rows in slices(batch, "text", SLICE_BYTES):
            own, offsets = shingle_sets(rows.column("text"), rule.words)
            ids.append(rows.column("set_id").to_numpy())
            codes.append(own)
            sizes.append(np.diff(offsets))
    ids, sizes = np.concatenate(ids), np.concatenate(sizes)
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    codes = np.unique(np.concatenate(codes), return_inverse=True)[1].astype(np.int32)
    marked = np.zeros(len(codes) + 1, bool)

    def linked(item, others):
        own = codes[offsets[item]:offsets[item + 1]]
        near = 100 * np.minimum(sizes[others], sizes[item]) >= rule.percent * np.maximum(sizes[others], sizes[item])
        out, some = near.copy(), others[near]
        if len(some):
            marked[own] = True
            n = sizes[some]
            at = np.repeat(offsets[some] - (np.cumsum(n) - n), n) + np.arange(n.sum())
            common = np.add.reduceat(marked[codes[at]].astype(np.int64), np.cumsum(n) - n)
            marked[own] = False
            out[near] = 100 * common >= rule.percent * (n + sizes[item] - common)
        return out

    return edge_table(ids, spanning_links(len(ids), linked))


def row_hash() -> Column:
    return F.xxhash64("doc_id", "text")


def link_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id of every row of ``docs``.

    Words are separated by ASCII white space, with A to Z in lower case.  A text's set holds its distinct runs of
    ``words`` words, or its whole sequence if it is shorter.  Two texts link from a similarity of ``percent``.
    component_id is the smallest doc_id that links lead to, the row's own included.  Texts without words have no shingles and link with nothing; rows without doc_id link like others but name
    a component only if no member has an id.
    """
    named = linked_rows(docs, words, percent)
    smallest = named.where("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return (named.join(smallest, "component", "left")
            .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")))
            .select("doc_id", "n_shingles", "component_id"))


def linked_rows(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """doc_id, row (its hash), n_shingles, set_id and component of every row of ``docs``."""
    rule = Rule(words, percent)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", row_hash().alias("row"))
    rows = cut_lineage(measure(texts, rule))
    shingles = rows.agg(F.sum("n_shingles")).first()[0] or 0
    met = cut_lineage(shared_parts(texts, rule, max(1, math.ceil(shingles * (100 - percent) / 50 / KEYS_PER_BUCKET))))

    one_row = (rows.join(met.select("set_id").distinct(), "set_id").groupBy("set_id")
               .agg(F.min("row").alias("row"), F.first("n_shingles").alias("n_shingles")))
    chosen = cut_lineage(texts.join(one_row, "row").select("set_id", "n_shingles", "text").dropDuplicates(["set_id"]))

    # Near copies share many parts; of parts that the same sets offer, one is enough.
    band = F.col("part").bitwiseAND((1 << BAND_BITS) - 1).alias("band")
    offered_by = met.groupBy("part").agg(
        F.count("*").alias("n"), F.sum(F.xxhash64("set_id") % (1 << 40)).alias("total"),
        F.bit_xor(F.xxhash64(F.lit(1), "set_id")).alias("xor"))
    different = offered_by.groupBy("n", "total", "xor", band).agg(F.min("part").alias("part")).select("part")
    members = (met.join(different, "part").select("part", "set_id", band)
               .join(sketch_table(chosen, rule), ["set_id", "band"]).withColumn("one", F.lit(1)))
    close = (in_pairs_of_chunks(members, "part", "one", MEMBERS_PER_TASK).groupBy("part", "low", "high")
             .applyInArrow(lambda members: close_sketches(members, rule), "a long, b long"))
    clusters = components(close).select(F.col("node").alias("set_id"), "component")

    full = chosen.join(clusters, "set_id").withColumn("bytes", F.octet_length("text"))
    exact = (in_pairs_of_chunks(full, "component", "bytes", BYTES_PER_TASK).select("component", "low", "high", "set_id", "text")
             .groupBy("component", "low", "high").applyInArrow(lambda members: verified_links(members, rule), "a long, b long"))
    linked = components(exact).select(F.col("node").alias("set_id"), "component")

    return cut_lineage(rows.join(linked, "set_id", "left").withColumn("component", F.coalesce("component", "set_id")))


def sketch_table(chosen: DataFrame, rule: Rule) -> DataFrame:
    """Parity sketch of every chosen set for each band it takes part in."""
    def sketch(batches):
        for batch in batches:
            for rows in slices(batch, "text", SLICE_BYTES):
                codes, offsets = shingle_sets(rows.column("text"), rule.words)
                row, band = rule.bands_of(np.diff(offsets))
                _, _, bits, begins = sketches(rule, codes, offsets, row, band)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("set_id").take(pa.array(row)), pa.array(band, pa.int64()),
                     rows.column("n_shingles").take(pa.array(row)), pa.array([bits[a:b].tobytes() for a, b in zip(begins, begins[1:])], pa.binary())],
                    ["set_id", "band", "n_shingles", "sketch"])

    return chosen.mapInArrow(sketch, "set_id long, band long, n_shingles long, sketch binary")


def keep_one_of_each(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, the one with the smallest doc_id; columns unchanged.

    Rows without doc_id come last.  Each row is judged by its own text, also where a doc_id repeats; only rows equal in
    both doc_id and text are not told apart and stay or go together.  Texts without words all stay.
    """
    groups = linked_rows(docs, words, percent).where("n_shingles > 0")
    first = groups.groupBy("component").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "row")).alias("first"))
    dropped = groups.join(first, "component").where("row != first.row").select(F.col("row").alias("gone")).distinct()
    rows = docs.select(F.struct("*").alias("doc"), row_hash().alias("row"))
    return rows.join(dropped, F.col("row") == F.col("gone"), "left_anti").select("doc.*")
