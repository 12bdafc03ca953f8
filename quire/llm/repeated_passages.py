"""Remove passages that stand more than once in the corpus, by suffix trees partitioned by prefixes.

The suffixes of all texts are split by their first words into groups that fit in memory.  A short prefix is enough for
most groups; a frequent one is extended until its suffixes fall into groups of the wanted size.  Each group is the
subtree below its prefixes.  Only the subtree's internal nodes at the depth of a whole passage matter here: two or more
suffixes below such a node are repeats.  The leaves are therefore held as sorted hashes of their first words down to
that depth, and a node is a run of equal hashes.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.tokens import slices
from quire.llm.word_arrays import from_planes, places_within, planes, run_hashes, word_hashes

SHORT_PREFIX = 2
PREFIX_BITS = 12
SUFFIXES_PER_GROUP = 2_000_000
SUFFIXES_PER_BLOCK = 1_500_000
TEXT_PER_BUNDLE = 16 << 20
SLICE_BYTES = 2 << 20


def suffixes(rows: pa.RecordBatch, depth: int):
    """Row, first word, prefix cell and hash of every suffix of at least ``depth`` words."""
    words, offsets = word_hashes(rows.column("text"))
    n = np.maximum(np.diff(offsets) - depth + 1, 0)
    row = np.repeat(np.arange(len(n)), n)
    first = places_within(n)
    at = offsets[:-1][row] + first
    prefix = run_hashes(words, min(SHORT_PREFIX, depth))[at] >> np.uint64(64 - PREFIX_BITS)
    return row, first, prefix.astype(np.int64), run_hashes(words, depth)[at] if len(at) else np.empty(0, np.uint64)


def prefix_sizes(texts: DataFrame, depth: int) -> np.ndarray:
    """Number of suffixes below each short prefix."""
    def count(batches):
        total = np.zeros(1 << PREFIX_BITS, np.int64)
        for batch in batches:
            for rows in slices(batch, "text", SLICE_BYTES):
                total += np.bincount(suffixes(rows, depth)[2], minlength=len(total))
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])], ["prefix", "n"])

    sizes = np.zeros(1 << PREFIX_BITS, np.int64)
    for prefix, n in texts.mapInArrow(count, "prefix long, n long").groupBy("prefix").agg(F.sum("n")).collect():
        sizes[prefix] = n
    return sizes


def plan_groups(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First group and number of groups of each short prefix: small ones share a group, a frequent one has several."""
    first, parts = np.zeros(len(sizes), np.int64), np.maximum(1, -(-sizes // SUFFIXES_PER_GROUP))
    group, held = 0, 0
    for prefix, (size, n) in enumerate(zip(sizes.tolist(), parts.tolist())):
        if held and held + size > SUFFIXES_PER_GROUP:
            group, held = group + 1, 0
        first[prefix] = group
        group, held = (group + n, 0) if n > 1 else (group, held + size)
    return first, parts


def spread_suffixes(texts: DataFrame, depth: int, first_group: np.ndarray, parts: np.ndarray) -> DataFrame:
    """One row per block of texts and group, with the hashes and places of its suffixes.

    Suffixes that repeat inside a block are repeats already: their places are passed on as ``sure``, and the group gets
    one hash for all of them.  However often a passage stands in the corpus, a group thus sees it once per block.
    """
    groups = int((first_group + parts).max())

    def block(keys, places, prefixes, hashes):
        key, place, prefix, code = map(np.concatenate, (keys, places, prefixes, hashes))
        order = np.argsort(code, kind="stable")
        code = code[order]
        new = np.concatenate([[True], code[1:] != code[:-1]])
        alone = new & np.concatenate([new[1:], [True]])
        group = first_group[prefix[order]] + (code % parts[prefix[order]].astype(np.uint64)).astype(np.int64)
        out = []
        by_group = np.argsort(group[new], kind="stable")
        chosen, single = order[new][by_group], alone[new][by_group]
        group, code = group[new][by_group], code[new][by_group]
        edges = np.flatnonzero(np.diff(group, prepend=-1, append=-1))
        for a, b in zip(edges, edges[1:]):
            own = chosen[a:b][single[a:b]]
            in_order = np.argsort(own)
            own = own[in_order]
            out.append((int(group[a]), planes(code[a:b][single[a:b]][in_order], 7), planes(code[a:b][~single[a:b]], 7),
                        *located(key[own], place[own]), False))
        sure = np.sort(order[~alone])
        if len(sure):
            out.append((int(code[0] % np.uint64(groups)), b"", b"", *located(key[sure], place[sure]), True))
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)

    def spread(batches):
        held, n = ([], [], [], []), 0
        for batch in batches:
            for rows in slices(batch, "text", SLICE_BYTES):
                row, place, prefix, code = suffixes(rows, depth)
                key = rows.column("key").to_numpy()[row]
                for column, values in zip(held, (key, place.astype(np.uint32), prefix.astype(np.int16), code)):
                    column.append(values)
                n += len(row)
                if n >= SUFFIXES_PER_BLOCK:
                    yield block(*held)
                    held, n = ([], [], [], []), 0
        if n:
            yield block(*held)

    names = ["group", "codes", "repeated_codes", "keys", "runs", "places", "sure"]
    types = [pa.int64()] + [pa.binary()] * 5 + [pa.bool_()]
    return texts.mapInArrow(spread, "group long, codes binary, repeated_codes binary, keys binary, runs binary, "
                                    "places binary, sure boolean")


def located(key: np.ndarray, place: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """Places in texts with each text's key written once per run."""
    starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else np.empty(0, np.int64)
    return key[starts].tobytes(), planes(np.diff(starts, append=len(key)), 4), planes(place, 4)


def repeats(group: pa.Table, bundles: int) -> pa.Table:
    """Places of the group's suffixes that share a node at full depth with another, bundled by text."""
    codes = [from_planes(x, 7) for x in group["codes"].to_pylist()]
    all_codes = np.concatenate(codes + [from_planes(x, 7) for x in group["repeated_codes"].to_pylist()])
    all_codes.sort()
    nodes = np.unique(all_codes[1:][all_codes[1:] == all_codes[:-1]])
    keys, places = [], []
    for i, (sure, code) in enumerate(zip(group["sure"].to_pylist(), codes)):
        place = from_planes(group["places"][i].as_py(), 4)
        hit = np.ones(len(place), bool) if sure else is_in(code, nodes)
        if hit.any():
            runs = from_planes(group["runs"][i].as_py(), 4).astype(np.int64)
            keys.append(np.repeat(np.frombuffer(group["keys"][i].as_py(), np.int64), runs)[hit])
            places.append(place[hit].astype(np.uint32))
    found = pa.schema([("bundle", pa.int64()), ("keys", pa.binary()), ("runs", pa.binary()), ("places", pa.binary())])
    if not keys:
        return found.empty_table()
    key, place = np.concatenate(keys), np.concatenate(places)
    order = np.lexsort((place, key, key % bundles))
    key, place = key[order], place[order]
    edges = np.flatnonzero(np.diff(key % bundles, prepend=-1, append=-1))
    out = [(int(key[a] % bundles), *located(key[a:b], place[a:b])) for a, b in zip(edges, edges[1:])]
    return pa.table([pa.array(c) for c in zip(*out)], schema=found)


def is_in(values: np.ndarray, sorted_set: np.ndarray) -> np.ndarray:
    if not len(sorted_set):
        return np.zeros(len(values), bool)
    return sorted_set[np.minimum(np.searchsorted(sorted_set, values), len(sorted_set) - 1)] == values


def cut(texts: pa.Table, found: pa.Table, depth: int, with_text: bool) -> pa.Table:
    """Texts of one bundle without the words that the found suffixes cover."""
    keys = [np.repeat(np.frombuffer(k.as_py(), np.int64), from_planes(r.as_py(), 4).astype(np.int64))
            for k, r in zip(found["keys"], found["runs"])]
    key = np.concatenate(keys) if keys else np.empty(0, np.int64)
    place = np.concatenate([from_planes(p.as_py(), 4) for p in found["places"]]).astype(np.int64) if keys else key
    order = np.argsort(key, kind="stable")
    key, place = key[order], place[order]
    own = texts["key"].to_numpy()
    first, last = np.searchsorted(key, own), np.searchsorted(key, own, side="right")
    out = []
    for text, a, b in zip(texts["text"], first.tolist(), last.tolist()):
        words = (text.as_py() or "").encode().split()
        kept = words
        if b > a:
            covered = np.zeros(len(words) + 1, np.int64)
            np.add.at(covered, place[a:b], 1)
            np.add.at(covered, place[a:b] + depth, -1)
            kept = [words[i] for i in np.flatnonzero(np.cumsum(covered[:-1]) == 0)]
        left = b" ".join(kept)
        row = (len(words), len(words) - len(kept), hashlib.sha256(left).hexdigest())
        out.append(row + (left.decode(),) if with_text else row)
    types = [pa.int64(), pa.int64(), pa.string()] + [pa.string()] * with_text
    names = ["n_words", "n_removed", "kept_sha256"] + ["kept_text"] * with_text
    return pa.table([texts["doc_id"].cast(pa.int64()), *[pa.array(c, t) for c, t in zip(zip(*out), types)]], ["doc_id", *names])


def remove_repeats(docs: DataFrame, depth: int = 35, with_text: bool = False) -> DataFrame:
    """Drop every word covered by a run of ``depth`` words that also starts anywhere else in the corpus.

    Words are separated by ASCII white space and compared unchanged.  All copies of a passage go, also within one text
    and in repeated rows; runs are judged on the input, not on what is left.

    Returns doc_id, n_words, n_removed and kept_sha256 (of the kept words joined by one space); ``with_text`` adds the
    kept text.  A null text has no words; rows with null or repeated doc_id are cut like all others.
    """
    texts = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"))
    sizes = prefix_sizes(texts.select("text"), depth)
    bundles = max(1, math.ceil((texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / TEXT_PER_BUNDLE))
    found = (spread_suffixes(texts.select("key", "text"), depth, *plan_groups(sizes)).groupBy("group")
             .applyInArrow(lambda group: repeats(group, bundles), "bundle long, keys binary, runs binary, places binary"))
    placed = texts.withColumn("bundle", F.pmod("key", F.lit(bundles)))
    schema = "doc_id long, n_words long, n_removed long, kept_sha256 string" + ", kept_text string" * with_text
    return placed.groupBy("bundle").cogroup(found.groupBy("bundle")).applyInArrow(
        lambda texts, found: cut(texts, found, depth, with_text), schema)
