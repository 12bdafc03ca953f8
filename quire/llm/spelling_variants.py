"""Group spelling variants: words that differ by one letter, each pointing at its most frequent neighbour.

Comparing a word with every string one edit away is dear because of the large alphabet.  So letters are first hashed to
a few symbols.  Words one edit apart then have equal reduced words, or reduced words one edit apart, and the whole
one-edit neighbourhood of a reduced word is small.  Neighbourhoods are joined with the reduced vocabulary, and every pair
is verified on the original words.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.llm.word_arrays import mix, places_within, powers
from quire.session import cut_lineage

LETTERS = r"[A-Za-zÀ-ÿ]"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SYMBOL_BASE = 0x9E3779B97F4A7C15
INVERSE = np.uint64(pow(SYMBOL_BASE, -1, 2**64))
# The filter of reduced words has this many bits (8 MB) however large the vocabulary; a full filter only lets more pass.
FILTER_BITS = 26
LETTERS_AT_ONCE = 1 << 18


def with_typing_errors(doc_id: Column, word: Column, every: int = 31) -> Column:
    """``word`` without one letter where ``every`` divides the checksum of doc_id and word."""
    hashed = F.crc32(F.concat(doc_id.cast("string"), F.lit(":"), word).cast("binary"))
    at = (hashed % F.length(word)).cast("int")
    shorter = F.concat(F.substring(word, F.lit(1), at), F.substring(word, at + 2, F.length(word)))
    return F.when(hashed % every == 0, shorter).otherwise(word)


def count_words(docs: DataFrame, letters: int = 7, least: int = 2, misspell=with_typing_errors) -> DataFrame:
    """Words of at least ``letters`` letters that occur ``least`` times or more in all texts, with their count n.

    Words are the longest runs of Latin letters, A to Z in lower case.  ``misspell`` changes a word of a document (by
    doc_id and word) before it is counted, or is None; it may shorten a word, not lengthen it.
    """
    runs = F.regexp_extract_all("text", F.lit(f"{LETTERS}{{{letters},}}"), F.lit(0))
    words = docs.select("doc_id", F.explode(runs).alias("run")).withColumn("run", F.translate("run", UPPER, LOWER))
    word = misspell(F.col("doc_id"), F.col("run")) if misspell else F.col("run")
    return (words.select(word.alias("word")).where(F.length("word") >= letters).groupBy("word").agg(F.count("*").alias("n"))
            .where(F.col("n") >= least))


class Reduced:
    """Reduced words of an Arrow array of words, as 64-bit polynomial hashes.

    ``every`` holds each word's own hash, ``of`` and ``edited`` the word number and hash of its edits.  A deletion is
    made from the longer word, and a replacement from the word with the higher symbol, so a pair of reduced words meets once.
    """

    def __init__(self, words: pa.Array, symbols: int):
        text = words.to_pylist()
        lengths = np.array([len(w) for w in text], np.int64)
        points = np.frombuffer("".join(text).encode("utf-32-le"), np.uint32).astype(np.uint64)
        symbol = mix(points) % np.uint64(symbols) + np.uint64(1)
        own, place = np.repeat(np.arange(len(text)), lengths), places_within(lengths)
        weight = powers(SYMBOL_BASE, int(lengths.max(initial=0)))[0][place]
        terms, start = symbol * weight, np.cumsum(lengths) - lengths
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms)])
        self.every = sums[start + lengths] - sums[start]
        before = sums[:-1] - sums[start][own]
        # Letters of a run of equal symbols give the same word when deleted: take the last one only.
        last = np.append((symbol[1:] != symbol[:-1]) | (own[1:] != own[:-1]), True)[:len(own)]
        of, edited = [own[last]], [(before + (self.every[own] - before - terms) * INVERSE)[last]]
        for lower in range(1, symbols):
            higher = symbol > lower
            of.append(own[higher])
            edited.append((self.every[own] - (symbol - np.uint64(lower)) * weight)[higher])
        self.of, self.edited = np.concatenate(of), np.concatenate(edited)


def _parts(words: pa.Array):
    """Cut words into runs of about LETTERS_AT_ONCE letters (one word at least)."""
    ends, at = np.cumsum([len(w) for w in words.to_pylist()]), 0
    while at < len(words):
        end = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + LETTERS_AT_ONCE, side="right")))
        yield at, end
        at = end


def near_words(words: DataFrame, symbols: int = 8) -> DataFrame:
    """All pairs of ``words`` (word, n) that differ by exactly one inserted, deleted or replaced letter, each pair once.

    Returns word, n, near and near_n.
    """
    spark = words.sparkSession

    def reduce(batches):
        for batch in batches:
            for at, end in _parts(batch.column("word")):
                rows = batch.slice(at, end - at)
                keys = pa.array(Reduced(rows.column("word"), symbols).every.view(np.int64))
                yield pa.RecordBatch.from_arrays([keys, *rows.columns], ["key", "word", "n"])

    reduced = cut_lineage(words.select("word", "n").mapInArrow(reduce, "key long, word string, n long"))
    # One bit per leading FILTER_BITS bits of a reduced word: edits that meet no word needn't be shuffled.
    lead = reduced.select(F.shiftrightunsigned("key", 64 - FILTER_BITS).alias("lead"))
    bits = (lead.groupBy(F.shiftright("lead", 6).alias("slot"))
            .agg(F.expr("bit_or(shiftleft(1L, cast(lead % 64 AS int)))").alias("bits")).toArrow())
    table = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    table[bits["slot"].to_numpy()] = bits["bits"].to_numpy().view(np.uint64)
    known = spark.sparkContext.broadcast(table)

    def edit(batches):
        for batch in batches:
            for at, end in _parts(batch.column("word")):
                rows = batch.slice(at, end - at)
                edits = Reduced(rows.column("word"), symbols)
                lead = edits.edited >> np.uint64(64 - FILTER_BITS)
                kept = (known.value[lead >> np.uint64(6)] >> (lead % np.uint64(64))) & np.uint64(1) == 1
                of, keys = pa.array(edits.of[kept]), pa.array(edits.edited[kept].view(np.int64))
                yield pa.RecordBatch.from_arrays([keys, rows.column("word").take(of), rows.column("n").take(of)],
                                                 ["key", "near", "near_n"])

    edits = reduced.select("word", "n").mapInArrow(edit, "key long, near string, near_n long")
    alike = reduced.select("key", F.col("word").alias("near"), F.col("n").alias("near_n"))
    pairs = (reduced.join(edits, "key")
             .union(reduced.join(alike, "key").where(F.col("word") < F.col("near"))))
    return pairs.where(F.levenshtein("word", "near", 1) == 1).drop("key")


def follow_forms(forms: DataFrame, most: int, factor: int) -> DataFrame:
    """The last form that each word of ``forms`` (word, form) leads to, as ``root``.

    Counts grow by ``factor`` at every step, so no chain is longer than the digits of ``most`` to that base.  Each round
    doubles the steps taken.
    """
    roots = forms.select("word", F.col("form").alias("root"))
    steps = 1
    while factor ** steps <= most:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = cut_lineage(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
        steps *= 2
    return roots


def group_variants(docs: DataFrame, letters: int = 7, least: int = 2, factor: int = 10, symbols: int = 8,
                   misspell=with_typing_errors) -> DataFrame:
    """Frequent words of all texts with the form that each is likely a misspelling of.

    Two words are near when they differ by exactly one letter inserted, deleted or replaced.  A word's form is its near
    word of largest n (ties: the first by code points) where that is at least ``factor`` times its own n.

    Returns word, form (null where there is none), root (where the chain of forms ends; the word itself without one), n,
    n_near and form_n.  Texts that are null, empty or hold no long word give no rows, nor does an empty table.  Rows
    without doc_id are counted as they stand, repeated rows one by one; other columns don't matter.
    """
    words = cut_lineage(count_words(docs, letters, least, misspell))
    pairs = near_words(words, symbols)
    both = pairs.select(F.explode(F.array(
        F.struct("word", F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form")).alias("best")),
        F.struct(F.col("near").alias("word"), F.struct((-F.col("n")).alias("less"), F.col("word").alias("form")).alias("best")))).alias("x"))
    found = both.select("x.*").groupBy("word").agg(F.count("*").alias("n_near"), F.min("best").alias("best"))
    likely = -F.col("best.less") >= factor * F.col("n")
    judged = cut_lineage(words.join(found, "word", "left").select(
        "word", F.when(likely, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(likely, -F.col("best.less")).alias("form_n")))
    most = judged.agg(F.max("n")).first()[0] or 0
    roots = follow_forms(judged.where("form is not null"), math.ceil(most / least), factor)
    return (judged.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
