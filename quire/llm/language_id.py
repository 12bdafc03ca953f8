"""Language identification by known words, with character n-grams for unseen ones."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.llm.tokens import slices
from quire.llm.word_arrays import run_hashes, word_hashes

UNDETERMINED = "und"
LONGEST_GRAM = 5
SMOOTHING = 0.5


class Grams:
    """Hashes of all n-grams of an Arrow array of words, each with the number of its word; "_" marks both ends of a word."""

    def __init__(self, words: pa.Array):
        padded = "_" + "__".join(words.to_pylist()) + "_" if len(words) else ""
        self.codes = np.frombuffer(padded.encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1)
        lengths = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64) + 2
        self.word, self.left = np.repeat(np.arange(len(words)), lengths), np.repeat(np.cumsum(lengths), lengths) - np.arange(len(self.codes))

    def of(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        inside = np.flatnonzero(self.left[:max(0, len(self.codes) - n + 1)] >= n)
        return run_hashes(self.codes, n)[inside], self.word[inside]


class Table:
    """Smoothed log frequencies per language, by sorted hash."""

    def __init__(self, hashes: np.ndarray, languages: np.ndarray, counts: np.ndarray, width: int):
        self.hashes, row = np.unique(hashes, return_inverse=True)
        seen = np.bincount(row * width + languages, counts, len(self.hashes) * width).reshape(-1, width) + SMOOTHING
        self.logs = np.log(seen / seen.sum(axis=0)).astype(np.float32)

    def rows(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The row of each hash, and which of them are known."""
        row = np.searchsorted(self.hashes, hashes)
        known = np.append(self.hashes, np.uint64(0))[row] == hashes
        return row, known & (row < len(self.hashes))


class WordModel:
    """Log frequencies per language of words and, for unseen words, of all character n-grams of the words learned.

    ``counts`` has the columns lang, word and n.  Tables are sorted arrays, so a model takes about 30 bytes for each n-gram.
    """

    def __init__(self, counts: pa.Table):
        lang = counts["lang"].combine_chunks().dictionary_encode()
        names = lang.dictionary.to_pylist()
        self.languages = sorted(names)
        if not names:
            return
        language = np.array([self.languages.index(x) for x in names])[lang.indices.to_numpy()]
        words, n = counts["word"].combine_chunks(), counts["n"].to_numpy()
        self.words = Table(word_hashes(words)[0], language, n, len(names))
        self.grams = []
        for size in range(LONGEST_GRAM, 0, -1):
            # One language at a time bounds what the driver holds besides the finished tables.
            parts = [self._summed(words, n, np.flatnonzero(language == x), size) for x in range(len(names))]
            hashes, sums = zip(*parts)
            self.grams.append((size, Table(np.concatenate(hashes), np.repeat(np.arange(len(names)), [len(h) for h in hashes]),
                                           np.concatenate(sums), len(names))))

    @staticmethod
    def _summed(words: pa.Array, n: np.ndarray, own: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """The distinct n-grams of some words, and how often each occurs."""
        hashes, word = Grams(words.take(pa.array(own))).of(size)
        distinct, row = np.unique(hashes, return_inverse=True)
        return distinct, np.bincount(row, n[own][word], len(distinct))

    def scores(self, words: pa.Array) -> np.ndarray:
        """Log frequencies of distinct ``words`` (never empty), one column per language.

        An unseen word takes the mean over its longest n-grams that are known, and 0 if it has none.
        """
        row, known = self.words.rows(word_hashes(words)[0])
        out = np.zeros((len(words), len(self.languages)), np.float32)
        out[known] = self.words.logs[row[known]]
        left = np.flatnonzero(~known)
        grams = Grams(words.take(pa.array(left)))
        todo = np.ones(len(left), bool)
        for size, table in self.grams:
            hashes, word = grams.of(size)
            row, known = table.rows(hashes)
            known &= todo[word]
            row, word = row[known], word[known]
            found = np.bincount(word, minlength=len(left))
            at = np.flatnonzero(found)
            for column in range(len(self.languages)):
                out[left[at], column] = np.bincount(word, table.logs[row, column], len(left))[at] / found[at]
            todo[at] = False
        return out


def fit(docs: DataFrame, docs_per_language: int = 2000, words_per_language: int = 50_000) -> WordModel:
    """Learn from text and lang of ``docs``; rows without either are passed over.

    The sample holds about ``docs_per_language`` rows of each language, chosen by a hash of doc_id, and the model the
    ``words_per_language`` most frequent words of each, so neither grows with the corpus.
    """
    labelled = docs.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    sizes = labelled.groupBy("lang").count()
    rate = F.lit(1e6 * docs_per_language) / F.col("count")
    sample = labelled.join(F.broadcast(sizes), "lang").where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < rate)
    letters = F.regexp_replace(F.lower("word"), r"\P{L}+", "")
    words = (sample.select("lang", F.explode(F.split("text", r"[\x20\x09-\x0D]+")).alias("word"))
             .groupBy("lang", letters.alias("word")).count().where("word != ''"))
    top = Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    return WordModel(words.withColumn("place", F.row_number().over(top)).where(F.col("place") <= words_per_language)
                     .select("lang", "word", F.col("count").alias("n")).toArrow())


def labels(texts: pa.Array, model: WordModel) -> pa.StructArray:
    """lang_pred and score of each text."""
    width = len(model.languages)
    lists = pc.utf8_split_whitespace(pc.fill_null(texts, ""))
    offsets = lists.offsets.to_numpy().astype(np.int64)
    offsets -= offsets[0]
    coded = lists.flatten().dictionary_encode()
    table = np.zeros((len(coded.dictionary) + 1, width + 1))
    bare = pc.replace_substring_regex(pc.utf8_lower(coded.dictionary), r"\PL+", "")
    with_letters = np.flatnonzero(pc.binary_length(bare).to_numpy())
    table[with_letters, width] = 1
    if width and len(with_letters):
        table[with_letters, :width] = model.scores(bare.take(pa.array(with_letters)))
    index = np.append(coded.indices.to_numpy(), len(coded.dictionary))
    totals = np.stack([np.add.reduceat(column[index], offsets[:-1]) for column in table.T], axis=1)
    totals[np.diff(offsets) == 0] = 0
    sure = (totals[:, width] > 0) & (width > 0)
    likely = totals[:, :width] if width else np.zeros((len(texts), 1))
    likely = likely - likely.max(axis=1, keepdims=True)
    names = np.array(model.languages or [UNDETERMINED], dtype=object)
    best = np.where(sure, names[likely.argmax(axis=1)], UNDETERMINED)
    score = np.where(sure, 1 / np.exp(likely).sum(axis=1), 0.0)
    return pa.StructArray.from_arrays([pa.array(best, pa.string()), pa.array(score)], ["lang_pred", "score"])


def language_of(text: Column, model: WordModel) -> Column:
    """lang_pred and score (0 to 1) of a whole text, as a struct.

    A text that is null or has no letter gets ``und`` and score 0, as every text does when the model knows no
    language.  The score is the best language's share of the likelihood, with equal priors; ties go to the first name.
    """
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double")
    def label(texts: pa.Array) -> pa.Array:
        rows = pa.RecordBatch.from_arrays([texts], ["text"])
        return pa.concat_arrays([labels(part.column("text"), shared.value) for part in slices(rows, "text")])

    return label(text)


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed quarter of all ids, never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def label_languages(docs: DataFrame) -> DataFrame:
    """doc_id, held_out, lang_pred and score of every row, by a model fitted on the rows not held out."""
    language = language_of(F.col("text"), fit(docs.where(~held_out())))
    return (docs.select("doc_id", held_out().alias("held_out"), language.alias("language"))
            .select("doc_id", "held_out", "language.lang_pred", "language.score"))


def keep_identified(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows whose language can't be told: those whose text is null or holds no letter.

    Without labelled rows to learn from, every text with a letter stays too.
    """
    model = fit(docs.where(~held_out()))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(language_of(F.col("text"), model)["lang_pred"] != UNDETERMINED)
