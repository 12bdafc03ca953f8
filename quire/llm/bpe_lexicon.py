"""Byte-level BPE encoding and decoding with a compiled lexicon of frequent words.

Frequent words of the corpus are compiled into a minimal acyclic transducer: words share their beginnings and their
endings, and the outputs along a word's arcs add up to its number, under which its token ids are listed.  The transducer is one
flat file that every Python worker maps into memory.  Words that it doesn't hold are merged by the tokenizer's own rules.
"""

from __future__ import annotations

import io
import uuid
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.tokens import BatchEncoder, read_ranks, slices
from quire.llm.word_arrays import places_within
from quire.session import cut_lineage, hadoop_path, run_folder


def frequent_words(docs: DataFrame, most: int = 100_000, longest: int = 40) -> list[str]:
    """The most frequent words after a space in all texts: up to ``most`` words of up to ``longest`` bytes.

    Both limits only say what the lexicon holds; other words get the same ids by merging.  Words are taken from the highest
    frequency class down, as long as a whole class fits.
    """
    def count(batches):
        for batch in batches:
            for rows in slices(batch, "text"):
                words = pc.split_pattern(pc.drop_null(rows.column("text")), " ").flatten()
                words = words.filter(pc.less_equal(pc.binary_length(words), longest))
                found = words.filter(pc.equal(words, pc.utf8_trim_whitespace(words))).value_counts()
                yield pa.RecordBatch.from_arrays(found.flatten(), ["word", "n"])

    counts = docs.select("text").mapInArrow(count, "word string, n long").where("word != ''")
    repeated = cut_lineage(counts.groupBy("word").agg(F.sum("n").alias("n")).where("n > 1")
                           .select("word", F.floor(F.log("n") * 100).alias("class")))
    classes, held, lowest = sorted(repeated.groupBy("class").count().collect(), reverse=True), 0, None
    for frequency, words in classes:
        held += words
        if held > most:
            break
        lowest = frequency
    return repeated.where(F.col("class") >= F.lit(lowest)).select("word").toArrow()["word"].to_pylist()


def compile_words(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The minimal acyclic transducer that numbers ``words`` (distinct, sorted): arc keys, targets, outputs, and final states.

    Key = state * 256 + byte, in order.  A state whose arcs and end mark equal an earlier one's is that state.
    """
    states: dict[tuple, int] = {}
    open_states = [[False, []]]  # along the last word: end mark, arcs (byte, target)

    def close(depth):
        while len(open_states) > depth + 1:
            final, arcs = open_states.pop()
            open_states[-1][1][-1] = (open_states[-1][1][-1][0], states.setdefault((final, tuple(arcs)), len(states)))

    before = b""
    for word in words:
        shared = next((i for i, (a, b) in enumerate(zip(word, before)) if a != b), min(len(word), len(before)))
        close(shared)
        for byte in word[shared:]:
            open_states[-1][1].append((byte, -1))
            open_states.append([False, []])
        open_states[-1][0], before = True, word
    close(0)
    root = (open_states[0][0], tuple(open_states[0][1]))
    states[root] = len(states)  # the root has no equal: its words are the longest
    accepted, keys, targets, outputs = [], [], [], []
    for state, (final, arcs) in enumerate(states):  # targets come before the states that lead to them
        passed = int(final)
        for byte, target in arcs:
            keys.append(state << 8 | byte)
            targets.append(target)
            outputs.append(passed)
            passed += accepted[target]
        accepted.append(passed)
    return np.array(keys, np.int64), np.array(targets, np.int64), np.array(outputs, np.int64), np.array([f for f, _ in states], np.int64)


class Lexicon:
    """A compiled lexicon over one flat array, which may be mapped from a file."""

    def __init__(self, flat: np.ndarray):
        self.keys, self.targets, self.outputs, self.final, self.start, self.ids = np.split(flat[6:], np.cumsum(flat[:5]))

    @staticmethod
    def build(words: list[str], encoder: BatchEncoder) -> np.ndarray:
        """Compile ``words``, each with the token ids that it has after a space."""
        words = sorted({w.encode() for w in words})
        ids = [encoder.encode(" " + w.decode()) for w in words]
        parts = [*compile_words(words), np.cumsum([0, *map(len, ids)]), np.concatenate([np.empty(0, "<u4"), *ids])]
        return np.concatenate([[len(p) for p in parts], *parts]).astype(np.int64)

    def numbers(self, words: pa.Array) -> np.ndarray:
        """The number of each word, or -1 if the lexicon doesn't hold it.  All words advance together, byte by byte."""
        _, offsets, data = words.buffers()
        offsets = np.frombuffer(offsets, np.int32)[words.offset:words.offset + len(words) + 1].astype(np.int64)
        data = np.frombuffer(data or b"", np.uint8)
        state, total, active, depth = np.full(len(words), len(self.final) - 1), np.zeros(len(words), np.int64), np.arange(len(words)), 0
        while len(active):
            ended = offsets[active] + depth == offsets[active + 1]
            total[active[ended & (self.final[state[active]] == 0)]] = -1
            active = active[~ended]
            key = state[active] << 8 | data[offsets[active] + depth]
            arc = np.searchsorted(self.keys, key)
            known = np.append(self.keys, -1)[arc] == key
            total[active[~known]] = -1
            active, arc = active[known], arc[known]
            total[active] += self.outputs[arc]
            state[active] = self.targets[arc]
            depth += 1
        return total


class LexiconEncoder(BatchEncoder):
    """Looks words up in a lexicon and merges only those that it doesn't hold."""

    def __init__(self, vocabulary: tuple, lexicon: Lexicon):
        super().__init__(*vocabulary)
        self.lexicon = lexicon

    def _encode_words(self, words: list[str], n_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        number = self.lexicon.numbers(pa.array(words, pa.string()))
        unseen = number < 0
        merged, start, count = super()._encode_words([words[i] for i in np.flatnonzero(unseen)], n_bytes[unseen])
        starts, counts = self.lexicon.start[number], np.diff(self.lexicon.start, append=0)[number]
        starts[unseen], counts[unseen] = start + len(self.lexicon.ids), count
        return np.concatenate([self.lexicon.ids.astype("<u4"), merged]), starts, counts


class Decoder:
    """Turns token ids back into text."""

    def __init__(self, vocabulary: tuple):
        bpe = BatchEncoder(*vocabulary).bpe
        tokens = [bpe.decode_single_token_bytes(i) for i in range(bpe.n_vocab)]
        self.bytes, self.sizes = np.frombuffer(b"".join(tokens), np.uint8), np.array([len(t) for t in tokens])
        self.starts = np.cumsum(self.sizes) - self.sizes

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``; bytes that are no UTF-8 become replacement characters."""
        sizes = self.sizes[ids]
        return self.bytes[np.repeat(self.starts[ids], sizes) + places_within(sizes)].tobytes().decode("utf-8", "replace")


def share_lexicon(spark: SparkSession, flat: np.ndarray) -> str:
    """Store a compiled lexicon in the session's shared folder and hand it to all executors; returns its file name."""
    name, content = f"lexicon-{uuid.uuid4().hex}.npy", io.BytesIO()
    np.save(content, flat)
    path = f"{run_folder(spark, 'bpe_lexicon')}/{name}"
    files, at = hadoop_path(spark, path)
    out = files.create(at)
    out.write(content.getbuffer().tobytes())
    out.close()
    spark.sparkContext.addFile(path)
    return name


@lru_cache(maxsize=1)
def shared_encoder(name: str, vocabulary: tuple) -> LexiconEncoder:
    """One encoder per Python worker; workers of one machine share the lexicon's pages."""
    return LexiconEncoder(vocabulary, Lexicon(np.load(SparkFiles.get(name), mmap_mode="r")))


@lru_cache(maxsize=1)
def decoder(vocabulary: tuple) -> Decoder:
    """One decoder per Python worker."""
    return Decoder(vocabulary)


def encode_texts(docs: DataFrame, tokenizer_dir: str | None = None, lexicon_words: int = 100_000) -> DataFrame:
    """doc_id and token ids of every whole text, as little-endian unsigned 32-bit integers in ``ids``.

    The ids are those of the tokenizer itself; an added token in a text gets its own id.  A null text has no ids, like an
    empty one.  Repeated rows and null doc_ids are encoded like any other row; an empty table gives no rows.
    """
    spark, vocabulary = docs.sparkSession, read_ranks(tokenizer_dir)
    name = share_lexicon(spark, Lexicon.build(frequent_words(docs, lexicon_words), BatchEncoder(*vocabulary)))
    shared = spark.sparkContext.broadcast(vocabulary)

    def encode(batches):
        for batch in batches:
            for rows in slices(batch, "text"):
                ids = shared_encoder(name, shared.value).encode_all(rows.column("text"))
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array([x.tobytes() for x in ids], pa.binary())], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids binary")


def decode_texts(encoded: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Add ``text`` to doc_id and ids as ``encode_texts`` returns them."""
    shared = encoded.sparkSession.sparkContext.broadcast(read_ranks(tokenizer_dir))

    def decode(batches):
        for batch in batches:
            for rows in slices(batch, "ids"):
                texts = [decoder(shared.value).decode(np.frombuffer(ids, "<u4")) for ids in rows.column("ids").to_pylist()]
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids binary, text string")


def round_trip_digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """doc_id, n_tokens, and SHA-256 digests of every text's ids and of the text that they decode to."""
    decoded = decode_texts(encode_texts(docs, tokenizer_dir), tokenizer_dir)
    return decoded.select("doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2("text", 256).alias("decoded_sha256"))
