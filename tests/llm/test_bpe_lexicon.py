"""Encoding and decoding against the tokenizers library, and the compiled lexicon against a dictionary."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from quire.llm import bpe_lexicon
from quire.llm.tokens import BatchEncoder, read_ranks

DOCS = "doc_id long, text string, ids string, n string, word string"


@pytest.fixture(scope="module")
def encoder():
    return BatchEncoder(*read_ranks())


def made_up_texts():
    """Invented texts with odd white space, marks, digits, scripts, an added token, and one long text."""
    rng = random.Random(3)
    words = ["house", "houses", "housing", "mouse", "é", "naïve", "数据", "😀", "don't", "x1y2", " ", "tab\t", "\n", "", "  ", "'s",
             "<|endoftext|>", "A", "\x1c", "ﬁ", "é"]
    texts = [rng.choice(["", " "]) + " ".join(rng.choice(words) for _ in range(rng.randint(1, 40))) for _ in range(300)]
    return [*texts, "", None, " ", "word " * 200_000, "a" * 20_000, texts[0], texts[0]]


def test_round_trip_equals_the_tokenizers_library(spark):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = [(i if i % 50 else None, t, "a", "b", "c") for i, t in enumerate(made_up_texts())]
    want = Counter()
    for doc_id, text, *_ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        want[(doc_id, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest())] += 1
    docs = spark.createDataFrame(rows, DOCS).repartition(3)
    assert Counter(map(tuple, bpe_lexicon.round_trip_digests(docs).collect())) == want


def test_an_empty_table_has_no_ids(spark):
    assert bpe_lexicon.round_trip_digests(spark.createDataFrame([], DOCS)).count() == 0
    assert bpe_lexicon.round_trip_digests(spark.createDataFrame([(1, None, "", "", "")], DOCS)).first()["n_tokens"] == 0


def test_lexicon_numbers_its_words_and_no_others(encoder):
    rng = random.Random(4)
    words = sorted({"".join(rng.choice("abé") for _ in range(rng.randint(1, 7))) for _ in range(600)}, key=str.encode)
    held = words[::2]
    flat = bpe_lexicon.Lexicon.build(held, encoder)
    lexicon = bpe_lexicon.Lexicon(flat)
    asked = [*words, "", "zzz", "a" * 50]
    places = {w: i for i, w in enumerate(held)}
    assert lexicon.numbers(pa.array(asked)).tolist() == [places.get(w, -1) for w in asked]
    assert [lexicon.ids[a:b].tolist() for a, b in zip(lexicon.start, lexicon.start[1:])] == [encoder.encode(" " + w).tolist() for w in held]
    assert bpe_lexicon.Lexicon(bpe_lexicon.Lexicon.build([], encoder)).numbers(pa.array(["a", ""])).tolist() == [-1, -1]


def test_lexicon_shares_endings():
    keys, targets, _, final = bpe_lexicon.compile_words(sorted(a + b for a in (b"un", b"re", b"dis") for b in (b"able", b"abled", b"ables")))
    assert len(final) == 1 + 4 + 6  # the root, four states inside the beginnings, and one chain of six for all endings
    assert len(keys) == 7 + 4 + 2


def test_invalid_bytes_are_replaced():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    decoder, rng = bpe_lexicon.Decoder(read_ranks()), random.Random(6)
    for _ in range(300):
        ids = [rng.randrange(300) for _ in range(12)]
        assert decoder.decode(np.array(ids)) == tokenizer.decode(ids, skip_special_tokens=False)
