"""Byte-level BPE token ids for whole Arrow batches.

Most of a corpus is repeated words, so each batch is split at spaces, its distinct words are encoded once, and the
ids are copied to every place where a word stands.
"""

from __future__ import annotations

import base64
import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(folder: str | None = None) -> tuple[bytes, tuple[tuple[str, int], ...]]:
    """The vocabulary's rank file, and the text and id of its added tokens; ``folder`` defaults to TOKENIZER_DIR."""
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k")
    with open(f"{path}.tiktoken", "rb") as ranks, open(f"{path}.json", encoding="utf-8") as tokenizer:
        return ranks.read(), tuple((token["content"], token["id"]) for token in json.load(tokenizer)["added_tokens"])


class BatchEncoder:
    """Encodes string arrays; an added token that stands in a text gets its own id."""

    def __init__(self, rank_file: bytes, added: tuple[tuple[str, int], ...] = ()):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
        self.bpe = tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=dict(added))
        self.added = [token for token, _ in added]
        self.token_bytes = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        for token, rank in ranks.items():
            self.token_bytes[rank] = len(token)

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text or a part of it without added tokens."""
        return np.asarray(self.bpe.encode_ordinary(text), dtype="<u4")

    def encode_with_added(self, text: str) -> np.ndarray:
        return np.asarray(self.bpe.encode(text, allowed_special="all"), dtype="<u4")

    def _encode_words(self, words: list[str], n_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of " " + word for every word: one flat array, with each word's start and count."""
        plain = np.array([bool(w) and w == w.strip() for w in words], dtype=bool)
        flat = self.encode(" " + " ".join([w for w, ok in zip(words, plain) if ok])) if plain.any() else np.empty(0, "<u4")
        ends = np.searchsorted(np.cumsum(self.token_bytes[flat]), np.cumsum(n_bytes[plain] + 1)) + 1
        start, count = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        start[plain] = np.concatenate([[0], ends[:-1]]) if len(ends) else ends
        count[plain] = np.diff(ends, prepend=0)
        more, at = [flat], len(flat)
        for i in np.flatnonzero(~plain):
            ids = self.encode(" " + words[i])
            start[i], count[i] = at, len(ids)
            more.append(ids)
            at += len(ids)
        return np.concatenate(more), start, count

    def encode_all(self, texts: pa.Array):
        """Yield the ids of each text in turn; a null text counts as empty.

        A space opens a new token except inside longer runs of white space; texts that hold such runs or an added token
        are encoded whole, all others word by word.
        """
        if not len(texts):
            return
        lists = pc.split_pattern(pc.fill_null(texts, ""), " ")
        offsets = lists.offsets.to_numpy().astype(np.int64)
        coded = lists.flatten().dictionary_encode()
        index, words = coded.indices.to_numpy(), coded.dictionary.to_pylist()
        offsets -= offsets[0]
        flat, start, count = self._encode_words(words, pc.binary_length(coded.dictionary).to_numpy().astype(np.int64))
        opens = np.array([not w or w[0].isspace() for w in words], dtype=bool)
        closes = np.array([not w or w[-1].isspace() for w in words], dtype=bool)
        runs = np.concatenate([[0], np.cumsum(closes[index[:-1]] & opens[index[1:]])])
        added = np.zeros(len(texts), dtype=bool)
        for token in self.added:
            added |= pc.match_substring(pc.fill_null(texts, ""), token).to_numpy(zero_copy_only=False)
        for doc in range(len(texts)):
            if added[doc]:
                yield self.encode_with_added(texts[doc].as_py())
                continue
            first, last = offsets[doc], offsets[doc + 1]
            if runs[last - 1] > runs[first]:
                yield self.encode(texts[doc].as_py())
                continue
            at = index[first + 1:last]
            n = count[at]
            place = np.repeat(start[at] - np.concatenate([[0], np.cumsum(n)[:-1]]), n) if len(at) else np.empty(0, np.int64)
            yield np.concatenate([self.encode(words[index[first]]), flat[place + np.arange(len(place))]])


@lru_cache(maxsize=1)
def encoder(vocabulary: tuple[bytes, tuple[tuple[str, int], ...]]) -> BatchEncoder:
    """One encoder per Python worker, for what ``read_ranks`` returns."""
    return BatchEncoder(*vocabulary)


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = 8 << 20):
    """Cut a batch into runs of rows whose texts hold about ``max_bytes`` bytes (one row at least)."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < batch.num_rows:
        end = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + max_bytes, side="right")))
        yield batch.slice(at, end - at)
        at = end
