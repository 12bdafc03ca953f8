"""Overlapping word-window chunking.

A text of n words with window ``size`` and ``overlap`` (step = size -
overlap) gives no chunks when n = 0 (or the text is null), otherwise
1 + ceil(max(n - size, 0) / step) chunks; chunk j joins words
[j*step, j*step + size) with single spaces.  Windows are cut per row with
array slicing (linear in the text), then exploded: only the chunk strings
are copied per output row, never the whole word list.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions.text import words


def check_window(size: int, overlap: int) -> None:
    if size <= 0:
        raise ValueError(f"chunk size must be above 0, got {size}")
    if overlap < 0 or overlap >= size:
        raise ValueError(f"overlap must be at least 0 and below the size {size}, got {overlap}")


def chunk_count(n_words: Column, size: int, overlap: int) -> Column:
    step = size - overlap
    return F.when(F.coalesce(n_words, F.lit(0)) == 0, F.lit(0)).otherwise(
        F.lit(1) + F.ceil(F.greatest(n_words - F.lit(size), F.lit(0)) / F.lit(step)).cast("int"))


def chunk_texts(df: DataFrame, keep: Sequence[str], text_col: str = "text", size: int = 15,
                overlap: int = 5) -> DataFrame:
    """One row per chunk: ``keep`` columns, chunk_index (from 0), n_words and text."""
    check_window(size, overlap)
    step = size - overlap
    w = words(F.col(text_col))
    staged = df.select(*keep, w.alias("_w")).where(F.size("_w") > 0)
    n = F.size("_w")
    windows = F.transform(
        F.sequence(F.lit(0), chunk_count(n, size, overlap) - 1),
        lambda j: F.slice(F.col("_w"), j * step + 1, size))
    return (staged.select(*keep, F.posexplode(windows).alias("chunk_index", "_win"))
            .select(*keep, F.col("chunk_index").cast("int").alias("chunk_index"),
                    F.size("_win").cast("int").alias("n_words"),
                    F.array_join("_win", " ").alias("text")))
