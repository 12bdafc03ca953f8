"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame that is stored and read again as the next stage's
input.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quire.llm import exact_dedup, language_id, near_duplicates, sequence_packing, source_mixing
from quire.session import run_folder
from quire.sources.tables import read_table


def identified_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts whose language can't be told."""
    return language_id.keep_identified(docs)


def without_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of equal texts."""
    return exact_dedup.drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat and cut sources to their weights."""
    return source_mixing.mix_documents(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place tokenised pieces, with their ids, in sequences of 2048 tokens."""
    return sequence_packing.pack_sequences(docs, with_ids=True)


STAGES = [
    ("language identification", identified_languages),
    ("exact deduplication", without_copies),
    ("near-duplicate join", without_near_copies),
    ("source mixing", mixed_sources),
    ("sequence packing", packed_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` in ``tables_dir``; stage results stay in the session's shared storage."""
    docs, folder = read_table(spark, tables_dir, "documents"), run_folder(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/stage={number}")
        docs = spark.read.parquet(f"{folder}/stage={number}")
    return docs
