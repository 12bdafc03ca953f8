"""Training-data jobs over a folder of Parquet tables, each a function of (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm import (
    bpe_lexicon, exact_dedup, language_id, license_scan, merkle_manifest, multi_index, near_duplicates, repeated_passages,
    sequence_packing, source_mixing, spelling_variants, stratified_shards, warc_archive,
)
from quire.sources.tables import read_table


def deduplicate_exactly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which row of ``documents`` stays for every text."""
    return exact_dedup.find_copies(read_table(spark, tables_dir, "documents")).drop("raw_hash")


def scan_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in all ``documents``."""
    return license_scan.scan_licenses(read_table(spark, tables_dir, "documents"))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight shards of ``documents`` with equal row counts and the same mixture of sources."""
    return stratified_shards.assign_shards(read_table(spark, tables_dir, "documents"))


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the WARC archives written from ``pages`` hold."""
    return warc_archive.archive_pages(read_table(spark, tables_dir, "pages"))


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a weighted mixture takes from each row of ``documents``."""
    return source_mixing.plan_mixture(read_table(spark, tables_dir, "documents")).drop("tie")


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each row of ``documents`` without passages of 35 words or more that stand elsewhere too."""
    return repeated_passages.remove_repeats(read_table(spark, tables_dir, "documents"))


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training sequences of 2048 tokens packed from all ``documents``."""
    return sequence_packing.pack_sequences(read_table(spark, tables_dir, "documents"))


def link_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates (shingles of three words, similarity 0.9) that each row of ``documents`` belongs to."""
    return near_duplicates.link_near_duplicates(read_table(spark, tables_dir, "documents"), words=3, percent=90)


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every row of ``documents``, learned from three quarters of them."""
    return language_id.label_languages(read_table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest ``embeddings`` of every twentieth vector."""
    return multi_index.search(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def group_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long words of all ``documents``, each with the frequent word that it is likely a misspelling of."""
    return spelling_variants.group_variants(read_table(spark, tables_dir, "documents"))


def prove_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A Merkle proof for every row of ``documents``, tested on texts of which half have lost their line breaks."""
    return merkle_manifest.build_manifest(read_table(spark, tables_dir, "documents"))


def encode_and_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of the token ids of every row of ``documents`` and of the text that they decode to."""
    return bpe_lexicon.round_trip_digests(read_table(spark, tables_dir, "documents"))
