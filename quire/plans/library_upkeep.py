"""Keep the library's stored index in line with corrections, answer from it, and measure its retrievers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators import fusion
from quire.operators.lakehouse import run_instant
from quire.plans import library_search, stored_index
from quire.plans.corrections import merge_into_silver, read_updates
from quire.plans.lakehouse import gold_from_silver, refresh_layers, valid_rows
from quire.session import cut_lineage, run_folder
from quire.sources import layers

SPOKEN_WORD = r"[\p{L}\p{Nd}]+"


def apply_corrections(spark: SparkSession, silver_path: str, updates: DataFrame, index_dir: str, work_dir: str) -> str:
    """Merge ``updates`` into the stored Silver and bring the index in line with the new Gold.

    The merged Silver is a new version beside the old one.  Chunks whose text is unchanged keep their stored vectors.
    Returns the folder of the new index.
    """
    merged = merge_into_silver(spark, layers.read_layer(spark, silver_path), updates, run_instant())
    layers.overwrite_layer(merged, f"{work_dir}/silver")
    layers.overwrite_layer(gold_from_silver(layers.read_layer(spark, f"{work_dir}/silver")), f"{work_dir}/gold")
    chunks = library_search.chunks_of_gold(layers.read_layer(spark, f"{work_dir}/gold"))
    old = stored_index.open_index(spark, index_dir)
    stored_index.write_index(spark, chunks, f"{work_dir}/index", known_vectors=old.vectors)
    return f"{work_dir}/index"


def answers_from_index(spark: SparkSession, index_dir: str, questions: DataFrame) -> DataFrame:
    """A cited answer to every question, read from the stored index alone."""
    index = stored_index.open_index(spark, index_dir)
    best = stored_index.fused(index, questions).where("fused_rank = 1")
    return library_search.top1_answers(best, questions, index.chunks)


def answer_from_stored_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store layers and index, apply the publishers' corrections to both, and answer all questions from the index."""
    work = run_folder(spark, "answer_from_stored_index")
    stored = refresh_layers(spark, valid_rows(spark, tables_dir), f"{work}/layers")
    gold = layers.read_layer(spark, stored.gold_path)
    stored_index.write_index(spark, library_search.chunks_of_gold(gold), f"{work}/index")
    current = apply_corrections(spark, stored.silver_path, read_updates(spark, tables_dir), f"{work}/index", f"{work}/corrected")
    return answers_from_index(spark, current, library_search.questions(spark, tables_dir))


def phrase(text: Column) -> Column:
    """Letters and digits of a text in lower case, words parted by one space."""
    return F.array_join(F.regexp_extract_all(F.lower(text), F.lit(SPOKEN_WORD), 0), " ")


def named_values(questions: DataFrame, values: DataFrame) -> DataFrame:
    """(question_id, value) where all words of the value stand in the question in a row.

    Every run of words in a question, up to the length of the longest value, is looked up among the values.
    """
    known = values.select(phrase(F.col("value")).alias("value")).where("value != ''").distinct()
    longest = known.agg(F.max(F.size(F.split("value", " ")))).first()[0] or 1
    words = F.split(phrase(F.coalesce("question", F.lit(""))), " ")
    runs = (questions.select("question_id", words.alias("words")).select("question_id", "words", F.posexplode("words").alias("at", "word"))
            .withColumn("n", F.explode(F.sequence(F.lit(1), F.lit(longest)))).where("at + n <= size(words)")
            .select("question_id", F.array_join(F.slice("words", F.col("at") + 1, F.col("n")), " ").alias("value")))
    return runs.join(known, "value").select("question_id", "value").distinct()


def evaluate_retrievers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often dense, keyword and fused search find a chunk of the Gold row that a question names.

    A chunk is relevant when the question names its category and also its language, or no language at all.  Questions
    that name no category are not judged.
    """
    questions = library_search.questions(spark, tables_dir)
    chunks = library_search.gold_chunks(spark, tables_dir)
    index = stored_index.write_index(spark, chunks, run_folder(spark, "evaluate_retrievers"))
    dense, keyword = (cut_lineage(r.select("question_id", "chunk_id", "rank")) for r in stored_index.rankings(index, questions))
    both = fusion.rrf([dense, keyword], "question_id", ["chunk_id"]).where("fused_rank <= 5")
    found = (dense.withColumn("method", F.lit("dense")).unionByName(keyword.withColumn("method", F.lit("keyword")))
             .unionByName(both.select("question_id", "chunk_id", F.col("fused_rank").alias("rank"), F.lit("fused").alias("method"))))
    categories, languages = (cut_lineage(named_values(questions, chunks.select(F.col(c).alias("value"))))
                             for c in ("category", "language"))
    meta = index.chunks.select("chunk_id", *[phrase(F.col(c)).alias(c) for c in ("category", "language")])
    spoken = languages.groupBy("question_id").agg(F.collect_set("value").alias("languages"))
    first = (found.join(meta, "chunk_id")
             .join(categories.withColumnRenamed("value", "category"), ["question_id", "category"], "left_semi")
             .join(spoken, "question_id", "left").where(F.col("languages").isNull() | F.array_contains("languages", F.col("language")))
             .groupBy("method", "question_id").agg(F.min("rank").alias("rank")))
    judged = categories.select("question_id").distinct().count()
    methods = spark.createDataFrame([("dense",), ("keyword",), ("fused",)], "method string")
    return (methods.join(first, "method", "left").groupBy("method").agg(
        F.lit(judged).cast("long").alias("questions"), F.count_if(F.col("rank") == 1).alias("hits_at_1"),
        F.count("rank").alias("hits_at_5"),
        (F.coalesce(F.sum(1 / F.col("rank")), F.lit(0.0)) / F.lit(judged or None).cast("double")).alias("mean_reciprocal_rank")))
