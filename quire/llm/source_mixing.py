"""Mix sources to target weights, each source cut at its exact word budget."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.llm.positions import cell_bits, leading_bits, total_before
from quire.session import cut_lineage

SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def source_budgets(sizes: DataFrame, weights: tuple[int, ...], share: float, max_epochs: int) -> DataFrame:
    """One row per source with its ``target`` words.

    Sources in code-point order (null last) take ``weights`` in turn and share ``share`` times all words.  No target
    exceeds ``max_epochs`` times its source's size; what is cut off goes to the others by weight.  That is a fill
    level L with target = min(cap, weight * L): sources sorted by cap / weight are filled up to the first one
    whose cap lies above the level that the rest of the budget gives.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    by_ratio = Window.orderBy("ratio", "place")
    ws = F.array(*[F.lit(float(w)) for w in weights])
    filled = (sizes.withColumn("place", F.row_number().over(in_order))
              .withColumn("weight", F.element_at(ws, ((F.col("place") - 1) % len(weights) + 1).cast("int")))
              .withColumn("cap", F.col("source_size") * float(max_epochs))
              .withColumn("ratio", F.col("cap") / F.col("weight")))
    everything = Window.partitionBy()
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_ratio.rowsBetween(0, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(everything) * share - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             / F.sum("weight").over(onward))
    return (filled.withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("level") < F.col("ratio"), F.col("level"))).over(everything))
            .withColumn("target", F.least("cap", F.coalesce(F.col("weight") * F.col("level"), "cap")))
            .select("source", "source_size", "target"))


def plan_mixture(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, max_epochs: int = 2,
                 seed: int = 29) -> DataFrame:
    """How many words the mixture takes from every row of ``docs``.

    Rows of a source are put in hash-random order.  Whole epochs of the source are taken while its budget lasts; the
    rest is cut at the word where the running total reaches the budget, so the last row may be taken in part.

    Returns doc_id, size (words; a null text has none), source_size, target (of the row's source) and taken.  A
    null source is a source of its own, repeated rows count one by one, and an empty table gives no rows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = cut_lineage(docs.select(
        "doc_id", "source", F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), "doc_id").alias("key"), F.crc32(text.cast("binary")).alias("tie")))
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    budgets = source_budgets(sizes, weights, share, max_epochs)
    stratum = F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("stratum")
    running = total_before(rows.withColumn("stratum", stratum), ["stratum"],
                           leading_bits(F.col("key"), cell_bits(rows.count())), ["key", "doc_id", "tie"], "size",
                           "before")
    budget = F.floor("target")
    rest = F.when(F.col("source_size") > 0, budget % F.col("source_size")).otherwise(0)
    epochs = F.when(F.col("source_size") > 0, F.expr("floor(target) div source_size")).otherwise(0)
    part = F.greatest(F.lit(0), F.least("size", rest - F.col("before")))
    return (running.join(budgets.select(stratum, "source_size", "target"), "stratum")
            .select("doc_id", "size", "source_size", "target", (epochs * F.col("size") + part).alias("taken"),
                    "tie"))


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """The mixture itself: rows of ``docs`` repeated once per epoch taken, the last one cut to its part.

    Keeps the columns of ``docs``; n_chars, where there is one, follows a cut text.  Rows without words are no part of
    a mixture measured in words and cost nothing, so they stay once.
    """
    plan = (plan_mixture(docs, **options).dropDuplicates(["doc_id", "tie"])
            .select(F.col("doc_id").alias("id"), F.col("tie").alias("hash"), "size", "taken"))
    rows = docs.select(F.struct("*").alias("doc"), "doc_id", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("tie"))
    copies = F.when(F.col("size") == 0, 1).otherwise(F.ceil(F.col("taken") / F.col("size"))).cast("int")
    left = F.col("taken") - (F.col("copy") - 1) * F.col("size")
    text = F.col("doc.text")
    words = F.slice(F.split(F.regexp_replace(text, "^" + SPACE, ""), SPACE), F.lit(1), left.cast("int"))
    mixed = (rows.join(plan, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("tie") == F.col("hash"))).where(copies > 0)
             .withColumn("copy", F.explode(F.sequence(F.lit(1), copies)))
             .withColumn("cut", F.when((F.col("size") > 0) & (left < F.col("size")), F.array_join(words, " "))))
    doc = F.col("doc").withField("text", F.coalesce("cut", text))
    if "n_chars" in docs.columns:
        n_chars = F.coalesce(F.length("cut").cast("long"), F.col("doc.n_chars").cast("long"))
        doc = doc.withField("n_chars", n_chars.cast(docs.schema["n_chars"].dataType))
    return mixed.select(doc.alias("doc")).select("doc.*")
