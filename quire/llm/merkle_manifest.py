"""Merkle manifest of a corpus: a proof for every row that it belongs to the published root.

Every row is a leaf.  A source's leaves form a tree of fanout 3, and the sources' roots form another one above them.  The
leaves of a source are cut into aligned blocks, and each block hashes its own subtree.  The upper levels are built by a
butterfly exchange: in every round each block swaps its current root with its counterparts in the two neighbouring
subtrees and hashes the common ancestor itself.  So every block ends with the root and its own upper proof, and nothing has
to be passed down the tree again.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.operators.lakehouse import ordinals
from quire.session import cut_lineage

FANOUT = 3
STRETCH = 1000
STEPS = "array<struct<before: string, after: string>>"
RESULT = ("doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, "
          "verified boolean")
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_hash(*values: Column) -> Column:
    """SHA-256 of all values, each with its length in front, so that no two rows run together alike."""
    def part(value):
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*[part(v) for v in values]), 256)


def delete_line_breaks(docs: DataFrame) -> Column:
    """A trial of tampering: the text of every other row (by checksum of doc_id) without its line breaks."""
    hit = F.crc32(docs["doc_id"].cast("string").cast("binary")) % 2 == 0
    return F.when(hit, F.replace(docs["text"], F.lit("\n"), F.lit(""))).otherwise(docs["text"])


def grow(leaves: list[str], levels: int) -> list[list[str]]:
    """All tiers of a tree, from its leaves up: until one node is left, and ``levels`` tiers above the leaves at least."""
    tiers = [leaves]
    while len(tiers[-1]) > 1 or len(tiers) <= levels:
        below = tiers[-1]
        tiers.append([digest("".join(below[i:i + FANOUT])) for i in range(0, len(below), FANOUT)])
    return tiers


def exchange(nodes: DataFrame, longest: int) -> DataFrame:
    """Build trees above ``nodes`` by a butterfly exchange; every node learns its tree's root and its own proof.

    ``nodes`` has tree, place (from 0 within the tree), total (nodes of the tree), hash and steps, the proof so far;
    ``longest`` is the largest total.  In a round, nodes stand in for subtrees of ``span`` nodes each.  A node meets those
    with the same place in the two neighbouring subtrees.  Only a tree's last subtree may be incomplete; its last node
    then stands in for the missing ones.
    """
    span = 1
    while span < longest:
        within = F.col("place") % span
        short = ((F.col("place") == F.col("total") - 1) & (within < span - 1)
                 & (F.floor(F.col("place") / span) % FANOUT > 0))
        stands_at = F.when(short, F.sequence(within, F.lit(span - 1).cast("long"))).otherwise(F.array(within))
        met = Window.partitionBy("tree", "group", "at").orderBy("place").rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing)
        family = (nodes.withColumn("group", F.floor(F.col("place") / (FANOUT * span))).withColumn("at", F.explode(stands_at))
                  .withColumn("family", F.collect_list(F.struct("place", "hash")).over(met)).where(F.col("at") == within))

        def joined(condition):
            return F.array_join(F.transform(F.filter("family", condition), lambda x: x["hash"]), "")

        step = F.struct(joined(lambda x: x["place"] < F.col("place")).alias("before"),
                        joined(lambda x: x["place"] > F.col("place")).alias("after"))
        open_ = F.col("total") > span
        nodes = family.select(
            "tree", "place", "total",
            F.when(open_, F.sha2(joined(lambda x: F.lit(True)), 256)).otherwise(F.col("hash")).alias("hash"),
            F.when(open_, F.concat("steps", F.array(step))).otherwise(F.col("steps")).alias("steps"))
        span *= FANOUT
    return cut_lineage(nodes)


def subtree_root(leaves: pa.Table, levels: int) -> pa.Table:
    """The root of one block of leaves."""
    leaves = leaves.sort_by("place")
    top = grow(leaves["leaf"].to_pylist(), levels if leaves["total"][0].as_py() > FANOUT ** levels else 0)[-1]
    return pa.table({"tree": leaves["tree"][:1], "block": leaves["block"][:1], "hash": top})


def prove(leaves: pa.Table, above: pa.Table, levels: int) -> pa.Table:
    """Proofs for one block of leaves, and the roots that their ``found`` digests lead to with these proofs."""
    leaves, above = leaves.sort_by("place"), above.to_pylist()[0]
    own, found = leaves["leaf"].to_pylist(), leaves["found"].to_pylist()
    tiers = grow(own, levels if leaves["total"][0].as_py() > FANOUT ** levels else 0)
    upper = [(s["before"], s["after"]) for s in above["steps"]]
    proofs, folded = [], []
    for i, digest_now in enumerate(found):
        steps = []
        for tier in tiers[:-1]:
            first = i - i % FANOUT
            steps.append(("".join(tier[first:i]), "".join(tier[i + 1:first + FANOUT])))
            i //= FANOUT
        steps += upper
        proofs.append(digest("".join([before + after for before, after in steps])))
        for before, after in steps:
            digest_now = digest(before + digest_now + after)
        folded.append(digest_now)
    n = len(own)
    return pa.table([leaves["doc_id"], own, [above["subroot"]] * n, [above["root"]] * n, proofs, folded,
                     [x == above["root"] for x in folded]],
                    ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"])


def build_manifest(docs: DataFrame, tampered=delete_line_breaks, block_levels: int = 7) -> DataFrame:
    """Hash every row of ``docs`` into a Merkle tree per source and one above the sources, and test every proof.

    Leaves of a source are in order of doc_id (null first, then by leaf), sources in byte order, null first.  ``tampered``
    gives the texts that are checked against the proofs; rows whose text it changes fail.  A block holds
    ``3 ** block_levels`` leaves.

    Returns doc_id, leaf, subroot (of the row's source), root, proof_sha256 (digest of all siblings on the way up),
    folded_root (what the checked text and the proof lead to) and verified.  Repeated rows are leaves of their own; an
    empty table gives no rows.  Columns other than doc_id, source, lang, n_chars and text don't count.
    """
    own, block = [docs[c] for c in FIELDS], FANOUT ** block_levels
    leaves = cut_lineage(docs.select(
        F.coalesce(F.concat(F.lit("="), docs["source"]), F.lit("")).alias("tree"), docs["doc_id"].cast("long").alias("doc_id"),
        leaf_hash(*own).alias("leaf"), leaf_hash(*own[:-1], tampered(docs)).alias("found")))
    numbered = ordinals(leaves, ["tree", "doc_id", "leaf", "found"], "ordinal")
    trees = cut_lineage(numbered.groupBy("tree").agg(F.min("ordinal").alias("first"), F.count("*").alias("total")))
    longest = trees.agg(F.max("total"), F.count("*")).first()
    if not longest[1]:
        return docs.sparkSession.createDataFrame([], RESULT)
    # A large source is spread over as many join keys as it has stretches of rows.
    stretch = trees.withColumn("stretch", F.explode(F.sequence(
        F.floor(F.col("first") / STRETCH), F.floor((F.col("first") + F.col("total") - 1) / STRETCH))))
    placed = (numbered.withColumn("stretch", F.floor(F.col("ordinal") / STRETCH)).join(stretch, ["tree", "stretch"])
              .withColumn("place", F.col("ordinal") - F.col("first"))
              .withColumn("block", F.floor(F.col("place") / block))
              .select("tree", "block", "place", "total", "doc_id", "leaf", "found"))

    roots = placed.groupBy("tree", "block").applyInArrow(
        lambda leaves: subtree_root(leaves, block_levels), "tree string, block long, hash string")
    blocks = exchange(cut_lineage(roots).join(trees, "tree").select(
        "tree", F.col("block").alias("place"), F.ceil(F.col("total") / block).alias("total"), "hash",
        F.array().cast(STEPS).alias("steps")), -(-longest[0] // block))
    sources = ordinals(blocks.where("place = 0").select("tree", F.col("hash").alias("subroot")), ["tree"], "source")
    tops = exchange(sources.select(
        F.lit("").alias("tree"), F.col("source").alias("place"), F.lit(longest[1]).cast("long").alias("total"),
        F.col("subroot").alias("hash"), F.array().cast(STEPS).alias("steps")), longest[1])
    above = (blocks.join(sources, "tree")
             .join(tops.select(F.col("place").alias("source"), F.col("hash").alias("root"), F.col("steps").alias("over")), "source")
             .select("tree", F.col("place").alias("block"), "subroot", "root", F.concat("steps", "over").alias("steps")))
    return (placed.groupBy("tree", "block").cogroup(above.groupBy("tree", "block"))
            .applyInArrow(lambda leaves, path: prove(leaves, path, block_levels), RESULT))
