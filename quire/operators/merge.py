"""Keyed upserts (MERGE semantics) as joins.

``upsert`` replaces every target row whose key matches a source key with the
whole source row (nulls included) and inserts unmatched source rows; a null
key never matches.  Both happen in one full outer join, so each side is read once.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quire.sources.layers import lossless

log = logging.getLogger(__name__)


class MergeConflictError(ValueError):
    """A target row matches two or more source rows."""


class ConformError(ValueError):
    """A batch column cannot be cast to the target type without loss."""


def conform(batch: DataFrame, schema: T.StructType, stamp_column: str | None = None,
            instant: dt.datetime | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Give ``batch`` exactly ``schema``: columns by name, in order, with lossless casts only.

    ``stamp_column`` (if in the schema) is filled with one instant for the batch;
    ``keep`` names extra columns carried along unchanged after the schema's.
    """
    types = {f.name: f.dataType for f in batch.schema.fields}
    cols: list[Column] = []
    for f in schema.fields:
        if f.name == stamp_column:
            at = instant or dt.datetime.now(dt.timezone.utc)
            cols.append(F.lit(at).cast(f.dataType).alias(f.name))
        elif f.name not in types:
            raise ConformError(f"batch lacks column {f.name}")
        elif not lossless(types[f.name], f.dataType):
            raise ConformError(f"column {f.name}: {types[f.name].simpleString()} cannot become "
                               f"{f.dataType.simpleString()} without loss")
        else:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
    return batch.select(*cols, *[F.col(k) for k in keep])


def latest_per_key(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """One row per non-null key, the greatest in ``order``; rows with a null key are all kept."""
    ordering = F.struct(*[F.col(c) for c in order])
    others = [c for c in df.columns if c != key]
    best = (df.where(F.col(key).isNotNull()).groupBy(key)
            .agg(F.max_by(F.struct(*others), ordering).alias("_r"))
            .select(key, *[F.col(f"_r.{c}").alias(c) for c in others]).select(*df.columns))
    return best.unionByName(df.where(F.col(key).isNull()))


def multi_match_keys(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Target keys that equal the key of two or more source rows."""
    dup = (source.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("source_rows"))
           .where(F.col("source_rows") > 1))
    return dup.join(target.select(key).where(F.col(key).isNotNull()), key, "left_semi")


def check_single_match(target: DataFrame, source: DataFrame, key: str) -> None:
    bad = multi_match_keys(target, source, key).limit(5).collect()
    if bad:
        raise MergeConflictError(f"target rows match several source rows for {key} in "
                                 f"{[r[key] for r in bad]}")


def upsert(target: DataFrame, source: DataFrame, key: str, check: bool = True) -> DataFrame:
    """MERGE ``source`` into ``target`` on ``key``: update all columns when matched, insert when not."""
    if check:
        check_single_match(target, source, key)
    cols = target.columns
    old = target.select(F.col(key).alias("_old_key"), F.struct(*cols).alias("_old"))
    new = source.select(F.col(key).alias("_new_key"), F.struct(*cols).alias("_new"))
    merged = old.join(new, F.col("_old_key") == F.col("_new_key"), "full_outer")
    row = F.when(F.col("_new").isNotNull(), F.col("_new")).otherwise(F.col("_old"))
    return merged.select(row.alias("_row")).select(*[F.col(f"_row.{c}").alias(c) for c in cols])


@dataclass(frozen=True)
class ReplayOutcome:
    result: DataFrame
    accepted_days: list[dt.date]
    refused: dict[dt.date, str]


def replay_batches(target: DataFrame, updates: DataFrame, key: str, batch_col: str,
                   payload_cols: Sequence[str], tiebreak: str) -> ReplayOutcome:
    """Apply ``updates`` batch by batch (ordered by ``batch_col``) as separate merges.

    A batch is refused, leaving the target as it was, when a target row's key
    equals the key of two or more of its rows.  The result equals merging the
    batches one after another, but is computed in one pass:

    * a key is in the target at batch d iff it is in the initial target or in
      an accepted batch before d (merges never delete), so whether batch d is
      refused depends only on which earlier batches were accepted;
    * the facts needed to decide that are (batch, earlier batch) pairs, at
      most batches^2 rows whatever the data volume, resolved on the driver in
      batch order;
    * the accepted batches then fold into the target with joins: matched keys
      take the row of their last accepted batch, new keys are inserted by
      their first accepted batch (one row per source row) and later
      accepted batches replace those rows.
    """
    ups = updates.select(key, batch_col, tiebreak, *payload_cols)
    keyed = ups.where(F.col(key).isNotNull())
    per_batch = keyed.groupBy(batch_col, key).agg(F.count(F.lit(1)).alias("n"))
    target_keys = target.select(key).where(F.col(key).isNotNull()).distinct()
    dups = per_batch.where(F.col("n") >= 2)
    outright = dups.join(target_keys, key, "left_semi").select(batch_col, key)
    later = dups.join(target_keys, key, "left_anti").select(F.col(batch_col).alias("_b"), key)
    earlier = per_batch.select(F.col(batch_col).alias("_e"), key)
    deps = (later.join(earlier, key).where(F.col("_e") < F.col("_b"))
            .select("_b", "_e").distinct())

    batches = sorted(r[0] for r in ups.select(batch_col).distinct().collect())
    refused_outright: dict = {}
    for r in outright.groupBy(batch_col).agg(F.min(key).alias("k")).collect():
        refused_outright[r[0]] = r["k"]
    depends: dict = {}
    for r in deps.collect():
        depends.setdefault(r["_b"], set()).add(r["_e"])

    accepted: list = []
    refused: dict = {}
    accepted_set: set = set()
    for b in batches:
        if b in refused_outright:
            refused[b] = f"{key} {refused_outright[b]} matches a target row and several batch rows"
        elif depends.get(b, set()) & accepted_set:
            refused[b] = f"a {key} inserted by an earlier batch occurs several times in this batch"
        else:
            accepted.append(b)
            accepted_set.add(b)
    for b, why in refused.items():
        log.warning("batch %s refused: %s", b, why)

    acc = ups.where(F.col(batch_col).isin(accepted)) if accepted else ups.where(F.lit(False))
    row = F.struct(*[F.col(c) for c in payload_cols])
    per_key_batch = (acc.where(F.col(key).isNotNull()).groupBy(key, batch_col)
                     .agg(F.count(F.lit(1)).alias("n"), F.max_by(row, F.col(tiebreak)).alias("row")))
    per_key = per_key_batch.groupBy(key).agg(
        F.min(batch_col).alias("first_batch"), F.count(F.lit(1)).alias("batches"),
        F.min_by("n", batch_col).alias("first_rows"), F.max_by("row", batch_col).alias("last_row"))

    cols = [key, *payload_cols]
    matched = per_key.select(F.col(key).alias("_k"), "last_row")
    replaced = target.join(matched, target[key] == matched["_k"], "left").select(*[
        F.when(F.col("_k").isNotNull(), F.col(f"last_row.{c}")).otherwise(target[c]).alias(c) if c != key
        else target[key] for c in cols
    ])
    new_keys = per_key.join(target_keys, key, "left_anti")
    single = (new_keys.where(F.col("batches") == 1).select(key, F.col("first_batch").alias(batch_col))
              .join(acc, [key, batch_col]).select(*cols))
    repeated = (new_keys.where(F.col("batches") > 1)
                .select(key, F.explode(F.array_repeat("last_row", F.col("first_rows").cast("int"))).alias("r"))
                .select(key, *[F.col(f"r.{c}").alias(c) for c in payload_cols]))
    null_keyed = acc.where(F.col(key).isNull()).select(*cols)
    result = replaced.unionByName(single).unionByName(repeated).unionByName(null_keyed)
    return ReplayOutcome(result, accepted, refused)
