"""Bronze/Silver/Gold building blocks.

Every operator is a declarative DataFrame transform; the heavy ones aggregate
partially in each task, so a hot key (one ISBN, one category) is reduced
before the shuffle instead of being sorted in a single task as a window would be.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quire.session import cut_lineage


def run_instant() -> dt.datetime:
    """The current UTC instant, taken once so a whole run shares it."""
    return dt.datetime.now(dt.timezone.utc)


def stamp(df: DataFrame, column: str = "ingestion_time", instant: dt.datetime | None = None) -> DataFrame:
    """Add one timestamp for the whole batch (a literal, so re-execution keeps it)."""
    at = instant or run_instant()
    return df.withColumn(column, F.lit(at).cast(T.TimestampType()))


def drop_identical(df: DataFrame) -> DataFrame:
    """Collapse rows equal in every column (null equals null) to one."""
    return df.dropDuplicates()


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """Keep, per key, the row that is smallest in ``order`` (its columns unchanged).

    ``min_by`` over a struct is a partial aggregate: each task keeps one
    candidate per key before the shuffle, so a key holding a third of the rows
    costs one row per task downstream, not a third of the data in one sort.
    The order columns must identify a row within a key (ties are then exact).
    """
    others = [c for c in df.columns if c not in keys]
    ordering = F.struct(*[F.col(o) if isinstance(o, str) else o for o in order])
    best = F.min_by(F.struct(*[F.col(c) for c in others]), ordering).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in others]).select(*df.columns)


def count_by(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Rows per key combination; null keys form their own group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def sorted_head(df: DataFrame, order: Sequence[str], n: int, rank_col: str = "rank") -> DataFrame:
    """First ``n`` rows in ``order`` with a 1-based rank (a bounded top-n, not a global sort)."""
    top = df.orderBy(*order).limit(n)
    # The window runs over at most n rows that the limit already gathered.
    return top.select(F.row_number().over(Window.orderBy(*order)).alias(rank_col), *df.columns)


class LayerCountError(RuntimeError):
    """Layer counts are inconsistent; the refresh stops before publishing Gold."""


def reconcile(bronze_rows: int, silver_rows: int, gold_rows: int) -> bool:
    return bronze_rows > 0 and silver_rows <= bronze_rows and gold_rows > 0


def counted(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    """Attach a row counter that is filled in while ``df`` is written, without a re-scan."""
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def ordinals(df: DataFrame, order: Sequence[str], name: str = "ordinal") -> DataFrame:
    """Number rows 0, 1, 2, ... in ``order`` without gathering them in one task.

    The sorted rows are stored once, each with its partition and its place in it, since a second sort may draw the
    partitions' bounds elsewhere.  A partition's offset is the number of rows in those before it; that list of counts
    is all that reaches the driver.  ``order`` must identify a row.
    """
    placed = cut_lineage(df.orderBy(*order).withColumn("_place", F.monotonically_increasing_id()))
    part, local = F.shiftright("_place", 33), F.col("_place").bitwiseAND((1 << 33) - 1)
    offsets, total = [], 0
    for row in sorted(placed.groupBy(part.alias("part")).count().collect()):
        offsets.append((row["part"], total))
        total += row["count"]
    table = df.sparkSession.createDataFrame(offsets or [(0, 0)], "_part long, _offset long")
    return (placed.withColumn("_part", part).join(F.broadcast(table), "_part")
            .withColumn(name, F.col("_offset") + local).drop("_part", "_offset", "_place"))
