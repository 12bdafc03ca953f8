"""Ranks and running totals over large groups, without passing a group through one task.

Rows are ordered by a hash-random 64-bit key.  The key's leading bits name a cell; cells hold about a thousand rows
each, however large the group.  Totals per cell are summed in cell order, and each row adds what precedes it in
its own cell.  Only the table of cell totals (one row per thousand rows) is ordered as a whole.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_CELL = 1024


def cell_bits(rows: int) -> int:
    """Leading key bits that give cells of about ROWS_PER_CELL rows."""
    return max(1, min(40, math.ceil(math.log2(max(2, rows / ROWS_PER_CELL)))))


def leading_bits(key: Column, bits: int) -> Column:
    return F.shiftrightunsigned(key, 64 - bits)


def total_before(df: DataFrame, group: list[str], cell: Column, order: list[str], weight: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``weight`` over the rows that precede each row in its group.

    ``group`` columns and ``weight`` are never null.  ``cell`` must not fall as ``order`` rises.
    """
    celled = df.withColumn("_cell", cell)
    by_cell = Window.partitionBy(*group).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = (celled.groupBy(*group, "_cell").agg(F.sum(weight).alias("_sum"))
              .withColumn("_start", F.coalesce(F.sum("_sum").over(by_cell), F.lit(0))).drop("_sum"))
    in_cell = Window.partitionBy(*group, "_cell").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (celled.join(starts, [*group, "_cell"])
            .withColumn(name, F.col("_start") + F.sum(weight).over(in_cell) - F.col(weight))
            .drop("_cell", "_start"))
