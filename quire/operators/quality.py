"""Data-quality checks compiled to aggregates.

Each check is a predicate marking an unexpected row; all checks on one layer
run in a single aggregation pass (partial counts per task, one tiny merge),
and the results come back as one row per check.  Set and range checks ignore
nulls; bounds are inclusive; one unexpected row fails a check; an empty
layer passes.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

log = logging.getLogger(__name__)

RESULT_COLUMNS = ["layer", "check_name", "column_name", "element_count", "unexpected_count", "success"]
VERDICT_SCHEMA = T.StructType([
    T.StructField("all_passed", T.BooleanType()),
    T.StructField("checks_passed", T.IntegerType()),
    T.StructField("total_checks", T.IntegerType()),
])


class QualityGateError(RuntimeError):
    """A check failed, or the verdict is missing or malformed; downstream work must not run."""


@dataclass(frozen=True)
class Check:
    layer: str
    name: str
    column: str
    kind: str  # "not_null", "in_set" or "between"
    values: tuple = ()
    min_value: object = None
    max_value: object = None

    def unexpected(self) -> Column:
        c = F.col(self.column)
        if self.kind == "not_null":
            return c.isNull()
        if self.kind == "in_set":
            return F.coalesce(~c.isin(*self.values), F.lit(False))
        if self.kind == "between":
            below = c < F.lit(self.min_value) if self.min_value is not None else F.lit(False)
            above = c > F.lit(self.max_value) if self.max_value is not None else F.lit(False)
            return F.coalesce(below | above, F.lit(False))
        raise ValueError(f"unknown check kind {self.kind}")


def not_null(layer: str, name: str, column: str) -> Check:
    return Check(layer, name, column, "not_null")


def in_set(layer: str, name: str, column: str, values: Sequence) -> Check:
    return Check(layer, name, column, "in_set", tuple(values))


def between(layer: str, name: str, column: str, min_value=None, max_value=None) -> Check:
    if min_value is None and max_value is None:
        raise ValueError("a range check needs at least one bound")
    return Check(layer, name, column, "between", (), min_value, max_value)


def run_checks(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """One aggregation pass over ``df``; one result row per check."""
    counts = df.agg(F.count(F.lit(1)).alias("_n"),
                    *[F.count_if(chk.unexpected()).alias(f"_u{i}") for i, chk in enumerate(checks)])
    rows = F.array(*[
        F.struct(F.lit(chk.layer).alias("layer"), F.lit(chk.name).alias("check_name"),
                 F.lit(chk.column).alias("column_name"), F.col("_n").alias("element_count"),
                 F.col(f"_u{i}").alias("unexpected_count"), (F.col(f"_u{i}") == 0).alias("success"))
        for i, chk in enumerate(checks)])
    return counts.select(F.inline(rows))


def run_suite(layers: dict[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """Checks grouped by layer, one pass per layer, results unioned."""
    out = None
    for layer, df in layers.items():
        mine = [c for c in checks if c.layer == layer]
        if not mine:
            continue
        res = run_checks(df, mine)
        out = res if out is None else out.unionByName(res)
    return out


def verdict(results: DataFrame) -> DataFrame:
    """One row: all_passed, checks_passed, total_checks (checks told apart by layer and name)."""
    return results.agg(
        F.coalesce(F.bool_and("success"), F.lit(True)).alias("all_passed"),
        F.count_if("success").cast("int").alias("checks_passed"),
        F.count(F.lit(1)).cast("int").alias("total_checks"))


def write_verdict(v: DataFrame, path: str) -> None:
    """Store the verdict as JSON text (one object)."""
    v.coalesce(1).write.mode("overwrite").json(path)


def read_verdict(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored verdict with a fixed schema; missing, unreadable or incomplete reads as failed."""
    failed = spark.createDataFrame([(False, 0, 0)], VERDICT_SCHEMA)
    try:
        rows = spark.read.schema(VERDICT_SCHEMA).option("mode", "FAILFAST").json(path).limit(2).collect()
    except Exception as exc:
        log.warning("verdict at %s unreadable: %s", path, exc)
        return failed
    if len(rows) != 1 or any(value is None for value in rows[0]):
        log.warning("verdict at %s is missing or malformed", path)
        return failed
    return spark.createDataFrame([tuple(rows[0])], VERDICT_SCHEMA)


def require_passed(spark: SparkSession, path: str) -> dict:
    """Raise ``QualityGateError`` unless the stored verdict says every check passed."""
    row = read_verdict(spark, path).first()
    got = row.asDict()
    if not got["all_passed"] or got["total_checks"] == 0:
        raise QualityGateError(f"quality gate failed: {json.dumps(got)}")
    return got
