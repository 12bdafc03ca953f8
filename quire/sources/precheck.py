"""Source precheck: the source exists, has every required column and has rows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException


class SourceCheckError(ValueError):
    """Raised when a source is missing, lacks required columns or is empty."""


@dataclass(frozen=True)
class SourceReport:
    exists: bool
    row_count: int
    missing_columns: list[str]

    @property
    def ok(self) -> bool:
        return self.exists and not self.missing_columns and self.row_count > 0


REPORT_SCHEMA = T.StructType([
    T.StructField("row_count", T.LongType()),
    T.StructField("missing_columns", T.ArrayType(T.StringType())),
    T.StructField("ok", T.BooleanType()),
])


def inspect_source(spark: SparkSession, path: str, required: list[str], fmt: str = "parquet") -> tuple[SourceReport, DataFrame | None]:
    """Look at a source without reading its data beyond a row count.

    Column presence comes from the schema alone; the count reads only
    footers/row-group metadata for Parquet.
    """
    try:
        df = spark.read.format(fmt).load(path)
    except AnalysisException:
        return SourceReport(False, 0, list(required)), None
    present = set(df.columns)
    missing = [c for c in required if c not in present]
    return SourceReport(True, df.count(), missing), df


def report_frame(spark: SparkSession, report: SourceReport) -> DataFrame:
    return spark.createDataFrame([(report.row_count, report.missing_columns, report.ok)], REPORT_SCHEMA)


def require_source(spark: SparkSession, path: str, required: list[str], fmt: str = "parquet") -> DataFrame:
    """Return the source DataFrame, or raise naming what is wrong with it."""
    report, df = inspect_source(spark, path, required, fmt)
    if not report.ok:
        raise SourceCheckError(describe_failure(path, report))
    return df


def describe_failure(path: str, report: SourceReport) -> str:
    if not report.exists:
        return f"source {path} does not exist"
    if report.missing_columns:
        return f"source {path} lacks columns: {', '.join(report.missing_columns)}"
    return f"source {path} has no rows"
