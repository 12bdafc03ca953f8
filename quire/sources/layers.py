"""Stored layers: read, overwrite, and schema-checked append.

Layers are Parquet folders (the format is a parameter).  Without a
transactional table format, a refused append must simply never start writing,
so every compatibility check runs on schemas before any file is touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class SchemaMismatchError(ValueError):
    """A batch does not fit the table schema; nothing was written."""


def read_layer(spark: SparkSession, path: str, fmt: str = "parquet", schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def overwrite_layer(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> None:
    """Replace the layer at ``path`` with ``df``; readers then see only this batch."""
    writer = df.write.format(fmt).mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


# Widening casts that keep every value: (from, to) by simple type name.
_LOSSLESS = {
    ("byte", "short"), ("byte", "int"), ("byte", "bigint"), ("short", "int"), ("short", "bigint"),
    ("int", "bigint"), ("float", "double"), ("byte", "double"), ("short", "double"), ("int", "double"),
    ("date", "timestamp"),
}


def lossless(src: T.DataType, dst: T.DataType) -> bool:
    """True when every value of type ``src`` can be stored as ``dst`` unchanged."""
    return src == dst or (src.simpleString(), dst.simpleString()) in _LOSSLESS or isinstance(src, T.NullType)


def fit_to_table(batch: DataFrame, table_schema: T.StructType) -> DataFrame:
    """Project ``batch`` onto ``table_schema`` by column name, or raise.

    Reordered columns are accepted; a table column absent from the batch is
    filled with null; an extra column or a type that cannot be stored without
    loss refuses the whole batch.
    """
    batch_types = {f.name: f.dataType for f in batch.schema.fields}
    table_names = {f.name for f in table_schema.fields}
    extra = [c for c in batch.columns if c not in table_names]
    if extra:
        raise SchemaMismatchError(f"batch has columns the table lacks: {', '.join(extra)}")
    lossy = [
        f"{f.name} ({batch_types[f.name].simpleString()} -> {f.dataType.simpleString()})"
        for f in table_schema.fields
        if f.name in batch_types and not lossless(batch_types[f.name], f.dataType)
    ]
    if lossy:
        raise SchemaMismatchError(f"batch types cannot be stored without loss: {', '.join(lossy)}")
    return batch.select([
        (F.col(f.name).cast(f.dataType) if f.name in batch_types else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in table_schema.fields
    ])


def append_checked(spark: SparkSession, batch: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Append ``batch`` to the layer at ``path`` after checking it fits the stored schema."""
    table_schema = read_layer(spark, path, fmt).schema
    fitted = fit_to_table(batch, table_schema)
    fitted.write.format(fmt).mode("append").save(path)
