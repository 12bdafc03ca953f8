"""Decoding JSON message payloads into typed contract fields (JVM-side, no Python).

A payload decodes when it is valid UTF-8 holding a JSON object.  Each field
is then looked up in the parsed VARIANT and its JSON type checked:

* integer fields take a JSON integer, a JSON number with an integral value
  (46.0 gives 46), or a JSON string of an optional minus sign and digits;
  anything else, or a value out of range, is a type error;
* text fields take JSON strings only, unescaped.

A missing field, a JSON null and a wrong type all yield null and are listed
in ``type_errors`` in field order.  Unknown fields are ignored.  An object that
repeats a key is ambiguous and doesn't decode.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")


@dataclass(frozen=True)
class FieldType:
    name: str
    kind: str  # "bigint", "int" or "string"


def _empty() -> Column:
    return F.array().cast("array<string>")


def _integral(value: Column, text: Column, t: Column, kind: str) -> Column:
    """The integer that the VARIANT ``value`` stands for, given its ``text`` and the name ``t`` of its type."""
    # Plain numbers are judged on their exact digits; only those with an exponent are doubles.
    exact = t.isin(*_INTEGER_KINDS) | t.startswith("DECIMAL")
    digits = F.when((exact & text.rlike(r"^-?[0-9]+(\.0*)?\z")) | ((t == "STRING") & text.rlike(r"^-?[0-9]+\z")),
                    F.substring_index(text, ".", 1).try_cast("bigint"))
    d = F.when(t.isin("DOUBLE", "FLOAT"), F.try_variant_get(value, "$", "double"))
    as_long = F.coalesce(digits, F.transform(F.array(d), lambda x: F.when((x == F.floor(x)) & (F.abs(x) < F.lit(9.2e18)), x.cast("bigint")))[0])
    return as_long.try_cast("int") if kind == "int" else as_long


def parse(payload: Column) -> Column:
    """The JSON value of a payload as a VARIANT; null unless the payload is valid UTF-8 with one JSON value."""
    text = payload.cast("string")
    # The parser ignores what follows a complete value; inside an array and inside an object such text is an error.
    inside = [F.try_parse_json(F.concat(F.lit(a), text, F.lit(b))) for a, b in (('{"v":', "}"), ("[", "]"))]
    return F.when(F.is_valid_utf8(text) & inside[1].isNotNull(), F.try_variant_get(inside[0], "$.v", "variant"))


def kind_of(value: Column) -> Column:
    """The JSON kind of a VARIANT: string, number, boolean, null, array or object."""
    t = F.schema_of_variant(value)
    return (F.when(t.startswith("OBJECT"), "object").when(t.startswith("ARRAY"), "array").when(t == "STRING", "string")
            .when(t == "BOOLEAN", "boolean").when(t.isNull() | (t == "VOID"), "null").otherwise("number"))


def decode(df: DataFrame, payload_col: str, fields: Sequence[FieldType], keep: Sequence[str]) -> DataFrame:
    """Add ``decodable``, one typed column per field, and ``type_errors``.

    An object is taken apart once; each value's type and text are columns of their own, as an expression used in several
    places would be evaluated in each.
    """
    layout = "struct<" + ", ".join(f"`{f.name}`: variant" for f in fields) + ">"
    opened = (df.select(*keep, parse(F.col(payload_col)).alias("_v"))
              .select(*keep, F.try_variant_get("_v", "$", layout).alias("_o")))
    value = {f.name: F.col("_o").getField(f.name) for f in fields}
    typed = opened.select(*keep, "_o", *[F.schema_of_variant(v).alias(f"_type_{name}") for name, v in value.items()],
                          *[F.try_variant_get(v, "$", "string").alias(f"_text_{name}") for name, v in value.items()])
    values = {}
    for f in fields:
        t, text = F.col(f"_type_{f.name}"), F.col(f"_text_{f.name}")
        values[f.name] = F.when(t == "STRING", text) if f.kind == "string" else _integral(value[f.name], text, t, f.kind)
    staged = typed.select(*keep, F.col("_o").isNotNull().alias("decodable"), *[v.alias(name) for name, v in values.items()])
    errors = F.array_compact(F.array(*[F.when(F.col(f.name).isNull(), F.lit(f.name)) for f in fields]))
    return staged.select(*keep, "decodable", *values, F.when(F.col("decodable"), errors).alias("type_errors"))


def first_deliveries(messages: DataFrame, key_col: str, payload_col: str, keep: Sequence[str],
                     time_col: str, id_col: str) -> DataFrame:
    """One row per distinct (key, payload bytes): the earliest delivery (ties to the lowest id) and the count.

    A hash aggregate with map-side partial aggregation, so a message
    redelivered very often is pre-combined in each task.
    """
    first = F.min_by(F.struct(*[F.col(c) for c in keep]), F.struct(time_col, id_col))
    return (messages.groupBy(key_col, payload_col)
            .agg(first.alias("_f"), F.count(F.lit(1)).alias("deliveries"))
            .select(*[F.col(f"_f.{c}").alias(c) for c in keep], "deliveries"))


def delivery_key(key_col: str, payload_col: str) -> Column:
    """A fixed-size identity of a delivery (key, payload): SHA-256 over a length-prefixed key and the bytes."""
    key = F.coalesce(F.concat(F.lit("k"), F.col(key_col)), F.lit("n"))
    return F.sha2(F.concat(F.encode(F.concat(F.octet_length(key).cast("string"), F.lit(":"), key), "UTF-8"),
                           F.col(payload_col).cast(T.BinaryType())), 256)
