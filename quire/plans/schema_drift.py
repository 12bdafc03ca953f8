"""Which fields and kinds of values the topic's payloads carry, and since when."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators import payloads
from quire.plans.messages import FIELD_TYPES, read_messages

EXPECTED_KINDS = {f.name: "string" if f.kind == "string" else "number" for f in FIELD_TYPES}


def field_kinds(records: DataFrame, payload_col: str, time_col: str, expected: dict[str, str]) -> DataFrame:
    """One row for each top-level field and kind of value in the payloads that hold a JSON object.

    An ``expected`` field that a payload lacks counts as kind ``missing``.  A field of its expected kind has the status
    ``expected``, an expected field of another kind ``deviating``, and any other field ``undeclared``.
    """
    fields = F.try_variant_get(payloads.parse(F.col(payload_col)), "$", "map<string,variant>")
    objects = records.select(time_col, fields.alias("fields")).where("fields IS NOT NULL")

    def entry(name, kind):
        return F.struct(name.alias("field_name"), kind.alias("kind"))

    present = F.transform(F.map_entries("fields"), lambda e: entry(e["key"], payloads.kind_of(e["value"])))
    absent = F.transform(F.array_except(F.array(*map(F.lit, expected)), F.map_keys("fields")), lambda name: entry(name, F.lit("missing")))
    own_kind = F.create_map(*[F.lit(x) for pair in expected.items() for x in pair])[F.col("field_name")]
    return (objects.select(time_col, F.inline(F.concat(present, absent))).groupBy("field_name", "kind")
            .agg(F.count(F.lit(1)).alias("records"), F.min(time_col).alias("first"), F.max(time_col).alias("last"))
            .select("field_name", "kind", F.when(own_kind.isNull(), "undeclared").when(own_kind == F.col("kind"), "expected").otherwise("deviating").alias("status"),
                    "records", F.col("first").alias(f"first_{time_col}"), F.col("last").alias(f"last_{time_col}")))


def detect_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New, missing and retyped fields on the submission topic, with the times they were first and last published."""
    return field_kinds(read_messages(spark, tables_dir), "payload", "published_at", EXPECTED_KINDS)


# Expected-result SQL (DuckDB): fields and kinds of all payloads that are JSON objects.
_OWN_KIND_SQL = " ".join(f"WHEN '{name}' THEN '{kind}'" for name, kind in EXPECTED_KINDS.items())
FIELD_KINDS_SQL = f"""
WITH m AS (SELECT published_at, try(decode(payload)) AS s FROM submission_messages),
v AS (SELECT published_at, CASE WHEN coalesce(json_valid(s), false) THEN s END AS s FROM m),
o AS (SELECT published_at, CAST(CAST(s AS JSON) AS MAP(VARCHAR, JSON)) AS fields FROM v WHERE json_type(s) = 'OBJECT'),
f AS (
  SELECT published_at, unnest(map_keys(fields)) AS field_name, coalesce(json_type(unnest(map_values(fields))), 'NULL') AS type FROM o
  UNION ALL
  SELECT published_at, name, 'MISSING' FROM o, (SELECT unnest({list(EXPECTED_KINDS)}) AS name) WHERE NOT list_contains(map_keys(fields), name)),
k AS (SELECT published_at, field_name, CASE type WHEN 'VARCHAR' THEN 'string' WHEN 'UBIGINT' THEN 'number' WHEN 'BIGINT' THEN 'number'
                                                 WHEN 'DOUBLE' THEN 'number' ELSE lower(type) END AS kind,
             CASE field_name {_OWN_KIND_SQL} END AS own_kind FROM f)
SELECT field_name, kind, CASE WHEN own_kind IS NULL THEN 'undeclared' WHEN own_kind = kind THEN 'expected' ELSE 'deviating' END AS status,
       count(*) AS records, min(published_at) AS first_published_at, max(published_at) AS last_published_at
FROM k GROUP BY ALL
"""
