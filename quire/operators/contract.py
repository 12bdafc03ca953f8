"""Record contracts compiled to one projection.

A contract is an ordered list of fields, each with value rules.  A null field
breaks the rule ``null`` and is checked no further; otherwise its first
broken rule is reported.  Evaluation is a single narrow projection with no
shuffle: every row gets ``failed_fields``, ``rules`` and an ``error`` text,
aligned and in field order, and the valid and rejected routes are the two
sides of one predicate that is never null, so every row lands in exactly one.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NULL_RULE = "null"
NULL_MESSAGE = "is required"


@dataclass(frozen=True)
class Rule:
    """A value rule: ``breaks(col)`` is true for a non-null value that breaks it."""

    name: str
    message: str
    breaks: Callable[[Column], Column]


@dataclass(frozen=True)
class FieldSpec:
    name: str
    rules: tuple[Rule, ...] = field(default_factory=tuple)


@dataclass(frozen=True)
class RecordContract:
    fields: tuple[FieldSpec, ...]

    @property
    def field_names(self) -> list[str]:
        return [f.name for f in self.fields]

    def rule_codes(self) -> dict[str, Column]:
        """Per field, the name of its broken rule (``null`` first), else null."""
        codes = {}
        for spec in self.fields:
            c = F.col(spec.name)
            expr = F.when(c.isNull(), F.lit(NULL_RULE))
            for rule in spec.rules:
                expr = expr.when(rule.breaks(c), F.lit(rule.name))
            codes[code_column(spec.name)] = expr
        return codes

    def all_pass(self) -> Column:
        """True when no field broke a rule; reads the code columns of ``with_codes``."""
        return F.coalesce(*[F.col(code_column(s.name)) for s in self.fields]).isNull()

    def failed_fields(self) -> Column:
        return F.concat(*[
            F.when(F.col(code_column(s.name)).isNotNull(), F.array(F.lit(s.name))).otherwise(_empty())
            for s in self.fields])

    def broken_rules(self) -> Column:
        return F.concat(*[
            F.when(F.col(code_column(s.name)).isNotNull(), F.array(F.col(code_column(s.name)))).otherwise(_empty())
            for s in self.fields])

    def error_text(self) -> Column:
        parts = []
        for s in self.fields:
            code = F.col(code_column(s.name))
            msg = F.when(code == F.lit(NULL_RULE), F.lit(f"{s.name}: {NULL_MESSAGE}"))
            for rule in s.rules:
                msg = msg.when(code == F.lit(rule.name), F.lit(f"{s.name}: {rule.message}"))
            parts.append(msg)
        return F.concat_ws("; ", *parts)


def _empty() -> Column:
    return F.array().cast("array<string>")


def code_column(field_name: str) -> str:
    return f"_rule_{field_name}"


def with_codes(df: DataFrame, contract: RecordContract) -> DataFrame:
    """Add one broken-rule code column per field (evaluated once per row, in generated code)."""
    return df.withColumns(contract.rule_codes())


def annotate(df: DataFrame, contract: RecordContract) -> DataFrame:
    """Add ``failed_fields``, ``rules`` and ``error`` (empty when the row is valid)."""
    coded = with_codes(df, contract)
    return coded.withColumns({
        "failed_fields": contract.failed_fields(),
        "rules": contract.broken_rules(),
        "error": contract.error_text(),
    }).drop(*contract.rule_codes().keys())


def valid_rows(df: DataFrame, contract: RecordContract) -> DataFrame:
    """Rows breaking no rule, with their source columns unchanged."""
    return with_codes(df, contract).where(contract.all_pass()).select(*df.columns)


def rejected_rows(df: DataFrame, contract: RecordContract) -> DataFrame:
    """Rows breaking a rule, unchanged, plus ``failed_fields`` and ``error``."""
    return (annotate(with_codes(df, contract).where(~contract.all_pass()).select(*df.columns), contract)
            .select(*df.columns, "failed_fields", "error"))


def violations(df: DataFrame, contract: RecordContract, id_cols: Sequence[str]) -> DataFrame:
    """One row per rejected input row: ids, failed fields and the aligned rules."""
    return (annotate(with_codes(df, contract).where(~contract.all_pass()).select(*df.columns), contract)
            .select(*id_cols, "failed_fields", "rules"))


def outcome_counts(df: DataFrame, contract: RecordContract) -> DataFrame:
    """One row: total_rows, valid_rows, rejected_rows (one pass, partial aggregation)."""
    df = with_codes(df, contract)
    ok = contract.all_pass()
    return df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(ok).alias("valid_rows"),
        F.count_if(~ok).alias("rejected_rows"),
    )


def rule_breakdown(df: DataFrame, contract: RecordContract) -> DataFrame:
    """Rejected rows per (field_name, rule); a row counts once under each failing field."""
    coded = with_codes(df, contract).where(~contract.all_pass())
    pairs = F.arrays_zip(contract.failed_fields().alias("field_name"), contract.broken_rules().alias("rule"))
    return (coded.select(F.explode(pairs).alias("p"))
            .groupBy(F.col("p.field_name").alias("field_name"), F.col("p.rule").alias("rule"))
            .agg(F.count(F.lit(1)).alias("rejected_rows")))
