"""Row-level quality rules counted in one pass per table, and a gate over them.

A rule is a name plus a Column that is true on an offending row. All rules
of one table are counted in a single aggregate (``count_if`` per rule), so a
table is scanned once however many rules it has, and the result is one
small row per rule.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    name: str
    offending: Column | None  # None: the table-level "has rows" rule


def not_empty() -> Rule:
    return Rule("not_empty", None)


def not_null(column: str, name: str | None = None) -> Rule:
    return Rule(name or f"{column}_not_null", F.col(column).isNull())


def non_negative(column: str, name: str | None = None) -> Rule:
    """Offending when the value is below 0; NULL passes."""
    return Rule(name or f"{column}_non_negative", F.col(column) < F.lit(0))


def evaluate(df: DataFrame, rules: list[Rule], labels: dict[str, str]) -> DataFrame:
    """One row per rule: the ``labels`` columns, ``rule``, ``violations``, ``passed``."""
    aggs = []
    for i, rule in enumerate(rules):
        if rule.offending is None:
            aggs.append(F.count(F.lit(1)).alias(f"_r{i}"))
        else:
            aggs.append(F.count_if(F.coalesce(rule.offending, F.lit(False))).alias(f"_r{i}"))
    counts = df.agg(*aggs)
    rows = []
    for i, rule in enumerate(rules):
        if rule.offending is None:
            violations = F.when(F.col(f"_r{i}") == 0, F.lit(1)).otherwise(F.lit(0))
        else:
            violations = F.col(f"_r{i}")
        rows.append(F.struct(F.lit(rule.name).alias("rule"),
                             violations.cast("bigint").alias("violations")))
    exploded = counts.select(F.explode(F.array(*rows)).alias("r"))
    return exploded.select(*[F.lit(v).alias(k) for k, v in labels.items()],
                           "r.rule", "r.violations",
                           (F.col("r.violations") == 0).alias("passed"))


class QualityGateError(RuntimeError):
    """Raised when a quality rule fails; nothing downstream may be written."""


def enforce(results: DataFrame, describe_cols: list[str]) -> None:
    """Raise :class:`QualityGateError` naming every failing rule.

    ``results`` is tiny (one row per rule), so collecting the failures is
    bounded by the number of rules.
    """
    failed = results.where(~F.col("passed")).select(*describe_cols, "violations").collect()
    if failed:
        names = ", ".join("/".join(str(r[c]) for c in describe_cols) + f" ({r['violations']})"
                          for r in failed)
        raise QualityGateError(f"quality gate failed: {names}")
