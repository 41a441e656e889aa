"""Declared table constraints checked as Spark jobs.

Parquet tables do not enforce keys, NOT NULL, lengths, uniqueness, foreign
keys or CHECK lists, so a loader checks them itself. A :class:`TableSpec`
declares a table's rules; the functions below return one row per offending
row and rule (``table_name, column_name, rule, row_id, value``), from which
a per-rule summary and a quarantine are derived.

Per table, all row-local rules (not_null, max_length, allowed_values) are
checked in one scan that emits an array of broken rules per row and explodes
it. Key rules need the whole table: repeated values are found with a
partially aggregated ``groupBy(key).count()`` (a hot key becomes one row per
task before the shuffle) and joined back; foreign keys are anti-joins
against the parent's distinct keys.

:func:`rule_counts` gives the number of violations per rule without listing them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VIOLATION_SCHEMA = "table_name string, column_name string, rule string, row_id bigint, value string"


@dataclass(frozen=True)
class TableSpec:
    name: str
    primary_key: str
    not_null: list[str] = field(default_factory=list)
    max_length: dict[str, int] = field(default_factory=dict)
    unique: list[str] = field(default_factory=list)
    allowed_values: dict[str, list[str]] = field(default_factory=dict)
    foreign_keys: dict[str, str] = field(default_factory=dict)  # column -> parent table

    def rules(self) -> list[tuple[str, str]]:
        """(column, rule) pairs in declaration order."""
        out = [(self.primary_key, "primary_key")]
        out += [(c, "not_null") for c in self.not_null]
        out += [(c, "max_length") for c in self.max_length]
        out += [(c, "unique") for c in self.unique]
        out += [(c, "foreign_key") for c in self.foreign_keys]
        out += [(c, "allowed_values") for c in self.allowed_values]
        return out


def _text(c: Column) -> Column:
    return c.cast("string")


def _violation(spec: TableSpec, column: str, rule: str, value: Column) -> Column:
    return F.struct(F.lit(spec.name).alias("table_name"),
                    F.lit(column).alias("column_name"), F.lit(rule).alias("rule"),
                    _text(value).alias("value"))


def _local_rules(spec: TableSpec) -> list[tuple[str, str, Column]]:
    """(column, rule, condition under which a row breaks it) of the rules that need no other row."""
    return ([(c, "not_null", F.col(c).isNull()) for c in spec.not_null]
            + [(c, "max_length", F.length(F.col(c)) > n) for c, n in spec.max_length.items()]
            + [(c, "allowed_values", F.col(c).isNotNull() & ~F.col(c).isin(*values))
               for c, values in spec.allowed_values.items()])


def row_local_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """not_null, max_length and allowed_values violations in one scan."""
    checks = [F.when(broken, _violation(spec, c, rule, F.col(c))) for c, rule, broken in _local_rules(spec)]
    if not checks:
        return df.sparkSession.createDataFrame([], VIOLATION_SCHEMA)
    broken = F.filter(F.array(*checks), lambda x: x.isNotNull())
    return (df.select(F.col(spec.primary_key).cast("bigint").alias("row_id"),
                      F.explode(broken).alias("v"))
            .select("v.table_name", "v.column_name", "v.rule", "row_id", "v.value"))


def repeated_value_violations(df: DataFrame, spec: TableSpec, column: str, rule: str,
                              null_offends: bool) -> DataFrame:
    """Rows whose ``column`` value appears on two or more rows (and NULLs when
    ``null_offends``, as for a primary key)."""
    repeated = (df.where(F.col(column).isNotNull()).groupBy(column).count()
                .where(F.col("count") > 1).select(F.col(column).alias("_rep")))
    rows = df.select(F.col(spec.primary_key).cast("bigint").alias("row_id"),
                     F.col(column).alias("_v"))
    dup = rows.join(repeated, rows["_v"] == repeated["_rep"], "left_semi")
    parts = dup.select("row_id", _text(F.col("_v")).alias("value"))
    if null_offends:
        parts = parts.unionByName(rows.where(F.col("_v").isNull())
                                  .select("row_id", F.lit(None).cast("string").alias("value")))
    return parts.select(F.lit(spec.name).alias("table_name"), F.lit(column).alias("column_name"),
                        F.lit(rule).alias("rule"), "row_id", "value")


def foreign_key_violations(df: DataFrame, spec: TableSpec, column: str,
                           parent_keys: DataFrame) -> DataFrame:
    """Rows whose non-null ``column`` names no key in ``parent_keys`` (one column ``key``)."""
    keys = parent_keys.select(F.col("key").alias("_pk")).where(F.col("_pk").isNotNull()).distinct()
    rows = df.select(F.col(spec.primary_key).cast("bigint").alias("row_id"),
                     F.col(column).alias("_v")).where(F.col("_v").isNotNull())
    orphans = rows.join(keys, rows["_v"] == keys["_pk"], "left_anti")
    return orphans.select(F.lit(spec.name).alias("table_name"), F.lit(column).alias("column_name"),
                          F.lit("foreign_key").alias("rule"), "row_id",
                          _text(F.col("_v")).alias("value"))


def table_violations(df: DataFrame, spec: TableSpec,
                     parents: dict[str, DataFrame] | None = None,
                     include_foreign_keys: bool = True) -> DataFrame:
    """Every violation of ``spec`` in ``df``. ``parents`` maps a parent table
    name to its key values (column ``key``)."""
    out = row_local_violations(df, spec)
    out = out.unionByName(repeated_value_violations(df, spec, spec.primary_key,
                                                    "primary_key", True))
    for c in spec.unique:
        out = out.unionByName(repeated_value_violations(df, spec, c, "unique", False))
    if include_foreign_keys:
        for c, parent in spec.foreign_keys.items():
            out = out.unionByName(foreign_key_violations(df, spec, c, parents[parent]))
    return out


def _rule_slots(specs: list[TableSpec]) -> dict[tuple[str, str, str], tuple[int, int]]:
    """Where each rule (table, column, rule) counts its values: a key space and a slot in it.

    A key's own rule has slot 0 of its space; the foreign keys that point to it
    have the next ones. Every other rule has a space of its own.
    """
    keys = [(s.name, s.primary_key, "primary_key") for s in specs]
    slots = {key: (space, 0) for space, key in enumerate(keys)}
    taken = dict.fromkeys(range(len(keys)), 1)
    for s in specs:
        for c, rule in s.rules():
            if rule == "foreign_key":
                space = next(i for i, key in enumerate(keys) if key[0] == s.foreign_keys[c])
                slots[s.name, c, rule] = (space, taken[space])
                taken[space] += 1
            elif rule != "primary_key":
                slots[s.name, c, rule] = (len(taken), 0)
                taken[len(taken)] = 1
    return slots


def rule_counts(tables: dict[str, DataFrame], specs: list[TableSpec]) -> DataFrame:
    """One row per declared rule with the number of rows that break it, zeros included.

    Each table is scanned once and turns its rows into (key space, slot, value)
    entries: its key, its unique values, its references, and a null value for
    each broken row-local rule. One partially aggregated count of all entries by
    space and value then shows repeated values, null keys, and references to
    values that the parent doesn't have; no offending row is listed or joined.
    """
    slots = _rule_slots(specs)
    entries = None
    for spec in specs:
        broken = {(c, rule): condition for c, rule, condition in _local_rules(spec)}
        found = []
        for c, rule in spec.rules():
            space, slot = slots[spec.name, c, rule]
            value = F.lit(None).cast("string") if (c, rule) in broken else F.col(c).cast("string")
            entry = F.struct(F.lit(space).alias("space"), F.lit(slot).alias("slot"), value.alias("value"))
            counts = broken.get((c, rule), F.lit(True) if rule == "primary_key" else F.col(c).isNotNull())
            found.append(F.when(counts, entry))
        rows = tables[spec.name].select(F.explode(F.filter(F.array(*found), lambda e: e.isNotNull())).alias("e"))
        entries = rows if entries is None else entries.unionAll(rows)
    width = max(slot for _, slot in slots.values()) + 1
    counted = entries.groupBy("e.space", "e.value").agg(
        *[F.count_if(F.col("e.slot") == i).alias(f"n{i}") for i in range(width)])
    own = F.when((F.col("n0") > 1) | F.col("value").isNull(), F.col("n0"))
    missing = [F.when(F.col("n0") == 0, F.col(f"n{i}")) for i in range(1, width)]
    sums = counted.groupBy("space").agg(F.array(*[F.sum(n) for n in [own, *missing]]).alias("sums"))
    catalog = entries.sparkSession.createDataFrame(
        [(*rule, *slots[rule]) for s in specs for rule in ((s.name, c, r) for c, r in s.rules())],
        "table_name string, column_name string, rule string, space int, slot int")
    # One row per key space.
    return catalog.join(F.broadcast(sums), "space", "left").select(
        "table_name", "column_name", "rule", F.coalesce(F.expr("sums[slot]"), F.lit(0)).cast("bigint").alias("violations"))
