"""Stored tables that later loads change: merged facts and versioned dimensions.

Each load reads the stored table and the new rows, and returns the whole table to
be written as its next version, so a load that is lost leaves the table as it was.
Keys count from 1 without gaps and never change: new rows are numbered in the
order of their ids and go on from the greatest stored key.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.keys import Numbered, dense_keys


def _differs(a: str, b: str, columns: list[str]) -> Column:
    """Whether any of the columns differs between two aliases; null equals null."""
    same = F.lit(True)
    for c in columns:
        same = same & F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}"))
    return ~same


def _numbered_after(stored: DataFrame | None, new: DataFrame, key: str, order: str) -> DataFrame:
    """``new`` with the keys that follow those of ``stored``."""
    last = (stored.agg(F.max(key)).first()[0] if stored is not None else None) or 0
    return dense_keys(Numbered(new, key, [order])).withColumn(key, F.col(key) + F.lit(last))


def merge_load(stored: DataFrame | None, load: DataFrame, key: str, id_col: str, day: _dt.date) -> DataFrame:
    """Insert the rows of ``load`` that are new and update those that changed.

    ``inserted_on`` and ``updated_on`` hold the day of the load that brought or last
    changed a row. Rows that the load leaves out stay, and merging it again changes
    nothing. ``load`` holds each id once.
    """
    values = [c for c in load.columns if c != id_col]
    dates = [F.lit(day).alias("inserted_on"), F.lit(day).alias("updated_on")]
    if stored is None:
        return _numbered_after(None, load, key, id_col).select(key, id_col, *values, *dates)
    s, n = stored.alias("s"), load.withColumn("_brought", F.lit(True)).alias("n")
    changed = F.col("n._brought").isNotNull() & _differs("s", "n", values)
    kept = s.join(n, id_col, "left").select(
        F.col(f"s.{key}"), F.col(id_col),
        *[F.when(changed, F.col(f"n.{c}")).otherwise(F.col(f"s.{c}")).alias(c) for c in values],
        "s.inserted_on", F.when(changed, F.lit(day)).otherwise(F.col("s.updated_on")).alias("updated_on"))
    new = load.join(stored.select(id_col), id_col, "left_anti")
    return kept.unionByName(_numbered_after(stored, new, key, id_col).select(key, id_col, *values, *dates))


def add_versions(stored: DataFrame | None, rows: DataFrame, key: str, id_col: str, day: _dt.date) -> DataFrame:
    """Begin a new version of each id in ``rows`` that is new or differs from its latest version.

    A version is valid from the day of the load that began it to that of the next
    one. Ids that are not in ``rows`` keep their latest version. ``rows`` holds each id once.
    """
    values = [c for c in rows.columns if c != id_col]
    period = [F.lit(day).alias("valid_from"), F.lit(None).cast("date").alias("valid_to"), F.lit(True).alias("is_current")]
    if stored is None:
        return _numbered_after(None, rows, key, id_col).select(key, id_col, *values, *period)
    current = stored.where("is_current")
    r, c = rows.alias("r"), current.withColumn("_known", F.lit(True)).alias("c")
    begun = (r.join(c, id_col, "left").where(F.col("c._known").isNull() | _differs("r", "c", values))
             .select(id_col, *[f"r.{v}" for v in values]))
    new = _numbered_after(stored, begun, key, id_col).select(key, id_col, *values, *period)
    followed = new.select(id_col, F.lit(True).alias("_followed"))
    closes = F.col("is_current") & F.col("_followed").isNotNull()
    closed = (stored.join(followed, id_col, "left")
              .withColumn("valid_to", F.when(closes, F.lit(day)).otherwise(F.col("valid_to")))
              .withColumn("is_current", F.col("is_current") & ~closes))
    return closed.select(*new.columns).unionByName(new)
