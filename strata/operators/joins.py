"""Join building blocks: key lookups and reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup(fact: DataFrame, fact_key: str, dim: DataFrame, dim_key: str) -> DataFrame:
    """Left-join surrogate keys of ``dim`` onto ``fact`` by natural key.

    ``dim`` holds the natural key column ``dim_key`` and one or more
    surrogate key columns. A natural key listed twice keeps its highest
    surrogate key, so the lookup never multiplies fact rows; a missing or
    NULL natural key gives NULL keys. ``dim_key`` is dropped from the result.

    The de-duplicated side is a shuffle output, so adaptive execution sees
    its real size before the join runs and broadcasts it only when it is
    under the broadcast threshold; otherwise the join stays sort-merge.
    """
    values = [c for c in dim.columns if c != dim_key]
    one_per_key = (dim.where(F.col(dim_key).isNotNull())
                   .groupBy(dim_key).agg(*[F.max(c).alias(c) for c in values]))
    joined = fact.join(one_per_key, fact[fact_key] == one_per_key[dim_key], "left")
    return joined.drop(one_per_key[dim_key])


def reconcile(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
              inner_cols: list, left_cols: list, right_cols: list,
              tag: str = "join_type") -> DataFrame:
    """Matched pairs, left-only and right-only rows in one result, tagged.

    Written as three joins instead of one full outer join:

    * ``inner``: an inner join (a hot key on either side can be split by
      adaptive skew handling, which full outer joins do not support);
    * ``left_only``: left rows anti-joined with the *distinct* right keys,
      so a hot right key shrinks to one row before the shuffle;
    * ``right_only``: right rows anti-joined with the distinct left keys.

    ``inner_cols`` are expressions over the aliases ``l`` and ``r``;
    ``left_cols`` / ``right_cols`` over ``l`` / ``r`` alone, with NULLs
    already placed for the missing side's columns. The three parts are
    disjoint and cover both inputs (rows with a NULL key fall into their
    side's "only" part).
    """
    l, r = left.alias("l"), right.alias("r")
    inner = l.join(r, F.col(f"l.{left_key}") == F.col(f"r.{right_key}"), "inner") \
        .select(*inner_cols, F.lit("inner").alias(tag))
    r_keys = right.select(F.col(right_key).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    l_keys = left.select(F.col(left_key).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    left_only = l.join(r_keys, F.col(f"l.{left_key}") == F.col("_k"), "left_anti") \
        .select(*left_cols, F.lit("left_only").alias(tag))
    right_only = r.join(l_keys, F.col(f"r.{right_key}") == F.col("_k"), "left_anti") \
        .select(*right_cols, F.lit("right_only").alias(tag))
    return inner.unionByName(left_only).unionByName(right_only)
