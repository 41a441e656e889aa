"""Exact deduplication by progressive refinement.

Documents are grouped by length, then by a hash of their first characters,
then by a hash of the whole text. Each step only looks at documents that share
their group with another one, so whole texts are hashed only where two
documents still agree. Groups found so far travel as bitmaps of fixed size
(``tables.mark_keys``); a false hit costs one needless hash and never changes a
result. Texts themselves are never shuffled to find the groups.

Defined cases: a null text counts as empty; equal texts are identical strings
(no normalisation); of equal texts the row with the largest id stays (null ids
are smallest); of rows that share that id, too, exactly one stays; an empty
table gives an empty result; further columns pass through whatever their names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.tables import flag_marked, shared_keys, stored, text_of

HEAD_CHARS = 64


def refine(rows: DataFrame) -> DataFrame:
    """Add ``full_hash`` to ``rows`` (which has a non-null column ``text``).

    It is null for texts that cannot have an equal: those alone in their
    length or in their length and first characters.
    """
    sized = rows.withColumn("text_bytes", F.octet_length("text"))
    sized = flag_marked(sized, shared_keys(sized, "text_bytes", "same_length"), "text_bytes")
    headed = sized.withColumn("head_hash", F.when(
        F.col("same_length"), F.xxhash64("text_bytes", F.substring("text", 1, HEAD_CHARS))))
    headed = flag_marked(headed, shared_keys(headed, "head_hash", "same_head"), "head_hash")
    return (headed
            .withColumn("full_hash", F.when(F.col("same_length") & F.col("same_head"), F.sha2("text", 256)))
            .drop("text_bytes", "same_length", "head_hash", "same_head"))


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     extra: dict[str, Column] | None = None) -> DataFrame:
    """One row per document: its id, ``keep_id``, ``group_size`` and ``kept``.

    ``extra`` names further columns to compute while the text is at hand. Only
    these narrow rows are shuffled.
    """
    extra = extra or {}
    rows = docs.select(F.col(id_col).alias("id"), text_of(text_col).alias("text"),
                       F.struct(F.lit(0), *(c.alias(n) for n, c in extra.items())).alias("extra"))
    rows = stored(refine(rows).drop("text").withColumn("row_no", F.monotonically_increasing_id()),
                  "exact-rows")
    groups = (rows.where("full_hash is not null").groupBy("full_hash")
              .agg(F.count("*").alias("n"), F.max(F.struct("id", "row_no")).alias("keep"))
              .where("n > 1").withColumnRenamed("full_hash", "key"))
    # Stored, so the join reads both sides through exchanges that adaptive
    # execution can split when one text makes up a large share of all rows.
    groups = stored(groups, "exact-groups")
    # Rows without a partner get a key of their own: nulls would meet in one task.
    key = F.coalesce("full_hash", F.col("row_no").cast("string"))
    return (rows.withColumn("key", key).join(groups, "key", "left")
            .select(F.col("id").alias(id_col),
                    F.when(F.col("n").isNull(), F.col("id")).otherwise(F.col("keep.id")).alias("keep_id"),
                    F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
                    F.coalesce(F.col("row_no") == F.col("keep.row_no"), F.lit(True)).alias("kept"),
                    *(F.col(f"extra.{n}").alias(n) for n in extra)))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns.

    Texts without a possible equal pass straight through. The others are
    reduced to one row per text within each task before the shuffle.
    """
    rows = refine(docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"),
                              text_of(text_col).alias("text"))).drop("text")
    alone = rows.where("full_hash is null").select("row.*")
    best = (rows.where("full_hash is not null").groupBy("full_hash")
            .agg(F.max_by("row", F.struct("id")).alias("row")))
    return alone.unionAll(best.select("row.*"))
