"""Shards of bounded size by extendible hashing.

Documents start in one bucket. A bucket that holds more bytes than allowed is
split on the next bit of the documents' hash, and only such buckets are, until
every bucket fits. The directory maps hash prefixes to buckets; it is worked
out sixteen bits at a time from the bytes under each prefix, so texts are not
moved to plan the shards. The first directory has at most 65,536 rows and is
broadcast to the documents, which then move once, to the files of their shard.

The leading bits of the hash come from the id and the last ones from the row,
so rows that share one id can still be spread over shards. Documents are read
once to plan and again to move them; their rows must come in the same order, as
those of stored tables do.

Defined cases: a null text has no bytes; null ids hash like any other value; a
single document above the limit gets a shard of its own; an empty table has no
shards; further columns pass through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.tables import stored, text_of

SHARD_BYTES = 64 * 2**20
STEP_BITS = 16
ROW_BITS = 24


def _directory(rows: DataFrame, done: int, max_bytes: int) -> DataFrame:
    """Per hash prefix of ``done + STEP_BITS`` bits (``slot``): its bucket, or null if still too large.

    A slot's bucket is its shortest prefix whose documents fit together.
    """
    slots = rows.groupBy("slot").agg(F.sum("bytes").alias("bytes"), F.count("*").alias("docs"))
    depths = F.explode(F.sequence(F.lit(done), F.lit(done + STEP_BITS))).alias("depth")
    paths = slots.select("*", depths).withColumn("prefix", F.call_function(
        "shiftrightunsigned", "slot", F.lit(done + STEP_BITS) - F.col("depth")))
    fitting = (paths.groupBy("depth", "prefix")
               .agg(F.sum("bytes").alias("shard_bytes"), F.sum("docs").alias("shard_docs"))
               .where((F.col("shard_bytes") <= max_bytes) | (F.col("shard_docs") == 1)
                      | (F.col("depth") == 64)))
    return (paths.select("slot", "depth", "prefix").join(fitting, ["depth", "prefix"], "left")
            .groupBy("slot")
            .agg(F.min(F.when(F.col("shard_docs").isNotNull(), F.struct(
                "depth", "prefix", "shard_bytes", "shard_docs"))).alias("bucket")))


def assign_shards(docs: DataFrame, max_bytes: int = SHARD_BYTES, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_bytes``, ``shard`` (its hash prefix in bits), and the shard's ``shard_bytes`` and ``shard_docs``."""
    row_mask = (1 << ROW_BITS) - 1
    hashed = F.xxhash64("id").bitwiseAND(F.lit(~row_mask)).bitwiseOR(
        F.xxhash64("row_no").bitwiseAND(F.lit(row_mask)))
    whole = (docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"),
                         F.octet_length(text_of(text_col)).cast("long").alias("bytes"),
                         F.monotonically_increasing_id().alias("row_no"))
             .select("row", "bytes", hashed.alias("hash")))
    rows = stored(whole.select("bytes", "hash"), "shard-rows")
    placed = []
    for done in range(0, 64, STEP_BITS):
        slot = F.call_function("shiftrightunsigned", "hash", F.lit(64 - done - STEP_BITS))
        rows, whole = rows.withColumn("slot", slot), whole.withColumn("slot", slot)
        directory = stored(_directory(rows, done, max_bytes), "shard-directory")
        whole = whole.join(directory if done else F.broadcast(directory), "slot")
        placed.append(whole.where("bucket is not null"))
        too_large = directory.where("bucket is null")
        if too_large.isEmpty():
            break
        rows = rows.join(too_large, "slot", "left_semi")
        whole = whole.where("bucket is null").drop("bucket")
    found = placed[0]
    for more in placed[1:]:
        found = found.unionByName(more)
    bits = F.lpad(F.bin("bucket.prefix"), F.col("bucket.depth"), F.lit("0"))
    return found.select("row.*", F.col("bytes").alias("n_bytes"), bits.alias("shard"),
                        F.col("bucket.shard_bytes").alias("shard_bytes"),
                        F.col("bucket.shard_docs").alias("shard_docs"))


def write_shards(docs: DataFrame, max_bytes: int = SHARD_BYTES, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``docs`` with ``shard``, read from the files that each shard's documents were written to."""
    placed = assign_shards(docs, max_bytes, id_col, text_col).drop("n_bytes", "shard_bytes", "shard_docs")
    return stored(placed, "shards", by="shard").withColumn("shard", F.coalesce("shard", F.lit("")))
