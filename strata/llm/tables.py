"""Shared helpers of the corpus operators: written intermediates and bounded key marks."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.session import shared_dir

# bitmap_construct_agg fills bitmaps of this many bits (4 KiB each).
BITMAP_BITS = 32768
# Marks hold at most MARK_BLOCKS bitmaps: 1 MiB, whatever the number of keys.
MARK_BLOCKS = 256


def stored(df: DataFrame, name: str, by: str | None = None) -> DataFrame:
    """Write ``df`` to a new folder of the shared directory and read it back.

    With ``by``, the rows of each value of that text column are moved together
    and get a folder of their own; an empty value reads as null.

    The written files cut the lineage, so a lost executor costs no earlier
    work, and each reader plans its own exchanges. Folders are never reused;
    old ones are left to the directory's retention policy.
    """
    path = f"{shared_dir(df.sparkSession)}/corpus/{name}-{uuid.uuid4().hex}"
    if by is None:
        df.write.parquet(path)
        return df.sparkSession.read.parquet(path)
    df.repartition(by).write.partitionBy(by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_of(name: str = "text") -> Column:
    """The text column with null read as the empty text."""
    return F.coalesce(F.col(name), F.lit(""))


def beside(docs: DataFrame, add: Callable[[DataFrame], DataFrame], keep: Callable[[DataFrame], Column]) -> DataFrame:
    """The rows of ``docs`` that ``keep`` accepts by the columns that ``add`` gives them, without these columns.

    ``add`` finds the whole row in the column ``row``, so columns of ``docs`` may have any names.
    """
    judged = add(docs.select(F.struct("*").alias("row")))
    return judged.where(keep(judged)).select("row.*")


def mark_keys(keys: DataFrame, key: str, **flags: Column) -> DataFrame:
    """Fixed-size sets of hashed keys: up to 256 rows with a 4 KiB bitmap per flag.

    Each flag's set holds the keys of the rows where its condition is true.
    Membership tests may say yes for an absent key (hash collision) but never
    no for a present one, so a caller uses marks to skip work, not to decide.
    """
    slot = F.pmod(F.xxhash64(key), F.lit(MARK_BLOCKS * BITMAP_BITS))
    at = F.pmod("slot", F.lit(BITMAP_BITS))
    return (keys.select(slot.alias("slot"), *(c.alias(n) for n, c in flags.items()))
            .groupBy(F.floor(F.col("slot") / BITMAP_BITS).cast("int").alias("mark_block"))
            .agg(*(F.bitmap_construct_agg(F.when(F.col(n), at)).alias(n) for n in flags)))


def flag_marked(df: DataFrame, marks: DataFrame, key: str) -> DataFrame:
    """Add one boolean column per flag of ``marks``: whether ``key`` may be in its set.

    ``marks`` is broadcast; ``mark_keys`` bounds it to 1 MiB per flag.
    """
    slot = F.pmod(F.xxhash64(key), F.lit(MARK_BLOCKS * BITMAP_BITS))
    at = F.pmod(slot, F.lit(BITMAP_BITS))

    def bit(bitmap: str) -> Column:
        byte = F.conv(F.hex(F.substring(bitmap, (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10)
        return F.coalesce(F.getbit(byte.cast("int"), F.pmod(at, F.lit(8)).cast("int")) == 1, F.lit(False))

    return (df.withColumn("mark_block", F.floor(slot / BITMAP_BITS).cast("int"))
            .join(F.broadcast(marks), "mark_block", "left")
            .withColumns({n: bit(n) for n in marks.columns if n != "mark_block"})
            .drop("mark_block"))


def shared_keys(df: DataFrame, key: str, flag: str) -> DataFrame:
    """Marks, under the name ``flag``, of the non-null values of ``key`` that several rows have."""
    repeated = df.where(F.col(key).isNotNull()).groupBy(key).count().where("count > 1")
    return mark_keys(repeated, key, **{flag: F.lit(True)})


def most_frequent(counts: DataFrame, limit: int) -> Column:
    """Condition for the rows whose count ``n`` reaches the lowest power of two that at most ``limit`` rows reach."""
    power = F.floor(F.log2("n")).cast("int")
    least = 63
    for row in counts.groupBy(power.alias("power")).count().orderBy(F.desc("power")).collect():
        if (limit := limit - row["count"]) < 0:
            break
        least = row["power"]
    return power >= least


def return_memory() -> None:
    """Give the memory that a worker has freed back to the system; allocators keep it otherwise.

    A worker waits for its next task beside those of other operators, so what
    it holds meanwhile counts against the executor.
    """
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


_worker_state: dict[str, Any] = {}


def once_per_worker(key: str, make: Callable[[], Any]) -> Any:
    """``make()`` the first time a Python worker asks for ``key``; later tasks of the worker reuse it.

    ``key`` must name the content that the value is made from. A worker outlives
    the operators it runs, so it lets go of the last one's value when another asks.
    """
    if key not in _worker_state:
        _worker_state.clear()
        return_memory()
        _worker_state[key] = make()
    return _worker_state[key]
