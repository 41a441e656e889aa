"""Dense surrogate keys 1..N without funnelling rows through one task.

A global ``row_number()`` window has no partition key, so Spark moves every
row into a single task; ``monotonically_increasing_id`` is parallel but
leaves gaps. Here rows are sorted over ranges of the whole order
(``repartitionByRange`` samples the rows, so ranges hold about equally many)
and written once, each with its position in its range in place of the key.
Counting the ranges gives the number of rows before each of them, its offset;
whoever reads the table adds the offsets and so sees the keys of a global
``row_number()`` over the same order, whatever the ranges are.

A range must not change after it was counted, which is why rows are written
before. The number of ranges follows ``spark.sql.shuffle.partitions``.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.session import measured_broadcasts, shared_dir

# monotonically_increasing_id keeps the row's number within its partition in the low bits.
POSITION_BITS = 33


@dataclass(frozen=True)
class Numbered:
    """Rows that get the column ``key``, 1..N in the order of ``order_cols`` with nulls first.

    Later columns break ties and also split a value of the first one that many
    rows share. ``columns`` names those to keep; without it all stay.
    """

    rows: DataFrame
    key: str
    order_cols: list[str]
    columns: list[str] | None = None

    def positioned(self) -> DataFrame:
        """The rows in ranges of the order; the key holds the range and the position in it."""
        order = [F.col(c).asc_nulls_first() for c in self.order_cols]
        ranges = int(self.rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        ranged = self.rows.repartitionByRange(ranges, *order).sortWithinPartitions(*order)
        return ranged.select(F.monotonically_increasing_id().alias(self.key), *(self.columns or self.rows.columns))


def range_offsets(positioned: DataFrame, key: str) -> DataFrame:
    """(range, offset): the number of rows before each range, one row per range."""
    counts = positioned.groupBy(F.shiftright(key, POSITION_BITS).alias("range")).agg(F.count(F.lit(1)).alias("n"))
    earlier = F.sum("n").over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    return counts.select("range", F.coalesce(earlier, F.lit(0)).alias("offset"))


def with_keys(positioned: DataFrame, offsets: DataFrame, key: str) -> DataFrame:
    """Turn positions into keys. The offsets are broadcast: there is one per range at any table size."""
    before = F.broadcast(offsets.select(F.col("range").alias("_range"), F.col("offset").alias("_offset")))
    position = F.col(key).bitwiseAND(F.lit((1 << POSITION_BITS) - 1))
    return (positioned.join(before, F.shiftright(key, POSITION_BITS) == F.col("_range"))
            .withColumn(key, (F.col("_offset") + position + 1).cast("bigint")).drop("_range", "_offset"))


def dense_keys(numbered: Numbered) -> DataFrame:
    """The rows with their keys in front. Re-runs over the same rows give the same keys.

    They are written to the shared folder; to keep them as a table, hand the
    :class:`Numbered` to a warehouse instead.
    """
    spark = numbered.rows.sparkSession
    path = f"{shared_dir(spark)}/key-ranges/{numbered.key}-{uuid.uuid4().hex}"
    with measured_broadcasts(spark):
        numbered.positioned().write.parquet(path)
    positioned = spark.read.parquet(path)
    return with_keys(positioned, range_offsets(positioned, numbered.key), numbered.key)
