"""Query-oriented table layouts: bucketing, clustering and a trigram index.

These play the part of database indexes. Each layout is a stored copy of a
table arranged for one access pattern, and every query served by a layout
returns exactly the rows of the plain query.

* Bucketing by the join key on both sides lets Spark join (or aggregate
  and join) the stored tables without an exchange on either side.
* Clustering sorts the table by class and description over all files, so
  Parquet statistics let an equality filter skip most of the data.
* For substring searches the texts are stored in order, in parts with a
  folder each, and the trigram index lists for every three-character piece
  the *distinct* texts that have it with the parts they lie in. A search of
  length >= 3 reads only the index rows of its own trigrams (the index is
  sorted by trigram, so row-group statistics prune the rest), keeps texts
  holding all of them and the substring itself, and opens only the parts
  those texts lie in. Shorter texts fall back to a plain scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import measured_broadcasts
from strata.plans.scale import DEFAULT_CLASS, DEFAULT_DESCRIPTION, filter_equality, filter_like


# ---------------------------------------------------------------- bucketing

def write_bucketed(df: DataFrame, table: str, key: str, buckets: int, path: str) -> DataFrame:
    """Store ``df`` as catalog table ``table`` at ``path``, bucketed and sorted by ``key``.

    Rows are dealt to their buckets first, so that each bucket is one file
    instead of one per task.
    """
    with measured_broadcasts(df.sparkSession):
        (df.repartition(buckets, key).write.mode("overwrite").format("parquet").bucketBy(buckets, key).sortBy(key)
         .option("path", path).saveAsTable(table))
    return df.sparkSession.table(table)


def hot_keys(df: DataFrame, key: str, buckets: int) -> list:
    """Keys with more rows than an average bucket holds.

    Fewer than ``buckets`` keys can exceed that share of the rows, so the
    list brought to the driver is bounded by the bucket count. Counting is a
    partially aggregated ``groupBy``, so a hot key is one row per task in the
    exchange.
    """
    limit = max(1, df.count() // buckets)
    counts = df.where(F.col(key).isNotNull()).groupBy(key).count()
    return [r[0] for r in counts.where(F.col("count") > limit).select(key).collect()]


def write_bucketed_split(df: DataFrame, table: str, key: str, buckets: int, path: str,
                         hot_table: str, hot_path: str) -> list:
    """Bucket ``df`` by ``key``, keeping hot keys out of the buckets.

    A bucket holds every row of its keys, so a key owning a third of the
    table would make its bucket a third of the table and its task as large.
    Rows of hot keys go to ``hot_table`` instead (plain files spread over
    all tasks); the rest is bucketed. Returns the hot keys.
    """
    hot = hot_keys(df, key, buckets)
    is_hot = F.col(key).isin(*hot) if hot else F.lit(False)
    write_bucketed(df.where(~F.coalesce(is_hot, F.lit(False))), table, key, buckets, path)
    with measured_broadcasts(df.sparkSession):
        (df.where(F.coalesce(is_hot, F.lit(False))).write.mode("overwrite").format("parquet")
         .option("path", hot_path).saveAsTable(hot_table))
    return hot


def bucketed_pair_count(spark: SparkSession, left_table: str, left_key: str,
                        right_table: str, right_key: str,
                        right_hot_table: str | None = None) -> DataFrame:
    """Pair count over two tables bucketed on their keys with the same bucket count.

    Each side is counted per key first; both aggregates keep the bucket
    partitioning, so that join has no exchange. Rows of hot keys kept apart
    by :func:`write_bucketed_split` are counted per key with a partial
    aggregate and matched against the left rows of those keys.
    """
    def per_key(df: DataFrame, key: str, name: str) -> DataFrame:
        return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(name))

    lc = per_key(spark.table(left_table), left_key, "_nl")
    rc = per_key(spark.table(right_table), right_key, "_nr")
    pairs = lc.join(rc, lc[left_key] == rc[right_key]).select((F.col("_nl") * F.col("_nr"))
                                                               .alias("_pairs"))
    if right_hot_table is not None:
        hot = per_key(spark.table(right_hot_table), right_key, "_nr")
        hot_pairs = lc.join(hot, lc[left_key] == hot[right_key]) \
            .select((F.col("_nl") * F.col("_nr")).alias("_pairs"))
        pairs = pairs.unionByName(hot_pairs)
    return pairs.agg(F.coalesce(F.sum("_pairs"), F.lit(0)).cast("bigint").alias("pair_count"))


# ---------------------------------------------------------------- clustering

def write_clustered(df: DataFrame, path: str, class_col: str = "encounterclass",
                    sort_col: str = "description", tie_col: str = "id") -> DataFrame:
    """Write the table in order of class and ``sort_col``, and return it read back.

    Each file covers a narrow range of both; the tie-breaking column lets a
    very common description spread over several tasks. The class stays an
    ordinary column: as a folder name, an empty text would come back as null
    and ``01`` as a number.
    """
    laid_out = (df.repartitionByRange(class_col, sort_col, tie_col)
                .sortWithinPartitions(class_col, sort_col))
    with measured_broadcasts(df.sparkSession):
        laid_out.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def clustered_filter(stored: DataFrame, description: str = DEFAULT_DESCRIPTION,
                     encounterclass: str = DEFAULT_CLASS) -> DataFrame:
    return filter_equality(stored, description, encounterclass)


# ---------------------------------------------------------------- trigram index

def trigrams(text_col) -> "F.Column":
    """Distinct three-character pieces of a text (characters, not bytes)."""
    c = F.col(text_col) if isinstance(text_col, str) else text_col
    n = F.length(c)
    pieces = F.transform(F.sequence(F.lit(1), n - F.lit(2)), lambda i: F.substring(c, i, 3))
    return F.when(n >= F.lit(3), F.array_distinct(pieces)).otherwise(F.array())


def search_parts(df: DataFrame, id_col: str, text_col: str, parts: int) -> DataFrame:
    """(id, text, part) in order of the text, to be stored with a folder per ``part``.

    The id takes part in the ranges, so a very common text spreads over several parts.
    """
    return (df.select(id_col, text_col).repartitionByRange(parts, text_col, id_col)
            .sortWithinPartitions(text_col).withColumn("part", F.spark_partition_id()))


def build_trigram_index(stored: DataFrame, text_col: str) -> DataFrame:
    """One row per trigram, distinct text and part of the :func:`search_parts` table, in that order over all files.

    The text takes part in the ranges, so a trigram that most texts hold spreads over several tasks.
    """
    texts = stored.select(F.col(text_col).alias("text"), "part").where(F.col("text").isNotNull()).distinct()
    index = texts.select(F.explode(trigrams("text")).alias("trigram"), "text", "part")
    return index.repartitionByRange("trigram", "text").sortWithinPartitions("trigram", "text")


def query_trigrams(text: str) -> list[str]:
    """Trigrams of the search text (computed on the driver; bounded by its length)."""
    return sorted({text[i:i + 3] for i in range(len(text) - 2)})


def trigram_search(stored: DataFrame, text_col: str, id_col: str, index: DataFrame,
                   text: str) -> DataFrame:
    """Ids of rows whose text contains ``text``, from the parts that the trigram index names."""
    found = stored.where(F.col(text_col).contains(F.lit(text)))
    if len(text) < 3:
        return found.select(id_col)
    grams = query_trigrams(text)
    parts = (index.where(F.col("trigram").isin(*grams))
             .groupBy("text", "part").agg(F.count(F.lit(1)).alias("_hits"))
             .where((F.col("_hits") == F.lit(len(grams))) & F.col("text").contains(F.lit(text)))
             .select("part").distinct())
    # One number per part: broadcast, so that Spark prunes the other parts' folders before it scans.
    return found.join(F.broadcast(parts), "part", "left_semi").select(id_col)


__all__ = ["write_bucketed", "write_bucketed_split", "hot_keys", "bucketed_pair_count", "write_clustered", "clustered_filter",
           "search_parts", "build_trigram_index", "trigram_search", "trigrams", "query_trigrams", "filter_like"]
