"""Topic sources and exactly-once sinks for the streaming jobs.

A topic arrives either from Kafka (``read_kafka_topic``) or, as in the
tables this project receives, as Parquet files holding one row per message
with ``kafka_partition``, ``kafka_offset``, ``kafka_time`` and the payload
columns (``read_topic_files``). Both give the same columns.

Sinks are checkpointed: Spark's file sink records every committed batch in
its own log, so a restarted query neither loses nor repeats rows; delta
sinks (``start_delta_sink``) write one folder per batch id, where a batch
replayed after a failure adds a new attempt with the same rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.tables import list_children, path_exists

LOG_TOPIC_SCHEMA = "kafka_partition int, kafka_offset bigint, kafka_time timestamp, value string"
CHANGE_TOPIC_SCHEMA = ("kafka_partition int, kafka_offset bigint, kafka_time timestamp, "
                       "key string, value string")


def _stream_glob(spark: SparkSession, path: str) -> str:
    """A file stream needs a folder or a glob; a single file is named by a glob
    that matches exactly that file."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_topic_files(spark: SparkSession, path: str, schema: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the message files at ``path`` (a folder that grows, or one file)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_stream_glob(spark, path))


def read_kafka_topic(spark: SparkSession, servers: str, topic: str,
                     starting_offsets: str = "latest") -> DataFrame:
    """Stream a Kafka topic with the same columns as :func:`read_topic_files`.

    Needs the Spark Kafka connector on the classpath. ``starting_offsets``
    is ``latest`` for monitoring and ``earliest`` for archiving.
    """
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic).option("startingOffsets", starting_offsets).load())
    return raw.select(F.col("partition").alias("kafka_partition"),
                      F.col("offset").alias("kafka_offset"),
                      F.col("timestamp").alias("kafka_time"),
                      F.col("key").cast("string").alias("key"),
                      F.col("value").cast("string").alias("value"))


def start_file_sink(df: DataFrame, path: str, checkpoint: str, name: str | None = None,
                    partition_by: list[str] | None = None, fmt: str = "parquet"):
    """Start an append-mode file sink that drains what is available now."""
    writer = (df.writeStream.format(fmt).outputMode("append").option("path", path)
              .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if name:
        writer = writer.queryName(name)
    return writer.start()


def start_delta_sink(df: DataFrame, path: str, checkpoint: str, merge: Callable[[DataFrame, int], DataFrame] | None = None):
    """Start an update-mode query that writes each batch's changed rows to
    ``path/batch=<id>``.

    With a stateful aggregation upstream, every emitted row carries the
    aggregate's current value for its key, so a key's row from the highest
    batch is its value now (see :func:`read_latest`). A batch writes only the
    keys it changed, so its cost follows the batch, not the table.

    ``merge`` turns a batch into the rows to write. To give the same rows when a
    batch is replayed, it may read only what was stored before that batch.
    """
    def write(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = merge(batch_df, batch_id) if merge else batch_df
        # A batch replayed after a failure writes a new attempt folder; any
        # committed attempt of a batch holds the same rows.
        batch_df.write.mode("errorifexists").parquet(
            f"{path}/batch={batch_id:012d}/attempt-{uuid.uuid4().hex[:12]}")

    return (df.writeStream.outputMode("update").foreachBatch(write)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def _attempt(spark: SparkSession, folder: str) -> str | None:
    """A committed attempt in a batch's or base's folder."""
    return next((f"{folder}/{a}" for a in list_children(spark, folder)
                 if path_exists(spark, f"{folder}/{a}/_SUCCESS")), None)


def _committed(spark: SparkSession, path: str, before: int | None = None) -> tuple[tuple[int, str] | None, list[tuple[int, str]]]:
    """(id, attempt folder) of the newest committed base, if any, and of the committed batches after it.

    Only these folders are looked into; older ones cost no request, however many there are.
    """
    number = lambda name: int(name.split("=", 1)[1])
    names = [n for n in list_children(spark, path) if "=" in n and (before is None or number(n) < before)]
    bases = ((number(n), _attempt(spark, f"{path}/{n}")) for n in reversed(names) if n.startswith("base="))
    base = next((b for b in bases if b[1]), None)
    newer = [n for n in names if n.startswith("batch=") and (base is None or number(n) > base[0])]
    batches = ((number(n), _attempt(spark, f"{path}/{n}")) for n in newer)
    return base, [b for b in batches if b[1]]


def read_latest(spark: SparkSession, path: str, keys: list[str], schema, before: int | None = None) -> DataFrame:
    """Per key, its newest row among the committed delta folders of
    :func:`start_delta_sink`, starting from the newest compacted base if any.

    A base written by :func:`compact_deltas` at batch ``b`` holds the newest
    row of every key up to batch ``b``, so only deltas after ``b`` are read.
    ``before`` leaves out that batch and later ones.
    """
    base, batches = _committed(spark, path, before)
    folders = [folder for _, folder in ([base] if base else []) + batches]
    if not folders:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).parquet(*folders)
    rank = F.regexp_extract(F.col("_metadata.file_path"), r"/(?:batch|base)=(\d+)/", 1) \
        .cast("bigint")
    values = [c for c in schema.fieldNames() if c not in keys]
    latest = rows.withColumn("_rank", rank).groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col("_rank")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def compact_deltas(spark: SparkSession, path: str, keys: list[str], schema,
                   min_deltas: int = 50) -> bool:
    """Write the newest row per key as ``base=<last batch>`` once at least
    ``min_deltas`` deltas have accumulated since the previous base.

    Later reads start from that base, so their cost stops growing with the
    number of batches. Earlier folders are left in place for the owner's
    retention policy. Returns whether a base was written.
    """
    newer = [b for b, _ in _committed(spark, path)[1]]
    if len(newer) < min_deltas:
        return False
    latest = read_latest(spark, path, keys, schema)
    latest.write.mode("errorifexists").parquet(
        f"{path}/base={newer[-1]:012d}/attempt-{uuid.uuid4().hex[:12]}")
    return True


def drain(*queries) -> None:
    """Wait until every query has processed all data available at its start."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
