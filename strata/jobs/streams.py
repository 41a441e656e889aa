"""Streaming jobs over the log and change topics.

Each ``run_*`` function takes a topic and an output folder. The topic is the
location of message files or any streaming DataFrame with the same columns, such
as that of ``read_kafka_topic``. The function runs its Structured Streaming query (or queries) until everything available has
been processed, and returns the sink read back. Checkpoints live next to
the sinks, so calling a job again resumes where it stopped: new messages are
processed once, old ones are not repeated. The ``(spark, source_dir)``
functions place outputs in the source's warehouse under the shared folder.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.sources.tables import Warehouse, source_path
from strata.streaming import cdc, logs
from strata.streaming.topics import (CHANGE_TOPIC_SCHEMA, LOG_TOPIC_SCHEMA, compact_deltas,
                                     drain, read_latest, read_topic_files, start_delta_sink,
                                     start_file_sink)


# Location of message files, or a stream of messages.
Topic = str | DataFrame


def _messages(spark: SparkSession, topic: Topic, schema: str, max_files: int | None) -> DataFrame:
    if isinstance(topic, str):
        return read_topic_files(spark, topic, schema, max_files)
    if not topic.isStreaming:
        raise ValueError("the topic must be a location or a streaming DataFrame")
    return topic.select(*[F.col(name.split()[0]) for name in schema.split(", ")])


def _logs(spark: SparkSession, topic: Topic, max_files: int | None) -> DataFrame:
    return _messages(spark, topic, LOG_TOPIC_SCHEMA, max_files)


def _changes(spark: SparkSession, topic: Topic, max_files: int | None) -> DataFrame:
    return _messages(spark, topic, CHANGE_TOPIC_SCHEMA, max_files)


def _out(spark: SparkSession, source_dir: str, job: str) -> str:
    return Warehouse.for_source(spark, source_dir, area="streams").path(job)


def _read_sink(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read a file sink back with the schema of the stream that fills it, so a
    sink that has received nothing yet reads as an empty table."""
    return spark.read.schema(like.schema).parquet(path)


# ---------------------------------------------------------------- logs

def run_log_decode(spark: SparkSession, topic: Topic, out: str,
                   max_files: int | None = None) -> DataFrame:
    """Decoded records to ``out/records``; malformed messages to ``out/quarantine``."""
    messages = _logs(spark, topic, max_files)
    records = logs.decode_logs(messages)
    q1 = start_file_sink(records, f"{out}/records", f"{out}/_chk_records")
    q2 = start_file_sink(logs.malformed_logs(messages), f"{out}/quarantine",
                         f"{out}/_chk_quarantine")
    drain(q1, q2)
    return _read_sink(spark, f"{out}/records", records)


def run_log_alerts(spark: SparkSession, topic: Topic, out: str,
                   max_files: int | None = None, name: str | None = None):
    """Start the monitoring consumer: every valid record labelled ALERTA or OK."""
    return start_file_sink(_alerts_frame(spark, topic, max_files), f"{out}/alerts",
                           f"{out}/_chk_alerts", name)


def _alerts_frame(spark: SparkSession, topic: Topic, max_files: int | None) -> DataFrame:
    return logs.label_alerts(logs.decode_logs(_logs(spark, topic, max_files)))


def _raw_frame(spark: SparkSession, topic: Topic, max_files: int | None) -> DataFrame:
    return _logs(spark, topic, max_files).select("kafka_partition", "kafka_offset",
                                                 "kafka_time", "value")


def run_critical_errors(spark: SparkSession, topic: Topic, out: str,
                        max_files: int | None = None) -> DataFrame:
    errors = logs.critical_errors(logs.decode_logs(_logs(spark, topic, max_files)))
    drain(start_file_sink(errors, f"{out}/errors", f"{out}/_chk_errors"))
    return _read_sink(spark, f"{out}/errors", errors)


def run_archive_parsed(spark: SparkSession, topic: Topic, out: str,
                       max_files: int | None = None) -> DataFrame:
    """Decoded logs partitioned by arrival date; malformed ones set aside."""
    messages = _logs(spark, topic, max_files)
    archive = logs.archive_rows(messages)
    q1 = start_file_sink(archive, f"{out}/archive", f"{out}/_chk_archive",
                         partition_by=["archive_date"])
    q2 = start_file_sink(logs.malformed_logs(messages), f"{out}/quarantine",
                         f"{out}/_chk_quarantine")
    drain(q1, q2)
    return _read_sink(spark, f"{out}/archive", archive).select(
        "kafka_partition", "kafka_offset", "kafka_time", "api", "status", "tempo_resposta_ms",
        "event_time", "archive_date")


def run_archive_raw(spark: SparkSession, topic: Topic, out: str,
                    max_files: int | None = None, name: str | None = None):
    """Start the archive consumer: every message stored untouched."""
    return start_file_sink(_raw_frame(spark, topic, max_files), f"{out}/raw",
                           f"{out}/_chk_raw", name)


def run_fan_out(spark: SparkSession, topic: Topic, out: str,
                max_files: int | None = None) -> DataFrame:
    """Monitoring and archiving side by side, each with its own checkpoint."""
    monitoring = run_log_alerts(spark, topic, f"{out}/monitoring", max_files)
    archive = run_archive_raw(spark, topic, f"{out}/archive", max_files)
    drain(monitoring, archive)
    seen_m = _read_sink(spark, f"{out}/monitoring/alerts", _alerts_frame(spark, topic, None)) \
        .groupBy("kafka_partition").count().withColumn("consumer", F.lit("monitoring"))
    seen_a = _read_sink(spark, f"{out}/archive/raw", _raw_frame(spark, topic, None)) \
        .groupBy("kafka_partition").count().withColumn("consumer", F.lit("archive"))
    return seen_m.unionByName(seen_a).select("consumer", "kafka_partition",
                                            F.col("count").alias("messages"))


def run_publish(spark: SparkSession, topic: Topic, out: str,
                max_files: int | None = None) -> DataFrame:
    """Publish decoded records as unkeyed JSON to the folder ``out/topic``.

    With a Kafka connector the same frame goes to ``format("kafka")``.
    """
    published = logs.publish_values(logs.decode_logs(_logs(spark, topic, max_files)))
    drain(start_file_sink(published, f"{out}/topic", f"{out}/_chk_topic"))
    return _read_sink(spark, f"{out}/topic", published).select("value")


def run_alerts_per_minute(spark: SparkSession, topic: Topic, out: str,
                          max_files: int | None = None, compact_after: int = 50) -> DataFrame:
    """Per-api, per-minute counts kept in the streaming state store.

    No watermark: late messages still count. The state holds one row per api
    and minute (it grows with the time span, not with the volume), and each
    batch writes only the windows it changed.
    """
    counts = logs.alerts_per_minute(logs.decode_logs(_logs(spark, topic, max_files)))
    drain(start_delta_sink(counts, f"{out}/updates", f"{out}/_chk_counts"))
    keys = ["api", "window_start"]
    compact_deltas(spark, f"{out}/updates", keys, counts.schema, compact_after)
    return read_latest(spark, f"{out}/updates", keys, counts.schema)


# ---------------------------------------------------------------- change capture

def run_cdc_unwrap(spark: SparkSession, topic: Topic, out: str,
                   max_files: int | None = None) -> DataFrame:
    changes = cdc.unwrap_changes(_changes(spark, topic, max_files))
    drain(start_file_sink(changes, f"{out}/changes", f"{out}/_chk_changes"))
    return _read_sink(spark, f"{out}/changes", changes)


def run_cdc_audit(spark: SparkSession, topic: Topic, out: str,
                  max_files: int | None = None) -> DataFrame:
    audit = cdc.audit_rows(cdc.unwrap_changes(_changes(spark, topic, max_files), with_json=True))
    drain(start_file_sink(audit, f"{out}/audit", f"{out}/_chk_audit"))
    return _read_sink(spark, f"{out}/audit", audit)


def run_current_state(spark: SparkSession, topic: Topic, out: str,
                      max_files: int | None = None, compact_after: int = 50) -> DataFrame:
    """Keep the latest change per flight-event id in the streaming state store.

    The stateful aggregation keeps, per id, the change with the greatest lsn
    across all batches (deletes included, so an older change arriving later
    cannot bring a deleted row back). Each batch writes only the ids it
    changed; the current table is the latest row per id without deletes.
    """
    changes = cdc.unwrap_changes(_changes(spark, topic, max_files))
    latest = cdc.latest_per_id(cdc.change_rows(changes))
    drain(start_delta_sink(latest, f"{out}/updates", f"{out}/_chk_state"))
    compact_deltas(spark, f"{out}/updates", ["id"], latest.schema, compact_after)
    return cdc.current_state(read_latest(spark, f"{out}/updates", ["id"], latest.schema))


def run_event_history(spark: SparkSession, topic: Topic, out: str,
                      max_files: int | None = None, compact_after: int = 50) -> DataFrame:
    """Keep every version of each flight event with the period in which it was valid.

    Each batch stores its changes and, again, the earlier ones that they follow, now
    with their successor. Of a change stored more than once, the newest row holds.
    """
    changes = cdc.unwrap_changes(_changes(spark, topic, max_files), with_time=True)
    keys, path = ["id", "lsn"], f"{out}/updates"
    schema = T.StructType.fromDDL(cdc.HISTORY_SCHEMA)

    def merge(batch: DataFrame, batch_id: int) -> DataFrame:
        stored = read_latest(batch.sparkSession, path, keys, schema, before=batch_id)
        return cdc.follow_up(stored, cdc.history_rows(batch))

    drain(start_delta_sink(changes, path, f"{out}/_chk_history", merge))
    compact_deltas(spark, path, keys, schema, compact_after)
    return cdc.versions(read_latest(spark, path, keys, schema))


# ---------------------------------------------------------------- (spark, source_dir) jobs

def log_stream_decode(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_log_decode(spark, source_path(source_dir, "log_messages"),
                          _out(spark, source_dir, "log_decode"))


def log_alert_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    out = _out(spark, source_dir, "log_alerts")
    topic = source_path(source_dir, "log_messages")
    drain(run_log_alerts(spark, topic, out))
    return _read_sink(spark, f"{out}/alerts", _alerts_frame(spark, topic, None))


def critical_error_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_critical_errors(spark, source_path(source_dir, "log_messages"),
                               _out(spark, source_dir, "critical_errors"))


def log_archive_parsed(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_archive_parsed(spark, source_path(source_dir, "log_messages"),
                              _out(spark, source_dir, "archive_parsed"))


def log_archive_raw(spark: SparkSession, source_dir: str) -> DataFrame:
    out = _out(spark, source_dir, "archive_raw")
    topic = source_path(source_dir, "log_messages")
    drain(run_archive_raw(spark, topic, out))
    return _read_sink(spark, f"{out}/raw", _raw_frame(spark, topic, None))


def log_stream_fan_out(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_fan_out(spark, source_path(source_dir, "log_messages"),
                       _out(spark, source_dir, "fan_out"))


def log_stream_publish(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_publish(spark, source_path(source_dir, "log_messages"),
                       _out(spark, source_dir, "publish"))


def log_alerts_per_minute(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_alerts_per_minute(spark, source_path(source_dir, "log_messages"),
                                 _out(spark, source_dir, "alerts_per_minute"))


def flight_cdc_unwrap(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_cdc_unwrap(spark, source_path(source_dir, "flight_changes"),
                          _out(spark, source_dir, "cdc_unwrap"))


def flight_cdc_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_cdc_audit(spark, source_path(source_dir, "flight_changes"),
                         _out(spark, source_dir, "cdc_audit"))


def flight_events_current_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_current_state(spark, source_path(source_dir, "flight_changes"),
                             _out(spark, source_dir, "cdc_current_state"))


def flight_event_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_event_history(spark, source_path(source_dir, "flight_changes"),
                             _out(spark, source_dir, "event_history"))


def apply_load_defaults(spark: SparkSession, source_dir: str,
                        loaded_at: _dt.datetime | None = None) -> DataFrame:
    """Load flight-event images into ``eventos_voo`` with the load-time default.

    Images without a timestamp take ``loaded_at`` (the job's start, in UTC,
    unless given); images with an explicit null timestamp are rejected into
    ``eventos_voo_rejected``. Returns every image with its outcome.
    """
    when = loaded_at or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    messages = spark.read.parquet(source_path(source_dir, "flight_changes"))
    images = cdc.images_with_load_defaults(messages, when)
    wh = Warehouse.for_source(spark, source_dir)
    stored = wh.write(images, "eventos_voo_load")
    wh.write(stored.where(F.col("outcome") == "loaded")
             .select("id", "voo_id", "timestamp", "evento", "observacoes"), "eventos_voo")
    wh.write(stored.where(F.col("outcome") == "rejected"), "eventos_voo_rejected")
    return stored
