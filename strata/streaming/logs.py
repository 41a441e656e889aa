"""Application log messages: decoding, alert rules, archives, publishing, counts.

Every transform here works on a batch DataFrame and on a streaming one, so
the same code serves backfills and live consumers. Decoding uses Spark's
VARIANT type: ``try_parse_json`` parses each message once in the JVM and
``schema_of_variant`` tells the JSON type of each field, so "latency given
as quoted text" or "api given as a number" are recognised as malformed
without a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.text import is_json_object

ALERT_STATUS = "ERRO"
LATENCY_LIMIT_MS = 2000
ALERT, OK = "ALERTA", "OK"
EVENT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def with_decoded(messages: DataFrame) -> DataFrame:
    """Add ``_valid`` and the typed fields of each log message.

    Valid: ``value`` is exactly one JSON object whose ``api`` and ``status``
    are JSON strings and whose ``tempo_resposta_ms`` is a JSON integer.
    """
    v = F.try_parse_json("value")
    parsed = messages.withColumn("_v", v)
    pv = F.col("_v")
    valid = (is_json_object("value")
             & (F.schema_of_variant(F.variant_get(pv, "$.api", "variant")) == F.lit("STRING"))
             & (F.schema_of_variant(F.variant_get(pv, "$.status", "variant")) == F.lit("STRING"))
             & (F.schema_of_variant(F.variant_get(pv, "$.tempo_resposta_ms", "variant"))
                == F.lit("BIGINT")))
    stamp = F.try_variant_get(pv, "$.timestamp", "string")
    return parsed.select(
        "*",
        F.coalesce(valid, F.lit(False)).alias("_valid"),
        F.try_variant_get(pv, "$.api", "string").alias("api"),
        F.try_variant_get(pv, "$.status", "string").alias("status"),
        F.try_variant_get(pv, "$.tempo_resposta_ms", "bigint").alias("tempo_resposta_ms"),
        F.try_to_timestamp(stamp, F.lit(EVENT_TIME_FORMAT)).alias("event_time"),
    ).drop("_v")


def decode_logs(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Valid messages as typed records: partition, offset, api, status, latency, event time."""
    d = with_decoded(messages).where(F.col("_valid"))
    return d.select("kafka_partition", "kafka_offset", *keep, "api", "status",
                    "tempo_resposta_ms", "event_time")


def malformed_logs(messages: DataFrame) -> DataFrame:
    """Messages that are not valid log records, with partition, offset and raw value."""
    d = with_decoded(messages).where(~F.col("_valid"))
    return d.select("kafka_partition", "kafka_offset", "kafka_time", "value")


def alert_label(status="status", latency="tempo_resposta_ms") -> Column:
    """'ALERTA' for status exactly 'ERRO' or latency strictly above 2000 ms, else 'OK'."""
    s = F.col(status) if isinstance(status, str) else status
    t = F.col(latency) if isinstance(latency, str) else latency
    is_alert = (s == F.lit(ALERT_STATUS)) | (t > F.lit(LATENCY_LIMIT_MS))
    return F.when(F.coalesce(is_alert, F.lit(False)), F.lit(ALERT)).otherwise(F.lit(OK))


def label_alerts(decoded: DataFrame) -> DataFrame:
    return decoded.select("kafka_partition", "kafka_offset", "api", "status",
                          "tempo_resposta_ms", alert_label().alias("label"))


def critical_errors(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("status") == F.lit(ALERT_STATUS)).select(
        "kafka_partition", "kafka_offset", "api", "status", "tempo_resposta_ms", "event_time")


def archive_rows(messages: DataFrame) -> DataFrame:
    """Decoded logs with their arrival time and ``archive_date`` (UTC date of arrival)."""
    d = decode_logs(messages, keep=("kafka_time",))
    return d.withColumn("archive_date", F.to_date("kafka_time"))


def publish_values(decoded: DataFrame) -> DataFrame:
    """One unkeyed JSON message per record; a missing event time is JSON null."""
    body = F.struct(F.col("api"), F.col("status"), F.col("tempo_resposta_ms"),
                    F.date_format("event_time", EVENT_TIME_FORMAT).alias("timestamp"))
    return decoded.select(F.lit(None).cast("string").alias("key"),
                          F.to_json(body, {"ignoreNullFields": "false"}).alias("value"))


def alerts_per_minute(decoded: DataFrame) -> DataFrame:
    """Per api and one-minute event-time window: messages, alerts, errors, max latency."""
    d = decoded.where(F.col("event_time").isNotNull())
    grouped = d.groupBy("api", F.window("event_time", "1 minute").alias("w")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(alert_label() == F.lit(ALERT)).alias("alerts"),
        F.count_if(F.col("status") == F.lit(ALERT_STATUS)).alias("errors"),
        F.max("tempo_resposta_ms").alias("max_latency_ms"),
    )
    return grouped.select("api", F.col("w.start").alias("window_start"), "messages", "alerts",
                          "errors", "max_latency_ms")
