"""Streaming jobs: batch parity with DuckDB, malformed input, and restarts."""

from __future__ import annotations

import json
import shutil

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck
from strata.jobs import streams as jobs
from strata.streaming import cdc, logs, streams_sql as sql

ORACLE = [
    ("log_stream_decode", sql.LOG_STREAM_DECODE_SQL),
    ("log_alert_stream", sql.LOG_ALERT_STREAM_SQL),
    ("critical_error_stream", sql.CRITICAL_ERROR_STREAM_SQL),
    ("log_archive_parsed", sql.LOG_ARCHIVE_PARSED_SQL),
    ("log_archive_raw", sql.LOG_ARCHIVE_RAW_SQL),
    ("log_stream_fan_out", sql.LOG_STREAM_FAN_OUT_SQL),
    ("log_alerts_per_minute", sql.LOG_ALERTS_PER_MINUTE_SQL),
    ("flight_cdc_unwrap", sql.FLIGHT_CDC_UNWRAP_SQL),
    ("flight_events_current_state", sql.FLIGHT_EVENTS_CURRENT_STATE_SQL),
    ("flight_event_history", sql.FLIGHT_EVENT_HISTORY_SQL),
]


@pytest.mark.parametrize("name,query", ORACLE, ids=[n for n, _ in ORACLE])
def test_matches_duckdb(spark, sf001, name, query):
    df = getattr(jobs, name)(spark, sf001)
    rel = duck(sf001).sql(query)
    assert df.columns == rel.columns
    assert_same_rows(df, rel.fetchall())


def test_decode_rules(spark):
    # Made-up log messages covering the malformed shapes.
    values = [
        '{"api": "a", "status": "OK", "tempo_resposta_ms": 2000, "timestamp": "2025-09-01 00:00:01"}',
        '{"status": "OK", "api": "a", "tempo_resposta_ms": 2001, "host": "h"}',
        '{"api": "a", "status": "LENTO", "tempo_resposta_ms": 100, "timestamp": "bad"}',
        '{"api": "a", "status": "ERRO", "tempo_resposta_ms": 50, "timestamp": "2025-09-01 00:00:02"}',
        '{"api": "a", "status": "erro", "tempo_resposta_ms": 50}',
        '{"api": "a", "status": "OK", "tempo_resposta_ms": "50"}',
        '{"api": "a", "status": "OK"}',
        '{"api": "a", "status": "OK", "tempo_resposta_ms": 5',
        '',
        '{"api": "a", "status": "OK", "tempo_resposta_ms": 5} {"x": 1}',
        '[{"api": "a", "status": "OK", "tempo_resposta_ms": 5}]',
        '{"api": 1, "status": "OK", "tempo_resposta_ms": 5}',
        '{"api": "a", "status": "OK", "tempo_resposta_ms": 5.0}',
    ]
    df = spark.createDataFrame([(0, i, None, v) for i, v in enumerate(values)],
                               "kafka_partition int, kafka_offset bigint, kafka_time timestamp, "
                               "value string")
    decoded = logs.decode_logs(df)
    labels = {r["kafka_offset"]: r["label"] for r in logs.label_alerts(decoded).collect()}
    assert labels == {0: "OK", 1: "ALERTA", 2: "OK", 3: "ALERTA", 4: "OK"}
    times = {r["kafka_offset"]: r["event_time"] for r in decoded.collect()}
    assert times[2] is None and times[1] is None and times[0] is not None
    bad = sorted(r["kafka_offset"] for r in logs.malformed_logs(df).collect())
    assert bad == list(range(5, len(values)))
    assert [r["kafka_offset"] for r in logs.critical_errors(decoded).collect()] == [3]


def test_publish_decodes_back(spark, sf001):
    published = jobs.log_stream_publish(spark, sf001).collect()
    decoded = jobs.log_stream_decode(spark, sf001)
    assert len(published) == decoded.count()
    sample = [json.loads(r["value"]) for r in published]
    assert all(set(m) == {"api", "status", "tempo_resposta_ms", "timestamp"} for m in sample)
    got = sorted((m["api"], m["status"], m["tempo_resposta_ms"], m["timestamp"] or "")
                 for m in sample)
    expected = sorted((r["api"], r["status"], r["tempo_resposta_ms"],
                       r["event_time"].strftime("%Y-%m-%d %H:%M:%S") if r["event_time"] else "")
                      for r in decoded.collect())
    assert got == expected


def test_cdc_audit_labels(spark, sf001):
    audit = jobs.flight_cdc_audit(spark, sf001)
    changes = jobs.flight_cdc_unwrap(spark, sf001)
    assert audit.count() == changes.count()
    joined = audit.join(changes, ["kafka_partition", "kafka_offset"])
    for r in joined.collect():
        expected = {"c": "CREATE (Inserção)", "u": "UPDATE (Atualização)",
                    "d": "DELETE (Remoção)", "r": "READ (Leitura/Snapshot)"}.get(r["op"],
                                                                               "Desconhecida")
        assert r["operacao"] == expected
        if r["before"] is None:
            assert r["before_json"] is None
        else:
            parsed = json.loads(r["before_json"])
            assert all(parsed.get(k) == r["before"][k] for k in r["before"].asDict())
        if r["after"] is None:
            assert r["evento_timestamp"] is None and r["voo_id"] is None
        elif r["after"]["timestamp"] is None:
            assert r["evento_timestamp"] == "N/A"


def _split_topic(spark, src: str, dest, pieces: int) -> list[str]:
    """Split the topic into ``pieces`` single Parquet files in arrival order."""
    order = Window.orderBy("kafka_time", "kafka_partition", "kafka_offset")
    df = spark.read.parquet(src).withColumn("_piece", F.ntile(pieces).over(order))
    files = []
    for i in range(1, pieces + 1):
        folder = dest / f"piece-{i:03d}"
        df.where(F.col("_piece") == i).drop("_piece").coalesce(1).write.parquet(str(folder))
        files.append(str(next(folder.glob("part-*.parquet"))))
    return files


def _publish(files: list[str], topic) -> None:
    for f in files:
        shutil.copy(f, topic / f"{f.split('/')[-2]}.parquet")


def test_streams_resume_without_loss_or_duplicates(spark, sf001, tmp_path):
    topic = tmp_path / "topic"
    topic.mkdir()
    pieces = _split_topic(spark, f"{sf001}/log_messages.parquet", tmp_path / "pieces", 4)
    out = str(tmp_path / "out")
    # The first run sees two pieces, one file per micro-batch; the second sees all four.
    _publish(pieces[:2], topic)
    first = jobs.run_log_decode(spark, str(topic), out, max_files=1).count()
    jobs.run_alerts_per_minute(spark, str(topic), out + "_pm", max_files=1)
    _publish(pieces[2:], topic)
    decoded = jobs.run_log_decode(spark, str(topic), out, max_files=1)
    per_minute = jobs.run_alerts_per_minute(spark, str(topic), out + "_pm", max_files=1)
    full = duck(sf001)
    assert 0 < first < decoded.count()
    assert_same_rows(decoded, full.sql(sql.LOG_STREAM_DECODE_SQL).fetchall())
    assert_same_rows(per_minute, full.sql(sql.LOG_ALERTS_PER_MINUTE_SQL).fetchall())
    # Running again with nothing new changes nothing.
    again = jobs.run_log_decode(spark, str(topic), out)
    assert again.count() == decoded.count()


def test_current_state_independent_of_batching(spark, sf001, tmp_path):
    pieces = _split_topic(spark, f"{sf001}/flight_changes.parquet", tmp_path / "pieces", 5)
    topic = tmp_path / "topic"
    topic.mkdir()
    _publish(pieces, topic)
    expected = duck(sf001).sql(sql.FLIGHT_EVENTS_CURRENT_STATE_SQL).fetchall()
    state = jobs.run_current_state(spark, str(topic), str(tmp_path / "out"), max_files=1,
                                   compact_after=2)
    assert_same_rows(state, expected)
    folders = sorted(p.name for p in (tmp_path / "out" / "updates").iterdir())
    assert any(f.startswith("base=") for f in folders)
    # Reading again from the compacted base gives the same table.
    again = jobs.run_current_state(spark, str(topic), str(tmp_path / "out"), compact_after=2)
    assert_same_rows(again, expected)


def test_event_history_independent_of_batching(spark, sf001, tmp_path):
    pieces = _split_topic(spark, f"{sf001}/flight_changes.parquet", tmp_path / "pieces", 4)
    topic = tmp_path / "topic"
    topic.mkdir()
    # The later half arrives first, so versions get successors and predecessors afterwards.
    _publish(pieces[2:], topic)
    out = str(tmp_path / "out")
    jobs.run_event_history(spark, str(topic), out, max_files=1, compact_after=2)
    _publish(pieces[:2], topic)
    history = jobs.run_event_history(spark, str(topic), out, max_files=1, compact_after=2)
    assert_same_rows(history, duck(sf001).sql(sql.FLIGHT_EVENT_HISTORY_SQL).fetchall())


def test_cdc_skips_tombstones_and_empty_payloads(spark):
    # Made-up change messages for the test.
    values = [None, '{"payload":{}}', '{"payload":null}', '{}', 'not json',
              '{"payload":{"op":"t","source":{"connector":"pg","db":"d","schema":"s","table":"t"}}}',
              '{"payload":{"op":"d","before":{"id":7},"after":null,'
              '"source":{"connector":"pg","db":"d","schema":"s","table":"t","lsn":5}}}',
              '{"payload":{"op":"c","before":{},"after":{"id":8,"voo_id":1,"timestamp":null,'
              '"evento":"x"},"source":{"connector":"pg","db":"d","lsn":6}}}']
    df = spark.createDataFrame([(0, i, None, "k", v) for i, v in enumerate(values)],
                               "kafka_partition int, kafka_offset bigint, kafka_time timestamp, "
                               "key string, value string")
    changes = cdc.unwrap_changes(df)
    rows = {r["kafka_offset"]: r for r in changes.collect()}
    assert sorted(rows) == [5, 6, 7]
    audit = {r["kafka_offset"]: r for r in cdc.audit_rows(cdc.unwrap_changes(df, with_json=True)).collect()}
    assert audit[5]["operacao"] == "Desconhecida" and audit[5]["tabela"] == "s.t"
    assert audit[6]["voo_id"] is None and audit[6]["evento_timestamp"] is None
    assert json.loads(audit[6]["before_json"]) == {"id": 7}
    assert audit[7]["before_json"] is None and audit[7]["evento_timestamp"] == "N/A"
    assert audit[7]["tabela"] is None
    state = cdc.current_state(cdc.merge_changes(None, changes)).collect()
    assert [(r["id"], r["lsn"]) for r in state] == [(8, 6)]


def test_load_defaults_fill_omitted_and_reject_explicit_null(spark):
    import datetime as dt
    # Made-up change messages: timestamp given, omitted, and explicitly null.
    values = ['{"payload":{"op":"c","after":{"id":1,"voo_id":2,"timestamp":1756684745000000,'
              '"evento":"a"}}}',
              '{"payload":{"op":"u","after":{"id":2,"voo_id":2,"evento":"b"}}}',
              '{"payload":{"op":"r","after":{"id":3,"voo_id":2,"timestamp":null,"evento":"c"}}}',
              '{"payload":{"op":"d","before":{"id":1},"after":null}}']
    df = spark.createDataFrame([(0, i, None, "k", v) for i, v in enumerate(values)],
                               "kafka_partition int, kafka_offset bigint, kafka_time timestamp, "
                               "key string, value string")
    loaded_at = dt.datetime(2025, 10, 1, 12, 0, 0)
    rows = {r["id"]: r for r in cdc.images_with_load_defaults(df, loaded_at).collect()}
    assert sorted(rows) == [1, 2, 3]
    assert rows[1]["outcome"] == "loaded" and rows[1]["timestamp"] == dt.datetime(2025, 8, 31, 23, 59, 5)
    assert rows[2]["outcome"] == "loaded" and rows[2]["timestamp"] == loaded_at
    assert rows[2]["timestamp_source"] == "default"
    assert rows[3]["outcome"] == "rejected" and rows[3]["reason"] == "timestamp is null"


def test_audit_keeps_null_fields_of_the_image(spark):
    # Made-up change whose before image has a null field, a nested value and lacks another field.
    image = {"id": 7, "observacoes": None, "extra": [1, {"a": None}]}
    value = json.dumps({"payload": {"op": "d", "before": image, "after": None}})
    df = spark.createDataFrame([(0, 1, None, "k", value)], "kafka_partition int, kafka_offset bigint, "
                               "kafka_time timestamp, key string, value string")
    row = cdc.audit_rows(cdc.unwrap_changes(df, with_json=True)).first()
    assert json.loads(row["before_json"]) == image


def test_jobs_take_any_stream(spark, sf0001, tmp_path):
    topic = f"{sf0001}/log_messages.parquet"
    expected = jobs.run_log_decode(spark, topic, str(tmp_path / "files"))
    spark.read.parquet(topic).write.json(str(tmp_path / "json"))
    schema = "value string, extra int, kafka_time timestamp, kafka_offset bigint, kafka_partition int"
    stream = spark.readStream.schema(schema).json(str(tmp_path / "json"))
    decoded = jobs.run_log_decode(spark, stream, str(tmp_path / "stream"))
    assert sorted(map(tuple, decoded.select(*expected.columns).collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)
    per_minute = [jobs.run_alerts_per_minute(spark, source, str(tmp_path / name)).count()
                  for source, name in ((topic, "a"), (stream, "b"))]
    assert per_minute[0] == per_minute[1] > 0
    with pytest.raises(ValueError):
        jobs.run_log_decode(spark, spark.read.parquet(topic), str(tmp_path / "batch"))
