"""The topic jobs restated in DuckDB SQL over the whole topic tables.

A streaming job that has consumed the whole topic must hold exactly what
these batch queries return (``log_messages`` and ``flight_changes`` read as
tables), written independently of the Spark code.
"""

_VALID_LOG = """
value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'
AND json_type(value, '$.api') = 'VARCHAR' AND json_type(value, '$.status') = 'VARCHAR'
AND json_type(value, '$.tempo_resposta_ms') IN ('UBIGINT', 'BIGINT')
"""

_DECODED = f"""
SELECT kafka_partition, kafka_offset, kafka_time, value ->> '$.api' AS api,
       value ->> '$.status' AS status,
       CAST(value ->> '$.tempo_resposta_ms' AS BIGINT) AS tempo_resposta_ms,
       try_strptime(value ->> '$.timestamp', '%Y-%m-%d %H:%M:%S') AS event_time
FROM log_messages WHERE {_VALID_LOG}
"""

LOG_STREAM_DECODE_SQL = f"""
SELECT kafka_partition, kafka_offset, api, status, tempo_resposta_ms, event_time
FROM ({_DECODED})
"""

_LABEL = ("CASE WHEN status = 'ERRO' OR tempo_resposta_ms > 2000 THEN 'ALERTA' ELSE 'OK' END")

LOG_ALERT_STREAM_SQL = f"""
SELECT kafka_partition, kafka_offset, api, status, tempo_resposta_ms, {_LABEL} AS label
FROM ({_DECODED})
"""

CRITICAL_ERROR_STREAM_SQL = f"""
SELECT kafka_partition, kafka_offset, api, status, tempo_resposta_ms, event_time
FROM ({_DECODED}) WHERE status = 'ERRO'
"""

LOG_ARCHIVE_PARSED_SQL = f"""
SELECT kafka_partition, kafka_offset, timezone('UTC', kafka_time) AS kafka_time, api, status,
       tempo_resposta_ms, event_time, CAST(timezone('UTC', kafka_time) AS DATE) AS archive_date
FROM ({_DECODED})
"""

LOG_ARCHIVE_RAW_SQL = """
SELECT kafka_partition, kafka_offset, timezone('UTC', kafka_time) AS kafka_time, value
FROM log_messages
"""

LOG_STREAM_FAN_OUT_SQL = f"""
SELECT 'monitoring' AS consumer, kafka_partition, CAST(count(*) AS BIGINT) AS messages
FROM ({_DECODED}) GROUP BY kafka_partition
UNION ALL
SELECT 'archive', kafka_partition, CAST(count(*) AS BIGINT) FROM log_messages
GROUP BY kafka_partition
"""

LOG_ALERTS_PER_MINUTE_SQL = f"""
SELECT api, date_trunc('minute', event_time) AS window_start,
       CAST(count(*) AS BIGINT) AS messages,
       CAST(count(*) FILTER (WHERE {_LABEL} = 'ALERTA') AS BIGINT) AS alerts,
       CAST(count(*) FILTER (WHERE status = 'ERRO') AS BIGINT) AS errors,
       max(tempo_resposta_ms) AS max_latency_ms
FROM ({_DECODED}) WHERE event_time IS NOT NULL GROUP BY ALL
"""


def _image(name: str) -> str:
    img = f"json_extract(p, '$.{name}')"
    return f"""CASE WHEN json_type({img}) = 'OBJECT' AND len(json_keys({img})) > 0 THEN struct_pack(
  id := TRY_CAST({img} ->> '$.id' AS BIGINT), voo_id := TRY_CAST({img} ->> '$.voo_id' AS BIGINT),
  timestamp := TRY_CAST({img} ->> '$.timestamp' AS BIGINT), evento := {img} ->> '$.evento',
  observacoes := {img} ->> '$.observacoes') END"""


FLIGHT_CDC_UNWRAP_SQL = f"""
SELECT kafka_partition, kafka_offset, p ->> '$.op' AS op, {_image('before')} AS before,
       {_image('after')} AS after,
       p ->> '$.source.connector' AS source_connector, p ->> '$.source.db' AS source_db,
       p ->> '$.source.schema' AS source_schema, p ->> '$.source.table' AS source_table,
       TRY_CAST(p ->> '$.source.lsn' AS BIGINT) AS lsn
FROM (SELECT kafka_partition, kafka_offset, json_extract(value, '$.payload') AS p
      FROM flight_changes
      WHERE value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT')
WHERE json_type(p) = 'OBJECT' AND len(json_keys(p)) > 0
"""

FLIGHT_EVENTS_CURRENT_STATE_SQL = f"""
WITH u AS ({FLIGHT_CDC_UNWRAP_SQL}),
ch AS (
  SELECT after.id AS id, op, lsn, after.voo_id AS voo_id,
         make_timestamp(after.timestamp) AS event_time, after.evento AS evento,
         after.observacoes AS observacoes
  FROM u WHERE op IN ('c', 'r', 'u') AND after IS NOT NULL
  UNION ALL
  SELECT before.id, op, lsn, NULL, NULL, NULL, NULL FROM u WHERE op = 'd'
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY lsn DESC) AS rn
  FROM ch WHERE id IS NOT NULL
)
SELECT id, voo_id, event_time, evento, observacoes, lsn FROM ranked WHERE rn = 1 AND op <> 'd'
"""

FLIGHT_EVENT_HISTORY_SQL = f"""
WITH u AS ({FLIGHT_CDC_UNWRAP_SQL}),
ch AS (
  SELECT DISTINCT ON (id, u.lsn) CASE WHEN op = 'd' THEN before.id ELSE after.id END AS id, u.lsn, op, after,
         make_timestamp(CAST(json_extract(m.value, '$.payload.source.ts_ms') AS BIGINT) * 1000) AS valid_from
  FROM u JOIN flight_changes m USING (kafka_partition, kafka_offset)
  WHERE u.lsn IS NOT NULL AND id IS NOT NULL AND (op = 'd' OR (op IN ('c', 'r', 'u') AND after IS NOT NULL))
), followed AS (
  SELECT *, lead(valid_from) OVER w AS valid_to, lead(lsn) OVER w IS NULL AS is_current
  FROM ch WINDOW w AS (PARTITION BY id ORDER BY lsn)
)
SELECT id, lsn, after.voo_id AS voo_id, make_timestamp(after.timestamp) AS event_time, after.evento AS evento,
       after.observacoes AS observacoes, valid_from, valid_to, is_current
FROM followed WHERE op <> 'd'
"""
