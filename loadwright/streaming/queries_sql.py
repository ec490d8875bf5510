"""DuckDB reference SQL that tests use to verify this package's queries."""

from loadwright.backfill.queries_sql import ACTIVE_VERSIONS, EXPECTED_MART
from loadwright.functions.queries_sql import is_month
from loadwright.ingest.queries_sql import STREAMED
from loadwright.operators.queries_sql import SUBSCRIBED

# Expected deduplication output. Omits partition and offset because any duplicate may be retained.
UNIQUE_MESSAGES = f"""
SELECT DISTINCT topic, msg_ts::DATE AS msg_day, msg_key, msg_value
FROM topic_messages WHERE {SUBSCRIBED}
"""

STREAM_HOURLY_SERVICE_COUNTS = f"""
SELECT date_trunc('hour', msg_ts) AS hour_start, service, count(*) AS messages,
       count(*) - count(client_id) AS without_client, max(msg_ts) AS last_msg_ts
FROM {STREAMED} GROUP BY ALL
"""

STREAM_KEY_SESSIONS = f"""
WITH marked AS (
    SELECT *, msg_ts > lag(msg_ts) OVER (PARTITION BY msg_key ORDER BY msg_ts)
                       + INTERVAL 30 MINUTE AS opens
    FROM topic_messages WHERE {SUBSCRIBED} AND msg_key IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY msg_key ORDER BY msg_ts) AS session_no
    FROM marked
)
SELECT msg_key, min(msg_ts) AS session_start, max(msg_ts) AS session_end, count(*) AS messages,
       count(*) - count(msg_value) AS tombstones
FROM numbered GROUP BY msg_key, session_no
"""

STREAM_PARTITION_SILENCES = f"""
SELECT topic, msg_partition, msg_ts AS silent_from,
       lead(msg_ts) OVER (PARTITION BY topic, msg_partition ORDER BY msg_ts) AS resumed_at
FROM (SELECT DISTINCT topic, msg_partition, msg_ts FROM topic_messages WHERE {SUBSCRIBED})
QUALIFY coalesce(resumed_at, max(msg_ts) OVER ()) > msg_ts + INTERVAL 1 HOUR
"""

STREAM_SUBSCRIPTION_UPSERT = f"""
WITH numbered AS (
    SELECT *, rank() OVER (ORDER BY msg_ts, topic, msg_partition, msg_offset) AS place
    FROM {STREAMED}
), last_terms AS (
    SELECT * FROM numbered WHERE client_id IS NOT NULL AND soc IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY client_id, soc ORDER BY place DESC) = 1
)
SELECT client_id, soc, service, start_date, expiration_date, msg_ts
FROM last_terms term
WHERE NOT EXISTS (SELECT 1 FROM numbered later
                  WHERE later.msg_value IS NULL AND later.msg_key = encode(term.client_id)
                    AND later.place > term.place)
"""

STREAM_ENRICH_CLIENTS = f"""
SELECT topic, msg_partition, msg_offset, m.client_id, m.mondate,
       entry.mondate IS NOT NULL AS is_known, bon, create_date
FROM (SELECT *, strftime(msg_ts + INTERVAL 3 HOUR, '%Y-%m-01') AS mondate FROM {STREAMED}) m
LEFT JOIN {EXPECTED_MART} entry
       ON entry.mondate = m.mondate AND entry.client_id::VARCHAR = m.client_id
"""

STREAM_MATCH_TOPICS = f"""
WITH terms AS (
    SELECT DISTINCT topic, msg_partition, msg_offset, client_id, soc, start_date, msg_ts
    FROM {STREAMED} WHERE client_id IS NOT NULL AND soc IS NOT NULL AND start_date IS NOT NULL
)
SELECT o.msg_partition, o.msg_offset, o.client_id, o.soc, o.msg_ts AS order_ts,
       CASE WHEN b.msg_ts <= o.msg_ts + INTERVAL 1 HOUR THEN b.msg_ts END AS confirmed_ts
FROM (SELECT * FROM terms WHERE topic = 'svc.orders') o
ASOF LEFT JOIN (SELECT * FROM terms WHERE topic = 'svc.billing') b
     ON o.client_id = b.client_id AND o.soc = b.soc AND o.start_date = b.start_date
    AND o.msg_ts <= b.msg_ts
"""

STREAM_MONTHLY_MART = f"""
SELECT mondate, client_id, bon, snapshot_timestamp, create_date,
       count(*) OVER (PARTITION BY mondate, client_id) AS active_rows
FROM {ACTIVE_VERSIONS} WHERE {is_month("mondate")}
QUALIFY row_number() OVER (PARTITION BY mondate, client_id
                           ORDER BY snapshot_timestamp DESC, bon DESC, create_date DESC) = 1
"""
