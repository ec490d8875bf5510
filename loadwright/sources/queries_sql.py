"""DuckDB reference SQL that tests use to verify this package's queries."""

from loadwright.operators.queries_sql import SUBSCRIBED

STREAM_SOURCE_TOPICS = f"SELECT * FROM topic_messages WHERE {SUBSCRIBED}"

STREAM_DRAIN = "SELECT * FROM daily_snapshots"

STREAM_RESUME = """
SELECT CASE WHEN msg_ts < '2022-08-01' THEN 1 WHEN msg_ts < '2022-09-01' THEN 2 ELSE 3 END
           AS run_no,
       topic, count(*) AS messages
FROM topic_messages GROUP BY ALL
"""

STREAM_BATCH_SINK = f"""
SELECT topic, msg_partition, count(*) AS messages,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes
FROM topic_messages WHERE {SUBSCRIBED} GROUP BY ALL
"""

STREAM_ALWAYS_ON = "SELECT topic, msg_partition, msg_offset, msg_ts FROM topic_messages"
