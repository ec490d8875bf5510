"""DuckDB SQL equivalents of this package's queries, used as reference results in tests."""

from collections.abc import Callable

from loadwright.functions.queries_sql import day_of, either_day_of
from loadwright.operators.queries_sql import FIELDS, PARSED, SUBSCRIBED

STREAMED = f"(SELECT * FROM {PARSED} WHERE {SUBSCRIBED})"


def _load_timestamps_sql(run_time_expr: str) -> str:
    return f"""date_trunc('second', ({run_time_expr})::TIMESTAMP) + INTERVAL 3 HOUR AS update_ts,
       strftime(update_ts, '%Y-%m-01') AS update_month,
       strftime(update_ts, '%Y-%m-%d') AS update_date"""


def _validation_status_sql(client_id_expr: str, to_date: Callable[[str], str]) -> str:
    return f"""CASE WHEN msg_value IS NULL THEN 'tombstone'
            WHEN body IS NULL THEN 'malformed'
            WHEN regexp_full_match({client_id_expr}, '[0-9]{{1,18}}') IS NOT TRUE THEN 'bad_client'
            WHEN {to_date("start_date")} IS NULL THEN 'bad_start'
            WHEN expiration_date IS NULL OR {to_date("expiration_date")} >= {to_date("start_date")}
                THEN 'accepted'
            ELSE 'bad_expiration' END"""


_SCHEDULED_RUN_TIME = """CASE WHEN msg_ts < '2022-07-31 21:00:00.900' THEN '2022-07-31 21:00:00.900'
                           WHEN msg_ts < '2022-09-01 03:00:00' THEN '2022-09-01 03:00:00'
                           ELSE '2022-10-01 03:00:00' END"""
_RESTARTED_RUN_TIME = (
    "if(msg_ts < '2022-08-16 03:00:00', '2022-08-16 03:00', '2022-10-01 03:00')"
)
_SCHEMA_EVOLUTION_RUN_TIME = (
    "if(msg_ts < '2022-09-01 03:00:00', '2022-09-01 03:00', '2022-10-01 03:00')"
)

# Expected log rows for a run on the system clock, excluding the load timestamps.
LOGGED_PAYLOADS = f"SELECT {FIELDS} FROM {STREAMED}"

INGEST_LOG_SCHEDULED_RUNS = f"""
SELECT * FROM service_log
UNION ALL
SELECT {FIELDS}, {_load_timestamps_sql(_SCHEDULED_RUN_TIME)} FROM {STREAMED}
"""

INGEST_LOG_CRASH_RESTART = (
    f"SELECT {FIELDS}, {_load_timestamps_sql(_RESTARTED_RUN_TIME)} FROM {STREAMED}"
)

INGEST_LOG_ALWAYS_ON = (
    f"SELECT {FIELDS}, {_load_timestamps_sql('msg_ts')} FROM {STREAMED}"
)

INGEST_WIDENED_SCHEMA = f"""
SELECT {FIELDS}, CASE WHEN msg_ts >= '2022-09-01 03:00:00' THEN channel END AS channel,
       {_load_timestamps_sql(_SCHEMA_EVOLUTION_RUN_TIME)}
FROM {STREAMED}
"""

INGEST_WITH_QUARANTINE = f"""
SELECT topic, msg_partition, msg_offset, client_id, {_validation_status_sql("client_id", day_of)} AS verdict
FROM {STREAMED}
"""

QUARANTINE_RELEASE = f"""
SELECT topic, msg_partition, msg_offset, {FIELDS},
       {_validation_status_sql("trim(client_id, ' ')", either_day_of)} AS verdict,
       CASE WHEN {_validation_status_sql("client_id", day_of)} = 'accepted' THEN '2022-10-01'
            WHEN verdict = 'accepted' THEN '2022-10-02' END AS update_date
FROM {STREAMED}
"""

INGEST_FROM_SAVED_OFFSETS = f"""
WITH starts AS (
    SELECT topic, msg_partition, arg_max(next_offset, batch_id) AS next_offset
    FROM consumer_commits WHERE consumer_group = 'log_loader' GROUP BY ALL
)
SELECT DISTINCT topic, msg_partition, msg_offset, {FIELDS}
FROM {STREAMED} LEFT JOIN starts USING (topic, msg_partition)
WHERE next_offset IS NULL OR msg_offset >= next_offset
"""

INGEST_NEW_PAYLOADS_ONLY = f"""
SELECT *, {_load_timestamps_sql("'2022-10-01 03:00:00'")}
FROM ({LOGGED_PAYLOADS} EXCEPT SELECT {FIELDS} FROM service_log)
"""

INGEST_CATCH_UP_JOURNAL = f"""
SELECT topic, msg_partition, count(*) AS rows_loaded,
       count(*) FILTER (coalesce({FIELDS}) IS NULL) AS blank_rows,
       min(msg_offset) AS first_offset, max(msg_offset) + 1 AS next_offset
FROM {STREAMED} GROUP BY topic, msg_partition
"""
