"""DuckDB SQL equivalents of this package's queries, used as reference results in tests."""

from loadwright.backfill.queries_sql import EXPECTED_MART
from loadwright.functions.queries_sql import STRIPPED_FIELDS, day_of, either_day_of
from loadwright.operators.queries_sql import FIELDS

_SHARED_MONTHS = """(
SELECT mondate FROM client_mart INTERSECT SELECT snapshot_month FROM client_snapshots)"""

# Expected contents of each partition after compaction. File counts are left unspecified.
LOG_PARTITION_CONTENTS = f"""
SELECT update_month, update_date, count(*) AS log_rows, count(DISTINCT ({FIELDS})) AS payload_count
FROM service_log GROUP BY ALL
"""

LOG_REMOVE_REPLAYED_LOADS = f"""
WITH loads AS (
    SELECT update_ts AS load_ts, lead(update_ts) OVER (ORDER BY update_ts) AS next_ts
    FROM (SELECT DISTINCT update_ts FROM service_log)
), not_repeated AS (
    SELECT update_ts AS load_ts, {FIELDS} FROM service_log
    EXCEPT ALL
    SELECT load_ts, {FIELDS} FROM service_log JOIN loads ON update_ts = next_ts
)
SELECT * FROM service_log
WHERE update_ts NOT IN (SELECT load_ts FROM loads WHERE next_ts <= load_ts + INTERVAL 2 HOUR
                        EXCEPT SELECT load_ts FROM not_repeated)
"""

LOG_ARCHIVE_OLD_DAYS = """
SELECT *, CASE WHEN update_date < '2022-04-02' THEN 'archive' ELSE 'live' END AS tier
FROM service_log
"""

LOG_TYPED_BY_START_MONTH = f"""
WITH typed AS (
    SELECT service, soc,
           CASE WHEN regexp_full_match(client_id, '[0-9]{{1,18}}')
                THEN try_cast(client_id AS BIGINT) END AS client_id,
           {either_day_of("start_date")} AS start_date,
           CASE WHEN expiration_date IS NULL THEN DATE '2099-01-01'
                ELSE {either_day_of("expiration_date")} END AS expiration_date,
           update_ts
    FROM (SELECT {STRIPPED_FIELDS}, update_ts FROM service_log)
)
SELECT *, coalesce(strftime(start_date, '%Y-%m-01'), 'unknown') AS start_month FROM typed
"""

ERASE_DELETED_CLIENTS = f"""
WITH departed AS (
    SELECT DISTINCT record_id::VARCHAR AS departed_id FROM daily_snapshots
    WHERE is_cancel = '1' AND {day_of("delete_date")} <= DATE '2022-10-31'
), mentions AS (
    SELECT 'service_log' AS table_name, update_date AS partition_key, client_id FROM service_log
    UNION ALL
    SELECT 'client_mart', mondate, client_id::VARCHAR FROM client_mart
)
SELECT table_name, partition_key, count(*) AS rows_before, count(departed_id) AS rows_removed,
       count(*) - count(departed_id) AS rows_after
FROM mentions LEFT JOIN departed ON client_id = departed_id
GROUP BY table_name, partition_key
"""

MART_SOURCE_DIFF = f"""
WITH stored AS (
    SELECT *, count(*) OVER (PARTITION BY mondate, client_id) AS copies FROM client_mart
), compared AS (
    SELECT DISTINCT coalesce(e.mondate, s.mondate) AS mondate,
           coalesce(e.client_id, s.client_id) AS client_id,
           CASE WHEN s.mondate IS NULL THEN 'missing'
                WHEN e.mondate IS NULL THEN 'extra'
                WHEN copies > 1 THEN 'doubled'
                WHEN e.bon IS DISTINCT FROM s.bon OR e.create_date IS DISTINCT FROM s.create_date
                     OR e.snapshot_timestamp IS DISTINCT FROM s.snapshot_timestamp THEN 'changed'
           END AS finding,
           coalesce(copies, 0) AS mart_rows, e.bon AS expected_bon,
           e.snapshot_timestamp AS expected_ts
    FROM {EXPECTED_MART} e
    FULL JOIN stored s ON e.mondate = s.mondate AND e.client_id IS NOT DISTINCT FROM s.client_id
)
SELECT * FROM compared WHERE finding IS NOT NULL AND mondate IN {_SHARED_MONTHS}
"""

MART_REFRESH_STALE_MONTHS = f"""
SELECT * FROM client_mart WHERE mondate NOT IN {_SHARED_MONTHS}
UNION ALL
SELECT * FROM {EXPECTED_MART} WHERE mondate IN {_SHARED_MONTHS}
"""

MART_REPAIR_DUPLICATE_KEYS = """
SELECT * FROM client_mart
QUALIFY row_number() OVER (
    PARTITION BY mondate, client_id
    ORDER BY snapshot_timestamp DESC, bon DESC, create_date DESC, delete_date DESC,
             row_number DESC) = 1
"""
