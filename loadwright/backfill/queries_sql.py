"""DuckDB SQL equivalents of this package's queries, used as references in tests.

DuckDB sorts nulls last in both directions, so non-null values rank first in descending order.
"""

from loadwright.functions.queries_sql import day_of, is_month

REQUESTED_MONTHS_SQL = (
    "'2022-04-01', '2022-05-01', '2022-06-01', '2022-07-01', '2022-08-01'"
)

ACTIVE_VERSIONS = """(
SELECT record_id AS client_id, bon, snapshot_timestamp,
       date_trunc('month', create_date)::DATE AS create_date, snapshot_month AS mondate
FROM client_snapshots WHERE is_cancel = '0')"""

# Expected mart rows for all periods, computed from the current source data.
EXPECTED_MART = f"""(
SELECT client_id, bon, snapshot_timestamp, create_date, '2099-01-01' AS delete_date,
       1 AS row_number, mondate
FROM {ACTIVE_VERSIONS}
QUALIFY row_number() OVER (PARTITION BY mondate, client_id
                           ORDER BY snapshot_timestamp DESC, bon DESC, create_date DESC) = 1)"""

LATEST_SNAPSHOT = (
    f"SELECT * FROM {EXPECTED_MART} WHERE mondate IN ({REQUESTED_MONTHS_SQL})"
)

NUMBER_VERSIONS = f"""
SELECT mondate, client_id,
       row_number() OVER (PARTITION BY mondate, client_id
                          ORDER BY snapshot_timestamp DESC, bon DESC, create_date DESC)::INT
           AS row_number,
       bon, snapshot_timestamp, create_date
FROM (SELECT DISTINCT * FROM {ACTIVE_VERSIONS} WHERE mondate IS NOT NULL)
"""

PARTITION_COUNTS = f"""
WITH periods AS (
    SELECT snapshot_month AS period FROM client_snapshots
    UNION SELECT mondate FROM client_mart
    UNION SELECT unnest([{REQUESTED_MONTHS_SQL}])
), counted AS (
    SELECT period AS mondate,
           (SELECT count(*) FROM client_snapshots
            WHERE snapshot_month IS NOT DISTINCT FROM period) AS source_rows,
           (SELECT count(*) FROM client_snapshots
            WHERE snapshot_month IS NOT DISTINCT FROM period AND is_cancel = '0') AS active_rows,
           (SELECT count(*) FROM client_mart m WHERE m.mondate = period) AS target_rows
    FROM periods
)
SELECT *, coalesce(mondate IN ({REQUESTED_MONTHS_SQL}), false) AS is_requested, target_rows > 0 AS is_loaded
FROM counted
"""

BACKFILL_MISSING_MONTHS = f"""
SELECT * FROM client_mart
UNION ALL
{LATEST_SNAPSHOT} AND mondate NOT IN (SELECT mondate FROM client_mart)
"""

BACKFILL_NEW_MART = f"""
SELECT mondate, CASE WHEN count(delete_date) > 0 THEN 'loaded' ELSE 'empty' END AS status,
       count(delete_date) AS rows_written
FROM (SELECT unnest([{REQUESTED_MONTHS_SQL}]) AS mondate) LEFT JOIN {EXPECTED_MART} USING (mondate)
GROUP BY mondate
"""

BACKFILL_PREVIOUS_MONTH = f"""
SELECT * FROM {EXPECTED_MART}
WHERE mondate IN ('2021-12-01', '2022-02-01', '2022-09-01')
  AND mondate NOT IN (SELECT mondate FROM client_mart)
"""

BACKFILL_HISTORY_RESTART = f"""
SELECT * FROM {EXPECTED_MART} WHERE {is_month("mondate")} AND mondate >= '2022-01-01'
"""

BACKFILL_RUN_REPORT = f"""
WITH months AS (
    SELECT strftime(DATE '2021-12-01' + to_months(step::INT), '%Y-%m-%d') AS period
    FROM range(12) steps(step)
), counted AS (
    SELECT period, (SELECT count(*) FROM client_mart WHERE mondate = period) AS stored,
           (SELECT count(*) FROM {EXPECTED_MART} WHERE mondate = period) AS fresh
    FROM months
), runs AS (
    SELECT 1 AS run_no, period, stored AS rows_found, fresh FROM counted
    UNION ALL
    SELECT 2, period, CASE WHEN stored > 0 THEN stored ELSE fresh END, fresh FROM counted
)
SELECT run_no, period AS mondate,
       CASE WHEN rows_found > 0 THEN 'skipped' WHEN fresh > 0 THEN 'loaded' ELSE 'empty' END
           AS status,
       rows_found, CASE WHEN rows_found > 0 THEN 0 ELSE fresh END AS rows_written
FROM runs
"""

BACKFILL_DAILY = f"""
WITH days AS (
    SELECT DATE '2022-10-01' + step::INT AS calendar_day FROM range(36) steps(step)
), versions AS (
    SELECT record_id AS client_id, bon, snapshot_timestamp,
           date_trunc('month', {day_of("create_date")})::DATE AS created,
           delete_date AS raw_delete_date, strftime(calendar_day, '%Y-%m-%d') AS load_day,
           calendar_day <= DATE '2022-10-31'
               AND coalesce(snapshot_timestamp < '2022-11-01', true) AS in_first_run
    FROM daily_snapshots JOIN days ON snapshot_day = strftime(calendar_day, '%Y%m%d')
    WHERE is_cancel = '0'
), loaded AS (
    SELECT * FROM versions
    QUALIFY in_first_run OR NOT bool_or(in_first_run) OVER (PARTITION BY load_day)
)
SELECT client_id, bon, snapshot_timestamp, created AS create_date,
       coalesce(raw_delete_date, '2099-01-01') AS delete_date, 1 AS row_number, load_day
FROM loaded
QUALIFY row_number() OVER (
    PARTITION BY load_day, client_id
    ORDER BY snapshot_timestamp DESC, raw_delete_date DESC, bon DESC, created DESC) = 1
"""

MART_CARRY_FORWARD = f"""
SELECT mondate, record_id AS client_id, bon, snapshot_timestamp, snapshot_month AS source_month
FROM client_snapshots JOIN (SELECT unnest([{REQUESTED_MONTHS_SQL}]) AS mondate) ON snapshot_month <= mondate
WHERE record_id IS NOT NULL AND is_cancel IN ('0', '1') AND {is_month("snapshot_month")}
QUALIFY is_cancel = '0' AND row_number() OVER (
    PARTITION BY mondate, record_id
    ORDER BY snapshot_month DESC, snapshot_timestamp DESC, is_cancel DESC, bon DESC) = 1
"""

CLIENT_CURRENT_MERGE = """
SELECT record_id AS client_id, bon, snapshot_timestamp, origin
FROM (
    SELECT record_id, bon, snapshot_timestamp, is_cancel, 'monthly' AS origin FROM client_snapshots
    UNION ALL
    SELECT record_id, bon, snapshot_timestamp, is_cancel, 'daily' FROM daily_snapshots
)
WHERE record_id IS NOT NULL AND snapshot_timestamp IS NOT NULL AND is_cancel IN ('0', '1')
QUALIFY is_cancel = '0' AND row_number() OVER (
    PARTITION BY record_id ORDER BY snapshot_timestamp DESC, is_cancel DESC, bon DESC, origin) = 1
"""
