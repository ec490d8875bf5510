"""DuckDB SQL equivalents of this package's queries, used as reference results in tests."""

from loadwright.backfill.queries_sql import ACTIVE_VERSIONS, EXPECTED_MART
from loadwright.functions.queries_sql import day_of, is_month
from loadwright.ingest.queries_sql import STREAMED
from loadwright.operators.queries_sql import BODIES, FIELDS

_UNIQUE_MESSAGES = """(
SELECT DISTINCT topic, msg_partition, msg_offset, msg_ts, octet_length(msg_value) AS body_bytes
FROM topic_messages)"""

_MONTHLY_VERSIONS = f"""(
SELECT *, try_cast(mondate AS DATE) AS month_start FROM {ACTIVE_VERSIONS}
WHERE client_id IS NOT NULL AND {is_month("mondate")})"""

_CLIENT_STATES = """(
SELECT * FROM client_snapshots
WHERE record_id IS NOT NULL AND snapshot_timestamp IS NOT NULL AND is_cancel IN ('0', '1')
QUALIFY row_number() OVER (PARTITION BY record_id, snapshot_timestamp
                           ORDER BY is_cancel DESC, bon DESC) = 1)"""

_TERMS = f"""(
SELECT * FROM (
    SELECT *, {day_of("start_date")} AS first_day,
           if(expiration_date IS NULL, DATE '2099-01-01', {day_of("expiration_date")}) AS last_day
    FROM service_log)
WHERE client_id IS NOT NULL AND first_day <= last_day)"""

_LOAD_DAYS = """(
SELECT unnest(generate_series(min(update_ts)::DATE, max(update_ts)::DATE, INTERVAL 1 DAY))::DATE
           AS load_day
FROM service_log)"""

COMPACT_TOPIC = """
SELECT topic, msg_partition, msg_offset, msg_key, msg_value, msg_ts
FROM topic_messages WHERE msg_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY topic, msg_partition, msg_key ORDER BY msg_offset DESC) = 1
    AND msg_value IS NOT NULL
"""

OFFSET_GAPS = f"""
SELECT topic, msg_partition, msg_offset + 1 AS first_missing,
       lead(msg_offset) OVER along - 1 AS last_missing,
       lead(msg_offset) OVER along - msg_offset - 1 AS missing_count,
       msg_ts AS before_ts, lead(msg_ts) OVER along AS after_ts
FROM {_UNIQUE_MESSAGES}
WINDOW along AS (PARTITION BY topic, msg_partition ORDER BY msg_offset)
QUALIFY missing_count > 0
"""

LATE_MESSAGE_PROFILE = f"""
WITH timed AS (
    SELECT *, epoch_us(max(msg_ts) OVER (PARTITION BY topic, msg_partition ORDER BY msg_offset))
              - epoch_us(msg_ts) AS late_us
    FROM {_UNIQUE_MESSAGES}
)
SELECT topic, msg_ts::DATE AS msg_day, count(*) AS messages,
       count(*) FILTER (late_us > 0) AS late_messages,
       count(*) FILTER (late_us > 60_000_000) AS over_minute,
       count(*) FILTER (late_us > 3_600_000_000) AS over_hour,
       count(*) FILTER (late_us > 86_400_000_000) AS over_day,
       max(late_us) // 1000 AS max_late_ms
FROM timed GROUP BY topic, msg_day
"""

CONSUMER_LAG = f"""
WITH positions AS (
    SELECT consumer_group, topic, msg_partition, arg_max(next_offset, batch_id) AS next_offset
    FROM consumer_commits GROUP BY ALL
), marked AS (
    SELECT *, coalesce(msg_offset >= next_offset, true) AS pending
    FROM {_UNIQUE_MESSAGES}
    JOIN (SELECT DISTINCT consumer_group, topic FROM consumer_commits) USING (topic)
    LEFT JOIN positions USING (consumer_group, topic, msg_partition)
)
SELECT consumer_group, topic, msg_partition, next_offset,
       count(*) FILTER (pending) AS pending_messages,
       coalesce(sum(body_bytes) FILTER (pending), 0)::BIGINT AS pending_bytes,
       min(msg_ts) FILTER (pending) AS oldest_pending_ts
FROM marked GROUP BY consumer_group, topic, msg_partition, next_offset
"""

COMMITTED_BATCH_SIZES = f"""
WITH batches AS (
    SELECT *, lag(next_offset) OVER (PARTITION BY consumer_group, topic, msg_partition
                                     ORDER BY batch_id) AS from_offset
    FROM consumer_commits
)
SELECT consumer_group, batch_id, b.topic, b.msg_partition, from_offset, next_offset,
       count(msg_offset) AS messages, coalesce(sum(body_bytes), 0)::BIGINT AS value_bytes,
       coalesce(next_offset < from_offset, false) AS is_rewind
FROM batches b
LEFT JOIN {_UNIQUE_MESSAGES} m
       ON m.topic = b.topic AND m.msg_partition = b.msg_partition AND msg_offset < next_offset
      AND msg_offset >= coalesce(from_offset, -9223372036854775807)
GROUP BY consumer_group, batch_id, b.topic, b.msg_partition, from_offset, next_offset
"""

PAYLOAD_FIELD_CENSUS = f"""
WITH objects AS (
    SELECT topic, msg_ts, json_keys(body) AS names, json_type(body, '$.*') AS kinds
    FROM {BODIES} WHERE body IS NOT NULL
), fields AS (
    SELECT *, unnest(list_distinct(names)) AS field_name FROM objects
)
SELECT topic, field_name,
       CASE kinds[-list_position(list_reverse(names), field_name)]
            WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
            WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS json_type,
       count(*) AS messages, min(msg_ts) AS first_seen, max(msg_ts) AS last_seen,
       list_contains(string_split('{FIELDS}', ', '), field_name) AS is_declared
FROM fields GROUP BY 1, 2, 3
"""

LOG_DISTINCT_PAYLOADS = f"""
SELECT {FIELDS}, count(*) AS copies, count(DISTINCT update_ts) AS loads,
       min(update_ts) AS first_update_ts, max(update_ts) AS last_update_ts
FROM service_log GROUP BY ALL
"""

LOG_VOLUME_ROLLUP = f"""
SELECT CASE grouping(update_month, update_date, service)
            WHEN 0 THEN 'service' WHEN 1 THEN 'day' WHEN 3 THEN 'month' ELSE 'all' END AS grain,
       update_month, update_date, service, count(*) AS log_rows,
       count(*) FILTER (is_blank) AS blank_rows, count(DISTINCT client_id) AS client_count
FROM (SELECT *, coalesce({FIELDS}) IS NULL AS is_blank FROM service_log)
GROUP BY ROLLUP (update_month, update_date, service)
"""

LOG_LOAD_CALENDAR = f"""
WITH days AS (
    SELECT load_day, count(DISTINCT update_ts) AS loads, count(update_ts) AS log_rows
    FROM {_LOAD_DAYS} LEFT JOIN service_log ON update_ts::DATE = load_day GROUP BY load_day
)
SELECT *, CASE loads WHEN 0 THEN 'missing' WHEN 1 THEN 'single' ELSE 'several' END AS status,
       median(log_rows) OVER (ORDER BY load_day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
           AS usual_rows,
       log_rows / nullif(usual_rows, 0) AS volume_ratio
FROM days
"""

LOG_COLUMN_PROFILE = f"""
WITH cells AS (
    SELECT update_month, unnest(string_split('{FIELDS}', ', ')) AS field_name,
           unnest([{FIELDS}]) AS cell
    FROM service_log
), counted AS (
    SELECT *, count(cell) OVER (PARTITION BY update_month, field_name, cell) AS copies FROM cells
)
SELECT update_month, field_name, count(*) AS log_rows, count(*) - count(cell) AS null_rows,
       count(*) FILTER (cell = '') AS empty_rows,
       count(*) FILTER (cell LIKE ' %' OR cell LIKE '% ') AS padded_rows,
       count(DISTINCT cell) AS distinct_values, max(length(cell))::INT AS max_length,
       first(cell ORDER BY copies DESC, cell) AS top_value
FROM counted GROUP BY update_month, field_name
"""

TOP_SOCS_PER_MONTH = """
SELECT update_month, service,
       row_number() OVER (PARTITION BY update_month, service
                          ORDER BY count(DISTINCT client_id) DESC, soc)::INT AS place,
       soc, count(DISTINCT client_id) AS client_count
FROM service_log WHERE service IS NOT NULL AND soc IS NOT NULL AND client_id IS NOT NULL
GROUP BY update_month, service, soc
QUALIFY place <= 3
"""

INGEST_AND_BACKFILL_COVERAGE = f"""
SELECT update_month, service, count(*) AS log_rows, count(mondate) AS matched_rows,
       count(DISTINCT m.client_id) FILTER (mondate IS NOT NULL) AS matched_clients,
       count(DISTINCT m.client_id) FILTER (mondate IS NULL) AS unknown_clients
FROM (SELECT *, strftime(msg_ts + INTERVAL 3 HOUR, '%Y-%m-01') AS update_month FROM {STREAMED}) m
LEFT JOIN {EXPECTED_MART} entry ON mondate = update_month AND entry.client_id::VARCHAR = m.client_id
GROUP BY update_month, service
"""

SNAPSHOT_QUALITY_REPORT = f"""
SELECT snapshot_month, coalesce({is_month("snapshot_month")}, false) AS is_valid_month,
       count(*) AS source_rows,
       count(*) - count(DISTINCT (record_id, bon, snapshot_timestamp, create_date, is_cancel))
           AS repeated_rows,
       count(*) - count(record_id) AS null_ids,
       count(*) - count(snapshot_timestamp) AS null_timestamps,
       count(*) FILTER (is_cancel IS NULL OR is_cancel NOT IN ('0', '1')) AS odd_flags,
       count(*) FILTER ({is_month("snapshot_month")}
                        AND strftime(snapshot_timestamp, '%Y-%m-01') <> snapshot_month)
           AS outside_month,
       count(*) FILTER (create_date > snapshot_timestamp::DATE) AS created_later
FROM client_snapshots GROUP BY snapshot_month
"""

SNAPSHOT_DOUBTFUL_WINNERS = f"""
WITH winners AS (
    SELECT DISTINCT * FROM {ACTIVE_VERSIONS} WHERE mondate IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY mondate, client_id ORDER BY snapshot_timestamp DESC) = 1
), entries AS (
    SELECT mondate, client_id, snapshot_timestamp AS latest_active_ts, count(*) AS tied_versions
    FROM winners GROUP BY ALL
), marked AS (
    SELECT *, EXISTS (
        SELECT 1 FROM client_snapshots
        WHERE snapshot_month = mondate AND record_id IS NOT DISTINCT FROM client_id
          AND is_cancel = '1' AND snapshot_timestamp > coalesce(latest_active_ts, '-infinity')
    ) AS cancelled_later
    FROM entries
)
SELECT * FROM marked WHERE tied_versions > 1 OR cancelled_later
"""

CLIENT_HISTORY_INTERVALS = f"""
WITH changes AS (
    SELECT record_id AS client_id, snapshot_timestamp AS valid_from, bon, is_cancel
    FROM {_CLIENT_STATES}
    WINDOW in_time AS (PARTITION BY record_id ORDER BY snapshot_timestamp)
    QUALIFY bon IS DISTINCT FROM lag(bon) OVER in_time
         OR is_cancel IS DISTINCT FROM lag(is_cancel) OVER in_time
)
SELECT client_id, valid_from,
       coalesce(lead(valid_from) OVER onwards, TIMESTAMP '2099-01-01') AS valid_to,
       bon, is_cancel, lead(valid_from) OVER onwards IS NULL AS is_current
FROM changes WINDOW onwards AS (PARTITION BY client_id ORDER BY valid_from)
"""

CLIENT_ACTIVE_SPELLS = f"""
WITH months AS (
    SELECT DISTINCT client_id, mondate, month_start FROM {_MONTHLY_VERSIONS}
), anchored AS (
    SELECT *, month_start - to_months(
                  row_number() OVER (PARTITION BY client_id ORDER BY mondate)::INT) AS anchor
    FROM months
)
SELECT client_id, min(mondate) AS first_month, max(mondate) AS last_month,
       count(*)::INT AS month_count,
       CASE WHEN max(mondate) = (SELECT max(mondate) FROM months) THEN '2099-01-01'
            ELSE strftime(max(month_start) + INTERVAL 1 MONTH, '%Y-%m-%d') END AS delete_date
FROM anchored GROUP BY client_id, anchor
"""

MONTHLY_CLIENT_CHANGES = f"""
WITH present AS (
    SELECT client_id, month_start, bon, min(month_start) OVER (PARTITION BY client_id) AS debut
    FROM {_MONTHLY_VERSIONS}
    QUALIFY row_number() OVER (PARTITION BY client_id, mondate
                               ORDER BY snapshot_timestamp DESC, bon DESC) = 1
), month_before AS (
    SELECT * REPLACE ((month_start + INTERVAL 1 MONTH)::DATE AS month_start) FROM present
)
SELECT strftime(month_start, '%Y-%m-01') AS mondate, client_id,
       CASE WHEN is_now.debut IS NULL THEN 'left' WHEN is_now.debut = month_start THEN 'joined'
            WHEN was.debut IS NULL THEN 'returned'
            WHEN was.bon IS DISTINCT FROM is_now.bon THEN 'moved' END AS change_kind,
       was.bon AS old_bon, is_now.bon AS new_bon
FROM present is_now FULL JOIN month_before was USING (client_id, month_start)
WHERE change_kind IS NOT NULL AND month_start > (SELECT min(month_start) FROM present)
  AND month_start <= (SELECT max(month_start) FROM present)
"""

COHORT_RETENTION = f"""
WITH members AS (
    SELECT *, min(create_date) OVER (PARTITION BY client_id) AS cohort_month
    FROM {_MONTHLY_VERSIONS}
), sized AS (
    SELECT *, count(DISTINCT client_id) OVER (PARTITION BY cohort_month) AS cohort_clients
    FROM members
)
SELECT cohort_month, mondate, count(DISTINCT client_id) AS active_clients, cohort_clients,
       active_clients / cohort_clients AS active_share
FROM sized GROUP BY cohort_month, mondate, cohort_clients
"""

LINKED_CLIENT_GROUPS = """
WITH RECURSIVE accounts AS (
    SELECT DISTINCT record_id, bon FROM client_snapshots WHERE record_id IS NOT NULL
), links AS (
    SELECT DISTINCT a.record_id AS here, b.record_id AS there
    FROM accounts a JOIN accounts b USING (bon) WHERE bon <> ''
), reachable(client_id, member) AS (
    SELECT record_id, record_id FROM accounts
    UNION
    SELECT client_id, there FROM reachable JOIN links ON member = here
)
SELECT client_id, min(member) AS group_id, count(*) AS group_size FROM reachable GROUP BY client_id
"""

LOG_CLIENT_AS_OF = f"""
SELECT client_id, soc, start_date, update_ts, bon, is_cancel, snapshot_timestamp
FROM service_log ASOF LEFT JOIN {_CLIENT_STATES}
     ON client_id = record_id::VARCHAR AND update_ts - INTERVAL 3 HOUR >= snapshot_timestamp
"""

SUBSCRIPTION_SPANS = f"""
WITH marked AS (
    SELECT *, first_day > max(last_day) OVER (
                  PARTITION BY client_id, soc ORDER BY first_day, last_day
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) + 1 AS opens
    FROM (SELECT DISTINCT client_id, soc, first_day, last_day FROM {_TERMS} WHERE soc IS NOT NULL)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (
                  PARTITION BY client_id, soc ORDER BY first_day, last_day) AS span_no
    FROM marked
)
SELECT client_id, soc, min(first_day) AS span_start, max(last_day) AS span_end,
       count(*) AS term_count
FROM numbered GROUP BY client_id, soc, span_no
"""

DAILY_ACTIVE_SUBSCRIBERS = f"""
SELECT load_day AS active_day, service, count(DISTINCT client_id) AS subscribers
FROM {_TERMS} JOIN {_LOAD_DAYS} ON load_day BETWEEN first_day AND last_day
WHERE service IS NOT NULL GROUP BY ALL
"""

RENEWAL_RATES = f"""
WITH terms AS (
    SELECT DISTINCT client_id, soc, first_day, last_day FROM {_TERMS}
    WHERE soc IS NOT NULL AND expiration_date IS NOT NULL
), marked AS (
    SELECT *, EXISTS (
        SELECT 1 FROM terms later
        WHERE later.client_id = term.client_id AND later.soc = term.soc
          AND later.first_day > term.first_day
          AND later.first_day BETWEEN term.last_day - 7 AND term.last_day + 7
    ) AS renewed
    FROM terms term WHERE last_day <= (SELECT max(update_ts)::DATE - 7 FROM service_log)
)
SELECT soc, date_trunc('month', last_day)::DATE AS expiry_month, count(*) AS expired_terms,
       count(*) FILTER (renewed) AS renewed_terms, renewed_terms / expired_terms AS renewal_rate
FROM marked GROUP BY soc, expiry_month
"""

SOC_SWITCHES = f"""
WITH starts AS (
    SELECT DISTINCT client_id, service, soc, {day_of("start_date")} AS first_day FROM service_log
    WHERE client_id IS NOT NULL AND service IS NOT NULL AND soc IS NOT NULL
      AND first_day IS NOT NULL
), steps AS (
    SELECT client_id, service, soc AS to_soc,
           lag(soc) OVER (PARTITION BY client_id, service ORDER BY first_day, soc) AS from_soc
    FROM starts
)
SELECT service, from_soc, to_soc, count(*) AS switches, count(DISTINCT client_id) AS client_count,
       count(*) / sum(count(*)) OVER (PARTITION BY service, from_soc) AS switch_share
FROM steps WHERE from_soc <> to_soc GROUP BY service, from_soc, to_soc
"""

FREQUENT_SOC_BUNDLES = """
WITH holdings AS (
    SELECT DISTINCT client_id, soc FROM service_log WHERE client_id IS NOT NULL AND soc IS NOT NULL
), shares AS (
    SELECT *, count(DISTINCT client_id) OVER () AS baskets,
           count(*) OVER (PARTITION BY soc) / count(DISTINCT client_id) OVER () AS held_share
    FROM holdings
), pairs AS (
    SELECT client_id, a.baskets, a.soc AS soc_a, b.soc AS soc_b, NULL::VARCHAR AS soc_c,
           a.held_share * b.held_share AS chance
    FROM shares a JOIN shares b USING (client_id) WHERE a.soc < b.soc
), triples AS (
    SELECT client_id, c.baskets, soc_a, soc_b, soc AS soc_c, chance * held_share AS chance
    FROM pairs JOIN shares c USING (client_id) WHERE soc_b < soc
)
SELECT soc_a, soc_b, soc_c, count(*) AS client_count, count(*) / baskets / chance AS lift
FROM (SELECT * FROM pairs UNION ALL SELECT * FROM triples)
GROUP BY soc_a, soc_b, soc_c, baskets, chance
HAVING count(*) >= 5 AND count(*) * 200 >= baskets
"""
