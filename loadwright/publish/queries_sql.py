"""DuckDB reference queries that the tests compare this package's results against."""

from loadwright.operators.queries_sql import FIELDS

CLIENT_PROFILES = """
WITH totals AS (
    SELECT client_id, count(*) AS log_rows, max(update_ts) AS last_update_ts
    FROM service_log GROUP BY client_id
), held AS (
    SELECT client_id,
           list(struct_pack(soc, service, start_date, expiration_date) ORDER BY soc) AS offers
    FROM (SELECT * FROM service_log WHERE soc IS NOT NULL
          QUALIFY row_number() OVER (
              PARTITION BY client_id, soc
              ORDER BY update_ts DESC, start_date DESC, expiration_date DESC, service DESC) = 1)
    GROUP BY client_id
), listed AS (
    SELECT client_id::VARCHAR AS client_id,
           list(struct_pack(mondate, bon) ORDER BY mondate) AS months
    FROM (SELECT * FROM client_mart
          QUALIFY row_number() OVER (
              PARTITION BY client_id, mondate ORDER BY snapshot_timestamp DESC, bon DESC) = 1)
    GROUP BY ALL
)
SELECT client_id, coalesce(log_rows, 0) AS log_rows, last_update_ts,
       coalesce(offers, []) AS offers, coalesce(months, []) AS months
FROM totals LEFT JOIN held USING (client_id) FULL JOIN listed USING (client_id)
WHERE client_id IS NOT NULL
"""

# Expected result of parsing the outbox messages.
REPUBLISHED_PAYLOADS = f"""
SELECT encode(client_id) AS msg_key, update_ts - INTERVAL 3 HOUR AS msg_ts, {FIELDS}
FROM service_log WHERE coalesce({FIELDS}) IS NOT NULL
"""

MESSAGE_SEQUENCES = f"""
SELECT msg_key, row_number() OVER (PARTITION BY msg_key ORDER BY msg_ts) AS sequence_no, msg_ts
FROM ({REPUBLISHED_PAYLOADS})
"""

# Expected star schema rows, excluding surrogate keys.
FACTS_WITH_OFFERS = """
SELECT if(is_known, family, NULL) AS service, if(is_known, code, NULL) AS soc,
       if(is_known, min(update_month) OVER (PARTITION BY family, code), NULL) AS first_month,
       client_id, start_date, expiration_date, update_ts, update_month
FROM (SELECT *, lower(trim(service, ' ')) AS family, upper(trim(soc, ' ')) AS code,
             family <> '' AND code <> '' AS is_known
      FROM service_log)
"""
