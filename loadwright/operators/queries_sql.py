"""DuckDB SQL equivalents of this package's queries, used as reference implementations in tests."""

from loadwright.backfill.queries_sql import ACTIVE_VERSIONS, REQUESTED_MONTHS_SQL

FIELDS = "service, soc, expiration_date, client_id, start_date"
SUBSCRIBED = "topic IN ('svc.orders', 'svc.billing')"


def _last_value(name: str) -> str:
    return f"texts[-list_position(list_reverse(names), '{name}')] AS {name}"


# All messages, with `body` set to the decoded value if it is a JSON object and null otherwise.
BODIES = """(
SELECT * EXCLUDE (decoded),
       CASE WHEN try(json_type(decoded)) = 'OBJECT' THEN decoded END AS body
FROM (SELECT *, try(decode(msg_value)) AS decoded FROM topic_messages))"""

# All messages with their payload fields.
PARSED = f"""(
SELECT * EXCLUDE (names, texts),
       {", ".join(_last_value(name) for name in [*FIELDS.split(", "), "channel"])}
FROM (SELECT *, json_keys(body) AS names, json_extract_string(body, '$.*') AS texts
      FROM {BODIES}))"""

DECODE_KEY_VALUE = """
SELECT topic, msg_partition, msg_offset,
       try(decode(msg_key)) AS key_text, try(decode(msg_value)) AS value_text,
       msg_key IS NOT NULL AND key_text IS NULL AS key_broken,
       msg_value IS NOT NULL AND value_text IS NULL AS value_broken
FROM topic_messages
"""

PARSED_PAYLOADS = f"""
SELECT topic, msg_partition, msg_offset,
       CASE WHEN body IS NOT NULL THEN struct_pack({FIELDS}) END AS payload
FROM {PARSED}
"""

FLATTENED_PAYLOADS = f"SELECT topic, msg_partition, msg_offset, {FIELDS} FROM {PARSED}"

SNAPSHOTS_IN_MART_COLUMNS = """
SELECT record_id AS client_id, bon, snapshot_timestamp,
       date_trunc('month', create_date)::DATE AS create_date, snapshot_month AS mondate
FROM client_snapshots
"""

SNAPSHOTS_WITHOUT_DELETE_DATE = (
    "SELECT *, NULL::VARCHAR AS delete_date FROM client_snapshots"
)

MART_ROWS_OF_REQUESTED_MONTHS = (
    f"SELECT * FROM client_mart WHERE mondate IN ({REQUESTED_MONTHS_SQL})"
)

ACTIVE_SNAPSHOTS_OF_REQUESTED_MONTHS = f"""
SELECT * FROM client_snapshots WHERE is_cancel = '0' AND snapshot_month IN ({REQUESTED_MONTHS_SQL})
"""

DISTINCT_ACTIVE_VERSIONS = f"SELECT DISTINCT * FROM {ACTIVE_VERSIONS}"

NEWEST_SNAPSHOT_PER_CLIENT = """
SELECT * FROM client_snapshots
QUALIFY row_number() OVER (
    PARTITION BY record_id
    ORDER BY snapshot_timestamp DESC, bon DESC, create_date DESC, is_cancel DESC,
             snapshot_month DESC) = 1
"""
