"""DuckDB reference SQL for this package's queries, plus fragments shared with other packages.

Tests compare each query's result with its reference SQL. No job runs this SQL.
"""


def day_of(text: str) -> str:
    """Build SQL that parses the first ten characters as a date, returning null if invalid."""
    return (
        f"(CASE WHEN regexp_matches({text}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"AND left({text}, 4) <> '0000' THEN try_cast(left({text}, 10) AS DATE) END)"
    )


def either_day_of(text: str) -> str:
    """Build SQL that parses a date like `day_of`, also accepting dd.MM.yyyy."""
    iso_text_sql = f"({text}[7:10] || '-' || {text}[4:5] || '-' || {text}[1:2])"
    dotted_sql = (
        f"CASE WHEN {text}[3] = '.' AND {text}[6] = '.' THEN {day_of(iso_text_sql)} END"
    )
    return f"coalesce({day_of(text)}, {dotted_sql})"


def is_month(text: str) -> str:
    """Build SQL that checks whether the whole string is a valid yyyy-MM-01 date."""
    return (
        f"(regexp_full_match({text}, '[0-9]{{4}}-(0[1-9]|1[0-2])-01') "
        f"AND left({text}, 4) <> '0000')"
    )


# Expected counts only: the load timestamp is omitted because it depends on the current time.
MESSAGES_BY_TOPIC = (
    "SELECT topic, count(*) AS messages FROM topic_messages GROUP BY topic"
)

MESSAGE_TIMES_AS_TEXT = """
SELECT topic, msg_partition, msg_offset, msg_ts, strftime(msg_ts, '%Y-%m-%d %H:%M:%S') AS msg_time
FROM topic_messages
"""

SHIFTED_MESSAGE_TIMES = """
SELECT topic, msg_partition, msg_offset, msg_ts, msg_ts + INTERVAL 3 HOUR AS shifted_ts
FROM topic_messages
"""

MESSAGES_BY_DAY_KEY = """
SELECT topic, strftime(msg_ts, '%Y-%m-%d') AS msg_day, count(*) AS messages
FROM topic_messages GROUP BY ALL
"""

MESSAGES_BY_MONTH_KEY = """
SELECT topic, strftime(msg_ts, '%Y-%m-01') AS msg_month, count(*) AS messages
FROM topic_messages GROUP BY ALL
"""

STRIPPED_FIELDS = """
nullif(trim(service, ' '), '') AS service, nullif(trim(soc, ' '), '') AS soc,
nullif(trim(expiration_date, ' '), '') AS expiration_date,
nullif(trim(client_id, ' '), '') AS client_id, nullif(trim(start_date, ' '), '') AS start_date
"""

STRIPPED_PAYLOADS = f"SELECT {STRIPPED_FIELDS} FROM service_log"

TERM_START_TIMES = rf"""
SELECT client_id, start_date,
       CASE WHEN {day_of("start_date")} IS NOT NULL AND regexp_full_match(
                start_date[11:], '([ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d{{1,6}})?)?')
            THEN try_cast(start_date AS TIMESTAMP) END AS start_ts
FROM service_log
"""

CREATION_MONTHS = f"""
SELECT record_id, create_date, date_trunc('month', {day_of("create_date")})::DATE AS create_month
FROM daily_snapshots
"""

OPEN_ENDED_DELETE_DATES = """
SELECT record_id, snapshot_day, coalesce(delete_date, '2099-01-01') AS delete_date
FROM daily_snapshots
"""

CLOSED_MONTH_OF_EACH_LOAD = """
SELECT DISTINCT update_ts,
       (date_trunc('month', update_ts - INTERVAL 3 HOUR) - INTERVAL 1 MONTH)::DATE AS closed_month
FROM service_log
"""
