"""DuckDB SQL equivalents of this package's queries, used as references in tests."""

SNAPSHOTS_BY_TABLE_NAME = "SELECT * FROM client_snapshots"

APPEND_MONTH_DAY = "SELECT * FROM service_log"

APPEND_PERIOD = "SELECT * FROM client_mart"

APPEND_LEGACY_PARQUET = """
SELECT record_id, snapshot_timestamp, balance, socs, home, nullif(snapshot_day, '') AS snapshot_day
FROM daily_snapshots
"""
