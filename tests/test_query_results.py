"""Compare query results with reference SQL wherever the result can be expressed in SQL."""

import importlib
import inspect
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime, timedelta

import pytest

from loadwright.backfill.queries import latest_per_client
from loadwright.functions.queries import messages_by_load_clock
from loadwright.functions.queries_sql import MESSAGES_BY_TOPIC
from loadwright.ingest.queries import ingest_log
from loadwright.ingest.queries_sql import LOGGED_PAYLOADS
from loadwright.maintenance.queries import log_compact_files
from loadwright.maintenance.queries_sql import LOG_PARTITION_CONTENTS
from loadwright.schemas import LOAD_TIMESTAMP_COLUMNS, PAYLOAD_FIELDS
from loadwright.streaming.dedup import DEDUP_KEYS
from loadwright.streaming.queries import stream_dedup_messages
from loadwright.streaming.queries_sql import UNIQUE_MESSAGES
from tests.support import assert_matches_sql, bag, database

PACKAGES = "functions operators tables sources ingest backfill streaming maintenance publish reports"


def discover_queries_with_sql():
    """Yield each query with its reference SQL, the uppercase constant in `queries_sql`."""
    for package in PACKAGES.split():
        queries = importlib.import_module(f"loadwright.{package}.queries")
        statements = vars(importlib.import_module(f"loadwright.{package}.queries_sql"))
        for name, query in inspect.getmembers(queries, inspect.isfunction):
            if query.__module__ == queries.__name__ and name.upper() in statements:
                yield pytest.param(query, statements[name.upper()], id=name)


@pytest.fixture(scope="module")
def comparisons(request, spark, folder):
    """Run the selected comparisons four at a time, since small queries leave most cores idle."""

    def compare(query, sql):
        assert_matches_sql(query(spark.newSession(), folder), folder, sql)

    tests = [
        test for test in request.session.items if "comparisons" in test.fixturenames
    ]
    sql_by_query = {
        test.callspec.params["query"]: test.callspec.params["sql"] for test in tests
    }
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(compare, *case) for case in sql_by_query.items()}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("query", "sql"), list(discover_queries_with_sql()))
def test_query_matches_reference_sql(comparisons, query, sql):
    comparisons[query, sql].result()


def get_current_log_time():
    return datetime.now(UTC).replace(tzinfo=None, microsecond=0) + timedelta(hours=3)


def test_all_topics_share_the_current_load_timestamp(spark, folder):
    start_time = get_current_log_time()
    counts_df = messages_by_load_clock(spark, folder)
    timestamps = bag(counts_df, "update_ts")
    assert len(timestamps) <= 1 and all(
        start_time <= ts <= get_current_log_time() for ts in timestamps
    )
    assert_matches_sql(counts_df.drop("update_ts"), folder, MESSAGES_BY_TOPIC)


def test_ingest_logs_all_payloads_with_a_single_system_clock_timestamp(spark, folder):
    start_time = get_current_log_time()
    log_df = ingest_log(spark, folder)
    assert_matches_sql(log_df.select(*PAYLOAD_FIELDS), folder, LOGGED_PAYLOADS)
    timestamps = bag(log_df, *LOAD_TIMESTAMP_COLUMNS)
    assert len(timestamps) <= 1
    for ts, month, day in timestamps:
        assert start_time <= ts <= get_current_log_time() and ts.microsecond == 0
        assert (month, day) == (f"{ts:%Y-%m}-01", f"{ts:%Y-%m-%d}")


def test_dedup_keeps_one_source_row_per_message(spark, folder):
    deduplicated_df = stream_dedup_messages(spark, folder)
    assert_matches_sql(deduplicated_df.select(*DEDUP_KEYS), folder, UNIQUE_MESSAGES)
    unexpected_rows_sql = """
        SELECT * FROM kept EXCEPT
        SELECT topic, msg_ts::DATE, msg_key, msg_value, msg_partition, msg_offset
        FROM topic_messages"""
    assert (
        database(folder, kept=deduplicated_df).sql(unexpected_rows_sql).fetchall() == []
    )


def test_compaction_preserves_data_and_writes_one_file_per_partition(spark, folder):
    partitions_df = log_compact_files(spark, folder)
    assert_matches_sql(
        partitions_df.drop("files_before", "files_after"),
        folder,
        LOG_PARTITION_CONTENTS,
    )
    assert set(bag(partitions_df, "files_after")) <= {1}


def test_latest_per_client_returns_a_complete_top_ranked_input_row(spark, folder):
    latest_df = latest_per_client(spark, folder)
    client_ids_sql = "SELECT DISTINCT record_id FROM daily_snapshots"
    assert_matches_sql(latest_df.select("record_id"), folder, client_ids_sql)
    unexpected_rows_sql = """
        SELECT * FROM latest EXCEPT
        SELECT * REPLACE (coalesce(delete_date, '2099-01-01') AS delete_date) FROM (
            SELECT * FROM daily_snapshots
            QUALIFY rank() OVER (PARTITION BY record_id
                                 ORDER BY snapshot_timestamp DESC, delete_date DESC) = 1)"""
    assert database(folder, latest=latest_df).sql(unexpected_rows_sql).fetchall() == []
