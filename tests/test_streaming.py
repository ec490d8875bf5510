"""Tests for late data, restarts and batch replay in the streaming jobs that update tables."""

from dataclasses import replace
from datetime import timedelta
from functools import partial
from unittest import mock

import pytest
from pyspark.sql import functions as F

from loadwright.operators.rows import Sieve, unseen_rows
from loadwright.schemas import (
    BILLING_TOPIC,
    CLIENT_MART_SCHEMA,
    CLIENT_SNAPSHOTS_SCHEMA,
    MART_PARTITIONS,
    ORDERS_TOPIC,
    SUBSCRIBED_TOPICS,
)
from loadwright.session import create_local_dataframe
from loadwright.sources.messages import stream_files
from loadwright.streaming import aggregates, confirmations, dedup, enrich, sessions
from loadwright.streaming.queries import stream_enrich_clients
from loadwright.streaming.subscriptions import current_terms, upsert_subscriptions
from loadwright.tables.merge import BUCKET
from loadwright.tables.table import Table
from tests.support import (
    NOON,
    FileStreamSource,
    bag,
    crash_on_call,
    list_data_files,
    crash_before_checkpoint_commit,
    message,
    minutes,
    get_rewritten_partitions,
    staged_plans,
    step_tables,
)

MIDNIGHT = 12 * 60
OLD_TIMESTAMP = NOON - timedelta(days=100)


@pytest.fixture
def messages(spark, inbox):
    return inbox.source.read(spark, SUBSCRIBED_TOPICS)


@pytest.fixture
def checkpoint(workspace):
    return workspace.path("checkpoint")


def drain_with_replay(job):
    crash_before_checkpoint_commit(job)
    job.drain()


def test_dedup_removes_duplicates_across_runs(workspace, inbox, messages, checkpoint):
    table = workspace.table("unique", dedup.PARTITIONS)
    job = dedup.deduplicate(messages, table, checkpoint)
    inbox.deliver(message(0, key=None))
    job.drain()
    inbox.deliver(
        message(1, key=None),
        message(2, key=b""),
        message(3, key=None, at=OLD_TIMESTAMP),
    )
    drain_with_replay(job)
    assert bag(table.read(), "msg_offset") == {0: 1, 2: 1, 3: 1}


def test_dedup_compares_only_stored_payloads_with_a_matching_digest(
    workspace, inbox, messages, checkpoint
):
    table = workspace.table("unique", dedup.PARTITIONS)
    compared_payloads = []

    def spy_unseen_rows(df, stored_df, keys):
        compared_payloads.extend(bag(stored_df, "msg_value"))
        return unseen_rows(df, stored_df, keys)

    # Hash only the length to force collisions between different payloads.
    with mock.patch.object(
        dedup, "digest_of", lambda *_: F.xxhash64(F.length("msg_value"))
    ):
        job = dedup.deduplicate(messages, table, checkpoint)
    inbox.deliver(*(message(length, b"x" * length) for length in range(50)))
    job.drain()
    inbox.deliver(message(50, b"xx"), message(51, b"new"))
    with mock.patch.object(dedup, "unseen_rows", spy_unseen_rows):
        job.drain()
    assert sorted(compared_payloads) == [b"xx", b"xxx"]
    assert set(bag(table.read(), "msg_offset")) == {*range(50), 51}


def test_dedup_looks_up_only_messages_for_existing_partitions(
    workspace, inbox, messages, checkpoint
):
    table = workspace.table("unique", dedup.PARTITIONS)
    row_counts = []

    def spy_sieve(df, digest):
        row_counts.append(df.count())
        return Sieve(df, digest)

    job = dedup.deduplicate(messages, table, checkpoint)
    with mock.patch.object(dedup, "Sieve", spy_sieve):
        inbox.deliver(message(0, at=OLD_TIMESTAMP))
        job.drain()
        assert row_counts == []
        inbox.deliver(
            message(1, at=OLD_TIMESTAMP), *(message(n, b"x" * n) for n in range(2, 50))
        )
        job.drain()
    assert set(row_counts) == {1}
    assert sorted(bag(table.read(), "msg_offset").elements()) == [0, *range(2, 50)]


def test_dedup_removes_duplicates_with_null_or_empty_fields(
    workspace, inbox, messages, checkpoint
):
    table = workspace.table("unique", dedup.PARTITIONS)
    job = dedup.deduplicate(messages, table, checkpoint)
    cases = [
        (key, payload, ts)
        for key in (None, b"")
        for payload in (None, b"")
        for ts in (None, NOON)
    ]
    rows = [
        message(offset, payload, key=key, at=ts)
        for offset, (key, payload, ts) in enumerate(cases * 2)
    ]
    for batch in ([], rows[:5] * 2, [], rows):
        inbox.deliver(*batch)
        job.drain()
    assert bag(table.read(), "msg_key", "msg_value", "msg_day") == {
        (key, payload, ts and ts.date()): 1 for key, payload, ts in cases
    }


def test_late_messages_update_hourly_counts_exactly_once(
    workspace, inbox, messages, checkpoint
):
    counts = workspace.table("counts", aggregates.HOURLY_PARTITIONS)
    job = aggregates.count_by_hour_and_service(messages, counts, checkpoint)
    inbox.deliver(message(0, at=minutes(30)), message(1, at=OLD_TIMESTAMP))
    job.drain()
    files_before = list_data_files(counts)
    inbox.deliver(message(2, {"client_id": 1}, at=minutes(10)))
    drain_with_replay(job)
    july_df = counts.read([("2022-07-01",)]).drop("msg_month")
    assert july_df.collect() == [(NOON, None, 2, 1, minutes(30))]
    assert get_rewritten_partitions(files_before, list_data_files(counts)) == {
        "2022-07-01"
    }


def test_late_message_merges_two_sessions_across_midnight(
    workspace, inbox, messages, checkpoint
):
    table = workspace.table("sessions", sessions.SESSION_PARTITIONS)
    job = sessions.track_sessions(messages, table, checkpoint)
    before_midnight = minutes(MIDNIGHT - 20)
    after_midnight = minutes(MIDNIGHT + 40)
    inbox.deliver(
        message(0, at=OLD_TIMESTAMP),
        message(1, b"{}", at=before_midnight),
        message(2, at=after_midnight),
    )
    job.drain()
    files_before = list_data_files(table)
    assert table.read().count() == 3

    inbox.deliver(message(3, at=minutes(MIDNIGHT + 10)))
    drain_with_replay(job)
    assert bag(
        table.read(), "session_start", "session_end", "messages", "tombstones"
    ) == {
        (OLD_TIMESTAMP, OLD_TIMESTAMP, 1, 1): 1,
        (before_midnight, after_midnight, 3, 2): 1,
    }
    assert get_rewritten_partitions(files_before, list_data_files(table)) == {
        "2022-07-01",
        "2022-07-02",
    }


def test_very_late_message_rewrites_only_its_session_partition(
    workspace, inbox, messages, checkpoint
):
    table = workspace.table("sessions", sessions.SESSION_PARTITIONS)
    job = sessions.track_sessions(messages, table, checkpoint)
    inbox.deliver(*(message(day, at=NOON + timedelta(days=day)) for day in range(92)))
    job.drain()
    files_before = list_data_files(table)

    inbox.deliver(
        message(92, at=minutes(10)), message(93, at=minutes(90 * 24 * 60 + 120))
    )
    job.drain()
    assert get_rewritten_partitions(
        files_before, files_before & list_data_files(table)
    ) == {"2022-07-01"}
    assert bag(table.read(), "messages") == {1: 92, 2: 1}


def test_inactivity_alerts_are_updated_after_each_batch(
    workspace, inbox, messages, checkpoint
):
    activity = workspace.table("activity", sessions.SILENCE_PARTITIONS)
    alerts = workspace.table("alerts", sessions.SILENCE_PARTITIONS)
    job = sessions.detect_partition_silences(messages, activity, alerts, checkpoint)
    inbox.deliver(message(0), message(1, at=minutes(120)), message(0, partition=1))
    job.drain()
    assert set(bag(alerts.read(), "msg_partition", "resumed_at")) == {
        (0, minutes(120)),
        (1, None),
    }

    inbox.deliver(message(2, at=minutes(60)), message(1, partition=1, at=minutes(60)))
    drain_with_replay(job)
    assert alerts.read().collect() == []


@pytest.fixture
def terms(workspace):
    return current_terms(
        workspace.table("terms", [BUCKET]), workspace.table("changes", [BUCKET])
    )


def order(offset, soc, minute, client_id="1"):
    return message(
        offset, {"client_id": client_id, "soc": soc}, key=None, at=minutes(minute)
    )


def test_only_a_message_newer_than_the_tombstone_restores_a_term(
    terms, inbox, messages, checkpoint
):
    job = upsert_subscriptions(messages, terms, checkpoint)
    inbox.deliver(order(0, "A", 0))
    job.drain()
    terms.fold()
    inbox.deliver(message(1, key=b"1", at=minutes(10)))
    drain_with_replay(job)
    terms.fold()
    assert list_data_files(terms.table) == set()

    inbox.deliver(order(2, "late", 9), order(3, "same time, next offset", 10))
    job.drain()
    assert bag(terms.read(), "soc") == {"same time, next offset": 1}


def test_upserting_terms_does_not_rewrite_existing_files(
    terms, inbox, messages, checkpoint
):
    job = upsert_subscriptions(messages, terms, checkpoint)
    inbox.deliver(*(order(client_id, "A", 0, client_id) for client_id in range(200)))
    job.drain()
    with crash_on_call(Table, "replace", 2):
        terms.fold()
    base_files = list_data_files(terms.table)
    change_files = list_data_files(terms.changes)

    inbox.deliver(
        *(order(200 + client_id, "A", 1, client_id) for client_id in range(30))
    )
    job.drain()
    assert (
        list_data_files(terms.table) == base_files
        and list_data_files(terms.changes) > change_files
    )
    assert bag(terms.read(), "msg_ts") == {minutes(0): 170, minutes(1): 30}
    with pytest.raises(ValueError, match="buckets = 8, not 64"):
        upsert_subscriptions(messages, replace(terms, buckets=64), checkpoint)


def test_enrichment_joins_on_exact_client_id_without_duplicates(
    spark, workspace, inbox, messages, checkpoint
):
    versions = [
        (1, "B1", NOON),
        (1, "B1", NOON),
        (1, "B2", OLD_TIMESTAMP),
        (None, "B1", NOON),
    ]
    mart_rows = [
        (*version, None, "2099-01-01", 1, "2022-07-01") for version in versions
    ]
    table = workspace.table("enriched", MART_PARTITIONS)
    mart_df = create_local_dataframe(spark, mart_rows, CLIENT_MART_SCHEMA)
    inbox.deliver(
        message(0, {"client_id": 1}), message(1, {"client_id": "01"}), message(2)
    )
    drain_with_replay(enrich.enrich_with_clients(messages, mart_df, table, checkpoint))
    assert bag(table.read(), "client_id", "is_known", "bon") == {
        ("1", True, "B1"): 1,
        ("01", False, None): 1,
        (None, False, None): 1,
    }


def test_snapshot_ranking_is_not_recomputed_per_batch(spark, odd_folder):
    with staged_plans() as batch_plans:
        stream_enrich_clients(spark, odd_folder)
    assert batch_plans and not any("client_snapshots" in plan for plan in batch_plans)


def test_order_partition_is_rewritten_only_when_a_match_changes(
    spark, workspace, inbox, checkpoint
):
    def make_term_message(offset, soc, topic, minute):
        payload = {"client_id": "1", "soc": soc, "start_date": "x"}
        return message(offset, payload, topic=topic, at=minutes(minute))

    orders_table, confirmations_table = (
        workspace.table(name, confirmations.PARTITIONS) for name in ("o", "b")
    )
    streams = (
        inbox.source.read(spark, [topic]) for topic in (ORDERS_TOPIC, BILLING_TOPIC)
    )
    job = confirmations.match_confirmations(
        *streams, orders_table, confirmations_table, checkpoint
    )
    first_order = make_term_message(0, "A", ORDERS_TOPIC, 0)
    inbox.deliver(first_order, make_term_message(0, "A", BILLING_TOPIC, 5))
    job.drain()
    files_before = list_data_files(orders_table)

    inbox.deliver(
        first_order,
        make_term_message(1, "A", BILLING_TOPIC, 9),
        make_term_message(1, "B", ORDERS_TOPIC, 9),
    )
    drain_with_replay(job)
    assert list_data_files(orders_table) > files_before
    assert bag(orders_table.read(), "soc", "confirmed_ts") == {
        ("A", minutes(5)): 1,
        ("B", None): 1,
    }


@pytest.mark.parametrize(
    "arrival", [("order", "slow", "quick"), ("quick", "order", "order")]
)
def test_order_matches_earliest_confirmation_regardless_of_arrival_order(
    spark, workspace, inbox, checkpoint, arrival
):
    payload = {"client_id": "1", "soc": "A", "start_date": "x"}
    messages_by_name = {
        "order": message(0, payload, at=minutes(MIDNIGHT - 10)),
        "quick": message(0, payload, topic=BILLING_TOPIC, at=minutes(MIDNIGHT + 5)),
        "slow": message(1, payload, topic=BILLING_TOPIC, at=minutes(MIDNIGHT + 50)),
    }
    orders_table = workspace.table("orders", confirmations.PARTITIONS)
    job = confirmations.match_confirmations(
        inbox.source.read(spark, [ORDERS_TOPIC]),
        inbox.source.read(spark, [BILLING_TOPIC]),
        orders_table,
        workspace.table("confirmations", confirmations.PARTITIONS),
        checkpoint,
    )
    for name in arrival:
        inbox.deliver(messages_by_name[name])
        job.drain()
    assert bag(orders_table.read(), "confirmed_ts") == {minutes(MIDNIGHT + 5): 1}


@pytest.fixture
def matching(spark, workspace, inbox, checkpoint):
    """Return a factory for the confirmation matching job, along with its orders table."""
    orders_table, confirmations_table = (
        workspace.table(name, confirmations.PARTITIONS) for name in ("o", "b")
    )
    streams = [
        inbox.source.read(spark, [topic]) for topic in (ORDERS_TOPIC, BILLING_TOPIC)
    ]
    return (
        partial(
            confirmations.match_confirmations,
            *streams,
            orders_table,
            confirmations_table,
            checkpoint,
        ),
        orders_table,
    )


def make_order_message(offset, soc, ts, topic=ORDERS_TOPIC):
    return message(
        offset, {"client_id": "1", "soc": soc, "start_date": "x"}, topic=topic, at=ts
    )


def make_confirmation_message(offset, soc, ts):
    return make_order_message(offset, soc, ts, BILLING_TOPIC)


def test_only_messages_near_existing_date_partitions_are_compared_with_stored_rows(
    inbox, matching
):
    build_job, orders_table = matching
    job = build_job()
    future_ts = NOON + timedelta(days=900)
    inbox.deliver(
        make_order_message(0, "A", OLD_TIMESTAMP),
        make_order_message(1, "B", OLD_TIMESTAMP),
        make_order_message(2, "B", future_ts),
    )
    job.drain()
    inbox.deliver(
        make_confirmation_message(0, "A", OLD_TIMESTAMP),
        *(make_order_message(3 + n, "B", NOON) for n in range(50)),
    )
    with step_tables() as intermediate_tables:
        job.drain()
    assert intermediate_tables and all(
        "A" in row for table in intermediate_tables for row in table
    )
    assert bag(orders_table.read(), "soc", "confirmed_ts") == {
        ("A", OLD_TIMESTAMP): 1,
        ("B", None): 52,
    }


def test_matching_handles_invalid_and_duplicate_orders_after_a_crash_between_table_writes(
    inbox, matching
):
    build_job, orders_table = matching
    job = build_job()
    # The malformed payloads are synthetic test data.
    invalid_messages = [
        message(7),
        message(8, b""),
        message(9, b'{"soc": '),
        make_order_message(10, None, NOON),
    ]
    inbox.deliver(*invalid_messages)
    job.drain()
    inbox.deliver(
        make_order_message(0, "", NOON),
        make_order_message(0, "", NOON),
        make_order_message(1, "timeless", None),
    )
    job.drain()

    duplicates = [
        make_order_message(0, "", NOON),
        make_order_message(2, "", NOON),
        make_confirmation_message(0, "", minutes(60)),
    ] * 2
    inbox.deliver(
        *duplicates,
        *invalid_messages,
        make_confirmation_message(1, "timeless", None),
        make_confirmation_message(2, None, NOON),
    )
    with crash_on_call(Table, "replace", 2):
        job.drain()
    job.drain()
    assert bag(orders_table.read(), "msg_offset", "confirmed_ts") == {
        (0, minutes(60)): 1,
        (1, None): 1,
        (2, minutes(60)): 1,
    }


def test_multi_day_join_window_finds_matches_on_intermediate_days(inbox, matching):
    build_job, orders_table = matching
    job = build_job(limit=timedelta(days=3))
    one_day = timedelta(days=1)
    inbox.deliver(
        make_order_message(0, "A", NOON), make_confirmation_message(0, "B", NOON)
    )
    job.drain()
    late_orders = [
        make_order_message(days, "B", NOON - days * one_day) for days in (1, 3, 4)
    ]
    inbox.deliver(*late_orders, make_confirmation_message(1, "A", NOON + 2 * one_day))
    job.drain()
    assert bag(orders_table.read(), "msg_offset", "confirmed_ts") == {
        (0, NOON + 2 * one_day): 1,
        (1, NOON): 1,
        (3, NOON): 1,
        (4, None): 1,
    }


def test_older_snapshot_is_counted_without_overwriting_newer_values(
    spark, workspace, tmp_path, checkpoint
):
    source = FileStreamSource(tmp_path, CLIENT_SNAPSHOTS_SCHEMA)
    mart = workspace.table("mart", MART_PARTITIONS)
    snapshots_df = stream_files(spark, str(source.folder), CLIENT_SNAPSHOTS_SCHEMA)
    job = aggregates.maintain_monthly_mart(snapshots_df, mart, checkpoint)
    source.deliver(
        *((None, "new", NOON, None, "0", f"2022-0{month}-01") for month in (5, 6))
    )
    job.drain()
    files_before = list_data_files(mart)
    source.deliver((None, "old", OLD_TIMESTAMP, None, "0", "2022-05-01"))
    drain_with_replay(job)
    assert bag(mart.read(), "bon", "active_rows") == {("new", 2): 1, ("new", 1): 1}
    assert get_rewritten_partitions(files_before, list_data_files(mart)) == {
        "2022-05-01"
    }
