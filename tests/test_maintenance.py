from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from loadwright.maintenance import archive as archiving
from loadwright.maintenance.archive import (
    ArchiveMismatchError,
    archive_old_days,
    read_archive,
)
from loadwright.maintenance.compaction import compact, get_file_statistics
from loadwright.maintenance.erasure import erase_clients
from loadwright.maintenance.mart import refresh_stale_months, repair_duplicate_keys
from loadwright.maintenance.rebuild import rebuild_days
from loadwright.maintenance.reconciliation import reconcile
from loadwright.maintenance.replays import remove_replayed_loads
from loadwright.schemas import (
    CLIENT_MART_SCHEMA,
    CLIENT_SNAPSHOTS_SCHEMA,
    ENVELOPE_SCHEMA,
    LOG_PARTITIONS,
    MART_PARTITIONS,
    PAYLOAD_SCHEMA,
    SERVICE_LOG_SCHEMA,
)
from loadwright.session import create_local_dataframe
from loadwright.tables.table import Table
from tests.support import (
    bag,
    crash_on_call,
    list_data_files,
    uri_to_local_path,
    make_log_row,
    message,
    minutes,
    get_rewritten_partitions,
    count_shuffled_rows,
)


@pytest.fixture
def log_of(spark, workspace):
    def build(*rows):
        return workspace.table_of(
            "log",
            create_local_dataframe(spark, rows, SERVICE_LOG_SCHEMA),
            LOG_PARTITIONS,
        )

    return build


@pytest.fixture
def mart_of(spark, workspace):
    def build(*entries):
        rows = [
            (client, bon, None, None, "2099-01-01", 1, month)
            for month, client, bon in entries
        ]
        return workspace.table_of(
            "mart",
            create_local_dataframe(spark, rows, CLIENT_MART_SCHEMA),
            MART_PARTITIONS,
        )

    return build


def test_removes_only_fully_replayed_loads(workspace, log_of):
    log = log_of(
        *[make_log_row("1", "2022-03-01 23:30")] * 2,
        *[make_log_row("1", "2022-03-02 00:20")] * 3,
        *[make_log_row("2", "2022-03-05 06:00")] * 2,
        make_log_row("2", "2022-03-05 06:50"),
    )
    files_before = list_data_files(log)
    report = workspace.table("removed")
    remove_replayed_loads(log, report)
    assert report.read().collect() == [(log.name, datetime(2022, 3, 1, 23, 30), 2)]
    assert bag(log.read(), "client_id") == {"1": 3, "2": 3}
    assert get_rewritten_partitions(files_before, list_data_files(log)) == {
        "2022-03-01"
    }


def test_reports_each_removed_load_once_after_crash(workspace, log_of):
    log = log_of(*(make_log_row("1", str(minutes(load))) for load in range(1002)))
    report = workspace.table("removed")
    with crash_on_call(Table, "replace", 2):
        remove_replayed_loads(log, report)
    remove_replayed_loads(log, report)
    assert bag(report.read(), "update_ts") == dict.fromkeys(
        map(minutes, range(1001)), 1
    )
    assert bag(log.read(), "update_ts") == {minutes(1001): 1}


def test_compaction_recovers_from_crash_without_data_loss(log_of):
    log_of(make_log_row("1", "2022-03-01 06:00"), make_log_row("1", "2022-03-02 06:00"))
    log = log_of(make_log_row("1", "2022-03-02 06:00"))
    expected_rows = bag(log.read())
    files_before = list_data_files(log)
    with crash_on_call(Table, "_overwrite"):
        compact(log)
    assert bag(log.read()) == expected_rows

    assert bag(compact(log), "files_after") == {1: 2}
    assert bag(log.read()) == expected_rows
    assert get_rewritten_partitions(files_before, list_data_files(log)) == {
        "2022-03-02"
    }


def test_compacts_large_partition_into_files_near_target_size(spark, workspace):
    table = workspace.table("noise", ["day"])
    random_df = spark.range(0, 40_000, numPartitions=20).select(
        F.xxhash64("id").alias("value"), F.lit("large").alias("day")
    )
    table.prepare(random_df.schema)
    table.append_once(random_df, rebalance=False)
    target_bytes = get_file_statistics(table)[("large",)].total_bytes // 4 + 1

    assert compact(table, target_bytes).collect() == [("large", 20, 4)]
    sizes = [
        (uri_to_local_path(table.path) / file).stat().st_size
        for file in list_data_files(table)
    ]
    assert all(0.8 * target_bytes < size < 1.2 * target_bytes for size in sizes)
    assert bag(table.read()) == bag(random_df)


def test_archiving_recovers_from_crash_and_is_idempotent(spark, workspace, log_of):
    old_rows = [
        make_log_row(client, "2022-03-01 06:00:00.000001")
        for client in (None, "", " é\n", "")
    ]
    log = log_of(*old_rows, make_log_row("1", "2022-03-02 06:00"))
    path = workspace.path("archive")
    files_before = list_data_files(log)

    def archive():
        return archive_old_days(log, path, date(2022, 3, 12), keep_days=10)

    with crash_on_call(Table, "drop"):
        archive()
    assert archive() == ["2022-03-01"]
    assert archive() == []
    archived_df = read_archive(spark, path, log.read().schema)
    assert bag(archived_df) == bag(
        create_local_dataframe(spark, old_rows, SERVICE_LOG_SCHEMA)
    )
    assert (
        len(list(uri_to_local_path(path).glob("update_date=2022-03-01/*.json.gz"))) == 1
    )
    assert log.partitions() == {("2022-03-01", "2022-03-02")}
    assert len(list_data_files(log)) == 1 and list_data_files(log) < files_before


def test_archiving_appends_late_rows_without_deduplicating(spark, workspace, log_of):
    def archive():
        return archive_old_days(
            log, workspace.path("archive"), date(2022, 7, 1), keep_days=10
        )

    log = log_of(make_log_row("1", "2022-03-01 06:00"))
    archive()
    log_of(make_log_row("1", "2022-03-01 06:00"), make_log_row("2", "2022-03-02 06:00"))
    with crash_on_call(Table, "drop"):
        archive()
    log_of(make_log_row("3", "2022-03-01 06:00"))
    assert archive() == ["2022-03-01", "2022-03-02"]
    archived_df = read_archive(spark, workspace.path("archive"), log.read().schema)
    assert (
        bag(archived_df, "client_id") == {"1": 2, "2": 1, "3": 1}
        and log.partitions() == set()
    )


def test_archive_mismatch_retains_partition_without_blocking_others(
    workspace, log_of, monkeypatch
):
    log = log_of(
        make_log_row("lost", "2022-03-01 06:00"), make_log_row("1", "2022-03-02 06:00")
    )
    write_days = archiving._write_days
    monkeypatch.setattr(
        archiving,
        "_write_days",
        lambda df, *args: write_days(df.filter("client_id = '1'"), *args),
    )
    with pytest.raises(ArchiveMismatchError, match="2022-03-01"):
        archive_old_days(log, workspace.path("archive"), date(2022, 7, 1), keep_days=10)
    assert bag(log.read(), "client_id") == {"lost": 1}


def test_rebuild_after_crash_reports_each_day_and_preserves_other_partitions(
    spark, log_of
):
    log = log_of(
        *(make_log_row("old", f"2022-07-0{day} 15:00") for day in (1, 2, 2, 4))
    )
    messages = [
        message(day, {"client_id": "new"}, at=minutes(day * 24 * 60))
        for day in (0, 1, 3)
    ]
    files_before = list_data_files(log)
    days = [date(2022, 7, day) for day in (1, 2, 3)]
    with crash_on_call(Table, "_overwrite"):
        rebuild_days(
            log, create_local_dataframe(spark, messages, ENVELOPE_SCHEMA), days
        )
    assert rebuild_days(
        log, create_local_dataframe(spark, messages, ENVELOPE_SCHEMA), days
    ) == [
        ("2022-07-01", "rebuilt", 1, 1),
        ("2022-07-02", "refused", 2, 1),
        ("2022-07-03", "empty", 0, 0),
    ]
    assert bag(log.read(), "client_id") == {"new": 1, "old": 3}
    assert get_rewritten_partitions(files_before, list_data_files(log)) == {
        "2022-07-01"
    }


def test_erasure_purges_client_from_files_and_preserves_other_partitions(spark, log_of):
    log = log_of(
        make_log_row("7", "2022-03-01 06:00"),
        *(make_log_row(client, "2022-03-02 06:00") for client in ("7", "07", None)),
        make_log_row("8", "2022-03-03 06:00"),
    )
    files_before = list_data_files(log)
    audit_df = erase_clients(
        log, create_local_dataframe(spark, [(7,)], "client_id long")
    )
    assert sorted(bag(audit_df.drop("table_name"))) == [
        ("2022-03-01", 1, 1, 0),
        ("2022-03-02", 3, 1, 2),
        ("2022-03-03", 1, 0, 1),
    ]
    assert get_rewritten_partitions(files_before, list_data_files(log)) == {
        "2022-03-01",
        "2022-03-02",
    }
    assert bag(spark.read.parquet(log.path), "client_id") == {"07": 1, None: 1, "8": 1}


def test_only_stale_months_are_replaced(spark, mart_of):
    mart = mart_of(
        ("dropped", 1, "a"), ("fine", 1, "a"), ("stale", 1, "a"), ("cancelled", 1, "a")
    )
    source = [
        ("fine", "a", "0"),
        ("stale", "b", "0"),
        ("cancelled", "a", "1"),
        ("new", "a", "0"),
    ]
    rows = [(1, bon, None, None, is_cancel, month) for month, bon, is_cancel in source]
    snapshots_df = create_local_dataframe(spark, rows, CLIENT_SNAPSHOTS_SCHEMA)
    files_before = list_data_files(mart)
    assert refresh_stale_months(mart, snapshots_df) == {
        "dropped": "kept",
        "fine": "kept",
        "stale": "replaced",
        "cancelled": "replaced",
    }
    entries = bag(mart.read(), "mondate", "bon")
    assert entries == {("dropped", "a"): 1, ("fine", "a"): 1, ("stale", "b"): 1}
    files_after = list_data_files(mart)
    assert get_rewritten_partitions(files_before, files_after) == {"stale", "cancelled"}

    assert set(refresh_stale_months(mart, snapshots_df).values()) == {"kept"}
    assert list_data_files(mart) == files_after


def test_only_months_with_duplicate_keys_are_repaired(mart_of):
    mart = mart_of(("fine", 1, "a"), ("doubled", None, "a"), ("doubled", None, "b"))
    files_before = list_data_files(mart)
    assert repair_duplicate_keys(mart) == ["doubled"]
    assert repair_duplicate_keys(mart) == []
    assert bag(mart.read(), "mondate", "bon") == {("fine", "a"): 1, ("doubled", "b"): 1}
    assert get_rewritten_partitions(files_before, list_data_files(mart)) == {"doubled"}


def audit(spark, logged_socs, messages):
    log_df = create_local_dataframe(
        spark, [(None, soc, None, None, None) for soc in logged_socs], PAYLOAD_SCHEMA
    )
    return reconcile(log_df, create_local_dataframe(spark, messages, ENVELOPE_SCHEMA))


def test_reconciliation_does_not_shuffle_every_message(spark):
    offsets = [*range(4000), *[7] * 1000, 2000]
    findings_df = audit(
        spark, ["A"], [message(offset, {"soc": "A"}) for offset in offsets]
    )
    assert bag(findings_df, "soc", "topic_copies", "log_copies") == {("A", 4000, 1): 1}
    assert count_shuffled_rows(findings_df) < 1000


def test_reconciliation_counts_edge_case_and_redelivered_messages_once(spark):
    messages = [
        *(
            message(offset, {"soc": "A"})
            for offset in (-1, -1, 15, 16, 16, 16, 2**40, 2**40)
        ),
        message(16, {"soc": "A"}, partition=1),
        message(16, {"soc": "A"}, topic="svc.billing"),
        *[message(None, {"soc": "no offset"})] * 2,
        *[message(0, {"soc": ""}, topic=None, partition=None)] * 2,
        message(100, {"soc": "loaded"}),
        message(100, {"soc": "same offset"}),
        # The malformed bodies are synthetic test data.
        *[message(200), message(201, b""), message(202, b'{"soc": ')] * 2,
    ]
    findings_df = audit(spark, ["A", "loaded", "never sent", *[None] * 4], messages)
    assert bag(findings_df, "soc", "topic_copies", "log_copies", "finding") == {
        ("A", 6, 1, "missing"): 1,
        ("no offset", 1, 0, "missing"): 1,
        ("", 1, 0, "missing"): 1,
        ("same offset", 1, 0, "missing"): 1,
        ("never sent", 0, 1, "surplus"): 1,
        (None, 3, 4, "surplus"): 1,
    }
    assert audit(spark, [], []).collect() == []
