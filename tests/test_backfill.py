from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from loadwright.backfill.current import CurrentClients
from loadwright.backfill.job import Backfill
from loadwright.backfill.versions import monthly_mart_rows
from loadwright.drills import expect_planned_stop, inject_failure_at_row
from loadwright.filesystem import Location
from loadwright.plans.periods import day_periods, month_periods
from loadwright.schemas import (
    CLIENT_MART_SCHEMA,
    CLIENT_SNAPSHOTS_SCHEMA,
    DAILY_SNAPSHOTS_SCHEMA,
    MART_PARTITIONS,
)
from loadwright.session import create_local_dataframe, scoped_settings
from loadwright.tables.merge import BUCKET
from tests.support import bag, crash_on_call, list_data_files, minutes

APRIL, MAY, JUNE, JULY = (f"2022-0{month}-01" for month in (4, 5, 6, 7))


def make_snapshot_row(client_id, month=APRIL, *, bon="a", minute=0, is_cancel="0"):
    return client_id, bon, minutes(minute), date(2020, 3, 15), is_cancel, month


@pytest.fixture
def mart(workspace):
    return workspace.table("mart", MART_PARTITIONS)


@pytest.fixture
def backfill(spark, workspace, mart):
    """Return a backfill job with 20 source clients in April-June and only a July cancellation."""
    rows = [
        make_snapshot_row(client_id, month)
        for client_id in range(20)
        for month in (APRIL, MAY, JUNE)
    ]
    source_table = workspace.table_name("snapshots")
    rows.append(make_snapshot_row(1, JULY, is_cancel="1"))
    create_local_dataframe(spark, rows, CLIENT_SNAPSHOTS_SCHEMA).createTempView(
        source_table
    )
    return Backfill(spark, source_table, mart.name, mart.path)


def test_keeps_latest_active_version_despite_later_cancellation(spark):
    rows = [
        make_snapshot_row(1, bon="older"),
        make_snapshot_row(1, bon="newer", minute=1),
        make_snapshot_row(1, bon="cancelled", minute=2, is_cancel="1"),
        make_snapshot_row(None, bon="a"),
        make_snapshot_row(None, bon="b"),
        make_snapshot_row(2, is_cancel=None),
    ]
    result_df = monthly_mart_rows(
        create_local_dataframe(spark, rows, CLIENT_SNAPSHOTS_SCHEMA),
        month_periods([APRIL]),
    )
    assert set(bag(result_df)) == {
        (1, "newer", minutes(1), date(2020, 3, 1), "2099-01-01", 1, APRIL),
        (None, "b", minutes(0), date(2020, 3, 1), "2099-01-01", 1, APRIL),
    }


@pytest.mark.parametrize("name", ["source_table", "target_table", "target_path"])
def test_rejects_blank_setting(backfill, name):
    with pytest.raises(ValueError, match=name):
        replace(backfill, **{name: " "})


@pytest.mark.parametrize("months", [[], ["2022-05"], ["2022-05-15"], ["20220501"]])
def test_rejects_missing_or_malformed_months(backfill, mart, months):
    with pytest.raises(ValueError):
        backfill.load_months(months)
    assert not mart.exists()


def test_loads_only_months_without_existing_rows(spark, backfill, mart):
    mart.append(
        create_local_dataframe(
            spark, [(99, None, None, None, "2099-01-01", 1, MAY)], CLIENT_MART_SCHEMA
        )
    )
    mart.register([(JUNE,)])
    may_files = list_data_files(mart)
    assert backfill.load_months([APRIL, MAY, JUNE, JULY, APRIL]) == [
        (APRIL, "loaded", 0, 20),
        (MAY, "skipped", 1, 0),
        (JUNE, "loaded", 0, 20),
        (JULY, "empty", 0, 0),
    ]
    files = list_data_files(mart)
    assert may_files < files and (JULY,) not in mart.partitions()

    rerun_outcomes = backfill.load_months([APRIL, JULY])
    assert [outcome.status for outcome in rerun_outcomes] == ["skipped", "empty"]
    assert list_data_files(mart) == files


def test_write_failure_preserves_committed_months(backfill, mart):
    def failing_transform(source_df, periods):
        failure_condition = (F.col("mondate") == MAY) & (F.col("client_id") == 19)
        return inject_failure_at_row(
            monthly_mart_rows(source_df, periods), failure_condition
        )

    with expect_planned_stop():
        per_month_backfill = replace(backfill, periods_per_commit=1)
        per_month_backfill.load(
            month_periods([APRIL, MAY, JUNE]), "mondate", failing_transform
        )
    assert mart.row_counts() == {(APRIL,): 20}
    april_files = list_data_files(mart)

    backfill.load_history(date(2022, 1, 1))
    assert mart.row_counts() == {(APRIL,): 20, (MAY,): 20, (JUNE,): 20}
    assert april_files < list_data_files(mart)


def test_rerun_completes_partially_published_month(spark, backfill, mart):
    mart.prepare(CLIENT_MART_SCHEMA)
    mart.register([(MAY,)])
    multi_file_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with scoped_settings(spark, multi_file_conf), crash_on_call(Location, "move_to", 3):
        backfill.load_months([MAY])
    spark.catalog.refreshTable(mart.name)
    assert 0 < mart.read().count() < 20

    backfill.load_months([MAY])
    assert bag(mart.read(), "client_id") == dict.fromkeys(range(20), 1)


def test_extending_end_date_loads_only_new_days(spark, workspace):
    days = ("20221031", "20221101")
    rows = [(1, "a", None, "unknown", None, "0", day, None, None, None) for day in days]
    feed = workspace.table_of(
        "feed",
        create_local_dataframe(spark, rows, DAILY_SNAPSHOTS_SCHEMA),
        ["snapshot_day"],
    )
    target = workspace.table("daily")
    backfill = Backfill(spark, feed.name, target.name, target.path)

    def run_until(end_date):
        outcomes = backfill.load_days(
            date(2022, 10, 30), end_date, "yyyyMMdd", "dd.MM.yyyy"
        )
        return {outcome.period: outcome.status for outcome in outcomes}

    assert run_until(date(2022, 10, 29)) == {}
    assert run_until(date(2022, 10, 31)) == {
        "30.10.2022": "empty",
        "31.10.2022": "loaded",
    }
    assert list(run_until(date(2022, 11, 1)).values()) == ["empty", "skipped", "loaded"]


def test_rejects_date_format_that_is_not_unique_per_day(spark):
    with pytest.raises(ValueError, match="a name of its own"):
        day_periods(spark, date(2022, 10, 1), date(2022, 10, 2), "yyyyMMdd", "yyyy-MM")


@pytest.mark.parametrize("order", [(0, 1, 0), (1, 0)])
def test_late_and_replayed_batches_do_not_undo_deletes_or_updates(
    spark, workspace, order
):
    batches = [
        [
            make_snapshot_row(1),
            make_snapshot_row(2, bon="old"),
            make_snapshot_row(3, is_cancel="1"),
            make_snapshot_row(4),
        ],
        [
            make_snapshot_row(1, minute=1, is_cancel="1"),
            make_snapshot_row(2, bon="new", minute=1),
            make_snapshot_row(3, bon="back", minute=1),
            make_snapshot_row(4, is_cancel="1"),
        ],
    ]
    table = workspace.table("clients", [BUCKET])
    clients = CurrentClients(table, workspace.table("changes", [BUCKET]), buckets=2)
    for batch_index in order:
        clients.merge(
            create_local_dataframe(
                spark, batches[batch_index], CLIENT_SNAPSHOTS_SCHEMA
            ),
            "daily",
        )
        before_compaction = bag(clients.read(), "client_id", "bon")
        clients.fold()
    assert before_compaction == {(2, "new"): 1, (3, "back"): 1}
    assert bag(table.read(), "client_id", "bon") == before_compaction
