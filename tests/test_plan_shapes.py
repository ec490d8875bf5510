"""Tests for the physical plan properties that determine job performance at scale."""

import re

import pytest

from loadwright.backfill.queries import latest_snapshot
from loadwright.ingest.log import LOG_COLUMNS
from loadwright.operators.messages import parse_bodies, with_load_timestamps
from loadwright.reports import queries as reports
from loadwright.session import scoped_settings
from loadwright.sources.dataset import create_log_copy, read_table
from tests.support import get_executed_plan


@pytest.fixture(autouse=True)
def unabridged_plans(spark):
    with scoped_settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        yield


def test_mart_pushes_filters_and_window_limit_below_single_shuffle(spark, odd_folder):
    plan = get_executed_plan(latest_snapshot(spark, odd_folder))
    [_, before_shuffle] = plan.split("Exchange")
    assert re.search(r"WindowGroupLimit .*Partial", before_shuffle)
    assert re.search(
        r"PushedFilters: .*In\(snapshot_month.*EqualTo\(is_cancel,0\)", before_shuffle
    )


def test_message_body_is_parsed_once_without_shuffle(spark, odd_folder):
    messages_df = read_table(spark, odd_folder, "topic_messages")
    plan = get_executed_plan(
        with_load_timestamps(parse_bodies(messages_df)).select(*LOG_COLUMNS)
    )
    assert plan.count("from_json") == 1 and "Exchange" not in plan
    assert "ReadSchema: struct<msg_value:binary>" in plan


def test_reading_selected_partitions_uses_partition_pruning(workspace, odd_folder):
    partitions = [("2022-03-01", "2022-03-12"), ("2022-04-01", "2022-04-02")]
    plan = get_executed_plan(create_log_copy(workspace, odd_folder).read(partitions))
    assert re.search(
        r"DataFilters: \[\].*PartitionFilters: \[[^\]]*update_date#\d+ IN", plan
    )


@pytest.mark.parametrize("query", [reports.offset_gaps, reports.late_message_profile])
def test_offset_reports_do_not_read_message_bodies(spark, odd_folder, query):
    assert "msg_value" not in get_executed_plan(query(spark, odd_folder))


@pytest.mark.parametrize(
    "query",
    [
        reports.committed_batch_sizes,
        reports.consumer_lag,
        reports.daily_active_subscribers,
        reports.log_client_as_of,
        reports.monthly_client_changes,
        reports.payload_field_census,
        reports.renewal_rates,
    ],
)
def test_plans_avoid_cartesian_joins_and_python_udfs(
    spark, odd_folder, small_keys_are_split, query
):
    assert not re.search(
        "Cartesian|NestedLoop|Python|Pandas",
        get_executed_plan(query(spark, odd_folder)),
    )
